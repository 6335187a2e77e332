"""Jobs over topic files (the training input): load, quarantine, numbering, labelled posts and corpus reports."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.dates import posted_month
from topicflow.functions.text import char_length, is_blank, label_by_tag, tag_list, word_count, word_tokens
from topicflow.functions.urls import url_path
from topicflow.operators.lookup import path_prefixes, with_longest_key
from topicflow.operators.metrics import auc_from_predictions as _auc_from_predictions
from topicflow.operators.metrics import auc_from_scores as _auc_from_scores
from topicflow.operators.metrics import approx_auc_binned as _approx_auc_binned
from topicflow.operators.metrics import roc_points
from topicflow.operators.ranking import top_k_per_group
from topicflow.operators.posts import DEFAULT_TARGET, TUNING_TARGET, prepare_posts, preview
from topicflow.operators.sequence import assign_ids
from topicflow.operators.split import fold_of, is_train, require_both_classes
from topicflow.session import fresh_path, write_output
from topicflow.sources import topic_xml
from topicflow.sources import topic_lines as tl
from topicflow.sources.tables import read_table

POST_KEY = ["file_name", "line_no"]


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.load_topic_file(read_table(spark, data_dir, "topic_lines"))


def labelled_posts(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    return prepare_posts(topic_records(spark, data_dir), target)


def load_topic_file(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quarantine_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Topic records of all topic files, attributes kept as strings, with the file's category.

    Lines are parsed once and written; the unparsable ones go to a quarantine table and
    the records are read from the written parse. With ``strict`` the job fails instead
    when any line is unparsable.
    """
    lines = read_table(spark, data_dir, "topic_lines")
    parsed = write_output(tl.parsed_topic_lines(lines), spark, "parsed_topic_lines", out_dir)
    bad = write_output(tl.quarantined(parsed), spark, "quarantine_topic_lines", quarantine_dir)
    if strict:
        first = bad.orderBy("file_name", "line_no").limit(1).collect()
        if first:
            raise ValueError(f"{first[0]['file_name']}:{first[0]['line_no']} is not one well-formed XML element")
    return tl.records_from_parsed(parsed, lines).drop("has_id")


def quarantine_bad_topic_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines that are neither envelope nor one well-formed element, written to a quarantine table."""
    bad = tl.quarantine_lines(read_table(spark, data_dir, "topic_lines"))
    return write_output(bad, spark, "quarantine_topic_lines", out_dir)


def prepare_labelled_posts(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET, out_dir: str | None = None
) -> DataFrame:
    """Cleaned, tagged and labelled posts, written as a table."""
    posts = labelled_posts(spark, data_dir, target).select(
        "file_name", "line_no", "id", "category", "title", "message", "tags", "date", "label"
    )
    return write_output(posts, spark, "labelled_posts", out_dir)


def number_topic_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, xml_dir: str | None = None
) -> DataFrame:
    """Gap-free ids 1..N in (file_name, line_no) order for records that have an id attribute.

    The numbered records are written as a table and as topic files, one folder of XML
    documents per category (a record without a number keeps no id attribute). The table is partitioned by category, so
    that each folder is written from its own part.
    """
    records = topic_records(spark, data_dir).withColumn("old_id", F.when(F.col("has_id"), F.col("id")))
    numbered = assign_ids(records.drop("id"), ["file_name", "line_no"], eligible=F.col("has_id")).drop("has_id")
    # Partition values can't tell an empty text from null.
    numbered = numbered.withColumn("part", F.coalesce(F.concat(F.lit("="), F.col("category")), F.lit("-")))
    table = write_output(numbered, spark, "numbered_topics", out_dir, partition_by=["part"])
    xml_root = xml_dir or fresh_path(spark, "numbered_topic_files")
    for row in table.select("part", "category").distinct().toLocalIterator():
        part = table.filter(F.col("part") == row["part"]).drop("part")
        # A marked name for null, and no character in a folder name that a path would read otherwise.
        name = "no-category" if row["category"] is None else f"category={quote(row['category'], safe='')}"
        topic_xml.write_topic_documents(part, f"{xml_root}/{name}", row["category"] or "")
    return table.select("file_name", "line_no", "old_id", "id")


def topic_id_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose id is missing, empty, not plain digits, or repeated within its file."""
    recs = topic_records(spark, data_dir).select("file_name", "line_no", "id", "has_id")
    digits = F.col("id").rlike("^(0|[1-9][0-9]*)\\z")
    # Repeats are counted per (file, id) with an aggregation and joined back, so a large
    # file is not gathered into one window partition.
    repeats = (
        recs.filter(F.col("has_id") & digits)
        .groupBy("file_name", "id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select("file_name", "id", F.lit(True).alias("repeated"))
    )
    joined = recs.join(repeats, ["file_name", "id"], "left")
    problem = (
        F.when(~F.col("has_id"), F.lit("missing"))
        .when(F.col("id") == F.lit(""), F.lit("empty"))
        .when(~digits, F.lit("not_numeric"))
        .when(F.col("repeated"), F.lit("repeated"))
    )
    return (
        joined.withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
        .select("file_name", "line_no", F.coalesce("id", F.lit("")).alias("id"), "problem")
    )


def keyword_case_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts labelled differently by the capitalised and the lower-case keyword."""
    posts = labelled_posts(spark, data_dir)
    upper = label_by_tag(F.col("tags"), DEFAULT_TARGET)
    lower = label_by_tag(F.col("tags"), TUNING_TARGET)
    return (
        posts.select("file_name", "line_no", "tags", upper.alias("upper"), lower.alias("lower"))
        .filter(F.col("upper") != F.col("lower"))
    )


def label_counts_by_category(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Posts, positives, negatives and positive share per category."""
    posts = labelled_posts(spark, data_dir, target)
    return posts.groupBy("category").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("label") == 1.0).alias("positives"),
        F.count_if(F.col("label") == 0.0).alias("negatives"),
    ).withColumn("share", F.col("positives") / F.col("posts"))


def _exploded_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = labelled_posts(spark, data_dir)
    return posts.select("file_name", "line_no", "category", F.explode(tag_list(F.col("tags"))).alias("tag"))


def _occurrences_and_posts(posts: DataFrame, items: F.Column, *keep: str) -> DataFrame:
    """Counters (item, occurrence, post): one row per occurrence of an item and one per post that holds it.

    Summed by item they give both totals in one shuffle, after partial sums in each task.
    """
    counter = lambda occurrence, post: lambda item: F.struct(
        item.alias("item"), F.lit(occurrence).cast("long").alias("occurrence"), F.lit(post).cast("long").alias("post")
    )
    listed = posts.select(*keep, items.alias("_items"))
    both = F.concat(F.transform("_items", counter(1, 0)), F.transform(F.array_distinct("_items"), counter(0, 1)))
    return listed.select(*keep, F.inline(both))


def tag_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each title tag and the number of posts holding it."""
    counts = _occurrences_and_posts(labelled_posts(spark, data_dir), tag_list(F.col("tags")))
    return counts.groupBy(F.col("item").alias("tag")).agg(
        F.sum("occurrence").alias("occurrences"), F.sum("post").alias("posts")
    )


def top_tags_per_category(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent title tags of each category.

    Counts are aggregated per (category, tag) first, then ranked.
    """
    counts = _exploded_tags(spark, data_dir).groupBy("category", "tag").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = top_k_per_group(counts, ["category"], [F.desc("occurrences"), F.asc("tag")], n)
    return ranked.select("category", "rank", "tag", "occurrences")


def markup_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose cleaning removed words along with markup."""
    recs = topic_records(spark, data_dir)
    raw = recs.select("file_name", "line_no", F.col("title").alias("raw_title"), F.col("message").alias("raw_message"), "title", "message")
    cleaned = prepare_posts(raw)
    out = cleaned.select(
        "file_name",
        "line_no",
        (word_count(F.col("raw_title")) - word_count(F.col("title"))).alias("title_lost"),
        (word_count(F.col("raw_message")) - word_count(F.col("message"))).alias("message_lost"),
    )
    return out.filter((F.col("title_lost") > 0) | (F.col("message_lost") > 0))


def empty_text_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled posts whose cleaned message is empty or only whitespace."""
    posts = labelled_posts(spark, data_dir)
    return posts.filter(is_blank(F.col("message"))).select("file_name", "line_no", "message", "label")


def preview_posts(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` labelled posts by (file_name, line_no)."""
    posts = labelled_posts(spark, data_dir).select("file_name", "line_no", "title", "tags", "label")
    return preview(posts, ["file_name", "line_no"], n)


def keyword_label_sweep(
    spark: SparkSession, data_dir: str, targets: tuple[str, ...] = ("Alimentation", "alimentation", "alimentaire")
) -> DataFrame:
    """Positive counts for several candidate keywords in one pass over the posts."""
    posts = labelled_posts(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("posts")] + [
        F.count_if(F.col("tags").contains(F.lit(t))).alias(f"p{i}") for i, t in enumerate(targets)
    ]
    row = posts.agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(t).alias("target"), F.col(f"p{i}").alias("positives")) for i, t in enumerate(targets)])
    )
    out = row.select("posts", stacked.alias("s")).select("s.target", "posts", "s.positives")
    return out.withColumn("share", F.when(F.col("posts") > 0, F.col("positives") / F.col("posts")))


def posts_per_month(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Posts and keyword share per posting month of the display date."""
    posts = labelled_posts(spark, data_dir, target)
    return (
        posts.groupBy(posted_month(F.col("date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("posts"), F.count_if(F.col("label") == 1.0).alias("positives"))
        .withColumn("share", F.col("positives") / F.col("posts"))
    )


def _token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = labelled_posts(spark, data_dir)
    return posts.select("file_name", "line_no", "label", F.size(word_tokens(F.col("message"))).cast("long").alias("n"))


def message_length_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token-count statistics per label; the median is the lower median."""
    lengths = _token_counts(spark, data_dir)
    return lengths.groupBy("label").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("n").alias("total_tokens"),
        F.avg("n").alias("mean_tokens"),
        F.min("n").alias("min_tokens"),
        F.max("n").alias("max_tokens"),
        # Lower median: the smallest length whose cumulative share reaches one half.
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY n)").cast("long").alias("median_tokens"),
    )


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = labelled_posts(spark, data_dir)
    return posts.select("file_name", "line_no", "label", F.explode(word_tokens(F.col("message"))).alias("token"))


def top_terms_by_label(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent message tokens per label."""
    counts = _tokens(spark, data_dir).groupBy("label", "token").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = top_k_per_group(counts, ["label"], [F.desc("occurrences"), F.asc("token")], n)
    return ranked.select("label", "rank", "token", "occurrences")


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token: posts containing it, total occurrences, positive posts containing it."""
    counts = _occurrences_and_posts(labelled_posts(spark, data_dir), word_tokens(F.col("message")), "label")
    return counts.groupBy(F.col("item").alias("token")).agg(
        F.sum("post").alias("df"),
        F.sum("occurrence").alias("tf"),
        F.sum(F.when(F.col("label") == 1.0, F.col("post")).otherwise(F.lit(0))).alias("pos_df"),
    )


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct tokens, total tokens and posts, from one pass over the posts.

    Each post's tokens are exploded with their position; a post without tokens gives one
    null row. Grouping by token and then summing gives all three numbers.
    """
    posts = labelled_posts(spark, data_dir).select(word_tokens(F.col("message")).alias("toks"))
    exploded = posts.select(F.posexplode_outer("toks").alias("pos", "token"))
    per_token = exploded.groupBy("token").agg(
        F.count("token").alias("tf"), F.count_if(F.coalesce(F.col("pos") == 0, F.lit(True))).alias("first_rows")
    )
    return per_token.agg(
        F.count("token").alias("distinct_tokens"),
        F.coalesce(F.sum("tf"), F.lit(0)).cast("long").alias("total_tokens"),
        F.coalesce(F.sum("first_rows"), F.lit(0)).cast("long").alias("posts"),
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct message tokens estimated with HyperLogLog++ (relative standard deviation ``rsd``)."""
    toks = _tokens(spark, data_dir)
    return toks.agg(F.approx_count_distinct("token", rsd).cast("long").alias("distinct_tokens"))


def approx_message_length_quantiles(
    spark: SparkSession, data_dir: str, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of token counts (rank error about n / ``accuracy``)."""
    lengths = _token_counts(spark, data_dir)
    row = lengths.agg(F.percentile_approx("n", list(quantiles), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("v").alias("value"))
    return row.select(F.explode(pairs).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.value").cast("long").alias("value")
    )


def _scored_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = labelled_posts(spark, data_dir)
    return posts.select("label", char_length(F.col("message")).alias("score"))


def auc_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of cleaned-message length against the keyword label."""
    return _auc_from_scores(_scored_by_length(spark, data_dir))


def auc_from_predictions(spark: SparkSession, data_dir: str, threshold: int = 400) -> DataFrame:
    """Confusion counts and ROC area of "length > threshold" as a hard prediction."""
    scored = _scored_by_length(spark, data_dir).withColumn(
        "prediction", F.when(F.col("score") > threshold, F.lit(1.0)).otherwise(F.lit(0.0))
    )
    return _auc_from_predictions(scored)


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ROC points of cleaned-message length, one per distinct length."""
    return roc_points(_scored_by_length(spark, data_dir)).withColumn("threshold", F.col("threshold").cast("long"))


def approx_auc_binned(spark: SparkSession, data_dir: str, max_bins: int = 1000) -> DataFrame:
    """ROC area of cleaned-message length over at most ``max_bins`` quantile bins."""
    return _approx_auc_binned(_scored_by_length(spark, data_dir), max_bins=max_bins)


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    target: str = DEFAULT_TARGET,
    seed: int = 42,
    fraction: float = 0.9,
    out_dir: str | None = None,
) -> DataFrame:
    """Per-class 90/10 split by hash of (file_name, line_no) and seed; writes both sides."""
    posts = labelled_posts(spark, data_dir, target)
    split = posts.select(*POST_KEY, "label", is_train(POST_KEY, seed, fraction).alias("is_train"))
    written = write_output(split, spark, "holdout_split", out_dir, partition_by=["is_train"])
    require_both_classes(written.filter(F.col("is_train")), what="training set")
    return written.select(*POST_KEY, "label", "is_train")


def cv_fold_assignment(spark: SparkSession, data_dir: str, seed: int = 42, k: int = 3) -> DataFrame:
    """Fold 0..k-1 per post by hash of (file_name, line_no) and seed."""
    posts = labelled_posts(spark, data_dir, TUNING_TARGET)
    return posts.select(*POST_KEY, "label", fold_of(POST_KEY, seed, k).alias("fold"))


def with_link_category(spark: SparkSession, data_dir: str, records: DataFrame) -> DataFrame:
    """Add ``link_category``: the category of the forum section that the record's link lies in, or null.

    A link's section is the longest one that its path starts with.
    """
    section = F.concat(F.lit("/"), F.coalesce("section", F.lit("")), F.lit("/")).alias("key")
    sections = read_table(spark, data_dir, "crawl_seeds").select(section, F.col("category").alias("value"))
    return with_longest_key(records, url_path(F.col("link")), path_prefixes, sections, "link_category")


def category_link_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose link points into a different forum section than their file's category."""
    recs = topic_records(spark, data_dir).select("file_name", "line_no", "category", "link")
    out = with_link_category(spark, data_dir, recs)
    return out.filter(~F.col("category").eqNullSafe(F.col("link_category"))).select(
        "file_name", "line_no", "category", "link_category"
    )


def approx_top_terms(
    spark: SparkSession, data_dir: str, max_rows: int = 50, min_share: float = 0.002, max_tracked: int = 10000
) -> DataFrame:
    """Heavy-hitter message tokens with estimated counts, from one bounded-memory sketch per task.

    With 10,000 tracked tokens an estimate is off by less than 1/2000 of all tokens, so a token with an
    estimated share of ``min_share`` has a true share of at least 0.0015.
    """
    sketch = F.expr(f"approx_top_k(token, {max_rows}, {max_tracked})").alias("top")
    found = _tokens(spark, data_dir).agg(sketch, F.count("token").alias("n")).select("n", F.inline("top"))
    return found.filter(F.col("count") >= F.col("n") * F.lit(min_share)).select(
        F.col("item").alias("token"), F.col("count").cast("long").alias("est")
    )
