"""Jobs over the collector's items: normalisation, validation, upserts, stable ids, feeds and topic files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from topicflow.functions.dates import posted_date
from topicflow.functions.urls import strip_fragment, url_host
from topicflow.operators import runs
from topicflow.operators.lookup import host_suffixes, with_longest_key
from topicflow.operators.normalize import DEFAULT_CATEGORY, items_to_topics
from topicflow.operators.posts import DEFAULT_TARGET, prepare_posts
from topicflow.operators.sequence import assign_ids
from topicflow.operators.split import holdout_complement, stratified_sample
from topicflow.session import fresh_path, write_output, write_table
from topicflow.sources import feeds, topic_lines, topic_xml
from topicflow.sources.lines import read_numbered_lines
from topicflow.sources.tables import read_table


def normalize_item_feed(
    spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY, out_dir: str | None = None
) -> DataFrame:
    """Flat topic records (empty id, corpus category), one per item, written as a table."""
    topics = items_to_topics(read_table(spark, data_dir, "scraped_items"), category)
    return write_output(topics, spark, "normalized_topics", out_dir)


def label_scraped_items(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET, out_dir: str | None = None
) -> DataFrame:
    """Items normalised, cleaned, tagged and labelled without going through topic files."""
    topics = items_to_topics(read_table(spark, data_dir, "scraped_items"))
    posts = prepare_posts(topics, target).select("item_seq", "link", "title", "message", "tags", "date", "label")
    return write_output(posts, spark, "labelled_items", out_dir)


def sample_training_topics(
    spark: SparkSession,
    data_dir: str,
    target: str = DEFAULT_TARGET,
    fractions: tuple[tuple[float, float], ...] = ((0.0, 0.9), (1.0, 0.9)),
    seed: int = 42,
    train_dir: str | None = None,
    holdout_dir: str | None = None,
) -> DataFrame:
    """Training items sampled per label, and all items whose topic no training item has.

    ``fractions`` pairs each label with its training share. An item's draw is a hash of its item_seq and
    the seed. Other versions of a training topic are on neither side, so no topic is on both. Both
    sides are written as tables.
    """
    posts = label_scraped_items(spark, data_dir, target)
    items = posts.select("item_seq", strip_fragment(F.col("link")).alias("topic"), "label")
    train = stratified_sample(items, ["item_seq"], dict(fractions), seed)
    train = write_output(train, spark, "training_topics", train_dir)
    holdout = write_output(holdout_complement(items, train, ["topic"]), spark, "holdout_topics", holdout_dir)
    sides = train.withColumn("is_train", F.lit(True)).unionByName(holdout.withColumn("is_train", F.lit(False)))
    return sides.select("item_seq", "topic", "label", "is_train")


HOST_PARTS = 64  # nearly all links lead to one host


def with_allowed_domain(spark: SparkSession, data_dir: str, df: DataFrame, host: F.Column) -> DataFrame:
    """Add ``allowed_domain``: the seeds' domain that the host is or lies below, or null."""
    domains = read_table(spark, data_dir, "crawl_seeds").select(F.lower("allowed_domain").alias("key"))
    return with_longest_key(df, F.lower(host), host_suffixes, domains.withColumn("value", F.col("key")), "allowed_domain", HOST_PARTS)


def _validation_rules() -> list[tuple[str, F.Column]]:
    has_text = lambda c: F.coalesce(
        F.exists(F.coalesce(F.col(c), F.array()), lambda x: F.coalesce(x, F.lit("")).rlike("[^ \\t\\n\\x0B\\f\\r]")),
        F.lit(False),
    )
    return [
        ("empty_title", ~has_text("title")),
        ("empty_message", ~has_text("message")),
        ("bad_date", posted_date(F.col("date")).isNull()),
        ("date_suffix", ~F.coalesce(F.col("date"), F.lit("")).rlike("(^|[^ ])  \\z")),
        ("fragment", F.col("link").contains("#")),
        ("off_domain", F.col("allowed_domain").isNull()),
    ]


def validate_item_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Items breaking at least one feed rule, with the broken rule names in rule order.

    The items are written as one table partitioned by outcome: ``outcome=quarantine`` holds the failing
    items with their violations and ``outcome=passed`` the items that go on to normalisation. Each
    partition is written by itself, as one write of both would sort whole items in memory. Returns the
    quarantined (item_seq, link, violations).
    """
    items = with_allowed_domain(spark, data_dir, read_table(spark, data_dir, "scraped_items"), url_host(F.col("link")))
    rules = _validation_rules()
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()
    )
    checked = items.withColumn("violations", broken).drop("allowed_domain")
    path = out_dir or fresh_path(spark, "validated_items")
    write_table(checked.filter(F.size("violations") == 0), f"{path}/outcome=passed")
    return write_table(checked.filter(F.size("violations") > 0), f"{path}/outcome=quarantine").select("item_seq", "link", "violations")


MERGED_TOPIC = StructType(
    [
        StructField("link", StringType()),
        StructField("item_seq", LongType()),
        StructField("crawl_run", IntegerType()),
        StructField("scraped_at", TimestampType()),
        StructField("title", ArrayType(StringType())),
        StructField("date", StringType()),
        StructField("message", ArrayType(StringType())),
        StructField("versions", LongType()),
    ]
)

TOPIC_ID = StructType(
    [StructField("link", StringType()), StructField("id", LongType()), StructField("first_run", IntegerType())]
)


def merge_rescraped_items(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Topic table keyed by fragment-free link holding each topic's newest scraped version."""
    items = read_table(spark, data_dir, "scraped_items")
    table_dir = table_dir or fresh_path(spark, "topic_table")
    state = runs.apply_runs(spark, runs.crawl_runs(items), runs.by_link(items), table_dir, runs.upsert_step, MERGED_TOPIC)
    return state.select("link", "item_seq", "crawl_run", "title", "date", "message", "versions")


def number_new_topics_incremental(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Stable topic ids across crawl runs: new links get ids after the largest existing id."""
    items = read_table(spark, data_dir, "scraped_items")
    table_dir = table_dir or fresh_path(spark, "topic_ids")
    return runs.apply_runs(spark, runs.crawl_runs(items), runs.by_link(items), table_dir, runs.stable_ids_step, TOPIC_ID)


def item_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics scraped more than once: item count, distinct messages, first and last run."""
    items = read_table(spark, data_dir, "scraped_items")
    keyed = items.select(
        strip_fragment(F.col("link")).alias("link"),
        F.coalesce(F.array_join("message", ""), F.lit("")).alias("msg"),
        "crawl_run",
    )
    out = keyed.groupBy("link").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("msg").alias("n_messages"),
        F.min("crawl_run").alias("first_run"),
        F.max("crawl_run").alias("last_run"),
    )
    return out.filter(F.col("n_items") >= 2).withColumn("changed", F.col("n_messages") > 1)


def write_item_feed_xml(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export every item as an XML feed and return the feed files parsed back."""
    path = out_dir or fresh_path(spark, "item_feed")
    feeds.write_item_feed(read_table(spark, data_dir, "scraped_items"), path)
    return feeds.read_item_feed(spark, path).select("item_seq", "link", "title", "date", "message")


def export_topic_file(
    spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY, out_dir: str | None = None
) -> DataFrame:
    """Number normalised items by item_seq, write them as line-per-record topic files, load them back."""
    topics = items_to_topics(read_table(spark, data_dir, "scraped_items"), category)
    numbered = assign_ids(topics.drop("id"), ["item_seq"], id_col="id")
    path = out_dir or fresh_path(spark, "topic_files")
    topic_xml.write_topic_documents(numbered, path, category)
    lines = read_numbered_lines(spark, path).select(F.col("file_path").alias("file_name"), "line_no", "value")
    loaded = topic_lines.load_topic_file(lines)
    return loaded.select("id", "date", "message", "link", "title", "category")


# DuckDB SQL over the scraped_items table stating what normalize_item_feed returns.
NORMALIZED_ITEMS_SQL = r"""
SELECT item_seq,
       '' AS id,
       translate(replace(regexp_replace(replace(date, '"', ''), '  $', ''), chr(13) || chr(10), chr(10)),
                 chr(9) || chr(13) || chr(10), '   ') AS date,
       translate(replace(replace(array_to_string(message, ''), '"', ''), chr(13) || chr(10), chr(10)),
                 chr(9) || chr(13) || chr(10), '   ') AS message,
       translate(replace(replace(link, '"', ''), chr(13) || chr(10), chr(10)),
                 chr(9) || chr(13) || chr(10), '   ') AS link,
       translate(replace(replace(array_to_string(title, ''), '"', ''), chr(13) || chr(10), chr(10)),
                 chr(9) || chr(13) || chr(10), '   ') AS title,
       'foodHealth' AS category
FROM scraped_items
"""

# DuckDB SQL stating what label_scraped_items returns (keyword "Alimentation").
LABELLED_ITEMS_SQL = r"""
WITH norm AS (
  SELECT item_seq,
         translate(replace(regexp_replace(replace(date, '"', ''), '  $', ''), chr(13) || chr(10), chr(10)),
                   chr(9) || chr(13) || chr(10), '   ') AS date,
         translate(replace(replace(array_to_string(message, ''), '"', ''), chr(13) || chr(10), chr(10)),
                   chr(9) || chr(13) || chr(10), '   ') AS message,
         translate(replace(replace(link, '"', ''), chr(13) || chr(10), chr(10)),
                   chr(9) || chr(13) || chr(10), '   ') AS link,
         translate(replace(replace(array_to_string(title, ''), '"', ''), chr(13) || chr(10), chr(10)),
                   chr(9) || chr(13) || chr(10), '   ') AS title
  FROM scraped_items
), clean AS (
  SELECT item_seq, link, date,
         regexp_replace(regexp_replace(title, '<[^ \t\n\x0B\f\r]+>', ' ', 'g'), '[ \n]+', ' ', 'g') AS title,
         regexp_replace(regexp_replace(message, '<[^ \t\n\x0B\f\r]+>', ' ', 'g'), '[ \n]+', ' ', 'g') AS message
  FROM norm
), tagged AS (
  SELECT *, regexp_replace('<' || replace(title, ' ', '><') || '>', '<[a-zA-Z0-9]{1,2}>', '', 'g') AS tags
  FROM clean
)
SELECT item_seq, link, title, message, tags, date,
       CASE WHEN contains(tags, 'Alimentation') THEN 1.0 ELSE 0.0 END AS label
FROM tagged
"""

# DuckDB SQL stating what item_edit_history returns.
ITEM_EDIT_HISTORY_SQL = r"""
SELECT split_part(link, '#', 1) AS link,
       count(*) AS n_items,
       count(DISTINCT array_to_string(message, '')) AS n_messages,
       min(crawl_run) AS first_run,
       max(crawl_run) AS last_run,
       count(DISTINCT array_to_string(message, '')) > 1 AS changed
FROM scraped_items
GROUP BY 1
HAVING count(*) >= 2
"""

# DuckDB SQL stating the final state of merge_rescraped_items.
NEWEST_ITEM_PER_LINK_SQL = r"""
SELECT link, item_seq, crawl_run, title, date, message, versions
FROM (
  SELECT split_part(link, '#', 1) AS link, item_seq, crawl_run, title, date, message,
         count(*) OVER (PARTITION BY split_part(link, '#', 1)) AS versions,
         row_number() OVER (PARTITION BY split_part(link, '#', 1)
                            ORDER BY crawl_run DESC, scraped_at DESC, item_seq DESC) AS rn
  FROM scraped_items
)
WHERE rn = 1
"""


def duplicate_opening_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic links that share an identical, non-blank cleaned opening post with another link.

    Copies of one post under several links leak between training and hold-out sets.
    One row per (digest, link): ``digest`` is the SHA-256 of the cleaned message and
    ``n_links`` the number of distinct fragment-free links holding it. Counting is a
    partial aggregation, so a message copied very often does not gather in one task.
    """
    from topicflow.functions.text import clean_text, is_blank

    topics = items_to_topics(read_table(spark, data_dir, "scraped_items"))
    posts = topics.select(
        strip_fragment(F.col("link")).alias("link"), clean_text(F.col("message")).alias("message")
    ).filter(~is_blank(F.col("message")))
    pairs = posts.select(F.sha2(F.col("message"), 256).alias("digest"), "link").distinct()
    counts = pairs.groupBy("digest").agg(F.count(F.lit(1)).alias("n_links")).filter(F.col("n_links") > 1)
    return pairs.join(counts, "digest").select("digest", "link", "n_links")
