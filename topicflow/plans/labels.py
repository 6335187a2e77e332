"""Jobs that fit or judge many topic models over one table of hashed terms."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.dates import posted_month
from topicflow.functions.text import compose_text, label_by_tag
from topicflow.operators import model as ml
from topicflow.operators.metrics import auc_by_group, balanced_auc, confusion_counts
from topicflow.operators.model_store import load_or_fit
from topicflow.operators.posts import DEFAULT_TARGET
from topicflow.operators.split import fold_of, is_train
from topicflow.plans.topic_files import POST_KEY, labelled_posts, with_link_category
from topicflow.plans.training import fixed_model, new_messages, tuned
from topicflow.session import fresh_path, write_output, write_table
from topicflow.sources.tables import read_table, table_path

TAGS = ("Alimentation", "régime", "recette", "code")
FITS_AT_ONCE = 4
COUNTS = ("tp", "fp", "tn", "fn")
FIT = {"predicted": "string", "p_section": "double", "p_predicted": "double"}


def _prediction(p: str = "p_positive") -> Column:
    return F.when(F.col(p) > 0.5, 1.0).when(F.col(p).isNotNull(), 0.0)


def judged(scored: DataFrame, group: str) -> DataFrame:
    """(group, tp, fp, tn, fn, auc_pred, auc_score) of rows with label and p_positive; all null where p_positive is."""
    scored = scored.withColumn("prediction", _prediction())
    counts = scored.filter("p_positive is not null").groupBy(group).agg(*confusion_counts(scored))
    areas = auc_by_group(scored.filter("p_positive is not null"), group, "p_positive").select(group, F.col("auc").alias("auc_score"))
    every = scored.select(group).distinct()
    return every.join(counts, group, "left").join(areas, group, "left").select(
        group, "tp", "fp", "tn", "fn", balanced_auc().alias("auc_pred"), "auc_score"
    )


def tag_new_messages(
    spark: SparkSession,
    data_dir: str,
    targets: tuple[str, ...] = TAGS,
    seed: int = 42,
    out_dir: str | None = None,
    metrics_dir: str | None = None,
    **params,
) -> DataFrame:
    """Probability of each new message to be about each keyword: (msg_id, target, p_positive, prediction).

    One classifier per keyword, the same as ``train_holdout_classifier`` fits for it, and saved under the same key. Posts are
    parsed, split and hashed once for all keywords, and each post or message is scored by all models in one
    pass. Hold-out counts and ROC areas per keyword are written as a table, and so are the scores. A keyword
    that no training post has, or that all have, gives null scores. ``params`` may hold num_features, reg_param and max_iter.
    """
    params = {**ml.FIXED_PARAMS, **params}
    names = list(dict.fromkeys(targets))
    posts = ml.as_text(labelled_posts(spark, data_dir)).select("tags", ml.TEXT, is_train(POST_KEY, seed).alias("is_train"))
    posts = write_table(ml.hashed(posts, params["num_features"]).drop(ml.TEXT), fresh_path(spark, "hashed_posts"))
    train = posts.filter("is_train")
    sizes = train.agg(F.count("*").alias("all"), *[F.count_if(label_by_tag("tags", t) == 1.0).alias(f"_{k}") for k, t in enumerate(names)]).first()

    def fit(target: str) -> LogisticRegressionModel:
        labelled = train.select("features", label_by_tag("tags", target).alias("label"))
        fitted = lambda: ml.with_text_stages(ml.logistic(params["reg_param"], params["max_iter"]).fit(labelled))
        inputs = [table_path(data_dir, "topic_lines")]
        key = {"target": target, "seed": seed, **params}
        return load_or_fit(spark, "holdout", inputs, key, lambda: (fitted(), {"kind": "holdout"}))[0].stages[-1]

    fitting = [target for k, target in enumerate(names) if 0 < sizes[f"_{k}"] < sizes["all"]]
    models = dict.fromkeys(names) | dict(zip(fitting, ml.in_parallel([partial(fit, t) for t in fitting], FITS_AT_ONCE)))
    held_out = ml.score_each(posts.filter("not is_train").select("tags", "features"), models)
    held_out = held_out.withColumn("label", F.when(F.contains("tags", "model"), 1.0).otherwise(0.0))
    write_output(judged(held_out, "model").withColumnRenamed("model", "target"), spark, "tag_metrics", metrics_dir)
    messages = new_messages(spark, data_dir).select("msg_id", compose_text("title", "message", "").alias(ml.TEXT))
    scored = ml.score_each(ml.hashed(messages, params["num_features"]).select("msg_id", "features"), models)
    scored = scored.select("msg_id", F.col("model").alias("target"), "p_positive", _prediction().alias("prediction"))
    return write_output(scored, spark, "message_tags", out_dir)


def backtest_by_month(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET, **params) -> DataFrame:
    """How well a model trained on all earlier posts does on each month's: (month, n_train, n_test, positives, auc_score).

    Terms are hashed once, into a table partitioned by month; each fit reads the partitions of earlier months
    and scores its own, so later posts can't affect it. The first month has nothing to train on and no row; posts without
    a date take no part. A month whose training posts or own posts lack a label has a null area.
    """
    params = {**ml.FIXED_PARAMS, **params}
    posts = ml.as_text(labelled_posts(spark, data_dir, target)).select("label", ml.TEXT, posted_month("date").alias("month"))
    hashed = ml.hashed(posts.filter("month is not null"), params["num_features"]).drop(ml.TEXT)
    table = write_table(hashed, fresh_path(spark, "posts_by_month"), partition_by=["month"])
    months = table.groupBy("month").agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1.0).alias("positives")).orderBy("month").collect()

    def test(month: str) -> DataFrame:
        model = ml.logistic(params["reg_param"], params["max_iter"]).fit(table.filter(F.col("month") < month))
        return ml.score_each(table.filter(F.col("month") == month), {month: model}).select("month", "label", "p_positive")

    rows, tests, n_train, positives = [], [], 0, 0
    for row in months:
        if n_train:
            rows.append((row["month"], n_train, row["n"], row["positives"]))
        if 0 < positives < n_train:
            tests.append(partial(test, row["month"]))
        n_train, positives = n_train + row["n"], positives + row["positives"]
    out = spark.createDataFrame(rows, "month string, n_train long, n_test long, positives long")
    if not tests:
        return out.withColumn("auc_score", F.lit(None).cast("double"))
    scores = reduce(DataFrame.unionByName, ml.in_parallel(tests, FITS_AT_ONCE))
    areas = auc_by_group(scores, "month", "p_positive").select("month", F.col("auc").alias("auc_score"))
    return out.join(areas, "month", "left")


def judged_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(msg_id, title, message, label): new messages whose latest judgement by a moderator says whether they are on topic."""
    truth = read_table(spark, data_dir, "message_labels").groupBy("msg_id").agg(
        F.max_by(F.struct("on_topic"), F.struct("labelled_at", "label_id")).alias("last")
    )
    judged = truth.filter("last.on_topic is not null").select("msg_id", F.col("last.on_topic").cast("double").alias("label"))
    return new_messages(spark, data_dir).select("msg_id", "title", "message").join(judged, "msg_id")


def evaluate_on_labelled_messages(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The fixed and the tuned model judged on new messages that moderators labelled; one row each.

    The models are loaded if they are saved. One that can't be fitted, as its posts lack a label, has null counts.
    """
    messages = write_table(judged_messages(spark, data_dir), fresh_path(spark, "judged_messages"))
    size = messages.agg(F.count_if(F.col("label") == 1.0).alias("on"), F.count_if(F.col("label") == 0.0).alias("off")).first()
    rows, scored = [], []
    for name, separator, load in (("fixed", "", lambda: fixed_model(spark, data_dir, seed)), ("tuned", " ", lambda: tuned(spark, data_dir, seed)[0])):
        texts = messages.select("label", F.lit(name).alias("model"), compose_text("title", "message", separator).alias(ml.TEXT))
        try:
            scored.append(ml.score(load(), texts).select("model", "label", "p_positive"))
            rows.append((name, size["on"], size["off"], 0))
        except ValueError:
            rows.append((name, size["on"], size["off"], None))
    out = spark.createDataFrame(rows, "model string, on_topic long, off_topic long, none long")
    if not scored:
        scored = [messages.select(F.lit("fixed").alias("model"), "label", F.lit(None).cast("double").alias("p_positive"))]
    found = out.join(judged(reduce(DataFrame.unionByName, scored), "model"), "model", "left")
    counts = [F.coalesce(c, "none").alias(c) for c in ("tp", "fp", "tn", "fn")]
    return found.select("model", "on_topic", "off_topic", *counts, "auc_pred", "auc_score")


def retrain_with_moderator_labels(spark: SparkSession, data_dir: str, seed: int = 42, model_dir: str | None = None) -> DataFrame:
    """The current topic model against one that also learns from moderators' judgements; the better one is saved.

    The retrained model is judged in three folds, each scored by a fit without its messages. A model that can't be
    fitted, as its training data lack a label, has null counts. The greater ROC area wins; the current model wins ties.
    Posts and messages are hashed once for all fits.
    """
    width, keep = ml.FIXED_PARAMS["num_features"], ["label", "fold", "features"]
    messages = judged_messages(spark, data_dir).withColumn(ml.TEXT, compose_text("title", "message", ""))
    messages = write_table(ml.hashed(messages, width).select(fold_of(["msg_id"], seed).alias("fold"), "label", "features"), fresh_path(spark, "judged_messages"))
    posts = ml.as_text(labelled_posts(spark, data_dir)).filter(is_train(POST_KEY, seed)).withColumn("fold", F.lit(None).cast("int"))
    posts = write_table(ml.hashed(posts.select("label", "fold", ml.TEXT), width).select(*keep), fresh_path(spark, "hashed_posts"))
    every = posts.unionByName(messages)
    found = {(r["fold"], r["label"]): r["count"] for r in every.groupBy("fold", "label").count().collect()}
    folds = range(3)
    number = lambda label, without=None, of=(None, *folds): sum(found.get((f, label), 0) for f in of if f is None or f != without)

    def fit(without: int | None) -> LogisticRegressionModel:
        rows = every if without is None else every.filter(F.col("fold").isNull() | (F.col("fold") != without))
        return ml.logistic(ml.FIXED_PARAMS["reg_param"], ml.FIXED_PARAMS["max_iter"]).fit(rows.select("label", "features"))

    scored = []
    if number(0.0, of=(None,)) and number(1.0, of=(None,)):
        current = fixed_model(spark, data_dir, seed)
        scored.append(("current", ml.score_each(messages, {"current": current.stages[-1]})))
    if all(number(label, fold) for label in (0.0, 1.0) for fold in folds):
        fits = ml.in_parallel([partial(fit, fold) for fold in folds], FITS_AT_ONCE)
        parts = [ml.score_each(messages.filter(F.col("fold") == fold), {"retrained": model}) for fold, model in zip(folds, fits)]
        scored.append(("retrained", reduce(DataFrame.unionByName, parts)))
    fitted = dict(scored)
    rows = {name: {"model": name} | dict.fromkeys(COUNTS, 0 if name in fitted else None) | {"auc_score": None} for name in ("current", "retrained")}
    for r in judged(reduce(DataFrame.unionByName, fitted.values()), "model").collect() if fitted else []:
        rows[r["model"]] |= {c: r[c] for c in (*COUNTS, "auc_score")}
    area = lambda name: -1.0 if rows[name]["auc_score"] is None else rows[name]["auc_score"]
    chosen = "retrained" if area("retrained") > area("current") else "current"
    if chosen in fitted:
        model = current if chosen == "current" else ml.with_text_stages(fit(None))
        model.write().save(model_dir or fresh_path(spark, "chosen_model"))
    sizes = {"on_topic": number(1.0, of=folds), "off_topic": number(0.0, of=folds)}
    schema = "model string, on_topic long, off_topic long, tp long, fp long, tn long, fn long, auc_score double, chosen boolean"
    names = [part.split()[0] for part in schema.split(", ")]
    out = [row | sizes | {"chosen": name == chosen} for name, row in rows.items()]
    return spark.createDataFrame([tuple(row[c] for c in names) for row in out], schema)


def find_misplaced_topics(spark: SparkSession, data_dir: str, seed: int = 42, folds: int = 3, out_dir: str | None = None) -> DataFrame:
    """The forum section that each topic's text fits best, against the one its link lies in.

    Each post is scored by a multinomial model fitted on the other folds; all posts of a link share a fold, so no model
    has seen the topic. The result has one row per post with a known section; the topics predicted into another section
    are written as a table. All three predictions are null where a fit has fewer than two sections to tell apart.
    """
    posts = with_link_category(spark, data_dir, ml.as_text(labelled_posts(spark, data_dir))).filter("link_category is not null")
    posts = posts.select(*POST_KEY, "link", F.col("link_category").alias("section"), fold_of(["link"], seed, folds).alias("fold"), ml.TEXT)
    table = write_table(ml.hashed(posts, ml.FIXED_PARAMS["num_features"]).drop(ml.TEXT), fresh_path(spark, "posts_by_fold"), partition_by=["fold"])
    held = table.select("fold", "section").distinct().collect()  # one row per fold and forum section

    def predict(fold: int) -> DataFrame:
        names = sorted({r["section"] for r in held if r["fold"] != fold}, key=lambda name: name.encode())
        own = table.filter(F.col("fold") == fold)
        if len(names) < 2:
            return own.select(*POST_KEY, "link", "section", *[F.lit(None).cast(t).alias(c) for c, t in FIT.items()])
        known = F.array(*[F.lit(name) for name in names])
        train = table.filter(F.col("fold") != fold).select("features", (F.array_position(known, F.col("section")) - 1).cast("double").alias("label"))
        model = ml.logistic(ml.FIXED_PARAMS["reg_param"], ml.FIXED_PARAMS["max_iter"]).setFamily("multinomial").fit(train)
        scored = model.transform(own).withColumn("p", vector_to_array("probability"))
        best = F.array_max("p")
        own_p = F.coalesce(F.try_element_at("p", F.nullif(F.array_position(known, F.col("section")), F.lit(0)).cast("int")), F.lit(0.0))
        predicted = F.element_at(known, F.array_position("p", best).cast("int"))
        return scored.select(*POST_KEY, "link", "section", predicted.alias("predicted"), own_p.alias("p_section"), best.alias("p_predicted"))

    parts = ml.in_parallel([partial(predict, fold) for fold in range(folds)], FITS_AT_ONCE)
    found = write_table(reduce(DataFrame.unionByName, parts), fresh_path(spark, "section_predictions"))
    write_output(found.filter("predicted <> section"), spark, "misplaced_topics", out_dir)
    return found.select(*POST_KEY, "link", "section", "predicted", "p_section", "p_predicted")
