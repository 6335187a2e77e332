"""Training, evaluation and scoring jobs of the topic classifier."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField, StructType

from topicflow.functions.text import compose_text
from topicflow.operators import model as ml
from topicflow.operators.metrics import auc_from_scores, balanced_auc, confusion_counts
from topicflow.operators.model_store import load_or_fit
from topicflow.operators.posts import DEFAULT_TARGET, TUNING_TARGET
from topicflow.operators.split import fold_of, is_train, require_both_classes
from topicflow.plans.topic_files import POST_KEY, labelled_posts
from topicflow.session import fresh_path, write_output, write_table
from topicflow.sources.tables import read_table, table_path

HOLDOUT_COLUMNS = ["n_train", "n_test", "tp", "fp", "tn", "fn", "auc_pred", "auc_score"]


def split_posts(posts: DataFrame, keys: list[str], seed: int = 42) -> DataFrame:
    """Labelled posts with ``is_train`` (hash of key and seed, 90% per class) and the model input text."""
    return ml.as_text(posts.withColumn("is_train", is_train(keys, seed)), "message")


def holdout_model(
    spark: SparkSession, posts: Callable[[], DataFrame], name: str, inputs: list[str], params: dict
) -> tuple[PipelineModel, dict, str]:
    """The fixed-parameter model trained on the training side of ``posts()``, which a saved model makes needless."""

    def fit():
        train = posts().filter(F.col("is_train"))
        p = ml.FIXED_PARAMS | params
        return ml.fit_text_classifier(train, p["num_features"], p["reg_param"], p["max_iter"]), {"kind": "holdout"}

    return load_or_fit(spark, name, inputs, params, fit)


def holdout_metrics(posts: DataFrame, model: PipelineModel) -> DataFrame:
    """One row: split sizes, hold-out confusion counts, ROC area of predictions and of scores."""
    test = ml.score(model, posts.filter(~F.col("is_train")).select("label", ml.TEXT)).persist()
    try:
        counts = test.agg(*confusion_counts(test)).first()
        auc_score = auc_from_scores(test.select("label", F.col("p_positive").alias("score"))).first()["auc"]
    finally:
        test.unpersist()
    sizes = posts.agg(F.count_if(F.col("is_train")).alias("n_train"), F.count_if(~F.col("is_train")).alias("n_test"))
    return sizes.select(
        "n_train",
        "n_test",
        F.lit(counts["tp"]).cast("long").alias("tp"),
        F.lit(counts["fp"]).cast("long").alias("fp"),
        F.lit(counts["tn"]).cast("long").alias("tn"),
        F.lit(counts["fn"]).cast("long").alias("fn"),
    ).select("*", balanced_auc().alias("auc_pred"), F.lit(auc_score).cast("double").alias("auc_score"))


def _split_table(spark: SparkSession, data_dir: str, seed: int, target: str) -> DataFrame:
    # The split posts are written once and read back, so the class check, the fit and
    # the evaluation scan a Parquet table instead of parsing the topic files again.
    split = split_posts(labelled_posts(spark, data_dir, target), POST_KEY, seed)
    return write_table(split, fresh_path(spark, "split_posts"))


def fixed_model(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    target: str = DEFAULT_TARGET,
    posts: DataFrame | None = None,
    **params,
) -> PipelineModel:
    """The fixed hold-out model of a data folder; topic files are parsed only if it is not saved yet.

    ``posts`` are the split posts, if the caller has them already.
    """
    inputs = [table_path(data_dir, "topic_lines")]
    params = {"target": target, "seed": seed, **ml.FIXED_PARAMS, **params}
    table = (lambda: _split_table(spark, data_dir, seed, target)) if posts is None else (lambda: posts)
    return holdout_model(spark, table, "holdout", inputs, params)[0]


def _fixed(
    spark: SparkSession, data_dir: str, seed: int = 42, target: str = DEFAULT_TARGET, **params
) -> tuple[DataFrame, PipelineModel]:
    posts = _split_table(spark, data_dir, seed, target)
    return posts, fixed_model(spark, data_dir, seed, target, posts, **params)


def train_holdout_classifier(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    target: str = DEFAULT_TARGET,
    num_features: int = ml.FIXED_PARAMS["num_features"],
    reg_param: float = ml.FIXED_PARAMS["reg_param"],
    max_iter: int = ml.FIXED_PARAMS["max_iter"],
) -> DataFrame:
    """Classifier of posts about ``target``: train on 90% of labelled posts, report hold-out counts and ROC areas."""
    posts, model = _fixed(
        spark, data_dir, seed, target, num_features=num_features, reg_param=reg_param, max_iter=max_iter
    )
    return holdout_metrics(posts, model)


def holdout_predictions(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The fixed model's probability and prediction for every hold-out post."""
    posts, model = _fixed(spark, data_dir, seed)
    test = posts.filter(~F.col("is_train")).select(*POST_KEY, "label", ml.TEXT)
    return ml.score(model, test).select(*POST_KEY, "label", "p_positive", "prediction")


def score_corpus_batch(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Every labelled post scored by the fixed model: margin, class probabilities, prediction."""
    posts, model = _fixed(spark, data_dir, seed)
    scored = ml.score(model, posts.select(*POST_KEY, "label", ml.TEXT)).select(
        *POST_KEY, "label", "margin", "p_negative", "p_positive", "prediction"
    )
    return write_output(scored, spark, "corpus_scores", out_dir)


def confusion_by_category(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Hold-out confusion counts of the fixed model per forum category."""
    posts, model = _fixed(spark, data_dir, seed)
    test = posts.filter(~F.col("is_train")).select("category", "label", ml.TEXT)
    scored = ml.score(model, test)
    return scored.groupBy("category").agg(*confusion_counts(scored))


def classify_messages(
    model: PipelineModel, messages: DataFrame, id_col: str = "id", clean: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Score new messages on title + " " + message (uncleaned by default): class probabilities and prediction.

    ``keep`` names extra input columns carried into the result.
    """
    from topicflow.functions.text import clean_text

    title = clean_text(F.col("title")) if clean else F.col("title")
    message = clean_text(F.col("message")) if clean else F.col("message")
    text = messages.withColumn(ml.TEXT, compose_text(title, message, " "))
    return ml.score(model, text).select(id_col, *keep, "p_negative", "p_positive", "prediction")


# Tuning ---------------------------------------------------------------------------------

TUNING_ROW = StructType(
    [
        StructField("num_features", IntegerType()),
        StructField("reg_param", DoubleType()),
        StructField("mean_auc", DoubleType()),
        StructField("is_best", BooleanType()),
    ]
)


def tuned(spark: SparkSession, data_dir: str, seed: int = 42, parallelism: int | None = None):
    """(PipelineModel, info) of the cross-validated model over all labelled posts (tuning keyword).

    ``parallelism`` fits run at once (default: the session's parallelism, at most 8, so
    the cached fold data is held at most 8 times).
    """
    if parallelism is None:
        parallelism = max(1, min(8, spark.sparkContext.defaultParallelism))
    inputs = [table_path(data_dir, "topic_lines")]
    params = {"target": TUNING_TARGET, "seed": seed, "grid": [ml.GRID_FEATURES, ml.GRID_PENALTIES], "iter": ml.TUNING_MAX_ITER}

    def fit():
        posts = ml.as_text(labelled_posts(spark, data_dir, TUNING_TARGET), "message").withColumn(
            "fold", fold_of(POST_KEY, seed, 3)
        )
        posts = write_table(posts.select(ml.TEXT, "label", "fold"), fresh_path(spark, "tuning_posts"))
        require_both_classes(posts, what="tuning set")
        rows, model, best = ml.cross_validate(posts, parallelism=parallelism)
        scored = ml.score(model, posts.select("label", ml.TEXT))
        train_auc = auc_from_scores(scored.select("label", F.col("margin").alias("score"))).first()["auc"]
        info = {
            "rows": json.dumps(rows),
            "num_features": best[0],
            "reg_param": best[1],
            "mean_auc": best[2],
            "train_auc": train_auc,
        }
        return model, info

    model, info, _path = load_or_fit(spark, "tuned", inputs, params, fit)
    return model, info


def tune_topic_classifier(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Mean 3-fold ROC area of every candidate of the 5 x 4 grid; the best refit is saved."""
    _model, info = tuned(spark, data_dir, seed)
    rows = [tuple(r) for r in json.loads(info["rows"])]
    return spark.createDataFrame(rows, TUNING_ROW)


def fit_best_model(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Parameters and mean ROC area of the best candidate, and the refitted model's ROC area on all posts."""
    _model, info = tuned(spark, data_dir, seed)
    row = [(int(info["num_features"]), float(info["reg_param"]), float(info["mean_auc"]), info["train_auc"])]
    schema = "num_features int, reg_param double, mean_auc double, train_auc double"
    return spark.createDataFrame(row, schema)


def new_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming messages, one row per msg_id (redelivered copies are identical rows)."""
    return read_table(spark, data_dir, "incoming_messages").dropDuplicates(["msg_id"])


def score_new_messages(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Batch-score incoming messages with the tuned model, written as a table."""
    model, _info = tuned(spark, data_dir, seed)
    scored = classify_messages(model, new_messages(spark, data_dir), id_col="msg_id")
    return write_output(scored, spark, "message_scores", out_dir)


def score_drift_by_month(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Monthly (UTC) mean topic probability and predicted on-topic share of incoming messages."""
    model, _info = tuned(spark, data_dir, seed)
    msgs = new_messages(spark, data_dir).select("msg_id", "title", "message", "sent_at")
    joined = classify_messages(model, msgs, id_col="msg_id", keep=("sent_at",))
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("sent_at")) / F.lit(86400000000)).cast("int"))
    return joined.groupBy(F.date_format(day, "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("p_positive").alias("mean_p"),
        F.avg(F.col("prediction")).alias("predicted_share"),
    )


def holdout_roc_curve(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """ROC points of the fixed model's positive-class probability on the hold-out posts.

    One row per distinct probability t: the shares of positive and negative hold-out
    posts scoring at least t, for choosing a threshold other than 0.5. The trapezoid area
    under the points equals the hold-out ``auc_score``.
    """
    from topicflow.operators.metrics import roc_points

    posts, model = _fixed(spark, data_dir, seed)
    test = ml.score(model, posts.filter(~F.col("is_train")).select("label", ml.TEXT))
    return roc_points(test.select("label", F.col("p_positive").alias("score")))


def tuned_model_top_terms(spark: SparkSession, data_dir: str, seed: int = 42, n: int = 20) -> DataFrame:
    """Message tokens with the largest positive and negative weights in the tuned model.

    Each distinct token of the tuning posts (the model's own tokenisation) is scored as a
    one-word text; its margin minus the intercept is the coefficient of the hashed bucket
    it falls in, so tokens sharing a bucket share a weight. One row per (direction, rank):
    direction 'positive' ranks by weight descending, 'negative' ascending; ties by token.
    """
    from topicflow.operators.ranking import top_k_per_group

    model, _info = tuned(spark, data_dir, seed)
    intercept = float(model.stages[-1].intercept)
    posts = ml.as_text(labelled_posts(spark, data_dir, TUNING_TARGET), "message")
    words = ml.tokenizer().transform(posts.select(ml.TEXT)).select(F.explode("words").alias("token"))
    vocab = words.filter(F.col("token") != "").groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    weights = ml.score(model, vocab.withColumn(ml.TEXT, F.col("token"))).select(
        "token", "occurrences", (F.col("margin") - F.lit(intercept)).alias("weight")
    )
    signed = weights.select(
        "token", "occurrences", "weight", F.explode(F.array(F.lit("positive"), F.lit("negative"))).alias("direction")
    ).withColumn("_key", F.when(F.col("direction") == "positive", -F.col("weight")).otherwise(F.col("weight")))
    ranked = top_k_per_group(signed, ["direction"], [F.asc("_key"), F.asc("token")], n)
    return ranked.select("direction", "rank", "token", "weight", "occurrences")
