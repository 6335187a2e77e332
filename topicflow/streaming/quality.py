"""Follow a model's quality while judgements of its messages stream in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.functions.text import compose_text
from topicflow.operators import model as ml
from topicflow.session import fresh_path, write_table
from topicflow.streaming.jobs import read_stream, run_complete

# Scores are counted in bins of a thousandth.
BINS = 1000


def binned_judgements(judgements: DataFrame, scores: DataFrame) -> DataFrame:
    """(day, bin, p, n): judgements by UTC day of labelled_at and score bin, p of them on topic and n not.

    ``scores`` has msg_id, once each, and p_positive. A day has at most 1,001 rows, however many judgements it has, and
    the counts of any batches add up.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("labelled_at") / 86_400_000_000).cast("int"))
    judged = judgements.filter("on_topic is not null").join(scores, "msg_id")
    return judged.groupBy(day.alias("day"), F.floor(F.col("p_positive") * BINS).cast("int").alias("bin")).agg(
        F.count_if("on_topic").alias("p"), F.count_if(~F.col("on_topic")).alias("n")
    )


def _wins(p: str, n: str, name: str) -> Column:
    """Pairs that a bin's positives win on their day: all those with negatives in lower bins, and half of those in their own."""
    below = F.sum(n).over(Window.partitionBy("day").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)) - F.col(n)
    return (F.col(p) * (below + F.col(n) / 2.0)).alias(name)


def daily_areas(bins: DataFrame) -> DataFrame:
    """(day, on_topic, off_topic, auc_day, auc_to_date) from binned judgements.

    The ROC areas are off by at most half the share of (positive, negative) pairs that lie in one bin, whose
    scores differ by less than a thousandth. They are null where a label or the scores are missing.
    """
    days = bins.groupBy("day").agg(F.sum("p").alias("on_topic"), F.sum("n").alias("off_topic"))
    every = days.select("day", F.explode(F.sequence(F.lit(0), F.lit(BINS))).alias("bin")).join(bins, ["day", "bin"], "left").fillna(0)
    so_far = Window.partitionBy("bin").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    every = every.withColumns({"p_all": F.sum("p").over(so_far), "n_all": F.sum("n").over(so_far)})
    wins = every.select("day", "p", "n", "p_all", "n_all", _wins("p", "n", "wins"), _wins("p_all", "n_all", "wins_all"))
    sums = wins.groupBy("day").agg(*[F.sum(c).alias(c) for c in wins.columns[1:]])
    area = lambda wins, p, n: F.when((F.col(p) > 0) & (F.col(n) > 0), F.col(wins) / F.col(p) / F.col(n)).cast("double")
    sums = sums.select("day", area("wins", "p", "n").alias("auc_day"), area("wins_all", "p_all", "n_all").alias("auc_to_date"))
    return days.join(sums, "day")


def monitor_model_quality_stream(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    source: str | None = None,
    out_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The fixed model's quality day by day and to date, from moderators' judgements read as a stream.

    Each judgement counts once, whatever the batches and restarts. Messages are scored once, before the stream
    starts. If the model can't be fitted, as its posts lack a label, judgements are counted without areas.
    """
    from topicflow.plans.training import fixed_model, new_messages

    texts = new_messages(spark, data_dir).select("msg_id", compose_text("title", "message", "").alias(ml.TEXT))
    try:
        scores = ml.score(fixed_model(spark, data_dir, seed), texts).select("msg_id", "p_positive")
    except ValueError:
        scores = texts.select("msg_id", F.lit(None).cast("double").alias("p_positive"))
    scores = write_table(scores, fresh_path(spark, "message_scores"))
    base = fresh_path(spark, "model_quality")
    out = out_dir or base + "/bins"
    judgements = read_stream(spark, data_dir, "message_labels", source, max_files_per_trigger)
    run_complete(binned_judgements(judgements, scores), out, checkpoint_dir or base + "/checkpoint")
    return daily_areas(spark.read.schema("day date, bin int, p long, n long").parquet(out))
