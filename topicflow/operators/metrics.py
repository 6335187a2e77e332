"""ROC evaluation of a score or of hard predictions against a 0/1 label.

The exact ROC works on one row per distinct score (a partial aggregation), then takes
running sums over the scores in order with the range-partitioned ``running_sum``, so no
step gathers the scores in one task.
"""

from __future__ import annotations

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicflow.operators.sequence import running_sum


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """One row: positives and negatives."""
    return df.agg(
        F.count_if(F.col(label) == 1.0).alias("positives"),
        F.count_if(F.col(label) == 0.0).alias("negatives"),
    )


def score_groups(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """(score, p, n): positives and negatives per distinct score."""
    return df.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1.0).alias("p"),
        F.count_if(F.col(label) == 0.0).alias("n"),
    )


def _with_totals(groups: DataFrame) -> DataFrame:
    """Score groups with inclusive running sums of p and n in ascending score, and the totals.

    The totals are one aggregated row, read back as two literals.
    """
    cum = running_sum(groups, ["score"], ["p", "n"])
    totals = cum.agg(F.sum("p").alias("tot_p"), F.sum("n").alias("tot_n")).first()
    return cum.withColumn("tot_p", F.lit(int(totals["tot_p"] or 0))).withColumn(
        "tot_n", F.lit(int(totals["tot_n"] or 0))
    )


def roc_points(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row per distinct score t: (threshold, tpr, fpr) with rates of score >= t.

    Empty when either class is empty.
    """
    g = _with_totals(score_groups(df, score, label))
    tpr = (F.col("tot_p") - F.col("cum_p") + F.col("p")) / F.col("tot_p")
    fpr = (F.col("tot_n") - F.col("cum_n") + F.col("n")) / F.col("tot_n")
    return g.filter((F.col("tot_p") > 0) & (F.col("tot_n") > 0)).select(
        F.col("score").alias("threshold"), tpr.alias("tpr"), fpr.alias("fpr")
    )


def auc_from_scores(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row (positives, negatives, auc): exact ROC area, ties counting half; null auc if a class is empty."""
    g = _with_totals(score_groups(df, score, label))
    below = F.col("cum_n") - F.col("n")
    wins = F.sum(F.col("p").cast("double") * (below + F.col("n") / 2.0))
    agg = g.agg(
        wins.alias("w"),
        F.coalesce(F.max("tot_p"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.max("tot_n"), F.lit(0)).cast("long").alias("negatives"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0), F.col("w") / (F.col("positives").cast("double") * F.col("negatives"))
    )
    return agg.select("positives", "negatives", auc.cast("double").alias("auc"))


def auc_by_group(df: DataFrame, group: str, score: str = "score", label: str = "label") -> DataFrame:
    """(group, positives, negatives, auc): the exact ROC area within each group, ties counting half; null if a class is empty.

    One running sum over all groups' distinct scores in order, so a group of any size is spread over tasks.
    """
    scores = df.groupBy(group, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1.0).alias("p"), F.count_if(F.col(label) == 0.0).alias("n")
    )
    before = F.col("cum_n") - F.col("n")
    found = running_sum(scores, [group, "score"], ["n"]).groupBy(group).agg(
        F.sum("p").alias("positives"), F.sum("n").alias("negatives"),
        # Negatives of earlier groups stand before each positive of this one; they are taken off again.
        (F.sum(F.col("p") * (before + F.col("n") / 2.0)) - F.min(before) * F.sum("p")).alias("wins"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("wins") / F.col("positives") / F.col("negatives"))
    return found.select(group, "positives", "negatives", auc.cast("double").alias("auc"))


def confusion_counts(df: DataFrame, prediction: str = "prediction", label: str = "label") -> list:
    return [
        F.count_if((F.col(prediction) == 1.0) & (F.col(label) == 1.0)).alias("tp"),
        F.count_if((F.col(prediction) == 1.0) & (F.col(label) == 0.0)).alias("fp"),
        F.count_if((F.col(prediction) == 0.0) & (F.col(label) == 0.0)).alias("tn"),
        F.count_if((F.col(prediction) == 0.0) & (F.col(label) == 1.0)).alias("fn"),
    ]


def balanced_auc(tp="tp", fp="fp", tn="tn", fn="fn"):
    """ROC area of hard predictions: (TPR + TNR) / 2, null when a class is empty."""
    pos = F.col(tp) + F.col(fn)
    neg = F.col(tn) + F.col(fp)
    return F.when((pos > 0) & (neg > 0), (F.col(tp) / pos + F.col(tn) / neg) / 2.0).cast("double")


def auc_from_predictions(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """One row (tp, fp, tn, fn, auc) from hard 0/1 predictions."""
    counts = df.agg(*confusion_counts(df, prediction, label))
    return counts.select("tp", "fp", "tn", "fn", balanced_auc().alias("auc"))


def approx_auc_binned(
    df: DataFrame, score: str = "score", label: str = "label", max_bins: int = 1000, relative_error: float = 1e-4
) -> DataFrame:
    """One row (auc): ROC area over at most ``max_bins`` score groups of near-equal size.

    Pairs in different groups are ordered exactly; pairs in one group count half, so the
    error is at most half the share of pairs that share a group. The per-group table has
    at most ``max_bins`` rows, so the final ordered sum runs on a bounded table.
    """
    # Two narrow columns, kept for the quantile pass and the binning pass.
    scored = df.select(F.col(score).cast("double").alias("_score"), F.col(label).alias("_label")).persist()
    disc = QuantileDiscretizer(
        numBuckets=max_bins, inputCol="_score", outputCol="_bin", relativeError=relative_error, handleInvalid="keep"
    )
    binned = disc.fit(scored).transform(scored)
    groups = binned.groupBy("_bin").agg(
        F.count_if(F.col("_label") == 1.0).alias("p"), F.count_if(F.col("_label") == 0.0).alias("n")
    )
    w = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    ordered = groups.withColumn("below", F.coalesce(F.sum("n").over(w), F.lit(0)))
    agg = ordered.agg(
        F.sum(F.col("p").cast("double") * (F.col("below") + F.col("n") / 2.0)).alias("w"),
        F.sum("p").alias("tot_p"),
        F.sum("n").alias("tot_n"),
    )
    auc = F.when((F.col("tot_p") > 0) & (F.col("tot_n") > 0), F.col("w") / (F.col("tot_p").cast("double") * F.col("tot_n")))
    value = agg.select(auc.cast("double").alias("auc")).first()["auc"]
    scored.unpersist()
    return df.sparkSession.createDataFrame([(value,)], "auc double")
