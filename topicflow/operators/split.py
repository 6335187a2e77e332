"""Repeatable train/hold-out splits and cross-validation folds.

A row's side is decided by a hash of the seed and the row's key, never by a random
number generator, so it does not change with partitioning, row order or the other rows,
and a retried task gives the same answer. Within each class the hash acts as an
independent Bernoulli draw, which is what a per-class sample without replacement does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10000


def key_bucket(keys: list[str], seed: int, salt: str = "split") -> Column:
    """A bucket in 0..9999 from the seed and the key columns."""
    parts = [F.lit(str(seed)), F.lit(salt)] + [F.col(k).cast("string") for k in keys]
    return F.pmod(F.xxhash64(*parts), F.lit(BUCKETS))


def is_train(keys: list[str], seed: int = 42, fraction: float = 0.9) -> Column:
    """True for about ``fraction`` of the rows, chosen by key and seed."""
    return key_bucket(keys, seed, "split") < F.lit(int(round(fraction * BUCKETS)))


def stratified_sample(df: DataFrame, keys: list[str], fractions: dict[float, float], seed: int = 42) -> DataFrame:
    """Rows kept with a per-label fraction, repeatably (the hash form of ``sampleBy``)."""
    cond = None
    for value, fraction in fractions.items():
        c = (F.col("label") == F.lit(value)) & is_train(keys, seed, fraction)
        cond = c if cond is None else (cond | c)
    return df.filter(cond if cond is not None else F.lit(False))


def holdout_complement(df: DataFrame, train: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``train`` (an anti-join)."""
    return df.join(train.select(*keys), keys, "left_anti")


def fold_of(keys: list[str], seed: int = 42, k: int = 3) -> Column:
    """Fold number in 0..k-1 from the key and seed."""
    return F.pmod(F.xxhash64(F.lit(str(seed)), F.lit("fold"), *[F.col(c).cast("string") for c in keys]), F.lit(k)).cast(
        "int"
    )


def require_both_classes(df: DataFrame, label: str = "label", what: str = "training set") -> None:
    """Raise ValueError when ``df`` lacks positives or negatives (a fit would be meaningless)."""
    row = df.agg(
        F.count_if(F.col(label) == 1.0).alias("pos"), F.count_if(F.col(label) == 0.0).alias("neg")
    ).first()
    if not row["pos"] or not row["neg"]:
        raise ValueError(f"{what} needs both classes; found {row['pos']} positive and {row['neg']} negative rows")
