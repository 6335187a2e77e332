"""Top-k rows per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int) -> DataFrame:
    """Rows of ``df`` ranked 1..k within each group by ``order`` (a total order), with ``rank`` (int).

    Spark keeps k rows per group in each task before the shuffle, so a hot group is never sorted in one task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))
