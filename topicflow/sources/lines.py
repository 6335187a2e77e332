"""Read text files as numbered lines: (file_path, file_name, line_no, value).

Spark's text source splits large files into blocks and reads them in parallel. Inside a
block the rows keep file order, so a row's index within its block comes from
``monotonically_increasing_id`` minus the block's first id, and the block's offset in the
file is the number of lines in the earlier blocks of that file. The per-block table has
one row per block, so its running sum is small, and the lines themselves never shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )
    blocks = raw.groupBy("file_path", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = raw.join(blocks.select("file_path", "_block", "_first", "_before"), ["file_path", "_block"])
    line_no = F.col("_row") - F.col("_first") + F.col("_before") + F.lit(1)
    return joined.select("file_path", "file_name", line_no.cast("long").alias("line_no"), "value")
