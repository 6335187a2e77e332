"""Shards of near-equal bytes whose documents are alike in their metadata, by a k-d tree over the documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicflow.operators.sequence import running_sum
from topicflow.session import fresh_path, write_table


def kd_shards(docs: DataFrame, key_cols: list[str], size: Column, dimensions: list[Column], shards: int = 16) -> DataFrame:
    """(key columns, size, shard, slot): every row in one of ``shards`` shards of near-equal total size.

    ``dimensions`` are numbers that describe a row (null: -1). A tree node holds the rows of several
    shards and is cut along the dimension that is widest in it, relative to its width over all rows.
    The cut is at the weighted median (or, for an odd number of shards, the weighted third, ...), found
    by a running sum of sizes over range partitions, so no task sees a whole node. Rows that are alike
    in the dimension are cut by their key, so one value that many rows share does not unbalance the
    shards. slot numbers the rows of a shard from 0 without gaps. With fewer rows than shards some
    shards stay empty. Repeated rows are placed one by one.
    """
    spark, n = docs.sparkSession, len(dimensions)
    dims = [f"_dim{i}" for i in range(n)]
    rows = docs.select(
        *key_cols, size.cast("long").alias("_size"), F.lit(0).alias("_first"), F.lit(shards).alias("_shards"),
        F.xxhash64(*key_cols).alias("_tie"), F.monotonically_increasing_id().alias("_row"),
        *[F.coalesce(d.cast("double"), F.lit(-1.0)).alias(name) for d, name in zip(dimensions, dims)],
    )
    rows = write_table(rows, fresh_path(spark, "shard-rows"))
    spans = rows.agg(*[(F.max(d) - F.min(d)).alias(d) for d in dims]).first()
    for _ in range(max(1, (shards - 1).bit_length())):
        # One row per tree node, so at most one per shard: small enough to broadcast and to order in one task.
        width = [(F.max(d) - F.min(d)) / F.lit(max(spans[d] or 0.0, 1e-300)) for d in dims]
        nodes = rows.groupBy("_first", "_shards").agg(
            F.sum("_size").alias("_total"), F.count("*").alias("_count"), F.array(*width).alias("_width")
        )
        before = Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
        nodes = nodes.select(
            "_first", (F.array_position("_width", F.array_max("_width")) - 1).alias("_axis"),
            F.floor((F.col("_shards") + 1) / 2).cast("int").alias("_low_shards"), "_total",
            F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_size_before"),
            F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_rows_before"),
        )
        placed = rows.join(F.broadcast(nodes), "_first")
        along = F.coalesce(*[F.when(F.col("_axis") == i, F.col(d)) for i, d in enumerate(dims)])
        placed = placed.withColumns({"_along": along, "_one": F.lit(1).cast("long")})
        placed = running_sum(placed, ["_first", "_along", "_tie", "_row"], ["_size", "_one"])
        middle = F.col("cum__size") - F.col("_size") / 2 - F.col("_size_before")
        high = (F.col("_shards") > 1) & (middle * F.col("_shards") > F.col("_total") * F.col("_low_shards"))
        rows = placed.select(
            *key_cols, "_size", "_tie", "_row", *dims, "cum__one",
            F.when(high, F.col("_first") + F.col("_low_shards")).otherwise(F.col("_first")).alias("_first"),
            F.when(high, F.col("_shards") - F.col("_low_shards")).when(F.col("_shards") > 1, F.col("_low_shards")).otherwise(1).alias("_shards"),
        )
        rows = write_table(rows, fresh_path(spark, "shard-rows"))
    # The last running sum numbered the rows node by node, so each shard holds one run of numbers.
    starts = rows.groupBy("_first").agg(F.min("cum__one").alias("_start"))
    out = rows.join(F.broadcast(starts), "_first")
    return out.select(*key_cols, F.col("_size").alias("size"), F.col("_first").alias("shard"), (F.col("cum__one") - F.col("_start")).alias("slot"))
