"""Ordered running sums and gap-free numbering without a single-task window.

A global ``row_number()`` or running ``sum()`` over an unpartitioned window moves every
row into one task. Instead the rows are range-partitioned on the order key (Spark samples
the key to pick balanced boundaries, so a hot file or score value is split over several
partitions), each partition computes its local running sum, and the per-partition totals,
one row per partition, become offsets. That offsets table is bounded by the number of
partitions, so broadcasting it is safe at any data size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicflow.session import reliable_checkpoint

_PART = "_range_part"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def _columns(order_by: list[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def _ranged(
    df: DataFrame, order: list[Column], num_partitions: int | None, mark: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``df`` range-partitioned by ``order``, with the columns that ``mark`` adds to each partition, checkpointed."""
    # Range partitioning samples its input in a job of its own before the shuffle; the
    # input is kept for that one reuse and released once the ranged rows are saved.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return reliable_checkpoint(mark(source.repartitionByRange(_partitions(df, num_partitions), *order)))
    finally:
        source.unpersist()


def _offsets(ranged: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """(_PART, _offset_<name>...): each total over all partitions before this one."""
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    per_part = ranged.groupBy(_PART).agg(*[total.alias(f"_total_{name}") for name, total in totals.items()])
    return per_part.select(
        _PART, *[F.coalesce(F.sum(f"_total_{name}").over(before), F.lit(0)).alias(f"_offset_{name}") for name in totals]
    )


def running_sum(
    df: DataFrame,
    order_by: list[Column | str],
    value_cols: list[str],
    prefix: str = "cum_",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over all rows up to and including this one in ``order_by``.

    ``order_by`` must be a total order on the rows (a unique key), so the result does not
    depend on partitioning. The range-partitioned rows are checkpointed, so the partition
    each row belongs to is fixed for both the local sums and the offsets.
    """
    order = _columns(order_by)
    ranged = _ranged(df, order, num_partitions, lambda rows: rows.withColumn(_PART, F.spark_partition_id()))
    local_window = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged
    for v in value_cols:
        local = local.withColumn(f"_local_{v}", F.sum(F.col(v)).over(local_window))
    offsets = _offsets(ranged, {v: F.sum(v) for v in value_cols})
    out = local.join(F.broadcast(offsets), _PART, "inner")
    for v in value_cols:
        out = out.withColumn(prefix + v, F.col(f"_local_{v}") + F.col(f"_offset_{v}"))
    return out.drop(_PART, *[f"_local_{v}" for v in value_cols], *[f"_offset_{v}" for v in value_cols])


def assign_ids(
    df: DataFrame,
    order_by: list[Column | str],
    eligible: Column | None = None,
    id_col: str = "id",
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_by`` order with no gaps.

    Rows where ``eligible`` is not true keep a null id and use no number: they are sorted behind
    all others. So a row's number is its place in its range partition plus the rows of the
    partitions before, and whole rows are shuffled once. The numbering is the same for any
    partitioning of the input, because it depends only on the order key.
    """
    skipped = F.lit(False) if eligible is None else ~F.coalesce(eligible, F.lit(False))
    order = [F.col("_skipped"), *_columns(order_by)]
    # The upper bits of the built-in id hold the partition, the lower 33 the place in it.
    ranged = _ranged(
        df.withColumn("_skipped", skipped),
        order,
        num_partitions,
        lambda rows: rows.sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()),
    ).withColumn(_PART, F.shiftright("_place", 33))
    placed = ranged.join(F.broadcast(_offsets(ranged, {"rows": F.count("*")})), _PART)
    number = F.col("_offset_rows") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + F.lit(start)
    numbered = placed.withColumn(id_col, F.when(~F.col("_skipped"), number).cast("long"))
    return numbered.drop(_PART, "_place", "_skipped", "_offset_rows")
