"""Find the longest key of a table that a host ends with or a path starts with, by equality joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def host_suffixes(host: Column) -> Column:
    """The host and each domain above it: ``a.b.c`` gives ``a.b.c``, ``b.c`` and ``c``."""
    parts = F.split(host, "\\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def path_prefixes(path: Column) -> Column:
    """The path up to each of its slashes: ``/a/b`` gives ``/`` and ``/a/``."""
    parts = F.split(path, "/")
    return F.when(
        F.size(parts) > 1,
        F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))),
    )


def with_longest_key(df: DataFrame, text: Column, candidates, table: DataFrame, out: str, spread: int = 1) -> DataFrame:
    """Add ``out``: the value of the longest key of ``table`` (key, value) among ``candidates(text)``, or null.

    Of equal keys the smallest value counts, null first. Each different text is looked up once, so a
    text that many rows share is not joined row by row; any number of keys will do. Where a few texts
    have most rows, such as hosts, the rows of each are dealt over ``spread`` parts, so that no task gets them all.
    """
    rows = df.withColumn("_looked_up", text)
    texts = rows.select("_looked_up").where("_looked_up is not null").distinct()
    found = texts.select("_looked_up", F.explode(candidates(F.col("_looked_up"))).alias("key")).join(table, "key")
    best = F.min_by("value", F.struct(-F.length("key"), F.coalesce("value", F.lit("")))).alias(out)
    found = found.groupBy("_looked_up").agg(best)
    if spread == 1:
        return rows.join(found, "_looked_up", "left").drop("_looked_up")
    rows = rows.withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.lit(spread)).cast("int"))
    found = found.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return rows.join(found, ["_looked_up", "_part"], "left").drop("_looked_up", "_part")
