"""Run-by-run maintenance of tables keyed by link, of which each crawl run rewrites only the parts it touches.

Such a table lies in parts by a hash of its links. A run reads the parts that hold its links, writes their new
state to a folder of its own, and then commits an index of which folder holds each part. So a job that was stopped has
changed nothing that readers see and goes on at the first missing run, and applying a run again does nothing. The runs
and the parts are few, so their lists lie on the driver; every step over rows is a distributed job.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from topicflow.functions.urls import strip_fragment
from topicflow.operators.sequence import assign_ids
from topicflow.session import file_names, path_committed

PARTS = 16

# (state of the touched parts, the run's rows, the run, the largest id so far) -> the parts' new state
Step = Callable[[DataFrame, DataFrame, int, int], DataFrame]


def crawl_runs(rows: DataFrame) -> list[int]:
    """The distinct crawl runs, ascending."""
    return [r[0] for r in rows.select("crawl_run").distinct().orderBy("crawl_run").collect() if r[0] is not None]


def _indexes(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """{run: folder of its index} of all committed runs."""
    folders = [f"{table_dir}/index/{name}" for name in file_names(spark, f"{table_dir}/index")]
    return {int(re.search(r"run=(-?\d+)-\w+$", path)[1]): path for path in folders if path_committed(spark, path)}


def _read(spark: SparkSession, schema, folders: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def apply_runs(
    spark: SparkSession, runs: list[int], rows_of: Callable[[int], DataFrame], table_dir: str, step: Step, schema, parts: int = PARTS
) -> DataFrame:
    """Apply the rows of each run, which have a column link, to the table in ``table_dir``; returns the table.

    Runs that are applied already are skipped. A new run that precedes one of them is refused, as the ids given
    since could not stay. ``parts`` should make a part some hundred MB; a table keeps the number it began with only if it
    is always given the same.
    """
    table_dir = table_dir.rstrip("/")
    done = _indexes(spark, table_dir)
    index = {r["part"]: r for r in spark.read.parquet(done[max(done)]).collect()} if done else {}
    part = F.pmod(F.xxhash64("link"), F.lit(parts)).cast("int").alias("part")
    for run in (r for r in runs if r not in done):
        if done and run < max(done):
            raise ValueError(f"run {run} comes after run {max(done)}, which is applied already")
        rows = rows_of(run)
        touched = [r[0] for r in rows.select(part).distinct().collect()]
        state = _read(spark, schema, [index[p]["folder"] for p in touched if p in index])
        top = max((r["top"] for r in index.values() if r["top"] is not None), default=0)
        folder = f"{table_dir}/data/run={run}-{uuid.uuid4().hex}"
        step(state, rows, run, top).select("*", part).repartition("part").write.partitionBy("part").parquet(folder)
        written = spark.read.schema(StructType([*state.schema, StructField("part", IntegerType())])).parquet(folder)
        tops = written.groupBy("part").agg((F.max("id") if "id" in state.columns else F.lit(None)).cast("long").alias("top"))
        index |= {r["part"]: {"part": r["part"], "folder": f"{folder}/part={r['part']}", "top": r["top"]} for r in tops.collect()}
        done[run] = f"{table_dir}/index/run={run}-{uuid.uuid4().hex}"
        entries = [(r["part"], r["folder"], r["top"]) for r in index.values()]
        spark.createDataFrame(entries, "part int, folder string, top long").coalesce(1).write.parquet(done[run])
    return _read(spark, schema, [r["folder"] for r in index.values()])


def upsert_step(state: DataFrame, run_items: DataFrame, run: int, top: int) -> DataFrame:
    """Merge one run's items into the topic table keyed by fragment-free link.

    Per key the newest version wins: greatest crawl_run, then scraped_at, then item_seq.
    ``versions`` adds up the rows seen for the key. The aggregation is partial on the map
    side, so a topic scraped very often is reduced before the shuffle.
    """
    version = ["item_seq", "crawl_run", "scraped_at", "title", "date", "message"]
    merged = state.unionByName(run_items.select("link", *version, F.lit(1).cast("long").alias("versions")))
    newest = F.max_by(F.struct(*version), F.struct("crawl_run", "scraped_at", "item_seq"))
    merged = merged.groupBy("link").agg(newest.alias("v"), F.sum("versions").alias("versions"))
    return merged.select("link", "v.*", "versions")


def stable_ids_step(state: DataFrame, run_items: DataFrame, run: int, top: int) -> DataFrame:
    """Give links first seen in this run consecutive ids after ``top``, ordered by their smallest item_seq within the run."""
    keys = run_items.groupBy("link").agg(F.min("item_seq").alias("first_seq")).join(state.select("link"), "link", "left_anti")
    numbered = assign_ids(keys, ["first_seq", "link"], start=top + 1)
    return state.unionByName(numbered.select("link", "id", F.lit(run).cast("int").alias("first_run")))


def corpus_step(state: DataFrame, fetched: DataFrame, run: int, top: int) -> DataFrame:
    """Bring the topic corpus up to date with one run's (link, last_status, item): add, replace and mark as deleted.

    New links with an item get consecutive ids after ``top``, in order of the links. A topic whose last fetch
    found nothing (404) is deleted but keeps its id and its last content, and comes back if a later fetch finds it.
    """
    deleted = F.col("last_status") == 404
    text = ["title", "message", "date"]
    known = state.join(fetched, "link", "left").withColumns(
        {c: F.when(F.col("item").isNotNull(), F.col("item")[c]).otherwise(F.col(c)) for c in text} | {"deleted": F.coalesce(deleted, "deleted")}
    )
    new = assign_ids(fetched.where("item is not null").join(state.select("link"), "link", "left_anti"), ["link"], start=top + 1)
    new = new.select("id", "link", *[F.col("item")[c].alias(c) for c in text], F.lit(run).cast("int").alias("first_run"), deleted.alias("deleted"))
    return known.select(state.columns).unionByName(new)


def by_link(rows: DataFrame) -> Callable[[int], DataFrame]:
    """The rows of a run, with fragment-free links."""
    return lambda run: rows.filter(F.col("crawl_run") == run).withColumn("link", strip_fragment(F.col("link")))
