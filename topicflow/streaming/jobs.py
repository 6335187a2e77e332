"""Streaming versions of the ingest, dedup, scoring and counting jobs.

Every job reads its table as a file stream with a fixed schema, keeps its progress in a
checkpoint folder and runs with ``availableNow`` (process what has arrived, then stop).
Running a job again with the same checkpoint resumes where it stopped:

- append jobs write to a file sink, whose commit log makes every batch land exactly once;
- counting jobs keep one small state row per (hour, key) and rewrite their result table
  from the complete state in each batch, which is idempotent if a batch is replayed.

Late rows are never dropped, in whatever order files arrive: the counts are kept in
complete mode, and the dedup step remembers the id of every message it has seen.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.text import clean_text, tags_of_title
from topicflow.functions.urls import strip_fragment
from topicflow.operators import crawl as ops
from topicflow.operators.posts import DEFAULT_TARGET
from topicflow.session import fresh_path, is_folder
from topicflow.sources.tables import SCHEMAS, table_path


def read_stream(
    spark: SparkSession, data_dir: str, table: str, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream with the fixed schema of ``table``.

    ``source`` is a folder that receives the table's Parquet files as they arrive; when
    absent, the stream reads the table in ``data_dir``, a single file or a folder of part files.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source:
        return reader.parquet(source)
    if is_folder(spark, table_path(data_dir, table)):
        return reader.parquet(table_path(data_dir, table))
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)


def run_append(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append ``stream`` to Parquet files at ``out_path`` exactly once; stop when caught up."""
    q = (
        stream.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def run_complete(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Keep the complete aggregation state; after each batch rewrite ``out_path`` from it."""

    def rewrite(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    q = (
        stream.writeStream.foreachBatch(rewrite)
        .option("checkpointLocation", checkpoint)
        .outputMode("complete")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def ingest_items(pages: DataFrame) -> DataFrame:
    """Stored fetches -> one item per successful topic fetch with an opening-post date."""
    ok = pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull()).filter(ops.is_topic_url(F.col("url")))
    items = ops.extract_items(
        ok.select("fetch_id", strip_fragment(F.col("url")).alias("link"), "fetched_at", "html")
    )
    return items.filter(F.col("has_date")).select("fetch_id", "link", "fetched_at", "title", "date", "message")


def dedup_messages(messages: DataFrame, remember: str | None = None) -> DataFrame:
    """One row per msg_id; no message is ever too late and lost.

    The state is one id per message, kept for ever, so the result is exact. With ``remember`` (such as "30 days") an id
    is forgotten that long after its message was read, which bounds the state by the messages of that time; a
    copy that is redelivered later still appears once more. The time is that of reading, not of sending
    or arrival, so it never runs backwards, whatever order the files come in.
    """
    if remember is None:
        return messages.dropDuplicates(["msg_id"])
    read = messages.withColumn("_read_at", F.current_timestamp()).withWatermark("_read_at", remember)
    return read.dropDuplicatesWithinWatermark(["msg_id"]).drop("_read_at")


def keyword_mentions(messages: DataFrame, target: str = DEFAULT_TARGET, late_after: str = "2 hours") -> DataFrame:
    """Per UTC hour of sent_at: on-time and late messages, and on-time ones whose title tags hold ``target``."""
    tags = tags_of_title(clean_text(F.coalesce(F.col("title"), F.lit(""))))
    w = F.window("sent_at", "1 hour")
    late = F.col("received_at") >= F.col("w.end") + F.expr(f"INTERVAL {late_after}")
    flagged = dedup_messages(messages).select(w.alias("w"), "received_at", tags.alias("tags"))
    return flagged.groupBy("w").agg(
        F.count_if(~late).alias("on_time"),
        F.count_if(late).alias("late"),
        F.count_if(~late & F.col("tags").contains(F.lit(target))).alias("keyword"),
    ).select(F.col("w.start").alias("window_start"), "on_time", "late", "keyword")


def fetch_status_counts(pages: DataFrame, late_after: str = "1 hour") -> DataFrame:
    """Per UTC hour of fetched_at and HTTP status: on-time and late stored rows."""
    w = F.window("fetched_at", "1 hour")
    late = F.col("ingested_at") >= F.col("w.end") + F.expr(f"INTERVAL {late_after}")
    flagged = pages.select(w.alias("w"), "http_status", "ingested_at")
    return flagged.groupBy("w", "http_status").agg(
        F.count_if(~late).alias("on_time"), F.count_if(late).alias("late")
    ).select(F.col("w.start").alias("window_start"), "http_status", "on_time", "late")


def score_messages(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Deduplicated messages scored on title + " " + message: class probabilities and prediction."""
    from topicflow.plans.training import classify_messages

    return classify_messages(model, dedup_messages(messages), id_col="msg_id")


def _paths(spark: SparkSession, name: str, out_dir: str | None, checkpoint_dir: str | None) -> tuple[str, str]:
    base = fresh_path(spark, name)
    return out_dir or base + "/out", checkpoint_dir or base + "/checkpoint"


def ingest_pages_stream(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    out_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Continuous crawl ingest: stored fetches as a stream, one item appended per qualifying fetch."""
    out, chk = _paths(spark, "ingest_pages", out_dir, checkpoint_dir)
    pages = read_stream(spark, data_dir, "fetched_pages", source, max_files_per_trigger)
    run_append(ingest_items(pages), out, chk)
    return spark.read.parquet(out)


def dedup_messages_stream(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    out_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    remember: str | None = None,
) -> DataFrame:
    """Incoming messages with redelivered copies dropped, appended exactly once; ``remember`` as in ``dedup_messages``."""
    out, chk = _paths(spark, "dedup_messages", out_dir, checkpoint_dir)
    msgs = read_stream(spark, data_dir, "incoming_messages", source, max_files_per_trigger)
    run_append(dedup_messages(msgs, remember), out, chk)
    return spark.read.parquet(out).select("msg_id", "sent_at", "received_at", "title", "message", "date")


def keyword_mentions_stream(
    spark: SparkSession,
    data_dir: str,
    target: str = DEFAULT_TARGET,
    source: str | None = None,
    out_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly message counts with keyword mentions, late arrivals counted apart."""
    out, chk = _paths(spark, "keyword_mentions", out_dir, checkpoint_dir)
    msgs = read_stream(spark, data_dir, "incoming_messages", source, max_files_per_trigger)
    run_complete(keyword_mentions(msgs, target), out, chk)
    return spark.read.parquet(out)


def fetch_status_counts_stream(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    out_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly fetch counts by HTTP status, late stored rows counted apart."""
    out, chk = _paths(spark, "fetch_status_counts", out_dir, checkpoint_dir)
    pages = read_stream(spark, data_dir, "fetched_pages", source, max_files_per_trigger)
    run_complete(fetch_status_counts(pages), out, chk)
    return spark.read.parquet(out)


def score_messages_stream(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    source: str | None = None,
    out_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Incoming messages scored once per msg_id with the saved tuned model."""
    from topicflow.plans.training import tuned

    model, _info = tuned(spark, data_dir, seed)
    out, chk = _paths(spark, "score_messages", out_dir, checkpoint_dir)
    msgs = read_stream(spark, data_dir, "incoming_messages", source, max_files_per_trigger)
    run_append(score_messages(msgs, model), out, chk)
    return spark.read.parquet(out)
