"""Typed readers for the corpus tables.

Every table is read with a fixed schema, so a job never infers types from the data and
Parquet column pruning and filter pushdown apply from the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CRAWL_SEEDS = StructType(
    [
        StructField("seed_id", LongType()),
        StructField("category", StringType()),
        StructField("section", StringType()),
        StructField("seed_url", StringType()),
        StructField("allowed_domain", StringType()),
        StructField("last_page", IntegerType()),
    ]
)

FETCHED_PAGES = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("ingested_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("content_type", StringType()),
        StructField("crawl_run", IntegerType()),
        StructField("html", StringType()),
    ]
)

SCRAPED_ITEMS = StructType(
    [
        StructField("item_seq", LongType()),
        StructField("crawl_run", IntegerType()),
        StructField("scraped_at", TimestampType()),
        StructField("link", StringType()),
        StructField("title", ArrayType(StringType())),
        StructField("date", StringType()),
        StructField("message", ArrayType(StringType())),
    ]
)

TOPIC_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("value", StringType()),
    ]
)

INCOMING_MESSAGES = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("sent_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("title", StringType()),
        StructField("message", StringType()),
        StructField("date", StringType()),
    ]
)

MESSAGE_LABELS = StructType(
    [
        StructField("label_id", LongType()),
        StructField("msg_id", LongType()),
        StructField("labelled_at", TimestampType()),
        StructField("on_topic", BooleanType()),
    ]
)

SCHEMAS = {
    "crawl_seeds": CRAWL_SEEDS,
    "fetched_pages": FETCHED_PAGES,
    "scraped_items": SCRAPED_ITEMS,
    "topic_lines": TOPIC_LINES,
    "incoming_messages": INCOMING_MESSAGES,
    "message_labels": MESSAGE_LABELS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
