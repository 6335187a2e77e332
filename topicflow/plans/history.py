"""The history of every topic: what each showed and when, edits and deletions included."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.urls import strip_fragment
from topicflow.operators.crawl import extract_items, is_topic_url
from topicflow.operators.html import DEFAULT_LAYOUT, Layout
from topicflow.operators.sequence import assign_ids
from topicflow.session import fresh_path, write_output, write_table
from topicflow.sources.tables import read_table

CONTENT = ["title", "date", "message"]


def topic_states(pages: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """(link, fetched_at, fetch_id, shown, title, date, message) of each fetch that shows a topic live or deleted.

    ``shown`` is a digest of title, date and message, null if the topic is deleted (status 404). Errors,
    redirects and pages without an item tell nothing about a topic and are left out.
    """
    body = F.when(F.col("http_status") == 200, F.col("html")).alias("html")
    topics = pages.filter(is_topic_url(F.col("url")) & ((F.col("http_status") == 404) | body.isNotNull()))
    found = extract_items(topics.select(strip_fragment(F.col("url")).alias("link"), "fetched_at", "fetch_id", "http_status", body), layout)
    live = F.col("has_date")
    content = [F.when(live, F.col(c)).alias(c) for c in CONTENT]
    shown = F.when(live, F.sha2(F.to_json(F.struct(*CONTENT)), 256)).alias("shown")
    return found.filter(live | (F.col("http_status") == 404)).select("link", "fetched_at", "fetch_id", shown, *content)


def versions(states: DataFrame) -> DataFrame:
    """(link, version, valid_from, valid_to, fetches, fetch_id): the runs of equal ``shown`` in each link's fetches.

    ``fetch_id`` is the run's first fetch. All fetches are numbered in one order, and each meets the one before it by
    number, so the fetches of a pinned topic are spread over tasks like any others.
    """
    spark = states.sparkSession
    placed = assign_ids(states.select("link", "fetched_at", "fetch_id", "shown"), ["link", "fetched_at", "fetch_id"], id_col="place")
    before = placed.select((F.col("place") + 1).alias("place"), F.col("link").alias("_link"), F.col("shown").alias("_shown"))
    same = F.col("link").eqNullSafe(F.col("_link")) & F.col("shown").eqNullSafe(F.col("_shown"))
    first = placed.join(before, "place", "left").filter(~same).select("link", "fetched_at", "fetch_id", "place")
    first = write_table(assign_ids(first, ["place"], id_col="number"), fresh_path(spark, "version_starts"))
    next_ = first.select((F.col("number") - 1).alias("number"), F.col("link").alias("_link"), F.col("fetched_at").alias("_to"), F.col("place").alias("_end"))
    per_link = first.groupBy("link").agg(F.min("number").alias("_first"))
    followed = F.col("link") == F.col("_link")
    last = placed.agg(F.max("place")).first()[0] or 0
    return first.join(next_, "number", "left").join(per_link, "link").select(
        "link", (F.col("number") - F.col("_first") + 1).cast("int").alias("version"), F.col("fetched_at").alias("valid_from"),
        F.when(followed, F.col("_to")).alias("valid_to"), (F.coalesce("_end", F.lit(last + 1)) - F.col("place")).alias("fetches"), "fetch_id",
    )


def build_topic_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Every version of every topic with the period in which the crawl saw it, written as a table.

    A version lasts until the link's next one; the last has no end. A deleted topic is a version without content,
    and a topic that returns to earlier content gets a new version. ``topics_at`` gives the topics of a past moment.
    """
    states = write_table(topic_states(read_table(spark, data_dir, "fetched_pages"), layout), fresh_path(spark, "topic_states"))
    content = states.select("fetch_id", F.col("shown").isNull().alias("deleted"), *CONTENT)
    history = versions(states).join(content, "fetch_id")
    columns = ["link", "version", "valid_from", "valid_to", "deleted", *CONTENT, "fetches"]
    return write_output(history.select(*columns), spark, "topic_history", out_dir)


def topics_at(history: DataFrame, moment: datetime) -> DataFrame:
    """The topics that were live at a moment, as they were then: (link, version, title, date, message)."""
    valid = (F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))
    return history.filter(valid & ~F.col("deleted")).select("link", "version", *CONTENT)
