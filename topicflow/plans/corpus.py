"""End-to-end jobs: stored pages to a numbered topic corpus, and on to a trained classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.urls import strip_fragment
from topicflow.operators import model as ml
from topicflow.operators.crawl import extract_items, is_topic_url
from topicflow.operators.html import DEFAULT_LAYOUT, Layout
from topicflow.operators.normalize import DEFAULT_CATEGORY, flat_date, flat_text, items_to_topics
from topicflow.operators.posts import DEFAULT_TARGET, prepare_posts
from topicflow.operators.runs import PARTS, apply_runs, corpus_step, crawl_runs
from topicflow.operators.sequence import assign_ids
from topicflow.plans.crawl import crawl_items
from topicflow.plans.training import holdout_metrics, holdout_model, split_posts
from topicflow.session import fresh_path, write_output, write_table
from topicflow.sources import topic_xml
from topicflow.sources.tables import read_table, table_path

CORPUS_COLUMNS = ["id", "date", "message", "link", "title", "category"]


def topic_corpus(spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Crawled items normalised and numbered 1..N in ascending link order."""
    items = crawl_items(spark, data_dir).withColumn("item_seq", F.lit(None).cast("long"))
    topics = items_to_topics(items, category).drop("id", "item_seq")
    return assign_ids(topics, ["link"], id_col="id").select(*CORPUS_COLUMNS)


def build_topic_corpus(
    spark: SparkSession,
    data_dir: str,
    category: str = DEFAULT_CATEGORY,
    table_dir: str | None = None,
    xml_dir: str | None = None,
) -> DataFrame:
    """Crawl, normalise and number topics; write them as a table partitioned by category and as topic XML files."""
    corpus = write_output(topic_corpus(spark, data_dir, category), spark, "topic_corpus", table_dir, partition_by=["category"])
    topic_xml.write_topic_documents(corpus, xml_dir or fresh_path(spark, "topic_corpus_xml"), category)
    return corpus.select(*CORPUS_COLUMNS)


CORPUS_TOPIC = "id long, link string, title string, message string, date string, first_run int, deleted boolean"


def run_changes(pages: DataFrame, run: int, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """(link, last_status, item) of each URL fetched in a run: its last fetch's status, and its newest item or null."""
    shown = F.when((F.col("http_status") == 200) & is_topic_url(F.col("url")), F.col("html")).alias("html")
    fetches = pages.filter(F.col("crawl_run") == run)
    fetches = fetches.select(strip_fragment(F.col("url")).alias("link"), "fetched_at", "fetch_id", "http_status", shown)
    order = F.struct("fetched_at", "fetch_id")
    item = F.struct(flat_text(F.col("title")).alias("title"), flat_text(F.col("message")).alias("message"), flat_date(F.col("date")).alias("date"))
    return extract_items(fetches, layout).groupBy("link").agg(
        F.max_by("http_status", order).alias("last_status"), F.max_by(item, F.when(F.col("has_date"), order)).alias("item")
    )


def update_corpus_by_run(
    spark: SparkSession, data_dir: str, table_dir: str | None = None, layout: Layout = DEFAULT_LAYOUT, parts: int = PARTS
) -> DataFrame:
    """The topic corpus after all crawl runs: new topics get lasting ids, changed ones are replaced, lost ones marked as deleted.

    Given the same ``table_dir`` again, the job applies only the runs that are new, and each of them parses its own
    pages and rewrites only the parts of the table that hold their links.
    """
    pages = read_table(spark, data_dir, "fetched_pages")
    changes = lambda run: write_table(run_changes(pages, run, layout), fresh_path(spark, "run_changes"))
    return apply_runs(spark, crawl_runs(pages), changes, table_dir or fresh_path(spark, "corpus"), corpus_step, CORPUS_TOPIC, parts)


def pages_to_holdout_metrics(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET, seed: int = 42, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Stored pages -> corpus -> labelled posts -> fixed model -> hold-out counts and ROC areas."""
    corpus = write_output(topic_corpus(spark, data_dir, category), spark, "topic_corpus", partition_by=["category"])
    posts = prepare_posts(corpus, target)
    posts = write_table(posts, fresh_path(spark, "labelled_corpus"))
    split = split_posts(posts, ["id"], seed).persist()
    inputs = [table_path(data_dir, "crawl_seeds"), table_path(data_dir, "fetched_pages")]
    params = {"target": target, "seed": seed, "category": category, **ml.FIXED_PARAMS}
    model, _info, _path = holdout_model(spark, lambda: split, "pages_holdout", inputs, params)
    try:
        return holdout_metrics(split, model)
    finally:
        split.unpersist()
