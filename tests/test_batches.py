"""Python workers get their rows in small batches, however many rows a partition has and however long their texts are."""

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from topicflow.operators.arrow_columns import append_columns
from topicflow.operators.crawl import page_links
from topicflow.session import BATCH_BYTES, BATCH_LIMIT


def test_batches_are_limited_in_bytes(spark):
    texts = spark.range(0, 3000, 1, 1).select("id", F.repeat(F.lit("x"), 10_000).alias("text"))
    size = StructType([StructField("chars", LongType())])
    sizes = append_columns(texts, ["text"], size, lambda batch: {"chars": [sum(map(len, batch))] * len(batch)}, drop=("text",))
    found = sizes.agg(F.max("chars"), F.count("*")).first()
    assert found[0] <= BATCH_BYTES + 10_000 and found[1] == 3000


def test_reading_links_limits_batches_and_keeps_a_limit_of_the_session(spark):
    before = spark.conf.get(BATCH_LIMIT, None)
    try:
        spark.conf.unset(BATCH_LIMIT)
        page_links(F.lit("http://forum.example/"), F.lit(""))
        assert spark.conf.get(BATCH_LIMIT) == str(BATCH_BYTES)
        spark.conf.set(BATCH_LIMIT, "1000000")
        page_links(F.lit("http://forum.example/"), F.lit(""))
        assert spark.conf.get(BATCH_LIMIT) == "1000000"
    finally:
        spark.conf.unset(BATCH_LIMIT) if before is None else spark.conf.set(BATCH_LIMIT, before)
