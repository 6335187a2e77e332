"""XML item feeds: ``<items>`` with one ``<item>`` per scraped topic page.

An item's list fields (title and message text nodes) are written as one ``<value>``
child per node, the collector's export format. Spark's XML source writes and reads the
feed in parallel; reading keeps surrounding spaces (``ignoreSurroundingSpaces=false``)
and a fixed schema, so no value is trimmed or retyped. An empty list is written as an
empty element, which reads back as null and is restored to [].
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

_VALUES = StructType([StructField("value", ArrayType(StringType()))])

FEED_ITEM = StructType(
    [
        StructField("item_seq", LongType()),
        StructField("date", StringType()),
        StructField("message", _VALUES),
        StructField("link", StringType()),
        StructField("title", _VALUES),
    ]
)

LIST_FIELDS = ("title", "message")


def write_item_feed(items: DataFrame, path: str, with_seq: bool = True, mode: str = "errorifexists") -> None:
    """Write items as XML feed files (one document per output file, UTF-8, with declaration)."""
    cols = []
    if with_seq:
        cols.append(F.col("item_seq"))
    cols += [
        F.col("date"),
        F.struct(F.col("message").alias("value")).alias("message"),
        F.col("link"),
        F.struct(F.col("title").alias("value")).alias("title"),
    ]
    (
        items.select(*cols)
        .write.mode(mode)
        .format("xml")
        .option("rootTag", "items")
        .option("rowTag", "item")
        .option("encoding", "UTF-8")
        .save(path)
    )


def read_item_feed(spark: SparkSession, path: str, with_position: bool = False, mode: str = "FAILFAST") -> DataFrame:
    """Items of the XML feed files under ``path``: item_seq (when present), link, title, date, message.

    ``mode`` is the XML source's parse mode: FAILFAST stops at a malformed item,
    PERMISSIVE gives it null fields and DROPMALFORMED leaves it out.

    With ``with_position`` the columns ``file_path``, ``_block`` and ``_row`` give each
    item's place in its file (block start and a within-block increasing number).
    """
    df = (
        spark.read.format("xml")
        .option("rowTag", "item")
        .option("ignoreSurroundingSpaces", "false")
        .option("mode", mode)
        .schema(FEED_ITEM)
        .load(path)
    )
    cols = [
        F.col("item_seq"),
        F.col("link"),
        F.coalesce(F.col("title.value"), F.array().cast("array<string>")).alias("title"),
        F.col("date"),
        F.coalesce(F.col("message.value"), F.array().cast("array<string>")).alias("message"),
    ]
    if with_position:
        cols += [
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
        ]
    return df.select(*cols)
