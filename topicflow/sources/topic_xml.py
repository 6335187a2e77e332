"""Topic documents: ``<forum category="...">`` holding ``<topic id date message link title/>`` elements.

Writing uses Spark's XML sink with the attribute columns prefixed by ``_``: each topic
element is written on its own line and values are escaped (a line break inside a value
becomes a character reference), so every file is a line-per-record topic file that the
training load reads line by line. Reading whole documents uses the XML source with
``rowTag=topic``, so an element may span lines; the root's category is read from the
root element's start tag in the same files.
"""

from __future__ import annotations

from xml.sax.saxutils import quoteattr

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from topicflow.sources.topic_lines import decode_references

TOPIC_FIELDS = ("id", "date", "message", "link", "title")

TOPIC_ELEMENT = StructType([StructField("_" + f, StringType()) for f in TOPIC_FIELDS])


def write_topic_documents(topics: DataFrame, path: str, category: str, mode: str = "errorifexists") -> None:
    """Write topics as XML documents under the root ``<forum category=...>``, one element per line."""
    root = "forum category=" + quoteattr(category)
    (
        topics.select(*[F.col(f).cast("string").alias("_" + f) for f in TOPIC_FIELDS])
        .write.mode(mode)
        .format("xml")
        .option("rootTag", root)
        .option("rowTag", "topic")
        .option("attributePrefix", "_")
        .option("encoding", "UTF-8")
        .save(path)
    )


def read_topic_documents(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Topic elements of whole documents: (file_path, _block, _row, id, date, message, link, title, category).

    Attributes are decoded by the XML parser and not trimmed; a missing attribute is
    null. ``file_path``, ``_block`` and ``_row`` order the elements as in their files.
    ``mode`` is the XML source's parse mode (FAILFAST, PERMISSIVE or DROPMALFORMED).
    """
    topics = (
        spark.read.format("xml")
        .option("rowTag", "topic")
        .option("attributePrefix", "_")
        .option("ignoreSurroundingSpaces", "false")
        .option("mode", mode)
        .schema(TOPIC_ELEMENT)
        .load(path)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
            *[F.col("_" + f).alias(f) for f in TOPIC_FIELDS],
        )
    )
    return topics.join(document_categories(spark, path), "file_path", "left")


# The root's start tag up to its category. Attributes before it are matched as a whole, so that no other name or value is taken for it.
CATEGORY = r"""^forum(?:\s+[^\s=]+\s*=\s*(?:"[^"]*"|'[^']*'))*?\s+category\s*=\s*(?:"([^"]*)"|'([^']*)')"""


def document_categories(spark: SparkSession, path: str) -> DataFrame:
    """(file_path, category): the category attribute of the root's start tag in each file, null without one.

    Files are read in pieces that begin at each "<", which no attribute value may hold, so a start tag is one
    piece, whatever lines it spans and whichever quotes it uses.
    """
    pieces = spark.read.option("lineSep", "<").text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_row"), "value"
    )
    written = F.concat(F.regexp_extract("value", CATEGORY, 1), F.regexp_extract("value", CATEGORY, 2))
    category = F.when(F.col("value").rlike(CATEGORY), decode_references(written)).alias("category")
    roots = pieces.filter(F.col("value").rlike("^forum[\\s>]")).select("file_path", "_block", "_row", category)
    return roots.groupBy("file_path").agg(F.min_by(F.struct("category"), F.struct("_block", "_row")).alias("root")).select("file_path", "root.category")
