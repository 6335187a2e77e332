"""Drop lines that many documents share, by small per-document bitmaps instead of rewritten texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.session import fresh_path, write_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def unused_prefix(df: DataFrame, *names: str) -> str:
    """A prefix with which none of ``names`` is a column of ``df``."""
    prefix = "_"
    while any(f"{prefix}{name}" in df.columns for name in names):
        prefix += "_"
    return prefix


def line_bitmaps(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    min_words: int = 0,
) -> DataFrame:
    """(id, kept): which lines of a document stay, for documents that lose any.

    Lines are equal if they are so without ASCII white space at the ends and with A-Z lower-cased.
    Lines of at least ``min_chars`` such characters and ``min_words`` words that are found in at least
    ``min_documents`` documents go; with ``keep_first``, their first occurrence (by document id, then position) stays.
    ``kept`` maps a word number w to 64 bits for the lines 64 w to 64 w + 63, lowest bit first, 1 for
    kept; words without a dropped line are left out, which keeps the bitmaps of long texts small.

    Hashed lines are range-partitioned by hash and document and sorted by position, so a line that
    a third of all documents hold is spread over many tasks; each task streams its run of sorted rows
    into one row per line and document, of which a grouped count then needs only the number.
    Rows without an id are never changed and count for nothing; rows with equal ids are one document.
    """
    spark = docs.sparkSession
    lines = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.posexplode(_lines(F.col(text_col))).alias("at", "line"))
    bare = F.btrim("line", F.lit(WHITE_SPACE))
    # lower() is much faster than translate(), and the same for lines of ASCII characters alone.
    key = F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))
    hashed = lines.select("id", "at", key.alias("key")).where(F.length("key") >= min_chars)
    if min_words:
        long = F.length("key") >= 2 * min_words - 1  # no shorter line holds so many words
        hashed = hashed.where(F.when(long, F.size(F.split("key", r"\s+")) >= min_words))
    # Range partitioning reads its input twice, so the lines are split and hashed before.
    hashed = write_table(hashed.select(F.xxhash64("key").alias("h1"), F.hash("key").alias("h2"), "id", "at"), fresh_path(spark, "line-hashes"))
    ranged = hashed.repartitionByRange("h1", "h2", "id").sortWithinPartitions("h1", "h2", "id", "at")
    held = ranged.groupBy("h1", "h2", "id").agg(F.collect_list("at").alias("places"))
    held = write_table(held, fresh_path(spark, "line-places"))
    shared = held.groupBy("h1", "h2").agg(F.count("*").alias("documents"), F.min("id").alias("first"))
    shared = write_table(shared.where(F.col("documents") >= min_documents).drop("documents"), fresh_path(spark, "shared-lines"))
    places = F.col("places")
    if keep_first:
        places = F.when(F.col("id") == F.col("first"), F.array_except(places, F.array(F.array_min(places)))).otherwise(places)
    dropped = held.join(shared, ["h1", "h2"]).select("id", F.explode(places).alias("at"))
    words = dropped.groupBy("id", F.floor(F.col("at") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at") % 64)).alias("gone")
    )
    pairs = F.collect_list(F.struct("word", F.bitwise_not("gone").alias("bits")))
    return words.groupBy("id").agg(F.map_from_entries(pairs).alias("kept"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix: str = "") -> DataFrame:
    """``docs`` with ``text_col`` cut to the kept lines, and the columns n_lines and n_dropped under ``prefix``.

    Documents without a bitmap keep their text, a null included. n_lines counts the lines before
    dropping (a null or empty text is one empty line). The other columns pass through.
    """
    name = unused_prefix(docs, "bitmap") + "bitmap"
    own = bitmaps.select(F.col("id").alias(id_col), F.col("kept").alias(name))
    kept = F.filter(
        _lines(F.col(text_col)),
        lambda _, i: F.call_function("getbit", F.coalesce(F.col(name)[F.floor(i / 64).cast("int")], F.lit(-1).cast("long")), (i % 64).cast("int")) == 1,
    )
    gone = F.aggregate(F.map_values(name), F.lit(0).cast("long"), lambda n, bits: n + F.bit_count(F.bitwise_not(bits)))
    joined = docs.join(own, id_col, "left").select(*docs.columns, name)
    text = F.when(F.col(name).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    counts = {f"{prefix}n_lines": F.size(_lines(F.col(text_col))).cast("long"), f"{prefix}n_dropped": F.coalesce(gone, F.lit(0)).cast("long")}
    return joined.withColumns(counts | {text_col: text}).drop(name)
