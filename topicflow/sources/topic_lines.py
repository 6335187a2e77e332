"""Load topic files stored as text lines: one ``<topic .../>`` element per line.

A topic file is an XML declaration line, a ``<forum category="...">`` line, one topic
element per line and a closing ``</forum>``. The load trims each line, drops that
envelope, parses every other line as exactly one XML element and keeps the attributes
as strings. Lines that are not one well-formed element are set aside (quarantine).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.sources.xml_element import with_parsed_element

# Envelope lines of a topic file, after trimming: the declaration, the root's start and end.
DECLARATION_PREFIX = "<?xml version="
ROOT_PREFIX = "<forum"
ROOT_END = "</forum>"

# Characters trimmed from both ends of a line: U+0000 to U+0020.
EDGE_CONTROL = "".join(map(chr, range(0x21)))


def dedup_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no), keeping the smallest value in binary order.

    Files loaded twice repeat their rows exactly; the aggregation is partial on the map
    side, so repeated rows are merged before the shuffle.
    """
    return lines.groupBy("file_name", "line_no").agg(F.min("value").alias("value"))


def trim_line(col) -> F.Column:
    """A line without control characters and spaces at its ends; only the ends are looked at, however long it is."""
    return F.btrim(col, F.lit(EDGE_CONTROL))


def is_envelope(trimmed) -> F.Column:
    return trimmed.startswith(DECLARATION_PREFIX) | trimmed.startswith(ROOT_PREFIX) | (trimmed == F.lit(ROOT_END))


def file_categories(lines: DataFrame) -> DataFrame:
    """(file_name, category): the category attribute of each file's first root line.

    Only lines whose trimmed text starts with the root tag are candidates, a few per
    file. Their keys select the raw rows to deduplicate, so the category lookup scans
    the lines again but shuffles only the candidates, never the whole corpus.
    """
    cand_keys = (
        lines.filter(trim_line(F.col("value")).startswith(ROOT_PREFIX)).select("file_name", "line_no").distinct()
    )
    candidates = dedup_lines(lines.join(cand_keys, ["file_name", "line_no"], "left_semi"))
    roots = candidates.withColumn("trimmed", trim_line(F.col("value"))).filter(F.col("trimmed").startswith(ROOT_PREFIX))
    value = F.coalesce(
        F.nullif(F.regexp_extract(F.col("trimmed"), "\\scategory\\s*=\\s*\"([^\"]*)\"", 1), F.lit("")),
        F.nullif(F.regexp_extract(F.col("trimmed"), "\\scategory\\s*=\\s*'([^']*)'", 1), F.lit("")),
        F.when(F.col("trimmed").rlike("\\scategory\\s*=\\s*(\"\"|'')"), F.lit("")),
    )
    return roots.groupBy("file_name").agg(
        F.min_by(F.struct(decode_references(value).alias("category")), F.col("line_no")).getField("category").alias("category")
    )


def decode_references(value: Column) -> Column:
    """An attribute value as written in a file, with its character and entity references decoded.

    The XML parser decodes a value that it is sure to accept; in any other, such as one that refers to a
    surrogate, the five named entities are decoded and the rest stays as written.
    """
    decimal = "3[2-9]|[4-9][0-9]|[1-9][0-9]{2,3}|[1-4][0-9]{4}|[7-9][0-9]{4}|[1-9][0-9]{5}"
    hexadecimal = "[2-9A-Fa-f][0-9A-Fa-f]|[1-9A-Fa-f][0-9A-Fa-f]{2}|[1-9A-Ca-c][0-9A-Fa-f]{3}|[1-9A-Fa-f][0-9A-Fa-f]{4}"
    known = value.rlike(f'^([^&<"]|&(lt|gt|amp|quot|apos|#({decimal})|#x0*({hexadecimal}));)*$')
    element = F.concat(F.lit('<a b="'), value, F.lit('"/>'))
    named = value
    for reference, character in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
        named = F.replace(named, F.lit(reference), F.lit(character))
    return F.when(known & value.contains("&#"), F.xpath_string(element, F.lit("/a/@b"))).otherwise(named)


def parsed_topic_lines(lines: DataFrame) -> DataFrame:
    """Deduplicated, trimmed, non-envelope lines with their parse result.

    Columns: file_name, line_no, value (raw), trimmed, ok, tag, attr_<name>.
    """
    deduped = dedup_lines(lines).withColumn("trimmed", trim_line(F.col("value")))
    body = deduped.filter(~is_envelope(F.col("trimmed")))
    return with_parsed_element(body, "trimmed")


def records_from_parsed(parsed: DataFrame, lines: DataFrame) -> DataFrame:
    """Topic records from parsed lines (see ``parsed_topic_lines``) with each file's category."""
    ok = parsed.filter(F.col("ok"))
    attrs = [F.coalesce(F.col("attr_" + a), F.lit("")).alias(a) for a in ("id", "title", "message", "date", "link")]
    records = ok.select("file_name", "line_no", *attrs, F.col("attr_id").isNotNull().alias("has_id"))
    out = records.join(file_categories(lines), "file_name", "left")
    return out.select("file_name", "line_no", "id", "title", "message", "date", "link", "category", "has_id")


def quarantined(parsed: DataFrame) -> DataFrame:
    """Parsed lines that are not one well-formed element: (file_name, line_no, raw, reason)."""
    bad = parsed.filter(~F.col("ok"))
    reason = F.when(F.col("trimmed") == F.lit(""), F.lit("blank")).otherwise(F.lit("malformed"))
    return bad.select("file_name", "line_no", F.col("value").alias("raw"), reason.alias("reason"))


def require_parsable(lines: DataFrame) -> None:
    """Strict load: raise ValueError naming the first line that is neither envelope nor one element."""
    bad = quarantine_lines(lines).orderBy("file_name", "line_no").limit(1).collect()
    if bad:
        r = bad[0]
        raise ValueError(f"{r['file_name']}:{r['line_no']} is not one well-formed XML element ({r['reason']})")


def load_topic_file(lines: DataFrame) -> DataFrame:
    """Training load of topic-file lines.

    Returns (file_name, line_no, id, title, message, date, link, category, has_id): one
    row per line that parses as one element, attributes decoded, a missing attribute as
    "" (``has_id`` tells a missing id from an empty one). The category of each file is
    a small table (one row per file) joined on file_name.
    """
    return records_from_parsed(parsed_topic_lines(lines.select("file_name", "line_no", "value")), lines)


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither envelope nor one parsable element: (file_name, line_no, raw, reason)."""
    return quarantined(parsed_topic_lines(lines.select("file_name", "line_no", "value")))
