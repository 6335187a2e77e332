"""Parse one line of a topic file as exactly one XML 1.0 element.

This is the per-row helper behind the topic-file load. It runs on Arrow batches on the
executors (``mapInArrow``) and uses the standard library's conforming XML parser, so
entity and character references are decoded and literal tab, CR and LF in attribute
values become spaces, as XML 1.0 prescribes.
"""

from __future__ import annotations

from xml.parsers import expat

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

# Attributes of a topic element that the load keeps.
TOPIC_ATTRIBUTES = ("id", "title", "message", "date", "link")

class _Refused(Exception):
    pass


def parse_element(text: str | None) -> dict | None:
    """Attributes of the single element in ``text``, or None when it is not one well-formed element."""
    if text is None or text.strip(" \t\r\n") == "":
        return None
    found: list = []
    depth = 0

    def start(name, attrs):
        nonlocal depth
        depth += 1
        if not found:
            found.append((name, attrs))

    def end(_name):
        nonlocal depth
        depth -= 1

    def refuse(*_args):
        raise _Refused()

    def refuse_outside(*_args):
        if depth == 0:
            raise _Refused()

    parser = expat.ParserCreate()
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CommentHandler = parser.ProcessingInstructionHandler = refuse_outside
    parser.StartDoctypeDeclHandler = parser.XmlDeclHandler = refuse
    parser.EntityDeclHandler = refuse
    try:
        parser.Parse(text, True)
    except (expat.ExpatError, _Refused, ValueError):
        return None
    if not found:
        return None
    name, attrs = found[0]
    return {"tag": name, **attrs}


# Columns added by ``with_parsed_element``: parse flag, element name and the kept attributes.
PARSED_COLUMNS = StructType(
    [StructField("ok", BooleanType(), False), StructField("tag", StringType())]
    + [StructField("attr_" + a, StringType()) for a in TOPIC_ATTRIBUTES]
)


def _parse_lists(values: list) -> dict:
    out = {"ok": [], "tag": [], **{"attr_" + a: [] for a in TOPIC_ATTRIBUTES}}
    for v in values:
        attrs = parse_element(v)
        out["ok"].append(attrs is not None)
        out["tag"].append(None if attrs is None else attrs["tag"])
        for a in TOPIC_ATTRIBUTES:
            out["attr_" + a].append(None if attrs is None else attrs.get(a))
    return out


def with_parsed_element(df: DataFrame, text_col: str) -> DataFrame:
    """Add ok, tag and attr_<name> (null when missing) from parsing ``text_col`` as one XML element."""
    from topicflow.operators.arrow_columns import append_columns

    return append_columns(df, [text_col], PARSED_COLUMNS, _parse_lists)
