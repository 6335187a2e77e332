"""Text cleaning, tags, labels and tokens as Column expressions.

All of these are built-in Spark expressions (Java regular expressions), evaluated in the
JVM. ``WS`` is the whitespace class used throughout: space, tab, LF, VT, FF and CR.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters: space, tab, line feed, vertical tab, form feed, carriage return.
WS = "[ \\t\\n\\x0B\\f\\r]"

# Markup as the cleaning step sees it: "<", one or more non-whitespace characters, ">",
# matched greedily, so "<b>word</b>" is one match and "<br />" is none.
MARKUP_PATTERN = "<\\S+>"

# Tags removed from the packed title: one or two ASCII letters or digits.
SHORT_TAG_PATTERN = "<[a-zA-Z0-9]{1,2}>"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_quotes(col: Column | str) -> Column:
    """Delete every ASCII double quote."""
    return F.translate(_c(col), '"', "")


def flatten_values(col: Column | str, sep: str = "") -> Column:
    """Join a list of text nodes (no separator by default); a null or empty list gives ""."""
    return F.coalesce(F.array_join(_c(col), sep), F.lit(""))


def trim_date_suffix(col: Column | str) -> Column:
    """Remove exactly two trailing spaces; other values pass unchanged."""
    return F.regexp_replace(_c(col), "  \\z", "")


def flatten_whitespace(col: Column | str) -> Column:
    """CRLF becomes LF, then each tab, CR and LF becomes one space."""
    return F.translate(F.replace(_c(col), F.lit("\r\n"), F.lit("\n")), "\t\r\n", "   ")


def strip_markup(col: Column | str, pattern: str = MARKUP_PATTERN) -> Column:
    """Replace each markup match with one space."""
    return F.regexp_replace(_c(col), pattern, " ")


def collapse_spaces(col: Column | str) -> Column:
    """Replace each run of spaces and line feeds with one space; no trim, tabs stay."""
    return F.regexp_replace(_c(col), "[ \\n]+", " ")


def clean_text(col: Column | str, pattern: str = MARKUP_PATTERN) -> Column:
    """Markup removal followed by space collapsing: the cleaning applied to titles and messages."""
    return collapse_spaces(strip_markup(col, pattern))


def title_tags(col: Column | str) -> Column:
    """Wrap each space-separated piece of a cleaned title in angle brackets."""
    return F.concat(F.lit("<"), F.replace(_c(col), F.lit(" "), F.lit("><")), F.lit(">"))


def drop_short_tags(col: Column | str) -> Column:
    """Delete tags of one or two ASCII letters or digits, left to right."""
    return F.regexp_replace(_c(col), SHORT_TAG_PATTERN, "")


def tags_of_title(col: Column | str) -> Column:
    """Tags of a cleaned title: packed, then short tags dropped."""
    return drop_short_tags(title_tags(col))


def label_by_tag(tags: Column | str, target: str) -> Column:
    """1.0 when the tags contain ``target`` as a case-sensitive substring, else 0.0."""
    return F.when(_c(tags).contains(F.lit(target)), F.lit(1.0)).otherwise(F.lit(0.0))


def compose_text(title: Column | str, message: Column | str, sep: str = " ") -> Column:
    """Title and message joined by ``sep``; a null part counts as ""."""
    return F.concat(F.coalesce(_c(title), F.lit("")), F.lit(sep), F.coalesce(_c(message), F.lit("")))


def word_tokens(col: Column | str) -> Column:
    """Lower-cased text split on runs of whitespace, empty pieces dropped."""
    pieces = F.split(F.lower(F.coalesce(_c(col), F.lit(""))), WS + "+")
    return F.filter(pieces, lambda t: t != F.lit(""))


def word_count(col: Column | str) -> Column:
    """Number of non-empty pieces of the text split on runs of whitespace (case kept)."""
    pieces = F.split(F.coalesce(_c(col), F.lit("")), WS + "+")
    return F.size(F.filter(pieces, lambda t: t != F.lit(""))).cast("long")


def is_blank(col: Column | str) -> Column:
    """True when the text is empty or only whitespace."""
    return F.coalesce(_c(col), F.lit("")).rlike("^" + WS + "*\\z")


def tag_list(tags: Column | str) -> Column:
    """The tags of a packed tag string as an array: each maximal text between '<' and the next '>'."""
    return F.regexp_extract_all(_c(tags), F.lit("<([^>]*)>"), 1)


def char_length(col: Column | str) -> Column:
    """Number of Unicode code points."""
    return F.char_length(F.coalesce(_c(col), F.lit(""))).cast("long")
