"""Collector items to flat topic records, the normalisation step before numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.functions.text import flatten_values, flatten_whitespace, strip_quotes, trim_date_suffix

# Corpus name of the forum's main section.
DEFAULT_CATEGORY = "foodHealth"


def flat_text(col) -> F.Column:
    """Text nodes joined without separator, double quotes deleted, tab/CR/LF turned into spaces."""
    return flatten_whitespace(strip_quotes(flatten_values(col)))


def flat_date(col) -> F.Column:
    """A display date without its two trailing spaces, double quotes, tabs and line breaks."""
    return flatten_whitespace(trim_date_suffix(strip_quotes(col)))


def items_to_topics(items: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """One topic record per item: (item_seq, id="", date, message, link, title, category)."""
    link = flatten_whitespace(strip_quotes(F.col("link")))
    return items.select(
        "item_seq",
        F.lit("").alias("id"),
        flat_date(F.col("date")).alias("date"),
        flat_text(F.col("message")).alias("message"),
        link.alias("link"),
        flat_text(F.col("title")).alias("title"),
        F.lit(category).alias("category"),
    )
