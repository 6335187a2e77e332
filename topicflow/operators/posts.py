"""From topic records to labelled posts: cleaning, tags and the keyword label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.functions.text import clean_text, label_by_tag, tags_of_title

# Keyword of the hold-out training job (case-sensitive).
DEFAULT_TARGET = "Alimentation"
# Keyword of the tuned training job (case-sensitive).
TUNING_TARGET = "alimentation"


def prepare_posts(records: DataFrame, target: str = DEFAULT_TARGET) -> DataFrame:
    """Clean title and message, pack title words as tags and label by ``target``.

    Keeps every input column; title and message are replaced by their cleaned form and
    ``tags`` and ``label`` are added.
    """
    cleaned_title = clean_text(F.coalesce(F.col("title"), F.lit("")))
    cleaned_message = clean_text(F.coalesce(F.col("message"), F.lit("")))
    out = records.withColumn("title", cleaned_title).withColumn("message", cleaned_message)
    out = out.withColumn("tags", tags_of_title(F.col("title")))
    return out.withColumn("label", label_by_tag(F.col("tags"), target))


def preview(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a stated order (a distributed top-k, not a global sort)."""
    return df.orderBy(*order_by).limit(n)
