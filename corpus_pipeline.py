"""Clean a document table for language-model training, stage by stage.

    run(spark, data_dir)

reads documents, labels and benchmark from ``data_dir`` and applies STAGES in order. Each stage is written
to the shared folder and read again, so a lost executor never costs more than the stage at work.
All stages but the last return the columns of documents, whatever they are called. Rows without text or doc_id,
repeated rows and empty tables go through: rows without doc_id are never dropped, and null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm.decontaminate import find_leaks
from topicflow.llm.line_dedup import apply_bitmaps, line_bitmaps, unused_prefix
from topicflow.llm.pieces import encode_texts
from topicflow.llm.quality import judge_quality
from topicflow.llm.queries import good_labels, piece_model, read
from topicflow.llm.simhash import simhash_groups
from topicflow.session import fresh_path, write_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less the rows whose doc_id is in the first column of ``ids``; rows without a doc_id stay."""
    return docs.join(ids.toDF("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects: junk and toxic texts."""
    judged = judge_quality(docs, good_labels(spark, data_dir))
    return _without(docs, judged.where("not kept").select("id"))


def _keep_first_lines(docs: DataFrame, min_documents: int, min_words: int = 0) -> DataFrame:
    """Keep a line that so many documents hold only where it occurs first; n_chars follows the text."""
    prefix = unused_prefix(docs, "n_lines", "n_dropped")
    cut = apply_bitmaps(docs, line_bitmaps(docs, min_documents=min_documents, keep_first=True, min_words=min_words), prefix=prefix)
    changed = F.when(F.col(f"{prefix}n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", changed).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep a line that at least 10 documents hold only where it occurs first."""
    return _keep_first_lines(docs, min_documents=10)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and long lines only where they occur first.

    A line of over 50 words is a passage that was copied, even if only two documents hold it. Such lines
    go after the near-duplicates, which would else leave their few other lines behind as documents.
    """
    groups = simhash_groups(docs, shingle_words=3, max_bits=3)
    single = write_table(_without(docs, groups.where("id <> component_id").select("id")), fresh_path(spark, "single"))
    return _keep_first_lines(single, min_documents=2, min_words=51)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item or an edited copy of one."""
    return _without(docs, find_leaks(docs, read(spark, data_dir, "benchmark")).select("id"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document that is left."""
    return encode_texts(docs, piece_model()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of the documents that pass all stages."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), fresh_path(spark, name))
    return docs
