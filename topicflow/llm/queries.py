"""The operators applied to whole tables: documents, pages, embeddings, conversations, benchmark and labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm import chat, decontaminate, line_dedup, packing, pieces, quality, sharding, simhash, url_filter, vectors, warc
from topicflow.session import fresh_path
from topicflow.sources.tables import table_path

ALLOWED_URLS = ["com/", "www.example.com/en/"]
BLOCKED_URLS = ["example.com/en/", "net/es/", "net/fr/"]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def good_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, good): a document is good if it was judged to be of quality and not toxic."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return read(spark, data_dir, "labels").select(F.col("doc_id").alias("id"), good.alias("good"))


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back, with what each revisit refers to."""
    files = warc.write_archives(read(spark, data_dir, "pages"), fresh_path(spark, "warc"), "page_id", "url", "html")
    found = warc.read_archives(files, with_payload=False)
    return found.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good, and whether it is kept."""
    return quality.judge_quality(read(spark, data_dir, "documents"), good_labels(spark, data_dir)).withColumnRenamed("id", "doc_id")


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Format conversations for training, read them back, and return lengths and digests of what was read."""
    chats = chat.format_chats(turns)
    found = chat.read_chats(chats)
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"), "formatted_chars",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, alike in length, language and source."""
    docs = read(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", F.crc32(text).alias("text_crc32"), (F.octet_length(text) + 1).alias("size"), F.crc32("lang").alias("lang"), F.crc32("source").alias("source"))
    out = sharding.kd_shards(docs, ["doc_id", "text_crc32"], F.col("size"), [F.ln("size"), F.col("lang"), F.col("source")], 16)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of each document's text without the lines that at least 10 documents hold."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    cut = line_dedup.apply_bitmaps(docs, line_dedup.line_bitmaps(docs, min_documents=10, min_chars=1))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    return pieces.encode_texts(read(spark, data_dir, "documents"), piece_model()).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, edited copies included."""
    found = decontaminate.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL, from the rules or else from the character models."""
    found = url_filter.judge_urls(read(spark, data_dir, "pages"), "page_id", "url", ALLOWED_URLS, BLOCKED_URLS)
    return found.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "score")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors linked by a cosine of at least 0.95; the smallest id of each is kept."""
    found = vectors.cosine_groups(read(spark, data_dir, "embeddings"), cosine=0.95)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ in at most 3 bits."""
    found = simhash.simhash_groups(read(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of at most 1024 tokens, with a checksum of each piece's ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = packing.pack_documents(read(spark, data_dir, "documents"), ranks, max_tokens=1024)
    return found.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
