"""The texts most similar to a given text, by the terms they share; rare terms count more."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicflow.operators.sequence import assign_ids
from topicflow.session import ship_package, write_table

COMMON = 0.02  # a term that a greater share of the known texts holds is a column of a matrix, up to COLUMNS of them
COLUMNS = 1024
BLOCK_TEXTS = 8192  # a block has about so many texts and terms of texts, so that one task can hold two blocks
BLOCK_TERMS = 1_000_000
ROWS_AT_ONCE = 1024
ERROR = 2e-4  # more than sums of COLUMNS products in single precision can be off
SAME_DIGITS = 12  # similarities that are equal to so many digits are ties

PACKED = "block int, texts binary, terms binary, weights binary"


def _term_counts(texts: DataFrame, key: str) -> DataFrame:
    return texts.select(F.col(key).alias("text"), F.explode("words").alias("term")).groupBy("text", "term").agg(F.count("*").alias("n"))


def _pack(table: pa.Table) -> pa.Table:
    """One row for a block of weights: its texts, terms and weights as arrays, in order of text and term."""
    block, text, term, weight = (table.column(c).to_numpy() for c in ("block", "text", "term", "w"))
    order = np.lexsort((term, text))
    arrays = [pa.array([a[order].tobytes()], pa.binary()) for a in (text, term, weight)]
    return pa.Table.from_arrays([pa.array(block[:1], pa.int32()), *arrays], ["block", "texts", "terms", "weights"])


def _first(query: np.ndarray, topic: np.ndarray, similarity: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` most similar topics of each query, in order; of ties those with the smallest numbers."""
    order = np.lexsort((topic, -np.round(similarity, SAME_DIGITS), query))
    query = query[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], topic[order][kept], similarity[order][kept]


class _Block:
    """Weights of some texts: those of the first ``columns`` terms as a matrix, the others in order of their terms."""

    def __init__(self, texts: np.ndarray, terms: np.ndarray, weights: np.ndarray, columns: int):
        self.keys, rows = np.unique(texts, return_inverse=True)
        common = terms < columns
        self.matrix = np.zeros((len(self.keys), columns))
        self.matrix[rows[common], terms[common]] = weights[common]
        order = np.flatnonzero(~common)
        order = order[np.argsort(terms[order], kind="stable")]
        self.rows, self.weights = rows[order], weights[order]
        self.terms, starts = np.unique(terms[order], return_index=True)
        self.ends = np.append(starts, len(order))


def _similar(asked: _Block, known: _Block, single: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of asked, row of known, similarity) of all pairs that can be among the first ``k`` of a query.

    A product in single precision (``single`` is the known matrix) finds the pairs near or above ``least``, the k-th
    similarity so far of each query, or the k-th of this block. Those few are computed again in double precision.
    """
    rare = np.zeros((len(asked.keys), len(known.keys)))
    _, ours, theirs = np.intersect1d(asked.terms, known.terms, assume_unique=True, return_indices=True)
    for a, b in zip(ours.tolist(), theirs.tolist()):
        a, b = slice(asked.ends[a], asked.ends[a + 1]), slice(known.ends[b], known.ends[b + 1])
        rare[asked.rows[a][:, None], known.rows[b]] += asked.weights[a][:, None] * known.weights[b]
    near = asked.matrix.astype(np.float32) @ single.T
    near += rare
    if len(known.keys) > k and not least.all():
        least = np.maximum(least, np.partition(near, -k, axis=1)[:, -k] - ERROR)
    rows, others = np.nonzero(near >= np.maximum(least - ERROR, np.finfo(np.float32).tiny).astype(np.float32)[:, None])
    if len(rows) > 20 * k * len(asked.keys):
        exact = (asked.matrix @ known.matrix.T + rare)[rows, others]
    else:
        parts = [slice(at, at + 4096) for at in range(0, len(rows), 4096)]
        exact = [np.einsum("ij,ij->i", asked.matrix[rows[p]], known.matrix[others[p]]) + rare[rows[p], others[p]] for p in parts]
        exact = np.concatenate([np.empty(0), *exact])
    return rows, others, exact


def similar_texts(asked: DataFrame, known: DataFrame, k: int, new_path: Callable[[], str]) -> DataFrame:
    """(query, topic, similarity): at least the ``k`` most similar topics of each query, if so many share a term with it.

    ``asked`` has (query, words) and ``known`` (topic, words); the keys are whole numbers, each once. A term weighs its count
    times ln((N + 1) / (df + 1)) for N topics, of which df hold it; similarity is the cosine of the weights, and always
    above 0. Of ties, topics with smaller numbers come first.

    Every query is compared with every topic, block by block, and a task keeps only the first k of each query. So time
    grows with the product of both sides, but memory is bounded and what is written or shuffled grows with their sum.
    """
    ship_package(asked.sparkSession)
    total = known.count()
    counts = write_table(_term_counts(known, "topic"), new_path())
    rarity = F.log((F.lit(total) + 1) / (F.col("df") + 1)).alias("rarity")
    terms = counts.groupBy("term").agg(F.count("*").alias("df")).select("term", "df", rarity).filter("rarity > 0")
    terms = write_table(assign_ids(terms, [F.desc("df"), "term"], id_col="place", start=0), new_path())
    columns = terms.filter((F.col("df") > COMMON * total) & (F.col("place") < COLUMNS)).count()

    def blocks(counts: DataFrame) -> tuple[DataFrame, int]:
        rows = counts.join(terms, "term").withColumn("w", F.col("n") * F.col("rarity"))
        length = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("text")))
        rows = write_table(rows.select("text", F.col("place").alias("term"), (F.col("w") / length).alias("w")), new_path())
        size = rows.agg(F.count_distinct("text"), F.count("*")).first()
        number = max(1, -(-size[0] // BLOCK_TEXTS), -(-size[1] // BLOCK_TERMS))
        block = F.pmod(F.xxhash64("text"), F.lit(number)).cast("int").alias("block")
        return write_table(rows.select(block, "text", "term", "w").groupBy("block").applyInArrow(_pack, PACKED), new_path()), number

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, asked, best = None, [], None

        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a) for a in best], ["query", "topic", "similarity"])

        for batch in batches:
            for at in range(batch.num_rows):
                value = lambda name, kind: np.frombuffer(batch.column(name)[at].as_buffer(), kind)
                arrays = lambda side: (value(f"{side}texts", np.int64), value(f"{side}terms", np.int64), value(f"{side}weights", np.float64))
                if (block := batch.column("asked_block")[at].as_py()) != current:
                    if best is not None:
                        yield found()
                    texts, places, weights = arrays("asked_")
                    keys = np.unique(texts)
                    current, best = block, (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
                known = _Block(*arrays(""), columns)
                single, parts = known.matrix.astype(np.float32), [best]
                for first in range(0, len(keys), ROWS_AT_ONCE):
                    some = keys[first : first + ROWS_AT_ONCE]
                    rows = slice(np.searchsorted(texts, some[0]), np.searchsorted(texts, some[-1], "right"))
                    asked = _Block(texts[rows], places[rows], weights[rows], columns)
                    least = np.zeros(len(some))  # the k-th similarity of queries that have so many topics already
                    last = np.searchsorted(best[0], some, "right") - 1
                    full = last - np.searchsorted(best[0], some) == k - 1
                    least[full] = best[2][last[full]]
                    own, others, similarity = _similar(asked, known, single, least, k)
                    parts.append(_first(some[own], known.keys[others], similarity, k))
                best = _first(*map(np.concatenate, zip(*parts)), k)
        if best is not None:
            yield found()

    ours, number = blocks(_term_counts(asked, "query"))
    theirs, others = blocks(counts)
    ours = ours.select(*[F.col(c).alias(f"asked_{c}") for c in ours.columns]).repartitionByRange(number, "asked_block")
    theirs = theirs.repartitionByRange(min(others, asked.sparkSession.sparkContext.defaultParallelism), "block")
    return ours.crossJoin(theirs).mapInArrow(compare, "query long, topic long, similarity double")
