"""Find benchmark items inside training documents, edited copies included: rare word pairs as seeds, then local alignment."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.words import parts_of, words_of
from topicflow.session import ship_package

ITEM_CHARS_AT_ONCE = 10_000_000  # a larger benchmark is searched in several passes


def alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Smith-Waterman over words: the best local score and where it ends in ``passage``.

    A match scores 2, a replaced, added or missing word -1. Each row of the table is one step: a gap
    within the row is a running maximum.
    """
    along = np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 2, -1))
        row = np.maximum.accumulate(new + along) - along
        if (top := int(row.max())) > best:
            best, end = top, int(row.argmax())
    return best, end


class BenchmarkIndex:
    """Some benchmark items over their own small vocabulary, with the seeds by which passages are looked up.

    A copy may lose ``spare`` points of an exact copy's score. Each pair of neighbouring words that an
    edit parts costs at least one point, each lost word two. So of any ``spare`` + 1 pairs of an item a
    copy still holds one, and the rarest can be its seeds. An item with too few pairs has words as seeds.
    """

    def __init__(self, items: list[tuple[int, str]], min_similarity: float):
        vocabulary: dict[bytes, int] = {}
        self.vocabulary, self.items, self.min_similarity = vocabulary, {}, min_similarity
        for key, text in items:
            if ids := [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text or "")]:
                self.items[key] = np.array(ids, np.int32)
        self.places: dict[int, list[tuple[int, int]]] = {}
        self.grams = np.unique(np.concatenate([np.empty(0, np.int64), *[self.item_grams(ids)[0] for ids in self.items.values()]]))

    def spare(self, size: int) -> int:
        """How many points a copy of an item of ``size`` words may lose."""
        return 2 * size - math.ceil(self.min_similarity * 2 * size)

    def pairs(self, ids: np.ndarray) -> np.ndarray:
        """A number for each two words in a row."""
        return ids[:-1].astype(np.int64) * (len(self.vocabulary) + 1) + ids[1:]

    def item_grams(self, ids: np.ndarray) -> tuple[np.ndarray, int]:
        """The pairs or words (below 0) of an item, and how many of them a copy can't be without."""
        spare = self.spare(len(ids))
        return (self.pairs(ids), spare + 1) if spare < len(ids) - 1 else (-ids.astype(np.int64), spare // 2 + 1)

    def choose_seeds(self, counts: dict[int, int]) -> None:
        """Take the rarest pairs or words of each item as seeds. ``counts`` only decides how many passages are looked at."""
        places = defaultdict(list)
        for key, ids in self.items.items():
            grams, needed = self.item_grams(ids)
            grams = grams.tolist()
            for at in sorted(range(len(grams)), key=lambda k: counts.get(grams[k], 0))[:needed]:
                places[grams[at]].append((key, at))
        self.places, self.grams = dict(places), np.array(sorted(places), np.int64)

    def numbers(self, text: str | None) -> np.ndarray:
        """The vocabulary number of each word of a text, 0 for others. A long text is split in parts on the way."""
        parts = [np.fromiter(map(self.vocabulary.get, words_of(part), repeat(0)), np.int32) for part in parts_of(text)]
        return np.concatenate([np.empty(0, np.int32), *parts])

    def hits(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and numbers of the pairs and words in ``grams``."""
        if not len(self.grams):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        grams = self.pairs(ids)[at]
        if self.grams[0] < 0:
            at, grams = np.concatenate((at, np.arange(len(ids)))), np.concatenate((grams, -ids.astype(np.int64)))
        found = self.grams[np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)] == grams
        return at[found], grams[found]

    def leaks(self, text: str | None) -> Iterator[tuple[int, float, int]]:
        """(item, similarity, place of the last word) of each passage that is near enough to an item.

        Seeds that put an item at about the same place share one passage, wide enough for every copy there.
        """
        ids = self.numbers(text)
        found = {(key, (at - offset) // len(self.items[key])) for at, gram in zip(*map(np.ndarray.tolist, self.hits(ids))) for key, offset in self.places[gram]}
        for key, block in sorted(found):
            item = self.items[key]
            size, spare = len(item), self.spare(len(item))
            first = max(0, block * size - spare)
            passage = ids[first : (block + 2) * size + spare]
            if np.isin(item, passage).sum() >= size - spare // 2:  # each lost word costs two points or more
                score, end = alignment(item, passage)
                if score >= 2 * size - spare:
                    yield key, score / (2 * size), first + end - 1


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, item_id, similarity, last_word): every benchmark item that a document holds.

    Similarity is the Smith-Waterman score of an item's words (lower-cased, without punctuation)
    against a passage, as a share of the score of an exact copy; each edited word costs half to one
    and a half words. Every passage of at least ``min_similarity`` is found, wherever its edits are: an
    item's seeds are so many of its word pairs that such a passage holds one of them. A first pass over the
    documents counts the pairs, so that the rarest are taken and few passages are aligned in vain; a second one searches.

    The benchmark (item_id, text) is fixed and small next to the documents. It is sent to the tasks in
    parts of about ITEM_CHARS_AT_ONCE characters, with two passes over the documents for each part.
    Items without words, null texts and null ids are never found; a repeated item is searched once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.where("item_id is not null").groupBy("item_id").agg(F.min("text").alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-chars // ITEM_CHARS_AT_ONCE))
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    out = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).select(F.col("item_id").cast("long"), "text")
        leaks = _find_part(rows, [tuple(r) for r in own.collect()], min_similarity)
        out = leaks if out is None else out.union(leaks)
    return out


def _find_part(rows: DataFrame, items: list[tuple[int, str]], min_similarity: float) -> DataFrame:
    context = rows.sparkSession.sparkContext
    index = BenchmarkIndex(items, min_similarity)
    unseeded = context.broadcast(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [unseeded.value.hits(unseeded.value.numbers(text.as_py()))[1] for text in batch.column(0)]
            grams, n = np.unique(np.concatenate([np.empty(0, np.int64), *hits]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])

    counted = rows.select("text").mapInArrow(count, "gram long, n long")
    index.choose_seeds(dict(map(tuple, counted.groupBy("gram").agg(F.sum("n")).collect())))  # at most one row per pair of this part
    seeded = context.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(key.as_py(), *leak) for key, text in zip(*batch.columns) for leak in seeded.value.leaks(text.as_py())]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, leak)) for leak in found], schema)

    schema = pa.schema([("id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()), ("last_word", pa.int64())])
    leaks = rows.mapInArrow(search, "id long, item_id long, similarity double, last_word long")
    best = F.max(F.struct("similarity", "last_word")).alias("best")
    return leaks.groupBy("id", "item_id").agg(best).select("id", "item_id", "best.*")
