"""Pack documents into training sequences of one length, by multiway differencing."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.session import ship_package

# How the vocabulary's training split texts into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CUT = regex.compile(r"(?<=[^\s]) (?=\p{L})")  # a word begins here, whatever stands around it
CHARS_AT_ONCE = 1_000_000
WINDOWS_AT_ONCE = 64

Window = tuple[int, tuple[int, ...]]  # tokens in all, and the places of its pieces in the list of sizes


@lru_cache(maxsize=2)
def load_encoder(ranks_path: str):
    """Byte-level BPE from a file of base64 tokens and their ranks."""
    from tiktoken import Encoding
    from tiktoken.load import load_tiktoken_bpe

    return Encoding("ranks", pat_str=WORDS, mergeable_ranks=load_tiktoken_bpe(ranks_path), special_tokens={})


def encode(encoder, text: str | None) -> np.ndarray:
    """Ids of a whole text; control strings in it are ordinary text. Long texts are encoded in parts, cut between words."""
    parts, at = [], 0
    while text and at < len(text):
        stop = CUT.search(text, at + CHARS_AT_ONCE)
        end = stop.start() if stop else len(text)
        parts.append(np.array(encoder.encode_ordinary(text[at:end]), "<u4"))
        at = end
    return np.concatenate(parts) if parts else np.empty(0, "<u4")


def near_equal_windows(sizes: list[int], windows: int) -> list[Window]:
    """Spread ``sizes`` over so many windows of near-equal totals, largest first; empty windows are left out.

    Each size starts as a partial partition of its own. The two most uneven ones are merged, again and
    again, the fullest windows of one with the emptiest of the other, so that their imbalances cancel.
    """
    order = count()
    heap = [(-size, next(order), [(size, (k,))]) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2][::-1]
        alone = windows - len(b)  # so many of the windows get nothing from b
        met = [(x + y, p + q) for (x, p), (y, q) in zip(a[alone:], b)]
        merged = sorted(a[:alone] + met + b[len(met) :], key=lambda window: -window[0])
        spread = merged[0][0] - (merged[-1][0] if len(merged) == windows else 0)
        heapq.heappush(heap, (-spread, next(order), merged))
    return heap[0][2] if heap else []


def fill_windows(sizes: list[int], capacity: int) -> list[Window]:
    """As few near-equal windows as hold ``sizes``: one more as long as the fullest exceeds ``capacity``."""
    windows = -(-sum(sizes) // capacity)
    while (packed := near_equal_windows(sizes, windows)) and packed[0][0] > capacity:
        windows += 1
    return packed


def pack_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", max_tokens: int = 1024, end_id: int = 0) -> DataFrame:
    """(id, start, length, ids, doc_tokens, sequence_id, offset): every token of ``docs`` in one sequence of at most ``max_tokens``.

    A document is its text's ids and then ``end_id``; a null text is empty. Documents longer than a
    sequence fill as many as they can; what is left of them, and all others, stay whole and share
    near-equal sequences. One row per piece: ``ids`` holds its ``length`` tokens as little-endian
    unsigned 32-bit numbers, ``start`` counts its document's tokens before it, and ``offset`` those before it
    in its sequence. Ids may be null or repeat: each row is a document of its own. Other columns are not read.

    Nothing is shuffled: each task packs its own rows, at most WINDOWS_AT_ONCE sequences at a time, so the
    padding doesn't depend on the size of the table, unless its partitions hold only a few sequences.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(ranks_path)
    file_name = ranks_path.rstrip("/").rpartition("/")[2]
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = f"id {rows.schema['id'].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(SparkFiles.get(file_name))
        numbers = count(TaskContext.get().partitionId() << 33)
        kind = None

        def sequences(pieces: list[tuple], windows: list[Window]) -> pa.RecordBatch:
            out = []
            for _, members in windows:
                number, offset = next(numbers), 0
                for piece in (pieces[k] for k in members):
                    out.append((*piece, number, offset))
                    offset += piece[2]
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

        waiting, held = [], 0
        for batch in batches:
            kind = batch.schema.field("id").type
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = np.append(encode(encoder, text.as_py()), np.uint32(end_id)).astype("<u4")
                cuts = range(0, len(ids), max_tokens)
                pieces = [(key, at, len(part := ids[at : at + max_tokens]), part.tobytes(), len(ids)) for at in cuts]
                rest = pieces.pop() if pieces[-1][2] < max_tokens else None
                if pieces:
                    yield sequences(pieces, [(max_tokens, (k,)) for k in range(len(pieces))])
                if rest and held + rest[2] > WINDOWS_AT_ONCE * max_tokens:
                    yield sequences(waiting, fill_windows([p[2] for p in waiting], max_tokens))
                    waiting, held = [], 0
                if rest:
                    waiting.append(rest)
                    held += rest[2]
        if waiting:
            yield sequences(waiting, fill_windows([p[2] for p in waiting], max_tokens))

    return rows.mapInArrow(run, kinds)
