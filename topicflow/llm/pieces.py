"""Encode texts to the ids of a SentencePiece BPE vocabulary and back, without loss."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.session import ship_package

SPACE = "▁"  # how the vocabulary writes a space
CACHED_WORDS = 200_000  # after so many, words not met again are forgotten
CHARS_AT_ONCE = 2_000_000  # of the texts whose words are looked up together
CHECK_EVERY = 256  # characters between two looks for a common boundary


def _ordinary(text: str) -> bool:
    """Single spaces between words, and no literal U+2581."""
    return bool(text) and text[0] != " " and text[-1] != " " and "  " not in text and SPACE not in text


class PieceCodec:
    """Streaming Viterbi over the pieces of a byte-fallback BPE vocabulary.

    For each end position there is one last piece that BPE merging would leave there: the one whose
    text merges to itself and that stays apart from the piece before it. So the search keeps one
    backpointer per position. A future piece can start no further back than the longest piece is
    long; once the backpointers of all positions in this window run through one boundary, the pieces
    before it are final, are put out, and are forgotten. Ids equal those of the vocabulary's own
    encoder, save that a literal U+2581 in a text is written in bytes, so that it is not read back as a space.
    """

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        size = range(model.get_piece_size())
        self.bytes = {model.id_to_piece(i): i for i in size if model.is_byte(i)}
        plain = [i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.longest = max(map(len, self.ids), default=1)
        self.texts = [b""] * len(size)
        for piece, i in self.ids.items():
            self.texts[i] = piece.replace(SPACE, " ").encode()
        for piece, i in self.bytes.items():
            self.texts[i] = bytes([int(piece[3:-1], 16)])
        self.pieces = ahocorasick.Automaton()
        for piece in self.ids:
            self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()
        self.stays_apart = lru_cache(500_000)(self._stays_apart)
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Merge neighbours into the best-scored piece, leftmost first, until none is left. For short texts."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores), default=None)
            if best is None:
                return parts
            k = -best[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def _stays_apart(self, before: str, piece: str) -> bool:
        return self.merge(before + piece) == ([before, piece] if before else [piece])

    def _extend(self, last: list[str], text: str, end: int, done: int = 0) -> None:
        """Add to ``last`` the last piece at each position up to ``end``; last[k] ends at ``done + k``."""
        apart, at = self.stays_apart, done + len(last)
        for stop, piece in self.pieces.iter(text, max(done, at - self.longest), end):  # the longest at each position first
            if stop + 1 >= at:
                while at <= stop:
                    last.append(text[at - 1])  # outside the vocabulary: merges with nothing
                    at += 1
                if apart(last[at - len(piece) - done], piece):
                    last.append(piece)
                    at += 1
        last += text[at - 1 : end]

    def stream(self, text: str) -> Iterator[int]:
        """Ids of a text in the vocabulary's own writing (spaces as U+2581)."""
        last, done = [""], 0  # ``done``: the last boundary that is final
        for end in range(CHECK_EVERY, len(text), CHECK_EVERY):
            self._extend(last, text, end, done)
            boundaries = set(range(max(done, end - self.longest), end + 1))
            while len(boundaries) > 1:
                far = max(boundaries)
                boundaries.remove(far)
                boundaries.add(far - len(last[far - done]))
            common = boundaries.pop()
            if common > done:
                yield from self._path(last, common - done)
                last, done = last[common - done :], common
        self._extend(last, text, len(text), done)
        yield from self._path(last, len(text) - done)

    def _path(self, last: list[str], at: int) -> list[int]:
        out: list[int] = []
        while at > 0:
            piece = last[at]
            at -= len(piece)
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out += [self.bytes[f"<0x{b:02X}>"] for b in reversed(piece.encode("utf-8", "surrogatepass"))]
        return out[::-1]

    def learn(self, words: set[str]) -> None:
        """Keep the ids of a space and each word behind it; no piece has a space behind another character.

        Sorted words share their beginnings, and with them the pieces found so far.
        """
        last, text = [""], ""
        for word in sorted(words):
            if len(word) > 2 * CHECK_EVERY:
                self.words[word] = np.fromiter(self.stream(SPACE + word), np.int32).tobytes()
                continue
            same, new = 0, SPACE + word
            for x, y in zip(text, new):
                if x != y:
                    break
                same += 1
            del last[same + 1 :]
            self._extend(last, new, len(new))
            self.words[word] = array("i", self._path(last, len(new))).tobytes()
            text = new

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of several texts, whose ordinary words are looked up together."""
        split = [text.split(" ") if _ordinary(text) else None for text in texts]
        words = set().union(*filter(None, split))
        if len(self.words) > CACHED_WORDS:
            self.words, self.older_words = {}, self.words
        new = words - self.words.keys()
        again = new & self.older_words.keys()
        self.words |= {word: self.older_words[word] for word in again}
        self.learn(new - again)
        known = self.words
        return [self.encode(text) if row is None else np.frombuffer(b"".join([known[w] for w in row]), np.int32) for text, row in zip(texts, split)]

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``; none for an empty text."""
        if not text:
            return np.empty(0, np.int32)
        if SPACE in text:
            mark = np.array([self.bytes[f"<0x{b:02X}>"] for b in SPACE.encode()], np.int32)
            first, *rest = text.split(SPACE)
            parts = [self.encode(first) if first else np.fromiter(self.stream(SPACE), np.int32)]
            for part in rest:
                parts += [mark, np.fromiter(self.stream(part.replace(" ", SPACE)), np.int32)]
            return np.concatenate(parts)
        return np.fromiter(self.stream(SPACE + text.replace(" ", SPACE)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` came from."""
        texts = self.texts
        return b"".join([texts[i] for i in ids.tolist()])[1:].decode("utf-8", "surrogatepass")


def _slices(column: pa.Array) -> Iterator[list[str]]:
    """The texts of a column, null as empty, in lists of about CHARS_AT_ONCE characters."""
    texts, chars = [], 0
    for value in column:
        texts.append(value.as_py() or "")
        chars += len(texts[-1])
        if chars >= CHARS_AT_ONCE:
            yield texts
            texts, chars = [], 0
    if texts:
        yield texts


@lru_cache(1)
def _codec(name: str) -> PieceCodec:
    return PieceCodec(SparkFiles.get(name))


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, token_ids, n_tokens, restored) for each row of ``docs``; restored tells whether decoding gave the text back.

    An empty or null text has no tokens, and a null counts as restored. Ids may be null or repeat; other
    columns are not read. ``model_path`` is a file on the driver, which Spark hands to the executors.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(model_path)
    name = model_path.rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in batches:
            ids, same = [], []
            for texts in _slices(batch.column(1)):
                ids += codec.encode_all(texts)
                same += [codec.decode(row) == text for row, text in zip(ids[-len(texts) :], texts)]
            ends = np.cumsum([0, *map(len, ids)])
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens, pa.array(np.diff(ends)), pa.array(same)], names)

    names = ["id", "token_ids", "n_tokens", "restored"]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, token_ids array<int>, n_tokens long, restored boolean")


def decode_tokens(tokens: DataFrame, model_path: str, id_col: str = "id", tokens_col: str = "token_ids") -> DataFrame:
    """(id, text) for each row of ``tokens``; null token lists give an empty text."""
    spark = tokens.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(model_path)
    name = model_path.rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in batches:
            texts = [codec.decode(np.array(row.as_py() or [], np.int32)) for row in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    rows = tokens.select(F.col(id_col).alias("id"), F.col(tokens_col).alias("tokens"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string")
