"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked by a binary trie joined with itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.llm.components import connected_components, local_roots
from topicflow.session import fresh_path, ship_package, write_table

WORDS_AT_ONCE = 100_000  # of a long text
ROWS_AT_ONCE = 200_000  # of a sorted partition
NODE_PAIRS_AT_ONCE = 1_000_000
GROUP_ROWS = 20_000  # larger groups of fingerprints with equal leading bits are dealt out again


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """Majority vote of each bit over the XXH64 hashes of all word shingles of a text.

    A-Z are lower-cased and words are split at ASCII white space. A text with fewer words than a
    shingle is one shingle; a text without words, or null, has fingerprint 0. The words of a long
    text are taken in blocks, so memory does not grow with their number.
    """
    rest = (text or "").encode("utf-8", "surrogatepass").lower()
    votes, total, kept = np.zeros(64, np.int64), 0, []
    while True:
        words = rest.split(None, WORDS_AT_ONCE)
        rest = words.pop() if len(words) > WORDS_AT_ONCE else b""
        words = kept + words
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
        if len(words) >= shingle_words:
            spans = zip(starts, ends[shingle_words - 1 :].tolist())
        else:
            spans = [(0, len(joined))] if words and not total else []
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(joined[s:e], seed) for s, e in spans], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(hashes)
        kept = words[len(words) - shingle_words + 1 :] if shingle_words > 1 else []
        if not rest:
            return int.from_bytes(np.packbits(votes * 2 > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint as a signed long) for each row of ``docs``; other columns are not read."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(marks, np.uint64).view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def near_pairs(bits: np.ndarray, starts: np.ndarray, depth: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs with at most ``max_bits`` differing bits, within groups that share their first ``depth`` bits.

    ``bits`` holds distinct fingerprints, ascending within each group; ``starts`` the groups' first
    positions. A trie node is then a range of positions. Two nodes are followed down together, each
    step halving both by the next bit and adding one where the halves took different sides; a pair of
    nodes beyond the budget is dropped whole. All groups take a step at once.
    """
    ends = np.append(starts[1:], len(bits))
    several = ends - starts > 1
    a = np.stack([starts[several], ends[several]])
    todo = [(depth, a, a, np.zeros(a.shape[1], np.int8))]
    ones = {}
    while todo:
        depth, a, b, apart = todo.pop()
        if a.shape[1] > NODE_PAIRS_AT_ONCE:
            half = a.shape[1] // 2
            todo += [(depth, a[:, :half], b[:, :half], apart[:half]), (depth, a[:, half:], b[:, half:], apart[half:])]
            continue
        if depth not in ones:
            ones[depth] = np.concatenate(([0], np.cumsum((bits >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)))
        count = ones[depth]
        cut_a, cut_b = (x[1] - (count[x[1]] - count[x[0]]) for x in (a, b))
        zero_a, one_a = np.stack([a[0], cut_a]), np.stack([cut_a, a[1]])
        zero_b, one_b = np.stack([b[0], cut_b]), np.stack([cut_b, b[1]])
        cross = a[0] != b[0]  # a node met with itself has one mixed pair of halves, not two
        left = np.concatenate([zero_a, one_a, zero_a, one_a[:, cross]], axis=1)
        right = np.concatenate([zero_b, one_b, one_b, zero_b[:, cross]], axis=1)
        apart = np.concatenate([apart, apart, apart + 1, apart[cross] + 1])
        sizes = (left[1] - left[0]) * (right[1] - right[0])
        live = (apart <= max_bits) & (sizes > 0) & ((left[0] != right[0]) | (sizes > 1))
        left, right, apart, sizes = left[:, live], right[:, live], apart[live], sizes[live]
        single = sizes == 1
        i, j = left[0, single], right[0, single]
        near = np.bitwise_count(bits[i] ^ bits[j]) <= max_bits
        yield i[near], j[near]
        if not single.all():
            todo.append((depth + 1, left[:, ~single], right[:, ~single], apart[~single]))


def _signed(value: int) -> Column:
    return F.lit(value - (1 << 64) if value >> 63 else value).cast("long")


def _quarters_first(bits: str, free: int, parts: int) -> list[Column]:
    """The fingerprint with each of ``parts`` pieces of its last ``free`` bits moved to the front of these bits."""
    width, v, out = free // parts, F.col(bits), []
    fixed = v.bitwiseAND(_signed((1 << 64) - (1 << free)))
    for k in range(parts):
        size = width if k < parts - 1 else free - width * (parts - 1)
        low = free - width * k - size  # bits below the piece
        piece = F.shiftrightunsigned(v, low).bitwiseAND(_signed((1 << size) - 1))
        above = F.shiftrightunsigned(v, low + size).bitwiseAND(_signed((1 << (free - low - size)) - 1)) if k else F.lit(0)
        moved = fixed.bitwiseOR(F.shiftleft(piece, free - size)).bitwiseOR(F.shiftleft(above.cast("long"), low))
        out.append(moved.bitwiseOR(v.bitwiseAND(_signed((1 << low) - 1))))
    return out


def _trie_join(groups: DataFrame, depth: int, max_bits: int) -> DataFrame:
    """Spanning links of the fingerprints in each group of equal ``path`` and first ``depth`` bits."""

    def links(table: pa.Table) -> pa.RecordBatch:
        node, path = table.column("node").to_numpy(), table.column("path").to_numpy()
        bits = table.column("bits").to_numpy().view(np.uint64)
        head = bits >> np.uint64(64 - depth)
        starts = np.flatnonzero(np.append(True, (head[1:] != head[:-1]) | (path[1:] != path[:-1])))
        root = np.arange(len(bits))
        for i, j in near_pairs(bits, starts, depth, max_bits):
            root = local_roots(len(bits), np.concatenate([i, np.arange(len(bits))]), np.concatenate([j, root]))
        linked = np.flatnonzero(root != np.arange(len(bits)))
        return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= ROWS_AT_ONCE:
                table = pa.Table.from_batches(held).combine_chunks()
                head = table.column("head").to_numpy()
                changes = np.flatnonzero(head[1:] != head[:-1])
                if len(changes):  # the last group may go on in the next batch
                    yield links(table.slice(0, changes[-1] + 1))
                    table = table.slice(changes[-1] + 1)
                held, rows = table.to_batches(), table.num_rows
        if rows:
            yield links(pa.Table.from_batches(held).combine_chunks())

    dealt = groups.repartition("path", "head").sortWithinPartitions("path", "head", F.col("bits").bitwiseXOR(_signed(1 << 63)))
    return dealt.mapInArrow(run, "a long, b long")


def fingerprint_links(nodes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints with at most ``max_bits`` differing bits, directly or in chains.

    ``nodes`` has one row per distinct fingerprint: node, a long id, and bits. Two near fingerprints
    agree on at least one of ``max_bits + 1`` pieces, so each piece in turn leads the trie and its
    value names the group. A group of more than GROUP_ROWS fingerprints is dealt out again by the
    pieces of its remaining bits, until at most 16 bits are free; so none outgrows a task.
    """
    spark, parts = nodes.sparkSession, max_bits + 1
    ship_package(spark)
    pending, free, links = nodes.select("node", "bits", F.lit(0).alias("path")), 64, []
    while True:
        turned = F.posexplode(F.array(*_quarters_first("bits", free, parts))).alias("part", "turned")
        free -= free // parts
        groups = pending.select("node", "path", turned).select(
            "node", (F.col("path") * parts + F.col("part")).alias("path"), F.col("turned").alias("bits"),
            F.shiftrightunsigned("turned", free).alias("head"),
        )
        large = groups.groupBy("path", "head").count().where(F.col("count") > GROUP_ROWS).select("path", "head")
        large = None if free <= 16 else write_table(large, fresh_path(spark, "large-groups"))
        if large is None or large.isEmpty():
            links.append(_trie_join(groups, 64 - free, max_bits))
            break
        links.append(_trie_join(groups.join(large, ["path", "head"], "left_anti"), 64 - free, max_bits))
        pending = groups.join(large, ["path", "head"], "left_semi").select("node", "bits", "path")
    out = links[0]
    for more in links[1:]:
        out = out.union(more)
    return out


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) for each row of ``docs`` with an id.

    ``id_col`` is an integer id; rows without one are left out. component_id is the smallest id
    that is reachable over fingerprints with at most ``max_bits`` differing bits. Equal texts share
    a fingerprint and meet only as one; empty and null texts have fingerprint 0. Rows with the same
    id count as one document. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    marks = fingerprints(docs.where(F.col(id_col).isNotNull()), id_col, text_col, shingle_words)
    marks = write_table(marks.withColumn("id", F.col("id").cast("long")), fresh_path(spark, "fingerprints"))
    nodes = marks.groupBy("fingerprint").agg(F.min("id").alias("node"))
    nodes = write_table(nodes.select("node", F.col("fingerprint").alias("bits")), fresh_path(spark, "nodes"))
    found = connected_components(fingerprint_links(nodes, max_bits))
    classes = nodes.join(found, "node", "left").select(F.col("bits").alias("fingerprint"), F.coalesce("component", "node").alias("component_id"))
    return marks.join(classes, "fingerprint").select("id", "fingerprint", "component_id")
