"""Embedding near-duplicates: all pairs of vectors above a cosine threshold, by cover trees followed down in pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.components import connected_components, local_roots
from topicflow.session import fresh_path, ship_package, write_table

BLOCK_ROWS = 16_384  # vectors of one tree
BLOCK = "struct<centre:long,piece:long>"
SKETCH_SHARE = 0.375  # of the dimensions that a sketch keeps
MAX_TASKS = 20_000  # that compare pairs of blocks
MAX_CENTRES = 4096  # sampled vectors that group the others into blocks
RADII = (1.0, 0.5, 0.25, 0.125)  # of the nested levels; unit vectors are at most 2 apart
PAIRS_AT_ONCE = 100_000  # whose vectors are gathered
PRODUCTS_AT_ONCE = 2_000_000


def plant(units: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order unit vectors as a cover tree, and give the first positions of the nodes of each level.

    Each level halves the radius of the one above and splits its nodes: a node's members lie within
    the level's radius of its first member.
    """
    order, starts, levels = np.arange(len(units)), np.array([0]), []
    for radius in RADII:
        cuts = []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(units)]):
            at, rest = start, order[start:end].copy()
            while len(rest):
                near = units[rest] @ units[rest[0]] >= 1 - radius * radius / 2 if len(rest) > 1 else np.array([True])
                near[0] = True
                cuts.append(at)
                members = rest[near]
                order[at : at + len(members)] = members
                at, rest = at + len(members), rest[~near]
        starts = np.array(cuts)
        levels.append(starts)
    return order, levels


class CoverTree:
    """Unit vectors in the order of ``plant``, its levels between one root and the vectors themselves, and covering radii."""

    def __init__(self, units: np.ndarray, levels: list[np.ndarray]):
        self.units, self.levels, self.radii = units, [np.zeros(1, int), *levels, np.arange(len(units))], []
        for starts in self.levels:
            centre = units[np.repeat(starts, np.diff(np.append(starts, len(units))))]
            self.radii.append(np.maximum.reduceat(np.linalg.norm(units - centre, axis=1), starts))

    def nodes(self, level: int, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last position and covering radius of nodes of a level."""
        starts = self.levels[level]
        return starts[which], np.append(starts[1:], len(self.units))[which], self.radii[level][which]


def _all_near(a: np.ndarray, b: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in both of every pair with at least this cosine, by matrix products in single precision; close calls are checked."""
    rows, rough = max(1, PRODUCTS_AT_ONCE // len(b)), b.astype(np.float32)
    for k in range(0, len(a), rows):
        product = a[k : k + rows].astype(np.float32) @ rough.T
        i, j = np.nonzero(product >= cosine - 1e-4)
        found = product[i, j] > cosine + 1e-4
        unsure = np.flatnonzero(~found)
        for some in np.array_split(unsure, len(unsure) // PAIRS_AT_ONCE + 1):
            found[some] = np.einsum("ij,ij->i", a[i[some] + k], b[j[some]]) >= cosine
        yield i[found] + k, j[found]


def near_pairs(a: CoverTree, b: CoverTree, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in both trees of every pair of vectors with at least this cosine, each pair once if both are one tree.

    Both trees are followed down together, level by level. A pair of nodes goes if their centres are
    further apart than both covering radii and the threshold distance together. Where the next level hardly
    groups the vectors of two large nodes, it can't save work, and their vectors are compared at once.
    """
    if not len(a.units) or not len(b.units):
        return
    reach = math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9
    todo = [(0, np.zeros(1, int), np.zeros(1, int))]
    while todo:
        level, i, j = todo.pop()
        if a is b:
            i, j = i[i <= j], j[i <= j]
        if level == len(a.levels) - 1:
            found = np.einsum("ij,ij->i", a.units[i], b.units[j]) >= cosine
            if a is b:
                found &= i != j
            yield i[found], j[found]
            continue
        (a0, a1, _), (b0, b1, _) = a.nodes(level, i), b.nodes(level, j)
        below_a, below_b = a.levels[level + 1], b.levels[level + 1]
        first_a, first_b = np.searchsorted(below_a, a0), np.searchsorted(below_b, b0)
        many_a, many_b = np.searchsorted(below_a, a1) - first_a, np.searchsorted(below_b, b1) - first_b
        size = (a1 - a0) * (b1 - b0)
        flat = (size > 10_000) & (many_a * many_b * 16 > size)
        for k in np.flatnonzero(flat).tolist():
            for x, y in _all_near(a.units[a0[k] : a1[k]], b.units[b0[k] : b1[k]], cosine):
                x, y = x + a0[k], y + b0[k]
                once = x < y if a is b and i[k] == j[k] else slice(None)
                yield x[once], y[once]
        first_a, first_b, many_a, many_b = (v[~flat] for v in (first_a, first_b, many_a, many_b))
        ends = np.cumsum(many_a * many_b)
        for start in range(0, int(ends[-1]) if len(ends) else 0, PAIRS_AT_ONCE):
            at = np.arange(start, min(ends[-1], start + PAIRS_AT_ONCE))
            pair = np.searchsorted(ends, at, "right")
            place = at - (ends[pair] - many_a[pair] * many_b[pair])
            x, y = first_a[pair] + place // many_b[pair], first_b[pair] + place % many_b[pair]
            apart = np.linalg.norm(a.units[below_a[x]] - b.units[below_b[y]], axis=1)
            live = apart <= a.radii[level + 1][x] + b.radii[level + 1][y] + reach
            todo.append((level + 1, x[live], y[live]))


def units_of(vectors: np.ndarray) -> np.ndarray:
    """Vectors at length 1, in double precision; scaled by their largest part first, so no square overflows."""
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def cosine_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """(id, n_links, component_id) for each row of ``vectors`` with an id.

    n_links counts the other rows whose vector has at least this cosine with the row's own; component_id
    is the smallest id reachable over such links, itself included. Vectors that are null, empty or zero or
    hold null or non-finite parts link with nothing, nor do vectors of different lengths. Rows without an
    id are left out; other columns are not read. Repeated rows count as rows of their own.

    Equal vectors meet as one. The others are dealt into blocks of about BLOCK_ROWS around sampled
    vectors, so a crowded place makes more blocks, not larger ones. Blocks that may hold links meet in pairs, first as
    cover trees of short sketches, which lose no link. Only vectors that have a near sketch in the other block are then
    shipped whole and compared exactly, by cover trees of their own.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = rows.where(usable).groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    distinct = write_table(distinct, fresh_path(spark, "vectors"))
    links = None
    for length in [r[0] for r in distinct.select(F.size("vector")).distinct().collect()]:
        found = _links(distinct.where(F.size("vector") == length), cosine)
        links = found if links is None else links.union(found)
    own = distinct.select("vector", "node", F.col("copies") - 1)
    if links is None:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    links = write_table(links, fresh_path(spark, "vector-links"))
    near = links.groupBy("node").agg(F.sum("n").alias("n"))
    found = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    own = distinct.join(near, "node", "left").join(found, "node", "left").select(
        "vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    out = rows.withColumn("vector", F.when(usable, F.col("vector"))).join(own, "vector", "left")
    return out.select("id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def sketch_axes(length: int) -> np.ndarray:
    """Orthonormal axes of a random subspace with SKETCH_SHARE of the dimensions; always the same for a length."""
    random = np.random.default_rng(42).standard_normal((length, math.ceil(length * SKETCH_SHARE)))
    return np.linalg.qr(random)[0]


def sketches(units: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Unit vectors in fewer dimensions, whose cosines are never below those of ``units``.

    A sketch holds the vector's part along the axes and the length of the rest. Two rests can't have a
    larger product than that of their lengths.
    """
    along = units @ axes
    rest = np.sqrt(np.maximum(0.0, 1 - np.einsum("ij,ij->i", along, along)))
    return np.column_stack([along, rest]).astype(np.float32)


def _links(distinct: DataFrame, cosine: float) -> DataFrame:
    """(node, n, root): how many rows a vector links with in a pair of blocks, and a link that keeps the pair's groups together."""
    spark = distinct.sparkSession
    wanted = min(MAX_CENTRES, -(-distinct.count() // BLOCK_ROWS))
    sample = [r[0] for r in distinct.orderBy(F.xxhash64("node"), "node").limit(wanted).select("vector").collect()]
    centres = units_of(np.array(sample))
    known = spark.sparkContext.broadcast((centres, sketch_axes(centres.shape[1])))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, axes = known.value
        for batch in batches:
            if batch.num_rows:
                units = units_of(_matrix(batch.column(0)))
                near = (units @ centres.T).argmax(axis=1)
                far = np.linalg.norm(units - centres[near], axis=1)
                short = sketches(units, axes)
                offsets = pa.array(np.arange(len(short) + 1, dtype=np.int32) * short.shape[1])
                columns = [batch.column(1), pa.array(near), pa.array(far), pa.ListArray.from_arrays(offsets, pa.array(short.ravel()))]
                yield pa.RecordBatch.from_arrays(columns, ["node", "centre", "far", "sketch"])

    placed = distinct.select("vector", "node").mapInArrow(place, "node long, centre long, far double, sketch array<float>")
    placed = write_table(placed, fresh_path(spark, "placed-vectors"))
    pieces = placed.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("pieces"))
    dealt = placed.join(F.broadcast(pieces), "centre")  # at most MAX_CENTRES rows
    dealt = dealt.withColumn("piece", F.pmod(F.xxhash64("node"), "pieces"))
    members = F.collect_list(F.struct("sketch", "node")).alias("members")
    blocks = dealt.groupBy("centre", "piece").agg(F.max("far").alias("radius"), members)
    blocks = blocks.select(F.struct("centre", "piece").alias("block"), "radius", "members.sketch", "members.node")

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, radius, short, nodes in zip(*batch.columns):
                short = _matrix(short.values)
                order, levels = plant(short)
                yield pa.RecordBatch.from_pydict({
                    "block": [block.as_py()], "radius": [radius.as_py()], "sketches": [short[order].ravel()],
                    "nodes": [nodes.values.to_numpy()[order]], "levels": [levels],
                }, planted)

    planted = pa.schema([
        ("block", pa.struct([("centre", pa.int64()), ("piece", pa.int64())])), ("radius", pa.float64()), ("sketches", pa.list_(pa.float32())),
        ("nodes", pa.list_(pa.int64())), ("levels", pa.list_(pa.list_(pa.int32()))),
    ])
    kinds = f"block {BLOCK}, radius double, sketches array<float>, nodes array<long>, levels array<array<int>>"
    blocks = write_table(blocks.mapInArrow(trees, kinds), fresh_path(spark, "vector-trees"))
    near = write_table(_candidates(blocks, centres, cosine), fresh_path(spark, "near-vectors"))
    return _exact_links(near.join(distinct, "node"), cosine)


def _candidates(blocks: DataFrame, centres: np.ndarray, cosine: float) -> DataFrame:
    """(one, other, second, node): for each pair of blocks, the vectors whose sketch is near one of the other block's.

    ``second`` tells which of the two blocks holds the vector. A pair gives each vector at most once, however many are near it.
    """
    spark = blocks.sparkSession
    sizes = blocks.select("block.*", "radius").orderBy("centre", "piece").collect()
    centre, covering = np.array([r["centre"] for r in sizes], np.int64), np.array([r["radius"] for r in sizes])
    piece, reach = np.array([r["piece"] for r in sizes], np.int64), math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9
    known = spark.sparkContext.broadcast((centres, centre, piece, covering))  # one row per block, each of thousands of vectors

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, centre, piece, covering = known.value
        block = lambda at: pa.StructArray.from_arrays([pa.array(centre[at]), pa.array(piece[at])], ["centre", "piece"])
        for batch in batches:
            for i in batch.column(0).to_pylist():
                apart = np.linalg.norm(centres[centre[i:]] - centres[centre[i]], axis=1)
                near = np.flatnonzero(apart <= covering[i:] + covering[i] + reach) + i
                yield pa.RecordBatch.from_arrays([block(np.full(len(near), i)), block(near)], ["one", "other"])

    pairs = spark.range(len(sizes)).mapInArrow(meet, f"one {BLOCK}, other {BLOCK}")
    named = lambda side: blocks.select(F.col("block").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in ("sketches", "nodes", "levels")])
    # A stated number of tasks, as pairs of blocks are small to ship but long to compare.
    tasks = max(1, min(MAX_TASKS, len(sizes) * (len(sizes) + 1) // 2))
    work = pairs.join(named("one"), "one").join(named("other"), "other").repartition(tasks, "one", "other")
    names = work.columns

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(names.index(name))[row]
                one, other = get("one").as_py(), get("other").as_py()
                trees, nodes = [], []
                for side in ("one",) if one == other else ("one", "other"):
                    node = get(f"{side}_nodes").values.to_numpy()
                    levels = [level.values.to_numpy() for level in get(f"{side}_levels").values]
                    trees.append(CoverTree(get(f"{side}_sketches").values.to_numpy().reshape(len(node), -1), levels))
                    nodes.append(node)
                near = [np.zeros(len(node), bool) for node in nodes]
                for i, j in near_pairs(trees[0], trees[-1], cosine - 1e-5):  # sketches are in single precision
                    near[0][i], near[-1][j] = True, True
                for second, (node, found) in enumerate(zip(nodes, near)):
                    n = int(found.sum())
                    yield pa.RecordBatch.from_pydict({"one": [one] * n, "other": [other] * n, "second": [bool(second)] * n, "node": node[found]}, kinds)

    kinds = pa.schema([(side, pa.struct([("centre", pa.int64()), ("piece", pa.int64())])) for side in ("one", "other")] + [("second", pa.bool_()), ("node", pa.int64())])
    return work.mapInArrow(compare, f"one {BLOCK}, other {BLOCK}, second boolean, node long")


def _exact_links(near: DataFrame, cosine: float) -> DataFrame:
    """The links of ``_links``, from the whole vectors of what is left of each pair of blocks."""
    members = F.collect_list(F.struct("second", "vector", "node", "copies")).alias("members")
    groups = near.groupBy("one", "other").agg(members)
    groups = groups.select((F.col("one") == F.col("other")).alias("same"), "members.second", "members.vector", "members.node", "members.copies")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, second, vectors, nodes, copies in zip(*batch.columns):
                second = second.values.to_numpy(zero_copy_only=False)
                units, trees, orders = units_of(_matrix(vectors.values)), [], []
                for side in (False,) if same.as_py() else (False, True):
                    own = np.flatnonzero(second == side)
                    order, levels = plant(units[own])
                    trees.append(CoverTree(units[own[order]], levels))
                    orders.append(own[order])
                node, copy = nodes.values.to_numpy(), copies.values.to_numpy()
                root, n = np.arange(len(node)), np.zeros(len(node), np.int64)
                for i, j in near_pairs(trees[0], trees[-1], cosine):
                    i, j = orders[0][i], orders[-1][j]
                    np.add.at(n, i, copy[j])
                    np.add.at(n, j, copy[i])
                    root = local_roots(len(node), np.concatenate([i, np.arange(len(node))]), np.concatenate([j, root]))
                linked = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(n[linked]), pa.array(node[root[linked]])], ["node", "n", "root"])

    return groups.mapInArrow(links, "node long, n long, root long")
