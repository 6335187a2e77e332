"""Merkle trees over the rows of a table: proofs for each row, and new versions that share all nodes but a changed row's ancestors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.operators.sequence import assign_ids
from topicflow.session import fresh_path, ship_package, write_table

BLOCK_LEVELS = 8  # levels of a tree that one block holds, over 2 ** 8 nodes at most


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts joined, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and itself, or "-" if null."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


@dataclass
class Tree:
    """A forest of trees, one for each group of rows, whose roots are the leaves of one more tree.

    ``leaves`` has (tree, at, row): each given row with its group's tree and its place in it. Each table in
    ``blocks`` has (tree, at, steps) for the nodes at the bottom of one layer of blocks; steps are the siblings on the
    way up through the block, as the text before and after the node's own digest. ``subroots`` has (tree, subroot,
    place), the last being the leaf's place in the upper tree, whose blocks are ``upper_blocks``. ``root`` is its root.
    """

    leaves: DataFrame
    blocks: list[DataFrame]
    subroots: DataFrame
    upper_blocks: list[DataFrame]
    root: str | None


def fold_block(digests: list[str], levels: int) -> tuple[list[list[dict]], str]:
    """(steps of each node, digest at the top) of a block over ``digests``, joined in twos so many times; a last odd one goes up alone."""
    steps: list[list[dict]] = [[] for _ in digests]
    for level in range(levels):
        pairs = [digests[k : k + 2] for k in range(0, len(digests), 2)]
        for k, own in enumerate(steps):
            pair, right = pairs[k >> level + 1], k >> level & 1
            own.append({"before": pair[0] if right else "", "after": "" if right else "".join(pair[1:])})
        digests = [sha256("".join(pair).encode()).hexdigest() for pair in pairs]
    return steps, digests[0]


def _layer(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One layer of blocks over ``nodes`` (tree, nodes, at, digest): each node's steps, and the nodes at the top of the blocks.

    ``nodes`` counts a tree's nodes in this layer. Blocks are aligned, so those of a layer never need each other.
    """
    spark = nodes.sparkSession
    ship_package(spark)
    block = F.shiftright("at", BLOCK_LEVELS).alias("block")
    blocks = nodes.groupBy("tree", "nodes", block).agg(F.sort_array(F.collect_list(F.struct("at", "digest"))).alias("bottom"))
    kind = pa.list_(pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(k, 8) for batch in batches for k in range(0, batch.num_rows, 8)):
            levels = [min(BLOCK_LEVELS, (n - 1).bit_length()) for n in part.column("nodes").to_pylist()]
            folded = [fold_block([n["digest"] for n in bottom], k) for bottom, k in zip(part.column("bottom").to_pylist(), levels)]
            columns = [part.column("tree"), part.column("nodes"), part.column("block"), pa.array([f[0] for f in folded], kind), pa.array([f[1] for f in folded])]
            yield pa.RecordBatch.from_arrays(columns, ["tree", "nodes", "block", "steps", "digest"])

    found = "tree string, nodes long, block long, steps array<array<struct<before:string,after:string>>>, digest string"
    blocks = write_table(blocks.mapInArrow(run, found), fresh_path(spark, "tree-blocks"))
    tops = blocks.select("tree", F.ceil(F.col("nodes") / 2**BLOCK_LEVELS).alias("nodes"), F.col("block").alias("at"), "digest")
    steps = blocks.select("tree", "block", F.posexplode("steps").alias("place", "steps"))
    return steps.select("tree", (F.shiftleft("block", BLOCK_LEVELS) + F.col("place")).alias("at"), "steps"), tops


def _layers(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Layers of blocks over ``nodes`` until each tree has one node; these nodes."""
    layers = []
    while (nodes.agg(F.max("nodes")).first()[0] or 0) > 1:
        steps, nodes = _layer(nodes)
        layers.append(steps)
    return layers, nodes


def build_tree(rows: DataFrame, group: str, order: list[str], leaf: str) -> Tree:
    """The tree over ``rows``, whose column ``leaf`` has their digests.

    Each value of ``group`` has a tree of its own, its leaves by ``order`` and then their digests; the groups' roots, by group, are
    the leaves of the upper tree. Nulls come first, texts go by their UTF-8 bytes, and repeated rows are leaves of
    their own. An empty table has no root. All columns of ``rows`` are kept in a column row, whatever their names.

    A tree is built in aligned blocks of 256 nodes, the tops of one layer being the nodes of the next, so the largest
    group costs more tasks and no larger ones.
    """
    spark, row = rows.sparkSession, F.col("row")
    tree = F.coalesce(F.concat(F.lit("="), row[group].cast("string")), F.lit(""))
    leaves = rows.select(F.struct("*").alias("row")).withColumn("tree", tree)
    leaves = assign_ids(leaves, ["tree", *[row[c] for c in order], row[leaf]], id_col="number")
    trees = write_table(leaves.groupBy("tree").agg(F.min("number").alias("first"), F.count("*").alias("nodes")), fresh_path(spark, "trees"))
    leaves = leaves.join(trees, "tree").select("tree", (F.col("number") - F.col("first")).alias("at"), "nodes", "row")
    blocks, subroots = _layers(leaves.select("tree", "nodes", "at", row[leaf].alias("digest")))
    subroots = assign_ids(subroots.select("tree", F.col("digest").alias("subroot")), ["tree"], id_col="place", start=0)
    subroots = write_table(subroots, fresh_path(spark, "subroots"))
    upper = subroots.select(F.lit("").alias("tree"), F.lit(subroots.count()).cast("long").alias("nodes"), F.col("place").alias("at"), F.col("subroot").alias("digest"))
    upper_blocks, root = _layers(upper)
    top = root.first()
    return Tree(leaves.drop("nodes"), blocks, subroots, upper_blocks, top["digest"] if top else None)


def _climb(versions: DataFrame, layer: DataFrame) -> DataFrame:
    """Carry each version through one layer: copy the node's ancestors with the new digest below them."""
    new = F.aggregate("steps", F.col("path"), lambda path, s: F.array_append(path, digest(s["before"], F.element_at(path, -1), s["after"])))
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["before"], s["after"])), "")
    return versions.join(layer, ["tree", "at"]).withColumns(
        {"path": new, "siblings": F.concat("siblings", siblings), "at": F.shiftright("at", BLOCK_LEVELS)}
    ).drop("steps")


def new_versions(tree: Tree, changed: DataFrame, leaf: Column) -> DataFrame:
    """(row, path, siblings, subroot): a version of ``tree`` for each row of ``changed``, in which that row's leaf alone is another, ``leaf``.

    ``changed`` are rows of ``tree.leaves``. ``path`` has the version's own nodes, from the leaf to its root; it shares all others
    with ``tree``. ``siblings`` are the digests that prove the leaf, from its level up and joined, and ``subroot`` is the
    unchanged root of its group. Versions don't meet in one task: each joins the steps of its own nodes only.
    """
    versions = changed.select("tree", "at", "row", F.array(leaf).alias("path"), F.lit("").alias("siblings"))
    for layer in tree.blocks:
        versions = _climb(versions, layer)
    versions = versions.drop("at").join(tree.subroots, "tree").withColumnRenamed("place", "at").withColumn("tree", F.lit(""))
    for layer in tree.upper_blocks:
        versions = _climb(versions, layer)
    return versions.select("row", "path", "siblings", "subroot")
