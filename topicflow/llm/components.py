"""Connected components of a link table, computed by joins and grouped minima."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.session import fresh_path, write_table


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and the links left[k] - right[k]: the smallest node that each node reaches."""
    root = np.arange(n)
    while True:
        a, b = root[left], root[right]
        open_ = a != b
        if not open_.any():
            return root
        left, right, a, b = left[open_], right[open_], a[open_], b[open_]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != (up := root[root])).any():
            root = up


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked id that is not the smallest of its component.

    ``links`` has columns a and b, two ids of one type; null ids and self links are ignored, and
    repeated links and either direction mean the same. Each round links larger neighbours to the
    smallest one and then smaller neighbours likewise, until only stars remain. The links of a
    round are written to the shared folder, so a lost executor costs one round at most. A much
    linked node is met by grouped minima and joins only, which Spark can aggregate early and split.
    """
    spark = links.sparkSession
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    edges, before = write_table(edges.distinct(), fresh_path(spark, "links")), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if state[0] == 0 or state == before:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        before = state
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(lowest, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        edges = write_table(small.union(lowest).distinct(), fresh_path(spark, "links"))
