"""Connected components: inside one task with numpy, and over a links table with Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retcast.llm.inputs import stage


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees of ``a`` and ``b``; every entry of ``root`` names its tree's least node."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            up = root[root]
            if (up == root).all():
                break
            root = up


def spanning_links(bucket: np.ndarray, fp: np.ndarray, node: np.ndarray, member: np.ndarray,
                   max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from nodes to the least node of their group of near fingerprints.

    Two rows are near if they share a bucket, one of them is a member of it
    and their fingerprints differ in at most ``max_bits`` bits.  Rows are
    compared with the one at distance 1, 2, ... behind them, so memory stays in
    proportion to the rows however many are near.
    """
    order = np.lexsort((~member.astype(bool), bucket))
    bucket, fp, node, member = bucket[order], fp[order].view(np.uint64), node[order], member[order].astype(bool)
    nodes, index = np.unique(node, return_inverse=True)
    root = np.arange(len(nodes))
    change = np.flatnonzero(np.concatenate([bucket[1:] != bucket[:-1], [True]]))
    end = change[np.searchsorted(change, np.arange(len(bucket)))]
    left = np.flatnonzero(member)
    step = 1
    while True:
        left = left[left + step <= end[left]]
        if not len(left):
            break
        near = left[np.bitwise_count(fp[left] ^ fp[left + step]) <= max_bits]
        if len(near):
            root = _merge(root, index[near], index[near + step])
        step += 1
    linked = np.flatnonzero(root != np.arange(len(root)))
    return nodes[linked], nodes[root[linked]]


def component_labels(links: DataFrame) -> DataFrame:
    """``(node, component)``: the least node of every linked node's component.

    Alternating star contraction.  The large star links each node's greater
    neighbours to its least neighbour, the small star does so with the smaller
    ones; both keep components, and after a few rounds every node is linked to
    the least one alone.  Minima are aggregated before they are joined back, so
    a node with very many neighbours does not burden one task.
    """
    def star(edges: DataFrame, large: bool) -> DataFrame:
        if large:
            edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        linked = edges.join(least, "a")
        moved = linked.where(F.col("b") > F.col("a")) if large else linked
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not large:
            moved = moved.unionByName(least.select("a", F.col("m").alias("b")))
        return (moved.where(F.col("a") != F.col("b"))
                .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def state(edges: DataFrame) -> tuple:
        row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                        F.sum(F.xxhash64("b", "a").cast("decimal(20,0)"))).first()
        return tuple(row)

    edges = stage(links.where(F.col("a") != F.col("b"))
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = state(edges)
    while before[0]:
        edges = stage(star(star(edges, True), False), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
