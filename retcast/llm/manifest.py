"""Merkle manifest of a dataset: one root digest that covers every record.

Each group of records (a source, say) has its own tree, whose leaves ascend by
key; the trees' roots, in the order of the group names, are the leaves of one
last tree.  Every three neighbouring nodes are hashed into one node of the next
level.  A record together with its siblings on the way up proves that it
belongs to the dataset, and a record that was changed no longer leads to the
root.

Leaves are not sorted to find their places.  The keys of a group are kept as a
bitmap of 64-bit words, empty words left out, with a directory of popcounts
above it; a key's rank in that bitmap is its leaf's place.  Nodes are then
gathered in slot arrays of ``BLOCK`` neighbours, keyed by tree and place, and
each array is reduced by several levels at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from retcast.llm.inputs import stage

FAN_OUT = 3
# Levels that one slot array is reduced by, and the nodes it holds at most.
BLOCK_LEVELS = 6
BLOCK = FAN_OUT ** BLOCK_LEVELS
# A step of the popcount directory covers so many bits of a key, so no ordered window has more than 2 ** 15 rows.
STEP_BITS = 15
DIRECTORY_STEPS = 3
# The bitmap word of records without a key, below that of every 64-bit key.
NO_KEY_WORD = -(2 ** 57) - 1

NODES = "array<struct<slot:int,digest:binary,key:long,presented:binary>>"


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 of a record as hex text.

    Each value is written as its UTF-8 length, a colon and the value, and a
    null as a dash, so different records never have the same text.
    """
    def written(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[written(c) for c in columns]), 256)


def digest(nodes: Sequence[str]) -> str:
    """Digest of neighbouring nodes (hex text)."""
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _starts(counts: DataFrame, steps: int = DIRECTORY_STEPS) -> DataFrame:
    """``(tree, word, start)``: records of the tree before each bitmap word.

    Popcounts are added up inside runs of ``2 ** STEP_BITS`` words, and the
    totals of the runs in the same way one step above.
    """
    run = F.shiftright("word", STEP_BITS)
    inside = W.partitionBy("tree", *([run] if steps else [])).orderBy("word").rowsBetween(W.unboundedPreceding, -1)
    local = counts.select("tree", "word", F.coalesce(F.sum("n").over(inside), F.lit(0)).alias("start"))
    if not steps:
        return local
    above = _starts(counts.groupBy("tree", run.alias("word")).agg(F.sum("n").alias("n")), steps - 1)
    above = above.select("tree", F.col("word").alias("run"), F.col("start").alias("before"))
    return local.withColumn("run", run).join(above, ["tree", "run"]).select(
        "tree", "word", (F.col("start") + F.col("before")).alias("start"))


def _tie_order(rows: DataFrame) -> DataFrame:
    """``tie``: place of each record among those with the same tree and key, by digest.

    One key may have any number of records, so they are numbered within parts
    that share the first digits of the digest.
    """
    rows = rows.withColumn("part", F.conv(F.substring(F.hex("digest"), 1, 3), 16, 10).cast("int"))
    same = ["tree", "word", "bit"]
    offsets = rows.groupBy(*same, "part").count().withColumn(
        "offset", F.coalesce(F.sum("count").over(
            W.partitionBy(*same).orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))).drop("count")
    order = F.row_number().over(W.partitionBy(*same, "part").orderBy("digest", "presented")) - 1
    return (rows.withColumn("order", order).join(offsets, [*same, "part"])
            .withColumn("tie", F.col("offset") + F.col("order")).drop("part", "offset", "order"))


def leaf_places(leaves: DataFrame) -> DataFrame:
    """Add ``place``, the rank of each leaf in its tree, read from the bitmap of keys.

    ``leaves`` is a written table with ``tree``, ``key``, ``digest`` and
    ``presented``.  Records without a key come first; records with the same
    key follow each other by digest.
    """
    leaves = leaves.withColumns({"word": F.coalesce(F.shiftright("key", 6), F.lit(NO_KEY_WORD)),
                                 "bit": F.coalesce(F.col("key").bitwiseAND(63), F.lit(0)).cast("int")})
    copies = leaves.groupBy("tree", "word", "bit").agg(F.count("*").alias("copies"))
    repeated = F.collect_list(F.when(F.col("copies") > 1, F.struct("bit", (F.col("copies") - 1).alias("more"))))
    words = stage(copies.groupBy("tree", "word").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.sum("copies").alias("n"), repeated.alias("repeated")), "manifest_bitmap")
    ranks = words.join(_starts(words.select("tree", "word", "n")), ["tree", "word"])
    found = leaves.join(ranks, ["tree", "word"])
    if words.where(F.size("repeated") > 0).isEmpty():
        found = found.withColumn("tie", F.lit(0))
    else:
        has_copies = F.exists("repeated", lambda r: r["bit"] == F.col("bit"))
        found = found.where(~has_copies).withColumn("tie", F.lit(0)).unionByName(_tie_order(found.where(has_copies)))
    below = F.bit_count(F.expr("shiftleft(shiftleft(bits, 63 - bit), 1)"))
    more = F.aggregate("repeated", F.lit(0).cast("long"),
                       lambda n, r: n + F.when(r["bit"] < F.col("bit"), r["more"]).otherwise(0))
    return found.select("tree", (F.col("start") + below + more + F.col("tie")).cast("long").alias("place"),
                        "digest", "key", "presented")


def _levels(nodes: list[str], block: int) -> list[list[str]]:
    """A slot array and the levels above it, lowest first.

    An array that is its tree's only one ends with the tree's root.
    """
    levels = [nodes]
    alone = block == 0 and len(nodes) < BLOCK
    while len(levels) <= BLOCK_LEVELS and not (alone and len(levels[-1]) == 1):
        below = levels[-1]
        levels.append([digest(below[i:i + FAN_OUT]) for i in range(0, len(below), FAN_OUT)])
    return levels


def _path(levels: list[list[str]], slot: int) -> list[str]:
    """Siblings of a node on its way up: on each level those to the left, then those to the right."""
    path = []
    for level in levels[:-1]:
        first = slot - slot % FAN_OUT
        path += ["".join(level[first:slot]), "".join(level[slot + 1:first + FAN_OUT])]
        slot //= FAN_OUT
    return path


def _arrays(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.StructArray, list[int], list[list[str]]]]:
    """For each row: its number, its nodes, their slots, and the levels above them."""
    for i, (nodes, block) in enumerate(zip(batch.column("nodes"), batch.column("block").to_pylist())):
        nodes = nodes.values
        slots = nodes.field("slot").to_pylist()
        placed = [""] * len(slots)
        for slot, value in zip(slots, nodes.field("digest").to_pylist()):
            placed[slot] = value.hex()
        yield i, nodes, slots, _levels(placed, block)


def _reduce(nodes: DataFrame, name: str) -> list[DataFrame]:
    """Slot arrays of all levels, lowest first, as ``(tree, block, nodes, root)``.

    ``nodes`` has ``tree``, ``place``, ``digest``, ``key`` and ``presented``.
    The last table has one row for each tree.
    """
    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = [bytes.fromhex(levels[-1][0]) for *_, levels in _arrays(batch)]
            yield batch.append_column("root", pa.array(roots, pa.binary()))

    done: list[DataFrame] = []
    while not done or not done[-1].where("block > 0").isEmpty():
        slot = (F.col("place") % BLOCK).cast("int").alias("slot")
        arrays = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).cast("long").alias("block")).agg(
            F.collect_list(F.struct(slot, "digest", "key", "presented")).cast(NODES).alias("nodes"))
        done.append(stage(arrays.mapInArrow(tops, f"tree string, block long, nodes {NODES}, root binary"),
                          f"{name}_{len(done)}"))
        nodes = done[-1].select("tree", F.col("block").alias("place"), F.col("root").alias("digest"),
                                F.lit(None).cast("long").alias("key"), F.lit(None).cast("binary").alias("presented"))
    return done


def _node_paths(arrays: DataFrame) -> DataFrame:
    """``(tree, place, path)`` of every node in slot arrays that have a ``path`` themselves."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, slots, levels in _arrays(batch):
                tree, block, above = (batch.column(c)[i].as_py() for c in ("tree", "block", "path"))
                yield pa.RecordBatch.from_pydict(
                    {"tree": [tree] * len(slots), "place": [block * BLOCK + s for s in slots],
                     "path": [_path(levels, s) + above for s in slots]},
                    schema=pa.schema([("tree", pa.string()), ("place", pa.int64()), ("path", pa.list_(pa.string()))]))

    return arrays.mapInArrow(walk, "tree string, place long, path array<string>")


def _down(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """The lowest slot arrays with their ``path`` to the root.  ``top``: ``(tree, path)``."""
    arrays = levels[-1].join(top, "tree")
    for lower in reversed(levels[:-1]):
        arrays = lower.join(_node_paths(arrays).withColumnRenamed("place", "block"), ["tree", "block"])
    return arrays


def _order_trees(roots: DataFrame) -> DataFrame:
    """``place`` of every tree in the order of its name, without one task that has all trees."""
    numbered = stage(roots.orderBy("tree").withColumn("at", F.monotonically_increasing_id()), "manifest_trees")
    part, within = F.shiftright("at", 33), F.col("at").bitwiseAND(2 ** 33 - 1)
    sizes = numbered.groupBy(part.alias("part")).count()
    # One row for each partition of the sort.
    offsets = sizes.select("part", F.coalesce(F.sum("count").over(
        W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("offset"))
    return (numbered.withColumn("part", part).join(F.broadcast(offsets), "part")
            .select("tree", "root", (F.col("offset") + within).alias("place")))


def verify_records(records: DataFrame) -> DataFrame:
    """Build the manifest and check each record against it.

    ``records`` has ``group`` (string), ``key`` (long), ``leaf`` (the record's
    digest when the manifest is built, hex text) and ``presented`` (the digest
    of the record as it is found at the check; null: unchanged).  Returns, for
    each record, ``key``, ``leaf``, ``subroot`` (root of its group), ``root``,
    ``proof_sha256`` (digest of all its siblings, from the lowest level up),
    ``folded_root`` (the root that the presented record leads to) and
    ``verified``.

    A null group is a group of its own, before all others.  Records without a
    key come first in their group, and records with the same key stand by
    digest, so repeated rows give the same result in any order.  An empty
    table gives an empty result.
    """
    leaves = stage(records.select(
        # A group's name gets a mark in front, so that a null group has a name too and comes first.
        F.coalesce(F.concat(F.lit("="), F.col("group")), F.lit("")).alias("tree"), F.col("key").cast("long").alias("key"),
        F.unhex("leaf").alias("digest"),
        F.when(F.col("presented") != F.col("leaf"), F.unhex("presented")).alias("presented")), "manifest_leaves")
    trees = _reduce(leaf_places(leaves), "manifest_nodes")
    subroots = _order_trees(trees[-1].select("tree", "root"))
    summit = _reduce(subroots.select(F.lit("").alias("tree"), "place", F.col("root").alias("digest"),
                                     F.lit(None).cast("long").alias("key"), F.lit(None).cast("binary").alias("presented")),
                     "manifest_roots")
    top = summit[-1].select(F.lower(F.hex("root"))).first()
    root = top[0] if top else ""
    no_path = summit[-1].select("tree").distinct().withColumn("path", F.array().cast("array<string>"))
    to_root = _node_paths(_down(summit, no_path)).select("place", "path")
    group_paths = stage(subroots.join(to_root, "place").select("tree", F.col("root").alias("subroot"), "path"),
                        "manifest_paths")
    arrays = _down(trees, group_paths.select("tree", "path")).join(group_paths.select("tree", "subroot"), "tree")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, nodes, slots, levels in _arrays(batch):
                above, subroot = batch.column("path")[i].as_py(), batch.column("subroot")[i].as_py().hex()
                proofs, folded = [], []
                for slot, presented in zip(slots, nodes.field("presented").to_pylist()):
                    path = _path(levels, slot) + above
                    proofs.append(digest(path))
                    node = presented.hex() if presented else levels[0][slot]
                    for left, right in zip(path[::2], path[1::2]):
                        node = digest((left, node, right))
                    folded.append(node)
                n = len(slots)
                yield pa.RecordBatch.from_pydict({
                    "key": nodes.field("key"), "leaf": [levels[0][s] for s in slots], "subroot": [subroot] * n,
                    "root": [root] * n, "proof_sha256": proofs, "folded_root": folded,
                    "verified": [f == root for f in folded]})

    return arrays.select("block", "nodes", "path", "subroot").mapInArrow(
        check, "key long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
               "verified boolean")
