"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

A document's 64-bit fingerprint takes, for each bit, the majority over the
hashes of its word shingles.  Fingerprints that differ in a few bits are found
through tables on segments of the fingerprint: if two differ in at most ``r``
bits over ``m`` segments, then one of the first ``r mod m + 1`` segments differs
in at most ``r div m`` bits, or a later one in at most ``r div m - 1``.  Every
fingerprint therefore looks into each table at a small Hamming ball around its
segment, and the matches' complete distances are verified.

Equal fingerprints are one entry.  The members of a table bucket are linked
inside a task, which returns a spanning forest instead of all pairs; buckets
beyond ``BUCKET_ROWS`` are cut into blocks, and each pair of blocks is a group
of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retcast.llm.components import component_labels, spanning_links
from retcast.llm.inputs import broadcast_if_small, look_up, stage

BITS = 64
BUCKET_ROWS = 20_000
# Rows that a task compares at a time; a bucket is never cut here.
CHUNK_ROWS = 200_000

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text as a signed 64-bit number; without words it is 0.

    Words are separated by ASCII white space and A-Z is lower-cased.  A text
    with fewer words than a shingle has one shingle of all its words.
    """
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for first in range(0, n, 1 << 16):  # bounded memory for very long texts
        last = min(n, first + (1 << 16))
        parts = [words[first + k:last + k] for k in range(min(shingle, len(words)))]
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*parts))], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > n, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint)`` of every document."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(key, simhash(F.col(text)).alias("fingerprint"))


def segment_tables(segments: int, max_bits: int) -> list[tuple[int, int, int]]:
    """``(shift, width, radius)`` of every segment that must be searched."""
    edges = [BITS * i // segments for i in range(segments + 1)]
    radius, rest = divmod(max_bits, segments)
    tables = [(a, b - a, radius if i <= rest else radius - 1) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    return [t for t in tables if t[2] >= 0]


def bucket_keys(fp: Column, segments: int, max_bits: int, guests: bool = True) -> Column:
    """Array of ``(table, segment value, member)``: the buckets a fingerprint looks into.

    A fingerprint is a member of the bucket of its own segment value and a
    guest in those of its Hamming ball, which ``guests=False`` leaves out.
    """
    keys = []
    for table, (shift, width, radius) in enumerate(segment_tables(segments, max_bits)):
        own = F.shiftrightunsigned(fp, shift).bitwiseAND(F.lit((1 << width) - 1))
        masks = [sum(1 << b for b in flipped) for k in range(1, radius * guests + 1)
                 for flipped in combinations(range(width), k)]
        for mask in [0, *masks]:
            keys.append(F.struct(F.lit(table).alias("table"), own.bitwiseXOR(F.lit(mask)).alias("segment"),
                                 F.lit(mask == 0).alias("member")))
    return F.array(*keys)


def link_buckets(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Spanning links of near fingerprints inside buckets; rows arrive sorted by bucket."""
    def links(table: pa.Table) -> pa.RecordBatch:
        bucket, fp, node, member = (table[c].to_numpy() for c in ("bucket", "fingerprint", "node", "member"))
        a, b = spanning_links(bucket, fp, node, member, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= CHUNK_ROWS:
            table = pa.Table.from_batches(waiting)
            bucket = table["bucket"].to_numpy()
            whole = int(np.searchsorted(bucket, bucket[-1]))
            if whole:
                yield links(table.slice(0, whole))
                waiting = table.slice(whole).to_batches()
    if waiting:
        yield links(pa.Table.from_batches(waiting))


def near_links(distinct: DataFrame, max_bits: int, segments: int = 3, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``(a, b)`` between nodes whose groups of near fingerprints are connected.

    ``distinct`` is a written table with a ``node`` number for each distinct
    ``fingerprint``.  Links are a spanning forest per bucket, so their number
    grows with the fingerprints and not with the pairs.
    """
    keyed = distinct.select("node", "fingerprint", F.explode(
        bucket_keys(F.col("fingerprint"), segments, max_bits)).alias("k")).select(
        "node", "fingerprint", F.xxhash64("k.table", "k.segment").alias("bucket"), "k.member")
    own = distinct.select(F.explode(bucket_keys(F.col("fingerprint"), segments, max_bits, guests=False)).alias("k"))
    large = stage(own.groupBy(F.xxhash64("k.table", "k.segment").alias("bucket")).count()
                  .where(F.col("count") > bucket_rows), "large_buckets")
    if not large.isEmpty():
        blocks = F.ceil(F.col("count") / bucket_rows).cast("int")
        mine = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
        cells = F.transform(F.sequence(F.lit(0), blocks - 1), lambda j: F.xxhash64(
            F.col("bucket"), F.least(mine, j), F.greatest(mine, j)))
        keyed = keyed.join(broadcast_if_small(large), "bucket", "left").select(
            "node", "fingerprint", "member", F.explode(
                F.when(F.col("count").isNull(), F.array("bucket")).otherwise(cells)).alias("bucket"))
    return (keyed.select("bucket", "fingerprint", "node", "member").repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(lambda batches: link_buckets(batches, max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, segments: int = 3,
                    key: str = "doc_id", text: str = "text", bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``(key, fingerprint, component_id)``: the group of every document.

    Two documents are linked if their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest key that links lead to.
    Keys are integers.  Texts without words share fingerprint 0 and are linked
    like others; repeated rows stay; an empty table gives no rows.  Fewer
    ``segments`` make buckets smaller and Hamming balls larger: 3 suit up to
    about a billion fingerprints, 2 more.
    """
    prints = stage(fingerprints(docs, shingle, key, text), "fingerprints")
    distinct = stage(prints.groupBy("fingerprint").agg(F.min(key).alias("node"), F.count("*").alias("n")),
                     "distinct_fingerprints")
    labels = component_labels(near_links(distinct.where(F.col("node").isNotNull()), max_bits, segments, bucket_rows))
    groups = stage(distinct.join(labels, "node", "left").select(
        "fingerprint", "n", F.coalesce("component", "node").alias("component_id")), "fingerprint_groups")
    return look_up(prints, groups, "fingerprint", "n").select(key, "fingerprint", "component_id")
