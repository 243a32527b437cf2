"""Sharding of records by weighted rendezvous hashing.

Every record scores each shard with a hash of its key and the shard number,
scaled by the shard's weight, and goes to the best one.  The choice depends on
nothing but the key and the shards, and a new shard only takes the records for
which it scores best; no record moves between the old shards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

# Slots are numbered range by range; a shard has at least MIN_RANGES of them and
# further ones as rows are added, so that a range keeps about RANGE_ROWS rows.
MIN_RANGES = 64
RANGE_ROWS = 50_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that ``key`` belongs to.

    Shard ``i`` receives a share of keys proportional to ``weights[i]``; weight
    0 receives none.  A null key hashes like any other value.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a positive weight")
    costs = []
    for shard, weight in enumerate(weights):
        if weight <= 0:
            continue
        # 53 hash bits make a uniform number strictly between 0 and 1.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        costs.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("cost"),
                              F.lit(shard).alias("shard")))
    return F.array_min(F.array(*costs))["shard"]


def assign_shards(df: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard`` and a gapless ``slot`` from 0 within each shard.

    Columns of these names in ``df`` are replaced; all others pass through.
    Rows are spread over ranges by a hash of all their columns, ranges are
    counted, and each row's slot is its range's offset plus its place in the
    range.  Equal rows receive neighbouring slots.  An empty table gives an
    empty result.
    """
    df = df.drop("shard", "slot")
    columns = df.columns
    ranges = max(MIN_RANGES, math.ceil(df.count() / (len(weights) * RANGE_ROWS)))
    placed = (df.withColumn("shard", rendezvous_shard(F.col(key), weights))
              .withColumn("_row_hash", F.xxhash64(*columns))
              .withColumn("_range", F.pmod("_row_hash", F.lit(ranges)).cast("int")))
    before = W.partitionBy("shard").orderBy("_range").rowsBetween(W.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "_range").agg(F.count("*").alias("_rows"))
               .select("shard", "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    in_range = W.partitionBy("shard", "_range").orderBy(F.col(key), "_row_hash")
    return (placed.join(offsets, ["shard", "_range"])
            .withColumn("slot", F.col("_offset") + F.row_number().over(in_range) - 1)
            .select(*columns, "shard", "slot"))


def write_shards(df: DataFrame, key: str, weights: Sequence[float], path: str) -> None:
    """Write ``df`` as Parquet with one folder per shard, rows in slot order per file."""
    (assign_shards(df, key, weights).repartition("shard", F.floor(F.col("slot") / RANGE_ROWS))
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
