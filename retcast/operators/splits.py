"""Repeatable stratified splits and folds.

Random streams (``rand``, ``randomSplit``, ``sampleBy``) depend on how the
data is partitioned, so every random choice here is a hash of the row key and
a seed.  Exact per-class sizes need each row's rank within its class; the
rank is a global row number computed without one big partition: the hash
space is cut into ranges, each (class, range) is counted, running offsets are
taken over that small table, and rows are numbered within their range only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retcast.functions.columns import key_hash

HASH_SPACE = 2147483647


def rank_within(df: DataFrame, group: str, key: str, seed: int, n_ranges: int = 256,
                out: str = "__rank") -> DataFrame:
    """0-based rank of each row within ``group`` in the order of ``hash(key, seed)``.

    Ties of the hash are broken by the key, so the order is total and the same
    on every run.
    """
    h = key_hash(F.col(key), seed)
    df = df.withColumn("__h", h).withColumn(
        "__range", (F.col("__h") * F.lit(n_ranges) / F.lit(HASH_SPACE)).cast("int"))
    counts = df.groupBy(group, "__range").agg(F.count("*").alias("__cnt"))
    w_off = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__cnt").over(w_off), F.lit(0))).drop("__cnt")
    w = Window.partitionBy(group, "__range").orderBy("__h", key)
    ranked = df.join(F.broadcast(offsets), [group, "__range"]) \
        .withColumn(out, F.col("__off") + F.row_number().over(w) - 1)
    return ranked.drop("__h", "__range", "__off")


def stratified_split(df: DataFrame, label: str, key: str, share: float, seed: int = 17,
                     names: tuple[str, str] = ("train", "holdout"), out: str = "part") -> DataFrame:
    """Exactly ``ceil(share * n)`` rows of each class of ``n`` rows go to ``names[0]``."""
    sizes = df.groupBy(label).agg(F.count("*").alias("__n"))
    ranked = rank_within(df, label, key, seed).join(F.broadcast(sizes), label)
    cut = F.ceil(F.lit(share) * F.col("__n"))
    return ranked.withColumn(out, F.when(F.col("__rank") < cut, F.lit(names[0])).otherwise(F.lit(names[1]))) \
        .drop("__rank", "__n")


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 4, seed: int = 18,
                     out: str = "fold") -> DataFrame:
    """Fold ``0 .. k-1`` per row; within each class fold sizes differ by at most 1."""
    ranked = rank_within(df, label, key, seed)
    return ranked.withColumn(out, (F.col("__rank") % k).cast("int")).drop("__rank")


def hash_fraction(key: str | Column, seed: int) -> Column:
    """A repeatable number in ``[0, 1)`` per key."""
    k = F.col(key) if isinstance(key, str) else key
    return key_hash(k, seed) / F.lit(float(HASH_SPACE))
