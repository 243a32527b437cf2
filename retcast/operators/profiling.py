"""Profiles and data-quality summaries of order lines.

Each function is one grouped aggregate (or a stacked aggregate over several
columns at once), so a whole profile costs a single pass over the lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABEL = "return"


def stack_levels(df: DataFrame, cols: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Rows ``(column_name, level, *extra)``: each column's value as text."""
    kv = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                      F.col(c).cast("string").alias("level")) for c in cols]))
    return df.select(*extra, kv.alias("__kv")).select("__kv.column_name", "__kv.level", *extra)


def rate_by_category(df: DataFrame, cols: Sequence[str], label: str = LABEL,
                     digits: int = 3) -> DataFrame:
    """Kept, returned, total and rounded return rate per level of each column."""
    return (stack_levels(df, cols, [label])
            .groupBy("column_name", "level")
            .agg(F.sum(1 - F.col(label)).cast("long").alias("kept"),
                 F.sum(label).cast("long").alias("returned"),
                 F.count("*").cast("long").alias("total"))
            .withColumn("rate", F.bround(F.col("returned") / F.col("total"), digits)))


def rate_by_value(df: DataFrame, col: str, label: str = LABEL) -> DataFrame:
    """Kept, returned, total and rate per distinct value; nulls are left out."""
    return (df.where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("value"))
            .agg(F.sum(1 - F.col(label)).cast("long").alias("kept"),
                 F.sum(label).cast("long").alias("returned"),
                 F.count("*").cast("long").alias("total"))
            .withColumn("rate", F.col("returned") / F.col("total")))


def compare_distributions(train: DataFrame, test: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Level counts in both tables (0 when absent) and the ratio of shares.

    ``ratio = (test_count / test_total) / (train_count / train_total)``, near 1
    without drift; null for a level absent from ``train``.
    """
    n_train = train.count()
    n_test = test.count()
    a = stack_levels(train, cols).groupBy("column_name", "level").agg(F.count("*").alias("train_count"))
    b = stack_levels(test, cols).groupBy("column_name", "level").agg(F.count("*").alias("test_count"))
    j = a.join(b, (a["column_name"] == b["column_name"]) & a["level"].eqNullSafe(b["level"]), "full")
    return j.select(
        F.coalesce(a["column_name"], b["column_name"]).alias("column_name"),
        F.coalesce(a["level"], b["level"]).alias("level"),
        F.coalesce(a["train_count"], F.lit(0)).cast("long").alias("train_count"),
        F.coalesce(b["test_count"], F.lit(0)).cast("long").alias("test_count"),
    ).withColumn("ratio", F.when(F.col("train_count") > 0,
                                 (F.col("test_count") / F.lit(float(n_test)))
                                 / (F.col("train_count") / F.lit(float(n_train)))))


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Min, quartiles, mean, max, null count and 1.5-IQR whiskers per column.

    Quartiles are exact and interpolate between order statistics.  A second
    aggregate finds the most extreme values inside the whisker fences.
    """
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                  F.col(c).cast("double").alias("x"))
                                         for c in cols])).alias("kv")).select("kv.*")
    stats = (long.groupBy("column_name")
             .agg(F.min("x").alias("min"), F.percentile("x", 0.25).alias("q1"),
                  F.percentile("x", 0.5).alias("median"), F.avg("x").alias("mean"),
                  F.percentile("x", 0.75).alias("q3"), F.max("x").alias("max"),
                  F.count_if(F.col("x").isNull()).cast("long").alias("nulls")))
    fences = stats.select("column_name",
                          (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("__lo"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("__hi"))
    whiskers = (long.join(F.broadcast(fences), "column_name")
                .groupBy("column_name")
                .agg(F.min(F.when(F.col("x") >= F.col("__lo"), F.col("x"))).alias("lower_whisker"),
                     F.max(F.when(F.col("x") <= F.col("__hi"), F.col("x"))).alias("upper_whisker")))
    return stats.join(whiskers, "column_name", "left")


def histogram(df: DataFrame, widths: Mapping[str, float]) -> DataFrame:
    """Count and mean per fixed-width bin ``[floor(x / w) * w, + w)`` per column."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x"),
                 F.lit(float(w)).alias("w")) for c, w in widths.items()])).alias("kv")).select("kv.*")
    return (long.where(F.col("x").isNotNull())
            .withColumn("bin_lo", F.floor(F.col("x") / F.col("w")) * F.col("w"))
            .groupBy("column_name", "bin_lo")
            .agg(F.count("*").cast("long").alias("lines"), F.avg("x").alias("mean_value"))
            .withColumn("bin_lo", F.col("bin_lo").cast("double")))


def missing_patterns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Row count for each combination of null columns that occurs."""
    flags = [F.col(c).isNull().cast("int").alias(f"{c}_null") for c in cols]
    return df.groupBy(*flags).agg(F.count("*").cast("long").alias("lines"))


def missing_rates(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Null count and share per column, in one aggregate."""
    cols = list(cols or df.columns)
    row = df.agg(F.count("*").alias("__n"),
                 *[F.count_if(F.col(c).isNull()).alias(f"__c{i}") for i, c in enumerate(cols)])
    stacked = row.select("__n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__c{i}").alias("null_count"))
        for i, c in enumerate(cols)])).alias("kv"))
    return stacked.select("kv.column_name", F.col("kv.null_count").cast("long").alias("null_count"),
                          (F.col("kv.null_count") / F.col("__n")).alias("null_share"))


def correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r per unordered pair (alphabetical), on pairwise-complete rows.

    Null when either column is constant on those rows or fewer than 2 pairs.
    One aggregate computes every pair's sums.
    """
    cols = sorted(cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x = F.when(both, F.col(a).cast("double"))
        y = F.when(both, F.col(b).cast("double"))
        # ``corr`` fails on a constant column where the session forbids division by zero.
        r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        aggs += [r.alias(f"r{i}"), F.count(x).alias(f"n{i}")]
    row = df.agg(*aggs)
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.col(f"r{i}").alias("r"), F.col(f"n{i}").cast("long").alias("pairs"))
        for i, (a, b) in enumerate(pairs)])).alias("kv"))
    out = stacked.select("kv.*")
    return out.withColumn("r", F.when((F.col("pairs") >= 2) & ~F.isnan("r"), F.col("r")))


def entity_profile(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]) -> DataFrame:
    """A caller-supplied set of named aggregates per group."""
    return df.groupBy(*keys).agg(*[c.alias(name) for name, c in aggs.items()])


def value_range(c: str) -> Column:
    return F.max(c) - F.min(c)


def group_mode(df: DataFrame, key: str, col: str, value_name: str = "mode",
               count_name: str = "mode_count") -> DataFrame:
    """Most frequent value per group with its count; the smallest value on a tie.

    Counts per (group, value) are aggregated first; the winner per group is an
    arg-min aggregate over ``(-count, value)``, so even a group with many
    values is reduced map-side and never ranked in one task.
    """
    counts = df.groupBy(key, col).agg(F.count("*").cast("long").alias(count_name))
    order = F.struct((-F.col(count_name)).alias("c"), F.col(col).alias("v"))
    best = counts.groupBy(key).agg(F.min_by(F.struct(F.col(col).alias("v"), F.col(count_name).alias("n")),
                                            order).alias("__b"))
    return best.select(key, F.col("__b.v").alias(value_name), F.col("__b.n").alias(count_name))
