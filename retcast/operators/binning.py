"""Right-closed price bins with a separate zero bin.

Bins are ``(lo, hi]``; a price of 0 has its own bin ``[0, 0]``.  Spark's
``Bucketizer`` and ``QuantileDiscretizer`` are left-closed, and the edges here
are actual prices, so they would misplace every price sitting on an edge.
Edges are found on the value histogram (one row per distinct price), never
on the raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retcast.operators.prefix import prefix_sums

from retcast.operators.profiling import rate_by_value

LABEL = "return"


def running_totals(hist: DataFrame, order: str, value: str, out: str, n_buckets: int = 64) -> DataFrame:
    """Running sum of ``value`` in ascending ``order`` without one global partition.

    ``order`` is unique in a histogram, so this is a prefix sum over its rows
    (:func:`retcast.operators.prefix.prefix_sums`).
    """
    return (prefix_sums(hist, [], order, [value], n_ranges=n_buckets, suffix="__cum")
            .withColumnRenamed(f"{value}__cum", out))


def equal_frequency_edges(hist: DataFrame, n: int, total: int, value: str = "value",
                          count: str = "total") -> list[float]:
    """Upper edges of about ``n`` equal-frequency bins over a value histogram.

    ``step = round(N / n)`` (half to even); the targets are ``step, 2*step, ...``
    up to ``N``, plus ``N`` when that gives fewer than ``n`` targets.  Each
    target's edge is the largest value whose running count is ``<=`` the
    target; targets without such a value are skipped, equal edges merge, and a
    maximum above the last edge becomes a final edge.  Returns at most a few
    hundred numbers, one per bin.
    """
    step = round(total / n)
    if step <= 0:
        step = 1
    targets = list(range(step, total + 1, step))
    if len(targets) < n and (not targets or targets[-1] != total):
        targets.append(total)
    cum = running_totals(hist.select(value, count), value, count, "__cum")
    # For each target, the largest value whose running count is <= target.
    tgt = F.array(*[F.lit(int(t)) for t in targets])
    per_value = cum.select(F.col(value), F.col("__cum"),
                           F.explode(F.filter(tgt, lambda t: t >= F.col("__cum"))).alias("__t"))
    edges_df = per_value.groupBy("__t").agg(F.max(value).alias("edge"))
    edges = sorted({float(r["edge"]) for r in edges_df.collect()})
    vmax = hist.agg(F.max(value)).first()[0]
    if vmax is not None and (not edges or float(vmax) > edges[-1]):
        edges.append(float(vmax))
    return edges


def equal_frequency_bins(df: DataFrame, col: str, n: int, label: str = LABEL) -> tuple[list[float], DataFrame]:
    """Edges of equal-frequency bins of ``col`` and the return rate per bin."""
    hist = rate_by_value(df, col, label)
    total = int(hist.agg(F.sum("total")).first()[0] or 0)
    edges = equal_frequency_edges(hist, n, total)
    return edges, bin_rates(df, col, edges, label)


def power_edges(vmax: float, n: int = 10, base: float = 2.0) -> list[float]:
    """``0, base^1 .. base^n`` below the maximum, then the maximum."""
    edges = [0.0] + [float(base ** i) for i in range(1, n + 1) if base ** i < vmax]
    if vmax > edges[-1]:
        edges.append(float(vmax))
    return edges


def bin_index(x: Column, edges: list[float], open_top: bool = True) -> Column:
    """Bin number: 0 for ``x = 0``; else ``i`` with ``edge[i-1] < x <= edge[i]``.

    Positive upper edges ``e_1 < e_2 < ...`` give bins ``(0, e_1], (e_1, e_2], ...``.
    With ``open_top`` the last bin is unbounded above.  Computed as the number
    of edges strictly below ``x``, one comparison per edge, inside codegen.
    """
    uppers = [e for e in edges if e > 0]
    if not uppers:
        return F.when(x == 0, F.lit(0))
    below = sum((F.when(x > F.lit(e), 1).otherwise(0) for e in uppers[:-1]), F.lit(0))
    idx = below + 1
    if not open_top:
        idx = F.when(x <= F.lit(uppers[-1]), idx)
    return F.when(x == 0, F.lit(0)).when(x > 0, idx).cast("int")


def bin_table(spark, edges: list[float]) -> DataFrame:
    """``(bin_no, lo, hi)`` rows: ``[0,0]`` then ``(previous edge, edge]``."""
    uppers = [e for e in edges if e > 0]
    rows = [(0, 0.0, 0.0)]
    lo = 0.0
    for i, e in enumerate(uppers, start=1):
        rows.append((i, lo, e))
        lo = e
    return spark.createDataFrame(rows, "bin_no int, lo double, hi double")


def bin_rates(df: DataFrame, col: str, edges: list[float], label: str = LABEL) -> DataFrame:
    """Lines, returns and rate per bin; empty bins are kept with rate null."""
    counts = (df.where(F.col(col).isNotNull())
              .withColumn("bin_no", bin_index(F.col(col), edges))
              .groupBy("bin_no")
              .agg(F.count("*").cast("long").alias("lines"), F.sum(label).cast("long").alias("returned")))
    bins = bin_table(df.sparkSession, edges)
    out = bins.join(counts, "bin_no", "left")
    return out.select("bin_no", "lo", "hi",
                      F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                      F.coalesce("returned", F.lit(0)).cast("long").alias("returned"),
                      F.try_divide(F.col("returned").cast("double"), F.col("lines").cast("double"))
                      .alias("rate"))
