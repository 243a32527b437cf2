"""Running sums in a global order without a single-partition window.

A window ordered over a whole group puts the group into one task.  Here the
order key is cut into ranges by an approximate quantile sketch, each
(group, range) is totalled, the offsets of the ranges come from a window over
that small table, and the final running sum is taken within each
(group, range) only.  The result is exact; only the balance of the ranges
depends on the sketch.

The sketch is a job of its own, so the input is first written to the shared
stage folder: the sketch and the sums then read that copy instead of running
the plan that produced the input twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retcast.session import work_path
from retcast.sources.tables import save_and_reload


def range_index(df: DataFrame, order: str, n_ranges: int = 64, rel_error: float = 0.001) -> DataFrame:
    """Add ``__range``: the number of sketch cut points strictly below ``order``."""
    probs = [i / n_ranges for i in range(1, n_ranges)]
    cuts = sorted({c for c in df.approxQuantile(order, probs, rel_error) if c is not None})
    if not cuts:
        return df.withColumn("__range", F.lit(0))
    edges = F.array(*[F.lit(float(c)) for c in cuts])
    return df.withColumn("__range", F.size(F.filter(edges, lambda e: e < F.col(order))))


def prefix_sums(df: DataFrame, by: Sequence[str], order: str, values: Sequence[str],
                descending: bool = False, n_ranges: int = 64, suffix: str = "_cum",
                staged: bool = False) -> DataFrame:
    """Inclusive running sums of ``values`` within ``by`` in the order of ``order``.

    Rows with equal ``order`` must be unique within a group (aggregate them
    first), so the running sum is well defined.  ``staged=True`` says that
    ``df`` already reads a written table, so it is not written again.
    """
    by = list(by)
    if not staged:
        df = save_and_reload(df, work_path(df.sparkSession, "prefix_sums"))
    ranged = range_index(df, order, n_ranges)
    if descending:
        ranged = ranged.withColumn("__range", -F.col("__range"))
    totals = ranged.groupBy(*by, "__range").agg(*[F.sum(v).alias(f"__t_{v}") for v in values])
    w_off = Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "__range", *[
        F.coalesce(F.sum(f"__t_{v}").over(w_off), F.lit(0)).alias(f"__o_{v}") for v in values])
    key = F.desc(order) if descending else F.asc(order)
    w = Window.partitionBy(*by, "__range").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    joined = ranged.join(offsets, [*by, "__range"], "inner")
    return joined.select(*df.columns, *[(F.col(f"__o_{v}") + F.sum(v).over(w)).alias(f"{v}{suffix}")
                                        for v in values])
