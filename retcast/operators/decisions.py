"""Cost-sensitive decisions on predicted return probabilities.

A wrong call costs money that depends on the item price ``v``: warning about a
line that is kept (false positive) costs ``0.5 * v``; missing a return (false
negative) costs ``0.5 * 5 * (3 + 0.1 * v) = 7.5 + 0.25 * v``.  Costs are
reported as negative numbers, so larger is better.  They are summed as
decimals, which makes totals exact and independent of row order, so that ties
between thresholds are real ties.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRICE_DECIMAL = "decimal(18,2)"
COST_DECIMAL = "decimal(22,4)"
N_STEPS = 100  # thresholds i / 100 for i = 0 .. 100


@dataclass(frozen=True)
class Costs:
    """Positive cost of each error as a function of the price column."""

    fp_share: float = 0.5        # warning on a kept line: fp_share * v
    fn_fixed: float = 7.5        # missed return: fn_fixed + fn_share * v
    fn_share: float = 0.25

    def fp(self, v: Column) -> Column:
        return (v.cast(PRICE_DECIMAL) * F.lit(self.fp_share).cast("decimal(6,4)")).cast(COST_DECIMAL)

    def fn(self, v: Column) -> Column:
        return (F.lit(self.fn_fixed).cast("decimal(8,4)")
                + v.cast(PRICE_DECIMAL) * F.lit(self.fn_share).cast("decimal(6,4)")).cast(COST_DECIMAL)

    def fp_double(self, v: Column) -> Column:
        return F.lit(self.fp_share) * v

    def fn_double(self, v: Column) -> Column:
        return F.lit(self.fn_fixed) + F.lit(self.fn_share) * v


DEFAULT_COSTS = Costs()


def row_cost(y: Column, d: Column, v: Column, costs: Costs = DEFAULT_COSTS) -> Column:
    """Negative cost of one decision: 0 if right, ``-fp`` or ``-fn`` if wrong."""
    zero = F.lit(0).cast(COST_DECIMAL)
    return (F.when(d == y, zero)
            .when((d == 1) & (y == 0), -costs.fp(v))
            .otherwise(-costs.fn(v)))


def total_cost(df: DataFrame, threshold: float, by: Sequence[str] = (), p: str = "p",
               y: str = "y", v: str = "v", costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Sum of row costs at one threshold (decision ``p > threshold``) per group."""
    d = (F.col(p) > F.lit(threshold)).cast("int")
    return (df.groupBy(*by)
            .agg(F.sum(row_cost(F.col(y), d, F.col(v), costs)).cast("double").alias("cost"),
                 F.count("*").cast("long").alias("rows")))


def thresholds_below(p: Column, steps: int = N_STEPS) -> Column:
    """Number of thresholds ``i / steps`` (``i = 0 .. steps``) strictly below ``p``.

    A row decides 1 at threshold ``i`` exactly when ``i`` is below this number.
    Computed from ``ceil(p * steps)`` and corrected by one in either direction,
    so it agrees with the comparison ``p > i / steps`` in doubles.
    """
    k0 = F.ceil(p * F.lit(float(steps))).cast("int")
    k0 = F.least(F.greatest(k0, F.lit(0)), F.lit(steps + 1))
    up = F.when((k0 <= steps) & ((k0.cast("double") / F.lit(float(steps))) < p), k0 + 1).otherwise(k0)
    down = F.when((up >= 1) & (((up - 1).cast("double") / F.lit(float(steps))) >= p), up - 1).otherwise(up)
    return down


def threshold_curve(df: DataFrame, by: Sequence[str] = (), p: str = "p", y: str = "y",
                    v: str = "v", costs: Costs = DEFAULT_COSTS, steps: int = N_STEPS,
                    keep_exact: bool = False) -> DataFrame:
    """Accuracy and total cost at thresholds ``0, 1/steps, ..., 1`` per group.

    Group columns must not be null.

    One aggregate by (group, number of thresholds below p) reduces the rows to
    at most ``steps + 2`` per group; running sums over that small table give
    every threshold, instead of one pass over the data per threshold.
    """
    by = list(by)
    if not by:
        df = df.withColumn("__all", F.lit(0))
        return threshold_curve(df, ["__all"], p, y, v, costs, steps, keep_exact).drop("__all")
    yc, vc = F.col(y), F.col(v)
    hist = (df.withColumn("__k", thresholds_below(F.col(p), steps))
            .groupBy(*by, "__k")
            .agg(F.count("*").alias("n"),
                 F.sum(yc).alias("pos"),
                 F.sum(F.when(yc == 0, costs.fp(vc)).otherwise(F.lit(0).cast(COST_DECIMAL))).alias("fp_c"),
                 F.sum(F.when(yc == 1, costs.fn(vc)).otherwise(F.lit(0).cast(COST_DECIMAL))).alias("fn_c")))
    grid = (hist.select(*by).distinct()
            .withColumn("__i", F.explode(F.sequence(F.lit(0), F.lit(steps)))))
    joined = (grid.join(hist.withColumnRenamed("__k", "__i"), [*by, "__i"], "left")
              .fillna(0, subset=["n", "pos"])
              .withColumn("fp_c", F.coalesce("fp_c", F.lit(0).cast(COST_DECIMAL)))
              .withColumn("fn_c", F.coalesce("fn_c", F.lit(0).cast(COST_DECIMAL))))
    # Group totals are window sums over the same partitioning as the running
    # sums, so they need no second aggregate and join.
    w = Window.partitionBy(*by).orderBy("__i").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*by)
    run = joined.select(
        *by, "__i",
        F.sum("n").over(w).alias("n_le"), F.sum("pos").over(w).alias("pos_le"),
        F.sum("fp_c").over(w).alias("fp_le"), F.sum("fn_c").over(w).alias("fn_le"),
        F.sum("n").over(whole).alias("N"), F.sum("pos").over(whole).alias("P"),
        F.sum("fp_c").over(whole).alias("FPC"))
    # Rows with k <= i decide 0 at threshold i; the others decide 1.
    correct = (F.col("P") - F.col("pos_le")) + (F.col("n_le") - F.col("pos_le"))
    exact = -((F.col("FPC") - F.col("fp_le")) + F.col("fn_le"))
    out = run.select(
        *by,
        (F.col("__i").cast("double") / F.lit(float(steps))).alias("threshold"),
        (correct / F.col("N")).cast("double").alias("accuracy"),
        exact.cast("double").alias("cost"),
        *([exact.alias("cost_exact")] if keep_exact else []))
    return out


def best_threshold(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The threshold of largest cost per group, the lowest one on exact ties.

    ``curve`` must come from :func:`threshold_curve` with ``keep_exact=True``.
    """
    by = list(by)
    if not by:
        return best_threshold(curve.withColumn("__all", F.lit(0)), ["__all"]).drop("__all")
    order = F.struct((-F.col("cost_exact")).alias("c"), F.col("threshold").alias("t"))
    best = curve.groupBy(*by).agg(F.min_by(F.struct("threshold", "cost"), order).alias("__b"))
    return best.select(*by, F.col("__b.threshold").alias("best_threshold"), F.col("__b.cost").alias("best_cost"))


def never_warn_cost(df: DataFrame, by: Sequence[str] = (), y: str = "y", v: str = "v",
                    costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Total cost when no line is ever warned about: every return is missed."""
    return (df.groupBy(*by)
            .agg(F.sum(F.when(F.col(y) == 1, -costs.fn(F.col(v)))
                       .otherwise(F.lit(0).cast(COST_DECIMAL))).alias("never_exact")))


def relative_gain(cost: Column, base: Column, digits: int = 4) -> Column:
    """``-round((cost - base) / base, digits)``, half to even; null when base is 0."""
    return -F.bround(F.try_divide((cost - base).cast("double"), base.cast("double")), digits)


def apply_threshold(p: Column, t: Column) -> Column:
    """0/1 decision: 1 when the score exceeds the threshold strictly."""
    return (p > t).cast("int")


def min_risk_decision(p: Column, v: Column, costs: Costs = DEFAULT_COSTS) -> tuple[Column, Column, Column]:
    """(risk_keep, risk_warn, decision) with expected costs rounded to cents.

    Keeping risks ``p * fn``; warning risks ``(1 - p) * fp``.  Rounding is
    half to even; a tie warns.
    """
    risk_keep = F.bround(p * costs.fn_double(v), 2)
    risk_warn = F.bround((F.lit(1.0) - p) * costs.fp_double(v), 2)
    decision = F.when(risk_keep < risk_warn, 0).otherwise(1)
    return risk_keep, risk_warn, decision


def cost_ratios(v: Column, costs: Costs = DEFAULT_COSTS) -> tuple[Column, Column]:
    """Each error's cost divided by the price; null for free items."""
    fp = F.when(v != 0, F.lit(costs.fp_share))
    fn = F.try_divide(costs.fn_double(v), F.when(v != 0, v))
    return fp, fn


def override(decision: Column, rules: Sequence[tuple[Column, int]]) -> Column:
    """Apply ordered ``(condition, value)`` rules before the model's decision."""
    out = None
    for cond, value in rules:
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return decision if out is None else out.otherwise(decision)
