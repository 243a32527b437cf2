"""Classification metrics on long score tables, for many groups at once.

Every metric takes a table with a score ``p``, a 0/1 label ``y`` and grouping
columns ``by`` (model, score kind, fold, ...), so all models and folds are
evaluated in one job.  Rank-based metrics first reduce the rows to class
counts per distinct score; their running sums then run over that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retcast.operators.prefix import prefix_sums

EPS = 1e-15
# Scores from 0 to 1 are cut into so many slices of equal width to rank them.
SLICES = 10_000


def confusion(df: DataFrame, t: float = 0.5, by: Sequence[str] = (), p: str = "p", y: str = "y") -> DataFrame:
    """Confusion counts and rates at threshold ``t`` (decision ``p > t``)."""
    d = F.col(p) > F.lit(t)
    yv = F.col(y) == 1
    out = df.groupBy(*by).agg(
        F.count_if(d & yv).cast("long").alias("tp"), F.count_if(d & ~yv).cast("long").alias("fp"),
        F.count_if(~d & ~yv).cast("long").alias("tn"), F.count_if(~d & yv).cast("long").alias("fn"))
    n = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    acc = F.try_divide((F.col("tp") + F.col("tn")).cast("double"), n.cast("double"))
    return out.withColumns({
        "accuracy": acc,
        "error_rate": F.lit(1.0) - acc,
        "sensitivity": F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")),
        "specificity": F.try_divide(F.col("tn").cast("double"), (F.col("tn") + F.col("fp")).cast("double")),
    })


def score_counts(df: DataFrame, by: Sequence[str], p: str = "p", y: str = "y") -> DataFrame:
    """Positives and negatives per group and distinct score."""
    return (df.groupBy(*by, p)
            .agg(F.sum(F.col(y)).cast("long").alias("pos"),
                 F.sum(1 - F.col(y)).cast("long").alias("neg")))


def auc(df: DataFrame, by: Sequence[str] = (), p: str = "p", y: str = "y") -> DataFrame:
    """Area under the ROC curve per group; ties count one half.

    The share of (positive, negative) pairs ordered correctly, computed from
    negatives below each distinct score, never by forming pairs.
    """
    return auc_from_counts(score_counts(df, by, p, y), by, p)


def auc_from_counts(counts: DataFrame, by: Sequence[str] = (), p: str = "p") -> DataFrame:
    """AUC from class counts per group and distinct score (:func:`score_counts`).

    Coarser groupings can be evaluated from one count table by summing its
    counts, so the scored lines are read once for all of them.  Negatives are
    counted up within slices of the score; the slices' totals do the rest.
    """
    by = list(by)
    if not by:
        return auc_from_counts(counts.withColumn("__all", F.lit(0)), ["__all"], p).drop("__all")
    score = F.col(p).cast("double")
    sliced = counts.dropna(subset=by).withColumn(
        "__slice", F.when(F.isnan(score), F.lit(SLICES + 1)).otherwise(F.floor(score * SLICES)))

    def below(*group: str, order: str) -> Column:
        earlier = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("neg").over(earlier), F.lit(0))

    slices = (sliced.withColumn("__below", below(*by, "__slice", order=p)).groupBy(*by, "__slice")
              .agg(F.sum(F.col("pos") * (F.col("__below") + F.col("neg") * F.lit(0.5))).alias("__num"),
                   F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    agg = (slices.withColumn("__below", below(*by, order="__slice")).groupBy(*by)
           .agg(F.sum(F.col("__num") + F.col("pos") * F.col("__below")).alias("__num"), F.sum("pos").alias("__P"),
                F.sum("neg").alias("__N")))
    return agg.select(*by, F.when((F.col("__P") > 0) & (F.col("__N") > 0),
                                  F.col("__num") / (F.col("__P") * F.col("__N"))).alias("auc"))


def _at_or_above(df: DataFrame, by: Sequence[str], p: str, y: str) -> DataFrame:
    """Per group and distinct score: class totals and counts with a score at or above it."""
    counts = score_counts(df, by, p, y)
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("__P"), F.sum("neg").alias("__N"))
    ge = prefix_sums(counts, by, p, ["pos", "neg"], descending=True)
    return (ge.withColumnsRenamed({"pos_cum": "__pos_ge", "neg_cum": "__neg_ge"})
            .join(F.broadcast(totals), list(by), "inner"))


def roc_curve(df: DataFrame, by: Sequence[str] = (), p: str = "p", y: str = "y") -> DataFrame:
    """True- and false-positive rates at every distinct score (decision ``p >= t``)."""
    by = list(by)
    out = _at_or_above(df, by, p, y)
    return out.select(*by, F.col(p).alias("threshold"),
                      F.try_divide(F.col("__pos_ge").cast("double"), F.col("__P").cast("double")).alias("tpr"),
                      F.try_divide(F.col("__neg_ge").cast("double"), F.col("__N").cast("double")).alias("fpr"))


def youden_cutoff(df: DataFrame, by: Sequence[str] = (), p: str = "p", y: str = "y") -> DataFrame:
    """Cut-off maximizing sensitivity + specificity (decision ``p >= cutoff``).

    Candidates are the distinct scores; the smallest wins a tie.  Ties are
    compared exactly as ``pos_ge * N + neg_lt * P``, an integer.  The best
    candidate per group is an arg-max aggregate, not a window over the group.
    """
    by = list(by)
    out = _at_or_above(df, by, p, y).withColumn("__neg_lt", F.col("__N") - F.col("__neg_ge"))
    score = (F.col("__pos_ge").cast("decimal(38,0)") * F.col("__N")
             + F.col("__neg_lt").cast("decimal(38,0)") * F.col("__P"))
    best = out.groupBy(*by).agg(F.min_by(F.struct(p, "__neg_lt", "__N", "__pos_ge", "__P"),
                                         F.struct((-score).alias("s"), F.col(p).alias("t"))).alias("b"))
    return best.select(*by, F.col(f"b.{p}").alias("cutoff"),
                       F.try_divide(F.col("b.__neg_lt").cast("double"), F.col("b.__N").cast("double")).alias("specificity"),
                       F.try_divide(F.col("b.__pos_ge").cast("double"), F.col("b.__P").cast("double")).alias("sensitivity"))


def log_loss(df: DataFrame, by: Sequence[str] = (), p: str = "p", y: str = "y", eps: float = EPS) -> DataFrame:
    """Mean log loss with ``p`` clipped to ``[eps, 1 - eps]``; ``log(0)`` never occurs."""
    pc = F.least(F.greatest(F.col(p), F.lit(eps)), F.lit(1 - eps))
    term = F.col(y) * F.log(pc) + (1 - F.col(y)) * F.log(F.lit(1.0) - pc)
    return df.groupBy(*by).agg((-F.avg(term)).alias("log_loss"), F.count("*").cast("long").alias("rows"))


def brier(df: DataFrame, by: Sequence[str] = (), p: str = "p", y: str = "y") -> DataFrame:
    """Mean squared difference between label and score."""
    d = F.col(y) - F.col(p)
    return df.groupBy(*by).agg(F.avg(d * d).alias("brier"))


def reliability(df: DataFrame, bins: int = 10, by: Sequence[str] = (), p: str = "p", y: str = "y") -> DataFrame:
    """Mean score, observed rate and count in equal-width bins over the observed range.

    ``bin = max(1, ceil((p - lo) / width))`` with ``width = (hi - lo) / bins``,
    so bins are right-closed and the minimum falls in bin 1.
    """
    by = list(by)
    rng = df.groupBy(*by).agg(F.min(p).alias("__lo"), F.max(p).alias("__hi"))
    width = (F.col("__hi") - F.col("__lo")) / F.lit(float(bins))
    b = F.when(width == 0, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil((F.col(p) - F.col("__lo")) / width).cast("int")))
    # One row per group: small enough to broadcast.
    binned = df.join(F.broadcast(rng), by, "inner") if by else df
    return (binned.withColumn("bin", b.cast("int"))
            .groupBy(*by, "bin")
            .agg(F.avg(p).alias("mean_p"), F.avg(F.col(y).cast("double")).alias("observed"),
                 F.count("*").cast("long").alias("rows")))


def fold_summary(metrics: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Mean and standard error ``sd / sqrt(k)`` across folds of each metric column."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}_mean"),
                 (F.stddev_samp(c) / F.sqrt(F.count(c))).alias(f"{c}_se")]
    return metrics.groupBy(*by).agg(*aggs)
