"""Warning strategies compared on lines that their thresholds never saw."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retcast.operators import decisions as D
from retcast.plans.common import MODELS, labelled_lines, score_rows
from retcast.session import work_path
from retcast.sources import tables


def thresholds_of_other_folds(scores: DataFrame) -> DataFrame:
    """``(model, fold, t, cost)``: the best threshold on all folds but the row's own.

    The cost curve of the other folds is the curve of all folds minus the
    fold's own, so every line is counted once.  ``cost`` is exact.
    """
    curve = D.threshold_curve(scores, ["model", "fold"], keep_exact=True)
    others = F.sum("cost_exact").over(Window.partitionBy("model", "threshold")) - F.col("cost_exact")
    order = F.struct((-F.col("others")).alias("c"), F.col("threshold").alias("t"))
    return (curve.withColumn("others", others).groupBy("model", "fold")
            .agg(F.min_by(F.struct(F.col("threshold").alias("t"), F.col("others").alias("cost")), order).alias("best"))
            .select("model", "fold", "best.*"))


def _ratio(a: Column, b: Column) -> Column:
    """``a / b`` in doubles; null when ``b`` is 0."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def held_out_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved predictions with label ``y``, price ``v`` and the warning of each model and of their vote.

    Each fold is decided with thresholds chosen on the other folds.  A tied
    vote follows the voting model that cost least there.  The threshold table
    has one row per fold and is broadcast.  A model without a score for a line
    has no warning there (null).
    """
    best = thresholds_of_other_folds(score_rows(spark, data_dir, kinds=["cal"]))
    by_fold = best.groupBy("fold").agg(*[
        F.max(F.when(F.col("model") == m, F.struct("t", "cost"))).alias(f"{m}_best") for m in MODELS])
    by_fold = tables.save_and_reload(by_fold, work_path(spark, "held_out_thresholds"))
    lines = labelled_lines(spark, data_dir).select(
        "order_item_id", F.col("return").alias("y"), F.col("item_price").alias("v"))
    rows = (tables.read_cv_scores(spark, data_dir).join(lines, "order_item_id")
            .join(F.broadcast(by_fold), "fold", "left"))

    warns = {m: (F.col(f"{m}_cal") > F.col(f"{m}_best.t")).cast("int") for m in MODELS}
    ballots = F.filter(F.array(*[
        F.struct(F.col(f"{m}_best.cost").alias("cost"), F.lit(-i).alias("place"), warns[m].alias("d"))
        for i, m in enumerate(MODELS)]), lambda b: b["d"].isNotNull())
    lead = F.aggregate("ballots", F.lit(0), lambda n, b: n + 2 * b["d"] - 1)
    vote = F.when(lead > 0, 1).when(lead < 0, 0).otherwise(F.array_max("ballots")["d"])
    return rows.withColumn("ballots", ballots).select(
        "y", "v", *[f"{m}_cal" for m in MODELS], *[warns[m].alias(m) for m in MODELS], vote.alias("vote"))


def held_out_strategy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single models, their vote, never and always warning: agreement, cost and saving."""
    strategies = {**{s: F.col(s) for s in [*MODELS, "vote"]}, "never": F.lit(0), "always": F.lit(1)}
    decided = held_out_decisions(spark, data_dir).select("y", "v", F.explode(F.array(*[
        F.struct(F.lit(name).alias("strategy"), d.alias("d")) for name, d in strategies.items()])).alias("s")) \
        .select("y", "v", "s.*").where(F.col("d").isNotNull())

    y, d, v = F.col("y"), F.col("d"), F.col("v")
    total = decided.groupBy("strategy").agg(
        F.count_if((d == 1) & (y == 1)).alias("tp"), F.count_if((d == 1) & (y == 0)).alias("fp"),
        F.count_if((d == 0) & (y == 0)).alias("tn"), F.count_if((d == 0) & (y == 1)).alias("fn"),
        F.sum(D.row_cost(y, d, v)).alias("exact"), F.sum(D.row_cost(y, F.lit(0), v)).alias("never_exact"))
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    return total.select(
        "strategy", "tp", "fp", "tn", "fn",
        ((_ratio(tp, tp + fn) + _ratio(tn, tn + fp)) / 2).alias("balanced_accuracy"),
        _ratio(tp, tp + fp).alias("ppv"), _ratio(tn, tn + fn).alias("npv"),
        _ratio(2 * (tp * tn - fp * fn), (tp + fp) * (fp + tn) + (tp + fn) * (fn + tn)).alias("kappa"),
        F.col("exact").cast("double").alias("cost"),
        (1 - _ratio(F.col("exact"), F.col("never_exact"))).alias("saving"))
