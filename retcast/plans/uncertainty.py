"""Are differences between models, their vote and never warning more than chance?"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retcast.operators import decisions as D
from retcast.operators import metrics
from retcast.operators.resampling import parts_for, resample
from retcast.plans.common import MODELS
from retcast.plans.strategies import held_out_decisions
from retcast.session import work_path
from retcast.sources import tables

N_RESAMPLES = 2000
COSTS = ["rows", "cost", "vote_cost", "never_cost"]
PAIRS = ["pos", "neg", "ordered"]


def _sum_costs(rows: pd.DataFrame, blocks: Iterator) -> dict[str, np.ndarray]:
    values = rows.assign(rows=1.0)[COSTS].to_numpy(float)
    return dict(zip(COSTS, sum(drawn @ values[block] for block, drawn in blocks).T))


def _count_pairs(rows: pd.DataFrame, blocks: Iterator) -> dict[str, np.ndarray]:
    """Returned and kept lines, and the pairs of both that the score orders rightly (ties: half)."""
    pos = neg = ordered = 0.0
    score, label = rows["p"].to_numpy(), rows["y"].to_numpy()
    last, last_pos, last_neg = None, 0.0, 0.0
    for block, drawn in blocks:
        values, start = np.unique(score[block], return_index=True)
        returned = np.add.reduceat(drawn * (label[block] == 1), start, axis=1).astype(float)
        kept = np.add.reduceat(drawn * (label[block] == 0), start, axis=1).astype(float)
        below = np.cumsum(kept, axis=1) - kept
        ordered = ordered + (returned * (below + kept / 2)).sum(axis=1) + returned.sum(axis=1) * neg
        if values[0] == last:
            # A score's kept and returned lines fell into two blocks: these pairs are ties.
            ordered = ordered + (last_pos * kept[:, 0] - last_neg * returned[:, 0]) / 2
        last, last_pos, last_neg = values[-1], returned[:, -1], kept[:, -1]
        pos, neg = pos + returned.sum(axis=1), neg + kept.sum(axis=1)
    return {"pos": pos, "neg": neg, "ordered": ordered}


def _cost_measures(sums: DataFrame) -> DataFrame:
    """Cost per line, saving, and what the vote saves beyond the strategy."""
    vote_gain = F.when(F.col("strategy") != "vote", F.try_divide(F.col("cost") - F.col("vote_cost"), F.col("never_cost")))
    return sums.select("*", F.try_divide("cost", "rows").alias("cost_per_line"),
                       (1 - F.try_divide("cost", "never_cost")).alias("saving"), vote_gain.alias("vote_gain"))


def _auc(parts: DataFrame, by: list[str]) -> DataFrame:
    """AUC from the pair counts of consecutive score ranges (at most ``MAX_PARTS`` a group)."""
    below = F.coalesce(F.sum("neg").over(Window.partitionBy(*by).orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0.0))
    total = parts.withColumn("ordered", F.col("ordered") + F.col("pos") * below).groupBy(*by).agg(
        *[F.sum(c).alias(c) for c in PAIRS])
    return total.select(*by, F.try_divide(F.col("ordered"), F.col("pos") * F.col("neg")).alias("auc"))


def _long(df: DataFrame, measures: list[str]) -> DataFrame:
    return df.select("strategy", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])).alias("m")).select("strategy", "m.*")


def strategy_intervals(decided: DataFrame, n_resamples: int = N_RESAMPLES, seed: int = 1) -> DataFrame:
    """95% bootstrap intervals of cost, saving, AUC and gain of the vote per strategy.

    ``decided`` has label ``y``, price ``v``, the scores ``<model>_cal`` and a
    warning per model and of the vote, null where a model has no score.  Warnings
    stay fixed; only the lines are resampled.  With 2,000 resamples a limit is
    off by about 1.5% of the interval's width.  A measure that is undefined on
    all rows has nulls.
    """
    spark = decided.sparkSession
    strategies = [*MODELS, "vote"]
    rows = decided.select("y", "v", "vote", F.explode(F.array(*[
        F.struct(F.lit(s).alias("strategy"), F.col(s).alias("d"), (F.col(f"{s}_cal") if s in MODELS else F.lit(None)
                                                                    .cast("double")).alias("p"))
        for s in strategies])).alias("s")).select("y", "v", "vote", "s.*").where(F.col("d").isNotNull())
    rows = tables.save_and_reload(rows, work_path(spark, "resampled_lines"))
    y, v = F.col("y"), F.col("v")
    costs = rows.groupBy("strategy", *[D.row_cost(y, d, v).cast("double").alias(c) for c, d in (
        ("cost", F.col("d")), ("vote_cost", F.col("vote")), ("never_cost", F.lit(0)))]).agg(F.count("*").alias("n"))
    costs = tables.save_and_reload(costs, work_path(spark, "resampled_costs"))
    scores = rows.where(F.col("p").isNotNull()).groupBy("strategy", "p", "y").agg(F.count("*").alias("n"))
    scores = tables.save_and_reload(scores, work_path(spark, "resampled_scores"))

    n_cost, n_score = parts_for(costs.count()), parts_for(scores.count())
    drawn_costs = (resample(costs, "strategy", F.pmod(F.xxhash64("cost", "vote_cost", "never_cost"), F.lit(n_cost)),
                            _sum_costs, COSTS, n_resamples, seed)
                   .groupBy("strategy", "resample").agg(*[F.sum(c).alias(c) for c in COSTS]))
    # Calibrated scores lie between 0 and 1, so equal score ranges make the parts.
    score_range = F.least(F.floor(F.col("p") * n_score), F.lit(n_score - 1))
    drawn_scores = _auc(resample(scores, "strategy", score_range, _count_pairs, PAIRS, n_resamples, seed + 1),
                        ["strategy", "resample"])
    costs_measured = ["cost_per_line", "saving", "vote_gain"]
    drawn = _long(_cost_measures(drawn_costs), costs_measured).unionByName(_long(drawn_scores, ["auc"]))
    limits = drawn.groupBy("strategy", "measure").agg(
        F.percentile("value", F.array(F.lit(0.025), F.lit(0.975))).alias("q"))

    observed = costs.groupBy("strategy").agg(F.sum("n").cast("double").alias("rows"),
                                             *[F.sum(F.col(c) * F.col("n")).alias(c) for c in COSTS[1:]])
    from_scores = metrics.auc_from_counts(scores.groupBy("strategy", "p").agg(
        F.sum(F.when(y == 1, F.col("n")).otherwise(0)).alias("pos"),
        F.sum(F.when(y == 0, F.col("n")).otherwise(0)).alias("neg")), ["strategy"])
    values = _long(_cost_measures(observed), costs_measured).unionByName(_long(from_scores, ["auc"]))
    asked = spark.createDataFrame([(s, m) for s in strategies for m in [*costs_measured, "auc"]
                                   if s != "vote" or m in ("cost_per_line", "saving")], "strategy string, measure string")
    return (asked.join(values, ["strategy", "measure"], "left").join(limits, ["strategy", "measure"], "left")
            .select("strategy", "measure", "value", F.col("q")[0].alias("low"), F.col("q")[1].alias("high")))


def model_saving_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals for strategies whose thresholds were chosen on other folds."""
    return strategy_intervals(held_out_decisions(spark, data_dir))
