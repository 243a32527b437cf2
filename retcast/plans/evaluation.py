"""Evaluation, thresholds, decisions and ensembles on saved fold predictions.

The saved cross-validation predictions hold, per labelled line, the raw and
calibrated probability of each of four models.  These queries turn them into
metrics per model, score kind and fold, cost-optimal thresholds, decisions
and ensembles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retcast.operators import binning, decisions as D, ensemble, metrics
from retcast.operators.calibration import apply_platt, fit_platt
from retcast.plans.common import MODELS, labelled_lines, score_rows
from retcast.plans.profiles import price_bin_edges
from retcast.session import work_path
from retcast.sources import tables
from retcast.sources.tables import save_and_reload

GROUP = ["model", "kind", "fold"]


def total_cost_at_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Total cost per model, kind and fold at one threshold."""
    return D.total_cost(score_rows(spark, data_dir), threshold, GROUP).select(*GROUP, "cost", "rows")


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and total cost at thresholds 0, 0.01, ..., 1 per model, kind and fold."""
    return D.threshold_curve(score_rows(spark, data_dir), GROUP) \
        .select(*GROUP, "threshold", "accuracy", "cost")


def best_thresholds(scores: DataFrame, by=GROUP) -> DataFrame:
    curve = D.threshold_curve(scores, by, keep_exact=True)
    return D.best_threshold(curve, by)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost-optimal threshold per model, kind and fold; the lowest on ties."""
    return best_thresholds(score_rows(spark, data_dir)).select(*GROUP, "best_threshold", "best_cost")


def model_thresholds(spark: SparkSession, data_dir: str, kind: str = "cal") -> dict[str, tuple[object, object]]:
    """Per model: (mean best threshold, mean best cost) over folds, as exact decimals.

    Four pairs of numbers; they are the production thresholds and the costs
    that rank the models for tie-breaks.  Thresholds are multiples of 0.01,
    so their mean is exact in decimals and a score equal to it is not above it.
    """
    best = best_thresholds(score_rows(spark, data_dir, kinds=[kind]))
    rows = best.groupBy("model").agg(
        F.avg(F.col("best_threshold").cast("decimal(10,2)")).alias("t"),
        F.avg(F.col("best_cost").cast("decimal(24,4)")).alias("c")).collect()
    return {r["model"]: (r["t"], r["c"]) for r in rows}


def _decide(p, t) -> "F.Column":
    """``p > t`` with the score compared exactly against a decimal threshold."""
    return (p.cast(ensemble.SCORE_DECIMAL) > F.lit(t)).cast("int")


def _cv_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = labelled_lines(spark, data_dir).select(
        "order_item_id", F.col("return").alias("y"), F.col("item_price").alias("v"))
    return tables.read_cv_scores(spark, data_dir).join(lines, "order_item_id", "inner")


def apply_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 decisions from each model's calibrated score and mean best threshold."""
    thr = model_thresholds(spark, data_dir)
    scores = tables.read_cv_scores(spark, data_dir)
    rows = F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), F.lit(float(thr[m][0])).alias("threshold"),
                 F.col(f"{m}_cal").alias("p"), _decide(F.col(f"{m}_cal"), thr[m][0]).alias("decision"))
        for m in MODELS if m in thr])).alias("s")
    long = scores.select("order_item_id", rows).select("order_item_id", "s.*").where(F.col("p").isNotNull())
    return long.select("order_item_id", "model", "threshold", "decision")


def _priority(thr: dict) -> list[str]:
    """Models from the best mean cost down; list order breaks exact ties."""
    return sorted([m for m in MODELS if m in thr], key=lambda m: (-thr[m][1], MODELS.index(m)))


def _vote_columns(thr: dict):
    dec = {m: _decide(F.col(f"{m}_cal"), thr[m][0]) for m in MODELS if m in thr}
    dec = {m: F.when(F.col(f"{m}_cal").isNotNull(), d) for m, d in dec.items()}
    return dec, ensemble.majority_vote(list(dec.values()), [dec[m] for m in _priority(thr)])


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority of the four models' decisions; ties go to the lowest-cost model."""
    thr = model_thresholds(spark, data_dir)
    _, (votes, voters, decision) = _vote_columns(thr)
    return tables.read_cv_scores(spark, data_dir).select(
        "order_item_id", "fold", votes.alias("votes"), voters.alias("voters"), decision.alias("decision"))


def ensemble_cost_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold, cost gain of the vote over the mean single model and over never warning."""
    thr = model_thresholds(spark, data_dir)
    dec, (_, _, vote) = _vote_columns(thr)
    cv = _cv_with_labels(spark, data_dir)
    y, v = F.col("y"), F.col("v")
    zero = F.lit(0).cast(D.COST_DECIMAL)
    model_costs = [F.sum(F.when(d.isNotNull(), D.row_cost(y, d, v)).otherwise(zero)) for d in dec.values()]
    agg = cv.groupBy("fold").agg(
        F.sum(D.row_cost(y, vote, v)).alias("ens"),
        (sum(model_costs[1:], model_costs[0]) / F.lit(len(model_costs))).alias("mean"),
        F.sum(D.row_cost(y, F.lit(0), v)).alias("never"))
    return agg.select(
        "fold", F.col("ens").cast("double").alias("ensemble_cost"),
        F.col("mean").cast("double").alias("mean_model_cost"),
        F.col("never").cast("double").alias("never_cost"),
        D.relative_gain(F.col("ens"), F.col("mean")).alias("uplift_vs_mean"),
        D.relative_gain(F.col("ens"), F.col("never")).alias("uplift_vs_never"))


def max_specificity_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the calibrated-score cut-off maximizing sensitivity + specificity."""
    scores = score_rows(spark, data_dir, kinds=["cal"])
    return metrics.youden_cutoff(scores, ["model"]).select("model", "cutoff", "specificity", "sensitivity")


def min_risk_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and model, the decision with the lower expected cost.

    Expected costs are computed exactly in decimals and rounded half to even.
    """
    s = score_rows(spark, data_dir, kinds=["cal"])
    p = F.col("p").cast("decimal(20,10)")
    v = F.col("v").cast(D.PRICE_DECIMAL)
    keep = F.bround(p * (F.lit(7.5).cast("decimal(4,2)") + F.lit(0.25).cast("decimal(4,2)") * v), 2)
    warn = F.bround((F.lit(1).cast("decimal(20,10)") - p) * F.lit(0.5).cast("decimal(4,2)") * v, 2)
    return s.select("order_item_id", "model", keep.cast("double").alias("risk_keep"),
                    warn.cast("double").alias("risk_warn"),
                    F.when(keep < warn, 0).otherwise(1).alias("decision"))


def price_band_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and price bin, whether always or never warning beats the model."""
    edges = price_bin_edges(spark, data_dir)
    thr = model_thresholds(spark, data_dir)
    cv = _cv_with_labels(spark, data_dir).withColumn("bin_no", binning.bin_index(F.col("v"), edges))
    rows = F.explode(F.array(*[F.struct(F.lit(m).alias("model"),
                                        _decide(F.col(f"{m}_cal"), thr[m][0]).alias("d"))
                               for m in MODELS if m in thr])).alias("s")
    long = cv.select("bin_no", "y", "v", rows).select("bin_no", "y", "v", "s.*").where(F.col("d").isNotNull())
    d, y = F.col("d"), F.col("y")
    agg = long.groupBy("model", "bin_no").agg(
        F.avg("v").alias("mean_price"),
        F.count_if((d == 1) & (y == 1)).cast("long").alias("tp"),
        F.count_if((d == 1) & (y == 0)).cast("long").alias("fp"),
        F.count_if((d == 0) & (y == 0)).cast("long").alias("tn"),
        F.count_if((d == 0) & (y == 1)).cast("long").alias("fn"))
    c_fn = F.lit(7.5) + F.lit(0.25) * F.col("mean_price")
    c_fp = F.lit(0.5) * F.col("mean_price")
    spread = c_fn / (c_fp + F.lit(1e-4))
    return agg.select("model", "bin_no", "mean_price", "tp", "fp", "tn", "fn",
                      (spread - (F.col("tn") + 1e-4) / (F.col("fn") + 1e-4)).alias("low_cutoff"),
                      (spread - (F.col("fp") + 1e-4) / (F.col("tp") + 1e-4)).alias("high_cutoff"))


def confusion_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and rates at 0.5 per model, kind and fold."""
    return metrics.confusion(score_rows(spark, data_dir), 0.5, GROUP) \
        .select(*GROUP, "tp", "fp", "tn", "fn", "accuracy", "error_rate", "sensitivity", "specificity")


def auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per model, kind and fold, and over all folds as fold -1."""
    counts = save_and_reload(metrics.score_counts(score_rows(spark, data_dir), GROUP),
                             work_path(spark, "auc_by_model"))
    per_fold = metrics.auc_from_counts(counts, GROUP)
    all_folds = counts.groupBy("model", "kind", "p").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    overall = metrics.auc_from_counts(all_folds, ["model", "kind"]).withColumn("fold", F.lit(-1))
    return per_fold.select(*GROUP, "auc").unionByName(overall.select(*GROUP, "auc"))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """True- and false-positive rates at every distinct score, all folds together."""
    return metrics.roc_curve(score_rows(spark, data_dir), ["model", "kind"]) \
        .select("model", "kind", "threshold", "tpr", "fpr")


def log_loss_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log loss per model, kind and fold."""
    return metrics.log_loss(score_rows(spark, data_dir), GROUP).select(*GROUP, "log_loss", "rows")


def brier_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier score per model, kind and fold."""
    return metrics.brier(score_rows(spark, data_dir), GROUP).select(*GROUP, "brier")


def reliability_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Mean score, observed rate and rows in ten equal-width bins per model and kind."""
    return metrics.reliability(score_rows(spark, data_dir), bins, ["model", "kind"]) \
        .select("model", "kind", "bin", "mean_p", "observed", "rows")


def _fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    s = score_rows(spark, data_dir)
    acc = metrics.confusion(s, 0.5, GROUP).select(*GROUP, "accuracy")
    best = best_thresholds(s)
    ll = metrics.log_loss(s, GROUP).select(*GROUP, "log_loss")
    return acc.join(best, GROUP).join(ll, GROUP)


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and standard error over folds of accuracy, best cost and best threshold."""
    m = _fold_metrics(spark, data_dir).withColumnsRenamed(
        {"best_cost": "cost", "best_threshold": "threshold"})
    out = metrics.fold_summary(m, ["model", "kind"], ["accuracy", "cost", "threshold"])
    return out.select("model", "kind", "accuracy_mean", "accuracy_se", "cost_mean", "cost_se",
                      "threshold_mean", "threshold_se")


def calibration_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw against calibrated scores per model: log loss, best cost, accuracy."""
    m = _fold_metrics(spark, data_dir)
    wide = m.groupBy("model").pivot("kind", ["raw", "cal"]).agg(
        F.avg("log_loss").alias("ll"), F.avg("best_cost").alias("cost"), F.avg("accuracy").alias("acc"))
    return wide.select("model", F.col("raw_ll").alias("log_loss_raw"), F.col("cal_ll").alias("log_loss_cal"),
                       F.col("raw_cost").alias("cost_raw"), F.col("cal_cost").alias("cost_cal"),
                       F.col("raw_acc").alias("accuracy_raw"), F.col("cal_acc").alias("accuracy_cal"))


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platt parameters per model and fold, fitted on the other three folds.

    Each row of fold ``g`` is training data for every other fold ``f``; the
    fits of all models and folds run together, one aggregate per Newton step.
    """
    s = score_rows(spark, data_dir, kinds=["raw"])
    folds = [r[0] for r in s.select("fold").distinct().collect()]
    train = (s.withColumn("target", F.explode(F.array(*[F.lit(f) for f in sorted(folds)])))
             .where(F.col("target") != F.col("fold")))
    params = fit_platt(train, ["model", "target"]).withColumnRenamed("target", "fold")
    scored = s.join(F.broadcast(params), ["model", "fold"]) \
        .withColumn("p", apply_platt(F.col("p"), F.col("a"), F.col("b")))
    ll = metrics.log_loss(scored, ["model", "fold"]).select("model", "fold", "log_loss")
    return params.join(ll, ["model", "fold"], "left").select("model", "fold", "a", "b", "log_loss")


def average_score_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean calibrated score per line with its fold's cost-optimal threshold."""
    cv = _cv_with_labels(spark, data_dir).withColumn(
        "p", ensemble.average_scores([F.col(f"{m}_cal") for m in MODELS]))
    best = best_thresholds(cv.where(F.col("p").isNotNull()), ["fold"])
    out = cv.join(F.broadcast(best), "fold", "left")
    return out.select("order_item_id", "fold", F.col("p").alias("p_avg"),
                      F.col("best_threshold").alias("threshold"),
                      D.apply_threshold(F.col("p"), F.col("best_threshold")).alias("decision"))


def greedy_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy forward ensemble of the calibrated scores, with replacement."""
    cv = _cv_with_labels(spark, data_dir)
    cols = [f"{m}_cal" for m in MODELS]
    rows = cv.where(F.greatest(*[F.col(c).isNull().cast("int") for c in cols]) == 0) \
        .select("y", *[F.col(f"{m}_cal").alias(m) for m in MODELS])
    rounds = ensemble.greedy_ensemble(rows, MODELS)
    return spark.createDataFrame(
        [(r["round"], r["added"], r["members"], float(r["accuracy"])) for r in rounds],
        "round int, added string, members array<string>, accuracy double")


def fold_costs_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Costs per model, score kind, fold and equal-frequency price bin.

    Each (model, kind, fold) decides with its own best threshold; beside the
    model's cost the bin shows what never warning and always warning would
    cost there.  ``gap`` is the model's cost minus the better fixed rule, so a
    negative gap marks a band where the threshold loses money.  The threshold
    table has one row per (model, kind, fold) and is broadcast.  The scored
    lines feed both the thresholds and the bins, so they are written once.
    """
    edges = price_bin_edges(spark, data_dir)
    s = save_and_reload(score_rows(spark, data_dir), work_path(spark, "fold_costs_by_price_band"))
    best = best_thresholds(s).select(*GROUP, F.col("best_threshold").cast("decimal(10,2)").alias("t"))
    lines = s.join(F.broadcast(best), GROUP, "inner")
    y, v = F.col("y"), F.col("v")
    d = (F.col("p").cast(ensemble.SCORE_DECIMAL) > F.col("t")).cast("int")
    agg = (lines.withColumn("bin_no", binning.bin_index(v, edges)).withColumn("d", d)
           .groupBy(*GROUP, "bin_no").agg(
               F.first("t").alias("threshold"),
               F.count("*").cast("long").alias("lines"),
               F.sum("y").cast("long").alias("returns"),
               F.sum(v.cast(D.PRICE_DECIMAL)).alias("price_sum"),
               F.count_if((F.col("d") == 1) & (y == 0)).cast("long").alias("fp"),
               F.count_if((F.col("d") == 0) & (y == 1)).cast("long").alias("fn"),
               F.sum(D.row_cost(y, F.col("d"), v)).alias("cost"),
               F.sum(D.row_cost(y, F.lit(0), v)).alias("never_cost"),
               F.sum(D.row_cost(y, F.lit(1), v)).alias("always_cost")))
    return agg.select(
        *GROUP, "bin_no", F.col("threshold").cast("double").alias("threshold"), "lines", "returns",
        (F.col("price_sum") / F.col("lines")).cast("double").alias("mean_price"), "fp", "fn",
        F.col("cost").cast("double").alias("cost"), F.col("never_cost").cast("double").alias("never_cost"),
        F.col("always_cost").cast("double").alias("always_cost"),
        (F.col("cost") - F.greatest("never_cost", "always_cost")).cast("double").alias("gap"))
