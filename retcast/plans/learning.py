"""Model fitting, selection, tuning, cross-validation and final scoring.

All model inputs come from :func:`feature_lines`: cleaned labelled lines with
every label-free feature.  Anything that reads labels (WOE, scaling, customer
totals, model weights, calibration) is fitted on the training part only,
through :class:`retcast.operators.prep.FeaturePrep`.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Callable

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from retcast.operators import baskets, decisions as D, enrich, ensemble, logit, metrics, selection, splits, trees, tuning
from retcast.operators.cleaning import clean_lines, distinct_lines, impute_lines
from retcast.operators.encoding import information_value
from retcast.operators.models import coefficient_table, feature_importance, fit_classifier, make_classifier, predict
from retcast.operators.prep import MODEL_FEATURES, FeaturePrep
from retcast.plans import evaluation, production
from retcast.plans.common import MODELS, clean_labelled
from retcast.plans.features import line_features, read_lookups
from retcast.session import path_exists, work_path
from retcast.sources import tables

LABEL = "return"
HOLDOUT_MOD = 5
# Numeric features that are screened for repeating each other.
SCREENED = ["item_price", "age", "deliver_time", "account_age_order", "basket_value", "basket_size", "list_price",
            "discount_abs", "discount_pc", "user_total_expen", "user_total_items", "purchase_number", "order_same_item"]
# Training lines of one trial, at most, in feature selections and full grids, which fit dozens to hundreds of ensembles.
SELECTION_LINES = 5_000
# Everything numeric the feature table offers: inputs of the boosted trees and candidates for selection.
CANDIDATES = MODEL_FEATURES + ["basket_value", "list_price", "discount_abs", "is_discount", "order_same_item",
                               "color_size_same", "color_brand_same", "brand_size_same", "category_basket_size_diff",
                               "purchase_number", "first_order", "income_bl", "west", "income_age", "income_ind",
                               "price_inc_ratio", "age_na", "order_month_no", "order_weekday_no"]


def feature_lines(spark: SparkSession, data_dir: str, pending: bool = False, out: str | None = None,
                  learn_from: Column | None = None) -> DataFrame:
    """Cleaned lines with all label-free features, written once and read back.

    Writing the table cuts the long lineage of joins before models iterate
    over it many times.  List prices and item categories come from labelled
    lines, for pending lines too; ``learn_from`` narrows them to some of these.
    """
    known = clean_labelled(spark, data_dir)
    raw = tables.read_pending_lines(spark, data_dir) if pending else tables.read_order_lines(spark, data_dir)
    n_lines = raw.count()
    lines = clean_lines(raw, near=["user_id"], deal=lambda typed: baskets.by_customer(typed, n_lines))
    feats = line_features(lines, read_lookups(spark, data_dir),
                          learn_from=known if learn_from is None else known.where(learn_from))
    out = out or work_path(spark, "feature_lines_pending" if pending else "feature_lines")
    return tables.save_and_reload(feats, out)


def build_feature_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The full table of label-free features per labelled line, written for later stages.

    Refined brand segments are attached as a feature as well.
    """
    from retcast.plans.segments import refined_segments
    feats = feature_lines(spark, data_dir)
    seg = refined_segments(spark, data_dir).drop("segment").withColumnRenamed("refined", "brand_segment")
    table = feats.join(seg, "brand_id", "left")
    return tables.save_and_reload(table, out or work_path(spark, "build_feature_table"))


def _holdout(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Lines to fit on and lines to score; item facts come from the former only."""
    is_eval = (F.col("order_item_id") % HOLDOUT_MOD) == 0
    lines = feature_lines(spark, data_dir, learn_from=~is_eval)
    return lines.where(~is_eval), lines.where(is_eval)


def _fit_holdout(spark: SparkSession, data_dir: str, kind: str, features: list[str]) -> tuple[Model, DataFrame]:
    """A learner fitted on the fit lines, and the vectors of the lines to score.

    The fit lines carry out-of-fold WOE, so that a learner cannot read a
    line's own label from its encodings.
    """
    fit_rows, eval_rows = _holdout(spark, data_dir)
    prep = FeaturePrep(features=features).fit(fit_rows)
    train = tables.save_and_reload(
        FeaturePrep(features=features).transform_training(prep, fit_rows).select("order_item_id", "features", LABEL),
        work_path(spark, "holdout_training"))
    return fit_classifier(kind, train, len(features)), prep.transform(eval_rows)


def _fit_and_score(spark: SparkSession, data_dir: str, kind: str, features: list[str] = MODEL_FEATURES) -> DataFrame:
    model, rows = _fit_holdout(spark, data_dir, kind, features)
    return predict(model, rows).select("order_item_id", "p_return")


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (300 trees, 4 features per split, nodes of 10) on held-out lines."""
    return _fit_and_score(spark, data_dir, "rf")


def boosted_trees_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (rate 0.1, 50 rounds, depth 4) on held-out lines."""
    return _fit_and_score(spark, data_dir, "gbt", CANDIDATES)


def neural_net_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hidden-layer network (6 units) on scaled features, held-out lines."""
    return _fit_and_score(spark, data_dir, "mlp")


def decision_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A single decision tree (leaves of at least 10 lines) on held-out lines."""
    return _fit_and_score(spark, data_dir, "tree")


def feature_importance_table(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most important features of the boosted-tree model."""
    model, _ = _fit_holdout(spark, data_dir, "gbt", CANDIDATES)
    rows = feature_importance(model, CANDIDATES, k)
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def return_logit_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression of return on price, basket size and discount flag."""
    raw = tables.read_order_lines(spark, data_dir)
    lines = baskets.basket_sums(distinct_lines(baskets.by_customer(raw, raw.count()), near=["user_id"]))
    prices = tables.save_and_reload(raw.groupBy("item_id").agg(F.max("item_price").alias("list_price")),
                                    work_path(spark, "list_prices"))
    prices = enrich.bounded_broadcast(prices.withColumnRenamed("item_id", "__item"), enrich.LEVELS_MAX_ROWS)
    lines = lines.where(F.col("delivery_date") != "?").join(prices, F.col("item_id").eqNullSafe(F.col("__item")), "left")
    discount = (F.col("list_price") > F.col("item_price")).cast("int")
    # Written once, since every step of the fit reads these few columns again.
    rows = tables.save_and_reload(lines.select("item_price", "basket_size", discount.alias("is_discount"), LABEL),
                                  work_path(spark, "logit_rows"))
    return coefficient_table(rows, ["item_price", "basket_size", "is_discount"])


def boosting_curve(spark: SparkSession, data_dir: str, folds: int = 5, rounds: int = 100,
                   step: float = 0.1, depth: int = 4, leak_free: bool = True) -> DataFrame:
    """Validation loss per boosting round over stratified folds, best round, early-stopped refit.

    Each fold's model is evaluated on its held-out fold at every round (one
    pass per fold via ``evaluateEachIteration``).  The refit uses the best
    round's count on the fit rows and is scored by AUC on the held-out lines.
    With ``leak_free`` the training rows carry out-of-fold WOE, so the trees
    cannot fit a row's own label through its customer or item encoding and
    the curve shows genuine over-fitting rather than leakage.
    """
    fit_rows, eval_rows = _holdout(spark, data_dir)
    data = splits.stratified_folds(fit_rows, LABEL, "order_item_id", folds).persist(StorageLevel.MEMORY_AND_DISK)

    def fold_losses(f: int) -> list[float]:
        tr, te = data.where(F.col("fold") != f), data.where(F.col("fold") == f)
        prep = FeaturePrep().fit(tr)
        train_rows = FeaturePrep().transform_training(prep, tr) if leak_free else prep.transform(tr)
        train_rows = train_rows.select("features", LABEL).persist(StorageLevel.MEMORY_AND_DISK)
        model = fit_classifier("gbt", train_rows, len(MODEL_FEATURES),
                               {"stepSize": step, "maxIter": rounds, "maxDepth": depth})
        train_rows.unpersist()
        te_v = prep.transform(te).withColumn(LABEL, F.col(LABEL).cast("double"))
        return list(model.evaluateEachIteration(te_v))

    losses = tuning.run_parallel([lambda f=f: fold_losses(f) for f in range(folds)])
    import statistics
    per_round = []
    for r in range(rounds):
        vals = [fl[r] for fl in losses]
        per_round.append((r + 1, float(statistics.fmean(vals)), float(statistics.stdev(vals)) if len(vals) > 1 else 0.0))
    best = min(per_round, key=lambda t: (t[1], t[0]))[0]
    prep = FeaturePrep().fit(fit_rows)
    refit_rows = FeaturePrep().transform_training(prep, fit_rows) if leak_free else prep.transform(fit_rows)
    model = fit_classifier("gbt", refit_rows, len(MODEL_FEATURES),
                           {"stepSize": step, "maxIter": best, "maxDepth": depth})
    scored = predict(model, prep.transform(eval_rows)).select(F.col("p_return").alias("p"), F.col(LABEL).alias("y"))
    refit_auc = float(metrics.auc(scored).first()["auc"])
    data.unpersist()
    rows = [(r, m, s, int(r == best), best, refit_auc) for r, m, s in per_round]
    return spark.createDataFrame(rows, "round int, mean_loss double, sd_loss double, is_best int, "
                                       "best_round int, refit_auc double")


def _trials_frame(spark: SparkSession, learner: str, trials: list[dict], metric: str) -> DataFrame:
    best = tuning.best_trial(trials)["trial"]
    rows = [(learner, t["trial"], {k: str(v) for k, v in t["params"].items()}, float(t["score"]),
             int(t["trial"] == best)) for t in trials]
    return spark.createDataFrame(rows, f"learner string, trial int, params map<string,string>, "
                                       f"{metric} double, is_best int")


def _split_prepared(spark: SparkSession, data_dir: str, share: float = 0.8,
                    features: list[str] = MODEL_FEATURES) -> tuple[DataFrame, DataFrame]:
    """Feature vectors of a stratified split, written; everything learned comes from the first part.

    The lines to fit on carry out-of-fold WOE.
    """
    parts = tables.save_and_reload(
        splits.stratified_split(feature_lines(spark, data_dir), LABEL, "order_item_id", share),
        work_path(spark, "search_parts"))
    train, valid = (parts.where(F.col("part") == part).drop("part") for part in ("train", "holdout"))
    prep = FeaturePrep(features=features).fit(train)
    columns = ["order_item_id", LABEL, "features", *features]
    return tuple(tables.save_and_reload(rows.select(columns), work_path(spark, "search_rows"))
                 for rows in (FeaturePrep(features=features).transform_training(prep, train), prep.transform(valid)))


def random_search_tuning(spark: SparkSession, data_dir: str, learner: str = "rf", n_draws: int = 20,
                         seed: int = 123, space: dict | None = None) -> DataFrame:
    """Random hyperparameter draws scored by AUC on a stratified 80/20 holdout.

    Settings come from the learner's ranges in ``tuning.SPACES`` unless
    ``space`` is given.
    """
    tr, va = _split_prepared(spark, data_dir)
    trials = tuning.random_search(learner, tr, va, len(MODEL_FEATURES), n_draws, seed, space)
    return _trials_frame(spark, learner, trials, "auc")


def grid_search_tuning(spark: SparkSession, data_dir: str, space: dict | None = None,
                       max_lines: int = SELECTION_LINES) -> DataFrame:
    """Every setting of a boosted-tree grid scored by holdout accuracy.

    The default grid is ``tuning.BOOSTING_GRID`` with 360 settings.  Trials
    learn from about ``max_lines`` lines at most and score the whole holdout.
    """
    space = space or tuning.BOOSTING_GRID
    tr, va = _split_prepared(spark, data_dir)
    trials = tuning.search("gbt", tr, va, len(MODEL_FEATURES), tuning.grid(space), metric="accuracy",
                           max_lines=max_lines)
    return _trials_frame(spark, "gbt", trials, "accuracy")


def hyperparameter_effects(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """How each hyperparameter of a random forest moves holdout accuracy, over a full grid.

    One row for each value, with the mean, lowest and highest accuracy of the
    trials that have it.  The table of all trials is written to ``out``.
    """
    train, valid = _split_prepared(spark, data_dir, 0.67)
    names = {"numTrees": "trees", "featureSubsetStrategy": "features_per_split", "minInstancesPerNode": "min_leaf"}
    trials = tuning.search("rf", train, valid, len(MODEL_FEATURES), tuning.grid(tuning.FOREST_GRID), metric="accuracy")
    rows = [(t["trial"], *(int(t["params"][name]) for name in names), t["score"]) for t in trials]
    table = tables.save_and_reload(
        spark.createDataFrame(rows, ", ".join(["trial int", *(f"{c} int" for c in names.values()), "accuracy double"])),
        out or work_path(spark, "hyperparameter_trials"))
    effects = table.unpivot(["accuracy"], list(names.values()), "hyperparameter", "value")
    return effects.groupBy("hyperparameter", "value").agg(
        F.count("*").alias("trials"), F.avg("accuracy").alias("accuracy_mean"),
        F.min("accuracy").alias("accuracy_min"), F.max("accuracy").alias("accuracy_max"))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five learners on two feature sets (all model features; without WOE) over an 80/20 split."""
    from pyspark.ml.feature import VectorAssembler
    tr, va = _split_prepared(spark, data_dir)
    sets = {"full": MODEL_FEATURES, "no_woe": [c for c in MODEL_FEATURES if not c.startswith("woe_")]}
    learners = ["lr", "rf", "gbt", "mlp", "tree"]
    tr = tr.persist(StorageLevel.MEMORY_AND_DISK)

    def fit_one(set_name: str, cols: list[str], learner: str) -> DataFrame:
        a = VectorAssembler(inputCols=cols, outputCol="fs")
        clf = make_classifier(learner, len(cols), features="fs")
        model = clf.fit(a.transform(tr.drop("fs")).withColumn(LABEL, F.col(LABEL).cast("double")))
        return predict(model, a.transform(va.drop("fs"))) \
            .select(F.col("p_return").alias("p"), F.col(LABEL).alias("y")) \
            .withColumn("learner", F.lit(learner)).withColumn("feature_set", F.lit(set_name))

    scored = tuning.run_parallel([lambda s=s, c=c, m=m: fit_one(s, c, m)
                                  for s, c in sets.items() for m in learners])
    tr.unpersist()
    out = scored[0]
    for part in scored[1:]:
        out = out.unionByName(part)
    by = ["learner", "feature_set"]
    conf = metrics.confusion(out, 0.5, by)
    auc = metrics.auc(out, by)
    return conf.join(auc, by).select(*by, "tp", "fp", "tn", "fn", "accuracy", "auc")


def _forest_scorer(train: DataFrame, valid: DataFrame, features: list[str], n_trees: int,
                   max_lines: int) -> Callable[[list[list[str]]], list[float]]:
    """AUC on ``valid`` of a random forest for each of many feature subsets, grown side by side.

    Every subset gets a fifth of the trees first, and only the best fifth of
    the subsets gets all of them; the others score no better than these.
    """
    sample = trees.take_sample(train, max_lines=max_lines)

    def score(subsets: list[list[str]], n: int) -> list[float]:
        return tuning.search_trees(sample, valid, [
            tuning.tree_setting("rf", {"numTrees": n}, [features.index(c) for c in subset]) for subset in subsets])

    def score_all(subsets: list[list[str]]) -> list[float]:
        first = score(subsets, max(1, n_trees // 5)) if len(subsets) > 1 else [0.0]
        best = sorted(range(len(subsets)), key=lambda i: -first[i])[:max(1, len(subsets) // 5)]
        full = dict(zip(best, score([subsets[i] for i in best], n_trees)))
        return [full.get(i, min(auc, *full.values(), 1.0)) for i, auc in enumerate(first)]
    return score_all


def _selection_frame(spark: SparkSession, trace: list[dict]) -> DataFrame:
    rows = [(t["step"], t["action"], t["feature"], float(t["score"]), t["features"]) for t in trace]
    return spark.createDataFrame(rows, "step int, action string, feature string, auc double, "
                                       "features array<string>")


def _fold_rows(lines: DataFrame, features: list[str], k: int) -> DataFrame:
    """``(fold, test, y, x)``: every line once per fold, encoded from that fold's training lines.

    Training lines carry out-of-fold WOE and test lines the WOE of all
    training lines, so no line's own label is in its features.
    """
    lines = tables.save_and_reload(splits.stratified_folds(lines, LABEL, "order_item_id", k),
                                   work_path(lines.sparkSession, "selection_folds"))

    def encoded(f: int) -> DataFrame:
        train, test = lines.where(F.col("fold") != f).drop("fold"), lines.where(F.col("fold") == f).drop("fold")
        prep = FeaturePrep().fit(train)
        rows = [FeaturePrep().transform_training(prep, train).withColumn("test", F.lit(False)),
                prep.transform(test).withColumn("test", F.lit(True))]
        return rows[0].select("test", LABEL, *features).unionByName(rows[1].select("test", LABEL, *features)).select(
            F.lit(f).alias("fold"), "test", F.col(LABEL).cast("double").alias("y"),
            F.array(*[F.col(c).cast("double") for c in features]).alias("x"))

    out = encoded(0)
    for f in range(1, k):
        out = out.unionByName(encoded(f))
    return tables.save_and_reload(out, work_path(lines.sparkSession, "selection_rows"))


def backward_selection_lr(spark: SparkSession, data_dir: str, features: list[str] | None = None,
                          k: int = 3) -> DataFrame:
    """Backward elimination with logistic regression, AUC by stratified 3-fold CV.

    A feature is dropped while the mean AUC does not fall; the last row's
    feature list is the kept set.  All subsets of a step are fitted together.
    """
    features = features or MODEL_FEATURES
    rows = _fold_rows(feature_lines(spark, data_dir), features, k)

    known: logit.Fitted = {}

    def score_all(subsets: list[list[str]]) -> list[float]:
        scored = logit.cross_validated_scores(rows, [[features.index(c) for c in s] for s in subsets], k, known)
        aucs = metrics.auc(scored, ["subset", "fold"]).groupBy("subset").agg(F.avg("auc").alias("auc")).collect()
        by_subset = {r["subset"]: float(r["auc"]) for r in aucs if r["auc"] is not None}
        return [by_subset.get(i, 0.0) for i in range(len(subsets))]

    _, trace = selection.backward_select(features, score_all=score_all, max_loss=0.0)
    return _selection_frame(spark, trace)


def floating_selection_rf(spark: SparkSession, data_dir: str, features: list[str] | None = None,
                          n_trees: int = 500, max_lines: int = SELECTION_LINES) -> DataFrame:
    """Floating backward selection with a random forest on a stratified 67/33 holdout.

    A drop may lose up to 0.001 AUC; a dropped feature comes back when it
    gains at least 0.01.  Forests learn from at most ``max_lines`` lines and
    are scored on the whole holdout.
    """
    features = features or MODEL_FEATURES
    train, valid = _split_prepared(spark, data_dir, 0.67, features)
    _, trace = selection.backward_select(features, score_all=_forest_scorer(train, valid, features, n_trees, max_lines),
                                         max_loss=0.001, floating=True, min_gain=0.01)
    return _selection_frame(spark, trace)


def select_features(spark: SparkSession, data_dir: str, keep: int = 17, min_iv: float = 0.04, spare: int = 3,
                    max_correlation: float = 0.75, n_trees: int = 500, max_lines: int = SELECTION_LINES) -> DataFrame:
    """Filter candidates by Fisher score, correlation and information value, then floating selection.

    Numeric candidates that repeat a better one go first.  Categorical
    encodings pass with an information value above ``min_iv``, and the numeric
    candidates with the best Fisher scores fill the list up to ``keep +
    spare``.  Floating backward selection with a random forest then drops the
    least useful ones until ``keep`` remain.
    """
    train, valid = _split_prepared(spark, data_dir, 0.67, CANDIDATES)
    numeric = [c for c in CANDIDATES if not c.startswith("woe_")]
    screened = {r["feature"]: r for r in selection.drop_correlated(train, numeric, max_correlation).collect()}
    iv = {f"woe_{r['feature']}": r["iv"] or 0.0 for r in information_value(
        feature_lines(spark, data_dir).join(train.select("order_item_id"), "order_item_id", "left_semi"),
        ["user_id", "item_id", "item_size", "brand_id", "basket_size"]).collect()}
    passed = [c for c, v in iv.items() if v > min_iv]
    distinct = [c for c in numeric if screened[c]["kept"]]
    passed += sorted(distinct, key=lambda c: (-(screened[c]["fisher"] or 0.0), c))[:keep + spare - len(passed)]
    kept, _ = selection.backward_select(
        passed, score_all=_forest_scorer(train, valid, CANDIDATES, n_trees, max_lines), max_loss=1.0, floating=True,
        min_gain=0.01, min_features=keep)
    rows = [(c, screened[c]["fisher"] if c in screened else None, iv.get(c), screened[c]["repeats"] if c in screened else None,
             int(c in passed), int(c in kept)) for c in [*numeric, *iv]]
    return spark.createDataFrame(
        rows, "feature string, fisher double, iv double, repeats string, passed_filter int, selected int")


def drop_correlated_features(spark: SparkSession, data_dir: str, max_abs: float = 0.75) -> DataFrame:
    """Numeric line features that stay when those that repeat a better one are dropped."""
    lines = impute_lines(feature_lines(spark, data_dir))
    return selection.drop_correlated(lines, SCREENED, max_abs)


def feature_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 model features of labelled (training) and pending lines, fitted on labelled lines."""
    train = feature_lines(spark, data_dir)
    pend = feature_lines(spark, data_dir, pending=True)
    prep = FeaturePrep().fit(train)
    cols = ["order_item_id", *MODEL_FEATURES]
    a = prep.transform(train, assemble=False).select(*cols).withColumn("source", F.lit("labelled"))
    b = prep.transform(pend, assemble=False).select(*cols).withColumn("source", F.lit("pending"))
    return a.unionByName(b).select("order_item_id", "source", *MODEL_FEATURES)


def stratified_split(spark: SparkSession, data_dir: str, share: float = 0.8, seed: int = 17) -> DataFrame:
    """Exactly ceil(share * n) training lines per class, repeatable for a seed."""
    from retcast.plans.common import labelled_lines
    return splits.stratified_split(labelled_lines(spark, data_dir), LABEL, "order_item_id", share, seed) \
        .select("order_item_id", "part")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 18) -> DataFrame:
    """Four folds of equal size and class balance, repeatable for a seed."""
    from retcast.plans.common import labelled_lines
    return splits.stratified_folds(labelled_lines(spark, data_dir), LABEL, "order_item_id", k, seed) \
        .select("order_item_id", "fold")


def _model_parts(train: DataFrame, score: DataFrame, seed: int, path: str) -> DataFrame:
    """Feature vectors for all models: parts ``fit``, ``valid``, ``cal`` and ``score``.

    Eight tenths of the training lines fit the encodings, one tenth chooses
    settings, and one calibrates; the models learn from the first nine.  Written once, so that every
    model and draw reads the same vectors.
    """
    tenths = tables.save_and_reload(
        splits.stratified_folds(train, LABEL, "order_item_id", 10, seed, out="__tenth"), f"{path}/tenths")
    fit_rows = tenths.where(F.col("__tenth") > 1).drop("__tenth")
    prep = FeaturePrep().fit(fit_rows)
    if LABEL not in score.columns:
        score = score.withColumn(LABEL, F.lit(None).cast("int"))
    rows = {"fit": FeaturePrep().transform_training(prep, fit_rows), "score": prep.transform(score),
            "valid": prep.transform(tenths.where(F.col("__tenth") == 1)),
            "cal": prep.transform(tenths.where(F.col("__tenth") == 0))}
    parts = [df.select("order_item_id", F.col(LABEL).cast("double").alias(LABEL), "features").withColumn("part", F.lit(name))
             for name, df in rows.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return tables.save_and_reload(out, f"{path}/vectors")


def _tuned_scores(name: str, parts: DataFrame, n_draws: int, seed: int, trial_lines: int = 5_000) -> tuple[DataFrame, dict]:
    """``(order_item_id, p_raw, p_cal)`` of the ``score`` part, and the chosen settings.

    ``n_draws`` settings from the model's ranges are fitted on about
    ``trial_lines`` lines at most and compared by AUC on the ``valid`` part.  The best one is fitted on the ``fit`` and ``valid`` parts
    together and calibrated on the ``cal`` part.
    """
    part = {p: parts.where(F.col("part") == p) for p in ("fit", "valid", "cal", "score")}
    learner, space, rng = production.LEARNERS[name], production.SPACES[name], random.Random(seed)
    params = {}
    if space and n_draws:
        draws = [tuning.draw(space, rng) for _ in range(n_draws)]
        params = tuning.best_trial(tuning.search(learner, part["fit"], part["valid"], len(MODEL_FEATURES), draws,
                                                 max_lines=trial_lines))["params"]
    model = production.fit_calibrated(learner, parts.where(F.col("part").isin("fit", "valid")), part["cal"], params)
    return model.score(part["score"]).select("order_item_id", "p_raw", "p_cal"), params


def _run_dir(spark: SparkSession, data_dir: str, name: str, **settings) -> str:
    """A run folder named by its input and settings, so only a rerun of the same run resumes from it."""
    key = "|".join([data_dir.rstrip("/")] + [f"{k}={settings[k]}" for k in sorted(settings)])
    tag = hashlib.sha1(key.encode()).hexdigest()[:12]
    return work_path(spark, name, tag)


def nested_cross_validation(spark: SparkSession, data_dir: str, out: str | None = None, k: int = 4,
                            n_draws: int = 20, seed: int = 42, models: list[str] | None = None,
                            parallelism: int = tuning.PARALLELISM) -> DataFrame:
    """Out-of-fold raw and calibrated predictions of four tuned models.

    Each fold's lines are prepared once for all models.  Each (fold, model)
    result is written as its own folder under ``out``, with the chosen
    settings beside it; a rerun skips every folder that is complete, so a
    stopped run resumes without refitting.  The folder is named by the lines'
    content, so changed lines start a new run.  The per-fold best thresholds
    and mean costs of each model are saved next to the predictions.
    """
    source = feature_lines(spark, data_dir)
    content = source.agg(F.count("*"), F.bit_xor(F.xxhash64(*source.columns))).first()
    out = out or _run_dir(spark, data_dir, "nested_cross_validation", k=k, n_draws=n_draws, seed=seed,
                          content=tuple(content))
    models = models or MODELS
    lines = tables.save_and_reload(splits.stratified_folds(source, LABEL, "order_item_id", k, seed), f"{out}/_folds")

    def fit_model(parts: DataFrame, f: int, m: str) -> None:
        scores, params = _tuned_scores(m, parts, n_draws, seed + f)
        settings = [(f, m, {name: str(v) for name, v in params.items()})]
        spark.createDataFrame(settings, "fold int, model string, params map<string,string>").coalesce(1) \
            .write.mode("overwrite").json(f"{out}/settings/{f}_{m}")
        scores.write.mode("overwrite").parquet(f"{out}/predictions/fold={f}/model={m}")

    def fit_fold(f: int) -> None:
        todo = [m for m in models if not path_exists(spark, f"{out}/predictions/fold={f}/model={m}/_SUCCESS")]
        if todo:
            parts = _model_parts(lines.where(F.col("fold") != f).drop("fold"), lines.where(F.col("fold") == f).drop("fold"),
                                 seed + f, work_path(spark, f"fold_{f}")).persist(StorageLevel.MEMORY_AND_DISK)
            tuning.run_parallel([lambda m=m: fit_model(parts, f, m) for m in todo], parallelism)
            parts.unpersist()

    tuning.run_parallel([lambda f=f: fit_fold(f) for f in range(k)], 2)
    preds = spark.read.parquet(f"{out}/predictions")
    result = preds.select("order_item_id", "model", F.col("fold").cast("int"), "p_raw", "p_cal")
    _save_thresholds(spark, result, lines, out)
    return result


def _save_thresholds(spark: SparkSession, preds: DataFrame, lines: DataFrame, out: str) -> None:
    """Per model and fold: best threshold and cost of the calibrated score; per model the means."""
    scored = preds.join(lines.select("order_item_id", F.col(LABEL).alias("y"), F.col("item_price").alias("v")),
                        "order_item_id").withColumn("p", F.col("p_cal"))
    best = evaluation.best_thresholds(scored, ["model", "fold"])
    best.write.mode("overwrite").parquet(f"{out}/thresholds")
    best.groupBy("model").agg(F.avg("best_threshold").alias("threshold"), F.avg("best_cost").alias("mean_cost")) \
        .write.mode("overwrite").parquet(f"{out}/model_costs")


def final_scoring(spark: SparkSession, data_dir: str, out: str | None = None, n_draws: int = 0,
                  seed: int = 42, parallelism: int = tuning.PARALLELISM) -> DataFrame:
    """Score the pending lines: four calibrated models, saved thresholds, vote, free items.

    Thresholds and the model ranking for ties come from the saved fold
    predictions.  The prediction file (``order_item_id,return``) is written
    under ``out`` and the scored lines are returned.
    """
    thr = evaluation.model_thresholds(spark, data_dir)
    train = feature_lines(spark, data_dir)
    pend = feature_lines(spark, data_dir, pending=True)
    scored = pend.select("order_item_id", "item_price")

    parts = _model_parts(train, pend, seed, work_path(spark, "final_parts")).persist(StorageLevel.MEMORY_AND_DISK)

    def fit_and_score(m: str) -> DataFrame:
        scores, _ = _tuned_scores(m, parts, n_draws, seed)
        return tables.save_and_reload(scores.select("order_item_id", F.col("p_cal").alias(f"{m}_cal")),
                                      work_path(spark, f"final_scoring_{m}"))

    for s in tuning.run_parallel([lambda m=m: fit_and_score(m) for m in MODELS], parallelism):
        scored = scored.join(s, "order_item_id", "left")
    parts.unpersist()
    dec = {m: (F.col(f"{m}_cal").cast(ensemble.SCORE_DECIMAL) > F.lit(thr[m][0])).cast("int") for m in MODELS}
    priority = sorted(MODELS, key=lambda m: (-thr[m][1], MODELS.index(m)))
    _, _, vote = ensemble.majority_vote(list(dec.values()), [dec[m] for m in priority])
    final = scored.select("order_item_id",
                          D.override(vote, [(F.col("item_price") == 0, 1)]).cast("int").alias("return"))
    path = out or work_path(spark, "final_scoring")
    final = tables.save_and_reload(final, f"{path}/scored")
    tables.write_predictions(final, f"{path}/predictions_csv")
    return final
