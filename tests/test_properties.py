"""Laws for queries whose output is not fixed by a formula alone."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from retcast.operators import metrics
from retcast.plans import evaluation, features, learning, lines
from retcast.streaming import customer_profiles

SMALL = "sf0.001"


def labels(data: str) -> pd.DataFrame:
    t = pq.read_table(os.path.join(sf_dir(data), "order_lines.parquet")).to_pandas()
    return t.drop_duplicates("order_item_id")


def test_stratified_split_has_exact_class_shares(spark):
    d = sf_dir(SMALL)
    got = learning.stratified_split(spark, d).toPandas().merge(labels(SMALL), on="order_item_id")
    for _, grp in got.groupby("return"):
        assert (grp["part"] == "train").sum() == math.ceil(0.8 * len(grp))
    again = learning.stratified_split(spark, d).toPandas()
    assert got.set_index("order_item_id")["part"].sort_index().equals(
        again.set_index("order_item_id")["part"].sort_index())


def test_stratified_folds_are_balanced(spark):
    got = learning.stratified_folds(spark, sf_dir("odd")).toPandas().merge(labels("odd"), on="order_item_id")
    assert got["order_item_id"].is_unique
    for _, grp in got.groupby("return"):
        sizes = grp["fold"].value_counts()
        assert set(sizes.index) == {0, 1, 2, 3} and sizes.max() - sizes.min() <= 1


def test_approx_quantiles_are_actual_prices_near_the_exact_rank(spark):
    d = sf_dir("odd")
    got = lines.approx_price_quantiles(spark, d).toPandas().set_index("brand_id")
    both = pd.concat([labels("odd"),
                      pq.read_table(os.path.join(d, "pending_lines.parquet")).to_pandas()
                      .drop_duplicates("order_item_id")])
    for brand, grp in both.groupby("brand_id"):
        prices = np.sort(grp["item_price"].to_numpy())
        n = len(prices)
        assert got.loc[brand, "lines"] == n
        for col, p in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)]:
            v = got.loc[brand, col]
            ranks = np.nonzero(prices == v)[0] + 1
            assert len(ranks), (brand, col, v)
            target = math.ceil(p * n)
            assert np.min(np.abs(ranks - target)) <= 0.01 * n + 1e-9


def test_greedy_ensemble_matches_brute_force(spark):
    d = sf_dir(SMALL)
    got = [(r["round"], r["added"], list(r["members"]), r["accuracy"])
           for r in evaluation.greedy_ensemble(spark, d).orderBy("round").collect()]
    cv = pq.read_table(os.path.join(d, "cv_scores.parquet")).to_pandas().merge(
        labels(SMALL)[["order_item_id", "return"]], on="order_item_id")
    models = ["lr", "rf", "nn", "xgb"]
    cv = cv.dropna(subset=[f"{m}_cal" for m in models])
    scores = {m: np.round(cv[f"{m}_cal"].to_numpy() * 1000).astype(np.int64) for m in models}
    y = cv["return"].to_numpy()

    def acc(members):
        total = sum(scores[m] for m in members)
        return float(np.mean((total * 2 > 1000 * len(members)).astype(int) == y))
    accs = [acc([m]) for m in models]
    best = max(range(4), key=lambda i: (accs[i], -i))
    members, current, expect = [models[best]], accs[best], [(1, models[best], [models[best]], accs[best])]
    while len(members) < 4:
        cand = [acc(members + [m]) for m in models]
        i = max(range(4), key=lambda j: (cand[j], -j))
        if cand[i] < current:
            break
        members, current = members + [models[i]], cand[i]
        expect.append((len(expect) + 1, models[i], list(members), current))
    assert [(a, b, c) for a, b, c, _ in got] == [(a, b, c) for a, b, c, _ in expect]
    assert all(abs(x[3] - e[3]) < 1e-12 for x, e in zip(got, expect))


def test_platt_parameters_maximise_the_likelihood(spark):
    d = sf_dir(SMALL)
    got = evaluation.platt_calibration(spark, d).toPandas()
    cv = pq.read_table(os.path.join(d, "cv_scores.parquet")).to_pandas().merge(
        labels(SMALL)[["order_item_id", "return"]], on="order_item_id")
    for _, r in got.iterrows():
        rows = cv[(cv["fold"] != r["fold"]) & cv[f"{r['model']}_raw"].notna()]
        p, y = rows[f"{r['model']}_raw"].to_numpy(), rows["return"].to_numpy()
        mu = 1 / (1 + np.exp(-(r["a"] + r["b"] * p)))
        assert abs(np.sum(y - mu)) < 1e-6 and abs(np.sum((y - mu) * p)) < 1e-6
        assert 0 < r["log_loss"] < 1


def test_pmm_imputes_only_recipients_with_observed_ages(spark):
    d = sf_dir(SMALL)
    got = lines.impute_age_pmm(spark, d).toPandas()
    clean = lines.clean_order_lines(spark, d).select("order_item_id", "age").toPandas()
    recipients = set(clean.loc[clean["age"].isna(), "order_item_id"])
    observed = set(clean["age"].dropna().astype(int))
    assert set(got["order_item_id"]) == recipients
    assert (got.groupby("order_item_id")["draw"].nunique() == 5).all()
    assert len(got) == 5 * len(recipients)
    assert set(got["age"]) <= observed and got["age"].between(16, 99).all()


def _copy_with_flipped_eval_labels(src: str) -> str:
    dst = tempfile.mkdtemp(prefix="retcast-flip-")
    for name in os.listdir(src):
        if name != "order_lines.parquet":
            os.symlink(os.path.join(src, name), os.path.join(dst, name))
    t = pq.read_table(os.path.join(src, "order_lines.parquet")).to_pandas()
    held = t["order_item_id"] % 5 == 0
    t.loc[held, "return"] = 1 - t.loc[held, "return"]
    t.to_parquet(os.path.join(dst, "order_lines.parquet"), index=False)
    return dst


def test_held_out_scores_ignore_held_out_labels(spark):
    d = sf_dir(SMALL)
    a = learning.decision_tree_scores(spark, d).toPandas().set_index("order_item_id").sort_index()
    lab = labels(SMALL).set_index("order_item_id")
    held = lab[lab.index % 5 == 0]
    assert a.index.is_unique and set(a.index) == set(held.index)
    assert a["p_return"].between(0, 1).all()
    scored = spark.createDataFrame(pd.DataFrame({"p": a["p_return"], "y": held.loc[a.index, "return"]}))
    assert metrics.auc(scored).first()["auc"] > 0.55
    b = learning.decision_tree_scores(spark, _copy_with_flipped_eval_labels(d)).toPandas() \
        .set_index("order_item_id").sort_index()
    assert np.allclose(a["p_return"].to_numpy(), b["p_return"].to_numpy())


def test_stream_resumes_without_double_counting(spark):
    src = pq.read_table(os.path.join(sf_dir(SMALL), "order_lines.parquet")).to_pandas()
    folder = tempfile.mkdtemp(prefix="retcast-stream-")
    out = tempfile.mkdtemp(prefix="retcast-stream-out-")
    parts = np.array_split(src, 3)
    parts[0].to_parquet(os.path.join(folder, "part-0.parquet"), index=False)
    customer_profiles.start_profiles(spark, folder, out).awaitTermination()
    # A later file repeats some already counted lines, as a late copy would.
    late = pd.concat([parts[1], parts[0].head(50)])
    late.to_parquet(os.path.join(folder, "part-1.parquet"), index=False)
    parts[2].to_parquet(os.path.join(folder, "part-2.parquet"), index=False)
    customer_profiles.start_profiles(spark, folder, out, max_files_per_trigger=1).awaitTermination()
    got = customer_profiles.current_profiles(spark, out).toPandas().set_index("user_id").sort_index()
    truth = src.drop_duplicates("order_item_id").groupby("user_id").agg(
        user_total_expen=("item_price", "sum"), user_total_items=("order_item_id", "count")).sort_index()
    assert got.index.equals(truth.index)
    assert np.allclose(got["user_total_expen"], truth["user_total_expen"])
    assert (got["user_total_items"] == truth["user_total_items"]).all()


def test_feature_plans_use_no_python_udf(spark):
    d = sf_dir(SMALL)
    plan = features.basket_matches(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "BatchEvalPython" not in plan


def test_results_do_not_depend_on_partitioning(spark):
    d = sf_dir(SMALL)
    a = sorted(tuple(r) for r in features.basket_variety(spark, d).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in features.basket_variety(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_lines_move_once_for_their_features(spark):
    from retcast.operators.cleaning import clean_lines
    from retcast.plans.features import line_features, read_lookups
    from retcast.sources import tables
    raw = tables.read_order_lines(spark, sf_dir("sf0.001"))
    lines = clean_lines(raw.repartition(4, "user_id"), near=["user_id"])
    table = line_features(lines, read_lookups(spark, sf_dir("sf0.001")))
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(user_id") == 1
    assert "Exchange hashpartitioning(order_item_id" not in plan and "Exchange hashpartitioning(item_id" not in plan


def test_training_rows_get_out_of_fold_woe(spark):
    from retcast.operators import encoding, splits
    from retcast.operators.prep import WOE, FeaturePrep
    from retcast.plans.learning import feature_lines

    lines = feature_lines(spark, sf_dir("sf0.001"))
    prep = FeaturePrep().fit(lines)
    got = FeaturePrep().transform_training(prep, lines).select("order_item_id", *[f"woe_{c}" for c in WOE])
    folds = splits.stratified_folds(lines.select("order_item_id", "return", *WOE), "return", "order_item_id",
                                    5, 29, out="f")
    want = encoding.out_of_fold_woe(folds, WOE, fold="f").select("order_item_id", *[f"woe_{c}" for c in WOE])
    a = {r[0]: tuple(r[1:]) for r in got.collect()}
    b = {r[0]: tuple(0.0 if x is None else x for x in r[1:]) for r in want.collect()}
    assert a.keys() == b.keys() and len(a) == lines.count()
    for key in a:
        assert all(math.isclose(x, y, abs_tol=1e-12) for x, y in zip(a[key], b[key])), key
