"""Small hand-worked cases for edges, ties and zero counts.

Inputs are tiny tables built here; expected values are worked out by hand
from the definitions.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from retcast.operators import baskets, binning, cleaning, decisions as D, encoding, enrich, metrics


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_missing_flags_are_set_before_masking(spark):
    raw = spark.createDataFrame(
        [(1, "2016-05-01", "?", "1990-01-01"), (2, "2016-05-01", "1990-12-31", "?"),
         (3, "2016-05-01", "2016-05-03", "1906-01-01"), (4, "2016-05-01", "2016-04-30", "2000-07-01")],
        "order_item_id long, order_date string, delivery_date string, user_dob string")
    raw = raw.withColumns({"item_id": F.lit(1).cast("long"), "item_size": F.lit("m"), "item_color": F.lit("?"),
                           "brand_id": F.lit(1).cast("long"), "item_price": F.lit(1.0),
                           "user_id": F.lit(1).cast("long"), "user_title": F.lit("Mrs"),
                           "user_state": F.lit("X"), "user_reg_date": F.lit("2016-05-01")})
    out = {r[0]: r[1:] for r in rows(cleaning.clean_lines(raw).orderBy("order_item_id"),
                                     "order_item_id", "delivery_date", "no_return", "deliver_time",
                                     "age_na", "age", "item_size", "account_age_order")}
    assert out[1][1] == 1 and out[1][0] is None
    assert out[2][1] == 0 and out[2][0] is None          # placeholder date: not missing
    assert out[2][3] == 1 and out[2][4] is None
    assert out[3][4] is None and out[3][3] == 0       # age 110 masked, not missing
    assert out[4][2] == -1 and out[4][4] == 16 and out[4][5] == "M" and out[4][6] == 0


def test_median_imputation_averages_middle_values(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 10), (5, None)], "id int, x int")
    out = dict(rows(cleaning.impute_median(df, ["x"]), "id", "x"))
    assert out[5] == 2.5 and out[4] == 10.0


def test_age_bands_are_half_open(spark):
    bands = spark.createDataFrame(
        [("below20", None, 20.0, 1.0), ("below25", 20.0, 25.0, 2.0), ("below65", 60.0, 65.0, 3.0),
         ("above65", 65.0, None, 4.0)], "age_group string, lo double, hi double, income_age double")
    df = spark.createDataFrame([(19.0,), (20.0,), (64.5,), (65.0,), (None,)], "age double")
    got = dict(rows(enrich.band_lookup(df, "age", bands), "age", "age_group"))
    assert got == {19.0: "below20", 20.0: "below25", 64.5: "below65", 65.0: "above65", None: None}


def test_item_category_from_sizes(spark):
    sizes = spark.createDataFrame([("a", "clothing", "M"), ("b", "shoes", "38"), ("c", "shoes", "39"),
                                   ("d", "clothing", "38")], "list_name string, category string, size_token string")
    lines = spark.createDataFrame([(1, "M"), (1, "38"), (2, "m"), (2, "39"), (3, "M"), (3, "39"), (3, "38"),
                                   (4, "38")], "item_id int, item_size string")
    got = dict(rows(enrich.item_categories(lines, sizes), "item_id", "category"))
    assert got == {1: "clothing", 2: "clothing", 3: "unknown", 4: "unknown"}


def test_discount_and_price_tiers(spark):
    df = spark.createDataFrame([(1, 1, 100.0, "a"), (2, 1, 80.0, "a"), (3, 2, 0.0, "a")],
                               "order_item_id int, item_id int, item_price double, category string")
    got = {r[0]: r[1] for r in rows(baskets.discount_features(df), "order_item_id", "discount_pc")}
    assert got == {1: 0.0, 2: pytest.approx(0.2), 3: 0.0}
    tiers = spark.createDataFrame([(i, "x", p) for i, p in enumerate([10.0, 20.0, 30.0, 40.0])]
                                  + [(10, "y", 5.0), (11, "y", 5.0)], "order_item_id int, category string, item_price double")
    got = dict(rows(baskets.price_tier(tiers), "order_item_id", "tier"))
    assert [got[i] for i in range(4)] == ["cheap", "neutral", "neutral", "luxus"]
    assert got[10] == got[11] == "luxus"


def test_basket_counts_include_the_line(spark):
    df = spark.createDataFrame([(1, 7, "d", 5, "M"), (2, 7, "d", 5, "M"), (3, 7, "d", 5, "L")],
                               "order_item_id int, user_id int, order_date string, item_id int, item_size string")
    out = baskets.basket_variety(baskets.basket_matches(df, {"order_same_item": ["item_id"],
                                                             "item_basket_size_same": ["item_id", "item_size"]}),
                                 {"item_basket_size_diff": ["item_id"]})
    got = {r[0]: r[1:] for r in rows(out, "order_item_id", "order_same_item", "item_basket_size_same",
                                     "item_basket_size_diff")}
    assert got == {1: (3, 2, 2), 2: (3, 2, 2), 3: (3, 1, 2)}


def test_equal_frequency_and_power_edges(spark):
    values = [0.0] + [10.0] * 2 + [20.0] * 5 + [30.0] + [40.0] + [50.0] * 2
    df = spark.createDataFrame([(v, 0) for v in values], "item_price double, return int")
    edges, rates = binning.equal_frequency_bins(df, "item_price", 4)
    assert edges == [10.0, 30.0, 50.0]
    got = rows(rates.orderBy("bin_no"), "bin_no", "lo", "hi", "lines")
    assert got == [(0, 0.0, 0.0, 1), (1, 0.0, 10.0, 2), (2, 10.0, 30.0, 6), (3, 30.0, 50.0, 3)]
    assert binning.power_edges(20.0, 10, 2.0) == [0.0, 2.0, 4.0, 8.0, 16.0, 20.0]


def test_weight_of_evidence_zero_rules(spark):
    data = [("a", 1)] * 3 + [("a", 0)] + [("b", 1)] * 2 + [("c", 0)] * 3
    df = spark.createDataFrame(data, "lvl string, return int")
    model = encoding.WoeEncoder(["lvl"]).fit(df)
    woe = dict(rows(model.table, "level", "woe"))
    assert woe["a"] == pytest.approx(0.875469, abs=1e-6)
    assert woe["b"] == pytest.approx(0.955511, abs=1e-6)
    assert woe["c"] == pytest.approx(-1.558145, abs=1e-6)
    unseen = spark.createDataFrame([("d",)], "lvl string")
    assert rows(model.transform(unseen), "woe_lvl") == [(0.0,)]
    iv = encoding.information_value(df, ["lvl"]).first()
    assert iv["iv"] == pytest.approx(1.103880, abs=1e-6)


SCORES = [(1, 0.905, 100.0), (0, 0.605, 40.0), (1, 0.305, 20.0), (0, 0.105, 10.0)]


def test_metrics_on_four_rows(spark):
    df = spark.createDataFrame(SCORES, "y int, p double, v double")
    assert metrics.confusion(df, 0.5).first()["accuracy"] == 0.5
    assert metrics.auc(df).first()["auc"] == 0.75
    assert metrics.log_loss(df).first()["log_loss"] == pytest.approx(0.581766, abs=1e-6)
    assert metrics.brier(df).first()["brier"] == pytest.approx(0.217275, abs=1e-6)


def test_costs_and_best_threshold(spark):
    df = spark.createDataFrame(SCORES, "y int, p double, v double")
    curve = {r["threshold"]: r["cost"] for r in D.threshold_curve(df).collect()}
    assert curve[0.0] == -25.0 and curve[0.5] == -32.5 and curve[1.0] == -45.0
    best = D.best_threshold(D.threshold_curve(df, keep_exact=True)).first()
    assert best["best_cost"] == -12.5 and best["best_threshold"] == 0.61


def test_decision_ties(spark):
    df = spark.createDataFrame([(0.5, 30.0)], "p double, v double")
    keep, warn, dec = D.min_risk_decision(F.col("p"), F.col("v"))
    r = df.select(keep, warn, dec, D.apply_threshold(F.col("p"), F.lit(0.5))).first()
    assert r[0] == r[1] == 7.5 and r[2] == 1 and r[3] == 0


def test_auc_ranks_scores_within_and_between_slices(spark):
    scores = [(g, p, y) for g in ("a", "b") for p, y in
              [(0.2, 0), (0.20000001, 1), (0.20000002, 0), (0.5, 1), (0.5, 0), (0.9, 1), (1.0, 0), (0.0, 1 if g == "a" else 0)]]
    df = spark.createDataFrame(scores, "g string, p double, y int")
    for g, auc in metrics.auc(df, ["g"]).collect():
        pos, neg = ([p for h, p, y in scores if h == g and y == label] for label in (1, 0))
        assert auc == sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))


def test_auc_moves_scores_no_more_than_twice(spark):
    df = spark.range(100).select((F.col("id") / 100).alias("p"), (F.col("id") % 2).cast("int").alias("y"))
    plan = metrics.auc(df)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan and plan.count("Exchange hashpartitioning") <= 4
