"""Out-of-fold weight of evidence against a brute-force computation.

For every fold the brute force takes the rows of the other folds, counts
returned and kept lines per level and applies the WOE rules; every row of the
fold then gets its level's value.  The encoder must agree on hand-built rows
with awkward levels and on whole test tables.
"""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from retcast.operators import encoding
from retcast.plans import encodings
from retcast.plans.common import clean_labelled


def woe(r: float, k: float, tr: float, tk: float) -> float:
    if r == 0 and k == 0:
        return 0.0
    if k == 0:
        return math.log((r * tk + tr) / tr)
    if r == 0:
        return math.log(tk / (k * tr + tk))
    return math.log((r / tr) / (k / tk))


def brute_force(rows: pd.DataFrame, col: str, fold: str = "fold", label: str = "return") -> dict:
    out = {}
    for f in rows[fold].unique():
        others = rows[rows[fold] != f]
        tr = float(others[label].sum())
        tk = float(len(others) - others[label].sum())
        for _, row in rows[rows[fold] == f].iterrows():
            level = row[col]
            same = others[col].isna() if pd.isna(level) else others[col] == level
            r = float(others.loc[same, label].sum())
            k = float(same.sum() - r)
            out[row["order_item_id"]] = woe(r, k, tr, tk)
    return out


def test_hand_built_levels(spark):
    # Levels: "a" in all folds; "b" returned in other folds but never kept there
    # (the K = 0 rule); "c" only in fold 0 (nothing outside, so 0); null level.
    rows = [
        (1, 0, "a", 1), (2, 0, "a", 0), (3, 1, "a", 1), (4, 2, "a", 0),
        (5, 0, "b", 0), (6, 1, "b", 1), (7, 2, "b", 1),
        (8, 0, "c", 1), (9, 0, "c", 0),
        (10, 1, None, 1), (11, 2, None, 0), (12, 2, None, 0),
    ]
    df = spark.createDataFrame(rows, "order_item_id long, fold int, level string, return int")
    got = {r["order_item_id"]: r["woe_level"]
           for r in encoding.out_of_fold_woe(df, ["level"]).collect()}
    want = brute_force(pd.DataFrame(rows, columns=["order_item_id", "fold", "level", "return"]), "level")
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert math.isclose(got[key], value, rel_tol=1e-12, abs_tol=1e-12), key
    assert got[8] == 0.0 and got[9] == 0.0


def test_own_fold_labels_do_not_matter(spark):
    rows = [(i, i % 3, f"l{i % 4}", (i * 7) % 3 % 2) for i in range(60)]
    schema = "order_item_id long, fold int, level string, return int"
    base = encoding.out_of_fold_woe(spark.createDataFrame(rows, schema), ["level"])
    flipped = [(i, f, lv, 1 - y if f == 0 else y) for i, f, lv, y in rows]
    other = encoding.out_of_fold_woe(spark.createDataFrame(flipped, schema), ["level"])
    a = {r["order_item_id"]: r["woe_level"] for r in base.where("fold = 0").collect()}
    b = {r["order_item_id"]: r["woe_level"] for r in other.where("fold = 0").collect()}
    assert a == b


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_query_matches_brute_force(spark, data):
    d = sf_dir(data)
    got = encodings.out_of_fold_woe(spark, d).toPandas()
    assert got["order_item_id"].is_unique
    lines = clean_labelled(spark, d).select("order_item_id", "user_id", "item_id", "return").toPandas()
    rows = lines.merge(got[["order_item_id", "fold"]], on="order_item_id")
    assert len(rows) == len(lines) == len(got)
    got = got.set_index("order_item_id")
    for col in ["user_id", "item_id"]:
        want = brute_force(rows, col)
        for key, value in want.items():
            assert math.isclose(got.at[key, f"woe_{col}"], value, rel_tol=1e-9, abs_tol=1e-9), (col, key)


def test_fold_levels_read_the_lines_once(spark):
    read = spark.sparkContext.accumulator(0)

    def label(i):
        read.add(1)
        return i % 2

    lines = spark.range(200).select(
        (F.col("id") % 3).cast("int").alias("fold"), (F.col("id") % 7).alias("item_id"), (F.col("id") % 5).alias("brand_id"),
        F.udf(label, "int").asNondeterministic()("id").alias("return"))
    levels = encoding.fold_levels(lines, ["item_id", "brand_id"], "fold", "return")
    assert levels.count() == 12
    assert read.value == 200
