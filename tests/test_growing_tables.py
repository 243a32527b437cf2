"""Queries keep the work of one task and the rows they move in bounds when the tables grow."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import sf_dir
from retcast.operators import baskets
from retcast.plans import audit, encodings, features, learning, profiles
from retcast.plans.features import read_lookups
from retcast.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_basket_matches_get_more_tasks_with_more_lines(spark, monkeypatch):
    monkeypatch.setattr(baskets, "LINES_PER_TASK", 100)
    d = sf_dir("sf0.001")
    tasks = tables.read_order_lines(spark, d).count() // 100
    assert tasks > 8 and f", {tasks}" in _plan(features.basket_matches(spark, d)).split("RepartitionByExpression")[1].split("\n")[0]


def test_item_profile_gets_more_tasks_with_more_lines(spark, monkeypatch):
    monkeypatch.setattr(baskets, "LINES_PER_TASK", 100)
    d = sf_dir("sf0.001")
    tasks = tables.read_order_lines(spark, d).count() // 100
    assert tasks > 8 and f", {tasks}" in _plan(profiles.item_profile(spark, d)).split("RepartitionByExpression")[1].split("\n")[0]


def test_pending_lines_are_encoded_without_reading_labelled_lines_again(spark):
    files = encodings.woe_encode_pending(spark, sf_dir("sf0.001")).inputFiles()
    assert files and not [f for f in files if "order_lines.parquet" in f]


def test_logistic_fit_reads_written_rows(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(learning, "coefficient_table", lambda df, features: seen.append(df) or df)
    learning.return_logit_coefficients(spark, sf_dir("sf0.001"))
    assert not [f for f in seen[0].inputFiles() if "order_lines.parquet" in f]


def test_audit_moves_only_offending_lines(spark):
    d = sf_dir("sf0.001")
    found = audit.broken_rules(tables.read_order_lines(spark, d), read_lookups(spark, d))
    assert found.count() > 0 and found.where(F.size("rules") == 0).isEmpty()
