"""Resampled intervals against a plain bootstrap of the single lines."""

from __future__ import annotations

import numpy as np
import pandas as pd

from conftest import sf_dir
from retcast.plans import uncertainty
from retcast.plans.strategies import held_out_decisions, held_out_strategy_report


def _cost(y, d, v):
    return np.where(y == d, 0.0, np.where(d == 1, -0.5 * v, -(7.5 + 0.25 * v)))


def _measures(t: pd.DataFrame, s: str) -> dict[str, float]:
    y, v = t["y"].to_numpy(), t["v"].to_numpy()
    cost, vote, never = (_cost(y, d, v).sum() for d in (t[s].to_numpy(), t["vote"].to_numpy(), 0))
    out = {"cost_per_line": cost / len(t), "saving": 1 - cost / never}
    if s != "vote":
        ranks, pos = t[f"{s}_cal"].rank().to_numpy(), (y == 1).sum()
        out |= {"vote_gain": (cost - vote) / never,
                "auc": (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * (len(t) - pos))}
    return out


def test_intervals_agree_with_a_plain_bootstrap(spark, monkeypatch):
    # Small parts and blocks, so that scores and costs are split across them.
    monkeypatch.setattr(uncertainty, "parts_for", lambda n: 7)
    d = sf_dir("sf0.001")
    decided = held_out_decisions(spark, d)
    got = uncertainty.strategy_intervals(decided).toPandas().set_index(["strategy", "measure"]).sort_index()
    assert len(got) == 18 and got.notna().all().all()
    lines, rng = decided.toPandas(), np.random.default_rng(5)
    for s in ("nn", "xgb", "vote"):
        own = lines[lines[s].notna()]
        plain = pd.DataFrame([_measures(own.iloc[rng.integers(0, len(own), len(own))], s) for _ in range(2000)])
        for measure, value in _measures(own, s).items():
            row = got.loc[(s, measure)]
            low, high = plain[measure].quantile([0.025, 0.975])
            assert np.isclose(row["value"], value)
            assert abs(row["low"] - low) < 0.1 * (high - low) and abs(row["high"] - high) < 0.1 * (high - low), (s, measure)
    report = held_out_strategy_report(spark, d).toPandas().set_index("strategy")["saving"]
    assert np.allclose(got.xs("saving", level="measure")["value"], report[["lr", "nn", "rf", "vote", "xgb"]])


def test_undefined_measures_are_null_and_blocks_may_split_a_tie(spark):
    kept = spark.createDataFrame([(0, 10.0, *[0.2] * 4, *[0] * 5)] * 3,
                                 "y int, v double, lr_cal double, rf_cal double, nn_cal double, xgb_cal double, "
                                 "lr int, rf int, nn int, xgb int, vote int")
    out = {(r.strategy, r.measure): r for r in uncertainty.strategy_intervals(kept, 50).collect()}
    assert out["lr", "auc"].value is out["lr", "auc"].low is out["lr", "saving"].value is out["lr", "saving"].high is None
    assert out["lr", "cost_per_line"].value == 0
    rows = pd.DataFrame({"p": [0.1, 0.5, 0.5, 0.9], "y": [0, 0, 1, 1]})
    one = np.ones((1, 2), int)
    pairs = uncertainty._count_pairs(rows, iter([(slice(0, 2), one), (slice(2, 4), one)]))
    assert pairs["ordered"][0] == 3.5
    assert uncertainty.strategy_intervals(kept.limit(0), 50).count() == 18
