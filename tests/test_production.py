"""Production models: saved, loaded again, and independent of other baskets."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import sf_dir
from retcast.plans import learning

SMALL = "sf0.001"


def test_hyperparameter_effects_balance(spark, tmp_path):
    effects = learning.hyperparameter_effects(spark, sf_dir(SMALL), str(tmp_path)).toPandas()
    assert len(effects) == 11 and spark.read.parquet(str(tmp_path)).count() == 45
    assert set(effects.loc[effects["hyperparameter"] == "trees", "trials"]) == {9}
    by = effects.groupby("hyperparameter")
    assert np.ptp(by["accuracy_mean"].mean()) < 1e-12
    assert by["accuracy_min"].min().nunique() == by["accuracy_max"].max().nunique() == 1


def test_small_searches_and_selection(spark):
    d = sf_dir(SMALL)
    trials = learning.random_search_tuning(spark, d, "gbt", n_draws=3).toPandas()
    assert trials["is_best"].sum() == 1 and trials.loc[trials["is_best"] == 1, "auc"].iloc[0] == trials["auc"].max()
    grid = {"stepSize": [0.1], "maxIter": [5, 20], "maxDepth": [2, 3], "minInfoGain": [0.0]}
    assert learning.grid_search_tuning(spark, d, grid).count() == 4
    steps = learning.floating_selection_rf(spark, d, learning.MODEL_FEATURES[:4], n_trees=20).toPandas()
    kept = list(steps.sort_values("step")["features"].iloc[-1])
    assert 1 <= len(kept) <= 4 and set(kept) <= set(learning.MODEL_FEATURES[:4])
