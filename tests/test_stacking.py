"""The stacked score is the likelihood's maximum on the other folds."""

from __future__ import annotations

import numpy as np

from conftest import sf_dir
from retcast.plans import stacking


def test_stacked_score_is_the_optimum_of_the_other_folds(spark, tmp_path):
    result = stacking.stacked_ensemble(spark, sf_dir("sf0.001"), str(tmp_path))
    rows = spark.read.parquet(f"{tmp_path}/stacked").toPandas()
    assert result.count() == len(rows) == rows["order_item_id"].nunique()
    for fold in rows["fold"].unique():
        own, other = rows[rows["fold"] == fold], rows[rows["fold"] != fold]

        def design(part):
            return np.column_stack([np.ones(len(part)), part[stacking.SCORES]])

        logits = np.log(own["p_stack"] / (1 - own["p_stack"]))
        weights = np.linalg.lstsq(design(own), logits, rcond=None)[0]
        x = design(other)
        gradient = x.T @ (other["y"] - 1 / (1 + np.exp(-x @ weights)))
        assert np.abs(gradient).max() < 1e-5
    report = spark.read.parquet(f"{tmp_path}/log_loss")
    assert report.count() == 6 * rows["fold"].nunique()
