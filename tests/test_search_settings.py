"""The model searches try the full ranges, and forests have their full size."""

from __future__ import annotations

import inspect

import pytest
from retcast.operators.models import DEFAULTS, make_classifier
from retcast.plans import learning


def test_compared_forests_have_their_full_size(spark, monkeypatch):
    forests = []

    def make(kind, *args, **kwargs):
        model = make_classifier(kind, *args, **kwargs)
        if kind == "rf":
            forests.append(model.getNumTrees())
        raise InterruptedError  # nothing is fitted

    monkeypatch.setattr(learning, "make_classifier", make)
    monkeypatch.setattr(learning, "_split_prepared", lambda *args: (spark.range(1), spark.range(1)))
    with pytest.raises(InterruptedError):
        learning.compare_models(spark, "")
    assert forests == [DEFAULTS["rf"]["numTrees"]] * 2


@pytest.mark.parametrize("query, setting, least", [
    ("floating_selection_rf", "n_trees", 500), ("select_features", "n_trees", 500), ("boosting_curve", "rounds", 100),
    ("nested_cross_validation", "n_draws", 20)])
def test_default_effort(query, setting, least):
    assert inspect.signature(getattr(learning, query)).parameters[setting].default >= least
