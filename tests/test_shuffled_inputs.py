"""Inputs dealt out anew keep their values, lose their rows, and tell useful inputs from noise."""

from __future__ import annotations

import numpy as np
import pytest

from contrail.operators import modeling
from contrail.plans import stages, training

FEATURES = ("Airline string, Origin string, Dest string, month int, day_of_week int, hour int, season int, "
            "DepDelay double, ArrDelay double, is_delayed int")


@pytest.fixture(scope="module")
def features(spark):
    random = np.random.default_rng(2)
    rows = []
    for _ in range(1500):  # made-up flights whose arrival delay follows from the departure delay alone
        late = float(random.integers(-10, 60))
        rows.append(("AA", f"X{random.integers(0, 5)}", "XB", int(random.integers(1, 13)), 1, int(random.integers(0, 24)), 1, late, late + 1, int(late > 14)))
    return spark.createDataFrame(rows, FEATURES)


def test_only_the_useful_input_matters(spark, features, monkeypatch):
    monkeypatch.setattr(training, "NUM_TREES", 5)
    lake = stages.new_lake(spark)
    lake.table(training.lk.GOLD_FEATURES).write(features)
    training.train(lake, [training.REGRESSION, training.CLASSIFICATION])
    losses = {r.Feature: r for r in training.permutation_losses(features, *training.load_models(lake)).collect()}
    assert list(losses) == modeling.INPUT_NAMES
    assert losses["DepDelay"].rmse_rise > 10 and losses["DepDelay"].accuracy_drop > 0.2
    assert all(abs(r.rmse_rise) < 1 and abs(r.accuracy_drop) < 0.02 for name, r in losses.items() if name != "DepDelay")
