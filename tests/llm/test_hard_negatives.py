"""Hard negatives against comparing every pair of rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import hard_negatives as module
from contrail.llm.hard_negatives import hard_negatives


def plain_hard_negatives(rows, every, positives=5, negatives=3):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    result = []
    for anchor, label, vector in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in usable if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 50 * -minus <= 100 * -s[0] <= 95 * -minus][:negatives]
            result += [(anchor, positive, rank, i, -minus, -score) for rank, (score, i, _) in enumerate(fits, 1)]
    return sorted(result)


@pytest.mark.parametrize("smooth", [False, True])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, smooth):
    monkeypatch.setattr(module, "SHARE_ROWS", 100)
    monkeypatch.setattr(module, "TILE_NUMBERS", 1000)
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 20))
    if smooth:  # segments then say much about a vector, and most pairs are ruled out early
        centres = np.repeat(random.normal(size=(6, 5)), 4, axis=1)
    labels = random.integers(0, 4, 400)
    vectors = centres[random.integers(0, 6, 400)] + random.normal(size=(400, 20)) * 0.3
    vectors[30:50] = vectors[30]  # ties
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(500, None, 1), (505, [1.0] * 20, None), (510, [float("nan")] * 20, 1), (515, [None] * 20, 1),
             (520, [float("inf")] * 20, 1), (525, [0.0] * 20, 2), (530, [], 2)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, vector string")
    found = hard_negatives(table.repartition(3), F.col("vec_id") % 5 == 0).collect()
    expected = plain_hard_negatives([(i, [*v, *[0.0] * (20 - len(v))] if v is not None else None, label) for i, v, label in rows], every=5)
    assert len(expected) > 300
    assert sorted(map(tuple, found)) == expected


def test_no_anchors_give_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "a")], "vec_id long, embedding array<double>, label string")
    assert hard_negatives(table, F.col("vec_id") == 5).count() == 0
    assert hard_negatives(table.where("false"), F.col("vec_id") == 1).count() == 0
