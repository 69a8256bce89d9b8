"""Forecasts: the ranking measure against all pairs, the split by date, and a model that learns only from earlier days."""

from __future__ import annotations

import datetime as dt

import numpy as np

from contrail.operators import modeling
from contrail.plans import stages


def test_ranking_quality_matches_all_pairs(spark):
    random = np.random.default_rng(1)
    for spread in (3, 500):  # few distinct scores with many ties, then hardly any ties
        score = random.integers(0, spread, 700) / spread
        label = (random.random(700) < 0.2 + 0.5 * score).astype(int)
        ones, zeros = score[label == 1], score[label == 0]
        exact = np.mean((ones[:, None] > zeros) + (ones[:, None] == zeros) / 2)
        rows = spark.createDataFrame([(float(s), int(y)) for s, y in zip(score, label)], "score double, late int")
        assert abs(modeling.ranking_quality(rows, "late", "score") - exact) < 1e-12
    assert modeling.ranking_quality(rows.filter("late = 1"), "late", "score") is None


def _flights(spark, days: int):
    """Made-up flights: carrier AA is late every other time, BB never; the last days have a new carrier."""
    start = dt.date(2024, 1, 1)
    rows = []
    for day in range(days):
        for n in range(20):
            carrier = "CC" if day >= days - 2 and n == 0 else ["AA", "BB"][n % 2]
            late = carrier == "AA" and n % 4 == 0
            recent = None if day == 0 else 12.0 if carrier == "AA" else 1.0
            rows.append((start + dt.timedelta(day), carrier, "XXA", "XXB", 1, day % 7 + 1, n, 1, recent, recent, None if n == 3 else recent, 40.0 if late else 0.0))
    return spark.createDataFrame(rows, "date date, Airline string, Origin string, Dest string, month int, day_of_week int, hour int, "
                                 "season int, airline_recent double, origin_recent double, route_recent double, ArrDelay double")
