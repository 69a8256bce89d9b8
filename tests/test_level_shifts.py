"""Level shifts against trying every way to cut a series, and over stored flights."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from contrail.operators import level_shifts
from contrail.plans import silver_jobs
from tests.oracle import duck


def _cut_by_trying(rows: list[int], late: list[int]) -> list[int]:
    n, k = sum(rows), sum(late)
    price = 3 * math.log(n) * k / n * (1 - k / n)
    best = None
    for number in range(len(rows)):
        for cuts in itertools.combinations(range(1, len(rows)), number):
            edges = [0, *cuts, len(rows)]
            parts = [(sum(rows[a:b]), sum(late[a:b])) for a, b in zip(edges, edges[1:])]
            cost = float(sum(m_late - Fraction(m_late * m_late, m) for m, m_late in parts)) + price * number
            if best is None or cost < best[0] - 1e-9:
                best = cost, list(cuts)
    return best[1]


def test_cuts_are_the_best_of_all():
    random = np.random.default_rng(3)
    found = 0
    for _ in range(60):
        rows = random.integers(1, 80, int(random.integers(1, 9)))
        late = random.binomial(rows, np.where(np.arange(len(rows)) < random.integers(0, 9), 0.1, random.choice([0.1, 0.6])))
        cuts = level_shifts.best_cuts(rows.astype(float), late.astype(float))
        assert cuts == _cut_by_trying(rows.tolist(), late.tolist())
        found += len(cuts)
    assert found > 5
    assert level_shifts.best_cuts(np.full(6, 10.0), np.zeros(6)) == []


@pytest.mark.parametrize("which", ["small", "odd"])
def test_shifts_of_stored_flights(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    series = defaultdict(list)
    for kind in level_shifts.KINDS:
        for value, month, n, late in duck(data_dir).execute(
                f"""SELECT {kind}, CAST(date_trunc('month', date) AS DATE), count(*), count(*) FILTER (WHERE ArrDelay > 15)
                    FROM ({silver_jobs.MERGE_BATCHES_INTO_SILVER_SQL})
                    WHERE date IS NOT NULL AND ArrDelay IS NOT NULL AND {kind} IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2""").fetchall():
            series[kind, value].append((month, n, late))
    expected = set()
    for (kind, value), months in series.items():
        rows, late = (np.array([m[i] for m in months], float) for i in (1, 2))
        if rows.sum() >= 100:
            edges = [0, *level_shifts.best_cuts(rows, late), len(rows)]
            for a, b, c in zip(edges, edges[1:], edges[2:]):
                expected.add((kind, value, months[b][0], rows[a:b].sum(), late[a:b].sum() / rows[a:b].sum(), rows[b:c].sum(), late[b:c].sum() / rows[b:c].sum()))
    assert set(map(tuple, silver_jobs.delay_level_shifts(spark, data_dir).collect())) == expected


def test_planted_shift_is_found_and_a_flat_series_is_left_alone(spark):
    rows = [("Airline", name, dt.date(2023, month, 1), 200, 20 if month < 7 or name == "flat" else 80)
            for name in ("flat", "moved") for month in range(1, 13)] + [("Airline", "small", dt.date(2023, 1, 1), 99, 50)]
    months = spark.createDataFrame(rows, "kind string, value string, month date, rows long, late long")
    assert [tuple(r) for r in level_shifts.level_shifts(months).collect()] == [("Airline", "moved", dt.date(2023, 7, 1), 1200, 0.1, 1200, 0.4)]
