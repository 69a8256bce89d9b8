"""Airport ranks against the exact solution, missed connections against DuckDB."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from contrail.operators import network
from contrail.plans import network_reports
from tests.oracle import assert_same_bag, duck


def _exact_ranks(flights: Counter, damping: float = 0.85) -> dict[str, float]:
    names = sorted({a for pair in flights for a in pair})
    at = {a: i for i, a in enumerate(names)}
    moves = np.zeros((len(names), len(names)))
    for (origin, dest), n in flights.items():
        moves[at[dest], at[origin]] = n
    sums = moves.sum(axis=0)
    moves = np.where(sums > 0, moves / np.maximum(sums, 1), 1 / len(names))
    ranks = np.linalg.solve(np.eye(len(names)) - damping * moves, np.full(len(names), (1 - damping) / len(names)))
    return dict(zip(names, ranks))


def _assert_exact(found, flights: Counter) -> None:
    exact = _exact_ranks(flights)
    assert {r[0] for r in found} == set(exact)
    for node, sent, received, rank in found:
        assert sent == sum(n for (a, _), n in flights.items() if a == node)
        assert received == sum(n for (_, b), n in flights.items() if b == node)
        assert abs(rank / exact[node] - 1) < 1e-3


def test_ranks_with_dead_ends_loops_and_a_slow_chain(spark):
    flights = Counter({("a", "b"): 5, ("b", "a"): 1, ("b", "c"): 9, ("c", "c"): 2, ("c", "a"): 6, ("d", "a"): 1, ("a", "end"): 1})
    flights.update({(f"x{i}", f"x{i + 1}"): 1 for i in range(5)})
    links = spark.createDataFrame([(a, b, n) for (a, b), n in flights.items()], "source string, target string, weight long")
    _assert_exact(network.network_rank(links).collect(), flights)
    assert network.network_rank(links.filter("false")).count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_airport_ranks_of_stored_flights(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    routes = duck(data_dir).execute("""SELECT Origin, Dest, count(*) FROM flight_records
        WHERE Cancelled = 0 AND Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY ALL""").fetchall()
    found = network_reports.airport_network_rank(spark, data_dir)
    assert found.columns == ["airport", "departures", "arrivals", "rank"]
    _assert_exact(found.collect(), Counter({(a, b): n for a, b, n in routes}))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_missed_connections_match_sql(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert assert_same_bag(network_reports.missed_connections(spark, data_dir), duck(data_dir), network_reports.MISSED_CONNECTIONS_SQL) > 0
