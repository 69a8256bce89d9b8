"""Approximate monitoring jobs checked against exact answers within their stated bounds."""

from __future__ import annotations

import math

import pytest

from contrail.operators import sketches
from contrail.plans import monitoring as M
from contrail.plans.reports import BRONZE_DATES_SQL, SILVER_ROWS_SQL
from tests.oracle import duck


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_percentiles_occur_and_rank_within_bound(spark, data_dir):
    got = {r.Origin: r for r in M.approx_delay_percentiles_by_airport(spark, data_dir).collect()}
    con = duck(data_dir)
    exact = con.execute(SILVER_ROWS_SQL + """
        SELECT Origin, list(ArrDelay ORDER BY ArrDelay) FROM silver
        WHERE Origin IS NOT NULL AND ArrDelay IS NOT NULL GROUP BY Origin""").fetchall()
    assert set(got) == {o for o, _ in exact}
    for origin, values in exact:
        n = len(values)
        row = got[origin]
        assert row.flights == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in values
            target = math.ceil(q * n)
            first = values.index(value) + 1
            last = n - values[::-1].index(value)
            # Some rank the value holds lies within 0.01 n of the exact rank.
            assert first - 0.01 * n <= target <= last + 0.01 * n


def test_distinct_aircraft_within_five_percent(spark, data_dir):
    got = {(r.carrier, r.year): r for r in
           M.approx_distinct_aircraft_by_carrier(spark, data_dir).collect()}
    exact = duck(data_dir).execute(BRONZE_DATES_SQL + """
        SELECT IATA_Code_Marketing_Airline, CAST(year(parsed_date) AS INT),
               count(DISTINCT Tail_Number), count(*)
        FROM dated
        WHERE IATA_Code_Marketing_Airline IS NOT NULL AND Tail_Number IS NOT NULL
          AND parsed_date IS NOT NULL
        GROUP BY 1, 2""").fetchall()
    assert set(got) == {(c, y) for c, y, _, _ in exact}
    for carrier, year, aircraft, flights in exact:
        row = got[(carrier, year)]
        assert row.flights == flights
        assert abs(row.aircraft - aircraft) <= 0.05 * aircraft


def test_distinct_flights_within_five_percent(spark, data_dir):
    got = {(r.year, r.month): r for r in
           M.approx_daily_flights_by_month(spark, data_dir).collect()}
    exact = duck(data_dir).execute(SILVER_ROWS_SQL + """
        SELECT year, month, count(DISTINCT flight_id), count(*) FROM silver
        GROUP BY year, month""").fetchall()
    assert set(got) == {(y, m) for y, m, _, _ in exact}
    for year, month, distinct, rows in exact:
        row = got[(year, month)]
        assert row.rows == rows
        assert abs(row.distinct_flights - distinct) <= 0.05 * distinct


def _check_top_routes(got: dict, exact: dict, top: int, slack: float) -> None:
    assert len(got) <= top
    for route, est in got.items():
        assert exact[route] <= est <= exact[route] + slack
    counts = sorted(exact.values(), reverse=True)
    cutoff = counts[top - 1] if len(counts) >= top else -1
    for route, count in exact.items():
        if count > cutoff + slack:
            assert route in got, route


def test_top_routes_bounds(spark, data_dir):
    got = {r.route: r.est_flights for r in M.approx_top_routes(spark, data_dir).collect()}
    exact = dict(duck(data_dir).execute(SILVER_ROWS_SQL + """
        SELECT route, count(*) FROM silver WHERE route IS NOT NULL GROUP BY route""").fetchall())
    _check_top_routes(got, exact, 50, 0.001 * sum(exact.values()))


def test_top_routes_with_tiny_summaries_stay_upper_bounds(spark):
    # Made-up routes for the test: one hot route holding a third of the rows,
    # a long tail, spread over several tasks with two counters each.
    rows = [("HOT-A",)] * 300 + [(f"R{i % 97}-X",) for i in range(600)]
    df = spark.createDataFrame(rows, "route string").repartition(6)
    n = len(rows)
    got = {r.route: r.est_flights for r in sketches.busiest_routes(df, top=3, counters=2).collect()}
    exact = {}
    for (route,) in rows:
        exact[route] = exact.get(route, 0) + 1
    _check_top_routes(got, exact, 3, n / 3)
    assert "HOT-A" in got
