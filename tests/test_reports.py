"""Report jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from contrail.plans import aircraft_reports as A
from contrail.plans import reports as R
from tests.oracle import assert_same_bag, duck

CASES = [
    (R.clean_flights, R.CLEAN_FLIGHTS_SQL),
    (R.delay_summary, R.DELAY_SUMMARY_SQL),
    (R.delay_features, R.DELAY_FEATURES_SQL),
    (R.monthly_delay_trend, R.MONTHLY_DELAY_TREND_SQL),
    (R.route_delay_summary, R.ROUTE_DELAY_SUMMARY_SQL),
    (R.worst_routes_top20, R.WORST_ROUTES_TOP20_SQL),
    (R.carrier_on_time_rate, R.CARRIER_ON_TIME_RATE_SQL),
    (R.cancellation_rate_by_carrier_month, R.CANCELLATION_RATE_BY_CARRIER_MONTH_SQL),
    (R.hub_hourly_profile, R.HUB_HOURLY_PROFILE_SQL),
    (R.delay_cause_breakdown, R.DELAY_CAUSE_BREAKDOWN_SQL),
    (R.airport_daily_departures, R.AIRPORT_DAILY_DEPARTURES_SQL),
    (R.aircraft_daily_legs, R.AIRCRAFT_DAILY_LEGS_SQL),
    (R.delay_histogram_by_carrier, R.DELAY_HISTOGRAM_BY_CARRIER_SQL),
    (R.late_arriving_rows, R.LATE_ARRIVING_ROWS_SQL),
    (R.carrier_code_anomalies, R.CARRIER_CODE_ANOMALIES_SQL),
    (R.validate_flight_dates, R.VALIDATE_FLIGHT_DATES_SQL),
    (R.duplicate_flight_ids, R.DUPLICATE_FLIGHT_IDS_SQL),
    (R.aircraft_delay_carryover, R.AIRCRAFT_DELAY_CARRYOVER_SQL),
    (R.route_distance_band_delay, R.ROUTE_DISTANCE_BAND_DELAY_SQL),
    (R.cancellation_cause_breakdown, R.CANCELLATION_CAUSE_BREAKDOWN_SQL),
    (R.taxi_out_by_origin_hour, R.TAXI_OUT_BY_ORIGIN_HOUR_SQL),
    (R.diversion_rate_by_origin_month, R.DIVERSION_RATE_BY_ORIGIN_MONTH_SQL),
    (R.airport_local_hour_profile, R.AIRPORT_LOCAL_HOUR_PROFILE_SQL),
    (A.aircraft_turnaround, A.AIRCRAFT_TURNAROUND_SQL),
    (A.delay_propagation, A.DELAY_PROPAGATION_SQL),
    (R.weekday_delay_profile, R.WEEKDAY_DELAY_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_bag(job(spark, data_dir), duck(data_dir), sql)


def test_summary_is_sorted_worst_first(spark, small_dir):
    rows = R.delay_summary(spark, small_dir).collect()
    means = [r.avg_arr_delay for r in rows]
    nulls = [m for m in means if m is None]
    assert means[: len(nulls)] == nulls
    rest = means[len(nulls):]
    assert rest == sorted(rest, reverse=True)
    assert all(r.total_flights > 10 for r in rows)


def test_carryover_orders_each_aircraft_day_and_skips_unplaced_legs(spark):
    import datetime as dt

    from contrail.operators import reports as ops

    d = dt.date(2022, 5, 1)
    cols = ("Tail_Number string, date date, CRSDepTime bigint, Origin string, Dest string, "
            "Airline string, flight_id string, DepDelay double, ArrDelay double")
    # Made-up legs of two aircraft; N1's second leg is repeated, N3 has no tail number.
    legs = spark.createDataFrame([
        ("N1", d, 700, "XAA", "XBB", "AA", "k1", 0.0, 20.0),
        ("N1", d, 1000, "XBB", "XCC", "AA", "k2", 30.0, 5.0),
        ("N1", d, 1000, "XBB", "XCC", "AA", "k2", 30.0, 5.0),
        ("N1", d, 1300, "XCC", "XAA", "AA", "k3", 16.0, None),
        ("N1", d, 1600, "XAA", "XBB", "AA", "k4", 40.0, 1.0),
        ("N2", d, 800, "XAA", "XBB", "BB", "k5", 1.0, 2.0),
        ("N2", d, 900, "XBB", "XAA", "BB", "k6", 2.0, 2.0),
        (None, d, 900, "XBB", "XAA", "BB", "k7", 90.0, 90.0),
    ], cols)
    got = {r.Airline: tuple(r)[1:] for r in ops.delay_carryover(legs).collect()}
    # AA: k2 follows a late arrival and leaves late; k3 follows an on-time one and leaves
    # late; k4 follows an unknown arrival and counts in neither.
    assert got["AA"] == (4, 1, 1, 1, 1, 1.0, 1.0)
    assert got["BB"] == (2, 0, 0, 1, 0, None, 0.0)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_cancellation_causes_split_the_cancelled_count(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    causes = {(r.Airline, r.year, r.month): r
              for r in R.cancellation_cause_breakdown(spark, data_dir).collect()}
    rates = {(r.Airline, r.year, r.month): r.cancelled
             for r in R.cancellation_rate_by_carrier_month(spark, data_dir).collect()
             if r.cancelled > 0}
    assert causes.keys() == rates.keys()
    for key, r in causes.items():
        assert r.carrier + r.weather + r.nas + r.security + r.no_code == r.cancelled == rates[key]
