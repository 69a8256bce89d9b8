"""Approximate monitoring jobs: quick volume, spread and busiest-route figures.

Each job reads ``flight_records`` and aggregates mergeable summaries (quantile
sketches, HyperLogLog registers, per-task heavy-hitter lists) so that a hot
airport or carrier costs one bounded summary per task rather than a shuffle of
its rows. The error bounds are stated on the operators in
:mod:`contrail.operators.sketches`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import sketches, silver
from contrail.sources import tables


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_flights(tables.flight_records(spark, data_dir))


def approx_delay_percentiles_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin airport: exact flights and approximate p50, p90 and p99 of arrival delay."""
    return sketches.delay_percentiles_by_airport(_silver(spark, data_dir))


def approx_distinct_aircraft_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and year: estimated distinct tail numbers and exact rows, from bronze."""
    return sketches.distinct_aircraft_by_carrier(tables.flight_records(spark, data_dir))


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 busiest routes with upper-bound estimates within 0.001 of all flights."""
    return sketches.busiest_routes(_silver(spark, data_dir), top=50)


def approx_daily_flights_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and month: estimated distinct flight keys and exact silver rows."""
    return sketches.distinct_flights_by_month(_silver(spark, data_dir))
