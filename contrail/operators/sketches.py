"""Approximate monitoring reports: percentiles, distinct counts and busiest routes.

Each report aggregates a mergeable summary per task and merges the summaries
after the shuffle, so the shuffle carries summaries rather than rows and a hot
airport or carrier costs one bounded summary per task.

- Percentiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary):
  the returned value occurs in the data and its rank is within
  ``flights / accuracy`` of the exact rank.
- Distinct counts use ``approx_count_distinct`` (HyperLogLog++); ``rsd`` is
  the relative standard deviation of the estimate.
- Busiest routes use a per-task heavy-hitter summary (see
  :func:`busiest_routes`), whose estimates are upper bounds with a proven
  error bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import flight as ff

# Rank error of the percentiles: 1/1000 of an airport's flights.
PERCENTILE_ACCURACY = 1000

# Relative standard deviation of the distinct-count estimates (1 percent).
DISTINCT_RSD = 0.01

# Routes each task keeps in its heavy-hitter summary. The estimate of a route
# exceeds its exact count by less than N / (TASK_COUNTERS + 1) over N rows.
TASK_COUNTERS = 1000


def delay_percentiles_by_airport(silver: DataFrame,
                                 accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per origin airport: exact flights and approximate p50, p90, p99 of arrival delay."""
    known = silver.filter(F.col("Origin").isNotNull() & F.col("ArrDelay").isNotNull())
    quantiles = F.percentile_approx("ArrDelay", [0.5, 0.9, 0.99], accuracy)
    return (known.groupBy("Origin")
            .agg(F.count(F.lit(1)).alias("flights"), quantiles.alias("q"))
            .select("Origin", "flights",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def distinct_aircraft_by_carrier(bronze: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per marketing carrier and flight year: estimated distinct tail numbers, exact rows."""
    dated = bronze.select(F.col("IATA_Code_Marketing_Airline").alias("carrier"), "Tail_Number",
                          ff.flight_date("FlightDate").alias("date"))
    usable = dated.filter(F.col("carrier").isNotNull() & F.col("Tail_Number").isNotNull()
                          & F.col("date").isNotNull())
    return (usable.groupBy("carrier", F.year("date").cast("int").alias("year"))
            .agg(F.approx_count_distinct("Tail_Number", rsd).alias("aircraft"),
                 F.count(F.lit(1)).alias("flights")))


def distinct_flights_by_month(silver: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per silver year and month: estimated distinct flight keys and exact rows."""
    return silver.groupBy("year", "month").agg(
        F.approx_count_distinct("flight_id", rsd).alias("distinct_flights"),
        F.count(F.lit(1)).alias("rows"))


def _task_summary(column: str, counters: int):
    """Per-task summary: the ``counters`` largest local counts plus the next count.

    One row per kept value (``value, local, floor``) and one row with a null
    value carrying the task's floor, the (counters + 1)-th largest local count
    (0 when the task saw no more distinct values). Every value the task did
    not keep occurred at most ``floor`` times in it.
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = None
        for batch in batches:
            local = batch[column].value_counts()
            counts = local if counts is None else counts.add(local, fill_value=0)
        if counts is None or counts.empty:
            return
        ordered = (counts.rename("local").rename_axis("value").reset_index()
                   .sort_values(["local", "value"], ascending=[False, True], kind="stable"))
        kept = ordered.iloc[:counters]
        floor = int(ordered["local"].iloc[counters]) if len(ordered) > counters else 0
        yield pd.DataFrame({"value": [*kept["value"], None],
                            "local": [*kept["local"].astype("int64"), 0],
                            "floor": [floor] * (len(kept) + 1)})
    return summarize


def busiest_routes(silver: DataFrame, top: int = 50, counters: int = TASK_COUNTERS) -> DataFrame:
    """The ``top`` routes by estimated flights, with estimates never below the exact count.

    Each task counts its own routes and emits only its ``counters`` largest
    local counts and a floor, so the shuffle carries at most ``counters + 2``
    rows per task whatever the number of routes. A route's estimate is its
    local counts where kept plus the task floor everywhere else: an upper
    bound, too high by at most the sum of floors, which is below
    ``N / (counters + 1)`` because each floor is at most a task's rows over
    ``counters + 1``. A route kept by no task has fewer flights than that
    bound, so it cannot be needed among the busiest.
    """
    routes = silver.filter(F.col("route").isNotNull()).select(F.col("route").alias("value"))
    summaries = routes.mapInPandas(_task_summary("value", counters),
                                   "value string, local bigint, floor bigint")
    merged = summaries.groupBy("value").agg(F.sum("local").alias("kept_count"),
                                            F.sum("floor").alias("kept_floor"))
    # Ranking by kept_count - kept_floor equals ranking by the estimate, which
    # adds the same total of floors to every route.
    leaders = (merged.filter(F.col("value").isNotNull())
               .orderBy(F.desc(F.col("kept_count") - F.col("kept_floor")), F.asc("value"))
               .limit(top))
    # The null group sums every task's floor once: the slack an unkept task
    # adds. It joins the leaders as one more row, so the window below spans at
    # most top + 1 rows.
    with_floors = leaders.unionByName(merged.filter(F.col("value").isNull()))
    floors = F.sum(F.when(F.col("value").isNull(), F.col("kept_floor"))).over(
        Window.partitionBy(F.lit(0)))
    return (with_floors
            .select("value", (F.col("kept_count") - F.col("kept_floor") + floors)
                    .cast("bigint").alias("est_flights"))
            .filter(F.col("value").isNotNull())
            .select(F.col("value").alias("route"), "est_flights"))
