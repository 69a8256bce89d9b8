"""Silver to gold: the delay summary and the labelled feature table."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import flight as ff

SUMMARY_KEYS = ["Airline", "Origin", "season", "hour"]
SUMMARY_COLUMNS = [*SUMMARY_KEYS, "avg_arr_delay", "avg_dep_delay", "total_flights"]

# Groups need strictly more flights than this to be reported.
MIN_GROUP_FLIGHTS = 10

FEATURE_COLUMNS = ["Airline", "Origin", "Dest", "month", "day_of_week", "hour", "season",
                   "DepDelay", "ArrDelay", "is_delayed"]


def summarize_delays(silver: DataFrame) -> DataFrame:
    """Unfiltered, unsorted per-group aggregates (partial aggregation before the shuffle)."""
    return silver.groupBy(*SUMMARY_KEYS).agg(
        F.avg("ArrDelay").alias("avg_arr_delay"),
        F.avg("DepDelay").alias("avg_dep_delay"),
        F.count("flight_id").alias("total_flights"),
    )


def order_summary(groups: DataFrame, min_flights: int = MIN_GROUP_FLIGHTS) -> DataFrame:
    """Keep groups above ``min_flights`` and order worst first, null means leading."""
    return (groups.filter(F.col("total_flights") > min_flights)
            .orderBy(F.desc_nulls_first("avg_arr_delay"),
                     *[F.asc_nulls_first(k) for k in SUMMARY_KEYS])
            .select(*SUMMARY_COLUMNS))


def delay_summary(silver: DataFrame, min_flights: int = MIN_GROUP_FLIGHTS) -> DataFrame:
    """Mean delays per airline, origin, season and hour for groups of more than 10 flights.

    ``total_flights`` counts non-null flight keys, so groups with a null
    airline or origin count zero and drop out.
    """
    return order_summary(summarize_delays(silver), min_flights)


def delay_features(silver: DataFrame) -> DataFrame:
    """Model rows: known arrival delay, delayed flag, no null in any of the ten columns.

    Nulls are tested with ``isNotNull`` so floating NaN values stay, as the
    feature table has always kept them.
    """
    rows = (silver.filter(F.col("ArrDelay").isNotNull())
            .withColumn("is_delayed", ff.delayed_flag("ArrDelay"))
            .select(*FEATURE_COLUMNS))
    complete = F.lit(True)
    for c in FEATURE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return rows.filter(complete)


# Sums and counts that can be added up and taken away again, unlike means.
SUM_COLUMNS = ["arr_delay", "arr_known", "dep_delay", "dep_known", "total_flights"]


def delay_sums(silver: DataFrame, sign: int = 1) -> DataFrame:
    """What silver rows add to each group of the delay summary, or take from it with ``sign`` -1."""
    return silver.groupBy(*SUMMARY_KEYS).agg(
        *((sign * F.coalesce(total, F.lit(0))).alias(name) for name, total in zip(SUM_COLUMNS, (
            F.sum("ArrDelay"), F.count("ArrDelay"), F.sum("DepDelay"), F.count("DepDelay"), F.count("flight_id")), strict=True)))


def add_sums(*parts: DataFrame) -> DataFrame:
    """The sums of several tables of ``delay_sums`` together."""
    together = functools.reduce(DataFrame.unionByName, parts)
    return together.groupBy(*SUMMARY_KEYS).agg(*(F.sum(c).alias(c) for c in SUM_COLUMNS))


def means_of_sums(sums: DataFrame) -> DataFrame:
    """The groups of ``summarize_delays`` from their sums."""
    return sums.select(*SUMMARY_KEYS, F.try_divide("arr_delay", "arr_known").alias("avg_arr_delay"),
                       F.try_divide("dep_delay", "dep_known").alias("avg_dep_delay"), "total_flights")
