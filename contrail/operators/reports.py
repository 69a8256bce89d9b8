"""Delay and traffic reports over silver or bronze flight rows.

Each report is one declarative aggregation: partial aggregation runs before
the shuffle, so a hot airport or carrier collapses to one row per task before
any data moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import flight as ff
from contrail.operators.silver import not_cancelled

THRESHOLD = ff.DELAY_THRESHOLD_MINUTES


def _share(condition) -> F.Column:
    """Mean of a boolean over rows where it is defined (null when none are)."""
    return F.avg(condition.cast("double"))


def monthly_delay_trend(silver: DataFrame) -> DataFrame:
    """Per year, month and airline: flights, known arrivals, mean delay, share delayed."""
    return silver.groupBy("year", "month", "Airline").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("ArrDelay").alias("arr_known"),
        F.avg("ArrDelay").alias("avg_arr_delay"),
        _share(F.col("ArrDelay") > THRESHOLD).alias("delayed_share"),
    )


def route_delay_summary(silver: DataFrame) -> DataFrame:
    """Per directional route: flights, mean departure and arrival delay, worst arrival."""
    return silver.filter(F.col("route").isNotNull()).groupBy("route").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("DepDelay").alias("avg_dep_delay"),
        F.avg("ArrDelay").alias("avg_arr_delay"),
        F.max("ArrDelay").alias("max_arr_delay"),
    )


def worst_routes(silver: DataFrame, top: int = 20, min_known: int = 100) -> DataFrame:
    """The ``top`` routes by mean arrival delay among routes with ``min_known`` arrivals.

    The limit runs as a top-k (``TakeOrderedAndProject``), so only ``top`` rows
    per task reach the final merge; the rank is numbered on those rows.
    """
    ranked = (silver.filter(F.col("route").isNotNull()).groupBy("route")
              .agg(F.count("ArrDelay").alias("arr_known"), F.avg("ArrDelay").alias("avg_arr_delay"))
              .filter(F.col("arr_known") >= min_known)
              .orderBy(F.desc("avg_arr_delay"), F.asc("route"))
              .limit(top))
    order = Window.orderBy(F.desc("avg_arr_delay"), F.asc("route"))
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"),
                         "route", "arr_known", "avg_arr_delay")


def carrier_on_time_rate(silver: DataFrame) -> DataFrame:
    """Per carrier and year: arrivals, arrivals at most 15 minutes late, and their rate."""
    known = silver.filter(F.col("ArrDelay").isNotNull() & F.col("Airline").isNotNull())
    return (known.groupBy("Airline", "year")
            .agg(F.count(F.lit(1)).alias("arrivals"),
                 F.count_if(F.col("ArrDelay") <= THRESHOLD).alias("on_time"))
            .withColumn("on_time_rate", F.col("on_time") / F.col("arrivals")))


def cancellation_rate(bronze: DataFrame) -> DataFrame:
    """Per carrier, year and month of raw rows: scheduled, cancelled and the rate.

    Rows with a flag other than 0 or 1, or an unreadable date, are skipped.
    """
    flag = F.col("Cancelled").cast("double")
    rows = (bronze.select("IATA_Code_Marketing_Airline", "FlightDate", "Cancelled")
            .filter(flag.isin(0.0, 1.0))
            .withColumn("date", ff.flight_date("FlightDate"))
            .filter(F.col("date").isNotNull()))
    return (rows.groupBy(F.col("IATA_Code_Marketing_Airline").alias("Airline"),
                         F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("scheduled"), F.count_if(flag == 1.0).alias("cancelled"))
            .withColumn("cancel_rate", F.col("cancelled") / F.col("scheduled")))


def hub_hourly_profile(silver: DataFrame, airports: DataFrame) -> DataFrame:
    """Per (at a hub, scheduled hour): flights, mean departure delay, share late.

    Only the hub codes are joined, behind a size check, so the skewed hub key
    never goes through a shuffle join.
    """
    hubs = (airports.filter(F.col("is_hub")).select(F.col("airport_code").alias("Origin"))
            .distinct().withColumn("hub_flag", F.lit(True)))
    flagged = (silver.filter(F.col("hour").isNotNull())
               .join(hubs, "Origin", "left")
               .withColumn("at_hub", F.coalesce(F.col("hub_flag"), F.lit(False))))
    return flagged.groupBy("at_hub", "hour").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("DepDelay").alias("avg_dep_delay"),
        _share(F.col("DepDelay") > THRESHOLD).alias("late_share"),
    )


CAUSE_COLUMNS = {"carrier": "CarrierDelay", "weather": "WeatherDelay", "nas": "NASDelay",
                 "security": "SecurityDelay", "late_aircraft": "LateAircraftDelay"}


def delay_cause_breakdown(bronze: DataFrame) -> DataFrame:
    """Per carrier and year of flown rows: minutes of arrival delay by cause."""
    causes = list(CAUSE_COLUMNS.values())
    rows = (not_cancelled(bronze.select("IATA_Code_Marketing_Airline", "FlightDate", "Cancelled",
                                        *causes))
            .withColumn("date", ff.flight_date("FlightDate"))
            .filter(F.col("date").isNotNull()))
    any_cause = F.lit(False)
    for c in causes:
        any_cause = any_cause | F.col(c).isNotNull()
    return rows.groupBy(F.col("IATA_Code_Marketing_Airline").alias("Airline"),
                        F.year("date").alias("year")).agg(
        *[F.coalesce(F.sum(src), F.lit(0.0)).alias(name) for name, src in CAUSE_COLUMNS.items()],
        F.count_if(any_cause).alias("with_causes"),
    )


def airport_daily_departures(silver: DataFrame) -> DataFrame:
    """Per origin airport and day: departures, mean departure delay, first and last hour."""
    return silver.filter(F.col("Origin").isNotNull()).groupBy("Origin", "date").agg(
        F.count(F.lit(1)).alias("departures"),
        F.avg("DepDelay").alias("avg_dep_delay"),
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
    )


def aircraft_daily_legs(bronze: DataFrame) -> DataFrame:
    """Per aircraft and day: legs, scheduled minutes and airports touched.

    Exact repeated rows count once. Rows are hash-partitioned once on
    (tail, date); both the de-duplication (keyed by the whole row, a superset)
    and the per-day aggregate reuse that partitioning, so one shuffle serves
    both. Airports are gathered as two sets bounded by the airport count.
    """
    rows = (not_cancelled(bronze).filter(F.col("Tail_Number").isNotNull())
            .withColumn("date", ff.flight_date("FlightDate"))
            .filter(F.col("date").isNotNull()))
    unique_rows = rows.repartition("Tail_Number", "date").dropDuplicates()
    return unique_rows.groupBy("Tail_Number", "date").agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum("CRSElapsedTime").alias("scheduled_minutes"),
        F.size(F.array_union(F.collect_set("Origin"), F.collect_set("Dest")))
        .cast("bigint").alias("airports"),
    )


def delay_histogram_by_carrier(silver: DataFrame, width: int = 15, low: int = -60,
                               high: int = 300) -> DataFrame:
    """Per carrier, arrival delays in ``width``-minute bins clipped to [low, high]."""
    known = silver.filter(F.col("ArrDelay").isNotNull() & F.col("Airline").isNotNull())
    raw_bin = (F.floor(F.col("ArrDelay") / width) * width).cast("int")
    binned = known.select("Airline", F.least(F.greatest(raw_bin, F.lit(low)), F.lit(high))
                          .alias("bin_start"))
    counts = binned.groupBy("Airline", "bin_start").agg(F.count(F.lit(1)).alias("flights"))
    # The window runs over the aggregated bins (carriers x bins), not over flights.
    per_carrier = Window.partitionBy("Airline")
    return counts.withColumn("share", F.col("flights") / F.sum("flights").over(per_carrier))


# Columns that tell one leg of an aircraft's day from another.
LEG_COLUMNS = ["Tail_Number", "date", "CRSDepTime", "Origin", "Dest", "Airline", "flight_id",
               "DepDelay", "ArrDelay"]


def delay_carryover(legs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per carrier: how often a late inbound leg is followed by a late departure.

    ``legs`` are merged silver rows carrying ``Tail_Number`` and
    ``CRSDepTime``. Rows without a tail number, date or scheduled time cannot
    be placed in an aircraft's day and are left out; in particular, null tail
    numbers never form one giant group. Exact repeated legs count once. Each
    aircraft's day is ordered by scheduled time, ties broken by the remaining
    leg columns so the order is total. A leg's inbound is the previous leg of
    that aircraft that day: late when its arrival delay is above
    ``threshold``, on time when at or below. The window partitions on
    (tail, date), a handful of legs each, so no task holds a hot group.
    """
    placed = legs.select(*LEG_COLUMNS).filter(
        F.col("Tail_Number").isNotNull() & F.col("date").isNotNull()
        & F.col("CRSDepTime").isNotNull()).dropDuplicates()
    order = Window.partitionBy("Tail_Number", "date").orderBy(
        *[F.asc_nulls_first(c) for c in LEG_COLUMNS[2:]])
    inbound = F.lag("ArrDelay").over(order)
    seq = placed.withColumn("inbound_arr_delay", inbound)
    late_in = F.col("inbound_arr_delay") > threshold
    on_time_in = F.col("inbound_arr_delay") <= threshold
    late_out = F.col("DepDelay") > threshold
    counts = seq.groupBy("Airline").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(late_in).alias("late_inbound"),
        F.count_if(late_in & late_out).alias("late_after_late_inbound"),
        F.count_if(on_time_in).alias("on_time_inbound"),
        F.count_if(on_time_in & late_out).alias("late_after_on_time_inbound"))

    def rate(part: str, whole: str) -> F.Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))

    return counts.select(
        "Airline", "legs", "late_inbound", "late_after_late_inbound", "on_time_inbound",
        "late_after_on_time_inbound",
        rate("late_after_late_inbound", "late_inbound").alias("carryover_rate"),
        rate("late_after_on_time_inbound", "on_time_inbound").alias("baseline_rate"))


# Width of one band of straight-line route distance, in miles.
DISTANCE_BAND_MILES = 250


def route_distance_band_delay(silver: DataFrame, airports: DataFrame,
                              band_miles: int = DISTANCE_BAND_MILES) -> DataFrame:
    """Per band of straight-line route distance: routes, flights, mean delays, delay made up.

    The distance of a route is the plane-map distance between its two airports'
    ``x_miles``/``y_miles``. Flights are first reduced to one row of counts and sums
    per route (partial aggregation before the shuffle, so a hub's routes collapse
    per task), and only that route table meets the airport positions, broadcast
    behind a size check. Routes with an airport missing from ``airports`` have no
    distance and are left out. ``avg_recovered`` is the mean of departure minus
    arrival delay over flights with both known: minutes made up in the air.
    """
    both = F.col("DepDelay").isNotNull() & F.col("ArrDelay").isNotNull()
    per_route = (silver.filter(F.col("route").isNotNull())
                 .groupBy("route", "Origin", "Dest")
                 .agg(F.count(F.lit(1)).alias("flights"),
                      F.count("DepDelay").alias("dep_known"),
                      F.sum("DepDelay").alias("dep_sum"),
                      F.count("ArrDelay").alias("arr_known"),
                      F.sum("ArrDelay").alias("arr_sum"),
                      F.count_if(both).alias("both_known"),
                      F.sum(F.when(both, F.col("DepDelay") - F.col("ArrDelay"))).alias("gain_sum")))
    spots = airports.select("airport_code", "x_miles", "y_miles")
    origin = spots.toDF("Origin", "ox", "oy")
    dest = spots.toDF("Dest", "dx", "dy")
    miles = F.sqrt((F.col("ox") - F.col("dx")) ** 2 + (F.col("oy") - F.col("dy")) ** 2)
    banded = (per_route.join(origin, "Origin").join(dest, "Dest")
              .withColumn("band_start_miles",
                          (F.floor(miles / band_miles) * band_miles).cast("int")))

    def mean(total: str, n: str) -> F.Column:
        return F.when(F.sum(n) > 0, F.sum(total) / F.sum(n))

    return (banded.groupBy("band_start_miles")
            .agg(F.count(F.lit(1)).alias("routes"),
                 F.sum("flights").alias("flights"),
                 F.sum("arr_known").alias("arr_known"),
                 mean("dep_sum", "dep_known").alias("avg_dep_delay"),
                 mean("arr_sum", "arr_known").alias("avg_arr_delay"),
                 mean("gain_sum", "both_known").alias("avg_recovered"))
            .withColumn("band_end_miles", F.col("band_start_miles") + F.lit(band_miles))
            .select("band_start_miles", "band_end_miles", "routes", "flights", "arr_known",
                    "avg_dep_delay", "avg_arr_delay", "avg_recovered"))


# Cancellation codes of the flight records and what each stands for.
CANCELLATION_CODES = {"carrier": "A", "weather": "B", "nas": "C", "security": "D"}


def cancellation_cause_breakdown(bronze: DataFrame) -> DataFrame:
    """Per carrier, year and month of cancelled raw rows: cancellations by cause code.

    Rows count as in :func:`cancellation_rate` (raw rows, readable date), so the
    causes split its ``cancelled`` column; ``no_code`` holds rows whose code is
    missing or not one of A to D.
    """
    code = F.col("CancellationCode")
    rows = (bronze.select("IATA_Code_Marketing_Airline", "FlightDate", "Cancelled",
                          "CancellationCode")
            .filter(ff.cancelled_is("Cancelled", 1, dict(bronze.dtypes)["Cancelled"]))
            .withColumn("date", ff.flight_date("FlightDate"))
            .filter(F.col("date").isNotNull()))
    known = list(CANCELLATION_CODES.values())
    return (rows.groupBy(F.col("IATA_Code_Marketing_Airline").alias("Airline"),
                         F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("cancelled"),
                 *[F.count_if(code == F.lit(c)).alias(name)
                   for name, c in CANCELLATION_CODES.items()],
                 F.count_if(code.isNull() | ~code.isin(*known)).alias("no_code")))


# A taxi-out longer than this many minutes counts as a congested departure.
LONG_TAXI_OUT_MINUTES = 30


def taxi_out_by_origin_hour(bronze: DataFrame) -> DataFrame:
    """Per origin airport and scheduled hour of flown rows: ground congestion.

    Departures, departures with a known taxi-out, mean and longest taxi-out
    minutes, and the share of known taxi-outs over 30 minutes. One partial
    aggregation per task absorbs the hub's bank hours before the shuffle.
    """
    taxi = F.col("TaxiOut")
    rows = (not_cancelled(bronze.select("Origin", "CRSDepTime", "Cancelled", "TaxiOut"))
            .withColumn("hour", ff.hour_of("CRSDepTime"))
            .filter(F.col("Origin").isNotNull() & F.col("hour").isNotNull()))
    return rows.groupBy("Origin", "hour").agg(
        F.count(F.lit(1)).alias("departures"),
        F.count(taxi).alias("taxi_known"),
        F.avg(taxi).alias("avg_taxi_out"),
        F.max(taxi).alias("max_taxi_out"),
        _share(taxi > LONG_TAXI_OUT_MINUTES).alias("long_taxi_share"),
    )



def diversion_rate_by_origin_month(bronze: DataFrame) -> DataFrame:
    """Per origin airport, year and month of flown raw rows: departures and diversions.

    Rows count as flown when ``Cancelled`` is 0 and the date is readable; a row
    with a null ``Diverted`` flag counts as a departure but in neither
    ``diverted`` nor ``flag_known``, so the rate is over rows with a known flag.
    """
    flag = F.col("Diverted").cast("double")
    rows = (not_cancelled(bronze.select("Origin", "FlightDate", "Cancelled", "Diverted"))
            .withColumn("date", ff.flight_date("FlightDate"))
            .filter(F.col("Origin").isNotNull() & F.col("date").isNotNull()))
    return (rows.groupBy("Origin", F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("departures"),
                 F.count(flag).alias("flag_known"),
                 F.count_if(flag == 1.0).alias("diverted"))
            .withColumn("diversion_rate",
                        F.when(F.col("flag_known") > 0, F.col("diverted") / F.col("flag_known"))))


def weekday_delay_profile(silver: DataFrame) -> DataFrame:
    """Per carrier and ISO weekday (Monday 1): flights, mean delays and share delayed.

    A weekly pattern per carrier, for staffing and schedule padding; one partial
    aggregation per task before a shuffle of at most seven rows per carrier.
    """
    return (silver.filter(F.col("Airline").isNotNull() & F.col("day_of_week").isNotNull())
            .groupBy("Airline", "day_of_week")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.avg("DepDelay").alias("avg_dep_delay"),
                 F.avg("ArrDelay").alias("avg_arr_delay"),
                 _share(F.col("ArrDelay") > THRESHOLD).alias("delayed_share")))


def local_hour_profile(silver: DataFrame, airports: DataFrame) -> DataFrame:
    """Per origin and scheduled local hour: the UTC hour it begins in, departures and mean delay.

    Hour 24 is midnight written as 2400. Origins without a known offset have a null UTC hour.
    """
    hours = (silver.filter(F.col("Origin").isNotNull() & F.col("hour").isNotNull()).groupBy("Origin", "hour")
             .agg(F.count("*").alias("departures"), F.avg("DepDelay").alias("avg_dep_delay")))
    offset = F.col("utc_offset")
    minutes = F.substring(offset, 2, 2).cast("int") * 60 + F.substring(offset, 5, 2).cast("int")
    zones = airports.select(F.col("airport_code").alias("Origin"),
                            F.when(offset.startswith("-"), -minutes).otherwise(minutes).alias("ahead"))
    utc_hour = F.pmod(F.floor((F.col("hour") * 60 - F.col("ahead")) / 60), F.lit(24)).cast("int")
    return hours.join(zones, "Origin", "left").select("Origin", "hour", utc_hour.alias("utc_hour"), "departures", "avg_dep_delay")
