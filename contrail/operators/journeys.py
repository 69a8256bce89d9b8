"""Earliest arrivals from a start airport over a timetable, for every day of departure at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.aircraft import last_reports
from contrail.session import ensure_checkpoint_dir

CHANGE_MINUTES = 30
MOST_HOURS = 48
_DAY, _MINUTE = 86_400_000_000, 60_000_000  # microseconds
_LABEL = ["timetable", "hub", "start", "airport"]


def _timetables(legs: DataFrame) -> DataFrame:
    """Legs by schedule and as really flown, as one table of departures and arrivals in microseconds."""
    tables = [legs.select(F.lit(name).alias("timetable"), F.col("origin").alias("airport"), F.col("dest"),
                          F.unix_micros(leaves).alias("leaves"), F.unix_micros(arrives).alias("arrives"))
              for name, leaves, arrives in (("scheduled", "sched_dep_at", "sched_arr_at"), ("flown", "off_block_at", "on_block_at"))]
    return tables[0].unionByName(tables[1]).filter("arrives > leaves").withColumn("day", _day(F.col("leaves")))


def _day(micros: Column) -> Column:
    return F.floor(micros / _DAY).cast("int")


def earliest_arrivals(legs: DataFrame, hubs: DataFrame, change_minutes: int = CHANGE_MINUTES, most_hours: int = MOST_HOURS) -> DataFrame:
    """When travellers from each hub reach every airport, by schedule and as really flown.

    ``hubs`` has a column ``hub``. For each day with a leg due to leave a hub, journeys start there
    at 00:00 UTC, take ``change_minutes`` at least between legs and end within ``most_hours``.
    Returns ``hub``, ``date``, ``airport``, ``scheduled_at`` and ``flown_at``, null if not reached.

    Every round extends the journeys to airports that were just reached earlier than before by one
    more leg, for all hubs and days together, until none gets earlier. Journeys meet legs by
    airport and day, so they only see those of their own two days.
    """
    ensure_checkpoint_dir(legs.sparkSession)
    known = last_reports(legs).filter(F.col("origin").isNotNull() & F.col("dest").isNotNull())
    timetable = _timetables(known).checkpoint()
    due = known.join(hubs.select(F.col("hub").alias("origin")).distinct(), "origin").select(
        F.col("origin").alias("hub"), (_day(F.unix_micros("sched_dep_at")).cast("long") * _DAY).alias("start")).distinct()
    reached = due.select(F.explode(F.array(F.lit("scheduled"), F.lit("flown"))).alias("timetable"), "hub", "start", F.col("hub").alias("airport"),
                         (F.col("start") - change_minutes * _MINUTE).alias("at"), F.lit(True).alias("earlier")).checkpoint()
    end = F.col("start") + most_hours * 3600 * 1_000_000
    ready = F.col("at") + change_minutes * _MINUTE
    while not reached.filter("earlier").isEmpty():
        ahead = reached.filter("earlier").filter(ready < end).withColumn("day", F.explode(F.sequence(_day(ready), _day(end))))
        further = (ahead.join(timetable, ["timetable", "airport", "day"]).filter((F.col("leaves") >= ready) & (F.col("arrives") <= end))
                   .groupBy("timetable", "hub", "start", F.col("dest").alias("airport")).agg(F.min("arrives").alias("at")))
        both = reached.withColumn("before", F.col("at")).drop("earlier").unionByName(further, allowMissingColumns=True)
        reached = (both.groupBy(*_LABEL).agg(F.min("at").alias("at"), F.min("before").alias("before"))
                   .withColumn("earlier", F.col("before").isNull() | (F.col("at") < F.col("before"))).drop("before").checkpoint())
    at = {name: F.timestamp_micros(F.min(F.when(F.col("timetable") == name, F.col("at")))) for name in ("scheduled", "flown")}
    return (reached.filter(F.col("airport") != F.col("hub")).groupBy("hub", "start", "airport")
            .agg(at["scheduled"].alias("scheduled_at"), at["flown"].alias("flown_at"))
            .select("hub", F.date_from_unix_date(_day(F.col("start"))).alias("date"), "airport", "scheduled_at", "flown_at"))
