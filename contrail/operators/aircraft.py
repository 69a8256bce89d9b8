"""Aircraft followed from leg to leg: time on the ground and delays passed on.

Every step partitions the legs by tail number, so one shuffle serves them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LATE_MINUTES = 15


def minutes_between(earlier: Column, later: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 60_000_000


def last_reports(legs: DataFrame) -> DataFrame:
    """One row per aircraft and scheduled departure: of several reports, that with the highest ``leg_id``.

    Legs without a tail number are left out.
    """
    by_report = Window.partitionBy("tail_number").orderBy("sched_dep_at", "leg_id")
    reported_again = F.lead("sched_dep_at").over(by_report) == F.col("sched_dep_at")
    return (legs.filter(F.col("tail_number").isNotNull()).withColumn("again", reported_again)
            .filter(~F.coalesce("again", F.lit(False))).drop("again"))


def flown_legs(legs: DataFrame) -> DataFrame:
    """Each leg's last report, with the leg before it as ``previous`` (null for an aircraft's first leg)."""
    before = F.struct("dest", "sched_arr_at", "on_block_at")
    return last_reports(legs).withColumn("previous", F.lag(before).over(Window.partitionBy("tail_number").orderBy("sched_dep_at")))


def turnarounds(legs: DataFrame) -> DataFrame:
    """Minutes on the ground, actual and scheduled, before each leg that starts where the last one ended."""
    return (flown_legs(legs)
            .filter((F.col("origin") == F.col("previous.dest")) & F.col("off_block_at").isNotNull()
                    & F.col("previous.on_block_at").isNotNull())
            .select("leg_id", "tail_number", "carrier", F.col("origin").alias("airport"),
                    F.col("previous.on_block_at").alias("arrived_at"), F.col("off_block_at").alias("departed_at"),
                    minutes_between(F.col("previous.on_block_at"), F.col("off_block_at")).alias("ground_minutes"),
                    minutes_between(F.col("previous.sched_arr_at"), F.col("sched_dep_at")).alias("scheduled_minutes")))


def delay_chains(legs: DataFrame, late_minutes: float = LATE_MINUTES) -> DataFrame:
    """Each late arrival with the later departures of the aircraft that it made late.

    A leg is knocked on if it departs late from where the previous leg arrived late. A chain is a
    leg that is not knocked on and the unbroken run of knocked-on legs after it, so a running
    count of the former numbers an aircraft's chains.
    """
    def late(scheduled: str, actual: str) -> Column:
        return F.coalesce(minutes_between(F.col(scheduled), F.col(actual)) > late_minutes, F.lit(False))

    knocked_on = (late("sched_dep_at", "off_block_at") & late("previous.sched_arr_at", "previous.on_block_at")
                  & F.coalesce(F.col("origin") == F.col("previous.dest"), F.lit(False)))
    so_far = Window.partitionBy("tail_number").orderBy("sched_dep_at").rowsBetween(Window.unboundedPreceding, 0)
    chained = (flown_legs(legs).withColumn("knocked_on", knocked_on)
               .withColumn("chain", F.count_if(~F.col("knocked_on")).over(so_far)))
    first_delay = minutes_between(F.col("sched_arr_at"), F.col("on_block_at"))
    return (chained.groupBy("tail_number", "chain").agg(
        F.min_by("leg_id", "sched_dep_at").alias("first_leg_id"),
        F.max_by("leg_id", "sched_dep_at").alias("last_leg_id"),
        F.count_if("knocked_on").alias("knocked_on"),
        F.max(F.when(~F.col("knocked_on"), first_delay)).alias("first_delay"),
        F.sum(F.when(F.col("knocked_on"), minutes_between(F.col("sched_dep_at"), F.col("off_block_at")))).alias("passed_on"))
        .filter(F.col("knocked_on") > 0)
        .select("first_leg_id", "tail_number", "last_leg_id", "knocked_on", "first_delay", "passed_on"))
