"""Airports at which aircraft often leave late one after another on the same day."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.aircraft import LATE_MINUTES, last_reports, minutes_between
from contrail.session import ensure_checkpoint_dir

MIN_DAYS = 10


def late_departures(legs: DataFrame, late_minutes: float = LATE_MINUTES) -> DataFrame:
    """Per aircraft and UTC day, the airports that it left late, in order."""
    late = minutes_between(F.col("sched_dep_at"), F.col("off_block_at")) > late_minutes
    day = F.floor(F.unix_micros("sched_dep_at") / 86_400_000_000)
    return (last_reports(legs).filter(late & F.col("origin").isNotNull()).groupBy("tail_number", day.alias("day"))
            .agg(F.sort_array(F.collect_list(F.struct("sched_dep_at", "origin"))).alias("legs"))  # one aircraft's day: a few legs
            .select("tail_number", "day", F.col("legs.origin").alias("left")))


def frequent_sequences(days: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Sequences of two or more airports that more than ``min_days`` of the ``days`` hold in this order.

    Sequences grow by one airport per round. Each day that holds one keeps what comes after its
    first match, so the next round needs no look at the whole day again, and a day counts once.
    A longer sequence can't be more frequent, so rare ones are dropped before they grow. Returns
    ``airports``, ``days``, ``aircraft`` and ``follow_share``: of the days with all but the last
    airport, the share that goes on to it.
    """
    ensure_checkpoint_dir(days.sparkSession)
    held = days.select("tail_number", F.array().cast("array<string>").alias("airports"), F.lit(None).cast("long").alias("before"), F.col("left"))
    found = []
    while True:
        following = F.expr("transform(array_distinct(left), a -> struct(a as next, "
                           "slice(left, cast(array_position(left, a) as int) + 1, size(left)) as left))")
        grown = held.select("tail_number", "airports", "before", F.explode(following).alias("step")).select(
            "tail_number", F.concat("airports", F.array("step.next")).alias("airports"), "before", "step.left").checkpoint()
        counts = (grown.groupBy("airports").agg(F.count(F.lit(1)).alias("days"), F.countDistinct("tail_number").alias("aircraft"),
                                                F.first("before").alias("before"))
                  .filter(F.col("days") > min_days).checkpoint())
        found.append(counts)
        if counts.isEmpty():
            break
        held = grown.drop("before").join(counts.select("airports", F.col("days").alias("before")), "airports")
    return (functools.reduce(DataFrame.unionByName, found).filter(F.size("airports") > 1)
            .select("airports", "days", "aircraft", (F.col("days") / F.col("before")).alias("follow_share")))
