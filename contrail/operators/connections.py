"""Connections between legs of different aircraft at an airport, and how many are missed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.aircraft import last_reports, minutes_between

LEAST_MINUTES, MOST_MINUTES = 30, 240
SLOT_MINUTES = 30


def _slot(time: F.Column) -> F.Column:
    return F.floor(F.unix_micros(time) / (SLOT_MINUTES * 60_000_000))


def connecting_legs(legs: DataFrame, least: int = LEAST_MINUTES, most: int = MOST_MINUTES) -> DataFrame:
    """Pairs of legs as ``first`` and ``onward``: the onward one leaves ``least`` to ``most`` minutes after the first is due.

    Legs meet by airport and half hour of departure, so the legs of a hub are spread over as many
    groups as there are half hours, and a leg is compared with those of its own few hours only.
    Going straight back and staying on the aircraft are no connections.
    """
    known = last_reports(legs).filter(F.col("origin").isNotNull() & F.col("dest").isNotNull())
    due = F.col("sched_arr_at")
    slots = F.sequence(_slot(due + F.make_dt_interval(mins=F.lit(least))), _slot(due + F.make_dt_interval(mins=F.lit(most))))
    fields = ["tail_number", "origin", "dest", "sched_dep_at", "sched_arr_at", "off_block_at", "on_block_at"]
    first = known.select(F.col("dest").alias("airport"), F.explode(slots).alias("slot"), F.struct(*fields).alias("first"))
    onward = known.select(F.col("origin").alias("airport"), _slot(F.col("sched_dep_at")).alias("slot"), F.struct(*fields).alias("onward"))
    wait = minutes_between(F.col("first.sched_arr_at"), F.col("onward.sched_dep_at"))
    return first.join(onward, ["airport", "slot"]).filter(
        wait.between(least, most) & (F.col("first.tail_number") != F.col("onward.tail_number"))
        & (F.col("first.origin") != F.col("onward.dest")))


def missed_connections(legs: DataFrame, least: int = LEAST_MINUTES, most: int = MOST_MINUTES) -> DataFrame:
    """Per origin, airport between and destination: connections, those with known times, and missed ones.

    A connection is missed if the onward leg really left less than ``least`` minutes after the
    first one arrived.
    """
    stay = minutes_between(F.col("first.on_block_at"), F.col("onward.off_block_at"))
    return (connecting_legs(legs, least, most)
            .groupBy(F.col("first.origin").alias("origin"), F.col("airport").alias("via"), F.col("onward.dest").alias("dest"))
            .agg(F.count(F.lit(1)).alias("connections"), F.count(stay).alias("known"), F.count_if(stay < least).alias("missed"))
            .withColumn("missed_share", F.try_divide("missed", "known")))
