"""Jobs over ``aircraft_legs``: turnaround times and delays passed from leg to leg."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import aircraft
from contrail.sources import tables

FLOWN_LEGS_SQL = """
WITH kept AS (
  SELECT * FROM aircraft_legs WHERE tail_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tail_number, sched_dep_at ORDER BY leg_id DESC) = 1
),
flown AS (
  SELECT *, lag(dest) OVER own AS p_dest, lag(sched_arr_at) OVER own AS p_sched_arr_at,
         lag(on_block_at) OVER own AS p_on_block_at
  FROM kept WINDOW own AS (PARTITION BY tail_number ORDER BY sched_dep_at)
)
"""

AIRCRAFT_TURNAROUND_SQL = FLOWN_LEGS_SQL + """
SELECT leg_id, tail_number, carrier, origin AS airport, p_on_block_at AS arrived_at,
       off_block_at AS departed_at,
       (epoch_us(off_block_at) - epoch_us(p_on_block_at)) / 60e6 AS ground_minutes,
       (epoch_us(sched_dep_at) - epoch_us(p_sched_arr_at)) / 60e6 AS scheduled_minutes
FROM flown WHERE origin = p_dest AND off_block_at IS NOT NULL AND p_on_block_at IS NOT NULL
"""

DELAY_PROPAGATION_SQL = FLOWN_LEGS_SQL + """
, marked AS (
  SELECT *, coalesce(off_block_at > sched_dep_at + INTERVAL 15 MINUTE
                     AND p_on_block_at > p_sched_arr_at + INTERVAL 15 MINUTE AND origin = p_dest, false) AS hit
  FROM flown
),
chained AS (
  SELECT *, count(*) FILTER (WHERE NOT hit) OVER (PARTITION BY tail_number ORDER BY sched_dep_at) AS chain
  FROM marked
)
SELECT arg_min(leg_id, sched_dep_at), tail_number, arg_max(leg_id, sched_dep_at), count(*) FILTER (WHERE hit),
       max((epoch_us(on_block_at) - epoch_us(sched_arr_at)) / 60e6) FILTER (WHERE NOT hit),
       sum((epoch_us(off_block_at) - epoch_us(sched_dep_at)) / 60e6) FILTER (WHERE hit)
FROM chained GROUP BY tail_number, chain HAVING count(*) FILTER (WHERE hit) > 0
"""


def aircraft_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time on the ground between an aircraft's legs, against the time its schedule gives."""
    return aircraft.turnarounds(tables.read_table(spark, data_dir, tables.AIRCRAFT_LEGS))


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late arrivals with the later departures that each of them made late."""
    return aircraft.delay_chains(tables.read_table(spark, data_dir, tables.AIRCRAFT_LEGS))
