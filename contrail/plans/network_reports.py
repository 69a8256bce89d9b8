"""Jobs over the route network: ranks of airports, missed connections, earliest arrivals and late sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import connections, journeys, late_sequences, network, silver
from contrail.plans.aircraft_reports import FLOWN_LEGS_SQL
from contrail.sources import tables

MISSED_CONNECTIONS_SQL = FLOWN_LEGS_SQL + """
SELECT a.origin, a.dest AS via, b.dest, count(*) AS connections,
       count(*) FILTER (WHERE a.on_block_at IS NOT NULL AND b.off_block_at IS NOT NULL) AS known,
       count(*) FILTER (WHERE b.off_block_at < a.on_block_at + INTERVAL 30 MINUTE) AS missed,
       count(*) FILTER (WHERE b.off_block_at < a.on_block_at + INTERVAL 30 MINUTE)
         / nullif(count(*) FILTER (WHERE a.on_block_at IS NOT NULL AND b.off_block_at IS NOT NULL), 0) AS missed_share
FROM kept a JOIN kept b
  ON b.origin = a.dest AND b.dest <> a.origin AND b.tail_number <> a.tail_number
  AND b.sched_dep_at BETWEEN a.sched_arr_at + INTERVAL 30 MINUTE AND a.sched_arr_at + INTERVAL 240 MINUTE
WHERE a.origin IS NOT NULL GROUP BY ALL
"""


def airport_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much traffic reaches each airport through the whole route network."""
    ranks = network.network_rank(network.route_links(silver.clean_flights(tables.flight_records(spark, data_dir))))
    return ranks.select(F.col("node").alias("airport"), F.col("sent").alias("departures"), F.col("received").alias("arrivals"), "rank")


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each connection between two legs fails because the first one arrives late."""
    return connections.missed_connections(tables.read_table(spark, data_dir, tables.AIRCRAFT_LEGS))


def earliest_arrivals_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon travellers from each hub reach every airport on each day, by schedule and as flown."""
    hubs = tables.airports(spark, data_dir).filter("is_hub").select(F.col("airport_code").alias("hub"))
    return journeys.earliest_arrivals(tables.read_table(spark, data_dir, tables.AIRCRAFT_LEGS), hubs)


def late_airport_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports that aircraft often leave late one after another on one day."""
    return late_sequences.frequent_sequences(late_sequences.late_departures(tables.read_table(spark, data_dir, tables.AIRCRAFT_LEGS)))
