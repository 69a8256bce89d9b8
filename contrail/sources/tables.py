"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy; every job selects only the columns it needs so the scan's
``ReadSchema`` stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLIGHT_RECORDS = "flight_records"
CSV_LINES = "csv_lines"
TABLE_FILES = "table_files"
AIRPORTS = "airports"
AIRCRAFT_LEGS = "aircraft_legs"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bronze flight rows, one per appended CSV line."""
    return read_table(spark, data_dir, FLIGHT_RECORDS)


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivered CSV text, one row per physical line."""
    return read_table(spark, data_dir, CSV_LINES)


def table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """A file listing of versioned lake tables."""
    return read_table(spark, data_dir, TABLE_FILES)


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport dimension."""
    return read_table(spark, data_dir, AIRPORTS)
