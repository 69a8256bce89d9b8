"""Bronze to silver: keep flights that flew, derive calendar and key columns.

The job selects the eight raw inputs first, so the Parquet scan reads eight
columns however wide bronze grows, and tests the cancellation flag on its
stored type so the predicate is pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import flight as ff

# The raw columns silver is built from, in delivery-name form.
RAW_INPUTS = ["FlightDate", "IATA_Code_Marketing_Airline", "Origin", "Dest", "CRSDepTime",
              "DepDelay", "ArrDelay", "Cancelled"]

# The five raw parts of the weak flight key, in key order.
KEY_PARTS = ["FlightDate", "IATA_Code_Marketing_Airline", "Origin", "Dest", "CRSDepTime"]

# Silver's columns, in stored order.
SILVER_COLUMNS = ["flight_id", "year", "month", "day_of_week", "hour", "season", "date",
                  "Airline", "Origin", "Dest", "route", "DepDelay", "ArrDelay"]

SILVER_SCHEMA = ("flight_id string, year int, month int, day_of_week int, hour int, season int, "
                 "date date, Airline string, Origin string, Dest string, route string, "
                 "DepDelay double, ArrDelay double")

PARTITION_COLUMNS = ["year", "month"]


def _dtype(df: DataFrame, name: str) -> str:
    return dict(df.dtypes)[name]


def not_cancelled(bronze: DataFrame) -> DataFrame:
    """Rows whose Cancelled flag is 0 (a null flag is dropped)."""
    return bronze.filter(ff.cancelled_is("Cancelled", 0, _dtype(bronze, "Cancelled")))


def clean_flights(bronze: DataFrame, strict_dates: bool = True,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """Silver rows from raw bronze rows, one per kept row, repeats included.

    ``strict_dates`` makes a non-cancelled row with an unreadable FlightDate
    fail the job instead of producing a null date. ``carry`` names extra bronze
    columns (such as ``source_file``) appended after the silver columns.
    """
    kept = not_cancelled(bronze.select(*RAW_INPUTS, *[c for c in carry if c not in RAW_INPUTS]))
    date = ff.strict_flight_date("FlightDate") if strict_dates else ff.flight_date("FlightDate")
    staged = kept.withColumns({
        "date": date,
        "CRSDepTime": F.col("CRSDepTime").cast("bigint"),
        "DepDelay": F.col("DepDelay").cast("double"),
        "ArrDelay": F.col("ArrDelay").cast("double"),
    })
    return staged.select(
        ff.flight_key("FlightDate", "IATA_Code_Marketing_Airline", "Origin", "Dest",
                      "CRSDepTime").alias("flight_id"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        ff.iso_day_of_week("date").alias("day_of_week"),
        ff.hour_of("CRSDepTime").alias("hour"),
        ff.season_of(F.month("date")).alias("season"),
        F.col("date"),
        F.col("IATA_Code_Marketing_Airline").alias("Airline"),
        "Origin", "Dest",
        ff.route_of("Origin", "Dest").alias("route"),
        "DepDelay", "ArrDelay",
        *carry,
    )


def invalid_flight_dates(bronze: DataFrame) -> DataFrame:
    """Non-cancelled rows whose FlightDate is null or not a real calendar date."""
    return (not_cancelled(bronze.select("source_file", "loaded_at", "FlightDate", "Cancelled"))
            .filter(ff.flight_date("FlightDate").isNull())
            .select("source_file", "loaded_at", "FlightDate"))


def keyless_flights(bronze: DataFrame) -> DataFrame:
    """Non-cancelled rows with a null key part, naming the missing parts in key order."""
    rows = not_cancelled(bronze.select("source_file", "loaded_at", *KEY_PARTS, "Cancelled"))
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in KEY_PARTS]),
                       lambda x: x.isNotNull())
    return (rows.filter(F.exists(F.array(*[F.col(c).isNull() for c in KEY_PARTS]), lambda x: x))
            .select("source_file", "loaded_at", *KEY_PARTS, missing.alias("missing")))


def to_silver_order(df: DataFrame) -> DataFrame:
    """Restore silver column order and types, e.g. after a partitioned read."""
    types = dict(part.strip().split(" ") for part in SILVER_SCHEMA.split(","))
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in SILVER_COLUMNS])
