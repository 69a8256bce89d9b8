"""Data-quality checks over bronze batches and silver keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import flight as ff
from contrail.operators.silver import SILVER_COLUMNS, clean_flights

BATCH_KEYS = ["source_file", "loaded_at"]


def duplicate_flight_ids(bronze: DataFrame) -> DataFrame:
    """Silver keys held by two or more rows, with distinct rows and batches behind them.

    Rows are first collapsed to (key, full row, batch) with counts, which
    removes exact repeats before the per-key distinct counts.
    """
    rows = clean_flights(bronze, carry=tuple(BATCH_KEYS)).filter(F.col("flight_id").isNotNull())
    collapsed = rows.groupBy(*SILVER_COLUMNS, *BATCH_KEYS).agg(F.count(F.lit(1)).alias("n"))
    per_key = collapsed.groupBy("flight_id").agg(
        F.sum("n").alias("rows"),
        F.count_distinct(F.struct(*SILVER_COLUMNS)).alias("distinct_rows"),
        F.count_distinct(F.struct(*BATCH_KEYS)).alias("batches"),
    )
    return per_key.filter(F.col("rows") >= 2)


def late_arriving_rows(bronze: DataFrame, min_lag_days: int = 45) -> DataFrame:
    """Rows loaded more than ``min_lag_days`` whole days after their flight day."""
    rows = (bronze.select("source_file", "loaded_at", "FlightDate")
            .withColumn("date", ff.flight_date("FlightDate"))
            .filter(F.col("date").isNotNull())
            .withColumn("lag_days", ff.days_between_micros("loaded_at", "date")))
    return rows.filter(F.col("lag_days") > min_lag_days)


def batch_audit(bronze: DataFrame) -> DataFrame:
    """One row per bronze batch: size, repeats, cancellations, missing arrivals, dates, reload.

    Exact repeats are counted by grouping whole rows first; every other
    measure is then a weighted sum over those collapsed rows, so the batch
    aggregate never holds a batch's rows at once.
    """
    columns = bronze.columns
    collapsed = bronze.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    date = ff.flight_date("FlightDate")
    batches = collapsed.groupBy(*BATCH_KEYS).agg(
        F.sum("n").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col("Cancelled").cast("double") == 1.0, F.col("n"))),
                   F.lit(0)).alias("cancelled"),
        F.coalesce(F.sum(F.when(F.col("ArrDelay").isNull(), F.col("n"))), F.lit(0)).alias("null_arr"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
    )
    # The window runs over batches, which are few compared with rows.
    same_file = Window.partitionBy("source_file")
    return batches.withColumn("reload", F.min("loaded_at").over(same_file) < F.col("loaded_at")).select(
        *BATCH_KEYS, F.col("rows").cast("bigint"), F.col("repeated_rows").cast("bigint"),
        F.col("cancelled").cast("bigint"), F.col("null_arr").cast("bigint"),
        "first_date", "last_date", "reload")


def _value_text(field: T.StructField, c, session_time_zone: str):
    if isinstance(field.dataType, T.StringType):
        return c
    if isinstance(field.dataType, T.TimestampType):
        return ff.utc_iso_text(c, session_time_zone)
    return ff.shortest_number_text(c)


def column_profile(df: DataFrame, session_time_zone: str = "UTC") -> DataFrame:
    """Per column: rows, nulls, exact distinct non-null values, and min / max as text.

    Null counts and ranges come from one wide aggregate. Distinct counts come
    from unpivoting to (column, value) and grouping, which partially
    aggregates per task, instead of one distinct-expansion per column.
    Values are counted as their own type: whole numbers exactly, doubles by
    value (grouping normalises -0.0 and NaN), strings by code point.
    """
    fields = df.schema.fields
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"n_{i}") for i, f in enumerate(fields)],
        *[F.min(f.name).alias(f"lo_{i}") for i, f in enumerate(fields)],
        *[F.max(f.name).alias(f"hi_{i}") for i, f in enumerate(fields)],
    )
    per_column = wide.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("pos"),
                 F.col("__rows").alias("rows"), F.col(f"n_{i}").alias("nulls"),
                 _value_text(f, F.col(f"lo_{i}"), session_time_zone).alias("min_value"),
                 _value_text(f, F.col(f"hi_{i}"), session_time_zone).alias("max_value"))
        for i, f in enumerate(fields)])).alias("p")).select("p.*")

    def typed(f: T.StructField, i: int):
        if isinstance(f.dataType, T.FractionalType) and not isinstance(f.dataType, T.DecimalType):
            own = "double"
        elif isinstance(f.dataType, (T.IntegralType, T.TimestampType)):
            own = "bigint" if isinstance(f.dataType, T.IntegralType) else "timestamp"
        else:
            own = "string"
        return F.struct(F.lit(i).alias("pos"), *[
            (F.col(f.name) if kind == own else F.lit(None)).cast(kind).alias(name)
            for name, kind in (("s", "string"), ("d", "double"), ("l", "bigint"), ("t", "timestamp"))])

    cells = df.select(F.explode(F.array(*[typed(f, i) for i, f in enumerate(fields)])).alias("v")) \
        .select("v.*").filter(
            F.col("s").isNotNull() | F.col("d").isNotNull() | F.col("l").isNotNull() | F.col("t").isNotNull())
    distinct = cells.distinct().groupBy("pos").agg(F.count(F.lit(1)).alias("distinct"))
    return (per_column.join(distinct, "pos", "left")
            .select("column_name", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"),
                    F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
                    "min_value", "max_value", "pos")
            .orderBy("pos").drop("pos"))


# A well-formed carrier code: exactly two characters from A-Z and 0-9.
CARRIER_CODE_PATTERN = r"\A[A-Z0-9]{2}\z"


def carrier_code_anomalies(bronze: DataFrame) -> DataFrame:
    """Carrier codes that are not two upper-case letters or digits, with their canonical form."""
    code = F.col("IATA_Code_Marketing_Airline")
    counts = (bronze.select(code.alias("code")).filter(F.col("code").isNotNull())
              .groupBy("code").agg(F.count(F.lit(1)).alias("rows")))
    good = F.col("code").rlike(CARRIER_CODE_PATTERN)
    known = counts.filter(good).select(F.col("code").alias("canonical"), F.lit(True).alias("known"))
    anomalies = counts.filter(~good).withColumn("canonical", F.upper(F.regexp_replace(F.col("code"), r"^\s+|\s+$", "")))
    return (anomalies.join(known, "canonical", "left")
            .select("code", "rows", "canonical",
                    F.coalesce(F.col("known"), F.lit(False)).alias("canonical_known")))
