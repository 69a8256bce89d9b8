"""Report jobs over the flight tables of a data folder.

Each job reads ``flight_records`` (and ``airports`` where needed), derives
silver rows on the fly where the report is defined over them, and returns the
report. The ``*_SQL`` constants state the same results in DuckDB SQL over
views named after the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import gold, merge, quality, reports, silver
from contrail.plans import stages
from contrail.sources import lake as lk
from contrail.sources import tables

# Silver rows in DuckDB: kept (Cancelled = 0) rows with derived columns.
SILVER_ROWS_SQL = """
WITH kept AS (
  SELECT *,
         CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(FlightDate, '%Y-%m-%d') AS DATE) END AS parsed_date
  FROM flight_records WHERE Cancelled = 0
),
silver AS (
  SELECT FlightDate || '_' || IATA_Code_Marketing_Airline || '_' || Origin || '_' || Dest || '_'
           || CAST(CRSDepTime AS VARCHAR) AS flight_id,
         CAST(year(parsed_date) AS INT) AS year,
         CAST(month(parsed_date) AS INT) AS month,
         CAST(isodow(parsed_date) AS INT) AS day_of_week,
         CAST(floor(CRSDepTime / 100) AS INT) AS hour,
         CAST(floor((month(parsed_date) % 12) / 3) + 1 AS INT) AS season,
         parsed_date AS date,
         IATA_Code_Marketing_Airline AS Airline, Origin, Dest,
         Origin || '-' || Dest AS route,
         DepDelay, ArrDelay
  FROM kept
)
"""

# Valid dates of raw rows in DuckDB, for reports over bronze.
BRONZE_DATES_SQL = """
WITH dated AS (
  SELECT *,
         CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(FlightDate, '%Y-%m-%d') AS DATE) END AS parsed_date
  FROM flight_records
)
"""

CLEAN_FLIGHTS_SQL = SILVER_ROWS_SQL + "SELECT * FROM silver"

DELAY_SUMMARY_SQL = SILVER_ROWS_SQL + """
SELECT Airline, Origin, season, hour, avg(ArrDelay) AS avg_arr_delay,
       avg(DepDelay) AS avg_dep_delay, count(flight_id) AS total_flights
FROM silver GROUP BY Airline, Origin, season, hour
HAVING count(flight_id) > 10
ORDER BY avg_arr_delay DESC NULLS FIRST
"""

DELAY_FEATURES_SQL = SILVER_ROWS_SQL + """
SELECT Airline, Origin, Dest, month, day_of_week, hour, season, DepDelay, ArrDelay,
       CAST(ArrDelay > 15 AS INT) AS is_delayed
FROM silver
WHERE ArrDelay IS NOT NULL AND Airline IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL
  AND month IS NOT NULL AND day_of_week IS NOT NULL AND hour IS NOT NULL AND season IS NOT NULL
  AND DepDelay IS NOT NULL
"""

MONTHLY_DELAY_TREND_SQL = SILVER_ROWS_SQL + """
SELECT year, month, Airline, count(*) AS flights, count(ArrDelay) AS arr_known,
       avg(ArrDelay) AS avg_arr_delay, avg(CAST(ArrDelay > 15 AS DOUBLE)) AS delayed_share
FROM silver GROUP BY year, month, Airline
"""

ROUTE_DELAY_SUMMARY_SQL = SILVER_ROWS_SQL + """
SELECT route, count(*) AS flights, avg(DepDelay) AS avg_dep_delay, avg(ArrDelay) AS avg_arr_delay,
       max(ArrDelay) AS max_arr_delay
FROM silver WHERE route IS NOT NULL GROUP BY route
"""

WORST_ROUTES_TOP20_SQL = SILVER_ROWS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY avg_arr_delay DESC, route) AS INT) AS rank,
       route, arr_known, avg_arr_delay
FROM (SELECT route, count(ArrDelay) AS arr_known, avg(ArrDelay) AS avg_arr_delay
      FROM silver WHERE route IS NOT NULL GROUP BY route HAVING count(ArrDelay) >= 100)
ORDER BY avg_arr_delay DESC, route LIMIT 20
"""

CARRIER_ON_TIME_RATE_SQL = SILVER_ROWS_SQL + """
SELECT Airline, year, count(*) AS arrivals, count(*) FILTER (WHERE ArrDelay <= 15) AS on_time,
       count(*) FILTER (WHERE ArrDelay <= 15) / count(*) AS on_time_rate
FROM silver WHERE ArrDelay IS NOT NULL AND Airline IS NOT NULL GROUP BY Airline, year
"""

CANCELLATION_RATE_BY_CARRIER_MONTH_SQL = BRONZE_DATES_SQL + """
SELECT IATA_Code_Marketing_Airline AS Airline, CAST(year(parsed_date) AS INT) AS year,
       CAST(month(parsed_date) AS INT) AS month, count(*) AS scheduled,
       count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
       count(*) FILTER (WHERE Cancelled = 1) / count(*) AS cancel_rate
FROM dated WHERE Cancelled IN (0, 1) AND parsed_date IS NOT NULL
GROUP BY 1, 2, 3
"""

HUB_HOURLY_PROFILE_SQL = SILVER_ROWS_SQL + """
SELECT coalesce(h.is_hub, false) AS at_hub, hour, count(*) AS flights,
       avg(DepDelay) AS avg_dep_delay, avg(CAST(DepDelay > 15 AS DOUBLE)) AS late_share
FROM silver s LEFT JOIN (SELECT airport_code, true AS is_hub FROM airports WHERE is_hub) h
  ON s.Origin = h.airport_code
WHERE hour IS NOT NULL GROUP BY 1, 2
"""

DELAY_CAUSE_BREAKDOWN_SQL = BRONZE_DATES_SQL + """
SELECT IATA_Code_Marketing_Airline AS Airline, CAST(year(parsed_date) AS INT) AS year,
       coalesce(sum(CarrierDelay), 0) AS carrier, coalesce(sum(WeatherDelay), 0) AS weather,
       coalesce(sum(NASDelay), 0) AS nas, coalesce(sum(SecurityDelay), 0) AS security,
       coalesce(sum(LateAircraftDelay), 0) AS late_aircraft,
       count(*) FILTER (WHERE CarrierDelay IS NOT NULL OR WeatherDelay IS NOT NULL
                        OR NASDelay IS NOT NULL OR SecurityDelay IS NOT NULL
                        OR LateAircraftDelay IS NOT NULL) AS with_causes
FROM dated WHERE Cancelled = 0 AND parsed_date IS NOT NULL GROUP BY 1, 2
"""

AIRPORT_DAILY_DEPARTURES_SQL = SILVER_ROWS_SQL + """
SELECT Origin, date, count(*) AS departures, avg(DepDelay) AS avg_dep_delay,
       min(hour) AS first_hour, max(hour) AS last_hour
FROM silver WHERE Origin IS NOT NULL GROUP BY Origin, date
"""

AIRCRAFT_DAILY_LEGS_SQL = BRONZE_DATES_SQL + """
SELECT Tail_Number, parsed_date AS date, count(*) AS legs, sum(CRSElapsedTime) AS scheduled_minutes,
       (SELECT count(DISTINCT a) FROM (SELECT unnest(list(Origin) || list(Dest)) AS a)) AS airports
FROM (SELECT DISTINCT * FROM dated
      WHERE Cancelled = 0 AND Tail_Number IS NOT NULL AND parsed_date IS NOT NULL)
GROUP BY Tail_Number, parsed_date
"""

DELAY_HISTOGRAM_BY_CARRIER_SQL = SILVER_ROWS_SQL + """
SELECT Airline, bin_start, count(*) AS flights,
       count(*) / sum(count(*)) OVER (PARTITION BY Airline) AS share
FROM (SELECT Airline, CAST(least(greatest(floor(ArrDelay / 15) * 15, -60), 300) AS INT) AS bin_start
      FROM silver WHERE ArrDelay IS NOT NULL AND Airline IS NOT NULL)
GROUP BY Airline, bin_start
"""

LATE_ARRIVING_ROWS_SQL = BRONZE_DATES_SQL + """
SELECT source_file, loaded_at, FlightDate, parsed_date AS date,
       CAST(floor((epoch_us(loaded_at) - epoch_us(CAST(parsed_date AS TIMESTAMP))) / 86400000000.0)
            AS INT) AS lag_days
FROM dated
WHERE parsed_date IS NOT NULL
  AND floor((epoch_us(loaded_at) - epoch_us(CAST(parsed_date AS TIMESTAMP))) / 86400000000.0) > 45
"""

CARRIER_CODE_ANOMALIES_SQL = """
WITH codes AS (
  SELECT IATA_Code_Marketing_Airline AS code, count(*) AS rows,
         regexp_full_match(IATA_Code_Marketing_Airline, '[A-Z0-9]{2}') AS good
  FROM flight_records WHERE IATA_Code_Marketing_Airline IS NOT NULL GROUP BY 1
)
SELECT code, rows, upper(regexp_replace(code, '^\\s+|\\s+$', '', 'g')) AS canonical,
       upper(regexp_replace(code, '^\\s+|\\s+$', '', 'g')) IN (SELECT code FROM codes WHERE good)
         AS canonical_known
FROM codes WHERE NOT good
"""

VALIDATE_FLIGHT_DATES_SQL = BRONZE_DATES_SQL + """
SELECT source_file, loaded_at, FlightDate FROM dated WHERE Cancelled = 0 AND parsed_date IS NULL
"""

DUPLICATE_FLIGHT_IDS_SQL = """
WITH kept AS (
  SELECT *,
         CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(FlightDate, '%Y-%m-%d') AS DATE) END AS parsed_date
  FROM flight_records WHERE Cancelled = 0
),
silver AS (
  SELECT FlightDate || '_' || IATA_Code_Marketing_Airline || '_' || Origin || '_' || Dest || '_'
           || CAST(CRSDepTime AS VARCHAR) AS flight_id,
         parsed_date AS date, CAST(floor(CRSDepTime / 100) AS INT) AS hour,
         IATA_Code_Marketing_Airline AS Airline, Origin, Dest, DepDelay, ArrDelay,
         source_file, loaded_at
  FROM kept
)
SELECT flight_id, count(*) AS rows,
       count(DISTINCT (flight_id, date, hour, Airline, Origin, Dest, DepDelay, ArrDelay)) AS distinct_rows,
       count(DISTINCT (source_file, loaded_at)) AS batches
FROM silver WHERE flight_id IS NOT NULL GROUP BY flight_id HAVING count(*) >= 2
"""


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.flight_records(spark, data_dir)


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_flights(_bronze(spark, data_dir))


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of all bronze, stored partitioned by year and month, read back."""
    lake = stages.new_lake(spark)
    stages.store_clean_flights(lake, _bronze(spark, data_dir))
    return stages.read_silver(lake)


def delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold delay summary, stored as a new aggregates version and read back worst first."""
    lake = stages.new_lake(spark)
    lake.table(lk.GOLD_AGGREGATES).write(gold.delay_summary(_silver(spark, data_dir)))
    return stages.read_summary(lake)


def delay_summary_unstored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay summary computed straight from bronze, without storing anything."""
    return gold.delay_summary(_silver(spark, data_dir))


def delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold feature rows, stored as a new features version and read back."""
    lake = stages.new_lake(spark)
    lake.table(lk.GOLD_FEATURES).write(gold.delay_features(_silver(spark, data_dir)))
    return stages.read_features(lake)[0]


def monthly_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_delay_trend(_silver(spark, data_dir))


def route_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_delay_summary(_silver(spark, data_dir))


def worst_routes_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.worst_routes(_silver(spark, data_dir), top=20, min_known=100)


def carrier_on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_on_time_rate(_silver(spark, data_dir))


def cancellation_rate_by_carrier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cancellation_rate(_bronze(spark, data_dir))


def hub_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hub_hourly_profile(_silver(spark, data_dir), tables.airports(spark, data_dir))


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_cause_breakdown(_bronze(spark, data_dir))


def airport_daily_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.airport_daily_departures(_silver(spark, data_dir))


def aircraft_daily_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.aircraft_daily_legs(_bronze(spark, data_dir))


def delay_histogram_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_histogram_by_carrier(_silver(spark, data_dir))


def duplicate_flight_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_flight_ids(_bronze(spark, data_dir))


def late_arriving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arriving_rows(_bronze(spark, data_dir))


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.batch_audit(_bronze(spark, data_dir))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    return quality.column_profile(_bronze(spark, data_dir), session_time_zone=zone)


def carrier_code_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.carrier_code_anomalies(_bronze(spark, data_dir))


def validate_flight_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-cancelled rows whose FlightDate is null or not a real date."""
    return silver.invalid_flight_dates(_bronze(spark, data_dir))


def quarantine_keyless_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyless silver-bound rows, written to a quarantine table and read back."""
    lake = stages.new_lake(spark)
    table = lake.table(lk.QUARANTINE)
    table.write(silver.keyless_flights(_bronze(spark, data_dir)))
    return table.read()[0]


def aircraft_delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-inbound carry-over per carrier, over silver as the batch merge leaves it."""
    legs = merge.latest_batch_rows(_bronze(spark, data_dir), carry=("Tail_Number", "CRSDepTime"))
    return reports.delay_carryover(legs)


AIRCRAFT_DELAY_CARRYOVER_SQL = """
WITH ranked AS (
  SELECT *, dense_rank() OVER (ORDER BY loaded_at, source_file) AS batch_no
  FROM flight_records WHERE Cancelled = 0
),
keyed AS (
  SELECT *, FlightDate || '_' || IATA_Code_Marketing_Airline || '_' || Origin || '_' || Dest || '_'
              || CAST(CRSDepTime AS VARCHAR) AS flight_id,
         CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(FlightDate, '%Y-%m-%d') AS DATE) END AS date
  FROM ranked
),
merged AS (
  SELECT * FROM (SELECT *, max(batch_no) OVER (PARTITION BY flight_id) AS latest FROM keyed)
  WHERE flight_id IS NULL OR batch_no = latest
),
legs AS (
  SELECT DISTINCT Tail_Number, date, CRSDepTime, Origin, Dest,
         IATA_Code_Marketing_Airline AS Airline, flight_id, DepDelay, ArrDelay
  FROM merged WHERE Tail_Number IS NOT NULL AND date IS NOT NULL AND CRSDepTime IS NOT NULL
),
seq AS (
  SELECT *, lag(ArrDelay) OVER (PARTITION BY Tail_Number, date
      ORDER BY CRSDepTime, Origin NULLS FIRST, Dest NULLS FIRST, Airline NULLS FIRST,
               flight_id NULLS FIRST, DepDelay NULLS FIRST, ArrDelay NULLS FIRST) AS inbound
  FROM legs
),
counts AS (
  SELECT Airline, count(*) AS legs,
         count(*) FILTER (WHERE inbound > 15) AS late_inbound,
         count(*) FILTER (WHERE inbound > 15 AND DepDelay > 15) AS late_after_late_inbound,
         count(*) FILTER (WHERE inbound <= 15) AS on_time_inbound,
         count(*) FILTER (WHERE inbound <= 15 AND DepDelay > 15) AS late_after_on_time_inbound
  FROM seq GROUP BY Airline
)
SELECT *,
       CASE WHEN late_inbound > 0 THEN late_after_late_inbound / late_inbound END AS carryover_rate,
       CASE WHEN on_time_inbound > 0 THEN late_after_on_time_inbound / on_time_inbound END
         AS baseline_rate
FROM counts
"""


def route_distance_band_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delays and delay made up in the air per 250-mile band of route distance."""
    return reports.route_distance_band_delay(_silver(spark, data_dir),
                                             tables.airports(spark, data_dir))


ROUTE_DISTANCE_BAND_DELAY_SQL = SILVER_ROWS_SQL + """
SELECT CAST(floor(sqrt((o.x_miles - d.x_miles) ^ 2 + (o.y_miles - d.y_miles) ^ 2) / 250) AS INT)
         * 250 AS band_start_miles,
       CAST(floor(sqrt((o.x_miles - d.x_miles) ^ 2 + (o.y_miles - d.y_miles) ^ 2) / 250) AS INT)
         * 250 + 250 AS band_end_miles,
       count(DISTINCT s.route) AS routes, count(*) AS flights, count(ArrDelay) AS arr_known,
       avg(DepDelay) AS avg_dep_delay, avg(ArrDelay) AS avg_arr_delay,
       avg(CASE WHEN DepDelay IS NOT NULL AND ArrDelay IS NOT NULL THEN DepDelay - ArrDelay END)
         AS avg_recovered
FROM silver s JOIN airports o ON s.Origin = o.airport_code JOIN airports d ON s.Dest = d.airport_code
WHERE s.route IS NOT NULL
GROUP BY 1, 2
"""


def cancellation_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled raw rows per carrier and month, split by cancellation code."""
    return reports.cancellation_cause_breakdown(_bronze(spark, data_dir))


def taxi_out_by_origin_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi-out minutes per origin airport and scheduled hour of flown rows."""
    return reports.taxi_out_by_origin_hour(_bronze(spark, data_dir))


CANCELLATION_CAUSE_BREAKDOWN_SQL = BRONZE_DATES_SQL + """
SELECT IATA_Code_Marketing_Airline AS Airline, CAST(year(parsed_date) AS INT) AS year,
       CAST(month(parsed_date) AS INT) AS month, count(*) AS cancelled,
       count(*) FILTER (WHERE CancellationCode = 'A') AS carrier,
       count(*) FILTER (WHERE CancellationCode = 'B') AS weather,
       count(*) FILTER (WHERE CancellationCode = 'C') AS nas,
       count(*) FILTER (WHERE CancellationCode = 'D') AS security,
       count(*) FILTER (WHERE CancellationCode IS NULL
                        OR CancellationCode NOT IN ('A', 'B', 'C', 'D')) AS no_code
FROM dated WHERE Cancelled = 1 AND parsed_date IS NOT NULL
GROUP BY 1, 2, 3
"""

TAXI_OUT_BY_ORIGIN_HOUR_SQL = """
SELECT Origin, CAST(floor(CRSDepTime / 100) AS INT) AS hour, count(*) AS departures,
       count(TaxiOut) AS taxi_known, avg(TaxiOut) AS avg_taxi_out, max(TaxiOut) AS max_taxi_out,
       avg(CAST(TaxiOut > 30 AS DOUBLE)) AS long_taxi_share
FROM flight_records
WHERE Cancelled = 0 AND Origin IS NOT NULL AND CRSDepTime IS NOT NULL
GROUP BY 1, 2
"""


def diversion_rate_by_origin_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of flown raw rows diverted per origin airport and month."""
    return reports.diversion_rate_by_origin_month(_bronze(spark, data_dir))


DIVERSION_RATE_BY_ORIGIN_MONTH_SQL = BRONZE_DATES_SQL + """
SELECT Origin, CAST(year(parsed_date) AS INT) AS year, CAST(month(parsed_date) AS INT) AS month,
       count(*) AS departures, count(Diverted) AS flag_known,
       count(*) FILTER (WHERE Diverted = 1) AS diverted,
       CASE WHEN count(Diverted) > 0
            THEN count(*) FILTER (WHERE Diverted = 1) / count(Diverted) END AS diversion_rate
FROM dated WHERE Cancelled = 0 AND Origin IS NOT NULL AND parsed_date IS NOT NULL
GROUP BY 1, 2, 3
"""


def weekday_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delays and share delayed per carrier and ISO weekday."""
    return reports.weekday_delay_profile(_silver(spark, data_dir))


WEEKDAY_DELAY_PROFILE_SQL = SILVER_ROWS_SQL + """
SELECT Airline, day_of_week, count(*) AS flights, avg(DepDelay) AS avg_dep_delay,
       avg(ArrDelay) AS avg_arr_delay, avg(CAST(ArrDelay > 15 AS DOUBLE)) AS delayed_share
FROM silver WHERE Airline IS NOT NULL AND day_of_week IS NOT NULL
GROUP BY Airline, day_of_week
"""


def airport_local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and mean delay per origin and hour, in local time and UTC."""
    return reports.local_hour_profile(_silver(spark, data_dir), tables.airports(spark, data_dir))


AIRPORT_LOCAL_HOUR_PROFILE_SQL = SILVER_ROWS_SQL + """
SELECT Origin, hour,
       CAST(((hour * 60 - (CASE WHEN utc_offset LIKE '-%' THEN -1 ELSE 1 END)
              * (CAST(substr(utc_offset, 2, 2) AS INT) * 60 + CAST(substr(utc_offset, 5, 2) AS INT)) + 2880)
             // 60) % 24 AS INT) AS utc_hour,
       count(*) AS departures, avg(DepDelay) AS avg_dep_delay
FROM silver LEFT JOIN airports ON airport_code = Origin
WHERE Origin IS NOT NULL AND hour IS NOT NULL GROUP BY ALL
"""
