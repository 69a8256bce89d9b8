"""Jobs that store silver and gold as lake versions and read them back.

Silver is built by merging bronze batches in load order (one version per
batch, with a resumable checkpoint), or stored whole from all of bronze.
Period reads filter on the partition columns so only the matching
``year=Y/month=M`` directories are listed and opened.
"""

from __future__ import annotations

import datetime as dt
import functools
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import gold, level_shifts, merge, recent, silver
from contrail.plans import stages
from contrail.sources import lake as lk
from contrail.sources import tables
from contrail.sources.bronze import Bronze
from contrail.plans.reports import DELAY_FEATURES_SQL, SILVER_ROWS_SQL

UTC = dt.timezone.utc

# Load time splitting bronze into the target and source of the upsert example.
UPSERT_SPLIT = dt.datetime(2023, 1, 1, tzinfo=UTC)
# Load time before which the merge runs before its simulated stop.
STOP_BEFORE = dt.datetime(2022, 7, 1, tzinfo=UTC)
# Load time bounding the older feature version.
FEATURES_V0_BEFORE = dt.datetime(2022, 1, 1, tzinfo=UTC)

SCAN_YEAR, SCAN_MONTH = 2021, 6
SUMMARY_YEAR = 2023

CHECKPOINT = "_checkpoints/silver_merge.json"


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.flight_records(spark, data_dir)


def _loaded_before(bronze: DataFrame, at: dt.datetime) -> DataFrame:
    return bronze.filter(F.col("loaded_at") < F.lit(at))


# ---------------------------------------------------------------- batch merge

def _merged_version(lake: lk.Lake) -> int | None:
    """The silver version of the last checkpointed merge, or None before the first one.

    The checkpoint names the version its batch produced. A version written
    after it (a merge that stopped before its checkpoint was saved) is
    ignored, so that batch's rows are merged again onto the state without them.
    """
    state = read_checkpoint(lake)
    if state is not None:
        return state["silver_version"]
    return lake.table(lk.SILVER).latest_version()


def _merged_layers(lake: lk.Lake) -> dict[merge.Batch, int | None]:
    """Every merged batch with the silver version that holds its rows alone or with its neighbours', if one does."""
    merged = merged_batches(lake)
    return dict(zip(merged, (read_checkpoint(lake) or {}).get("layers", [None] * len(merged)), strict=True))


def _check_dates(rows: DataFrame) -> None:
    """Read every flown row's date, so that an impossible one stops the job before it writes."""
    silver.clean_flights(rows).agg(F.max("year"), F.max("month"), F.max("flight_id")).collect()


def read_checkpoint(lake: lk.Lake) -> dict | None:
    """The last merged batch and the silver version it produced, if any."""
    text = lk.FileSystem(lake.spark).read_text(f"{lake.root}/{CHECKPOINT}")
    return json.loads(text) if text else None


def merged_batches(lake: lk.Lake) -> list[merge.Batch]:
    """Every batch that silver holds, in the order of merging."""
    return _listed_batches(lake, "merged")


def withdrawn_batches(lake: lk.Lake) -> list[merge.Batch]:
    """Every batch that was taken back out of silver and must not return."""
    return _listed_batches(lake, "withdrawn")


def _listed_batches(lake: lk.Lake, name: str) -> list[merge.Batch]:
    return [merge.Batch(dt.datetime.fromisoformat(b["loaded_at"]), b["source_file"])
            for b in (read_checkpoint(lake) or {}).get(name, [])]


def merge_new_batches(lake: lk.Lake, rows: DataFrame, history: DataFrame | None = None) -> int | None:
    """Upsert every batch of ``rows`` not merged yet, as one new version of silver.

    Merging batches one after another leaves, for each non-null key, the rows
    of the latest batch holding it, and every null-key row; so the pending
    batches are reduced to exactly that set (one shuffle on the key) and
    upserted once. A batch loaded earlier than merged ones goes below their layers of silver,
    so that it is not skipped and no older value replaces a newer one. ``history`` holds the rows
    of the batches merged before; it is read only if maintenance has joined these layers. The checkpoint then
    names all merged batches: offering the same ones again merges nothing. Returns
    the new silver version, or None when every batch was merged before.
    """
    merged = _merged_layers(lake)
    offered = merge.batches(rows)
    pending = [b for b in offered if b not in {*merged, *withdrawn_batches(lake)}]
    if not pending:
        return None
    new = rows if len(pending) == len(offered) else merge.rows_of(rows, pending)
    past = rows if history is None else history
    return _merge(lake, new, past, pending, merged)


def _merge(lake: lk.Lake, new: DataFrame, history: DataFrame, pending: list[merge.Batch], merged: dict[merge.Batch, int | None],
           refresh: Callable[[DataFrame, int | None], dict[str, int]] | None = None) -> int:
    """Store the rows of ``pending`` as one layer of silver and note it in ``merged`` and the checkpoint.

    ``history`` is read only for batches that have no right place among the layers, or for ``refresh``,
    which needs to know the rows that stand afterwards.
    """
    base = _merged_version(lake)
    fits, newer = (False, None) if refresh else stages.place_among_layers(lake, base, merged, pending)
    source = merge.rows_to_upsert(new, history, pending, [] if fits else [*merged])
    alone = fits or not merged or min(pending) > max(merged)
    derived = refresh(source, base) if refresh else {}
    version = stages.layer_on_silver(lake, base, source, newer)
    merged.update(dict.fromkeys(pending, version if alone else None))
    _write_checkpoint(lake, merged, version, **derived)
    return version


def _write_checkpoint(lake: lk.Lake, merged: dict[merge.Batch, int | None], version: int,
                      withdrawn: list[merge.Batch] | None = None, **derived: int) -> None:
    """``derived`` names the versions of tables that were brought up to date with this silver version."""
    out = withdrawn_batches(lake) if withdrawn is None else withdrawn
    state = {"merged": [b.as_dict() for b in merged], "layers": [*merged.values()], "withdrawn": [b.as_dict() for b in out],
             "silver_version": version, **derived}
    lk.FileSystem(lake.spark).replace_text(f"{lake.root}/{CHECKPOINT}", json.dumps(state))


def merge_batches(lake: lk.Lake, bronze: DataFrame, until: dt.datetime | None = None,
                  refresh: Callable[[merge.Batch, DataFrame, int | None], dict[str, int]] | None = None) -> list[int]:
    """Merge the bronze batches not yet merged, in load order; returns new silver versions.

    The checkpoint names the merged batches and is rewritten after each version
    commits, so a stopped run resumes with the others: none is merged twice or
    skipped, whatever its load time. All pending dates are read first, so an impossible
    one raises before anything is written. ``until`` stops before the first batch loaded
    at or after it. ``refresh`` gets each batch, the rows it puts into silver and the silver version
    that these go into; the table versions that it returns are noted in the checkpoint.
    """
    merged = _merged_layers(lake)
    listed = bronze if until is None else bronze.filter(F.col("loaded_at") < F.lit(until))
    done = {*merged, *withdrawn_batches(lake)}
    pending = [b for b in merge.batches(listed) if b not in done]
    if pending:
        _check_dates(merge.rows_of(listed, pending) if done else listed)
    stored = dict(stages.stored_batches(merge.rows_of(bronze, pending))) if refresh and pending else {}
    versions = []
    while pending:
        if not refresh and merged and pending[0] > max(merged) and lake.table(lk.SILVER).partition_map(_merged_version(lake)):
            return versions + _merge_in_order(lake, bronze, pending, merged)
        batch = pending.pop(0)
        update = functools.partial(refresh, batch) if refresh else None
        versions.append(_merge(lake, stored.get(batch, batch.rows(bronze)), bronze, [batch], merged, update))
    return versions


def _merge_in_order(lake: lk.Lake, bronze: DataFrame, pending: list[merge.Batch], merged: dict[merge.Batch, int | None]) -> list[int]:
    """Merge batches newer than all merged ones, each as its own version.

    One job stores the rows of all; then the versions and their checkpoints are committed one after another.
    """
    table = lake.table(lk.SILVER)
    below = table.layers(_merged_version(lake))
    rows = silver.clean_flights(merge.batch_rank(bronze, pending), carry=("__batch",)).withColumnRenamed("__batch", "__layer")
    versions = table.write_layers(rows, silver.PARTITION_COLUMNS, len(pending))
    for batch, version in zip(pending, versions, strict=True):
        below = table.commit_layer(version, below, merge.KEY)
        merged[batch] = version
        _write_checkpoint(lake, merged, version)
    return versions


def merge_batches_into_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver built by upserting every bronze batch in load order, one version per batch."""
    lake = stages.new_lake(spark)
    merge_batches(lake, _bronze(spark, data_dir))
    return stages.read_silver(lake)


def resume_silver_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the early batches, stop, then resume from the stored checkpoint to the end."""
    lake = stages.new_lake(spark)
    bronze = _bronze(spark, data_dir)
    merge_batches(lake, bronze, until=STOP_BEFORE)
    resumed = lk.Lake(spark, lake.root)
    merge_batches(resumed, bronze)
    return stages.read_silver(resumed)


def merge_late_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after its batches turned up in the wrong order, the latest loaded first."""
    lake = stages.new_lake(spark)
    bronze = _bronze(spark, data_dir)
    for _, rows in reversed(list(stages.stored_batches(bronze))):
        merge_new_batches(lake, rows, bronze)
    return stages.read_silver(lake)


def withdraw_batches(lake: lk.Lake, bronze: DataFrame, faulty: Callable[[merge.Batch], bool]) -> int | None:
    """Take the ``faulty`` batches back out of silver; returns the new version, or None if none matches.

    A flight's key fixes its month, so only the months of the withdrawn rows are built anew, from
    the batches that remain. The months left without rows disappear. The checkpoint remembers the
    withdrawn batches, so that later merges of the same raw rows leave them out.
    """
    merged = _merged_layers(lake)
    out = [b for b in merged if faulty(b)]
    if not out:
        return None
    kept = {b: layer for b, layer in merged.items() if not faulty(b)}
    touched = silver.clean_flights(merge.rows_of(bronze, out)).select(*silver.PARTITION_COLUMNS).distinct().collect()
    rows = merge.latest_batch_rows(merge.rows_of(bronze, [*kept])).filter(stages.in_partitions(touched))
    version = stages.replace_partitions(lake, _merged_version(lake), rows, touched)
    _write_checkpoint(lake, kept, version, [*withdrawn_batches(lake), *out])
    return version


def withdraw_faulty_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after all corrections (``*_rev1.csv``) were merged and then withdrawn."""
    lake = stages.new_lake(spark)
    bronze = _bronze(spark, data_dir)
    merge_batches(lake, bronze)
    withdraw_batches(lake, bronze, lambda batch: batch.source_file.endswith("_rev1.csv"))
    merge_batches(lake, bronze)
    return stages.read_silver(lake)


def later_cancelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that silver still shows although their latest batch cancels them."""
    return merge.later_cancelled_flights(_bronze(spark, data_dir))


def recent_delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merged silver flight with the delays of the 28 days before it."""
    lake = stages.new_lake(spark)
    bronze = _bronze(spark, data_dir)
    if merge_new_batches(lake, bronze) is None:
        return recent.recent_delay_features(silver.clean_flights(bronze))
    return recent.recent_delay_features(stages.read_silver(lake))


def delay_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a carrier's, an airport's or a route's share of late arrivals moved to a new level."""
    lake = stages.new_lake(spark)
    bronze = _bronze(spark, data_dir)
    merged = merge_new_batches(lake, bronze, bronze) is not None
    rows = stages.read_silver(lake) if merged else silver.clean_flights(bronze)
    return level_shifts.level_shifts(level_shifts.monthly_lateness(rows))


def upsert_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver of early loads, then the later loads' silver rows upserted as the next version."""
    lake = stages.new_lake(spark)
    bronze = _bronze(spark, data_dir)
    stages.write_silver(lake, silver.clean_flights(_loaded_before(bronze, UPSERT_SPLIT)))
    source = silver.clean_flights(bronze.filter(F.col("loaded_at") >= F.lit(UPSERT_SPLIT)))
    stages.upsert_silver(lake, lake.table(lk.SILVER).latest_version(), source)
    return stages.read_silver(lake)


def corrected_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.corrected_flights(_bronze(spark, data_dir))


def silver_partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct keys, null keys and airports per year-month of merged silver."""
    lake = stages.new_lake(spark)
    merge_batches(lake, _bronze(spark, data_dir))
    return partition_inventory(stages.read_silver(lake))


def partition_inventory(silver_rows: DataFrame) -> DataFrame:
    return (silver_rows.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("flight_id").alias("flights"),
                 F.count_if(F.col("flight_id").isNull()).alias("null_keys"),
                 F.countDistinct("Origin").alias("airports"))
            .select("year", "month", F.col("rows").cast("bigint"), F.col("flights").cast("bigint"),
                    F.col("null_keys").cast("bigint"), F.col("airports").cast("bigint")))


# ---------------------------------------------------------- stored versions

def write_partitioned_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of bronze cleaned and stored as a new partitioned silver version, read back."""
    lake = stages.new_lake(spark)
    stages.store_clean_flights(lake, _bronze(spark, data_dir))
    return stages.read_silver(lake)


def scan_period(lake: lk.Lake, year: int, month: int | None = None) -> DataFrame:
    """Silver rows of one year or one month, read through partition pruning."""
    rows = stages.read_silver(lake, within=f"year={year}" if month is None else f"year={year}/month={month}")
    cond = F.col("year") == year
    if month is not None:
        cond = cond & (F.col("month") == month)
    return rows.filter(cond)


def scan_one_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """June 2021 of stored silver, reading only that month's directory."""
    lake = stages.new_lake(spark)
    stages.store_clean_flights(lake, _bronze(spark, data_dir))
    return scan_period(lake, SCAN_YEAR, SCAN_MONTH)


def period_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay summary over 2023's silver partitions only."""
    lake = stages.new_lake(spark)
    stages.store_clean_flights(lake, _bronze(spark, data_dir))
    return gold.delay_summary(scan_period(lake, SUMMARY_YEAR))


def _two_feature_versions(spark: SparkSession, data_dir: str) -> lk.VersionedTable:
    lake = stages.new_lake(spark)
    bronze = _bronze(spark, data_dir)
    table = lake.table(lk.GOLD_FEATURES)
    table.write(gold.delay_features(silver.clean_flights(_loaded_before(bronze, FEATURES_V0_BEFORE))))
    table.write(gold.delay_features(silver.clean_flights(bronze)))
    return table


def read_versioned(table: lk.VersionedTable, version: int | None = None) -> DataFrame:
    """Feature rows of a version (latest when None), each tagged with its version number."""
    df, v = table.read(version)
    return df.select(*gold.FEATURE_COLUMNS).withColumn("version", F.lit(v).cast("bigint"))


def read_table_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version 0 of a two-version feature table, read while version 1 is current."""
    return read_versioned(_two_feature_versions(spark, data_dir), 0)


def version_diff(older: DataFrame, newer: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows whose count differs between two bags, with both counts.

    Each side is counted per distinct row (partial aggregation before the
    shuffle) and the counts are joined null-safely on every column.
    """
    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))

    a = counted(older, "count_v0").select(*[F.col(c).alias(f"a_{c}") for c in columns], "count_v0")
    b = counted(newer, "count_v1").select(*[F.col(c).alias(f"b_{c}") for c in columns], "count_v1")
    cond = None
    for c in columns:
        eq = F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
        cond = eq if cond is None else cond & eq
    joined = a.join(b, cond, "full_outer")
    # A side is absent exactly when its count is null; take the values from the side present.
    present_a = F.col("count_v0").isNotNull()
    out = joined.select(
        *[F.when(present_a, F.col(f"a_{c}")).otherwise(F.col(f"b_{c}")).alias(c) for c in columns],
        F.coalesce(F.col("count_v0"), F.lit(0)).cast("bigint").alias("count_v0"),
        F.coalesce(F.col("count_v1"), F.lit(0)).cast("bigint").alias("count_v1"))
    return (out.filter(F.col("count_v0") != F.col("count_v1"))
            .withColumn("change", F.when(F.col("count_v1") > F.col("count_v0"), "added")
                        .otherwise("removed")))


def feature_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows added or removed between versions 0 and 1 of the feature table."""
    table = _two_feature_versions(spark, data_dir)
    return version_diff(table.read(0)[0], table.read(1)[0], gold.FEATURE_COLUMNS)


# ---------------------------------------------------------------- bronze

def append_bronze_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight_records batch appended one at a time into a fresh bronze, read back."""
    lake = stages.new_lake(spark)
    bronze = Bronze(spark, f"{lake.root}/bronze/flights")
    raw = _bronze(spark, data_dir)
    for _, rows in stages.stored_batches(raw):
        bronze.append(rows)
    return bronze.read().select(*raw.columns)


# ------------------------------------------------------------ DuckDB statements

_BATCHED = """
WITH ranked AS (
  SELECT *, dense_rank() OVER (ORDER BY loaded_at, source_file) AS batch_no FROM flight_records
)
"""

_LATEST_SILVER = SILVER_ROWS_SQL.replace("FROM flight_records WHERE Cancelled = 0",
                                         "FROM ranked WHERE Cancelled = 0").replace(
    "DepDelay, ArrDelay\n  FROM kept", "DepDelay, ArrDelay, batch_no\n  FROM kept")

BATCHED_SILVER_SQL = _BATCHED + _LATEST_SILVER.replace("WITH kept", ", kept", 1)

MERGE_BATCHES_INTO_SILVER_SQL = BATCHED_SILVER_SQL + """
SELECT flight_id, year, month, day_of_week, hour, season, date, Airline, Origin, Dest, route,
       DepDelay, ArrDelay
FROM (SELECT *, max(batch_no) OVER (PARTITION BY flight_id) AS latest FROM silver)
WHERE flight_id IS NULL OR batch_no = latest
"""

WITHDRAW_FAULTY_BATCHES_SQL = MERGE_BATCHES_INTO_SILVER_SQL.replace(
    "FROM flight_records\n", "FROM flight_records WHERE NOT ends_with(source_file, '_rev1.csv')\n", 1)

RECENT_DELAY_FEATURES_SQL = "WITH merged AS (" + MERGE_BATCHES_INTO_SILVER_SQL + """),
own AS (SELECT *, row_number() OVER () AS n FROM merged)
SELECT flight_id, date, Airline, Origin, Dest, month, day_of_week, hour, season, ArrDelay,
       CASE WHEN date IS NOT NULL AND Airline IS NOT NULL THEN avg(ArrDelay) OVER (PARTITION BY Airline ORDER BY date
         RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) END AS airline_recent,
       CASE WHEN date IS NOT NULL AND Origin IS NOT NULL THEN avg(ArrDelay) OVER (PARTITION BY Origin ORDER BY date
         RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) END AS origin_recent,
       CASE WHEN date IS NOT NULL AND route IS NOT NULL THEN avg(ArrDelay) OVER (PARTITION BY route ORDER BY date
         RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) END AS route_recent,
       CASE WHEN date IS NOT NULL AND Origin IS NOT NULL THEN count(*) OVER (PARTITION BY Origin ORDER BY date
         RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) ELSE 0 END AS origin_flights
FROM own
"""

LATER_CANCELLED_FLIGHTS_SQL = """
WITH keyed AS (
  SELECT FlightDate || '_' || IATA_Code_Marketing_Airline || '_' || Origin || '_' || Dest || '_'
           || CAST(CRSDepTime AS VARCHAR) AS flight_id, source_file, Cancelled,
         dense_rank() OVER (ORDER BY loaded_at, source_file) AS batch_no
  FROM flight_records
),
per_batch AS (
  SELECT flight_id, batch_no, source_file, count(*) FILTER (WHERE Cancelled = 0) AS flown
  FROM keyed WHERE Cancelled IN (0, 1) AND flight_id IS NOT NULL GROUP BY ALL
)
SELECT flight_id, arg_max(source_file, batch_no) FILTER (WHERE flown > 0) AS flown_batch,
       arg_max(source_file, batch_no) AS cancelled_batch,
       arg_max(flown, batch_no) FILTER (WHERE flown > 0) AS silver_rows
FROM per_batch GROUP BY flight_id
HAVING max(batch_no) > max(batch_no) FILTER (WHERE flown > 0)
"""

_SILVER_COLUMNS_SQL = ("flight_id, year, month, day_of_week, hour, season, date, Airline, Origin, "
                       "Dest, route, DepDelay, ArrDelay")

UPSERT_FLIGHTS_SQL = SILVER_ROWS_SQL.replace(
    "DepDelay, ArrDelay\n  FROM kept", "DepDelay, ArrDelay, loaded_at\n  FROM kept") + f"""
, tgt AS (SELECT * FROM silver WHERE loaded_at < TIMESTAMP '2023-01-01 00:00:00'),
src AS (SELECT * FROM silver WHERE loaded_at >= TIMESTAMP '2023-01-01 00:00:00')
SELECT {_SILVER_COLUMNS_SQL} FROM tgt
WHERE flight_id IS NULL OR flight_id NOT IN (SELECT flight_id FROM src WHERE flight_id IS NOT NULL)
UNION ALL
SELECT {_SILVER_COLUMNS_SQL} FROM src
"""

WRITE_PARTITIONED_SILVER_SQL = SILVER_ROWS_SQL + f"SELECT {_SILVER_COLUMNS_SQL} FROM silver"

SCAN_PERIOD_SQL = WRITE_PARTITIONED_SILVER_SQL + " WHERE year = 2021 AND month = 6"

PERIOD_DELAY_SUMMARY_SQL = SILVER_ROWS_SQL + """
SELECT Airline, Origin, season, hour, avg(ArrDelay) AS avg_arr_delay,
       avg(DepDelay) AS avg_dep_delay, count(flight_id) AS total_flights
FROM silver WHERE year = 2023 GROUP BY Airline, Origin, season, hour
HAVING count(flight_id) > 10
"""

SILVER_PARTITION_INVENTORY_SQL = "WITH merged AS (" + MERGE_BATCHES_INTO_SILVER_SQL + """)
SELECT year, month, count(*) AS rows, count(DISTINCT flight_id) AS flights,
       count(*) FILTER (WHERE flight_id IS NULL) AS null_keys, count(DISTINCT Origin) AS airports
FROM merged GROUP BY year, month
"""

_FEATURES_V0 = DELAY_FEATURES_SQL.replace(
    "FROM flight_records WHERE Cancelled = 0",
    "FROM flight_records WHERE Cancelled = 0 AND loaded_at < TIMESTAMP '2022-01-01 00:00:00'")

READ_TABLE_VERSION_SQL = "SELECT *, CAST(0 AS BIGINT) AS version FROM (" + _FEATURES_V0 + ")"

_FEATURE_COLUMNS_SQL = "Airline, Origin, Dest, month, day_of_week, hour, season, DepDelay, ArrDelay, is_delayed"

FEATURE_VERSION_DIFF_SQL = f"""
WITH v0 AS (SELECT {_FEATURE_COLUMNS_SQL}, count(*) AS n FROM ({_FEATURES_V0}) GROUP BY ALL),
v1 AS (SELECT {_FEATURE_COLUMNS_SQL}, count(*) AS n FROM ({DELAY_FEATURES_SQL}) GROUP BY ALL),
both_sides AS (
  SELECT {', '.join(f'coalesce(v0.{c}, v1.{c}) AS {c}' for c in _FEATURE_COLUMNS_SQL.split(', '))},
         coalesce(v0.n, 0) AS count_v0, coalesce(v1.n, 0) AS count_v1
  FROM v0 FULL OUTER JOIN v1 ON {' AND '.join(f'v0.{c} IS NOT DISTINCT FROM v1.{c}' for c in _FEATURE_COLUMNS_SQL.split(', '))}
)
SELECT *, CASE WHEN count_v1 > count_v0 THEN 'added' ELSE 'removed' END AS change
FROM both_sides WHERE count_v0 <> count_v1
"""

CORRECTED_FLIGHTS_SQL = SILVER_ROWS_SQL.replace(
    "DepDelay, ArrDelay\n  FROM kept", "DepDelay, ArrDelay, source_file, loaded_at\n  FROM kept") + """
, keyed AS (SELECT * FROM silver WHERE flight_id IS NOT NULL),
span AS (
  SELECT flight_id, min(struct_pack(t := loaded_at, file := source_file)) AS first_b,
         max(struct_pack(t := loaded_at, file := source_file)) AS last_b
  FROM keyed GROUP BY flight_id HAVING min(loaded_at) <> max(loaded_at) OR min(source_file) <> max(source_file)
),
per AS (
  SELECT k.flight_id, struct_pack(t := k.loaded_at, file := k.source_file) AS b,
         list_sort(list(CAST(coalesce(CAST(DepDelay AS VARCHAR), '~') || '/' ||
                             coalesce(CAST(ArrDelay AS VARCHAR), '~') AS VARCHAR))) AS pairs,
         min(ArrDelay) AS low
  FROM keyed k GROUP BY 1, 2
)
SELECT s.flight_id, f.b.file AS first_batch, l.b.file AS last_batch,
       f.low AS first_arr_delay, l.low AS last_arr_delay
FROM span s JOIN per f ON f.flight_id = s.flight_id AND f.b = s.first_b
JOIN per l ON l.flight_id = s.flight_id AND l.b = s.last_b
WHERE f.pairs <> l.pairs
"""

APPEND_BRONZE_BATCH_SQL = "SELECT * FROM flight_records"
