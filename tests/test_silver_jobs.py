"""Stored silver and gold jobs against DuckDB, plus partition pruning and resumption checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail.operators import merge
from contrail.plans import silver_jobs as S
from contrail.plans import stages
from contrail.sources import lake as lk
from contrail.sources import tables
from tests.oracle import assert_same_bag, duck

CASES = [
    (S.merge_batches_into_silver, S.MERGE_BATCHES_INTO_SILVER_SQL),
    (S.resume_silver_after_stop, S.MERGE_BATCHES_INTO_SILVER_SQL),
    (S.merge_late_batches, S.MERGE_BATCHES_INTO_SILVER_SQL),
    (S.withdraw_faulty_batches, S.WITHDRAW_FAULTY_BATCHES_SQL),
    (S.later_cancelled_flights, S.LATER_CANCELLED_FLIGHTS_SQL),
    (S.recent_delay_features, S.RECENT_DELAY_FEATURES_SQL),
    (S.upsert_flights, S.UPSERT_FLIGHTS_SQL),
    (S.corrected_flights, S.CORRECTED_FLIGHTS_SQL),
    (S.silver_partition_inventory, S.SILVER_PARTITION_INVENTORY_SQL),
    (S.write_partitioned_silver, S.WRITE_PARTITIONED_SILVER_SQL),
    (S.scan_one_month, S.SCAN_PERIOD_SQL),
    (S.period_delay_summary, S.PERIOD_DELAY_SUMMARY_SQL),
    (S.read_table_version, S.READ_TABLE_VERSION_SQL),
    (S.feature_version_diff, S.FEATURE_VERSION_DIFF_SQL),
    (S.append_bronze_batch, S.APPEND_BRONZE_BATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_stored_job_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_bag(job(spark, data_dir), duck(data_dir), sql)


def test_one_pass_merge_equals_batch_by_batch(spark, odd_dir):
    bronze = tables.flight_records(spark, odd_dir)
    got = S.merge_batches_into_silver(spark, odd_dir)
    assert sorted(map(tuple, got.collect()), key=str) == \
        sorted(map(tuple, merge.latest_batch_rows(bronze).collect()), key=str)


def test_merge_writes_one_version_per_batch_and_resumes(spark, small_dir):
    lake = stages.new_lake(spark)
    bronze = tables.flight_records(spark, small_dir)
    n = len(merge.batches(bronze))
    first = S.merge_batches(lake, bronze, until=S.STOP_BEFORE)
    rest = S.merge_batches(lake, bronze)
    assert first + rest == list(range(n))
    assert S.merge_batches(lake, bronze) == []
    assert S.read_checkpoint(lake)["silver_version"] == n - 1


def test_month_scan_reads_only_its_partition(spark, small_dir):
    lake = stages.new_lake(spark)
    stages.store_clean_flights(lake, tables.flight_records(spark, small_dir))
    year, month = stages.read_silver(lake).select("year", "month").orderBy("year", "month").first()
    df = S.scan_period(lake, year, month)
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert "PartitionFilters" in scan.toString()
    version_dir = lake.table(lk.SILVER).version_path(0)
    month_files = [p for p, _ in lk.FileSystem(spark).list_files(f"{version_dir}/year={year}/month={month}")
                   if p.endswith(".parquet")]
    all_files = [p for p, _ in lk.FileSystem(spark).list_files(version_dir) if p.endswith(".parquet")]
    assert 0 < len(month_files) < len(all_files)
    assert scan.metrics().apply("numFiles").value() == len(month_files)


def test_upsert_keeps_null_keys_and_replaces_matches(spark):
    cols = "flight_id string, v double"
    target = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 3.0), (None, 4.0)], cols)
    source = spark.createDataFrame([("a", None), ("c", 5.0), (None, 6.0), ("A", 7.0)], cols)
    got = sorted(map(tuple, merge.upsert(target, source).collect()), key=str)
    assert got == sorted([("b", 3.0), (None, 4.0), ("a", None), ("c", 5.0), (None, 6.0),
                          ("A", 7.0)], key=str)


def test_reading_latest_gives_newest_version(spark, small_dir):
    table = S._two_feature_versions(spark, small_dir)
    assert {r.version for r in S.read_versioned(table).select("version").distinct().collect()} == {1}
    assert table.versions() == [0, 1]
    assert isinstance(table, lk.VersionedTable)


def test_batch_merge_rewrites_only_touched_partitions(spark, small_dir):
    lake = stages.new_lake(spark)
    versions = S.merge_batches(lake, tables.flight_records(spark, small_dir))
    table = lake.table(lk.SILVER)
    last = versions[-1]
    mapping = table.manifest(last)
    own = {p for p, v in mapping.items() if v == last}
    assert own and len(own) < len(mapping)
    written = {p.split(f"version={last}/", 1)[1].rsplit("/", 1)[0]
               for p, _ in table.fs.list_files(table.version_path(last)) if p.endswith(".parquet")}
    assert written == own
    # A month read through the manifest still opens only that month's files.
    shared_part = next(p for p, v in sorted(mapping.items()) if v < last and "__HIVE" not in p)
    year, month = (int(kv.split("=")[1]) for kv in shared_part.split("/"))
    df = S.scan_period(lake, year, month)
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    part_files = [p for p, _ in table.fs.list_files(f"{table.version_path(mapping[shared_part])}/{shared_part}")
                  if p.endswith(".parquet")]
    assert scan.metrics().apply("numFiles").value() == len(part_files)
    # Directories holding shared partitions are never vacuumed.
    shared = sorted(table.referenced_versions())
    assert lk.delete_version_dirs(spark, [table.version_path(v) for v in shared]) == []
    assert all(table.fs.exists(table.version_path(v)) for v in shared)


def _flight(loaded_at: str, file: str, dep_time: int, delay: float) -> tuple:
    return (file, dt.datetime.fromisoformat(loaded_at), "2021-03-01", "AA", "JFK", "LAX", dep_time, delay, delay, 0.0)


FLIGHT_COLUMNS = ("source_file string, loaded_at timestamp, FlightDate string, IATA_Code_Marketing_Airline string, "
                  "Origin string, Dest string, CRSDepTime bigint, DepDelay double, ArrDelay double, Cancelled double")


@pytest.mark.parametrize("at_once", [True, False])
def test_batch_registered_late_is_merged_without_replacing_newer_rows(spark, at_once):
    # Flights made up for this test: one in both batches, one in each alone.
    newer = spark.createDataFrame([_flight("2021-03-02", "b.csv", 900, 5.0), _flight("2021-03-02", "b.csv", 1000, 6.0)], FLIGHT_COLUMNS)
    older = spark.createDataFrame([_flight("2021-03-01", "a.csv", 900, 1.0), _flight("2021-03-01", "a.csv", 1100, 2.0)], FLIGHT_COLUMNS)
    both, lake = newer.unionByName(older), stages.new_lake(spark)
    for rows in (newer, older, older):
        if at_once:
            S.merge_new_batches(lake, rows, history=both)
        else:
            S.merge_batches(lake, newer if rows is newer else both)
    assert sorted(r.DepDelay for r in stages.read_silver(lake).collect()) == [2.0, 5.0, 6.0]
    assert S.merge_batches(lake, both) == []


def test_impossible_date_stops_the_merge_before_any_write(spark):
    good = _flight("2021-03-01", "a.csv", 900, 1.0)
    bad = ("b.csv", dt.datetime(2021, 3, 2), "2021-02-30", *good[3:])  # made up for this test
    lake = stages.new_lake(spark)
    with pytest.raises(Exception):
        S.merge_batches(lake, spark.createDataFrame([good, bad], FLIGHT_COLUMNS))
    assert lake.table(lk.SILVER).latest_version() is None


def test_merging_batches_stores_only_their_own_rows(spark):
    # Flights made up for this test; all lie in one month, and the last batch turns up late.
    first, second, third, late = (spark.createDataFrame([_flight(f"2021-03-{day}", f"{day}.csv", 900, float(day)),
                                                         _flight(f"2021-03-{day}", f"{day}.csv", 1000 + int(day), 0.0)], FLIGHT_COLUMNS)
                                  for day in ("02", "04", "05", "03"))
    lake, unread = stages.new_lake(spark), first.withColumn("FlightDate", F.raise_error(F.lit("history was read")).cast("string"))
    versions = S.merge_batches(lake, first.unionByName(second).unionByName(third))
    versions.append(S.merge_new_batches(lake, late, history=unread))
    table = lake.table(lk.SILVER)
    assert versions == [0, 1, 2, 3]
    assert [spark.read.parquet(table.version_path(v)).count() for v in versions] == [2, 2, 2, 2]
    stands = [sorted((r.flight_id[-4:], r.DepDelay) for r in stages.read_silver(lake, v).collect()) for v in versions]
    assert [dict(s)["_900"] for s in stands] == [2.0, 4.0, 5.0, 5.0] and [len(s) for s in stands] == [2, 3, 4, 5]
