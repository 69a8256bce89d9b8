"""Lake bookkeeping jobs over the ``table_files`` listing of versioned tables.

Reference time for retention is a parameter; the jobs here use the listing's
snapshot time, 2025-01-15T00:00:00Z, and the standard 168-hour window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import retention
from contrail.sources import tables

# The moment the listing was taken, used as "now" for retention.
LISTING_TIME = dt.datetime(2025, 1, 15, tzinfo=dt.timezone.utc)

# DuckDB: one row per (table, version) of the listing.
VERSION_HISTORY_SQL = """
WITH history AS (
  SELECT table_path, version,
         bool_or(regexp_extract(file_path, '([^/]*)$', 1) = '_SUCCESS') AS complete,
         count(*) FILTER (WHERE regexp_extract(file_path, '([^/]*)$', 1) <> '_SUCCESS') AS data_files,
         coalesce(sum(size_bytes) FILTER (WHERE regexp_extract(file_path, '([^/]*)$', 1) <> '_SUCCESS'), 0)
           AS total_bytes,
         coalesce(sum(row_count) FILTER (WHERE regexp_extract(file_path, '([^/]*)$', 1) <> '_SUCCESS'), 0)
           AS total_rows,
         max(modified_at) AS written_at, count(DISTINCT partition_dir) AS partitions
  FROM table_files GROUP BY table_path, version
),
committed AS (
  SELECT *, lead(written_at) OVER (PARTITION BY table_path ORDER BY version) AS superseded_at
  FROM history WHERE complete
)
"""

VERSION_STORAGE_HISTORY_SQL = VERSION_HISTORY_SQL + "SELECT * FROM history"

RETENTION_REPORT_SQL = VERSION_HISTORY_SQL + """
SELECT f.table_path, f.version, f.file_path, f.size_bytes, c.superseded_at
FROM table_files f JOIN committed c USING (table_path, version)
WHERE c.superseded_at IS NOT NULL
  AND c.superseded_at <= TIMESTAMPTZ '2025-01-15 00:00:00+00' - INTERVAL 168 HOUR
"""

CURRENT_TABLE_VERSIONS_SQL = VERSION_HISTORY_SQL + """
SELECT c.table_path, c.version AS current_version, c.data_files, c.total_bytes, c.total_rows,
       c.written_at,
       (SELECT count(*) FROM history h
        WHERE h.table_path = c.table_path AND NOT h.complete AND h.version > c.version)
         AS newer_failed
FROM committed c WHERE c.superseded_at IS NULL
"""

SMALL_FILE_REPORT_SQL = VERSION_HISTORY_SQL + """
SELECT f.table_path, f.partition_dir,
       count(*) FILTER (WHERE f.size_bytes < 33554432) AS small_files,
       coalesce(sum(f.size_bytes) FILTER (WHERE f.size_bytes < 33554432), 0) AS small_bytes,
       count(*) AS all_files
FROM table_files f JOIN committed c USING (table_path, version)
WHERE c.superseded_at IS NULL AND regexp_extract(f.file_path, '([^/]*)$', 1) <> '_SUCCESS'
GROUP BY f.table_path, f.partition_dir
HAVING count(*) FILTER (WHERE f.size_bytes < 33554432) >= 2
"""


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.table_files(spark, data_dir)


def version_storage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.version_history(_listing(spark, data_dir))


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of versions superseded more than 168 hours before the listing time (report only)."""
    return retention.expired_files(_listing(spark, data_dir), LISTING_TIME)


def current_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.current_versions(_listing(spark, data_dir))


def small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.small_file_partitions(_listing(spark, data_dir))
