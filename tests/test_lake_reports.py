"""Lake bookkeeping jobs against DuckDB, and retention on a small hand-made listing."""

from __future__ import annotations

import datetime as dt

import pytest
from contrail.plans import lake_reports as L
from tests.oracle import assert_same_bag, duck

CASES = [
    (L.version_storage_history, L.VERSION_STORAGE_HISTORY_SQL),
    (L.retention_report, L.RETENTION_REPORT_SQL),
    (L.current_table_versions, L.CURRENT_TABLE_VERSIONS_SQL),
    (L.small_file_report, L.SMALL_FILE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_lake_report_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_bag(job(spark, data_dir), duck(data_dir), sql)


def test_replaced_text_is_whole_and_leaves_no_staged_files(spark, tmp_path):
    from contrail.sources import lake as lk

    fs = lk.FileSystem(spark)
    target = str(tmp_path / "records" / "job.json")
    fs.mkdirs(str(tmp_path / "records"))
    fs.replace_text(target, '{"batch_id": 0}')
    fs.replace_text(target, '{"batch_id": 1}')
    assert fs.read_text(target) == '{"batch_id": 1}'
    assert [n for n in fs.list_names(str(tmp_path / "records")) if not n.endswith(".crc")] == [
        "job.json"]


def test_deleting_versions_reads_once_what_they_share(spark, tmp_path, monkeypatch):
    from contrail.sources import lake as lk

    table = lk.VersionedTable(spark, str(tmp_path / "flights"))
    for _ in range(4):
        table.write(spark.range(1))
    reads, versions = [], lk.VersionedTable.versions
    monkeypatch.setattr(lk.VersionedTable, "versions", lambda self: reads.append(self.path) or versions(self))
    expired = [table.version_path(v) for v in range(3)]
    assert lk.delete_version_dirs(spark, expired) == expired
    assert len(reads) == 1
    assert versions(table) == [3]
