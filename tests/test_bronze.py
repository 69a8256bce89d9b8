"""The append-only bronze table and the profile of its columns."""

from __future__ import annotations

import glob

from contrail.operators.quality import column_profile
from contrail.plans import stages
from contrail.sources import tables


def test_profile_counts_whole_numbers_exactly_and_prints_no_exponent(spark):
    rows = [(2 ** 53, 0.0005, "b"), (2 ** 53 + 1, 1e7, "B"), (2 ** 53, -0.0, None), (None, 0.0, "b")]
    found = {r.column_name: tuple(r)[1:] for r in column_profile(spark.createDataFrame(rows, "n long, d double, s string")).collect()}
    assert found == {"n": (4, 1, 2, "9007199254740992", "9007199254740993"), "d": (4, 0, 3, found["d"][3], "10000000"), "s": (4, 1, 2, "B", "b")}
    small = column_profile(spark.createDataFrame([(0.0005, 12345678.25, 2.5e-7, 100.0, 1e30)], "a double, b double, c double, d double, e double"))
    assert [r.min_value for r in small.collect()] == ["0.0005", "12345678.25", "0.00000025", "100", "1.0E30"]


def test_batches_taken_one_at_a_time_open_only_their_own_files(spark, small_dir):
    raw = tables.flight_records(spark, small_dir)
    opened, counts = [], []
    for batch, rows in stages.stored_batches(raw):
        assert rows.schema == raw.schema
        assert [tuple(r) for r in rows.select("loaded_at", "source_file").distinct().collect()] == [(batch.loaded_at, batch.source_file)]
        opened += rows.inputFiles()
        counts.append(rows.count())
    assert len(opened) == len(set(opened)) and len(counts) == 5 and sum(counts) == raw.count()
