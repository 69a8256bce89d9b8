"""The whole flow: stage order, stop on failure, reruns, row counts against DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest

from contrail.operators import merge
from contrail.plans import silver_jobs as S
from contrail.plans import stages
from contrail.sources import lake as lk
from contrail.sources import tables
from tests.oracle import assert_same_bag, duck


def test_merge_ignores_a_version_written_after_the_last_checkpoint(spark, odd_dir):
    """A merge that wrote its version but stopped before saving the checkpoint is redone cleanly."""
    raw = tables.flight_records(spark, odd_dir)
    ordered = merge.batches(raw)
    lake = stages.new_lake(spark)
    S.merge_batches(lake, raw, until=ordered[-1].loaded_at)
    # The last batch's version is written, but its checkpoint is never saved.
    stages.upsert_silver(lake, S._merged_version(lake), merge.latest_batch_rows(ordered[-1].rows(raw)))
    assert S.merge_new_batches(lake, raw) is not None
    assert_same_bag(stages.read_silver(lake), duck(odd_dir), S.MERGE_BATCHES_INTO_SILVER_SQL)
    assert S.merge_new_batches(lake, raw) is None
