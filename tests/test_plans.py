"""Plan properties: the silver job reads eight columns and filters inside the Parquet scan."""

from __future__ import annotations

from contrail.operators import silver
from contrail.sources import tables


def _scan_node(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)


def test_silver_reads_only_its_inputs_and_pushes_the_cancellation_filter(spark, small_dir):
    bronze = tables.flight_records(spark, small_dir)
    scan = _scan_node(silver.clean_flights(bronze))
    fields = list(scan.requiredSchema().fieldNames())
    assert sorted(fields) == sorted(silver.RAW_INPUTS)
    assert len(bronze.columns) > len(fields)
    pushed = str(scan.metadata().get("PushedFilters").get())
    assert "EqualTo(Cancelled,0.0)" in pushed
