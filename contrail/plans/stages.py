"""The stored stages of the flow: silver and gold written as lake versions."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from contrail.operators import gold, merge
from contrail.operators.silver import PARTITION_COLUMNS, clean_flights, to_silver_order
from contrail.session import fresh_dir
from contrail.sources import lake as lk


def new_lake(spark: SparkSession, label: str = "lake") -> lk.Lake:
    """A fresh, empty lake below the session's shared folder."""
    return lk.Lake(spark, fresh_dir(spark, label))


def stored_batches(bronze: DataFrame) -> Iterator[tuple[merge.Batch, DataFrame]]:
    """Every batch in load order with its rows.

    One job first stores the batches apart, so that taking them one at a time reads each only once.
    """
    ordered = merge.batches(bronze)
    if not ordered:
        return
    folder = fresh_dir(bronze.sparkSession, "batches")
    merge.batch_rank(bronze, ordered).hint("rebalance", F.col("__batch")).write.partitionBy("__batch").parquet(folder)
    for i, batch in enumerate(ordered):
        yield batch, bronze.sparkSession.read.schema(bronze.schema).parquet(f"{folder}/__batch={i}")


def gathered(silver: DataFrame) -> DataFrame:
    """Rows gathered by month before a write, so that a month gets few files; large months stay split."""
    return silver.hint("rebalance", *map(F.col, PARTITION_COLUMNS))


def write_silver(lake: lk.Lake, silver: DataFrame) -> int:
    """Store silver rows as the next version, one directory per year and month."""
    return lake.table(lk.SILVER).write(gathered(silver), partition_by=PARTITION_COLUMNS)


# Directory name Spark gives a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_dir(row: Row) -> str:
    """``year=Y/month=M`` of one (year, month) row, as Spark names it on write."""
    return "/".join(f"{c}={NULL_PARTITION if row[c] is None else row[c]}"
                    for c in PARTITION_COLUMNS)


def in_partitions(rows: list[Row]) -> Column:
    """Whether a row lies in one of the given year-months."""
    cond = F.lit(False)
    for r in rows:
        cond = cond | (F.col("year").eqNullSafe(F.lit(r.year).cast("int"))
                       & F.col("month").eqNullSafe(F.lit(r.month).cast("int")))
    return cond


def upsert_silver(lake: lk.Lake, base: int | None, source: DataFrame) -> int:
    """Upsert silver rows into version ``base`` of silver; returns the new version.

    A non-null flight key embeds its FlightDate text, so every row it can
    match lies in the same year-month partition as the source row. Only the
    partitions the source touches are read (partition pruning) and rewritten;
    the new version shares every other partition with ``base``. With no base,
    the source is written as the first version.
    """
    if base is None:
        return write_silver(lake, source)
    source = source.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One row per year-month: at most a few hundred for decades of flights.
        touched = source.select(*PARTITION_COLUMNS).distinct().collect()
        current = read_silver(lake, base).filter(in_partitions(touched))
        return lake.table(lk.SILVER).write_partitions(
            gathered(merge.upsert(current, source)), PARTITION_COLUMNS, base,
            [partition_dir(r) for r in touched])
    finally:
        source.unpersist()


def place_among_layers(lake: lk.Lake, base: int | None, held: dict[merge.Batch, int | None],
                       pending: list[merge.Batch]) -> tuple[bool, int | None]:
    """Whether the rows of ``pending`` have a right place among the layers of silver, and the layer just above it.

    ``held`` names the layer of every merged batch. There is no such place if a layer holds both older
    and newer batches, or if maintenance has joined some.
    """
    if not held or min(pending) > max(held):
        return True, None
    batches: dict[int | None, list[merge.Batch]] = {}
    for batch, layer in held.items():
        batches.setdefault(layer, []).append(batch)
    order = lake.table(lk.SILVER).layers(base).order
    newer = [v for v in order if v in batches and min(batches[v]) > max(pending)]
    older = [v for v in order if v in batches and max(batches[v]) < min(pending)]
    return (True, next(iter(newer), None)) if len(newer) + len(older) == len(order) else (False, None)


def layer_on_silver(lake: lk.Lake, base: int | None, source: DataFrame, newer: int | None = None) -> int:
    """Upsert silver rows by storing them as a layer over version ``base``; returns the new version.

    Readers let the rows of a key's last layer replace the others, so the work depends on ``source``
    alone. With ``newer``, the rows go below that layer. Maintenance joins the layers of a month.
    """
    table = lake.table(lk.SILVER)
    if base is None or not table.partition_map(base):
        return write_silver(lake, source)
    version, = table.write_layers(source, PARTITION_COLUMNS)
    table.commit_layer(version, table.layers(base), merge.KEY, newer)
    return version


def replace_partitions(lake: lk.Lake, base: int, rows: DataFrame, touched: list[Row]) -> int:
    """Write a new silver version in which ``rows`` are all there is in the ``touched`` year-months."""
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        filled = {partition_dir(r) for r in rows.select(*PARTITION_COLUMNS).distinct().collect()}
        return lake.table(lk.SILVER).write_partitions(
            gathered(rows), PARTITION_COLUMNS, base, sorted(filled),
            removed=[p for p in map(partition_dir, touched) if p not in filled])
    finally:
        rows.unpersist()


def read_silver(lake: lk.Lake, version: int | None = None, within: str = "") -> DataFrame:
    """Silver rows of a version (latest by default), columns in silver order; ``within`` as for any table."""
    df, _ = lake.table(lk.SILVER).read(version, within)
    return to_silver_order(df)


def store_clean_flights(lake: lk.Lake, bronze: DataFrame) -> int:
    """Clean all of bronze and store it as a new silver version."""
    return write_silver(lake, clean_flights(bronze))


def write_gold(lake: lk.Lake, silver: DataFrame) -> tuple[int, int]:
    """Rewrite both gold tables from silver; returns (aggregates, features) versions."""
    aggs = lake.table(lk.GOLD_AGGREGATES).write(gold.delay_summary(silver))
    feats = lake.table(lk.GOLD_FEATURES).write(gold.delay_features(silver))
    return aggs, feats


def read_summary(lake: lk.Lake, version: int | None = None) -> DataFrame:
    """The stored delay summary, re-sorted worst first (file order is not kept)."""
    df, _ = lake.table(lk.GOLD_AGGREGATES).read(version)
    return gold.order_summary(df, min_flights=-1)


def read_features(lake: lk.Lake, version: int | None = None) -> tuple[DataFrame, int]:
    df, v = lake.table(lk.GOLD_FEATURES).read(version)
    return df.select(*gold.FEATURE_COLUMNS), v
