"""Upserts on the flight key and the batch-by-batch build of silver.

A merge replaces every target row whose key appears in the source with the
source rows for that key, inserts source rows with new keys and keeps
target-only rows. It is a left anti join of the target against the source's
distinct keys, stacked with the source: the target is streamed once and
never grouped. Null keys never match, so target rows with a null key skip the
join entirely instead of piling into the one shuffle partition null hashes to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import flight as ff
from contrail.operators import silver as sv

KEY = "flight_id"
BATCH_KEYS = ["source_file", "loaded_at"]


def upsert(target: DataFrame, source: DataFrame, key: str = KEY) -> DataFrame:
    """Target rows whose key is not a non-null source key, plus every source row.

    A key matched by several source rows keeps all of them; source nulls
    overwrite target values because matched target rows are dropped whole.
    """
    keys = source.select(key).filter(F.col(key).isNotNull()).distinct()
    keyed = target.filter(F.col(key).isNotNull()).join(keys, key, "left_anti")
    unkeyed = target.filter(F.col(key).isNull())
    return keyed.unionByName(unkeyed).unionByName(source.select(*target.columns))


@dataclass(frozen=True, order=True)
class Batch:
    """One bronze append: all rows sharing a source file and load time."""

    loaded_at: object
    source_file: str

    def rows(self, bronze: DataFrame) -> DataFrame:
        return bronze.filter((F.col("source_file") == self.source_file)
                             & (F.col("loaded_at") == F.lit(self.loaded_at)))

    def as_dict(self) -> dict:
        return {"source_file": self.source_file, "loaded_at": self.loaded_at.isoformat()}


def batches(bronze: DataFrame) -> list[Batch]:
    """Batches in load order, ties broken by file name.

    Only the distinct batch pairs reach the driver: one row per appended file.
    """
    pairs = bronze.select(*BATCH_KEYS).distinct().collect()
    return sorted(Batch(r.loaded_at, r.source_file) for r in pairs)


def rows_of(bronze: DataFrame, wanted: list[Batch]) -> DataFrame:
    """The rows of the given batches."""
    named = bronze.sparkSession.createDataFrame([(b.source_file, b.loaded_at) for b in wanted],
                                                "source_file string, loaded_at timestamp")
    return bronze.join(named, BATCH_KEYS, "left_semi").select(*bronze.columns)


def batch_rank(bronze: DataFrame, ordered: list[Batch] | None = None) -> DataFrame:
    """Bronze with ``__batch`` numbering batches in load order (ties by file name).

    The numbering comes from the distinct batch pairs, a small table that is
    joined back, so the rows are not ranked by a global sort. ``ordered`` gives the batches if known.
    """
    numbers = bronze.sparkSession.createDataFrame(
        [(b.source_file, b.loaded_at, i) for i, b in enumerate(ordered or batches(bronze))],
        "source_file string, loaded_at timestamp, __batch int")
    return bronze.join(F.broadcast(numbers), BATCH_KEYS)


def latest_batch_rows(bronze: DataFrame, carry: tuple[str, ...] = (), ordered: list[Batch] | None = None) -> DataFrame:
    """Silver as the batch-by-batch merge leaves it, computed in one pass.

    For each non-null key, the clean rows of the latest batch holding it; plus
    every null-key clean row. One shuffle on the key replaces the per-batch
    rewrites; useful for rebuilding silver from scratch or checking it.
    ``carry`` names raw columns kept after the silver columns; ``ordered`` gives the batches if known.
    """
    clean = sv.clean_flights(batch_rank(bronze, ordered), carry=("__batch", *carry))
    latest = F.max("__batch").over(Window.partitionBy(KEY))
    keyed = clean.filter(F.col(KEY).isNotNull()).withColumn("__latest", latest) \
        .filter(F.col("__batch") == F.col("__latest"))
    unkeyed = clean.filter(F.col(KEY).isNull())
    columns = [*sv.SILVER_COLUMNS, *carry]
    return keyed.select(*columns).unionByName(unkeyed.select(*columns))


def corrected_flights(bronze: DataFrame) -> DataFrame:
    """Keys whose (DepDelay, ArrDelay) bag differs between their earliest and latest batch.

    Bags are compared as counts per distinct pair, joined null-safely, so no
    key's rows are ever collected into one list.
    """
    clean = sv.clean_flights(bronze, carry=tuple(BATCH_KEYS)).filter(F.col(KEY).isNotNull())
    batch = F.struct("loaded_at", "source_file")
    span = (clean.groupBy(KEY).agg(F.min(batch).alias("first"), F.max(batch).alias("last"))
            .filter(F.col("first") != F.col("last")))
    per_batch = clean.withColumn("b", batch)
    pairs = per_batch.groupBy(KEY, "b", "DepDelay", "ArrDelay").agg(F.count(F.lit(1)).alias("n"))

    def side(which: str) -> DataFrame:
        return (pairs.join(span.select(KEY, F.col(which).alias("b")), [KEY, "b"])
                .select(F.col(KEY).alias(f"k_{which}"), F.col("DepDelay").alias(f"dep_{which}"),
                        F.col("ArrDelay").alias(f"arr_{which}"), F.col("n").alias(f"n_{which}")))

    cond = ((F.col("k_first") == F.col("k_last"))
            & F.col("dep_first").eqNullSafe(F.col("dep_last"))
            & F.col("arr_first").eqNullSafe(F.col("arr_last")))
    changed = (side("first").join(side("last"), cond, "full_outer")
               .filter(F.coalesce(F.col("n_first"), F.lit(0)) != F.coalesce(F.col("n_last"), F.lit(0)))
               .select(F.coalesce(F.col("k_first"), F.col("k_last")).alias(KEY)).distinct())
    lows = per_batch.groupBy(KEY, "b").agg(F.min("ArrDelay").alias("low"))
    ends = changed.join(span, KEY)
    firsts = lows.select(KEY, F.col("b").alias("first"), F.col("low").alias("first_arr_delay"))
    lasts = lows.select(KEY, F.col("b").alias("last"), F.col("low").alias("last_arr_delay"))
    return (ends.join(firsts, [KEY, "first"]).join(lasts, [KEY, "last"])
            .select(KEY, F.col("first.source_file").alias("first_batch"),
                    F.col("last.source_file").alias("last_batch"),
                    "first_arr_delay", "last_arr_delay"))


def rows_to_upsert(new: DataFrame, history: DataFrame, pending: list[Batch], merged: list[Batch]) -> DataFrame:
    """The silver rows to upsert so that silver ends as if all batches had come in load order.

    Batches loaded after every merged one bring their own rows. If one is not, its keys may
    already stand in silver with newer values, or with other rows of the same batch: each key then
    gets the rows of the latest batch that holds it, found in ``history``, which includes ``new``.
    Rows without a key are only added.
    """
    if not merged or min(pending) > max(merged):
        return sv.clean_flights(new) if len(pending) == 1 else latest_batch_rows(new, ordered=sorted(pending))
    clean = sv.clean_flights(new)
    keys = clean.select(KEY).filter(F.col(KEY).isNotNull()).distinct()
    latest = latest_batch_rows(rows_of(history, [*merged, *pending]))
    return (latest.join(keys, KEY, "left_semi").select(*clean.columns)
            .unionByName(clean.filter(F.col(KEY).isNull())))


def later_cancelled_flights(bronze: DataFrame) -> DataFrame:
    """Flights whose latest batch only cancels them, although an earlier one has them as flown.

    Silver keeps such flights, because cancelled rows never reach it. ``silver_rows`` counts the
    rows it keeps, which are those of ``flown_batch``.
    """
    cancelled = F.col("Cancelled").cast("double")
    rows = (bronze.select(*BATCH_KEYS, cancelled.alias("Cancelled"), ff.flight_key(*sv.KEY_PARTS).alias(KEY))
            .filter(F.col("Cancelled").isin(0.0, 1.0) & F.col(KEY).isNotNull()))
    per_batch = rows.groupBy(KEY, "loaded_at", "source_file").agg(F.count_if(F.col("Cancelled") == 0).alias("flown"))
    batch = F.struct("loaded_at", "source_file")
    ends = per_batch.groupBy(KEY).agg(
        F.max(batch).alias("latest"), F.max(F.when(F.col("flown") > 0, batch)).alias("last_flown"),
        F.max_by("flown", F.when(F.col("flown") > 0, batch)).alias("silver_rows"))
    return (ends.filter(F.col("latest") > F.col("last_flown"))
            .select(KEY, F.col("last_flown.source_file").alias("flown_batch"),
                    F.col("latest.source_file").alias("cancelled_batch"), "silver_rows"))
