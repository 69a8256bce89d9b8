"""Mixing the sources of a corpus to target weights by weighted sampling without replacement.

Each source gets a token budget. Whole passes over a source come first; the rest of its budget is
filled in the order of exponential keys (Efraimidis and Spirakis): each document draws
-ln(u) / quality with u fixed by a hash of its id, and the smallest keys come first. The running
sum of sizes in that order is taken over ranges of keys first and within a range afterwards, so no
task ever orders a whole source, and a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.quality_rules import words
from contrail.session import fresh_dir

SOURCE_WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5  # of all sizes together
MAX_PASSES = 2
KEY_RANGES = 4096


def quality_weight(text: Column, size: Column) -> Column:
    """Between 0 and 1: falls with the symbols that a text has per word."""
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>]"))
    return (1 + size) / (1 + size + 10 * symbols)


def source_targets(sources: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                   total_share: float = TOTAL_SHARE, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in the order of their names (null last) take the ``weights`` in turn and share
    ``total_share`` of all sizes by them. No target exceeds ``max_passes`` times its source's size;
    what it would get beyond that is shared among the others by weight.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    rows = (sources.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
            .withColumn("most", (F.col("source_size") * max_passes).cast("double"))
            .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(total_share)))
            .withColumn("place", F.row_number().over(by_room)))
    full = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.col("total") - full) / open_weight)
    has_room = F.col("level") * F.col("weight") < F.col("most")
    first = F.min(F.when(has_room, F.struct("place", "level"))).over(everything)["level"]
    return (rows.withColumn("shared", first * F.col("weight"))
            .withColumn("target", F.when(F.col("shared") < F.col("most"), F.col("shared")).otherwise(F.col("most")))
            .select("source", "source_size", "target"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, total_share: float = TOTAL_SHARE,
                max_passes: int = MAX_PASSES, seed: int = 0, whole_rows: bool = False) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (its source's budget), ``passes`` (times taken) and ``taken`` (words taken). A
    source's taken words differ from its target by half a document at most. Null and blank texts
    have size 0. Rows with one doc_id draw one key and are ordered by size then, so they are taken
    separately, and if their sizes are equal too, by their text; rows without one draw by their text. With ``whole_rows`` the input row comes along as
    the struct ``row``. An empty table gives an empty result.
    """
    size = F.size(words(F.col("text").cast("string"))).cast("long")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    chance = (F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")), F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    row = ["row"] if whole_rows else []
    work = fresh_dir(documents.sparkSession, "mixing")
    (documents.select("doc_id", "source", size.alias("size"), text.alias("text"), F.xxhash64(text).alias("tie"), *(F.struct("*").alias(name) for name in row))
     .select("doc_id", "source", "size", "tie", *row, (-F.log(chance) / quality_weight(F.col("text"), F.col("size"))).alias("key"))
     .withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES).cast("int"))
     .write.parquet(f"{work}/keys"))
    keys = documents.sparkSession.read.parquet(f"{work}/keys")

    ranges = keys.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                             weights, total_share, max_passes)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    # Never null, so that sums and join find rows dealt out alike and whole rows move only once.
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("name")
    plan = (ranges.select(name, "range", "before").join(targets.select(name, "source_size", "target"), "name"))

    within = Window.partitionBy("name", "range").orderBy("key", "doc_id", "size", "tie").rowsBetween(Window.unboundedPreceding, -1)
    placed = keys.select("*", name).withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    joined = placed.join(plan, ["name", "range"])
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    middle = F.col("before") + F.col("within") + F.col("size") / 2
    return (joined.withColumn("whole", whole)
            .withColumn("passes", (F.col("whole") + F.when((F.col("size") > 0) & (middle <= rest), 1).otherwise(0)).cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", "passes",
                    (F.col("passes") * F.col("size")).cast("long").alias("taken"), *row))
