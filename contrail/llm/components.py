"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``; repeated links, reversed links and self-links are
    fine. Returns ``node`` and ``component`` for every node with a link to another one; no links
    give no rows. Large-star and small-star steps alternate until the links stop changing: each
    step hangs nodes directly below the smallest node they know of, so the number of steps grows
    with the logarithm of a component's size. Links stay in Spark and are checkpointed per step.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        below = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(below, "a").where("b <> least")
                 .select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(below.withColumnRenamed("least", "b")))
        edges = small.distinct().checkpoint()
