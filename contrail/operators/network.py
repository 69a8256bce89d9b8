"""Ranks that spread through a network of weighted links (PageRank)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import ensure_checkpoint_dir

DAMPING = 0.85
PRECISION = 2e-4  # largest relative error of any rank


def route_links(silver: DataFrame) -> DataFrame:
    """Flights per directed route, as links between airports."""
    return (silver.filter(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
            .groupBy(F.col("Origin").alias("source"), F.col("Dest").alias("target")).agg(F.count(F.lit(1)).alias("weight")))


def network_rank(links: DataFrame, damping: float = DAMPING, precision: float = PRECISION) -> DataFrame:
    """PageRank over links (``source``, ``target``, ``weight``, one row per pair).

    Returns ``node``, ``sent`` and ``received`` (its links' weights) and ``rank``; the ranks sum to
    1. A node hands its rank on in proportion to its links' weights, one without links to all nodes
    alike. Ranks start as shares of the received weight. A step passes relative changes on, less
    what every rank has of its own, so the last step's largest change bounds all further ones
    together; steps go on until that bound is within ``precision``. Every step is checkpointed, and
    only three numbers reach the driver. No links give no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    sent = links.groupBy(F.col("source").alias("node")).agg(F.sum("weight").alias("sent"))
    received = links.groupBy(F.col("target").alias("node")).agg(F.sum("weight").alias("received"))
    nodes = sent.join(received, "node", "full_outer").select(
        "node", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("sent", "received"))).checkpoint()
    n, total = nodes.agg(F.count("*"), F.sum("received")).first()
    ranks = nodes.withColumn("rank", F.col("received") / total)
    if n == 0:
        return ranks
    shares = links.join(sent, links["source"] == sent["node"]).select(
        "source", "target", (F.col("weight") / F.col("sent")).alias("share")).checkpoint()
    unsent = F.sum(F.when(F.col("sent") == 0, F.col("rank")).otherwise(0.0))  # of nodes without links
    change, top, spare = 1.0, 1.0, ranks.agg(unsent).first()[0]
    while change * top * n / (1 - damping) > precision:
        gained = (shares.join(ranks.select(F.col("node").alias("source"), "rank"), "source")
                  .groupBy(F.col("target").alias("node")).agg(F.sum(F.col("rank") * F.col("share")).alias("gained")))
        rank = (1 - damping) / n + damping * (F.coalesce("gained", F.lit(0.0)) + spare / n)
        ranks = ranks.join(gained, "node", "left").select(
            "node", "sent", "received", rank.alias("rank"), F.abs(1 - F.col("rank") / rank).alias("change")).checkpoint()
        change, top, spare = ranks.agg(F.max("change"), F.max("rank"), unsent).first()
    return ranks.drop("change")
