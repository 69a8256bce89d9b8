"""Nearest vectors by inner product over a neighbour graph that NN-descent builds.

Equal vectors are one node of the graph. Nodes first meet in buckets of random projections, which
gives each node some neighbours. Then rounds of NN-descent follow: every node is sent to each of
its neighbours, and the nodes that meet there are neighbours of neighbours; each keeps the nearest
it met. Queries search the graph greedily: from the neighbours of their own node they go on to the
neighbours of the nearest nodes found, for a fixed number of hops. Every step is a Spark join or
grouping over one-byte-per-component codes of the vectors, each with a scale of its own, so a very
long vector doesn't blur the others; the nearest found are compared once more with the original
vectors, in double precision.

Vectors get one more component that makes all equally long (it adds nothing to an inner product
with a query, whose own is 0), so the nearest by inner product are also near each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import fresh_dir

NEIGHBORS = 32
TREES, BUCKET_NODES, BUCKET_NEIGHBORS = 12, 1024, 16
ROUNDS = 3
MEETING_NODES = 64  # more nodes at one place meet in several groups
HOPS, EXPANDED, KEPT = 3, 80, 300
COMPARED = 48  # nodes per query compared by the original vectors
SAMPLE_VECTORS = 2048  # of which the projections' medians are taken
_NEIGHBOR = "array<struct<near: float, other: long>>"


def _codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Components as whole numbers, and each vector's scale and filler.

    Products of whole numbers are exact, so two vectors are equally near wherever they meet.
    """
    rows = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
    scale, filler = np.ascontiguousarray(rows[:, -8:]).view(np.float32).T
    return rows[:, :-8].view(np.int8).astype(np.float32), scale, filler


def _points(column: pa.Array) -> np.ndarray:
    codes, scale, filler = _codes(column)
    return np.column_stack([codes * scale[:, None], filler])


def _meet(rows: DataFrame, most: int, seed: int, fields: list[str]) -> DataFrame:
    """Gather rows with one ``place`` into arrays ``met`` of about ``most`` at most, split at random."""
    parts = F.ceil(F.count("*").over(Window.partitionBy("place")) / most)
    return (rows.withColumn("part", F.pmod(F.xxhash64(F.col(fields[0]), F.lit(seed)), parts))
            .groupBy("place", "part").agg(F.collect_list(F.struct(*fields)).alias("met")))


def _nearest_met(most: int):
    """For each node of a group, the others that are nearer than its ``bar``, ``most`` of them at most."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, counts, near, other = [], [], [], []
            for met in batch.column("met"):
                ids, bars = met.values.field("node").to_numpy(), met.values.field("bar").to_numpy()
                if len(ids) < 2:
                    continue
                codes, scale, filler = _codes(met.values.field("code"))
                products = (codes @ codes.T) * (scale[:, None] * scale)
                products += filler[:, None] + filler + filler[:, None] * filler
                products[ids[:, None] == ids[None, :]] = -np.inf
                if len(ids) > most:
                    best = np.argpartition(-products, most - 1, axis=1)[:, :most]
                    products = np.take_along_axis(products, best, 1)
                else:
                    best = np.broadcast_to(np.arange(len(ids)), products.shape)
                row, column = np.nonzero(products > bars[:, None])
                nodes.append(ids)
                counts.append(np.bincount(row, minlength=len(ids)))
                near.append(products[row, column])
                other.append(ids[best[row, column]])
            if nodes:
                yield _neighbor_rows(*map(np.concatenate, (nodes, counts, near, other)))
    return compare


def _neighbor_rows(nodes: np.ndarray, counts: np.ndarray, near: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    values = pa.StructArray.from_arrays([pa.array(near, pa.float32()), pa.array(other)], names=["near", "other"])
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)
    some = pa.array(counts > 0)
    return pa.RecordBatch.from_arrays([pa.array(nodes), lists], names=["node", "found"]).filter(some)


def _merged(found: DataFrame, most: int) -> DataFrame:
    """The nearest of all that was found for each node, nearest first."""
    every = F.array_distinct(F.flatten(F.collect_list("found")))
    return found.groupBy("node").agg(F.slice(F.sort_array(every, asc=False), 1, most).alias("found"))


class VectorTable:
    """The usable vectors of a table: rows, distinct nodes and their codes, stored in ``work``."""

    def __init__(self, embeddings: DataFrame, work: str):
        self.spark, self.work = embeddings.sparkSession, work
        vector = F.col("embedding").cast("array<double>")
        usable = (~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
                  & F.exists(vector, lambda x: x != 0))
        rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(
            F.col("vector").isNotNull() & usable).withColumn("node", F.xxhash64("vector"))
        sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
        self.size = sizes["size"] if sizes else 0
        self.rows = self.store(rows.where(F.size("vector") == self.size), "rows")
        length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        self.nodes = self.rows.groupBy("node").agg(F.any_value("vector").alias("vector")).withColumn("length", length)
        self.codes = self.store(_coded(self.nodes, self.nodes.agg(F.max("length")).first()[0] or 1.0), "codes")

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{self.work}/{name}")
        return self.spark.read.parquet(f"{self.work}/{name}")


def _coded(nodes: DataFrame, longest: float) -> DataFrame:
    """One signed byte per component, then the vector's scale and its filler as four-byte floats.

    Both are for a longest vector of length 1. The filler is stored less 1, which keeps its digits
    when it is close to 1; products of fillers are then less 1 too, which changes no order.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = len(batch.column("vector")[0]) if batch.num_rows else 1
            values = batch.column("vector").flatten().to_numpy().reshape(-1, size)
            widest = np.abs(values).max(axis=1, keepdims=True)
            share = np.minimum(batch.column("length").to_numpy() / longest, 1)
            floats = np.column_stack([widest[:, 0] / np.sqrt(longest) / 127, -share / (1 + np.sqrt(1 - share))]).astype(np.float32)
            codes = np.hstack([np.rint(values / widest * 127).astype(np.int8).view(np.uint8), floats.view(np.uint8)])
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([c.tobytes() for c in codes], pa.binary())],
                                             names=["node", "code"])
    return nodes.select("node", "vector", "length").mapInArrow(encode, "node long, code binary")


def _bucketed(codes: DataFrame, seed: int) -> DataFrame:
    """Place every node in one bucket per tree: the side it lies on of some random hyperplanes."""
    sample = _points(codes.orderBy("node").limit(SAMPLE_VECTORS).toArrow()["code"].combine_chunks())
    levels = max(0, int(np.ceil(np.log2(max(codes.count(), 1) / BUCKET_NODES))))
    planes = np.random.default_rng(seed).standard_normal((sample.shape[1], TREES * levels)).astype(np.float32)
    middles = np.median(sample @ planes, axis=0)
    bits = (1 << np.arange(levels)).astype(np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            side = (_points(batch.column("code")) @ planes > middles).reshape(batch.num_rows, TREES, levels)
            places = (side @ bits + (np.arange(TREES) << levels)).ravel()
            row = pa.array(np.repeat(np.arange(batch.num_rows), TREES))
            yield pa.RecordBatch.from_arrays([pa.array(places), batch.column("node").take(row), batch.column("code").take(row)],
                                             names=["place", "node", "code"])
    return codes.mapInArrow(place, "place long, node long, code binary")


def build_graph(table: VectorTable, rounds: int = ROUNDS, seed: int = 0) -> DataFrame:
    """Up to ``NEIGHBORS`` near nodes for every node: ``node`` and ``found`` (nearest first)."""
    schema = f"node long, found {_NEIGHBOR}"
    lowest = F.lit(float(-2**31)).alias("bar")
    buckets = _bucketed(table.codes, seed).select("place", "node", "code", lowest)
    met = _meet(buckets, 2 * BUCKET_NODES, seed, ["node", "code", "bar"]).select("met")
    graph = table.store(_merged(met.mapInArrow(_nearest_met(BUCKET_NEIGHBORS), schema), NEIGHBORS), "graph-0")
    for turn in range(1, rounds + 1):
        bar = F.when(F.size("found") < NEIGHBORS, F.lit(float(-2**31))).otherwise(F.element_at("found", -1)["near"].cast("double"))
        known = graph.join(table.codes, "node").select("node", "code", bar.alias("bar"), F.col("found.other").alias("others"))
        sent = known.select(F.explode(F.array_append("others", F.col("node"))).alias("place"), "node", "code", "bar")
        met = _meet(sent, MEETING_NODES, seed + turn, ["node", "code", "bar"]).select("met")
        found = met.mapInArrow(_nearest_met(NEIGHBORS), schema)
        graph = table.store(_merged(graph.unionByName(found), NEIGHBORS), f"graph-{turn}")
    return graph


def _score_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Inner products of the queries met at a node with that node's neighbours."""
    for batch in batches:
        rows = []
        for met, others in zip(batch.column("met"), batch.column("links"), strict=True):
            ids, bars = met.values.field("node").to_numpy(), met.values.field("bar").to_numpy()
            queries, query_scale, _ = _codes(met.values.field("code"))
            links, link_scale, _ = _codes(others.values.field("code"))
            products = (queries @ links.T) * (query_scale[:, None] * link_scale)
            row, column = np.nonzero(products > bars[:, None])
            rows.append((ids, np.bincount(row, minlength=len(ids)), products[row, column],
                         others.values.field("node").to_numpy()[column]))
        if rows:
            yield _neighbor_rows(*map(np.concatenate, zip(*rows, strict=True)))


def search_graph(table: VectorTable, graph: DataFrame, queries: DataFrame, hops: int = HOPS) -> DataFrame:
    """Greedy search from each query node: ``node`` and ``found``, the ``KEPT`` nearest nodes met."""
    ways = graph.select("node", F.explode("found").alias("to")).select("node", "to.near", "to.other")
    # A long vector is near few others, so the nodes that are near it must lead back to it.
    nearest = F.row_number().over(Window.partitionBy("other").orderBy(F.desc("near"), "node"))
    back = ways.withColumn("place", nearest).where(F.col("place") <= NEIGHBORS)
    ways = ways.select("node", "other").union(back.select("other", "node")).distinct()
    links = (ways.join(table.codes.select(F.col("node").alias("other"), "code"), "other")
             .groupBy("node").agg(F.collect_list(F.struct(F.col("other").alias("node"), "code")).alias("links")))
    links = table.store(links, "links").withColumnRenamed("node", "place")
    start = F.array(F.struct(F.lit(float(2**31)).cast("float").alias("near"), F.col("node").alias("other")))
    state = queries.select("node", start.alias("found"), F.array().cast("array<long>").alias("done"))
    for hop in range(hops + 1):
        fresh = F.filter(F.col("found.other"), lambda other: ~F.array_contains("done", other))
        state = state.withColumn("next", F.slice(fresh, 1, EXPANDED))
        bar = F.when(F.size("found") < KEPT, F.lit(float(-2**31))).otherwise(F.element_at("found", -1)["near"].cast("double"))
        sent = state.join(table.codes, "node").select(F.explode("next").alias("place"), "node", "code", bar.alias("bar"))
        met = _meet(sent, 1024, hop, ["node", "code", "bar"]).join(links, "place").select("met", "links")
        found = met.mapInArrow(_score_links, f"node long, found {_NEIGHBOR}")
        nothing = F.lit(None).cast("array<long>")
        every = F.array_distinct(F.flatten(F.collect_list("found")))
        state = table.store(
            state.select("node", "found", F.concat("done", "next").alias("done"))
            .unionByName(found.withColumn("done", nothing)).groupBy("node")
            .agg(F.slice(F.sort_array(every, asc=False), 1, KEPT).alias("found"), F.max("done").alias("done")), f"search-{hop}")
    return state.select("node", "found")


def nearest_vectors(embeddings: DataFrame, is_query: Column, most: int = 20) -> DataFrame:
    """The ``most`` nearest other rows of every row for which ``is_query`` holds.

    Nearness is the inner product of the original vectors; ties go to the smaller vec_id. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; all other rows if there are fewer.
    Vectors that are null, all zero, of another length than most, or that hold null or non-finite
    components take no part. The search is approximate: nearly all of the true nearest are found.
    """
    table = VectorTable(embeddings, fresh_dir(embeddings.sparkSession, "neighbor-graph"))
    queries = table.rows.where(is_query).select(F.col("vec_id").alias("query_id"), "node")
    if table.size == 0:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = search_graph(table, build_graph(table), queries.select("node").distinct())
    pairs = found.select("node", F.explode(F.slice(F.array_distinct("found.other"), 1, COMPARED)).alias("other"))
    vectors = table.nodes.select("node", "vector")
    product = F.aggregate(F.zip_with("vector", "other_vector", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    scored = (pairs.join(vectors.select(F.col("node").alias("other"), F.col("vector").alias("other_vector")), "other")
              .join(vectors, "node").select("node", "other", product.alias("score")))
    # Of equal vectors only the smallest ids can be among the nearest.
    first = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    members = table.rows.select(F.col("node").alias("other"), "vec_id", first.alias("place")).where(F.col("place") <= most + 1)
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id")))
    best = scored.join(members.select("other", "vec_id"), "other").groupBy("node").agg(
        F.slice(ordered, 1, most + 1).alias("best"))
    others = F.slice(F.filter("best", lambda row: row["vec_id"] != F.col("query_id")), 1, most)
    return (queries.join(best, "node").select("query_id", F.posexplode(others).alias("place", "row"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "row.vec_id", (-F.col("row.far")).alias("score")))
