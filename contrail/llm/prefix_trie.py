"""The prefix trie of conversations: which turns they share from the start, and what that saves.

Sequences of turns are cut at half their depth, again and again. The halves are worked on side by
side, all conversations at once, and then put together: to name prefixes, the name of the prefix
at the cut goes in front of the names in the lower half; to sum up totals, what the lower half
holds is grafted onto the upper half. So a sequence takes as many steps as its depth can be halved.
Conversations deeper than a segment are cut into segments first, which are put together likewise.

A node of the trie is named by hashes of its prefix, so conversations that share a prefix meet in
one group without comparing texts. Each node belongs to its smallest conversation, and the nodes of
one conversation form a path down to its end. Totals are summed along these paths, and each path's
total is then added to the nodes above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.text_arrays import mix64
from contrail.session import fresh_dir

SEGMENT_TURNS = 256
_NODE = ["depth", "name", "check"]  # two hashes of 64 bits; one alone may meet its like in a large corpus
_EMPTY = hashlib.sha256().hexdigest()


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def number_turns(conversations: DataFrame) -> DataFrame:
    """Put each conversation's turns in order: ``conv_id``, ``position`` (from 1), ``name``, ``check``, ``n_bytes``.

    Turns are ordered by ``turn``, null first, ties by role and text. A null role or text is
    empty. ``name`` and ``check`` are hashes of role and text, ``n_bytes`` is the text's length in
    UTF-8. Rows without conv_id are left out. One long conversation may lie in many partitions:
    turns are numbered within each, and what lies before is added.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, 0
        for batch in batches:
            ids = batch.column("conv_id").to_numpy()
            if len(ids) == 0:
                continue
            first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            place = np.arange(len(ids)) - np.repeat(first, np.diff(np.append(first, len(ids)))) + 1
            if ids[0] == last:
                place[:first[1] if len(first) > 1 else len(ids)] += seen
            last, seen = ids[-1], int(place[-1])
            yield batch.append_column("place", pa.array(place))

    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role, text)
    hashes = [F.xxhash64(*seed, "role", "text").alias(c) for c, seed in (("name", []), ("check", [F.lit(1)]))]
    # Only the start of a text helps to deal rows out; within a partition whole texts are compared.
    placed = _stored(
        turns.repartitionByRange("conv_id", F.asc_nulls_first("turn"), "role", F.substring("text", 1, 32))
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
        .select("conv_id", *hashes, F.octet_length("text").cast("long").alias("n_bytes"))
        .mapInArrow(number, "conv_id long, name long, check long, n_bytes long, place long")
        .withColumn("task", F.spark_partition_id()), fresh_dir(conversations.sparkSession, "turns"))
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy("conv_id", "task").agg(F.max("place").alias("n"))
              .select("conv_id", "task", F.sum("n").over(earlier).alias("before")).where("before is not null"))
    # Sorted rows part a conversation only where a partition begins, so there is at most one row per partition.
    return placed.join(F.broadcast(before), ["conv_id", "task"], "left").select(
        "conv_id", (F.col("place") + F.coalesce("before", F.lit(0))).alias("position"), "name", "check", "n_bytes")


def _cuts(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Where sequences that lie one after another are cut in halves, the smallest parts first.

    Yields the items of upper halves that have a lower one, the items of lower halves, and for
    every item where the lower half of its part begins.
    """
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    start, length, half = np.arange(len(place)) - place, np.repeat(lengths, lengths), 1
    while half < lengths.max(initial=0):
        begin = place & -2 * half | half
        yield np.flatnonzero((place < begin) & (begin < length)), np.flatnonzero(place >= begin), start + begin
        half *= 2


def _name_prefixes(lengths: np.ndarray, values: list[np.ndarray]) -> None:
    """Turn hashes of turns into hashes of all turns up to each."""
    for _, lower, begin in _cuts(lengths):
        for hashes in values:
            hashes[lower] = mix64(mix64(hashes[begin[lower] - 1]) + hashes[lower])


def _graft_totals(lengths: np.ndarray, values: list[np.ndarray]) -> None:
    """Turn numbers into their sums from each item to the end."""
    for upper, _, begin in _cuts(lengths):
        for totals in values:
            totals[upper] += totals[begin[upper]]


def _along(rows: DataFrame, deepest: int, work: Callable[[np.ndarray, list[np.ndarray]], None], step: int,
           join: Callable[[Column, Column], Column]) -> DataFrame:
    """Let ``work`` change ``x`` and ``y`` along each conversation's rows in order of ``place`` (from 0 on).

    Conversations are gathered in segments. If one may have several, the outermost rows of the
    segments go through the same, and ``join`` puts what came out for the segment ``step`` away in
    front of the values of a segment.
    """
    items = F.sort_array(F.collect_list(F.struct("place", "x", "y", "rest"))).alias("items")
    segments = rows.groupBy("conv_id", F.expr(f"place div {SEGMENT_TURNS}").alias("segment")).agg(items)

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("items")
            place, x, y, rest = lists.flatten().flatten()
            values = [v.to_numpy().view(np.uint64).copy() for v in (x, y)]
            lengths = lists.value_lengths().to_numpy().astype(np.int64)
            work(lengths, values)
            changed = pa.StructArray.from_arrays([place, *(pa.array(v.view(np.int64)) for v in values), rest], names=["place", "x", "y", "rest"])
            offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("segment"), pa.ListArray.from_arrays(offsets, changed)],
                                             names=["conv_id", "segment", "items"])
    segments = segments.mapInArrow(change, segments.schema)
    if deepest >= SEGMENT_TURNS:
        segments = _stored(segments, fresh_dir(rows.sparkSession, "segments"))
        outer = F.element_at("items", -1 if step < 0 else 1)
        ends = segments.select("conv_id", F.col("segment").alias("place"), outer["x"].alias("x"), outer["y"].alias("y"), F.lit(0).alias("rest"))
        through = _along(ends, deepest // SEGMENT_TURNS, work, step, join).select(
            "conv_id", (F.col("place") - step).alias("segment"), F.col("x").alias("outer_x"), F.col("y").alias("outer_y"))
        joined = F.transform("items", lambda i: F.struct(i["place"].alias("place"), join(F.col("outer_x"), i["x"]).alias("x"),
                                                         join(F.col("outer_y"), i["y"]).alias("y"), i["rest"].alias("rest")))
        segments = segments.join(through, ["conv_id", "segment"], "left").withColumn(
            "items", F.when(F.col("outer_x").isNull(), F.col("items")).otherwise(joined))
    return segments.select("conv_id", F.explode("items").alias("item")).select("conv_id", "item.*")


def _end_digests(ends: DataFrame) -> DataFrame:
    """How many conversations end at each node, and the SHA-256 of their ids, ascending and joined by commas.

    Ids are joined to short texts where they lie after sorting; only these texts meet per node,
    and one after another.
    """
    def runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple, int, int]]:
        keys = [batch.column(c).to_numpy() for c in _NODE]
        new = np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0))
        first = np.flatnonzero(new)[:batch.num_rows].tolist()
        for a, b in zip(first, [*first[1:], batch.num_rows], strict=True):
            yield tuple(int(k[a]) for k in keys), a, b

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids = batch.column("conv_id").to_pylist()
            rows = [(*node, ids[a], b - a, ",".join(map(str, ids[a:b]))) for node, a, b in runs(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=[*_NODE, "conv_id", "n", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, total, state = None, 0, hashlib.sha256()
        for batch in filter(len, batches):
            done = []
            for key, a, b in runs(batch):
                if key != node:
                    if node:
                        done.append((*node, total, state.hexdigest()))
                    node, total, state = key, 0, hashlib.sha256()
                for n, ids in zip(batch.column("n")[a:b].to_pylist(), batch.column("ids")[a:b], strict=True):
                    state.update((b"," if total else b"") + ids.as_py().encode())
                    total += n
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=[*_NODE, "n_ends", "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, total, state.hexdigest())], names=[*_NODE, "n_ends", "ends_sha256"])
    key = "depth long, name long, check long"
    texts = (ends.select(*_NODE, "conv_id").repartitionByRange(*_NODE, "conv_id").sortWithinPartitions(*_NODE, "conv_id")
             .mapInArrow(join, f"{key}, conv_id long, n long, ids string"))
    return (texts.repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id").select(*_NODE, "n", "ids")
            .mapInArrow(digest, f"{key}, n_ends long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of conversations, one row per distinct prefix, the empty one included.

    ``turns`` comes as from ``number_turns``, with positions from 1 without gaps. ``conversations``
    may list more ``conv_id`` values, each once, for conversations without turns. Returns per node:

    - ``conv_id``: the smallest conversation that starts with the prefix; ``depth``: its turns
    - ``parent_conv_id``: that of the prefix one turn shorter (null for the empty one)
    - ``n_convs``: how many conversations start with it; ``n_children``: prefixes one turn longer
    - ``n_leaves``: prefixes that start with it (itself included) and that none goes beyond
    - ``saved_tokens``: bytes of text below it, itself included, that are stored once instead of
      once per conversation
    - ``ends_sha256``: of the ids of conversations that end here, ascending and joined by commas

    No conversations give no rows.
    """
    work = fresh_dir(turns.sparkSession, "trie")
    if conversations is None:
        conversations = turns.select("conv_id").distinct()
    deepest = turns.agg(F.max("position")).first()[0] or 0
    hashed = turns.select("conv_id", (F.col("position") - 1).alias("place"), F.col("name").alias("x"), F.col("check").alias("y"),
                          F.col("n_bytes").alias("rest"))
    none = F.lit(0).cast("long")
    prefixes = _stored(
        _along(hashed, deepest, _name_prefixes, -1, lambda before, own: F.xxhash64(before, own))
        .select("conv_id", (F.col("place") + 1).alias("depth"), F.col("x").alias("name"), F.col("y").alias("check"), F.col("rest").alias("n_bytes"))
        .unionByName(conversations.select("conv_id", *(none.alias(c) for c in (*_NODE, "n_bytes")))), f"{work}/prefixes")

    ends = _end_digests(prefixes.groupBy("conv_id").agg(F.max(F.struct(*_NODE)).alias("end")).select("conv_id", "end.*"))
    nodes = prefixes.groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"))
    nodes = nodes.join(ends, _NODE, "left").select(
        "conv_id", F.col("depth").alias("place"), (F.col("n_convs") == F.coalesce("n_ends", none)).cast("long").alias("x"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("y"),
        F.struct("name", "check", "n_convs", F.coalesce("ends_sha256", F.lit(_EMPTY)).alias("ends_sha256")).alias("rest"))
    paths = _stored(
        _along(nodes, deepest, _graft_totals, 1, lambda below, own: below + own)
        .select("conv_id", F.col("place").alias("depth"), F.col("x").alias("leaves"), F.col("y").alias("saved"), "rest.*"), f"{work}/paths")

    tops = paths.groupBy("conv_id").agg(F.min(F.struct("depth", "leaves", "saved")).alias("top"), F.max("depth").alias("bottom"))
    above = prefixes.join(tops, "conv_id").where(F.col("depth") < F.col("top.depth"))
    branches = F.col("depth") == F.col("top.depth") - 1
    grafted = above.groupBy(*_NODE).agg(F.sum("top.leaves").alias("more_leaves"), F.sum("top.saved").alias("more_saved"),
                                        F.count_if(branches).alias("branches"))
    parents = (above.where(branches).select(F.col("conv_id").alias("child"), *_NODE)
               .join(paths.select(*_NODE, F.col("conv_id").alias("parent")), _NODE)
               .select(F.col("child").alias("conv_id"), (F.col("depth") + 1).alias("depth"), "parent"))
    return (paths.join(tops, "conv_id").join(grafted, _NODE, "left").join(parents, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", F.when(F.col("depth") > F.col("top.depth"), F.col("conv_id")).otherwise(F.col("parent")).alias("parent_conv_id"),
        "n_convs", (F.coalesce("branches", none) + (F.col("depth") < F.col("bottom")).cast("long")).alias("n_children"),
        (F.col("leaves") + F.coalesce("more_leaves", none)).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", none)).alias("saved_tokens"), "ends_sha256"))
