"""Packing documents into token sequences of one capacity by best-fit decreasing.

The longest piece comes first, and each goes into the open sequence with the least room that still
takes it; a segment tree over the room left finds that sequence in logarithmic time. Only lengths
decide where pieces go, and there are no more lengths than the capacity. So Spark counts the pieces
of each length, the plan is made once for these few counts, with equal pieces placed together, and
every piece looks up its place by its length and its number among pieces of that length. The plan
is that of all pieces of the corpus, and its size doesn't grow with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from contrail.llm.token_files import END_ID, id_type, library_encoder
from contrail.session import fresh_dir

CAPACITY = 2048
_PIECES = "doc_id long, piece int, start long, length int, place long, packed binary"
_RANK_BITS = 48  # a length and a piece's number among its equals make one sortable number


class Placement(NamedTuple):
    """Pieces of one length, from number ``rank`` on: ``each`` of them per sequence, from ``sequence`` on."""

    length: int
    rank: int
    each: int
    sequence: int
    offset: int


class OpenSequences:
    """Runs of open sequences by the room they have left, with a segment tree over the rooms."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._used = [False] * (2 * self._leaves)
        self._runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        node = room + self._leaves
        self._used[node] = bool(self._runs[room])
        while node > 1:
            node >>= 1
            self._used[node] = self._used[2 * node] or self._used[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        """``count`` sequences from ``first`` on have ``room`` left."""
        if count and room:
            self._runs[room].append((first, count))
            self._mark(room)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Take out the run (room, first, count) with the least room of at least ``length``."""
        node = length + self._leaves
        while not self._used[node]:
            while node & 1:  # a right child has no neighbour below the same parent
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._used[2 * node] else 2 * node + 1
        room = node - self._leaves
        first, count = self._runs[room].pop()
        self._mark(room)
        return room, first, count


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Best-fit decreasing for ``counts`` pieces of each length (1 to ``capacity``).

    A sequence that is the tightest for a piece stays so for its equals until they no longer fit,
    so whole runs of alike sequences are filled at once. Each length splits one run at most.
    """
    open_, opened, plan = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            run = open_.take_tightest(length)
            if run is None:
                run = capacity, opened, -(-left // (capacity // length))
                opened += run[2]
            room, first, count = run
            each = room // length
            filled = min(count, left // each)
            for sequences, pieces in ((filled, each), (int(filled < count), min(each, left - filled * each))):
                if sequences and pieces:
                    plan.append(Placement(length, rank, pieces, first, capacity - room))
                    open_.add(room - pieces * length, first, sequences)
                    rank, left = rank + sequences * pieces, left - sequences * pieces
                    first, count = first + sequences, count - sequences
            open_.add(room, first, count)
    return plan


def _cut(batches: Iterator[pa.RecordBatch], tokenizer_path: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(capacity + 1, np.int64)  # pieces of each length in this task so far
    for batch in batches:
        for first, ids, offsets in library_encoder(tokenizer_path).encode(batch.column("text")):
            ids = np.insert(ids, offsets[1:], np.uint32(end_id))
            offsets = offsets + np.arange(len(offsets))
            sizes = np.diff(offsets)
            pieces = -(-sizes // capacity)
            document = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            head = (sizes - (pieces - 1) * capacity)[document]
            start = np.where(piece == 0, 0, head + (piece - 1) * capacity)
            length = np.where(piece == 0, head, capacity)
            order, counts = np.argsort(length, kind="stable"), np.bincount(length, minlength=capacity + 1)
            place = np.empty(len(length), np.int64)
            place[order] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts, counts)
            place += seen[length]
            seen += counts
            ids = ids.astype(id_type(tokenizer_path))
            ends = (np.append(offsets[document] + start, len(ids)) * ids.itemsize).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(document), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(sizes)).take(pa.array(document)), pa.array(piece, pa.int32()), pa.array(start),
                 pa.array(length, pa.int32()), pa.array(place), packed], names=["doc_id", "piece", "start", "length", "place", "packed"])


@F.arrow_udf(ArrayType(IntegerType()))
def _unpack(packed: pa.Array, lengths: pa.Array) -> pa.Array:
    """The ids of each piece, stored as bytes: as one value a piece they move and are stored with far less work."""
    ends, raw = np.cumsum([0, *lengths.to_numpy()]), b"".join(packed.to_pylist())
    ids = np.frombuffer(raw, f"u{len(raw) // ends[-1]}") if raw else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))


def _lookup(plan: list[Placement]):
    """A function of a piece's length and number to its sequence and its offset there."""
    length, rank, each, sequence, offset = np.array(sorted(plan), np.int64).reshape(-1, 5).T
    keys = length << _RANK_BITS | rank

    def look_up(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        sizes, numbers = lengths.to_numpy().astype(np.int64), ranks.to_numpy()
        found = np.searchsorted(keys, sizes << _RANK_BITS | numbers, "right") - 1
        within = numbers - rank[found]
        return pa.StructArray.from_arrays([pa.array(sequence[found] + within // each[found]),
                                           pa.array(offset[found] + within % each[found] * sizes)], names=["sequence_id", "offset"])
    return F.arrow_udf(look_up, "sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Encode whole texts, add ``end_id`` to each, and pack them into sequences of ``capacity`` ids.

    Only documents longer than that are cut, into full pieces behind a first one that may be
    shorter. Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of its
    document before it), ``length``, ``ids``, ``sequence_id`` and ``offset`` (its place in the
    sequence; a sequence has no gaps). A null or empty text has one id, the end. Every row is a
    document of its own, whatever its doc_id. No rows give no sequences.

    Encoded pieces are stored in the shared folder first, since their numbers must not change
    when a lost task is run again.
    """
    spark, folder = documents.sparkSession, fresh_dir(documents.sparkSession, "packing")
    (documents.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text")
     .mapInArrow(lambda batches: _cut(batches, tokenizer_path, capacity, end_id), _PIECES)
     .withColumn("task", F.spark_partition_id()).write.parquet(folder))
    pieces, ids = spark.read.parquet(folder), _unpack("packed", "length").alias("ids")
    counts = pieces.groupBy("task", "length").count()
    totals = {r["length"]: r["total"] for r in counts.groupBy("length").agg(F.sum("count").alias("total")).collect()}
    if not totals:
        return pieces.select("doc_id", "piece", "start", "length", ids, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = _lookup(plan_sequences(totals, capacity))("length", F.col("before") + F.col("place"))
    return (pieces.join(before, ["task", "length"]).withColumn("found", place)
            .select("doc_id", "piece", "start", "length", ids, "found.sequence_id", "found.offset"))
