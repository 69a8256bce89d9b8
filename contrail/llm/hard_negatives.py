"""Hard negatives for contrastive training, searched with segment summaries.

For each anchor row the nearest rows of its own label are its positives. Hard negatives are the
nearest rows of other labels whose score lies within a band below a positive's score.

Every vector is stored with the mean and the deviation of its segments, for few long segments and
for more shorter ones. The product of two vectors lies within the products of their segments'
means, plus or minus the products of the deviations. Pairs that these bounds rule out go; the rest
is bounded again by shorter segments, and only what remains is scored exactly. The best scores
found so far raise the bar as a task goes on.

All anchors meet all rows, in tiles: one task holds some of the anchors and reads its share of the
rows in batches. It passes on no more than the best few rows per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import fresh_dir

SCALE = 256
SEGMENTS = (4, 16)
TILE_NUMBERS = 1 << 19  # components of the anchors that one task holds
SHARE_ROWS = 8192
MOST_SHARES = 64  # tasks per group of anchors; more rows make longer tasks instead
_PAIRS = 1 << 21  # scored at a time
_FOUND = "anchor long, band int, vec_id long, score long"


def _summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, times the root of its length."""
    parts = vectors.reshape(len(vectors), segments, -1)
    root = np.sqrt(parts.shape[2])
    return parts.mean(axis=2) * root, parts.std(axis=2) * root


def _stored_vectors(embeddings: DataFrame, anchor: Column, scale: int, size: int) -> DataFrame:
    """Usable rows with their whole-number vectors and, as single-precision numbers, their summaries."""
    width = -(-size // max(SEGMENTS)) * max(SEGMENTS)  # filled up with zeros, which change no product

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            vectors = np.zeros((len(lists), width))
            vectors[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
            summaries = np.hstack([s for n in SEGMENTS for s in _summaries(vectors, n)]).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("vec_id", "label", "anchor")),
                 *(pa.array([row.tobytes() for row in rows], pa.binary()) for rows in (vectors, summaries))],
                names=["vec_id", "label", "anchor", "vector", "summary"])
    components = F.col("embedding").cast("array<double>")
    finite = ~F.exists(components, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & components.isNotNull() & finite)
    return (usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64("label").alias("label"),
                          F.coalesce(anchor, F.lit(False)).alias("anchor"),
                          F.transform(components, lambda x: F.floor(x * scale).cast("double")).alias("vector"))
            .mapInArrow(store, "vec_id long, label long, anchor boolean, vector binary, summary binary")
            .withColumn("key", F.monotonically_increasing_id()))


class TileSearch:
    """The best rows for some anchors, each with one or more bands of allowed scores."""

    def __init__(self, anchors: list[pa.RecordBatch], same_label: bool, most: int):
        table = pa.Table.from_batches(anchors)
        self._keys, self._ids, self._labels = (table.column(c).to_numpy() for c in ("key", "vec_id", "label"))
        self._levels = _levels(table)
        bands = table.column("bands").combine_chunks()
        self._bands = len(bands) and int(bands.value_lengths().to_numpy().max())
        self._low = np.full((len(table), self._bands), np.inf)  # a missing band allows nothing
        self._high = np.full((len(table), self._bands), -np.inf)
        given = np.arange(self._bands) < bands.value_lengths().to_numpy()[:, None]
        self._low[given], self._high[given] = (bands.flatten().field(c).to_numpy() for c in ("low", "high"))
        self._bar = self._low.copy()  # what a row must reach to be among the best
        self._same, self._most = same_label, most
        self._best = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def add(self, rows: pa.RecordBatch) -> None:
        step = max(1, _PAIRS // len(self._keys))
        for at in range(0, rows.num_rows, step):
            self._add(rows.slice(at, step))

    def _add(self, rows: pa.RecordBatch) -> None:
        ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
        (vectors, *mine), (others, *theirs) = self._levels, _levels(rows)
        least, most = self._bar.min(axis=1), self._high.max(axis=1)
        slack = 0.5 + 1e-6 * np.linalg.norm(vectors, axis=1).max() * np.linalg.norm(others, axis=1).max()
        left = ((self._labels[:, None] == labels) == self._same) & (self._ids[:, None] != ids)
        middle, spread = (a @ b.T for a, b in zip(mine[0], theirs[0], strict=True))
        left &= (middle + spread + slack >= least[:, None]) & (middle - spread - slack <= most[:, None])
        anchor, row = np.nonzero(left)
        if 8 * len(anchor) > left.size:  # one product of matrices is cheaper than bounding most pairs again
            score = (vectors @ others.T)[anchor, row]
        else:
            for a, b in zip(mine[1:], theirs[1:], strict=True):
                middle, spread = (np.einsum("ij,ij->i", x[anchor], y[row]) for x, y in zip(a, b, strict=True))
                near = (middle + spread + slack >= least[anchor]) & (middle - spread - slack <= most[anchor])
                anchor, row = anchor[near], row[near]
            score = np.einsum("ij,ij->i", vectors[anchor], others[row])
        found = [self._best]
        for band in range(self._bands):
            fits = (score >= self._bar[anchor, band]) & (score <= self._high[anchor, band])
            found.append((anchor[fits] * self._bands + band, score[fits], ids[row[fits]]))
        place, score, vec_id = map(np.concatenate, zip(*found, strict=True))
        order = np.lexsort((vec_id, -score, place))
        place, score, vec_id = place[order], score[order], vec_id[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        last = rank == self._most - 1
        self._bar.reshape(-1)[place[last]] = score[last]
        self._best = tuple(x[rank < self._most] for x in (place, score, vec_id))

    def result(self) -> pa.RecordBatch:
        place, score, vec_id = self._best
        anchor, band = np.divmod(place, max(1, self._bands))
        return pa.RecordBatch.from_arrays([pa.array(self._keys[anchor]), pa.array(band, pa.int32()), pa.array(vec_id),
                                           pa.array(score.astype(np.int64))], names=["anchor", "band", "vec_id", "score"])


def _levels(rows: pa.RecordBatch | pa.Table) -> list:
    """The vectors, then means and deviations of their segments, from the longest segments on."""
    vectors, summaries = (np.frombuffer(b"".join(rows.column(c).to_pylist()), kind).reshape(rows.num_rows, -1)
                          for c, kind in (("vector", np.float64), ("summary", np.float32)))
    cuts = np.cumsum(np.repeat(SEGMENTS, 2))[:-1]
    parts = np.split(summaries, cuts, axis=1)
    return [vectors, *zip(parts[::2], parts[1::2], strict=True)]


def _best_rows(rows: DataFrame, anchors: DataFrame, groups: int, shares: int, same_label: bool, most: int) -> DataFrame:
    """The ``most`` best rows for each anchor and band: ``anchor`` (its key), ``band``, ``vec_id``, ``score``, ``rank``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held, tiled = None, [], None
        for batch in batches:
            marks = 2 * batch.column("tile").to_numpy().astype(np.int64) + batch.column("bands").is_null().to_numpy(zero_copy_only=False)
            for part in np.split(np.arange(len(marks)), np.flatnonzero(np.diff(marks)) + 1) if len(marks) else ():
                some, (number, is_row) = batch.slice(part[0], len(part)), divmod(int(marks[part[0]]), 2)
                if number != tile:
                    if tiled:
                        yield tiled.result()
                    tile, held, tiled = number, [], None
                if not is_row:
                    held.append(some)
                elif held:
                    tiled = tiled or TileSearch(held, same_label, most)
                    tiled.add(some)
        if tiled:
            yield tiled.result()

    group, share = (F.pmod(F.xxhash64("key"), F.lit(n)).cast("int") for n in (groups, shares))
    tiles = (anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), group.alias("group"), "key", "vec_id", "label", "vector", "summary", "bands")
             .unionByName(rows.select(share.alias("share"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"),
                                      "key", "vec_id", "label", "vector", "summary"), allowMissingColumns=True)
             .select((F.col("group") * shares + F.col("share")).alias("tile"), "key", "vec_id", "label", "vector", "summary", "bands"))
    found = (tiles.repartitionById(groups * shares, "tile").sortWithinPartitions("tile", F.col("bands").isNull())
             .mapInArrow(search, _FOUND))
    best = Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "vec_id")  # a few rows from each share
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def hard_negatives(embeddings: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
                   percents: tuple[int, int] = (50, 95), scale: int = SCALE) -> DataFrame:
    """Mine hard negatives for the rows that ``anchor`` picks.

    Reads ``vec_id``, ``embedding`` and ``label``. Components become whole numbers, rounded down
    after multiplying by ``scale``; a score is the inner product of these, exact up to 2**53.
    Higher scores come first, ties by smaller vec_id. An anchor's positives are the first other
    rows of its label. For each of them, the first rows of other labels are returned whose score
    is within ``percents`` of the positive's: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null vec_id, label or vector, or with a null or non-finite component, take no part.
    A shorter vector counts as filled up with zeros. Rows that share a vec_id are never each
    other's positives; as anchors, each gets its own rows. No anchors give no rows.
    """
    spark, work = embeddings.sparkSession, fresh_dir(embeddings.sparkSession, "hard-negatives")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")
    size = embeddings.agg(F.max(F.size("embedding"))).first()[0] or 1
    rows = stored(_stored_vectors(embeddings, anchor, scale, max(1, size)), "vectors")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    groups, shares = -(-n_anchors * size // TILE_NUMBERS) or 1, min(-(-n_rows // SHARE_ROWS) or 1, MOST_SHARES)
    chosen = rows.where("anchor")
    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = stored(_best_rows(rows, chosen.withColumn("bands", everything), groups, shares, True, positives), "positives")
    low, high = (F.col("score") * p / 100 for p in percents)  # a whole score is within these if it is within their whole bounds
    found = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", low.alias("low"), high.alias("high")))).alias("bands"))
    banded = chosen.join(found.select(F.col("anchor").alias("key"), F.transform("bands", lambda b: F.struct(
        F.ceil(b["low"]).cast("double").alias("low"), F.floor(b["high"]).cast("double").alias("high"))).alias("bands")), "key")
    hard = _best_rows(rows, banded, groups, shares, False, negatives)
    named = near.join(chosen.select(F.col("key").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor").select(
        "anchor", "anchor_id", (F.col("rank") - 1).alias("band"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return named.join(hard, ["anchor", "band"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
