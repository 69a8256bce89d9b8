"""Near-duplicate texts: an LSH forest over MinHash signatures, confirmed on full shingle sets.

Words are runs without ASCII white space, with A-Z lower-cased; a text's set holds its distinct
five-word shingles. The work goes in these steps, all as Spark jobs:

1. One pass over the texts gives each a set size, a fingerprint of the set and a signature of 128
   minimum hashes. Texts with equal sets become one group right there, however large.
2. The signature is read as 16 sorted orders (trees). A region is a run of texts that share the
   first levels of an order; a region with more texts than one task should hold is cut along the
   order, so that its parts share longer prefixes, and cut a second time half a part further on.
3. Within a region the signatures are compared, and each text's likeliest partners are proposed.
   They are confirmed on the full sets, and linked texts join into components.
4. Partners that were not proposed, because a text had likelier ones, are all tried in a second
   pass if the two texts still lie in different components. Partners in one component need no test.
   A region's texts are gathered once for this, so the work moved grows with the texts, not pairs.
5. A region that was cut may have parted a text from its copies. Its texts are dealt to blocks, and
   every block is compared with every other one, except where both hold one and the same component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.llm.text_arrays import LOWER, mix64, span_hashes, text_chunks, word_spans
from contrail.session import fresh_dir

SHINGLE_WORDS = 5
TREES, LEVELS = 16, 8  # each level is a minimum hash of two bytes
HASHES = TREES * LEVELS
REGION_LEVELS = 4
REGION_TEXTS = 2048  # compared within one task; larger regions are cut along their order
TEXT_SHINGLES = 1024  # a longer text counts as several towards that limit
FIRST_PARTNERS = 3  # tried per text in the first pass; the second pass tries all others
MANY_PARTNERS = 32  # likely ones per text, from which on a part's sets are compared all at once

_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BLOCK = 2048
_MEMBER = ["doc_id", "component", "signature", "block"]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than ``size`` has its whole sequence as one shingle; without words
    the set is empty.
    """
    data = LOWER[data]
    starts, ends, counts = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    rolled = words[:max(len(words) - size + 1, 0)].copy()
    for step in range(1, size):
        rolled = rolled * _STEP + words[step:step + len(rolled)]
    rolled = mix64(rolled)
    first = 0
    for count in counts.tolist():
        if count >= size:
            yield np.unique(rolled[first:first + count - size + 1])
        elif count:
            whole = np.uint64(count)
            for word in words[first:first + count]:
                whole = np.uint64((int(whole) * int(_STEP) + int(word)) & 0xFFFFFFFFFFFFFFFF)
            yield mix64(np.array([whole], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
        first += count


def signature(shingles: np.ndarray) -> np.ndarray:
    """128 minimum hashes of a non-empty set, two bytes each, big-endian so that bytes sort."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), _BLOCK):
        hashed = values[None, at:at + _BLOCK] * _FACTORS[:, None] + _SHIFTS[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(">u2")


def _sketch_batches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for _, data, offsets in text_chunks(batch.column("text")):
                for shingles in shingle_sets(data, offsets, size):
                    sizes.append(len(shingles))
                    if len(shingles):
                        sums = (int(shingles.sum()), int(mix64(shingles ^ _STEP).sum()))
                        keys.append(b"".join(x.to_bytes(8, "big") for x in sums))
                        signatures.append(signature(shingles).tobytes())
                    else:
                        keys.append(None)
                        signatures.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(signatures, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "signature"])
    return sketch


def _agreements(signatures: np.ndarray) -> np.ndarray:
    """How many minimum hashes each pair of rows shares."""
    if len(signatures) <= 32:
        return (signatures[:, None, :] == signatures[None, :, :]).sum(axis=2, dtype=np.uint8)
    total = np.zeros((len(signatures), len(signatures)), np.uint8)
    for column in np.ascontiguousarray(signatures.T):
        total += column[:, None] == column[None, :]
    return total


def _propose_batches(least_agreement: int):
    """Each text's likeliest partners in one region part, as pairs with the smaller doc_id first."""
    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for members in batch.column("members"):
                rows = members.values
                ids = rows.field("doc_id").to_numpy()
                together = np.frombuffer(b"".join(rows.field("signature").to_pylist()), np.uint16)
                agree = _agreements(together.reshape(len(ids), HASHES)).astype(np.int16)
                np.fill_diagonal(agree, 0)
                best = np.argsort(-agree, axis=1, kind="stable")[:, :FIRST_PARTNERS]
                a, place = np.nonzero(np.take_along_axis(agree, best, 1) >= least_agreement)
                b = best[a, place]
                found.append(np.stack([np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b])]))
            pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])
    return propose


def _confirm_batches(size: int, percent: int):
    """Keep pairs with 100 * intersection >= percent * union on the full shingle sets."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for column in ("text_a", "text_b"):
                sets.append(s for _, data, offsets in text_chunks(batch.column(column))
                            for s in shingle_sets(data, offsets, size))
            keep = []
            for left, right in zip(*sets, strict=True):
                shared = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return confirm


def _open_pairs(members: pa.StructArray, tree: int, least_agreement: int) -> np.ndarray:
    """Which two members may be linked, lie in different components and are not compared elsewhere.

    Of two blocks only pairs across them count. Texts that share a region of a tree before ``tree``
    are compared there.
    """
    groups, blocks = members.field("component").to_numpy(), members.field("block").to_numpy()
    together = np.frombuffer(b"".join(members.field("signature").to_pylist()), np.uint16).reshape(-1, HASHES)
    likely = (_agreements(together) >= least_agreement) & (groups[:, None] != groups[None, :])
    if (blocks != blocks[0]).any():
        likely &= blocks[:, None] != blocks[None, :]
    for earlier in range(tree):
        prefix = together[:, earlier * LEVELS:earlier * LEVELS + REGION_LEVELS]
        _, prefix = np.unique(prefix, axis=0, return_inverse=True)
        likely &= prefix[:, None] != prefix[None, :]
    return likely


def _open_members(least_agreement: int):
    """The members of each region part that may be linked to a text of another component there."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for region, tree, members in zip(batch.column("region"), batch.column("tree"), batch.column("members"), strict=True):
                rows = members.values
                chosen = pa.array(np.flatnonzero(_open_pairs(rows, tree.as_py(), least_agreement).any(axis=1)))
                if len(chosen):
                    rows = rows.take(chosen)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([region.as_py()] * len(chosen)), pa.array([tree.as_py()] * len(chosen), pa.int32()),
                         *(rows.field(name) for name in _MEMBER)], names=["region", "tree", *_MEMBER])
    return find


def _shared_counts(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """How many shingles each two sets share, by products of tables of who holds which shingle."""
    _, place, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = holders > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[several[place]]
    place = (np.cumsum(several) - 1)[place[several[place]]]
    order = np.argsort(place, kind="stable")
    rows, place = rows[order], place[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(several.sum()), _BLOCK):
        own = slice(*np.searchsorted(place, [first, first + _BLOCK]))
        table = np.zeros((len(sets), _BLOCK), np.float32)
        table[rows[own], place[own] - first] = 1
        total += table @ table.T
    return total.astype(np.int64)


def _link_members(least_agreement: int, size: int, percent: int):
    """Links between the components of one region part, found on the full shingle sets.

    Components that got linked here count as one from then on, so their other pairs need no test.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for tree, members in zip(batch.column("tree"), batch.column("members"), strict=True):
                rows = members.values
                ids, groups = rows.field("doc_id").to_numpy(), rows.field("component").to_numpy().copy()
                likely = _open_pairs(rows, tree.as_py(), least_agreement)
                sets = [s for _, data, offsets in text_chunks(rows.field("text")) for s in shingle_sets(data, offsets, size)]
                sizes = np.array([len(s) for s in sets])
                # Where many texts are alike they hold few different shingles, and a product is faster.
                counts = _shared_counts(sets, sizes) if likely.sum() > MANY_PARTNERS * len(ids) else None
                for a in range(len(ids)):
                    others = np.flatnonzero(likely[a, a + 1:] & (groups[a + 1:] != groups[a])) + a + 1
                    if not len(others):
                        continue
                    if counts is None:
                        joined = np.concatenate([sets[b] for b in others])
                        place = np.minimum(np.searchsorted(sets[a], joined), len(sets[a]) - 1)
                        ends = np.cumsum(sizes[others])
                        shared = np.diff(np.concatenate([[0], np.cumsum(sets[a][place] == joined)])[np.concatenate([[0], ends])])
                    else:
                        shared = counts[a, others]
                    for b in others[100 * shared >= percent * (sizes[a] + sizes[others] - shared)]:
                        if groups[b] != groups[a]:
                            links.append((int(ids[a]), int(ids[b])))
                            groups[groups == groups[b]] = groups[a]
            pairs = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])
    return link


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each text's ``component``, which is its own doc_id if it has no link."""
    return (rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id")))


def _block_pairs(regions: DataFrame, components: DataFrame, block_texts: int) -> DataFrame:
    """Deal the texts of each region to blocks, and give every two blocks a ``part`` of their own.

    A component that fills a block has blocks to itself, which are not paired with one another.
    The others stay whole and share blocks.
    """
    region = ["tree", "prefix"]
    members = _with_components(regions.select("doc_id", "weight", *region).distinct(), components)
    sizes = members.groupBy(*region, "component").agg(F.sum("weight").alias("size"))
    sizes = sizes.withColumn("alone", F.when(F.col("size") >= block_texts, F.col("component")))
    shared = sizes.groupBy(*region).agg(F.sum(F.when(F.col("alone").isNull(), F.col("size"))).alias("shared"), F.count("*").alias("n"))
    dealt = sizes.join(shared.where("n > 1"), region).select(
        *region, "component", "alone", F.ceil(F.when(F.col("alone").isNull(), F.col("shared")).otherwise(F.col("size")) / block_texts).alias("blocks"))
    number = F.pmod(F.xxhash64(F.when(F.col("alone").isNull(), F.col("component")).otherwise(F.col("doc_id"))), F.col("blocks"))
    members = members.join(dealt, [*region, "component"]).select(
        "doc_id", *region, "component", "alone", F.xxhash64("alone", number).alias("block"))
    blocks = members.groupBy(*region, "block").agg(F.min("alone").alias("alone"))
    pairs = blocks.join(blocks.select(*region, F.col("block").alias("other"), F.col("alone").alias("other_alone")), region)
    pairs = pairs.where("block <= other and not coalesce(alone = other_alone, false)").select(
        *region, F.explode(F.array_distinct(F.array("block", "other"))).alias("block"), F.xxhash64("block", "other").alias("part"))
    return members.drop("alone").join(pairs, [*region, "block"])


def near_duplicates(documents: DataFrame, percent: int = 80,
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group texts whose shingle sets are at least ``percent`` per cent alike.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are not read. Returns one row
    per input row: ``doc_id``, ``n_shingles`` (set size), ``component_id`` (the smallest doc_id it
    reaches over links, itself included) and ``kept`` (true for that smallest one). Null, empty and
    blank texts have an empty set and stay alone. If a doc_id repeats or is null, its rows are
    grouped by their own texts, one row of each group is kept, and a group without any doc_id has a
    null ``component_id``. An empty table gives an empty result.
    """
    ids = documents.groupBy(F.col("doc_id").cast("long").alias("doc_id")).count()
    if ids.where("doc_id is null or count > 1").isEmpty():
        return _group_texts(documents, percent, shingle_words)
    stored = fresh_dir(documents.sparkSession, "keyed-texts")
    (documents.select(F.monotonically_increasing_id().alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
     .write.parquet(stored))
    rows = documents.sparkSession.read.parquet(stored)
    groups = _group_texts(rows.select(F.col("row_key").alias("doc_id"), "text"), percent, shingle_words)
    found = (groups.select(F.col("doc_id").alias("row_key"), "n_shingles", F.col("component_id").alias("group"))
             .join(rows.select("row_key", "doc_id"), "row_key"))
    least = found.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("least"))
    return found.join(least, "group").select("doc_id", "n_shingles", F.col("least.doc_id").alias("component_id"),
                                             (F.col("row_key") == F.col("least.row_key")).alias("kept"))


def _group_texts(documents: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """The groups of texts with unique doc_ids."""
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.col("text").cast("string").alias("text"))
    work = fresh_dir(spark, "near-duplicates")
    (texts.mapInArrow(_sketch_batches(shingle_words),
                      "doc_id long, n_shingles long, set_key binary, signature binary")
     .write.parquet(f"{work}/sketches"))
    sketches = spark.read.parquet(f"{work}/sketches")
    equal = sketches.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    first = sketches.join(equal.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    weight = F.greatest(F.lit(1.0), F.col("n_shingles") / TEXT_SHINGLES).alias("weight")
    order = (first.select("doc_id", "signature", weight, F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
             .withColumn("label", F.col("signature").substr(F.col("tree") * (2 * LEVELS) + 1, F.lit(2 * LEVELS)))
             .select("doc_id", "weight", "tree", "label", F.expr(f"substring(label, 1, {2 * REGION_LEVELS})").alias("prefix")))
    region = Window.partitionBy("tree", "prefix")
    place = F.sum("weight").over(region.orderBy("label", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    (order.withColumn("texts", F.count("*").over(region)).where("texts > 1")
     .withColumn("place", place)
     .withColumn("cut", F.sum("weight").over(region) > REGION_TEXTS)
     .withColumn("part", F.explode(F.when(F.col("cut"), F.array(
         F.floor(F.col("place") / REGION_TEXTS) * 2,
         F.floor((F.col("place") + REGION_TEXTS // 2) / REGION_TEXTS) * 2 + 1))
         .otherwise(F.array(F.lit(0).cast("long")))))
     .select("doc_id", "weight", "tree", "prefix", "part", "cut").write.parquet(f"{work}/regions"))
    regions = spark.read.parquet(f"{work}/regions")
    signatures = first.select("doc_id", "signature")

    def least_agreement() -> int:
        share = percent / 100  # four standard deviations below the expected agreement
        return max(1, int(HASHES * share - 4.2 * (HASHES * share * (1 - share)) ** 0.5))

    def parts(members: DataFrame) -> DataFrame:
        return members.join(signatures, "doc_id").groupBy(F.xxhash64("tree", "prefix", "part").alias("region")).agg(
            F.min("compared_before").alias("tree"), F.collect_list(F.struct(*_MEMBER)).alias("members"),
            F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")

    def link(members: DataFrame, name: str) -> DataFrame:
        open_members = parts(members).select("region", "tree", "members").mapInArrow(
            _open_members(least_agreement()), "region long, tree int, doc_id long, component long, signature binary, block long")
        (open_members.join(texts, "doc_id").groupBy("region", "tree")
         .agg(F.collect_list(F.struct(*_MEMBER, "text")).alias("members")).select("tree", "members")
         .mapInArrow(_link_members(least_agreement(), shingle_words, percent), "a long, b long").write.parquet(f"{work}/{name}"))
        return spark.read.parquet(f"{work}/{name}")

    def confirm(pairs: DataFrame, name: str) -> DataFrame:
        left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
        right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
        (pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
         .mapInArrow(_confirm_batches(shingle_words, percent), "a long, b long")
         .write.parquet(f"{work}/{name}"))
        return spark.read.parquet(f"{work}/{name}")

    whole = regions.withColumn("block", F.lit(0).cast("long")).withColumn("compared_before", F.lit(0))
    proposed = parts(whole.withColumn("component", F.col("doc_id"))).select("members").mapInArrow(
        _propose_batches(least_agreement()), "a long, b long")
    links = confirm(proposed.distinct(), "links-0")
    links = links.unionByName(link(_with_components(whole, connected_components(links)), "links-1"))
    components = connected_components(links)
    cut = regions.where("cut")
    if not cut.isEmpty():
        pairs = _block_pairs(cut, components, REGION_TEXTS // 2).withColumn("compared_before", F.col("tree"))
        components = connected_components(links.unionByName(link(pairs, "links-2")))

    found = (sketches.join(equal, "set_key", "left")
             .join(components.withColumnRenamed("node", "first"), "first", "left")
             .withColumn("component_id", F.coalesce("component", "first", "doc_id")))
    return found.select("doc_id", "n_shingles", "component_id",
                        (F.col("doc_id") == F.col("component_id")).alias("kept"))
