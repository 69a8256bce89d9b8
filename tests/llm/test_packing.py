"""Packing against best-fit decreasing done piece by piece, and against the tokenizers library."""

from __future__ import annotations

import bisect
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from contrail.llm import jobs, packing


def _plain_best_fit(lengths: list[int], capacity: int) -> int:
    rooms: list[int] = []
    opened = 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(rooms, length)
        if at == len(rooms):
            opened += 1
            room = capacity
        else:
            room = rooms.pop(at)
        bisect.insort(rooms, room - length)
    return opened


@pytest.mark.parametrize("seed", range(6))
def test_plan_opens_as_many_sequences_as_piece_by_piece_packing(seed):
    random = np.random.default_rng(seed)
    capacity = int(random.integers(1, 90))
    lengths = np.clip(random.geometric(random.uniform(0.02, 0.5), 3000), 1, capacity).tolist()
    plan = packing.plan_sequences(Counter(lengths), capacity)
    used: dict[int, list[tuple[int, int]]] = defaultdict(list)
    placed = Counter()
    ranks = {(p.length, p.rank): p for p in plan}
    for length, count in Counter(lengths).items():
        for rank in range(count):
            if (length, rank) in ranks:
                p = ranks[length, rank]
            within = rank - p.rank
            used[p.sequence + within // p.each].append((p.offset + within % p.each * length, length))
            placed[length] += 1
    assert placed == Counter(lengths)
    for pieces in used.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(used) == _plain_best_fit(lengths, capacity)


def test_packed_documents_hold_the_ids_of_the_library(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)
    # Texts made up for this test; ids repeat, are missing, and one text needs several sequences.
    texts = [None, "", "one", "two words", "word " * 5000, "a b c " * 300, "x" * 3000] + [f"text {n} " * (n % 40) for n in range(200)]
    rows = [(None if i == 3 else i // 2, t, "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    packed = jobs.pack_sequences(spark, str(tmp_path)).collect()
    library = Tokenizer.from_file(path)
    expected, lengths = Counter(), []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        head = (len(ids) - 1) % packing.CAPACITY + 1
        for piece, end in enumerate(range(head, len(ids) + 1, packing.CAPACITY)):
            start = 0 if piece == 0 else end - packing.CAPACITY
            expected[doc_id, piece, start, end - start, zlib.crc32(np.array(ids[start:end], "<u4").tobytes())] += 1
            lengths.append(end - start)
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == expected
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    assert all(sorted(s)[0][0] == 0 and all(a[0] + a[1] == b[0] for a, b in zip(sorted(s), sorted(s)[1:])) for s in sequences.values())
    assert max(sum(n for _, n in s) for s in sequences.values()) <= packing.CAPACITY
    assert len(sequences) == _plain_best_fit(lengths, packing.CAPACITY)


def test_no_documents_give_no_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def test_pieces_are_stored_as_bytes_and_returned_as_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)
    packed = packing.pack_documents(spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string"), path)
    leaves = packed._jdf.queryExecution().optimizedPlan().collectLeaves()
    assert all("ARRAY" not in leaves.apply(i).schema().toDDL() for i in range(leaves.size()))
    assert {r.doc_id: r.ids for r in packed.collect()} == {
        1: Tokenizer.from_file(path).encode("one two", add_special_tokens=False).ids + [0], 2: [0]}
