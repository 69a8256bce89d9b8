"""The prefix trie against one built in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from contrail.llm import prefix_trie as module
from contrail.llm.prefix_trie import number_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, position string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved, rows = {}, {}, set()
    for prefix in sorted(members, key=len, reverse=True):
        below = children[prefix]
        leaves[prefix] = sum(leaves[c] for c in below) or 1
        saved[prefix] = sum(saved[c] for c in below) + (len(members[prefix]) - 1) * (len(prefix[-1][1].encode()) if prefix else 0)
        ends = sorted(c for c in members[prefix] if len(conversations[c]) == len(prefix))
        rows.add((min(members[prefix]), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(members[prefix]), len(below),
                  leaves[prefix], saved[prefix], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("segment", [256, 3])
def test_trie_matches_plain_python(spark, monkeypatch, segment):
    monkeypatch.setattr(module, "SEGMENT_TURNS", segment)
    random = np.random.default_rng(9)
    rows = []
    for conv_id in random.permutation(120).tolist():  # made-up turns; few kinds, so many prefixes are shared
        for turn in range(int(random.integers(0, 30 if conv_id % 9 == 0 else 6))):
            kind = int(random.integers(0, 2)) if turn < 6 else 0
            text = [None, "", "é" * 3, "hello"][kind + turn % 3]
            rows.append((conv_id, None if turn == 0 else turn // 2 * 2, ["user", None][turn % 2], text, "clash"))
    rows += rows[:5]  # repeated turns
    rows.append((None, 1, "user", "nobody's", "clash"))
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", (r[3] or "").encode())
    conversations = defaultdict(list)
    for r in sorted((r for r in rows if r[0] is not None), key=order):
        conversations[r[0]].append((r[2] or "", r[3] or ""))
    turns = number_turns(spark.createDataFrame(rows, SCHEMA).repartition(4))
    silent = spark.createDataFrame([(c,) for c in {*conversations, -4, 500}], "conv_id long")
    found = prefix_trie(turns, silent).collect()
    assert len(found) == len(set(found)) > 150
    assert set(map(tuple, found)) == plain_trie({**conversations, -4: [], 500: []})


def test_one_long_conversation_is_numbered_across_partitions(spark):
    rows = [(7 if i % 3 else i, i, "user", f"t{i}", "") for i in range(3000)]
    turns = number_turns(spark.createDataFrame(rows, SCHEMA))
    own = turns.where("conv_id = 7").orderBy("position").collect()
    assert [r.position for r in own] == list(range(1, 2001))
    by_text = {r["h"]: r["i"] for r in spark.createDataFrame(rows, SCHEMA).selectExpr("xxhash64(role, text) h", "turn i").collect()}
    assert [by_text[r.name] for r in own] == [i for i in range(3000) if i % 3]


def test_no_turns_give_no_nodes(spark):
    assert prefix_trie(number_turns(spark.createDataFrame([], SCHEMA))).count() == 0
