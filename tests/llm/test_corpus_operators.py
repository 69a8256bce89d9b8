"""Corpus operators that compare or weigh rows against each other, against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from contrail.llm import near_duplicates as near_duplicates_module
from contrail.llm.components import connected_components
from contrail.llm.mixing import mix_sources
from contrail.llm.near_duplicates import near_duplicates
from contrail.llm.neighbor_graph import nearest_vectors


def test_components_of_chain_star_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(1, 5), (5, 1), (5, 6), (7, 7)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {**dict.fromkeys(range(11, 31), 10), 5: 1, 6: 1}


def _shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_match_brute_force(spark):
    random = np.random.default_rng(4)
    texts: list[str | None] = [None, "", " ", "too short", "Too  SHORT", "too short now"]
    for _ in range(12):  # one text and edited copies, which are less alike to one another
        words = [f"w{n}" for n in random.integers(0, 5000, 120)]
        texts.append(" ".join(words))
        for _ in range(int(random.integers(0, 14))):
            copy = list(words)
            for at in random.integers(0, 120, int(random.integers(0, 4))):
                copy[at] = "edited"
            texts.append(" ".join(copy))
    sets = [_shingles(t) for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, component long")
    rows = near_duplicates(documents.repartition(3), percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in range(len(texts))}
    assert near_duplicates(documents.where("false")).count() == 0


def test_near_duplicates_in_a_large_family_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "REGION_TEXTS", 8)
    random = np.random.default_rng(8)
    template = [f"w{n}" for n in range(150)]
    texts = []
    for i in range(250):  # all share the template; every two texts in a row are near copies
        words = list(template)
        for at in random.choice(28, 2, replace=False) * 5 + 5:
            words[at] = f"own{i}"
        copy = list(words)
        for at in random.choice(28, 2, replace=False) * 5 + 7:
            copy[at] = f"edited{i}"
        texts += [" ".join(words), " ".join(copy)]
    order = random.permutation(len(texts))
    sets = [_shingles(texts[i]) for i in order]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    component = list(range(len(sets)))
    for a, b in links:
        low, high = sorted((component[a], component[b]))
        component = [low if c == high else c for c in component]
    assert len(set(component)) > 50
    documents = spark.createDataFrame([(n, texts[i]) for n, i in enumerate(order)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(documents, percent=85).collect()} == dict(enumerate(component))


def test_mix_reaches_targets_and_reruns_agree(spark):
    random = np.random.default_rng(2)
    sources = ["a", "b", "c", "d", None]
    rows = [(i, "word " * int(random.integers(0, 30)) or None, sources[min(int(random.integers(0, 9)), 4)]) for i in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(documents)
    taken = mixed.collect()
    assert sorted(map(str, taken)) == sorted(map(str, mix_sources(documents.repartition(5)).collect()))
    assert all(r.taken <= 2 * r.size for r in taken)
    sizes = {s: sum(r.size for r in taken if r.source == s) for s in sources}
    open_, left, targets = dict(zip(sources, (5, 2, 1, 5, 2), strict=True)), 1.5 * sum(sizes.values()), {}
    while True:
        shares = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        full = [s for s in open_ if shares[s] >= 2 * sizes[s]]
        if not full:
            break
        for s in full:
            targets[s] = 2 * sizes[s]
            left -= targets[s]
            del open_[s]
    targets |= shares
    for source in sources:
        own = [r for r in taken if r.source == source]
        assert abs(own[0].target - targets[source]) < 1e-6
        assert abs(sum(r.taken for r in own) - own[0].target) <= 15


def test_nearest_vectors_match_brute_force(spark):
    random = np.random.default_rng(6)
    vectors = random.normal(size=(150, 8)) * random.uniform(0.5, 2, (150, 1))
    vectors[20:60] = vectors[20]  # more copies of one vector than are asked for
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [None] * 8), (220, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest_vectors(table, F.col("vec_id") % 10 == 0, most=20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert list(found) == list(range(0, 150, 10))
    hits = 0
    for query, rows_ in found.items():
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(150), -scores.round(12))) if i != query][:20]
        hits += len(set(best) & {i for i, _ in rows_})
        assert len(rows_) == 20 and np.allclose([s for _, s in rows_], [scores[i] for i, _ in rows_])
    assert hits >= 0.95 * 20 * len(found)


def test_one_very_long_vector_leaves_the_nearest_of_others_alone(spark):
    random = np.random.default_rng(7)
    vectors = random.normal(size=(300, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[5] *= 3000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, most=20).collect()}
    best = {(q, int(i)) for q in range(0, 300, 20) for i in [i for i in np.argsort(-(vectors @ vectors[q])) if i != q][:20]}
    assert len(found & best) >= 0.95 * len(best)


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    one, two = (" ".join(f"{name}{n}" for n in range(60)) for name in "ab")
    rows = [(None, one), (None, one + " more"), (5, two), (5, one), (3, two + " more"), (None, None), (9, "")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=85).collect()
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(map(str, [
        (None, 56, 5, False), (None, 57, 5, False), (5, 56, 3, False), (5, 56, 5, True), (3, 57, 3, True), (None, 0, None, True), (9, 0, 9, True)]))
