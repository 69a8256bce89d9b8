"""Pipeline stages on documents whose ids repeat or are missing."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"
CLASHING = "doc_id long, text string, row_key string, row string"


def _text(name: str) -> str:
    return " ".join(f"{name}{n}" for n in range(10))


def test_repeated_and_unnamed_rows_leave_one_per_group(spark):
    rows = [(1, _text("a"), "s"), (1, _text("a"), "s"), (1, _text("b"), "s"), (None, _text("b"), "s"), (None, _text("c"), "s")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(map(str, (tuple(r) for r in kept.collect()))) == sorted(map(str, [rows[0], rows[2], rows[4]]))


def test_repeated_and_unnamed_rows_are_mixed_by_their_own_passes(spark):
    rows = [(7, _text("a"), "s"), (7, _text("b"), "s"), (None, _text("c"), "s"), (None, _text("d"), "s")]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), "")
    times = Counter(tuple(r) for r in mixed.collect())
    assert set(times) == set(rows) and sorted(times.values()) == [1, 1, 2, 2]


def test_columns_named_like_the_stages_own_stay_as_they_are(spark):
    rows = [(1, _text("a"), "k1", "r1"), (2, _text("b"), "k2", "r2")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, CLASHING), "")
    assert sorted(map(tuple, kept.collect())) == rows and kept.columns == ["doc_id", "text", "row_key", "row"]
