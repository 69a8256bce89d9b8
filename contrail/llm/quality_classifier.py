"""Quality classifier: a regularised quadratic discriminant over statistics of whole texts.

Each text becomes a short vector of transformed statistics. Every class has a mean and a covariance
that is shrunk towards the pooled one and its diagonal; a text's score is the difference of the two
Mahalanobis log densities, turned into a probability. Means and covariances come from sums over all
labelled rows, which Spark adds up; the driver only sees the sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.text_arrays import span_hashes, text_chunks, word_spans
from contrail.session import fresh_dir

POOLED_SHARE, DIAGONAL_SHARE = 0.1, 0.05
TEMPERATURE = 0.5  # statistics of one text are not independent, so densities overstate the odds

_BYTE = np.arange(256)
_CLASSES = [
    np.isin(_BYTE, np.frombuffer(b"#*$%&|<>", np.uint8)),  # symbols
    (_BYTE >= 65) & (_BYTE <= 90),  # capitals
    np.isin(_BYTE, np.frombuffer(b"!?;:\"'()[]{}=+_/\\~^@", np.uint8)),  # rare punctuation
    (_BYTE >= 48) & (_BYTE <= 57),  # digits
    np.isin(_BYTE, np.frombuffer(b".,", np.uint8)),
]
N_STATISTICS = 4 + len(_CLASSES)


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text: size, word length, variety, immediate repeats, byte classes."""
    rows = []
    for _, data, offsets in text_chunks(column):
        starts, ends, counts = word_spans(data, offsets)
        hashes = span_hashes(data, starts, ends)
        firsts = np.concatenate([[0], np.cumsum(counts)])
        text = np.repeat(np.arange(len(counts)), counts)
        order = np.lexsort((hashes, text))
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
        twin = np.zeros(len(hashes), bool)
        twin[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])

        def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])
        n = np.maximum(counts, 1)
        size = np.maximum(np.diff(offsets), 1)
        variety = per_text(new, firsts) / n
        rows.append(np.stack([
            np.log1p(counts), np.log1p(per_text(ends - starts, firsts) / n), np.log(variety + 0.01),
            np.sqrt(per_text(twin, firsts) / n),
            *(np.sqrt(per_text(kind[data], offsets) / size) for kind in _CLASSES)], axis=1))
    return np.concatenate(rows) if rows else np.zeros((0, N_STATISTICS))


def _statistics(documents: DataFrame, path: str) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_statistics(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * N_STATISTICS, pa.int32()), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "statistics"])
    (documents.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text")
     .mapInArrow(measure, "doc_id long, statistics array<double>").write.parquet(path))
    return documents.sparkSession.read.parquet(path)


def fit_discriminant(labelled: DataFrame) -> list[tuple[np.ndarray, np.ndarray, float]] | None:
    """Mean, Cholesky factor of the inverse covariance and log weight of classes 0 and 1.

    ``labelled`` has ``statistics`` and ``label``. Returns None unless both classes occur.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, N_STATISTICS + 1, N_STATISTICS + 1))
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy().reshape(-1, N_STATISTICS)
            values = np.hstack([np.ones((len(values), 1)), values])
            labels = batch.column("label").to_numpy()
            for label in (0, 1):
                own = values[labels == label]
                sums[label] += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array([0, 1]), pa.array(sums.reshape(2, -1).tolist())], names=["label", "sums"])
    rows = (labelled.selectExpr("cast(label as bigint) label", "statistics").where("label in (0, 1)")
            .mapInArrow(add, "label long, sums array<double>")
            .select("label", F.posexplode("sums").alias("place", "value"))
            .groupBy("label", "place").agg(F.sum("value").alias("value")).collect())  # 2 * 100 sums
    sums = np.zeros((2, (N_STATISTICS + 1) ** 2))
    for row in rows:
        sums[row.label, row.place] = row.value
    sums = sums.reshape(2, N_STATISTICS + 1, N_STATISTICS + 1)
    counts = sums[:, 0, 0]
    if counts.min() < 2:
        return None
    means = sums[:, 0, 1:] / counts[:, None]
    own = [sums[c, 1:, 1:] / counts[c] - np.outer(means[c], means[c]) for c in (0, 1)]
    pooled = (counts[0] * own[0] + counts[1] * own[1]) / counts.sum()
    classes = []
    for c in (0, 1):
        covariance = (1 - POOLED_SHARE - DIAGONAL_SHARE) * own[c] + POOLED_SHARE * pooled
        covariance += DIAGONAL_SHARE * np.diag(np.diag(pooled)) + 1e-6 * np.eye(N_STATISTICS)
        factor = np.linalg.inv(np.linalg.cholesky(covariance))
        classes.append((means[c], factor, float(np.log(counts[c] / counts.sum()) + np.log(np.diag(factor)).sum())))
    return classes


def discriminant_scores(classes: list[tuple[np.ndarray, np.ndarray, float]], values: np.ndarray) -> np.ndarray:
    """The probability of class 1 for each row of statistics."""
    densities = [weight - 0.5 * (((values - mean) @ factor.T) ** 2).sum(axis=1) for mean, factor, weight in classes]
    return 1 / (1 + np.exp(np.clip(TEMPERATURE * (densities[0] - densities[1]), -500, 500)))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score the whole text of every document: ``doc_id`` and ``score`` (0 to 1, higher is better).

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; other values don't count) of the rows to learn
    from. Null and empty texts are scored like any other. Without labels of both classes every
    score is 0.5.
    """
    statistics = _statistics(documents, f"{fresh_dir(documents.sparkSession, 'quality')}/statistics")
    classes = fit_discriminant(statistics.join(labels.select("doc_id", "label"), "doc_id"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy().reshape(-1, N_STATISTICS)
            scores = np.full(len(values), 0.5) if classes is None else discriminant_scores(classes, values)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])
    return statistics.mapInArrow(score, "doc_id long, score double")
