"""Language identification with unigram pieces, summed over all segmentations of a word.

Every language has a probability for each piece of one fixed public vocabulary. A word's
probability is the sum over all ways to cut it into pieces, which a forward pass over its bytes
gives; a text's is the product over its words. The piece probabilities come from expectation
maximisation over the word counts of labelled texts.

Words are the runs of letters, with A-Z lower-cased, so digits, punctuation and layout don't count.
Distinct words of a batch of texts are scored once, side by side in numpy.
"""

from __future__ import annotations

import base64
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.text_arrays import LOWER, SpanHasher, span_hashes, text_chunks, word_spans

UNDETERMINED = "und"
SAMPLE_TEXTS = 250  # about so many per language are learned from; all others only get scored
LONGEST_PIECE = 12  # bytes
ROUNDS = 3
FLOOR = 1e-7  # of any piece's probability, so that no word is impossible
TEMPERATURE = 0.05  # words of a text are not independent, so their product overstates the odds
_FIT_WORDS = 1 << 14
_FIT_BYTES = 40  # longer runs of letters, as of languages without spaces, are learned from in parts
_SLOT_BITS = np.uint64(44)
_BYTE = np.arange(256)
_ASCII_LETTER = ((_BYTE >= 65) & (_BYTE <= 90)) | ((_BYTE >= 97) & (_BYTE <= 122))
_LETTER = _ASCII_LETTER | (_BYTE >= 0x80)


def read_pieces(path: str) -> list[bytes]:
    """The letter-only pieces of a rank file (base64 piece and rank per line), with all single bytes."""
    with open(path, "rb") as file:
        pieces = {base64.b64decode(line.split()[0]).strip() for line in file if line.strip()}
    kept = {p for p in pieces if 0 < len(p) <= LONGEST_PIECE and p == p.lower() and all(_LETTER[b] for b in p)}
    return sorted(kept | {bytes([b]) for b in np.flatnonzero(_LETTER)}, key=lambda p: (len(p), p))


class PieceModel:
    """Piece probabilities of each language, and the forward pass that sums over segmentations."""

    def __init__(self, pieces: list[bytes], languages: list[str]):
        self.languages = languages
        lengths = np.array([len(p) for p in pieces])
        ends = np.cumsum(lengths)
        hashes = span_hashes(np.frombuffer(b"".join(pieces), np.uint8), ends - lengths, ends)
        self._hashes = np.append(np.sort(hashes), np.uint64((1 << 64) - 1))
        slots = self._hashes[:-1] >> _SLOT_BITS
        self._slots = np.searchsorted(slots, np.arange(1 << (64 - int(_SLOT_BITS)), dtype=np.uint64)).astype(np.int32)
        self._steps = int(np.bincount(slots.astype(np.int64)).max()) - 1  # pieces of one slot lie side by side
        # The last row is for byte runs that are no piece.
        self.probabilities = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
        self.probabilities[-1] = 0

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        found = self._slots[hashes >> _SLOT_BITS]
        for _ in range(self._steps):
            found = found + (self._hashes[found] < hashes)
        return np.where(self._hashes[found] == hashes, found, len(self._hashes) - 1)

    def log_probabilities(self, hasher: SpanHasher, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The log probability of each word in each language, one row per word."""
        if not self.languages:
            return np.zeros((len(starts), 0))
        order = np.argsort(starts - ends, kind="stable")  # longest first, so the words in work stay in front
        starts, lengths = starts[order], (ends - starts)[order]
        result = np.zeros((len(starts), len(self.languages)))
        scale = np.zeros((len(starts), 1))
        sums = [np.ones_like(result)]  # of the last places, latest first
        for end in range(1, int(lengths.max(initial=0)) + 1):
            n = int(np.searchsorted(-lengths, -end, "right"))
            at, here = starts[:n] + end, np.zeros((n, len(self.languages)))
            for size, before in enumerate(sums, 1):
                here += before[:n] * self.probabilities[self._find(hasher(at - size, at))]
            sums = [here, *sums[:LONGEST_PIECE - 1]]
            if end % 8 == 0:
                top = here.max(axis=1, keepdims=True)
                scale[:n] += np.log(top)
                sums = [s[:n] / top for s in sums]
            done = slice(int(np.searchsorted(-lengths, -end, "left")), n)
            result[done] = np.log(np.maximum(sums[0][done], 1e-300)) + scale[done]
        back = np.empty_like(result)
        back[order] = result
        return back

    def fit(self, words: list[bytes], counts: np.ndarray, rounds: int = ROUNDS) -> None:
        """Expectation maximisation over word counts, one column of ``counts`` per language."""
        order = np.argsort([-len(w) for w in words], kind="stable")
        for _ in range(rounds):
            expected = np.zeros_like(self.probabilities)
            for at in range(0, len(order), _FIT_WORDS):
                part = order[at:at + _FIT_WORDS]
                self._expect([words[i] for i in part], counts[part], expected)
            expected[-1] = 0
            shares = expected / np.maximum(expected.sum(axis=0), 1e-300)
            self.probabilities = (1 - FLOOR * len(shares)) * shares + FLOOR
            self.probabilities[-1] = 0

    def _expect(self, words: list[bytes], counts: np.ndarray, expected: np.ndarray) -> None:
        """Add how often each piece is expected in ``words``, which come longest first."""
        lengths = np.array([len(w) for w in words])
        starts = np.cumsum(lengths) - lengths
        hasher = SpanHasher(np.frombuffer(b"".join(words), np.uint8))
        longest = int(lengths.max(initial=0))
        forward = np.zeros((longest + 1, *counts.shape))
        backward = np.zeros_like(forward)
        forward[0], pieces = 1, {}
        for end in range(1, longest + 1):
            n = int(np.searchsorted(-lengths, -end, "right"))
            for size in range(1, min(end, LONGEST_PIECE) + 1):
                found = pieces[end, size] = self._find(hasher(starts[:n] + end - size, starts[:n] + end))
                forward[end, :n] += forward[end - size, :n] * self.probabilities[found]
        backward[lengths, np.arange(len(words))] = counts / np.maximum(forward[lengths, np.arange(len(words))], 1e-300)
        for end in range(longest, 0, -1):
            for size in range(1, min(end, LONGEST_PIECE) + 1):
                found = pieces[end, size]
                n = len(found)
                share = self.probabilities[found] * backward[end, :n]
                backward[end - size, :n] += share
                share *= forward[end - size, :n]
                for language in range(share.shape[1]):
                    expected[:, language] += np.bincount(found, share[:, language], len(expected))


def train_language_model(documents: DataFrame, vocabulary_path: str, sample_texts: int = SAMPLE_TEXTS) -> PieceModel:
    """Learn from ``text`` and ``lang`` of about ``sample_texts`` texts per language.

    The texts are picked by a hash of doc_id, whole. Only their distinct words with counts reach
    the driver. Rows without a language don't count.
    """
    known = documents.where("lang is not null")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    model = PieceModel(read_pieces(vocabulary_path), sorted(sizes))
    if not sizes:
        return model
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_texts / n))))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    text = F.translate(F.col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase)
    rows = (known.where(chance < F.element_at(shares, F.col("lang")))
            .select("lang", F.explode(F.regexp_extract_all(text, F.lit(r"[a-z\x{80}-\x{10FFFF}]+"), F.lit(0))).alias("word"))
            .select("lang", F.explode(F.when(F.octet_length("word") <= _FIT_BYTES, F.array("word")).otherwise(
                F.regexp_extract_all("word", F.lit(f".{{1,{_FIT_BYTES // 4}}}"), F.lit(0)))).alias("word"))
            .groupBy("word").pivot("lang", model.languages).count().na.fill(0).toArrow())
    words = [w.encode() for w in rows["word"].to_pylist()]
    if words:
        counts = np.stack([rows.column(i + 1).to_numpy() for i in range(len(model.languages))], axis=1)
        model.fit(words, counts.astype(float))
    return model


def _likeliest(texts: pa.Array, model: PieceModel) -> tuple[np.ndarray, list[str], list[float]]:
    """Whether each text has a letter, its likeliest language and that one's posterior probability."""
    lettered, names, scores = [], [], []
    for first, data, offsets in text_chunks(texts):
        data = LOWER[data]
        starts, ends, counts = word_spans(data, offsets, ~_LETTER)
        hasher = SpanHasher(data)
        _, where, word = np.unique(hasher(starts, ends), return_index=True, return_inverse=True)
        each = model.log_probabilities(hasher, starts[where], ends[where])
        sums = np.vstack([np.zeros(each.shape[1]), np.cumsum(each[word], axis=0)])
        bounds = np.concatenate([[0], np.cumsum(counts)])
        total = (sums[bounds[1:]] - sums[bounds[:-1]]) * TEMPERATURE
        plain = np.diff(np.concatenate([[0], np.cumsum(_ASCII_LETTER[data])])[offsets]) > 0
        for i, row in enumerate(total):
            lettered.append(bool(plain[i]) or any(map(str.isalpha, texts[first + i].as_py() or "")))
            if model.languages and lettered[-1]:
                best = int(row.argmax())
                names.append(model.languages[best])
                scores.append(float(1 / np.exp(row - row[best]).sum()))
            else:
                names.append(UNDETERMINED)
                scores.append(0.0)
    return np.array(lettered, bool), names, scores


def identify_languages(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Name the likeliest language of each whole text: ``doc_id``, ``language`` and ``score``.

    ``score`` is its posterior probability among the learned languages (0 to 1). A null text, one
    without any letter, and every text if no language was learned have language ``und`` and score
    0. Languages that are equally likely go by name. Rows are independent.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, names, scores = _likeliest(batch.column("text"), model)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "language", "score"])
    return documents.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(
        identify, "doc_id long, language string, score double")


def keep_identified(documents: DataFrame, model: PieceModel) -> DataFrame:
    """The rows, with all their columns, whose ``text`` is in some language.

    Only texts without a letter go. How sure the model is doesn't count, since that falls with
    the number of languages; if none was learned, all texts with letters stay.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered, names, _ = _likeliest(batch.column("text"), model)
            known = np.array([n != UNDETERMINED for n in names], bool) | (not model.languages)
            yield batch.filter(pa.array(lettered & known))
    return documents.mapInArrow(keep, documents.schema)
