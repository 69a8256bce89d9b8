"""Byte-pair encoding and decoding of whole texts with a public byte-level vocabulary.

A word's adjacent pairs are the leaves of a segment tree, each holding the pair's merge rank and
place. The root is then the leftmost pair of lowest rank; a merge changes three leaves and the
nodes above them, until no pair can be merged. Short words run through such trees side by side,
as columns of numpy arrays; a long word has a tree of its own, so its cost stays n log n.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from contrail.llm.token_cache import ChunkEncoder

# The published split pattern of this kind of vocabulary.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SHORT_WORD = 64  # bytes
NONE = np.iinfo(np.int64).max
_SIDE_BY_SIDE = 4096  # words; their trees then fit a core's cache


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """The vocabulary of a ``tokenizers`` JSON file: pieces, merge ranks and special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        letters = _byte_letters()
        ids = stored["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.pieces: dict[int, bytes] = {}
        for piece, i in ids.items():
            known = all(c in letters for c in piece) and piece not in self.special
            self.pieces[i] = bytes(map(letters.get, piece)) if known else piece.encode()
        self.pieces |= {i: text.encode() for text, i in self.special.items()}
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        self._merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self._rank_order = np.argsort(pairs)
        self._pairs = pairs[self._rank_order]
        self._ranks = dict(zip(pairs.tolist(), range(len(pairs)), strict=True))
        self._split = regex.compile(SPLIT_PATTERN)
        self._special_split = regex.compile("|".join(map(regex.escape, self.special)))

    def encode_strings(self, strings: list[str]) -> list[np.ndarray]:
        """The ids of each string."""
        parts = list(map(self._words, strings))
        words = list({w for part in parts for w in part if w.__class__ is str})
        codes = dict(zip(words, self._encode_words([w.encode("utf-8", "replace") for w in words]), strict=True))
        codes |= {i: i.to_bytes(4, "little") for i in self.special.values()}
        return [np.frombuffer(b"".join(map(codes.__getitem__, part)), "<u4") for part in parts]

    def _words(self, text: str) -> list[str | int]:
        if not any(s in text for s in self.special):
            return self._split.findall(text)
        words, at = [], 0
        for match in self._special_split.finditer(text):
            words += self._split.findall(text[at:match.start()])
            words.append(self.special[match[0]])
            at = match.end()
        return words + self._split.findall(text[at:])

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        result = [b""] * len(words)
        by_size: dict[int, list[int]] = {}
        for at, word in enumerate(words):
            if len(word) > SHORT_WORD:
                result[at] = self._merge_long(word)
            else:
                by_size.setdefault(max(4, 1 << (len(word) - 1).bit_length()), []).append(at)
        for size, places in by_size.items():
            for at in range(0, len(places), _SIDE_BY_SIDE):
                some = places[at:at + _SIDE_BY_SIDE]
                for place, code in zip(some, self._merge_side_by_side([words[p] for p in some], size), strict=True):
                    result[place] = code
        return result

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids, or NONE; an id below 0 is no id."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where((self._pairs[at] == pairs) & (left >= 0) & (right >= 0), self._rank_order[at], NONE)

    def _merge_side_by_side(self, words: list[bytes], size: int) -> list[bytes]:
        """Merge words of up to ``size`` bytes (a power of two); each column is one word's tree."""
        n = len(words)
        lengths = np.fromiter(map(len, words), np.int64, n)
        grid = np.frombuffer(b"".join(w.ljust(size, b"\0") for w in words), np.uint8).reshape(n, size)
        ids = np.full((size + 2, n), -1, np.int64)  # row 0 and the last stand for no neighbour
        ids[1:-1] = np.where(np.arange(size)[:, None] < lengths, self.byte_ids[grid].T, -1)
        after = np.repeat(np.arange(1, size + 3)[:, None], n, axis=1)
        before = after - 2
        tree = np.full((2 * size, n), NONE, np.int64)
        ranks = self._pair_ranks(ids[1:-1], ids[2:])
        place = np.arange(size)[:, None]
        tree[size:] = np.where(ranks < NONE, ranks * size + place, NONE)
        for node in range(size - 1, 0, -1):
            tree[node] = np.minimum(tree[2 * node], tree[2 * node + 1])
        word = np.flatnonzero(tree[1] < NONE)
        while len(word):
            rank, left = np.divmod(tree[1, word], size)
            left += 1
            right = after[left, word]
            following, previous = after[right, word], before[left, word]
            merged = self._merged[rank]
            ids[left, word] = merged
            ids[right, word] = -1
            after[left, word] = following
            before[following, word] = left
            for leaf, a, b in ((right, None, None), (left, merged, ids[following, word]),
                               (previous, ids[previous, word], merged)):
                if a is None:
                    value = NONE
                else:
                    value = self._pair_ranks(a, b)
                    value = np.where(value < NONE, value * size + leaf - 1, NONE)
                real = leaf > 0
                node, column = leaf[real] - 1 + size, word[real]
                tree[node, column] = value if a is None else value[real]
                while len(node) and node[0] > 1:
                    node = node >> 1
                    tree[node, column] = np.minimum(tree[2 * node, column], tree[2 * node + 1, column])
            word = word[tree[1, word] < NONE]
        kept = ids[1:-1].T
        real = kept >= 0
        codes = kept[real].astype("<u4").tobytes()
        ends = (np.cumsum(real.sum(axis=1)) * 4).tolist()
        return [codes[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def _merge_long(self, word: bytes) -> bytes:
        """Merge one long word with a segment tree over its own pairs."""
        ids = self.byte_ids[np.frombuffer(word, np.uint8)]
        n = len(ids)
        size = 1 << (n - 1).bit_length()
        ranks = self._pair_ranks(ids[:-1], ids[1:])
        none = int(NONE)
        leaves = np.full(size, NONE, np.int64)
        leaves[:n - 1] = np.where(ranks < NONE, ranks * size + np.arange(n - 1), NONE)
        levels = [leaves]
        while len(levels[-1]) > 1:
            levels.append(levels[-1].reshape(-1, 2).min(axis=1))
        tree = [none, *np.concatenate(levels[::-1]).tolist()]
        ids, after, before = ids.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        find, merged = self._ranks.get, self._merged

        def put(leaf: int, value: int) -> None:
            node = leaf + size
            tree[node] = value
            while node > 1:
                value = min(value, tree[node ^ 1])
                node >>= 1
                if tree[node] == value:
                    return
                tree[node] = value

        while tree[1] < none:
            rank, left = divmod(tree[1], size)
            right = after[left]
            following, previous = after[right], before[left]
            ids[left], ids[right], after[left] = int(merged[rank]), -1, following
            put(right, none)
            rank = None
            if following < n:
                before[following] = left
                rank = find(ids[left] << 32 | ids[following])
            put(left, none if rank is None else rank * size + left)
            if previous >= 0:
                rank = find(ids[previous] << 32 | ids[left])
                put(previous, none if rank is None else rank * size + previous)
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are not valid UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: BytePairs) -> Iterator[pa.RecordBatch]:
    encoder = ChunkEncoder(vocabulary.encode_strings, vocabulary.pieces, vocabulary.special)
    for batch in batches:
        for first, ids, offsets in encoder.encode(batch.column("text")):
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(lists)), lists], names=["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary: BytePairs) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            texts = [vocabulary.decode(ids.values.to_numpy().tolist()) if ids.is_valid else "" for ids in part.column("ids")]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())],
                                             names=["doc_id", "ids", "text"])


def _texts(documents: DataFrame) -> DataFrame:
    return documents.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text")


def encode_texts(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode the whole ``text`` of each row: ``doc_id`` and ``ids`` (array of int).

    Strings of special tokens within a text become those tokens. Null and empty texts have no
    ids. Rows are independent, so repeated doc_id values are fine. Other columns are not read.
    The file at ``vocabulary_path`` must be readable on every executor.
    """
    return _texts(documents).mapInArrow(lambda batches: _encoded(batches, BytePairs(vocabulary_path)), "doc_id long, ids array<int>")


def decode_texts(tokens: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode ``ids`` back to ``text``, keeping ``doc_id`` and ``ids``; null or no ids give an empty text."""
    return tokens.select("doc_id", "ids").mapInArrow(
        lambda batches: _decoded(batches, BytePairs(vocabulary_path)), "doc_id long, ids array<int>, text string")


def round_trip_texts(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encode_texts`` followed by ``decode_texts``, in one pass that loads the vocabulary once per task."""
    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = BytePairs(vocabulary_path)  # not kept, since a reused worker would hold it through later jobs
        return _decoded(_encoded(batches, vocabulary), vocabulary)
    return _texts(documents).mapInArrow(round_trip, "doc_id long, ids array<int>, text string")
