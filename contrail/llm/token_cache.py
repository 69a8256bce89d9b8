"""Encoding whole texts by looking up their space-led chunks.

Byte-level BPE never joins a character with a space that follows it, so a text may be cut before
its spaces, and so it may between a letter and a punctuation mark or line break. Most chunks occur
again and again: a batch of texts is cut and hashed as one byte array, each distinct chunk is looked
up once, and only chunks not met before are encoded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from contrail.llm.text_arrays import IS_SPACE, span_hashes, text_chunks

CACHED_CHUNKS = 400_000  # about 70 MB; the half not used for longest makes room
BATCH_BYTES = 1 << 20  # an array of numbers per byte takes eight times as much, and there are several
_JOINED = 2000  # chunks encoded as one text
_LONG_CHUNK = 64  # bytes; longer ones are not kept
# What ends a word; an apostrophe doesn't, since it may belong to a contraction.
_IS_LETTER, _ENDS_WORD = (np.isin(np.arange(256), np.frombuffer(some, np.uint8)) for some in
                          (b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", b".,;:!?\n"))
# White space outside ASCII, as UTF-8 read as one number.
_WIDE_SPACES = np.array([int.from_bytes(chr(c).encode(), "big") for c in
                         [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]])


def _is_wide_space(data: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each place on are white space outside ASCII."""
    code = np.zeros(len(first), np.int64)
    for step in range(length):
        code = code << 8 | data[np.clip(first + step, 0, len(data) - 1)]
    return np.isin(code, _WIDE_SPACES, kind="sort")


class ChunkEncoder:
    """Encode texts to 32-bit ids, given a function that encodes a list of strings to id arrays.

    ``pieces`` has the bytes of each id. A text with a run of white space that has a space within
    it or at its end is passed on whole, because what stands around such runs decides how they are
    split; so is a text with one of the ``special`` strings. Chunks are told apart by 64-bit
    hashes of their bytes.
    """

    def __init__(self, encode_strings: Callable[[list[str]], list[np.ndarray]],
                 pieces: dict[int, bytes], special: Iterable[str]):
        self._encode_strings = encode_strings
        self.pieces = max(pieces) + 1
        self._leads = np.zeros(self.pieces, bool)
        self._leads[[i for i, piece in pieces.items() if piece[:1] == b" "]] = True
        self._special = [s.encode() for s in special]
        self._chunks: dict[int, bytes] = {}
        self._older: dict[int, bytes] = {}

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (index of the first text, ids, offsets of the texts' ids) for runs of whole texts."""
        for first, data, offsets in text_chunks(column, BATCH_BYTES):
            if len(data) == 0:
                yield first, np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
                continue
            yield first, *self._encode_run(data, offsets)

    def _whole_texts(self, data: np.ndarray, offsets: np.ndarray, spaces: np.ndarray) -> np.ndarray:
        """Indexes of the texts that cannot be cut."""
        blank = np.concatenate([IS_SPACE[data] | (data >= 0x80), [True]])
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        inner = spaces[~edge[spaces] & blank[spaces - 1] & (blank | edge)[spaces + 1]]
        before, after = data[inner - 1], data[np.minimum(inner + 1, len(data) - 1)]
        inner = inner[(IS_SPACE[before] | _is_wide_space(data, inner - 2, 2) | _is_wide_space(data, inner - 3, 3))
                      & (IS_SPACE[after] | edge[inner + 1]
                         | _is_wide_space(data, inner + 1, 2) | _is_wide_space(data, inner + 1, 3))]
        places = [inner]
        text = data.tobytes()
        for special in self._special:
            at = text.find(special)
            while at >= 0:
                places.append(np.array([at]))
                at = text.find(special, at + 1)
        return np.unique(np.searchsorted(offsets, np.concatenate(places), "right") - 1)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Chunks that start with one space are encoded as one text and told apart by that space."""
        joined = [i for i, c in enumerate(chunks) if c[0] == " " and len(c) > 1 and not c[1].isspace() and " " not in c[1:]]
        alone = sorted(set(range(len(chunks))).difference(joined))
        texts = ["".join(chunks[i] for i in joined[at:at + _JOINED]) for at in range(0, len(joined), _JOINED)]
        encoded = self._encode_strings(texts + [chunks[i] for i in alone])
        codes = [b""] * len(chunks)
        for at, ids in zip(range(0, len(joined), _JOINED), encoded):
            raw, cuts = ids.astype("<u4").tobytes(), (np.flatnonzero(self._leads[ids]) * 4).tolist()
            for i, a, b in zip(joined[at:at + _JOINED], cuts, [*cuts[1:], len(raw)], strict=True):
                codes[i] = raw[a:b]
        for i, ids in zip(alone, encoded[len(texts):], strict=True):
            codes[i] = ids.astype("<u4").tobytes()
        return codes

    def _encode_run(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = data == 0x20
        whole = self._whole_texts(data, offsets, np.flatnonzero(cut))
        cut[1:] |= _ENDS_WORD[data[1:]] & _IS_LETTER[data[:-1]]
        for text in whole.tolist():
            cut[offsets[text]:offsets[text + 1]] = False
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes, where, chunk = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        keys = hashes.tolist()
        codes = list(map(self._chunks.get, keys))
        absent = missing = [i for i, code in enumerate(codes) if code is None]
        if missing and self._older:
            for i in absent:
                codes[i] = self._older.get(keys[i])
            missing = [i for i in absent if codes[i] is None]
        if missing:
            raw = data.tobytes()
            spans = zip(starts[where[missing]].tolist(), ends[where[missing]].tolist(), strict=True)
            for i, code in zip(missing, self._encode_chunks([raw[a:b].decode("utf-8", "replace") for a, b in spans]), strict=True):
                codes[i] = code
        if absent:
            short = ((ends - starts)[where] <= _LONG_CHUNK).tolist()
            if len(self._chunks) + len(absent) > CACHED_CHUNKS // 2:
                self._chunks, self._older = {}, self._chunks
            self._chunks.update((keys[i], codes[i]) for i in absent if short[i])
        ids = np.frombuffer(b"".join(codes), "<u4")
        lengths = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        places = np.cumsum(lengths) - lengths
        counts = lengths[chunk]
        ends = np.concatenate([[0], np.cumsum(counts)])
        result = ids[np.repeat(places[chunk] - ends[:-1], counts) + np.arange(ends[-1])]
        return result, ends[np.searchsorted(starts, offsets)]
