"""Hashes of words and word shingles for a whole Arrow batch of texts at once.

The texts of a batch lie in one UTF-8 buffer, so words are found and hashed with
array operations over that buffer instead of a Python loop per document.  A word is
a run of bytes other than space and U+0009 to U+000D, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_BYTES = np.arange(256)
_IS_WORD = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES)
_BYTE_CODES = np.random.default_rng(20_170_415).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_STEP = 0x9E3779B97F4A7C13
_INVERSE_STEP = pow(_STEP, -1, 2**64)
_SHINGLE_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
#: Bytes hashed in one go; a longer text is still hashed whole.
_SLICE_BYTES = 500_000


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers(step: int, count: int) -> np.ndarray:
    factors = np.full(count, step, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class WordHasher:
    """Finds and hashes words; keeps the position factors between batches."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def words(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first byte and end byte of every word, and per text the end of its words.

        Words of text ``i`` are those from ``ends[i - 1]`` (0 for the first) to ``ends[i]``.
        """
        data, bounds = text_buffer(texts)
        if not len(data):
            empty = np.zeros(0, dtype=np.int64)
            return empty.astype(np.uint64), empty, empty, np.zeros(len(texts), dtype=np.int64)
        inside = _IS_WORD[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        joints = bounds[1:-1]
        joints = joints[(joints > 0) & (joints < len(data))]
        first[joints] = inside[joints]
        last[joints - 1] = inside[joints - 1]
        starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
        if len(self._up) < len(data):
            self._up, self._down = _powers(_STEP, len(data)), _powers(_INVERSE_STEP, len(data))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * self._up[: len(data)], out=sums[1:])
        hashes = mix((sums[stops] - sums[starts]) * self._down[starts])
        return hashes, starts, stops, np.searchsorted(starts, bounds[1:])

    def shingle_sets(self, texts: pa.StringArray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingle hashes of all texts, ascending within each text, and the end of each text's.

        A text with fewer than ``size`` words has its whole word sequence as the only
        shingle; a text that is null or has no words has none.
        """
        found, counts = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
        for part in slices(texts):
            hashes, _, _, ends = self.words(part)
            starts = np.concatenate([[0], ends[:-1]])
            lengths = ends - starts
            values = np.zeros(len(hashes), dtype=np.uint64)
            rolled = roll(hashes, size)
            values[: len(rolled)] = rolled
            is_shingle = np.ones(len(hashes), dtype=bool)
            for back in range(1, size):
                is_shingle[ends[lengths >= back] - back] = False
            for text in np.flatnonzero((lengths > 0) & (lengths < size)):
                values[starts[text]] = roll(hashes[starts[text] : ends[text]], int(lengths[text]))[0]
                is_shingle[starts[text]] = True
            values = values[is_shingle]
            sizes = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
            ends = np.cumsum(sizes)
            start = 0
            for end in ends.tolist():
                values[start:end].sort()
                start = end
            is_new = np.ones(len(values), dtype=bool)
            is_new[1:] = values[1:] != values[:-1]
            is_new[(ends - sizes)[sizes > 0]] = True
            kept = np.concatenate([[0], np.cumsum(is_new)])
            found.append(values[is_new])
            counts.append(kept[ends] - kept[ends - sizes])
        return np.concatenate(found), np.cumsum(np.concatenate(counts))


def roll(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring words."""
    count = max(0, len(hashes) - size + 1)
    rolled = np.full(count, size, dtype=np.uint64)
    for offset in range(size):
        rolled = rolled * _SHINGLE_STEP + hashes[offset : offset + count]
    return mix(rolled)


def text_buffer(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the bounds of each text in them."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    bounds = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(texts: pa.StringArray, size: int = _SLICE_BYTES) -> Iterator[pa.StringArray]:
    """Cut a batch between texts so that working arrays stay small."""
    _, bounds = text_buffer(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(bounds, bounds[start] + size, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield texts.slice(start, stop - start)
        start = stop
