"""Texts of an Arrow batch as flat numpy arrays: bytes, words, hashes and word shingles.

All functions work on many texts at once. A column of texts becomes one array of
UTF-8 bytes and the offsets at which each text starts, so that nothing is done
per character or per word in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; the arrays made from them take about 100 times as much at the peak.
SLICE_BYTES = 2 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_STEP = 0xD1342543DE82EF95
_WORD_STEP = np.uint64(0xA0761D6478BD642F)

#: The bytes that separate words: space and 0x09 to 0x0D.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: All ASCII bytes but letters and digits.
IS_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_MULTIPLIER)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


def slices_by_bytes(batch: pa.RecordBatch, text_column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text each; a longer text is alone."""
    _, offsets = text_bytes(batch.column(text_column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after another, and the n + 1 offsets between them. Null is empty."""
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if large else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case; all other bytes stay."""
    return _LOWER[data]


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the n + 1 offsets of the texts' first words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    gap = separators[data]
    before, after = np.ones(len(data) + 1, bool), np.ones(len(data) + 1, bool)
    before[1:], after[:-2] = gap, gap[1:]
    before[offsets[:-1]] = True
    after[offsets[1:] - 1] = True
    starts, ends = np.flatnonzero(~gap & before[:-1]), np.flatnonzero(~gap & after[:-1]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full(size, _STEP, np.uint64)
    back = np.full(size, pow(_STEP, -1, 1 << 64), np.uint64)
    steps[0] = back[0] = 1
    return np.cumprod(steps), np.cumprod(back)


class PrefixHashes:
    """Polynomial hashes of all prefixes of a byte array; any part's hash then takes constant time."""

    def __init__(self, data: np.ndarray) -> None:
        powers, self._back = _powers(1 << max(21, (len(data) - 1).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the parts from ``starts`` to ``ends``; equal parts have equal hashes wherever they lie."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def of_length(self, length: int, step: int = 1) -> np.ndarray:
        """The hash of the part of this length at each start, or each ``step``-th one, at which it fits."""
        n = max(0, len(self._sums) - length)
        return mixed((self._sums[length::step] - self._sums[:n:step]) * self._back[:n:step])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return PrefixHashes(data).of(starts, ends)


def shingle_hashes(words: np.ndarray, first_words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the texts' n + 1 offsets in them.

    A text with fewer words has its whole word sequence as its one shingle; a text without words has none.
    """
    counts = np.diff(first_words)
    made = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    offsets = np.concatenate([[0], np.cumsum(made)])
    starts = np.repeat(first_words[:-1] - offsets[:-1], made) + np.arange(offsets[-1])
    lengths = np.repeat(np.minimum(counts, size), made)
    total = lengths.astype(np.uint64)
    for k in range(size):
        inside = lengths > k
        total = np.where(inside, total * _WORD_STEP + words[np.where(inside, starts + k, 0)], total) if len(words) else total
    return mixed(total), offsets
