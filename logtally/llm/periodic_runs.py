"""Periodic runs of words in documents, found on a grammar that compresses their texts.

A run is a stretch of words that repeats with its smallest period ``q`` at least
four times and has at least six words. Every four successive words of a run come
twice or more in the text, so only parts made of such words are looked at.

Re-Pair compresses these parts: the most frequent pairs of neighbouring symbols
become one symbol each, again and again. Pairs that don't overlap are replaced in
one pass, and once no pair repeats, neighbours are joined until each part is one
symbol. A run lies within a smallest symbol and crosses the boundary between this
symbol's two halves. So each symbol is searched once for runs across its boundary;
they are carried over to all places where the symbol was made, and of stretches
with one period that lie within each other the longest stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm import text_arrays as A

LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Words of the strings that must come twice. Every run has them throughout.
REPEATED_WORDS = 4

_STEP = 0xD1342543DE82EF95


class WordStrings:
    """Compares stretches of a word sequence by prefix hashes."""

    def __init__(self, words: np.ndarray) -> None:
        powers = np.full(len(words) + 1, _STEP, np.uint64)
        back = np.full(len(words) + 1, pow(_STEP, -1, 1 << 64), np.uint64)
        powers[0] = back[0] = 1
        self._back = np.cumprod(back)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(powers)[:-1])])

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches of this length from ``a`` and from ``b`` on are equal."""
        return (self._sums[a + length] - self._sums[a]) * self._back[a] == (self._sums[b + length] - self._sums[b]) * self._back[b]

    def common(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many words agree from ``a`` and ``b`` on, or before them, up to ``limit``; by binary search."""
        low, high = np.zeros(len(a), np.int64), limit.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            shift = middle if backwards else 0
            same = self.same(a - shift, b - shift, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def repeated_parts(words: np.ndarray, first_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the longest parts in which every string of ``REPEATED_WORDS`` words comes twice in its text."""
    counts = np.diff(first_words)
    text = np.repeat(np.arange(len(counts)), counts)
    starts = np.flatnonzero(text[: 1 - REPEATED_WORDS] == text[REPEATED_WORDS - 1 :]) if len(text) >= REPEATED_WORDS else np.zeros(0, np.int64)
    strings = A.mixed(text[starts].astype(np.uint64))
    for k in range(REPEATED_WORDS):
        strings = A.mixed(strings ^ words[starts + k])
    order = np.argsort(strings, kind="stable")
    alike = np.diff(strings[order]) == 0
    repeated = np.zeros(len(starts), bool)
    repeated[order[:-1][alike]] = repeated[order[1:][alike]] = True
    starts = starts[repeated]
    new = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(text[starts], prepend=-1) != 0))
    first, end = starts[new], starts[np.append(new[1:], len(starts)) - 1] + REPEATED_WORDS if len(starts) else starts
    long = end - first >= LEAST_WORDS
    return first[long], end[long]


def _paired(symbols: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose symbol joins the next one in this pass, and a number for the pair that each makes."""
    left = np.flatnonzero(part[:-1] == part[1:])
    _, pair, counts = np.unique(symbols[left].astype(np.uint64) << np.uint64(32) | symbols[left + 1].astype(np.uint64), return_inverse=True, return_counts=True)
    if (counts > 1).any():
        # A pair is replaced where it is more frequent than the pairs that it overlaps; ties are broken alike everywhere.
        rank = np.empty(len(counts), np.int64)
        rank[np.lexsort((A.mixed(np.arange(len(counts), dtype=np.uint64)), counts))] = np.arange(1, len(counts) + 1)
        at = np.zeros(len(symbols) + 1, np.int64)
        at[left] = np.where(counts[pair] > 1, rank[pair], 0)
        before = np.concatenate([[0], at[:-1]])
        after = np.concatenate([at[1:], [0]])
        top = (at > 0) & (at >= before) & (at >= after)
    else:
        top = np.zeros(len(symbols) + 1, bool)
        top[left] = True
        at = np.cumsum(np.diff(part, prepend=-1, append=-1) != 0)
    # In a row of overlapping equals every other one is replaced.
    row = np.flatnonzero(top & ~(np.concatenate([[False], top[:-1]]) & (at == np.concatenate([[-1], at[:-1]]))))
    places = np.flatnonzero(top)
    places = places[(places - row[np.searchsorted(row, places, side="right") - 1]) % 2 == 0]
    return places, pair[np.searchsorted(left, places)]


def _runs_across(strings: WordStrings, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Symbol, first word, end and period of the runs within ``start`` to ``end`` that touch ``middle``."""
    # Four periods across the boundary leave two of them on one side.
    found = []
    for backwards in (False, True):
        side = np.minimum((middle - start if backwards else end - middle) // 2, (end - start) // LEAST_PERIODS)
        symbol = np.repeat(np.arange(len(side)), side)
        period = np.arange(1, len(symbol) + 1) - np.repeat(np.cumsum(side) - side, side)
        at = middle[symbol] - (2 * period if backwards else 0)
        square = strings.same(at, at + period, period)
        found.append((symbol[square], period[square], (at + period if backwards else at)[square]))
    symbol, period, at = (np.concatenate(x) for x in zip(*found, strict=True))
    low, high = start[symbol], end[symbol]
    after = strings.common(at, at + period, high - at - period)
    before = strings.common(at, at + period, at - low, backwards=True)
    first, last = at - before, at + period + after
    long = last - first >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    return symbol[long], first[long], last[long], period[long]


def word_runs(words: np.ndarray, first_words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and smallest period of all runs in texts of hashed words, by first word, then period."""
    first, end = repeated_parts(words, first_words)
    sizes = end - first
    part = np.repeat(np.arange(len(first)), sizes)
    start = np.arange(len(part)) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
    # Words count as different symbols in different parts, so each part gets its own grammar.
    _, symbols = np.unique(A.mixed(words[start]) ^ A.mixed(part.astype(np.uint64)), return_inverse=True)
    strings, limit = WordStrings(words), end[part]
    runs = [np.zeros((3, 0), np.int64)]
    while len(symbols) > len(first):
        places, pair = _paired(symbols, part)
        stop = np.where(np.append(part[1:], -1) == part, np.append(start[1:], 0), limit)
        made, where = np.unique(pair, return_index=True)
        sample = places[where]
        symbol, low, high, period = _runs_across(strings, start[sample], start[sample + 1], stop[sample + 1])
        # Each run of a symbol is carried over to all places of the symbol.
        order = np.argsort(pair, kind="stable")
        begin = np.searchsorted(pair[order], made)
        copies = np.diff(np.append(begin, len(pair)))[symbol]
        run = np.repeat(np.arange(len(symbol)), copies)
        copy = begin[symbol][run] + np.arange(len(run)) - np.repeat(np.cumsum(copies) - copies, copies)
        shift = start[places[order[copy]]] - start[sample[symbol]][run]
        runs.append(np.stack([low[run] + shift, high[run] + shift, period[run]]))
        symbols = symbols.copy()
        symbols[places] = symbols.max() + 1 + pair
        kept = np.ones(len(symbols), bool)
        kept[places + 1] = False
        symbols, part, start, limit = np.unique(symbols[kept], return_inverse=True)[1], part[kept], start[kept], limit[kept]
    return _longest(np.concatenate(runs, axis=1))


def _longest(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of runs with one period that lie within each other the longest, and of equal ones that with the smallest period."""
    low, high, period = runs[:, np.lexsort((-runs[1], runs[0], runs[2]))]
    if not len(low):
        return low, high, period
    # Ends reached so far within a period; an offset for each period keeps them apart.
    apart = np.cumsum(np.diff(period, prepend=0) != 0) * (int(high.max()) + 1)
    reached = np.maximum.accumulate(high + apart)
    longest = np.concatenate([[True], (high + apart)[1:] > reached[:-1]])
    low, high, period = low[longest], high[longest], period[longest]
    order = np.lexsort((period, high, low))
    low, high, period = low[order], high[order], period[order]
    smallest = (np.diff(low, prepend=-1) != 0) | (np.diff(high, prepend=-1) != 0)
    low, high, period = low[smallest], high[smallest], period[smallest]
    order = np.lexsort((period, low))
    return low[order], (high - low)[order], period[order]


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first_words: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    text = np.repeat(np.arange(len(first_words) - 1), np.diff(first_words))[kept]
    starts, sizes = starts[kept], (ends - starts)[kept]
    follows = np.diff(text, prepend=-1) == 0
    spaced = sizes + follows
    stop = np.cumsum(spaced)
    joined = data[np.maximum(np.repeat(starts - stop + sizes, spaced) + np.arange(stop[-1] if len(stop) else 0), 0)]
    joined[(stop - spaced)[follows]] = 0x20
    offsets = np.concatenate([[0], stop])[np.searchsorted(text, np.arange(len(first_words)))].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(first_words) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(joined)]).cast(pa.string())


def periodic_runs(documents: DataFrame) -> DataFrame:
    """The periodic runs of each document's words: ``doc_id, runs, collapsed``.

    Words are separated by space and 0x09 to 0x0D and numbered from 0. ``runs``
    lists ``start, length, period`` by start, then period. ``collapsed`` has the
    words, joined by single spaces, without those that some run contains after its
    first period. Null and empty texts have no runs and an empty ``collapsed``;
    repeated rows are each returned; other columns are not read.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in A.slices_by_bytes(batch, "text"):
                data, offsets = A.text_bytes(rows.column("text"))
                starts, ends, first_words = A.word_spans(data, offsets)
                run, length, period = word_runs(A.word_hashes(data, starts, ends), first_words)
                covered = np.bincount(run + period, minlength=len(starts) + 1) - np.bincount(run + length, minlength=len(starts) + 1)
                collapsed = _collapsed(data, starts, ends, first_words, np.cumsum(covered)[: len(starts)] == 0)
                fields = [run - first_words[np.searchsorted(first_words, run, side="right") - 1], length, period]
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(run, first_words), pa.int32()), pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists, collapsed], ["doc_id", "runs", "collapsed"])

    schema = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, schema)
