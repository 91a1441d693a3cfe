"""Find benchmark items that leaked into documents.

The items form a BM25 index. Every passage of every document queries it by
block-max WAND, which returns all items above the threshold while it skips
blocks of items that cannot reach it. What is found is then checked on runs of
five words. The threshold follows from that check, so no leak is lost before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.llm import text_arrays as A

#: Words of a run, and the share of an item's runs that a leak has at least.
RUN_WORDS = 5
MIN_OVERLAP = 0.75
#: Items in one index; a larger benchmark is searched in several passes.
INDEX_ITEMS = 20_000
#: Items in one block of a term's postings.
BLOCK_ITEMS = 32
#: The usual BM25 constants for repeated terms and for lengths.
K1, B = 1.2, 0.75

LEAK_FIELDS = "item_id long, score double, overlap double, question_overlap double, answer_overlap double"


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words in lower case, the texts' offsets in them, and whether a sentence ends after each."""
    data, offsets = A.text_bytes(texts)
    starts, ends, first = A.word_spans(data, offsets, A.IS_PUNCTUATION)
    stop = np.isin(data[np.minimum(ends, max(0, len(data) - 1))], [ord(c) for c in ".?!\n"]) if len(data) else np.zeros(0, bool)
    return A.word_hashes(A.lower_ascii(data), starts, ends), first, stop


def _runs(words: np.ndarray) -> np.ndarray:
    if len(words) < RUN_WORDS:
        return np.zeros(0, np.uint64)
    return A.shingle_hashes(words, np.array([0, len(words)]), RUN_WORDS)[0]


class ItemIndex:
    """A BM25 index whose scores are scaled so that an item is retrieved from a score of 1 on."""

    def __init__(self, item_ids: list[int], texts: pa.Array) -> None:
        words, first, stop = _words(texts)
        sizes = np.diff(first)
        self.item_ids, self.longest = item_ids, int(sizes.max(initial=RUN_WORDS))
        item = np.repeat(np.arange(len(sizes)), sizes)
        pairs, counts = np.unique(np.stack([words, item.astype(np.uint64)]), axis=1, return_counts=True)
        self.terms, term = np.unique(pairs[0], return_inverse=True)
        items = pairs[1].astype(np.int64)
        holding = np.bincount(term, minlength=len(self.terms))
        rarity = np.log1p((len(sizes) - holding + 0.5) / (holding + 0.5))
        scores = rarity[term] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * sizes[items] / max(1.0, sizes.mean())))
        self.runs, self.questions = [], []
        for i in range(len(sizes)):
            own = words[first[i] : first[i + 1]]
            self.runs.append(_runs(own))
            # The answer is the last sentence, or the last run if that is longer.
            ends = np.flatnonzero(stop[first[i] : first[i + 1] - 1]) + 1
            self.questions.append(max(0, min(int(ends[-1]) if len(ends) else 0, len(own) - RUN_WORDS)))
            mine = np.sort(scores[items == i])[::-1] if len(sizes) <= 1000 else np.sort(scores[np.flatnonzero(items == i)])[::-1]
            lost = int((1 - MIN_OVERLAP) * len(self.runs[-1]))  # a missing word costs one run at least
            scores[items == i] /= max(1e-9, mine[lost:].sum() * 0.999)
        order = np.lexsort((items, term))
        self._items, self._scores = items[order], scores[order]
        self._first = np.searchsorted(term[order], np.arange(len(self.terms) + 1))
        self._blocks = [[float(self._scores[k : min(k + BLOCK_ITEMS, b)].max()) for k in range(a, b, BLOCK_ITEMS)] for a, b in zip(self._first[:-1], self._first[1:], strict=True)]
        self.bounds = np.array([max(x) for x in self._blocks] + [0.0])
        self._short = np.append(np.diff(self._first) <= BLOCK_ITEMS, False)

    def term_numbers(self, words: np.ndarray) -> np.ndarray:
        """The place of each word among the terms; the number of terms for other words."""
        at = np.searchsorted(self.terms, words)
        known = at < len(self.terms)
        known[known] = self.terms[at[known]] == words[known]
        return np.where(known, at, len(self.terms))

    def retrieve(self, terms: list[int]) -> list[tuple[int, float]]:
        """All items that score 1 or more for a query of distinct terms, by block-max WAND."""
        items, scores, found = self._items, self._scores, []
        lists = [[int(items[self._first[t]]), int(self._first[t]), int(self._first[t + 1]), t] for t in terms]
        while lists:
            lists.sort()
            total, pivot = 0.0, None
            for n, x in enumerate(lists):
                total += self.bounds[x[3]]
                if total >= 1:
                    pivot = n
                    break
            if pivot is None:
                break
            target = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == target:
                pivot += 1
            # The blocks that would hold the pivot item; their maxima bound its score more tightly.
            bound, beyond = 0.0, lists[pivot + 1][0] if pivot + 1 < len(lists) else len(self.item_ids)
            for x in lists[: pivot + 1]:
                at = x[1] + int(np.searchsorted(items[x[1] : x[2]], target))
                if at < x[2]:
                    block = (at - int(self._first[x[3]])) // BLOCK_ITEMS
                    bound += self._blocks[x[3]][block]
                    last = min(int(self._first[x[3]]) + (block + 1) * BLOCK_ITEMS, x[2]) - 1
                    beyond = min(beyond, int(items[last]) + 1)
            if bound >= 1:
                score = 0.0
                for x in lists[: pivot + 1]:
                    at = x[1] + int(np.searchsorted(items[x[1] : x[2]], target))
                    score += float(scores[at]) if at < x[2] and items[at] == target else 0.0
                if score >= 1:
                    found.append((target, score))
                beyond = target + 1
            for x in lists[: pivot + 1]:
                x[1] += int(np.searchsorted(items[x[1] : x[2]], max(beyond, target + 1)))
                x[0] = int(items[x[1]]) if x[1] < x[2] else -1
            lists = [x for x in lists if x[0] >= 0]
        return found

    def _promising(self, terms: np.ndarray, first: np.ndarray, first_passage: np.ndarray, passages: np.ndarray) -> np.ndarray:
        """Passages that may reach a score of 1: terms of one block count exactly for their items, others by their bound."""
        known = np.flatnonzero(terms < len(self.terms))
        text = np.searchsorted(first, known, side="right") - 1
        part = (known - first[text]) // self.longest
        later, earlier = part < passages[text], part > 0
        own = first_passage[text] + part
        pairs = np.sort(np.concatenate([own[later] << 32 | terms[known[later]], own[earlier] - 1 << 32 | terms[known[earlier]]]))
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        passage, term = pairs >> 32, pairs & 0xFFFFFFFF
        short = self._short[term]
        common = np.bincount(passage[~short], self.bounds[term[~short]], int(passages.sum()))
        passage, term = passage[short], term[short]
        sizes = self._first[term + 1] - self._first[term]
        ends = np.cumsum(sizes)
        posting = np.repeat(self._first[term] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        keys, which = np.unique(np.repeat(passage, sizes) << 32 | self._items[posting], return_inverse=True)
        reached = np.bincount(which, self._scores[posting], len(keys)) + common[keys >> 32] >= 1
        return np.unique(np.concatenate([keys[reached] >> 32, np.flatnonzero(common >= 1)]))

    def leaks(self, texts: pa.Array) -> dict[tuple[int, int], tuple[float, float, float, float]]:
        """Score and overlaps (whole item, question, answer) by text and item."""
        words, first, _ = _words(texts)
        terms = self.term_numbers(words)
        # Passages overlap by the longest item, so each item lies within one of them.
        passages = np.maximum(1, -(-np.diff(first) // self.longest) - 1)
        text = np.repeat(np.arange(len(passages)), passages)
        first_passage = np.cumsum(passages) - passages
        start = first[text] + (np.arange(len(text)) - first_passage[text]) * self.longest
        end = np.minimum(start + 2 * self.longest, first[text + 1])
        found: dict[tuple[int, int], tuple[float, float, float, float]] = {}
        for p in self._promising(terms, first, first_passage, passages):
            distinct = np.unique(terms[start[p] : end[p]])
            runs = None
            for item, score in self.retrieve(distinct[distinct < len(self.terms)].tolist()):
                runs = _runs(words[start[p] : end[p]]) if runs is None else runs
                shared, question = np.isin(self.runs[item], runs), self.questions[item]
                if len(shared) and shared.mean() >= MIN_OVERLAP:
                    asked = shared[: max(0, question - RUN_WORDS + 1)]
                    overlaps = (float(shared.mean()), float(asked.mean()) if len(asked) else 1.0, float(shared[question:].mean()))
                    key = (int(text[p]), item)
                    found[key] = max(found.get(key, (0.0,) * 4), (score, *overlaps))
        return found


def item_indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of at most about ``INDEX_ITEMS`` items each; items with a null id or text are left out."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    groups = -(-items.count() // INDEX_ITEMS)
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).orderBy("item_id", "text").toArrow()
        if rows.num_rows:
            rows = rows.combine_chunks().to_batches()[0]
            yield ItemIndex(rows.column("item_id").to_pylist(), rows.column("text"))


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item that it holds: ``doc_id`` and the fields of ``LEAK_FIELDS``.

    An item has leaked if the document has at least 75 % of the item's runs of
    five words within one passage; ``question_overlap`` and ``answer_overlap``
    tell how much of its last sentence and of what stands before it was found.
    Case and punctuation do not matter. Items of fewer than five words say too
    little to be found. Null and empty texts hold nothing; repeated documents are
    reported each.
    """
    result = documents.sparkSession.createDataFrame([], f"doc_id long, {LEAK_FIELDS}")
    for index in item_indexes(benchmark):

        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in A.slices_by_bytes(batch, "text"):
                    found, ids = index.leaks(part.column("text")), part.column("doc_id").to_pylist()
                    rows = [(ids[row], index.item_ids[item], *values) for (row, item), values in found.items()]
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names)

        names = result.columns
        part = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, result.schema)
        result = result.unionByName(part)
    return result


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for index in item_indexes(benchmark):

        def clean(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in A.slices_by_bytes(batch, "text"):
                    keep = np.ones(part.num_rows, bool)
                    keep[[row for row, _ in index.leaks(part.column("text"))]] = False
                    yield part.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, T.StructType(documents.schema.fields))
    return documents
