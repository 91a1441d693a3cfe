"""Toxicity scores by a factorization machine over hashed terms.

Terms are words and word beginnings, so inflected forms share a term. Besides a
weight for each term, the machine learns a vector for each; the product of two
terms' vectors is the weight of their meeting in one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm import text_arrays as A

#: Slots for hashed terms: the size of the model, whatever the corpus.
SLOT_BITS = 18
FACTORS = 4
#: Bytes of the word beginnings that are terms of their own.
BEGINNINGS = (4, 6)
#: Labelled documents of either label that the model is fitted on at most, the first by hash.
FITTED_PER_LABEL = 5_000
EPOCHS = 12
BATCH = 64
#: Standard errors by which a term's share among toxic and other texts must differ for the term to be used.
MIN_DIFFERENCE = 2.0


class Model(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def terms(texts: pa.Array, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct term slots of each text one after another, and the texts' n + 1 offsets in them.

    :param used: marks the slots to return; all by default.
    """
    data, offsets = A.text_bytes(texts)
    data = A.lower_ascii(data)
    starts, ends, first = A.word_spans(data, offsets, A.IS_PUNCTUATION)
    hashes, text = A.PrefixHashes(data), np.repeat(np.arange(len(texts)), np.diff(first))
    found = []
    for size in (0, *BEGINNINGS):
        long_enough = ends - starts >= size
        begin, owner = starts[long_enough], text[long_enough]
        term = hashes.of(begin, begin + size if size else ends)
        slot = ((term * np.uint64(2 * size + 1)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        if used is not None:
            slot, owner = slot[used[slot]], owner[used[slot]]
        found.append(owner << SLOT_BITS | slot)
    every = np.sort(np.concatenate(found))
    distinct = every[np.diff(every, prepend=-1) > 0]
    return distinct & ((1 << SLOT_BITS) - 1), np.searchsorted(distinct, np.arange(len(texts) + 1) << SLOT_BITS)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def log_odds(model: Model, slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    vectors = model.factors[slots]
    pairs = _sums(vectors, offsets) ** 2 - _sums(vectors**2, offsets)
    return model.bias + _sums(model.weights[slots], offsets) + pairs.sum(axis=1) / 2


def _telling(slots: np.ndarray, offsets: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Marks terms of three texts or more whose share among toxic texts differs from that among others."""
    size, n_toxic = 1 << SLOT_BITS, max(1.0, toxic.sum())
    n_other = max(1.0, len(toxic) - n_toxic)
    texts = np.bincount(slots, minlength=size)
    among_toxic = np.bincount(slots, np.repeat(toxic, np.diff(offsets)), size)
    share = texts / max(1, len(toxic))
    error = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_other)) + 1e-12
    return (texts >= 3) & (np.abs(among_toxic / n_toxic - (texts - among_toxic) / n_other) > MIN_DIFFERENCE * error)


def fit(slots: np.ndarray, offsets: np.ndarray, toxic: np.ndarray, toxic_share: float, seed: int = 7) -> Model:
    """Fit by adaptive gradient steps on the logistic loss.

    :param toxic_share: share of toxic texts where the model is used; it sets the bias, as the fitted texts are balanced.
    """
    random, size = np.random.default_rng(seed), 1 << SLOT_BITS
    used = _telling(slots, offsets, toxic)
    kept = np.concatenate([[0], np.cumsum(used[slots])])
    slots, offsets = slots[used[slots]], kept[offsets]
    weights, factors = np.zeros(size), np.where(used[:, None], random.normal(0, 0.01, (size, FACTORS)), 0)
    bias, seen_w, seen_f, seen_b = 0.0, np.full(size, 1e-4), np.full((size, FACTORS), 1e-4), 1e-4
    for _ in range(EPOCHS):
        order = random.permutation(len(toxic))
        for batch in np.array_split(order, max(1, len(order) // BATCH)):
            counts = offsets[batch + 1] - offsets[batch]
            own = np.concatenate([[0], np.cumsum(counts)])
            at = slots[np.repeat(offsets[batch] - own[:-1], counts) + np.arange(own[-1])]
            vectors = factors[at]
            sums = _sums(vectors, own)
            odds = bias + _sums(weights[at], own) + (sums**2 - _sums(vectors**2, own)).sum(axis=1) / 2
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic[batch]) / len(batch)
            each = np.repeat(error, counts)
            touched, which = np.unique(at, return_inverse=True)
            total = lambda gradient: np.bincount(which, gradient, len(touched))
            for_weights = total(each) + 1e-5 * weights[touched]
            for_factors = np.stack([total(each * (np.repeat(sums[:, k], counts) - vectors[:, k])) for k in range(FACTORS)], axis=1) + 1e-4 * factors[touched]
            seen_w[touched] += for_weights**2
            seen_f[touched] += for_factors**2
            seen_b += error.sum() ** 2
            weights[touched] -= 0.2 * for_weights / np.sqrt(seen_w[touched])
            factors[touched] -= 0.02 * for_factors / np.sqrt(seen_f[touched])
            bias -= 0.1 * error.sum() / np.sqrt(seen_b)
    share = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
    toxic_share = np.clip(toxic_share, 1e-3, 1 - 1e-3)
    bias += np.log(toxic_share / (1 - toxic_share)) - np.log(share / (1 - share))
    return Model(float(bias), weights.astype(np.float32), factors.astype(np.float32))


def fit_on_documents(documents: DataFrame, labels: DataFrame, per_label: int = FITTED_PER_LABEL) -> Model:
    """Fit on at most ``per_label`` labelled documents of either label.

    :param labels: ``doc_id`` and ``toxic`` (0 or 1); null values are skipped, and of contradicting labels the toxic one counts.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    first = lambda label: labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
    chosen = first(0).unionByName(first(1))
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in A.slices_by_bytes(batch, "text"):
                slots, offsets = terms(part.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(slots, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("toxic"), lists], ["toxic", "slots"])

    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("int"), "text")
    rows = texts.mapInArrow(hashed, "toxic int, slots array<int>").toArrow().combine_chunks()
    if not rows.num_rows:
        return Model(-3.0, np.zeros(1 << SLOT_BITS, np.float32), np.zeros((1 << SLOT_BITS, FACTORS), np.float32))
    lists = rows.column("slots").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return fit(lists.flatten().to_numpy(), lists.offsets.to_numpy().astype(np.int64), rows.column("toxic").to_numpy().astype(float), share)


def toxicity_scores(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for every row, the score from 0 to 1; null and empty texts get the model's bias alone."""

    used = model.weights != 0

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in A.slices_by_bytes(batch, "text"):
                odds = log_odds(model, *terms(part.column("text"), used))
                score = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")
