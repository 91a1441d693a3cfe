"""Packing by length combinations: least squares, exact round trip of all tokens, and little padding."""

from __future__ import annotations

import collections
import itertools
import os
import random

import numpy as np
import pytest

from logtally.llm import histogram_packing as hp


def test_least_squares_reach_the_best_subset():
    pick = np.random.default_rng(3)
    for _ in range(60):
        matrix, target = pick.integers(0, 3, (4, 6)).astype(float), pick.integers(0, 9, 4).astype(float)
        best = np.linalg.norm(target)
        for size in range(1, 5):
            for columns in itertools.combinations(range(6), size):
                x = np.linalg.lstsq(matrix[:, columns], target, rcond=None)[0]
                best = min(best, np.linalg.norm(matrix[:, columns] @ x - target)) if (x >= -1e-9).all() else best
        x = hp.non_negative_least_squares(matrix, target)
        assert (x >= 0).all() and np.linalg.norm(matrix @ x - target) <= best + 1e-6


@pytest.mark.parametrize("capacity", [1, 7, 64, 100, 4096])
def test_groups_hold_every_token_once_without_padding(capacity):
    pick = random.Random(capacity)
    for n in (0, 1, 5, 400):
        sizes = [min(int(pick.lognormvariate(0, 1.2) * capacity / 4) + 1, 9 * capacity) for _ in range(n)]
        windows = hp.pack_group(sizes, capacity)
        held = collections.defaultdict(list)
        for window in windows:
            size = sum(p.length for p in window)
            assert size == capacity or size < capacity and size & (size - 1) == 0
            for p in window:
                held[p.document].append((p.start, p.length))
        for document, size in enumerate(sizes):
            end = 0
            for start, length in sorted(held[document]):
                assert start == end and length > 0
                end += length
            assert end == size


def test_most_documents_stay_whole():
    pick = random.Random(1)
    sizes = [min(int(pick.lognormvariate(6.5, 1)) + 1, 4096) for _ in range(5000)]
    windows = hp.pack_group(sizes, 4096)
    # Cutting one long string of documents would add a piece for nearly every window.
    assert sum(map(len, windows)) - len(sizes) < 0.6 * len(windows)


def test_pieces_join_to_the_encoded_texts(spark, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pick = random.Random(2)
    texts = [None, "", " ", "one", "one", *(" ".join(pick.choices(["oak", "Maple", "beech-tree", "\n"], k=k)) for k in (5, 300, 9000, 40, 700))]
    documents = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(2)
    for group in (hp.GROUP_TOKENS, 500):
        monkeypatch.setattr(hp, "GROUP_TOKENS", group)
        rows = hp.pack_by_histogram(documents, path).collect()
        pieces, windows = collections.defaultdict(dict), collections.defaultdict(list)
        for r in rows:
            pieces[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
            windows[r["sequence_id"]].append((r["offset"], len(r["ids"]) // 4))
        for i, text in enumerate(texts):
            assert [x for start in sorted(pieces[i]) for x in pieces[i][start]] == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        for parts in windows.values():
            parts.sort()
            assert [p[0] for p in parts] == [0, *itertools.accumulate(p[1] for p in parts[:-1])]
    assert hp.pack_by_histogram(documents.limit(0), path).count() == 0
