"""Hard negatives against scoring every pair, on vectors made for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.llm import hard_negatives
from logtally.llm.hard_negatives import CodedVectors, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def expected_rows(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    vectors = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)
    found = []
    for a in range(len(ids)):
        if ids[a] not in anchors:
            continue
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found += [tuple(map(int, (ids[a], ids[p], k + 1, ids[i], scores[p], scores[i]))) for k, i in enumerate(near[:3])]
    return sorted(found)


def test_interval_holds_every_product():
    pick = np.random.default_rng(1)
    for size in (3, 64, 100):
        vectors = np.floor(pick.standard_normal((200, size)) * pick.choice([0, 1, 300], (200, 1)))
        low, high = CodedVectors(vectors[:50]).intervals(slice(10, 30), CodedVectors(vectors))
        exact = vectors[10:30] @ vectors.T
        assert (low <= exact).all() and (exact <= high).all()
        lengths = np.outer(*[np.linalg.norm(v, axis=1) for v in (vectors[10:30], vectors)])
        assert size < 64 or (high - low).mean() < 0.5 * lengths.mean() + 2


@pytest.mark.parametrize("block", [None, 64])
def test_negatives_match_scoring_every_pair(spark, monkeypatch, block):
    if block:
        monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
        monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 8)
    pick = np.random.default_rng(2)
    centres = pick.standard_normal((6, 12))
    rows = []
    for i in range(600):
        # Few different vectors, so that many scores are equal; one label holds a third of all rows.
        vector = np.round(centres[i % 6] + pick.standard_normal(12) * pick.choice([0, 0.5]), 1)
        rows.append((i, [float(x) for x in vector], int(pick.choice([0, 0, 1, 2, 3, 4])), "clash"))
    odd = [(700, None, 1, ""), (None, rows[0][1], 1, ""), (701, rows[0][1], None, ""), (702, [float("nan")] * 12, 1, ""), (703, [None] * 12, 1, ""), (704, [float("inf")] * 12, 1, "")]
    table = spark.createDataFrame([*rows, *odd, rows[0], rows[7]], SCHEMA).repartition(3)
    got = mine_hard_negatives(table, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == expected_rows(rows, set(range(0, 600, 20)))


def test_tables_without_pairs(spark):
    rows = [(0, [1.0, 0.0], 1, ""), (1, [1.0], 2, ""), (2, [], 3, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    for few in (table, table.limit(0), table.where("vec_id = 2")):
        assert mine_hard_negatives(few, F.col("vec_id") >= 0).count() == 0
