"""Periodic runs of words against brute force, on texts made for the tests."""

from __future__ import annotations

import random

import pytest

from logtally.llm.periodic_runs import periodic_runs


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run by trying every period at every place."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                continue
            if i + period - start >= max(6, 4 * period):
                found.setdefault((start, i + period - start), period)
            start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("seed", range(3))
def test_runs_match_brute_force(spark, seed):
    pick, rows = random.Random(seed), []
    for i in range(500):
        words: list[str] = []
        letters = "abcdefghijklmnopqrstuvwxyz"[: pick.choice([1, 2, 3, 26])]
        for _ in range(pick.randint(0, 6)):
            unit = [pick.choice(letters) for _ in range(pick.randint(1, 12))]
            words += (unit * pick.choice([1, 1, 4, 5, 9]))[pick.randint(0, 2) :]
        rows.append((i, words))
    texts = spark.createDataFrame([(i, pick.choice([" ", "\n\t "]).join(w), "x") for i, w in rows], "doc_id long, text string, runs string")
    got = {r["doc_id"]: r for r in periodic_runs(texts).collect()}
    assert len(got) == len(rows)
    for i, words in rows:
        expected = runs_of(words)
        dropped = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i]["runs"]] == expected
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_long_runs_and_odd_texts(spark):
    unit = [f"w{i}" for i in range(3001)]
    texts = ["very " * 30_000 + "good", " ".join(unit * 5 + unit[:7] + ["end"]), None, "", " \n", "one", "é é é é é é", "é é é é é"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, "a b " * 4)] * 2, "doc_id long, text string")
    got = sorted((-1 if r["doc_id"] is None else r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(rows).collect())
    assert got == [
        (-1, [(0, 8, 2)], "a b"), (-1, [(0, 8, 2)], "a b"), (0, [(0, 30_000, 1)], "very good"), (1, [(0, 15_012, 3001)], " ".join([*unit, "end"])),
        (2, [], ""), (3, [], ""), (4, [], ""), (5, [], "one"), (6, [(0, 6, 1)], "é"), (7, [], "é é é é é"),
    ]
    assert periodic_runs(rows.limit(0)).count() == 0
