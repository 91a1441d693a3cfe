"""Chunked ordered scans agree with a plain sequential scan, across many chunk borders."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from logtally.operators.sequences import (
    chunk_of,
    with_last_non_null,
    with_previous,
    with_previous_and_count,
    with_running_max,
    with_running_sum,
)


def _rows(seed: int):
    rng = random.Random(seed)
    rows = []
    for g in ("a", "b", "hot"):
        n = 400 if g == "hot" else rng.randint(0, 30)
        offsets = sorted(rng.sample(range(5000), n))
        for off in offsets:
            val = None if rng.random() < 0.3 else rng.randint(-5, 5)
            rows.append((g, off, val, rng.randint(0, 1)))
    return rows


@pytest.mark.parametrize("width", [1, 7, 50, 100000])
def test_chunked_scans_match_sequential(spark, width):
    rows = _rows(width)
    df = spark.createDataFrame(rows, "g string, off long, v long, flag int").withColumn(
        "c", chunk_of("off", width)
    )
    got = with_previous(df, ["g"], "c", ["off"], "v", "prev")
    got = with_running_sum(got, ["g"], "c", ["off"], "flag", "run")
    got = with_last_non_null(got, ["g"], "c", ["off"], "v", "last")
    got = with_running_max(got, ["g"], "c", ["off"], "v", "top")
    out = got.select("g", "off", "prev", "run", "last", "top").toPandas().sort_values(["g", "off"]).reset_index(drop=True)

    pdf = pd.DataFrame(rows, columns=["g", "off", "v", "flag"]).sort_values(["g", "off"]).reset_index(drop=True)
    expected = []
    for _, grp in pdf.groupby("g", sort=True):
        prev, run, last, top = None, 0, None, None
        for r in grp.itertuples():
            run += r.flag
            v = None if pd.isna(r.v) else int(r.v)
            if v is not None:
                last = v
                top = v if top is None else max(top, v)
            expected.append((r.g, r.off, prev, run, last, top))
            prev = v
    exp = pd.DataFrame(expected, columns=["g", "off", "prev", "run", "last", "top"])
    for col in ("prev", "run", "last", "top"):
        a = [None if pd.isna(x) else int(x) for x in out[col]]
        b = [None if pd.isna(x) else int(x) for x in exp[col]]
        assert a == b, col


@pytest.mark.parametrize("width", [1, 13, 100000])
def test_fused_previous_and_count(spark, width):
    from pyspark.sql import functions as F

    rows = [(g, off, v, f) for g, off, v, f in _rows(width + 1) if v is not None]
    df = spark.createDataFrame(rows, "g string, off long, v long, flag int").withColumn("c", chunk_of("off", width))

    def drop(t, prev):
        return F.coalesce(prev - t > 2, F.lit(True))

    got = with_previous_and_count(df, ["g"], "c", ["off"], "v", drop, "prev", "n").toPandas()
    got = got.sort_values(["g", "off"]).reset_index(drop=True)
    expected = []
    for g in sorted({r[0] for r in rows}):
        prev, n = None, 0
        for _, off, v, _ in sorted(r for r in rows if r[0] == g):
            if prev is None or prev - v > 2:
                n += 1
            expected.append((prev, n))
            prev = v
    assert [(None if pd.isna(p) else int(p), int(n)) for p, n in zip(got["prev"], got["n"])] == expected
