"""Approximate statistics over the counted lines, for log sets too large to count exactly.

* distinct messages: HyperLogLog (``approx_count_distinct``), replaced by the
  exact count for levels whose estimate is small;
* length quantiles: ``percentile_approx`` (a rank-error-bounded sketch);
* sampled shares: a Bernoulli sample decided by a hash of the line's key and a
  seed, so copies of one line share the decision and the same seed keeps the
  same lines on any cluster layout;
* frequent messages: a bounded number of counters for each partition, summed
  across partitions (error bounded by a fraction of all lines).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.columns import DEFAULT_PATTERN, utf16_length
from logtally.operators.records import counted_lines, one_per_line


def approx_distinct_messages_by_level(
    logs: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    *,
    key: Sequence[str] | None = None,
    rsd: float = 0.01,
    exact_below: int = 2000,
) -> DataFrame:
    """Per level: exact line count and an estimate of its distinct messages.

    Levels whose estimate is below ``exact_below`` get an exact distinct count,
    computed only over those levels' lines.
    """
    lines = one_per_line(counted_lines(logs, pattern), key, ["level", "message"]).checkpoint(eager=True)  # read twice
    est = lines.groupBy("level").agg(
        F.count(F.lit(1)).alias("cnt"), F.approx_count_distinct("message", rsd).alias("est")
    )
    small = est.where(F.col("est") < exact_below).select("level")
    exact = (
        lines.join(small, "level", "left_semi")
        .groupBy("level")
        .agg(F.count_distinct("message").alias("exact"))
    )
    return est.join(exact, "level", "left").select(
        "level", "cnt", F.coalesce("exact", "est").cast("double").alias("approx_distinct_messages")
    )


def approx_message_length_quantiles(
    logs: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    *,
    key: Sequence[str] | None = None,
    accuracy: int = 10000,
) -> DataFrame:
    """Per level: line count and approximate 50th, 90th and 99th percentile of message length."""
    measured = counted_lines(logs, pattern).withColumn("len", utf16_length("message"))
    lengths = one_per_line(measured, key, ["level", "len"])
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    out = lengths.groupBy("level").agg(F.count(F.lit(1)).alias("cnt"), q.alias("q"))
    return out.select(
        "level",
        "cnt",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


_UNIT = 1 << 40


def keyed_sample(df: DataFrame, fraction: float, seed: int, key: Sequence[str]) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of ``key`` and ``seed``."""
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must be in (0, 1]")
    h = F.pmod(F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in key]), F.lit(_UNIT))
    return df.where(h < F.lit(int(fraction * _UNIT)))


def sampled_level_shares(
    logs: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    fraction: float = 0.01,
    seed: int = 42,
    *,
    key: Sequence[str] = ("file_path", "byte_offset"),
) -> DataFrame:
    """Per level: sampled count, estimated count and estimated share from a keyed sample.

    The sample is drawn before de-duplication, so only sampled lines are shuffled.
    """
    kept = one_per_line(keyed_sample(counted_lines(logs, pattern), fraction, seed, key), key, ["level"])
    per = kept.groupBy("level").agg(F.count(F.lit(1)).alias("sample_cnt"))
    total = kept.agg(F.count(F.lit(1))).scalar()
    return per.select(
        "level",
        "sample_cnt",
        (F.col("sample_cnt") / F.lit(float(fraction))).alias("est_cnt"),
        (F.col("sample_cnt") / total).alias("est_share"),
    )


def frequent_items(df: DataFrame, col: str, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Values of ``col`` occurring in at least ``support`` of the rows, with estimated counts.

    Each partition keeps ``2 / error`` counters. When there are more, the largest
    count that no longer fits is taken off all of them, so a count falls short by
    at most ``error / 2`` of the partition's rows, and the sums by at most
    ``error / 2`` of all rows. Values whose estimate reaches ``support - error/2``
    are reported: every value at ``support`` is found, none below
    ``support - error`` is, and every estimate is within ``error / 2``.
    Partitions also report their row count, so the total is found in the same
    pass.
    """
    theta = error / 2.0
    counters = math.ceil(1 / theta)

    def local_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        rows = 0
        for batch in batches:
            vc = batch[col].value_counts(dropna=True)
            rows += int(len(batch))
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > counters:
                excess = counts.nlargest(counters + 1).iloc[-1]
                counts = counts[counts > excess] - excess
        if counts is None:
            yield pd.DataFrame({"item": pd.Series([], dtype=object), "n": pd.Series([], dtype="int64"), "total": pd.Series([], dtype="bool")})
            return
        out = pd.DataFrame({"item": counts.index.astype(object), "n": counts.values.astype("int64"), "total": False})
        tail = pd.DataFrame({"item": [None], "n": [rows], "total": [True]})
        yield pd.concat([out, tail], ignore_index=True)

    local = df.select(F.col(col)).mapInPandas(local_counts, "item string, n long, total boolean")
    summed = local.groupBy("item", "total").agg(F.sum("n").alias("n"))
    grand = summed.where("total").agg(F.sum("n")).scalar()
    items = summed.where(~F.col("total"))
    return items.where(F.col("n") >= grand * F.lit(support - theta)).select(
        F.col("item").alias(col), F.col("n").cast("long").alias("est_cnt")
    )


def approx_frequent_messages(
    logs: DataFrame, pattern: str = DEFAULT_PATTERN, *, key: Sequence[str] | None = None
) -> DataFrame:
    lines = one_per_line(counted_lines(logs, pattern), key, ["message"])
    return frequent_items(lines, "message")
