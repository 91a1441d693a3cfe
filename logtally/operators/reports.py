"""The four log reports as DataFrame transforms.

Every report takes the output of :func:`~logtally.operators.records.parse_logs`.
``key`` names the columns that identify one physical line (``LINE_KEY`` for the
delivered-lines table): copies of a line with the same key count once. Without a
key every input row counts, as when reading plain text files.

Aggregations are hash aggregates with a map-side partial step, so a level that
holds most lines (INFO) is combined before the shuffle and never lands whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.columns import DEFAULT_PATTERN, check_interval
from logtally.operators.ordering import with_position
from logtally.operators.records import (
    counted_lines,
    one_per_line,
    with_bucket_label,
    with_message_length,
    with_time_slot,
)

R1_COLUMNS = ("slot", "bucket", "level", "cnt")
R2_COLUMNS = ("cnt", "bucket", "level", "slot")
RANKED_COLUMNS = ("position", "cnt", "bucket", "level", "slot")


def counted_slots(
    logs: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    interval_seconds: int = 5,
    utc_offset_seconds: int = 0,
    *,
    key: Sequence[str] | None = None,
    level: str | None = None,
    on_malformed: str = "drop",
    extra: Sequence[str] = (),
) -> DataFrame:
    """One row per counted line with ``slot``, ``level`` and the ``extra`` columns."""
    check_interval(interval_seconds)
    lines = counted_lines(logs, pattern, timed=True, level=level, on_malformed=on_malformed)
    lines = with_time_slot(lines, interval_seconds, utc_offset_seconds)
    return one_per_line(lines, key, ["slot", "level", *extra])


def count_by_interval_level(
    logs: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    interval_seconds: int = 5,
    utc_offset_seconds: int = 0,
    *,
    key: Sequence[str] | None = None,
    on_malformed: str = "drop",
    level: str | None = None,
) -> DataFrame:
    """Report 1: counted lines per (slot, level), labelled by bucket; no zero rows."""
    lines = counted_slots(
        logs, pattern, interval_seconds, utc_offset_seconds, key=key, level=level, on_malformed=on_malformed
    )
    counts = lines.groupBy("slot", "level").agg(F.count(F.lit(1)).alias("cnt"))
    return with_bucket_label(counts, interval_seconds, utc_offset_seconds).select(*R1_COLUMNS)


def interval_counts_for_level(
    logs: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    level: str = "ERROR",
    interval_seconds: int = 5,
    utc_offset_seconds: int = 0,
    *,
    key: Sequence[str] | None = None,
    on_malformed: str = "drop",
) -> DataFrame:
    """Report 2's first result: per-interval counts of one level (ignoring case), count first."""
    r1 = count_by_interval_level(
        logs, pattern, interval_seconds, utc_offset_seconds, key=key, on_malformed=on_malformed, level=level
    )
    return r1.select(*R2_COLUMNS)


def rank_intervals(
    logs: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    level: str = "ERROR",
    interval_seconds: int = 5,
    utc_offset_seconds: int = 0,
    *,
    key: Sequence[str] | None = None,
    on_malformed: str = "drop",
) -> DataFrame:
    """Report 2: every interval of one level, busiest first, with its 1-based position."""
    counts = interval_counts_for_level(
        logs, pattern, level, interval_seconds, utc_offset_seconds, key=key, on_malformed=on_malformed
    )
    return rank_counts(counts)


def rank_counts(counts: DataFrame) -> DataFrame:
    """Position rows of (cnt, bucket, level, slot) by cnt descending, then bucket, level, slot."""
    ranked = with_position(counts, [F.col("cnt").desc(), "bucket", "level", "slot"])
    return ranked.select(*RANKED_COLUMNS)


def count_by_level(
    logs: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    *,
    key: Sequence[str] | None = None,
    on_malformed: str = "drop",
) -> DataFrame:
    """Report 3: counted lines per level spelling; the time is not read."""
    lines = counted_lines(logs, pattern, timed=False, on_malformed=on_malformed)
    return one_per_line(lines, key, ["level"]).groupBy("level").agg(F.count(F.lit(1)).alias("cnt"))


def max_length_by_level(
    logs: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    *,
    key: Sequence[str] | None = None,
    on_malformed: str = "drop",
) -> DataFrame:
    """Report 4: the longest counted message per level, in UTF-16 code units.

    The maximum is idempotent, so redelivered copies cannot change it and no
    de-duplicating shuffle is needed even when ``key`` is given.
    """
    lines = with_message_length(counted_lines(logs, pattern, timed=False, on_malformed=on_malformed))
    return lines.groupBy("level").agg(F.max("message_length").cast("long").alias("max_length"))


def order_by_key(report: DataFrame) -> DataFrame:
    """Rows of an interval report (or a level report) with their 1-based ascending key position.

    Interval reports order by bucket, then level, then slot; level reports by level.
    Strings compare in binary code-point order.
    """
    if "bucket" in report.columns:
        order = ["bucket", "level", "slot"]
    else:
        order = ["level"]
    return with_position(report, order)
