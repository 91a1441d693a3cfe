"""Row-level transforms: parse, match, time and measure log lines.

Every function is ``DataFrame -> DataFrame`` built from Spark expressions, so they
chain with ``DataFrame.transform`` and fuse into one code-generated stage above
the scan. Lines split on single U+0020 spaces after trailing spaces are removed;
only token 0 (time), token 2 (level) and the last token (message) are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.columns import (
    DEFAULT_PATTERN,
    bucket_label,
    has_tokens,
    level_equals_ignore_case,
    n_tokens,
    time_of_day_ms,
    time_parses,
    time_slot,
    token_level,
    token_message,
    token_time_text,
    trimmed,
    utf16_length,
)

MALFORMED_POLICIES = ("drop", "fail")


def parse_logs(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``time_text``, ``level``, ``message`` and ``n_tokens``, keeping the input columns."""
    v = F.col(value_col)
    tokens = n_tokens(v)
    return lines.withColumns(
        {
            "n_tokens": tokens,
            "time_text": token_time_text(v),
            "level": token_level(v, tokens),
            "message": token_message(v),
        }
    )


def matches(pattern: str = DEFAULT_PATTERN, message: str = "message") -> Column:
    """True when the message holds a match of ``pattern`` (unanchored Java regex search)."""
    if pattern is None:
        raise ValueError("pattern must not be null")
    m = F.col(message)
    return m.isNotNull() & m.rlike(pattern)


def filter_pattern(logs: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Keep rows whose message contains a match of ``pattern``; a line counts once."""
    return logs.where(matches(pattern))


def filter_level(logs: DataFrame, level: str = "ERROR") -> DataFrame:
    """Keep rows whose level equals ``level`` ignoring letter case; spelling is kept."""
    return logs.where(level_equals_ignore_case("level", level))


def with_time_of_day(logs: DataFrame) -> DataFrame:
    """Add ``time_ms``, milliseconds since midnight, null when the time text is malformed."""
    return logs.withColumn("time_ms", time_of_day_ms("time_text"))


def with_time_slot(logs: DataFrame, interval_seconds: int = 5, utc_offset_seconds: int = 0) -> DataFrame:
    """Add ``slot``, the tumbling interval number of ``time_ms`` (days are not folded)."""
    return logs.withColumn("slot", time_slot("time_ms", interval_seconds, utc_offset_seconds))


def with_bucket_label(df: DataFrame, interval_seconds: int = 5, utc_offset_seconds: int = 0) -> DataFrame:
    """Add ``bucket``, the slot start as ``HH:mm:ss.000``."""
    return df.withColumn("bucket", bucket_label("slot", interval_seconds, utc_offset_seconds))


def with_message_length(logs: DataFrame) -> DataFrame:
    """Add ``message_length`` in UTF-16 code units."""
    return logs.withColumn("message_length", utf16_length("message"))


def counted_lines(
    logs: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    *,
    timed: bool = False,
    level: str | None = None,
    on_malformed: str = "drop",
    value_col: str = "value",
) -> DataFrame:
    """The lines a report counts, from the output of :func:`parse_logs`.

    A line counts when its message matches and it has at least three tokens; when
    ``timed`` its time must also parse (``time_ms`` is added). Malformed lines --
    matching lines that fail those tests, and all-space lines -- are dropped, or
    raise under ``on_malformed="fail"``. The malformed test, the pattern test and
    the optional level test sit in one CASE predicate, so no optimizer rewrite can
    skip the check for rows another conjunct would discard.
    """
    if on_malformed not in MALFORMED_POLICIES:
        raise ValueError(f"on_malformed must be one of {MALFORMED_POLICIES}, got {on_malformed!r}")
    hit = matches(pattern)
    usable = has_tokens(value_col, 3)
    if timed:
        usable = usable & time_parses("time_text")
    keep = hit & usable
    if level is not None:
        keep = keep & level_equals_ignore_case("level", level)
    if on_malformed == "fail":
        blank = (F.col("n_tokens") == 0) & (F.col(value_col) != "")
        malformed = blank | (hit & ~usable)
        cond = (
            F.when(malformed, F.raise_error(F.concat(F.lit("malformed log line: "), F.col(value_col))))
            .otherwise(keep)
            .cast("boolean")
        )
    else:
        cond = keep
    kept = logs.where(cond)
    return with_time_of_day(kept) if timed else kept


def one_per_line(df: DataFrame, key: Sequence[str] | None, columns: Sequence[str]) -> DataFrame:
    """Project ``columns`` and, when ``key`` is given, keep one row per key.

    Redelivered copies of a line are identical, so every derived column is a
    function of the key and a plain distinct over key plus columns collapses them.
    Projecting first keeps the de-duplicating shuffle narrow.
    """
    if not key:
        return df.select(*columns)
    cols = list(dict.fromkeys([*key, *columns]))
    return df.select(*cols).distinct()


__all__ = [
    "parse_logs",
    "matches",
    "filter_pattern",
    "filter_level",
    "with_time_of_day",
    "with_time_slot",
    "with_bucket_label",
    "with_message_length",
    "counted_lines",
    "one_per_line",
    "trimmed",
]
