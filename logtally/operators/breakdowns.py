"""Breakdowns of the counted lines by other dimensions than report 1's interval and level.

All functions take parsed logs (see :func:`~logtally.operators.records.parse_logs`)
and an optional ``key`` identifying one physical line. They aggregate with
built-in hash aggregates, so hot groups (one level or host holding a large share
of lines) are combined map-side before any shuffle. Rankings inside a group are
computed from a histogram of the ranked value, never by sorting a whole group in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.columns import (
    DEFAULT_PATTERN,
    bucket_label,
    level_equals_ignore_case,
    token_thread,
    trimmed,
    utf16_length,
)
from logtally.operators.records import counted_lines, one_per_line
from logtally.operators.reports import count_by_interval_level


def counted(
    logs: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    *,
    key: Sequence[str] | None = None,
    timed: bool = False,
    extra: dict[str, Column] | None = None,
    columns: Sequence[str] = ("level",),
) -> DataFrame:
    """Counted lines, one per physical line, with ``columns`` plus the ``extra`` expressions."""
    lines = counted_lines(logs, pattern, timed=timed)
    if extra:
        lines = lines.withColumns(extra)
    return one_per_line(lines, key, [*columns, *(extra or {}).keys()])


def _count(df: DataFrame, *by: str) -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("cnt"))


def host_level_counts(logs: DataFrame, pattern: str = DEFAULT_PATTERN, *, key=None) -> DataFrame:
    return _count(counted(logs, pattern, key=key, columns=("host", "level")), "host", "level")


def thread_level_counts(logs: DataFrame, pattern: str = DEFAULT_PATTERN, *, key=None) -> DataFrame:
    thread = token_thread("value", F.col("n_tokens"))
    lines = counted(logs, pattern, key=key, extra={"thread": thread})
    return _count(lines, "thread", "level").select("thread", "level", "cnt")


def logger_name(value: str | Column, tokens: str | Column) -> Column:
    """First non-empty token after the level token, unless it is '-' or the message itself."""
    v = F.col(value) if isinstance(value, str) else value
    n = F.col(tokens) if isinstance(tokens, str) else tokens
    parts = F.split(trimmed(v), " ", -1)
    middle = F.filter(F.slice(parts, 4, F.greatest(n - 4, F.lit(0))), lambda x: x != "")
    first = F.get(middle, 0)
    return F.when((n >= 5) & (F.size(middle) > 0) & (first != "-"), first)


def logger_level_counts(logs: DataFrame, pattern: str = DEFAULT_PATTERN, *, key=None) -> DataFrame:
    lines = counted(logs, pattern, key=key, extra={"logger": logger_name("value", "n_tokens")})
    return _count(lines, "logger", "level").select("logger", "level", "cnt")


def normalized_level_counts(logs: DataFrame, pattern: str = DEFAULT_PATTERN, *, key=None) -> DataFrame:
    lines = counted(logs, pattern, key=key)
    return lines.groupBy(F.upper("level").alias("level_upper")).agg(
        F.count(F.lit(1)).alias("cnt"), F.count_distinct("level").alias("spellings")
    )


def service_level_cube(
    logs: DataFrame, hosts: DataFrame, pattern: str = DEFAULT_PATTERN, *, key=None
) -> DataFrame:
    """Counts per (service, level) with every subtotal, marked ``*ALL*``.

    Lines are first counted per (host, level) -- a small table -- and only that is
    joined with the host list, so the join never sees individual lines.
    """
    per_host = _count(counted(logs, pattern, key=key, columns=("host", "level")), "host", "level")
    with_service = per_host.join(hosts.select("host", "service"), "host", "left")
    cube = with_service.cube("service", "level").agg(
        F.sum("cnt").alias("cnt"), F.grouping("service").alias("gs"), F.grouping("level").alias("gl")
    )
    return cube.select(
        F.when(F.col("gs") == 1, F.lit("*ALL*")).otherwise(F.col("service")).alias("service"),
        F.when(F.col("gl") == 1, F.lit("*ALL*")).otherwise(F.col("level")).alias("level"),
        F.col("cnt").cast("long").alias("cnt"),
    )


MAIN_LEVELS = ("DEBUG", "INFO", "WARN", "ERROR")


def interval_level_pivot(logs: DataFrame, pattern: str = DEFAULT_PATTERN, *, key=None) -> DataFrame:
    """One row per 5-second slot with a count column per main level and one for the rest."""
    r1 = count_by_interval_level(logs, pattern, key=key)
    sums = [
        F.sum(F.when(F.col("level") == lv, F.col("cnt")).otherwise(0)).cast("long").alias(f"{lv.lower()}_cnt")
        for lv in MAIN_LEVELS
    ]
    other = F.sum(F.when(~F.col("level").isin(*MAIN_LEVELS), F.col("cnt")).otherwise(0)).cast("long")
    out = r1.groupBy("slot", "bucket").agg(*sums, other.alias("other_cnt"))
    return out.select("slot", "bucket", "debug_cnt", "info_cnt", "warn_cnt", "error_cnt", "other_cnt")


def error_share_by_interval(logs: DataFrame, pattern: str = DEFAULT_PATTERN, *, key=None) -> DataFrame:
    r1 = count_by_interval_level(logs, pattern, key=key)
    err = F.when(level_equals_ignore_case("level", "ERROR"), F.col("cnt")).otherwise(0)
    out = r1.groupBy("slot", "bucket").agg(
        F.sum("cnt").cast("long").alias("total_cnt"), F.sum(err).cast("long").alias("error_cnt")
    )
    return out.withColumn("error_share", F.col("error_cnt").cast("double") / F.col("total_cnt"))


def interval_rollup_counts(logs: DataFrame, pattern: str = DEFAULT_PATTERN, *, key=None) -> DataFrame:
    """Counts per level at 5-second, hourly and overall grain, all from report 1's rows.

    With offset 0 an hour is exactly 720 five-second slots, so the coarser grains
    are sums over report 1 and the lines are read once.
    """
    r1 = count_by_interval_level(logs, pattern, key=key)
    fine = r1.select(F.lit("slot5").alias("grain"), "slot", "bucket", "level", "cnt")
    hour_slot = F.call_function("div", F.col("slot") - F.pmod(F.col("slot"), F.lit(720)), F.lit(720))
    hourly = r1.groupBy(hour_slot.alias("slot"), "level").agg(F.sum("cnt").cast("long").alias("cnt"))
    hourly = hourly.select(
        F.lit("hour").alias("grain"), "slot", bucket_label("slot", 3600).alias("bucket"), "level", "cnt"
    )
    overall = r1.groupBy("level").agg(F.sum("cnt").cast("long").alias("cnt")).select(
        F.lit("all").alias("grain"), F.lit(None).cast("long").alias("slot"),
        F.lit(None).cast("string").alias("bucket"), "level", "cnt",
    )
    return fine.unionByName(hourly).unionByName(overall)


def rank_within(df: DataFrame, group: Sequence[str], value: str, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1 + number of rows of the same group with a larger ``value``.

    Built from a histogram of (group, value): its cumulative counts give each
    value's rank, and a join hands the rank back to the rows. The histogram has
    one row per distinct value per group, so no task holds a whole group.
    """
    hist = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(*group, value, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("long").alias(name))
    return df.join(ranks, [*group, value])


def busiest_intervals_all_levels(logs: DataFrame, pattern: str = DEFAULT_PATTERN, *, key=None) -> DataFrame:
    r1 = count_by_interval_level(logs, pattern, key=key)
    return rank_within(r1, ["level"], "cnt").select("level", "slot", "bucket", "cnt", "rank")


def distinct_messages_by_level(logs: DataFrame, pattern: str = DEFAULT_PATTERN, *, key=None) -> DataFrame:
    lines = counted(logs, pattern, key=key, columns=("level", "message"))
    return lines.groupBy("level").agg(
        F.count(F.lit(1)).alias("cnt"), F.count_distinct("message").alias("distinct_messages")
    )


def longest_messages_per_level(
    logs: DataFrame, pattern: str = DEFAULT_PATTERN, top: int = 3, *, key=None, key_columns=("file_path", "byte_offset")
) -> DataFrame:
    """Lines whose message-length rank within their level is at most ``top`` (ties share a rank)."""
    lines = counted(logs, pattern, key=key, columns=(*key_columns, "level", "message"))
    lines = lines.withColumn("message_length", utf16_length("message"))
    hist = lines.groupBy("level", "message_length").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("level").orderBy(F.col("message_length").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        "level", "message_length", (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("long").alias("rank")
    ).where(F.col("rank") <= top)
    return lines.join(ranks, ["level", "message_length"]).select(
        "level", "rank", "message_length", *key_columns, "message"
    )


def message_length_histogram(
    logs: DataFrame, pattern: str = DEFAULT_PATTERN, bin_width: int = 10, *, key=None
) -> DataFrame:
    lines = counted(logs, pattern, key=key, extra={"message_length": utf16_length("message")})
    start = (F.call_function("div", F.col("message_length"), F.lit(bin_width)) * bin_width).cast("long")
    return _count(lines.withColumn("bin_start", start), "level", "bin_start")


def first_pattern_match(logs: DataFrame, pattern: str = DEFAULT_PATTERN, *, key=None, key_columns=("file_path", "byte_offset")) -> DataFrame:
    """The leftmost match in each matching message with its 1-based UTF-16 start and length."""
    lines = logs.where(F.col("message").isNotNull() & F.col("message").rlike(pattern))
    lines = one_per_line(lines, key, [*key_columns, "level", "message"])
    m = F.regexp_extract("message", pattern, 0)
    start = F.regexp_instr("message", F.lit(pattern), F.lit(0))
    return lines.select(
        *key_columns,
        "level",
        m.alias("first_match"),
        start.cast("int").alias("match_start"),
        utf16_length(m).cast("int").alias("match_length"),
    )


def all_pattern_matches(logs: DataFrame, pattern: str = DEFAULT_PATTERN, *, key=None, key_columns=("file_path", "byte_offset")) -> DataFrame:
    """Every non-overlapping non-empty match, left to right, numbered from 1."""
    lines = logs.where(F.col("message").isNotNull() & F.col("message").rlike(pattern))
    lines = one_per_line(lines, key, [*key_columns, "message"])
    found = F.filter(F.regexp_extract_all("message", F.lit(pattern), F.lit(0)), lambda x: x != "")
    exploded = lines.select(*key_columns, F.posexplode(found).alias("pos", "match"))
    return exploded.select(*key_columns, (F.col("pos") + 1).cast("int").alias("match_no"), "match")


def multi_pattern_counts(logs: DataFrame, patterns: Sequence[tuple[int, str]], *, key=None) -> DataFrame:
    """Counted lines per (setting_id, level) for several patterns, in one pass over the lines.

    ``patterns`` is a configuration list of (setting_id, pattern). Each pattern
    becomes its own literal ``rlike`` (compiled once per task), every line yields
    the ids of the patterns it matches, and one aggregate counts them.
    """
    if not patterns:
        return logs.sparkSession.createDataFrame([], "setting_id int, pattern string, level string, cnt bigint")
    msg = F.col("message")
    ids = F.filter(
        F.array(*[F.when(msg.rlike(p), F.lit(int(sid))) for sid, p in patterns]), lambda x: x.isNotNull()
    )
    usable = logs.where(msg.isNotNull() & (F.col("n_tokens") >= 3)).withColumn("_ids", ids)
    usable = usable.where(F.size("_ids") > 0)
    lines = one_per_line(usable, key, ["level", "_ids"])
    per = lines.select("level", F.explode("_ids").alias("setting_id"))
    counts = per.groupBy("setting_id", "level").agg(F.count(F.lit(1)).alias("cnt"))
    names = logs.sparkSession.createDataFrame(
        [(int(s), p) for s, p in patterns], "setting_id int, pattern string"
    )
    return counts.join(names, "setting_id").select("setting_id", "pattern", "level", "cnt")



def caused_by_exception_counts(lines: DataFrame) -> DataFrame:
    """Per host and exception class, the ``Caused by:`` continuation lines naming it.

    ``lines`` holds one row per physical line with ``host`` and ``value``. The
    class is the text after ``Caused by: `` up to the first ``:`` or white space;
    lines naming no class are left out.
    """
    cause = F.regexp_extract("value", r"^Caused by: ([^:\s]+)", 1)
    named = lines.where(F.col("value").startswith("Caused by: ")).select("host", cause.alias("exception"))
    return named.where(F.col("exception") != "").groupBy("host", "exception").agg(F.count(F.lit(1)).alias("cnt"))
