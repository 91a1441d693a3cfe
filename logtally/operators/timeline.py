"""Time-aware analyses: file dates, real timestamps, per-file sequences and daily views.

Inputs are parsed logs (see :func:`~logtally.operators.records.parse_logs`) with
``file_path`` and ``byte_offset``, the file manifest (``file_path``, ``host``,
``log_date``) and the host list (``host``, ``utc_offset_seconds``).

Joins with the manifest and host list happen after lines are aggregated
wherever the result allows it (per file first, then per date), so the joins see
a few rows per file rather than every line. Per-file sequences (rollovers, gaps,
sessions, runs) use windows partitioned by file and ordered by offset or time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.columns import (
    DEFAULT_PATTERN,
    MS_PER_DAY,
    bucket_label,
    level_equals_ignore_case,
    time_slot,
)
from logtally.operators.ordering import with_position
from logtally.operators.records import counted_lines, one_per_line
from logtally.operators.sequences import (
    OFFSET_CHUNK_BYTES,
    TIME_CHUNK_MS,
    chunk_of,
    with_last_non_null,
    with_previous,
    with_previous_and_count,
    with_running_max,
    with_running_sum,
)

KEY = ("file_path", "byte_offset")
HALF_DAY_MS = 43_200_000
HOUR_MS = 3_600_000


def _div(a: Column, b: int) -> Column:
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b))


def counted_timed(
    logs: DataFrame,
    pattern: str = DEFAULT_PATTERN,
    *,
    key: Sequence[str] | None = KEY,
    level: str | None = None,
    columns: Sequence[str] = ("file_path", "level", "time_ms"),
) -> DataFrame:
    """Counted lines whose time parses (as report 1 counts them), one per physical line."""
    lines = counted_lines(logs, pattern, timed=True, level=level)
    return one_per_line(lines, key, columns)


def dated_interval_level_counts(logs: DataFrame, files: DataFrame, interval_seconds: int = 5) -> DataFrame:
    """Report 1 split by the file's log_date (null for unlisted or undated files)."""
    lines = counted_timed(logs).withColumn("slot", time_slot("time_ms", interval_seconds))
    per_file = lines.groupBy("file_path", "slot", "level").agg(F.count(F.lit(1)).alias("n"))
    dated = per_file.join(files.select("file_path", "log_date"), "file_path", "left")
    out = dated.groupBy("log_date", "slot", "level").agg(F.sum("n").cast("long").alias("cnt"))
    return out.select("log_date", "slot", bucket_label("slot", interval_seconds).alias("bucket"), "level", "cnt")


def level_first_last_seen(logs: DataFrame, files: DataFrame) -> DataFrame:
    lines = counted_timed(logs)
    per_file = lines.groupBy("file_path", "level").agg(
        F.min("time_ms").alias("lo"), F.max("time_ms").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    dated = per_file.join(files.select("file_path", "log_date"), "file_path", "left")
    return dated.groupBy("log_date", "level").agg(
        F.min("lo").alias("first_time_ms"), F.max("hi").alias("last_time_ms"), F.sum("n").cast("long").alias("cnt")
    )


def daily_host_level_counts(logs: DataFrame, files: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    lines = one_per_line(counted_lines(logs, pattern), KEY, ["file_path", "host", "level"])
    per_file = lines.groupBy("file_path", "host", "level").agg(F.count(F.lit(1)).alias("n"))
    dated = per_file.join(files.select("file_path", "log_date"), "file_path", "left")
    return dated.groupBy("log_date", "host", "level").agg(F.sum("n").cast("long").alias("cnt"))


def daily_bucket_profile(logs: DataFrame, files: DataFrame, interval_seconds: int = 300) -> DataFrame:
    """Mean matching lines per time-of-day bucket and level over the dated days."""
    lines = counted_timed(logs).withColumn("slot", time_slot("time_ms", interval_seconds))
    per_file = lines.groupBy("file_path", "slot", "level").agg(F.count(F.lit(1)).alias("n"))
    dated = per_file.join(files.select("file_path", "log_date"), "file_path").where(F.col("log_date").isNotNull())
    dated = dated.groupBy("log_date", "slot", "level").agg(F.sum("n").alias("n")).checkpoint(eager=True)  # small, read twice
    days = dated.agg(F.count_distinct("log_date")).scalar()
    totals = dated.groupBy("slot", "level").agg(F.sum("n").cast("long").alias("total_cnt"))
    return totals.withColumn("days", days).select(
        "slot",
        bucket_label("slot", interval_seconds).alias("bucket"),
        "level",
        "total_cnt",
        (F.col("total_cnt") / F.col("days")).alias("mean_cnt"),
    )


def anomalous_intervals(
    logs: DataFrame, files: DataFrame, interval_seconds: int = 300, min_count: int = 5, sigmas: float = 3.0
) -> DataFrame:
    """(date, bucket) pairs whose error count is far above that bucket's mean over all dates.

    Means and population deviations over every date (zeros included) come from
    per-slot sums of c and c squared, so no date-by-slot grid is built.
    """
    lines = counted_timed(logs, columns=("file_path", "level", "time_ms"))
    lines = lines.withColumn("slot", time_slot("time_ms", interval_seconds))
    per_file = lines.groupBy("file_path", "slot", "level").agg(F.count(F.lit(1)).alias("n"))
    dated = per_file.join(files.select("file_path", "log_date"), "file_path").where(F.col("log_date").isNotNull())
    dated = dated.groupBy("log_date", "slot", "level").agg(F.sum("n").alias("n")).checkpoint(eager=True)  # small, read several times
    n_dates = dated.agg(F.count_distinct("log_date")).scalar()
    errors = dated.where(level_equals_ignore_case("level", "ERROR"))
    c = errors.groupBy("log_date", "slot").agg(F.sum("n").cast("long").alias("cnt"))
    stats = c.groupBy("slot").agg(F.sum("cnt").alias("s1"), F.sum(F.col("cnt") * F.col("cnt")).alias("s2"))
    stats = stats.withColumn("dates", n_dates).select(
        "slot",
        (F.col("s1") / F.col("dates")).alias("mean_cnt"),
        F.sqrt(F.greatest(F.col("s2") / F.col("dates") - (F.col("s1") / F.col("dates")) ** 2, F.lit(0.0))).alias(
            "std_cnt"
        ),
    )
    flagged = c.join(stats, "slot").where(
        (F.col("cnt") >= min_count) & (F.col("cnt") > F.col("mean_cnt") + sigmas * F.col("std_cnt"))
    )
    return flagged.select(
        "log_date", "slot", bucket_label("slot", interval_seconds).alias("bucket"), "cnt", "mean_cnt", "std_cnt"
    )


def sliding_window_error_counts(
    logs: DataFrame, window_seconds: int = 60, step_seconds: int = 5, *, key: Sequence[str] | None = KEY
) -> DataFrame:
    """Error lines per window [w*step, w*step + width) for every integer w.

    Lines are first counted per step-sized slot; each slot then contributes to the
    width/step windows that cover it, so the expansion works on slot counts, not
    on lines.
    """
    if window_seconds % step_seconds:
        raise ValueError("window_seconds must be a multiple of step_seconds")
    per = window_seconds // step_seconds
    lines = counted_timed(logs, key=key, level="ERROR", columns=("level", "time_ms"))
    slots = lines.groupBy(time_slot("time_ms", step_seconds).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    spread = slots.select(F.explode(F.sequence(F.col("slot") - (per - 1), F.col("slot"))).alias("w"), "n")
    out = spread.groupBy("w").agg(F.sum("n").cast("long").alias("cnt"))
    return out.select(
        (F.col("w") * (step_seconds * 1000)).cast("long").alias("window_start_ms"),
        bucket_label("w", step_seconds).alias("window_label"),
        "cnt",
    )


def zero_filled_interval_counts(logs: DataFrame, interval_seconds: int = 5, *, key=KEY) -> DataFrame:
    """Report 1 per level as a gap-free slot series from the level's first to last slot.

    Only times below 24 hours take part, so a level's series has at most one
    day of slots (17,280 at 5 s) and the generated range is bounded.
    """
    lines = counted_timed(logs, key=key, columns=("level", "time_ms")).where(F.col("time_ms") < MS_PER_DAY)
    counts = lines.groupBy(time_slot("time_ms", interval_seconds).alias("slot"), "level").agg(
        F.count(F.lit(1)).alias("cnt")
    ).checkpoint(eager=True)  # at most a day of slots for each level, read twice
    spans = counts.groupBy("level").agg(F.min("slot").alias("lo"), F.max("slot").alias("hi"))
    grid = spans.select("level", F.explode(F.sequence("lo", "hi")).alias("slot"))
    filled = grid.join(counts, ["level", "slot"], "left")
    return filled.select(
        "level",
        "slot",
        bucket_label("slot", interval_seconds).alias("bucket"),
        F.coalesce("cnt", F.lit(0)).cast("long").alias("cnt"),
    )


def error_burst_sessions(logs: DataFrame, gap_ms: int = 30_000) -> DataFrame:
    """Per file, error lines grouped into sessions split by gaps longer than ``gap_ms``."""
    lines = counted_timed(logs, level="ERROR", columns=("file_path", "byte_offset", "time_ms"))
    lines = lines.withColumn("_chunk", chunk_of("time_ms", TIME_CHUNK_MS)).checkpoint(eager=True)  # read twice by the chunked scan
    order = ["time_ms", "byte_offset"]

    def starts_session(t: Column, prev: Column) -> Column:
        return F.coalesce(t - prev > gap_ms, F.lit(True))

    starts = with_previous_and_count(
        lines, ["file_path"], "_chunk", order, "time_ms", starts_session, "_prev", "session"
    )
    return starts.groupBy("file_path", "session").agg(
        F.min("time_ms").alias("session_start_ms"),
        F.max("time_ms").alias("session_end_ms"),
        F.count(F.lit(1)).alias("lines"),
    ).drop("session")


def busy_interval_runs(logs: DataFrame, min_lines: int = 3, interval_seconds: int = 5) -> DataFrame:
    """Runs of consecutive slots of one file that each hold at least ``min_lines`` error lines."""
    lines = counted_timed(logs, level="ERROR", columns=("file_path", "level", "time_ms"))
    per_slot = lines.groupBy("file_path", time_slot("time_ms", interval_seconds).alias("slot")).agg(
        F.count(F.lit(1)).alias("n")
    )
    busy = per_slot.where(F.col("n") >= min_lines)
    w = Window.partitionBy("file_path").orderBy("slot")
    islands = busy.withColumn("grp", F.col("slot") - F.row_number().over(w))
    runs = islands.groupBy("file_path", "grp").agg(
        F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot"), F.sum("n").cast("long").alias("cnt")
    )
    return runs.select(
        "file_path",
        "first_slot",
        "last_slot",
        bucket_label("first_slot", interval_seconds).alias("first_bucket"),
        (F.col("last_slot") - F.col("first_slot") + 1).alias("slots"),
        "cnt",
    )


def cross_host_incident_groups(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Connected groups of same-date runs whose slot ranges overlap or touch.

    On a line, overlapping intervals form a component exactly when, sorted by
    start, each next start is at most the running maximum end plus one; a new
    group starts otherwise. The scan runs per date in chunks of an hour of slots
    with a per-chunk carry, so a date holding most runs still spreads over tasks.
    """
    dated = runs.join(files.select("file_path", "log_date", "host"), "file_path").where(F.col("log_date").isNotNull())
    # runs are a small aggregate of the lines; materialising them keeps the three
    # scans below from re-planning the line pipeline each time
    dated = dated.withColumn("_chunk", chunk_of("first_slot", 720)).checkpoint(eager=True)
    order = ["first_slot", "last_slot", "file_path"]
    reach = with_running_max(dated, ["log_date"], "_chunk", order, "last_slot", "_reach")
    prev = with_previous(reach, ["log_date"], "_chunk", order, "_reach", "_prev_reach")
    flagged = prev.withColumn("new", F.when(F.col("first_slot") <= F.col("_prev_reach") + 1, 0).otherwise(1))
    grouped = with_running_sum(flagged, ["log_date"], "_chunk", order, "new", "grp")
    stats = grouped.groupBy("log_date", "grp").agg(
        F.min("first_slot").alias("group_first_slot"),
        F.max("last_slot").alias("group_last_slot"),
        F.count(F.lit(1)).alias("group_runs"),
        F.count_distinct("host").alias("group_hosts"),
    )
    return grouped.join(stats, ["log_date", "grp"]).select(
        "file_path", "first_slot", "log_date", "group_first_slot", "group_last_slot", "group_runs", "group_hosts"
    )


def out_of_order_lines(lines: DataFrame, max_drop_ms: int = HOUR_MS) -> DataFrame:
    """Lines whose time is 1 ms to ``max_drop_ms`` earlier than the previous timed line of the file.

    ``lines`` holds one row per physical line with ``file_path``, ``byte_offset``
    and ``time_ms``.
    """
    timed = lines.where(F.col("time_ms").isNotNull()).withColumn(
        "_chunk", chunk_of("byte_offset", OFFSET_CHUNK_BYTES)
    )
    timed = timed.checkpoint(eager=True)  # read twice by the chunked scan
    with_prev = with_previous(timed, ["file_path"], "_chunk", ["byte_offset"], "time_ms", "prev_time_ms")
    late = with_prev.withColumn("lateness_ms", F.col("prev_time_ms") - F.col("time_ms")).where(
        F.col("lateness_ms").between(1, max_drop_ms)
    )
    return late.select("file_path", "byte_offset", "time_ms", "prev_time_ms", "lateness_ms")


def day_shifts(lines: DataFrame) -> DataFrame:
    """Add ``day_shift``: midnight rollovers up to each line of a file, walking by offset.

    ``lines`` holds one row per physical line with ``file_path``, ``byte_offset``
    and ``time_ms``; only times within one day take part. A drop of more than
    twelve hours from the previous taking-part line is a rollover.
    """
    part = lines.where(F.col("time_ms").between(0, MS_PER_DAY - 1)).withColumn(
        "_chunk", chunk_of("byte_offset", OFFSET_CHUNK_BYTES)
    )
    # the chunked scan reads its input twice (rows and chunk summaries); materialise
    # the narrow de-duplicated lines once instead of re-reading and re-parsing them
    part = part.checkpoint(eager=True)

    def rolls_over(t: Column, prev: Column) -> Column:
        return F.coalesce(prev - t > HALF_DAY_MS, F.lit(False))

    shifted = with_previous_and_count(
        part, ["file_path"], "_chunk", ["byte_offset"], "time_ms", rolls_over, "_prev", "day_shift"
    )
    return shifted.withColumn("day_shift", F.col("day_shift").cast("int")).drop("_prev", "_chunk")


def event_timestamp_ms(log_date: Column, day_shift: Column, time_ms: Column, offset_seconds: Column) -> Column:
    """Milliseconds since the epoch of a line: file date + rollovers + time of day - host offset."""
    days = F.unix_date(log_date).cast("long") + day_shift
    return days * MS_PER_DAY + time_ms - offset_seconds.cast("long") * 1000


def line_timestamps(lines: DataFrame, files: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add ``day_shift`` and ``event_ts`` (UTC) to one-row-per-line input with ``host``.

    ``event_ts`` is null when the file is unlisted or undated or the host's clock
    offset is unknown.
    """
    shifted = day_shifts(lines)
    dated = shifted.join(files.select("file_path", "log_date"), "file_path", "left")
    offs = dated.join(hosts.select("host", "utc_offset_seconds"), "host", "left")
    ms = event_timestamp_ms(F.col("log_date"), F.col("day_shift"), F.col("time_ms"), F.col("utc_offset_seconds"))
    return offs.withColumn("event_ms", ms).withColumn("event_ts", F.timestamp_millis("event_ms"))


def utc_hour_level_counts(lines: DataFrame, files: DataFrame, hosts: DataFrame) -> DataFrame:
    """Counted lines per real UTC hour and level.

    ``lines`` holds one row per physical line with ``host``, ``time_ms`` and a
    boolean ``counted``; every line with a valid time takes part in the rollover
    walk, and only counted lines are tallied.
    """
    stamped = line_timestamps(lines, files, hosts).where(F.col("counted") & F.col("event_ms").isNotNull())
    hour = F.timestamp_millis(_div(F.col("event_ms"), HOUR_MS) * HOUR_MS)
    return stamped.groupBy(hour.alias("utc_hour"), "level").agg(F.count(F.lit(1)).alias("cnt"))


def ingest_lag_by_host(deliveries: DataFrame, stamps: DataFrame, late_seconds: float = 3600.0) -> DataFrame:
    """Per host: deliveries, lower-median lag, maximum lag and share of lags above ``late_seconds``.

    The exact lower median comes from a global sort of (host, lag): range
    partitioning splits even the busiest host over many tasks, each host's first
    global position and size locate its ceil(n/2)-th value, and an equi-join on
    position picks it out.
    """
    lag = (F.unix_micros("shipped_at") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    rows = deliveries.where(F.col("shipped_at").isNotNull()).join(
        stamps.where(F.col("event_ts").isNotNull()).select(*KEY, "event_ts"), list(KEY)
    ).select("host", lag.alias("lag_s"))
    ranked = with_position(rows, ["host", "lag_s"], "pos")
    stats = ranked.groupBy("host").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max("lag_s").alias("max_lag_s"),
        F.avg(F.when(F.col("lag_s") > late_seconds, 1.0).otherwise(0.0)).alias("late_share"),
    )
    first = ranked.groupBy("host").agg(F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("n"))
    target = first.select("host", (F.col("first_pos") + F.ceil(F.col("n") / 2) - 1).cast("long").alias("pos"))
    medians = ranked.join(target, ["host", "pos"]).select("host", F.col("lag_s").alias("median_lag_s"))
    return stats.join(medians, "host").select("host", "deliveries", "median_lag_s", "max_lag_s", "late_share")


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, salt_of: Column, salts: int = 64
) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order), with ``position``.

    Rows are first cut to their top ``k`` inside (group, salt) sub-groups, so a
    group holding most rows is split ``salts`` ways; the survivors -- at most
    ``k * salts`` per group -- are ranked again per group.
    """
    salted = df.withColumn("_salt", F.pmod(salt_of, F.lit(salts)))
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order))
    ).where(F.col("_r") <= k)
    final = first.withColumn("position", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return final.where(F.col("position") <= k).drop("_salt", "_r").withColumn(
        "position", F.col("position").cast("long")
    )


def top_error_messages_per_host(logs: DataFrame, k: int = 5, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    lines = one_per_line(counted_lines(logs, pattern, level="ERROR"), KEY, ["host", "message"])
    counts = lines.groupBy("host", "message").agg(F.count(F.lit(1)).alias("cnt"))
    top = top_k_per_group(counts, ["host"], [F.col("cnt").desc(), F.col("message")], k, F.xxhash64("message"))
    return top.select("host", "position", "message", "cnt")


def day_over_day_error_change(logs: DataFrame, files: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Each host's daily error count against the previous calendar day, dates without errors filled with 0."""
    lines = one_per_line(counted_lines(logs, pattern, level="ERROR"), KEY, ["file_path", "host"])
    per_file = lines.groupBy("file_path", "host").agg(F.count(F.lit(1)).alias("n"))
    dated = per_file.join(files.select("file_path", "log_date"), "file_path").where(F.col("log_date").isNotNull())
    daily = dated.groupBy("host", "log_date").agg(F.sum("n").cast("long").alias("cnt")).checkpoint(eager=True)  # small, read twice
    spans = daily.groupBy("host").agg(F.min("log_date").alias("lo"), F.max("log_date").alias("hi"))
    grid = spans.select("host", F.explode(F.sequence("lo", "hi")).alias("log_date"))
    filled = grid.join(daily, ["host", "log_date"], "left").withColumn("cnt", F.coalesce("cnt", F.lit(0)).cast("long"))
    w = Window.partitionBy("host").orderBy("log_date")
    prev = F.lag("cnt").over(w)
    return filled.select("host", "log_date", "cnt", prev.alias("prev_cnt")).withColumn(
        "change", F.col("cnt") - F.col("prev_cnt")
    )


def new_messages_by_date(logs: DataFrame, files: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """For each matching message, its first log date, its lines on that date and in total."""
    lines = one_per_line(counted_lines(logs, pattern), KEY, ["file_path", "message"])
    per_file = lines.groupBy("file_path", "message").agg(F.count(F.lit(1)).alias("n"))
    dated = per_file.join(files.select("file_path", "log_date"), "file_path").where(F.col("log_date").isNotNull())
    daily = dated.groupBy("message", "log_date").agg(F.sum("n").cast("long").alias("n"))
    first = F.min(F.struct("log_date", "n"))
    out = daily.groupBy("message").agg(first.alias("f"), F.sum("n").cast("long").alias("total_cnt"))
    return out.select(
        "message",
        F.col("f.log_date").alias("first_date"),
        F.col("f.n").alias("first_date_cnt"),
        "total_cnt",
    )


def continuation(value: str | Column = "value") -> Column:
    """A stack-trace continuation line starts with a tab or with ``Caused by: ``."""
    v = F.col(value) if isinstance(value, str) else value
    return v.startswith("\t") | v.startswith("Caused by: ")


def trace_columns(value: str = "value") -> list[Column]:
    """Per-line columns :func:`stack_traces` needs: level, the two line kinds, and continuation text."""
    cont = continuation(value)
    event = ~cont & (F.rtrim(value) != "")
    return [
        F.col("level"),
        cont.alias("cont"),
        event.alias("event"),
        F.when(cont, F.col(value)).alias("cont_value"),
    ]


def attached_continuations(lines: DataFrame) -> DataFrame:
    """Each continuation line with the nearest earlier event line of its file: ``anchor`` (its offset) and ``level``.

    ``lines`` holds one row per physical line with ``file_path``, ``byte_offset``
    and the :func:`trace_columns`. Empty lines are neither events nor
    continuations; continuation lines before any event line of their file are
    left out.
    """
    relevant = lines.where(F.col("cont") | F.col("event")).select(
        "file_path",
        "byte_offset",
        F.col("cont_value").alias("value"),
        "cont",
        F.when(F.col("event"), F.struct(F.col("byte_offset").alias("at"), F.col("level").alias("level"))).alias("ev"),
        chunk_of("byte_offset", OFFSET_CHUNK_BYTES).alias("_chunk"),
    )
    relevant = relevant.checkpoint(eager=True)  # read twice by the chunked scan
    marked = with_last_non_null(relevant, ["file_path"], "_chunk", ["byte_offset"], "ev", "a")
    attached = marked.where(F.col("cont") & F.col("a").isNotNull())
    return attached.select("file_path", "byte_offset", "value", F.col("a.at").alias("anchor"), F.col("a.level").alias("level"))


def stack_traces(lines: DataFrame) -> DataFrame:
    """One row per event line with its continuation lines joined into ``trace``.

    ``lines`` is what :func:`attached_continuations` takes.
    """
    grouped = attached_continuations(lines).groupBy("file_path", "anchor").agg(
        F.count(F.lit(1)).alias("frames"),
        F.array_sort(F.collect_list(F.struct("byte_offset", "value"))).alias("parts"),
        F.first("level").alias("level"),
    )
    return grouped.select(
        "file_path",
        F.col("anchor").alias("byte_offset"),
        "level",
        "frames",
        F.array_join(F.transform("parts", lambda p: p["value"]), "\n").alias("trace"),
    )
