"""The report queries over the delivered-lines tables, as functions of ``(spark, data_dir)``.

Each function reads the tables under ``data_dir`` with their declared schemas,
composes the operators of :mod:`logtally.operators` and returns a DataFrame.
Those that write files, rank rows or read an intermediate table several times run
jobs for it before they return.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.columns import (
    DEFAULT_PATTERN,
    check_interval,
    has_tokens,
    level_equals_ignore_case,
    utf16_length,
)
from logtally.functions.columns import bucket_label as bucket_label_column
from logtally.functions.settings import validate_settings
from logtally.operators import reports as R
from logtally.operators.records import (
    counted_lines,
    matches,
    filter_level,
    filter_pattern,
    one_per_line,
    parse_logs,
    with_bucket_label,
    with_time_of_day,
    with_time_slot,
)
from logtally.plans import jobs
from logtally.plans.inputs import parsed_deliveries, per_line
from logtally.plans.workspace import new_job_dir
from logtally.sinks.report_files import format_report, write_report
from logtally.sources import tables
from logtally.sources.tables import LINE_KEY

KEY = list(LINE_KEY)


# ---------------------------------------------------------------- reading and parsing


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per physical line: file_path, byte_offset, host, value (BOM removed)."""
    return tables.read_log_lines(spark, data_dir)


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_line(spark, data_dir, ["host", "time_text", "level", "message", "n_tokens"])


def filter_matching_messages(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    lines = filter_pattern(parsed_deliveries(spark, data_dir), pattern)
    return one_per_line(lines, KEY, ["level", "message"])


def filter_level_ignore_case(
    spark: SparkSession, data_dir: str, level: str = "ERROR", pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    lines = filter_level(filter_pattern(parsed_deliveries(spark, data_dir), pattern), level)
    return one_per_line(lines, KEY, ["level"])


def time_of_day_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_line(spark, data_dir, ["time_text", "time_ms"])


def time_slot(spark: SparkSession, data_dir: str, interval_seconds: int = 5, utc_offset_seconds: int = 0) -> DataFrame:
    check_interval(interval_seconds)
    timed = with_time_slot(per_line(spark, data_dir, ["time_ms"]), interval_seconds, utc_offset_seconds)
    return timed.select(*KEY, "time_ms", "slot")


def bucket_label(spark: SparkSession, data_dir: str, interval_seconds: int = 5, utc_offset_seconds: int = 0) -> DataFrame:
    slots = time_slot(spark, data_dir, interval_seconds, utc_offset_seconds)
    return with_bucket_label(slots, interval_seconds, utc_offset_seconds).select(*KEY, "slot", "bucket")


def message_length_utf16(spark: SparkSession, data_dir: str) -> DataFrame:
    lengths = per_line(spark, data_dir, [utf16_length("message").alias("message_length")])
    return lengths.where(F.col("message_length").isNotNull())


# ---------------------------------------------------------------- the four reports


def count_by_interval_level(
    spark: SparkSession,
    data_dir: str,
    pattern: str = DEFAULT_PATTERN,
    interval_seconds: int = 5,
    utc_offset_seconds: int = 0,
) -> DataFrame:
    return R.count_by_interval_level(
        parsed_deliveries(spark, data_dir), pattern, interval_seconds, utc_offset_seconds, key=KEY
    )


def interval_counts_for_level(
    spark: SparkSession,
    data_dir: str,
    pattern: str = DEFAULT_PATTERN,
    level: str = "ERROR",
    interval_seconds: int = 5,
    utc_offset_seconds: int = 0,
) -> DataFrame:
    return R.interval_counts_for_level(
        parsed_deliveries(spark, data_dir), pattern, level, interval_seconds, utc_offset_seconds, key=KEY
    )


def count_by_level(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return R.count_by_level(parsed_deliveries(spark, data_dir), pattern, key=KEY)


def max_length_by_level(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return R.max_length_by_level(parsed_deliveries(spark, data_dir), pattern, key=KEY)


def rank_intervals(
    spark: SparkSession,
    data_dir: str,
    pattern: str = DEFAULT_PATTERN,
    level: str = "ERROR",
    interval_seconds: int = 5,
    utc_offset_seconds: int = 0,
) -> DataFrame:
    return R.rank_intervals(
        parsed_deliveries(spark, data_dir), pattern, level, interval_seconds, utc_offset_seconds, key=KEY
    )


def order_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    report = count_by_interval_level(spark, data_dir)
    return R.order_by_key(report).select("position", "slot", "bucket", "level", "cnt")


def format_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return format_report(count_by_interval_level(spark, data_dir).select("bucket", "level", "cnt"))


def write_sorted_report(
    spark: SparkSession, data_dir: str, num_files: int = 1, output_path: str | None = None
) -> DataFrame:
    """Write report 1 as ordered part files and return the written lines with their numbers."""
    path = output_path or new_job_dir(spark, "sorted-report")
    report = count_by_interval_level(spark, data_dir).checkpoint(eager=True)
    write_report(report, path, ["bucket", "level", "slot"], num_files, columns=["bucket", "level", "cnt"])
    return jobs.report_lines("interval_level", report).select("line_no", "line")


# ---------------------------------------------------------------- end-to-end jobs


def _job_options(**kw) -> jobs.ReportOptions:
    return jobs.ReportOptions(**{k: v for k, v in kw.items() if v is not None})


def interval_level_report_job(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    pattern: str = DEFAULT_PATTERN,
    interval_seconds: int = 5,
    utc_offset_seconds: int = 0,
    num_files: int = 1,
    on_malformed: str = "drop",
) -> DataFrame:
    options = _job_options(
        pattern=pattern,
        interval_seconds=interval_seconds,
        utc_offset_seconds=utc_offset_seconds,
        num_files=num_files,
        on_malformed=on_malformed,
    )
    path = output_path or new_job_dir(spark, "interval-level")
    return jobs.interval_level_job(parsed_deliveries(spark, data_dir), path, options, KEY)


def busiest_intervals_report_job(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    intermediate_path: str | None = None,
    pattern: str = DEFAULT_PATTERN,
    level: str = "ERROR",
    interval_seconds: int = 5,
    utc_offset_seconds: int = 0,
    num_files: int = 1,
    on_malformed: str = "drop",
) -> DataFrame:
    options = _job_options(
        pattern=pattern,
        level=level,
        interval_seconds=interval_seconds,
        utc_offset_seconds=utc_offset_seconds,
        num_files=num_files,
        on_malformed=on_malformed,
    )
    path = output_path or new_job_dir(spark, "busiest-intervals")
    mid = intermediate_path or path + "-unranked"
    return jobs.busiest_intervals_job(parsed_deliveries(spark, data_dir), path, mid, options, KEY)


def level_count_report_job(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    pattern: str = DEFAULT_PATTERN,
    num_files: int = 1,
    on_malformed: str = "drop",
) -> DataFrame:
    options = _job_options(pattern=pattern, num_files=num_files, on_malformed=on_malformed)
    path = output_path or new_job_dir(spark, "level-count")
    return jobs.level_count_job(parsed_deliveries(spark, data_dir), path, options, KEY)


def longest_message_report_job(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    pattern: str = DEFAULT_PATTERN,
    num_files: int = 1,
    on_malformed: str = "drop",
) -> DataFrame:
    options = _job_options(pattern=pattern, num_files=num_files, on_malformed=on_malformed)
    path = output_path or new_job_dir(spark, "longest-message")
    return jobs.longest_message_job(parsed_deliveries(spark, data_dir), path, options, KEY)


def settings_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_settings(tables.read_table(spark, data_dir, "report_settings"))


@dataclass(frozen=True)
class SavedSetting:
    """One valid saved report configuration, with nulls resolved to their defaults."""

    setting_id: int
    report: str
    pattern: str
    interval_seconds: int | None
    utc_offset_seconds: int
    level: str
    num_files: int

    @property
    def timed(self) -> bool:
        return self.report in ("interval_level", "busiest_intervals")


def valid_settings(settings: DataFrame) -> list[SavedSetting]:
    """The valid rows of a (small) settings table, brought to the driver to plan the runs."""
    checked = validate_settings(settings).where("valid").join(settings, "setting_id")
    out = []
    for row in checked.orderBy("setting_id").collect():
        name = row["report"].strip().lower()
        timed = name in ("interval_level", "busiest_intervals")
        out.append(
            SavedSetting(
                setting_id=int(row["setting_id"]),
                report=name,
                pattern=row["pattern"],
                interval_seconds=int(row["interval_seconds"]) if timed else None,
                utc_offset_seconds=int(row["utc_offset_seconds"] or 0),
                level=row["level"] if row["level"] is not None else "ERROR",
                num_files=int(row["num_files"]),
            )
        )
    return out


def saved_setting_counts(logs: DataFrame, plans: list[SavedSetting], key=KEY) -> DataFrame:
    """Counted lines of every saved setting, in one pass over ``logs``.

    Each line carries the numbers of the patterns that its message matches; every
    different pattern is tested once a line. Lines are de-duplicated once on their
    key, then exploded by the settings that count them and aggregated per
    (setting_id, slot, level) with the line count and the longest message. ``slot``
    is null for settings that do not read the time.
    """
    spark = logs.sparkSession
    patterns = list(dict.fromkeys(p.pattern for p in plans))
    hits = F.filter(F.array(*[F.when(matches(x), F.lit(i)) for i, x in enumerate(patterns)]), lambda x: x.isNotNull())
    # Spark would test all patterns again to filter lines before an inner explode or a condition on the hits.
    lines = logs.where(has_tokens("value", 3)).select("*", F.explode_outer(F.filter(F.array(hits), lambda x: F.size(x) > 0)).alias("_hits"))
    lines = with_time_of_day(lines.where(F.col("_hits").isNotNull())).withColumn("message_length", utf16_length("message"))
    per_line = one_per_line(lines, key, ["level", "time_ms", "message_length", "_hits"])
    tests = []
    for p in plans:
        cond = F.array_contains("_hits", patterns.index(p.pattern))
        if p.timed:
            cond = cond & F.col("time_ms").isNotNull()
        if p.report == "busiest_intervals":
            cond = cond & level_equals_ignore_case("level", p.level)
        tests.append(F.when(cond, F.lit(p.setting_id)))
    ids = F.filter(F.array(*tests), lambda x: x.isNotNull())
    meta = spark.createDataFrame(
        [(p.setting_id, p.interval_seconds, p.utc_offset_seconds) for p in plans],
        "setting_id int, n long, off long",
    )
    exploded = per_line.select("level", "time_ms", "message_length", F.explode(ids).alias("setting_id"))
    joined = exploded.join(meta, "setting_id")
    shifted = F.col("time_ms") - F.col("off") * 1000
    width = F.col("n") * 1000
    slot = F.when(F.col("n").isNotNull(), F.call_function("div", shifted - F.pmod(shifted, width), width))
    return joined.groupBy("setting_id", slot.alias("slot"), "level").agg(
        F.count(F.lit(1)).alias("cnt"), F.max("message_length").cast("long").alias("max_length")
    )


def run_saved_reports(
    spark: SparkSession, logs: DataFrame, settings: DataFrame, output_root: str, key=KEY
) -> DataFrame:
    """Run every valid saved report configuration over parsed ``logs``; one row per written line.

    All settings are evaluated in one pass over the lines
    (:func:`saved_setting_counts`); the small per-setting aggregate is
    materialised once and each setting writes its own folder ``setting-<id>``
    under ``output_root`` from it. Invalid settings are skipped.
    """
    plans = valid_settings(settings)
    if not plans:
        return spark.createDataFrame([], "setting_id int, line_no bigint, line string")
    counts = saved_setting_counts(logs, plans, key).checkpoint(eager=True)
    results = []
    for p in plans:
        mine = counts.where(F.col("setting_id") == p.setting_id)
        out = os.path.join(output_root, f"setting-{p.setting_id}")
        if p.timed:
            bucket = bucket_label_column("slot", p.interval_seconds, p.utc_offset_seconds)
            if p.report == "interval_level":
                report = mine.select("slot", bucket.alias("bucket"), "level", "cnt")
                rows = jobs.write_interval_level(report, out, p.num_files)
            else:
                report = mine.select("cnt", bucket.alias("bucket"), "level", "slot")
                rows = jobs.write_busiest_intervals(report, out, out + "-unranked", p.num_files)
        elif p.report == "level_count":
            rows = jobs.write_by_level(mine.select("level", "cnt"), out, p.num_files)
        else:
            rows = jobs.write_by_level(mine.select("level", "max_length"), out, p.num_files)
        lines = jobs.report_lines(p.report, rows)
        results.append(lines.select(F.lit(p.setting_id).cast("int").alias("setting_id"), "line_no", "line"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def run_report(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Run every valid saved configuration of ``data_dir``'s settings table over its log lines."""
    root = output_root or new_job_dir(spark, "saved-reports")
    settings = tables.read_table(spark, data_dir, "report_settings")
    return run_saved_reports(spark, parsed_deliveries(spark, data_dir), settings, root)


# ---------------------------------------------------------------- line quality


def malformed_line_quarantine(
    spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN, output_path: str | None = None
) -> DataFrame:
    """Write the lines the reports cannot use, each once with the first reason that applies, to their
    own table, and return that table. Reports drop these lines and keep running."""
    path = output_path or new_job_dir(spark, "quarantine")
    quarantine_lines(spark, data_dir, pattern).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def quarantine_lines(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """The malformed lines with their reasons: lost, blank, too_few_tokens or bad_time."""
    lines = with_time_of_day(parsed_deliveries(spark, data_dir))
    hit = F.col("message").isNotNull() & F.col("message").rlike(pattern)
    reason = (
        F.when(F.col("value").isNull(), F.lit("lost"))
        .when((F.col("n_tokens") == 0) & (F.col("value") != ""), F.lit("blank"))
        .when(hit & (F.col("n_tokens") < 3), F.lit("too_few_tokens"))
        .when(hit & F.col("time_ms").isNull(), F.lit("bad_time"))
    )
    # Only bad lines carry their text through the shuffle. A copy with text outranks a lost one.
    judged = lines.select(*KEY, "value", reason.alias("reason"))
    copy = F.struct(
        F.col("value").isNotNull().alias("has_text"), "reason", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    )
    best = judged.groupBy(*KEY).agg(F.max(copy).alias("line"))
    return best.where("line.reason IS NOT NULL").select(*KEY, "line.value", "line.reason")


def report_invariant_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check reports 1-4 computed from the same lines; one row per check."""
    matching = filter_pattern(parsed_deliveries(spark, data_dir)).select(*KEY, "value")
    return check_reports(parse_logs(matching.checkpoint(eager=True)))  # four reports read them


def check_reports(logs: DataFrame) -> DataFrame:
    """One row per check on the four reports over parsed ``logs``: ``check_name`` and whether it ``holds``."""
    r1 = R.count_by_interval_level(logs, key=KEY).checkpoint(eager=True)
    r2 = R.rank_intervals(logs, key=KEY).checkpoint(eager=True)
    r3 = R.count_by_level(logs, key=KEY)
    r4 = R.max_length_by_level(logs, key=KEY)
    untimed = one_per_line(
        with_time_of_day(counted_lines(logs, timed=False)).where(F.col("time_ms").isNull()), KEY, ["level"]
    ).groupBy("level").agg(F.count(F.lit(1)).alias("bad"))
    r1_sum = r1.groupBy("level").agg(F.sum("cnt").alias("s"))
    interval_sum = (
        r3.join(r1_sum, "level", "full")
        .join(untimed, "level", "full")
        .select(
            (F.coalesce("s", F.lit(0)) + F.coalesce("bad", F.lit(0)) == F.coalesce("cnt", F.lit(-1))).alias("ok")
        )
    )
    r1_err = r1.where(level_equals_ignore_case("level", "ERROR")).select("cnt", "bucket", "level", "slot")
    r2_rows = r2.select("cnt", "bucket", "level", "slot")
    subset = r1_err.exceptAll(r2_rows).union(r2_rows.exceptAll(r1_err)).select(F.lit(False).alias("ok"))
    order = r2.alias("a").join(r2.alias("b"), F.col("b.position") == F.col("a.position") + 1).select(
        (F.col("b.cnt") <= F.col("a.cnt")).alias("ok")
    )
    keys_unique = r1.groupBy("slot", "level").count().select((F.col("count") == 1).alias("ok"))
    buckets = r1.select(
        (F.pmod(F.expr("cast(substr(bucket, 7, 2) as int)"), F.lit(5)) == 0).alias("ok")
    )
    same_levels = r3.select("level").exceptAll(r4.select("level")).union(
        r4.select("level").exceptAll(r3.select("level"))
    ).select(F.lit(False).alias("ok"))

    def holds(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.coalesce(F.bool_and("ok"), F.lit(True)).alias("holds")).select(
            F.lit(name).alias("check_name"), "holds"
        )

    return (
        holds("interval_sum", interval_sum)
        .unionByName(holds("ranked_subset", subset))
        .unionByName(holds("ranked_order", order))
        .unionByName(holds("interval_keys", keys_unique.unionByName(buckets)))
        .unionByName(holds("same_levels", same_levels))
    )
