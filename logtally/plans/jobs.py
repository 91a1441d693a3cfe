"""End-to-end report jobs: log lines in, ordered headerless text reports out.

Each job builds one lazy plan (parse, match, time, aggregate), materialises the
small aggregated result once in the shared checkpoint folder, writes it as at
most ``num_files`` ordered part files and returns the result rows. Run from the
command line with ``spark-submit -m logtally.plans.jobs`` (see :func:`main`).
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.columns import DEFAULT_PATTERN, check_interval
from logtally.operators.ordering import with_position
from logtally.operators.records import parse_logs
from logtally.operators.reports import (
    count_by_interval_level,
    count_by_level,
    interval_counts_for_level,
    max_length_by_level,
    rank_counts,
)
from logtally.sinks.report_files import format_report, write_report

REPORT_NAMES = ("interval_level", "busiest_intervals", "level_count", "longest_message")


@dataclass(frozen=True)
class ReportOptions:
    """The settings a report run takes; ``level`` is used by busiest_intervals only."""

    pattern: str = DEFAULT_PATTERN
    interval_seconds: int = 5
    utc_offset_seconds: int = 0
    level: str = "ERROR"
    num_files: int = 1
    on_malformed: str = "drop"


def interval_level_job(
    logs: DataFrame, output_path: str, options: ReportOptions = ReportOptions(), key: Sequence[str] | None = None
) -> DataFrame:
    """Report 1 to ``output_path`` as lines ``bucket,level,cnt`` ordered by bucket, level, slot."""
    check_interval(options.interval_seconds)
    report = count_by_interval_level(
        logs,
        options.pattern,
        options.interval_seconds,
        options.utc_offset_seconds,
        key=key,
        on_malformed=options.on_malformed,
    ).checkpoint(eager=True)
    return write_interval_level(report, output_path, options.num_files)


def write_interval_level(report: DataFrame, output_path: str, num_files: int = 1) -> DataFrame:
    """Write report 1 rows as lines ``bucket,level,cnt`` ordered by bucket, level, slot."""
    write_report(report, output_path, ["bucket", "level", "slot"], num_files, columns=["bucket", "level", "cnt"])
    return report


def write_busiest_intervals(
    counts: DataFrame, output_path: str, intermediate_path: str, num_files: int = 1
) -> DataFrame:
    """Write report 2: unranked counts to ``intermediate_path``, then the ranked lines; returns the ranked rows."""
    for path in (output_path, intermediate_path):
        _refuse_existing(counts.sparkSession, path)
    format_report(counts.select("cnt", "bucket", "level")).write.mode("errorifexists").text(intermediate_path)
    ranked = rank_counts(counts)
    write_report(ranked, output_path, ["position"], num_files, columns=["cnt", "bucket", "level"])
    return ranked


def write_by_level(report: DataFrame, output_path: str, num_files: int = 1) -> DataFrame:
    """Write report 3 or 4 rows as lines in binary level order."""
    write_report(report, output_path, ["level"], num_files)
    return report


def busiest_intervals_job(
    logs: DataFrame,
    output_path: str,
    intermediate_path: str,
    options: ReportOptions = ReportOptions(),
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Report 2: unranked ``cnt,bucket,level`` lines to ``intermediate_path``, ranked ones to ``output_path``."""
    check_interval(options.interval_seconds)
    for path in (output_path, intermediate_path):
        _refuse_existing(logs.sparkSession, path)
    counts = interval_counts_for_level(
        logs,
        options.pattern,
        options.level,
        options.interval_seconds,
        options.utc_offset_seconds,
        key=key,
        on_malformed=options.on_malformed,
    ).checkpoint(eager=True)
    return write_busiest_intervals(counts, output_path, intermediate_path, options.num_files)


def level_count_job(
    logs: DataFrame, output_path: str, options: ReportOptions = ReportOptions(), key: Sequence[str] | None = None
) -> DataFrame:
    """Report 3 to ``output_path`` as lines ``level,cnt`` in binary level order."""
    report = count_by_level(logs, options.pattern, key=key, on_malformed=options.on_malformed).checkpoint(eager=True)
    return write_by_level(report, output_path, options.num_files)


def longest_message_job(
    logs: DataFrame, output_path: str, options: ReportOptions = ReportOptions(), key: Sequence[str] | None = None
) -> DataFrame:
    """Report 4 to ``output_path`` as lines ``level,max_length`` in binary level order."""
    report = max_length_by_level(logs, options.pattern, key=key, on_malformed=options.on_malformed).checkpoint(
        eager=True
    )
    return write_by_level(report, output_path, options.num_files)


def report_lines(report_name: str, rows: DataFrame) -> DataFrame:
    """The lines a report writes, numbered in written order: ``line_no``, ``line``."""
    if report_name == "interval_level":
        order, cols = ["bucket", "level", "slot"], ["bucket", "level", "cnt"]
    elif report_name == "busiest_intervals":
        order, cols = ["position"], ["cnt", "bucket", "level"]
    elif report_name in ("level_count", "longest_message"):
        order, cols = ["level"], [c for c in rows.columns if c != "position"]
    else:
        raise ValueError(f"unknown report {report_name!r}")
    if report_name == "busiest_intervals":
        positioned = rows.withColumnRenamed("position", "line_no")
    else:
        positioned = with_position(rows, order, "line_no")
    return positioned.select("line_no", _line(cols))


def _line(cols: Sequence[str]):
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]).alias("line")


def run_one(
    report_name: str,
    logs: DataFrame,
    output_path: str,
    options: ReportOptions = ReportOptions(),
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Run the report called ``report_name`` (spaces trimmed, case ignored) and return its rows."""
    name = report_name.strip().lower()
    if name == "interval_level":
        return interval_level_job(logs, output_path, options, key)
    if name == "busiest_intervals":
        return busiest_intervals_job(logs, output_path, output_path + "-unranked", options, key)
    if name == "level_count":
        return level_count_job(logs, output_path, options, key)
    if name == "longest_message":
        return longest_message_job(logs, output_path, options, key)
    raise ValueError(f"unknown report {report_name!r}; expected one of {REPORT_NAMES}")


def run_report(
    spark: SparkSession,
    report: str,
    input_path: str,
    output_path: str,
    input_format: str = "text",
    recursive: bool = False,
    **options,
) -> DataFrame:
    """Run one report from a log location to a report folder and return its rows.

    ``input_format="text"`` reads a folder, file or glob of plain or gzip log
    files (every line counts); ``"parquet"`` reads a delivered-lines table with
    ``file_path``, ``byte_offset`` and ``value`` (redeliveries count once).
    ``options`` are the fields of :class:`ReportOptions`.
    """
    if input_format == "text":
        from logtally.sources.text_files import read_logs

        lines, key = read_logs(spark, input_path, recursive=recursive), None
    elif input_format == "parquet":
        from logtally.functions.columns import strip_bom
        from logtally.sources.tables import LINE_KEY

        raw = spark.read.parquet(input_path)
        lines, key = raw.select(*LINE_KEY, strip_bom("value").alias("value")), LINE_KEY
    else:
        raise ValueError(f"input_format must be text or parquet, got {input_format!r}")
    return run_one(report, parse_logs(lines), output_path, ReportOptions(**options), key)


def _refuse_existing(spark: SparkSession, path: str) -> None:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        raise FileExistsError(f"[PATH_ALREADY_EXISTS] output folder {path} already exists")


def main(argv: Sequence[str] | None = None) -> None:
    """Command-line entry: ``--report NAME --input PATH --output PATH [options]``.

    ``--input-format text`` reads a folder of log files (every line counts);
    ``--input-format parquet`` reads a delivered-lines table with ``file_path``,
    ``byte_offset`` and ``value`` (redeliveries count once).
    """
    parser = argparse.ArgumentParser(prog="logtally-report")
    parser.add_argument("--report", choices=REPORT_NAMES)
    parser.add_argument(
        "--settings", help="Parquet table of saved report settings; runs every valid one into --output"
    )
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--input-format", choices=("text", "parquet"), default="text")
    parser.add_argument("--recursive", action="store_true")
    parser.add_argument("--pattern", default=DEFAULT_PATTERN)
    parser.add_argument("--interval-seconds", type=int, default=5)
    parser.add_argument("--utc-offset-seconds", type=int, default=0)
    parser.add_argument("--level", default="ERROR")
    parser.add_argument("--num-files", type=int, default=1)
    parser.add_argument("--on-malformed", choices=("drop", "fail"), default="drop")
    args = parser.parse_args(argv)
    if not args.report and not args.settings:
        parser.error("give --report or --settings")

    spark = SparkSession.builder.appName(f"logtally-{args.report or 'saved-reports'}").getOrCreate()
    output = os.path.abspath(args.output) if "://" not in args.output else args.output
    if args.settings:
        from logtally.functions.columns import strip_bom
        from logtally.plans.reports import run_saved_reports
        from logtally.sources.tables import LINE_KEY, REPORT_SETTINGS_SCHEMA
        from logtally.sources.text_files import read_logs

        if args.input_format == "text":
            lines, key = read_logs(spark, args.input, recursive=args.recursive), None
        else:
            raw = spark.read.parquet(args.input)
            lines, key = raw.select(*LINE_KEY, strip_bom("value").alias("value")), LINE_KEY
        settings = spark.read.schema(REPORT_SETTINGS_SCHEMA).parquet(args.settings)
        run_saved_reports(spark, parse_logs(lines), settings, output, key).collect()
        return
    run_report(
        spark,
        args.report,
        args.input,
        output,
        input_format=args.input_format,
        recursive=args.recursive,
        pattern=args.pattern,
        interval_seconds=args.interval_seconds,
        utc_offset_seconds=args.utc_offset_seconds,
        level=args.level,
        num_files=args.num_files,
        on_malformed=args.on_malformed,
    )


if __name__ == "__main__":
    main()
