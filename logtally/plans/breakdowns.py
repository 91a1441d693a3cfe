"""Breakdown queries over the delivered-lines tables, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.columns import DEFAULT_PATTERN
from logtally.functions.settings import validate_settings
from logtally.operators import breakdowns as B
from logtally.operators.ordering import with_position
from logtally.operators.reports import interval_counts_for_level
from logtally.plans.inputs import delivered_lines, host_table, parsed_deliveries
from logtally.sources import tables
from logtally.sources.tables import LINE_KEY

KEY = list(LINE_KEY)


def host_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.host_level_counts(parsed_deliveries(spark, data_dir), key=KEY)


def thread_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.thread_level_counts(parsed_deliveries(spark, data_dir), key=KEY)


def logger_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.logger_level_counts(parsed_deliveries(spark, data_dir), key=KEY)


def normalized_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.normalized_level_counts(parsed_deliveries(spark, data_dir), key=KEY)


def service_level_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.service_level_cube(parsed_deliveries(spark, data_dir), host_table(spark, data_dir), key=KEY)


def interval_level_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.interval_level_pivot(parsed_deliveries(spark, data_dir), key=KEY)


def error_share_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.error_share_by_interval(parsed_deliveries(spark, data_dir), key=KEY)


def interval_rollup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.interval_rollup_counts(parsed_deliveries(spark, data_dir), key=KEY)


def busiest_intervals_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.busiest_intervals_all_levels(parsed_deliveries(spark, data_dir), key=KEY)


def top_busiest_intervals(
    spark: SparkSession, data_dir: str, k: int = 10, level: str = "ERROR", pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """The head of report 2: the ``k`` busiest intervals of one level.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each task keeps its
    best ``k``), so only ``k`` rows per task ever meet; positions are then
    assigned over at most ``k`` rows.
    """
    counts = interval_counts_for_level(parsed_deliveries(spark, data_dir), pattern, level, key=KEY)
    head = counts.orderBy(F.col("cnt").desc(), "bucket", "level", "slot").limit(int(k))
    return with_position(head, [F.col("cnt").desc(), "bucket", "level", "slot"]).select(
        "position", "cnt", "bucket", "level", "slot"
    )


def distinct_messages_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.distinct_messages_by_level(parsed_deliveries(spark, data_dir), key=KEY)


def longest_messages_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.longest_messages_per_level(parsed_deliveries(spark, data_dir), key=KEY)


def message_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.message_length_histogram(parsed_deliveries(spark, data_dir), key=KEY)


def first_pattern_match(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return B.first_pattern_match(parsed_deliveries(spark, data_dir), pattern, key=KEY)


def all_pattern_matches(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return B.all_pattern_matches(parsed_deliveries(spark, data_dir), pattern, key=KEY)


def multi_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted lines per level for every valid saved pattern, in one pass over the lines.

    The saved settings are a small configuration table; their valid patterns are
    read on the driver to build one literal pattern test each.
    """
    settings = tables.read_table(spark, data_dir, "report_settings")
    valid = validate_settings(settings).where("valid").join(settings, "setting_id")
    patterns = [(r["setting_id"], r["pattern"]) for r in valid.select("setting_id", "pattern").collect()]
    return B.multi_pattern_counts(parsed_deliveries(spark, data_dir), patterns, key=KEY)


def caused_by_exception_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root-cause exception classes per host, from the stack-trace lines of every file."""
    lines = delivered_lines(spark, data_dir).where(F.col("value").startswith("Caused by: "))
    return B.caused_by_exception_counts(lines.select(*KEY, "host", "value").distinct())
