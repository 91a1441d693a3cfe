"""Time-aware queries over the log tables, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.columns import DEFAULT_PATTERN, time_of_day_ms
from logtally.operators import timeline as TL
from logtally.operators.records import matches
from logtally.plans.inputs import delivered_lines, file_dates, host_table, parsed_deliveries, per_line
from logtally.sources import tables
from logtally.sources.tables import LINE_KEY

KEY = list(LINE_KEY)


def _timed_lines(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """One row per physical line with ``host``, ``level``, ``time_ms`` and ``counted``."""
    counted = matches(pattern) & (F.col("n_tokens") >= 3) & F.col("time_ms").isNotNull()
    return per_line(spark, data_dir, ["host", "level", "time_ms", counted.alias("counted")])


def dated_interval_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.dated_interval_level_counts(parsed_deliveries(spark, data_dir), file_dates(spark, data_dir))


def level_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.level_first_last_seen(parsed_deliveries(spark, data_dir), file_dates(spark, data_dir))


def daily_host_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.daily_host_level_counts(parsed_deliveries(spark, data_dir), file_dates(spark, data_dir))


def daily_bucket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.daily_bucket_profile(parsed_deliveries(spark, data_dir), file_dates(spark, data_dir))


def anomalous_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.anomalous_intervals(parsed_deliveries(spark, data_dir), file_dates(spark, data_dir))


def sliding_window_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.sliding_window_error_counts(parsed_deliveries(spark, data_dir))


def zero_filled_interval_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.zero_filled_interval_counts(parsed_deliveries(spark, data_dir))


def error_burst_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.error_burst_sessions(parsed_deliveries(spark, data_dir))


def busy_interval_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.busy_interval_runs(parsed_deliveries(spark, data_dir))


def cross_host_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = TL.busy_interval_runs(parsed_deliveries(spark, data_dir))
    return TL.cross_host_incident_groups(runs, file_dates(spark, data_dir))


def out_of_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    deliveries = delivered_lines(spark, data_dir)
    parsed = deliveries.select(*KEY, time_of_day_ms(F.substring_index(F.rtrim("value"), " ", 1)).alias("time_ms"))
    lines = parsed.where(F.col("time_ms").isNotNull()).distinct()
    return TL.out_of_order_lines(lines)


def _stamp_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per physical line with only ``host`` and ``time_ms``: what the rollover
    walk needs. Its input is materialised once, so columns it would carry unused
    (the pattern test, the level) are left out here rather than computed for every line."""
    return per_line(spark, data_dir, ["host", "time_ms"])


def line_timestamp_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    stamped = TL.line_timestamps(_stamp_lines(spark, data_dir), file_dates(spark, data_dir), host_table(spark, data_dir))
    return stamped.select(*KEY, "day_shift", "event_ts")


def utc_hour_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.utc_hour_level_counts(
        _timed_lines(spark, data_dir), file_dates(spark, data_dir), host_table(spark, data_dir)
    )


def ingest_lag_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    stamps = TL.line_timestamps(_stamp_lines(spark, data_dir), file_dates(spark, data_dir), host_table(spark, data_dir))
    deliveries = tables.log_lines(spark, data_dir).select(*KEY, "host", "shipped_at")
    return TL.ingest_lag_by_host(deliveries, stamps)


def top_error_messages_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.top_error_messages_per_host(parsed_deliveries(spark, data_dir))


def day_over_day_error_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.day_over_day_error_change(parsed_deliveries(spark, data_dir), file_dates(spark, data_dir))


def new_messages_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.new_messages_by_date(parsed_deliveries(spark, data_dir), file_dates(spark, data_dir))


def stack_trace_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.stack_traces(per_line(spark, data_dir, TL.trace_columns()))
