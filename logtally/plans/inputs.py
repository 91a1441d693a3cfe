"""Shared inputs of the table-based queries: delivered lines, parsed and keyed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.columns import strip_bom
from logtally.operators.records import parse_logs, with_time_of_day
from logtally.sources.tables import LINE_KEY, log_lines, read_table


def delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery with key, host and value (byte-order mark removed), redeliveries included.

    Reports de-duplicate on ``LINE_KEY`` only after filtering, so the
    de-duplicating shuffle carries matching lines and the few columns they need.
    """
    raw = log_lines(spark, data_dir)
    return raw.select(*LINE_KEY, "host", strip_bom("value").alias("value"))


def parsed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`delivered_lines` with ``time_text``, ``level``, ``message`` and ``n_tokens``."""
    return parse_logs(delivered_lines(spark, data_dir))


def per_line(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    """One row per physical line with a non-null value: the key plus ``columns``.

    ``columns`` are computed from the parsed line (``time_ms`` included) before
    the redeliveries are removed, so the de-duplicating shuffle carries only those
    columns, not the whole line text.
    """
    lines = delivered_lines(spark, data_dir).where(F.col("value").isNotNull())
    logs = with_time_of_day(parse_logs(lines))
    return logs.select(*LINE_KEY, *columns).distinct()


def file_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """file_path -> log_date from the file manifest (one row per listed file)."""
    return read_table(spark, data_dir, "log_files").select("file_path", "log_date", "host")


def host_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_hosts")
