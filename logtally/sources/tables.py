"""Readers for the log tables, each checked against its declared schema.

The schema check reads only the Parquet footers, so a table with a missing column
or a changed type fails before any data is scanned. Readers return lazy
DataFrames; column pruning and filter push-down reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.functions.columns import strip_bom

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("shipped_at", T.TimestampType()),
    ]
)

LINE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_partition", T.IntegerType()),
        T.StructField("feed_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("host", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

LOG_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("log_date", T.DateType()),
        T.StructField("codec", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

LOG_HOSTS_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("utc_offset_seconds", T.IntegerType()),
        T.StructField("active_since", T.TimestampType()),
        T.StructField("retired_at", T.TimestampType()),
    ]
)

INCIDENT_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("minute_of_day", T.IntegerType()),
        T.StructField("incident", T.IntegerType()),
        T.StructField("reviewer", T.StringType()),
        T.StructField("reviewed_at", T.TimestampType()),
    ]
)

REPORT_SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("setting_id", T.IntegerType()),
        T.StructField("report", T.StringType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("interval_seconds", T.IntegerType()),
        T.StructField("level", T.StringType()),
        T.StructField("utc_offset_seconds", T.IntegerType()),
        T.StructField("num_files", T.IntegerType()),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "log_lines": LOG_LINES_SCHEMA,
    "line_feed": LINE_FEED_SCHEMA,
    "log_files": LOG_FILES_SCHEMA,
    "log_hosts": LOG_HOSTS_SCHEMA,
    "incident_labels": INCIDENT_LABELS_SCHEMA,
    "report_settings": REPORT_SETTINGS_SCHEMA,
    "events": EVENTS_SCHEMA,
}

# The identity of one physical line: redeliveries repeat it with a new line_id.
LINE_KEY = ("file_path", "byte_offset")


class SchemaMismatch(ValueError):
    """A table does not carry its declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared column exists with its declared type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one declared table from ``data_dir`` after checking its footer schema."""
    declared = SCHEMAS[name]
    path = table_path(data_dir, name)
    check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line, redeliveries included."""
    return read_table(spark, data_dir, "log_lines")


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per physical line (file_path, byte_offset): host and value, byte-order mark removed.

    Redeliveries collapse onto one row; the value comes from a non-null copy when
    there is one (non-null copies agree).
    """
    return distinct_lines(log_lines(spark, data_dir))


def distinct_lines(deliveries: DataFrame) -> DataFrame:
    """Collapse redeliveries of ``deliveries`` to one row per (file_path, byte_offset)."""
    return (
        deliveries.groupBy(*LINE_KEY)
        .agg(F.min("host").alias("host"), F.max("value").alias("value"))
        .select(*LINE_KEY, "host", strip_bom("value").alias("value"))
    )
