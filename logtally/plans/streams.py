"""Streaming queries over the live line feed, as functions of ``(spark, data_dir)``.

Each function runs its stream over everything available (``availableNow``),
with its checkpoint and output table in a fresh folder under the shared
checkpoint folder, and returns the final table. The building blocks in
:mod:`logtally.streaming.feed` run the same way with a continuous trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logtally.operators.reports import rank_counts
from logtally.functions.columns import bucket_label, level_equals_ignore_case
from logtally.plans.workspace import new_job_dir
from logtally.sources import tables
from logtally.streaming import feed as S

#: The feed is one file or a folder of files. A stream takes a path to a single file only as a pattern.
FEED_PATTERN = "{line_feed.parquet}"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.distinct_records(S.read_feed(spark, os.path.join(data_dir, FEED_PATTERN)))


def stream_parsed_line_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_job_dir(spark, "feed-ingest")
    table = os.path.join(root, "table")
    lines = S.parsed_line_rows(_feed(spark, data_dir))
    S.run_to_end(S.start(lines, os.path.join(root, "checkpoint"), sink_path=table))
    return spark.read.schema(lines.schema).parquet(table)


def _counts(spark: SparkSession, data_dir: str, root: str | None, level: str | None) -> DataFrame:
    root = root or new_job_dir(spark, "feed-interval-counts")
    table = os.path.join(root, "table")
    updates = S.interval_level_updates(_feed(spark, data_dir), level=level)
    q = S.start(updates, os.path.join(root, "checkpoint"), foreach_batch=S.LatestRowsSink(table), output_mode="update")
    S.run_to_end(q)
    return S.latest_rows(spark, table, ["slot", "level"], "slot long, level string, cnt long")


def stream_interval_level_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    counts = _counts(spark, data_dir, root, None)
    return counts.select("slot", bucket_label("slot", 5).alias("bucket"), "level", "cnt")


def stream_busiest_intervals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    counts = _counts(spark, data_dir, root, "ERROR").where(level_equals_ignore_case("level", "ERROR"))
    return rank_counts(counts.select("cnt", bucket_label("slot", 5).alias("bucket"), "level", "slot"))


def stream_level_counts_per_host(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_job_dir(spark, "feed-host-counts")
    table = os.path.join(root, "table")
    q = S.start(
        S.host_level_updates(_feed(spark, data_dir)),
        os.path.join(root, "checkpoint"),
        foreach_batch=S.LatestRowsSink(table),
        output_mode="update",
    )
    S.run_to_end(q)
    return S.latest_rows(spark, table, ["host", "level"], "host string, level string, cnt long")


def stream_file_progress(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_job_dir(spark, "feed-file-progress")
    table = os.path.join(root, "table")
    q = S.start(
        S.file_progress_updates(_feed(spark, data_dir)),
        os.path.join(root, "checkpoint"),
        foreach_batch=S.LatestRowsSink(table),
        output_mode="update",
    )
    S.run_to_end(q)
    schema = "file_path string, host string, records long, tombstones long, max_byte_offset long, last_received_at timestamp"
    return S.latest_rows(spark, table, ["file_path"], schema).select(
        "file_path", "host", "records", "tombstones", "max_byte_offset", "last_received_at"
    )


def raise_error_alerts(records: DataFrame, root: str) -> DataFrame:
    """Write each alert once to ``<root>/alerts``, when its count first reaches ten; returns all alerts with their latest counts."""
    key, table = ["file_path", "slot"], os.path.join(root, "table")
    alerts, counts = S.OnceSink(os.path.join(root, "alerts"), key), S.LatestRowsSink(table)

    def write(batch: DataFrame, batch_id: int) -> None:
        alerts(batch, batch_id)
        counts(batch, batch_id)

    S.run_to_end(S.start(S.error_alert_updates(records), os.path.join(root, "checkpoint"), foreach_batch=write, output_mode="update"))
    return S.latest_rows(records.sparkSession, table, key, "file_path string, slot long, host string, cnt long")


def stream_error_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    alerts = raise_error_alerts(_feed(spark, data_dir), root or new_job_dir(spark, "feed-alerts"))
    return alerts.select("host", "file_path", "slot", bucket_label("slot", 60).alias("bucket"), "cnt")


def stream_late_record_audit(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_job_dir(spark, "feed-late-audit")
    table = os.path.join(root, "table")
    files = tables.read_table(spark, data_dir, "log_files")
    hosts = tables.read_table(spark, data_dir, "log_hosts")
    late = S.late_records(_feed(spark, data_dir), files, hosts)
    S.run_to_end(S.start(late, os.path.join(root, "checkpoint"), sink_path=table))
    return spark.read.schema(late.schema).parquet(table)
