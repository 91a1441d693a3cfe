"""Batch loading of log lines into keyed, parsed tables.

``ingest_landed_files`` loads newly landed files (by the manifest's landed_at)
into a parsed-lines table, one run at a time, resuming from the latest landed_at
it committed. ``upsert_deliveries`` merges delivered lines into a table keyed by
(file_path, byte_offset) so that redeliveries update a key instead of adding one.
Both write through :class:`~logtally.sinks.commit_log.CommitLog`, so a stopped
run leaves nothing half-visible and a repeated batch replaces its own rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.columns import strip_bom
from logtally.operators.records import parse_logs, with_time_of_day
from logtally.plans.workspace import new_job_dir
from logtally.sinks.commit_log import CommitLog
from logtally.sources import tables
from logtally.sources.tables import LINE_KEY

KEY = list(LINE_KEY)

DAY_MICROS = 86_400_000_000

PARSED_TABLE_SCHEMA = (
    "file_path string, byte_offset long, host string, log_date date, time_text string, "
    "level string, message string, time_ms long"
)


def ingest_landed_files(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    root: str,
    landed_until: dt.datetime | int | None = None,
) -> int:
    """One run: parse the lines of files landed after the committed watermark (and not after
    ``landed_until``) and append them as one committed batch. Returns the number of files taken.

    ``landed_until`` is a time with a time zone or microseconds since 1970 in UTC.
    Files with equal landed_at always fall in the same run; a null landed_at is never taken.
    """
    log = CommitLog(spark, root)
    done = log.commits().agg(F.max("batch_order")).collect()[0][0]
    todo = files.where(F.col("landed_at").isNotNull())
    if done is not None:
        todo = todo.where(F.unix_micros("landed_at") > F.lit(int(done)))
    if landed_until is not None:
        if isinstance(landed_until, dt.datetime):
            if landed_until.tzinfo is None:
                raise ValueError("landed_until needs a time zone")
            landed_until = (landed_until - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
        todo = todo.where(F.unix_micros("landed_at") <= F.lit(landed_until))
    todo = todo.select("file_path", "log_date", "landed_at").checkpoint(eager=True)
    summary = todo.agg(F.count(F.lit(1)).alias("n"), F.max(F.unix_micros("landed_at")).alias("hi")).collect()[0]
    if not summary["n"]:
        return 0
    batch_lines = lines.join(todo.select("file_path", "log_date"), "file_path", "inner")
    distinct = (
        batch_lines.where(F.col("value").isNotNull())
        .select(*KEY, "host", "log_date", strip_bom("value").alias("value"))
        .distinct()
    )
    parsed = with_time_of_day(parse_logs(distinct)).select(
        "file_path", "byte_offset", "host", "log_date", "time_text", "level", "message", "time_ms"
    )
    log.write_batch(
        parsed,
        batch_key=f"landed-through-{summary['hi']}",
        batch_order=summary["hi"],
        sources=todo.select("file_path", "landed_at"),
    )
    return int(summary["n"])


def processed_files(spark: SparkSession, root: str) -> DataFrame:
    """The files the committed runs loaded, with their landed_at."""
    return CommitLog(spark, root).sources("file_path string, landed_at timestamp")


def parsed_table(spark: SparkSession, root: str) -> DataFrame:
    return CommitLog(spark, root).read(PARSED_TABLE_SCHEMA)


def incremental_log_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None, run_every_days: int = 7
) -> DataFrame:
    """Load every landed file with one run per ``run_every_days`` of landing time; return the parsed table."""
    root = root or new_job_dir(spark, "parsed-lines")
    files = tables.read_table(spark, data_dir, "log_files")
    lines = tables.log_lines(spark, data_dir)
    landed = F.unix_micros("landed_at")
    span = files.agg(F.min(landed).alias("lo"), F.max(landed).alias("hi")).first()
    if span["lo"] is not None:
        until = span["lo"] // DAY_MICROS * DAY_MICROS
        while until <= span["hi"]:
            until += run_every_days * DAY_MICROS
            ingest_landed_files(spark, files, lines, root, landed_until=until)
    return parsed_table(spark, root)


UPSERT_SCHEMA = (
    "file_path string, byte_offset long, host string, value string, deliveries long, "
    "first_shipped_at timestamp, last_shipped_at timestamp"
)


def upsert_deliveries(spark: SparkSession, batch: DataFrame, root: str, batch_key: str | Column) -> None:
    """Merge deliveries into the keyed table: a batch's per-key summary replaces any earlier commit of that batch.

    ``batch_key`` names the batch. To merge many batches in one pass, give a column
    that names the batch of each row. Batches must not share line ids (for example
    one batch per shipping day), so delivery counts add across batches.
    """
    many = isinstance(batch_key, Column)
    keys = [*KEY, "batch_key"] if many else KEY
    deliveries = batch.withColumn("batch_key", batch_key) if many else batch
    # Line ids hardly repeat, so a summary before the shuffle would only add a sort of all texts.
    summary = deliveries.repartition(*keys, "line_id").groupBy(*keys).agg(
        F.min("host").alias("host"),
        F.max("value").alias("value"),
        F.count_distinct("line_id").alias("deliveries"),
        F.min("shipped_at").alias("first_shipped_at"),
        F.max("shipped_at").alias("last_shipped_at"),
    )
    log = CommitLog(spark, root)
    if many:
        log.write_batches(summary)
    else:
        log.write_batch(summary, batch_key=batch_key)


def upserted_table(spark: SparkSession, root: str) -> DataFrame:
    """The keyed table: one row per (file_path, byte_offset) over all committed batches."""
    rows = CommitLog(spark, root).read(UPSERT_SCHEMA)
    return rows.groupBy(*KEY).agg(
        F.min("host").alias("host"),
        F.max("value").alias("value"),
        F.sum("deliveries").cast("long").alias("deliveries"),
        F.min("first_shipped_at").alias("first_shipped_at"),
        F.max("last_shipped_at").alias("last_shipped_at"),
    )


def parsed_lines_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None, batch_days: int = 7
) -> DataFrame:
    """Apply log_lines in batches, one per ``batch_days`` of shipping time (UTC), plus one batch for
    deliveries without a shipping time. All batches are merged in one pass, each with its own commit."""
    root = root or new_job_dir(spark, "keyed-lines")
    deliveries = tables.log_lines(spark, data_dir)
    day = F.floor(F.unix_seconds("shipped_at") / 86400).cast("int")
    start = F.date_from_unix_date(day - F.pmod(day, F.lit(int(batch_days))))
    upsert_deliveries(spark, deliveries, root, batch_key=F.coalesce(start.cast("string"), F.lit("unshipped")))
    return upserted_table(spark, root)


__all__ = [
    "ingest_landed_files",
    "parsed_table",
    "processed_files",
    "incremental_log_ingest",
    "upsert_deliveries",
    "upserted_table",
    "parsed_lines_upsert",
]
