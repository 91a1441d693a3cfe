"""Queries that turn the delivered lines into tables and files for others, as functions of ``(spark, data_dir)``.

Each writes its result to the paths given, or to new folders of the shared folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.columns import DEFAULT_PATTERN
from logtally.operators import events, masking, restore, word_index
from logtally.operators import timeline as TL
from logtally.plans.inputs import delivered_lines, file_dates, host_table, per_line
from logtally.plans.workspace import new_job_dir
from logtally.sources.tables import log_lines, read_log_lines, read_table


def structured_event_table(spark: SparkSession, data_dir: str, output_path: str | None = None, leftover_path: str | None = None) -> DataFrame:
    """All log lines as events with time, service, thread, level, logger, whole message and stack trace.

    The events are split by log date; lines that don't read as events get their own table.
    """
    path = output_path or new_job_dir(spark, "events")
    lines = read_log_lines(spark, data_dir).where(F.col("value").isNotNull())
    lines.persist(StorageLevel.DISK_ONLY)  # written twice: as events and as leftovers
    try:
        found, leftovers = events.split_events(lines)
        files, hosts = file_dates(spark, data_dir), host_table(spark, data_dir)
        stamps = TL.line_timestamps(per_line(spark, data_dir, ["host", "time_ms"]), files, hosts)
        traces = TL.stack_traces(per_line(spark, data_dir, TL.trace_columns()))
        table = events.event_table(found, stamps, traces, files, hosts)
        table.hint("rebalance", F.col("log_date")).write.partitionBy("log_date").parquet(path)
        leftovers.write.parquet(leftover_path or new_job_dir(spark, "event-leftovers"))
    finally:
        lines.unpersist()
    return spark.read.schema(events.EVENT_SCHEMA).parquet(path).select(*table.columns)


def log_file_restore(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Every log file that its delivered lines cover without a gap, rebuilt byte for byte."""
    batch, feed = log_lines(spark, data_dir), read_table(spark, data_dir, "line_feed")
    found, ends = restore.file_states(batch, feed)
    states_path = new_job_dir(spark, "file-states")
    found.write.parquet(states_path)  # one row a file, read three times; its known size lets small ones be broadcast
    states = spark.read.schema(found.schema).parquet(states_path)
    lines = restore.restored_lines(batch, feed, states, ends)
    lines.persist(StorageLevel.DISK_ONLY)  # read by both writes and for the hashes
    try:
        restore.write_files(lines, output_path or new_job_dir(spark, "restored-files"))
        hashes = restore.file_hashes(lines).checkpoint(eager=True)  # one row a file
    finally:
        lines.unpersist()
    return states.join(hashes, "file_path", "left").select("file_path", "lines", "restored", "n_bytes", "sha256")


def masked_log_export(
    spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN, output_path: str | None = None, alias_path: str | None = None
) -> DataFrame:
    """All log lines with matched strings replaced by aliases; the aliases' texts are written apart from them."""
    path, texts = output_path or new_job_dir(spark, "masked-lines"), alias_path or new_job_dir(spark, "masked-texts")
    masking.match_aliases(delivered_lines(spark, data_dir), pattern).write.parquet(texts)
    aliases = spark.read.schema("text string, alias string").parquet(texts)
    lines = masking.masked_lines(read_log_lines(spark, data_dir).where(F.col("value").isNotNull()), aliases, pattern)
    lines.write.parquet(path)
    return spark.read.schema(lines.schema).parquet(path)


def log_word_index(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """For each word the lines that hold it; ``word_index.lines_with_word`` searches what is written."""
    path = output_path or new_job_dir(spark, "word-index")
    word_index.write_index(word_index.word_index(delivered_lines(spark, data_dir)), path)
    return word_index.read_index(spark, path).drop("shard")
