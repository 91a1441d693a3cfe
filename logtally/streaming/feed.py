"""Structured Streaming over the live line feed.

The feed is at-least-once: a record may arrive again as an exact copy. Records
are de-duplicated on (feed_partition, feed_offset) without a watermark, so a
record counts once however late it arrives. The state holds one key for each
record; a RocksDB state store keeps it on disk.

Aggregates run in update mode and are written by :class:`LatestRowsSink`, which
appends each micro-batch's changed rows tagged with the batch id; the table's
current value per key is its row from the latest batch. Replaying a batch after
a failure appends identical rows, which changes nothing. Every query keeps its
progress in a checkpoint folder and resumes from it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.functions.columns import DEFAULT_PATTERN, strip_bom, time_slot
from logtally.operators.records import counted_lines, parse_logs
from logtally.sinks.commit_log import path_exists
from logtally.sources.tables import LINE_FEED_SCHEMA

FEED_KEY = ("feed_partition", "feed_offset")


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The line feed in ``path``, a folder or a glob pattern of files and folders, as a stream with its declared schema."""
    reader = spark.readStream.schema(LINE_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def distinct_records(feed: DataFrame) -> DataFrame:
    """Each (feed_partition, feed_offset) once."""
    return feed.dropDuplicates(list(FEED_KEY))


def parsed_records(records: DataFrame) -> DataFrame:
    """Non-tombstone records parsed as log lines (byte-order mark removed)."""
    live = records.where(F.col("value").isNotNull()).withColumn("value", strip_bom("value"))
    return parse_logs(live)


class LatestRowsSink:
    """foreachBatch sink appending each batch's rows with its batch id to a Parquet table."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(int(batch_id)).cast("long")).write.mode("append").parquet(self.path)


def latest_rows(spark: SparkSession, path: str, key: Sequence[str], schema: str) -> DataFrame:
    """Current rows of a :class:`LatestRowsSink` table: per key, the row of the latest batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    table = spark.read.parquet(path)
    cols = [c for c in table.columns if c not in (*key, "_batch")]
    latest = table.groupBy(*key).agg(F.max_by(F.struct(*cols), "_batch").alias("_row"))
    return latest.select(*key, *[F.col("_row")[c].alias(c) for c in cols])


class OnceSink:
    """A foreachBatch function that writes a row for each key when it first appears, and never again.

    A batch that is replayed after a stop finds the keys that it wrote before.
    """

    def __init__(self, path: str, key: Sequence[str]):
        self.path = path
        self.key = list(key)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if path_exists(batch.sparkSession, self.path):
            known = batch.sparkSession.read.schema(batch.schema).parquet(self.path).select(*self.key)
            batch = batch.join(known, self.key, "left_anti")
        batch.write.mode("append").parquet(self.path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")


def start(
    df: DataFrame,
    checkpoint: str,
    *,
    sink_path: str | None = None,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    name: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ``df`` with a checkpoint, either to a Parquet sink or to a foreachBatch function."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    return writer.format("parquet").start(sink_path)


# ---------------------------------------------------------------- stream transforms


def parsed_line_rows(records: DataFrame) -> DataFrame:
    parsed = parsed_records(records)
    return parsed.select(
        *FEED_KEY, "received_at", "host", "file_path", "byte_offset", "time_text", "level", "message"
    )


def interval_level_updates(records: DataFrame, pattern: str = DEFAULT_PATTERN, level: str | None = None) -> DataFrame:
    """Running report 1 counts per (slot, level); days fold, so no record is ever too late."""
    lines = counted_lines(parsed_records(records), pattern, timed=True, level=level)
    slots = lines.withColumn("slot", time_slot("time_ms", 5))
    return slots.groupBy("slot", "level").agg(F.count(F.lit(1)).alias("cnt"))


def host_level_updates(records: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    lines = counted_lines(parsed_records(records), pattern, timed=False)
    return lines.groupBy("host", "level").agg(F.count(F.lit(1)).alias("cnt"))


def file_progress_updates(records: DataFrame) -> DataFrame:
    """Running per-file delivery progress; tombstones count as records."""
    return records.groupBy("file_path").agg(
        F.max("host").alias("host"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("tombstones"),
        F.max("byte_offset").alias("max_byte_offset"),
        F.max("received_at").alias("last_received_at"),
    )


def error_alert_updates(
    records: DataFrame, threshold: int = 10, slot_seconds: int = 60, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Running counts per (file_path, slot) once they have reached ``threshold``; an alert is never withdrawn."""
    lines = counted_lines(parsed_records(records), pattern, timed=True, level="ERROR")
    keyed = lines.select("file_path", time_slot("time_ms", slot_seconds).alias("slot"), "host")
    counts = keyed.groupBy("file_path", "slot").agg(F.max("host").alias("host"), F.count(F.lit(1)).alias("cnt"))
    return counts.where(F.col("cnt") >= threshold)


def late_records(records: DataFrame, files: DataFrame, hosts: DataFrame, max_delay_s: float = 3600.0) -> DataFrame:
    """Records that arrived more than ``max_delay_s`` after their line was written.

    Stream-static joins attach the file's date and the host's clock offset; the
    planner broadcasts a static side only when its size is under the broadcast
    threshold.
    The line's instant is the later of the two candidate days not after arrival
    (else the earlier).
    """
    from logtally.functions.columns import MS_PER_DAY, time_of_day_ms

    parsed = parsed_records(records).withColumn("time_ms", time_of_day_ms("time_text"))
    parsed = parsed.where(F.col("time_ms").isNotNull() & (F.col("time_ms") < MS_PER_DAY))
    dated = parsed.join(files.select("file_path", "log_date").where(F.col("log_date").isNotNull()), "file_path")
    clocks = hosts.select("host", "utc_offset_seconds").where(F.col("utc_offset_seconds").isNotNull())
    joined = dated.join(clocks, "host")
    base = F.unix_date("log_date").cast("long") * MS_PER_DAY + F.col("time_ms") - F.col("utc_offset_seconds").cast("long") * 1000
    arrived_us = F.unix_micros("received_at")
    second = base + MS_PER_DAY
    event_ms = F.when(second * 1000 <= arrived_us, second).otherwise(base)
    out = joined.withColumn("event_ms", event_ms).withColumn(
        "delay_s", (arrived_us - F.col("event_ms") * 1000) / F.lit(1_000_000.0)
    )
    return out.where(F.col("delay_s") > max_delay_s).select(
        *FEED_KEY, "file_path", "byte_offset", F.timestamp_millis("event_ms").alias("event_ts"), "received_at", "delay_s"
    )
