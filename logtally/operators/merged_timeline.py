"""One timeline of all hosts' log lines in true time order, and a table whose files keep that order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.columns import MS_PER_DAY
from logtally.operators.ordering import with_position
from logtally.operators.sequences import OFFSET_CHUNK_BYTES, chunk_of, with_last_non_null
from logtally.operators.timeline import KEY, line_timestamps

TIMELINE_SCHEMA = "file_path string, byte_offset long, utc_date date, position long, event_ts timestamp, host string, value string"

#: Lines in one file of the written timeline.
ROWS_PER_FILE = 1_000_000


def line_places(lines: DataFrame, files: DataFrame, hosts: DataFrame) -> DataFrame:
    """Where each line stands in time: ``file_path, byte_offset, utc_date, position, event_ms`` and ``place``.

    ``lines`` has one row per physical line with ``host`` and ``time_ms``. A line
    without a time of its own (part of a stack trace, empty, a bad time) takes that of
    the nearest earlier line of its file; lines that still have none are left out.
    ``position`` counts from 1 within a UTC date, by time, file and offset, and
    ``place`` over all dates. No text takes part, so the ordering moves few bytes.
    """
    timed = line_timestamps(lines, files, hosts).select(*KEY, "event_ms")
    has_time = F.coalesce(F.col("time_ms").between(0, MS_PER_DAY - 1), F.lit(False))
    others = lines.where(~has_time).select(*KEY, F.lit(None).cast("long").alias("event_ms"))
    all_lines = timed.unionByName(others).withColumn("_chunk", chunk_of("byte_offset", OFFSET_CHUNK_BYTES))
    all_lines = all_lines.checkpoint(eager=True)  # two numbers a line, read twice by the chunked scan
    stamped = with_last_non_null(all_lines, ["file_path"], "_chunk", ["byte_offset"], "event_ms", "at_ms")
    stamped = stamped.where(F.col("at_ms").isNotNull()).select(*KEY, F.col("at_ms").alias("event_ms"))
    placed = with_position(stamped, ["event_ms", "file_path", "byte_offset"], "place")
    placed = placed.withColumn("utc_date", F.date_from_unix_date(F.floor(F.col("event_ms") / MS_PER_DAY).cast("int")))
    dates = placed.groupBy("utc_date").agg(F.min("place").alias("first"))
    return placed.join(dates, "utc_date").select(*KEY, "utc_date", (F.col("place") - F.col("first") + 1).alias("position"), "event_ms", "place")


def write_timeline(places: DataFrame, texts: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write the lines in time order, split by ``utc_date``; each date's files, read in name order, are sorted.

    ``places`` comes from :func:`line_places` and ``texts`` has ``host`` and ``value``
    for each line. As the places have no gaps, they tell each line's file beforehand:
    the texts are moved once and no range has to be sampled.
    """
    last = places.agg(F.max("place")).first()[0] or 0
    lines = places.join(texts, list(KEY)).withColumn("event_ts", F.timestamp_millis("event_ms"))
    file_number = F.floor((F.col("place") - 1) / rows_per_file).cast("int")
    ordered = lines.repartitionById(last // rows_per_file + 1, file_number).sortWithinPartitions("utc_date", "position")
    ordered.select(*KEY, "utc_date", "position", "event_ts", "host", "value").write.partitionBy("utc_date").parquet(path)


def read_timeline(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`write_timeline` wrote."""
    columns = [c.split()[0] for c in TIMELINE_SCHEMA.split(", ")]
    return spark.read.schema(TIMELINE_SCHEMA).parquet(path).select(*columns)
