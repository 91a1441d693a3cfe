"""Queries that help to look into an incident or a lost delivery, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.columns import DEFAULT_PATTERN, level_equals_ignore_case, strip_bom, time_slot
from logtally.operators import delivery, incidents, merged_timeline
from logtally.operators import timeline as TL
from logtally.operators.records import matches, with_time_of_day
from logtally.plans.inputs import file_dates, host_table, parsed_deliveries, per_line
from logtally.plans.workspace import new_job_dir
from logtally.sources import tables
from logtally.sources.tables import LINE_KEY, read_table

KEY = list(LINE_KEY)


def _texts(spark: SparkSession, data_dir: str, keys: DataFrame | None = None) -> DataFrame:
    """The text of each physical line, or of those in ``keys`` only."""
    deliveries = tables.log_lines(spark, data_dir).where(F.col("value").isNotNull()).select(*KEY, "host", "value")
    if keys is not None:
        deliveries = deliveries.join(keys, KEY, "left_semi")
    return deliveries.groupBy(*KEY).agg(F.min("host").alias("host"), F.max(strip_bom("value")).alias("value"))


def merged_log_timeline(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """All hosts' lines in true time order, written split by UTC date to ``output_path`` (a new folder by default)."""
    path = output_path or new_job_dir(spark, "timeline")
    lines = per_line(spark, data_dir, ["host", "time_ms"])
    places = merged_timeline.line_places(lines, file_dates(spark, data_dir), host_table(spark, data_dir))
    merged_timeline.write_timeline(places, _texts(spark, data_dir), path)
    return merged_timeline.read_timeline(spark, path)


def error_context_extract(
    spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN, level: str = "ERROR", context: int = 3
) -> DataFrame:
    """Every matching line of ``level`` with the lines around it, as one excerpt where these meet."""
    hit = matches(pattern) & (F.col("n_tokens") >= 3) & level_equals_ignore_case("level", level)
    lines = per_line(spark, data_dir, [F.coalesce(hit, F.lit(False)).alias("is_hit")])
    excerpts = incidents.error_excerpts(lines, context)
    return excerpts.join(_texts(spark, data_dir, excerpts).drop("host"), KEY).select(*KEY, "excerpt_start", "is_hit", "value")


def undelivered_byte_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The byte ranges of log files that neither the batch delivery nor the live feed brought."""
    return delivery.undelivered_byte_ranges(tables.log_lines(spark, data_dir), read_table(spark, data_dir, "line_feed"))


def repaired_line_table(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Both deliveries merged into one table of lines, written to ``output_path`` (a new folder by default)."""
    path = output_path or new_job_dir(spark, "repaired-lines")
    lines = delivery.repaired_lines(tables.log_lines(spark, data_dir), read_table(spark, data_dir, "line_feed"))
    lines.write.parquet(path)
    return spark.read.schema(lines.schema).parquet(path)


def incident_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the person on call needs to know of each incident group."""
    logs = parsed_deliveries(spark, data_dir)
    runs = TL.busy_interval_runs(logs).checkpoint(eager=True)  # few rows, read twice
    groups = TL.cross_host_incident_groups(runs, file_dates(spark, data_dir))
    groups = groups.join(runs.select("file_path", "first_slot", "last_slot"), ["file_path", "first_slot"])
    errors = TL.counted_timed(logs, level="ERROR", columns=("file_path", "byte_offset", "host", "time_ms"))
    causes = TL.attached_continuations(per_line(spark, data_dir, TL.trace_columns())).where(F.col("value").startswith("Caused by: "))
    cause = F.substring_index(F.substring("value", len("Caused by: ") + 1, 1 << 30), ":", 1)
    causes = causes.select(F.col("file_path").alias("file"), "anchor", cause.alias("cause"))
    return incidents.incident_digest(errors.withColumn("slot", time_slot("time_ms", 5)), groups, causes, host_table(spark, data_dir))


def alert_threshold_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall on the reviewed minutes for every possible alert threshold."""
    errors = TL.counted_timed(parsed_deliveries(spark, data_dir), level="ERROR", columns=("file_path", "time_ms"))
    minutes = incidents.reviewed_minutes(read_table(spark, data_dir, "incident_labels"))
    return incidents.alert_thresholds(errors.select("file_path", incidents.minute_of().alias("minute")), minutes)


def incident_word_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that set lines of incident minutes apart from those of other reviewed minutes."""
    minutes = incidents.reviewed_minutes(read_table(spark, data_dir, "incident_labels"))
    logs = with_time_of_day(parsed_deliveries(spark, data_dir).where("n_tokens >= 3")).where("time_ms is not null")
    reviewed = logs.withColumn("minute", incidents.minute_of()).join(minutes, ["file_path", "minute"])
    reviewed = reviewed.select(*KEY, incidents.words_of("value", first=2).alias("words"), "incident").distinct()
    reviewed = reviewed.checkpoint(eager=True)  # the reviewed lines only, read several times
    traces = per_line(spark, data_dir, TL.trace_columns()).join(minutes.select("file_path").distinct(), "file_path", "left_semi")
    continuations = TL.attached_continuations(traces).select("file_path", "anchor", incidents.words_of("value").alias("words"))
    return incidents.word_lift(reviewed, continuations)
