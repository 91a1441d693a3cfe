"""Queries on how hosts and services relate in time, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.columns import level_equals_ignore_case, strip_bom, time_of_day_ms, token_time_text
from logtally.operators import services
from logtally.operators import timeline as TL
from logtally.plans.breakdowns import all_pattern_matches
from logtally.plans.inputs import file_dates, host_table, per_line
from logtally.plans.workspace import new_job_dir
from logtally.sources.tables import LINE_KEY, log_lines


def host_clock_offsets(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Each host's clock offset worked out from its lines; also writes the host table with unknown offsets filled in."""
    time_ms = time_of_day_ms(token_time_text(strip_bom("value")))
    lines = log_lines(spark, data_dir).select(*LINE_KEY, "host", "shipped_at", time_ms.alias("time_ms")).groupBy(*LINE_KEY)
    lines = lines.agg(F.min("host").alias("host"), F.max("time_ms").alias("time_ms"), F.min("shipped_at").alias("shipped_at"))
    hosts = host_table(spark, data_dir)
    offsets = services.clock_offsets(lines, file_dates(spark, data_dir), hosts).checkpoint(eager=True)  # a row a host
    services.filled_hosts(hosts, offsets).write.parquet(output_path or new_job_dir(spark, "hosts"))
    return offsets


def service_string_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which service hands matched strings to which, how often and how fast."""
    hosts = host_table(spark, data_dir)
    stamps = TL.line_timestamps(per_line(spark, data_dir, ["host", "time_ms"]), file_dates(spark, data_dir), hosts)
    return services.string_handovers(all_pattern_matches(spark, data_dir), stamps, hosts)


def service_error_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether errors of one service follow those of another, and after how many minutes."""
    hosts = host_table(spark, data_dir)
    lines = per_line(spark, data_dir, ["host", "time_ms", level_equals_ignore_case("level", "ERROR").alias("is_error")])
    stamps = TL.line_timestamps(lines, file_dates(spark, data_dir), hosts)
    return services.error_lead_times(stamps.where(F.col("is_error") & F.col("event_ms").isNotNull()), hosts)
