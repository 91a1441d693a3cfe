"""Validation of saved report configurations.

A pattern is checked by compiling it with the JVM's own regular-expression
engine (``try_reflect`` on ``java.util.regex.Pattern.compile``), the same dialect
``rlike`` uses, so a pattern accepted here never fails a report later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_NAMES = ("interval_level", "busiest_intervals", "level_count", "longest_message")
TIMED_REPORTS = ("interval_level", "busiest_intervals")


def java_regex_is_valid(pattern: str | Column) -> Column:
    """True when ``pattern`` compiles as a Java regular expression; null for a null pattern."""
    p = F.col(pattern) if isinstance(pattern, str) else pattern
    compiled = F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), p)
    return F.when(p.isNotNull(), compiled.isNotNull())


def normalized_report(report: str | Column) -> Column:
    r = F.col(report) if isinstance(report, str) else report
    return F.lower(F.trim(r))


def validate_settings(settings: DataFrame) -> DataFrame:
    """One row per setting: ``setting_id``, ``valid``, ``reason`` (first failing check, else null)."""
    name = normalized_report("report")
    reason = (
        F.when(~name.isin(*REPORT_NAMES) | name.isNull(), F.lit("unknown_report"))
        .when(F.col("pattern").isNull(), F.lit("missing_pattern"))
        .when(~java_regex_is_valid("pattern"), F.lit("bad_pattern"))
        .when(
            name.isin(*TIMED_REPORTS)
            & (F.col("interval_seconds").isNull() | (F.col("interval_seconds") < 1)),
            F.lit("bad_interval"),
        )
        .when(F.col("num_files").isNull() | (F.col("num_files") < 1), F.lit("bad_num_files"))
    )
    return settings.select(
        F.col("setting_id").cast("int").alias("setting_id"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )
