"""Learned and unsupervised queries over the log tables, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import learning as L
from logtally.operators.records import one_per_line
from logtally.operators.reports import count_by_interval_level
from logtally.plans.inputs import parsed_deliveries
from logtally.operators.timeline import continuation
from logtally.plans.inputs import per_line
from logtally.sources import tables
from logtally.sources.tables import LINE_KEY

KEY = list(LINE_KEY)
#: Lines whose templates one task looks for, so that more lines make more tasks, not larger ones.
TASK_LINES = 100_000


def minute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and minute of the day: line counts by level, stack-trace lines and
    their neighbourhood and whole-file features -- the rows the incident
    classifier trains and scores on, as a table of their own."""
    lines = per_line(spark, data_dir, ["level", "time_ms", continuation("value").alias("cont")])
    return L.minute_features(lines)


def incident_minute_classifier(spark: SparkSession, data_dir: str, held_out_files: DataFrame | None = None) -> DataFrame:
    """Score every minute of every file for the chance of an incident.

    ``held_out_files`` (a DataFrame of ``file_path``) removes those files' labels
    from training, for measuring quality on files the model has not seen.
    """
    feats = minute_features(spark, data_dir).checkpoint(eager=True)
    labels = tables.read_table(spark, data_dir, "incident_labels")
    if held_out_files is not None:
        labels = labels.join(held_out_files.select("file_path"), "file_path", "left_anti")
    return L.incident_minute_scores(feats, labels)


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Templates of all parsed lines, each with its lines, levels, hosts and an example from the level on."""
    lines = parsed_deliveries(spark, data_dir).where(F.col("value").isNotNull() & (F.col("n_tokens") >= 3))
    tasks = 1 + tables.log_lines(spark, data_dir).count() // TASK_LINES
    lines = lines.select(*KEY, "host", "level", "value", "n_tokens").repartition(tasks, *KEY)
    return L.message_templates(one_per_line(lines.withColumn("words", L.line_words()), KEY, ["words", "level", "host"]))


def interval_profile_clustering(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster 5-minute intervals by their level mix and volume."""
    counts = count_by_interval_level(parsed_deliveries(spark, data_dir), interval_seconds=300, key=KEY)
    return L.interval_profiles(counts, k=k, interval_seconds=300)
