"""Reconciliation and approximate-statistics queries, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import approx as A
from logtally.operators import reconcile as RC
from logtally.plans.inputs import parsed_deliveries
from logtally.sources import tables
from logtally.sources.tables import LINE_KEY

KEY = list(LINE_KEY)


def file_manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    deliveries = tables.log_lines(spark, data_dir).select(*KEY)
    return RC.file_manifest_reconciliation(deliveries, tables.read_table(spark, data_dir, "log_files"))


def feed_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = tables.read_table(spark, data_dir, "line_feed").select(*KEY, "value")
    batch = tables.log_lines(spark, data_dir).select(*KEY, "value")
    return RC.feed_batch_reconciliation(feed, batch)


def approx_distinct_messages_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_messages_by_level(parsed_deliveries(spark, data_dir), key=KEY)


def approx_message_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_message_length_quantiles(parsed_deliveries(spark, data_dir), key=KEY)


def sampled_level_shares(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return A.sampled_level_shares(parsed_deliveries(spark, data_dir), fraction=fraction, seed=seed, key=KEY)


def approx_frequent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_frequent_messages(parsed_deliveries(spark, data_dir), key=KEY)


def redelivery_rate_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.redelivery_rate_by_host(tables.log_lines(spark, data_dir).select("host", *KEY))
