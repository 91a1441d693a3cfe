"""Consistency checks between the delivery channels and the file manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def file_manifest_reconciliation(deliveries: DataFrame, files: DataFrame) -> DataFrame:
    """Per file in either source: listed flag, distinct lines, deliveries and a status.

    Deliveries are aggregated per file before the full outer join, so the join
    sees one row per file from each side.
    """
    per_file = deliveries.groupBy("file_path").agg(
        F.count_distinct("byte_offset").alias("lines"), F.count(F.lit(1)).alias("deliveries")
    )
    listed = files.select("file_path", F.lit(True).alias("listed")).distinct()
    both = listed.join(per_file, "file_path", "full_outer")
    lines = F.coalesce("lines", F.lit(0)).cast("long")
    is_listed = F.coalesce("listed", F.lit(False))
    status = (
        F.when(is_listed & (lines > 0), F.lit("ok"))
        .when(~is_listed, F.lit("unlisted"))
        .otherwise(F.lit("empty"))
    )
    return both.select(
        "file_path",
        is_listed.alias("listed"),
        lines.alias("lines"),
        F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
        status.alias("status"),
    )


def feed_batch_reconciliation(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per distinct (file_path, byte_offset) of the feed: whether the batch has it and agrees on text.

    Both sides are collapsed to one row per key first (any non-null copy's value),
    then joined on the key.
    """
    key = ["file_path", "byte_offset"]
    f = feed.groupBy(*key).agg(F.max("value").alias("feed_value"))
    b = deliveries.groupBy(*key).agg(F.max("value").alias("batch_value"), F.lit(True).alias("in_batch"))
    joined = f.join(b, key, "left")
    same = F.when(
        F.col("feed_value").isNotNull() & F.col("batch_value").isNotNull(),
        F.col("feed_value") == F.col("batch_value"),
    )
    return joined.select(*key, F.coalesce("in_batch", F.lit(False)).alias("in_batch"), same.alias("same_value"))


def redelivery_rate_by_host(deliveries: DataFrame) -> DataFrame:
    """Per host: deliveries, distinct physical lines, redeliveries and their share of deliveries.

    A rising share points at a collector that resends lines (at-least-once
    retries); the counts come from one aggregate per (host, file, offset) and one
    per host.
    """
    per_line = deliveries.groupBy("host", "file_path", "byte_offset").agg(F.count(F.lit(1)).alias("n"))
    per_host = per_line.groupBy("host").agg(
        F.sum("n").cast("long").alias("deliveries"), F.count(F.lit(1)).alias("lines")
    )
    return per_host.select(
        "host",
        "deliveries",
        "lines",
        (F.col("deliveries") - F.col("lines")).alias("redeliveries"),
        ((F.col("deliveries") - F.col("lines")) / F.col("deliveries")).alias("redelivery_share"),
    )
