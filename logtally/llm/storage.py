"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logtally.plans.workspace import new_job_dir


def written(table: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back, so that later steps neither recompute it nor lose it with an executor."""
    path = new_job_dir(table.sparkSession, name)
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
