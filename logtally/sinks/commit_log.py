"""Append-only commit log for tables written batch by batch.

A batch first writes its rows to a fresh attempt folder, then appends one commit
row (batch key, attempt folder, commit time) to ``<root>/_commits``. Readers use
only committed attempts, and for a batch key committed more than once only the
latest commit, so

* a job stopped mid-batch leaves an uncommitted folder that nothing reads;
* re-running a batch replaces its rows instead of adding to them;
* nothing is ever deleted or overwritten.

One attempt can hold many batches, each with a commit row of its own, so that a
backlog is written in one pass and every batch can still be replaced alone.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "batch_key string, batch_order long, path string, committed_at timestamp"


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.commits_path = os.path.join(root, "_commits")

    def commits(self) -> DataFrame:
        """Latest commit per batch key."""
        if not path_exists(self.spark, self.commits_path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
        latest = log.groupBy("batch_key").agg(F.max_by(F.struct("batch_order", "path", "committed_at"), "committed_at").alias("c"))
        return latest.select("batch_key", "c.batch_order", "c.path", "c.committed_at")

    def write_batch(
        self, rows: DataFrame, batch_key: str, batch_order: int = 0, sources: DataFrame | None = None
    ) -> str:
        """Write ``rows`` as a new attempt for ``batch_key`` and commit it; returns the attempt folder.

        ``sources`` (for example the files a batch loaded) is written beside the
        attempt before the commit, as a durable record of what the batch covers.
        """
        attempt = f"attempt-{uuid.uuid4().hex}"
        path = os.path.join(self.root, "data", attempt)
        rows.write.mode("errorifexists").parquet(path)
        if sources is not None:
            sources.write.mode("errorifexists").parquet(os.path.join(self.root, "sources", attempt))
        self._commit([batch_key], batch_order, path)
        return path

    def write_batches(self, rows: DataFrame) -> str:
        """Write many batches as one attempt and commit them together; ``batch_key`` names the batch of each row."""
        path = os.path.join(self.root, "data", f"attempt-{uuid.uuid4().hex}")
        found = Observation()
        rows.observe(found, F.collect_set("batch_key").alias("keys")).write.mode("errorifexists").parquet(path)
        if found.get["keys"]:
            self._commit(sorted(found.get["keys"]), 0, path)
        return path

    def _commit(self, batch_keys: list[str], batch_order: int, path: str) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        records = [(key, int(batch_order), path, now) for key in batch_keys]
        self.spark.createDataFrame(records, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.commits_path)

    def sources(self, schema: str) -> DataFrame:
        """The ``sources`` records of the committed attempts."""
        names = [os.path.basename(r["path"]) for r in self.commits().select("path").collect()]
        paths = [os.path.join(self.root, "sources", n) for n in names]
        existing = [p for p in paths if path_exists(self.spark, p)]
        if not existing:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*existing)

    def read(self, schema: str) -> DataFrame:
        """All committed rows (latest attempt per batch key)."""
        latest = {r["batch_key"]: r["path"] for r in self.commits().collect()}
        if not latest:
            return self.spark.createDataFrame([], schema)
        paths = set(latest.values())
        log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path).select("path", "batch_key").collect()
        replaced = {f"{os.path.basename(p)}/{key}" for p, key in log if p in paths and latest[key] != p}
        if not replaced:
            return self.spark.read.schema(schema).parquet(*paths)
        # These batches share an attempt with others that still count.
        rows = self.spark.read.schema(f"{schema}, batch_key string").parquet(*paths)
        attempt = F.element_at(F.split("_metadata.file_path", "/"), -2)
        return rows.where(~F.concat_ws("/", attempt, "batch_key").isin(*replaced)).drop("batch_key")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; a failing file system raises."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)
