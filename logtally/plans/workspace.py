"""Shared folders for job outputs, intermediate tables and stream checkpoints.

Everything a job writes lives under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local disk, so a lost executor or
a restarted job finds its files again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; raises when the session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    return root


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run of ``name``."""
    return os.path.join(shared_dir(spark), "logtally", f"{name}-{uuid.uuid4().hex}")
