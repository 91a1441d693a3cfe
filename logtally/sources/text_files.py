"""Read folders of plain-text log files, as the reports take their input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.columns import strip_bom


def read_logs(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """All lines of the files under ``path`` (a file, folder or glob) as one bag of lines.

    Returns ``file_name`` and ``value``. Plain and gzip files are read alike (by
    extension), line terminators (LF, CRLF, CR) and a leading U+FEFF are removed,
    duplicates are kept, and names starting with ``_`` or ``.`` are skipped. Files
    in subfolders are read only with ``recursive=True``. Gzip files are not
    splittable, so each one is read by a single task.
    """
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    lines = reader.text(path)
    return lines.select(
        F.col("_metadata.file_name").alias("file_name"),
        strip_bom("value").alias("value"),
    )
