"""Log files rebuilt byte for byte from their delivered lines."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.sequences import OFFSET_CHUNK_BYTES, chunk_of, with_previous

KEY = ("file_path", "byte_offset")


def file_states(batch: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which files can be restored, and how each of their lines ends.

    Returns ``file_path, lines, restored, n_bytes, last_end`` by file and
    ``file_path, byte_offset, end_bytes`` by line. A file can be restored if every line
    has its text, the first starts at byte 0 and one or two bytes lie between
    neighbours: a line feed, or a carriage return and a line feed. Nothing tells the
    end of the last line, so it is taken from the line before, or is a line feed.
    """
    size = F.octet_length("value").cast("long").alias("size")
    sizes = batch.select(*KEY, size).unionByName(feed.select(*KEY, size)).groupBy(*KEY).agg(F.max("size").alias("size"))
    # Walking each file from its end makes the previous row the next line.
    back = sizes.withColumn("back", -F.col("byte_offset")).withColumn("_chunk", chunk_of("back", OFFSET_CHUNK_BYTES))
    back = back.checkpoint(eager=True)  # numbers only, read twice by the chunked scan
    walked = with_previous(back, ["file_path"], "_chunk", ["back"], "byte_offset", "next")
    ends = walked.select(*KEY, "size", "next", (F.col("next") - F.col("byte_offset") - F.col("size")).alias("end_bytes"))
    ends = ends.checkpoint(eager=True)
    files = ends.groupBy("file_path").agg(
        F.count("*").alias("lines"),
        (F.count_if(F.col("size").isNull()) == 0).alias("whole"),
        F.min("byte_offset").alias("first"),
        F.count_if(F.col("next").isNotNull() & ~F.coalesce(F.col("end_bytes").isin(1, 2), F.lit(False))).alias("gaps"),
        F.max(F.when(F.col("next").isNotNull(), F.struct("byte_offset", "end_bytes")))["end_bytes"].alias("before_last"),
        F.max(F.col("byte_offset") + F.col("size")).alias("text_end"),
    )
    restored = F.col("whole") & (F.col("first") == 0) & (F.col("gaps") == 0)
    last_end = F.coalesce("before_last", F.lit(1))
    states = files.select("file_path", "lines", restored.alias("restored"), F.when(restored, F.col("text_end") + last_end).alias("n_bytes"), last_end.alias("last_end"))
    return states, ends.select(*KEY, "end_bytes")


def restored_lines(batch: DataFrame, feed: DataFrame, states: DataFrame, ends: DataFrame) -> DataFrame:
    """``file_path, line`` of all restorable files, each file in one partition and in order.

    ``line`` lacks only the line feed that ends every line.
    """
    good = states.where("restored").select("file_path", "last_end")
    texts = batch.select(*KEY, "value").unionByName(feed.select(*KEY, "value")).join(good, "file_path", "left_semi")
    lines = texts.groupBy(*KEY).agg(F.max("value").alias("value")).join(ends, list(KEY)).join(good, "file_path")
    two = F.coalesce("end_bytes", "last_end") == 2
    line = F.when(two, F.concat("value", F.lit("\r"))).otherwise(F.col("value"))
    # A column that can't be null spares the writer a sort of its own, which would lose the order of the lines.
    path = F.coalesce("file_path", F.lit("")).alias("file_path")
    ordered = lines.select(path, "byte_offset", line.alias("line")).repartition("file_path").sortWithinPartitions("file_path", "byte_offset")
    return ordered.select("file_path", "line")


def _file_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row(path: str, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"file_path": [path], "sha256": [digest.hexdigest()]})

    current, digest = None, None
    for batch in batches:
        for path, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if path != current:
                if digest is not None:
                    yield row(current, digest)
                current, digest = path, hashlib.sha256()
            digest.update(line.encode() + b"\n")
    if digest is not None:
        yield row(current, digest)


def file_hashes(lines: DataFrame) -> DataFrame:
    """``file_path, sha256`` of what :func:`restored_lines` returns.

    A hash has to see a file's bytes in order, so one task reads a file; it keeps only
    the hash's state, however long the file is.
    """
    return lines.mapInArrow(_file_hashes, "file_path string, sha256 string")


def write_files(lines: DataFrame, path: str) -> None:
    """Write each file into a folder of its own, named for its path; those that end in ``.gz`` are compressed."""
    packed = F.col("file_path").endswith(".gz")
    lines.where(~packed).write.partitionBy("file_path").mode("append").text(path, lineSep="\n")
    lines.where(packed).write.partitionBy("file_path").mode("append").text(path, compression="gzip", lineSep="\n")
