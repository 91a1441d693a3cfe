"""What the batch delivery and the live feed together brought of each log file: missing ranges and repaired lines.

Both tables name a line by ``file_path`` and ``byte_offset``, and either may have
lost its text (a null ``value``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.columns import strip_bom
from logtally.operators.sequences import OFFSET_CHUNK_BYTES, chunk_of, with_earlier

KEY = ("file_path", "byte_offset")


def undelivered_byte_ranges(batch: DataFrame, feed: DataFrame, terminator_bytes: int = 2) -> DataFrame:
    """The byte ranges of each file that no delivered text covers, up to the file's last text.

    A text covers its UTF-8 bytes; up to ``terminator_bytes`` after it belong to its
    line end. Walking a file by offset, a range is missing where the next text starts
    beyond the furthest end so far. ``lost_lines`` counts the lines in it that were
    delivered without their text.
    """
    size = F.octet_length("value").cast("long").alias("size")
    sizes = batch.select(*KEY, size).unionByName(feed.select(*KEY, size))
    lines = sizes.groupBy(*KEY).agg(F.max("size").alias("size")).withColumns(
        {
            "end": F.col("byte_offset") + F.col("size"),
            "text": F.when(F.col("size").isNotNull(), 1).otherwise(0),
            "_chunk": chunk_of("byte_offset", OFFSET_CHUNK_BYTES),
        }
    )
    lines = lines.checkpoint(eager=True)  # three numbers a line, read twice by the chunked scan
    walked = with_earlier(lines, ["file_path"], "_chunk", ["byte_offset"], {"covered": ("max", "end"), "texts": ("sum", "text")})
    covered = F.coalesce("covered", F.lit(0))
    # Lines without text and the text that follows them have the same number of earlier texts.
    gaps = walked.groupBy("file_path", F.coalesce("texts", F.lit(0)).alias("texts")).agg(
        F.max(F.when(F.col("text") == 1, covered)).alias("range_start"),
        F.max(F.when(F.col("text") == 1, F.col("byte_offset"))).alias("range_end"),
        F.count_if((F.col("text") == 0) & (F.col("byte_offset") >= covered)).alias("lost_lines"),
    )
    allowed = F.when(F.col("texts") == 0, 0).otherwise(terminator_bytes)
    missing = F.col("range_end") - F.col("range_start")
    return gaps.where(missing > allowed).select("file_path", "range_start", "range_end", missing.alias("missing_bytes"), "lost_lines")


def repaired_lines(batch: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per line of either table, with the text of ``batch`` or, where that is lost, of ``feed``.

    ``text_source`` tells which one it was; it and ``value`` are null where both lost
    the text. An empty text is a text. The byte-order mark is removed.
    """
    nothing = F.lit(None).cast("string")
    both = batch.select(*KEY, "host", F.col("value").alias("batch"), nothing.alias("feed")).unionByName(
        feed.select(*KEY, "host", nothing.alias("batch"), F.col("value").alias("feed"))
    )
    lines = both.groupBy(*KEY).agg(F.min("host").alias("host"), F.max("batch").alias("batch"), F.max("feed").alias("feed"))
    source = F.when(F.col("batch").isNotNull(), "batch").when(F.col("feed").isNotNull(), "feed")
    return lines.select(*KEY, "host", strip_bom(F.coalesce("batch", "feed")).alias("value"), source.alias("text_source"))
