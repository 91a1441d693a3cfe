"""Render reports as headerless comma-separated text and write them in order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def format_report(df: DataFrame, sep: str = ",") -> DataFrame:
    """One ``value`` line per row: fields in column order joined by ``sep``, unquoted.

    Numbers are written in plain decimal and a null field becomes empty text; a
    separator inside a field is written as is.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    return df.select(F.concat_ws(sep, *fields).alias("value"))


def write_report(
    df: DataFrame,
    path: str,
    order_by: Sequence[str | Column],
    num_files: int = 1,
    mode: str = "errorifexists",
    sep: str = ",",
    columns: Sequence[str] | None = None,
) -> None:
    """Write ``df`` as at most ``num_files`` text part files whose name order gives the row order.

    The rows are range-partitioned on ``order_by`` into ``num_files`` partitions
    and sorted inside each, so part 0 holds the first range. Only ``columns`` (all
    by default) are written. An existing folder fails the write unless ``mode``
    says otherwise.
    """
    if num_files is None or int(num_files) < 1:
        raise ValueError(f"num_files must be at least 1, got {num_files!r}")
    ordered = df.repartitionByRange(int(num_files), *order_by).sortWithinPartitions(*order_by)
    if columns is not None:
        ordered = ordered.select(*columns)
    format_report(ordered, sep).write.mode(mode).text(path)
