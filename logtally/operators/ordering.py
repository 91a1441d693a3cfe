"""Distributed total ordering with 1-based positions.

A window with no partition would pull every row into one task. Instead the rows
are range-partitioned and sorted (``orderBy``), each row takes the id of its
partition and its index inside it (``monotonically_increasing_id`` after a sort
encodes both), and a per-partition row count -- one row per partition, a bound
fixed by the partition count -- gives each partition its starting position. The
sorted rows are checkpointed first so the ids stay fixed when the plan is read
twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def with_position(df: DataFrame, order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """Add ``name``: the row's 1-based place in the total order ``order``."""
    ordered = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), _LOCAL_BITS)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_start"),
    )
    positioned = ordered.join(F.broadcast(starts), part == F.col("_part"))
    pos = (F.col("_start") + local + F.lit(1)).cast("long").alias(name)
    return positioned.select(pos, *[F.col(c) for c in df.columns])


def lower_medians(df: DataFrame, group: Sequence[str], value: str, name: str) -> DataFrame:
    """The lower median of ``value`` in each group (its ceil(n/2)-th smallest), exact for groups of any size.

    The rows are sorted as a whole, so a group that holds most of them still
    spreads over many tasks; its middle row is then picked by position.
    """
    ranked = with_position(df.select(*group, value), [*group, value], "_pos")
    middle = ranked.groupBy(*group).agg((F.min("_pos") + F.ceil(F.count("*") / 2) - 1).alias("_pos"))
    return middle.join(ranked.select("_pos", F.col(value).alias(name)), "_pos").drop("_pos")
