"""Ordered scans within a group (a log file) that stay parallel however large the group is.

A window partitioned by file puts a whole file in one task. These helpers cut
each group into chunks along its order (for example ``byte_offset div 64 MiB``),
run the window per (group, chunk), and fix up chunk borders from a per-chunk
summary: one row per chunk, so the carry step works on a table far smaller
than the lines. ``chunk`` must be non-decreasing in the order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default chunk widths: file bytes for offset order, milliseconds for time order.
OFFSET_CHUNK_BYTES = 64 * 1024 * 1024
TIME_CHUNK_MS = 3_600_000


def chunk_of(col: str | Column, width: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.call_function("div", c - F.pmod(c, F.lit(width)), F.lit(width))


def _windows(group: Sequence[str], chunk: str, order: Sequence[str]):
    """The per-chunk window, its running frame and its whole-chunk frame."""
    w = Window.partitionBy(*group, chunk).orderBy(*order)
    return w, w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _chunk_rows(local: DataFrame, group: Sequence[str], chunk: str, *cols: str) -> DataFrame:
    """One row per chunk (its first row) with the whole-chunk columns ``cols``."""
    return local.where(F.col("_first")).select(*group, chunk, *cols)


def with_previous(
    df: DataFrame, group: Sequence[str], chunk: str, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the group in ``order`` (null for the first)."""
    w, _, whole = _windows(group, chunk, order)
    local = df.withColumns(
        {
            name: F.lag(value).over(w),
            "_first": F.row_number().over(w) == 1,
            "_last": F.last(value).over(whole),
        }
    )
    chunks = _chunk_rows(local, group, chunk, "_last")
    carry = chunks.select(
        *group, chunk, F.lag("_last").over(Window.partitionBy(*group).orderBy(chunk)).alias("_carry")
    )
    joined = local.join(carry, [*group, chunk], "left")
    return joined.withColumn(name, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(name))).drop(
        "_first", "_carry", "_last"
    )


def with_running_sum(
    df: DataFrame, group: Sequence[str], chunk: str, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows up to and including this one."""
    w, upto, whole = _windows(group, chunk, order)
    local = df.withColumns(
        {
            name: F.sum(value).over(upto),
            "_first": F.row_number().over(w) == 1,
            "_total": F.sum(value).over(whole),
        }
    )
    before = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = _chunk_rows(local, group, chunk, "_total").select(
        *group, chunk, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_carry")
    )
    joined = local.join(carry, [*group, chunk], "left")
    return joined.withColumn(name, F.col(name) + F.col("_carry")).drop("_carry", "_first", "_total")


def with_last_non_null(
    df: DataFrame, group: Sequence[str], chunk: str, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add ``name``: the last non-null ``value`` of the group up to and including this row."""
    w, upto, whole = _windows(group, chunk, order)
    local = df.withColumns(
        {
            name: F.last(value, ignorenulls=True).over(upto),
            "_first": F.row_number().over(w) == 1,
            "_last": F.last(value, ignorenulls=True).over(whole),
        }
    )
    before = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = _chunk_rows(local, group, chunk, "_last").select(
        *group, chunk, F.last("_last", ignorenulls=True).over(before).alias("_carry")
    )
    joined = local.join(carry, [*group, chunk], "left")
    return joined.withColumn(name, F.coalesce(F.col(name), F.col("_carry"))).drop("_carry", "_first", "_last")


def with_running_max(
    df: DataFrame, group: Sequence[str], chunk: str, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add ``name``: the largest ``value`` of the group's rows up to and including this one."""
    w, upto, whole = _windows(group, chunk, order)
    local = df.withColumns(
        {
            name: F.max(value).over(upto),
            "_first": F.row_number().over(w) == 1,
            "_top": F.max(value).over(whole),
        }
    )
    before = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = _chunk_rows(local, group, chunk, "_top").select(
        *group, chunk, F.max("_top").over(before).alias("_carry")
    )
    joined = local.join(carry, [*group, chunk], "left")
    return joined.withColumn(name, F.greatest(F.col(name), F.col("_carry"))).drop("_carry", "_first", "_top")


def with_previous_and_count(
    df: DataFrame,
    group: Sequence[str],
    chunk: str,
    order: Sequence[str],
    value: str,
    flag: Callable[[Column, Column], Column],
    prev_name: str,
    count_name: str,
) -> DataFrame:
    """Add ``prev_name`` (previous ``value`` in the group) and ``count_name`` (running count of
    rows where ``flag(value, previous)`` holds), in one chunked pass.

    ``flag`` receives a null previous value for the group's first row. The
    windows of one chunk compute everything local, including the chunk's first
    and last value and its own count; the first row of each chunk carries those
    to a small per-chunk table, whose carry is joined back once.
    """
    w, upto, whole = _windows(group, chunk, order)
    v = F.col(value)
    local = df.withColumns(
        {
            "_lprev": F.lag(value).over(w),
            "_first": F.row_number().over(w) == 1,
            "_head": F.first(value).over(whole),
            "_tail": F.last(value).over(whole),
        }
    )
    local = local.withColumn(
        "_lflag", F.when(F.col("_first"), F.lit(0)).otherwise(F.when(flag(v, F.col("_lprev")), 1).otherwise(0))
    )
    local = local.withColumns({"_lsum": F.sum("_lflag").over(upto), "_n": F.sum("_lflag").over(whole)})
    wc = Window.partitionBy(*group).orderBy(chunk)
    summary = _chunk_rows(local, group, chunk, "_head", "_tail", "_n")
    summary = summary.withColumn("_carry_prev", F.lag("_tail").over(wc))
    summary = summary.withColumn("_head_flag", F.when(flag(F.col("_head"), F.col("_carry_prev")), 1).otherwise(0))
    summary = summary.withColumn(
        "_carry_n",
        F.coalesce(
            F.sum(F.col("_n") + F.col("_head_flag")).over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    )
    joined = local.join(
        summary.select(*group, chunk, "_carry_prev", "_head_flag", "_carry_n"), [*group, chunk], "left"
    )
    return joined.select(
        *df.columns,
        F.when(F.col("_first"), F.col("_carry_prev")).otherwise(F.col("_lprev")).alias(prev_name),
        (F.col("_carry_n") + F.col("_head_flag") + F.col("_lsum")).alias(count_name),
    )


def with_earlier(
    df: DataFrame, group: Sequence[str], chunk: str, order: Sequence[str], columns: dict[str, tuple[str, str]]
) -> DataFrame:
    """Add aggregates of the group's rows before each row, in one chunked pass.

    ``columns`` maps a new name to ``(kind, column)``: the ``sum`` or ``max`` of the
    earlier values, or the ``last`` one that is not null. It is null where no
    earlier row has a value.
    """
    combine = {
        "sum": (F.sum, lambda here, before: F.coalesce(here + before, here, before)),
        "max": (F.max, F.greatest),
        "last": (lambda c: F.last(c, ignorenulls=True), F.coalesce),
    }
    w, _, whole = _windows(group, chunk, order)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_first", F.row_number().over(w) == 1)
    for name, (kind, column) in columns.items():
        aggregate = combine[kind][0](F.col(column))
        local = local.withColumns({name: aggregate.over(earlier), f"_all_{name}": aggregate.over(whole)})
    totals = [f"_all_{name}" for name in columns]
    before = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carried = [combine[kind][0](F.col(f"_all_{name}")).over(before).alias(f"_carry_{name}") for name, (kind, _) in columns.items()]
    carry = _chunk_rows(local, group, chunk, *totals).select(*group, chunk, *carried)
    joined = local.drop("_first", *totals).join(carry, [*group, chunk], "left")
    whole_values = {name: combine[kind][1](F.col(name), F.col(f"_carry_{name}")) for name, (kind, _) in columns.items()}
    return joined.withColumns(whole_values).drop(*[f"_carry_{name}" for name in columns])
