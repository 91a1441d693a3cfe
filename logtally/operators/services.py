"""How hosts and services relate in time: clock offsets, strings handed on, and errors that follow errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.columns import MS_PER_DAY
from logtally.operators.incidents import MINUTE_MS
from logtally.operators.ordering import lower_medians
from logtally.operators.sequences import chunk_of, with_previous
from logtally.operators.timeline import KEY, line_timestamps


def clock_offsets(lines: DataFrame, files: DataFrame, hosts: DataFrame, step_seconds: int = 900) -> DataFrame:
    """Each host's clock offset as its lines show it, beside the one on record.

    ``lines`` has ``host``, ``time_ms`` and the first ``shipped_at`` of each line. Lines are
    shipped soon after they are written, so the median difference between the local time
    written and the time shipped is the offset. Offsets are multiples of ``step_seconds``;
    rounding each difference first leaves a few counts a host to find the median from.
    """
    dated = line_timestamps(lines, files, hosts).where(F.col("log_date").isNotNull() & F.col("shipped_at").isNotNull())
    written_ms = (F.unix_date("log_date").cast("long") + F.col("day_shift")) * MS_PER_DAY + F.col("time_ms")
    ahead = written_ms * 1000 - F.unix_micros("shipped_at")
    width = step_seconds * 1_000_000
    offset = chunk_of(ahead + width // 2, width) * step_seconds
    counts = dated.groupBy("host", offset.alias("offset")).agg(F.count("*").alias("n"))
    by_host = Window.partitionBy("host")
    ranked = counts.withColumns({"upto": F.sum("n").over(by_host.orderBy("offset")), "lines": F.sum("n").over(by_host)})
    middle = ranked.where(F.col("upto") * 2 >= F.col("lines")).groupBy("host", "lines").agg(F.min("offset").cast("int").alias("estimated_offset_s"))
    stated = hosts.select("host", F.col("utc_offset_seconds").alias("stated_offset_s"))
    agrees = F.col("stated_offset_s") == F.col("estimated_offset_s")
    return middle.join(stated, "host", "left").select("host", "lines", "stated_offset_s", "estimated_offset_s", agrees.alias("agrees"))


def filled_hosts(hosts: DataFrame, offsets: DataFrame) -> DataFrame:
    """The host table with unknown clock offsets filled in from ``offsets``."""
    known = hosts.join(offsets.select("host", "estimated_offset_s"), "host", "left")
    return known.withColumn("utc_offset_seconds", F.coalesce("utc_offset_seconds", "estimated_offset_s")).select(*hosts.columns)


def string_handovers(found: DataFrame, stamps: DataFrame, hosts: DataFrame) -> DataFrame:
    """How often and how fast matched strings move from one service's hosts to another's.

    ``found`` has the ``match`` texts of lines, ``stamps`` the ``host`` and ``event_ms`` of
    lines. A string's lines are walked in time order, a day at a time, so that one seen
    very often still spreads over tasks; each step to another host is a handover.
    """
    seen = found.select(*KEY, "match").distinct().join(stamps.where(F.col("event_ms").isNotNull()).select(*KEY, "host", "event_ms"), list(KEY))
    seen = seen.withColumns({"at": F.struct("host", "event_ms"), "_chunk": chunk_of("event_ms", MS_PER_DAY)})
    seen = seen.checkpoint(eager=True)  # lines with a match only, without text; read twice by the chunked scan
    walked = with_previous(seen, ["match"], "_chunk", ["event_ms", *KEY], "at", "before")
    steps = walked.where(F.col("before.host") != F.col("host")).select(
        F.col("before.host").alias("from_host"),
        F.col("host").alias("to_host"),
        "match",
        ((F.col("event_ms") - F.col("before.event_ms")) / 1000).alias("gap_s"),
    )
    for side in ("from", "to"):
        steps = steps.join(hosts.select(F.col("host").alias(f"{side}_host"), F.col("service").alias(f"{side}_service")), f"{side}_host", "left")
    steps = steps.select("from_service", "to_service", "match", "gap_s").checkpoint(eager=True)
    pair = ["from_service", "to_service"]
    totals = steps.groupBy(*pair).agg(F.count("*").alias("handovers"), F.count_distinct("match").alias("strings"))
    return totals.join(lower_medians(steps, pair, "gap_s", "median_gap_s"), pair)


def _sums(counts: DataFrame, inside: Column, max_lag: int, prefix: str) -> DataFrame:
    """For each service and lag, the sum of its counts and of their squares over the minutes that take part."""
    lags = counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_minutes"))
    n = F.when(inside, F.col("n")).otherwise(0)
    return lags.groupBy("service", "lag_minutes").agg(F.sum(n).alias(prefix), F.sum((n * n).cast("decimal(20,0)")).alias(f"{prefix}2"))


def error_lead_times(errors: DataFrame, hosts: DataFrame, max_lag: int = 30) -> DataFrame:
    """Correlation of each service's errors a minute with another's up to ``max_lag`` minutes later.

    ``errors`` has ``host`` and ``event_ms``. Minutes without errors add nothing to any
    sum, so only the others are kept and joined, and the correlation comes from exact sums.
    """
    by_host = errors.groupBy("host", F.floor(F.col("event_ms") / MINUTE_MS).alias("minute")).agg(F.count("*").alias("n"))
    counts = by_host.join(hosts.select("host", "service"), "host").where("service is not null")
    counts = counts.groupBy("service", "minute").agg(F.sum("n").alias("n")).checkpoint(eager=True)  # a row a service and minute
    span = counts.agg(F.min("minute").alias("low"), F.max("minute").alias("high")).first()
    low, high = F.lit(span["low"]).cast("long"), F.lit(span["high"]).cast("long")
    first = _sums(counts, F.col("minute") <= high - F.col("lag_minutes"), max_lag, "a")
    later = _sums(counts, F.col("minute") >= low + F.col("lag_minutes"), max_lag, "b").withColumnRenamed("service", "later_service")

    moved = counts.select(F.col("service").alias("later_service"), F.col("n").alias("m"), "minute", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_minutes"))
    moved = moved.withColumn("minute", F.col("minute") - F.col("lag_minutes"))
    together = counts.join(moved, "minute").groupBy("service", "later_service", "lag_minutes").agg(F.sum((F.col("n") * F.col("m")).cast("decimal(20,0)")).alias("ab"))

    pairs = first.join(later, "lag_minutes").where("service != later_service")
    pairs = pairs.join(together, ["service", "later_service", "lag_minutes"], "left")
    minutes = (high - low + 1 - F.col("lag_minutes")).cast("decimal(8,0)")

    def product(x: str, y: str) -> Column:
        return F.col(x).cast("decimal(19,0)") * F.col(y).cast("decimal(19,0)")

    joint = minutes * F.coalesce("ab", F.lit(0)) - product("a", "b")
    spread_a = minutes * F.col("a2") - product("a", "a")
    spread_b = minutes * F.col("b2") - product("b", "b")
    defined = (minutes > 0) & (spread_a > 0) & (spread_b > 0)
    correlation = F.when(defined, joint.cast("double") / (F.sqrt(spread_a.cast("double")) * F.sqrt(spread_b.cast("double"))))
    return pairs.select("service", "later_service", "lag_minutes", correlation.alias("correlation"))
