"""Looking into errors: lines around them, what an incident consists of, and what reviewed minutes teach.

Lines are one row per physical line, keyed by ``file_path`` and ``byte_offset``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.columns import bucket_label
from logtally.operators.sequences import OFFSET_CHUNK_BYTES, chunk_of, with_earlier
from logtally.operators.timeline import KEY

MINUTE_MS = 60_000


def error_excerpts(lines: DataFrame, context: int = 3) -> DataFrame:
    """The hits of each file with ``context`` lines before and after, as one excerpt where these meet.

    ``lines`` has a boolean ``is_hit``. Returns ``file_path, byte_offset,
    excerpt_start, is_hit``; ``excerpt_start`` is the offset of the excerpt's first line.
    """
    if context < 0:
        raise ValueError(f"context must be at least 0, got {context}")
    one = F.lit(1)
    numbered = lines.select(*KEY, "is_hit", one.alias("one"), chunk_of("byte_offset", OFFSET_CHUNK_BYTES).alias("_chunk"))
    numbered = numbered.checkpoint(eager=True)  # no text; read twice by the chunked scan
    numbered = with_earlier(numbered, ["file_path"], "_chunk", ["byte_offset"], {"number": ("sum", "one")})
    numbered = numbered.select(*KEY, "is_hit", F.coalesce("number", F.lit(0)).alias("number"), "_chunk").checkpoint(eager=True)

    hits = numbered.where("is_hit").select("file_path", "number", "_chunk", one.alias("one"))
    hits = with_earlier(hits, ["file_path"], "_chunk", ["number"], {"before": ("max", "number")})
    apart = F.coalesce(F.col("number") - F.col("before") > 2 * context + 1, F.lit(True))
    hits = hits.withColumn("starts", F.when(apart, F.greatest(F.col("number") - context, F.lit(0))))
    # Each line belongs to the first hit that reaches it, so no line is made twice and long excerpts make no long lists.
    first = F.greatest(F.col("number") - context, F.coalesce(F.col("before") + context + 1, F.lit(0)), F.lit(0))
    hits = hits.withColumn("first", first).checkpoint(eager=True)
    hits = with_earlier(hits, ["file_path"], "_chunk", ["number"], {"started": ("last", "starts")})
    reached = hits.select(
        "file_path",
        F.coalesce("starts", "started").alias("excerpt"),
        F.explode(F.sequence("first", F.col("number") + context)).alias("number"),
    )
    excerpts = reached.join(numbered.drop("_chunk"), ["file_path", "number"]).checkpoint(eager=True)
    starts = excerpts.where(F.col("number") == F.col("excerpt")).select("file_path", "excerpt", F.col("byte_offset").alias("excerpt_start"))
    return excerpts.join(starts, ["file_path", "excerpt"]).select(*KEY, "excerpt_start", "is_hit")


def _most_frequent(counts: DataFrame, group: list[str], value: str, count: str) -> DataFrame:
    """``value`` with the largest ``count`` of each group, the smaller text where counts are equal."""
    best = F.min(F.struct((-F.col(count)).alias("n"), F.col(value).alias("value")))
    return counts.groupBy(*group).agg(best.alias("best")).select(*group, F.col("best.value").alias(f"top_{value}"), (-F.col("best.n")).alias(f"top_{value}_lines"))


def incident_digest(error_lines: DataFrame, groups: DataFrame, causes: DataFrame, hosts: DataFrame, interval_seconds: int = 5) -> DataFrame:
    """One row per incident group: when it was, its error lines, hosts and services, the busiest host and the likeliest cause.

    ``error_lines`` has ``host`` and ``slot``, ``groups`` has a row for each run of
    busy slots with the group it belongs to, and ``causes`` names the ``cause`` of
    continuation lines by the offset ``anchor`` of their error line.
    """
    group = ["log_date", "group_first_slot", "group_last_slot"]
    slots = groups.select(*group, "file_path", F.explode(F.sequence("first_slot", "last_slot")).alias("slot"))
    lines = error_lines.join(slots, ["file_path", "slot"]).select(*group, *KEY, "host").checkpoint(eager=True)  # error lines only, without text
    by_host = lines.groupBy(*group, "host").agg(F.count("*").alias("n")).join(hosts.select("host", "service"), "host", "left")
    totals = by_host.groupBy(*group).agg(
        F.sum("n").alias("error_lines"), F.count_distinct("host").alias("hosts"), F.count_distinct("service").alias("services")
    )
    found = lines.join(causes, (lines["file_path"] == causes["file"]) & (lines["byte_offset"] == causes["anchor"]))
    by_cause = found.groupBy(*group, "cause").agg(F.count("*").alias("n"))
    named = totals.join(_most_frequent(by_host, group, "host", "n"), group).join(_most_frequent(by_cause, group, "cause", "n"), group, "left")
    return named.select(
        *group,
        bucket_label("group_first_slot", interval_seconds).alias("first_bucket"),
        "error_lines",
        "hosts",
        "services",
        "top_host",
        "top_cause",
        F.coalesce("top_cause_lines", F.lit(0)).alias("top_cause_lines"),
    )


def reviewed_minutes(labels: DataFrame) -> DataFrame:
    """``file_path, minute, incident``: each reviewed minute once, with its latest label (of equal times the larger id)."""
    latest = F.max_by("incident", F.struct("reviewed_at", "label_id"))
    minutes = labels.groupBy("file_path", F.col("minute_of_day").cast("long").alias("minute")).agg(latest.alias("incident"))
    return minutes.withColumn("incident", F.col("incident") == 1)


def minute_of(time_ms: str = "time_ms") -> Column:
    return F.floor(F.col(time_ms) / MINUTE_MS)


def alert_thresholds(error_lines: DataFrame, minutes: DataFrame) -> DataFrame:
    """How an alert at each number of errors in a minute would have done on the reviewed ``minutes``.

    ``error_lines`` has ``file_path`` and ``minute``. Minutes are first counted by
    their number of errors, so the sums from the top run over a table with at most
    as many rows as one minute has errors.
    """
    errors = error_lines.groupBy("file_path", "minute").agg(F.count("*").alias("errors"))
    judged = minutes.join(errors, ["file_path", "minute"], "left").withColumn("errors", F.coalesce("errors", F.lit(0)))
    counts = judged.groupBy("errors").agg(F.count("*").alias("n"), F.count_if("incident").alias("incidents")).checkpoint(eager=True)
    from_top = Window.orderBy(F.desc("errors"))
    steps = counts.select(
        "errors",
        F.lead("errors").over(from_top).alias("lower"),
        F.sum("n").over(from_top).alias("alerts"),
        F.sum("incidents").over(from_top).alias("hits"),
        counts.agg(F.sum("incidents")).scalar().alias("incidents"),
    ).where("errors > 0")
    # Thresholds between two numbers that occur catch the same minutes as the higher one.
    thresholds = steps.withColumn("threshold", F.explode(F.sequence(F.coalesce("lower", F.lit(0)) + 1, F.col("errors"))))
    return thresholds.select(
        "threshold",
        "alerts",
        "hits",
        (F.col("incidents") - F.col("hits")).alias("missed"),
        (F.col("hits") / F.col("alerts")).alias("precision"),
        F.try_divide("hits", "incidents").alias("recall"),
    )


def words_of(value: str, first: int = 0) -> Column:
    """The different words of a line from token number ``first`` on; spaces alone separate them."""
    tokens = F.split(F.rtrim(value), " ")
    return F.array_distinct(F.filter(F.slice(tokens, first + 1, F.greatest(F.size(tokens), F.lit(1))), lambda w: w != ""))


def word_lift(lines: DataFrame, continuations: DataFrame) -> DataFrame:
    """How much more often each word stands in lines of incident minutes than in all reviewed lines.

    ``lines`` are the reviewed lines with ``words`` and ``incident``; the words of a
    line's ``continuations`` (``file_path, anchor, words``) count for it too, each word
    once a line. Only lines that have continuations need their words compared; those
    of all others are counted before anything is moved.
    """
    traced = continuations.select("file_path", F.col("anchor").alias("byte_offset"), F.explode("words").alias("word"))
    keys = continuations.select("file_path", F.col("anchor").alias("byte_offset")).distinct()
    single = lines.join(keys, list(KEY), "left_anti").select(F.explode("words").alias("word"), "incident")
    with_trace = lines.join(keys, list(KEY), "left_semi")
    own = with_trace.select(*KEY, F.explode("words").alias("word"), "incident")
    added = traced.join(with_trace.select(*KEY, "incident"), list(KEY)).select(*KEY, "word", "incident")
    joint = own.unionByName(added).distinct().select("word", "incident")
    counts = single.unionByName(joint).groupBy("word").agg(F.count_if("incident").alias("incident_lines"), F.count_if(~F.col("incident")).alias("other_lines"))
    share = lines.agg(F.count_if("incident") / F.count("*")).scalar()
    of_word = F.col("incident_lines") / (F.col("incident_lines") + F.col("other_lines"))
    return counts.select("word", "incident_lines", "other_lines", F.try_divide(of_word, share).alias("lift"))
