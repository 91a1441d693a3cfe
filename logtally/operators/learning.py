"""Learned and unsupervised analyses over log lines, built on Spark MLlib.

* :func:`minute_features` turns each file's lines into one feature row per
  minute of its clock: line and level counts in the minute and in the minutes
  around it, compared with the file's usual minute. Windows run per file over
  at most 1,440 minute rows, never over lines.
* :func:`incident_minute_scores` trains a gradient-boosted tree classifier on
  reviewed minutes and scores every minute.
* :func:`message_templates` finds the words that vary among lines of one kind and
  masks them, so lines of the same template share one key.
* :func:`interval_profiles` clusters intervals by their mix of levels (k-means).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.columns import MS_PER_DAY, bucket_label, level_equals_ignore_case
from logtally.operators.sequences import OFFSET_CHUNK_BYTES, chunk_of, with_last_non_null

MINUTE_COUNTS = ("lines", "errors", "warns", "fatals", "traces", "others")


def _is(level: str) -> Column:
    return level_equals_ignore_case("level", level)


def minute_features(lines: DataFrame) -> DataFrame:
    """One row per (file_path, minute_of_day) holding at least one line with a time below 24 h.

    ``lines`` holds one row per physical line with ``file_path``, ``byte_offset``,
    ``level``, ``time_ms`` and ``cont`` (a continuation line: tab or ``Caused by:``
    first). Continuation lines have no time of their own and count toward the
    minute of the timed line before them.
    """
    is_cont = F.col("cont")
    timed_ok = F.col("time_ms").isNotNull() & (F.col("time_ms") < MS_PER_DAY)
    marked = lines.select(
        "file_path",
        "byte_offset",
        "level",
        is_cont.alias("cont"),
        timed_ok.alias("timed"),
        F.when(timed_ok, F.col("time_ms")).alias("own_t"),
        chunk_of("byte_offset", OFFSET_CHUNK_BYTES).alias("_chunk"),
    )
    marked = marked.checkpoint(eager=True)  # read twice by the chunked scan
    carried = with_last_non_null(marked, ["file_path"], "_chunk", ["byte_offset"], "own_t", "t")
    own = carried.where("timed")
    per_min = own.groupBy("file_path", F.call_function("div", F.col("t"), F.lit(60000)).alias("minute_of_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(_is("ERROR"), 1)).alias("errors"),
        F.count(F.when(_is("WARN"), 1)).alias("warns"),
        F.count(F.when(_is("FATAL"), 1)).alias("fatals"),
        F.count(F.when(~(_is("ERROR") | _is("WARN") | _is("FATAL") | _is("INFO") | _is("DEBUG")), 1)).alias("others"),
    )
    traces = (
        carried.where(F.col("cont") & F.col("t").isNotNull())
        .groupBy("file_path", F.call_function("div", F.col("t"), F.lit(60000)).alias("minute_of_day"))
        .agg(F.count(F.lit(1)).alias("traces"))
    )
    m = per_min.join(traces, ["file_path", "minute_of_day"], "left").fillna(0, ["traces"])
    feats = m
    near = Window.partitionBy("file_path").orderBy("minute_of_day")
    whole = Window.partitionBy("file_path")
    for c in MINUTE_COUNTS:
        feats = feats.withColumn(f"{c}_near2", F.sum(c).over(near.rangeBetween(-2, 2)) - F.col(c))
        feats = feats.withColumn(f"{c}_near10", F.sum(c).over(near.rangeBetween(-10, 10)) - F.col(c))
        feats = feats.withColumn(f"{c}_file_mean", F.avg(c).over(whole))
        feats = feats.withColumn(f"{c}_ratio", (F.col(c) + 1.0) / (F.col(f"{c}_file_mean") + 1.0))
    feats = feats.withColumn("error_share", (F.col("errors") + F.col("fatals")) / F.col("lines"))
    feats = feats.withColumn("minute_of_day", F.col("minute_of_day").cast("int"))
    return feats


def feature_columns(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c not in ("file_path", "minute_of_day")]


def latest_labels(labels: DataFrame) -> DataFrame:
    """One label per (file_path, minute_of_day): the latest review (ties: larger label_id)."""
    return labels.groupBy("file_path", "minute_of_day").agg(
        F.max_by("incident", F.struct("reviewed_at", "label_id")).alias("label")
    )


def incident_minute_scores(features: DataFrame, labels: DataFrame, seed: int = 7) -> DataFrame:
    """Train on labelled minutes and return ``file_path``, ``minute_of_day``, ``incident_prob`` for all."""
    cols = feature_columns(features)
    train = features.join(latest_labels(labels), ["file_path", "minute_of_day"]).withColumn(
        "label", F.col("label").cast("double")
    )
    assembler = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=60, maxDepth=4, stepSize=0.1, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(train)
    scored = model.transform(features)
    return scored.select(
        "file_path",
        "minute_of_day",
        vector_to_array("probability")[1].cast("double").alias("incident_prob"),
    )


def line_words(value: str = "value") -> Column:
    """The words of a line from token 2, its level, on."""
    return F.split(F.trim(F.expr(f"substring_index(rtrim({value}), ' ', 2 - n_tokens)")), " +")


def message_templates(lines: DataFrame, min_share: float = 0.0002, min_lines: int = 5) -> DataFrame:
    """Templates of the lines: ``template``, ``lines``, ``levels``, ``hosts`` and an ``example``.

    Lines of the same level, logger and number of words are compared. A word that
    few of them have at its place varies and becomes ``<*>``: fewer than
    ``min_lines``, or less than ``min_share`` of the lines compared, so that other
    sources' lines do not matter. Templates that still describe fewer than
    ``min_lines`` lines are merged into one for their level and logger, which are
    always kept.

    ``lines`` holds one row per physical line with ``words`` (:func:`line_words`),
    ``level`` and ``host``.
    """
    lines = lines.select(
        "words", "level", "host", F.struct(F.size("words"), F.get("words", F.lit(0)), F.get("words", F.lit(1))).alias("kind")
    ).checkpoint(eager=True)  # read for the words' counts and again for the templates
    at_place = lines.select("kind", F.posexplode("words").alias("place", "word")).groupBy("kind", "place", "word").count()
    compared = lines.groupBy("kind").agg(F.greatest(F.lit(min_lines), F.ceil(min_share * F.count(F.lit(1)))).alias("least"))
    constant = at_place.join(compared, "kind").where(F.col("count") >= F.col("least")).groupBy("kind", "place").agg(F.collect_set("word").alias("words"))
    constant = constant.groupBy("kind").agg(F.map_from_entries(F.collect_list(F.struct("place", "words"))).alias("constant"))
    masked = F.transform(
        "words",
        lambda word, place: F.when((place < 2) | F.array_contains(F.col("constant")[place], word), word).otherwise("<*>"),
    )
    head = F.array_join(F.slice(masked, 1, 2), " ")
    # Common words are few, however many lines there are; lines stay where they are, as one kind can have most of them.
    found = lines.join(F.broadcast(constant), "kind", "left").select(
        F.array_join(masked, " ").alias("template"), head.alias("head"), "level", "host", F.array_join("words", " ").alias("example")
    )
    found = found.groupBy("template", "head", "level", "host").agg(F.count(F.lit(1)).alias("lines"), F.min("example").alias("example"))
    totals = found.groupBy("template").agg(F.sum("lines").alias("total"))
    template = F.when(F.col("total") >= min_lines, F.col("template")).otherwise(F.concat("head", F.lit(" <*>")))
    found = found.join(totals, "template").withColumn("template", template).drop("total")
    return found.groupBy("template").agg(
        F.sum("lines").alias("lines"),
        F.count_distinct("level").alias("levels"),
        F.count_distinct("host").alias("hosts"),
        F.min("example").alias("example"),
    )


def interval_profiles(
    counts: DataFrame, levels: Sequence[str] = ("DEBUG", "INFO", "WARN", "ERROR"), k: int = 4, seed: int = 11,
    interval_seconds: int = 300,
) -> DataFrame:
    """Cluster intervals by level mix and volume.

    ``counts`` holds report 1 rows (``slot``, ``level``, ``cnt``). Each slot
    becomes a vector of level shares plus log volume, scaled, and k-means assigns
    a cluster. Returns slot, bucket, total, the per-level shares and ``cluster``.
    """
    shares = [
        (F.sum(F.when(F.upper("level") == lv, F.col("cnt")).otherwise(0)) / F.sum("cnt")).alias(f"{lv.lower()}_share")
        for lv in levels
    ]
    per_slot = counts.groupBy("slot").agg(F.sum("cnt").cast("long").alias("total"), *shares)
    # the scaler and k-means read this small table many times
    per_slot = per_slot.withColumn("log_total", F.log1p("total")).checkpoint(eager=True)
    cols = [f"{lv.lower()}_share" for lv in levels] + ["log_total"]
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipe.fit(per_slot)
    out = model.transform(per_slot)
    return out.select(
        "slot", bucket_label("slot", interval_seconds).alias("bucket"), "total", *cols[:-1], "cluster"
    )
