"""Approximate answers stay inside their error bounds; the incident model ranks held-out files well."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from logtally.functions.columns import utf16_length
from logtally.operators import learning as L
from logtally.operators.learning import latest_labels
from logtally.operators.records import counted_lines, one_per_line
from logtally.plans import learning as lp
from logtally.plans import quality as ql
from logtally.plans.inputs import parsed_deliveries
from logtally.sources import tables
from logtally.sources.tables import LINE_KEY

KEY = list(LINE_KEY)


def _counted(spark, data_dir):
    return one_per_line(counted_lines(parsed_deliveries(spark, data_dir)), KEY, ["level", "message"])


def test_distinct_estimates(spark, mid_dir):
    exact = {
        r["level"]: (r["cnt"], r["d"])
        for r in _counted(spark, mid_dir).groupBy("level").agg(F.count("*").alias("cnt"), F.count_distinct("message").alias("d")).collect()
    }
    for r in ql.approx_distinct_messages_by_level(spark, mid_dir).collect():
        cnt, d = exact[r["level"]]
        assert r["cnt"] == cnt
        if d <= 1000:
            assert r["approx_distinct_messages"] == d
        assert abs(r["approx_distinct_messages"] - d) <= 0.05 * d


def test_length_quantiles_within_rank_error(spark, mid_dir):
    lengths = _counted(spark, mid_dir).select("level", utf16_length("message").alias("len")).toPandas()
    for r in ql.approx_message_length_quantiles(spark, mid_dir).collect():
        vals = lengths[lengths["level"] == r["level"]]["len"]
        n = len(vals)
        assert r["cnt"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below, equal = int((vals < v).sum()), int((vals == v).sum())
            assert equal > 0
            assert below - 0.01 * n <= q * n <= below + equal + 0.01 * n
        assert r["p50"] <= r["p90"] <= r["p99"] <= vals.max()


def test_sample_estimates_and_seed(spark, mid_dir):
    counts = {r["level"]: r["count"] for r in _counted(spark, mid_dir).groupBy("level").count().collect()}
    total = sum(counts.values())
    f = 0.2
    a = {r["level"]: r for r in ql.sampled_level_shares(spark, mid_dir, fraction=f, seed=5).collect()}
    b = {r["level"]: tuple(r) for r in ql.sampled_level_shares(spark, mid_dir, fraction=f, seed=5).collect()}
    assert {k: tuple(v) for k, v in a.items()} == b
    for level, r in a.items():
        c = counts[level]
        assert abs(r["est_cnt"] - c) <= 4 * math.sqrt(c * (1 - f) / f)
        share = c / total
        assert abs(r["est_share"] - share) <= 4 * math.sqrt(share * (1 - share) / (f * total)) + 0.001


def test_frequent_messages_bounds(spark, mid_dir):
    freq = _counted(spark, mid_dir).groupBy("message").count().toPandas().set_index("message")["count"]
    n = int(freq.sum())
    got = {r["message"]: r["est_cnt"] for r in ql.approx_frequent_messages(spark, mid_dir).collect()}
    for message, f in freq.items():
        if f >= 0.001 * n:
            assert message in got
    for message, est in got.items():
        assert freq[message] >= 0.0005 * n
        assert abs(est - freq[message]) <= 0.0005 * n


def test_incident_classifier_on_held_out_files(spark, mid_dir):
    labels = tables.read_table(spark, mid_dir, "incident_labels")
    held = labels.select("file_path").distinct().where(F.pmod(F.xxhash64("file_path"), F.lit(5)) == 0)
    scores = lp.incident_minute_classifier(spark, mid_dir, held_out_files=held)
    probs = scores.select("incident_prob").toPandas()["incident_prob"]
    assert ((probs >= 0) & (probs <= 1)).all()
    test = latest_labels(labels.join(held, "file_path"))
    scored = test.join(scores, ["file_path", "minute_of_day"], "left").fillna(0.0, ["incident_prob"])
    auc = BinaryClassificationEvaluator(rawPredictionCol="incident_prob", labelCol="label").evaluate(
        scored.withColumn("label", F.col("label").cast("double"))
    )
    assert auc >= 0.80


def test_templates_and_clusters(spark, small_dir):
    templates = lp.log_template_mining(spark, small_dir)
    assert templates.agg(F.sum("lines")).first()[0] == (
        parsed_deliveries(spark, small_dir).where("n_tokens >= 3").select(*KEY).distinct().count()
    )
    clusters = lp.interval_profile_clustering(spark, small_dir, k=3)
    assert {r["cluster"] for r in clusters.select("cluster").distinct().collect()} <= {0, 1, 2}


def test_templates_keep_what_recurs_and_mask_what_varies(spark):
    # Made-up lines: a message that recurs, one with a varying end, and one of a kind.
    lines = ["INFO - cache warmed"] * 9 + [f"INFO - evicted key{i}" for i in range(20)] + ["WARN - odd"]
    rows = [(line.split(" "), line.split(" ")[0], f"host{i % 2}") for i, line in enumerate(lines)]
    found = L.message_templates(spark.createDataFrame(rows, "words array<string>, level string, host string"))
    got = {r["template"]: (r["lines"], r["levels"], r["hosts"]) for r in found.collect()}
    assert got == {"INFO - cache warmed": (9, 1, 2), "INFO - evicted <*>": (20, 1, 2), "WARN - <*>": (1, 1, 1)}


def test_templates_of_quiet_sources_do_not_depend_on_busy_ones(spark):
    # Made-up lines: one busy source beside a message that recurs nine times and a logger with two lines.
    busy = spark.range(60_000).selectExpr("array('INFO', 'app.Busy', 'served', concat('r', id)) as words", "'INFO' as level", "'a' as host")
    quiet = [(["WARN", "app.Quiet", "lease", "lost"], "WARN", "b")] * 9 + [(["TRACE", "app.Rare", f"x{i}", "y"], "TRACE", "b") for i in range(2)]
    found = L.message_templates(busy.unionByName(spark.createDataFrame(quiet, busy.schema)))
    got = {r["template"]: r["lines"] for r in found.collect()}
    assert got == {"INFO app.Busy served <*>": 60_000, "WARN app.Quiet lease lost": 9, "TRACE app.Rare <*>": 2}


def test_most_templates_cover_several_lines(spark, mid_dir):
    lines = [r["lines"] for r in lp.log_template_mining(spark, mid_dir).collect()]
    assert sum(n > 1 for n in lines) > 0.9 * len(lines) and len(lines) < 0.1 * sum(lines)
