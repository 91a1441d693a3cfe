"""Laws that tie the reports together and hold whatever the partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from logtally.functions.columns import level_equals_ignore_case
from logtally.operators import reports as R
from logtally.operators.records import parse_logs
from logtally.plans import reports as rp
from logtally.plans.inputs import delivered_lines
from logtally.sources.tables import LINE_KEY

KEY = list(LINE_KEY)


def _collect(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_report_invariants_hold(spark, mid_dir):
    checks = {r["check_name"]: r["holds"] for r in rp.report_invariant_check(spark, mid_dir).collect()}
    assert checks == {
        "interval_sum": True,
        "ranked_subset": True,
        "ranked_order": True,
        "interval_keys": True,
        "same_levels": True,
    }


def test_results_do_not_depend_on_partitioning(spark, mid_dir):
    lines = delivered_lines(spark, mid_dir)
    a = parse_logs(lines)
    b = parse_logs(lines.repartition(13).sortWithinPartitions(F.rand(3)))
    c = parse_logs(lines.coalesce(1))
    for logs in (b, c):
        assert _collect(R.count_by_interval_level(logs, key=KEY), "slot", "level") == _collect(
            R.count_by_interval_level(a, key=KEY), "slot", "level"
        )
        assert _collect(R.count_by_level(logs, key=KEY), "level") == _collect(R.count_by_level(a, key=KEY), "level")
        assert _collect(R.max_length_by_level(logs, key=KEY), "level") == _collect(
            R.max_length_by_level(a, key=KEY), "level"
        )
        assert _collect(R.rank_intervals(logs, key=KEY), "position") == _collect(
            R.rank_intervals(a, key=KEY), "position"
        )


def test_results_do_not_depend_on_session_time_zone(spark, mid_dir):
    before = _collect(rp.count_by_interval_level(spark, mid_dir), "slot", "level")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        after = _collect(rp.count_by_interval_level(spark, mid_dir), "slot", "level")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_redeliveries_count_once(spark, mid_dir):
    lines = delivered_lines(spark, mid_dir)
    doubled = parse_logs(lines.unionByName(lines))
    once = parse_logs(lines)
    assert _collect(R.count_by_level(doubled, key=KEY), "level") == _collect(R.count_by_level(once, key=KEY), "level")


def test_interval_reports_agree(spark, mid_dir):
    r1 = rp.count_by_interval_level(spark, mid_dir)
    r2 = rp.rank_intervals(spark, mid_dir)
    ranked = r2.select("cnt", "bucket", "level", "slot")
    errors = r1.where(level_equals_ignore_case("level", "ERROR")).select("cnt", "bucket", "level", "slot")
    assert ranked.exceptAll(errors).count() == 0 and errors.exceptAll(ranked).count() == 0
    positions = [r["position"] for r in r2.orderBy("position").collect()]
    assert positions == list(range(1, len(positions) + 1))
    counts = [r["cnt"] for r in r2.orderBy("position").collect()]
    assert counts == sorted(counts, reverse=True)


def test_minute_features_do_not_depend_on_chunks_or_partitioning(spark, small_dir, monkeypatch):
    from logtally.operators import learning as L
    from logtally.operators.timeline import continuation
    from logtally.plans.inputs import per_line

    lines = per_line(spark, small_dir, ["level", "time_ms", continuation("value").alias("cont")])
    order = ("file_path", "minute_of_day")
    whole = _collect(L.minute_features(lines), *order)
    assert whole
    monkeypatch.setattr(L, "OFFSET_CHUNK_BYTES", 4096)
    assert _collect(L.minute_features(lines), *order) == whole
    shuffled = lines.repartition(7).sortWithinPartitions(F.rand(5))
    assert _collect(L.minute_features(shuffled), *order) == whole
