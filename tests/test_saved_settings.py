"""Saved report settings: validation and the one-pass runner against one job per setting."""

from __future__ import annotations

import os

from logtally.functions.settings import validate_settings
from logtally.operators import breakdowns as B
from logtally.plans import jobs
from logtally.plans import reports as rp
from logtally.plans.inputs import parsed_deliveries
from logtally.sources import tables


def test_validation_reasons(spark, small_dir):
    got = {r["setting_id"]: (r["valid"], r["reason"]) for r in rp.settings_validation(spark, small_dir).collect()}
    settings = {r["setting_id"]: r for r in tables.read_table(spark, small_dir, "report_settings").collect()}
    for sid, (valid, reason) in got.items():
        row = settings[sid]
        name = (row["report"] or "").strip().lower()
        if name not in jobs.REPORT_NAMES:
            assert reason == "unknown_report"
        elif row["pattern"] is None:
            assert reason == "missing_pattern"
        assert valid == (reason is None)


def test_one_pass_equals_one_job_per_setting(spark, small_dir, scratch):
    got = sorted(map(tuple, rp.run_report(spark, small_dir, os.path.join(scratch, "one-pass")).collect()))
    logs = parsed_deliveries(spark, small_dir)
    expected = []
    for p in rp.valid_settings(tables.read_table(spark, small_dir, "report_settings")):
        options = jobs.ReportOptions(
            pattern=p.pattern,
            interval_seconds=p.interval_seconds or 5,
            utc_offset_seconds=p.utc_offset_seconds,
            level=p.level,
            num_files=p.num_files,
        )
        rows = jobs.run_one(p.report, logs, os.path.join(scratch, "per-setting", str(p.setting_id)), options, rp.KEY)
        expected += [(p.setting_id, r["line_no"], r["line"]) for r in jobs.report_lines(p.report, rows).collect()]
    assert got == sorted(expected)
    written = sorted(os.listdir(os.path.join(scratch, "one-pass")))
    assert all(name.startswith("setting-") for name in written)


def test_settings_counted_together_or_alone_are_the_same(spark, small_dir):
    logs = parsed_deliveries(spark, small_dir)
    plans = rp.valid_settings(tables.read_table(spark, small_dir, "report_settings"))
    assert len(plans) > 1
    one = sorted(map(tuple, rp.saved_setting_counts(logs, plans).collect()))
    split = sorted(tuple(r) for p in plans for r in rp.saved_setting_counts(logs, [p]).collect())
    assert one == split and one


def test_patterns_counted_together_or_alone_are_the_same(spark, small_dir):
    logs = parsed_deliveries(spark, small_dir)
    plans = rp.valid_settings(tables.read_table(spark, small_dir, "report_settings"))
    patterns = [(p.setting_id, p.pattern) for p in plans]
    one = sorted(map(tuple, B.multi_pattern_counts(logs, patterns, key=rp.KEY).collect()))
    split = sorted(tuple(r) for p in patterns for r in B.multi_pattern_counts(logs, [p], key=rp.KEY).collect())
    assert one == split and one


def test_many_patterns_read_the_lines_once(spark, small_dir):
    logs = parsed_deliveries(spark, small_dir)
    counts = B.multi_pattern_counts(logs, [(i, f"a{i}") for i in range(70)], key=rp.KEY)
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


def test_each_reason_for_a_rejected_setting(spark):
    good = (1, " Level_Count ", "a+", 5, "ERROR", 0, 1)
    bad = [(2, "level_count", "a(", 5, None, 0, 1), (3, "interval_level", "a", 0, None, 0, 1), (4, "level_count", "a", 5, None, 0, 0)]
    checked = validate_settings(spark.createDataFrame([good, *bad], tables.REPORT_SETTINGS_SCHEMA))
    assert {r["setting_id"]: r["reason"] for r in checked.collect()} == {1: None, 2: "bad_pattern", 3: "bad_interval", 4: "bad_num_files"}


def test_invariant_check_tells_a_wrong_report(spark, small_dir, monkeypatch):
    assert all(r["holds"] for r in rp.report_invariant_check(spark, small_dir).collect())
    right = rp.R.count_by_level
    monkeypatch.setattr(rp.R, "count_by_level", lambda *a, **k: right(*a, **k).selectExpr("level", "cnt + 1 AS cnt"))
    assert {r["check_name"]: r["holds"] for r in rp.report_invariant_check(spark, small_dir).collect()}["interval_sum"] is False
