"""The physical plans the reports compile to: partial aggregation, JVM-only expressions, pruned scans."""

from __future__ import annotations
from logtally.plans import learning
from logtally.plans import reports as rp
from logtally.plans.inputs import parsed_deliveries
from logtally.sources.tables import log_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_reports_aggregate_map_side_and_stay_in_the_jvm(spark, small_dir):
    for df in (
        rp.count_by_interval_level(spark, small_dir),
        rp.count_by_level(spark, small_dir),
        rp.max_length_by_level(spark, small_dir),
    ):
        text = _formatted(df)
        assert "HashAggregate" in text
        assert "partial_count" in text or "partial_max" in text
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert python_node not in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = _formatted(rp.count_by_level(spark, small_dir))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schema
    for line in read_schema:
        assert "shipped_at" not in line and "line_id" not in line


def test_longest_message_needs_no_deduplicating_shuffle(spark, small_dir):
    text = _formatted(rp.max_length_by_level(spark, small_dir))
    assert text.count("Arguments: hashpartitioning") == 1


def test_per_file_sequences_stay_in_the_jvm(spark, small_dir):
    from logtally.plans import learning as lr
    from logtally.plans import timeline as tl

    for df in (tl.line_timestamp_reconstruction(spark, small_dir), lr.minute_features(spark, small_dir)):
        text = _formatted(df)
        assert "Window" in text
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert python_node not in text


def test_saved_reports_test_each_pattern_once(spark, small_dir):
    plans = [rp.SavedSetting(i, "interval_level", "made-up-pattern", 5, 0, "ERROR", 1) for i in (1, 2, 3)]
    counts = rp.saved_setting_counts(parsed_deliveries(spark, small_dir), plans)
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("made-up-pattern") == 1


def test_templates_are_found_in_more_tasks_for_more_lines(spark, small_dir, monkeypatch):
    tasks = []
    monkeypatch.setattr(learning.L, "message_templates", lambda lines: tasks.append(lines.rdd.getNumPartitions()))
    for size in (10**9, 100):
        monkeypatch.setattr(learning, "TASK_LINES", size)
        learning.log_template_mining(spark, small_dir)
    assert tasks == [1, 1 + log_lines(spark, small_dir).count() // 100]
