"""Published reports: reference SQL, equal to the reports themselves, repeated and stopped runs, late files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from logtally.operators import reports
from logtally.operators.records import parse_logs
from logtally.plans import publish, publish_sql
from logtally.sinks.commit_log import CommitLog
from logtally.sources import tables
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_publications_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert_same(publish.daily_report_publish(spark, data_dir), duck(data_dir), publish_sql.DAILY_REPORT_PUBLISH_SQL)


def test_runs_resume_and_repeat_without_change(spark, small_dir, scratch, monkeypatch):
    files, lines = tables.read_table(spark, small_dir, "log_files"), tables.log_lines(spark, small_dir)
    days = sorted(r[0] for r in files.where("landed_at is not null").select(F.to_date("landed_at")).distinct().collect())
    root = os.path.join(scratch, "published")
    first = publish.publish_reports(spark, files, lines, root, until=days[len(days) // 2])
    history = publish.publication_history(spark, root).orderBy("run_date", "log_date").collect()
    assert first == len(history) > 0 and history[-1]["run_date"] <= days[len(days) // 2]
    assert publish.publish_reports(spark, files, lines, root, until=days[len(days) // 2]) == 0

    # A run that stops before its commit leaves nothing that readers see, and the next one does all of it.
    with monkeypatch.context() as stopped:
        stopped.setattr(CommitLog, "write_batch", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            publish.publish_reports(spark, files, lines, root)
    assert publish.publication_history(spark, root).orderBy("run_date", "log_date").collect() == history
    assert publish.publish_reports(spark, files, lines, root) > 0
    assert_same(publish.publication_history(spark, root), duck(small_dir), publish_sql.DAILY_REPORT_PUBLISH_SQL)


def test_late_file_replaces_its_date_alone(spark, scratch):
    # Made-up lines whose last word matches the default pattern.
    word = "af1" * 5
    lines = [("one", 0, f"10:00:00.000 [t] ERROR - {word}"), ("one", 70, f"nonsense [t] INFO - {word}af1"), ("two", 0, f"10:00:01.000 [t] ERROR - {word}"), ("other", 0, f"11:00:00.000 [t] WARN - {word}")]
    table = spark.createDataFrame(lines, "file_path string, byte_offset long, value string")
    day, noon = dt.date(2026, 10, 1), dt.datetime(2026, 10, 2, 12, tzinfo=dt.timezone.utc)
    listed = [("one", day, noon), ("other", day + dt.timedelta(1), noon), ("two", day, noon + dt.timedelta(3)), ("never", day, None), ("undated", None, noon)]
    files = spark.createDataFrame(listed, "file_path string, log_date date, landed_at timestamp")
    root = os.path.join(scratch, "late")
    assert publish.publish_reports(spark, files, table, root, until=noon.date()) == 2
    early = {name: publish.published_report(spark, root, name).collect() for name in publish.REPORT_COLUMNS}
    assert publish.publish_reports(spark, files, table, root) == 1
    history = sorted(tuple(r)[1:] for r in publish.publication_history(spark, root).collect())
    assert history == [(day, 1, 1, 1, None, 1), (day, 2, 1, 2, 1, 1), (day + dt.timedelta(1), 1, 1, 1, None, 1)]

    logs = parse_logs(table.where("file_path in ('one', 'two')"))
    wanted = {
        "interval_level": reports.count_by_interval_level(logs), "busiest_intervals": reports.rank_intervals(logs),
        "level_count": reports.count_by_level(logs), "longest_message": reports.max_length_by_level(logs),
    }
    for name, report in wanted.items():
        rows = publish.published_report(spark, root, name)
        assert sorted(tuple(r)[1:] for r in rows.where(F.col("log_date") == F.lit(day)).collect()) == sorted(map(tuple, report.collect()))
        assert [r for r in rows.collect() if r["log_date"] != day] == [r for r in early[name] if r["log_date"] != day]
