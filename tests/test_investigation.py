"""Investigation queries: reference SQL, chunk borders, written order and small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from logtally.operators import delivery, incidents, merged_timeline
from logtally.operators.records import parse_logs
from logtally.operators.reports import count_by_level
from logtally.plans import investigation as iv
from logtally.plans import investigation_sql as sql
from logtally.plans.reports import count_by_level as batch_counts
from tests.helpers import assert_same, duck

CASES = {
    "merged_log_timeline": (iv.merged_log_timeline, sql.MERGED_LOG_TIMELINE_SQL),
    "error_context_extract": (iv.error_context_extract, sql.ERROR_CONTEXT_EXTRACT_SQL),
    "undelivered_byte_ranges": (iv.undelivered_byte_ranges, sql.UNDELIVERED_BYTE_RANGES_SQL),
    "repaired_line_table": (iv.repaired_line_table, sql.REPAIRED_LINE_TABLE_SQL),
    "incident_digest": (iv.incident_digest, sql.INCIDENT_DIGEST_SQL),
    "alert_threshold_evaluation": (iv.alert_threshold_evaluation, sql.ALERT_THRESHOLD_EVALUATION_SQL),
    "incident_word_lift": (iv.incident_word_lift, sql.INCIDENT_WORD_LIFT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, name, folder):
    query, statement = CASES[name]
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert_same(query(spark, data_dir), duck(data_dir), statement)


def test_timeline_files_are_sorted_in_name_order(spark, data_root, scratch):
    lines = [("a", i, "h", f"line {i}") for i in range(40)] + [("b", i, "h", f"line {i}") for i in range(0, 80, 2)]
    places = [(path, i, dt.date(2026, 10, 1 + i // 30), i * 1000, n) for n, (path, i) in enumerate(sorted(((x[0], x[1]) for x in lines), key=lambda x: (x[1], x[0])), 1)]
    table = spark.createDataFrame(places, "file_path string, byte_offset long, utc_date date, event_ms long, place long").withColumn("position", F.col("place"))
    path = os.path.join(scratch, "timeline")
    merged_timeline.write_timeline(table, spark.createDataFrame(lines, "file_path string, byte_offset long, host string, value string"), path, rows_per_file=7)
    found = []
    for day in sorted(x for x in os.listdir(path) if x.startswith("utc_date=")):
        names = sorted(x for x in os.listdir(os.path.join(path, day)) if x.startswith("part-"))
        assert len(names) > 1
        for name in names:
            found += [r["position"] for r in spark.read.parquet(os.path.join(path, day, name)).collect()]
    assert found == list(range(1, 81))


@pytest.mark.parametrize("context", [0, 1, 3])
def test_excerpts_over_chunk_borders(spark, monkeypatch, context):
    monkeypatch.setattr(incidents, "OFFSET_CHUNK_BYTES", 25)
    pick = random.Random(context)
    rows = [(path, 10 * i, pick.random() < 0.12) for path in ("a", "b", "c") for i in range(120)]
    got = incidents.error_excerpts(spark.createDataFrame(rows, "file_path string, byte_offset long, is_hit boolean").repartition(3), context)
    expected = []
    for path in ("a", "b", "c"):
        hits = [h for p, _, h in rows if p == path]
        start = None
        for i, hit in enumerate(hits):
            if any(hits[max(0, i - context) : i + context + 1]):
                start = i if start is None else start
                expected.append((path, 10 * i, 10 * start, hit))
            else:
                start = None
    assert sorted(map(tuple, got.collect())) == expected


def test_missing_ranges_over_chunk_borders(spark, monkeypatch):
    monkeypatch.setattr(delivery, "OFFSET_CHUNK_BYTES", 8)
    batch = [("a", 0, "0123456789012345678901234"), ("a", 10, None), ("a", 27, "x"), ("a", 31, None), ("a", 33, "é"), ("a", 90, None), ("b", 5, "y"), ("c", 0, None)]
    feed = [("a", 28, None), ("a", 33, "é"), ("a", 50, "z"), ("a", 40, None), ("a", 40, None), ("b", 5, None)]
    schema = "file_path string, byte_offset long, value string"
    got = delivery.undelivered_byte_ranges(spark.createDataFrame(batch, schema), spark.createDataFrame(feed, schema))
    # The text at 27 ends at 28, so what was lost at 28 and 31 lies in the range; the long first text covers offset 10.
    assert sorted(map(tuple, got.collect())) == [("a", 28, 33, 5, 2), ("a", 35, 50, 15, 1), ("b", 0, 5, 5, 0)]


def test_reports_read_the_repaired_table(spark, small_dir):
    repaired = count_by_level(parse_logs(iv.repaired_line_table(spark, small_dir)), key=["file_path", "byte_offset"])
    from_batch = {r["level"]: r["cnt"] for r in batch_counts(spark, small_dir).collect()}
    counts = {r["level"]: r["cnt"] for r in repaired.collect()}
    assert all(counts[level] >= n for level, n in from_batch.items())


def test_word_lift_is_one_for_a_word_in_every_line(spark):
    lines = [("a", i, ["INFO", "x" if i % 3 else "y"], i % 4 == 0) for i in range(24)]
    more = [("a", 0, ["INFO", "\tat", "y"]), ("a", 0, ["\tat", "z"]), ("a", 99, ["nobody"])]
    got = incidents.word_lift(
        spark.createDataFrame(lines, "file_path string, byte_offset long, words array<string>, incident boolean"),
        spark.createDataFrame(more, "file_path string, anchor long, words array<string>"),
    )
    rows = {r["word"]: tuple(r)[1:] for r in got.collect()}
    assert rows == {"INFO": (6, 18, 1.0), "x": (4, 12, 1.0), "y": (2, 6, 1.0), "\tat": (1, 0, 4.0), "z": (1, 0, 4.0)}


def test_thresholds_without_errors_or_incidents(spark):
    minutes = spark.createDataFrame([("a", 1, False), ("a", 2, False)], "file_path string, minute long, incident boolean")
    errors = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), ("b", 2)], "file_path string, minute long")
    assert incidents.alert_thresholds(errors.limit(0), minutes).count() == 0
    got = sorted(map(tuple, incidents.alert_thresholds(errors, minutes).collect()))
    assert got == [(n, 1, 0, 0, 0.0, None) for n in (1, 2, 3)]
