"""Exports and service queries: reference SQL, round trips and small brute-force versions."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import hashlib
import os
import random
import re
from urllib.parse import unquote

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.operators import masking, restore, services
from logtally.plans import exports, exports_sql, services_sql
from logtally.plans import services as service_plans
from logtally.sources import tables
from tests.helpers import assert_same, duck

CASES = {
    "structured_event_table": (exports.structured_event_table, exports_sql.STRUCTURED_EVENT_TABLE_SQL),
    "log_file_restore": (exports.log_file_restore, exports_sql.LOG_FILE_RESTORE_SQL),
    "masked_log_export": (exports.masked_log_export, exports_sql.MASKED_LOG_EXPORT_SQL),
    "log_word_index": (exports.log_word_index, exports_sql.LOG_WORD_INDEX_SQL),
    "host_clock_offsets": (service_plans.host_clock_offsets, services_sql.HOST_CLOCK_OFFSETS_SQL),
    "service_string_handovers": (service_plans.service_string_handovers, services_sql.SERVICE_STRING_HANDOVERS_SQL),
    "service_error_lead_times": (service_plans.service_error_lead_times, services_sql.SERVICE_ERROR_LEAD_TIMES_SQL),
}
LINE = "file_path string, byte_offset long, value string"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, name, folder):
    query, statement = CASES[name]
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert_same(query(spark, data_dir), duck(data_dir), statement)


def _counted(frame, column, seen):
    """``frame``, adding 1 to ``seen`` each time a row of it is computed."""

    def count(value):
        seen.add(1)
        return value

    return frame.withColumn(column, F.udf(count, "string").asNondeterministic()(column))


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, tables.SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))


def _written_files(folder):
    found = {}
    for part in glob.glob(os.path.join(folder, "file_path=*", "part-*")):
        path = unquote(os.path.basename(os.path.dirname(part)).removeprefix("file_path="))
        with (gzip.open if path.endswith(".gz") else open)(part, "rb") as f:
            found[path] = found.get(path, b"") + f.read()
    return found


def test_events_and_leftovers_come_from_one_pass(spark, scratch, monkeypatch):
    # Made-up lines: copies, lost texts, missing offsets and paths, a file and a host that no table lists.
    lines = [
        (1, "h1", "f", 0, "10:00:00.000 [main] INFO a.B hello  "),
        (2, "h1", "f", 0, None),
        (2, "h1", "f", 0, "10:00:00.000 [main] INFO a.B hello  "),
        (3, "h1", "f", 40, "\tat x"),
        (4, "h1", "f", 60, "no event"),
        (5, "h1", "f", 70, "  "),
        (6, "h1", "f", 80, None),
        (7, "h1", "f", None, "10:00:01.000 [main] WARN - no offset"),
        (8, "h1", None, 5, "10:00:02.000 [main] WARN - no path"),
        (9, "h9", "g", 0, "10:00:03.000 [pool 1] ERROR - unlisted"),
    ]
    at = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    _write(spark, scratch, "log_lines", [(*line, at) for line in lines])
    _write(spark, scratch, "log_files", [("f", "h1", at.date(), "plain", at)])
    _write(spark, scratch, "log_hosts", [("h1", "web", "z", 3600, at, None)])
    seen = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(exports, "read_log_lines", lambda *a: _counted(tables.read_log_lines(*a), "value", seen))
    leftovers = os.path.join(scratch, "leftovers")
    got = exports.structured_event_table(spark, scratch, os.path.join(scratch, "events"), leftovers)
    hour_before = dt.datetime(2026, 10, 1, 9)
    columns = ("file_path", "byte_offset", "service", "log_date", F.col("event_ts").cast("timestamp_ntz"), "thread", "level", "logger", "message", "trace")
    assert {tuple(r) for r in got.select(*columns).collect()} == {
        ("f", 0, "web", at.date(), hour_before, "main", "INFO", "a.B", "hello", "\tat x"),
        ("f", None, "web", at.date(), None, "main", "WARN", None, "no offset", None),
        (None, 5, "web", None, None, "main", "WARN", None, "no path", None),
        ("g", 0, None, None, None, "pool 1", "ERROR", None, "unlisted", None),
    }
    assert got.count() == 4
    assert [tuple(r) for r in spark.read.parquet(leftovers).collect()] == [("f", 60, "h1", "no event")]
    assert seen.value == len({line[2:4] for line in lines})


def test_restored_files_equal_the_originals(spark, scratch):
    # Made-up files: line feeds, carriage returns, no text at all in a line, and one with a line that was lost.
    files = {"logs/a.log": "\ufefffirst\n\nthird é\n", "logs/b.log.gz": "one\r\ntwo\r\n", "c.log": "alone\n"}
    rows = []
    for path, text in files.items():
        at = 0
        for line in text.split("\n")[:-1]:
            rows.append((path, at, line.removesuffix("\r")))
            at += len(line.encode()) + 1
    lost = [("lost.log", 0, "x"), ("lost.log", 2, None), ("late.log", 3, "y")]
    batch, feed = spark.createDataFrame(rows[::2] + lost, LINE), spark.createDataFrame(rows[1::2] + rows[:2], LINE)
    states, ends = restore.file_states(batch, feed)
    assert {r["file_path"] for r in states.where("not restored").collect()} == {"lost.log", "late.log"}
    lines = restore.restored_lines(batch, feed, states, ends)
    assert {r["file_path"]: r["sha256"] for r in restore.file_hashes(lines).collect()} == {
        path: hashlib.sha256(text.encode()).hexdigest() for path, text in files.items()
    }
    out = os.path.join(scratch, "files")
    restore.write_files(lines, out)
    assert _written_files(out) == {path: text.encode() for path, text in files.items()}


def test_files_are_rebuilt_from_two_passes(spark, scratch, monkeypatch):
    # Made-up files: two whole ones, one with a lost text, one with a gap, and lines without a path or an offset.
    text = {"a.log": "".join(f"line {n}\n" for n in range(500)), "b.log.gz": "".join(f"{n}\r\n" for n in range(300, 0, -1))}
    lines = [("lost.log", 0, "x"), ("lost.log", 2, None), ("gap.log", 0, "x"), ("gap.log", 9, "y"), (None, 3, "x"), ("none.log", None, "x")]
    for path, content in text.items():
        starts = [0, *(m.end() for m in re.finditer("\n", content))]
        lines += [(path, at, line.strip()) for at, line in zip(starts, content.splitlines())]
    at = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    # Each line comes twice, every third one without its text in the batch; the feed has that.
    batch = [(n, "h", path, offset, value if n % 3 else None, at) for n, (path, offset, value) in enumerate(lines)] * 2
    _write(spark, scratch, "log_lines", batch)
    _write(spark, scratch, "line_feed", [(0, n, at, "h", *line) for n, line in enumerate(lines) if n % 3 == 0])
    seen = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(exports, "log_lines", lambda *a: _counted(tables.log_lines(*a), "value", seen))
    out = os.path.join(scratch, "files")
    got = {r["file_path"]: tuple(r)[1:] for r in exports.log_file_restore(spark, scratch, out).collect()}
    whole = {path: content.encode() for path, content in text.items()}
    assert got == {path: (content.count(b"\n"), True, len(content), hashlib.sha256(content).hexdigest()) for path, content in whole.items()} | {
        "lost.log": (2, False, None, None),
        "gap.log": (2, False, None, None),
        None: (1, False, None, None),
        "none.log": (1, None, None, None),
    }
    assert _written_files(out) == whole
    assert seen.value == 2 * len(batch)  # once for the sizes and once for the texts


def test_masked_lines_can_be_put_back(spark):
    values = ["ab12 x ab12", "no match", "", "zz9", "12ab345", "<m1> 7"]
    lines = spark.createDataFrame([("f", i, "h", v) for i, v in enumerate(values)], "file_path string, byte_offset long, host string, value string")
    aliases = masking.match_aliases(lines, r"\d+")
    texts = {r["alias"]: r["text"] for r in aliases.collect()}
    assert texts == {f"<m{n}>": text for n, text in enumerate(sorted({t for v in values for t in re.findall(r"\d+", v)}), 1)}
    number = {text: alias for alias, text in texts.items()}
    got = {r["byte_offset"]: (r["value"], r["n_masked"]) for r in masking.masked_lines(lines, aliases, r"\d+").collect()}
    assert got == {i: (re.sub(r"\d+", lambda m: number[m[0]], v), len(re.findall(r"\d+", v))) for i, v in enumerate(values)}


def test_handovers_over_day_borders(spark):
    day = 86_400_000
    hosts = spark.createDataFrame([("h1", "web"), ("h2", "db"), ("h3", "db")], "host string, service string")
    stamps = [("f1", 0, "h1", 5), ("f2", 0, "h2", 2005), ("f2", 9, "h2", 3005), ("f3", 0, "h3", 3 * day), ("f1", 9, "h1", None)]
    found = [(f, o, "s") for f, o, _, _ in stamps] + [("f1", 0, "s"), ("f1", 0, "only once")]
    got = services.string_handovers(
        spark.createDataFrame(found, "file_path string, byte_offset long, match string"),
        spark.createDataFrame(stamps, "file_path string, byte_offset long, host string, event_ms long"),
        hosts,
    )
    rows = {(r["from_service"], r["to_service"]): (r["handovers"], r["strings"], r["median_gap_s"]) for r in got.collect()}
    assert rows == {("web", "db"): (1, 1, 2.0), ("db", "db"): (1, 1, (3 * day - 3005) / 1000)}


def test_lead_times_equal_plain_correlation(spark):
    pick = random.Random(3)
    hosts = spark.createDataFrame([("h1", "web"), ("h2", "db"), ("h3", "db"), ("h4", None)], "host string, service string")
    errors = [(pick.choice(["h1", "h2", "h3", "h4"]), pick.randrange(12) * 60_000 + pick.randrange(60_000)) for _ in range(80)]
    schema = "host string, event_ms long"
    counts = {"web": np.zeros(12), "db": np.zeros(12)}
    for host, ms in errors:
        if host != "h4":
            counts["web" if host == "h1" else "db"][ms // 60_000] += 1
    busy = np.flatnonzero(counts["web"] + counts["db"])
    low, high = busy[0], busy[-1] + 1
    got = services.error_lead_times(spark.createDataFrame(errors, schema), hosts, max_lag=14).collect()
    assert len(got) == 2 * 15
    for row in got:
        lag = row["lag_minutes"]
        x, y = counts[row["service"]][low : high - lag], counts[row["later_service"]][low + lag : high]
        if lag >= high - low or np.ptp(x) == 0 or np.ptp(y) == 0:
            assert row["correlation"] is None
        else:
            assert row["correlation"] == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert services.error_lead_times(spark.createDataFrame([], schema), hosts).count() == 0
