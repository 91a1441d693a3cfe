"""Report jobs from text files to ordered text reports, on a hand-built edge-case log."""

from __future__ import annotations

import gzip
import os

import pytest

from logtally.operators.records import parse_logs
from logtally.plans import jobs
from logtally.sinks.report_files import write_report
from logtally.sources.text_files import read_logs

# A made-up log covering bucket edges, a duplicate line, a logger name, trailing
# spaces, a lower-case level, a space in a thread name, an emoji and skipped lines.
EDGE_LINES = [
    "17:01:35.000 [main] INFO  - ae1ae1ae1ae1ae1",
    "17:01:35.000 [main] INFO  - ae1ae1ae1ae1ae1",
    "17:01:39.999 [main] INFO  app.Worker - xxB7kB7kae1ae1cg3yy",
    "17:01:36.728 [main] ERROR - ae1ae1ae1ae1ae1",
    "17:01:40.000 [main] ERROR - ae1ae1ae1ae1ae1",
    "17:01:44.999 [main] ERROR - two words #ae1ae1ae1ae1ae1  ",
    "17:01:41.000 [main] error - ae1ae1ae1ae1ae1",
    "17:01:45.000 [pool 1] INFO  - ae1ae1ae1ae1ae1",
    "23:59:59.999 [main] WARN  - ae1ae1ae1ae1ae1\U0001F600",
    "00:00:00.000 [main] WARN  - ae1ae1ae1ae1ae1",
    "17:01:42.000 [main] ERROR - ae1ae1ae1ae1ae1 done",
    "17:01:43.000 [main] DEBUG - ae1ae1ae1ae1",
    "",
    "\tat app.Worker.run(Unknown Source)",
]

EXPECTED = {
    "interval_level": [
        "00:00:00.000,WARN,1",
        "17:01:35.000,ERROR,1",
        "17:01:35.000,INFO,3",
        "17:01:40.000,ERROR,2",
        "17:01:40.000,error,1",
        "17:01:45.000,1],1",
        "23:59:55.000,WARN,1",
    ],
    "busiest_intervals": ["2,17:01:40.000,ERROR", "1,17:01:35.000,ERROR", "1,17:01:40.000,error"],
    "level_count": ["1],1", "ERROR,3", "INFO,3", "WARN,2", "error,1"],
    "longest_message": ["1],15", "ERROR,16", "INFO,19", "WARN,17", "error,15"],
}


def read_parts(folder: str) -> list[str]:
    """Lines of the part files of a written report, in part-file name order."""
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    out = []
    for name in parts:
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def write_log(folder: str, name: str, lines: list[str], ending: str = "\n", gz: bool = False, bom: bool = False):
    body = ending.join(lines) + ending
    data = (("\ufeff" if bom else "") + body).encode("utf-8")
    path = os.path.join(folder, name)
    if gz:
        with gzip.open(path, "wb") as fh:
            fh.write(data)
    else:
        with open(path, "wb") as fh:
            fh.write(data)
    return path


@pytest.mark.parametrize("report", list(EXPECTED))
@pytest.mark.parametrize("num_files", [1, 3])
def test_edge_log_reports(spark, scratch, report, num_files):
    logs_dir = os.path.join(scratch, "logs")
    os.makedirs(logs_dir)
    write_log(logs_dir, "app.log", EDGE_LINES)
    logs = parse_logs(read_logs(spark, logs_dir))
    out = os.path.join(scratch, "out")
    rows = jobs.run_one(report, logs, out, jobs.ReportOptions(num_files=num_files))
    assert read_parts(out) == EXPECTED[report]
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) <= num_files
    lines = [r["line"] for r in jobs.report_lines(report, rows).orderBy("line_no").collect()]
    assert lines == EXPECTED[report]
    if report == "busiest_intervals":
        assert read_parts(out + "-unranked") and sorted(read_parts(out + "-unranked")) == sorted(EXPECTED[report])


def test_existing_output_folder_fails(spark, scratch):
    logs_dir = os.path.join(scratch, "logs")
    os.makedirs(logs_dir)
    write_log(logs_dir, "app.log", EDGE_LINES)
    out = os.path.join(scratch, "out")
    os.makedirs(out)
    logs = parse_logs(read_logs(spark, logs_dir))
    for report in EXPECTED:
        with pytest.raises(Exception, match="(?i)already exists"):
            jobs.run_one(report, logs, out)


def test_fail_mode_stops_on_malformed(spark, scratch):
    logs_dir = os.path.join(scratch, "logs")
    os.makedirs(logs_dir)
    # made-up malformed line for the test: matching message with an unparseable time
    write_log(logs_dir, "app.log", EDGE_LINES + ["nonsense [main] INFO - ae1ae1ae1ae1ae1"])
    logs = parse_logs(read_logs(spark, logs_dir))
    with pytest.raises(Exception, match="malformed"):
        jobs.run_one("interval_level", logs, os.path.join(scratch, "a"), jobs.ReportOptions(on_malformed="fail"))
    rows = jobs.run_one("level_count", logs, os.path.join(scratch, "b"), jobs.ReportOptions(on_malformed="fail"))
    assert {r["level"]: r["cnt"] for r in rows.collect()}["INFO"] == 4


def test_file_layouts(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(os.path.join(folder, "sub"))
    write_log(folder, "a.log", ["l1", "l2"], ending="\r\n", bom=True)
    write_log(folder, "b.log.gz", ["g1", "g2", "g3"], gz=True)
    write_log(folder, "c.log", ["c1", "c2"], ending="\r")
    with open(os.path.join(folder, "d.log"), "wb") as fh:
        fh.write(b"no final newline\nbad \xff byte")
    open(os.path.join(folder, "empty.log"), "wb").close()
    write_log(folder, "_SUCCESS", ["skip"])
    write_log(folder, ".x", ["skip"])
    write_log(os.path.join(folder, "sub"), "e.log", ["nested"])
    got = sorted((r["file_name"], r["value"]) for r in read_logs(spark, folder).collect())
    assert got == sorted(
        [
            ("a.log", "l1"), ("a.log", "l2"),
            ("b.log.gz", "g1"), ("b.log.gz", "g2"), ("b.log.gz", "g3"),
            ("c.log", "c1"), ("c.log", "c2"),
            ("d.log", "no final newline"), ("d.log", "bad \ufffd byte"),
        ]
    )
    nested = read_logs(spark, folder, recursive=True).where("value = 'nested'").count()
    assert nested == 1


def test_empty_input_gives_empty_reports(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    open(os.path.join(folder, "empty.log"), "wb").close()
    logs = parse_logs(read_logs(spark, folder))
    for i, report in enumerate(EXPECTED):
        out = os.path.join(scratch, f"out{i}")
        rows = jobs.run_one(report, logs, out)
        assert rows.count() == 0 and read_parts(out) == []


def test_write_report_orders_parts(spark, scratch):
    df = spark.range(0, 1000).selectExpr("cast(999 - id as long) as k", "cast(id % 7 as string) as v")
    for n in (1, 3):
        out = os.path.join(scratch, f"r{n}")
        write_report(df, out, ["k"], n)
        lines = read_parts(out)
        assert lines == [f"{k},{(999 - k) % 7}" for k in range(1000)]


def test_command_line_jobs(spark, scratch, small_dir):
    logs_dir = os.path.join(scratch, "logs")
    os.makedirs(logs_dir)
    write_log(logs_dir, "app.log", EDGE_LINES)
    out = os.path.join(scratch, "cli-r3")
    jobs.main(["--report", "level_count", "--input", logs_dir, "--output", out])
    assert read_parts(out) == EXPECTED["level_count"]
    saved = os.path.join(scratch, "cli-saved")
    jobs.main([
        "--settings", os.path.join(small_dir, "report_settings.parquet"),
        "--input-format", "parquet", "--input", os.path.join(small_dir, "log_lines.parquet"),
        "--output", saved,
    ])
    folders = sorted(os.listdir(saved))
    assert folders and all(f.startswith("setting-") for f in folders)
    assert "setting-10" not in folders and "setting-12" not in folders


def test_reports_do_not_depend_on_file_layout(spark, scratch):
    one = os.path.join(scratch, "one")
    three = os.path.join(scratch, "three")
    os.makedirs(one)
    os.makedirs(three)
    write_log(one, "all.log", EDGE_LINES)
    write_log(three, "a.log", EDGE_LINES[:4])
    write_log(three, "b.log.gz", EDGE_LINES[4:9], gz=True)
    write_log(three, "c.log", EDGE_LINES[9:], ending="\r\n")
    for report in EXPECTED:
        a = jobs.run_report(spark, report, one, os.path.join(scratch, f"{report}-1"))
        b = jobs.run_report(spark, report, three, os.path.join(scratch, f"{report}-3"), num_files=2)
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
        assert read_parts(os.path.join(scratch, f"{report}-3")) == EXPECTED[report]
