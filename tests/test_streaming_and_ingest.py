"""Stopping and restarting streams and batch loads gives the same final tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logtally.operators.reports import count_by_interval_level
from logtally.plans import ingest as ig
from logtally.plans import streams
from logtally.sinks.commit_log import CommitLog
from logtally.sources import tables
from logtally.streaming import feed as S


def _split_feed(spark, data_dir, folder, parts=4):
    """Write the feed as ``parts`` files in arrival order, copies included."""
    feed = tables.read_table(spark, data_dir, "line_feed")
    order = Window.orderBy("received_at", "feed_partition", "feed_offset")
    ranked = feed.withColumn("_part", F.ntile(parts).over(order))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_parts(src_paths, dst_folder, upto):
    import shutil

    os.makedirs(dst_folder, exist_ok=True)
    for i, src in enumerate(src_paths[:upto]):
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(src, name), os.path.join(dst_folder, f"f{i}-{name}"))


def test_stream_restart_gives_batch_result(spark, mid_dir, scratch):
    parts = _split_feed(spark, mid_dir, os.path.join(scratch, "parts"))
    source = os.path.join(scratch, "source")
    table = os.path.join(scratch, "table")
    ck = os.path.join(scratch, "ck")

    def run():
        recs = S.distinct_records(S.read_feed(spark, source, max_files_per_trigger=1))
        q = S.start(S.interval_level_updates(recs), ck, foreach_batch=S.LatestRowsSink(table), output_mode="update")
        S.run_to_end(q)

    _move_parts(parts, source, 2)
    run()  # stops after the first half of the feed
    _move_parts(parts, source, 4)
    run()  # resumes from the checkpoint
    got = S.latest_rows(spark, table, ["slot", "level"], "slot long, level string, cnt long")
    feed = tables.read_table(spark, mid_dir, "line_feed").dropDuplicates(["feed_partition", "feed_offset"])
    expected = count_by_interval_level(S.parsed_records(feed)).select("slot", "level", "cnt")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_parsed_ingest_is_exactly_once(spark, mid_dir, scratch):
    files = tables.read_table(spark, mid_dir, "log_files")
    lines = tables.log_lines(spark, mid_dir)
    interrupted = os.path.join(scratch, "interrupted")
    # first run takes the early files
    landed = F.unix_micros("landed_at")
    span = files.agg(F.min(landed), F.max(landed)).first()
    middle = (span[0] + span[1]) // 2
    ig.ingest_landed_files(spark, files, lines, interrupted, landed_until=middle)
    # a stopped run: rows written to an attempt folder but never committed
    orphan = ig.parsed_table(spark, interrupted).limit(5)
    orphan.write.parquet(os.path.join(interrupted, "data", "attempt-stopped"))
    # repeated runs after the stop: the second takes the rest, the third finds nothing new
    assert ig.ingest_landed_files(spark, files, lines, interrupted) > 0
    assert ig.ingest_landed_files(spark, files, lines, interrupted) == 0
    a = ig.parsed_table(spark, interrupted)
    b = ig.incremental_log_ingest(spark, mid_dir, root=os.path.join(scratch, "straight"))
    assert a.count() == b.count() == a.select("file_path", "byte_offset").distinct().count()
    assert a.exceptAll(b).count() == 0
    done = ig.processed_files(spark, interrupted)
    listed = files.where(F.col("landed_at").isNotNull()).select("file_path").distinct().count()
    assert done.count() == done.select("file_path").distinct().count() == listed


def test_upsert_replay_and_order(spark, mid_dir, scratch):
    deliveries = tables.log_lines(spark, mid_dir)
    first = deliveries.where(F.col("line_id") % 2 == 0)
    second = deliveries.where(F.col("line_id") % 2 == 1)
    one = os.path.join(scratch, "one")
    two = os.path.join(scratch, "two")
    ig.upsert_deliveries(spark, first, one, "even")
    ig.upsert_deliveries(spark, second, one, "odd")
    ig.upsert_deliveries(spark, second, one, "odd")  # replayed batch
    ig.upsert_deliveries(spark, second, two, "odd")
    ig.upsert_deliveries(spark, first, two, "even")
    a, b = ig.upserted_table(spark, one), ig.upserted_table(spark, two)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == deliveries.select("file_path", "byte_offset").distinct().count()
    assert a.agg(F.sum("deliveries")).first()[0] == deliveries.count()
    assert len(CommitLog(spark, one).commits().collect()) == 2


def test_upsert_of_many_batches_reads_deliveries_once(spark, scratch, monkeypatch):
    # Made-up deliveries: copies in one week and over weeks, a repeated id, lost texts, no shipping time, no key.
    def at(day):
        return dt.datetime(2026, 10, day, 12, tzinfo=dt.timezone.utc)

    rows = [
        (1, "h", "f", 0, None, at(1)),
        (2, "h", "f", 0, "a", at(2)),
        (2, "h", "f", 0, "a", at(2)),
        (3, "h", "f", 0, "a", at(20)),
        (4, "h", "f", 0, "a", None),
        (5, "h", "f", 9, None, at(9)),
        (6, "h", None, 9, "b", at(9)),
        (7, None, "g", None, "", None),
        (None, "h", "g", 5, "c", at(20)),
    ]
    spark.createDataFrame(rows, tables.LOG_LINES_SCHEMA).write.parquet(os.path.join(scratch, "log_lines.parquet"))
    seen = spark.sparkContext.accumulator(0)

    def count(value):
        seen.add(1)
        return value

    deliveries = tables.log_lines(spark, scratch)
    counted = deliveries.withColumn("value", F.udf(count, "string").asNondeterministic()("value"))
    monkeypatch.setattr(tables, "log_lines", lambda *a: counted)
    root = os.path.join(scratch, "keyed")

    def found(table):
        times = [F.unix_seconds(c).alias(c) for c in ("first_shipped_at", "last_shipped_at")]
        return sorted(map(tuple, table.select("file_path", "byte_offset", "host", "value", "deliveries", *times).collect()), key=str)

    s = {day: int(at(day).timestamp()) for day in (1, 9, 20)}
    expected = sorted([
        ("f", 0, "h", "a", 4, s[1], s[20]),
        ("f", 9, "h", None, 1, s[9], s[9]),
        (None, 9, "h", "b", 1, s[9], s[9]),
        ("g", None, None, "", 1, None, None),
        ("g", 5, "h", "c", 0, s[20], s[20]),
    ], key=str)
    table = ig.parsed_lines_upsert(spark, scratch, root)
    assert seen.value == len(rows)
    assert found(table) == expected
    keys = {r["batch_key"] for r in CommitLog(spark, root).commits().collect()}
    assert keys == {"2026-10-01", "2026-10-08", "2026-10-15", "unshipped"}
    # One batch again changes nothing; with other rows it replaces only its own.
    ig.upsert_deliveries(spark, deliveries.where(F.col("shipped_at").isNull()), root, "unshipped")
    assert found(ig.upserted_table(spark, root)) == expected
    ig.upsert_deliveries(spark, deliveries.where("false"), root, "unshipped")
    without = [("f", 0, "h", "a", 3, s[1], s[20]), *(row for row in expected if row[:2] not in {("f", 0), ("g", None)})]
    assert found(ig.upserted_table(spark, root)) == sorted(without, key=str)
    assert found(ig.parsed_lines_upsert(spark, scratch, root)) == expected


def test_upsert_of_no_deliveries(spark, scratch):
    spark.createDataFrame([], tables.LOG_LINES_SCHEMA).write.parquet(os.path.join(scratch, "log_lines.parquet"))
    assert ig.parsed_lines_upsert(spark, scratch, os.path.join(scratch, "keyed")).count() == 0


def _late_feed(spark, folder):
    """Made-up errors of one file and minute: partition 1 arrives up to eight days after partition 0, with copies."""
    start = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    for day in range(12):
        partition, received = day % 2, start + dt.timedelta(days=8 if day == 1 else 0, hours=day)
        row = (partition, day, received, "h1", "/log/a", day * 100, "10:00:01.000 [main] ERROR - ae0ae0ae0ae0ae0")
        spark.createDataFrame([row, row], tables.LINE_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_streams_count_records_however_late(spark, scratch):
    source = os.path.join(scratch, "data", "line_feed.parquet")
    _late_feed(spark, source)
    records = S.distinct_records(S.read_feed(spark, source, max_files_per_trigger=1))
    for name, updates, key in (
        ("alerts", S.error_alert_updates(records), ["file_path", "slot"]),
        ("counts", S.interval_level_updates(records), ["slot", "level"]),
    ):
        table = os.path.join(scratch, name)
        S.run_to_end(S.start(updates, f"{table}-state", foreach_batch=S.LatestRowsSink(table), output_mode="update"))
        assert [r["cnt"] for r in S.latest_rows(spark, table, key, "").collect()] == [12]


def test_unreadable_commit_log_raises(spark, scratch):
    log = CommitLog(spark, scratch)
    assert log.commits().count() == 0
    os.makedirs(log.commits_path)
    with open(os.path.join(log.commits_path, "part-0.parquet"), "w") as file:
        file.write("made-up damage: no Parquet data")
    with pytest.raises(Exception):
        log.commits().collect()


def test_each_alert_is_raised_once(spark, scratch):
    # Made-up error lines whose last word matches the default pattern: 6, then 6, 3 and 3 more of one minute.
    source, root = os.path.join(scratch, "feed"), os.path.join(scratch, "alerts")
    offset = 0
    for size in (6, 6, 3, 3):
        rows = [(0, offset + i, None, "h", "a.log", 10 * (offset + i), f"10:00:{i:02d}.000 [t] ERROR - {'af1' * 5}") for i in range(size)]
        offset += size
        feed = spark.createDataFrame(rows, tables.LINE_FEED_SCHEMA)
        feed.coalesce(1).write.mode("append").parquet(source)
        records = S.distinct_records(spark.readStream.schema(tables.LINE_FEED_SCHEMA).parquet(source))
        final = streams.raise_error_alerts(records, root).collect()
    assert [r["cnt"] for r in final] == [18]
    assert [r["cnt"] for r in spark.read.parquet(os.path.join(root, "alerts")).collect()] == [12]


def test_streams_read_a_feed_of_many_files(spark, mid_dir, scratch):
    for name in ("log_files", "log_hosts"):
        tables.read_table(spark, mid_dir, name).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    tables.read_table(spark, mid_dir, "line_feed").repartition(3).write.parquet(os.path.join(scratch, "line_feed.parquet"))
    for query in (streams.stream_parsed_line_ingest, streams.stream_late_record_audit, streams.stream_interval_level_counts):
        one, many = query(spark, mid_dir), query(spark, scratch)
        assert one.count() == many.count() > 0
        assert one.exceptAll(many).isEmpty()


def test_streams_of_an_empty_feed_have_no_rows(spark, mid_dir, scratch):
    for name in ("log_files", "log_hosts", "line_feed"):
        tables.read_table(spark, mid_dir, name).where("false").write.parquet(os.path.join(scratch, f"{name}.parquet"))
    for query in (streams.stream_parsed_line_ingest, streams.stream_late_record_audit):
        assert query(spark, scratch).count() == 0
