"""Parsing, matching, timing and measuring single log lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logtally.functions.columns import bucket_label, time_of_day_ms, time_slot, utf16_length
from logtally.functions.settings import java_regex_is_valid
from logtally.operators.records import counted_lines, filter_level, filter_pattern, parse_logs


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "byte_offset long, value string")


def test_parse_positions_and_token_counts(spark):
    values = [
        "17:01:39.999 [main] INFO  app.Worker - x y",
        "17:01:45.000 [pool 1] INFO  - ae1ae1ae1ae1ae1",
        "\tat app.Worker.run(Worker.java:1)",
        "\tat x y",
        "a b",
        "   ",
        "",
        "one",
        "x  y\t ",
        None,
    ]
    got = {r["byte_offset"]: r for r in parse_logs(_lines(spark, values)).collect()}
    assert (got[0]["level"], got[0]["message"], got[0]["n_tokens"]) == ("INFO", "y", 8)
    assert got[1]["level"] == "1]"
    assert got[2]["level"] is None and got[2]["n_tokens"] == 2
    assert got[3]["level"] == "y" and got[3]["time_text"] == "\tat"
    assert got[4]["level"] is None and got[4]["message"] == "b"
    for blank in (5, 6):
        assert got[blank]["n_tokens"] == 0
        assert got[blank]["time_text"] is None and got[blank]["message"] is None
    assert (got[7]["time_text"], got[7]["message"], got[7]["n_tokens"]) == ("one", "one", 1)
    # a tab is not a separator and trailing tabs stay; two spaces make an empty token
    assert (got[8]["n_tokens"], got[8]["level"], got[8]["message"]) == (3, "y\t", "y\t")
    assert got[9]["n_tokens"] is None


@pytest.mark.parametrize(
    "text, expected",
    [
        ("17:01:36.728", 61296728),
        ("1:2:3.4", 3723004),
        ("10:00:00.000x", 36000000),
        ("10:00:00.123456", 36123456),
        ("25:00:00.000", 90000000),
        ("10:00:00", None),
        ("nonsense", None),
        (" 10:00:00.000", None),
        ("+1:00:00.000", None),
        ("10:00:00.1234567890", None),
        ("\u0661\u0660:00:00.000", None),
        (None, None),
    ],
)
def test_time_of_day_is_lenient(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(time_of_day_ms("t")).first()[0] == expected


@pytest.mark.parametrize(
    "time_ms, n, off, slot, bucket",
    [
        (61296728, 5, 0, 12259, "17:01:35.000"),
        (61296728, 5, -21600, 16579, "17:01:35.000"),
        (3723004, 5, 0, 744, "01:02:00.000"),
        (36123456, 5, 0, 7224, "10:02:00.000"),
        (90000000, 5, 0, 18000, "01:00:00.000"),
        (0, 5, 3600, -720, "00:00:00.000"),
        (4999, 5, 0, 0, "00:00:00.000"),
        (5000, 5, 0, 1, "00:00:05.000"),
        (86399999, 5, 0, 17279, "23:59:55.000"),
        (None, 5, 0, None, None),
    ],
)
def test_slot_and_bucket(spark, time_ms, n, off, slot, bucket):
    df = spark.createDataFrame([(time_ms,)], "t long")
    row = df.select(time_slot("t", n, off).alias("s")).select("s", bucket_label("s", n, off).alias("b")).first()
    assert (row["s"], row["b"]) == (slot, bucket)


def test_interval_below_one_is_rejected():
    with pytest.raises(ValueError):
        time_slot("t", 0)


def test_utf16_length_counts_surrogate_pairs(spark):
    # made-up messages for the test: plain, emoji, accents and zero-width space
    df = spark.createDataFrame(
        [("ae1ae1ae1ae1ae1",), ("ae1ae1ae1ae1ae1\U0001F600",), ("",), ("\u00e9\u4e2d\u200b\u00a0",)], "m string"
    )
    assert [r[0] for r in df.select(utf16_length("m")).collect()] == [15, 17, 0, 4]


def test_pattern_searches_only_the_last_token(spark):
    df = parse_logs(
        _lines(
            spark,
            [
                "t [m] INFO - ae1ae1ae1ae1ae1",
                "t [m] INFO - ae1ae1ae1ae1",  # four groups: too short
                "t [m] INFO ae1ae1ae1ae1ae1 done",  # match outside the last token
                "t [m] INFO - xxB7kB7kae1ae1cg3yy",
                "t [m] INFO - ae1ae1ae1ae1ae1   ",  # trailing spaces do not matter
            ],
        )
    )
    kept = sorted(r["byte_offset"] for r in filter_pattern(df).collect())
    assert kept == [0, 3, 4]
    assert filter_pattern(df, "").count() == 5


def test_level_filter_ignores_case_but_keeps_spelling(spark):
    values = [f"t [m] {lv} - ae1ae1ae1ae1ae1" for lv in ("ERROR", "error", "Error", "ERR", "ERROR\t")]
    df = parse_logs(_lines(spark, values))
    for wanted in ("ERROR", "error", "Error"):
        got = sorted(r["level"] for r in filter_level(df, wanted).collect())
        assert got == ["ERROR", "Error", "error"]


def test_malformed_lines_are_dropped_or_fail(spark):
    # made-up malformed lines for the test
    bad_for_all = ["   ", "ae1ae1ae1ae1ae1", "17:01:35.000 ae1ae1ae1ae1ae1"]
    bad_time = "nonsense [main] INFO - ae1ae1ae1ae1ae1"
    skipped = "short line"
    logs = parse_logs(_lines(spark, [*bad_for_all, bad_time, skipped]))
    assert counted_lines(logs, timed=True).count() == 0
    assert [r["level"] for r in counted_lines(logs, timed=False).collect()] == ["INFO"]
    for value in bad_for_all:
        one = parse_logs(_lines(spark, [value]))
        for timed in (False, True):
            with pytest.raises(Exception, match="malformed"):
                counted_lines(one, timed=timed, on_malformed="fail").collect()
    one = parse_logs(_lines(spark, [bad_time]))
    assert counted_lines(one, timed=False, on_malformed="fail").count() == 1
    with pytest.raises(Exception, match="malformed"):
        counted_lines(one, timed=True, on_malformed="fail").collect()
    # a bad time fails report 2 even though the level is not the one asked for
    with pytest.raises(Exception, match="malformed"):
        counted_lines(one, timed=True, level="ERROR", on_malformed="fail").collect()
    assert counted_lines(parse_logs(_lines(spark, [skipped])), timed=True, on_malformed="fail").count() == 0


def test_java_regex_validation(spark):
    df = spark.createDataFrame([("([a-c]",), ("(a)",), ("",), (None,), ("(?<=x)y",)], "p string")
    assert [r[0] for r in df.select(java_regex_is_valid("p")).collect()] == [False, True, True, None, True]


def test_byte_order_mark_is_stripped(spark):
    from logtally.functions.columns import strip_bom

    df = spark.createDataFrame([("\ufeff17:01:35.000 [m] INFO - x",), ("a\ufeff",)], "v string")
    assert [r[0] for r in df.select(strip_bom("v")).collect()] == ["17:01:35.000 [m] INFO - x", "a\ufeff"]
    assert df.select(F.length(strip_bom("v"))).first()[0] == 25
