"""Publish the four reports for each log date as its files land, and again when late files change it.

A run stands for one UTC day of landing times. It publishes every log date that had
a file land on that day, over all files of the date that had landed by then. Each
file is read and counted once, whatever the number of runs: a publication adds up
the counts of its files.

Publications go through a :class:`~logtally.sinks.commit_log.CommitLog`. A run that
was stopped is not committed and is done again by the next call; a committed run is
never repeated. Readers see the latest publication of each date, so publishing a date
replaces that date alone and deletes nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.columns import bucket_label, level_equals_ignore_case, strip_bom, time_of_day_ms, time_slot
from logtally.operators.records import counted_lines, one_per_line, parse_logs, with_message_length
from logtally.operators.reports import R1_COLUMNS, RANKED_COLUMNS
from logtally.plans.workspace import new_job_dir
from logtally.sinks.commit_log import CommitLog
from logtally.sources import tables
from logtally.sources.tables import LINE_KEY

REPORT_COLUMNS = {
    "interval_level": R1_COLUMNS,
    "busiest_intervals": RANKED_COLUMNS,
    "level_count": ("level", "cnt"),
    "longest_message": ("level", "max_length"),
}
COUNTS_SCHEMA = "file_path string, slot long, level string, cnt long, max_length long"
REPORTS_SCHEMA = "run_date date, log_date date, report string, position long, slot long, bucket string, level string, cnt long, max_length long"
PUBLICATIONS_SCHEMA = "run_date date, log_date date, files long"
PUBLICATION = ["run_date", "log_date"]


def _file_counts(spark: SparkSession, root: str) -> CommitLog:
    return CommitLog(spark, os.path.join(root, "file-counts"))


def _publications(spark: SparkSession, root: str) -> CommitLog:
    return CommitLog(spark, os.path.join(root, "reports"))


def _utc_date(at: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(at) / 86_400_000_000).cast("int"))


def count_new_files(spark: SparkSession, files: DataFrame, lines: DataFrame, root: str) -> None:
    """Count the lines of the ``files`` that no earlier call counted: per slot and level, with the longest message.

    Counted lines without a valid time have a null slot.
    """
    log = _file_counts(spark, root)
    new = files.select("file_path").join(log.sources("file_path string"), "file_path", "left_anti").checkpoint(eager=True)
    if new.isEmpty():
        return
    logs = parse_logs(lines.join(new, "file_path", "left_semi").select(*LINE_KEY, strip_bom("value").alias("value")))
    counted = with_message_length(counted_lines(logs)).withColumn("slot", time_slot(time_of_day_ms("time_text"), 5))
    counted = one_per_line(counted, LINE_KEY, ["slot", "level", "message_length"])
    counts = counted.groupBy("file_path", "slot", "level").agg(F.count("*").alias("cnt"), F.max("message_length").alias("max_length"))
    number = log.commits().count()
    log.write_batch(counts, batch_key=f"files-{number}", batch_order=number, sources=new)


def _four_reports(counts: DataFrame) -> DataFrame:
    """All four reports of each publication from its counts, as rows of one table."""
    intervals = counts.where("slot is not null").groupBy(*PUBLICATION, "slot", "level").agg(F.sum("cnt").alias("cnt"))
    intervals = intervals.withColumn("bucket", bucket_label("slot", 5))
    # One row for each interval of a day, however many lines it has.
    busiest_first = Window.partitionBy(*PUBLICATION).orderBy(F.desc("cnt"), "bucket", "level", "slot")
    ranked = intervals.where(level_equals_ignore_case("level", "ERROR")).withColumn("position", F.row_number().over(busiest_first).cast("long"))
    levels = counts.groupBy(*PUBLICATION, "level").agg(F.sum("cnt").alias("cnt"), F.max("max_length").alias("max_length"))
    parts = {"interval_level": intervals, "busiest_intervals": ranked, "level_count": levels, "longest_message": levels}
    rows = None
    for report, part in parts.items():
        part = part.select(*PUBLICATION, F.lit(report).alias("report"), *REPORT_COLUMNS[report])
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    return rows.select(*[c.split()[0] for c in REPORTS_SCHEMA.split(", ")])


def publish_reports(spark: SparkSession, files: DataFrame, lines: DataFrame, root: str, until: dt.date | None = None) -> int:
    """Do every run that isn't committed yet, up to the day ``until``; returns how many dates were published.

    Leave a day out until it is over, since more files may land on it. Files without a
    landing time or log date take no part.
    """
    landed = files.where("landed_at is not null and log_date is not null").select("file_path", "log_date", _utc_date("landed_at").alias("landed_on"))
    if until is not None:
        landed = landed.where(F.col("landed_on") <= F.lit(until))
    count_new_files(spark, landed, lines, root)

    log = _publications(spark, root)
    done = log.sources(PUBLICATIONS_SCHEMA).select(F.col("run_date").alias("landed_on")).distinct()
    per_day = landed.groupBy("log_date", "landed_on").agg(F.count("*").alias("files"))
    so_far = Window.partitionBy("log_date").orderBy("landed_on")
    publications = per_day.withColumn("files", F.sum("files").over(so_far)).join(done, "landed_on", "left_anti")
    publications = publications.select(F.col("landed_on").alias("run_date"), "log_date", "files").checkpoint(eager=True)
    size = publications.agg(F.count("*").alias("n"), F.min("run_date").alias("first"), F.max("run_date").alias("last")).first()
    if not size["n"]:
        return 0
    counts = _file_counts(spark, root).read(COUNTS_SCHEMA).join(landed, "file_path")
    by_day = counts.groupBy("log_date", "landed_on", "slot", "level").agg(F.sum("cnt").alias("cnt"), F.max("max_length").alias("max_length"))
    covered = by_day.join(publications.drop("files"), "log_date").where("landed_on <= run_date")
    log.write_batch(_four_reports(covered), f"runs-{size['first']}-{size['last']}", size["last"].toordinal(), sources=publications)
    return size["n"]


def published_report(spark: SparkSession, root: str, report: str) -> DataFrame:
    """One of the four reports as it stands: for each log date the rows of its latest publication."""
    log = _publications(spark, root)
    latest = log.sources(PUBLICATIONS_SCHEMA).groupBy("log_date").agg(F.max("run_date").alias("run_date"))
    rows = log.read(REPORTS_SCHEMA).where(F.col("report") == report)
    return rows.join(latest, PUBLICATION).select("log_date", *REPORT_COLUMNS[report])


def publication_history(spark: SparkSession, root: str) -> DataFrame:
    """Every publication with its files, the size of its interval report and what changed since the date's last one."""
    log = _publications(spark, root)
    earlier = Window.partitionBy("log_date").orderBy("run_date")
    publications = log.sources(PUBLICATIONS_SCHEMA).withColumn("last_run", F.lag("run_date").over(earlier))
    rows = log.read(REPORTS_SCHEMA).where("report = 'interval_level'").join(publications.select(*PUBLICATION, "last_run"), PUBLICATION)
    last = F.lag(F.struct("run_date", "cnt")).over(Window.partitionBy("log_date", "slot", "level").orderBy("run_date"))
    rows = rows.withColumn("last", last)
    same = (F.col("last.run_date") == F.col("last_run")) & (F.col("last.cnt") == F.col("cnt"))
    sizes = rows.groupBy(*PUBLICATION).agg(
        F.count("*").alias("report_rows"), F.sum("cnt").alias("counted_lines"), F.count_if(~F.coalesce(same, F.lit(False))).alias("changed_rows")
    )
    history = publications.join(sizes, PUBLICATION, "left").na.fill(0, ["report_rows", "counted_lines", "changed_rows"])
    return history.select(*PUBLICATION, "files", "report_rows", "counted_lines", F.lag("counted_lines").over(earlier).alias("prev_counted_lines"), "changed_rows")


def daily_report_publish(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the reports of every log date for every day on which files landed; returns all publications."""
    root = root or new_job_dir(spark, "published-reports")
    publish_reports(spark, tables.read_table(spark, data_dir, "log_files"), tables.log_lines(spark, data_dir), root)
    return publication_history(spark, root)
