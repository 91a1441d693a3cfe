"""Log lines as structured events: time, service, thread, level, logger, message and stack trace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.timeline import KEY, continuation

#: Time text, thread in brackets (it may hold spaces), level, logger or "-", message.
EVENT_REGEX = r"(?s)^([^ ]+) \[([^\]]*)\] ([A-Za-z]+) +([^ ]+) (.*)"

EVENT_SCHEMA = (
    "file_path string, byte_offset long, host string, service string, log_date date, event_ts timestamp, "
    "thread string, level string, logger string, message string, trace string"
)


def split_events(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines that read as events, with their parts, and the leftovers.

    ``lines`` has one row per physical line with ``value``. Leftovers are lines that
    are neither an event, nor blank, nor part of a stack trace.
    """
    starts = lines.where(~continuation("value") & (F.rtrim("value") != ""))
    is_event = F.col("value").rlike(EVENT_REGEX)

    def part(number: int):
        return F.regexp_extract("value", EVENT_REGEX, number)

    events = starts.where(is_event).select(
        *KEY,
        "host",
        part(2).alias("thread"),
        part(3).alias("level"),
        F.nullif(part(4), F.lit("-")).alias("logger"),
        F.rtrim(part(5)).alias("message"),
    )
    return events, starts.where(~is_event)


def event_table(events: DataFrame, stamps: DataFrame, traces: DataFrame, files: DataFrame, hosts: DataFrame) -> DataFrame:
    """Every event with its time, trace, date and service; what is unknown is null, and no event is left out.

    ``stamps`` has ``event_ts`` and ``traces`` has ``trace``, both by line.
    """
    whole = events.join(stamps.select(*KEY, "event_ts"), list(KEY), "left").join(traces.select(*KEY, "trace"), list(KEY), "left")
    named = whole.join(files.select("file_path", "log_date"), "file_path", "left").join(hosts.select("host", "service"), "host", "left")
    return named.select(*[column.split()[0] for column in EVENT_SCHEMA.split(", ")])
