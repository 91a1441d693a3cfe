"""logtally: log-line analytics on Spark.

The most used entry points, re-exported:

* :func:`read_logs` -- lines of a folder of plain or gzip log files;
* :func:`parse_logs` -- time text, level, message and token count per line;
* :func:`count_by_interval_level`, :func:`rank_intervals`, :func:`count_by_level`,
  :func:`max_length_by_level` -- the four reports;
* :func:`write_report` -- ordered, headerless text output.
"""

from logtally.functions.columns import DEFAULT_PATTERN
from logtally.operators.records import counted_lines, filter_level, filter_pattern, parse_logs
from logtally.operators.reports import (
    count_by_interval_level,
    count_by_level,
    interval_counts_for_level,
    max_length_by_level,
    order_by_key,
    rank_intervals,
)
from logtally.sinks.report_files import format_report, write_report
from logtally.sources.text_files import read_logs

__all__ = [
    "DEFAULT_PATTERN",
    "read_logs",
    "parse_logs",
    "filter_pattern",
    "filter_level",
    "counted_lines",
    "count_by_interval_level",
    "interval_counts_for_level",
    "rank_intervals",
    "count_by_level",
    "max_length_by_level",
    "order_by_key",
    "format_report",
    "write_report",
]
