"""Each table query against its reference SQL, on the smallest tables and on the odd ones."""

from __future__ import annotations

import os

import pytest

from logtally.plans import breakdowns as bd
from logtally.plans import breakdowns_sql as bs
from logtally.plans import ingest as ig
from logtally.plans import learning as lr
from logtally.plans import learning_sql as ls
from logtally.plans import quality as ql
from logtally.plans import reports as rp
from logtally.plans import reports_sql as rs
from logtally.plans import streams as sm
from logtally.plans import streams_sql as ss
from logtally.plans import timeline as tl
from logtally.plans import timeline_sql as ts
from tests.helpers import assert_same, duck

CASES = {
    "read_log_lines": (rp.read_log_lines, rs.READ_LOG_LINES_SQL),
    "parse_log_lines": (rp.parse_log_lines, rs.PARSE_LOG_LINES_SQL),
    "filter_matching_messages": (rp.filter_matching_messages, rs.FILTER_MATCHING_MESSAGES_SQL),
    "filter_level_ignore_case": (rp.filter_level_ignore_case, rs.FILTER_LEVEL_IGNORE_CASE_SQL),
    "time_of_day_ms": (rp.time_of_day_ms, rs.TIME_OF_DAY_MS_SQL),
    "time_slot": (rp.time_slot, rs.TIME_SLOT_SQL),
    "bucket_label": (rp.bucket_label, rs.BUCKET_LABEL_SQL),
    "message_length_utf16": (rp.message_length_utf16, rs.MESSAGE_LENGTH_UTF16_SQL),
    "format_report_lines": (rp.format_report_lines, rs.FORMAT_REPORT_LINES_SQL),
    "order_by_key": (rp.order_by_key, rs.ORDER_BY_KEY_SQL),
    "count_by_interval_level": (rp.count_by_interval_level, rs.COUNT_BY_INTERVAL_LEVEL_SQL),
    "interval_counts_for_level": (rp.interval_counts_for_level, rs.INTERVAL_COUNTS_FOR_LEVEL_SQL),
    "count_by_level": (rp.count_by_level, rs.COUNT_BY_LEVEL_SQL),
    "max_length_by_level": (rp.max_length_by_level, rs.MAX_LENGTH_BY_LEVEL_SQL),
    "rank_intervals": (rp.rank_intervals, rs.RANK_INTERVALS_SQL),
    "malformed_line_quarantine": (rp.malformed_line_quarantine, rs.MALFORMED_LINE_QUARANTINE_SQL),
    "host_level_counts": (bd.host_level_counts, bs.HOST_LEVEL_COUNTS_SQL),
    "thread_level_counts": (bd.thread_level_counts, bs.THREAD_LEVEL_COUNTS_SQL),
    "logger_level_counts": (bd.logger_level_counts, bs.LOGGER_LEVEL_COUNTS_SQL),
    "normalized_level_counts": (bd.normalized_level_counts, bs.NORMALIZED_LEVEL_COUNTS_SQL),
    "service_level_cube": (bd.service_level_cube, bs.SERVICE_LEVEL_CUBE_SQL),
    "interval_level_pivot": (bd.interval_level_pivot, bs.INTERVAL_LEVEL_PIVOT_SQL),
    "error_share_by_interval": (bd.error_share_by_interval, bs.ERROR_SHARE_BY_INTERVAL_SQL),
    "interval_rollup_counts": (bd.interval_rollup_counts, bs.INTERVAL_ROLLUP_COUNTS_SQL),
    "busiest_intervals_all_levels": (bd.busiest_intervals_all_levels, bs.BUSIEST_INTERVALS_ALL_LEVELS_SQL),
    "top_busiest_intervals": (bd.top_busiest_intervals, bs.TOP_BUSIEST_INTERVALS_SQL),
    "distinct_messages_by_level": (bd.distinct_messages_by_level, bs.DISTINCT_MESSAGES_BY_LEVEL_SQL),
    "longest_messages_per_level": (bd.longest_messages_per_level, bs.LONGEST_MESSAGES_PER_LEVEL_SQL),
    "message_length_histogram": (bd.message_length_histogram, bs.MESSAGE_LENGTH_HISTOGRAM_SQL),
    "first_pattern_match": (bd.first_pattern_match, bs.FIRST_PATTERN_MATCH_SQL),
    "all_pattern_matches": (bd.all_pattern_matches, bs.ALL_PATTERN_MATCHES_SQL),
    "caused_by_exception_counts": (bd.caused_by_exception_counts, bs.CAUSED_BY_EXCEPTION_COUNTS_SQL),
    "dated_interval_level_counts": (tl.dated_interval_level_counts, ts.DATED_INTERVAL_LEVEL_COUNTS_SQL),
    "level_first_last_seen": (tl.level_first_last_seen, ts.LEVEL_FIRST_LAST_SEEN_SQL),
    "daily_host_level_counts": (tl.daily_host_level_counts, ts.DAILY_HOST_LEVEL_COUNTS_SQL),
    "daily_bucket_profile": (tl.daily_bucket_profile, ts.DAILY_BUCKET_PROFILE_SQL),
    "anomalous_intervals": (tl.anomalous_intervals, ts.ANOMALOUS_INTERVALS_SQL),
    "sliding_window_error_counts": (tl.sliding_window_error_counts, ts.SLIDING_WINDOW_ERROR_COUNTS_SQL),
    "zero_filled_interval_counts": (tl.zero_filled_interval_counts, ts.ZERO_FILLED_INTERVAL_COUNTS_SQL),
    "error_burst_sessions": (tl.error_burst_sessions, ts.ERROR_BURST_SESSIONS_SQL),
    "busy_interval_runs": (tl.busy_interval_runs, ts.BUSY_INTERVAL_RUNS_SQL),
    "cross_host_incident_groups": (tl.cross_host_incident_groups, ts.CROSS_HOST_INCIDENT_GROUPS_SQL),
    "out_of_order_lines": (tl.out_of_order_lines, ts.OUT_OF_ORDER_LINES_SQL),
    "line_timestamp_reconstruction": (tl.line_timestamp_reconstruction, ts.LINE_TIMESTAMP_RECONSTRUCTION_SQL),
    "utc_hour_level_counts": (tl.utc_hour_level_counts, ts.UTC_HOUR_LEVEL_COUNTS_SQL),
    "ingest_lag_by_host": (tl.ingest_lag_by_host, ts.INGEST_LAG_BY_HOST_SQL),
    "top_error_messages_per_host": (tl.top_error_messages_per_host, ts.TOP_ERROR_MESSAGES_PER_HOST_SQL),
    "day_over_day_error_change": (tl.day_over_day_error_change, ts.DAY_OVER_DAY_ERROR_CHANGE_SQL),
    "new_messages_by_date": (tl.new_messages_by_date, ts.NEW_MESSAGES_BY_DATE_SQL),
    "stack_trace_assembly": (tl.stack_trace_assembly, ts.STACK_TRACE_ASSEMBLY_SQL),
    "minute_feature_table": (lr.minute_features, ls.MINUTE_FEATURE_TABLE_SQL),
    "file_manifest_reconciliation": (ql.file_manifest_reconciliation, rs.FILE_MANIFEST_RECONCILIATION_SQL),
    "feed_batch_reconciliation": (ql.feed_batch_reconciliation, rs.FEED_BATCH_RECONCILIATION_SQL),
    "redelivery_rate_by_host": (ql.redelivery_rate_by_host, rs.REDELIVERY_RATE_BY_HOST_SQL),
    "incremental_log_ingest": (ig.incremental_log_ingest, rs.INCREMENTAL_LOG_INGEST_SQL),
    "parsed_lines_upsert": (ig.parsed_lines_upsert, rs.PARSED_LINES_UPSERT_SQL),
    "stream_parsed_line_ingest": (sm.stream_parsed_line_ingest, ss.STREAM_PARSED_LINE_INGEST_SQL),
    "stream_interval_level_counts": (sm.stream_interval_level_counts, ss.STREAM_INTERVAL_LEVEL_COUNTS_SQL),
    "stream_busiest_intervals": (sm.stream_busiest_intervals, ss.STREAM_BUSIEST_INTERVALS_SQL),
    "stream_level_counts_per_host": (sm.stream_level_counts_per_host, ss.STREAM_LEVEL_COUNTS_PER_HOST_SQL),
    "stream_file_progress": (sm.stream_file_progress, ss.STREAM_FILE_PROGRESS_SQL),
    "stream_error_alerts": (sm.stream_error_alerts, ss.STREAM_ERROR_ALERTS_SQL),
    "stream_late_record_audit": (sm.stream_late_record_audit, ss.STREAM_LATE_RECORD_AUDIT_SQL),
}

JOBS = {
    "interval_level_report_job": (rp.interval_level_report_job, rs.COUNT_BY_INTERVAL_LEVEL_SQL),
    "busiest_intervals_report_job": (rp.busiest_intervals_report_job, rs.RANK_INTERVALS_SQL),
    "level_count_report_job": (rp.level_count_report_job, rs.COUNT_BY_LEVEL_SQL),
    "longest_message_report_job": (rp.longest_message_report_job, rs.MAX_LENGTH_BY_LEVEL_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_small(spark, small_dir, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_and_writes(spark, small_dir, scratch, name):
    fn, sql = JOBS[name]
    out = os.path.join(scratch, "out")
    assert_same(fn(spark, small_dir, output_path=out), duck(small_dir), sql)
    assert any(f.startswith("part-") for f in os.listdir(out))


ODD_CASES = [
    "read_log_lines", "parse_log_lines", "time_of_day_ms", "count_by_interval_level", "count_by_level",
    "max_length_by_level", "rank_intervals", "malformed_line_quarantine", "logger_level_counts",
    "service_level_cube", "line_timestamp_reconstruction", "ingest_lag_by_host", "stack_trace_assembly",
    "file_manifest_reconciliation", "feed_batch_reconciliation", "stream_interval_level_counts",
    "minute_feature_table",
]


@pytest.mark.parametrize("name", ODD_CASES)
def test_query_matches_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    fn, sql = CASES[name]
    assert_same(fn(spark, odd), duck(odd), sql)
