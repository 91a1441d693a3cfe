"""Reference SQL (DuckDB dialect) for the final tables of the feed streams, used by the tests.

The streams' final tables equal batch queries over the distinct feed records,
which is what these statements compute.
"""

from __future__ import annotations

from logtally.plans.reports_sql import COUNTED, COUNTED_TIMED, IS_ERROR, PARSED_LINES_CTE, _bucket, _slot

_FEED_SRC = r"""
parsed_src AS (
    SELECT feed_partition, feed_offset, received_at, file_path, byte_offset, host,
           regexp_replace(value, '^\x{FEFF}', '') AS value
    FROM (SELECT DISTINCT * FROM line_feed) WHERE value IS NOT NULL
),"""

_start = PARSED_LINES_CTE.index("parsed_src AS (")
_end = PARSED_LINES_CTE.index("parsed_tok AS (")
FEED_CTE = (
    PARSED_LINES_CTE[:_start]
    + _FEED_SRC.strip()
    + "\n"
    + PARSED_LINES_CTE[_end:].replace(
        "SELECT file_path, byte_offset, host, value,",
        "SELECT feed_partition, feed_offset, received_at, file_path, byte_offset, host, value,",
    )
)

STREAM_PARSED_LINE_INGEST_SQL = f"""WITH {FEED_CTE}
SELECT feed_partition, feed_offset, received_at, host, file_path, byte_offset, time_text, level, message FROM parsed"""

_COUNTS = f"""WITH {FEED_CTE},
r1 AS (SELECT {_slot('time_ms', 5, 0)} AS slot, level, count(*) AS cnt FROM timed WHERE {COUNTED_TIMED} GROUP BY ALL)"""

STREAM_INTERVAL_LEVEL_COUNTS_SQL = f"""{_COUNTS}
SELECT slot, {_bucket('slot', 5, 0)} AS bucket, level, cnt FROM r1"""

STREAM_BUSIEST_INTERVALS_SQL = f"""{_COUNTS}
SELECT row_number() OVER (ORDER BY cnt DESC, {_bucket('slot', 5, 0)}, level, slot) AS position,
       cnt, {_bucket('slot', 5, 0)} AS bucket, level, slot
FROM r1 WHERE {IS_ERROR}"""

STREAM_LEVEL_COUNTS_PER_HOST_SQL = f"""WITH {FEED_CTE}
SELECT host, level, count(*) AS cnt FROM parsed WHERE {COUNTED} GROUP BY ALL"""

STREAM_FILE_PROGRESS_SQL = """
SELECT file_path, max(host) AS host, count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS tombstones,
       max(byte_offset) AS max_byte_offset, max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM line_feed) GROUP BY file_path"""

STREAM_ERROR_ALERTS_SQL = f"""WITH {FEED_CTE},
g AS (SELECT any_value(host) AS host, file_path, {_slot('time_ms', 60, 0)} AS slot, count(*) AS cnt
      FROM timed WHERE {COUNTED_TIMED} AND {IS_ERROR} GROUP BY file_path, slot)
SELECT host, file_path, slot, {_bucket('slot', 60, 0)} AS bucket, cnt FROM g WHERE cnt >= 10"""

STREAM_LATE_RECORD_AUDIT_SQL = f"""WITH {FEED_CTE},
j AS (SELECT t.feed_partition, t.feed_offset, t.file_path, t.byte_offset, t.received_at,
             date_diff('day', DATE '1970-01-01', f.log_date) * 86400000 + t.time_ms
               - CAST(h.utc_offset_seconds AS BIGINT) * 1000 AS base_ms
      FROM timed t JOIN log_files f ON t.file_path = f.file_path
                   JOIN log_hosts h ON t.host = h.host
      WHERE t.time_ms IS NOT NULL AND t.time_ms < 86400000 AND f.log_date IS NOT NULL
        AND h.utc_offset_seconds IS NOT NULL),
e AS (SELECT *, CASE WHEN base_ms + 86400000 <= epoch_ms(received_at) THEN base_ms + 86400000 ELSE base_ms END AS event_ms
      FROM j)
SELECT feed_partition, feed_offset, file_path, byte_offset, epoch_ms(event_ms) AS event_ts, received_at,
       (epoch_us(received_at) - event_ms * 1000) / 1000000.0 AS delay_s
FROM e WHERE (epoch_us(received_at) - event_ms * 1000) / 1000000.0 > 3600"""
