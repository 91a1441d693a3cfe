"""Reference SQL (DuckDB dialect) for the report queries, used by the tests as an oracle.

Each constant states what a query returns over tables registered as views under
their own names (``log_lines``, ``log_files``, ...), written independently of
the Spark code path: lists from ``string_split`` instead of substring search,
arithmetic time parsing, and explicit ``DISTINCT`` for redeliveries.
"""

from __future__ import annotations

# Parsed physical lines: one row per (file_path, byte_offset) with a non-null value.
PARSED_LINES_CTE = r"""
parsed_src AS (
    SELECT DISTINCT file_path, byte_offset, host, regexp_replace(value, '^\x{FEFF}', '') AS value
    FROM log_lines WHERE value IS NOT NULL
),
parsed_tok AS (
    SELECT *, rtrim(value, ' ') AS t,
           CASE WHEN rtrim(value, ' ') = '' THEN [] ELSE string_split(rtrim(value, ' '), ' ') END AS toks
    FROM parsed_src
),
parsed AS (
    SELECT file_path, byte_offset, host, value,
           CAST(len(toks) AS INTEGER) AS n_tokens,
           CASE WHEN len(toks) >= 1 THEN toks[1] END AS time_text,
           CASE WHEN len(toks) >= 3 THEN toks[3] END AS level,
           CASE WHEN len(toks) >= 1 THEN toks[len(toks)] END AS message,
           CASE WHEN len(toks) >= 2 THEN toks[2] END AS token1,
           toks
    FROM parsed_tok
),
timed AS (
    SELECT *,
           CASE WHEN regexp_matches(time_text, '^[0-9]{1,9}:[0-9]{1,9}:[0-9]{1,9}\.[0-9]{1,9}([^0-9]|$)')
                THEN CAST(regexp_extract(time_text, '^([0-9]+):([0-9]+):([0-9]+)\.([0-9]+)', 1) AS BIGINT) * 3600000
                   + CAST(regexp_extract(time_text, '^([0-9]+):([0-9]+):([0-9]+)\.([0-9]+)', 2) AS BIGINT) * 60000
                   + CAST(regexp_extract(time_text, '^([0-9]+):([0-9]+):([0-9]+)\.([0-9]+)', 3) AS BIGINT) * 1000
                   + CAST(regexp_extract(time_text, '^([0-9]+):([0-9]+):([0-9]+)\.([0-9]+)', 4) AS BIGINT)
           END AS time_ms
    FROM parsed
)"""

DEFAULT_PATTERN_SQL = "'([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}'"


def _slot(expr: str, n: int, off: int) -> str:
    w = n * 1000
    shifted = f"({expr} - {off * 1000})"
    return f"(({shifted} - ((({shifted} % {w}) + {w}) % {w})) // {w})"


def _bucket(slot: str, n: int, off: int) -> str:
    x = f"(((({slot}) * {n} + {off}) % 86400 + 86400) % 86400)"
    return f"CASE WHEN ({slot}) IS NOT NULL THEN printf('%02d:%02d:%02d.000', {x} // 3600, ({x} // 60) % 60, {x} % 60) END"


def _utf16(expr: str) -> str:
    return f"CAST(length({expr}) + length(regexp_replace({expr}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) AS BIGINT)"


MATCHING = f"message IS NOT NULL AND regexp_matches(message, {DEFAULT_PATTERN_SQL})"
COUNTED = f"{MATCHING} AND n_tokens >= 3"
COUNTED_TIMED = f"{COUNTED} AND time_ms IS NOT NULL"
IS_ERROR = "(level IS NOT NULL AND length(level) = 5 AND upper(level) = 'ERROR')"

READ_LOG_LINES_SQL = r"""
SELECT file_path, byte_offset, min(host) AS host, regexp_replace(max(value), '^\x{FEFF}', '') AS value
FROM log_lines GROUP BY file_path, byte_offset
"""

PARSE_LOG_LINES_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_path, byte_offset, host, time_text, level, message, n_tokens FROM parsed"""

FILTER_MATCHING_MESSAGES_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_path, byte_offset, level, message FROM parsed WHERE {MATCHING}"""

FILTER_LEVEL_IGNORE_CASE_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_path, byte_offset, level FROM parsed WHERE {MATCHING} AND {IS_ERROR}"""

TIME_OF_DAY_MS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_path, byte_offset, time_text, time_ms FROM timed"""

TIME_SLOT_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_path, byte_offset, time_ms, {_slot('time_ms', 5, 0)} AS slot FROM timed"""

BUCKET_LABEL_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_path, byte_offset, {_slot('time_ms', 5, 0)} AS slot, {_bucket(_slot('time_ms', 5, 0), 5, 0)} AS bucket
FROM timed"""

MESSAGE_LENGTH_UTF16_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_path, byte_offset, {_utf16('message')} AS message_length FROM parsed WHERE message IS NOT NULL"""

COUNT_BY_INTERVAL_LEVEL_SQL = f"""WITH {PARSED_LINES_CTE},
r1 AS (
    SELECT {_slot('time_ms', 5, 0)} AS slot, level, count(*) AS cnt
    FROM timed WHERE {COUNTED_TIMED} GROUP BY ALL
)
SELECT slot, {_bucket('slot', 5, 0)} AS bucket, level, cnt FROM r1"""

INTERVAL_COUNTS_FOR_LEVEL_SQL = f"""SELECT cnt, bucket, level, slot FROM ({COUNT_BY_INTERVAL_LEVEL_SQL})
WHERE {IS_ERROR}"""

RANK_INTERVALS_SQL = f"""SELECT row_number() OVER (ORDER BY cnt DESC, bucket, level, slot) AS position,
       cnt, bucket, level, slot
FROM ({INTERVAL_COUNTS_FOR_LEVEL_SQL})"""

ORDER_BY_KEY_SQL = f"""SELECT row_number() OVER (ORDER BY bucket, level, slot) AS position, slot, bucket, level, cnt
FROM ({COUNT_BY_INTERVAL_LEVEL_SQL})"""

FORMAT_REPORT_LINES_SQL = f"""SELECT concat_ws(',', coalesce(bucket, ''), coalesce(level, ''), CAST(cnt AS VARCHAR)) AS value
FROM ({COUNT_BY_INTERVAL_LEVEL_SQL})"""

COUNT_BY_LEVEL_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT level, count(*) AS cnt FROM parsed WHERE {COUNTED} GROUP BY level"""

MAX_LENGTH_BY_LEVEL_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT level, max({_utf16('message')}) AS max_length FROM parsed WHERE {COUNTED} GROUP BY level"""

MALFORMED_LINE_QUARANTINE_SQL = rf"""WITH {PARSED_LINES_CTE},
all_lines AS (
    SELECT file_path, byte_offset, regexp_replace(max(value), '^\x{{FEFF}}', '') AS value
    FROM log_lines GROUP BY file_path, byte_offset
),
classified AS (
    SELECT a.file_path, a.byte_offset, a.value,
           CASE WHEN a.value IS NULL THEN 'lost'
                WHEN t.n_tokens = 0 AND a.value <> '' THEN 'blank'
                WHEN t.message IS NOT NULL AND regexp_matches(t.message, {DEFAULT_PATTERN_SQL}) AND t.n_tokens < 3
                     THEN 'too_few_tokens'
                WHEN t.message IS NOT NULL AND regexp_matches(t.message, {DEFAULT_PATTERN_SQL}) AND t.time_ms IS NULL
                     THEN 'bad_time'
           END AS reason
    FROM all_lines a LEFT JOIN timed t USING (file_path, byte_offset)
)
SELECT * FROM classified WHERE reason IS NOT NULL"""

SETTINGS_VALIDATION_SQL = None  # Java regex validity has no DuckDB equivalent.

# Line timestamps need the manifest and host clocks.
HOST_LEVEL_COUNTS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT host, level, count(*) AS cnt FROM parsed WHERE {COUNTED} GROUP BY host, level"""

FILE_MANIFEST_RECONCILIATION_SQL = """
WITH l AS (SELECT file_path, count(DISTINCT byte_offset) AS lines, count(*) AS deliveries FROM log_lines GROUP BY file_path),
f AS (SELECT DISTINCT file_path FROM log_files)
SELECT coalesce(f.file_path, l.file_path) AS file_path,
       f.file_path IS NOT NULL AS listed,
       coalesce(l.lines, 0) AS lines,
       coalesce(l.deliveries, 0) AS deliveries,
       CASE WHEN f.file_path IS NOT NULL AND coalesce(l.lines, 0) > 0 THEN 'ok'
            WHEN f.file_path IS NULL THEN 'unlisted' ELSE 'empty' END AS status
FROM f FULL OUTER JOIN l ON f.file_path = l.file_path"""

FEED_BATCH_RECONCILIATION_SQL = """
WITH f AS (SELECT file_path, byte_offset, max(value) AS fv FROM line_feed GROUP BY ALL),
b AS (SELECT file_path, byte_offset, max(value) AS bv FROM log_lines GROUP BY ALL)
SELECT f.file_path, f.byte_offset, b.file_path IS NOT NULL AS in_batch,
       CASE WHEN f.fv IS NOT NULL AND b.bv IS NOT NULL THEN f.fv = b.bv END AS same_value
FROM f LEFT JOIN b ON f.file_path = b.file_path AND f.byte_offset = b.byte_offset"""

INCREMENTAL_LOG_INGEST_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT t.file_path, t.byte_offset, t.host, f.log_date, t.time_text, t.level, t.message, t.time_ms
FROM timed t JOIN log_files f ON t.file_path = f.file_path WHERE f.landed_at IS NOT NULL"""

PARSED_LINES_UPSERT_SQL = """
SELECT file_path, byte_offset, min(host) AS host, max(value) AS value, count(DISTINCT line_id) AS deliveries,
       min(shipped_at) AS first_shipped_at, max(shipped_at) AS last_shipped_at
FROM log_lines GROUP BY file_path, byte_offset"""

REDELIVERY_RATE_BY_HOST_SQL = """
WITH k AS (SELECT host, file_path, byte_offset, count(*) AS n FROM log_lines GROUP BY ALL)
SELECT host, CAST(sum(n) AS BIGINT) AS deliveries, count(*) AS lines,
       CAST(sum(n) AS BIGINT) - count(*) AS redeliveries,
       (sum(n) - count(*)) / sum(n) AS redelivery_share
FROM k GROUP BY host"""
