"""Reference SQL (DuckDB dialect) for the breakdown queries, used by the tests as an oracle."""

from __future__ import annotations

from logtally.plans.reports_sql import (
    COUNT_BY_INTERVAL_LEVEL_SQL,
    COUNTED,
    DEFAULT_PATTERN_SQL,
    INTERVAL_COUNTS_FOR_LEVEL_SQL,
    IS_ERROR,
    MATCHING,
    PARSED_LINES_CTE,
    _bucket,
    _utf16,
)

HOST_LEVEL_COUNTS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT host, level, count(*) AS cnt FROM parsed WHERE {COUNTED} GROUP BY host, level"""

THREAD_LEVEL_COUNTS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT regexp_replace(regexp_replace(token1, '^\\[', ''), '\\]$', '') AS thread, level, count(*) AS cnt
FROM parsed WHERE {COUNTED} GROUP BY ALL"""

LOGGER_LEVEL_COUNTS_SQL = f"""WITH {PARSED_LINES_CTE},
lg AS (
    SELECT level,
           list_filter(toks[4:len(toks) - 1], lambda x: x <> '') AS middle
    FROM parsed WHERE {COUNTED}
)
SELECT CASE WHEN len(middle) > 0 AND middle[1] <> '-' THEN middle[1] END AS logger, level, count(*) AS cnt
FROM lg GROUP BY ALL"""

NORMALIZED_LEVEL_COUNTS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT upper(level) AS level_upper, count(*) AS cnt, count(DISTINCT level) AS spellings
FROM parsed WHERE {COUNTED} GROUP BY upper(level)"""

SERVICE_LEVEL_CUBE_SQL = f"""WITH {PARSED_LINES_CTE},
c AS (SELECT h.service, p.level FROM parsed p LEFT JOIN log_hosts h ON p.host = h.host WHERE {COUNTED.replace('message', 'p.message').replace('n_tokens', 'p.n_tokens')})
SELECT CASE WHEN grouping(service) = 1 THEN '*ALL*' ELSE service END AS service,
       CASE WHEN grouping(level) = 1 THEN '*ALL*' ELSE level END AS level,
       count(*) AS cnt
FROM c GROUP BY CUBE (service, level)"""

INTERVAL_LEVEL_PIVOT_SQL = f"""SELECT slot, bucket,
       CAST(sum(CASE WHEN level = 'DEBUG' THEN cnt ELSE 0 END) AS BIGINT) AS debug_cnt,
       CAST(sum(CASE WHEN level = 'INFO' THEN cnt ELSE 0 END) AS BIGINT) AS info_cnt,
       CAST(sum(CASE WHEN level = 'WARN' THEN cnt ELSE 0 END) AS BIGINT) AS warn_cnt,
       CAST(sum(CASE WHEN level = 'ERROR' THEN cnt ELSE 0 END) AS BIGINT) AS error_cnt,
       CAST(sum(CASE WHEN level NOT IN ('DEBUG', 'INFO', 'WARN', 'ERROR') THEN cnt ELSE 0 END) AS BIGINT) AS other_cnt
FROM ({COUNT_BY_INTERVAL_LEVEL_SQL}) GROUP BY slot, bucket"""

ERROR_SHARE_BY_INTERVAL_SQL = f"""SELECT slot, bucket, CAST(sum(cnt) AS BIGINT) AS total_cnt,
       CAST(sum(CASE WHEN {IS_ERROR} THEN cnt ELSE 0 END) AS BIGINT) AS error_cnt,
       sum(CASE WHEN {IS_ERROR} THEN cnt ELSE 0 END) / sum(cnt) AS error_share
FROM ({COUNT_BY_INTERVAL_LEVEL_SQL}) GROUP BY slot, bucket"""

INTERVAL_ROLLUP_COUNTS_SQL = f"""WITH r1 AS ({COUNT_BY_INTERVAL_LEVEL_SQL})
SELECT 'slot5' AS grain, slot, bucket, level, cnt FROM r1
UNION ALL
SELECT 'hour', hs, {_bucket('hs', 3600, 0)}, level, CAST(sum(cnt) AS BIGINT)
FROM (SELECT floor(slot * 5 / 3600)::BIGINT AS hs, level, cnt FROM r1) GROUP BY hs, level
UNION ALL
SELECT 'all', NULL, NULL, level, CAST(sum(cnt) AS BIGINT) FROM r1 GROUP BY level"""

BUSIEST_INTERVALS_ALL_LEVELS_SQL = f"""SELECT level, slot, bucket, cnt,
       rank() OVER (PARTITION BY level ORDER BY cnt DESC) AS rank
FROM ({COUNT_BY_INTERVAL_LEVEL_SQL})"""

TOP_BUSIEST_INTERVALS_SQL = f"""SELECT * FROM (
    SELECT row_number() OVER (ORDER BY cnt DESC, bucket, level, slot) AS position, cnt, bucket, level, slot
    FROM ({INTERVAL_COUNTS_FOR_LEVEL_SQL})
) WHERE position <= 10"""

DISTINCT_MESSAGES_BY_LEVEL_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT level, count(*) AS cnt, count(DISTINCT message) AS distinct_messages
FROM parsed WHERE {COUNTED} GROUP BY level"""

LONGEST_MESSAGES_PER_LEVEL_SQL = f"""WITH {PARSED_LINES_CTE},
c AS (SELECT level, {_utf16('message')} AS message_length, file_path, byte_offset, message FROM parsed WHERE {COUNTED}),
r AS (SELECT *, rank() OVER (PARTITION BY level ORDER BY message_length DESC) AS rank FROM c)
SELECT level, rank, message_length, file_path, byte_offset, message FROM r WHERE rank <= 3"""

MESSAGE_LENGTH_HISTOGRAM_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT level, ({_utf16('message')} // 10) * 10 AS bin_start, count(*) AS cnt
FROM parsed WHERE {COUNTED} GROUP BY ALL"""

ALL_PATTERN_MATCHES_SQL = f"""WITH {PARSED_LINES_CTE},
m AS (SELECT file_path, byte_offset,
             list_filter(regexp_extract_all(message, {DEFAULT_PATTERN_SQL}), lambda x: x <> '') AS ms
      FROM parsed WHERE {MATCHING})
SELECT file_path, byte_offset, CAST(i AS INTEGER) AS match_no, ms[i] AS match
FROM m, range(1, len(ms) + 1) t(i)"""

_FIRST = f"regexp_extract(message, {DEFAULT_PATTERN_SQL}, 0)"
_PREFIX = "regexp_extract(message, '^(.*?)(?:([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15})', 1)"

FIRST_PATTERN_MATCH_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_path, byte_offset, level, {_FIRST} AS first_match,
       CAST({_utf16(_PREFIX)} + 1 AS INTEGER) AS match_start,
       CAST({_utf16(_FIRST)} AS INTEGER) AS match_length
FROM parsed WHERE {MATCHING}"""


CAUSED_BY_EXCEPTION_COUNTS_SQL = f"""WITH {PARSED_LINES_CTE},
c AS (SELECT host, regexp_extract(value, '^Caused by: ([^:\\s]+)', 1) AS exception
      FROM parsed WHERE starts_with(value, 'Caused by: '))
SELECT host, exception, count(*) AS cnt FROM c WHERE exception <> '' GROUP BY ALL"""
