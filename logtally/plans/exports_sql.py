"""Reference SQL (DuckDB dialect) for the export queries, used by the tests as an oracle."""

from __future__ import annotations

from logtally.plans.investigation_sql import _ATTACHED
from logtally.plans.reports_sql import DEFAULT_PATTERN_SQL, PARSED_LINES_CTE
from logtally.plans.timeline_sql import _STAMPS

_EVENT = r"'(?s)^([^ ]+) \[([^\]]*)\] ([A-Za-z]+) +([^ ]+) (.*)$'"

STRUCTURED_EVENT_TABLE_SQL = f"""WITH {_STAMPS}, {_ATTACHED},
tr AS (SELECT file_path, anchor, string_agg(value, chr(10) ORDER BY byte_offset) AS trace FROM att WHERE cont GROUP BY ALL),
ev AS (SELECT p.file_path, p.byte_offset, p.host, regexp_extract(p.value, {_EVENT}, ['t', 'thread', 'level', 'logger', 'message']) AS r
       FROM parsed p JOIN m ON p.file_path = m.file_path AND p.byte_offset = m.byte_offset
       WHERE NOT m.cont AND regexp_matches(p.value, {_EVENT}))
SELECT ev.file_path, ev.byte_offset, ev.host, h.service, f.log_date, epoch_ms(s.event_ms) AS event_ts,
       r.thread AS thread, r.level AS level, nullif(r.logger, '-') AS logger, rtrim(r.message, ' ') AS message, tr.trace
FROM ev LEFT JOIN stamps s ON ev.file_path = s.file_path AND ev.byte_offset = s.byte_offset
        LEFT JOIN tr ON ev.file_path = tr.file_path AND ev.byte_offset = tr.anchor
        LEFT JOIN log_files f ON ev.file_path = f.file_path LEFT JOIN log_hosts h ON ev.host = h.host"""

LOG_FILE_RESTORE_SQL = """WITH
a AS (SELECT file_path, byte_offset, value FROM log_lines UNION ALL SELECT file_path, byte_offset, value FROM line_feed),
l AS (SELECT file_path, byte_offset, max(value) AS value FROM a GROUP BY ALL),
g AS (SELECT *, lead(byte_offset) OVER w - byte_offset - strlen(value) AS gap,
             lead(byte_offset) OVER w IS NULL AS is_last FROM l WINDOW w AS (PARTITION BY file_path ORDER BY byte_offset)),
e AS (SELECT *, CASE WHEN is_last THEN coalesce(lag(gap) OVER (PARTITION BY file_path ORDER BY byte_offset), 1) ELSE gap END AS ending FROM g),
f AS (SELECT file_path, count(*) AS lines,
             min(byte_offset) = 0 AND bool_and(value IS NOT NULL) AND bool_and(coalesce(ending IN (1, 2), false)) AS restored,
             string_agg(value || CASE ending WHEN 2 THEN chr(13) ELSE '' END || chr(10), '' ORDER BY byte_offset) AS content
      FROM e GROUP BY file_path)
SELECT file_path, lines, restored, CASE WHEN restored THEN strlen(content) END AS n_bytes,
       CASE WHEN restored THEN sha256(content) END AS sha256 FROM f"""

MASKED_LOG_EXPORT_SQL = f"""WITH {PARSED_LINES_CTE},
s AS (SELECT *, regexp_extract_all(value, {DEFAULT_PATTERN_SQL}) AS ms, string_split_regex(value, {DEFAULT_PATTERN_SQL}) AS rest FROM parsed),
x AS (SELECT file_path, byte_offset, unnest(ms) AS text, unnest(range(1, len(ms) + 1)) AS i FROM s),
n AS (SELECT text, row_number() OVER (ORDER BY text) AS number FROM (SELECT DISTINCT text FROM x)),
k AS (SELECT file_path, byte_offset, string_agg(s.rest[i] || '<m' || number || '>', '' ORDER BY i) AS head
      FROM x JOIN n USING (text) JOIN s USING (file_path, byte_offset) GROUP BY ALL)
SELECT file_path, byte_offset, host, CASE WHEN head IS NULL THEN value ELSE head || rest[len(rest)] END AS value,
       CAST(len(ms) AS INTEGER) AS n_masked FROM s LEFT JOIN k USING (file_path, byte_offset)"""

LOG_WORD_INDEX_SQL = rf"""WITH {PARSED_LINES_CTE},
w AS (SELECT DISTINCT file_path, byte_offset,
             unnest(regexp_extract_all(translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\p{{L}}\p{{N}}]+')) AS word FROM parsed)
SELECT word, file_path, list(byte_offset ORDER BY byte_offset) AS offsets FROM w GROUP BY ALL"""
