"""Reference SQL (DuckDB dialect) for the investigation queries, used by the tests as an oracle."""

from __future__ import annotations

from logtally.plans.reports_sql import COUNTED, COUNTED_TIMED, IS_ERROR, PARSED_LINES_CTE, _bucket, _slot
from logtally.plans.timeline_sql import _BUSY, _STAMPS

_SLOT5 = _slot("time_ms", 5, 0)

MERGED_LOG_TIMELINE_SQL = f"""WITH {_STAMPS},
c AS (SELECT p.file_path, p.byte_offset, p.host, p.value,
             last_value(s.event_ms IGNORE NULLS) OVER (PARTITION BY p.file_path ORDER BY p.byte_offset ROWS UNBOUNDED PRECEDING) AS ms
      FROM parsed p LEFT JOIN stamps s ON p.file_path = s.file_path AND p.byte_offset = s.byte_offset),
d AS (SELECT *, CAST(epoch_ms(ms) AS DATE) AS utc_date FROM c WHERE ms IS NOT NULL)
SELECT file_path, byte_offset, utc_date,
       row_number() OVER (PARTITION BY utc_date ORDER BY ms, file_path, byte_offset) AS position,
       epoch_ms(ms) AS event_ts, host, value
FROM d"""

# A line is in an excerpt if one of the seven lines around it, itself included, is a hit.
ERROR_CONTEXT_EXTRACT_SQL = f"""WITH {PARSED_LINES_CTE},
h AS (SELECT file_path, byte_offset, value, coalesce({COUNTED} AND {IS_ERROR}, false) AS is_hit FROM parsed),
n AS (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY byte_offset) AS i,
             bool_or(is_hit) OVER (PARTITION BY file_path ORDER BY byte_offset ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS shown
      FROM h),
g AS (SELECT *, i - row_number() OVER (PARTITION BY file_path ORDER BY byte_offset) AS run FROM n WHERE shown)
SELECT file_path, byte_offset, min(byte_offset) OVER (PARTITION BY file_path, run) AS excerpt_start, is_hit, value FROM g"""

UNDELIVERED_BYTE_RANGES_SQL = """WITH
a AS (SELECT file_path, byte_offset, value FROM log_lines UNION ALL SELECT file_path, byte_offset, value FROM line_feed),
l AS (SELECT file_path, byte_offset, max(strlen(value)) AS size FROM a GROUP BY ALL),
t AS (SELECT file_path, byte_offset,
             max(byte_offset + size) OVER (PARTITION BY file_path ORDER BY byte_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
      FROM l WHERE size IS NOT NULL),
r AS (SELECT file_path, coalesce(covered, 0) AS range_start, byte_offset AS range_end FROM t
      WHERE byte_offset - coalesce(covered, 0) > CASE WHEN covered IS NULL THEN 0 ELSE 2 END)
SELECT file_path, range_start, range_end, range_end - range_start AS missing_bytes,
       (SELECT count(*) FROM l WHERE l.file_path = r.file_path AND l.size IS NULL
                                 AND l.byte_offset >= r.range_start AND l.byte_offset < r.range_end) AS lost_lines
FROM r"""

REPAIRED_LINE_TABLE_SQL = r"""WITH
b AS (SELECT file_path, byte_offset, min(host) AS host, max(value) AS value FROM log_lines GROUP BY ALL),
f AS (SELECT file_path, byte_offset, min(host) AS host, max(value) AS value FROM line_feed GROUP BY ALL)
SELECT file_path, byte_offset, coalesce(b.host, f.host) AS host,
       regexp_replace(coalesce(b.value, f.value), '^\x{FEFF}', '') AS value,
       CASE WHEN b.value IS NOT NULL THEN 'batch' WHEN f.value IS NOT NULL THEN 'feed' END AS text_source
FROM b FULL JOIN f USING (file_path, byte_offset)"""

# Every event line's offset, carried to the continuation lines that follow it.
_ATTACHED = """m AS (SELECT file_path, byte_offset, value,
             starts_with(value, chr(9)) OR starts_with(value, 'Caused by: ') AS cont, rtrim(value, ' ') <> '' AS filled
      FROM parsed),
att AS (SELECT *, last_value(CASE WHEN filled AND NOT cont THEN byte_offset END IGNORE NULLS)
                  OVER (PARTITION BY file_path ORDER BY byte_offset ROWS UNBOUNDED PRECEDING) AS anchor FROM m)"""

INCIDENT_DIGEST_SQL = f"""WITH {_BUSY}, {_ATTACHED},
d AS (SELECT r.*, f.log_date FROM runs r JOIN log_files f ON r.file_path = f.file_path WHERE f.log_date IS NOT NULL),
x AS (SELECT *, max(last_slot) OVER (PARTITION BY log_date ORDER BY first_slot, last_slot, file_path
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM d),
g AS (SELECT *, sum(CASE WHEN first_slot <= reach + 1 THEN 0 ELSE 1 END)
                  OVER (PARTITION BY log_date ORDER BY first_slot, last_slot, file_path ROWS UNBOUNDED PRECEDING) AS grp FROM x),
el AS (SELECT file_path, byte_offset, host, {_SLOT5} AS slot FROM timed WHERE {COUNTED_TIMED} AND {IS_ERROR}),
li AS (SELECT g.log_date, g.grp, el.* FROM el JOIN g ON el.file_path = g.file_path AND el.slot BETWEEN g.first_slot AND g.last_slot),
ho AS (SELECT log_date, grp, host, count(*) AS n, row_number() OVER (PARTITION BY log_date, grp ORDER BY count(*) DESC, host) AS k
       FROM li GROUP BY log_date, grp, host),
ca AS (SELECT li.log_date, li.grp, split_part(substr(att.value, 12), ':', 1) AS cause, count(*) AS n
       FROM li JOIN att ON att.file_path = li.file_path AND att.anchor = li.byte_offset
       WHERE starts_with(att.value, 'Caused by: ') GROUP BY ALL),
cr AS (SELECT *, row_number() OVER (PARTITION BY log_date, grp ORDER BY n DESC, cause) AS k FROM ca),
sp AS (SELECT log_date, grp, min(first_slot) AS group_first_slot, max(last_slot) AS group_last_slot FROM g GROUP BY ALL)
SELECT sp.log_date, sp.group_first_slot, sp.group_last_slot, {_bucket('sp.group_first_slot', 5, 0)} AS first_bucket,
       (SELECT count(*) FROM li WHERE li.log_date = sp.log_date AND li.grp = sp.grp) AS error_lines,
       (SELECT count(*) FROM ho WHERE ho.log_date = sp.log_date AND ho.grp = sp.grp) AS hosts,
       (SELECT count(DISTINCT h.service) FROM ho JOIN log_hosts h ON ho.host = h.host
        WHERE ho.log_date = sp.log_date AND ho.grp = sp.grp) AS services,
       ho1.host AS top_host, cr1.cause AS top_cause, coalesce(cr1.n, 0) AS top_cause_lines
FROM sp LEFT JOIN ho ho1 ON ho1.log_date = sp.log_date AND ho1.grp = sp.grp AND ho1.k = 1
        LEFT JOIN cr cr1 ON cr1.log_date = sp.log_date AND cr1.grp = sp.grp AND cr1.k = 1"""

_REVIEWED = """rv AS (SELECT file_path, minute_of_day, incident FROM (
             SELECT *, row_number() OVER (PARTITION BY file_path, minute_of_day ORDER BY reviewed_at DESC, label_id DESC) AS k
             FROM incident_labels) WHERE k = 1)"""

ALERT_THRESHOLD_EVALUATION_SQL = f"""WITH {PARSED_LINES_CTE}, {_REVIEWED},
e AS (SELECT file_path, time_ms // 60000 AS minute, count(*) AS n FROM timed WHERE {COUNTED_TIMED} AND {IS_ERROR} GROUP BY ALL),
j AS (SELECT rv.incident, coalesce(e.n, 0) AS n FROM rv LEFT JOIN e ON rv.file_path = e.file_path AND rv.minute_of_day = e.minute),
t AS (SELECT unnest(range(1, max(n) + 1)) AS threshold FROM j),
c AS (SELECT threshold, count(*) FILTER (n >= threshold) AS alerts, count(*) FILTER (n >= threshold AND incident = 1) AS hits,
             count(*) FILTER (n < threshold AND incident = 1) AS missed FROM t, j GROUP BY threshold)
SELECT *, hits / alerts AS precision, CASE WHEN hits + missed > 0 THEN hits / (hits + missed) END AS recall FROM c"""

INCIDENT_WORD_LIFT_SQL = f"""WITH {PARSED_LINES_CTE}, {_ATTACHED}, {_REVIEWED},
li AS (SELECT t.file_path, t.byte_offset, t.toks, rv.incident = 1 AS incident
       FROM timed t JOIN rv ON rv.file_path = t.file_path AND rv.minute_of_day = t.time_ms // 60000 WHERE t.n_tokens >= 3),
w AS (SELECT file_path, byte_offset, incident, unnest(toks[3:]) AS word FROM li
      UNION SELECT li.file_path, li.byte_offset, incident, unnest(string_split(rtrim(att.value, ' '), ' '))
      FROM li JOIN att ON att.cont AND att.file_path = li.file_path AND att.anchor = li.byte_offset),
c AS (SELECT word, count(*) FILTER (incident) AS incident_lines, count(*) FILTER (NOT incident) AS other_lines
      FROM w WHERE word <> '' GROUP BY word),
s AS (SELECT count(*) FILTER (incident) / count(*) AS share FROM li)
SELECT word, incident_lines, other_lines,
       CASE WHEN share > 0 THEN incident_lines / (incident_lines + other_lines) / share END AS lift FROM c, s"""
