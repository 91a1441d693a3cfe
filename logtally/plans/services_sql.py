"""Reference SQL (DuckDB dialect) for the queries on hosts and services, used by the tests as an oracle."""

from __future__ import annotations

from logtally.plans.breakdowns_sql import ALL_PATTERN_MATCHES_SQL
from logtally.plans.reports_sql import IS_ERROR
from logtally.plans.timeline_sql import _STAMPS

HOST_CLOCK_OFFSETS_SQL = f"""WITH {_STAMPS},
sh AS (SELECT file_path, byte_offset, min(shipped_at) AS shipped_at FROM log_lines GROUP BY ALL),
a AS (SELECT ds.host, (date_diff('day', DATE '1970-01-01', f.log_date) + ds.day_shift) * 86400000000 + ds.time_ms * 1000 - epoch_us(sh.shipped_at) AS ahead
      FROM ds JOIN log_files f ON ds.file_path = f.file_path JOIN sh ON ds.file_path = sh.file_path AND ds.byte_offset = sh.byte_offset
      WHERE f.log_date IS NOT NULL AND sh.shipped_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY ahead) AS i, count(*) OVER (PARTITION BY host) AS n FROM a)
SELECT r.host, n AS lines, h.utc_offset_seconds AS stated_offset_s, CAST(floor(ahead / 900000000 + 0.5) * 900 AS INTEGER) AS estimated_offset_s,
       h.utc_offset_seconds = floor(ahead / 900000000 + 0.5) * 900 AS agrees
FROM r LEFT JOIN log_hosts h ON r.host = h.host WHERE i = (n + 1) // 2"""

SERVICE_STRING_HANDOVERS_SQL = f"""WITH found AS ({ALL_PATTERN_MATCHES_SQL}), {_STAMPS},
s AS (SELECT DISTINCT found.match, st.file_path, st.byte_offset, st.host, st.event_ms
      FROM found JOIN stamps st ON found.file_path = st.file_path AND found.byte_offset = st.byte_offset WHERE st.event_ms IS NOT NULL),
p AS (SELECT *, lag(host) OVER w AS from_host, event_ms - lag(event_ms) OVER w AS gap
      FROM s WINDOW w AS (PARTITION BY match ORDER BY event_ms, file_path, byte_offset)),
h AS (SELECT f.service AS from_service, t.service AS to_service, match, gap,
             row_number() OVER (PARTITION BY f.service, t.service ORDER BY gap) AS i, count(*) OVER (PARTITION BY f.service, t.service) AS n
      FROM p JOIN log_hosts f ON p.from_host = f.host JOIN log_hosts t ON p.host = t.host WHERE from_host <> p.host)
SELECT from_service, to_service, count(*) AS handovers, count(DISTINCT match) AS strings,
       max(CASE WHEN i = (n + 1) // 2 THEN gap END) / 1000 AS median_gap_s FROM h GROUP BY from_service, to_service"""

SERVICE_ERROR_LEAD_TIMES_SQL = f"""WITH {_STAMPS},
e AS (SELECT h.service, s.event_ms // 60000 AS minute, count(*) AS n
      FROM stamps s JOIN log_hosts h ON s.host = h.host WHERE s.event_ms IS NOT NULL AND {IS_ERROR} GROUP BY ALL),
span AS (SELECT min(minute) AS low, max(minute) AS high FROM e),
grid AS MATERIALIZED (SELECT service, minute, coalesce(n, 0) AS n
         FROM (SELECT DISTINCT service FROM e) CROSS JOIN (SELECT unnest(range(low, high + 1)) AS minute FROM span) LEFT JOIN e USING (service, minute)),
pairs AS (SELECT a.service, b.service AS later_service, CAST(lag_minutes AS INTEGER) AS lag_minutes
          FROM (SELECT DISTINCT service FROM e) a, (SELECT DISTINCT service FROM e) b, range(31) t(lag_minutes) WHERE a.service <> b.service),
lagged AS MATERIALIZED (SELECT service, n, unnest(range(31)) AS k, minute + unnest(range(31)) AS minute FROM grid),
c AS (SELECT x.service, y.service AS later_service, CAST(x.k AS INTEGER) AS lag_minutes,
             CASE WHEN min(x.n) < max(x.n) AND min(y.n) < max(y.n) THEN corr(x.n, y.n) END AS correlation
      FROM lagged x JOIN grid y ON y.minute = x.minute AND y.service <> x.service GROUP BY ALL)
SELECT pairs.*, c.correlation FROM pairs LEFT JOIN c USING (service, later_service, lag_minutes)"""
