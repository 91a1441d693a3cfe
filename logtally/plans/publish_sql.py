"""Reference SQL (DuckDB dialect) for the published reports, used by the tests as an oracle."""

from __future__ import annotations

from logtally.plans.reports_sql import COUNTED_TIMED, PARSED_LINES_CTE, _slot

DAILY_REPORT_PUBLISH_SQL = f"""WITH {PARSED_LINES_CTE},
f AS (SELECT file_path, log_date, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day FROM log_files
      WHERE landed_at IS NOT NULL AND log_date IS NOT NULL),
p AS (SELECT DISTINCT day AS run_date, log_date FROM f),
q AS (SELECT *, lag(run_date) OVER (PARTITION BY log_date ORDER BY run_date) AS last_run FROM p),
l AS (SELECT f.log_date, f.day, {_slot('time_ms', 5, 0)} AS slot, level FROM timed JOIN f ON timed.file_path = f.file_path WHERE {COUNTED_TIMED}),
r AS (SELECT q.run_date, q.log_date, slot, level, count(*) AS cnt, count(*) FILTER (l.day <= q.last_run) AS last_cnt
      FROM q JOIN l ON q.log_date = l.log_date AND l.day <= q.run_date GROUP BY ALL),
s AS (SELECT run_date, log_date, count(*) AS report_rows, sum(cnt) AS counted_lines, count(*) FILTER (cnt <> last_cnt) AS changed_rows
      FROM r GROUP BY ALL)
SELECT q.run_date, q.log_date, (SELECT count(*) FROM f WHERE f.log_date = q.log_date AND f.day <= q.run_date) AS files,
       coalesce(s.report_rows, 0) AS report_rows, CAST(coalesce(s.counted_lines, 0) AS BIGINT) AS counted_lines,
       CAST(lag(coalesce(s.counted_lines, 0)) OVER (PARTITION BY q.log_date ORDER BY q.run_date) AS BIGINT) AS prev_counted_lines,
       coalesce(s.changed_rows, 0) AS changed_rows
FROM q LEFT JOIN s ON q.run_date = s.run_date AND q.log_date = s.log_date"""
