"""Reference SQL (DuckDB dialect) for the time-aware queries, used by the tests as an oracle."""

from __future__ import annotations

from logtally.plans.reports_sql import (
    COUNTED,
    COUNTED_TIMED,
    IS_ERROR,
    PARSED_LINES_CTE,
    _bucket,
    _slot,
)

_SLOT5 = _slot("time_ms", 5, 0)
_SLOT300 = _slot("time_ms", 300, 0)

# Counted timed lines with the file's date (null when unlisted or undated).
_DATED = f"""{PARSED_LINES_CTE},
dated AS (
    SELECT t.file_path, t.byte_offset, t.host, t.level, t.message, t.time_ms, f.log_date
    FROM timed t LEFT JOIN log_files f ON t.file_path = f.file_path
    WHERE {COUNTED_TIMED.replace('message', 't.message').replace('n_tokens', 't.n_tokens').replace('time_ms', 't.time_ms')}
)"""

DATED_INTERVAL_LEVEL_COUNTS_SQL = f"""WITH {_DATED},
g AS (SELECT log_date, {_SLOT5} AS slot, level, count(*) AS cnt FROM dated GROUP BY ALL)
SELECT log_date, slot, {_bucket('slot', 5, 0)} AS bucket, level, cnt FROM g"""

LEVEL_FIRST_LAST_SEEN_SQL = f"""WITH {_DATED}
SELECT log_date, level, min(time_ms) AS first_time_ms, max(time_ms) AS last_time_ms, count(*) AS cnt
FROM dated GROUP BY ALL"""

DAILY_HOST_LEVEL_COUNTS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT f.log_date, p.host, p.level, count(*) AS cnt
FROM parsed p LEFT JOIN log_files f ON p.file_path = f.file_path
WHERE p.message IS NOT NULL AND regexp_matches(p.message, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){{5,15}}') AND p.n_tokens >= 3
GROUP BY ALL"""

DAILY_BUCKET_PROFILE_SQL = f"""WITH {_DATED},
d AS (SELECT * FROM dated WHERE log_date IS NOT NULL),
g AS (SELECT {_SLOT300} AS slot, level, count(*) AS total_cnt FROM d GROUP BY ALL)
SELECT slot, {_bucket('slot', 300, 0)} AS bucket, level, total_cnt,
       total_cnt / (SELECT count(DISTINCT log_date) FROM d) AS mean_cnt
FROM g"""

ANOMALOUS_INTERVALS_SQL = f"""WITH {_DATED},
d AS (SELECT * FROM dated WHERE log_date IS NOT NULL),
n AS (SELECT count(DISTINCT log_date) AS dates FROM d),
c AS (SELECT log_date, {_SLOT300} AS slot, count(*) AS cnt FROM d WHERE {IS_ERROR} GROUP BY ALL),
s AS (SELECT slot, sum(cnt) / any_value(n.dates) AS mean_cnt,
             sqrt(greatest(sum(cnt * cnt) / any_value(n.dates) - pow(sum(cnt) / any_value(n.dates), 2), 0.0)) AS std_cnt
      FROM c, n GROUP BY slot)
SELECT c.log_date, c.slot, {_bucket('c.slot', 300, 0)} AS bucket, c.cnt, s.mean_cnt, s.std_cnt
FROM c JOIN s USING (slot) WHERE c.cnt >= 5 AND c.cnt > s.mean_cnt + 3 * s.std_cnt"""

SLIDING_WINDOW_ERROR_COUNTS_SQL = f"""WITH {PARSED_LINES_CTE},
e AS (SELECT {_SLOT5} AS slot FROM timed WHERE {COUNTED_TIMED} AND {IS_ERROR}),
w AS (SELECT slot - k AS w FROM e, range(0, 12) r(k))
SELECT w * 5000 AS window_start_ms, {_bucket('w', 5, 0)} AS window_label, count(*) AS cnt FROM w GROUP BY w"""

ZERO_FILLED_INTERVAL_COUNTS_SQL = f"""WITH {PARSED_LINES_CTE},
c AS (SELECT level, {_SLOT5} AS slot, count(*) AS cnt FROM timed WHERE {COUNTED_TIMED} AND time_ms < 86400000 GROUP BY ALL),
span AS (SELECT level, min(slot) AS lo, max(slot) AS hi FROM c GROUP BY level),
grid AS (SELECT level, s AS slot FROM span, range(lo, hi + 1) r(s))
SELECT g.level, g.slot, {_bucket('g.slot', 5, 0)} AS bucket, coalesce(c.cnt, 0) AS cnt
FROM grid g LEFT JOIN c ON g.level = c.level AND g.slot = c.slot"""

ERROR_BURST_SESSIONS_SQL = f"""WITH {PARSED_LINES_CTE},
e AS (SELECT file_path, byte_offset, time_ms FROM timed WHERE {COUNTED_TIMED} AND {IS_ERROR}),
f AS (SELECT *, CASE WHEN time_ms - lag(time_ms) OVER (PARTITION BY file_path ORDER BY time_ms, byte_offset) <= 30000
                     THEN 0 ELSE 1 END AS new FROM e),
s AS (SELECT *, sum(new) OVER (PARTITION BY file_path ORDER BY time_ms, byte_offset ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT file_path, min(time_ms) AS session_start_ms, max(time_ms) AS session_end_ms, count(*) AS lines
FROM s GROUP BY file_path, sid"""

_BUSY = f"""{PARSED_LINES_CTE},
e AS (SELECT file_path, {_SLOT5} AS slot FROM timed WHERE {COUNTED_TIMED} AND {IS_ERROR}),
b AS (SELECT file_path, slot, count(*) AS n FROM e GROUP BY ALL HAVING count(*) >= 3),
i AS (SELECT *, slot - row_number() OVER (PARTITION BY file_path ORDER BY slot) AS grp FROM b),
runs AS (SELECT file_path, min(slot) AS first_slot, max(slot) AS last_slot, sum(n) AS cnt FROM i GROUP BY file_path, grp)"""

BUSY_INTERVAL_RUNS_SQL = f"""WITH {_BUSY}
SELECT file_path, first_slot, last_slot, {_bucket('first_slot', 5, 0)} AS first_bucket,
       last_slot - first_slot + 1 AS slots, CAST(cnt AS BIGINT) AS cnt
FROM runs"""

CROSS_HOST_INCIDENT_GROUPS_SQL = f"""WITH {_BUSY},
d AS (SELECT r.*, f.log_date, f.host FROM runs r JOIN log_files f ON r.file_path = f.file_path WHERE f.log_date IS NOT NULL),
m AS (SELECT *, max(last_slot) OVER (PARTITION BY log_date ORDER BY first_slot, last_slot, file_path
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM d),
g AS (SELECT *, sum(CASE WHEN first_slot <= prev_max + 1 THEN 0 ELSE 1 END)
                  OVER (PARTITION BY log_date ORDER BY first_slot, last_slot, file_path ROWS UNBOUNDED PRECEDING) AS grp
      FROM m)
SELECT file_path, first_slot, log_date,
       min(first_slot) OVER (PARTITION BY log_date, grp) AS group_first_slot,
       max(last_slot) OVER (PARTITION BY log_date, grp) AS group_last_slot,
       count(*) OVER (PARTITION BY log_date, grp) AS group_runs,
       (SELECT count(DISTINCT g2.host) FROM g g2 WHERE g2.log_date = g.log_date AND g2.grp = g.grp) AS group_hosts
FROM g"""

OUT_OF_ORDER_LINES_SQL = f"""WITH {PARSED_LINES_CTE},
p AS (SELECT file_path, byte_offset, time_ms,
             lag(time_ms) OVER (PARTITION BY file_path ORDER BY byte_offset) AS prev_time_ms
      FROM timed WHERE time_ms IS NOT NULL)
SELECT file_path, byte_offset, time_ms, prev_time_ms, prev_time_ms - time_ms AS lateness_ms
FROM p WHERE prev_time_ms - time_ms BETWEEN 1 AND 3600000"""

_STAMPS = f"""{PARSED_LINES_CTE},
tp AS (SELECT file_path, byte_offset, host, level, time_ms, {COUNTED_TIMED} AS counted,
              CASE WHEN lag(time_ms) OVER (PARTITION BY file_path ORDER BY byte_offset) - time_ms > 43200000
                   THEN 1 ELSE 0 END AS roll
       FROM timed WHERE time_ms BETWEEN 0 AND 86399999),
ds AS (SELECT *, CAST(sum(roll) OVER (PARTITION BY file_path ORDER BY byte_offset ROWS UNBOUNDED PRECEDING) AS INTEGER)
                 AS day_shift FROM tp),
stamps AS (
    SELECT ds.*, (date_diff('day', DATE '1970-01-01', f.log_date) + ds.day_shift) * 86400000
                 + ds.time_ms - CAST(h.utc_offset_seconds AS BIGINT) * 1000 AS event_ms
    FROM ds LEFT JOIN log_files f ON ds.file_path = f.file_path
            LEFT JOIN log_hosts h ON ds.host = h.host
)"""

LINE_TIMESTAMP_RECONSTRUCTION_SQL = f"""WITH {_STAMPS}
SELECT file_path, byte_offset, day_shift, epoch_ms(event_ms) AS event_ts FROM stamps"""

UTC_HOUR_LEVEL_COUNTS_SQL = f"""WITH {_STAMPS}
SELECT epoch_ms((event_ms - (((event_ms % 3600000) + 3600000) % 3600000))) AS utc_hour, level, count(*) AS cnt
FROM stamps WHERE counted AND event_ms IS NOT NULL GROUP BY ALL"""

INGEST_LAG_BY_HOST_SQL = f"""WITH {_STAMPS},
l AS (SELECT d.host, (epoch_us(d.shipped_at) - s.event_ms * 1000) / 1000000.0 AS lag_s
      FROM log_lines d JOIN stamps s ON d.file_path = s.file_path AND d.byte_offset = s.byte_offset
      WHERE d.shipped_at IS NOT NULL AND s.event_ms IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY lag_s) AS rn, count(*) OVER (PARTITION BY host) AS n FROM l)
SELECT host, count(*) AS deliveries,
       max(CASE WHEN rn = CAST(ceil(n / 2.0) AS BIGINT) THEN lag_s END) AS median_lag_s,
       max(lag_s) AS max_lag_s,
       avg(CASE WHEN lag_s > 3600 THEN 1.0 ELSE 0.0 END) AS late_share
FROM r GROUP BY host"""

TOP_ERROR_MESSAGES_PER_HOST_SQL = f"""WITH {PARSED_LINES_CTE},
c AS (SELECT host, message, count(*) AS cnt FROM parsed WHERE {COUNTED} AND {IS_ERROR} GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY cnt DESC, message) AS position FROM c)
SELECT host, position, message, cnt FROM r WHERE position <= 5"""

DAY_OVER_DAY_ERROR_CHANGE_SQL = f"""WITH {PARSED_LINES_CTE},
e AS (SELECT p.host, f.log_date FROM parsed p JOIN log_files f ON p.file_path = f.file_path
      WHERE f.log_date IS NOT NULL AND {COUNTED.replace('message', 'p.message').replace('n_tokens', 'p.n_tokens')}
        AND (p.level IS NOT NULL AND length(p.level) = 5 AND upper(p.level) = 'ERROR')),
daily AS (SELECT host, log_date, count(*) AS cnt FROM e GROUP BY ALL),
span AS (SELECT host, min(log_date) AS lo, max(log_date) AS hi FROM daily GROUP BY host),
grid AS (SELECT host, CAST(d AS DATE) AS log_date FROM span, generate_series(lo, hi, INTERVAL 1 DAY) g(d)),
filled AS (SELECT g.host, g.log_date, coalesce(daily.cnt, 0) AS cnt FROM grid g
           LEFT JOIN daily ON g.host = daily.host AND g.log_date = daily.log_date)
SELECT host, log_date, cnt, lag(cnt) OVER (PARTITION BY host ORDER BY log_date) AS prev_cnt,
       cnt - lag(cnt) OVER (PARTITION BY host ORDER BY log_date) AS change
FROM filled"""

NEW_MESSAGES_BY_DATE_SQL = f"""WITH {PARSED_LINES_CTE},
e AS (SELECT p.message, f.log_date FROM parsed p JOIN log_files f ON p.file_path = f.file_path
      WHERE f.log_date IS NOT NULL AND {COUNTED.replace('message', 'p.message').replace('n_tokens', 'p.n_tokens')}),
daily AS (SELECT message, log_date, count(*) AS n FROM e GROUP BY ALL)
SELECT message, min(log_date) AS first_date, arg_min(n, log_date) AS first_date_cnt, CAST(sum(n) AS BIGINT) AS total_cnt
FROM daily GROUP BY message"""

STACK_TRACE_ASSEMBLY_SQL = f"""WITH {PARSED_LINES_CTE},
m AS (SELECT file_path, byte_offset, value, level,
             (starts_with(value, chr(9)) OR starts_with(value, 'Caused by: ')) AS cont,
             NOT (starts_with(value, chr(9)) OR starts_with(value, 'Caused by: ')) AND rtrim(value, ' ') <> '' AS ev
      FROM parsed),
a AS (SELECT *, last_value(CASE WHEN ev THEN byte_offset END IGNORE NULLS)
                  OVER (PARTITION BY file_path ORDER BY byte_offset ROWS UNBOUNDED PRECEDING) AS anchor
      FROM m),
c AS (SELECT file_path, anchor, count(*) AS frames, string_agg(value, chr(10) ORDER BY byte_offset) AS trace
      FROM a WHERE cont AND anchor IS NOT NULL GROUP BY file_path, anchor)
SELECT c.file_path, c.anchor AS byte_offset, m.level, c.frames, c.trace
FROM c JOIN m ON c.file_path = m.file_path AND c.anchor = m.byte_offset"""
