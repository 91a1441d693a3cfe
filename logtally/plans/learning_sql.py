"""Reference SQL (DuckDB dialect) for the learned queries' inputs, used by the tests as an oracle."""

from __future__ import annotations

from logtally.plans.reports_sql import PARSED_LINES_CTE


def _level_is(name: str) -> str:
    return f"(level IS NOT NULL AND length(level) = {len(name)} AND upper(level) = '{name}')"


_COUNTS = ("lines", "errors", "warns", "fatals", "others", "traces")
_FEATURE_ORDER = ("lines", "errors", "warns", "fatals", "traces", "others")


def _near(c: str, k: int) -> str:
    return (
        f"CAST(sum({c}) OVER (PARTITION BY file_path ORDER BY minute_of_day "
        f"RANGE BETWEEN {k} PRECEDING AND {k} FOLLOWING) - {c} AS BIGINT) AS {c}_near{k}"
    )


def _feature_columns() -> str:
    cols = []
    for c in _FEATURE_ORDER:
        cols += [
            _near(c, 2),
            _near(c, 10),
            f"avg({c}) OVER (PARTITION BY file_path) AS {c}_file_mean",
            f"({c} + 1.0) / (avg({c}) OVER (PARTITION BY file_path) + 1.0) AS {c}_ratio",
        ]
    return ",\n       ".join(cols)


# Per file and minute of the day: line counts by level, stack-trace lines carried
# to the minute of the timed line before them, and the neighbourhood and
# whole-file features built on those counts.
MINUTE_FEATURE_TABLE_SQL = f"""WITH {PARSED_LINES_CTE},
marked AS (
    SELECT file_path, byte_offset, level,
           (starts_with(value, chr(9)) OR starts_with(value, 'Caused by: ')) AS cont,
           (time_ms IS NOT NULL AND time_ms < 86400000) AS timed,
           CASE WHEN time_ms IS NOT NULL AND time_ms < 86400000 THEN time_ms END AS own_t
    FROM timed
),
carried AS (
    SELECT *, last_value(own_t IGNORE NULLS)
              OVER (PARTITION BY file_path ORDER BY byte_offset ROWS UNBOUNDED PRECEDING) AS t
    FROM marked
),
per_min AS (
    SELECT file_path, t // 60000 AS minute_of_day, count(*) AS lines,
           count(*) FILTER (WHERE {_level_is('ERROR')}) AS errors,
           count(*) FILTER (WHERE {_level_is('WARN')}) AS warns,
           count(*) FILTER (WHERE {_level_is('FATAL')}) AS fatals,
           count(*) FILTER (WHERE NOT ({_level_is('ERROR')} OR {_level_is('WARN')} OR {_level_is('FATAL')}
                                      OR {_level_is('INFO')} OR {_level_is('DEBUG')})) AS others
    FROM carried WHERE timed GROUP BY ALL
),
traces AS (
    SELECT file_path, t // 60000 AS minute_of_day, count(*) AS traces
    FROM carried WHERE cont AND t IS NOT NULL GROUP BY ALL
),
m AS (
    SELECT p.file_path, p.minute_of_day, p.lines, p.errors, p.warns, p.fatals, p.others,
           CAST(coalesce(tr.traces, 0) AS BIGINT) AS traces
    FROM per_min p LEFT JOIN traces tr USING (file_path, minute_of_day)
)
SELECT file_path, CAST(minute_of_day AS INTEGER) AS minute_of_day, {", ".join(_COUNTS)},
       {_feature_columns()},
       (errors + fatals) / lines AS error_share
FROM m"""
