"""DuckDB reference SQL for the monthly queries."""

from sparksignal.plans.bars_sql import CELLS, parse_number
from sparksignal.plans.splits_sql import with_expanding_folds, numbered

_FEATURES = (*(f"lag{lag}" for lag in range(1, 13)), "season_lag", "sin12", "cos12")

_PARSED_LINES = f"""
SELECT file_name, {parse_number("cells[2]")} AS value,
       if(regexp_full_match(cells[1], '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?'), try_cast(cells[1] AS DATE), NULL) AS day
FROM (SELECT file_name, {CELLS} AS cells FROM monthly_file_lines)"""

_ALL_MONTHS = f"""
WITH kept AS MATERIALIZED (SELECT * FROM ({_PARSED_LINES}) WHERE day IS NOT NULL AND value IS NOT NULL),
months AS (
    SELECT file_name, min(day) AS first_day, count(*) > count(DISTINCT day) AS rejected,
           unnest(generate_series(date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH))::DATE AS month
    FROM kept GROUP BY file_name)
SELECT months.file_name, month, value, rejected
FROM months LEFT JOIN kept ON months.file_name = kept.file_name AND month = day WHERE month >= first_day"""

MONTH_GRID = f"SELECT file_name, month, value FROM ({_ALL_MONTHS}) WHERE NOT rejected"

FILE_AUDIT = f"""
SELECT file_name, count(*) AS n_lines, count(*) - count(day) AS n_bad_date, count(day) - count(kept) AS n_bad_value,
       count(kept) AS n_kept, count(*) FILTER (day(kept) > 1) AS n_off_grid,
       count(kept) - count(DISTINCT kept) AS n_repeated, coalesce(max(missing), 0) AS n_missing_months,
       CASE WHEN n_kept = 0 THEN 'empty' WHEN n_repeated > 0 THEN 'rejected' ELSE 'ok' END AS status
FROM (SELECT *, if(value IS NULL, NULL, day) AS kept FROM ({_PARSED_LINES}))
LEFT JOIN (SELECT file_name, count(*) - count(value) AS missing FROM ({_ALL_MONTHS}) GROUP BY ALL) USING (file_name)
GROUP BY file_name"""

HEAD_AND_TAIL = f"""
SELECT file_name, month, row_no, value, row_no < 5 AS in_head, row_no >= n - 36 AS in_tail
FROM ({numbered(MONTH_GRID, "file_name", "month")}) WHERE in_head OR in_tail"""

SUPERVISED_TABLE = f"""
SELECT file_name, month, value AS y, {", ".join(f"lag(value, {lag}) OVER w AS lag{lag}" for lag in range(1, 13))},
       lag(value, 12) OVER w AS season_lag, sin(2 * pi() * month(month) / 12) AS sin12,
       cos(2 * pi() * month(month) / 12) AS cos12, lead(value) OVER w AS y_next, if(y_next > value, 1, 0) AS up
FROM ({MONTH_GRID}) WINDOW w AS (PARTITION BY file_name ORDER BY month)
QUALIFY count(value) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 FOLLOWING) = 14"""

_FOLDS = with_expanding_folds(SUPERVISED_TABLE, "file_name", "month")

SCALED_FOLDS = f"""
WITH folds AS MATERIALIZED (SELECT *, [{", ".join(_FEATURES)}] AS features FROM ({_FOLDS})),
fitted AS (
    SELECT file_name, fold, [{", ".join(f"avg({feature})" for feature in _FEATURES)}] AS means,
           [{", ".join(f"stddev_pop({feature})" for feature in _FEATURES)}] AS spreads
    FROM folds WHERE role = 'train' GROUP BY ALL)
SELECT file_name, fold, month, role,
       list_transform(features, lambda x, i: (x - means[i]) / if(spreads[i] < 1e-9, 1, spreads[i])) AS scaled
FROM folds JOIN fitted USING (file_name, fold)"""

SEASONAL_NAIVE_BASELINE = f"""
SELECT file_name, count(*) AS n_test, count(*) FILTER (up = 1) AS n_up,
       count(*) FILTER ((lag11 > lag12) = (up = 1)) AS n_correct, n_correct / n_test AS accuracy
FROM ({_FOLDS}) WHERE role = 'test' GROUP BY file_name"""
