"""DuckDB SQL reference implementations of the lag-feature and split queries."""

from sparksignal.plans.indicators_sql import BY_SYMBOL, RETURNS


def numbered(source_sql: str, partition_by: str, order_by: str) -> str:
    """Return SQL that adds a 0-based ``row_no`` and the series length ``n`` to each row."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) - 1 AS row_no,
           count(*) OVER (PARTITION BY {partition_by}) AS n
    FROM ({source_sql})"""


def with_expanding_folds(source_sql: str, partition_by: str, order_by: str) -> str:
    """Return SQL that emits each row once per walk-forward ``fold`` it belongs to, with its train/test ``role``."""
    return f"""
    SELECT *, if(row_no < n - (6 - fold) * (n // 6), 'train', 'test') AS role
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM ({numbered(source_sql, partition_by, order_by)}))
    WHERE n >= 6 AND row_no < n - (5 - fold) * (n // 6)"""


_ROLE = "if(row_no < n * 4 // 5, 'train', 'test') AS role"
_BAR_TIMES = "SELECT DISTINCT symbol, ts FROM bars WHERE ts IS NOT NULL"

LAG_FEATURE_TABLE = """
SELECT series_id, idx, value,
       lag(value, 1) OVER w AS lag_1, lag(value, 2) OVER w AS lag_2, lag(value, 3) OVER w AS lag_3,
       value - lag_1 AS rate_of_change, rate_of_change - (lag_1 - lag_2) AS acceleration,
       avg(value) OVER five AS rolling_mean_5, stddev_samp(value) OVER five AS rolling_std_5,
       if(lead(value) OVER w > value, 1, 0) AS target
FROM (SELECT DISTINCT series_id, idx, if(isfinite(value), value, NULL) AS value FROM walk_points)
WINDOW w AS (PARTITION BY series_id ORDER BY idx), five AS (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY value IS NOT NULL AND count(value) OVER five = 5"""

_SPLIT = f"SELECT *, {_ROLE} FROM ({numbered(LAG_FEATURE_TABLE, 'series_id', 'idx')})"

CHRONOLOGICAL_SPLIT = f"SELECT series_id, idx, row_no, role FROM ({_SPLIT})"

SPLIT_CLASS_SUMMARY = f"""
SELECT series_id, coalesce(role, 'all') AS role, count(*) AS n_rows, count(*) FILTER (target = 0) AS n_down,
       count(*) FILTER (target = 1) AS n_up, n_up / n_rows AS up_share, 7 AS n_features
FROM ({_SPLIT}) split GROUP BY series_id, ROLLUP (split.role)"""

_BLOCKS = """
SELECT *, ntile(5) OVER (PARTITION BY series_id ORDER BY idx)::INT AS fold
FROM (SELECT DISTINCT series_id, idx FROM walk_points)"""

BLOCKED_FOLDS = f"SELECT series_id, idx, fold, {_ROLE} FROM ({numbered(_BLOCKS, 'series_id, fold', 'idx')})"

EXPANDING_FOLDS = f"SELECT symbol, ts, fold, role FROM ({with_expanding_folds(_BAR_TIMES, 'symbol', 'ts')})"

CALENDAR_FOLDS = f"""
SELECT symbol, ts, fold,
       CASE WHEN ts >= opens THEN 'test'
            WHEN count(*) FILTER (ts < opens) OVER (PARTITION BY symbol, fold ORDER BY ts DESC) > 20 THEN 'train'
            ELSE 'gap' END AS role
FROM (SELECT *, make_date(2024, 3 * fold - 2, 1) AS opens
      FROM (SELECT *, unnest([1, 2, 3, 4]) AS fold FROM ({_BAR_TIMES})))
WHERE ts < opens + INTERVAL 3 MONTH"""

_MOMENTUM_PREDICTIONS = f"""
SELECT symbol, ts, (filled > lag(filled, 5) OVER w) = (lead(close) OVER w > close) AS correct
FROM ({RETURNS}) WINDOW w AS ({BY_SYMBOL}) QUALIFY correct IS NOT NULL"""

MOMENTUM_BASELINE = f"""
SELECT symbol, count(*) AS n_test, count(*) FILTER (correct) AS n_correct, n_correct / n_test AS accuracy
FROM ({numbered(_MOMENTUM_PREDICTIONS, "symbol", "ts")}) WHERE row_no >= n * 4 // 5 GROUP BY symbol"""
