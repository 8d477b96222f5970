"""DuckDB reference SQL for the price feed queries."""

from sparksignal.plans.indicators_sql import (
    CURRENT_BARS,
    FINANCIAL_FEATURES,
    PRICES,
    with_bands,
    with_volatility,
)

VALUE_COLUMNS = ("open", "high", "low", "close", "volume")
IN_STUDY_PERIOD = "ts BETWEEN TIMESTAMP '2023-03-01' AND TIMESTAMP '2024-11-29'"
_IN_MARKET_HOURS = "isodow(ts) <= 5 AND hour(ts) BETWEEN 9 AND 15"

# Split the ``line`` column into unquoted, trimmed CSV fields.
CELLS = """list_transform(regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1),
                          lambda cell: trim(regexp_replace(trim(cell, ' '), '^"(.*)"$', '\\1'), ' '))"""


def parse_number(field_expr: str) -> str:
    """Return SQL that parses a CSV field as a finite decimal number, yielding NULL if it is invalid."""
    is_decimal = f"regexp_full_match({field_expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"if({is_decimal} AND isfinite(try_cast({field_expr} AS DOUBLE)), try_cast({field_expr} AS DOUBLE), NULL)"


FILE_BARS = f"""
WITH split AS MATERIALIZED (
    SELECT file_name, line_no, {CELLS} AS cells
    FROM bar_file_lines WHERE regexp_full_match(file_name, '.+_data[.]csv')),
typed AS (
    SELECT file_name[:-10] AS symbol, body.line_no, body.cells[list_position(head.cells, 'timestamp')] AS stamp,
           {", ".join(parse_number(f"body.cells[list_position(head.cells, '{name}')]") + f" AS {name}" for name in VALUE_COLUMNS)}
    FROM split body JOIN split head USING (file_name) WHERE head.line_no = 1 AND body.line_no > 1)
SELECT symbol, line_no, try_strptime(stamp, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS ts,
       open, high, low, if(close > 0, close, NULL) AS close, volume
FROM typed WHERE stamp IN (strftime(ts, '%Y-%m-%d %H:%M:%S'), strftime(ts, '%Y-%m-%d'))"""

_STUDY_PERIOD_BARS = with_volatility(
    f"SELECT * FROM ({PRICES}) WHERE {IN_STUDY_PERIOD}"
)

PREPARED_BARS = f"""
SELECT symbol, ts, close, volume, returns, log_returns, volatility, norm_price
FROM ({with_bands(f"SELECT * FROM ({_STUDY_PERIOD_BARS}) WHERE {_IN_MARKET_HOURS}")})"""

BAR_FAULT_COUNTS = f"""
SELECT symbol, count(*) AS n_rows, count(*) - count(DISTINCT bar_id) AS n_repeats,
       count(DISTINCT bar_id) FILTER (ts IS NULL) AS n_no_ts,
       count(DISTINCT bar_id) FILTER (ts IS NOT NULL) - count(DISTINCT ts) AS n_superseded,
       count(DISTINCT bar_id) FILTER ({" OR ".join(f"isfinite({name}) IS NOT TRUE" for name in VALUE_COLUMNS)})
           AS n_incomplete,
       count(DISTINCT bar_id) FILTER ({" OR ".join(f"isfinite({name}) AND {name} <= 0" for name in VALUE_COLUMNS[:4])})
           AS n_nonpositive,
       count(DISTINCT bar_id) FILTER (isfinite(high) AND isfinite(low) AND high < low) AS n_high_below_low,
       count(DISTINCT bar_id) FILTER (isfinite(volume) AND volume < 0) AS n_negative_volume
FROM bars GROUP BY symbol"""

STORED_BARS = f"SELECT symbol, ts, bar_id, open, high, low, close, volume, received_at FROM ({CURRENT_BARS})"

BACKFILLED_BARS = f"""
SELECT symbol, ts, {", ".join(f"if(origin = 'feed', fed.{name}, filed.{name}) AS {name}" for name in VALUE_COLUMNS)}, origin
FROM (SELECT symbol, ts, fed, filed,
             CASE WHEN bar_id IS NULL THEN 'inserted'
                  WHEN line_no IS NULL OR isfinite(fed.close) AND fed.close > 0 THEN 'feed'
                  ELSE 'repaired' END AS origin
      FROM ({CURRENT_BARS}) fed
      FULL JOIN (SELECT * FROM ({FILE_BARS}) WHERE close IS NOT NULL
                 QUALIFY line_no = max(line_no) OVER (PARTITION BY symbol, ts)) filed USING (symbol, ts))"""

REFRESHED_FEATURES = f"""
SELECT features.*, coalesce(ts >= earliest, false) AS refreshed
FROM ({FINANCIAL_FEATURES}) features
LEFT JOIN (SELECT symbol, min(ts) AS earliest FROM bars WHERE received_at >= TIMESTAMP '2024-12-01' GROUP BY symbol)
USING (symbol)"""

_REQUESTED_BARS = f"SELECT * FROM load_requests JOIN ({PRICES}) USING (symbol) WHERE ts BETWEEN start_ts AND end_ts"

REQUESTED_HISTORIES = f"""
SELECT request_id, ts, symbol, close, returns, log_returns, volatility
FROM ({with_volatility(_REQUESTED_BARS, "PARTITION BY request_id ORDER BY ts")})"""

MARKET_HOURS_BARS = f"SELECT symbol, ts, open, high, low, close, volume FROM ({CURRENT_BARS}) WHERE {_IN_MARKET_HOURS}"

DAILY_BARS = f"""
SELECT symbol, ts::DATE AS day, count(*) AS n_bars, first(open ORDER BY ts) FILTER (open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low, last(close ORDER BY ts) AS close, sum(volume) AS volume
FROM ({PRICES}) WHERE close IS NOT NULL GROUP BY ALL"""

_ACTION_FACTORS = f"""
prices AS MATERIALIZED ({PRICES}),
notices AS (
    SELECT * FROM corporate_actions WHERE ex_date IS NOT NULL
    QUALIFY action_id = max(action_id) OVER (PARTITION BY symbol, ex_date, kind)),
priced AS (
    SELECT *, (SELECT arg_max(close, ts) FROM prices p WHERE p.symbol = n.symbol AND ts::DATE < ex_date) AS price
    FROM notices n WHERE isfinite(amount) AND amount > 0),
factors AS (
    SELECT *, CASE WHEN kind = 'split' THEN 1 / amount
                   WHEN kind = 'dividend' AND amount < price THEN 1 - amount / price END AS own
    FROM priced)"""

ADJUSTED_CLOSES = f"""
WITH {_ACTION_FACTORS}
SELECT p.symbol, ts, close, coalesce(product(own), 1) AS factor, close * factor AS adjusted_close
FROM prices p LEFT JOIN factors f ON p.symbol = f.symbol AND ex_date > ts::DATE GROUP BY p.symbol, ts, close"""

MARKET_ANOMALIES = f"""
WITH {_ACTION_FACTORS},
scored AS (
    SELECT *, if(lag(volatility) OVER w >= 1e-7, returns / lag(volatility) OVER w, NULL) AS score,
           lead(close) OVER w AS next_close, lag(close IGNORE NULLS) OVER w AS old_close,
           lag(if(close IS NULL, NULL, ts::DATE) IGNORE NULLS) OVER w AS old_day
    FROM ({with_volatility(PRICES)}) WINDOW w AS (PARTITION BY symbol ORDER BY ts))
SELECT symbol, ts, returns, score,
       CASE WHEN EXISTS (FROM factors f WHERE f.symbol = s.symbol AND own IS NOT NULL
                                          AND ex_date > old_day AND ex_date <= ts::DATE) THEN 'corporate_action'
            WHEN next_close IS NULL THEN 'unconfirmed'
            WHEN abs(next_close - old_close) + 1e-9 < abs(next_close - close) THEN 'spike' ELSE 'jump' END AS kind
FROM scored s WHERE abs(score) > 4"""

SURVIVORSHIP_GAP = f"""
WITH months AS (
    SELECT symbol, date_trunc('month', ts)::DATE AS month, arg_max(close, ts) / arg_min(close, ts) - 1 AS change
    FROM ({PRICES}) WHERE close IS NOT NULL GROUP BY ALL)
SELECT month, count(*) AS n_symbols, count(*) FILTER (survives) AS n_survivors, avg(change) AS mean_return,
       avg(change) FILTER (survives) AS survivor_return, survivor_return - mean_return AS gap
FROM (SELECT *, symbol IN (SELECT symbol FROM months WHERE month = (SELECT max(month) FROM months)) AS survives
      FROM months)
GROUP BY month"""
