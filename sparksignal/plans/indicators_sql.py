"""DuckDB reference SQL for the indicator queries. Follows the indicator definitions and is not tuned for speed."""

FEATURES = "rsi, macd, macd_signal, bb_position, volatility, skewness, kurtosis, volume_vwap, price_momentum"
BY_SYMBOL = "PARTITION BY symbol ORDER BY ts"

CURRENT_BARS = """
SELECT * FROM bars WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY bar_id DESC) = 1"""

PRICES = f"""
SELECT symbol, ts, if(isfinite(open), open, NULL) AS open, if(isfinite(high), high, NULL) AS high,
       if(isfinite(low), low, NULL) AS low, if(isfinite(close) AND close > 0, close, NULL) AS close,
       if(isfinite(volume), volume, NULL) AS volume
FROM ({CURRENT_BARS})"""


def _with_moments(source_sql: str, column: str, window: str = BY_SYMBOL) -> str:
    """Add the rolling mean and central moments (``<column>_m1`` to ``_m4``) and a constant-window flag.

    All are null unless the 20-row window holds 20 non-null values.
    """
    moment_exprs = ", ".join(
        f"list_avg(list_transform({column}_list, lambda x: pow(x - {column}_m1, {power}))) AS {column}_m{power}"
        for power in (2, 3, 4)
    )
    return f"""
    SELECT * EXCLUDE ({column}_list), list_min({column}_list) = list_max({column}_list) AS {column}_flat, {moment_exprs}
    FROM (SELECT *, list_avg({column}_list) AS {column}_m1
          FROM (SELECT *, if(count({column}) OVER w = 20, list({column}) OVER w, NULL) AS {column}_list
                FROM ({source_sql}) WINDOW w AS ({window} ROWS 19 PRECEDING)))"""


def with_returns(source_sql: str, window: str = BY_SYMBOL) -> str:
    """Add ``filled`` (the forward-filled close), ``returns`` and ``log_returns``."""
    return f"""
    SELECT *, filled / lag(filled) OVER ({window}) - 1 AS returns, ln(close / lag(close) OVER ({window})) AS log_returns
    FROM (SELECT *, last_value(close IGNORE NULLS) OVER ({window} ROWS UNBOUNDED PRECEDING) AS filled
          FROM ({source_sql}))"""


def with_volatility(source_sql: str, window: str = BY_SYMBOL) -> str:
    """Add ``returns``, ``log_returns`` and ``volatility``."""
    moments_sql = _with_moments(with_returns(source_sql, window), "returns", window)
    return f"SELECT *, sqrt(returns_m2 * 20 / 19) AS volatility FROM ({moments_sql})"


def with_bands(source_sql: str) -> str:
    """Add ``norm_price`` and the Bollinger band columns."""
    return f"""
    SELECT *, if(close_flat, NULL, (close - close_m1) / sd) AS norm_price,
           if(close_flat, close, close_m1 - 2 * sd) AS lower_band,
           if(close_flat, close, close_m1 + 2 * sd) AS upper_band,
           if(close_flat, NULL, (close - lower_band) / (upper_band - lower_band)) AS bb_position
    FROM (SELECT *, sqrt(close_m2 * 20 / 19) AS sd FROM ({_with_moments(source_sql, "close")}))"""


def _with_ewm(source_sql: str, column: str, spans: dict[str, int]) -> str:
    """Add exponentially weighted moving averages over the last 1,000 bars; older weights would be below 1e-33."""
    ewm_exprs = ", ".join(
        f"""list_sum(list_transform(past, lambda x, j: x * pow(1 - 2 / {span + 1}, j)))
            / list_sum(list_transform(past, lambda x, j: if(x IS NULL, NULL, pow(1 - 2 / {span + 1}, j)))) AS {alias}"""
        for alias, span in spans.items()
    )
    return f"""
    SELECT * EXCLUDE (past), {ewm_exprs}
    FROM (SELECT *, list_reverse(list({column}) OVER ({BY_SYMBOL} ROWS 999 PRECEDING)) AS past FROM ({source_sql}))"""


def _with_macd(source_sql: str) -> str:
    macd_sql = f"SELECT *, fast - slow AS macd FROM ({_with_ewm(source_sql, 'close', {'fast': 12, 'slow': 26})})"
    return _with_ewm(macd_sql, "macd", {"macd_signal": 9})


def _with_bounded_features(source_sql: str) -> str:
    """Add all features except MACD to a query that already includes returns."""
    moments_sql = with_bands(_with_moments(source_sql, "returns"))
    return f"""
    SELECT *,
           if(count(*) OVER w = 14, 100 * sum(greatest(change, 0)) OVER w / nullif(sum(abs(change)) OVER w, 0), NULL)
               AS rsi,
           sqrt(returns_m2 * 20 / 19) AS volatility,
           if(returns_flat, 0, sqrt(20 * 19) / 18 * returns_m3 / pow(returns_m2, 1.5)) AS skewness,
           if(returns_flat, -3, (21 * (returns_m4 / pow(returns_m2, 2) - 3) + 6) * 19 / (18 * 17)) AS kurtosis,
           volume * close_m1 AS volume_vwap,
           filled / lag(filled, 5) OVER ({BY_SYMBOL}) - 1 AS price_momentum
    FROM (SELECT *, coalesce(close - lag(close) OVER ({BY_SYMBOL}), 0) AS change FROM ({moments_sql}))
    WINDOW w AS ({BY_SYMBOL} ROWS 13 PRECEDING)"""


RETURNS = with_returns(PRICES)
_BOUNDED_FEATURES = _with_bounded_features(RETURNS)

BAR_RETURNS = f"SELECT symbol, ts, close, returns, log_returns, volatility FROM ({with_volatility(PRICES)})"
ROLLING_ZSCORE = f"SELECT symbol, ts, norm_price FROM ({with_bands(PRICES)})"
BOLLINGER_BANDS = f"SELECT symbol, ts, lower_band, upper_band, bb_position FROM ({with_bands(PRICES)})"
ROLLING_MOMENTS = f"SELECT symbol, ts, skewness, kurtosis FROM ({_BOUNDED_FEATURES})"
RSI = f"SELECT symbol, ts, rsi FROM ({_BOUNDED_FEATURES})"
MOMENTUM_AND_VOLUME = (
    f"SELECT symbol, ts, price_momentum, volume_vwap FROM ({_BOUNDED_FEATURES})"
)
EWM_MEANS = f"SELECT symbol, ts, ewm_12, ewm_26 FROM ({_with_ewm(PRICES, 'close', {'ewm_12': 12, 'ewm_26': 26})})"
MACD = f"SELECT symbol, ts, macd, macd_signal FROM ({_with_macd(PRICES)})"
FINANCIAL_FEATURES = (
    f"SELECT symbol, ts, {FEATURES} FROM ({_with_macd(_BOUNDED_FEATURES)})"
)


def _windowed_ewm(column: str, span: int) -> str:
    weight = f"pow(1 - 2 / {span + 1}, 60 - step)"
    return f"sum({column} * {weight}) OVER w / sum(if({column} IS NULL, NULL, {weight})) OVER w"


POINT_IN_TIME_FEATURES = f"""
WITH shifted AS MATERIALIZED (
    SELECT * EXCLUDE (ts), lead(ts) OVER ({BY_SYMBOL}) AS traded,
           list(close) OVER ({BY_SYMBOL} ROWS 59 PRECEDING) AS closes
    FROM ({_BOUNDED_FEATURES})),
steps AS (
    SELECT symbol, traded, unnest(closes) AS x, unnest(range(60)) AS step
    FROM shifted WHERE len(closes) = 60 AND traded IS NOT NULL),
lines AS (
    SELECT *, {_windowed_ewm("x", 12)} - {_windowed_ewm("x", 26)} AS macd
    FROM steps WINDOW w AS (PARTITION BY symbol, traded ORDER BY step)),
restarted AS (
    SELECT symbol, traded, step, macd, {_windowed_ewm("macd", 9)} AS macd_signal
    FROM lines WINDOW w AS (PARTITION BY symbol, traded ORDER BY step))
SELECT symbol, traded AS ts, {FEATURES} FROM shifted JOIN restarted USING (symbol, traded) WHERE step = 59"""

TRAILING_WINDOWS = f"""
SELECT symbol, ts, min(ts) OVER w AS window_start, list(close) OVER w AS closes, list(volume) OVER w AS volumes
FROM ({PRICES}) WINDOW w AS ({BY_SYMBOL} ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 60"""

NEXT_DIRECTION_LABELS = f"""
SELECT *, if(next_close > close, 1, 0) AS label, close IS NOT NULL AND next_close IS NOT NULL AS label_known
FROM (SELECT symbol, ts, close, lead(close) OVER ({BY_SYMBOL}) AS next_close FROM ({PRICES}))"""

_LABELLED_BARS = f"""
SELECT *, if(forward_sum > 1e-12, 1, 0) AS label, forward_sum IS NOT NULL AS label_known
FROM (SELECT *, lead(ts, 20) OVER ({BY_SYMBOL}) AS label_end,
             if(count(returns) OVER w = 20 AND row_number() OVER ({BY_SYMBOL}) > 19, sum(returns) OVER w, NULL)
                 AS forward_sum
      FROM ({RETURNS}) WINDOW w AS ({BY_SYMBOL} ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING))"""

MARKET_STATE_LABELS = f"""
SELECT symbol, ts, close, forward_sum, label, label_known, label_end, if(label = 1, 'Bullish', 'Bearish') AS state
FROM ({_LABELLED_BARS})"""

_COMPLETE_BARS = f"SELECT * FROM ({_LABELLED_BARS}) WHERE close IS NOT NULL AND volume IS NOT NULL AND returns IS NOT NULL"

MARKET_STATE_TRAINING_SET = f"""
SELECT symbol, ts, [{FEATURES}] AS features, label, label_known, label_end
FROM ({_with_macd(_with_bounded_features(_COMPLETE_BARS))}) WHERE list_count(features) = 9"""
