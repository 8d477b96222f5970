"""DuckDB reference SQL for the forecast and strategy queries."""

from sparksignal.plans.indicators_sql import BY_SYMBOL, MARKET_STATE_LABELS, PRICES

_STRATEGY_KEY = "model, symbol"
_SWEEP_KEY = "model, symbol, threshold_pct, cost_bps"
POSITION = "CASE WHEN p_up > 0.6 THEN 1 WHEN p_up < 0.4 THEN -1 ELSE 0 END"
DRAWDOWN_BREACH = "drawdown < -0.02 - 1e-9"


def with_net_returns(
    source_sql: str, keys: str, cost: str = "0.001", size: str = "1"
) -> str:
    """Add ``cost`` and ``net_return`` to a query with ``position`` and ``returns`` columns."""
    return f"""
    SELECT *, if(position != lag(position) OVER (PARTITION BY {keys} ORDER BY ts), {cost}, 0)::DOUBLE AS cost,
           position * {size} * coalesce(returns, 0) - cost AS net_return
    FROM ({source_sql})"""


def _with_drawdown(source_sql: str, keys: str = _STRATEGY_KEY) -> str:
    window = f"(PARTITION BY {keys} ORDER BY ts)"
    return f"""
    SELECT *, max(equity) OVER {window} AS peak, (equity - peak) / nullif(peak, 0) AS drawdown
    FROM (SELECT *, product(1 + net_return) OVER {window} AS equity FROM ({source_sql}))"""


def build_performance_query(ledger_sql: str, keys: str) -> str:
    """Build a query that computes trading metrics from a ledger, grouped by ``keys``."""
    cleaned_sql = f"""
    SELECT {keys}, ts, if(abs(net_return) <= 1e-12, 0, net_return) AS net_return,
           abs(position - lag(position) OVER (PARTITION BY {keys} ORDER BY ts)) AS traded
    FROM ({ledger_sql})"""
    return f"""
    SELECT {keys}, count(*) AS n_bars,
           if(stddev_pop(net_return) < 1e-12, NULL, sqrt(252) * (avg(net_return) - 0.02 / 252) / stddev_pop(net_return))
               AS sharpe_ratio,
           min(drawdown) AS max_drawdown, count(*) FILTER (net_return > 0) / n_bars AS win_rate,
           coalesce(sum(greatest(net_return, 0)) / -sum(net_return) FILTER (net_return < 0), 'inf'::DOUBLE)
               AS profit_factor,
           coalesce(sum(traded), 0) / n_bars AS turnover
    FROM ({_with_drawdown(cleaned_sql, keys)}) GROUP BY {keys}"""


_CURRENT_SCORES = """
SELECT * REPLACE (if(p_up BETWEEN 0 AND 1, p_up, NULL) AS p_up) FROM model_scores
QUALIFY row_number() OVER (PARTITION BY model, symbol, ts ORDER BY score_id DESC) = 1"""

_OUTCOMES = f"""
SELECT model, symbol, ts, fold, p_up, close / previous - 1 AS returns, if(close > previous, 1, 0) AS label,
       if(p_up >= 0.5, 1, 0) AS prediction, label = prediction AS correct, scored_at
FROM ({_CURRENT_SCORES})
JOIN (SELECT *, lag(close) OVER ({BY_SYMBOL}) AS previous FROM ({PRICES}) WHERE close IS NOT NULL) USING (symbol, ts)
WHERE p_up IS NOT NULL AND previous IS NOT NULL"""

SCORE_OUTCOMES = f"SELECT * EXCLUDE (scored_at) FROM ({_OUTCOMES})"

PUBLISHED_ACCURACY = f"""
SELECT model, symbol, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_up, count(*) FILTER (correct) AS n_correct,
       n_correct / n_rows AS accuracy, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({_OUTCOMES}) GROUP BY model, symbol"""

CONFUSION_MATRIX = f"""
SELECT model, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction, unnest(cells) AS n
FROM (SELECT model, [{", ".join(f"count(*) FILTER (2 * label + prediction = {cell})" for cell in range(4))}] AS cells
      FROM ({_OUTCOMES}) GROUP BY model)"""

CLASSIFICATION_REPORT = f"""
WITH classes AS MATERIALIZED (
    SELECT model, class, count(*) FILTER (label = class) AS n, count(*) FILTER (correct AND label = class) AS hits,
           coalesce(hits / nullif(count(*) FILTER (prediction = class), 0), 0) AS p,
           coalesce(hits / nullif(n, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({_OUTCOMES})) GROUP BY model, class)
SELECT model, if(class = 1, 'Up', 'Down') AS entry, p AS precision, r AS recall, f AS f1, n AS support FROM classes
UNION ALL SELECT model, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes GROUP BY model
UNION ALL SELECT model, 'weighted avg', wavg(p, n), wavg(r, n), wavg(f, n), sum(n)::BIGINT FROM classes GROUP BY model
UNION ALL SELECT model, 'accuracy', NULL, NULL, sum(hits) / sum(n), sum(n)::BIGINT FROM classes GROUP BY model"""


def _build_auc_query(keys: str) -> str:
    """Build a query that computes ROC AUC per group using the rank-sum formula."""
    return f"""
    SELECT {keys}, count(*) FILTER (label = 1) AS n_up, count(*) FILTER (label = 0) AS n_down,
           (sum(place * label) - n_up * (n_up + 1) / 2) / nullif(n_up * n_down, 0) AS auc, avg(correct::INT) AS accuracy
    FROM (SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS place
          FROM ({_OUTCOMES}) WINDOW w AS (PARTITION BY {keys} ORDER BY p_up))
    GROUP BY {keys}"""


ROC_AUC = f"SELECT model, n_up, n_down, auc FROM ({_build_auc_query('model')})"

CV_SUMMARY = f"""
SELECT model, symbol, count(*) AS n_folds, avg(accuracy) AS mean_accuracy, stddev_pop(accuracy) AS std_accuracy,
       count(auc) AS n_auc_folds, avg(auc) AS mean_auc
FROM ({_build_auc_query("model, symbol, fold")}) WHERE fold IS NOT NULL GROUP BY model, symbol"""

LOOK_AHEAD_AUDIT = f"""
SELECT model, count(*) FILTER (NOT late) AS n_timely, count(*) FILTER (late) AS n_late,
       avg(correct::INT) FILTER (NOT late) AS accuracy_timely, avg(correct::INT) FILTER (late) AS accuracy_late,
       count(DISTINCT symbol) FILTER (late) AS n_late_symbols
FROM (SELECT *, scored_at >= ts AS late FROM ({_OUTCOMES})) GROUP BY model"""

POSITION_SIZES = f"""
SELECT model, symbol, ts, 2 * abs(p_up - 0.5) AS size, {POSITION} AS position, coalesce(position * size, 0) AS exposure
FROM ({_CURRENT_SCORES})"""

_POSITIONS = f"SELECT model, symbol, ts, p_up, returns, {POSITION} AS position FROM ({_OUTCOMES})"

TRADE_LEDGER = with_net_returns(_POSITIONS, _STRATEGY_KEY)
EQUITY_DRAWDOWN = f"SELECT model, symbol, ts, equity, peak, drawdown FROM ({_with_drawdown(TRADE_LEDGER)})"
TRADING_PERFORMANCE = build_performance_query(TRADE_LEDGER, _STRATEGY_KEY)

PORTFOLIO_BACKTEST = f"""
WITH opens AS (
    SELECT symbol, ts, if(open > 0, open / lag(close) OVER ({BY_SYMBOL}) - 1, 0) AS gap
    FROM ({PRICES}) WHERE close IS NOT NULL),
fills AS (
    SELECT *, coalesce((position - lag(position) OVER (PARTITION BY {_STRATEGY_KEY} ORDER BY ts)) * gap, 0) AS slippage
    FROM ({TRADE_LEDGER}) JOIN opens USING (symbol, ts)),
holdings AS (
    SELECT model, symbol, ts::DATE AS day, product(1 + net_return - slippage) - 1 AS filled,
           product(1 + net_return) - 1 AS ideal
    FROM fills GROUP BY ALL),
days AS (
    SELECT model, day, count(*) AS n_symbols, avg(filled) AS daily_return, avg(ideal) - avg(filled) AS slippage_cost,
           product(1 + avg(filled)) OVER (PARTITION BY model ORDER BY day) AS equity
    FROM holdings GROUP BY model, day)
SELECT *, equity / nullif(max(equity) OVER (PARTITION BY model ORDER BY day), 0) - 1 AS drawdown FROM days"""

_GATED_POSITIONS = f"""
SELECT model, symbol, ts, returns,
       coalesce(ts > min(ts) FILTER ({DRAWDOWN_BREACH}) OVER (PARTITION BY model, symbol), false) AS stopped,
       if(stopped, 0, 2 * abs(p_up - 0.5)) AS size, if(stopped, 0, position) AS position
FROM ({_with_drawdown(with_net_returns(_POSITIONS, _STRATEGY_KEY, size="2 * abs(p_up - 0.5)"))})"""

RISK_GATED_LEDGER = f"""
SELECT model, symbol, ts, stopped, size, position, net_return, drawdown
FROM ({_with_drawdown(with_net_returns(_GATED_POSITIONS, _STRATEGY_KEY, size="size"))})"""

STOP_LOSS_TRADES = f"""
WITH runs AS (
    SELECT *, count(*) FILTER (cost > 0) OVER (PARTITION BY model, symbol ORDER BY ts) AS run FROM ({TRADE_LEDGER})),
curves AS (
    SELECT *, product(1 + position * returns) OVER (PARTITION BY model, symbol, run ORDER BY ts) - 1 AS earned
    FROM runs WHERE position != 0),
stops AS (SELECT *, min(ts) FILTER (earned < -0.02 - 1e-9) OVER (PARTITION BY model, symbol, run) AS stop FROM curves)
SELECT model, symbol, min(ts) AS entry_ts, position, coalesce(stop, max(ts)) AS exit_ts,
       count(*) FILTER (ts <= coalesce(stop, ts)) AS n_bars, stop IS NOT NULL AS stopped,
       arg_max(earned, ts) FILTER (ts <= coalesce(stop, ts)) AS trade_return, arg_max(earned, ts) AS unstopped_return
FROM stops GROUP BY model, symbol, run, position, stop"""

_SWEPT_POSITIONS = f"""
SELECT *, CASE WHEN p_up > above THEN 1 WHEN p_up < below THEN -1 ELSE 0 END AS position,
       unnest([0, 5, 10, 20]) AS cost_bps
FROM (SELECT *, unnest([55, 60, 70]) AS threshold_pct,
             unnest([0.55, 0.6, 0.7]) AS above, unnest([0.45, 0.4, 0.3]) AS below
      FROM ({_OUTCOMES}))"""

COST_THRESHOLD_SWEEP = f"""
SELECT * EXCLUDE (n_bars)
FROM ({build_performance_query(with_net_returns(_SWEPT_POSITIONS, _SWEEP_KEY, cost="cost_bps / 10000"), _SWEEP_KEY)})"""

MODEL_LEADERBOARD = f"""
SELECT *, row_number() OVER (ORDER BY median_sharpe DESC NULLS LAST, model)::INT AS rank
FROM (SELECT model, avg(correct::INT) AS accuracy FROM ({_OUTCOMES}) GROUP BY model)
JOIN (SELECT model, count(*) AS n_symbols, median(sharpe_ratio) AS median_sharpe, min(max_drawdown) AS worst_drawdown,
             avg(turnover) AS mean_turnover
      FROM ({TRADING_PERFORMANCE}) GROUP BY model) USING (model)"""

PERFORMANCE_BY_MARKET_STATE = f"""
SELECT model, if(label_known, state, 'Unknown') AS state, count(*) AS n_bars, count(*) FILTER (position = 1) AS n_long,
       count(*) FILTER (position = -1) AS n_short, avg(net_return) AS mean_net_return,
       count(*) FILTER (net_return > 1e-12) / count(*) AS win_rate
FROM ({TRADE_LEDGER}) JOIN ({MARKET_STATE_LABELS}) USING (symbol, ts) GROUP BY 1, 2"""
