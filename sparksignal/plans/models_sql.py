"""DuckDB reference SQL for the backtest of the supplied linear model."""

from sparksignal.plans.forecasts_sql import (
    POSITION,
    build_performance_query,
    with_net_returns,
)
from sparksignal.plans.indicators_sql import FEATURES, POINT_IN_TIME_FEATURES, RETURNS

_TENSORS = ", ".join(
    f"(SELECT weights FROM model_weights WHERE tensor_name = 'linear.{param_name}') AS {param_name}"
    for param_name in ("center", "scale", "coef", "bias")
)
_TERMS = " + ".join(
    f"coef[{index}] * ({feature} - center[{index}]) / scale[{index}]"
    for index, feature in enumerate(FEATURES.split(", "), start=1)
)
_POSITIONS = f"""
SELECT symbol, ts, returns, 1 / (1 + exp(-(bias[1] + {_TERMS}))) AS p_up, {POSITION} AS position
FROM (SELECT *, {_TENSORS} FROM ({POINT_IN_TIME_FEATURES})) JOIN ({RETURNS}) USING (symbol, ts)"""

LINEAR_LEDGER = f"SELECT symbol, ts, p_up, position, net_return FROM ({with_net_returns(_POSITIONS, 'symbol')})"
LINEAR_BACKTEST = build_performance_query(LINEAR_LEDGER, "symbol")
