"""Detection and classification of abnormal price moves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lead

from sparksignal.operators.bars import BAR_KEY, interleave_corporate_actions
from sparksignal.operators.indicators import rolling_volatility
from sparksignal.operators.rolling import relative_change

# Volatility below this indicates a trading halt and cannot be used to score a move.
_MIN_VOLATILITY = 1e-7
# Absolute tolerance for treating two price distances as equal.
_THRESHOLD_TOLERANCE = 1e-9


def detect_market_anomalies(
    feed: DataFrame, actions: DataFrame, threshold: float = 4
) -> DataFrame:
    """Return bars whose absolute ``score`` (return divided by volatility as of the previous bar) exceeds ``threshold``.

    ``kind`` is ``corporate_action`` if a split or dividend went ex since the last priced bar. Otherwise it is
    ``unconfirmed`` if there is no next close, ``spike`` if the next close is nearer to the previous close than to the
    current one, and ``jump`` in all other cases.
    """

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        lag_cols = {
            f"previous_{name}": lag(name).over(window)
            for name in ("volatility", "last_close", "priced_at")
        }
        return lag_cols | {"next_close": lead("close").over(window)}

    event_times = {
        "priced_at": expr("nvl2(close, ts, null)"),
        "acted_at": expr("nvl2(own_factor, ts, null)"),
    }
    events = interleave_corporate_actions(feed, actions).forward_fill(event_times)
    bars = events.regroup(["symbol"], ["ts"], lambda df: df.where("is_bar"))
    bars = rolling_volatility(relative_change(bars, "last_close", 1, "returns")).over(
        build_lag_lead_columns, 1, 1
    )
    score_sql = f"if(previous_volatility >= {_MIN_VOLATILITY}D, returns / previous_volatility, null) as score"
    kind_sql = f"""case when acted_at > previous_priced_at then 'corporate_action'
                    when next_close is null then 'unconfirmed'
                    when abs(next_close - close) - abs(next_close - previous_last_close) > {_THRESHOLD_TOLERANCE}D then 'spike'
                    else 'jump' end as kind"""
    return (
        bars.rows()
        .selectExpr(*BAR_KEY, "returns", score_sql, kind_sql)
        .where(F.abs("score") > threshold)
    )
