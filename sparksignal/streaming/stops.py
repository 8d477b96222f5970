"""Emit one alert per model and symbol when the drawdown from trading its forecasts first breaches the limit.

Alerts can't be retracted, so a forecast stays in state until its bar's time has passed and no newer one can replace
it. State also keeps each strategy's last traded forecast, which holds its account state. The watermark is the latest
``scored_at``.

Once the input is exhausted, pending forecasts are traded too. Their alerts are stored separately and the state is
left unchanged, so a later run with more input still produces the same alerts as a single run would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    max_by,
    min_by,
    product,
    struct,
    when,
)

from sparksignal.functions.trading import RiskLimits, TradingRules
from sparksignal.operators.bars import BAR_KEY
from sparksignal.operators.forecasts import (
    STRATEGY_KEY,
    get_latest_scores,
    realised_returns,
)
from sparksignal.operators.series import Series
from sparksignal.operators.strategy import drawdown, trade_ledger
from sparksignal.runtime import checkpoint, materialize
from sparksignal.sources.results import MergeTable, Results
from sparksignal.sources.tables import read_input
from sparksignal.streaming.carry import StreamState, MicroBatch
from sparksignal.streaming.feed import FILES_PER_BATCH, read_feed, run

ALERTS_SCHEMA = "model string, symbol string, ts timestamp_ntz, n_bars bigint, equity double, peak double, drawdown double"
_ACCOUNT_STATE_TYPES = {
    "n_bars": "bigint",
    "equity": "double",
    "peak": "double",
    "alerted": "boolean",
}


def stream_drawdown_stops(
    spark: SparkSession,
    forecasts: str,
    bars: str,
    output: str,
    max_drawdown: float = RiskLimits.max_drawdown,
    cost: float = TradingRules.cost,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Track each strategy's equity against a static table of bars, and return at most one stop alert per strategy.

    Alerts are appended to ``alerts`` as the watermark passes them; those finalized only by the end of the input are
    stored in ``closing_alerts``. Forecasts that arrive behind the watermark go to ``late_rows``.
    """
    table = MergeTable(spark, f"{output}/alerts", ALERTS_SCHEMA, "ts", "year")
    score_stream = (
        read_feed(spark, forecasts, "model_scores", files_per_batch)
        .where("scored_at < ts")
        .drop("fold")
    )
    # Sort by time within each file, so a micro-batch reads only the row groups in its time range.
    returns = materialize(
        realised_returns(read_input(spark, bars, "bars")).sortWithinPartitions("ts")
    )

    def trade_due_forecasts(step: MicroBatch) -> tuple[DataFrame, DataFrame]:
        """Trade the forecasts this micro-batch finalizes, and return the new alerts and the updated state."""
        pending = step.rows.where("equity is null")
        accounts = step.rows.where("equity is not null")
        is_due = (col("ts") >= step.open_from) & (col("ts") < step.settled_before)
        due_scores = (
            get_latest_scores(pending.where(is_due))
            .where("p_up is not null")
            .join(returns.where(is_due), list(BAR_KEY))
        )
        series = Series.of(
            materialize(due_scores.unionByName(accounts, allowMissingColumns=True)),
            STRATEGY_KEY,
            ["ts"],
        )
        accounts = checkpoint(
            _update_accounts(
                series, TradingRules(cost=cost), RiskLimits(max_drawdown=max_drawdown)
            )
        )
        alerts = accounts.where("breach is not null").select(*STRATEGY_KEY, "breach.*")
        return alerts, pending.where(~is_due).unionByName(
            accounts, allowMissingColumns=True
        )

    def process_batch(step: MicroBatch) -> DataFrame:
        alerts, state_df = trade_due_forecasts(step)
        table.append(alerts, step.name)
        return state_df

    state = StreamState(
        score_stream, output, {"clock": col("scored_at")}, _ACCOUNT_STATE_TYPES
    )
    run(state.writer(process_batch), output, follow)
    closing_alerts, _ = trade_due_forecasts(state.closing_step())
    return table.read().union(
        Results(spark, output).store("closing_alerts", closing_alerts)
    )


def _update_accounts(
    series: Series, rules: TradingRules, limits: RiskLimits
) -> DataFrame:
    """Resume trading from each series' account state, if any. Return the updated account and any first ``breach``."""
    equity_curve = (
        trade_ledger(series, rules)
        .accumulate(
            {
                "n_bars": (F.sum, expr("coalesce(n_bars, 1)")),
                "equity": (product, expr("coalesce(equity, 1 + net_return)")),
            }
        )
        .accumulate({"peak": (F.max, greatest("peak", "equity"))})
        .rows("p_up", *_ACCOUNT_STATE_TYPES, drawdown().alias("drawdown"))
    )
    breached_at = when(limits.breached(col("drawdown")), col("ts"))
    first_breach = min_by(
        struct("ts", "n_bars", "equity", "peak", "drawdown"), breached_at
    )
    return equity_curve.groupBy(*series.keys).agg(
        *[
            max_by(name, "ts").alias(name)
            for name in ("ts", "p_up", "n_bars", "equity", "peak")
        ],
        (count_if("alerted") + count(breached_at) > 0).alias("alerted"),
        when(count_if("alerted") == 0, first_breach).alias("breach"),
    )
