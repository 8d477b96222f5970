"""Trading signals from the live feed.

A signal is written as soon as its bar arrives, and rewritten if a late bar or a correction changes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from sparksignal.functions.trading import TradingRules
from sparksignal.models.logistic import load_linear_scorer
from sparksignal.operators.bars import BAR_KEY
from sparksignal.operators.indicators import FEATURES, LOOKBACK, simple_returns
from sparksignal.operators.rolling import add_lags
from sparksignal.operators.series import Series
from sparksignal.operators.strategy import Scorer, backtest
from sparksignal.runtime import materialize
from sparksignal.sources.results import MergeTable
from sparksignal.sources.tables import read_input
from sparksignal.streaming.carry import (
    StreamState,
    MicroBatch,
    make_unchanged_rows_filter,
)
from sparksignal.streaming.feed import (
    FILES_PER_BATCH,
    to_latest_bar_series,
    grace_period_cutoff,
    read_feed,
    run,
    filter_on_time_bars,
)

SIGNALS_SCHEMA = (
    "symbol string, ts timestamp_ntz, p_up double, position int, net_return double"
)


def stream_signals(
    spark: SparkSession,
    feed: str,
    weights: str,
    output: str,
    cost: float = TradingRules.cost,
    period: str = "day",
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update the ``signals`` table with a saved linear scorer's probability, position and net return."""
    scorer = load_linear_scorer(read_input(spark, weights, "model_weights"), FEATURES)
    bar_stream = read_feed(spark, feed, "bars", files_per_batch)
    return trade_stream(
        bar_stream, scorer, output, TradingRules(cost=cost), period, follow
    )


def trade_stream(
    bar_stream: DataFrame,
    scorer: Scorer,
    output: str,
    rules: TradingRules = TradingRules(),
    period: str = "day",
    follow: bool = False,
) -> DataFrame:
    """Generate signals like :func:`stream_signals`, for any bar stream and any scorer.

    A symbol's state holds its unfinalized bars, the preceding bar (whose position determines the next transaction
    cost) and that bar's lookback window. Only symbols with new rows are recomputed. Rows that arrive behind the
    watermark go to ``late_rows``.
    """
    table = MergeTable(
        bar_stream.sparkSession, f"{output}/signals", SIGNALS_SCHEMA, "ts", period
    )

    def process_batch(step: MicroBatch) -> DataFrame:
        changes = step.changes()
        prices = simple_returns(to_latest_bar_series(changes.join(step.rows)))
        prices = materialize(
            add_lags(prices, "ts", {"needed_until": -(LOOKBACK + 1)}).rows()
        )
        ledger = backtest(Series.of(prices, ["symbol"], ["ts"]), scorer, rules).rows()
        affected_partitions = table.partitions_of(prices.where("ts >= changed_from"))
        updates = changes.join(ledger).where("ts >= changed_from")
        table.upsert(
            updates,
            BAR_KEY,
            name=step.name,
            partitions=affected_partitions,
            unchanged=make_unchanged_rows_filter(changes),
        )
        state_df = prices.where(
            col("needed_until").isNull() | (col("needed_until") >= step.settled_before)
        )
        state_df = state_df.withColumn(
            "last_close", when(col("ts") < step.settled_before, col("last_close"))
        )
        return state_df.select(*step.carried.columns).union(
            changes.join(step.carried, "left_anti")
        )

    state = StreamState(
        filter_on_time_bars(bar_stream, "close", "volume"),
        output,
        {"clock": grace_period_cutoff()},
        {"last_close": "double"},
    )
    run(state.writer(process_batch), output, follow)
    return table.read()
