"""Command-line interface. Options are generated from each job's function signature, so the two stay in sync."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from pkgutil import resolve_name
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from sparksignal.jobs import (
    direction,
    features,
    ingest,
    market_state,
    shapes,
    stores,
    text,
    trading,
)
from sparksignal.runtime import create_spark_session, scratch_scope, shared_folder
from sparksignal.sources.results import Results
from sparksignal.streaming import accuracy, macd, quality, signals, stops, vendor_files


def store_query(spark: SparkSession, name: str, folder: str, output: str) -> DataFrame:
    """Run a built-in query, e.g. forecasts.model_leaderboard, on a folder of tables and write it under its name."""
    query = resolve_name(f"sparksignal.plans.{name}")
    return Results(spark, output).store(query.__name__, query(spark, folder))


JOBS = {
    "query": store_query,
    "load-bar-files": ingest.load_bar_files,
    "load-monthly-files": ingest.load_monthly_files,
    "validate-bars": ingest.validate_bars,
    "prepare-bars": ingest.prepare_bars,
    "upsert-bars": stores.upsert_bars,
    "backfill-bars": stores.backfill_bars,
    "refresh-features": features.refresh_features,
    "label-states": market_state.label_states,
    "market-state": market_state.validate_pooled,
    "market-state-per-symbol": market_state.validate_per_symbol,
    "market-state-by-calendar": market_state.validate_on_calendar,
    "train": market_state.train,
    "score": market_state.score,
    "retrain-quarterly": market_state.retrain_quarterly,
    "next-step": direction.next_step,
    "monthly-updown": direction.monthly_updown,
    "next-period-outlook": direction.next_period_outlook,
    "classify-text": text.classify_text,
    "finetune-language-model": text.finetune_language_model,
    "shapes-by-features": shapes.classify_by_features,
    "shapes-by-network": shapes.classify_by_network,
    "discover-patterns": shapes.discover_patterns,
    "backtest": trading.backtest_linear,
    "backtest-forest": trading.backtest_forest,
    "backtest-requests": trading.backtest_requests,
    "backtest-portfolios": trading.backtest_portfolios,
    "publish-evaluation": trading.publish_evaluation,
    "stream-signals": signals.stream_signals,
    "stream-macd": macd.stream_macd,
    "stream-bar-files": vendor_files.stream_bar_files,
    "stream-feed-quality": quality.stream_feed_quality,
    "stream-live-accuracy": accuracy.stream_live_accuracy,
    "stream-drawdown-stops": stops.stream_drawdown_stops,
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "sparksignal", description="Run a job and show the first rows of its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argparse_options(parameter)
            )
    return parser


def _argparse_options(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    options = {
        "type": arg_type,
        "nargs": "+" if get_origin(parameter.annotation) is Sequence else None,
    }
    if parameter.default is parameter.empty:
        return options | {"required": True}
    return options | {"default": parameter.default, "help": "default: %(default)s"}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    spark = create_spark_session(f"sparksignal {name}")
    shared_folder(spark)
    with scratch_scope(spark):
        JOBS[name](spark, **options).show()
