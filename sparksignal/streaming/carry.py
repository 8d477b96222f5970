"""Ordered stream processing, with state persisted as a table between micro-batches.

Spark's per-key state sends all of a key's rows to one task, and one hot symbol can be a third of the feed. Instead,
each micro-batch is unioned with the previous one's state rows and passed through the batch operators, which spread
a hot symbol over many tasks. This also makes streaming results equal to batch results by construction.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from sparksignal.functions.clock import timestamp_literal
from sparksignal.operators.keyed import Lookup
from sparksignal.runtime import scratch_scope
from sparksignal.sources.results import CheckpointStore, MergeTable


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's new rows (``arrivals``) and the state rows from the previous one (``carried``).

    ``open_from`` is the previous watermark and ``settled_before`` the new one; this batch finalizes the times between.
    ``before`` and ``after`` hold the value of every watermark and gauge before and after this batch.
    """

    name: str
    carried: DataFrame
    arrivals: DataFrame
    open_from: Column
    settled_before: Column
    before: Mapping[str, datetime]
    after: Mapping[str, datetime]

    @property
    def rows(self) -> DataFrame:
        """The union of the state rows and the new rows."""
        return self.carried.union(self.arrivals)

    def changes(self) -> Lookup:
        """Return a lookup of the symbols with new rows, with each one's earliest new timestamp as ``changed_from``."""
        return Lookup(
            self.arrivals.groupBy("symbol").agg(F.min("ts").alias("changed_from")),
            ["symbol"],
        )


def make_unchanged_rows_filter(changes: Lookup) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for rows unaffected by :meth:`MicroBatch.changes`: earlier rows and those of other symbols."""
    return (
        lambda df: changes.join(df, "left")
        .where("(ts >= changed_from) is not true")
        .drop("changed_from")
    )


class StreamState:
    """Table-backed state for a stream, stored under ``output``.

    Each expression in ``watermarks`` gives, for a row of one input, the event time before which that input will send
    no more rows. The minimum watermark finalizes rows, and new rows whose ``time`` column is behind it go to the
    ``late_rows`` table. The maximum of each of the ``gauges`` is also tracked, but does not affect the watermark.
    ``extra_columns`` maps additional state columns to their types; these columns are NULL in new rows.
    """

    def __init__(
        self,
        stream: DataFrame,
        output: str,
        watermarks: Mapping[str, Column],
        extra_columns: Mapping[str, str] | None = None,
        gauges: Mapping[str, Column] | None = None,
        time: str = "ts",
    ):
        self._spark = stream.sparkSession
        self._time = time
        self._clocks = list(watermarks)
        self._readings = {**watermarks, **(gauges or {})}
        self._stream = stream.withColumns(
            {
                name: lit(None).cast(dtype)
                for name, dtype in (extra_columns or {}).items()
            }
        )
        self._saved = CheckpointStore(self._spark, f"{output}/carry", keep=2)
        self._late = MergeTable(
            self._spark,
            f"{output}/late_rows",
            _with_batch_id(stream, 0).schema,
            "batch",
            None,
        )
        self._known: dict[str | None, dict[str, datetime]] = {
            None: dict.fromkeys(self._readings, datetime.min)
        }

    def writer(
        self, process_batch: Callable[[MicroBatch], DataFrame]
    ) -> DataStreamWriter:
        """Return a writer that calls ``process_batch`` on each micro-batch and saves the returned rows as state.

        State is saved after ``process_batch`` has written its results. An interrupted batch is retried under the
        same name, so writes in ``process_batch`` must be idempotent per batch name.
        """

        @scratch_scope(self._spark)
        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id < self._saved.last()[0]:
                return
            state_df, before = self._load()
            is_late = col(self._time) < self._settled(before)
            late_count, *max_times = batch_df.agg(
                count_if(is_late), *map(F.max, self._readings.values())
            ).first()
            if late_count:
                self._late.append(
                    _with_batch_id(batch_df.where(is_late), batch_id),
                    f"batch{batch_id}",
                    [str(batch_id)],
                )
            after = {
                name: max(before[name], max_time or datetime.min)
                for name, max_time in zip(before, max_times)
            }
            watermark_bounds = self._settled(before), self._settled(after)
            step = MicroBatch(
                f"batch{batch_id}",
                state_df,
                batch_df.where(~is_late),
                *watermark_bounds,
                before,
                after,
            )
            self._save(batch_id, process_batch(step), after)

        return self._stream.writeStream.foreachBatch(run_batch)

    def closing_step(self) -> MicroBatch:
        """Return a micro-batch that finalizes all state rows as if the input had ended. Saved state is unchanged."""
        state_df, progress = self._load()
        watermark_bounds = self._settled(progress), timestamp_literal(datetime.max)
        return MicroBatch(
            "closing",
            state_df,
            state_df.limit(0),
            *watermark_bounds,
            progress,
            progress,
        )

    def _settled(self, progress: Mapping[str, datetime]) -> Column:
        return timestamp_literal(min(progress[name] for name in self._clocks))

    def _load(self) -> tuple[DataFrame, dict[str, datetime]]:
        _, location = self._saved.last()
        if location not in self._known:
            progress = (
                self._spark.read.parquet(location)
                .agg(*map(F.max, self._readings))
                .first()
            )
            self._known = {
                location: dict(
                    zip(self._readings, map(datetime.fromisoformat, progress))
                )
            }
        state_df = self._spark.read.schema(self._stream.schema).parquet(
            *filter(None, [location])
        )
        return state_df.where(col(self._time).isNotNull()), self._known[location]

    def _save(
        self, batch_id: int, state_df: DataFrame, progress: dict[str, datetime]
    ) -> None:
        """Save the state. Watermarks and gauges get their own row, with a NULL time, so they survive an empty state."""
        progress_df = self._spark.sql("select 1").select(
            *(lit(str(ts)).alias(name) for name, ts in progress.items())
        )
        self._saved.save(
            batch_id + 1,
            state_df.select(*self._stream.columns).unionByName(
                progress_df, allowMissingColumns=True
            ),
        )
        self._known = {self._saved.last()[1]: progress}


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch", lit(batch_id).cast("long"))
