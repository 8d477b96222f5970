"""A table of many ordered series, partitioned to bound the number of rows per task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lead, lit, product, row_number

from sparksignal.operators.blocks import (
    INTERNAL_COLUMNS,
    POSITION,
    Aggregates,
    BlockedSeries,
    WindowColumns,
    last_known,
)
from sparksignal.operators.keyed import Lookup, get_latest_records
from sparksignal.runtime import get_shuffle_partition_count

# Session config key for the maximum rows of one series per task. The default is derived from the input size.
BLOCK_ROWS_SETTING = "spark.sparksignal.blockRows"
# Blocks cost extra shuffles, so a series is split only if it exceeds the input rows per core, clamped to these bounds.
_LOWEST_LIMIT, _HIGHEST_LIMIT = 50_000, 1_000_000
_BLOCKS_PER_LIMIT = 4
# The session's shuffle partition count is used as long as the rows per task stay within these bounds.
_FEWEST_TASK_ROWS = 500_000
_MOST_TASK_ROWS = 20_000_000


@dataclass(frozen=True)
class Series:
    """Rows grouped into series by ``keys`` and sorted within each by ``order``.

    Series that fit in one task (``whole``) are shuffled once by key and then use plain Spark windows. Longer
    ones (``split``) are processed in blocks with the same results; see :mod:`sparksignal.operators.blocks`.
    Operators take and return a ``Series``, so chained operators share one shuffle; :meth:`rows` ends the chain.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame
    split: BlockedSeries | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        version: str | None = None,
    ) -> Series:
        """Partition ``df`` into series, after one pass that counts rows per key to detect skewed keys.

        ``keys`` and ``order`` must uniquely identify a row unless ``version`` names a column. In that case, rows are
        deduplicated by keeping the highest version, and the column is dropped. The input is read more than once, so
        materialize it first if it is expensive to compute.
        """
        keys, order = tuple(keys), tuple(order)
        if not keys or not order:
            raise ValueError(
                "Series need a key and an order column; give a single series a constant key."
            )
        counts_df = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
        total_rows, max_series_rows = (
            value or 0
            for value in counts_df.agg(F.sum("_rows"), F.max("_rows")).first()
        )
        split_threshold, block_rows, n_partitions = _compute_partition_sizing(
            df.sparkSession, total_rows
        )

        split = None
        if max_series_rows > split_threshold:
            skewed_keys = Lookup(
                counts_df.where(col("_rows") > split_threshold).select(*keys), keys
            )
            skewed_df = skewed_keys.join(df, "left_semi")
            df = skewed_keys.join(df, "left_anti")
            if version:
                skewed_df = get_latest_records(
                    skewed_df, [*keys, *order], version
                ).drop(version)
            split = BlockedSeries.cut(skewed_df, keys, order, block_rows, n_partitions)

        whole_df = df.repartition(n_partitions, *keys)
        return cls(
            keys,
            order,
            (
                _keep_latest_versions(whole_df, keys, order, version)
                if version
                else whole_df
            ),
            split,
        )

    @classmethod
    def bounded(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Series:
        """Wrap series that are known to fit in one task, such as those with one row per calendar month."""
        return cls(tuple(keys), tuple(order), df)

    @property
    def columns(self) -> list[str]:
        """Names of all columns."""
        return self.whole.columns

    def rows(self, *columns: str | Column) -> DataFrame:
        """Return a DataFrame of the keys, sort columns and ``columns``, or of all columns if none are given."""
        selected_cols = [*self.keys, *self.order, *columns] if columns else self.columns
        df = self.whole.select(*selected_cols)
        return (
            df.unionByName(self.split.own_rows().select(*selected_cols))
            if self.split
            else df
        )

    def map(self, step: Callable[[DataFrame], DataFrame]) -> Series:
        """Apply a row-wise transformation, which must preserve all rows and pass through unknown columns."""
        return replace(
            self, whole=step(self.whole), split=self.split and self.split.map(step)
        )

    def with_columns(self, columns: Mapping[str, Column]) -> Series:
        """Add or replace columns that depend only on the current row."""
        return self.map(lambda df: df.withColumns(dict(columns)))

    def drop(self, *names: str) -> Series:
        """Drop the named columns."""
        return self.map(lambda df: df.drop(*names))

    def keep(self, *names: str) -> Series:
        """Select only the keys, the sort columns and the named columns."""
        selected_cols = {*self.keys, *self.order, *names, *INTERNAL_COLUMNS}
        return self.map(
            lambda df: df.select(
                *[name for name in df.columns if name in selected_cols]
            )
        )

    def where(self, condition: Column) -> Series:
        """Filter rows by ``condition``. Subsequent windows include only the remaining rows."""
        return self.regroup(self.keys, step=lambda df: df.where(condition))

    def regroup(
        self,
        keys: Sequence[str],
        order: Sequence[str] | None = None,
        step: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Series:
        """Regroup by finer-grained keys after applying ``step``, which may filter rows or copy them to several groups.

        ``keys`` must include the current keys, and ``order`` must preserve the row order within each new series.
        """
        keys = tuple(keys)
        order = tuple(order or self.order)
        if not set(keys) >= set(self.keys):
            raise ValueError(f"The keys {keys} don't refine {self.keys}.")
        return Series(
            keys,
            order,
            step(self.whole),
            self.split and self.split.regroup(step, keys, order),
        )

    def skip(self, count: int) -> Series:
        """Drop the first ``count`` rows of each series."""
        numbered_df = self.whole.withColumn(POSITION, row_number().over(self._window))
        whole_df = numbered_df.where(col(POSITION) > count).drop(POSITION)
        return replace(
            self, whole=whole_df, split=self.split and self.split.skip(count)
        )

    def numbered(self, position_col: str, length_col: str | None = None) -> Series:
        """Add each row's 0-based position and, if ``length_col`` is given, the row count of its series."""
        series = (
            self.accumulate(overall={length_col: (F.sum, lit(1))})
            if length_col
            else self
        )
        whole_df = series.whole.withColumn(
            position_col, row_number().over(self._window).cast("long") - 1
        )
        position_alias = {position_col: col(POSITION)}
        split = series.split and series.split.with_positions().map(
            lambda df: df.withColumns(position_alias)
        )
        return replace(self, whole=whole_df, split=split)

    def accumulate(
        self,
        running: Aggregates | None = None,
        overall: Aggregates | None = None,
        backward: bool = False,
    ) -> Series:
        """Add cumulative aggregates (``running``) and aggregates over the entire series (``overall``).

        Both map a column name to ``(aggregate, input)``, where the aggregate is ``F.sum``, ``F.product``,
        ``F.min`` or ``F.max``. With ``backward``, running aggregates start from the end of the series.
        """
        running, overall = running or {}, overall or {}
        window = Window.partitionBy(*self.keys).orderBy(
            *map(desc if backward else asc, self.order)
        )
        columns = {}
        for aggregates, frame_end in (
            (running, Window.currentRow),
            (overall, Window.unboundedFollowing),
        ):
            for name, (aggregate, value) in aggregates.items():
                columns[name] = aggregate(value).over(
                    window.rowsBetween(Window.unboundedPreceding, frame_end)
                )
        split = self.split and self.split.accumulate(running, overall, backward)
        return replace(self, whole=self.whole.withColumns(columns), split=split)

    def compound(self, growth: Column, product_col: str, peak_col: str) -> Series:
        """Add the cumulative product of non-null ``growth`` as ``product_col`` and its running maximum as ``peak_col``."""
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        whole_df = self.whole.withColumn(
            product_col, product(growth).over(running_window)
        ).withColumn(peak_col, F.max(product_col).over(running_window))
        return replace(
            self,
            whole=whole_df,
            split=self.split and self.split.compound(growth, product_col, peak_col),
        )

    def forward_fill(self, columns: Mapping[str, Column]) -> Series:
        """Add the latest non-null value of each expression, with unbounded lookback."""
        return self.accumulate(
            {name: (last_known, value) for name, value in columns.items()}
        )

    def over(
        self, build_columns: WindowColumns, before: int = 0, after: int = 0
    ) -> Series:
        """Add window expressions that read at most ``before`` preceding rows and ``after`` following rows."""
        split = self.split and self.split.over(build_columns, before, after)
        return replace(
            self, whole=self.whole.withColumns(build_columns(self._window)), split=split
        )

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)


def _compute_partition_sizing(
    spark: SparkSession, total_rows: int
) -> tuple[int, int, int]:
    """Return the maximum unsplit series length, the rows per block and the partition count for ``total_rows``."""
    cores = spark.sparkContext.defaultParallelism
    n_partitions = max(
        cores,
        min(total_rows // _FEWEST_TASK_ROWS, get_shuffle_partition_count(spark)),
        total_rows // _MOST_TASK_ROWS,
    )
    if configured_block_rows := spark.conf.get(BLOCK_ROWS_SETTING, None):
        return int(configured_block_rows), int(configured_block_rows), n_partitions
    split_threshold = min(max(total_rows // cores, _LOWEST_LIMIT), _HIGHEST_LIMIT)
    return split_threshold, split_threshold // _BLOCKS_PER_LIMIT, n_partitions


def _keep_latest_versions(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], version: str
) -> DataFrame:
    """Deduplicate rows, keeping the highest version. Uses ``lead`` so that downstream windows can reuse the sort."""
    window = Window.partitionBy(*keys).orderBy(*order, version)
    is_superseded = lead(lit(True), default=False).over(window)
    for name in order:
        is_superseded &= lead(name).over(window).eqNullSafe(col(name))
    return (
        df.withColumn("_superseded", is_superseded)
        .where(~col("_superseded"))
        .drop("_superseded", version)
    )
