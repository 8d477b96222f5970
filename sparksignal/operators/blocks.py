"""Window functions over series that are too long for one task.

Each series is split into consecutive blocks of bounded size, and windows are partitioned by series and block.
Two mechanisms make the result equivalent to a window over the whole series:

* a running aggregate starts from a *seed* row that summarizes all preceding blocks;
* a bounded frame reads *overlap* rows (the ``margin``) replicated from adjacent blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    last,
    least,
    lit,
    max_by,
    pmod,
    product,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from sparksignal.functions.clock import epoch_micros
from sparksignal.operators.keyed import Lookup
from sparksignal.runtime import materialize

BLOCK = "_block"
POSITION = "_position"
IN_OVERLAP = "_in_margin"
TASK = "_task"
INTERNAL_COLUMNS = (BLOCK, POSITION, IN_OVERLAP, TASK)

# Overlap added beyond the requested size, so that subsequent windows can reuse the same shuffle.
_EXTRA_OVERLAP_ROWS = 256
# An oversized block is split into this many times the sub-blocks it would need if its rows were evenly spaced.
_OVERSPLIT_FACTOR = 4

# Output name -> (associative aggregate function, input expression).
Aggregates = Mapping[str, tuple[Callable[[Column], Column], Column]]
# The ordered window of a series -> new columns by name.
WindowColumns = Callable[[WindowSpec], dict[str, Column]]


def last_known(value: Column) -> Column:
    """Aggregate to the last non-null value."""
    return last(value, ignorenulls=True)


@dataclass(frozen=True)
class BlockedSeries:
    """Long series split into blocks of at most about ``size`` rows, with ``BLOCK`` increasing in sort order.

    Blocks are assigned to partitions (``TASK``) round-robin, which balances load better than hash partitioning.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    size: int
    tasks: int
    cheap_to_reread: bool = True
    has_positions: bool = False
    margin: tuple[int, int] | None = None

    @classmethod
    def cut(
        cls,
        df: DataFrame,
        keys: tuple[str, ...],
        order: tuple[str, ...],
        block_size: int,
        num_partitions: int,
    ) -> BlockedSeries:
        """Split each series into equal-width sort key ranges, re-splitting oversized blocks until all fit."""
        sort_keys = _get_numeric_sort_keys(df, order)
        split_spec = col("_cut")
        bucket = zeroifnull(
            floor(
                (array(*sort_keys.values())[split_spec.axis] - split_spec.low)
                / split_spec.extent
                * split_spec.pieces
            )
        )
        sub_block_cols = {
            BLOCK: concat(BLOCK, array(bucket)),
            TASK: pmod(col(TASK) + bucket, num_partitions).cast("int"),
        }
        initial_cols = {
            BLOCK: array().cast("array<bigint>"),
            TASK: pmod(F.hash(*keys), num_partitions),
        }
        df = materialize(df).withColumns(initial_cols)
        while (
            oversized_blocks := Lookup(
                _find_oversized_blocks(df, keys, sort_keys, block_size), [*keys, BLOCK]
            )
        ).size:
            df = (
                oversized_blocks.join(df, "left")
                .withColumns(sub_block_cols)
                .drop("_cut")
            )
        return cls(df, keys, order, block_size, num_partitions)

    def own_rows(self) -> DataFrame:
        """Return each row once, excluding replicated overlap rows."""
        return (
            self.rows
            if self.margin is None
            else self.rows.where(~col(IN_OVERLAP)).drop(IN_OVERLAP)
        )

    def map(self, step: Callable[[DataFrame], DataFrame]) -> BlockedSeries:
        """Apply a transformation that changes columns but preserves every row."""
        return replace(self, rows=step(self.rows))

    def regroup(
        self,
        step: Callable[[DataFrame], DataFrame],
        keys: tuple[str, ...],
        order: tuple[str, ...],
    ) -> BlockedSeries:
        """Filter rows or re-key them into finer series with ``step``. Blocks stay bounded; positions are dropped."""
        df = step(self.own_rows().drop(POSITION))
        return replace(
            self, rows=df, keys=keys, order=order, has_positions=False, margin=None
        )

    def with_positions(self) -> BlockedSeries:
        """Ensure that ``POSITION`` holds each row's 0-based index within its series."""
        return self if self.has_positions else self.accumulate({}, {})

    def skip(self, num_rows: int) -> BlockedSeries:
        """Drop the first ``num_rows`` rows of each series, keeping positions and overlap valid."""
        shifted_position = col(POSITION) - num_rows
        return self.with_positions().map(
            lambda df: df.withColumn(POSITION, shifted_position).where(
                col(POSITION) >= 0
            )
        )

    def accumulate(
        self, running: Aggregates, overall: Aggregates, backward: bool = False
    ) -> BlockedSeries:
        """Add running and whole-series aggregates. Only one summary row per block is combined across blocks."""
        needs_positions = not (backward or self.has_positions)
        if needs_positions:
            running = {**running, POSITION: (F.sum, lit(1))}
        direction = desc if backward else asc
        df = self._rereadable().withColumns(
            {name: value for name, (_, value) in {**running, **overall}.items()}
        )

        seeded_window = self._from_seed(direction)
        agg_cols = {
            name: agg_func(col(name)).over(seeded_window)
            for name, (agg_func, _) in running.items()
        }
        agg_cols |= {name: first(name).over(seeded_window) for name in overall}
        if needs_positions:
            agg_cols[POSITION] -= 1
        df = self._seeded(
            df, self._seeds(df, running, overall, direction(BLOCK)), agg_cols
        )
        has_positions = needs_positions or self.has_positions
        return replace(
            self,
            rows=df,
            cheap_to_reread=False,
            has_positions=has_positions,
            margin=None,
        )

    def compound(
        self, growth: Column, product_col: str, peak_col: str
    ) -> BlockedSeries:
        """Add a running product and its running maximum, using a single set of seed rows.

        A block's peak is the product of all preceding blocks times its maximum local running product, or times its
        minimum if the preceding product is negative.
        """
        df = self._rereadable().withColumn(product_col, growth)
        block_window = (
            Window.partitionBy(*self._groups)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        products_by_block = df.withColumn(
            product_col, product(product_col).over(block_window)
        ).groupBy(*self._groups)
        summaries_df = products_by_block.agg(
            max_by(product_col, struct(*self.order)).alias(product_col),
            F.min(product_col).alias("_low"),
            F.max(product_col).alias("_high"),
        )
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        seeds_df = summaries_df.withColumn(
            product_col, product(product_col).over(preceding_window)
        )
        block_peak = greatest(
            *(
                coalesce(product_col, lit(1.0)) * col(bound_col)
                for bound_col in ("_low", "_high")
            )
        )
        seeds_df = seeds_df.withColumn(
            peak_col, F.max(block_peak).over(preceding_window)
        ).drop("_low", "_high")

        seeded_window = self._from_seed(asc)
        projections = {product_col: product(product_col).over(seeded_window)}, {
            peak_col: F.max(greatest(peak_col, product_col)).over(seeded_window)
        }
        return replace(
            self,
            rows=self._seeded(df, seeds_df, *projections),
            cheap_to_reread=True,
            margin=None,
        )

    def over(
        self, build_columns: WindowColumns, before: int, after: int
    ) -> BlockedSeries:
        """Add window expressions over ``before`` preceding and ``after`` following rows, consuming that overlap."""
        blocks = self
        if self.margin is None or before > self.margin[0] or after > self.margin[1]:
            extra_overlap = min(_EXTRA_OVERLAP_ROWS, self.size)
            blocks = self.with_positions()._with_margin(
                before + extra_overlap, after + extra_overlap
            )
        df = blocks.rows.withColumns(
            build_columns(Window.partitionBy(*self._groups).orderBy(*self.order))
        )
        return replace(
            blocks,
            rows=df,
            margin=(blocks.margin[0] - before, blocks.margin[1] - after),
        )

    @property
    def _groups(self) -> tuple[str, ...]:
        return BLOCK, *self.keys, TASK

    def _rereadable(self) -> DataFrame:
        return self.own_rows() if self.cheap_to_reread else materialize(self.own_rows())

    def _from_seed(self, direction: Callable[[str], Column]) -> WindowSpec:
        """Return the window spanning from a block's seed row to the current row."""
        window = Window.partitionBy(*self._groups).orderBy(
            desc("_seed"), *map(direction, self.order)
        )
        return window.rowsBetween(Window.unboundedPreceding, 0)

    def _seeded(
        self, df: DataFrame, seeds_df: DataFrame, *projections: dict[str, Column]
    ) -> DataFrame:
        """Prepend each block's seed row, apply the ``projections`` in order, then drop the seed rows."""
        seeded_df = df.withColumn("_seed", lit(False)).unionByName(
            seeds_df.withColumn("_seed", lit(True)), True
        )
        seeded_df = reduce(
            lambda acc, step: acc.withColumns(step),
            projections,
            seeded_df.repartitionById(self.tasks, TASK),
        )
        return seeded_df.where(~col("_seed")).drop("_seed")

    def _with_margin(self, before: int, after: int) -> BlockedSeries:
        """Reassign blocks by row position and replicate each row to every block whose overlap includes it."""
        first_block = f"greatest({POSITION} - {after}, 0) div {self.size}"
        last_block = f"({POSITION} + {before}) div {self.size}"
        df = (
            self.own_rows()
            .withColumn(BLOCK, explode(expr(f"sequence({first_block}, {last_block})")))
            .withColumn(
                TASK, pmod(F.hash(*self.keys) + col(BLOCK), self.tasks).cast("int")
            )
            .withColumn(IN_OVERLAP, expr(f"{BLOCK} != {POSITION} div {self.size}"))
            .repartitionById(self.tasks, TASK)
        )
        return replace(self, rows=df, cheap_to_reread=False, margin=(before, after))

    def _seeds(
        self,
        df: DataFrame,
        running: Aggregates,
        overall: Aggregates,
        block_order: Column,
    ) -> DataFrame:
        """Build one seed row per block, with aggregates over the preceding blocks and over the whole series."""
        sort_key = struct(*self.order) if len(self.order) > 1 else col(self.order[0])

        def aggregate_block(name: str, agg_func: Callable[[Column], Column]) -> Column:
            value = col(name)
            return (
                max_by(value, when(value.isNotNull(), sort_key))
                if agg_func is last_known
                else agg_func(value)
            )

        block_aggs = [
            aggregate_block(name, agg_func).alias(name)
            for name, (agg_func, _) in {**running, **overall}.items()
        ]
        series_window = Window.partitionBy(*self.keys).orderBy(block_order)
        preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = series_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        seed_cols = {
            name: agg_func(col(name)).over(preceding_window)
            for name, (agg_func, _) in running.items()
        }
        seed_cols |= {
            name: agg_func(col(name)).over(full_window)
            for name, (agg_func, _) in overall.items()
        }
        return df.groupBy(*self._groups).agg(*block_aggs).withColumns(seed_cols)


def _get_numeric_sort_keys(df: DataFrame, order: Sequence[str]) -> dict[str, Column]:
    """Convert the leading numeric or temporal order columns to finite doubles that preserve the sort order."""
    sort_keys = []
    for name in order:
        data_type = df.schema[name].dataType
        if isinstance(data_type, (TimestampNTZType, DateType)):
            sort_keys.append(
                epoch_micros(col(name).cast("timestamp_ntz")).cast("double")
            )
        elif isinstance(data_type, (NumericType, TimestampType, BooleanType)):
            sort_keys.append(col(name).cast("double"))
        else:
            break
    if not sort_keys:
        raise TypeError(
            f"A long series needs a numeric or temporal first order column, not {order[0]!r}."
        )
    return {
        name: least(greatest(sort_key, lit(-1e307)), lit(1e307))
        for name, sort_key in zip(order, sort_keys)
    }


def _find_oversized_blocks(
    df: DataFrame, keys: Sequence[str], sort_keys: Mapping[str, Column], block_size: int
) -> DataFrame:
    """Return blocks over ``block_size`` rows, each with a split spec (``_cut``) on its first non-constant sort key."""
    num_splits = ceil(count("*") * _OVERSPLIT_FACTOR / block_size).alias("pieces")
    split_spec = when(count("*") <= block_size, None)
    for index, (name, sort_key) in enumerate(sort_keys.items()):
        lower_bound = F.min(sort_key)
        extent = F.max(sort_key) - F.min(sort_key)
        candidate_spec = struct(
            lit(index).alias("axis"),
            lower_bound.alias("low"),
            extent.alias("extent"),
            num_splits,
        )
        # Distinct large integers can cast to the same double; splitting on a later column could reorder them.
        split_spec = split_spec.when(extent > 0, candidate_spec).when(
            F.min(name) < F.max(name), None
        )
    return (
        df.groupBy(*keys, BLOCK)
        .agg(split_spec.alias("_cut"))
        .where(col("_cut").isNotNull())
    )
