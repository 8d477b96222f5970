"""Versioned storage for job results.

Every write goes to a new version directory (``v000001``, ``v000002``, ...) and is committed once its ``_SUCCESS``
marker exists. A rerun therefore replaces a result atomically, an interrupted run leaves the previous result
readable, and no run deletes or overwrites another run's files.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, xxhash64
from pyspark.sql.types import StructType

from sparksignal.functions.clock import period_start
from sparksignal.operators.keyed import get_latest_records
from sparksignal.runtime import run_concurrently, resolve_hadoop_path
from sparksignal.sources.tables import require_columns

_SUCCESS_MARKER = "_SUCCESS"
_VERSION_PATTERN = re.compile(r"v(\d+)(?:-(.*))?")
# Label prefix for incremental versions, which contain only the partitions changed by one batch.
_MERGE = "merge"

# CSV options for a lossless round trip of arbitrary text and microsecond timestamps.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _partition_folders(version_path: str, entries: Sequence[str]) -> dict[str, str]:
    return {entry: f"{version_path}/{entry}" for entry in entries if "=" in entry}


def _parse_version_label(version_path: str) -> str:
    return _VERSION_PATTERN.fullmatch(version_path.rpartition("/")[2])[2] or ""


def _prune_old_versions(
    spark: SparkSession, written_paths: list[str], max_versions: int
) -> None:
    """Delete all but the latest ``max_versions`` directories written by this run."""
    while len(written_paths) > max_versions:
        fs, oldest_path = resolve_hadoop_path(spark, written_paths.pop(0))
        fs.delete(oldest_path, True)


def fingerprint(*columns: Column | str, where: Column | None = None) -> Column:
    """Return an order-independent aggregate hash of rows, used to check whether a stored result was built from them."""
    hashes = when(lit(True) if where is None else where, xxhash64(*columns)).cast(
        "decimal(38,0)"
    )
    return F.hex(xxhash64(count(hashes), F.sum(hashes)))


@dataclass(frozen=True)
class VersionedDirectory:
    """Numbered version directories under a base path, on any file system accessible to the session."""

    spark: SparkSession
    path: str

    def names(self, subdir: str = "") -> list[str]:
        """List the entry names in the base path, or in ``subdir`` if given."""
        fs, directory = resolve_hadoop_path(self.spark, f"{self.path}/{subdir}")
        return (
            [entry.getPath().getName() for entry in fs.listStatus(directory)]
            if fs.exists(directory)
            else []
        )

    def started(self) -> dict[int, str]:
        """Map version numbers to directory names in ascending order, including uncommitted versions."""
        return dict(
            sorted(
                (int(match[1]), match[0])
                for match in map(_VERSION_PATTERN.fullmatch, self.names())
                if match
            )
        )

    def newest(self) -> str | None:
        """Return the path of the latest committed version, if any."""
        return next((version_path for version_path, _ in self.finished()), None)

    def finished(self) -> Iterator[tuple[str, list[str]]]:
        """Yield the path and entries of each committed version, newest first."""
        for name in reversed(self.started().values()):
            if _SUCCESS_MARKER in (entries := self.names(name)):
                yield f"{self.path}/{name}", entries

    def partitions(self) -> dict[str, str]:
        """Map each partition of an incremental table to the path of its latest committed version."""
        partition_paths: dict[str, str] = {}
        for version_path, entries in self.finished():
            partition_paths = (
                _partition_folders(version_path, entries) | partition_paths
            )
        return partition_paths

    def upcoming(self, label: str | None = None) -> str:
        """Return the path for the next version."""
        return f"{self.path}/v{max(self.started(), default=0) + 1:06}" + (
            f"-{label}" if label else ""
        )

    def mark_finished(self, version_path: str) -> None:
        """Create the ``_SUCCESS`` marker for a version that wasn't written by a DataFrame writer."""
        fs, marker_path = resolve_hadoop_path(
            self.spark, f"{version_path}/{_SUCCESS_MARKER}"
        )
        fs.create(marker_path, False).close()


@dataclass(frozen=True)
class Results:
    """A store for named tables, reports and models under one output location."""

    spark: SparkSession
    location: str

    def has(self, name: str, source: str | None = None) -> bool:
        """Return whether a committed result exists and, if ``source`` is given, has that fingerprint."""
        latest_path = self._versions(name).newest()
        return latest_path is not None and source in (
            None,
            _parse_version_label(latest_path),
        )

    def path(self, name: str) -> str:
        """Return the path of a result's latest committed version."""
        latest_path = self._versions(name).newest()
        if latest_path is None:
            raise FileNotFoundError(
                f"No finished result {name!r} under {self.location}."
            )
        return latest_path

    def store(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        source: str | None = None,
    ) -> DataFrame:
        """Write a new version of a Parquet table, optionally partitioned by a column, and read it back.

        ``source`` is a :func:`fingerprint` of the table's input data.
        """
        target_path = self._versions(name).upcoming(source)
        df.write.parquet(target_path, partitionBy=partition_by)
        return (
            self.spark.read.schema(df.schema).parquet(target_path).select(*df.columns)
        )

    def store_all(self, **tables: DataFrame) -> None:
        """Write new versions of several independent tables concurrently."""
        run_concurrently(
            self.spark, lambda name: self.store(name, tables[name]), tables
        )

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a Parquet table, whether written in full or by a :class:`MergeTable`."""
        return self.spark.read.parquet(*self._current(name))

    def obsolete(self, name: str) -> list[str]:
        """Return the paths of older versions that the current snapshot doesn't reference and that can be deleted."""
        active_paths = [f"{path}/" for path in self._current(name)]
        version_paths = [
            f"{self.location}/{name}/{version}"
            for version in self._versions(name).started().values()
        ]
        older_paths = version_paths[: version_paths.index(self.path(name))]
        return [
            version
            for version in older_paths
            if not any(path.startswith(f"{version}/") for path in active_paths)
        ]

    def store_csv(self, name: str, df: DataFrame, schema: str) -> None:
        """Write a new version of a CSV report with a header row and the columns of ``schema``."""
        require_columns(df, schema).write.options(**_CSV_OPTIONS).csv(
            self._versions(name).upcoming()
        )

    def read_csv(self, name: str, schema: str) -> DataFrame:
        """Read the current version of a CSV report, failing on records that don't match ``schema``."""
        return (
            self.spark.read.options(**_CSV_OPTIONS, mode="FAILFAST")
            .schema(schema)
            .csv(self.path(name))
        )

    def store_model(
        self, name: str, model: PipelineModel, source: str | None = None
    ) -> None:
        """Save a new version of a fitted model. ``source`` is a :func:`fingerprint` of its training data."""
        versions = self._versions(name)
        target_path = versions.upcoming(source)
        model.save(target_path)
        versions.mark_finished(target_path)

    def read_model(self, name: str) -> PipelineModel:
        """Load the current version of a model."""
        return PipelineModel.load(self.path(name))

    def _current(self, name: str) -> list[str]:
        latest_path = self.path(name)
        return (
            list(self._versions(name).partitions().values())
            if _parse_version_label(latest_path).startswith(_MERGE)
            else [latest_path]
        )

    def _versions(self, name: str) -> VersionedDirectory:
        return VersionedDirectory(self.spark, f"{self.location}/{name}")


class CheckpointStore:
    """Per-step checkpoints for a long-running job. Each instance prunes its own checkpoints to the latest ``keep``."""

    def __init__(self, spark: SparkSession, path: str, keep: int):
        self._versions = VersionedDirectory(spark, path)
        self._keep = keep
        self._written = []

    def last(self) -> tuple[int, str | None]:
        """Return the completed step count and path of the latest checkpoint, or ``(0, None)`` if there is none."""
        latest_path = self._versions.newest()
        return (
            (int(latest_path.rpartition("step")[2]), latest_path)
            if latest_path
            else (0, None)
        )

    def save(self, completed_steps: int, state_df: DataFrame) -> None:
        """Checkpoint the state after ``completed_steps`` steps."""
        target_path = self._versions.upcoming(f"step{completed_steps}")
        state_df.write.parquet(target_path)
        self._written.append(target_path)
        _prune_old_versions(self._versions.spark, self._written, self._keep)


class MergeTable:
    """A single-writer partitioned Parquet table that is updated incrementally in batches.

    A merge reads and rewrites only the partitions affected by its batch. The current snapshot consists of the latest
    committed version of each partition. Batch names are recorded in version labels, making named merges idempotent.
    Each instance prunes only its own writes, retaining two versions per partition: the current one, and the previous
    one for in-flight reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_col: str,
        period: str | None,
    ):
        """Partition by the calendar ``period`` of ``partition_col``, or by its integer value if no period is given."""
        self._spark = spark
        self._versions = VersionedDirectory(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition = (
            period_start(partition_col, period) if period else col(partition_col)
        ).cast("string")
        self._partition_name = f"{partition_col}_{period or 'value'}"
        self._labels = {
            _parse_version_label(version_path)
            for version_path, _ in self._versions.finished()
        }
        self._folders = self._versions.partitions()
        self._written: dict[str, list[str]] = {}
        if unexpected_cols := {entry.partition("=")[0] for entry in self._folders} - {
            self._partition_name
        }:
            raise ValueError(
                f"{path} is partitioned by {unexpected_cols.pop()}, not by {self._partition_name}."
            )

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return not self._folders

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        return {value for (value,) in df.select(self.partition).distinct().collect()}

    def partitions_between(self, start_date: date, end_date: date) -> list[str]:
        """Return the existing calendar partitions that may overlap the inclusive date range."""
        period_starts = [entry.partition("=")[2] for entry in self._folders]
        lower_bound = max(
            (start for start in period_starts if start <= str(start_date)), default=""
        )
        return [
            start for start in period_starts if lower_bound <= start <= str(end_date)
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally limited to the given partitions."""
        selected_entries = (
            self._folders
            if partitions is None
            else {f"{self._partition_name}={value}" for value in partitions}
        )
        partition_paths = [
            path for entry, path in self._folders.items() if entry in selected_entries
        ]
        return self._spark.read.schema(self._schema).parquet(*partition_paths)

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        name: str | None = None,
        partitions: Collection[str] | None = None,
        compact: bool = True,
    ) -> None:
        """Replace the affected partitions with ``merge_fn(existing_df, batch_df)``, which must preserve every key.

        If ``partitions`` is omitted, finding them takes an extra scan of the batch. ``compact`` shuffles the rows to
        produce fewer files per partition; without it, every task writes its own files.
        """
        label = f"{_MERGE}-{name}" if name else _MERGE
        if name and label in self._labels:
            return
        if partitions is None and self._folders:
            partitions = self.partitions_of(batch_df)
        target_path = self._versions.upcoming(label)
        merged_df = merge_fn(self.read(partitions), batch_df).select(
            *self._schema.names
        )
        merged_df = merged_df.withColumn(self._partition_name, self.partition)
        if compact:
            merged_df = merged_df.hint("rebalance", self._partition_name)
        merged_df.write.parquet(target_path, partitionBy=self._partition_name)
        self._labels.add(label)
        for entry, path in _partition_folders(
            target_path, self._versions.names(target_path.rpartition("/")[2])
        ).items():
            self._folders[entry] = path
            self._written.setdefault(entry, []).append(path)
            _prune_old_versions(self._spark, self._written[entry], 2)

    def append(
        self,
        batch_df: DataFrame,
        name: str | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Append a batch whose keys must not already exist in the table."""
        self.merge(
            batch_df.select(*self._schema.names), DataFrame.union, name, partitions
        )

    def upsert(
        self,
        batch_df: DataFrame,
        key_cols: Sequence[str],
        version_col: str | None = None,
        name: str | None = None,
        partitions: Collection[str] | None = None,
        unchanged: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert a batch, keeping the row with the highest ``version_col`` for each key.

        Without ``version_col``, the batch must have one row per key, which replaces any existing row. If given,
        ``unchanged`` must select exactly the existing rows that the batch doesn't replace; this avoids grouping by key.
        """

        def apply_upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            if unchanged:
                return unchanged(existing_df).unionByName(
                    updates_df.select(*existing_df.columns)
                )
            combined_df = existing_df.withColumn("_arrival", lit(0)).union(
                updates_df.select(*existing_df.columns, lit(1))
            )
            return get_latest_records(combined_df, key_cols, version_col or "_arrival")

        self.merge(batch_df, apply_upsert, name, partitions)
