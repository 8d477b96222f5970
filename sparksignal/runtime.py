"""Spark session setup and execution helpers shared by all jobs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

Item = TypeVar("Item")
Result = TypeVar("Result")

# Maximum row count for broadcasting a narrow lookup table.
MAX_BROADCAST_ROWS = 500_000

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Let Spark delete unreferenced checkpoints, which would otherwise accumulate in streaming jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression makes wide queries slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_scratch_tables: ContextVar[list[str]] = ContextVar("scratch_tables")
_table_locations: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_spark_session(
    name: str = "sparksignal", master: str | None = None, config: dict | None = None
) -> SparkSession:
    """Get or create a session with the Spark UI disabled. ``config`` overrides the project and cluster defaults."""
    builder = SparkSession.builder.appName(name).config(
        map=_SESSION_DEFAULTS | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder. On a cluster, a folder of the
    local file system is accepted once a trial write has shown it to be a shared mount.
    """
    sc = spark.sparkContext
    is_local = re.fullmatch(r"local(\[.*\])?", sc.master)
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local:
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="sparksignal-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    if not is_local:
        _require_shared_storage(spark, folder.rstrip("/"))
    return folder.rstrip("/")


@cache
def _require_shared_storage(spark: SparkSession, folder: str) -> None:
    probe_path = f"{folder}/trial-{uuid.uuid4().hex}"
    num_tasks = spark.sparkContext.defaultParallelism
    if resolve_hadoop_path(spark, probe_path)[0].getUri().getScheme() != "file":
        return
    spark.range(num_tasks, numPartitions=num_tasks).write.csv(probe_path)
    visible_count = spark.read.schema("id bigint").csv(probe_path).count()
    _delete_scratch_table(spark, probe_path)
    if visible_count < num_tasks:
        raise RuntimeError(
            f"What executors write to {folder} isn't visible here; it must be a shared folder."
        )


def new_output_location(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, for runs with no configured output location."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, using the session's credentials."""
    sc = spark.sparkContext
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back, so the result survives executor loss.

    Downstream reads benefit from column pruning, so prefer this for data as large as an input table. The table is
    deleted when it is dropped, when the enclosing :func:`scratch_scope` exits or, without one, on application exit.
    """
    spark = rows.sparkSession
    location = new_output_location(spark, "rows")
    scratch_paths = _scratch_tables.get(None)
    if scratch_paths is not None:
        scratch_paths.append(location)
    rows.write.parquet(location)
    if scratch_paths is None:
        fs, path = resolve_hadoop_path(spark, location)
        fs.deleteOnExit(path)
    materialized_df = spark.read.schema(rows.schema).parquet(location)
    _table_locations[materialized_df] = location
    return materialized_df


def materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Run :func:`materialize` and delete the query's shuffle files as soon as the write completes.

    This temporarily changes the session config, so do not use it in actions passed to :func:`run_concurrently`.
    """
    with setting(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        True,
    ):
        return materialize(rows)


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if location := _table_locations.pop(df, None):
            _delete_scratch_table(df.sparkSession, location)


def _delete_scratch_table(spark: SparkSession, location: str) -> None:
    fs, path = resolve_hadoop_path(spark, location)
    fs.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, preserving their partitioning. Faster than :func:`materialize` for small aggregates."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the tables that :func:`materialize` writes inside the block and delete them on exit."""
    scratch_paths: list[str] = []
    token = _scratch_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for location in scratch_paths:
            _delete_scratch_table(spark, location)


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Override a session config value inside the block and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def broadcast_if_small(lookup_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table within ``MAX_BROADCAST_ROWS``; leave larger ones to a shuffle join."""
    return broadcast(lookup_df) if row_count <= MAX_BROADCAST_ROWS else lookup_df


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return an explicit partition count for small but compute-heavy shuffles, which AQE would coalesce by size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_to_cores(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan to one partition per core if it has fewer partitions than the cluster has cores."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df
        if scan_df.rdd.getNumPartitions() >= num_cores
        else scan_df.repartition(num_cores)
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 5,
) -> list[Result]:
    """Run independent Spark actions in a thread pool, so one can use the cluster while another is idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
