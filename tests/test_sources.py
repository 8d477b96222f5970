"""Tests for reading vendor files and persisting results. All CSV data is synthetic."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from sparksignal.runtime import materialize, scratch_scope, setting, shared_folder
from sparksignal.sources.lines import read_lines
from sparksignal.sources.results import CheckpointStore, MergeTable, Results
from sparksignal.sources.tables import SchemaError, load_table, require_columns
from tests.support import assert_same_rows, records, write_files


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {
        "big +1.csv": [f"line {number}" * (number % 4) for number in range(3000)],
        "Ø.csv": ["only"],
    }
    with setting(spark, "spark.sql.files.maxPartitionBytes", 4096):
        actual = read_lines(spark, write_files(tmp_path, files)).collect()
    assert sorted(actual) == [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]


def test_read_lines_handles_crlf_bom_and_url_encoded_filenames(spark, tmp_path):
    (tmp_path / "%2EDJI_data.csv").write_bytes(b"\xef\xbb\xbfa,b\r\n\r\nlast")
    assert sorted(read_lines(spark, str(tmp_path)).collect()) == [
        (".DJI_data.csv", number, line)
        for number, line in enumerate(["a,b", "", "last"], start=1)
    ]


def test_schema_error_lists_missing_and_mistyped_columns(spark):
    with pytest.raises(
        SchemaError,
        match="id should be string but is bigint; x should be double but is missing",
    ):
        require_columns(spark.range(1), "id string, x double")


def _make_failing_df(spark):
    return spark.range(3).selectExpr(
        "if(id = 2, raise_error('stopped midway'), id) as id"
    )


def test_rerun_overwrites_result_only_on_success(spark, tmp_path):
    result_store = Results(spark, str(tmp_path))
    assert not result_store.has("numbers")
    result_store.store("numbers", spark.range(5))
    result_store.store("numbers", spark.range(2))
    with pytest.raises(PySparkException, match="stopped midway"):
        result_store.store("numbers", _make_failing_df(spark))
    assert result_store.read("numbers").count() == 2
    assert result_store.store("numbers", spark.range(7)).count() == 7


def test_csv_report_round_trip_is_lossless(spark, tmp_path):
    names = [
        " padded ",
        'Ø, "quoted"',
        "two\nlines",
        "",
        None,
        "back\\slash",
        "null",
        "#1",
    ]
    schema = "name string, ts timestamp_ntz, share double"
    df = spark.createDataFrame(
        [(name, datetime(2024, 3, 10, 2, 30, 0, 7), 1 / 3) for name in names], schema
    )
    result_store = Results(spark, str(tmp_path))
    result_store.store_csv("report", df, schema)
    assert_same_rows(result_store.read_csv("report", schema), df, tolerance=0)


def _open_merge_table(spark, table_dir: Path) -> MergeTable:
    return MergeTable(
        spark, str(table_dir), "id bigint, version int, tens bigint", "tens", None
    )


def _stored_versions(spark, table_dir: Path) -> list:
    return sorted(
        _open_merge_table(spark, table_dir).read().select("id", "version").collect()
    )


def _make_batch_df(spark, ids: range, version: int):
    return spark.range(ids.start, ids.stop).selectExpr(
        "id", f"{version} as version", "id div 10 as tens"
    )


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = _open_merge_table(spark, tmp_path)
    assert table.read().isEmpty()
    table.upsert(_make_batch_df(spark, range(25), 2), ["id"], "version")
    table.upsert(_make_batch_df(spark, range(20, 27), 1), ["id"], "version")
    assert [folder.name for folder in tmp_path.glob("v000002*/tens_value=*")] == [
        "tens_value=2"
    ]
    assert _stored_versions(spark, tmp_path) == [
        (id, 2 if id < 25 else 1) for id in range(27)
    ]


def test_result_store_reads_merge_table_and_lists_obsolete_versions(spark, tmp_path):
    table = _open_merge_table(spark, tmp_path / "numbers")
    for version, ids in enumerate((range(15), range(3), range(5), range(0))):
        table.upsert(_make_batch_df(spark, ids, version), ["id"])
    result_store = Results(spark, str(tmp_path))
    assert_same_rows(result_store.read("numbers"), table.read())
    assert result_store.obsolete("numbers") == [f"{tmp_path}/numbers/v000002-merge"]


def test_writer_deletes_only_its_own_stale_partition_versions(spark, tmp_path):
    _open_merge_table(spark, tmp_path).upsert(
        _make_batch_df(spark, range(3), 0), ["id"]
    )
    table = _open_merge_table(spark, tmp_path)
    for version, ids in enumerate((range(12), range(3), range(3)), start=1):
        table.upsert(_make_batch_df(spark, ids, version), ["id"])
    retained_partitions = sorted(
        f"{folder.parent.name[6]}/{folder.name}"
        for folder in tmp_path.glob("*/tens_value=*")
    )
    assert retained_partitions == [
        "1/tens_value=0",
        "2/tens_value=1",
        "3/tens_value=0",
        "4/tens_value=0",
    ]
    assert _stored_versions(spark, tmp_path) == [
        (id, 3 if id < 3 else 1) for id in range(12)
    ]


def test_merge_table_rejects_mismatched_partition_period(spark, tmp_path):
    days_df = spark.sql("select date '2024-01-01' as day")
    MergeTable(spark, str(tmp_path), days_df.schema, "day", "month").append(days_df)
    with pytest.raises(ValueError, match="by day_month, not by day_year"):
        MergeTable(spark, str(tmp_path), days_df.schema, "day", "year")


def test_named_batch_is_merged_exactly_once_after_failure(spark, tmp_path):
    failing_df = _make_failing_df(spark).selectExpr("id", "0 as version", "0L as tens")
    with pytest.raises(PySparkException, match="stopped midway"):
        _open_merge_table(spark, tmp_path).upsert(failing_df, ["id"], name="monday")
    for version in (1, 2):
        _open_merge_table(spark, tmp_path).upsert(
            _make_batch_df(spark, range(2), version), ["id"], name="monday"
        )
    assert _stored_versions(spark, tmp_path) == [(0, 1), (1, 1)]


def test_training_run_deletes_only_its_own_old_checkpoints(spark, tmp_path):
    CheckpointStore(spark, str(tmp_path), keep=2).save(1, spark.range(1))
    checkpoints = CheckpointStore(spark, str(tmp_path), keep=2)
    for epoch in (2, 3, 4):
        checkpoints.save(epoch, spark.range(1))
    assert sorted(folder.name[-5:] for folder in tmp_path.iterdir()) == [
        "step1",
        "step3",
        "step4",
    ]
    assert checkpoints.last()[0] == 4


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_intermediate_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    outer_files = get_input_paths(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_files = get_input_paths(materialize(spark.range(3)))
        assert all(
            file.exists()
            and file.is_relative_to(shared_folder(spark).removeprefix("file:"))
            for file in scoped_files
        )
    assert all(file.exists() for file in outer_files) and not any(
        file.exists() for file in scoped_files
    )
