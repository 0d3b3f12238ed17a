"""Tests for the warehouse, batch logs and scratch storage."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from casemill.sources import logs
from casemill.sources.logs import BatchLog, KeyedLog
from casemill.sources.scratch import (
    materialize,
    materialize_all,
    materialize_with_cleanup,
    scratch_scope,
    shared_folder,
)
from casemill.sources.tables import InputTables, create_small_df
from casemill.sources.warehouse import Warehouse
from tests.compare import assert_rows
from tests.faults import stopped_before_commit


def test_interrupted_replace_preserves_existing_table(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    warehouse.replace_table("numbers", spark.range(2))
    with stopped_before_commit("numbers"):
        warehouse.replace_table("numbers", spark.range(100))
    assert_rows(warehouse["numbers"], [(0,), (1,)])

    warehouse.replace_table(
        "numbers", warehouse["numbers"].withColumn("id", col("id") + 5)
    )
    assert_rows(warehouse["numbers"], [(5,), (6,)])
    assert [Path(version).name for version in warehouse.superseded("numbers")] == [
        "v000001",
        "v000002",
    ]


def test_missing_table_raises_key_error(spark, out_dir):
    assert "numbers" not in Warehouse(spark, out_dir)
    with pytest.raises(KeyError, match="numbers"):
        Warehouse(spark, out_dir)["numbers"]


def test_partitioned_tables_preserve_string_values_and_column_order(spark, out_dir):
    rows = [("0012", 1), ("unknown", 2)]
    Warehouse(spark, out_dir).replace_table(
        "years", create_small_df(spark, rows, "year string, n int"), ["year"], "json"
    )
    assert_rows(Warehouse(spark, out_dir)["years"], rows)


def test_append_unseen_is_idempotent_and_deduplicates_rows(spark, out_dir):
    log = BatchLog(Warehouse(spark, out_dir), "letters")
    for batch_id, letters in [(0, ["a", "a", None]), (0, ["z"]), (1, ["a", None, "b"])]:
        log.append_unseen(
            batch_id,
            create_small_df(spark, [(letter,) for letter in letters], "letter string"),
        )
    assert_rows(log.read(), [("a", 0), (None, 0), ("b", 1)])
    assert log.read(before=0) is None


def test_counts_are_updated_deleted_and_restored(spark, out_dir):
    log = KeyedLog(Warehouse(spark, out_dir), "counts", ["key"])
    for batch_id, deltas in enumerate(
        [[("a", 2), (None, 1)], [("a", -2), (None, 4)], [("a", 1)]]
    ):
        log.add_counts(batch_id, create_small_df(spark, deltas, "key string, n bigint"))
    assert_rows(log.current(before=2), [(None, 5)])
    assert_rows(log.current(), [("a", 1), (None, 5)])


def test_compaction_of_old_parts_preserves_query_results(spark, out_dir, monkeypatch):
    monkeypatch.setattr(logs, "PARTS_PER_FOLD", 2)
    log = KeyedLog(Warehouse(spark, out_dir), "last", ["key"])
    for batch_id in range(8):
        log.append(
            batch_id,
            create_small_df(spark, [(batch_id % 3, batch_id)], "key int, value int"),
        )
    parts = {Path(file).parents[1].name for file in log.read().inputFiles()}
    assert parts == {
        "batch-00000000",
        "latest-00000001-00000004",
        "latest-00000005-00000006",
        "batch-00000007",
    }
    assert len(log.superseded()) == 7 and log.read().count() == 7
    assert_rows(log.current(), [(0, 6), (1, 7), (2, 5)])
    assert_rows(log.current(before=4), [(0, 3), (1, 1), (2, 2)])
    assert BatchLog(Warehouse(spark, out_dir), "last").read().count() == 8


def test_signature_changes_when_part_file_is_overwritten_with_same_size(
    spark, tmp_path
):
    part_file = tmp_path / "demo.parquet" / "release=1" / "part"
    part_file.parent.mkdir(parents=True)
    part_file.write_text("old")
    os.utime(part_file, (0, 0))
    original_signature = InputTables(spark, str(tmp_path)).signature("demo")
    assert InputTables(spark, str(tmp_path)).signature("demo") == original_signature
    part_file.write_text("new")
    assert InputTables(spark, str(tmp_path)).signature("demo") != original_signature


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_dfs = materialize_all(spark.range(2), spark.range(3))
    assert not any(
        Path(file.removeprefix("file://")).exists()
        for df in scoped_dfs
        for file in df.inputFiles()
    )
    assert outer_df.count() == materialize(spark.range(1)).count() == 1


def test_materialize_with_cleanup_keeps_result_and_removes_intermediates(spark):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(materialize(spark.range(5)))
        return intermediate_dfs[0].filter("id > 2")

    assert_rows(materialize_with_cleanup(spark, build_result), [(3,), (4,)])
    assert not any(
        Path(file.removeprefix("file://")).exists()
        for file in intermediate_dfs[0].inputFiles()
    )


def test_scratch_tables_are_written_to_shared_folder(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
