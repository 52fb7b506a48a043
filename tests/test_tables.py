"""Tests for output tables: idempotent batch writes, updates, compaction and scratch storage."""

import os
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shoptide import storage
from shoptide.operators.scopes import everything
from shoptide.streaming import tables
from shoptide.streaming.tables import (
    AppendTable,
    SnapshotTable,
    ChangelogTable,
    SummaryTable,
)
from tests.support.compare import assert_same_rows, get_executed_plan

SCHEMA = "key string, n bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(1)


def get_input_folders(table):
    return sorted({path.split("/")[-2] for path in table.read().inputFiles()})


def test_unwritten_table_is_empty(warehouse):
    table = warehouse.layer(ChangelogTable, "t", SCHEMA)
    assert not table.exists()
    assert (table.read().dtypes, table.read().count()) == (
        [("key", "string"), ("n", "bigint")],
        0,
    )


def test_retried_batch_keeps_first_write(warehouse, rows):
    table = warehouse.layer(AppendTable, "t", SCHEMA, file_format="json")
    table.append(rows(("first", 1)), 0)
    table.append(rows(("second", 1)), 0)
    assert_same_rows(table.read(), [("first", 1)])
    assert os.listdir(table.path) == ["batch=0"]


def test_failed_write_leaves_table_unchanged(warehouse, rows):
    table = warehouse.layer(ChangelogTable, "t", SCHEMA, keys=["key"])
    table.create(rows(("a", 1)))
    failing_df = rows(("a", 2), ("b", 3)).filter(F.assert_true(F.col("n") < 3).isNull())
    with pytest.raises(PySparkException):
        table.replace(everything, failing_df, 0)
    assert_same_rows(table.read(), [("a", 1)])


def test_new_checkpoint_cannot_write_to_existing_output(warehouse, rows):
    table = warehouse.layer(AppendTable, "t", SCHEMA)
    table.append(rows(), 5)
    with pytest.raises(RuntimeError, match="ahead of"):
        table.append(rows(), 0)


def test_upsert_writes_only_changed_rows(warehouse, rows):
    table = warehouse.layer(ChangelogTable, "t", SCHEMA, keys=["key"])
    table.upsert(rows(("stale", 5), ("same", 5), (None, 5), (None, 4)), 0, ["n"])
    for _ in range(2):
        table.upsert(rows(("stale", 4), ("same", 5), (None, 6), ("new", 1)), 1, ["n"])
    assert_same_rows(table.read(), [("stale", 5), ("same", 5), (None, 6), ("new", 1)])
    assert_same_rows(table.batch(1), [(None, 5, -1), (None, 6, 1), ("new", 1, 1)])


def test_summary_row_can_be_deleted_and_reinserted(warehouse, rows, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_FACTOR", 2)
    table = warehouse.layer(SummaryTable, "t", SCHEMA, keys=["key"])
    table.write(rows(("a", 1), ("b", 1)), 0)
    for batch_id, delta in enumerate([("a", 2), ("b", -1), ("a", 0)], start=1):
        table.add(rows(delta), batch_id)
    assert_same_rows(table.read(), [("a", 3)])
    table.add(rows(("a", -3), ("b", 4)), 4)
    table.add(rows(), 5)
    assert get_input_folders(table) == ["merged=0-3", "merged=4-5"]
    assert_same_rows(table.read(), [("b", 4)])


def test_tiered_compaction_handles_missing_batches(warehouse, rows, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_FACTOR", 3)
    table = warehouse.layer(
        AppendTable, "t", SCHEMA, file_format="json", partition_by=["key"]
    )
    batch_ids = [0, 1, 2, 4, 6, 7, 9, 11, 12]
    for batch_id in batch_ids:
        table.append(rows(("k", batch_id)), batch_id)
        table.compact(batch_id)
    assert [folder.name for folder in table._folders()] == [
        "merged=0-8",
        "merged=9-11",
        "batch=12",
    ]
    assert_same_rows(table.read(), [("k", n) for n in batch_ids])
    assert_same_rows(table.read(before=7), [("k", n) for n in batch_ids if n < 7])


def test_rebuild_returns_latest_snapshot(warehouse, rows):
    table = warehouse.layer(SnapshotTable, "t", SCHEMA)
    first_snapshot_df = table.rebuild(rows(("a", 1)))
    assert_same_rows(table.rebuild(rows(("b", 2))), [("b", 2)])
    assert_same_rows(first_snapshot_df, [("a", 1)])


def make_fake_cluster_session(**settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_scratch_folder_uses_shared_checkpoint_dir():
    session = make_fake_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
    first, second = (storage.scratch_folder(session, "rows") for _ in range(2))
    assert first.startswith("hdfs:///shared/shoptide/rows-") and first != second


def test_cluster_scratch_folder_does_not_fall_back_to_local_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.scratch_folder(make_fake_cluster_session(), "rows")


def test_read_columns_prunes_unused_columns(spark, tmp_path):
    schema = "id string, day int, remark string, amount long"
    first_batch = [
        ("a", 1, "x", 5),
        ("b", 1, "x", 5),
        (None, 1, "x", 5),
        ("c", 2, "x", 7),
    ]
    second_batch = [("a", 1, "y", 5), ("b", 1, "x", 5), (None, 3, "x", 6)]
    changelog = ChangelogTable(spark, str(tmp_path / "revised"), schema, keys=["id"])
    summary = SummaryTable(spark, str(tmp_path / "summary"), schema, keys=["id"])
    for batch_id, (rows, tombstones) in enumerate(
        [(first_batch, []), (second_batch, [("c", 2, "x", None)])]
    ):
        changelog.replace(everything, spark.createDataFrame(rows, schema), batch_id)
        summary.write(spark.createDataFrame(rows + tombstones, schema), batch_id)
    for table in (changelog, summary):
        days_df = table.read_columns("day")
        assert_same_rows(days_df, [(1,), (1,), (3,)])
        assert "remark" not in get_executed_plan(days_df)
