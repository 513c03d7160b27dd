"""Tests for atomic commits, upserts and the shared scratch directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import (
    parse_timestamp,
    compact,
    create_df,
    append_source_files,
    collect_sorted_rows,
    write_tables,
)
from wagewheel.errors import CommitConflictError
from wagewheel.operators.merge import delete_where, mirror, upsert
from wagewheel.plans.housekeeping import compact_table, find_obsolete_files
from wagewheel.schema import (
    COURIERS,
    ORDERS,
    STAGED_COURIERS,
    TIMESTAMP,
    WORKFLOW_STATE,
    Table,
)
from wagewheel.sources.files import FileSystem
from wagewheel.sources.scratch import materialize, scratch_scope, get_shared_folder
from wagewheel.sources.state import INITIAL_WATERMARK, read_watermark, set_watermark
from wagewheel.sources.warehouse import Warehouse, open_tables

ITEMS = Table(
    "items",
    {"id": "bigint", "key": "string", "name": "string", "size": "int"},
    key=("key",),
    serial=True,
)
NOTES = Table("notes", {"id": "bigint"})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    source = write_tables(
        tmp_path / "the source",
        dm_couriers=[(4, "a", "Ann"), (9, "b", "Bo")],
        srv_wf_settings=[("other_job", '{"x":  1}')],
    )
    return Warehouse(spark, source, str(tmp_path / "the 100% warehouse"))


def merge_items(
    warehouse: Warehouse, *rows: tuple, merge=upsert, **options
) -> list[tuple]:
    items_df = create_df(warehouse.spark, rows, key="string", name="string", size="int")
    with warehouse.transaction() as transaction:
        merge(transaction, ITEMS, items_df.repartition(1), **options)
    return collect_sorted_rows(warehouse.read(ITEMS), "key", "name", "size")


def test_table_and_watermark_commit_atomically(spark, warehouse):
    watermark = parse_timestamp("2026-06-03 14:37:12.5")
    with warehouse.transaction() as transaction:
        transaction.append(NOTES, spark.range(2))
        set_watermark(transaction, "load_notes", watermark)
        assert transaction.read(NOTES).count() == 2
        before = warehouse.snapshot()
    after = open_tables(spark, warehouse.root)
    assert (before.read(NOTES).count(), read_watermark(before, "load_notes")) == (
        0,
        INITIAL_WATERMARK,
    )
    assert (after.read(NOTES).count(), read_watermark(after, "load_notes")) == (
        2,
        watermark,
    )
    assert ("other_job", '{"x":  1}') in collect_sorted_rows(after.read(WORKFLOW_STATE))


def test_failed_transaction_commits_nothing(spark, warehouse):
    with pytest.raises(OSError), warehouse.transaction() as transaction:
        transaction.append(NOTES, spark.range(2))
        transaction.truncate(COURIERS)
        raise OSError("lost the cluster")
    assert warehouse.manifest().version == 0


def test_concurrent_writes_to_different_tables_both_commit(spark, warehouse):
    with warehouse.transaction() as slow_txn:
        slow_txn.append(NOTES, spark.range(2))
        slow_txn.set_state("slow", done=True)
        with warehouse.transaction() as fast_txn:
            fast_txn.truncate(COURIERS)
            fast_txn.set_state("fast", done=True)
    counts = [
        warehouse.read(table).count() for table in (NOTES, COURIERS, WORKFLOW_STATE)
    ]
    assert counts == [2, 0, 3]


def test_concurrent_writes_to_same_table_conflict(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.source.path, warehouse.root)
    with pytest.raises(CommitConflictError), warehouse.transaction() as slow_txn:
        slow_txn.append(NOTES, spark.range(2))
        with other_writer.transaction() as fast_txn:
            fast_txn.append(NOTES, spark.range(5))
    assert warehouse.read(NOTES).count() == 5


def test_commit_retries_on_version_collision(spark, warehouse, monkeypatch):
    original_publish = FileSystem.publish_text

    def publish_after_concurrent_commit(self, path: str, text: str) -> None:
        monkeypatch.undo()
        original_publish(
            self, path, compact({"source": "x", "version": 1, "batches": {"rival": 0}})
        )
        original_publish(self, path, text)

    monkeypatch.setattr(FileSystem, "publish_text", publish_after_concurrent_commit)
    with warehouse.transaction() as transaction:
        transaction.append(NOTES, spark.range(2))
    assert (warehouse.manifest().version, warehouse.manifest().batches) == (
        2,
        {"rival": 0},
    )
    assert warehouse.read(NOTES).count() == 2


def test_finds_latest_version_and_skips_replayed_batches(warehouse):
    for batch_id in range(10):
        with warehouse.transaction() as transaction:
            assert transaction.claim_batch("stream", batch_id)
        with warehouse.transaction() as replay_txn:
            assert not replay_txn.claim_batch("stream", batch_id)
        assert warehouse.manifest().version == batch_id + 1


def test_first_write_copies_table_without_modifying_source(spark, warehouse):
    updates_df = create_df(
        spark, [("b", "Bob"), ("c", "Cy")], courier_id="string", courier_name="string"
    )
    with warehouse.transaction() as transaction:
        upsert(transaction, COURIERS, updates_df.repartition(1))
    assert collect_sorted_rows(warehouse.read(COURIERS)) == [
        (4, "a", "Ann"),
        (9, "b", "Bob"),
        (10, "c", "Cy"),
    ]
    assert all(
        "warehouse/dm_couriers" in file
        for file in warehouse.read(COURIERS).inputFiles()
    )
    assert collect_sorted_rows(warehouse.source.read(COURIERS)) == [
        (4, "a", "Ann"),
        (9, "b", "Bo"),
    ]


def test_upstream_tables_reflect_current_source_data(warehouse, tmp_path):
    merge_items(warehouse, ("a", "x", 1))
    append_source_files(tmp_path / "the source", dm_orders=[(1, "o1", "CLOSED", 1)])
    assert warehouse.read(ORDERS).count() == 1


def test_upsert_rewrites_only_affected_files(warehouse, as_if_large):
    merge_items(warehouse, ("a", "x", 1), ("b", "x", 1))
    (first_file,) = warehouse.manifest().files["items"]
    merge_items(warehouse, ("c", "x", 1), ("d", "x", 1))
    ids = collect_sorted_rows(warehouse.read(ITEMS), "key", "id")
    files = warehouse.manifest().files["items"]

    merged = merge_items(warehouse, ("a", "x", 1), ("c", None, 1))
    assert merged == [("a", "x", 1), ("b", "x", 1), ("c", None, 1), ("d", "x", 1)]
    assert collect_sorted_rows(warehouse.read(ITEMS), "key", "id") == ids
    assert set(warehouse.manifest().files["items"]) & set(files) == {first_file}

    merge_items(warehouse, ("c", None, 1))
    assert warehouse.manifest().version == 3


def test_upsert_can_preserve_columns_and_ignore_stale_rows(warehouse):
    merge_items(warehouse, ("a", "old", 5), ("b", "old", 5))
    updates = [("a", "new", 6), ("b", "new", 4), ("c", "new", 1)]
    merged = merge_items(warehouse, *updates, keep=["name"], newer_by=["size"])
    assert merged == [("a", "old", 6), ("b", "old", 5), ("c", "new", 1)]


def test_task_retries_do_not_duplicate_rows_or_ids(spark, warehouse):
    @F.udf("string")
    def flaky_key_udf(row_id: int) -> str:
        if row_id % 500 == 450 and TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated fault")
        return f"key {row_id}"

    keys_df = spark.range(2000, numPartitions=4).select(
        flaky_key_udf("id").alias("key")
    )
    with warehouse.transaction() as transaction:
        changed = upsert(
            transaction, ITEMS, keys_df.selectExpr("key", "'x' AS name", "1 AS size")
        )
    ids = collect_sorted_rows(warehouse.read(ITEMS), "id")
    assert changed.count == len(ids) == len(set(ids)) == 2000


def test_mirror_and_delete(warehouse):
    merge_items(warehouse, ("a", "x", 1), ("b", "x", 2), ("c", "x", None))
    expected = [("b", "y", 2), ("c", "x", None), ("d", "x", 4)]
    assert merge_items(warehouse, *expected, merge=mirror) == expected
    with warehouse.transaction() as transaction:
        delete_where(transaction, ITEMS, "size < 3")
    assert collect_sorted_rows(warehouse.read(ITEMS), "key") == [("c",), ("d",)]


def test_incremental_read_skips_older_files(spark, warehouse):
    for timestamps in (
        ["2026-01-01", "2026-01-02"],
        ["2026-01-02", "2026-01-02 00:00:00.000001"],
    ):
        df = create_df(
            spark,
            [("x", ts) for ts in timestamps],
            object_value="string",
            update_ts=TIMESTAMP,
        )
        with warehouse.transaction() as transaction:
            transaction.append(STAGED_COURIERS, df.repartition(1))
    pending_df = warehouse.snapshot().read_after(
        STAGED_COURIERS, parse_timestamp("2026-01-02")
    )
    assert (pending_df.count(), len(pending_df.inputFiles())) == (1, 1)


def test_compaction_preserves_rows_and_makes_small_files_obsolete(warehouse):
    for key in "abc":
        merge_items(warehouse, (key, "x", 1))
    rows = collect_sorted_rows(warehouse.read(ITEMS))
    small_files = warehouse.manifest().files["items"]
    compact_table(warehouse, ITEMS)
    assert (
        collect_sorted_rows(warehouse.read(ITEMS))
        == collect_sorted_rows(warehouse.snapshot(3).read(ITEMS))
        == rows
    )
    assert len(warehouse.manifest().files["items"]) == 1
    assert find_obsolete_files(warehouse, 1) == sorted(
        f"{warehouse.root}/{file}" for file in small_files
    )
    assert find_obsolete_files(warehouse, 2) == find_obsolete_files(warehouse, 99) == []


def test_missing_or_malformed_watermark_defaults_to_initial(spark, tmp_path):
    values = ["null", "5", '"soon"', '"2026-02-30 00:00:00"', '"2026-02-03"']
    invalid_settings = [
        None,
        "",
        "[]",
        "{}",
        *(f'{{"last_update_ts": {value}}}' for value in values),
    ]
    state_rows = [(f"job{i}", text) for i, text in enumerate(invalid_settings)]
    tables = open_tables(spark, write_tables(tmp_path, srv_wf_settings=state_rows))
    assert {
        read_watermark(tables, f"job{n}") for n in range(len(invalid_settings) + 1)
    } == {INITIAL_WATERMARK}


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_table = materialize(spark.range(3))
    with scratch_scope(spark):
        tables = [
            outer_table,
            materialize(spark.range(3), lasting=True),
            materialize(spark.range(3)),
        ]
    files = [Path(urlparse(table.rows.inputFiles()[0]).path) for table in tables]
    assert [file.exists() for file in files] == [True, True, False]
    assert all(
        file.is_relative_to(urlparse(get_shared_folder(spark)).path) for file in files
    )


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_invalid_paths_raise_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path / "typo"))
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, str(tmp_path))
