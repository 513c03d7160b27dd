"""Tests for the state that batch jobs persist and their behaviour across multiple runs.

All names and malformed payloads are synthetic.
"""

from __future__ import annotations

import pytest

from tests.messy import DELIVERY_WATERMARK
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    compact,
    make_delivery,
    make_feed_run,
    append_source_files,
    collect_sorted_rows,
    run_crosscheck_query,
    write_tables,
)
from wagewheel import InvalidRowsError, Warehouse, initialise, settlement_run
from wagewheel.plans import maintenance
from wagewheel.plans.ledger import ledger_backfill, ledger_incremental, refresh_ledger
from wagewheel.plans.loading import load_couriers, load_deliveries
from wagewheel.plans.settlement import rebuild_from_staging
from wagewheel.plans.staging import stage_deliveries
from wagewheel.rules import Rules
from wagewheel.schema import (
    COURIERS,
    DELIVERIES,
    HELD_BACK,
    LEDGER,
    QUARANTINE,
    STAGED_DELIVERIES,
    TIMESTAMPS,
    UNRESOLVED,
    WORKFLOW_STATE,
)
from wagewheel.sources.state import INITIAL_WATERMARK, read_watermark, read_settings

ANN = {"_id": "ann", "name": "Ann"}
BO = {"_id": "bo", "name": "Bo"}
THREE_ORDERS = {
    "dm_timestamps": [(1, "2025-07-01", 2025, 7), (2, "2025-08-01", 2025, 8)],
    "dm_orders": [
        (1, "o1", "CLOSED", 1),
        (2, "o2", "CLOSED", 1),
        (3, "o3", "CLOSED", 2),
    ],
    "fct_product_sales": [(order, 1, 1, 1000, 1000) for order in (1, 2, 3, 4)],
}


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def stored(spark, root):
    """Return a function that reads a warehouse table as sorted rows."""
    return lambda table, *columns: collect_sorted_rows(
        Warehouse.open(spark, root).read(table), *columns
    )


def write_source(tmp_path, **tables) -> str:
    return write_tables(tmp_path / "source", **THREE_ORDERS | tables)


def make_ledger_row(row_id: int, courier: str, name: str, month: int) -> tuple:
    return (row_id, courier, name, 2025, month, 9, 9, "4.0", 9, 9, 9, 9)


def test_run_quarantines_invalid_rows_and_saves_workflow_state(
    spark, tmp_path, root, stored
):
    records = [
        make_delivery("o1", "ann"),
        make_delivery("o2", "ann", rate=6),
        make_delivery("o3", "nobody"),
    ]
    source = write_source(
        tmp_path,
        courier_pages=make_feed_run(2, "2026-01-01", [ANN])
        + make_feed_run(1, "2026-01-02", [ANN], [{}]),
        delivery_pages=make_feed_run(
            1, "2026-06-03 14:37:12.5", records[:2], records[2:]
        ),
        srv_wf_settings=[("load_menus", '{"last_update_ts":  null}')],
    )
    ledger_df = settlement_run(spark, source, root)
    assert collect_sorted_rows(
        ledger_df, "courier_key", "orders_count", "courier_reward_sum"
    ) == [("ann", 1, 190)]
    assert stored(QUARANTINE, "feed", "reason", "object_value") == [
        ("couriers", "missing_key", "{}"),
        ("deliveries", "bad_rate", compact(records[1])),
    ]
    assert stored(UNRESOLVED, "order_key", "missing") == [("o3", "courier")]
    assert stored(WORKFLOW_STATE) == [
        ("load_couriers", '{"last_update_ts": "2026-01-02 00:00:00.000000"}'),
        ("load_deliveries", '{"last_update_ts": "2026-06-03 14:37:12.500000"}'),
        ("load_menus", '{"last_update_ts":  null}'),
        ("stage_couriers", '{"last_offset": 2}'),
        ("stage_deliveries", '{"last_offset": 3}'),
    ]


def test_strict_failure_rolls_back_task_and_skips_downstream_tasks(
    spark, tmp_path, root, stored
):
    source = write_source(
        tmp_path,
        courier_pages=make_feed_run(1, "2026-01-01", [BO]),
        delivery_pages=make_feed_run(
            1, "2026-01-01", [make_delivery("o2", "bo"), make_delivery("o3", "bo", 0)]
        ),
        dm_couriers=[(1, "ann", "Ann")],
        dm_deliveries=[(1, 1, "d", 1, 5, 0)],
    )
    with pytest.raises(InvalidRowsError, match="api_deliveries"):
        settlement_run(spark, source, root, strict=True)
    assert stored(COURIERS, "courier_id") == [("ann",), ("bo",)]
    assert stored(DELIVERIES, "order_id") == [(1,)]
    assert stored(LEDGER) == stored(QUARANTINE) == []
    assert (
        read_watermark(Warehouse.open(spark, root).snapshot(), "load_deliveries")
        == INITIAL_WATERMARK
    )


def test_unresolved_deliveries_are_loaded_later_unless_superseded(
    spark, tmp_path, root, stored
):
    early_deliveries = [
        make_delivery("o1", "bo", 1),
        make_delivery("o2", "bo", 2),
        make_delivery("o4", "ann", 4),
    ]
    source = write_source(
        tmp_path,
        dm_couriers=[(1, "ann", "Ann")],
        delivery_pages=make_feed_run(1, "2026-01-01", early_deliveries),
    )

    def stage_and_load() -> None:
        stage_deliveries(spark, source, root)
        load_deliveries(spark, source, root)

    stage_and_load()
    append_source_files(
        source,
        delivery_pages=make_feed_run(2, "2026-01-02", [make_delivery("o1", "ann", 5)]),
    )
    stage_and_load()
    assert stored(UNRESOLVED, "order_key", "missing", "superseded") == [
        ("o1", "courier", True),
        ("o2", "courier", False),
        ("o4", "order", False),
    ]
    append_source_files(
        source,
        courier_pages=make_feed_run(1, "2026-01-03", [BO]),
        dm_orders=[(4, "o4", "CLOSED", 1)],
    )
    settlement_run(spark, source, root)
    assert stored(DELIVERIES, "order_id", "rate") == [(1, 5), (2, 2), (4, 4)]
    assert stored(UNRESOLVED) == []


def test_superseded_delivery_is_reactivated_when_resent(spark, tmp_path, root, stored):
    bo_delivery = make_delivery("o1", "bo", 1)
    ann_delivery = make_delivery("o1", "ann", 5)
    source = write_source(
        tmp_path,
        dm_couriers=[(1, "ann", "Ann")],
        api_deliveries=[
            (1, compact(bo_delivery), "2026-01-01"),
            (2, compact(ann_delivery), "2026-01-02"),
        ],
    )
    load_deliveries(spark, source, root)
    append_source_files(
        source, delivery_pages=make_feed_run(1, "2026-01-03", [bo_delivery])
    )
    stage_deliveries(spark, source, root)
    load_deliveries(spark, source, root)
    assert stored(UNRESOLVED, "id", "update_ts", "superseded") == [
        (1, parse_timestamp("2026-01-03"), False)
    ]
    append_source_files(source, api_couriers=[(1, compact(BO), "2026-01-04")])
    load_couriers(spark, source, root)
    assert collect_sorted_rows(load_deliveries(spark, source, root), "rate") == [(1,)]


def test_staging_applies_custom_cutoff(spark, tmp_path):
    timestamps = [
        "2025-12-31 23:59:59.999999",
        "2026-01-01 00:00:00",
        "yesterday",
        None,
    ]
    records = [{"order_ts": ts} for ts in timestamps]
    source = write_source(
        tmp_path, delivery_pages=make_feed_run(1, "2026-02-01", records)
    )
    staged_df = stage_deliveries(
        spark, source, rules=Rules(cutoff=parse_timestamp("2026-01-01"))
    )
    assert collect_sorted_rows(staged_df, "object_value") == [
        (compact(record),) for record in records[1:]
    ]


def test_new_courier_does_not_reuse_id_referenced_by_ledger(spark, tmp_path):
    source = write_source(
        tmp_path,
        api_couriers=[(1, compact(BO), "2026-01-01")],
        dm_couriers=[(1, "ann", "Ann")],
        dm_courier_ledger=[
            make_ledger_row(n, str(n), "Gone", 7) for n in [*range(2, 40), 2**63 - 1]
        ],
    )
    assert load_couriers(spark, source).where("courier_id = 'bo'").first().id >= 40


def test_new_courier_skips_large_id_referenced_by_ledger(spark, tmp_path):
    source = write_source(
        tmp_path,
        api_couriers=[(1, compact(BO), "2026-01-01")],
        dm_couriers=[(2**62, "ann", "Ann")],
        dm_courier_ledger=[make_ledger_row(1, str(2**62 + 1), "Gone", 7)],
    )
    assert (
        load_couriers(spark, source).where("courier_id = 'bo'").first().id > 2**62 + 1
    )


def test_held_back_ledger_row_keeps_existing_values_until_valid(
    spark, tmp_path, root, stored
):
    source = write_source(
        tmp_path,
        fct_product_sales=[(1, 1, 1, -5, -5)],
        dm_couriers=[(1, "ann", "New name")],
        dm_deliveries=[(1, 1, "d", 1, 5, 0)],
        dm_courier_ledger=[
            make_ledger_row(7, "1", "Old name", 7),
            make_ledger_row(8, "1", "Old name", 9),
        ],
    )
    with pytest.raises(InvalidRowsError):
        refresh_ledger(spark, source, root, strict=True)
    columns = ("id", "courier_name", "orders_total_sum")
    refresh_ledger(spark, source, root)
    assert stored(LEDGER, *columns) == [(7, "Old name", 9), (8, "Old name", 9)]
    assert stored(HELD_BACK, "orders_total_sum", "reason") == [(-5, "negative_amount")]

    append_source_files(source, fct_product_sales=[(1, 1, 1, 105, 105)])
    refresh_ledger(spark, source, root)
    assert stored(LEDGER, *columns) == [(7, "Old name", 100), (8, "Old name", 9)]
    assert stored(HELD_BACK) == []


def test_reassigned_order_recomputes_only_affected_ledger_rows(
    spark, tmp_path, root, stored
):
    payloads = [
        make_delivery("o2", "bo", rate=1),
        make_delivery("o3", "ann", delivery_id="renumbered"),
    ]
    source = write_source(
        tmp_path,
        api_deliveries=[
            (n, compact(payload), "2026-01-01") for n, payload in enumerate(payloads)
        ],
        dm_couriers=[(1, "ann", "Ann"), (2, "bo", "Bo")],
        dm_deliveries=[
            (1, 1, "d", 1, 5, 0),
            (2, 2, "d", 1, 1, 0),
            (3, 3, "d", 1, 5, 0),
        ],
        dm_courier_ledger=[
            make_ledger_row(7, "1", "Old name", 7),
            make_ledger_row(8, "1", "Old name", 8),
        ],
    )
    columns = ("courier_name", "settlement_month", "courier_order_sum")
    recomputed_df = ledger_incremental(spark, source, root)
    assert collect_sorted_rows(recomputed_df, *columns) == [
        ("Ann", 7, 200),
        ("Bo", 7, 100),
    ]
    assert stored(LEDGER, *columns) == [
        ("Bo", 7, 100),
        ("Old name", 7, 200),
        ("Old name", 8, 9),
    ]
    assert ledger_incremental(spark, source, root).isEmpty()
    assert Warehouse.open(spark, root).manifest().version == 1


def test_backfill_overwrites_only_requested_month_partitions(spark, messy, root):
    def get_ledger_files() -> set[str]:
        return set(Warehouse.open(spark, root).manifest().files[LEDGER.name])

    first_rows = collect_sorted_rows(
        ledger_backfill(spark, messy, root, periods=[(2025, 6)])
    )
    assert (
        collect_sorted_rows(ledger_backfill(spark, messy, root, periods=[(2025, 6)]))
        == first_rows
    )
    for month in (6, 7):
        files_before = get_ledger_files()
        ledger_backfill(spark, messy, root, periods=[(2025, month)])
        changed_partitions = {
            tuple(file.split("/")[1:3]) for file in files_before ^ get_ledger_files()
        }
        assert changed_partitions == {("year=2025", f"month={month}")}


def test_initialise_empties_every_layer(spark, messy, root, stored):
    warehouse = Warehouse(spark, messy, root)
    initialise(warehouse)
    assert not any(
        stored(table) for table in (STAGED_DELIVERIES, COURIERS, DELIVERIES, LEDGER)
    )
    assert len(stored(WORKFLOW_STATE)) == 4
    for feed in ("couriers", "deliveries"):
        assert read_settings(warehouse.snapshot(), f"stage_{feed}") == {
            "last_offset": 0
        }
        assert read_watermark(warehouse.snapshot(), f"load_{feed}") == INITIAL_WATERMARK


def test_rebuild_resets_incorrect_watermark(spark, tmp_path, root):
    source = write_source(
        tmp_path,
        api_couriers=[(1, compact(ANN), "2024-05-01")],
        api_deliveries=[(1, compact(make_delivery("o1", "ann")), "2026-01-01")],
        srv_wf_settings=[
            ("load_deliveries", '{"last_update_ts": "2030-01-01 00:00:00"}')
        ],
    )
    assert collect_sorted_rows(
        rebuild_from_staging(spark, source, root), "courier_key"
    ) == [("ann",)]
    assert read_watermark(
        Warehouse.open(spark, root).snapshot(), "load_deliveries"
    ) == parse_timestamp("2026-01-01")


def test_compaction_is_idempotent_and_preserves_load_results(spark, messy, root):
    first_rows = collect_sorted_rows(maintenance.compact_staging(spark, messy, root))
    assert (
        collect_sorted_rows(maintenance.compact_staging(spark, messy, root))
        == first_rows
    )
    loaded_df = load_deliveries(spark, messy, root).drop("id")
    assert_same_rows(loaded_df, run_crosscheck_query("load_deliveries", messy))


def test_payload_migration_is_idempotent(spark, messy, root):
    first_df, second_df = (
        maintenance.payload_to_json(spark, messy, root) for _ in range(2)
    )
    assert collect_sorted_rows(second_df.drop("merged_rows")) == collect_sorted_rows(
        first_df.drop("merged_rows")
    )


def test_payload_migration_merges_repr_and_json_duplicates(spark, tmp_path):
    staged_rows = [(1, repr(ANN), "2026-01-01"), (2, compact(ANN), "2026-01-02")]
    migrated_df = maintenance.payload_to_json(
        spark, write_source(tmp_path, api_couriers=staged_rows)
    )
    assert collect_sorted_rows(migrated_df) == [
        ("couriers", 1, compact(ANN), parse_timestamp("2026-01-02"), True, 2)
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (maintenance.late_delivery_retry, DELIVERIES),
        (maintenance.extend_time_dimension, TIMESTAMPS),
    ],
)
def test_repair_jobs_are_append_only_and_idempotent(
    spark, messy, root, stored, job, table
):
    warehouse = Warehouse(spark, messy, root)
    rows_before = collect_sorted_rows(warehouse.read(table))
    added_count = job(spark, messy, root).count()
    rows_after = stored(table)
    assert rows_after[: len(rows_before)] == rows_before
    assert (
        len({row[0] for row in rows_after})
        == len(rows_after)
        == len(rows_before) + added_count
    )
    assert job(spark, messy, root).isEmpty()
    assert read_watermark(warehouse.snapshot(), "load_deliveries") == DELIVERY_WATERMARK


def test_advancing_watermarks_leaves_no_pending_rows(spark, messy, root):
    first_df, second_df = (
        maintenance.advance_marks(spark, messy, root) for _ in range(2)
    )
    assert collect_sorted_rows(
        second_df, "workflow_key", "old_mark"
    ) == collect_sorted_rows(first_df, "workflow_key", "new_mark")
    assert collect_sorted_rows(second_df, "pending_rows") == [(0,), (0,)]
