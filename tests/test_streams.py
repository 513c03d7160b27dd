"""Streaming results match batch results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

from collections import defaultdict
from contextlib import contextmanager
from itertools import count
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from tests.support import (
    assert_same_rows,
    compact,
    make_delivery,
    make_feed_run,
    append_source_files,
    collect_sorted_rows,
    run_crosscheck_query,
    write_tables,
)
from wagewheel import Schedule, Warehouse, initialise, start_settlement_stream
from wagewheel.catalog import STREAMS
from wagewheel.feeds import DELIVERY_FEED, FEEDS
from wagewheel.schema import COURIERS, DELIVERIES, QUARANTINE
from wagewheel.sources.state import read_settings
from wagewheel.streaming.core import stream_load_couriers
from wagewheel.streaming.settlement import (
    open_pages_table,
    stream_settlement,
    stream_stage_deliveries,
)

ONE_FILE_AT_A_TIME = Schedule(interval=None, max_files_per_batch=1)
# Stream name -> (reference SQL statement, streaming source tables).
CASES = {
    "stream_settlement": ("stream_settlement", ["courier_pages", "delivery_pages"]),
    "stream_upstream_settlement": (
        "stream_upstream_settlement",
        ["dm_orders", "dm_timestamps", "fct_product_sales"],
    ),
    "stream_stage_deliveries": ("stage_deliveries", ["delivery_pages"]),
    "stream_load_couriers": ("stream_load_couriers", ["api_couriers"]),
    "stream_late_orders": ("stream_late_orders", ["api_deliveries", "dm_orders"]),
    "stream_order_totals": ("stream_order_totals", ["fct_product_sales"]),
    "stream_intake_windows": ("stream_intake_windows", ["api_deliveries"]),
    "stream_ledger": ("courier_ledger", ["dm_deliveries"]),
    "stream_tier_changes": ("stream_tier_changes", ["dm_deliveries"]),
}


def shuffle_arrival_order(table: str, rows: list[tuple], rng: Random) -> list[tuple]:
    """Shuffle rows, keeping delivery ids and each run's page ids in ascending order."""
    if table == "dm_deliveries":
        return sorted(rows, key=lambda row: row[0])
    shuffled = rng.sample(rows, len(rows))
    if not table.endswith("_pages"):
        return shuffled
    pages_by_run = defaultdict(list)
    for row in rows:
        pages_by_run[row[1]].append(row)
    return [pages_by_run[row[1]].pop(0) for row in shuffled]


@contextmanager
def crash_at(transaction_number: int, *, after_commit: bool):
    """Fail the stream in its n-th transaction, just before or just after the commit."""
    original_transaction = Warehouse.transaction
    counter = count(1)

    @contextmanager
    def failing_transaction(self):
        should_fail = next(counter) == transaction_number
        with original_transaction(self) as transaction:
            yield transaction
            if should_fail and not after_commit:
                raise OSError("simulated crash")
        if should_fail:
            raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "transaction", failing_transaction)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            yield


def assert_layers_match_batch_run(warehouse: Warehouse, source: str) -> None:
    for feed in FEEDS:
        staged_df = warehouse.read(feed.staging).drop("id")
        assert_same_rows(staged_df, run_crosscheck_query(feed.stage_workflow, source))
    courier_keys_df = warehouse.read(COURIERS).selectExpr(
        "courier_id AS courier_key", "id AS courier_id"
    )
    deliveries_df = warehouse.read(DELIVERIES).join(
        courier_keys_df, "courier_id", "left"
    )
    assert_same_rows(
        deliveries_df.drop("id", "courier_id"),
        run_crosscheck_query("settlement_restart", source),
    )


def test_late_run_is_loaded_without_overwriting_newer_payloads(spark, tmp_path):
    newer_deliveries = [
        make_delivery("o1", "ann", rate=5),
        make_delivery("o3", "bo", rate=3),
    ]
    source = write_tables(
        tmp_path / "source",
        dm_orders=[(n, f"o{n}", "CLOSED", 1) for n in (1, 2, 3, 4)],
        dm_couriers=[(1, "ann", "Ann")],
        srv_wf_settings=[
            ("load_deliveries", '{"last_update_ts": "2026-01-01 00:00:00"}')
        ],
        delivery_pages=make_feed_run(3, "2026-03-01", newer_deliveries),
    )
    warehouse = Warehouse(spark, source, str(tmp_path / "warehouse"))
    stream_settlement(spark, source, warehouse.root)

    late_run = make_feed_run(
        2,
        "2026-02-01",
        [make_delivery("o1", "ann", 1)],
        [make_delivery("o2", "ann", 2), {}],
    )
    pre_watermark_run = make_feed_run(1, "2025-12-01", [make_delivery("o4", "ann")])
    courier_run = make_feed_run(1, "2026-02-01", [{"_id": "bo", "name": "Bo"}])
    append_source_files(
        source, delivery_pages=late_run + pre_watermark_run, courier_pages=courier_run
    )
    stream_settlement(spark, source, warehouse.root)
    assert collect_sorted_rows(warehouse.read(DELIVERIES), "order_id", "rate") == [
        (1, 5),
        (2, 2),
        (3, 3),
    ]
    assert read_settings(warehouse.snapshot(), "stage_deliveries") == {"last_offset": 2}


def test_run_is_staged_exactly_once_when_finished(spark, tmp_path):
    first_page, last_page = make_feed_run(1, "2026-03-01", [{"n": 1}])
    retried_pages = [
        (1002, *first_page[1:4], compact([{"n": 2}])),
        (1003, *last_page[1:]),
    ]
    source = write_tables(tmp_path / "source")
    warehouse = Warehouse(spark, source, str(tmp_path / "warehouse"))
    row_counts = []
    for pages in ([first_page], [last_page], retried_pages):
        append_source_files(source, delivery_pages=pages)
        staged_df = stream_stage_deliveries(spark, source, warehouse.root)
        row_counts.append(
            (staged_df.count(), warehouse.read(open_pages_table(DELIVERY_FEED)).count())
        )
    assert row_counts == [(0, 1), (1, 0), (1, 0)]


def test_courier_keeps_id_and_latest_name_across_batches(spark, tmp_path):
    def make_payload(payload_id: int, name: str | None) -> tuple:
        return (
            payload_id,
            compact({"_id": "a", "name": name}),
            f"2026-01-0{payload_id}",
        )

    source = write_tables(tmp_path / "source", api_couriers=[make_payload(2, "second")])
    warehouse = Warehouse(spark, source, str(tmp_path / "warehouse"))
    original_id = stream_load_couriers(spark, source, warehouse.root).first().id
    append_source_files(
        source, api_couriers=[make_payload(3, "third"), make_payload(4, None)]
    )
    append_source_files(source, api_couriers=[make_payload(1, "first")])
    couriers_df = stream_load_couriers(
        spark, source, warehouse.root, schedule=ONE_FILE_AT_A_TIME
    )
    assert collect_sorted_rows(couriers_df) == [(original_id, "a", "third")]
    assert collect_sorted_rows(warehouse.read(QUARANTINE), "id", "reason") == [
        (4, "missing_name")
    ]


def test_warehouse_and_checkpoint_cannot_get_out_of_sync(spark, empty, tmp_path):
    warehouse = Warehouse(spark, empty, str(tmp_path))
    with warehouse.transaction() as transaction:
        transaction.claim_batch("settlement", 0)
    with pytest.raises(FileNotFoundError, match="_checkpoints"):
        start_settlement_stream(warehouse)
    with pytest.raises(ValueError, match="new folder"):
        initialise(warehouse)


def test_processing_time_stream_stays_active_and_ingests_new_files(spark, tmp_path):
    source = write_tables(tmp_path / "source")
    warehouse = Warehouse(spark, source, str(tmp_path / "warehouse"))
    query = start_settlement_stream(warehouse, schedule=Schedule("1 second"))
    try:
        query.processAllAvailable()
        append_source_files(
            source,
            courier_pages=make_feed_run(1, "2026-02-01", [{"_id": "bo", "name": "Bo"}]),
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted_rows(warehouse.read(COURIERS), "courier_id") == [("bo",)]
