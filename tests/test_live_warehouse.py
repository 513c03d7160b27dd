"""Tests for repeated job and stream runs against one warehouse. All names are fictional."""

from __future__ import annotations

import logging
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    parse_timestamp,
    compact,
    make_delivery,
    make_feed_run,
    append_source_files,
    collect_sorted_rows,
    settings,
    shuffled_rows,
    write_tables,
)
from wagewheel import (
    InvalidRowsError,
    Rules,
    Warehouse,
    catalog,
    courier_ledger,
    settlement_run,
)
from wagewheel.operators.merge import upsert
from wagewheel.plans.exports import export_payout_files
from wagewheel.plans.ledger import (
    ledger_backfill,
    ledger_sales_corrections,
    refresh_ledger,
)
from wagewheel.plans.maintenance import extend_time_dimension
from wagewheel.plans.settlement import rebuild_from_staging, settlement_catch_up
from wagewheel.plans.staging import stage_couriers, stage_deliveries
from wagewheel.schema import DELIVERIES, HELD_BACK, LEDGER
from wagewheel.sources.state import read_watermark
from wagewheel.streaming.aggregates import stream_intake_windows
from wagewheel.streaming.core import stream_late_orders, stream_load_couriers
from wagewheel.streaming.ledger import stream_ledger, stream_tier_changes

ANN = {"_id": "ann", "name": "Ann"}
BO = {"_id": "bo", "name": "Bo"}
BASE_TABLES = {
    "dm_timestamps": [(1, "2025-07-01", 2025, 7), (2, "2025-08-01", 2025, 8)],
    "dm_orders": [
        (1, "o1", "CLOSED", 1),
        (2, "o2", "CLOSED", 1),
        (3, "o3", "CLOSED", 2),
    ],
    "fct_product_sales": [(order, 1, 1, 1000, 1000) for order in (1, 2, 3, 4)],
    "dm_couriers": [(7, "ann", "Ann")],
    "dm_deliveries": [(1, 1, "d-o1", 7, 5, 0), (2, 3, "d-o3", 7, 5, 0)],
}
PAY_COLUMNS = ("settlement_month", "orders_total_sum")


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "warehouse")


def write_source(tmp_path, **tables) -> str:
    return write_tables(tmp_path / "source", **BASE_TABLES | tables)


def test_streaming_ledger_matches_batch_after_loads_corrections_and_rebuild(
    spark, tmp_path, root
):
    source = write_source(tmp_path)

    def assert_stream_matches_batch(expected_names: list[str]) -> None:
        streamed_rows = collect_sorted_rows(stream_ledger(spark, source, root))
        assert streamed_rows == collect_sorted_rows(courier_ledger(spark, root))
        assert sorted(row[1] for row in streamed_rows) == expected_names

    assert_stream_matches_batch(["Ann", "Ann"])
    append_source_files(
        source,
        delivery_pages=make_feed_run(1, "2026-01-01", [make_delivery("o2", "ann", 1)]),
    )
    settlement_run(spark, source, root)
    assert_stream_matches_batch(["Ann", "Ann"])
    assert collect_sorted_rows(
        stream_tier_changes(spark, source, root), "from_tier", "to_tier"
    ) == [(4, 1)]

    append_source_files(
        source,
        courier_pages=make_feed_run(2, "2026-01-02", [ANN | {"name": "Anne"}, BO]),
        delivery_pages=make_feed_run(
            2, "2026-01-02", [make_delivery("o2", "ann"), make_delivery("o3", "bo")]
        ),
    )
    settlement_run(spark, source, root)
    assert_stream_matches_batch(["Anne", "Bo"])
    assert stream_tier_changes(spark, source, root).isEmpty()
    rebuild_from_staging(spark, source, root)
    assert_stream_matches_batch(["Anne", "Bo"])

    version = Warehouse.open(spark, root).manifest().version
    stream_ledger(spark, source, root)
    assert Warehouse.open(spark, root).manifest().version == version


def test_payload_streams_read_newly_staged_payloads(spark, tmp_path, root):
    first_delivery = make_delivery("o1", "ann", 2)
    source = write_source(
        tmp_path, api_deliveries=[(1, compact(first_delivery), "2026-01-01")]
    )

    def collect_windows() -> list[tuple]:
        return collect_sorted_rows(
            stream_intake_windows(spark, source, root), "window_start", "payloads"
        )

    assert collect_windows() == [(parse_timestamp("2026-01-01"), 1)]
    append_source_files(
        source,
        delivery_pages=make_feed_run(1, "2026-01-02", [make_delivery("o2", "bo"), {}]),
    )
    stage_deliveries(spark, source, root)
    assert collect_windows() == [
        (parse_timestamp("2026-01-01"), 1),
        (parse_timestamp("2026-01-02"), 2),
    ]
    append_source_files(
        source, delivery_pages=make_feed_run(2, "2026-01-03", [first_delivery])
    )
    stage_deliveries(spark, source, root)
    assert collect_windows() == [
        (parse_timestamp("2026-01-02"), 2),
        (parse_timestamp("2026-01-03"), 1),
    ]

    append_source_files(source, courier_pages=make_feed_run(1, "2026-01-02", [BO]))
    stage_couriers(spark, source, root)
    assert collect_sorted_rows(
        stream_load_couriers(spark, source, root), "courier_id"
    ) == [("ann",), ("bo",)]
    assert collect_sorted_rows(
        stream_late_orders(spark, source, root), "order_id", "rate"
    ) == [(1, 2), (2, 5)]


@pytest.mark.parametrize("name", ["stream_settlement", "stream_upstream_settlement"])
def test_refunds_and_late_orders_are_settled_without_new_feed_pages(
    spark, tmp_path, root, name
):
    source = write_source(
        tmp_path,
        dm_orders=[*BASE_TABLES["dm_orders"], (4, "o4", "OPEN", 3)],
        dm_deliveries=[*BASE_TABLES["dm_deliveries"], (3, 4, "d-o4", 7, 5, 0)],
    )

    def append_and_run(**tables) -> list[tuple]:
        append_source_files(source, **tables)
        return collect_sorted_rows(
            catalog.STREAMS[name](spark, source, root), *PAY_COLUMNS
        )

    assert append_and_run() == [(7, 1000), (8, 1000)]
    refunds = [(1, 1, 1, -300, -300), (3, 1, 1, -1001, -1001)]
    assert append_and_run(
        fct_product_sales=refunds, dm_orders=[(4, "o4", "CLOSED", 3)]
    ) == [(7, 700)]
    assert append_and_run(dm_timestamps=[(3, "2025-09-01", 2025, 9)]) == [
        (7, 700),
        (9, 1000),
    ]
    assert collect_sorted_rows(
        Warehouse.open(spark, root).read(HELD_BACK), *PAY_COLUMNS
    ) == [(8, -1)]
    streamed_rows = collect_sorted_rows(Warehouse.open(spark, root).read(LEDGER))
    assert collect_sorted_rows(refresh_ledger(spark, source, root)) == streamed_rows


def test_upstream_orders_settle_in_correct_month_after_time_dimension_extension(
    spark, tmp_path, root
):
    delivery = make_delivery("o1", "ann", order_ts="2025-08-15 10:00:00")
    source = write_source(
        tmp_path, api_deliveries=[(1, compact(delivery), "2026-01-01")]
    )
    assert extend_time_dimension(spark, source, root).count() == 1
    append_source_files(
        source,
        dm_timestamps=[(3, "2025-12-01", 2025, 12)],
        dm_orders=[(4, "o4", "CLOSED", 3)],
        dm_deliveries=[(3, 4, "d-o4", 7, 5, 0)],
    )
    assert collect_sorted_rows(courier_ledger(spark, root), *PAY_COLUMNS) == [
        (7, 1000),
        (8, 1000),
        (12, 1000),
    ]


def test_export_removes_payout_file_for_newly_held_back_month(spark, tmp_path):
    source = write_source(tmp_path)
    destination = tmp_path / "payouts"
    export_payout_files(spark, source, str(destination))
    append_source_files(source, fct_product_sales=[(1, 1, 1, -2000, -2000)])
    exported_df = export_payout_files(spark, source, str(destination))
    assert collect_sorted_rows(exported_df, "settlement_month") == [(8,)]
    payout_files = destination.glob("settlement_year=*/*/*.csv")
    assert [file.parent.name for file in payout_files] == ["settlement_month=8"]


def test_each_ledger_partition_has_one_active_directory(spark, messy, root):
    for job in (refresh_ledger, ledger_backfill, refresh_ledger):
        job(spark, messy, root)
        files = Warehouse.open(spark, root).manifest().files[LEDGER.name]
        partition_versions = {tuple(file.split("/")[1:4]) for file in files}
        versions_per_month = Counter(version[:2] for version in partition_versions)
        assert (
            versions_per_month[("year=2025", "month=6")]
            == max(versions_per_month.values())
            == 1
        )


def test_upserting_latest_deliveries_rewrites_few_files(spark, empty, root):
    warehouse = Warehouse(spark, empty, root)

    def upsert_deliveries(start_id: int, rate: int) -> set[str]:
        deliveries_df = spark.range(start_id, 20_000).selectExpr(
            "id AS order_id",
            "'d' AS delivery_id",
            "1 AS courier_id",
            f"{rate} rate",
            "0 tip_sum",
        )
        with warehouse.transaction() as transaction:
            upsert(transaction, DELIVERIES, deliveries_df.repartition(8))
        return set(warehouse.manifest().files[DELIVERIES.name])

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        files_before = upsert_deliveries(0, rate=5)
        files_after = upsert_deliveries(19_960, rate=4)
    assert len(files_before) == 8 and len(files_before - files_after) == 1


def test_late_run_is_reported_and_caught_up_once(spark, tmp_path, root, caplog):
    watermark = '{"last_update_ts": "2026-02-01 00:00:00"}'
    late_run = make_feed_run(
        1, "2026-01-01", [make_delivery("o2", "ann"), make_delivery("o3", "ann")]
    )
    source = write_source(
        tmp_path,
        delivery_pages=late_run,
        srv_wf_settings=[("load_deliveries", watermark)],
    )
    with caplog.at_level(logging.WARNING):
        stage_deliveries(spark, source, root)
    assert "deliveries: 2 payloads were staged behind the mark" in caplog.text
    for caught_up_count in (1, 0):
        ledger = collect_sorted_rows(
            settlement_catch_up(spark, source, root), *PAY_COLUMNS, "caught_up_orders"
        )
        assert ledger == [(7, 2000, caught_up_count), (8, 1000, 0)]
    assert read_watermark(
        Warehouse.open(spark, root).snapshot(), "load_deliveries"
    ) == parse_timestamp("2026-02-01")


def test_run_is_restaged_only_for_earlier_cutoff(spark, tmp_path, root):
    records = [{"order_ts": "2025-01-01 00:00:00"}, {"order_ts": "2026-01-01 00:00:00"}]
    source = write_source(
        tmp_path, delivery_pages=make_feed_run(1, "2026-02-01", records)
    )
    assert stage_deliveries(spark, source, root).count() == 1
    assert stage_deliveries(spark, source, root, rules=Rules(cutoff=None)).count() == 2


def test_sales_corrections_update_only_affected_months_and_are_idempotent(
    spark, tmp_path, root
):
    lines = [
        (1, 1000, "2025-07-01"),
        (3, 10, "2026-10-01"),
        (1, -1, "2026-10-01 00:00:00.000001"),
    ]
    journal = [
        (n, order, 1, 1, total, total, ts) for n, (order, total, ts) in enumerate(lines)
    ]
    source = write_source(tmp_path, sales_journal=journal)
    assert collect_sorted_rows(
        ledger_sales_corrections(spark, source, root), *PAY_COLUMNS
    ) == [(7, 999)]
    assert ledger_sales_corrections(spark, source, root).isEmpty()
    warehouse = Warehouse.open(spark, root)
    assert (
        warehouse.manifest().version,
        collect_sorted_rows(warehouse.read(LEDGER), *PAY_COLUMNS),
    ) == (1, [(7, 999)])


@pytest.mark.parametrize(
    "name",
    [
        "settlement_first_run",
        "settlement_catch_up",
        "rebuild_from_staging",
        "ledger_incremental",
        "stream_settlement",
    ],
)
def test_strict_job_fails_on_invalid_payload(spark, tmp_path, root, name):
    pages = make_feed_run(1, "2026-01-01", [{}])
    source = write_source(
        tmp_path, api_deliveries=[(1, "{}", "2026-01-01")], courier_pages=pages
    )
    with pytest.raises(
        (InvalidRowsError, StreamingQueryException), match="1 invalid rows"
    ):
        (catalog.JOBS | catalog.STREAMS)[name](spark, source, root, strict=True)
    assert Warehouse(spark, source, root).read(LEDGER).isEmpty()


@pytest.fixture
def long_history(tmp_path) -> str:
    """Write 5,000 orders for July 2025, plus two each for June 2025 and the latest month."""
    dates = ["2025-07-01"] * 5000 + ["2025-06-25"] * 2 + ["2026-03-01"] * 2
    order_ids = range(len(dates))
    return write_tables(
        tmp_path / "source",
        dm_timestamps=[
            (n, date, parse_timestamp(date).year, parse_timestamp(date).month)
            for n, date in enumerate(dates)
        ],
        dm_orders=[(n, f"o{n}", "CLOSED", n) for n in order_ids],
        fct_product_sales=[(n, 1, 1, 10, 10) for n in order_ids],
        dm_couriers=[(7, "ann", "Ann")],
        dm_deliveries=[(n, n, "d", 7, 5, 0) for n in order_ids[:-1]],
        api_deliveries=[(1, compact(make_delivery("o5002", "ann", 1)), "2026-04-01")],
    )


@pytest.mark.parametrize("name", ["ledger_last_week", "ledger_backfill"])
def test_short_date_range_avoids_full_table_shuffle(
    spark, long_history, tmp_path, as_if_large, name
):
    with shuffled_rows(spark, tmp_path) as count_shuffled_rows:
        assert (catalog.REPORTS | catalog.JOBS)[name](spark, long_history).count() == 1
    assert 0 < count_shuffled_rows() < 500


@pytest.mark.parametrize(
    "name", ["stream_ledger", "stream_settlement", "stream_order_totals"]
)
def test_small_batch_avoids_full_table_shuffle(
    spark, long_history, tmp_path, root, as_if_large, name
):
    catalog.STREAMS[name](spark, long_history, root)
    append_source_files(
        long_history,
        fct_product_sales=[(5002, 1, 1, -1, -1)],
        dm_deliveries=[(5003, 5003, "d", 7, 5, 0)],
        delivery_pages=make_feed_run(1, "2026-04-02", [make_delivery("o5003", "ann")]),
    )
    with shuffled_rows(spark, tmp_path) as count_shuffled_rows:
        catalog.STREAMS[name](spark, long_history, root)
    assert 0 < count_shuffled_rows() < 500


def test_incremental_staging_does_not_shuffle_previous_runs(
    spark, tmp_path, root, as_if_large
):
    large_run = make_feed_run(0, "2026-01-01", *([{"n": n}] for n in range(900)))
    source = write_source(tmp_path, delivery_pages=large_run)
    stage_deliveries(spark, source, root)
    append_source_files(
        source, delivery_pages=make_feed_run(1, "2026-01-02", [{"n": -1}])
    )
    with shuffled_rows(spark, tmp_path) as count_shuffled_rows:
        staged_df = stage_deliveries(spark, source, root)
    assert count_shuffled_rows() < 100 and staged_df.count() == 901
