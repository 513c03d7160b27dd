"""Tests for file exports to downstream systems. The edge-case names are synthetic."""

from __future__ import annotations

import csv
import json

from tests.support import (
    compact,
    make_delivery,
    make_feed_run,
    collect_sorted_rows,
    write_tables,
)
from wagewheel.plans.exports import (
    archive_delivery_records,
    export_delivery_pages,
    export_payout_files,
)
from wagewheel.plans.staging import stage_deliveries
from wagewheel.reports.payloads import parse_deliveries

NAMES = [
    "",
    " ",
    " pad ",
    'a "b", c',
    '""',
    "a\nb",
    "a\r\nb",
    "a\r",
    "a\\",
    "#1",
    "é🚲",
    "null",
]
NAMES += [f"{chr(code)}a{chr(code)}" for code in (0, 0x1A, 0x85, 0x2028, 0xFEFF)] + [
    "x" * 50_000
]


def write_one_order_per_courier(folder, names: list[str], months: list[int]) -> str:
    orders = list(enumerate((c, month) for c in range(len(names)) for month in months))
    return write_tables(
        folder,
        dm_timestamps=[(month, f"2026-0{month}-01", 2026, month) for month in months],
        dm_orders=[(n, f"o{n}", "CLOSED", month) for n, (_, month) in orders],
        fct_product_sales=[(n, 1, 1, 10, 10) for n, _ in orders],
        dm_deliveries=[(n, n, "d", courier, 5, 0) for n, (courier, _) in orders],
        dm_couriers=[(courier, name, name) for courier, name in enumerate(names)],
    )


def test_payout_strings_round_trip_through_spark_and_python_csv_readers(
    spark, tmp_path
):
    source = write_one_order_per_courier(tmp_path / "source", NAMES, [1])
    destination = tmp_path / "payouts"
    exported_df = export_payout_files(spark, source, str(destination))
    assert collect_sorted_rows(exported_df, "courier_key", "courier_name") == sorted(
        (n, n) for n in NAMES
    )

    (file,) = destination.glob("settlement_year=2026/settlement_month=1/*.csv")
    with file.open(encoding="utf-8", newline="") as lines:
        payouts = {
            row["courier_name"]: row["courier_reward_sum"]
            for row in csv.DictReader(lines)
        }
    assert payouts == dict.fromkeys(NAMES, "190.00")


def test_reexporting_a_month_overwrites_only_its_partition(spark, tmp_path):
    destination = tmp_path / "payouts"
    export_payout_files(
        spark,
        write_one_order_per_courier(tmp_path / "a", ["old"], [1, 2]),
        str(destination),
    )
    (destination / "_readme.txt").write_text("put here by payroll")
    source = write_one_order_per_courier(tmp_path / "b", ["new"], [2, 3])
    exported_df = export_payout_files(spark, source, str(destination))
    months = collect_sorted_rows(exported_df, "settlement_month", "courier_name")
    assert months == [(2, "new"), (3, "new")]
    (unchanged_file,) = destination.glob(
        "settlement_year=2026/settlement_month=1/*.csv"
    )
    assert '"old"' in unchanged_file.read_text()
    (replaced_file,) = destination.glob("_replaced/**/*.csv")
    assert replaced_file.parent.name == "settlement_month=2"
    assert (destination / "_readme.txt").exists()


def test_archive_writes_date_partitioned_json_lines_idempotently(spark, tmp_path):
    record = {"address": 'gate [B]\n"ring"\u2028 🚲', "nested": {"x": None}}
    pages = make_feed_run(1, "2026-01-01 23:59", [record, record]) + make_feed_run(
        2, "2026-01-02", [record]
    )
    source = write_tables(tmp_path / "source", delivery_pages=pages)
    destination = tmp_path / "archive"
    for _ in range(2):
        archived_df = archive_delivery_records(spark, source, str(destination))
        assert collect_sorted_rows(archived_df, "payload") == [(compact(record),)] * 3
    (file,) = destination.glob("run_date=2026-01-01/*.json")
    assert [
        json.loads(line)["record_offset"] for line in file.read_bytes().splitlines()
    ] == [0, 1]


def test_each_export_is_staged_as_a_separate_feed_run(spark, tmp_path):
    replay_dir = str(tmp_path / "replay")
    for run_number in (1, 2):
        record = make_delivery(f"o{run_number}", "ann", order_ts="2026-01-01 00:00:00")
        staged_rows = [(1, compact(record), "2026-01-02")]
        source = write_tables(
            tmp_path / f"source{run_number}", api_deliveries=staged_rows
        )
        assert export_delivery_pages(spark, source, replay_dir).count() == 2
        assert (
            stage_deliveries(spark, replay_dir, str(tmp_path / "other")).count()
            == run_number
        )


def test_exported_pages_replay_into_another_warehouse(spark, messy, tmp_path):
    replay_dir = str(tmp_path / "replay")
    target_root = str(tmp_path / "other")
    first_rows, second_rows = (
        collect_sorted_rows(
            export_delivery_pages(spark, messy, replay_dir, page_size=7)
        )
        for _ in "12"
    )
    assert first_rows == second_rows
    stage_deliveries(spark, replay_dir, target_root)
    original_df = parse_deliveries(spark, messy).where("order_ts >= '2025-06-20'")
    replayed_df = parse_deliveries(spark, target_root)
    assert collect_sorted_rows(
        replayed_df.drop("id", "update_ts")
    ) == collect_sorted_rows(original_df.drop("id", "update_ts"))

    pages = collect_sorted_rows(
        spark.read.parquet(f"{replay_dir}/delivery_pages.parquet"),
        "page_offset",
        "body",
    )
    timestamps = [
        record["order_ts"] for _, body in pages for record in json.loads(body)
    ]
    assert timestamps == sorted(timestamps)
    assert {len(json.loads(body)) for _, body in pages[:-2]} == {7}
