"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from tests.support import (
    make_delivery,
    make_feed_run,
    collect_sorted_rows,
    write_tables,
)
from wagewheel import Warehouse, cli
from wagewheel.schema import LEDGER


@pytest.fixture
def folders(spark, tmp_path, monkeypatch) -> list[str]:
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    source = write_tables(
        tmp_path / "source",
        courier_pages=make_feed_run(1, "2026-01-01", [{"_id": "ann", "name": "Ann"}]),
        delivery_pages=make_feed_run(1, "2026-01-01", [make_delivery("o1", "ann")]),
        dm_timestamps=[(1, "2025-03-01", 2025, 3)],
        dm_orders=[(1, "o1", "CLOSED", 1)],
        fct_product_sales=[(1, 1, 1, 1000, 1000)],
    )
    return ["--source", source, "--warehouse", str(tmp_path / "warehouse")]


def test_end_to_end_from_init_to_payout_export(spark, tmp_path, folders, capsys):
    rule_args = ["--cutoff", "2025-01-01", "--payout-share", "0.5"]
    warehouse_path = folders[-1]
    cli.main(["init", *folders])
    cli.main(["run", "settlement_run", *folders, *rule_args, "--strict"])
    assert collect_sorted_rows(
        Warehouse.open(spark, warehouse_path).read(LEDGER), "courier_reward_sum"
    ) == [(100,)]

    cli.main(["run", "ledger_backfill", *folders, "--periods", "2025-03"])
    assert collect_sorted_rows(
        Warehouse.open(spark, warehouse_path).read(LEDGER), "courier_reward_sum"
    ) == [(190,)]

    cli.main(["report", "courier_ledger", warehouse_path, *rule_args])
    assert "Ann" in capsys.readouterr().out
    cli.main(
        [
            "export",
            "export_payout_files",
            warehouse_path,
            str(tmp_path / "payouts"),
            *rule_args,
        ]
    )
    assert list(tmp_path.glob("payouts/settlement_year=2025/settlement_month=3/*.csv"))


def test_stream_until_drained(spark, tmp_path, folders):
    output = str(tmp_path / "totals")
    cli.main(
        [
            "stream",
            "stream_order_totals",
            *folders,
            "--until-drained",
            "--output",
            output,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output)) == [(1, 1, 0, 1000)]


def test_table_commands(folders, capsys):
    cli.main(["run", "stage_couriers", *folders])
    cli.main(["repack", folders[-1], "api_couriers"])
    cli.main(["table", folders[-1], "api_couriers"])
    assert '"name":"Ann"' in capsys.readouterr().out
    cli.main(["retired-files", folders[-1], "--keep-versions", "1"])
    assert capsys.readouterr().out.count("/api_couriers/") == 1


def test_rejects_unsupported_query_option(folders, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "stage_couriers", *folders, "--strict"])
    assert "stage_couriers takes no strict" in capsys.readouterr().err
