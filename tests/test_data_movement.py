"""Tests that loads and upserts avoid unnecessary shuffles and writes. Payloads are synthetic."""

from __future__ import annotations

import random

import pytest

from tests.support import (
    compact,
    make_delivery,
    create_df,
    append_source_files,
    collect_sorted_rows,
    settings,
    shuffled_rows,
    write_tables,
)
from wagewheel import tuning
from wagewheel.operators.merge import upsert
from wagewheel.operators.narrowing import filter_by_ids
from wagewheel.plans.loading import load_deliveries
from wagewheel.schema import UNRESOLVED, Table
from wagewheel.sources.scratch import materialize
from wagewheel.sources.warehouse import Warehouse

EARLY = "2026-01-01 00:00:00"
LATE = "2026-01-02 00:00:00"
COURIERS = [(1, "ann", "Ann")]
NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_load_does_not_copy_or_shuffle_valid_payload_text(spark, tmp_path):
    rng = random.Random(0)
    payloads = [
        compact(make_delivery(f"o{n}", "ann", address=rng.randbytes(5000).hex()))
        for n in range(200)
    ]
    source = write_tables(
        tmp_path / "source",
        dm_couriers=COURIERS,
        dm_orders=[(n, f"o{n}", "CLOSED", 1) for n in range(200)],
    )
    # Write one file per core, as in a large table, so rows are parsed without repartitioning.
    num_files = spark.sparkContext.defaultParallelism
    for file_index in range(num_files):
        append_source_files(
            source,
            api_deliveries=[
                (n, payloads[n], LATE) for n in range(file_index, 200, num_files)
            ],
        )
    with shuffled_rows(spark, tmp_path) as sum_metric:
        loaded_df = load_deliveries(spark, source)
    assert collect_sorted_rows(loaded_df, "order_id", "delivery_id") == [
        (n, f"d-o{n}") for n in range(200)
    ]
    assert (
        sum_metric("Shuffle Bytes Written") + sum_metric("Bytes Written")
        < sum(map(len, payloads)) / 10
    )


@pytest.mark.parametrize("broadcast_keys", [1, 100])
def test_payload_text_breaks_ties_and_is_retained_for_unresolved_rows(
    spark, tmp_path, broadcast_keys
):
    staged_rows = [
        (1, compact(make_delivery("tied", "ann", rate=4)), LATE),
        (2, compact(make_delivery("tied", "ann", rate=2)), LATE),
        (3, compact(make_delivery("tied", "ann", rate=5)), EARLY),
        (4, compact(make_delivery("rivals", "abe")), LATE),
        (5, compact(make_delivery("rivals", "ann")), LATE),
        (6, compact(make_delivery("rivals", "zoe")), LATE),
        (7, compact(make_delivery("absent", "ann")), LATE),
        (7, compact(make_delivery("one id", "ann", rate=1)), LATE),
        (7, compact(make_delivery("one id", "ann", rate=3)), LATE),
    ]
    source = write_tables(
        tmp_path / "source",
        api_deliveries=staged_rows,
        dm_couriers=COURIERS,
        dm_orders=[
            (n, key, "CLOSED", 1) for n, key in enumerate(["tied", "rivals", "one id"])
        ],
    )
    root = str(tmp_path / "warehouse")
    with settings(spark, {tuning.BROADCAST_KEYS.setting: broadcast_keys}):
        loaded_df = load_deliveries(spark, source, root)
    assert collect_sorted_rows(loaded_df, "order_id", "rate") == [
        (0, 4),
        (1, 5),
        (2, 3),
    ]
    unresolved_df = Warehouse.open(spark, root).read(UNRESOLVED)
    assert collect_sorted_rows(unresolved_df, "id", "object_value", "superseded") == [
        (*staged_rows[3][:2], True),
        (*staged_rows[5][:2], False),
        (*staged_rows[6][:2], False),
    ]


def test_large_upsert_does_not_shuffle_existing_rows_twice(spark, tmp_path):
    table = Table(
        "items", {"id": "bigint", "key": "string", "size": "int"}, ("key",), serial=True
    )
    warehouse = Warehouse(spark, write_tables(tmp_path / "source"))
    existing_df = spark.range(2000).selectExpr("id", "string(id) AS key", "0 AS size")
    updates_df = existing_df.where("id % 4 = 0").selectExpr("key", "1 AS size")
    with warehouse.transaction() as transaction:
        transaction.replace(table, existing_df)
    with (
        settings(spark, {tuning.BROADCAST_KEYS.setting: 100, **NO_AUTO_BROADCAST}),
        shuffled_rows(spark, tmp_path) as sum_metric,
        warehouse.transaction() as transaction,
    ):
        upsert(transaction, table, updates_df)
    assert collect_sorted_rows(warehouse.read(table)) == [
        (n, str(n), int(n % 4 == 0)) for n in range(2000)
    ]
    assert sum_metric() < 3000


@pytest.mark.parametrize("broadcast_keys", [2, 10, 1000])
def test_filter_by_ids_is_exact_across_broadcast_thresholds(spark, broadcast_keys):
    expected_ids = [-(2**63), *range(-129, 130, 2), 2**63 - 1]
    ids = [None, -(2**63), 1 - 2**63, *range(-200, 200), 2**63 - 2, 2**63 - 1]
    lookup_df = materialize(
        create_df(spark, zip([None, *expected_ids, 1]), id="bigint")
    )
    with settings(spark, {tuning.BROADCAST_KEYS.setting: broadcast_keys}):
        filtered_df = filter_by_ids(
            create_df(spark, zip(ids), id="bigint"), lookup_df, "id"
        )
    assert collect_sorted_rows(filtered_df) == list(zip(expected_ids))
