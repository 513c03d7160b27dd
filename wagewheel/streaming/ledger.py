"""Compute settlements and tier changes from a stream of core deliveries.

Each batch recomputes only the courier-months affected by its deliveries. A corrected or
reassigned delivery is therefore handled like a new one, and rounding errors cannot accumulate.
Orders, timestamps and sales lines do not trigger a batch here; see `stream_upstream_settlement`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wagewheel.operators.merge import mirror
from wagewheel.operators.narrowing import join_lookup
from wagewheel.operators.ordered import with_window_columns
from wagewheel.pay.ledger import compute_settlements
from wagewheel.pay.months import (
    filter_orders_with_sales,
    get_orders_for_months,
    find_affected_months,
    with_periods,
    with_totals,
)
from wagewheel.pay.orders import filter_known_couriers
from wagewheel.rules import STANDARD_RULES, Rules
from wagewheel.schema import (
    COURIER_MONTH,
    COURIERS,
    DELIVERIES,
    PERIOD,
    SETTLEMENT_COLUMNS,
    Table,
)
from wagewheel.sources.folder import TableReader
from wagewheel.sources.scratch import materialize
from wagewheel.sources.warehouse import Transaction, Warehouse
from wagewheel.streaming.changes import ChangeSet, consume_changes, get_added_rows
from wagewheel.streaming.runner import AVAILABLE_NOW, Schedule, Stream

LIVE_LEDGER = Table("live_ledger", SETTLEMENT_COLUMNS, key=(*PERIOD, "courier_id"))
TIER_CHANGES = Table(
    "tier_changes",
    {
        "id": "bigint",
        "courier_id": "bigint",
        "settlement_year": "int",
        "settlement_month": "int",
        "orders_so_far": "bigint",
        "from_tier": "int",
        "to_tier": "int",
    },
    key=("id",),
)


def stream_ledger(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Update all settlements, payable or not, as deliveries arrive, and return them.

    A delivery that moves the mean rating across a tier boundary reprices the whole month.
    """

    def build_settlements(tables: TableReader, orders_df: DataFrame) -> DataFrame:
        return compute_settlements(
            with_totals(tables, orders_df), tables.read(COURIERS), rules
        )

    stream = Stream("ledger", Warehouse(spark, source, warehouse), schedule)
    return _refresh_affected_months(stream, LIVE_LEDGER, build_settlements, rules)


def stream_tier_changes(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Record each delivery that moves a courier's month-to-date rating into another tier.

    Deliveries are processed in id order. An event is written once, and changes only if
    an earlier delivery in the same month is corrected.
    """

    def build_tier_changes(tables: TableReader, orders_df: DataFrame) -> DataFrame:
        ratings = materialize(
            filter_orders_with_sales(tables, orders_df).select(
                "id", *COURIER_MONTH, "rate"
            )
        )
        running_totals_df = with_window_columns(
            ratings,
            COURIER_MONTH,
            ["id"],
            running={"orders_so_far": "1", "rates_so_far": "rate"},
        )
        tiers_df = running_totals_df.selectExpr(
            "*",
            f"{rules.tariff.tier_number('rates_so_far - rate', 'orders_so_far - 1')} AS from_tier",
            f"{rules.tariff.tier_number('rates_so_far', 'orders_so_far')} AS to_tier",
        )
        changes_df = tiers_df.where("orders_so_far > 1 AND from_tier <> to_tier")
        return filter_known_couriers(changes_df, tables.read(COURIERS))

    stream = Stream("tier_changes", Warehouse(spark, source, warehouse), schedule)
    return _refresh_affected_months(stream, TIER_CHANGES, build_tier_changes, rules)


def _refresh_affected_months(
    stream: Stream,
    table: Table,
    build_rows: Callable[[TableReader, DataFrame], DataFrame],
    rules: Rules,
) -> DataFrame:
    """Overwrite each affected courier-month with `build_rows` applied to its delivered orders."""
    courier_id_expr = f"CAST(courier_id AS {table.columns['courier_id']}) AS courier_id"

    def recompute(transaction: Transaction, change: ChangeSet) -> None:
        if change.starts_over:
            orders_df = with_periods(transaction, change.added.rows, rules)
            transaction.replace(table, build_rows(transaction, orders_df))
            return
        affected_months = find_affected_months(
            transaction, _find_affected_orders(transaction, change), rules
        )
        if affected_months.count:
            recomputed_df = build_rows(
                transaction, get_orders_for_months(transaction, affected_months, rules)
            )
            recomputed_keys = affected_months.derive(
                lambda df: df.selectExpr(courier_id_expr, *PERIOD)
            )
            mirror(transaction, table, recomputed_df, recomputed_keys)

    consume_changes(stream, DELIVERIES, recompute, also_watch=[COURIERS])
    return stream.warehouse.read(table)


def _find_affected_orders(transaction: Transaction, change: ChangeSet) -> DataFrame:
    """Return order and courier ids for changed deliveries (old and new) and changed couriers."""
    deliveries_df = change.added.rows.unionByName(change.removed)
    if COURIERS in change.tables:
        changed_couriers_df = get_added_rows(transaction, change.since, COURIERS).union(
            get_added_rows(change.since, transaction, COURIERS)
        )
        courier_ids_df = changed_couriers_df.selectExpr("id AS courier_id").distinct()
        courier_deliveries_df = join_lookup(
            courier_ids_df, transaction.read(DELIVERIES), ["courier_id"]
        )
        deliveries_df = deliveries_df.unionByName(courier_deliveries_df)
    return deliveries_df.selectExpr("order_id", "array(courier_id) AS courier_ids")
