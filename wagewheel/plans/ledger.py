"""Jobs that build the ledger from the core tables: full refresh, incremental refresh and backfill.

A settlement with a null or negative amount is never paid. It is quarantined in the held-back
table with a reason, and is removed from that table once it passes validation.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wagewheel.errors import InvalidRowsError
from wagewheel.feeds import DELIVERY_FEED
from wagewheel.operators.merge import delete_where, mirror, upsert
from wagewheel.pay.ledger import (
    HOLD_REASON,
    as_ledger_keys,
    compute_settlements,
    compute_current_settlements,
)
from wagewheel.pay.months import (
    filter_orders_with_sales,
    period_condition,
    get_orders_for_months,
    get_due_orders_where,
    find_repriced_deliveries,
    find_affected_months,
    with_courier_ids,
    with_totals,
)
from wagewheel.plans.loading import merge_deliveries
from wagewheel.rules import STANDARD_RULES, Rules
from wagewheel.schema import (
    COURIERS,
    DELIVERIES,
    HELD_BACK,
    LEDGER,
    SALES,
    SALES_JOURNAL,
    SETTLEMENT_COLUMNS,
    Table,
)
from wagewheel.session import run_concurrently
from wagewheel.sources.scratch import Materialized, materialize
from wagewheel.sources.state import find_watermark, read_watermark, set_watermark
from wagewheel.sources.warehouse import Transaction, Warehouse

_log = logging.getLogger(__name__)

# The month before the standard cut-off and the month that contains it.
DEFAULT_BACKFILL = ((2025, 5), (2025, 6))
SALES_WORKFLOW = "ledger_sales_corrections"


def merge_ledger(transaction: Transaction, rules: Rules, strict: bool = False) -> None:
    """Recompute every settlement since the cut-off and upsert the payable ones."""
    _publish(
        transaction,
        _validate_settlements(compute_current_settlements(transaction, rules), strict),
    )


def reprice(
    transaction: Transaction,
    affected_orders: DataFrame,
    rules: Rules,
    strict: bool = False,
    *,
    sales: Table = SALES,
    lasting: bool = False,
) -> DataFrame:
    """Recompute and upsert the courier-months of the affected `order_id`s and their `courier_ids`.

    Returns the payable settlements, which are readable after the commit only if `lasting` is set.
    """
    months = find_affected_months(transaction, affected_orders, rules)
    if not months.count:
        return LEDGER.empty(transaction.spark).select(*SETTLEMENT_COLUMNS)
    orders = with_totals(
        transaction, get_orders_for_months(transaction, months, rules), sales
    )
    settlements = _validate_settlements(
        compute_settlements(orders, transaction.read(COURIERS), rules), strict, lasting
    )
    _publish(transaction, settlements, months.derive(as_ledger_keys))
    return _filter_payable(settlements).select(*SETTLEMENT_COLUMNS)


def refresh_ledger(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
    strict: bool = False,
) -> DataFrame:
    """Upsert the settlements since the cut-off into the ledger and return the whole ledger.

    Existing rows get updated measures but keep their id and original courier name. No
    ledger row is deleted. With `strict`, a settlement that would be held back raises
    InvalidRowsError and nothing is committed.
    """
    store = Warehouse(spark, source, warehouse)
    with store.transaction() as transaction:
        merge_ledger(transaction, rules, strict)
    return store.read(LEDGER)


def ledger_incremental(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
    strict: bool = False,
) -> DataFrame:
    """Load new deliveries, reprice only the affected courier-months, and return the payable ones.

    A new delivery, or a change of courier, rating or tip, affects the order's month for both
    the new and the previous courier. The load and ledger update commit atomically, so a crash
    cannot skip an affected month. With `strict`, an invalid payload or an unpayable settlement
    raises InvalidRowsError and nothing is committed.
    """
    with Warehouse(spark, source, warehouse).transaction() as transaction:
        previous_df = transaction.read(DELIVERIES)
        watermark = read_watermark(transaction, DELIVERY_FEED.load_workflow)
        changed = merge_deliveries(transaction, watermark, strict).changed
        affected_orders = filter_orders_with_sales(
            transaction, find_repriced_deliveries(previous_df, changed)
        )
        return reprice(transaction, affected_orders, rules, strict, lasting=True)


def ledger_sales_corrections(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    first_mark: datetime = datetime(2026, 10, 1),
    rules: Rules = STANDARD_RULES,
    strict: bool = False,
) -> DataFrame:
    """Reprice the courier-months with new sales lines or refunds, and return the payable ones.

    A sales journal line is new if it was stored after the job's watermark, which starts at
    `first_mark`. Each affected month is recomputed from all of its lines, however old the order.
    The ledger and watermark commit atomically, so a rerun is a no-op that returns no rows.
    """
    with Warehouse(spark, source, warehouse).transaction() as transaction:
        watermark = find_watermark(transaction, SALES_WORKFLOW) or first_mark
        sales_df = transaction.read_after(SALES_JOURNAL, watermark).select(
            "order_id", "stored_ts"
        )
        new_sales = materialize(sales_df, newest="max(stored_ts)")
        if new_sales.count:
            set_watermark(transaction, SALES_WORKFLOW, new_sales.metrics["newest"])
        affected_orders = with_courier_ids(transaction, new_sales.rows)
        return reprice(
            transaction,
            affected_orders,
            rules,
            strict,
            sales=SALES_JOURNAL,
            lasting=True,
        )


def ledger_backfill(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    periods: Sequence[tuple[int, int]] = DEFAULT_BACKFILL,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Overwrite whole (year, month) periods of the ledger and return the ledger without ids.

    The cut-off is ignored, so this completes the month that it leaves partial. The new
    rows use the couriers' current names. Partitions for other months are not rewritten.
    """
    period_filter = period_condition(periods)
    backfill_rules = replace(rules, cutoff=None)
    store = Warehouse(spark, source, warehouse)
    with store.transaction() as transaction:
        orders = with_totals(
            transaction,
            get_due_orders_where(transaction, period_filter, backfill_rules),
        )
        settlements = _validate_settlements(
            compute_settlements(orders, transaction.read(COURIERS), backfill_rules)
        )
        replacement = transaction.write(LEDGER, _filter_payable(settlements))
        for table in (LEDGER, HELD_BACK):
            delete_where(transaction, table, period_filter)
        transaction.revise(LEDGER, added=replacement)
        transaction.append(HELD_BACK, _filter_held_back(settlements))
    return store.read(LEDGER).drop("id")


def _validate_settlements(
    df: DataFrame, strict: bool = False, lasting: bool = False
) -> Materialized:
    """Validate settlements before any table is written, adding a `reason` to those held back."""
    settlements = materialize(
        df.selectExpr("*", f"{HOLD_REASON} AS reason"),
        lasting=lasting,
        held="count(reason)",
    )
    if held_count := settlements.metrics["held"]:
        if strict:
            raise InvalidRowsError(
                f"{held_count} settlements have a null or negative amount"
            )
        _log.info("%d of %d settlements are held back", held_count, settlements.count)
    return settlements


def _filter_payable(settlements: Materialized) -> DataFrame:
    return settlements.rows.where("reason IS NULL")


def _filter_held_back(settlements: Materialized) -> DataFrame:
    return settlements.rows.where("reason IS NOT NULL")


def _publish(
    transaction: Transaction,
    settlements: Materialized,
    recomputed_keys: Materialized | None = None,
) -> None:
    """Upsert payable settlements and sync held-back ones for `recomputed_keys` (all if None)."""

    def sync_held_back() -> None:
        if settlements.metrics["held"] or transaction.has_files(HELD_BACK):
            mirror(
                transaction, HELD_BACK, _filter_held_back(settlements), recomputed_keys
            )

    run_concurrently(
        transaction.spark,
        lambda: upsert(
            transaction, LEDGER, _filter_payable(settlements), keep=["courier_name"]
        ),
        sync_held_back,
    )
