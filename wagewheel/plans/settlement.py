"""End-to-end settlement pipeline, from landed pages through staging and core to the ledger."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wagewheel.feeds import COURIER_FEED, DELIVERY_FEED, FEEDS, Feed
from wagewheel.functions.literals import sql_literal
from wagewheel.operators.grouping import summarise
from wagewheel.pay.ledger import with_courier_keys
from wagewheel.pay.months import (
    filter_orders_with_sales,
    find_repriced_deliveries,
    with_periods,
)
from wagewheel.plans.ledger import merge_ledger
from wagewheel.plans.loading import merge_couriers, merge_deliveries
from wagewheel.plans.staging import StagingResult, stage_feed
from wagewheel.rules import STANDARD_RULES, Rules
from wagewheel.schema import (
    COURIER_MONTH,
    COURIERS,
    DELIVERIES,
    HELD_BACK,
    LEDGER,
    PERIOD,
    QUARANTINE,
    UNRESOLVED,
    WORKFLOW_STATE,
)
from wagewheel.session import run_concurrently
from wagewheel.sources.scratch import materialize
from wagewheel.sources.state import (
    INITIAL_WATERMARK,
    read_watermark,
    set_watermark,
    set_offset,
)
from wagewheel.sources.warehouse import Snapshot, Transaction, Warehouse

_log = logging.getLogger(__name__)
_DERIVED_FROM_STAGING = (
    COURIERS,
    DELIVERIES,
    LEDGER,
    QUARANTINE,
    UNRESOLVED,
    HELD_BACK,
)


class _SimulatedFailure(Exception):
    """Raised to abort the first run of a crash recovery test."""


def initialise(warehouse: Warehouse) -> None:
    """Create or truncate the staging, core and ledger tables, and reset offsets and watermarks."""
    with warehouse.transaction() as transaction:
        if transaction.manifest.batches:
            raise ValueError(
                "the streams of this warehouse would not refill it; use a new folder"
            )
        if not transaction.keeps(WORKFLOW_STATE):
            transaction.truncate(WORKFLOW_STATE)
        _reset_core(transaction)
        for feed in FEEDS:
            transaction.truncate(feed.staging)
            set_offset(transaction, feed.stage_workflow, 0)


def run_tasks(
    warehouse: Warehouse, rules: Rules = STANDARD_RULES, strict: bool = False
) -> None:
    """Stage both feeds, then load couriers, then deliveries, then refresh the ledger.

    Each task commits its tables atomically with its offset or watermark. A failed task
    commits nothing and prevents downstream tasks from running.
    """
    _prepare_delivery_load(warehouse, rules, strict)
    with warehouse.transaction() as transaction:
        merge_deliveries(
            transaction,
            read_watermark(transaction, DELIVERY_FEED.load_workflow),
            strict,
        )
    with warehouse.transaction() as transaction:
        merge_ledger(transaction, rules, strict)


def settlement_run(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
    strict: bool = False,
) -> DataFrame:
    """Run the pipeline once and return the ledger with the feed's courier keys.

    This is the scheduler entry point and is safe to retry after a failure. With
    `strict`, an invalid payload or an unpayable settlement fails its task instead of
    being quarantined or held back.
    """
    store = Warehouse(spark, source, warehouse)
    run_tasks(store, rules, strict)
    return _read_ledger_by_courier_key(store)


def settlement_catch_up(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
    strict: bool = False,
) -> DataFrame:
    """Run the pipeline on all staged payloads, ignoring the watermarks, and return the ledger.

    This settles what incremental runs miss: feed runs that landed behind a watermark, skipped
    corrections, and deliveries with a late-arriving courier or order. Ids are preserved and
    watermarks never move backwards. `caught_up_orders` counts the settled orders added or repriced
    by a payload behind the watermark. Logs how many payloads each feed staged behind its watermark.
    """
    store = Warehouse(spark, source, warehouse)
    for feed, result in zip(FEEDS, _stage_feeds(store, rules), strict=True):
        _log.info(
            "%s: catching up on %d newly staged payloads", feed.name, result.behind_mark
        )
    with _incremental_load_transaction(store, COURIER_FEED) as (transaction, _):
        merge_couriers(transaction, None, strict)
    with _incremental_load_transaction(store, DELIVERY_FEED) as (
        transaction,
        watermark,
    ):
        previous_deliveries = transaction.read(DELIVERIES)
        changed, latest_deliveries = merge_deliveries(transaction, None, strict)
        behind_watermark = latest_deliveries.where(
            f"update_ts <= {sql_literal(watermark)}"
        )
        orders = behind_watermark.join(
            find_repriced_deliveries(previous_deliveries, changed),
            "order_id",
            "left_semi",
        )
        order_periods = with_periods(
            transaction, orders.select("order_id", "courier_id"), rules
        )
        counts = summarise(
            filter_orders_with_sales(transaction, order_periods),
            COURIER_MONTH,
            caught_up="count(*)",
        )
        counts_with_keys = counts.join(_read_courier_keys(transaction), "courier_id")
        catch_up_counts = materialize(counts_with_keys, lasting=True).rows
    with store.transaction() as transaction:
        merge_ledger(transaction, rules, strict)
    ledger = _read_ledger_by_courier_key(store)
    return ledger.join(catch_up_counts, ["courier_key", *PERIOD], "left").selectExpr(
        *ledger.columns, "coalesce(caught_up, 0) AS caught_up_orders"
    )


def settlement_first_run(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
    strict: bool = False,
) -> DataFrame:
    """Initialise an empty warehouse, load every layer from landed pages and return the ledger.

    Only pages, orders, timestamps and sales lines are read from the source.
    """
    store = Warehouse(spark, source, warehouse)
    initialise(store)
    run_tasks(store, rules, strict)
    return _read_ledger_by_courier_key(store)


def settlement_restart(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Test crash recovery and idempotency over three runs, and return the deliveries.

    The first run aborts after the delivery load writes its files but before it commits.
    The second resumes from persisted state only. The third has no new input. Raises
    RuntimeError if the aborted task or the third run makes any change visible to readers.
    """
    aborted_store = Warehouse(spark, source, warehouse)
    _prepare_delivery_load(aborted_store, rules)
    manifest_before_abort = aborted_store.manifest()
    with suppress(_SimulatedFailure), aborted_store.transaction() as transaction:
        merge_deliveries(
            transaction, read_watermark(transaction, DELIVERY_FEED.load_workflow)
        )
        raise _SimulatedFailure

    store = Warehouse(spark, source, aborted_store.root)
    if store.manifest() != manifest_before_abort:
        raise RuntimeError("the stopped delivery load changed the warehouse")
    run_tasks(store, rules)
    snapshot = store.snapshot()
    run_tasks(store, rules)
    if store.manifest() != snapshot.manifest:
        raise RuntimeError("a run without new input changed the warehouse")

    deliveries = snapshot.read(DELIVERIES).join(
        _read_courier_keys(snapshot), "courier_id", "left"
    )
    return deliveries.select(
        "order_id", "delivery_id", "courier_key", "rate", "tip_sum"
    )


def rebuild_from_staging(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the core and ledger tables from all staged payloads and return the ledger.

    Use this after data loss or a schema change. All ids are reassigned, watermarks are set to the
    latest staged rows, and months before the cutoff need a backfill afterwards. The rebuild is a
    single atomic commit, so readers never see the truncated tables.
    """
    store = Warehouse(spark, source, warehouse)
    with store.transaction() as transaction:
        _reset_core(transaction)
        merge_couriers(transaction, None, strict)
        merge_deliveries(transaction, None, strict)
        merge_ledger(transaction, rules, strict)
    return _read_ledger_by_courier_key(store)


def _stage_feeds(warehouse: Warehouse, rules: Rules) -> list[StagingResult]:
    tasks = (partial(stage_feed, warehouse, feed, rules) for feed in FEEDS)
    return run_concurrently(warehouse.spark, *tasks)


@contextmanager
def _incremental_load_transaction(
    warehouse: Warehouse, feed: Feed
) -> Iterator[tuple[Transaction, datetime]]:
    """Yield a transaction and the load watermark, which changes only if newer payloads exist."""
    with warehouse.transaction() as transaction:
        watermark = read_watermark(transaction, feed.load_workflow)
        yield transaction, watermark
        if transaction.read_after(feed.staging, watermark).isEmpty():
            transaction.new_state.pop(feed.load_workflow, None)


def _prepare_delivery_load(
    warehouse: Warehouse, rules: Rules, strict: bool = False
) -> None:
    _stage_feeds(warehouse, rules)
    with warehouse.transaction() as transaction:
        merge_couriers(
            transaction, read_watermark(transaction, COURIER_FEED.load_workflow), strict
        )


def _reset_core(transaction: Transaction) -> None:
    for table in _DERIVED_FROM_STAGING:
        transaction.truncate(table)
    for feed in FEEDS:
        set_watermark(transaction, feed.load_workflow, INITIAL_WATERMARK)


def _read_courier_keys(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(COURIERS).selectExpr(
        "courier_id AS courier_key", "id AS courier_id"
    )


def _read_ledger_by_courier_key(warehouse: Warehouse) -> DataFrame:
    snapshot = warehouse.snapshot()
    return with_courier_keys(snapshot.read(LEDGER), snapshot.read(COURIERS))
