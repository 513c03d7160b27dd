"""Load staging into core: validate new payloads, resolve keys and upsert the latest records."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewheel.errors import InvalidRowsError
from wagewheel.feeds import COURIER_FEED, DELIVERY_FEED, Feed
from wagewheel.feeds.payloads import IS_VALID, check_couriers, check_deliveries
from wagewheel.feeds.resolution import (
    find_keys_to_retry,
    get_latest_per_order,
    find_unresolved_payloads,
    with_courier_id,
    with_order_id,
    with_tie_breakers,
    replace_text_with_hash,
)
from wagewheel.operators.grouping import get_latest_per_key
from wagewheel.operators.merge import delete_matching, upsert
from wagewheel.operators.narrowing import is_large, prefilter_by_keys
from wagewheel.operators.numbering import find_free_id_range
from wagewheel.operators.skew import hot_key_condition
from wagewheel.operators.spreading import repartition_if_needed
from wagewheel.schema import (
    COURIERS,
    DELIVERIES,
    DELIVERY_ATTRIBUTES,
    LEDGER,
    ORDERS,
    QUARANTINE,
    RECENCY_ORDER,
    STAGED_COURIERS,
    STAGED_DELIVERIES,
    UNRESOLVED,
)
from wagewheel.session import run_concurrently
from wagewheel.sources.scratch import Materialized, materialize
from wagewheel.sources.state import read_watermark, set_watermark
from wagewheel.sources.warehouse import Transaction, Warehouse

_log = logging.getLogger(__name__)


class DeliveryLoad(NamedTuple):
    """Load result: `changed` deliveries and `winners`, each order's latest row with `update_ts`."""

    changed: Materialized
    winners: DataFrame


def quarantine(transaction: Transaction, feed: Feed, checked: DataFrame) -> None:
    """Upsert payloads that failed validation (non-null `reason`) into the quarantine table."""
    upsert(transaction, QUARANTINE, feed.tag(checked.where(f"NOT {IS_VALID}")))


def latest_valid_couriers(checked: DataFrame) -> DataFrame:
    return get_latest_per_key(checked.where(IS_VALID), ["courier_key"], RECENCY_ORDER)


def upsert_couriers(
    transaction: Transaction, latest_couriers: Materialized
) -> Materialized:
    """Upsert one name per `courier_key` into the courier dimension.

    New couriers never reuse an id still referenced by the ledger or a delivery. Otherwise they
    would inherit the pay of a courier who is no longer in the dimension.
    """
    ledger_courier_ids = transaction.read(LEDGER).selectExpr(
        "try_cast(courier_id AS bigint) AS id"
    )
    delivery_courier_ids = transaction.read(DELIVERIES).selectExpr("courier_id AS id")
    (max_id,) = transaction.read(COURIERS).selectExpr("greatest(max(id), 0L)").first()
    # Only ids above max_id matter, so Parquet statistics let the deliveries scan skip row groups.
    id_offset = find_free_id_range(
        latest_couriers.count, max_id, ledger_courier_ids.union(delivery_courier_ids)
    )
    couriers = latest_couriers.rows.selectExpr(
        "courier_key AS courier_id", "courier_name"
    )
    reserved_ids = transaction.spark.sql(f"SELECT {id_offset}L AS id")
    return upsert(transaction, COURIERS, couriers, taken_ids=reserved_ids)


def merge_couriers(
    transaction: Transaction, since: datetime | None, strict: bool = False
) -> None:
    """Load courier payloads staged after `since` (all if None) and advance the watermark."""
    staged = repartition_if_needed(transaction.read_after(STAGED_COURIERS, since), "id")
    batch = _consume_batch(
        transaction, COURIER_FEED, check_couriers(staged), since, strict
    )
    if batch.count:
        latest_couriers = batch.derive(latest_valid_couriers)
        run_concurrently(
            transaction.spark,
            lambda: upsert_couriers(transaction, latest_couriers),
            lambda: quarantine(transaction, COURIER_FEED, batch.rows),
        )


def merge_deliveries(
    transaction: Transaction, since: datetime | None, strict: bool = False
) -> DeliveryLoad:
    """Load delivery payloads staged after `since` (all if None) and advance the watermark.

    Payloads whose courier or order has not arrived yet are stored in the unresolved
    deliveries table and retried by a later load.
    """
    staged = transaction.read_after(STAGED_DELIVERIES, since)
    new_payloads = repartition_if_needed(staged, "id").selectExpr(
        "*", "false AS given_up"
    )
    checked = replace_text_with_hash(_with_delivery_fields(transaction, new_payloads))
    batch = _consume_batch(transaction, DELIVERY_FEED, checked, since, strict)
    candidates = batch.where(IS_VALID)
    retries = _get_retryable_payloads(transaction, candidates.rows)
    if retries.count:
        retries_not_in_batch = retries.rows.join(candidates.rows, "id", "left_anti")
        combined = candidates.rows.unionByName(
            retries_not_in_batch, allowMissingColumns=True
        )
        candidates = Materialized(combined, candidates.count + retries.count)
    if not candidates.count:
        no_changes = Materialized(DELIVERIES.empty(transaction.spark), 0)
        return DeliveryLoad(
            no_changes, with_order_id(candidates, transaction.read(ORDERS))
        )
    orders = transaction.read(ORDERS)

    def upsert_latest_deliveries() -> DeliveryLoad:
        loadable = candidates.rows.where("courier_id IS NOT NULL AND NOT given_up")
        latest = get_latest_per_order(with_tie_breakers(loadable, staged))
        projected = latest.select("order_key", *DELIVERY_ATTRIBUTES, "update_ts")
        join_input = (
            Materialized(projected, candidates.count)
            if _can_join_without_materializing(orders)
            else materialize(projected)
        )
        latest_deliveries = with_order_id(join_input, orders)
        return DeliveryLoad(
            upsert(transaction, DELIVERIES, latest_deliveries), latest_deliveries
        )

    def update_unresolved() -> None:
        unresolved = find_unresolved_payloads(candidates, orders, staged).withColumn(
            "superseded", F.expr("superseded OR given_up")
        )
        if retries.count:
            delete_matching(transaction, UNRESOLVED, retries.rows.select("id"))
        transaction.append(UNRESOLVED, unresolved)

    load_result, *_ = run_concurrently(
        transaction.spark,
        upsert_latest_deliveries,
        update_unresolved,
        lambda: quarantine(transaction, DELIVERY_FEED, batch.rows),
    )
    return load_result


def load_couriers(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Upsert the couriers staged since the last load and return the courier dimension.

    Each courier keeps their id and takes the name from their latest valid payload. The dimension,
    quarantine table and watermark are committed atomically. With `strict`, an invalid payload
    raises InvalidRowsError and nothing is committed.
    """
    store = Warehouse(spark, source, warehouse)
    with store.transaction() as transaction:
        merge_couriers(
            transaction, read_watermark(transaction, COURIER_FEED.load_workflow), strict
        )
    return store.read(COURIERS)


def load_deliveries(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Upsert the deliveries staged since the last load and return the delivery table.

    Each order uses its latest valid payload that references a known courier. The delivery,
    quarantine and unresolved tables are committed atomically with the watermark. With `strict`,
    an invalid payload raises InvalidRowsError and nothing is committed.
    """
    store = Warehouse(spark, source, warehouse)
    with store.transaction() as transaction:
        merge_deliveries(
            transaction,
            read_watermark(transaction, DELIVERY_FEED.load_workflow),
            strict,
        )
    return store.read(DELIVERIES)


def _with_delivery_fields(transaction: Transaction, payloads: DataFrame) -> DataFrame:
    checked = check_deliveries(payloads).drop("order_ts", "delivery_ts", "feed_sum")
    return with_courier_id(checked, transaction.read(COURIERS), "left")


def _can_join_without_materializing(orders: DataFrame) -> bool:
    """Return whether the join to orders can reuse the shuffle that deduplicates the payloads.

    The deduplicated payloads must be materialized first if their keys are used to prefilter a
    large table, or if Spark needs to split the skewed partition of a hot order key.
    """
    if is_large(orders):
        return False
    return (
        hot_key_condition(Materialized(orders, orders.count()), ["order_key"]) is None
    )


def _get_retryable_payloads(
    transaction: Transaction, new_payloads: DataFrame
) -> Materialized:
    """Return unresolved payloads for order keys with a newly arrived payload, courier or order.

    Other keys cannot have changed, so a large backlog costs only a scan of its key columns.
    """
    unresolved = transaction.read(UNRESOLVED)
    if not transaction.has_files(UNRESOLVED):
        return Materialized(unresolved, 0)
    retry_keys = find_keys_to_retry(
        unresolved, transaction.read(COURIERS), transaction.read(ORDERS)
    )
    keys = materialize(retry_keys.union(new_payloads.select("order_key")).distinct())
    affected = prefilter_by_keys(unresolved, keys, ["order_key"]).join(
        keys.rows, "order_key", "left_semi"
    )
    payloads = affected.selectExpr(*STAGED_DELIVERIES.columns, "superseded AS given_up")
    return materialize(_with_delivery_fields(transaction, payloads))


def _consume_batch(
    transaction: Transaction,
    feed: Feed,
    checked: DataFrame,
    since: datetime | None,
    strict: bool,
) -> Materialized:
    """Materialize the batch to parse it only once, and set the watermark to its max `update_ts`."""
    batch = materialize(checked, newest="max(update_ts)", invalid="count(reason)")
    max_update_ts = batch.metrics["newest"]
    invalid_count = batch.metrics["invalid"]
    if strict and invalid_count:
        raise InvalidRowsError(f"{invalid_count} invalid rows in {feed.staging.name}")
    _log.info(
        "%s: read %d payloads, %d of them invalid",
        feed.load_workflow,
        batch.count,
        invalid_count,
    )
    if batch.count and (since is None or max_update_ts > since):
        set_watermark(transaction, feed.load_workflow, max_update_ts)
    return batch
