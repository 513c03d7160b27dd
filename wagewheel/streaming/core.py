"""Load core tables from streams of payloads that may arrive out of order.

Both jobs store the latest payload for each key, so that an older one cannot overwrite it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewheel.feeds import COURIER_FEED, DELIVERY_FEED
from wagewheel.feeds.payloads import IS_VALID
from wagewheel.feeds.resolution import (
    get_latest_per_order,
    with_courier_id,
    with_order_id,
)
from wagewheel.operators.merge import upsert
from wagewheel.operators.narrowing import prefilter_by_keys
from wagewheel.operators.skew import salted_join
from wagewheel.plans.loading import latest_valid_couriers, quarantine, upsert_couriers
from wagewheel.schema import COURIERS, MONEY, ORDERS, RECENCY_ORDER, TIMESTAMP, Table
from wagewheel.session import run_concurrently
from wagewheel.sources.scratch import materialize
from wagewheel.sources.warehouse import Transaction, Warehouse
from wagewheel.streaming.changes import ChangeSet, consume_changes, get_added_rows
from wagewheel.streaming.runner import AVAILABLE_NOW, Schedule, Stream

_DELIVERY_COLUMNS = {
    "delivery_id": "string",
    "courier_id": "bigint",
    "rate": "int",
    "tip_sum": MONEY,
    "update_ts": TIMESTAMP,
}
LATEST_COURIER_PAYLOADS = Table(
    "latest_courier_payloads",
    {
        "courier_key": "string",
        "courier_name": "string",
        "update_ts": TIMESTAMP,
        "object_value": "string",
    },
    key=("courier_key",),
)
LATEST_DELIVERY_PAYLOADS = Table(
    "latest_delivery_payloads",
    {"order_key": "string", **_DELIVERY_COLUMNS, "object_value": "string"},
    key=("order_key",),
)
ARRIVED_ORDERS = Table("arrived_orders", {"id": "bigint", "order_key": "string"})
MATCHED_DELIVERIES = Table(
    "matched_deliveries", {"order_id": "bigint", **_DELIVERY_COLUMNS}, ("order_id",)
)


def stream_load_couriers(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert a stream of staged payloads into the courier dimension and return the dimension.

    No watermark is applied. A courier's id never changes once it is assigned.
    """
    stream = Stream("load_couriers", Warehouse(spark, source, warehouse), schedule)
    consume_changes(
        stream, COURIER_FEED.staging, _load_couriers, prepare=COURIER_FEED.check
    )
    return stream.warehouse.read(COURIERS)


def stream_late_orders(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Join the delivery and order streams and return the latest delivery for each order.

    Either side may arrive arbitrarily late. A stream-stream join would have to keep every
    version in state indefinitely and join it to every order with that key. This job stores
    only the latest payload per key. Payloads with an unknown courier are quarantined.
    """
    stream = Stream("late_orders", Warehouse(spark, source, warehouse), schedule)
    orders_df = ARRIVED_ORDERS.conform(
        stream.read(ORDERS).where("order_key IS NOT NULL")
    )
    consume_changes(
        stream,
        DELIVERY_FEED.staging,
        _match_deliveries,
        prepare=_validate_deliveries,
        beside=orders_df,
    )
    return stream.warehouse.read(MATCHED_DELIVERIES)


def _validate_deliveries(staged: DataFrame) -> DataFrame:
    return DELIVERY_FEED.check(staged).drop("order_ts", "delivery_ts", "feed_sum")


def _load_couriers(transaction: Transaction, change: ChangeSet) -> None:
    validated_df = change.added.rows

    def upsert_latest_couriers() -> None:
        latest_df = latest_valid_couriers(validated_df)
        upserted = upsert(
            transaction, LATEST_COURIER_PAYLOADS, latest_df, newer_by=RECENCY_ORDER
        )
        if upserted.count:
            upsert_couriers(transaction, upserted)

    run_concurrently(
        transaction.spark,
        upsert_latest_couriers,
        lambda: quarantine(transaction, COURIER_FEED, validated_df),
    )


def _have_courier_ids_changed(transaction: Transaction, change: ChangeSet) -> bool:
    """Return whether a courier id was changed or removed since the last batch, as in a rebuild."""
    removed_df = get_added_rows(change.since, transaction, COURIERS)
    return not removed_df.join(
        transaction.read(COURIERS), ["id", "courier_id"], "anti"
    ).isEmpty()


def _match_deliveries(transaction: Transaction, change: ChangeSet) -> None:
    validated_df = change.added.rows
    if transaction.keeps(LATEST_DELIVERY_PAYLOADS) and _have_courier_ids_changed(
        transaction, change
    ):
        transaction.truncate(LATEST_DELIVERY_PAYLOADS)
        transaction.truncate(MATCHED_DELIVERIES)
        validated_df = materialize(
            _validate_deliveries(transaction.read(DELIVERY_FEED.staging))
        ).rows
    reason_expr = "coalesce(reason, IF(courier_id IS NULL, 'unknown_courier', NULL))"
    resolved_df = with_courier_id(validated_df, transaction.read(COURIERS), "left")
    payloads_df = resolved_df.withColumn("reason", F.expr(reason_expr))
    latest_df = get_latest_per_order(payloads_df.where(IS_VALID))
    existing_orders_df = transaction.read(ARRIVED_ORDERS)
    upserted, new_orders, _ = run_concurrently(
        transaction.spark,
        lambda: upsert(
            transaction, LATEST_DELIVERY_PAYLOADS, latest_df, newer_by=RECENCY_ORDER
        ),
        lambda: transaction.append(ARRIVED_ORDERS, change.beside),
        lambda: quarantine(transaction, DELIVERY_FEED, payloads_df),
    )
    candidates_df = prefilter_by_keys(
        transaction.read(LATEST_DELIVERY_PAYLOADS), new_orders, ["order_key"]
    )
    new_order_matches_df = salted_join(
        new_orders, candidates_df, ["order_key"], "inner", spread_by="id"
    )
    existing_order_matches_df = with_order_id(upserted, existing_orders_df)
    matches_df = new_order_matches_df.withColumnRenamed("id", "order_id").unionByName(
        existing_order_matches_df
    )
    upsert(transaction, MATCHED_DELIVERIES, matches_df)
