"""Maintenance jobs that repair, migrate or compact the warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wagewheel.feeds import DELIVERY_FEED, FEEDS, Feed, union_feeds
from wagewheel.feeds.payloads import IS_VALID, check_deliveries
from wagewheel.feeds.resolution import (
    get_latest_per_order,
    find_unresolved_payloads,
    with_courier_id,
    with_order_id,
)
from wagewheel.functions.json_text import compact_object
from wagewheel.functions.literals import sql_literal
from wagewheel.operators.columns import with_column_evaluated_once
from wagewheel.operators.grouping import get_latest_per_key, summarise
from wagewheel.plans.loading import merge_deliveries
from wagewheel.schema import (
    ADDED_TIMESTAMPS,
    COURIERS,
    DELIVERIES,
    DELIVERY_ATTRIBUTES,
    ORDERS,
    QUARANTINE,
    RECENCY_ORDER,
    STAGED_DELIVERIES,
    TIMESTAMPS,
    UNRESOLVED,
)
from wagewheel.session import run_concurrently
from wagewheel.sources.scratch import materialize
from wagewheel.sources.state import (
    format_watermark,
    behind_watermark_condition,
    read_watermark,
    set_watermark,
)
from wagewheel.sources.warehouse import Transaction, Warehouse

# Added timestamps get ids above this to avoid collisions with the job that owns the dimension.
_ADDED_TIMESTAMP_ID_BASE = 10**15


def payload_quarantine(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the quarantine table from all staged payloads and return it.

    It contains every invalid payload with its original text and the first matching rejection
    reason: unreadable, missing_key, missing_name, bad_rate or bad_tip.
    """
    store = Warehouse(spark, source, warehouse)
    with store.transaction() as transaction:

        def get_invalid_payloads(feed: Feed) -> DataFrame:
            checked = feed.check(feed.payloads(transaction))
            return checked.where(f"NOT {IS_VALID}").selectExpr(
                "reason", *feed.staging.columns
            )

        transaction.replace(QUARANTINE, union_feeds(get_invalid_payloads))
    return store.read(QUARANTINE)


def unresolved_deliveries(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the unresolved deliveries table from all staged payloads and return its rows.

    These are valid payloads whose courier or order is missing from core. Incremental loads would
    never reread those flagged `behind_mark`; storing them here lets later loads retry them.
    """
    store = Warehouse(spark, source, warehouse)
    with store.transaction() as transaction:
        valid_payloads = DELIVERY_FEED.valid_payloads(transaction)
        keyed_payloads = valid_payloads.selectExpr(
            *STAGED_DELIVERIES.columns, "order_key", "courier_key"
        )
        payloads = materialize(
            with_courier_id(keyed_payloads, transaction.read(COURIERS), "left")
        )
        transaction.replace(
            UNRESOLVED, find_unresolved_payloads(payloads, transaction.read(ORDERS))
        )
        is_behind_watermark = behind_watermark_condition(
            transaction, DELIVERY_FEED.load_workflow
        )
    return store.read(UNRESOLVED).selectExpr(
        "id",
        "order_key",
        "courier_key",
        "update_ts",
        "missing",
        f"{is_behind_watermark} AS behind_mark",
    )


def late_delivery_retry(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Insert and return the deliveries that earlier loads skipped.

    Each order without a delivery uses its latest payload behind the watermark that references
    a known courier. Existing deliveries and the watermark are unchanged.
    """
    store = Warehouse(spark, source, warehouse)
    with store.transaction() as transaction:
        is_behind_watermark = behind_watermark_condition(
            transaction, DELIVERY_FEED.load_workflow
        )
        candidates = DELIVERY_FEED.valid_payloads(transaction).where(
            is_behind_watermark
        )
        latest_payloads = materialize(
            get_latest_per_order(
                with_courier_id(candidates, transaction.read(COURIERS))
            ).selectExpr("order_key", *DELIVERY_ATTRIBUTES, "id AS staging_id")
        )
        delivered_order_ids = transaction.read(DELIVERIES).selectExpr("order_id AS id")
        unmatched_orders = transaction.read(ORDERS).join(
            delivered_order_ids, "id", "left_anti"
        )
        recovered = materialize(
            with_order_id(latest_payloads, unmatched_orders).select(
                "order_id", *DELIVERY_ATTRIBUTES, "staging_id"
            ),
            lasting=True,
        )
        transaction.append(DELIVERIES, recovered.rows)
    return recovered.rows


def replay_deliveries(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Reload all staged deliveries, ignoring the watermark, and return the changed rows.

    This repairs drift in core, for example after an incorrect watermark or a late-arriving feed
    run. Unlike a rebuild, it preserves all ids and any deliveries without a staged payload.
    """
    with Warehouse(spark, source, warehouse).transaction() as transaction:
        changed = merge_deliveries(transaction, since=None).changed
    return changed.rows.drop("id")


def advance_marks(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Advance both load watermarks to the latest staged row and report the skipped row counts.

    Loads advance their own watermarks. Use this to skip a backlog deliberately, or as a dry
    run to measure load lag. A watermark never moves backwards.
    """
    with Warehouse(spark, source, warehouse).transaction() as transaction:
        summaries = run_concurrently(
            spark, *(partial(_advance_watermark, transaction, feed) for feed in FEEDS)
        )
    return summaries[0].unionByName(summaries[1])


def compact_staging(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Delete superseded delivery payloads behind the watermark and return the remaining rows.

    Invalid payloads, payloads after the watermark and each order's latest payload are retained.
    """
    store = Warehouse(spark, source, warehouse)
    with store.transaction() as transaction:
        is_behind_watermark = behind_watermark_condition(
            transaction, DELIVERY_FEED.load_workflow
        )
        # Give each invalid payload a unique key so that deduplication never drops it.
        keyed_payloads = check_deliveries(
            DELIVERY_FEED.payloads(transaction)
        ).selectExpr(
            *STAGED_DELIVERIES.columns,
            f"IF({IS_VALID}, order_key, NULL) AS valid_key",
            f"IF({IS_VALID}, NULL, id) AS invalid_id",
        )
        latest = get_latest_per_key(
            keyed_payloads, ["valid_key", "invalid_id"], RECENCY_ORDER
        )
        compacted = STAGED_DELIVERIES.conform(latest.where(is_behind_watermark))
        pending = transaction.read(STAGED_DELIVERIES).where(
            f"NOT {is_behind_watermark}"
        )
        transaction.replace(STAGED_DELIVERIES, compacted.unionByName(pending))
    return store.read(STAGED_DELIVERIES)


def payload_to_json(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Migrate both staging tables from single-quoted text to JSON, and return their rows.

    Text that is not an object is kept with `converted` false. Rows are deduplicated on the
    resulting text, keeping the min `id` and max `update_ts`. Payloads with None, True or False
    become parseable; those behind the watermark are loaded only by a replay or a rebuild.
    """
    with Warehouse(spark, source, warehouse).transaction() as transaction:
        staged = union_feeds(lambda feed: feed.payloads(transaction))
        deduplicated = summarise(
            with_column_evaluated_once(staged, "json", compact_object("object_value")),
            ["feed", "coalesce(json, object_value) AS object_value"],
            id="min(id)",
            update_ts="max(update_ts)",
            converted="any(json IS NOT NULL)",
            merged_rows="count(*)",
        )
        migrated = materialize(deduplicated, lasting=True).rows

        def overwrite_staging(feed: Feed) -> None:
            transaction.replace(
                feed.staging, migrated.where(f"feed = {sql_literal(feed.name)}")
            )

        run_concurrently(spark, *(partial(overwrite_staging, feed) for feed in FEEDS))
    return migrated.select(
        "feed", "id", "object_value", "update_ts", "converted", "merged_rows"
    )


def extend_time_dimension(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Add missing order timestamps from valid payloads to the time dimension and return them.

    Another job owns the dimension and keeps appending to it, so the new rows are stored
    separately, with ids far above that job's range. Reads return the union of both.
    """
    with Warehouse(spark, source, warehouse).transaction() as transaction:
        payloads = DELIVERY_FEED.valid_payloads(transaction)
        order_timestamps = (
            payloads.selectExpr("order_ts AS ts").distinct().where("ts IS NOT NULL")
        )
        missing = order_timestamps.join(
            transaction.read(TIMESTAMPS).select("ts").distinct(), "ts", "left_anti"
        )
        new_timestamps = missing.selectExpr(
            "ts", "year(ts) AS ts_year", "month(ts) AS ts_month"
        )
        reserved_ids = (
            transaction.read(TIMESTAMPS)
            .select("id")
            .union(spark.sql(f"SELECT {_ADDED_TIMESTAMP_ID_BASE}L"))
        )
        added = transaction.append(ADDED_TIMESTAMPS, new_timestamps, reserved_ids)
    return added.rows


def _advance_watermark(transaction: Transaction, feed: Feed) -> DataFrame:
    old_watermark = read_watermark(transaction, feed.load_workflow)
    summary = transaction.read_after(feed.staging, old_watermark).selectExpr(
        f"{sql_literal(feed.load_workflow)} AS workflow_key",
        f"{sql_literal(old_watermark)} AS old_mark",
        "count(*) AS pending_rows",
        f"coalesce(max(update_ts), {sql_literal(old_watermark)}) AS new_mark",
    )
    new_watermark = summary.first().new_mark
    set_watermark(transaction, feed.load_workflow, new_watermark)
    return summary.selectExpr(
        "*", f"{sql_literal(format_watermark(new_watermark))} AS new_mark_text"
    )
