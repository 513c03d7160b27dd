"""Settlement eligibility and per-order pay.

An order is settled if it is closed, has a timestamp at or after the cut-off and a stored year
and month, has sales lines, and was delivered by a known courier. It belongs to the month
in which it was placed, and its amount comes from the sales lines, not from the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wagewheel.operators.grouping import summarise
from wagewheel.operators.narrowing import is_large
from wagewheel.operators.skew import with_group_totals
from wagewheel.rules import Rules, Tariff
from wagewheel.schema import (
    COURIER_MONTH,
    COURIERS,
    DELIVERIES,
    EXACT_PAY,
    ORDERS,
    SALES,
    TIMESTAMPS,
    TOTAL,
)
from wagewheel.sources.folder import TableReader
from wagewheel.sources.scratch import materialize

HAS_TIME = "(order_ts IS NOT NULL AND settlement_year IS NOT NULL AND settlement_month IS NOT NULL)"


def rename_time_columns(timestamps: DataFrame) -> DataFrame:
    """Select the time dimension's columns under the names used on orders."""
    return timestamps.selectExpr(
        "id AS timestamp_id",
        "ts AS order_ts",
        "ts_year AS settlement_year",
        "ts_month AS settlement_month",
    )


def with_timestamps(orders: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Add each order's timestamp and settlement period, which are null where unknown."""
    renamed_orders = orders.withColumnRenamed("id", "order_id")
    return renamed_orders.join(rename_time_columns(timestamps), "timestamp_id", "left")


def get_due_orders(orders: DataFrame, timestamps: DataFrame, rules: Rules) -> DataFrame:
    """Return closed orders since the cut-off. All three predicates are pushed down to the scans."""
    is_due = f"{rules.is_closed} AND {HAS_TIME} AND {rules.since_cutoff('order_ts')}"
    return with_timestamps(orders, timestamps).where(is_due)


def sales_per_order(sales: DataFrame) -> DataFrame:
    """Aggregate sales lines to one row per order, so orders with many lines do not skew joins."""
    return summarise(
        sales,
        ["order_id"],
        lines_count="count(*)",
        unpriced_lines="count_if(total_sum IS NULL)",
        total_sum=f"try_cast(sum(total_sum) AS {TOTAL})",
    )


def get_orders_with_totals(tables: TableReader, rules: Rules) -> DataFrame:
    """Return the due orders that have sales lines, with their totals."""
    due_orders = get_due_orders(tables.read(ORDERS), tables.read(TIMESTAMPS), rules)
    return due_orders.join(sales_per_order(tables.read(SALES)), "order_id")


def get_delivered_orders(tables: TableReader, rules: Rules) -> DataFrame:
    """Return due orders with their totals and deliveries, including those of unknown couriers."""
    return get_orders_with_totals(tables, rules).join(
        tables.read(DELIVERIES), "order_id"
    )


def filter_known_couriers(df: DataFrame, couriers: DataFrame) -> DataFrame:
    return df.join(couriers.selectExpr("id AS courier_id"), "courier_id", "left_semi")


def settled_orders(tables: TableReader, rules: Rules) -> DataFrame:
    """Return one row per order for which a courier is paid.

    To avoid shuffling a large input by courier, the unknown courier ids (typically few or
    none) are found first and excluded with an anti join.
    """
    orders = get_delivered_orders(tables, rules)
    deliveries = tables.read(DELIVERIES)
    if not is_large(deliveries):
        return filter_known_couriers(orders, tables.read(COURIERS))
    known_ids_df = tables.read(COURIERS).selectExpr("id AS courier_id")
    unknown_ids_df = (
        deliveries.select("courier_id")
        .distinct()
        .join(known_ids_df, "courier_id", "left_anti")
    )
    unknown_ids = materialize(unknown_ids_df)
    return (
        orders.join(unknown_ids.rows, "courier_id", "left_anti")
        if unknown_ids.count
        else orders
    )


def aggregate_per_courier(
    tables: TableReader, rules: Rules, by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Compute SQL aggregates over the settled orders, grouped by `courier_id` and `by`.

    Unknown couriers are dropped after aggregating, to avoid shuffling individual orders by courier.
    """
    aggregated_df = summarise(
        get_delivered_orders(tables, rules), ["courier_id", *by], **aggregates
    )
    return filter_known_couriers(aggregated_df, tables.read(COURIERS))


def price_orders(
    settled_orders: DataFrame, tariff: Tariff, *extra_columns: str
) -> DataFrame:
    """Return each settled order with the tier of its courier-month and its unrounded pay."""
    orders = materialize(
        settled_orders.select(
            "order_id", *COURIER_MONTH, "total_sum", "rate", "tip_sum", *extra_columns
        )
    )
    rated_orders = with_group_totals(
        orders, COURIER_MONTH, rate_sum="sum(rate)", orders_count="count(*)"
    )
    rating_columns = ("rate_sum", "orders_count")
    pay_expr = tariff.choose(*rating_columns, lambda tier: tier.pay("total_sum"))
    return rated_orders.selectExpr(
        "order_id",
        *COURIER_MONTH,
        "total_sum",
        f"{tariff.tier_number(*rating_columns)} AS tier",
        f"CAST({pay_expr} AS {EXACT_PAY}) AS order_pay",
        f"{tariff.choose(*rating_columns, lambda tier: tier.at_minimum('total_sum'))} AS at_minimum",
        "tip_sum",
        *extra_columns,
    )
