"""Lookups for the courier-months affected by a change and the orders in those months.

Every join starts from the small side and prefilters the next table by its keys at scan
time, to avoid shuffling a full table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wagewheel.operators.narrowing import join_lookup, prefilter_by_keys
from wagewheel.pay.orders import HAS_TIME, rename_time_columns, sales_per_order
from wagewheel.rules import Rules
from wagewheel.schema import (
    COURIER_MONTH,
    DELIVERIES,
    ORDERS,
    PERIOD,
    SALES,
    TIMESTAMPS,
    Table,
)
from wagewheel.sources.folder import TableReader
from wagewheel.sources.scratch import Materialized, materialize


def period_condition(periods: Sequence[Sequence[int]]) -> str:
    """Build a SQL predicate matching the given (year, month) pairs."""
    predicates = [
        f"settlement_year = {y:d} AND settlement_month = {m:d}" for y, m in periods
    ]
    return f"({' OR '.join(predicates) or 'false'})"


def find_repriced_deliveries(
    previous_df: DataFrame, changed: Materialized
) -> DataFrame:
    """Find changed deliveries that are new or differ from `previous_df` in courier, rating or tip.

    `courier_ids` holds the couriers whose pay is affected: the new one and the previous one.
    """
    pay_fields = "struct(courier_id, rate, tip_sum)"
    old_values = prefilter_by_keys(previous_df, changed, ["order_id"]).selectExpr(
        "order_id", f"{pay_fields} AS old"
    )
    return (
        changed.rows.join(old_values, "order_id", "left")
        .where(f"old IS DISTINCT FROM {pay_fields}")
        .selectExpr(
            "order_id",
            "array(courier_id, nvl(old.courier_id, courier_id)) AS courier_ids",
        )
    )


def with_courier_ids(tables: TableReader, orders: DataFrame) -> DataFrame:
    """Return each distinct delivered `order_id` with its courier in a `courier_ids` array."""
    delivered_orders = join_lookup(
        orders.select("order_id").distinct(), tables.read(DELIVERIES), ["order_id"]
    )
    return delivered_orders.selectExpr("order_id", "array(courier_id) AS courier_ids")


def get_orders_by_timestamp_ids(
    tables: TableReader, timestamps: DataFrame, rules: Rules
) -> DataFrame:
    """Return the closed orders matching `timestamps`, which must be unique on `timestamp_id`."""
    return join_lookup(timestamps, _read_closed_orders(tables, rules), ["timestamp_id"])


def with_periods(tables: TableReader, orders: DataFrame, rules: Rules) -> DataFrame:
    """Keep the rows whose `order_id` is due and add the settlement period."""
    closed_orders = join_lookup(
        orders, _read_closed_orders(tables, rules), ["order_id"]
    )
    return join_lookup(
        closed_orders, _read_due_timestamps(tables, rules), ["timestamp_id"]
    )


def find_affected_months(
    tables: TableReader, affected_orders: DataFrame, rules: Rules
) -> Materialized:
    """Find the courier-months for `order_id`s and their `courier_ids`, with a `periods` metric."""
    due_orders = with_periods(tables, affected_orders, rules)
    return materialize(
        due_orders.selectExpr("explode(courier_ids) AS courier_id", *PERIOD).distinct(),
        periods=f"collect_set(array({', '.join(PERIOD)}))",
    )


def get_due_orders_where(
    tables: TableReader, condition: str, rules: Rules
) -> DataFrame:
    """Return due orders with their deliveries, filtered by a SQL condition on `order_ts` or period."""
    orders = get_orders_by_timestamp_ids(
        tables, _read_due_timestamps(tables, rules).where(condition), rules
    )
    return join_lookup(orders, tables.read(DELIVERIES), ["order_id"])


def get_orders_for_months(
    tables: TableReader, months: Materialized, rules: Rules
) -> DataFrame:
    """Return due orders with their deliveries for the courier-months from `find_affected_months`."""
    timestamps = _read_due_timestamps(tables, rules).where(
        period_condition(months.metrics["periods"])
    )
    deliveries = prefilter_by_keys(tables.read(DELIVERIES), months, ["courier_id"])
    delivered_orders = join_lookup(
        get_orders_by_timestamp_ids(tables, timestamps, rules), deliveries, ["order_id"]
    )
    return delivered_orders.join(months.rows, list(COURIER_MONTH), "left_semi")


def with_totals(
    tables: TableReader, orders: DataFrame, sales: Table = SALES
) -> DataFrame:
    """Add sales totals to the orders, dropping orders without sales lines."""
    return join_lookup(orders, tables.read(sales), ["order_id"], sales_per_order)


def filter_orders_with_sales(tables: TableReader, orders: DataFrame) -> DataFrame:
    """Keep the orders that have sales lines, without reading any amount columns."""
    return join_lookup(
        orders, tables.read(SALES).select("order_id"), ["order_id"], DataFrame.distinct
    )


def _read_closed_orders(tables: TableReader, rules: Rules) -> DataFrame:
    return (
        tables.read(ORDERS)
        .where(rules.is_closed)
        .selectExpr("id AS order_id", "timestamp_id")
    )


def _read_due_timestamps(tables: TableReader, rules: Rules) -> DataFrame:
    return rename_time_columns(tables.read(TIMESTAMPS)).where(
        f"{HAS_TIME} AND {rules.since_cutoff('order_ts')}"
    )
