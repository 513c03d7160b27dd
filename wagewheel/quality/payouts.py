"""Orders and accounts to look into before a payout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewheel.feeds import DELIVERY_FEED
from wagewheel.feeds.resolution import get_latest_per_order
from wagewheel.operators.grouping import summarise
from wagewheel.operators.ordered import with_window_columns
from wagewheel.operators.skew import salted_join, with_group_totals
from wagewheel.pay.ledger import HOLD_REASON, aggregate_monthly_measures
from wagewheel.pay.orders import price_orders, settled_orders
from wagewheel.rules import STANDARD_RULES, Rules
from wagewheel.schema import COURIER_MONTH
from wagewheel.sources.scratch import materialize, scratch_scope
from wagewheel.sources.warehouse import open_tables


def held_back_orders(
    spark: SparkSession, location: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Every order of a settlement that is held back, to find what blocks the courier's pay.

    `hold_reason` is that of the whole month. `fault` marks the orders to repair: those
    that are `unpriced` and those whose total is `negative`.
    """
    settled = settled_orders(open_tables(spark, location), rules)
    orders = materialize(
        settled.select("order_id", *COURIER_MONTH, "total_sum", "rate", "tip_sum")
    )
    held = (
        aggregate_monthly_measures(orders.rows, rules)
        .selectExpr(*COURIER_MONTH, f"{HOLD_REASON} AS hold_reason")
        .where("hold_reason IS NOT NULL")
    )
    return salted_join(
        orders, held, COURIER_MONTH, "inner", spread_by="order_id"
    ).selectExpr(
        "order_id",
        *COURIER_MONTH,
        "total_sum",
        "hold_reason",
        """CASE WHEN total_sum IS NULL THEN 'unpriced'
                WHEN total_sum < 0 THEN 'negative' END AS fault""",
    )


def double_paid_deliveries(
    spark: SparkSession, location: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Settled orders whose delivery is also paid under another order, with the amounts at stake.

    It happens when the feed reuses a `delivery_id`, and when one order is stored under two
    ids. `first_order_id` is the lowest of the settled orders with that delivery.
    """
    settled = settled_orders(open_tables(spark, location), rules)
    with scratch_scope(spark):
        priced = price_orders(settled, rules.tariff, "delivery_id")
        orders = materialize(
            priced.select(
                "order_id", "delivery_id", *COURIER_MONTH, "order_pay", "tip_sum"
            )
        )
        copies = with_group_totals(
            orders, ["delivery_id"], first_order_id="min(order_id)"
        )
        return materialize(copies.where("order_id > first_order_id"), lasting=True).rows


def courier_peak_load(spark: SparkSession, location: str) -> DataFrame:
    """The most orders that each courier had open at once, per calendar month.

    One person can carry only a few, so a high peak points to a shared account, in which
    the ratings of several people decide one tier. An order is open from its order time
    until its delivery time, both as its latest valid payload gives them.
    """
    deliveries = DELIVERY_FEED.valid_payloads(open_tables(spark, location))
    timed = get_latest_per_order(deliveries).where("delivery_ts > order_ts")
    trips = materialize(timed.select("id", "courier_key", "order_ts", "delivery_ts"))
    movements = "stack(2, order_ts, 1, delivery_ts, -1) AS (instant, change)"
    timeline = with_window_columns(
        trips.derive(
            lambda rows: rows.selectExpr("id", "courier_key", movements), growth=2
        ),
        ["courier_key"],
        ["instant", "change", "id"],
        running={"open_orders": "change"},
    )
    return summarise(
        timeline.where("change = 1"),
        ["courier_key", "year(instant) AS order_year", "month(instant) AS order_month"],
        orders_count="count(*)",
        peak_open_orders="max(open_orders)",
    )
