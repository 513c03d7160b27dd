"""Monthly settlements.

The tier depends on the month's mean rating, but the minimum pay applies per order. Joining
the mean back to the orders would shuffle a courier's whole month into one task. Instead, a
single aggregation sums the pay under every tier and selects the applicable sum, so even a
hot key such as a fleet's shared account is partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from wagewheel.operators.grouping import summarise
from wagewheel.pay.orders import get_delivered_orders
from wagewheel.rules import Rules, Tariff, Tier
from wagewheel.schema import AMOUNTS, COURIER_MONTH, COURIERS, MEASURES, PERIOD
from wagewheel.sources.folder import TableReader

MONTH_RATING = ("sum(rate)", "count(*)")

HOLD_REASON = f"""CASE
    WHEN {" OR ".join(f"{column} IS NULL" for column in MEASURES)} THEN 'null_value'
    WHEN least({", ".join(AMOUNTS)}) < 0 THEN 'negative_amount' END"""
IS_PAYABLE = f"({HOLD_REASON} IS NULL)"


def rounded_mean_expr(rate_sum: str, count: str) -> str:
    """Build SQL for the decimal mean rating, rounded half away from zero (4.45 becomes 4.5)."""
    return (
        f"round(CAST({rate_sum} AS decimal(18,0)) / CAST({count} AS decimal(18,0)), 1)"
    )


def monthly_tier_aggregate_expr(
    tariff: Tariff, aggregate: Callable[[Tier], str]
) -> str:
    """Build a SQL aggregate over a courier-month, using the tier for that month's rating."""
    return tariff.choose(*MONTH_RATING, aggregate)


def summed_pay(tier: Tier) -> str:
    return f"sum({tier.pay('total_sum')})"


def aggregate_monthly_measures(
    orders: DataFrame, rules: Rules, *extra_keys: str
) -> DataFrame:
    """Aggregate orders into measures per courier-month. Also supports streaming DataFrames.

    Amounts are exact until the final cast, which rounds half away from zero and returns
    null on overflow.
    """
    pay_expr = monthly_tier_aggregate_expr(rules.tariff, summed_pay)
    exact_exprs = {
        "orders_count": "count(*)",
        "orders_total_sum": "sum(total_sum)",
        "rate_avg": rounded_mean_expr(*MONTH_RATING),
        "order_processing_fee": rules.fee("sum(total_sum)"),
        "courier_order_sum": pay_expr,
        "courier_tips_sum": "sum(tip_sum)",
        "courier_reward_sum": rules.reward(pay_expr, "sum(tip_sum)"),
    }
    rounded_exprs = {
        name: f"try_cast({exact_exprs[name]} AS {dtype})"
        for name, dtype in MEASURES.items()
    }
    return summarise(orders, [*COURIER_MONTH, *extra_keys], **rounded_exprs)


def with_courier_names(months: DataFrame, couriers: DataFrame) -> DataFrame:
    """Build ledger rows for known couriers, adding names and casting `courier_id` to string."""
    joined_df = months.join(
        couriers.selectExpr("id AS courier_id", "courier_name"), "courier_id"
    )
    return joined_df.selectExpr(
        "string(courier_id) AS courier_id", "courier_name", *PERIOD, *MEASURES
    )


def as_ledger_keys(months: DataFrame) -> DataFrame:
    return months.selectExpr("string(courier_id) AS courier_id", *PERIOD)


def compute_settlements(
    orders: DataFrame, couriers: DataFrame, rules: Rules
) -> DataFrame:
    """Compute one settlement per courier-month from the given delivered orders."""
    return with_courier_names(aggregate_monthly_measures(orders, rules), couriers)


def compute_current_settlements(tables: TableReader, rules: Rules) -> DataFrame:
    """Compute settlements from the current state of the core tables."""
    return compute_settlements(
        get_delivered_orders(tables, rules), tables.read(COURIERS), rules
    )


def with_courier_keys(ledger: DataFrame, couriers: DataFrame) -> DataFrame:
    """Return known couriers' rows with the feed's natural key, which is stable across warehouses."""
    key_mapping = couriers.selectExpr(
        "courier_id AS courier_key", "string(id) AS courier_id"
    )
    return ledger.join(key_mapping, "courier_id").selectExpr(
        "courier_key", "courier_name", *PERIOD, *MEASURES
    )
