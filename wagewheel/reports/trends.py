"""Reports on pay and rating trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewheel.feeds import DELIVERY_FEED
from wagewheel.feeds.resolution import get_latest_per_order
from wagewheel.functions.values import month_index
from wagewheel.operators.grouping import summarise
from wagewheel.operators.ordered import with_window_columns
from wagewheel.pay.ledger import (
    IS_PAYABLE,
    MONTH_RATING,
    compute_current_settlements,
    summed_pay,
)
from wagewheel.pay.orders import aggregate_per_courier, settled_orders
from wagewheel.rules import STANDARD_RULES, Rules
from wagewheel.schema import AMOUNTS, COURIER_MONTH, EXACT_PAY, LEDGER, PERIOD, TOTAL
from wagewheel.sources.scratch import materialize
from wagewheel.sources.warehouse import open_tables


def ledger_rollup(
    spark: SparkSession, location: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Roll up payable settlements by month, year and overall (`all`), with the fee net of pay."""
    month_expr = "format_string('%d-%02d', settlement_year, settlement_month)"
    periods_expr = f"array({month_expr}, string(settlement_year), 'all')"
    payable_df = compute_current_settlements(open_tables(spark, location), rules).where(
        IS_PAYABLE
    )
    return summarise(
        payable_df.selectExpr("*", f"explode({periods_expr}) AS period"),
        ["period"],
        couriers="count(DISTINCT courier_id)",
        orders_count="sum(orders_count)",
        **{amount: f"CAST(sum({amount}) AS {TOTAL})" for amount in AMOUNTS},
        fee_after_pay=f"CAST(sum(order_processing_fee) - sum(courier_order_sum) AS {TOTAL})",
    )


def top_couriers(
    spark: SparkSession,
    location: str,
    *,
    places: int = 10,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return each month's highest-paid couriers and their payout share. Ties share a rank."""
    payable_df = compute_current_settlements(open_tables(spark, location), rules).where(
        IS_PAYABLE
    )
    rewards_df = materialize(
        payable_df.select(
            *COURIER_MONTH, "courier_name", "rate_avg", "courier_reward_sum"
        )
    ).rows
    payouts_df = summarise(rewards_df, PERIOD, payout="sum(courier_reward_sum)")
    # Spark also applies the rank filter map-side, which avoids shuffling all of a month's rows.
    rank_expr = f"rank() OVER (PARTITION BY {', '.join(PERIOD)} ORDER BY courier_reward_sum DESC)"
    top_n_df = rewards_df.selectExpr("*", f"{rank_expr} AS reward_rank").where(
        f"reward_rank <= {places:d}"
    )
    return top_n_df.join(payouts_df, list(PERIOD)).selectExpr(
        *PERIOD,
        "courier_id",
        "courier_name",
        "reward_rank",
        "rate_avg",
        "courier_reward_sum",
        "try_divide(double(courier_reward_sum), double(payout)) AS reward_share",
    )


def tier_transitions(
    spark: SparkSession, location: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count couriers by month-over-month tier transition; tier 0 means no orders."""
    courier_months_df = aggregate_per_courier(
        open_tables(spark, location),
        rules,
        [f"{month_index(*PERIOD)} AS worked"],
        tier=rules.tariff.tier_number(*MONTH_RATING),
    )
    # Emit each tier twice: as this month's to_tier and as next month's from_tier.
    endpoints_df = courier_months_df.where("worked IS NOT NULL").selectExpr(
        "courier_id",
        "stack(2, worked, 0, tier, worked + 1, tier, 0) AS (month, leaves, reaches)",
    )
    transitions_df = summarise(
        endpoints_df,
        ["courier_id", "month"],
        from_tier="max(leaves)",
        to_tier="max(reaches)",
    )
    return (
        summarise(
            transitions_df, ["month", "from_tier", "to_tier"], couriers="count(*)"
        )
        .selectExpr("*", "max(to_tier) OVER (PARTITION BY month) > 0 AS has_orders")
        .where("has_orders")
        .selectExpr(
            "int(floor(month / 12)) AS settlement_year",
            "int(pmod(month, 12) + 1) AS settlement_month",
            "from_tier",
            "to_tier",
            "couriers",
        )
    )


def reward_year_to_date(spark: SparkSession, location: str) -> DataFrame:
    """Return ledger rows with year-to-date totals and monthly reward change, for pay statements.

    Window partitions hold one row per month, regardless of the courier's order volume.
    """
    ledger_df = open_tables(spark, location).read(LEDGER)
    prev_month_window = "PARTITION BY courier_id ORDER BY month RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    ytd_window = "PARTITION BY courier_id, settlement_year ORDER BY settlement_month"
    change_expr = (
        f"courier_reward_sum - max(courier_reward_sum) OVER ({prev_month_window})"
    )
    return (
        ledger_df.selectExpr("*", f"{month_index(*PERIOD)} AS month")
        .selectExpr("*", f"IF(month IS NULL, NULL, {change_expr}) AS change")
        .selectExpr(
            *COURIER_MONTH,
            "courier_reward_sum",
            f"sum(orders_count) OVER ({ytd_window}) AS ytd_orders",
            f"CAST(sum(courier_tips_sum) OVER ({ytd_window}) AS {TOTAL}) AS ytd_tips",
            f"CAST(sum(courier_reward_sum) OVER ({ytd_window}) AS {TOTAL}) AS ytd_reward",
            f"CAST(change AS {TOTAL}) AS reward_change",
        )
    )


def rolling_week_rating(
    spark: SparkSession, location: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute the courier's rolling 168-hour rating as of each settled order.

    This is an early indicator of a tier change. Each order emits a positive delta at its order
    time and a negative one 168 hours later, so the weekly totals are running sums of the deltas.
    Unlike a sliding window, a running sum can be split across partitions for a skewed key.
    """
    settled_df = settled_orders(open_tables(spark, location), rules)
    orders = materialize(
        settled_df.select("order_id", "courier_id", "order_ts", "rate")
    )
    # An order's output row (is_reading) sorts after all deltas with the same timestamp.
    events_expr = """stack(3,
        order_ts, false, 1, rate,
        order_ts + INTERVAL 168 HOURS, false, -1, -rate,
        order_ts, true, 0, 0) AS (instant, is_reading, orders, rates)"""
    events = orders.derive(
        lambda df: df.selectExpr("order_id", "courier_id", events_expr), growth=3
    )
    running_totals_df = with_window_columns(
        events,
        ["courier_id"],
        ["instant", "is_reading", "order_id"],
        running={"week_orders": "orders", "week_rate_sum": "rates"},
    )
    return running_totals_df.where("is_reading").selectExpr(
        "order_id",
        "courier_id",
        "instant AS order_ts",
        "week_orders",
        "week_rate_sum",
        f"{rules.tariff.tier_number('week_rate_sum', 'week_orders')} AS week_tier",
    )


def month_boundary_deliveries(
    spark: SparkSession, location: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Aggregate pay booked outside the delivery month, by settlement month and delivery month.

    Orders are settled by their order time. The delivery time comes from the order's latest
    valid payload.
    """
    tables = open_tables(spark, location)
    tariff = rules.tariff
    delivery_month_cols = ["delivery_year", "delivery_month"]
    latest_deliveries = materialize(
        get_latest_per_order(DELIVERY_FEED.valid_payloads(tables)).selectExpr(
            "order_key",
            "year(delivery_ts) AS delivery_year",
            "month(delivery_ts) AS delivery_month",
        )
    )
    # Each courier-month has one subtotal per delivery month, and all of them share one tier.
    subtotals_df = summarise(
        settled_orders(tables, rules).join(latest_deliveries.rows, "order_key", "left"),
        [*COURIER_MONTH, *delivery_month_cols],
        orders="count(*)",
        rates="sum(rate)",
        tips="sum(tip_sum)",
        **{f"pay_{tier.number}": summed_pay(tier) for tier in tariff.tiers},
    )
    month_window = f"OVER (PARTITION BY {', '.join(COURIER_MONTH)})"
    pay_expr = tariff.choose(
        f"sum(rates) {month_window}",
        f"sum(orders) {month_window}",
        lambda tier: f"pay_{tier.number}",
    )
    cross_month_df = subtotals_df.selectExpr("*", f"{pay_expr} AS pay").where(
        "delivery_year <> settlement_year OR delivery_month <> settlement_month"
    )
    return summarise(
        cross_month_df,
        [*PERIOD, *delivery_month_cols],
        orders_count="sum(orders)",
        pay_sum=f"CAST(coalesce(sum(pay), 0) AS {EXACT_PAY})",
        tips_sum=f"CAST(coalesce(sum(tips), 0) AS {TOTAL})",
    )
