"""Settlement and order-level reports computed from the current core tables."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from wagewheel.functions.literals import sql_literal
from wagewheel.operators.grouping import summarise
from wagewheel.pay.ledger import (
    IS_PAYABLE,
    MONTH_RATING,
    rounded_mean_expr,
    compute_settlements,
    compute_current_settlements,
)
from wagewheel.pay.months import (
    filter_orders_with_sales,
    get_due_orders_where,
    with_totals,
)
from wagewheel.pay.orders import (
    filter_known_couriers,
    aggregate_per_courier,
    price_orders,
    settled_orders,
    get_orders_with_totals,
)
from wagewheel.rules import STANDARD_RULES, MAX_RATING, Rules, Tier
from wagewheel.schema import (
    COURIER_MONTH,
    COURIERS,
    LEDGER,
    MEASURES,
    PERIOD,
    TIMESTAMPS,
    TOTAL,
)
from wagewheel.sources.folder import TableReader
from wagewheel.sources.scratch import materialize, scratch_scope
from wagewheel.sources.warehouse import open_tables


def courier_ledger(
    spark: SparkSession, location: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute monthly courier settlements: orders, totals, rating, fee, pay, tips and reward.

    The month's exact mean rating determines the tier, which pays a share of each order's total
    subject to a minimum. `courier_id` is the surrogate key as a string, as in the ledger.
    """
    return compute_current_settlements(open_tables(spark, location), rules)


def order_totals(
    spark: SparkSession, location: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the total and settlement period of every closed order since the cut-off."""
    orders_df = get_orders_with_totals(open_tables(spark, location), rules)
    return orders_df.select("order_id", *PERIOD, "lines_count", "total_sum")


def order_pay(
    spark: SparkSession, location: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the tier and unrounded pay of every settled order (the ledger at order grain)."""
    return price_orders(
        settled_orders(open_tables(spark, location), rules), rules.tariff
    )


def courier_month_rating(
    spark: SparkSession, location: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return each courier's monthly rating, tier and top ratings needed for the next tier."""
    return aggregate_per_courier(
        open_tables(spark, location),
        rules,
        PERIOD,
        orders_count="count(*)",
        rate_sum="sum(rate)",
        rate_avg=f"try_cast({rounded_mean_expr(*MONTH_RATING)} AS {MEASURES['rate_avg']})",
        tier=rules.tariff.tier_number(*MONTH_RATING),
        fives_needed=rules.tariff.choose(*MONTH_RATING, _top_ratings_to_next_tier_expr),
    )


def ledger_last_week(
    spark: SparkSession, location: str, *, days: int = 7, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute interim settlements for the `days` days ending on the latest settled order's date."""
    tables = open_tables(spark, location)
    with scratch_scope(spark):
        latest_ts = _find_latest_settled_time(tables, rules)
        start_date = latest_ts and latest_ts.date() - timedelta(days=days - 1)
        start_ts_literal = sql_literal(
            start_date and datetime.combine(start_date, time.min)
        )
        orders_df = with_totals(
            tables,
            get_due_orders_where(tables, f"order_ts >= {start_ts_literal}", rules),
        )
        settlements = materialize(
            compute_settlements(orders_df, tables.read(COURIERS), rules), lasting=True
        )
    return settlements.rows.selectExpr(
        "*", f"date({sql_literal(start_date)}) AS window_start"
    )


def ledger_adjustments(
    spark: SparkSession, location: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Preview a ledger refresh, including the change in each reward.

    A settlement is `held_back`, `new` or `changed`. A stored row in or after the cut-off month
    is marked `vanished` if it no longer has any orders; a refresh would not delete it.
    """
    tables = open_tables(spark, location)
    measures_expr = f"struct({', '.join(MEASURES)})"
    computed_df = compute_current_settlements(tables, rules).selectExpr(
        *COURIER_MONTH, f"{measures_expr} AS computed", f"{IS_PAYABLE} AS payable"
    )
    stored_df = tables.read(LEDGER).selectExpr(
        *COURIER_MONTH, f"{measures_expr} AS stored"
    )
    is_recomputed = "true"
    if rules.cutoff:
        cutoff_month_expr = f"array({rules.cutoff.year}, {rules.cutoff.month})"
        is_recomputed = f"array({', '.join(PERIOD)}) >= {cutoff_month_expr}"
    diff_df = computed_df.join(stored_df, list(COURIER_MONTH), "full").selectExpr(
        *COURIER_MONTH,
        f"""CASE WHEN NOT payable THEN 'held_back'
                 WHEN stored IS NULL THEN 'new'
                 WHEN computed IS NULL AND {is_recomputed} THEN 'vanished'
                 WHEN computed <> stored THEN 'changed' END AS status""",
        "stored.courier_reward_sum AS stored_reward",
        "computed.courier_reward_sum AS computed_reward",
    )
    delta_expr = "coalesce(computed_reward, 0) - coalesce(stored_reward, 0)"
    return diff_df.where("status IS NOT NULL").selectExpr(
        "*",
        f"CAST(IF(status = 'held_back', NULL, {delta_expr}) AS {TOTAL}) AS reward_delta",
    )


def _find_latest_settled_time(tables: TableReader, rules: Rules) -> datetime | None:
    """Return the timestamp of the latest settled order, or None if there is none.

    It is nearly always in the last month of the time dimension, so that range is searched first.
    """
    (lookback_start,) = (
        tables.read(TIMESTAMPS)
        .selectExpr("try_subtract(max(ts), INTERVAL 1 MONTH)")
        .first()
    )
    for condition in (f"order_ts >= {sql_literal(lookback_start)}", "true"):
        orders_with_sales_df = filter_orders_with_sales(
            tables, get_due_orders_where(tables, condition, rules)
        )
        latest_per_courier_df = summarise(
            orders_with_sales_df, ["courier_id"], latest="max(order_ts)"
        )
        known_couriers_df = filter_known_couriers(
            latest_per_courier_df, tables.read(COURIERS)
        )
        if latest_ts := known_couriers_df.selectExpr("max(latest)").first()[0]:
            return latest_ts
    return None


def _top_ratings_to_next_tier_expr(tier: Tier) -> str:
    """Return SQL for the smallest k that puts (sum + 5k) / (count + k) above the tier's range."""
    if tier.upper is None or tier.upper >= MAX_RATING:
        return "bigint(NULL)"
    shortfall = f"({sql_literal(tier.upper)} * count(*) - sum(rate))"
    gain_per_rating = sql_literal(MAX_RATING - tier.upper)
    round_up = (
        "1" if tier.includes_upper else f"IF({shortfall} % {gain_per_rating} = 0, 0, 1)"
    )
    return f"{shortfall} DIV {gain_per_rating} + {round_up}"
