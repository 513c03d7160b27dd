"""Cost reports for the current tariff and what-if analysis of alternatives."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame, SparkSession

from wagewheel.functions.literals import sql_literal
from wagewheel.operators.grouping import get_latest_per_key, summarise
from wagewheel.pay.ledger import (
    MONTH_RATING,
    monthly_tier_aggregate_expr,
    rounded_mean_expr,
    summed_pay,
)
from wagewheel.pay.orders import aggregate_per_courier, price_orders, settled_orders
from wagewheel.rules import STANDARD_RULES, Rules, Tariff
from wagewheel.schema import EXACT_PAY, MONEY, PERIOD, TOTAL
from wagewheel.sources.warehouse import open_tables


class RatingBasis(Enum):
    """The rating used to determine an order's tier."""

    MONTH_MEAN = auto()
    ROUNDED_MONTH_MEAN = auto()
    OWN_RATING = auto()


@dataclass(frozen=True)
class Scenario:
    """A pricing scenario, defined by a tariff and a rating basis."""

    tariff: Tariff
    basis: RatingBasis = RatingBasis.MONTH_MEAN

    @property
    def month_pay(self) -> str:
        """The SQL aggregate expression for a courier's exact monthly pay."""
        if self.basis is RatingBasis.OWN_RATING:
            pay_expr = f"sum({self.tariff.choose('rate', '1', lambda tier: tier.pay('total_sum'))})"
        elif self.basis is RatingBasis.ROUNDED_MONTH_MEAN:
            pay_expr = self.tariff.choose(
                rounded_mean_expr(*MONTH_RATING), "1", summed_pay
            )
        else:
            pay_expr = monthly_tier_aggregate_expr(self.tariff, summed_pay)
        return _coalesce_zero_expr(pay_expr, EXACT_PAY)


def tariff_tier_costs(
    spark: SparkSession, location: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return each tier's monthly cost and the portion spent on top-ups to the minimum pay."""
    tariff = rules.tariff
    courier_months_df = aggregate_per_courier(
        open_tables(spark, location),
        rules,
        PERIOD,
        tier=tariff.tier_number(*MONTH_RATING),
        orders="count(*)",
        at_minimum=monthly_tier_aggregate_expr(
            tariff, lambda tier: f"count_if({tier.at_minimum('total_sum')})"
        ),
        total="sum(total_sum)",
        pay=monthly_tier_aggregate_expr(tariff, summed_pay),
        share=monthly_tier_aggregate_expr(
            tariff, lambda tier: tier.share_of("sum(total_sum)")
        ),
    )
    return summarise(
        courier_months_df,
        [*PERIOD, "tier"],
        couriers="count(*)",
        orders_count="sum(orders)",
        orders_at_minimum="sum(at_minimum)",
        orders_total_sum=_coalesce_zero_expr("sum(total)", TOTAL),
        pay_sum=_coalesce_zero_expr("sum(pay)", EXACT_PAY),
        top_up_sum=_coalesce_zero_expr("sum(pay - share)", EXACT_PAY),
    )


def tariff_what_if(
    spark: SparkSession,
    location: str,
    *,
    alternatives: Mapping[str, Scenario] | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Compare each scenario's monthly pay with `current`, counting couriers who gain or lose.

    The default alternatives are no minimums, tiers by rounded mean rating, and tiers by each
    order's own rating. All scenarios are priced in one pass over the orders.
    """
    current_scenario = Scenario(rules.tariff)
    if alternatives is None:
        alternatives = {
            "no_minimum": Scenario(rules.tariff.without_minimums()),
            "rounded_rating": Scenario(rules.tariff, RatingBasis.ROUNDED_MONTH_MEAN),
            "own_rating": Scenario(rules.tariff, RatingBasis.OWN_RATING),
        }
    scenario_structs = ", ".join(
        f"named_struct('scenario', {sql_literal(name)}, 'pay', {scenario.month_pay})"
        for name, scenario in {**alternatives, "current": current_scenario}.items()
    )
    courier_months_df = aggregate_per_courier(
        open_tables(spark, location),
        rules,
        PERIOD,
        current_pay=current_scenario.month_pay,
        priced=f"array({scenario_structs})",
    )
    return summarise(
        courier_months_df.selectExpr(*PERIOD, "current_pay", "inline(priced)"),
        ["scenario", *PERIOD],
        pay_sum=_coalesce_zero_expr("sum(pay)", EXACT_PAY),
        pay_delta=_coalesce_zero_expr("sum(pay - current_pay)", EXACT_PAY),
        couriers_gaining="count_if(pay > current_pay)",
        couriers_losing="count_if(pay < current_pay)",
    )


def flat_minimum_fit(
    spark: SparkSession, location: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Find each month's highest flat minimum that costs no more than the per-tier minimums.

    Candidates are whole cents between the lowest and highest tier minimum. Orders are binned
    by the smallest minimum that would top them up, which gives a histogram of bounded size.
    The cost is linear between adjacent bins, so it can be solved without an iterative search.
    """
    tariff = rules.tariff
    min_cents, max_cents = (int(100 * agg_fn(tariff.minimums)) for agg_fn in (min, max))
    orders_df = price_orders(
        settled_orders(open_tables(spark, location), rules), tariff
    )
    share_branches = " ".join(
        f"WHEN {t.number} THEN {t.share_of('total_sum')}" for t in tariff.tiers
    )
    bin_expr = (
        f"bigint(least(greatest(floor(share * 100) + 1, {min_cents}), {max_cents + 1}))"
    )
    histogram_df = summarise(
        orders_df.where("total_sum IS NOT NULL").selectExpr(
            "*", f"CASE tier {share_branches} END AS share"
        ),
        [*PERIOD, f"{bin_expr} AS cents"],
        orders="count(*)",
        shares=f"CAST(sum(share) AS {EXACT_PAY})",
        pay=f"CAST(sum(order_pay) AS {EXACT_PAY})",
    )

    month_window = f"PARTITION BY {', '.join(PERIOD)}"
    ordered_window = f"{month_window} ORDER BY cents"
    breakpoints_df = histogram_df.selectExpr(
        *PERIOD,
        "cents",
        f"lead(cents, 1, {max_cents + 1}) OVER ({ordered_window}) AS next_cents",
        f"min(cents) OVER ({month_window}) AS first_cents",
        f"sum(orders) OVER ({ordered_window}) AS lifted_orders",
        f"sum(shares) OVER ({ordered_window}) AS lifted_shares",
        f"sum(shares) OVER ({month_window}) AS all_shares",
        f"CAST(sum(pay) OVER ({month_window}) AS {EXACT_PAY}) AS current_pay",
    )
    # Build the intervals between breakpoints, plus the one before the month's first breakpoint.
    intervals_df = breakpoints_df.selectExpr(
        *PERIOD,
        "current_pay",
        f"""stack(2, cents, next_cents, lifted_orders, all_shares - lifted_shares,
                     {min_cents}L, first_cents, 0L, all_shares - 0)
            AS (first, beyond, orders_at_minimum, other_pay)""",
    )
    break_even_expr = "(current_pay - other_pay) * 100 DIV nullif(orders_at_minimum, 0)"
    feasible_df = intervals_df.selectExpr(
        "*", f"least(beyond - 1, {break_even_expr}) AS cents"
    ).where("cents >= first AND other_pay <= current_pay")
    minimum_expr = f"CAST(cents * 0.01 AS {MONEY})"
    return get_latest_per_key(feasible_df, PERIOD, ["cents"]).selectExpr(
        *PERIOD,
        "current_pay",
        f"{minimum_expr} AS flat_minimum",
        f"CAST(other_pay + orders_at_minimum * {minimum_expr} AS {EXACT_PAY}) AS flat_pay",
        "orders_at_minimum",
    )


def _coalesce_zero_expr(amount_expr: str, data_type: str) -> str:
    return f"CAST(coalesce({amount_expr}, 0) AS {data_type})"
