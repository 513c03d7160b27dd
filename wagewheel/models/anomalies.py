"""Detect anomalous settlements that should be reviewed before payout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewheel.feeds import DELIVERY_FEED
from wagewheel.operators.grouping import summarise
from wagewheel.pay.ledger import MONTH_RATING, monthly_tier_aggregate_expr, summed_pay
from wagewheel.pay.orders import settled_orders
from wagewheel.rules import STANDARD_RULES, Rules
from wagewheel.schema import COURIER_MONTH, EXACT_PAY
from wagewheel.sources.folder import TableReader
from wagewheel.sources.scratch import materialize
from wagewheel.sources.warehouse import open_tables

# Per-order anomaly signals. A month is flagged if its mean for any signal is unusually high.
_SIGNALS = {
    "rating": "double(rate)",
    "tips": "double(tip_sum)",
    "late_corrections": "double(is_corrected AND is_late)",
}
# Each courier's baseline is smoothed with this many pseudo-observations at the global mean.
_PRIOR_ORDERS = 20
# Variance floor, so that a single rare event is not enough to flag a month.
_MIN_VARIANCE = 0.1


def suspicious_settlements(
    spark: SparkSession,
    location: str,
    *,
    threshold: float = 3.0,
    late_after_days: int = 3,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Score every courier-month for signs of inflated pay.

    Ratings, tips and late corrections are each compared with the courier's other months,
    as z-scores (the `_z` columns). Each month is also repriced using the feed's original
    ratings. If corrections raised its tier above `uncorrected_tier`, `threshold` is added
    to the score, and `pay_gained` is the resulting extra pay.

    `score` is the sum of the positive signals. `reasons` lists those that individually
    reach the threshold, and is empty for a month that needs no review.
    """
    tariff = rules.tariff
    original_rating_exprs = ("sum(first_rate)", "count(*)")
    pay_gain_expr = f"{monthly_tier_aggregate_expr(tariff, summed_pay)} - {tariff.choose(*original_rating_exprs, summed_pay)}"
    monthly_stats = materialize(
        summarise(
            _with_corrections(open_tables(spark, location), rules, late_after_days),
            COURIER_MONTH,
            orders_count="count(*)",
            mean_rate="avg(rate)",
            corrected_orders="count_if(is_corrected)",
            tier=tariff.tier_number(*MONTH_RATING),
            uncorrected_tier=tariff.tier_number(*original_rating_exprs),
            pay_gained=f"CAST(coalesce({pay_gain_expr}, 0) AS {EXACT_PAY})",
            **{name: f"sum({sql})" for name, sql in _SIGNALS.items()},
            **{
                f"{name}_squares": f"sum(pow({sql}, 2))"
                for name, sql in _SIGNALS.items()
            },
        ),
        **{
            name: f"array(avg({name}) / avg(orders_count), avg({name}_squares) / avg(orders_count))"
            for name in _SIGNALS
        },
    )
    scored_months = monthly_stats.rows.selectExpr(
        *COURIER_MONTH,
        "orders_count",
        "mean_rate",
        "corrected_orders",
        "tier",
        "uncorrected_tier",
        "pay_gained",
        *(
            f"{_z_score_expr(name, *monthly_stats.metrics[name])} AS {name}_z"
            for name in _SIGNALS
        ),
    )
    score_exprs = {
        "tier_lifted": f"IF(tier > uncorrected_tier, {threshold}D, 0)",
        **{name: f"greatest({name}_z, 0)" for name in _SIGNALS},
    }
    reason_exprs = (
        f"IF({sql} >= {threshold}D, '{name}', NULL)"
        for name, sql in score_exprs.items()
    )
    return scored_months.selectExpr(
        "*",
        f"round({' + '.join(score_exprs.values())}, 3) AS score",
        f"concat_ws(',', {', '.join(reason_exprs)}) AS reasons",
    )


def _with_corrections(
    tables: TableReader, rules: Rules, late_after_days: int
) -> DataFrame:
    """Flag corrections by comparing each settled order with its earliest valid staging payload."""
    history = materialize(
        summarise(
            DELIVERY_FEED.valid_payloads(tables),
            ["order_key"],
            oldest="min(struct(update_ts, id, rate, tip_sum))",
            last_seen="max(update_ts)",
        )
    )
    orders = settled_orders(tables, rules).join(history.rows, "order_key", "left")
    return orders.selectExpr(
        "*",
        "coalesce(oldest.rate, rate) AS first_rate",
        "(oldest.rate <> rate OR oldest.tip_sum <> tip_sum) IS TRUE AS is_corrected",
        f"(last_seen > order_ts + INTERVAL {late_after_days:d} DAYS) IS TRUE AS is_late",
    )


def _z_score_expr(signal: str, mean: float | None, mean_square: float | None) -> str:
    """Return SQL for the z-score of a month's mean relative to the courier's other months."""
    mean = mean or 0.0
    variance = max((mean_square or 0.0) - mean**2, _MIN_VARIANCE)
    courier_window = "OVER (PARTITION BY courier_id)"
    baseline_count_expr = (
        f"(sum(orders_count) {courier_window} - orders_count + {_PRIOR_ORDERS})"
    )
    baseline_expr = f"(sum({signal}) {courier_window} - {signal} + {_PRIOR_ORDERS * mean}D) / {baseline_count_expr}"
    std_error_expr = (
        f"sqrt({variance}D * (1 / orders_count + 1 / {baseline_count_expr}))"
    )
    return f"round(({signal} / orders_count - {baseline_expr}) / {std_error_expr}, 3)"
