"""Forecast month-end courier rewards from mid-month data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewheel.operators.grouping import summarise
from wagewheel.pay.ledger import IS_PAYABLE, aggregate_monthly_measures
from wagewheel.pay.orders import get_delivered_orders, filter_known_couriers
from wagewheel.rules import STANDARD_RULES, Rules
from wagewheel.schema import COURIER_MONTH, COURIERS, PERIOD
from wagewheel.sources.scratch import materialize
from wagewheel.sources.warehouse import open_tables

_OBSERVED_DAYS = 15
_WEIGHT_STEPS = 10


def month_end_reward_forecast(
    spark: SparkSession,
    location: str,
    *,
    first: tuple[int, int] = (2026, 4),
    last: tuple[int, int] = (2026, 6),
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Forecast courier rewards for the months `first` to `last` from their first 15 days.

    Used to estimate the cash to reserve for payouts. The remaining reward is projected from
    a weighted average of the month-to-date and the courier's median run rates, plus an
    intercept. The weight and intercept are fitted on the months before `first` by least
    absolute error, for robustness to outliers. The actual `final_reward` is returned for
    comparison. The result is empty if there are no training months.
    """
    period_expr = f"array({', '.join(PERIOD)})"
    tables = open_tables(spark, location)
    rewards = _compute_mid_and_final_rewards(get_delivered_orders(tables, rules), rules)
    rewards = filter_known_couriers(rewards, tables.read(COURIERS))
    rewards = rewards.where(
        f"{period_expr} <= array({last[0]:d}, {last[1]:d})"
    ).selectExpr(
        "*", f"{period_expr} < array({first[0]:d}, {first[1]:d}) AS is_training"
    )
    features_df = materialize(_with_reward_rates(rewards)).rows
    model_params = _fit(features_df.where("is_training"))
    weight, intercept = model_params or (0.0, 0.0)
    return features_df.where("NOT is_training" if model_params else "false").selectExpr(
        "string(courier_id) AS courier_id",
        *PERIOD,
        "mid_reward",
        "final_reward",
        f"so_far + greatest({_remaining_reward_expr(f'{weight}D')} + {intercept}D, 0) AS forecast_reward",
    )


def _compute_mid_and_final_rewards(orders: DataFrame, rules: Rules) -> DataFrame:
    """Compute mid-month and final rewards in one pass, for courier-months payable at both points."""
    stages_expr = (
        f"IF(day(order_ts) <= {_OBSERVED_DAYS}, array(false, true), array(true))"
    )
    exploded_orders = orders.selectExpr("*", f"explode({stages_expr}) AS is_final")
    return summarise(
        aggregate_monthly_measures(exploded_orders, rules, "is_final").where(
            IS_PAYABLE
        ),
        COURIER_MONTH,
        mid_reward="max(IF(is_final, NULL, courier_reward_sum))",
        final_reward="max(IF(is_final, courier_reward_sum, NULL))",
    ).where("mid_reward IS NOT NULL AND final_reward IS NOT NULL")


def _with_reward_rates(rewards: DataFrame) -> DataFrame:
    """Add `usual`: the median reward per 15 days over the courier's half-months to date.

    The second half of a forecast month is always excluded, to avoid target leakage.
    """
    days_in_month_expr = (
        f"day(last_day(try_make_timestamp_ntz({', '.join(PERIOD)}, 1, 0, 0, 0)))"
    )
    half_month_rates_expr = (
        "IF(is_training, array(so_far, rest / rest_length), array(so_far))"
    )
    history_window = (
        f"PARTITION BY courier_id ORDER BY {', '.join(PERIOD)} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    sorted_rates_expr = f"sort_array(array_append(flatten(collect_list({half_month_rates_expr}) OVER ({history_window})), so_far))"
    median_expr = "(paces[(size(paces) - 1) >> 1] + paces[size(paces) >> 1]) / 2"
    return (
        rewards.selectExpr(
            "*",
            "double(mid_reward) AS so_far",
            "double(final_reward - mid_reward) AS rest",
            f"coalesce({days_in_month_expr} / {_OBSERVED_DAYS} - 1, 1) AS rest_length",
        )
        .selectExpr("*", f"{sorted_rates_expr} AS paces")
        .selectExpr("*", f"{median_expr} AS usual")
        .drop("paces")
    )


def _remaining_reward_expr(weight_expr: str) -> str:
    return f"rest_length * (so_far + {weight_expr} * (usual - so_far))"


def _fit(training_df: DataFrame) -> tuple[float, float] | None:
    """Fit the weight of the median run rate and the intercept with a single-pass grid search."""
    grid_df = training_df.selectExpr(
        "*", f"explode(sequence(0, {_WEIGHT_STEPS})) AS step"
    )
    residual_expr = f"rest - {_remaining_reward_expr(f'step / {_WEIGHT_STEPS}')}"
    candidate_fits = summarise(
        grid_df,
        ["step"],
        # Round so that floating-point summation order cannot break ties between equal fits.
        error=f"round(avg(abs({residual_expr})), 6)",
        constant=f"percentile_approx({residual_expr}, 0.5)",
    )
    best_fit = candidate_fits.orderBy("error", "step").first()
    return (best_fit.step / _WEIGHT_STEPS, best_fit.constant) if best_fit else None
