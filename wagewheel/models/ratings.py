"""Predict the probability that a delivery gets a low rating."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewheel.feeds import DELIVERY_FEED
from wagewheel.feeds.resolution import get_latest_per_order
from wagewheel.functions.literals import sql_literal
from wagewheel.operators.skew import with_group_totals
from wagewheel.rules import IS_LOW_RATING
from wagewheel.sources.scratch import Materialized, materialize
from wagewheel.sources.warehouse import open_tables

# Each courier's low-rating ratio is smoothed with this many pseudo-observations at the global ratio.
_PRIOR_ORDERS = 10
# Delivery durations around which the probability of a low rating may increase.
_DURATION_THRESHOLDS_MINUTES = (30, 60, 120)


def low_rating_model(
    spark: SparkSession, location: str, *, train_before: datetime = datetime(2026, 5, 1)
) -> DataFrame:
    """Predict the probability of a rating below 4 for orders from `train_before` onward.

    Used to warn couriers. A logistic regression is trained on the earlier orders, with
    delivery duration and the courier's rating history as features. The labels of the scored
    orders are returned for comparison but never used by the model. The result is empty if
    there are no training orders.
    """
    deliveries = DELIVERY_FEED.valid_payloads(open_tables(spark, location))
    orders = materialize(
        get_latest_per_order(deliveries)
        .where("delivery_ts > order_ts")
        .selectExpr(
            "order_key",
            "courier_key",
            f"{IS_LOW_RATING} AS is_low",
            "bigint(delivery_ts - order_ts) / 60 AS minutes",
            f"order_ts < {sql_literal(train_before)} AS is_training",
        ),
        low_share="avg(IF(is_training, int(is_low), NULL))",
    )
    low_rating_ratio = orders.metrics["low_share"]
    output_columns = ["order_key", "courier_key", "is_low"]
    if low_rating_ratio in (None, 0, 1):
        # The training set is empty or has a single class, so there is no model to fit.
        holdout_df = orders.rows.where("NOT is_training")
        constant_predictions = holdout_df.selectExpr(
            *output_columns, f"double({sql_literal(low_rating_ratio)}) AS low_chance"
        )
        return constant_predictions.where("low_chance IS NOT NULL")

    features_df = _with_features(orders, low_rating_ratio)
    training_df = features_df.where("is_training").select(
        array_to_vector(F.col("features")).alias("features"),
        F.expr("double(is_low) AS label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(training_df)
    # Inline the coefficients to keep scoring in codegen and avoid shipping the model to executors.
    terms = [
        f"{weight}D * features[{index}]"
        for index, weight in enumerate(model.coefficients)
    ]
    probability_expr = f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))"
    return features_df.where("NOT is_training").selectExpr(
        *output_columns, f"{probability_expr} AS low_chance"
    )


def _with_features(orders: Materialized, low_rating_ratio: float) -> DataFrame:
    """Add `features`, using leave-one-out encoding of courier history to avoid target leakage."""
    training_flag = "int(is_training)"
    training_low_flag = "int(is_training AND is_low)"
    orders_with_totals = with_group_totals(
        orders,
        ["courier_key"],
        trained=f"sum({training_flag})",
        trained_low=f"sum({training_low_flag})",
    )
    low_count_expr = (
        f"(trained_low - {training_low_flag} + {_PRIOR_ORDERS * low_rating_ratio}D)"
    )
    total_count_expr = f"(trained - {training_flag} + {_PRIOR_ORDERS})"
    # Each duration feature rises smoothly from 0 to 1, so outliers cannot dominate the fit.
    duration_exprs = ", ".join(
        f"1 - 1 / (1 + pow(minutes / {threshold}, 3))"
        for threshold in _DURATION_THRESHOLDS_MINUTES
    )
    features_expr = f"array({duration_exprs}, ln({low_count_expr} / ({total_count_expr} - {low_count_expr})))"
    return orders_with_totals.selectExpr("*", f"{features_expr} AS features")
