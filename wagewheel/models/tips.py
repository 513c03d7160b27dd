"""Linear regression of tips on order totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewheel.operators.grouping import summarise
from wagewheel.pay.orders import settled_orders
from wagewheel.rules import STANDARD_RULES, Rules
from wagewheel.sources.warehouse import open_tables


def tip_model(
    spark: SparkSession, location: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Fit a least-squares regression of tip on order total per rating, using positive totals only.

    Used to budget tips and estimate the value of a higher rating. The fit is null for a
    rating with fewer than three orders or only one distinct total.
    """
    regr_args = "tip_sum, total_sum"
    residual_ss_expr = (
        f"regr_syy({regr_args}) - regr_slope({regr_args}) * regr_sxy({regr_args})"
    )
    regression_exprs = {
        "slope": f"regr_slope({regr_args})",
        "intercept": f"regr_intercept({regr_args})",
        "rmse": f"sqrt(greatest({residual_ss_expr}, 0) / count(*))",
    }
    can_fit_expr = "count(*) >= 3 AND min(total_sum) < max(total_sum)"
    return summarise(
        settled_orders(open_tables(spark, location), rules).where("total_sum > 0"),
        ["rate"],
        orders_count="count(*)",
        **{
            name: f"IF({can_fit_expr}, {sql}, NULL)"
            for name, sql in regression_exprs.items()
        },
    )
