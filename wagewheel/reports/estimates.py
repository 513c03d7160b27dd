"""Approximate aggregations and sampling, for reports where exact results need a full shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from wagewheel.feeds import DELIVERY_FEED
from wagewheel.feeds.pages import extract_all_records, deduplicate_pages
from wagewheel.feeds.payloads import with_parsed_fields
from wagewheel.functions.literals import sql_literal
from wagewheel.operators.grouping import summarise
from wagewheel.operators.sampling import stratified_sample
from wagewheel.reports.settlements import order_pay
from wagewheel.rules import STANDARD_RULES, Rules
from wagewheel.schema import COURIER_MONTH, DELIVERY_PAGES, EXACT_PAY, PERIOD, SALES
from wagewheel.sources.scratch import materialize, scratch_scope
from wagewheel.sources.warehouse import open_tables

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_DISTINCT_SKETCH_BITS = 14


def approx_pay_percentiles(
    spark: SparkSession,
    location: str,
    *,
    percentiles: Sequence[int] = (50, 90, 99),
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Estimate monthly percentiles of order totals, pay and tips, within 0.05% rank error."""
    measures = ("total_sum", "order_pay", "tip_sum")
    percentiles_expr = f"array({', '.join(f'{pct / 100}D' for pct in percentiles)})"
    percentiles_df = summarise(
        order_pay(spark, location, rules=rules).where("total_sum IS NOT NULL"),
        PERIOD,
        orders_count="count(*)",
        **{
            m: f"percentile_approx({m}, {percentiles_expr}, {_PERCENTILE_ACCURACY})"
            for m in measures
        },
    )
    stack_rows = [
        f"'{measure}', {pct:d}, orders_count, CAST({measure}[{index}] AS {EXACT_PAY})"
        for measure in measures
        for index, pct in enumerate(percentiles)
    ]
    return percentiles_df.selectExpr(
        *PERIOD,
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (measure, pct, orders_count, estimate)",
    )


def approx_feed_distincts(spark: SparkSession, location: str) -> DataFrame:
    """Estimate daily distinct counts of payloads, orders and couriers in the delivery feed.

    The row for `all` merges the daily HyperLogLog sketches, so the pages are read once.
    """
    pages_df = deduplicate_pages(open_tables(spark, location).read(DELIVERY_PAGES))
    records_df = extract_all_records(pages_df).selectExpr(
        "run_ts", "payload AS object_value"
    )
    distinct_cols = {
        "payloads": "object_value",
        "order_keys": "fields.order_id",
        "courier_keys": "fields.courier_id",
    }
    # Hash the values first because hll_sketch_agg ignores empty strings.
    daily_sketches_df = summarise(
        with_parsed_fields(records_df, ["order_id", "courier_id"]),
        ["date(run_ts) AS day"],
        records="count(*)",
        **{
            name: f"hll_sketch_agg(nvl2({col}, xxhash64({col}), NULL), {_DISTINCT_SKETCH_BITS})"
            for name, col in distinct_cols.items()
        },
    )
    sketches_df = daily_sketches_df.selectExpr(
        "explode(array(string(day), 'all')) AS run_day", "*"
    ).unionByName(
        spark.sql("SELECT 'all' AS run_day, 0L AS records"), allowMissingColumns=True
    )
    return summarise(
        sketches_df,
        ["run_day"],
        records="sum(records)",
        **{
            name: f"hll_sketch_estimate(hll_union_agg({name}))"
            for name in distinct_cols
        },
    )


def approx_hot_keys(
    spark: SparkSession, location: str, *, share: float = 0.015
) -> DataFrame:
    """Find couriers and orders with roughly `share` or more of the payloads or sales lines.

    These hot keys are shared accounts and standing orders. A fixed-size frequent-items sketch
    finds them in one pass, with a count error well below `share / 10` of the total row count.
    """
    tables = open_tables(spark, location)
    top_k = ceil(2 / share)

    def find_hot_keys(key_type: str, df: DataFrame, key_col: str) -> DataFrame:
        top_k_df = df.where(f"{key_col} IS NOT NULL").selectExpr(
            f"approx_top_k({key_col}, {top_k}, {32 * top_k}) AS frequent",
            "count(*) AS total_rows",
        )
        return (
            top_k_df.selectExpr(
                "inline(frequent) AS (key, estimated_rows)", "total_rows"
            )
            .where(f"estimated_rows >= {sql_literal(share)} * total_rows")
            .selectExpr(
                f"'{key_type}' AS kind",
                "string(key) AS key_value",
                "estimated_rows",
                "total_rows",
            )
        )

    hot_couriers_df = find_hot_keys(
        "courier", DELIVERY_FEED.valid_payloads(tables), "courier_key"
    )
    return hot_couriers_df.union(find_hot_keys("order", tables.read(SALES), "order_id"))


def audit_sample(
    spark: SparkSession,
    location: str,
    *,
    one_in: int = 50,
    seed: int = 0,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return a reproducible pay audit sample of settled orders, stratified by month and tier."""
    with scratch_scope(spark):
        priced_df = order_pay(spark, location, rules=rules).drop(
            "at_minimum", "tip_sum"
        )
        orders = materialize(priced_df)
        sample_df = stratified_sample(
            orders, [*PERIOD, "tier"], "order_id", one_in=one_in, seed=seed
        )
        materialized_sample_df = materialize(sample_df, lasting=True).rows
    return materialized_sample_df.selectExpr(
        "order_id",
        *COURIER_MONTH,
        "tier",
        "total_sum",
        "order_pay",
        "stratum_rows AS stratum_orders",
    )
