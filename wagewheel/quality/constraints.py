"""Data quality queries for the database constraints that Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wagewheel.feeds import COURIER_FEED, DELIVERY_FEED, Feed
from wagewheel.feeds.payloads import (
    IS_READABLE,
    REQUIRED_COURIER_FIELDS,
    REQUIRED_DELIVERY_FIELDS,
    with_parsed_fields,
)
from wagewheel.functions.values import parse_money, parse_rating
from wagewheel.operators.grouping import summarise
from wagewheel.rules import STANDARD_RULES, MAX_RATING, Rules
from wagewheel.schema import (
    AMOUNTS,
    COURIER_MONTH,
    COURIERS,
    DELIVERIES,
    LEDGER,
    ORDERS,
    SALES,
    STAGED_COURIERS,
    STAGED_DELIVERIES,
    TIMESTAMPS,
    Table,
)
from wagewheel.sources.warehouse import open_tables


class Check(NamedTuple):
    """A constraint as SQL predicates: `applies` selects rows and `broken` flags violations."""

    broken: str
    applies: str = "true"


REQUIRED_FIELDS = {
    COURIER_FEED: REQUIRED_COURIER_FIELDS,
    DELIVERY_FEED: REQUIRED_DELIVERY_FIELDS,
}
REQUIRED_COLUMNS = {
    ORDERS: ("order_key", "order_status", "timestamp_id"),
    TIMESTAMPS: ("ts", "ts_year", "ts_month"),
    SALES: ("order_id", "total_sum"),
}
UNIQUE_COLUMNS = (
    (ORDERS, "order_key"),
    (COURIERS, "courier_id"),
    (DELIVERIES, "order_id"),
    (DELIVERIES, "delivery_id"),
)
# (child table, foreign key column, parent table whose id it references)
FOREIGN_KEYS = (
    (DELIVERIES, "order_id", ORDERS),
    (DELIVERIES, "courier_id", COURIERS),
    (SALES, "order_id", ORDERS),
    (ORDERS, "timestamp_id", TIMESTAMPS),
    (LEDGER, "courier_id", COURIERS),
)


def count_violations(
    table: Table, df: DataFrame, checks: Mapping[str, Check]
) -> DataFrame:
    """Count checked rows and violations in a single pass, returning one row per checked column."""
    result_exprs = ", ".join(
        f"""named_struct('table_name', '{table.name}', 'column_name', '{column}',
            'checked_rows', count_if({check.applies}),
            'violations', count_if({check.applies} AND ({check.broken})))"""
        for column, check in checks.items()
    )
    return df.selectExpr(f"array({result_exprs}) AS results").selectExpr(
        "inline(results)"
    )


def dq_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Count nulls in every column and payload field required for settlement.

    Fields are checked only in parseable payloads. An omitted tip defaults to 0 and
    passes; an explicit null is a violation.
    """
    tables = open_tables(spark, location)

    def count_nulls(table: Table, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return count_violations(
            table, df, {column: Check(f"{column} IS NULL") for column in columns}
        )

    def count_null_fields(feed: Feed, fields: Sequence[str]) -> DataFrame:
        parsed = with_parsed_fields(feed.payloads(tables), fields).where(IS_READABLE)
        return count_nulls(feed.staging, parsed.select("fields.*"), fields)

    return _union(
        *(count_null_fields(feed, fields) for feed, fields in REQUIRED_FIELDS.items()),
        *(
            count_nulls(table, tables.read(table), columns)
            for table, columns in REQUIRED_COLUMNS.items()
        ),
    )


def dq_check(spark: SparkSession, location: str) -> DataFrame:
    """Count ratings outside 1 to 5 and negative amounts in staging, core and the ledger."""
    tables = open_tables(spark, location)

    def build_check(column: str, condition: str) -> Check:
        return Check(
            broken=f"({condition}) IS NOT TRUE", applies=f"{column} IS NOT NULL"
        )

    staging_checks = {
        "rate": build_check(
            "fields.rate", f"{parse_rating('fields.rate')} IS NOT NULL"
        ),
        "tip_sum": build_check(
            "fields.tip_sum", f"{parse_money('fields.tip_sum')} >= 0"
        ),
    }
    core_checks = {
        "rate": build_check("rate", f"rate BETWEEN 1 AND {MAX_RATING}"),
        "tip_sum": build_check("tip_sum", "tip_sum >= 0"),
    }
    ledger_checks = {
        amount: build_check(amount, f"{amount} >= 0") for amount in AMOUNTS
    }
    payloads = with_parsed_fields(
        DELIVERY_FEED.payloads(tables), list(staging_checks), defaults={}
    )
    return _union(
        count_violations(STAGED_DELIVERIES, payloads, staging_checks),
        count_violations(DELIVERIES, tables.read(DELIVERIES), core_checks),
        count_violations(LEDGER, tables.read(LEDGER), ledger_checks),
    )


def dq_unique(spark: SparkSession, location: str) -> DataFrame:
    """Return duplicate keys in the core tables, the ledger and the valid payloads."""
    tables = open_tables(spark, location)

    def select_keys(
        table: Table, rule_name: str, key_expr: str, df: DataFrame | None = None
    ) -> DataFrame:
        df = tables.read(table) if df is None else df
        return df.selectExpr(
            f"'{table.name}.{rule_name}' AS rule_name",
            f"string({key_expr}) AS key_value",
        )

    couriers = COURIER_FEED.valid_payloads(tables)
    deliveries = DELIVERY_FEED.valid_payloads(tables)
    all_keys = _union(
        select_keys(STAGED_DELIVERIES, "order_id", "order_key", deliveries),
        select_keys(STAGED_COURIERS, "_id", "courier_key", couriers),
        select_keys(LEDGER, "period", " || '/' || ".join(COURIER_MONTH)),
        *(select_keys(table, column, column) for table, column in UNIQUE_COLUMNS),
    )
    key_counts = summarise(all_keys, ["rule_name", "key_value"], occurrences="count(*)")
    return key_counts.where("occurrences > 1 AND key_value IS NOT NULL")


def dq_foreign_key(spark: SparkSession, location: str) -> DataFrame:
    """Return foreign keys that reference a missing order, courier or timestamp, with row counts."""
    tables = open_tables(spark, location)

    def find_orphaned_keys(table: Table, column: str, parent_table: Table) -> DataFrame:
        child_rows = tables.read(table).where(f"{column} IS NOT NULL")
        key_counts = summarise(
            child_rows, [f"{column} AS id"], referring_rows="count(*)"
        )
        parent_ids = tables.read(parent_table).selectExpr(
            f"CAST(id AS {table.columns[column]}) AS id"
        )
        return key_counts.join(parent_ids, "id", "left_anti").selectExpr(
            f"'{table.name}.{column}' AS rule_name",
            "string(id) AS missing_key",
            "referring_rows",
        )

    return _union(*(find_orphaned_keys(*foreign_key) for foreign_key in FOREIGN_KEYS))


def dq_calendar(
    spark: SparkSession, location: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return time dimension rows with a null or incorrect year or month, with closed order counts.

    The stored values determine the settlement period, so the affected orders are paid in the
    wrong month or not at all.
    """
    tables = open_tables(spark, location)
    timestamps = tables.read(TIMESTAMPS).withColumnRenamed("id", "timestamp_id")
    mismatched = timestamps.selectExpr(
        "*", "year(ts) AS true_year", "month(ts) AS true_month"
    ).where("(ts_year = true_year AND ts_month = true_month) IS NOT TRUE")
    closed_orders = tables.read(ORDERS).where(rules.is_closed)
    order_counts = summarise(closed_orders, ["timestamp_id"], closed_orders="count(*)")
    return mismatched.join(order_counts, "timestamp_id", "left").fillna(
        {"closed_orders": 0}
    )


def _union(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, dfs)
