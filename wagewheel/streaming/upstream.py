"""Update the stored ledger as orders, timestamps and sales lines arrive from upstream jobs.

The streams carry only keys, which identify the courier-months to recompute from the current
tables. An order, its timestamp and its lines may therefore arrive in any order, with any delay.
If upstream deletes a row or moves it to another month, the old month needs a full refresh.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wagewheel.pay.ledger import as_ledger_keys
from wagewheel.pay.months import get_orders_by_timestamp_ids, with_courier_ids
from wagewheel.pay.orders import aggregate_per_courier
from wagewheel.plans.ledger import reprice
from wagewheel.rules import STANDARD_RULES, Rules
from wagewheel.schema import (
    COURIER_MONTH,
    HELD_BACK,
    LEDGER,
    ORDERS,
    PERIOD,
    SALES,
    TIMESTAMPS,
)
from wagewheel.sources.folder import TableReader
from wagewheel.sources.scratch import Materialized
from wagewheel.sources.warehouse import Transaction, Warehouse
from wagewheel.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    Stream,
    await_termination,
)


def stream_upstream_settlement(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
    schedule: Schedule = AVAILABLE_NOW,
    strict: bool = False,
) -> DataFrame:
    """Update the ledger as orders, timestamps and sales lines arrive, and return its current rows.

    A late-closing order, a late sales line or a refund reprices its month without
    waiting for a feed page. Existing rows keep their id and courier name.
    """

    def settle_batch(transaction: Transaction, batch: Materialized) -> None:
        reprice(
            transaction,
            find_affected_orders(transaction, batch.rows, rules),
            rules,
            strict,
        )

    stream = Stream(
        "upstream_settlement", Warehouse(spark, source, warehouse), schedule
    )
    await_termination(stream.start(read_upstream_arrivals(stream), settle_batch))
    return get_current_ledger(stream.warehouse.snapshot(), rules).drop("id")


def read_upstream_arrivals(stream: Stream) -> DataFrame:
    """Return a stream of the `order_id` or `timestamp_id` of each incoming upstream row."""
    key_dfs = (
        stream.read(ORDERS).selectExpr(
            "id AS order_id", "bigint(NULL) AS timestamp_id"
        ),
        stream.read(SALES).selectExpr("order_id", "bigint(NULL) AS timestamp_id"),
        stream.read(TIMESTAMPS).selectExpr(
            "bigint(NULL) AS order_id", "id AS timestamp_id"
        ),
    )
    return reduce(DataFrame.unionByName, key_dfs)


def find_affected_orders(
    tables: TableReader, arrivals_df: DataFrame, rules: Rules
) -> DataFrame:
    """Return the delivered orders that `arrivals_df` references by `order_id` or `timestamp_id`."""
    timestamp_ids_df = (
        arrivals_df.select("timestamp_id").where("timestamp_id IS NOT NULL").distinct()
    )
    orders_by_timestamp_df = get_orders_by_timestamp_ids(
        tables, timestamp_ids_df, rules
    ).select("order_id")
    return with_courier_ids(
        tables, orders_by_timestamp_df.union(arrivals_df.select("order_id"))
    )


def get_current_ledger(tables: TableReader, rules: Rules) -> DataFrame:
    """Return ledger rows that have settled orders and are not held back, without summing amounts."""
    settled_months_df = as_ledger_keys(
        aggregate_per_courier(tables, rules, PERIOD, orders="count(*)")
    )
    payable_months_df = settled_months_df.join(
        tables.read(HELD_BACK), list(COURIER_MONTH), "left_anti"
    )
    return LEDGER.conform(
        tables.read(LEDGER).join(payable_months_df, list(COURIER_MONTH), "left_semi")
    )
