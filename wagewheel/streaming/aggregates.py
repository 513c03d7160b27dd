"""Running aggregates, updated incrementally by each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewheel.feeds import DELIVERY_FEED
from wagewheel.feeds.payloads import IS_VALID
from wagewheel.operators.grouping import summarise
from wagewheel.operators.merge import upsert
from wagewheel.operators.narrowing import prefilter_by_keys
from wagewheel.rules import IS_LOW_RATING
from wagewheel.schema import SALES, TIMESTAMP, TOTAL, Table
from wagewheel.sources.scratch import materialize
from wagewheel.sources.warehouse import Transaction, Warehouse
from wagewheel.streaming.changes import ChangeSet, consume_changes
from wagewheel.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    Stream,
    await_termination,
)

ORDER_TOTALS = Table(
    "running_order_totals",
    {
        "order_id": "bigint",
        "lines_count": "bigint",
        "unpriced_lines": "bigint",
        # Higher precision than the output, so a refund can bring an overflowed total into range.
        "total_sum": "decimal(28,2)",
    },
    key=("order_id",),
)
INTAKE_WINDOWS = Table(
    "intake_windows",
    {
        "window_start": TIMESTAMP,
        "payloads": "bigint",
        "invalid_payloads": "bigint",
        "low_ratings": "bigint",
        "tips_sum": TOTAL,
    },
    key=("window_start",),
)


def stream_order_totals(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a running total per order from a stream of sales lines, including refunds."""
    stream = Stream("order_totals", Warehouse(spark, source, warehouse), schedule)
    sales_df = stream.read(SALES).where("order_id IS NOT NULL")
    deltas_df = sales_df.selectExpr(
        "order_id",
        "1 AS lines_count",
        "int(total_sum IS NULL) AS unpriced_lines",
        "total_sum",
    )
    await_termination(
        stream.start(deltas_df, lambda txn, batch: _add(txn, ORDER_TOTALS, batch.rows))
    )
    totals_df = stream.warehouse.read(ORDER_TOTALS)
    return totals_df.withColumn("total_sum", totals_df["total_sum"].try_cast(TOTAL))


def stream_intake_windows(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Monitor delivery staging per 15-minute window: volume, invalid rows, low ratings and tips.

    A re-staged payload moves to the window in which it was last seen.
    """
    stream = Stream("intake_windows", Warehouse(spark, source, warehouse), schedule)
    consume_changes(
        stream,
        DELIVERY_FEED.staging,
        _update_intake_counts,
        prepare=_prepare_intake_entries,
    )
    return stream.warehouse.read(INTAKE_WINDOWS).where("payloads > 0")


def _prepare_intake_entries(staged: DataFrame) -> DataFrame:
    return DELIVERY_FEED.check(staged).selectExpr(
        "window(update_ts, '15 minutes').start AS window_start",
        "1 AS payloads",
        f"int(NOT {IS_VALID}) AS invalid_payloads",
        f"int({IS_VALID} AND {IS_LOW_RATING}) AS low_ratings",
        f"IF({IS_VALID}, tip_sum, 0) AS tips_sum",
    )


def _update_intake_counts(transaction: Transaction, change: ChangeSet) -> None:
    if change.starts_over:
        transaction.truncate(INTAKE_WINDOWS)
    window_col, *measure_cols = INTAKE_WINDOWS.columns
    retractions_df = change.removed.selectExpr(
        window_col, *(f"-{c} AS {c}" for c in measure_cols)
    )
    _add(transaction, INTAKE_WINDOWS, change.added.rows.unionByName(retractions_df))


def _add(transaction: Transaction, table: Table, deltas_df: DataFrame) -> None:
    """Sum the deltas by key, add them to the existing totals and upsert the result."""
    sum_exprs = {
        name: f"sum({name})" for name in table.columns if name not in table.key
    }
    totals_df = summarise(deltas_df, table.key, **sum_exprs)
    if transaction.has_files(table):
        batch = materialize(totals_df)
        existing_df = prefilter_by_keys(transaction.read(table), batch, table.key)
        matched_df = existing_df.join(batch.rows, list(table.key), "left_semi")
        totals_df = summarise(
            matched_df.unionByName(batch.rows), table.key, **sum_exprs
        )
    upsert(transaction, table, totals_df)
