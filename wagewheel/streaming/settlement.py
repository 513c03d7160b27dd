"""Streaming jobs that run staging or the end-to-end settlement pipeline as feed pages arrive."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wagewheel.feeds import COURIER_FEED, DELIVERY_FEED, FEEDS, Feed, union_feeds
from wagewheel.feeds.pages import get_finished_run_paths, with_record_count
from wagewheel.functions.literals import sql_literal
from wagewheel.operators.merge import delete_matching
from wagewheel.pay.ledger import with_courier_keys
from wagewheel.pay.months import find_repriced_deliveries
from wagewheel.plans.ledger import merge_ledger, reprice
from wagewheel.plans.loading import merge_couriers, merge_deliveries
from wagewheel.plans.staging import stage_paths, get_staged_runs
from wagewheel.rules import STANDARD_RULES, Rules
from wagewheel.schema import COURIERS, DELIVERIES, Table
from wagewheel.session import run_concurrently
from wagewheel.sources.scratch import Materialized
from wagewheel.sources.state import find_watermark, read_watermark, set_watermark
from wagewheel.sources.warehouse import Snapshot, Transaction, Warehouse
from wagewheel.streaming.runner import (
    EVERY_QUARTER_HOUR,
    AVAILABLE_NOW,
    Schedule,
    Stream,
    await_termination,
)
from wagewheel.streaming.upstream import (
    find_affected_orders,
    read_upstream_arrivals,
    get_current_ledger,
)


def open_pages_table(feed: Feed) -> Table:
    """Return the table that buffers a run's valid pages until its final, empty page is reached."""
    return Table(f"open_pages_{feed.name}", {**feed.pages.columns, "records": "bigint"})


def stream_stage_deliveries(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Stage delivery pages as their files arrive, and return the staging table.

    A run's pages must arrive in `page_id` order but may span many batches. Its records are
    staged in the batch that completes it.
    """

    def stage_pages(transaction: Transaction, batch: Materialized) -> None:
        _stage_batch(transaction, DELIVERY_FEED, batch.rows, rules)

    stream = Stream("stage_deliveries", Warehouse(spark, source, warehouse), schedule)
    await_termination(
        stream.start(_read_valid_pages(stream, DELIVERY_FEED), stage_pages)
    )
    return stream.warehouse.read(DELIVERY_FEED.staging)


def start_settlement_stream(
    warehouse: Warehouse,
    rules: Rules = STANDARD_RULES,
    schedule: Schedule = EVERY_QUARTER_HOUR,
    strict: bool = False,
) -> StreamingQuery:
    """Update staging, core and ledger as feed pages, orders, timestamps and sales lines arrive.

    Regardless of batch boundaries, staging and core match the result of a single batch
    run: a late run is loaded without overwriting newer payloads, and a delivery that arrives
    before its courier or order is retried. The first batch refreshes the whole ledger, and
    later ones only the affected courier-months. With `strict`, an invalid payload or an
    unpayable settlement fails the stream, and its batch is not committed.
    """

    def settle_batch(transaction: Transaction, batch: Materialized) -> None:
        def stage_feed(feed: Feed) -> datetime:
            pages_df = batch.rows.where(_feed_condition(feed)).select(
                *open_pages_table(feed).columns
            )
            has_pages = batch.metrics[feed.name]
            earliest_staged = (
                _stage_batch(transaction, feed, pages_df, rules) if has_pages else None
            )
            return _get_load_start_time(transaction, feed, earliest_staged)

        _, deliveries_since = run_concurrently(
            transaction.spark,
            lambda: merge_couriers(transaction, stage_feed(COURIER_FEED), strict),
            lambda: stage_feed(DELIVERY_FEED),
        )
        previous_deliveries_df = transaction.read(DELIVERIES)
        changed_deliveries = merge_deliveries(
            transaction, deliveries_since, strict
        ).changed
        if not _has_started(transaction):
            merge_ledger(transaction, rules, strict)
            return
        affected_orders_df = find_affected_orders(transaction, batch.rows, rules)
        reprice(
            transaction,
            affected_orders_df.union(
                find_repriced_deliveries(previous_deliveries_df, changed_deliveries)
            ),
            rules,
            strict,
        )

    stream = Stream("settlement", warehouse, schedule)
    pages_df = union_feeds(partial(_read_valid_pages, stream))
    input_df = pages_df.unionByName(
        read_upstream_arrivals(stream), allowMissingColumns=True
    )
    page_count_exprs = {
        feed.name: f"count_if({_feed_condition(feed)})" for feed in FEEDS
    }
    return stream.start(input_df, settle_batch, **page_count_exprs)


def stream_settlement(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
    schedule: Schedule = AVAILABLE_NOW,
    strict: bool = False,
) -> DataFrame:
    """Run the settlement stream to completion and return the current ledger rows.

    Stale rows with no matching core data, and the stored courier names, depend on batch
    boundaries. They stay in the ledger but are not returned.
    """
    store = Warehouse(spark, source, warehouse)
    await_termination(start_settlement_stream(store, rules, schedule, strict))
    if not _has_started(store.snapshot()):
        _settle_staged_backlog(store, rules, strict)
    final_snapshot = store.snapshot()
    ledger_df = with_courier_keys(
        get_current_ledger(final_snapshot, rules), final_snapshot.read(COURIERS)
    )
    return ledger_df.drop("courier_name")


def _feed_condition(feed: Feed) -> str:
    return f"feed = {sql_literal(feed.name)}"


def _has_started(snapshot: Snapshot) -> bool:
    return find_watermark(snapshot, _start_watermark_key(DELIVERY_FEED)) is not None


def _read_valid_pages(stream: Stream, feed: Feed) -> DataFrame:
    return with_record_count(stream.read(feed.pages)).where("records IS NOT NULL")


def _stage_batch(
    transaction: Transaction, feed: Feed, batch_df: DataFrame, rules: Rules
) -> datetime | None:
    """Stage the runs completed by this batch and return the earliest staged timestamp, if any."""
    open_pages = open_pages_table(feed)
    new_pages_df = batch_df.join(
        get_staged_runs(transaction, feed, rules), "run_id", "left_anti"
    )
    pages_df = transaction.read(open_pages).unionByName(new_pages_df)
    paths = get_finished_run_paths(feed, pages_df)
    if not paths.count:
        transaction.append(open_pages, new_pages_df)
        return None
    finished_runs_df = paths.rows.where("records = 0").select("run_id")

    def update_open_pages() -> None:
        delete_matching(transaction, open_pages, finished_runs_df)
        transaction.append(
            open_pages, new_pages_df.join(finished_runs_df, "run_id", "left_anti")
        )

    stage_finished_runs = partial(
        stage_paths, transaction, feed, pages_df, paths, rules
    )
    return run_concurrently(transaction.spark, stage_finished_runs, update_open_pages)[
        0
    ].earliest


def _start_watermark_key(feed: Feed) -> str:
    return f"{feed.load_workflow}_at_stream_start"


def _get_load_start_time(
    transaction: Transaction, feed: Feed, earliest_staged: datetime | None
) -> datetime:
    """Return the exclusive lower time bound for this batch's incremental load from staging.

    This is the watermark, unless a late run has staged rows behind it. Rereading from just
    before those rows also picks up every newer version, so the latest is still kept. The
    bound never precedes the stream's initial watermark, which is saved on the first call.
    """
    watermark = read_watermark(transaction, feed.load_workflow)
    start_watermark = find_watermark(transaction, _start_watermark_key(feed))
    if start_watermark is None:
        start_watermark = watermark
        set_watermark(transaction, _start_watermark_key(feed), start_watermark)
    if earliest_staged is None:
        return watermark
    return max(
        start_watermark, min(watermark, earliest_staged - timedelta(microseconds=1))
    )


def _settle_staged_backlog(warehouse: Warehouse, rules: Rules, strict: bool) -> None:
    """Load and settle previously staged rows when no input has ever triggered a batch."""
    with warehouse.transaction() as transaction:
        couriers_since, deliveries_since = (
            _get_load_start_time(transaction, feed, None) for feed in FEEDS
        )
        merge_couriers(transaction, couriers_since, strict)
        merge_deliveries(transaction, deliveries_since, strict)
        merge_ledger(transaction, rules, strict)
