"""Load landed pages into staging, deduplicating payloads and keeping their last-seen timestamp."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wagewheel.feeds import COURIER_FEED, DELIVERY_FEED, Feed
from wagewheel.feeds.pages import (
    get_finished_run_paths,
    filter_pages_by_paths,
    extract_run_records,
    with_record_count,
)
from wagewheel.functions.literals import sql_literal
from wagewheel.operators.grouping import summarise
from wagewheel.operators.merge import upsert
from wagewheel.operators.narrowing import prefilter_by_keys, filter_by_ids
from wagewheel.operators.spreading import repartition_if_needed
from wagewheel.rules import STANDARD_RULES, Rules
from wagewheel.schema import TIMESTAMP, Table
from wagewheel.session import run_concurrently
from wagewheel.sources.folder import TableReader
from wagewheel.sources.scratch import Materialized, materialize
from wagewheel.sources.state import behind_watermark_condition, set_offset
from wagewheel.sources.warehouse import Transaction, Warehouse

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagingResult:
    """Metrics for the upserted rows: earliest `update_ts` and count behind the load watermark."""

    earliest: datetime | None = None
    behind_mark: int = 0


def finished_runs_table(feed: Feed) -> Table:
    """Return the definition of the table that tracks staged runs and the cutoff each one used."""
    columns = {
        "run_id": "bigint",
        "run_ts": TIMESTAMP,
        "last_offset": "bigint",
        "cutoff": TIMESTAMP,
    }
    return Table(f"finished_runs_{feed.name}", columns)


def get_staged_runs(tables: TableReader, feed: Feed, rules: Rules) -> DataFrame:
    """Return ids of runs to skip: those staged with no cutoff, or the same or an earlier one."""
    runs = tables.read(finished_runs_table(feed))
    return runs.where(
        f"cutoff IS NULL OR cutoff <= {sql_literal(rules.cutoff)}"
    ).select("run_id")


def stage_paths(
    transaction: Transaction,
    feed: Feed,
    pages: DataFrame,
    paths: Materialized,
    rules: Rules,
) -> StagingResult:
    """Upsert records from the pagination paths into staging, and save the runs and last offset.

    Page bodies are split into records in the partitions that read them. A duplicate page only
    produces duplicate payloads, which partial aggregation combines before the shuffle.
    """
    selected_pages = repartition_if_needed(
        filter_pages_by_paths(paths, pages), "page_id", sized_like=pages
    )
    payloads = summarise(
        extract_run_records(feed, selected_pages, rules),
        ["object_value"],
        update_ts="max(run_ts)",
    )

    def upsert_payloads() -> StagingResult:
        metrics = upsert(
            transaction,
            feed.staging,
            payloads,
            newer_by=["update_ts"],
            earliest="min(update_ts)",
            behind_mark=f"count_if({behind_watermark_condition(transaction, feed.load_workflow)})",
        ).metrics
        return StagingResult(metrics["earliest"], metrics["behind_mark"])

    def record_finished_runs() -> None:
        cutoff = sql_literal(rules.cutoff if feed.time_field else None)
        final_pages = paths.rows.where("records = 0")
        runs = final_pages.selectExpr(
            "*", "page_offset AS last_offset", f"{cutoff} AS cutoff"
        )
        transaction.append(finished_runs_table(feed), runs)
        latest_offset_expr = "max_by(last_offset, struct(run_ts, run_id))"
        (offset,) = (
            transaction.read(finished_runs_table(feed))
            .selectExpr(latest_offset_expr)
            .first()
        )
        set_offset(transaction, feed.stage_workflow, offset)

    return run_concurrently(transaction.spark, upsert_payloads, record_finished_runs)[0]


def stage_feed(
    warehouse: Warehouse, feed: Feed, rules: Rules = STANDARD_RULES
) -> StagingResult:
    """Stage a feed's newly finished runs and commit the table and offset atomically."""
    with warehouse.transaction() as transaction:
        pages = transaction.read(feed.pages)
        if transaction.has_files(finished_runs_table(feed)):
            landed_runs = pages.select("run_id").distinct()
            staged_runs = get_staged_runs(transaction, feed, rules)
            pending_runs = materialize(
                landed_runs.join(staged_runs, "run_id", "left_anti")
            )
            pages = filter_by_ids(
                prefilter_by_keys(pages, pending_runs, ["run_id"]),
                pending_runs,
                "run_id",
            )
        paths = get_finished_run_paths(feed, with_record_count(pages))
        result = (
            stage_paths(transaction, feed, pages, paths, rules)
            if paths.count
            else StagingResult()
        )
    if result.behind_mark:
        _log.warning(
            "%s: %d payloads were staged behind the mark; settlement_catch_up loads them",
            feed.name,
            result.behind_mark,
        )
    return result


def stage_couriers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Stage the landed courier pages and return the staging table.

    Existing rows keep their id and their `update_ts` never decreases, so staging the same
    pages is idempotent.
    """
    store = Warehouse(spark, source, warehouse)
    stage_feed(store, COURIER_FEED)
    return store.read(COURIER_FEED.staging)


def stage_deliveries(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Stage the landed delivery pages from the cutoff onwards and return the staging table."""
    store = Warehouse(spark, source, warehouse)
    stage_feed(store, DELIVERY_FEED, rules)
    return store.read(DELIVERY_FEED.staging)
