"""Reports on feeds and their ingestion runs, derived from the landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewheel.feeds import COURIER_FEED, DELIVERY_FEED, union_feeds
from wagewheel.feeds.pages import (
    deduplicate_pages,
    get_finished_run_paths,
    follow_pagination,
    filter_pages_by_paths,
    extract_run_records,
    with_record_count,
)
from wagewheel.feeds.payloads import IS_VALID, check_couriers
from wagewheel.operators.grouping import get_latest_per_key, summarise
from wagewheel.operators.skew import with_group_totals
from wagewheel.rules import STANDARD_RULES, Rules
from wagewheel.schema import (
    COURIER_PAGES,
    COURIERS,
    DELIVERY_PAGES,
    RECENCY_ORDER,
    STAGED_DELIVERIES,
)
from wagewheel.sources.folder import TableReader
from wagewheel.sources.scratch import Materialized, materialize
from wagewheel.sources.warehouse import open_tables


def feed_run_cursors(spark: SparkSession, location: str) -> DataFrame:
    """Return the final cursor offset, page count and completion status of each feed run."""
    pages = _materialize_page_counts(open_tables(spark, location))
    run_defaults_df = pages.rows.selectExpr(
        "feed", "run_id", "false AS finished", "0L AS records"
    )
    paths_df = follow_pagination(pages).select(*run_defaults_df.columns)
    return summarise(
        paths_df.union(run_defaults_df),
        ["feed", "run_id"],
        finished="any(finished)",
        pages="count_if(records > 0)",
        last_offset="sum(records)",
    )


def feed_page_audit(spark: SparkSession, location: str) -> DataFrame:
    """Return the landed pages excluded from staging, so that they can be refetched.

    The reason is the first that applies: `failed` (the fetch failed), `superseded` (an earlier
    fetch succeeded), `off_path` (not reached by pagination) or `unfinished_run`.
    """
    pages = _materialize_page_counts(open_tables(spark, location))
    with_first_success_df = with_group_totals(
        pages,
        ["feed", "run_id", "page_offset"],
        first_good="min(IF(records IS NULL, NULL, page_id))",
    )
    paths_df = follow_pagination(pages).select("feed", "page_id", "finished")
    return (
        with_first_success_df.dropDuplicates(["feed", "page_id"])
        .join(paths_df, ["feed", "page_id"], "left")
        .where("finished IS NOT TRUE")
        .selectExpr(
            "feed",
            "page_id",
            "run_id",
            "page_offset",
            """CASE WHEN records IS NULL THEN 'failed'
                    WHEN page_id > first_good THEN 'superseded'
                    WHEN finished IS NULL THEN 'off_path'
                    ELSE 'unfinished_run' END AS reason""",
            "records",
        )
    )


def feed_reread_stats(
    spark: SparkSession, location: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count the records, distinct payloads and new payloads in each finished delivery run.

    A payload is new in the first run that contains it, unless it is already staged.
    Payloads are compared by SHA-256 digest to avoid shuffling the full text.
    """
    tables = open_tables(spark, location)
    pages_df = tables.read(DELIVERY_PAGES)
    paths = get_finished_run_paths(DELIVERY_FEED, with_record_count(pages_df))
    digest_expr = "unhex(sha2(object_value, 256)) AS digest"
    deduped_pages_df = deduplicate_pages(filter_pages_by_paths(paths, pages_df))
    digests_df = extract_run_records(DELIVERY_FEED, deduped_pages_df, rules).selectExpr(
        "run_id", "run_ts", digest_expr
    )
    digest_counts_df = materialize(
        summarise(
            digests_df, ["run_id", "digest"], run_ts="min(run_ts)", records="count(*)"
        )
    ).rows
    first_seen_df = summarise(
        digest_counts_df, ["digest"], run_id="min(struct(run_ts, run_id)).run_id"
    )
    staged_df = tables.read(STAGED_DELIVERIES).selectExpr(digest_expr)
    new_payloads_df = first_seen_df.join(staged_df, "digest", "left_anti").selectExpr(
        "run_id", "true AS is_new"
    )
    combined_df = (
        digest_counts_df.select("run_id", "records")
        .unionByName(new_payloads_df, allowMissingColumns=True)
        .unionByName(paths.rows.select("run_id"), allowMissingColumns=True)
    )
    return summarise(
        combined_df,
        ["run_id"],
        records="coalesce(sum(records), 0)",
        payloads="count(records)",
        new_payloads="count(is_new)",
    )


def courier_roster_diff(spark: SparkSession, location: str) -> DataFrame:
    """Compare the landed feed with the core to find `new`, `renamed` and `absent` couriers."""
    tables = open_tables(spark, location)
    pages_df = tables.read(COURIER_PAGES)
    paths = get_finished_run_paths(COURIER_FEED, with_record_count(pages_df))
    records_df = extract_run_records(
        COURIER_FEED, filter_pages_by_paths(paths, pages_df), STANDARD_RULES
    )
    valid_df = check_couriers(
        records_df.withColumnRenamed("run_ts", "update_ts")
    ).where(IS_VALID)
    feed_couriers_df = get_latest_per_key(
        valid_df, ["courier_key"], RECENCY_ORDER
    ).selectExpr("courier_key", "courier_name AS feed_name", "update_ts AS last_seen")
    core_couriers_df = tables.read(COURIERS).selectExpr(
        "courier_id AS courier_key", "courier_name AS core_name"
    )
    return (
        feed_couriers_df.join(core_couriers_df, "courier_key", "full")
        .where("feed_name IS DISTINCT FROM core_name")
        .selectExpr(
            "courier_key",
            """CASE WHEN core_name IS NULL THEN 'new'
                    WHEN feed_name IS NULL THEN 'absent'
                    ELSE 'renamed' END AS difference""",
            "feed_name",
            "core_name",
            "last_seen",
        )
    )


def _materialize_page_counts(tables: TableReader) -> Materialized:
    """Materialize both feeds' pages with record counts. Bodies are parsed once, then dropped."""
    pages_df = union_feeds(lambda feed: tables.read(feed.pages))
    return materialize(with_record_count(pages_df).drop("body"))
