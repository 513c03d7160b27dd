"""Extract the records that a feed served from its raw pages.

A run paginates from offset 0, advancing by each page's record count until it receives an
empty page. The landing zone also holds failed fetches, retries and orphan pages, so the
pagination is replayed here. A run is only used once it has reached its empty page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagewheel.feeds import Feed
from wagewheel.functions import json_text
from wagewheel.functions.values import parse_time
from wagewheel.operators.columns import with_column_evaluated_once
from wagewheel.operators.cursor import follow_chains
from wagewheel.operators.grouping import summarise
from wagewheel.operators.narrowing import filter_by_ids
from wagewheel.rules import Rules
from wagewheel.sources.scratch import Materialized, materialize


def with_record_count(pages: DataFrame) -> DataFrame:
    """Add `records`: the record count, or null if the body is not a JSON array of objects."""
    objects_expr = json_text.parse_untrusted_json(
        "body", "array<struct<seal: string>>", [0, "seal"], single_quotes=False
    )
    count_expr = "IF(forall(objects, o -> o IS NOT NULL), bigint(size(objects)), NULL)"
    return with_column_evaluated_once(
        pages, "records", json_text.let("objects", objects_expr, count_expr)
    )


def get_first_successful_pages(counted_pages_df: DataFrame) -> DataFrame:
    """Return the first successful response for each `feed`, run and offset."""
    return summarise(
        counted_pages_df.where("records IS NOT NULL"),
        ["feed", "run_id", "page_offset"],
        first_page_id="min(page_id)",
        run_ts="min_by(run_ts, page_id)",
        records="min_by(records, page_id)",
    )


def follow_pagination(counted_pages: Materialized) -> DataFrame:
    """Return metadata for the pages on each run's pagination path, with a `finished` flag."""
    links = counted_pages.derive(
        lambda pages: get_first_successful_pages(
            pages.where("page_offset >= 0")
        ).selectExpr(
            "struct(feed, run_id) AS chain",
            "page_offset AS start",
            "try_add(page_offset, records) AS next",
            "records = 0 AS closes",
            "struct(first_page_id AS page_id, run_ts) AS label",
        )
    )
    return follow_chains(links).selectExpr(
        "chain.*",
        "label.*",
        "start AS page_offset",
        "next - start AS records",
        "finished",
    )


def get_finished_run_paths(feed: Feed, counted_pages_df: DataFrame) -> Materialized:
    """Return the pages on each finished run's pagination path, including the final empty page."""
    paths_df = follow_pagination(materialize(feed.tag(counted_pages_df.drop("body"))))
    return materialize(paths_df.where("finished"))


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    return pages.dropDuplicates(["page_id"])


def split_records(good_pages: DataFrame) -> DataFrame:
    """Explode each body into records with a zero-based `position` and compact JSON `payload`."""
    explode_expr = (
        f"posexplode({json_text.compact_elements('body')}) AS (position, payload)"
    )
    return good_pages.selectExpr("*", explode_expr).drop("body")


def extract_all_records(pages: DataFrame) -> DataFrame:
    """Extract records from all valid pages regardless of run status. Expects distinct pages."""
    return split_records(with_record_count(pages).where("records > 0").drop("records"))


def filter_pages_by_paths(paths: Materialized, pages: DataFrame) -> DataFrame:
    """Return the non-empty pages on the pagination paths, without deduplicating them."""
    return filter_by_ids(pages, paths.where("records > 0"), "page_id")


def extract_run_records(feed: Feed, pages_df: DataFrame, rules: Rules) -> DataFrame:
    """Extract each record from the pages as `run_id`, `run_ts` and JSON text in `object_value`.

    Records before the cutoff are dropped. Records with an unparseable timestamp are kept,
    because staging does not validate payloads.
    """
    records_df = split_records(pages_df.select("run_id", "run_ts", "body"))
    if feed.time_field and rules.cutoff:
        record_expr = json_text.parse_trusted_json(
            "payload", f"`{feed.time_field}` string"
        )
        with_time_df = with_column_evaluated_once(
            records_df, "_time", f"{record_expr}.`{feed.time_field}`"
        )
        records_df = with_time_df.where(
            f"{rules.since_cutoff(parse_time('_time'))} IS NOT FALSE"
        )
    return records_df.selectExpr("run_id", "run_ts", "payload AS object_value")
