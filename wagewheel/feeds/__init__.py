"""Courier and delivery feed ingestion: from raw pages to typed rows with surrogate keys."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from wagewheel import schema
from wagewheel.feeds.payloads import IS_VALID, check_couriers, check_deliveries
from wagewheel.functions.literals import sql_literal
from wagewheel.operators.spreading import repartition_if_needed
from wagewheel.sources.folder import TableReader


@dataclass(frozen=True)
class Feed:
    """A paginated feed.

    Attributes:
        check: Adds a staged payload's typed fields and, if it is invalid, the `reason`.
        time_field: The record's timestamp field that the cutoff applies to, if any.
    """

    name: str
    pages: schema.Table
    staging: schema.Table
    check: Callable[[DataFrame], DataFrame]
    time_field: str | None = None

    @property
    def stage_workflow(self) -> str:
        return f"stage_{self.name}"

    @property
    def load_workflow(self) -> str:
        return f"load_{self.name}"

    def payloads(self, tables: TableReader) -> DataFrame:
        """Read all staged payloads, repartitioning them for parsing if needed."""
        return repartition_if_needed(tables.read(self.staging), "id")

    def valid_payloads(self, tables: TableReader) -> DataFrame:
        """Return the valid staged payloads with their typed fields."""
        return self.check(self.payloads(tables)).where(IS_VALID).drop("reason")

    def tag(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(f"{sql_literal(self.name)} AS feed", "*")


COURIER_FEED = Feed(
    "couriers", schema.COURIER_PAGES, schema.STAGED_COURIERS, check_couriers
)
DELIVERY_FEED = Feed(
    "deliveries",
    schema.DELIVERY_PAGES,
    schema.STAGED_DELIVERIES,
    check_deliveries,
    "order_ts",
)
FEEDS = (COURIER_FEED, DELIVERY_FEED)


def union_feeds(build_df: Callable[[Feed], DataFrame]) -> DataFrame:
    """Union the DataFrames built for each feed, adding a leading `feed` column."""
    return reduce(DataFrame.unionByName, (feed.tag(build_df(feed)) for feed in FEEDS))
