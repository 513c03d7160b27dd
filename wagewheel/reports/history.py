"""Change history reports, built from staging because the core layer overwrites old values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewheel.feeds import COURIER_FEED, DELIVERY_FEED
from wagewheel.operators.components import connected_components
from wagewheel.operators.grouping import summarise
from wagewheel.operators.ordered import with_window_columns
from wagewheel.operators.skew import with_group_totals
from wagewheel.schema import RECENCY_ORDER
from wagewheel.sources.scratch import materialize
from wagewheel.sources.warehouse import open_tables


def courier_name_history(spark: SparkSession, location: str) -> DataFrame:
    """Return each courier's name history. Reverting to an earlier name creates a new version."""
    couriers_df = COURIER_FEED.valid_payloads(open_tables(spark, location))
    payloads_df = with_window_columns(
        materialize(couriers_df.select("courier_key", "courier_name", *RECENCY_ORDER)),
        ["courier_key"],
        RECENCY_ORDER,
        running={"position": "1"},
        following={"next_name": "courier_name"},
    )
    latest_per_version_df = payloads_df.where(
        "courier_name IS DISTINCT FROM next_name"
    ).selectExpr(
        "courier_key",
        "courier_name",
        "position",
        "update_ts",
        "next_name IS NULL AS is_current",
    )
    versions_df = with_window_columns(
        materialize(latest_per_version_df),
        ["courier_key"],
        ["position"],
        running={"version_no": "1"},
        previous={"earlier": "struct(position, update_ts)"},
    )
    return versions_df.selectExpr(
        "courier_key",
        "int(version_no) AS version_no",
        "courier_name",
        "position - coalesce(earlier.position, 0) AS payloads",
        "earlier.update_ts AS previous_last_seen",
        "update_ts AS last_seen",
        "is_current",
    )


def delivery_corrections(spark: SparkSession, location: str) -> DataFrame:
    """Return valid payloads whose courier, rating or tip differs from the order's previous one.

    Typed values are compared, so formatting or address changes do not count as corrections.
    """
    deliveries_df = DELIVERY_FEED.valid_payloads(open_tables(spark, location))
    tracked_fields_expr = "struct(courier_key, rate, tip_sum) AS terms"
    payloads = materialize(
        deliveries_df.selectExpr("id", "order_key", *RECENCY_ORDER, tracked_fields_expr)
    )
    return (
        with_window_columns(
            payloads, ["order_key"], RECENCY_ORDER, previous={"old": "terms"}
        )
        .where("terms <> old")
        .selectExpr(
            "id",
            "order_key",
            "update_ts",
            "old.courier_key AS old_courier_key",
            "terms.courier_key",
            "old.rate AS old_rate",
            "terms.rate",
            "old.tip_sum AS old_tip_sum",
            "terms.tip_sum",
        )
    )


def handover_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group couriers into connected components linked by reassigned orders.

    A dispute over one handover can affect pay across the whole group. Each group is identified
    by its smallest courier key. An order's couriers are linked to one anchor courier rather
    than pairwise, so the graph has no more edges than there are payloads.
    """
    deliveries_df = DELIVERY_FEED.valid_payloads(open_tables(spark, location))
    assignments_df = with_group_totals(
        materialize(deliveries_df.select("order_key", "courier_key").distinct()),
        ["order_key"],
        anchor="min(courier_key)",
        couriers="count(*)",
    )
    edges_df = materialize(
        summarise(
            assignments_df, ["courier_key", "anchor"], shared="count_if(couriers > 1)"
        )
    ).rows
    components_df = connected_components(
        edges_df.selectExpr("courier_key AS a", "anchor AS b")
    )
    couriers_df = (
        summarise(edges_df, ["courier_key"], shared_orders="sum(shared)")
        .join(
            components_df.withColumnRenamed("node", "courier_key"),
            "courier_key",
            "left",
        )
        .selectExpr(
            "courier_key",
            "coalesce(component, courier_key) AS component",
            "shared_orders",
        )
    )
    grouped_df = with_group_totals(
        materialize(couriers_df),
        ["component"],
        group_key="min(courier_key)",
        group_size="count(*)",
    )
    return grouped_df.select("courier_key", "group_key", "group_size", "shared_orders")
