"""Parse staged payloads into typed rows and profile their fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewheel.feeds import COURIER_FEED, DELIVERY_FEED, union_feeds
from wagewheel.functions import json_text
from wagewheel.operators.columns import with_column_evaluated_once
from wagewheel.operators.grouping import summarise
from wagewheel.sources.warehouse import open_tables


def parse_couriers(spark: SparkSession, location: str) -> DataFrame:
    """Parse staged courier payloads that have a key and a name into typed rows."""
    couriers_df = COURIER_FEED.valid_payloads(open_tables(spark, location))
    return couriers_df.select("id", "courier_key", "courier_name", "update_ts")


def parse_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Parse valid staged delivery payloads into typed rows; see `check_deliveries`."""
    return DELIVERY_FEED.valid_payloads(open_tables(spark, location)).select(
        "id",
        "order_key",
        "delivery_id",
        "courier_key",
        "rate",
        "tip_sum",
        "order_ts",
        "delivery_ts",
        "feed_sum",
        "update_ts",
    )


def payload_field_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile the top-level fields of parseable payloads: JSON type, count and time range.

    A field name or type that starts or stops appearing indicates schema drift in the feed.
    """
    tables = open_tables(spark, location)
    staged_df = union_feeds(lambda feed: feed.payloads(tables))
    tagged_json_expr = json_text.tag_strings("object_value")
    field_map_expr = json_text.parse_untrusted_json(
        tagged_json_expr, "map<string,string>", ["seal"]
    )
    parsed_df = with_column_evaluated_once(staged_df, "fields", field_map_expr)
    keys_expr = "map_keys(fields)"
    last_position_expr = f"size(fields) - array_position(reverse({keys_expr}), name)"
    fields_df = (
        parsed_df.selectExpr(
            "*", f"size(array_distinct({keys_expr})) = size(fields) AS names_differ"
        )
        .selectExpr("*", "posexplode(fields) AS (position, name, value)")
        .where(f"names_differ OR position = {last_position_expr}")
    )
    return summarise(
        fields_df,
        [
            "feed",
            f"{json_text.untag('name')} AS field_name",
            f"{json_text.value_type('value')} AS value_type",
        ],
        payloads="count(*)",
        first_update_ts="min(update_ts)",
        last_update_ts="max(update_ts)",
    )
