"""Resolve valid delivery payloads against the core courier and order tables.

An order key may match multiple orders and multiple payloads, so payloads are always
deduplicated by key before they are joined to orders.

The raw text accounts for most of a payload's size but is only needed for tie-breaking or
quarantining. Loads therefore leave it in staging and fetch it only for payloads that need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewheel.feeds.payloads import IS_VALID
from wagewheel.operators.grouping import get_latest_per_key, summarise
from wagewheel.operators.narrowing import build_id_set, prefilter_by_keys, filter_by_ids
from wagewheel.operators.skew import salted_join, with_group_totals
from wagewheel.schema import RECENCY_ORDER
from wagewheel.sources.scratch import Materialized, materialize


def with_courier_id(
    payloads_df: DataFrame, couriers_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Look up the surrogate `courier_id` for each `courier_key`."""
    lookup_df = couriers_df.selectExpr("courier_id AS courier_key", "id AS courier_id")
    return payloads_df.join(lookup_df, "courier_key", how)


def replace_text_with_hash(validated_df: DataFrame) -> DataFrame:
    """Replace the raw text with `text_hash` for valid payloads with an id and a known courier."""
    can_drop_text = f"{IS_VALID} AND courier_id IS NOT NULL AND id IS NOT NULL"
    hashed_df = validated_df.selectExpr(
        "*", f"IF({can_drop_text}, xxhash64(object_value), NULL) AS text_hash"
    )
    return hashed_df.withColumn(
        "object_value", F.expr("IF(text_hash IS NULL, object_value, NULL)")
    )


def restore_payload_text(payloads: Materialized, staged_df: DataFrame) -> Materialized:
    """Undo `replace_text_with_hash`. The hash only disambiguates staged rows that share an id."""
    if not payloads.count:
        return payloads
    texts_df = filter_by_ids(staged_df, payloads, "id").selectExpr(
        "id", "xxhash64(object_value) AS text_hash", "object_value AS staged_text"
    )
    joined_df = payloads.rows.join(texts_df.distinct(), ["id", "text_hash"], "left")
    restored_df = joined_df.withColumn(
        "object_value", F.coalesce("object_value", "staged_text")
    )
    return materialize(restored_df.drop("staged_text"))


def with_tie_breakers(payloads_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Restore the raw text of payloads that tie on `order_key` and `update_ts`.

    Ties are detected by hashing both columns, so a collision only causes an extra text lookup.
    """
    hashed_df = payloads_df.selectExpr("*", "xxhash64(order_key, update_ts) AS _tie")
    ties = materialize(
        summarise(hashed_df, ["_tie"], size="count(*)").where("size > 1")
    )
    if not ties.count:
        return payloads_df
    tie_hashes = build_id_set(ties, "_tie")
    tied_payloads = restore_payload_text(
        materialize(tie_hashes.keep(hashed_df)), staged_df
    )
    return tie_hashes.drop(hashed_df).unionByName(tied_payloads.rows).drop("_tie")


def get_latest_per_order(payloads_df: DataFrame) -> DataFrame:
    return get_latest_per_key(payloads_df, ["order_key"], RECENCY_ORDER)


def with_order_id(latest_payloads: Materialized, orders_df: DataFrame) -> DataFrame:
    """Add `order_id`, returning one row per matching order. Expects one payload per `order_key`."""
    lookup_df = orders_df.selectExpr("order_key", "id AS order_id")
    return latest_payloads.rows.join(
        prefilter_by_keys(lookup_df, latest_payloads, ["order_key"]), "order_key"
    )


def find_unresolved_payloads(
    payloads: Materialized, orders_df: DataFrame, staged_df: DataFrame | None = None
) -> DataFrame:
    """Return the payloads whose courier, order or both are `missing`.

    `payloads` has a null `courier_id` for an unknown courier. A payload is `superseded` if
    a later one can be loaded for its order; it must then never be loaded, even once its
    courier arrives. The few unresolved keys are found first, without shuffling the raw text.
    If `staged_df` is provided, any missing payload text is restored from it.
    """
    keys_df = summarise(
        payloads.rows, ["order_key"], lacks_courier="any(courier_id IS NULL)"
    )
    known_keys_df = _get_known_order_keys(orders_df, payloads).selectExpr(
        "order_key", "true AS has_order"
    )
    unresolved_keys = materialize(
        keys_df.join(known_keys_df, "order_key", "left").where(
            "lacks_courier OR has_order IS NULL"
        )
    )
    candidates = payloads.derive(
        lambda df: prefilter_by_keys(df, unresolved_keys, ["order_key"])
    )
    versions = materialize(
        salted_join(
            candidates, unresolved_keys.rows, ["order_key"], "inner", spread_by="id"
        )
    )
    if staged_df is not None:
        versions = restore_payload_text(versions, staged_df)
    recency_expr = f"struct({', '.join(RECENCY_ORDER)})"
    is_resolved = "(has_order IS NOT NULL AND courier_id IS NOT NULL)"
    latest_resolved_expr = f"max(IF({is_resolved}, {recency_expr}, NULL))"
    return (
        with_group_totals(versions, ["order_key"], winner=latest_resolved_expr)
        .where(f"NOT {is_resolved}")
        .selectExpr(
            "*",
            """CASE WHEN has_order THEN 'courier'
                    WHEN courier_id IS NULL THEN 'both'
                    ELSE 'order' END AS missing""",
            f"(winner > {recency_expr}) IS TRUE AS superseded",
        )
    )


def find_keys_to_retry(
    unresolved_df: DataFrame, couriers_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Return the order keys of unresolved payloads whose missing courier or order has arrived."""
    pending_keys = materialize(
        unresolved_df.select("order_key", "courier_key", "missing").distinct()
    )
    courier_matches_df = with_courier_id(
        pending_keys.rows.where("missing <> 'order'"), couriers_df
    )
    missing_orders_df = (
        pending_keys.rows.where("missing <> 'courier'").select("order_key").distinct()
    )
    order_matches_df = missing_orders_df.join(
        _get_known_order_keys(orders_df, pending_keys), "order_key"
    )
    return order_matches_df.union(courier_matches_df.select("order_key"))


def _get_known_order_keys(orders_df: DataFrame, batch: Materialized) -> DataFrame:
    return prefilter_by_keys(
        orders_df.select("order_key"), batch, ["order_key"]
    ).distinct()
