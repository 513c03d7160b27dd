"""Aggregation helpers. Both combine rows map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summarise(input_df: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by the keys and compute the named SQL aggregates."""
    agg_columns = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return input_df.groupBy(*map(F.expr, keys)).agg(*agg_columns)


def get_latest_per_key(
    input_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the latest row according to `order_by`.

    Spark plans the rank filter as a group limit on both sides of the shuffle, so even a
    hot key shuffles only one row per task.
    """
    order_clause = ", ".join(f"{column} DESC" for column in order_by)
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_clause})"
    )
    return (
        input_df.selectExpr("*", f"{rank_expr} AS _rank")
        .where("_rank = 1")
        .drop("_rank")
    )
