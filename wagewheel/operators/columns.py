"""Helpers for adding columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_column_evaluated_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    Catalyst inlines an ordinary column's expression into each filter that uses it, which
    would parse a payload several times. Generator output is not inlined.
    """
    return df.selectExpr("*", f"explode_outer(array({expression})) AS {name}")
