"""Skew-tolerant running sum, lag and lead window functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewheel.operators.grouping import summarise
from wagewheel.operators.skew import hot_key_condition
from wagewheel.sources.scratch import Materialized, materialize
from wagewheel.tuning import get_parallelism


def with_window_columns(
    source: Materialized,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    running: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns partitioned by `keys`. `order_by` must define a total ascending order.

    `running`, `previous` and `following` map output columns to the SQL inputs of inclusive
    running sums, lags and leads. Lags and leads are null at group boundaries. Keys and
    values must not be null; wrap a nullable value in a struct.

    Non-skewed groups use a single window. Hot keys are range-partitioned, windowed in
    parallel and then corrected with values carried over from the other ranges.
    """
    running, previous, following = running or {}, previous or {}, following or {}

    def apply_window(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        window = _window_spec(partition_by, order_by)
        return df.selectExpr(
            "*",
            *(
                f"{_running_sum_expr(sql, window)} AS {name}"
                for name, sql in running.items()
            ),
            *(
                f"lag({sql}) OVER ({window}) AS {name}"
                for name, sql in previous.items()
            ),
            *(
                f"lead({sql}) OVER ({window}) AS {name}"
                for name, sql in following.items()
            ),
        )

    is_hot = hot_key_condition(source, keys)
    if is_hot is None:
        return apply_window(source.rows, keys)

    partitioned_df = _partition_by_range(source.rows.where(is_hot), [*keys, *order_by])
    range_keys = [*keys, "_range"]
    sort_key = f"struct({', '.join(order_by)})"
    range_summaries = summarise(
        partitioned_df,
        range_keys,
        **{name: f"sum({sql})" for name, sql in running.items()},
        **{name: f"max_by({sql}, {sort_key})" for name, sql in previous.items()},
        **{name: f"min_by({sql}, {sort_key})" for name, sql in following.items()},
    )
    carry_window = _window_spec(keys, ["_range"])
    carry_exprs = [
        *(
            f"{_running_sum_expr(name, carry_window)} - {name} AS {name}"
            for name in running
        ),
        *(f"lag({name}) OVER ({carry_window}) AS {name}" for name in previous),
        *(f"lead({name}) OVER ({carry_window}) AS {name}" for name in following),
    ]
    # Safe to broadcast: at most one row per range plus one per hot key.
    carry_df = F.broadcast(
        range_summaries.selectExpr(
            *range_keys, f"struct({', '.join(carry_exprs)}) AS _carry"
        )
    )
    corrections = {name: f"{name} + _carry.{name}" for name in running} | {
        name: f"coalesce({name}, _carry.{name})" for name in (*previous, *following)
    }
    skewed_df = (
        apply_window(partitioned_df, range_keys)
        .join(carry_df, range_keys)
        .withColumns({name: F.expr(sql) for name, sql in corrections.items()})
        .drop("_range", "_carry")
    )
    return apply_window(source.rows.where(f"NOT {is_hot}"), keys).unionByName(skewed_df)


def _window_spec(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"


def _running_sum_expr(value: str, window: str) -> str:
    return f"sum({value}) OVER ({window} ROWS UNBOUNDED PRECEDING)"


def _partition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and materialize the rows, so all readers share the same sampled bounds."""
    partitioned_df = df.repartitionByRange(get_parallelism(df.sparkSession), *order_by)
    return materialize(
        partitioned_df.selectExpr("*", "spark_partition_id() AS _range")
    ).rows
