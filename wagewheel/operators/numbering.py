"""Surrogate id and row number generation without a single-partition bottleneck."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewheel.sources.scratch import Materialized, materialize
from wagewheel.tuning import get_parallelism

# The lower 33 bits of monotonically_increasing_id hold the row index within a partition.
_POSITION_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def with_new_ids(df: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Fill a missing or null `id` with unique values above every `id` in `existing_ids`.

    Each of n partitions assigns every n-th number, so ids may have gaps but need no
    shuffle. Write the result without shuffling it again: a retried task then replaces
    all of its own ids and cannot collide with those of another task.
    """
    num_partitions = get_parallelism(df.sparkSession)
    max_id = existing_ids.selectExpr("greatest(max(id), 0L)").scalar()
    new_id = max_id + F.expr(
        f"{_POSITION_IN_PARTITION} * {num_partitions} + spark_partition_id() + 1"
    )
    if "id" in df.columns:
        new_id = F.coalesce("id", new_id)
    return df.coalesce(num_partitions).withColumn("id", new_id)


def find_free_id_range(count: int, base_id: int, reserved_ids: DataFrame) -> int:
    """Find an id >= `base_id` after which `with_new_ids` can assign `count` ids without collisions.

    Only `reserved_ids` within the candidate range are skipped, so that a single very large
    outlier does not exhaust the id space.
    """
    width = count * get_parallelism(reserved_ids.sparkSession)
    while True:
        conflicts = reserved_ids.where(
            f"id > {base_id} AND id <= {min(base_id + width, 2**63 - 1)}"
        )
        (max_conflicting_id,) = conflicts.selectExpr("max(id)").first()
        if max_conflicting_id is None:
            return base_id
        base_id, width = max_conflicting_id, 16 * width


def with_row_numbers(
    source: Materialized, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add zero-based global row numbers. `order_by` must define a total order.

    Rows are numbered within each range partition of a distributed sort. Only the partition
    sizes are collected to the driver, to compute each partition's starting offset.
    """
    sorted_df = materialize(
        source.rows.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"{_POSITION_IN_PARTITION} AS _position",
        )
    ).rows
    sizes = dict(sorted_df.groupBy("_range").count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=0)
    )
    numbered_df = sorted_df.selectExpr(
        "*", f"array({offsets})[_range] + _position AS {output_column}"
    )
    return numbered_df.drop("_range", "_position")
