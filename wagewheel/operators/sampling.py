"""Deterministic sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wagewheel.operators.grouping import summarise
from wagewheel.sources.scratch import Materialized

_ROWS_PER_BUCKET = 1_000
_MAX_BUCKET_BITS = 16


def stratified_sample(
    source: Materialized,
    strata: Sequence[str],
    id_column: str,
    *,
    one_in: int,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ceil(n / `one_in`) rows from each stratum of n rows.

    Adds n as `stratum_rows`. The rows with the lowest hashes of the unique `id_column` are
    selected, so the sample does not depend on row order. A histogram of the hashes gives
    each bucket's quota, and rows are ranked only within buckets that contribute.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    # Buckets are hash ranges, so the bucket count does not affect which rows are sampled.
    bucket_bits = min(
        _MAX_BUCKET_BITS, (source.count // _ROWS_PER_BUCKET + 1).bit_length()
    )
    id_hash = f"xxhash64({seed:d}L, {id_column})"
    bucketed_df = source.rows.selectExpr(
        "*", f"shiftright({id_hash}, {64 - bucket_bits}) AS _bucket"
    )

    partition_clause = f"PARTITION BY {', '.join(strata)}"
    stratum_size = f"sum(size) OVER ({partition_clause})"
    preceding_count = f"(sum(size) OVER ({partition_clause} ORDER BY _bucket) - size)"
    quotas = summarise(bucketed_df, [*strata, "_bucket"], size="count(*)").selectExpr(
        *strata,
        "_bucket",
        f"{stratum_size} AS stratum_rows",
        f"({stratum_size} + {one_in - 1}) DIV {one_in} - {preceding_count} AS _quota",
    )
    rank = f"row_number() OVER ({partition_clause}, _bucket ORDER BY {id_hash}, {id_column})"
    return (
        bucketed_df.join(quotas.where("_quota > 0"), [*strata, "_bucket"])
        .selectExpr("*", f"{rank} AS _rank")
        .where("_rank <= _quota")
        .drop("_bucket", "_quota", "_rank")
    )
