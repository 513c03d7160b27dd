"""Repartitioning to parallelize expensive work on tables stored in a few large row groups."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagewheel.sources.files import FileSystem, get_input_files

_MIN_BYTES = 1024**2
_MAX_BYTES_PER_CORE = 32 * 1024**2


def repartition_if_needed(
    df: DataFrame, column: str, *, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition by a unique column if the scan would leave most cores idle.

    A Parquet row group is read by one task and may hold a million rows. A table with many
    files or bytes has enough row groups and is returned unchanged. A streaming DataFrame
    has no input files, so its size is estimated from `sized_like`.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = get_input_files(df if sized_like is None else sized_like)
    if not 0 < len(files) < num_cores / 2:
        return df
    max_bytes = num_cores * _MAX_BYTES_PER_CORE
    size_bytes = FileSystem(spark, files[0]).size_up_to(files, max_bytes)
    return (
        df.repartition(num_cores, column) if _MIN_BYTES < size_bytes < max_bytes else df
    )
