"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

A result that is read more than once is written there as Parquet. Unlike a cache it
survives the loss of an executor, and Spark knows its true size when it decides whether
to broadcast it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wagewheel.sources.files import FileSystem, TemporaryFolder

_log = logging.getLogger(__name__)
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class Materialized:
    """A DataFrame that is cheap to re-read, with the metrics collected during its write.

    Attributes:
        count: The number of rows written, or an upper bound for a derived result.
    """

    rows: DataFrame
    count: int
    metrics: Mapping[str, Any] = field(default_factory=dict)
    folder: TemporaryFolder | None = None

    def release(self) -> None:
        """Delete the backing files. The DataFrame must not be read afterwards."""
        if self.folder is not None:
            self.folder.release()

    def derive(
        self, transform: Callable[[DataFrame], DataFrame], growth: int = 1
    ) -> Materialized:
        """Apply a cheap transformation that yields at most `growth` rows per input row."""
        return Materialized(transform(self.rows), self.count * growth)

    def where(self, condition: str) -> Materialized:
        return self.derive(lambda df: df.where(condition))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It is required except in local mode, which falls back to `spark.sql.warehouse.dir`.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return unquote(spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def create_temp_output_folder(spark: SparkSession, output_name: str) -> str:
    """Return an output path for a job with no destination. It is deleted when Spark exits."""
    output_dir = f"{create_temp_folder(spark).path}/{output_name}"
    _log.info("no destination given; the %s goes to %s", output_name, output_dir)
    return output_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block when it exits.

    Tables materialized outside any scope back a lazy result and persist until Spark exits.
    """
    scope_dir = create_temp_folder(spark)
    token = _scope_folder.set(scope_dir.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scope_dir.release()


def observe_metrics(
    df: DataFrame, metrics: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    """Attach an Observation that computes `row_count` and `metrics` during the next action."""
    observation = Observation()
    aggregates = {"row_count": "count(*)", **metrics}
    columns = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return df.observe(observation, *columns), observation


def materialize(
    df: DataFrame,
    *,
    reader: SparkSession | None = None,
    lasting: bool = False,
    **metrics: str,
) -> Materialized:
    """Write `df` to the shared directory and read it back, using the `reader` session if given.

    `metrics` maps names to SQL aggregates over all rows, computed in the same pass.
    If `lasting` is set, the result outlives the current scratch scope.
    """
    spark = reader or df.sparkSession
    temp_dir = create_temp_folder(spark, None if lasting else _scope_folder.get())
    path = f"{temp_dir.path}/rows"
    observed_df, observation = observe_metrics(df, metrics)
    observed_df.write.parquet(path)
    metric_values = observation.get
    materialized_df = spark.read.schema(df.schema).parquet(path)
    return Materialized(
        materialized_df, metric_values["row_count"], metric_values, temp_dir
    )


def create_temp_folder(
    spark: SparkSession, scope_dir: str | None = None
) -> TemporaryFolder:
    """Create a temporary directory under `scope_dir`, defaulting to the shared directory."""
    parent = scope_dir or get_shared_folder(spark)
    return FileSystem(spark, parent).make_temporary_folder(
        parent, until_exit=scope_dir is None
    )
