"""Read-only access to a directory of Parquet tables."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from wagewheel.schema import Table
from wagewheel.session import with_recommended_settings
from wagewheel.sources.files import FileSystem


class TableReader(Protocol):
    """Interface for reading tables from a directory, a snapshot or a transaction."""

    spark: SparkSession

    def read(self, table: Table) -> DataFrame: ...


def file_stream(spark: SparkSession, schema: str) -> DataStreamReader:
    """Return a file stream reader that does not skip old files.

    By default, Spark ignores files more than a week older than the newest one it has seen.
    """
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


class TableFolder:
    """Reader for tables stored as `<name>.parquet`, either a single file or a directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = with_recommended_settings(spark)
        self._files = FileSystem(spark, path)
        self.path = self._files.absolute(path)
        if not self._files.exists(self.path):
            raise FileNotFoundError(f"no such folder of tables: {path}")

    def has(self, table: Table) -> bool:
        return self._files.exists(f"{self.path}/{table.name}.parquet")

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.path}/{table.name}.parquet"
        )

    def stream(
        self, table: Table, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Read the table as a file stream, including files that arrive later."""
        reader = file_stream(self.spark, table.ddl)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # A file stream rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{self.path}/{{{table.name}.parquet}}")
