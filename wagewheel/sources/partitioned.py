"""Partitioned file exports for consumers outside the warehouse."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wagewheel.schema import Table
from wagewheel.sources.files import FileSystem


class StagedOutput:
    """Output written to a hidden staging directory, `draft`, then moved to its destination."""

    def __init__(self, spark: SparkSession, destination: str) -> None:
        self._fs = FileSystem(spark, destination)
        self._root = self._fs.absolute(destination)
        self._edition = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        self._own = self._fs.make_temporary_folder(f"{self._root}/_incoming")
        self.draft = f"{self._own.path}/draft"

    def __enter__(self) -> StagedOutput:
        return self

    def __exit__(self, *_: object) -> None:
        self._own.release()

    def drafted(self, pattern: str) -> list[str]:
        return self._names(self.draft, pattern)

    def withdraw(self, pattern: str) -> None:
        """Archive the destination paths that match `pattern` under `_replaced`."""
        for name in self._names(self._root, pattern):
            self._fs.move(
                f"{self._root}/{name}", f"{self._root}/_replaced/{self._edition}/{name}"
            )

    def publish(self, staged_name: str, target_name: str) -> None:
        self._fs.move(f"{self.draft}/{staged_name}", f"{self._root}/{target_name}")

    def _names(self, parent: str, pattern: str) -> list[str]:
        return [
            path.removeprefix(f"{parent}/")
            for path in self._fs.glob(f"{parent}/{pattern}")
        ]


@dataclass(frozen=True)
class PartitionedFiles:
    """A table stored in one file format with Hive-style `column=value` partitions."""

    table: Table
    partition_by: Sequence[str]
    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    def write(
        self, df: DataFrame, destination: str, also_clear: Iterable[Sequence] = ()
    ) -> None:
        """Overwrite the partitions present in `df` and clear any others listed in `also_clear`.

        The remaining partitions are unchanged. Previous exports are not deleted: a replaced
        partition is archived under `_replaced/<time>`, which Spark and Hive readers skip.
        """
        writer = (
            self.table.conform(df).write.format(self.format).options(**self.options)
        )
        partitions_to_clear = [
            "/".join(map("{}={}".format, self.partition_by, values))
            for values in also_clear
        ]
        pattern = "/".join(f"{column}=*" for column in self.partition_by)
        with StagedOutput(df.sparkSession, destination) as output:
            writer.partitionBy(*self.partition_by).save(output.draft)
            staged_partitions = output.drafted(pattern)
            for partition in sorted({*staged_partitions, *partitions_to_clear}):
                output.withdraw(partition)
                if partition in staged_partitions:
                    output.publish(partition, partition)

    def read(self, spark: SparkSession, destination: str) -> DataFrame:
        reader = spark.read.format(self.format).schema(self.table.ddl)
        df = reader.options(**self.options, mode="FAILFAST").load(destination)
        return self.table.conform(df)
