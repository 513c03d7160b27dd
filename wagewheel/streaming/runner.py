"""Apply each micro-batch of a stream to the warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wagewheel.schema import Table
from wagewheel.sources.files import FileSystem
from wagewheel.sources.scratch import Materialized, materialize
from wagewheel.sources.warehouse import Transaction, Warehouse

ApplyBatch = Callable[[Transaction, Materialized], object]


@dataclass(frozen=True)
class Schedule:
    """The trigger interval and batch size limit of a stream.

    Attributes:
        interval: The time between batches, or None to process all available files and stop.
        max_files_per_batch: Limits the batch size, splitting a backlog across several batches.
    """

    interval: str | None = "15 minutes"
    max_files_per_batch: int | None = None


EVERY_QUARTER_HOUR = Schedule()
AVAILABLE_NOW = Schedule(interval=None)


@dataclass(frozen=True)
class Stream:
    """A named stream that writes to a warehouse."""

    name: str
    warehouse: Warehouse
    schedule: Schedule

    def read(self, table: Table) -> DataFrame:
        """Return a streaming DataFrame over the table's files in the source folder."""
        return self.warehouse.source.stream(table, self.schedule.max_files_per_batch)

    def start(
        self,
        df: DataFrame,
        apply_batch: ApplyBatch,
        *,
        is_idle: Callable[[Transaction, Materialized], bool] = lambda *_: False,
        **metrics: str,
    ) -> StreamingQuery:
        """Start a query that calls `apply_batch` in a transaction for each non-empty batch.

        The batch id is committed with its changes, so a batch that Spark replays after a
        restart is not applied twice. Nothing is committed when `is_idle` returns True.
        `metrics` maps names to SQL aggregates computed over each batch.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self.warehouse.transaction() as transaction:
                # Reading the batch back in the main session enables adaptive query execution.
                batch = materialize(batch_df, reader=transaction.spark, **metrics)
                if is_idle(transaction, batch):
                    return
                if transaction.claim_batch(self.name, batch_id) and batch.count:
                    apply_batch(transaction, batch)

        checkpoint_path = f"{self.warehouse.root}/_checkpoints/{self.name}"
        has_committed_batches = self.name in self.warehouse.manifest().batches
        if has_committed_batches and not FileSystem(
            self.warehouse.spark, checkpoint_path
        ).exists(checkpoint_path):
            # Batch ids would restart at 0, so new batches would be mistaken for replays.
            raise FileNotFoundError(
                f"the stream has committed batches but lost {checkpoint_path}"
            )
        interval = self.schedule.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            df.writeStream.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .foreachBatch(commit_batch)
            .start()
        )


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, stopping it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
