"""Change data capture for a table stored in the source folder or managed by the warehouse.

While the table is read from the source folder, its changes are the newly arrived files.
Once the warehouse manages it, the source is stale, and the changes are the diffs between
committed versions, including updates and deletes. A stream consumes both, so it can be
started before or after that cutover, or run across it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wagewheel.operators.spreading import repartition_if_needed
from wagewheel.schema import Table
from wagewheel.sources.scratch import Materialized, materialize
from wagewheel.sources.state import read_settings
from wagewheel.sources.warehouse import Snapshot, Transaction
from wagewheel.streaming.runner import Stream, await_termination


@dataclass(frozen=True)
class ChangeSet:
    """Changes to a table since the last batch. An update is a removed row plus an added row.

    Attributes:
        starts_over: Whether `added` is a full reload that supersedes all earlier batches.
        since: The warehouse snapshot processed by the last batch.
        tables: The watched tables with new commits since that snapshot.
        beside: This batch's rows from the secondary stream that is read along with the table.
    """

    added: Materialized
    removed: DataFrame
    starts_over: bool
    since: Snapshot
    tables: Sequence[Table]
    beside: DataFrame


def get_added_rows(snapshot: Snapshot, baseline: Snapshot, table: Table) -> DataFrame:
    """Return the rows in `snapshot` that are not in `baseline`, skipping files common to both."""

    def read_unshared_rows(left: Snapshot, right: Snapshot) -> DataFrame:
        return (
            left.read_unshared(table, right) if left.keeps(table) else left.read(table)
        )

    if not _has_table_changed(snapshot, baseline, table):
        return table.empty(snapshot.spark)
    return read_unshared_rows(snapshot, baseline).exceptAll(
        read_unshared_rows(baseline, snapshot)
    )


def consume_changes(
    stream: Stream,
    table: Table,
    apply_change: Callable[[Transaction, ChangeSet], object],
    *,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    also_watch: Sequence[Table] = (),
    beside: DataFrame | None = None,
) -> None:
    """Apply each of the table's changes exactly once, until the stream terminates.

    Args:
        prepare: An expensive row-level transform, such as parsing, for added and removed rows.
        also_watch: Additional tables whose committed changes trigger a batch.
        beside: A secondary stream to read in the same batches.
    """
    warehouse = stream.warehouse
    state_key = f"stream_{stream.name}"

    def prepare_rows(df: DataFrame) -> DataFrame:
        return prepare(df) if prepare else df

    empty_df = prepare_rows(table.empty(warehouse.spark))
    null_columns = [
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in empty_df.dtypes
    ]
    input_df = warehouse.commits().selectExpr("'commit' AS origin", *null_columns)
    if warehouse.source.has(table):
        source_df = stream.read(table)
        if prepare:
            source_df = prepare(
                repartition_if_needed(
                    source_df, "id", sized_like=warehouse.source.read(table)
                )
            )
        input_df = input_df.unionByName(source_df.selectExpr("'source' AS origin", "*"))
    if beside is not None:
        secondary_df = beside.selectExpr("'beside' AS origin", "*")
        input_df = input_df.unionByName(secondary_df, allowMissingColumns=True)

    def get_last_processed_snapshot(current: Snapshot) -> Snapshot:
        version = (
            read_settings(current, state_key).get("version", 0)
            if current.manifest.version
            else 0
        )
        return warehouse.snapshot(version)

    def get_changed_tables(current: Snapshot, previous: Snapshot) -> list[Table]:
        return [
            watched
            for watched in (table, *also_watch)
            if _has_table_changed(current, previous, watched)
        ]

    def is_idle(transaction: Transaction, batch: Materialized) -> bool:
        """Detect no-op batches. The stream's own commits trigger them and must not cause a loop."""
        return not batch.metrics["landed"] and not get_changed_tables(
            transaction, get_last_processed_snapshot(transaction)
        )

    def apply_batch(transaction: Transaction, batch: Materialized) -> None:
        previous = get_last_processed_snapshot(transaction)
        removed_df = empty_df
        is_first_batch = transaction.manifest.batches[stream.name] == 0
        is_full_reload = is_first_batch or (
            transaction.keeps(table) and not previous.keeps(table)
        )
        if not transaction.keeps(table):
            added = batch.derive(
                lambda df: df.where("origin = 'source'")[empty_df.columns]
            )
        elif is_full_reload:
            added = materialize(prepare_rows(transaction.read(table)))
        else:
            added = materialize(
                prepare_rows(get_added_rows(transaction, previous, table))
            )
            removed_df = prepare_rows(get_added_rows(previous, transaction, table))
        if changed_tables := get_changed_tables(transaction, previous):
            transaction.set_state(state_key, version=transaction.manifest.version)
        secondary_batch_df = batch.rows.where("origin = 'beside'")
        apply_change(
            transaction,
            ChangeSet(
                added,
                removed_df,
                is_full_reload,
                previous,
                changed_tables,
                secondary_batch_df,
            ),
        )

    data_row_count_expr = "count_if(origin <> 'commit')"
    await_termination(
        stream.start(input_df, apply_batch, is_idle=is_idle, landed=data_row_count_expr)
    )


def _has_table_changed(snapshot: Snapshot, baseline: Snapshot, table: Table) -> bool:
    return snapshot.manifest.files.get(table.name) != baseline.manifest.files.get(
        table.name
    )
