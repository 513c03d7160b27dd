"""Keyed upserts and deletes, which plain Parquet tables do not support.

Only the files that contain changed rows are rewritten. The operations are idempotent:
reapplying the same rows is a no-op.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewheel.operators.narrowing import build_id_set, is_large, prefilter_by_keys
from wagewheel.schema import Table
from wagewheel.sources.scratch import Materialized, materialize
from wagewheel.sources.warehouse import Transaction, WriteResult

_log = logging.getLogger(__name__)


def upsert(
    transaction: Transaction,
    table: Table,
    rows: DataFrame,
    *,
    keep: Sequence[str] = (),
    newer_by: Sequence[str] = (),
    taken_ids: DataFrame | None = None,
    **metrics: str,
) -> Materialized:
    """Insert new keys and update existing ones; return the changed rows as written.

    Args:
        rows: At most one row per key, with all of the table's columns except a serial id.
        keep: Columns to preserve on update. A serial id is always preserved.
        newer_by: If given, update only when the incoming row is greater in these columns.
        taken_ids: Additional reserved ids that newly assigned ids must exceed.
        metrics: SQL aggregates to compute over the changed rows.
    """
    rows = table.conform(rows, without=["id"] if table.serial else [])
    if transaction.has_files(table):
        changes_df = _detect_changes(
            table, transaction.read(table), rows, keep, newer_by
        )
    else:
        changes_df = rows.selectExpr("*", "string(NULL) AS file_path")
    write_result = transaction.write(
        table, changes_df, taken_ids, touched="collect_set(file_path)", **metrics
    )
    _log.info("%s: %d rows inserted or updated", table.name, write_result.count)
    if write_result.count:
        _apply_changes(transaction, table, write_result)
    return write_result


def mirror(
    transaction: Transaction,
    table: Table,
    rows: DataFrame,
    within: Materialized | None = None,
) -> None:
    """Sync the table, or only the subset matching `within`, to contain exactly `rows`."""
    if transaction.has_files(table):
        rows = materialize(rows).rows
        target_df = transaction.read(table)
        if within is not None:
            scope_columns = within.rows.columns
            target_df = prefilter_by_keys(target_df, within, scope_columns).join(
                within.rows, scope_columns, "left_semi"
            )
        keys_to_delete = materialize(
            target_df.select(*table.key).join(rows, list(table.key), "left_anti")
        )
        if keys_to_delete.count:
            delete_matching(transaction, table, keys_to_delete.rows)
    upsert(transaction, table, rows)


def delete_where(transaction: Transaction, table: Table, condition: str) -> None:
    """Delete the rows for which the SQL condition is true."""
    _delete(
        transaction,
        table,
        doomed=lambda rows: rows.where(condition),
        survivors=lambda rows: rows.where(f"({condition}) IS NOT TRUE"),
    )


def delete_matching(transaction: Transaction, table: Table, keys_df: DataFrame) -> None:
    """Delete the rows that match a row of `keys_df` on all of its columns."""
    _delete(
        transaction,
        table,
        doomed=lambda rows: rows.join(keys_df, keys_df.columns, "left_semi"),
        survivors=lambda rows: rows.join(keys_df, keys_df.columns, "left_anti"),
    )


def _detect_changes(
    table: Table,
    target_df: DataFrame,
    rows: DataFrame,
    keep: Sequence[str],
    newer_by: Sequence[str],
) -> DataFrame:
    """Return new and changed rows, each with the `file_path` of the row it replaces, if any."""
    value_columns = [column for column in table.columns if column not in table.key]
    target_df = target_df.selectExpr(
        *table.key,
        f"struct({', '.join(value_columns)}, _metadata.file_path) AS _stored",
    )
    if is_large(target_df):
        batch = materialize(rows)
        rows = batch.rows
        target_df = prefilter_by_keys(target_df, batch, table.key)

    serial_columns = ["id"] if table.serial else []
    update_columns = [
        column for column in value_columns if column not in (*serial_columns, *keep)
    ]
    compare_columns = newer_by or update_columns
    source_struct = f"struct({', '.join(compare_columns)})"
    target_struct = (
        f"struct({', '.join(f'_stored.{column}' for column in compare_columns)})"
    )
    return (
        rows.join(target_df, list(table.key), "left")
        .where(
            f"_stored IS NULL OR {source_struct} {'>' if newer_by else '<>'} {target_struct}"
        )
        .selectExpr(
            *table.key,
            *update_columns,
            *(f"coalesce(_stored.{column}, {column}) AS {column}" for column in keep),
            *(f"_stored.{column}" for column in (*serial_columns, "file_path")),
        )
    )


def _apply_changes(
    transaction: Transaction, table: Table, write_result: WriteResult
) -> None:
    """Merge in the changed rows. If their ids can be broadcast, unchanged rows are not shuffled."""
    key_columns = ["id"] if table.serial else list(table.key)
    has_bigint_key = [table.columns[column] for column in key_columns] == ["bigint"]
    changed_ids = build_id_set(write_result, *key_columns) if has_bigint_key else None

    def drop_replaced_rows(target_df: DataFrame) -> DataFrame:
        if changed_ids:
            return changed_ids.drop(target_df)
        return target_df.join(write_result.rows[key_columns], key_columns, "left_anti")

    transaction.revise(
        table,
        added=write_result,
        touched=write_result.metrics["touched"],
        survivors=drop_replaced_rows,
        keeps_layout=has_bigint_key and changed_ids.is_broadcast,
    )


def _delete(
    transaction: Transaction,
    table: Table,
    doomed: Callable[[DataFrame], DataFrame],
    survivors: Callable[[DataFrame], DataFrame],
) -> None:
    if not transaction.has_files(table):
        return
    matched_df = doomed(transaction.read(table).selectExpr("*", "_metadata.file_path"))
    affected_files = [
        row.file_path for row in matched_df.select("file_path").distinct().collect()
    ]
    if affected_files:
        transaction.revise(table, touched=affected_files, survivors=survivors)
