"""Parquet tables with atomic multi-table transactions.

Data files are immutable. A task writes new files and then commits a versioned JSON
manifest that lists the files of every table. Readers use the latest manifest, so they
see all of a task's changes or none, and a failed task needs no rollback.

A table that the warehouse has not written yet is read from the source directory. Upstream
tables are always read this way. It is also how an existing warehouse is migrated: each
table is copied in on its first write. The source is never modified.
"""

from __future__ import annotations

import json
import threading
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager, suppress
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from datetime import datetime
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewheel.errors import CommitConflictError
from wagewheel.functions.literals import sql_literal
from wagewheel.operators.narrowing import is_large
from wagewheel.operators.numbering import with_new_ids
from wagewheel.schema import WORKFLOW_STATE, Table
from wagewheel.sources.files import FileSystem, get_input_files
from wagewheel.sources.folder import TableFolder, TableReader, file_stream
from wagewheel.sources.scratch import (
    Materialized,
    materialize,
    observe_metrics,
    scratch_scope,
    create_temp_output_folder,
)

_COMMITS = "_commits"
_COMMIT_ATTEMPTS = 5
_commit_lock = threading.Lock()

# Maps file paths, relative to the warehouse root, to an upper bound on the file's `clock`
# column, or to None if the table has no such column.
DataFiles = dict[str, str | None]


@dataclass
class Manifest:
    """Metadata for one version of the warehouse.

    Attributes:
        source: The fallback directory for tables not listed in `files`.
        files: The data files of each table.
        batches: The last committed micro-batch id of each stream.
        highest_ids: The maximum surrogate id of each serial table, to avoid a scan per write.
    """

    source: str
    version: int = 0
    files: dict[str, DataFiles] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    highest_ids: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class WriteResult(Materialized):
    """Newly written rows of a table, plus their data files unless the table is partitioned."""

    files: DataFiles = field(default_factory=dict)


class Warehouse:
    """The tables under `root`, layered over the read-only tables in `source`.

    If `root` is omitted, writes go to a temporary location in the cluster's shared directory.
    """

    def __init__(
        self, spark: SparkSession, source: str, root: str | None = None
    ) -> None:
        self.spark = spark
        self.source = TableFolder(spark, source)
        root = root or create_temp_output_folder(spark, "warehouse")
        self._fs = FileSystem(spark, root)
        self.root = self._fs.absolute(root)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open an existing warehouse, using the source recorded in its latest manifest."""
        manifest = cls(spark, root, root).manifest()
        if manifest.version == 0:
            raise FileNotFoundError(f"no warehouse at {root}")
        return cls(spark, manifest.source, root)

    def manifest(self, version: int | None = None) -> Manifest:
        """Load the manifest for `version`, defaulting to the latest."""
        version = self._latest_version() if version is None else version
        if version == 0:
            return Manifest(self.source.path)
        return Manifest(**json.loads(self._fs.read_text(self._manifest_path(version))))

    def snapshot(self, version: int | None = None) -> Snapshot:
        return Snapshot(self, self.manifest(version))

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def commits(self) -> DataFrame:
        """Return a streaming DataFrame with the `path` of each committed manifest."""
        schema = "path string, modificationTime timestamp, length long, content binary"
        reader = file_stream(self.spark, schema).format("binaryFile")
        return reader.load(f"{self.root}/{_COMMITS}/*.json").select("path")

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on normal exit and is discarded if the block raises."""
        base = self.manifest()
        transaction = Transaction(self, deepcopy(base))
        with scratch_scope(self.spark):
            yield transaction
        if transaction.manifest != base or transaction.new_state:
            with _commit_lock:
                self._commit(base, transaction)

    def _commit(self, base: Manifest, transaction: Transaction) -> None:
        """Commit the transaction, rebasing it onto concurrent commits to other tables."""
        for _ in range(_COMMIT_ATTEMPTS):
            latest = self.manifest()
            _rebase_changes(base.files, transaction.manifest.files, latest.files)
            _rebase_changes(base.batches, transaction.manifest.batches, latest.batches)
            _rebase_changes(
                base.highest_ids, transaction.manifest.highest_ids, latest.highest_ids
            )
            if transaction.new_state:
                _write_state(Transaction(self, latest), transaction.new_state)
            latest.version += 1
            latest.source = self.source.path
            # Retry if another process commits this version number first.
            with suppress(FileExistsError):
                path = self._manifest_path(latest.version)
                self._fs.publish_text(path, json.dumps(asdict(latest)))
                return
        raise CommitConflictError("other writers kept committing first")

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/{_COMMITS}/{version:010d}.json"

    def _latest_version(self) -> int:
        """Return the latest committed version, or 0 if there is none.

        Versions are contiguous, so a binary search avoids listing the whole commit log.
        """

        def is_missing(version: int) -> bool:
            return not self._fs.exists(self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


class Snapshot:
    """A consistent view of all tables as of one version."""

    def __init__(self, warehouse: Warehouse, manifest: Manifest) -> None:
        self.spark = warehouse.spark
        self.manifest = manifest
        self._source = warehouse.source
        self._root = warehouse.root

    def read(self, table: Table) -> DataFrame:
        if self._is_inherited(table):
            df = self._source.read(table)
        else:
            df = self._read_files(table, self.manifest.files.get(table.name, ()))
        has_overlay = table.overlay and self.keeps(table.overlay)
        return df.unionByName(self.read(table.overlay)) if has_overlay else df

    def read_unshared(self, table: Table, other: Snapshot) -> DataFrame:
        """Read the files of a managed table that are in this snapshot but not in `other`."""
        files, other_files = (
            snap.manifest.files.get(table.name, {}) for snap in (self, other)
        )
        return self._read_files(table, files.keys() - other_files.keys())

    def read_after(self, table: Table, watermark: datetime | None) -> DataFrame:
        """Read the rows whose `clock` column is after `watermark`, or all rows if it is None.

        Older files are pruned using the manifest. A filter alone would scan them, because
        Spark does not use Parquet statistics for `timestamp_ntz` columns.
        """
        if watermark is None:
            return self.read(table)
        if self.keeps(table):
            max_ts = self.manifest.files[table.name]
            recent_files = [
                f for f in max_ts if datetime.fromisoformat(max_ts[f]) > watermark
            ]
            df = self._read_files(table, recent_files)
        else:
            df = self.read(table)
        return df.where(f"{table.clock} > {sql_literal(watermark)}")

    def keeps(self, table: Table) -> bool:
        """Return whether the warehouse manages the table instead of reading it from the source."""
        return table.name in self.manifest.files

    def has_files(self, table: Table) -> bool:
        return bool(self.manifest.files.get(table.name)) or self._is_inherited(table)

    def _is_inherited(self, table: Table) -> bool:
        return not self.keeps(table) and (table.upstream or self._source.has(table))

    def _read_files(self, table: Table, files: Collection[str]) -> DataFrame:
        if not files:
            return table.empty(self.spark)
        paths = [f"{self._root}/{file}" for file in files]
        return self.spark.read.schema(table.ddl).parquet(*paths)


class Transaction(Snapshot):
    """Pending changes, visible only to this transaction's own reads until it commits.

    Multiple threads may share a transaction as long as they modify different tables.
    """

    def __init__(self, warehouse: Warehouse, manifest: Manifest) -> None:
        super().__init__(warehouse, manifest)
        self.new_state: dict[str, str] = {}

    def set_state(self, workflow: str, **settings: object) -> None:
        """Upsert one workflow's row in the state table on commit, leaving other rows unchanged."""
        self.new_state[workflow] = json.dumps(settings)

    def claim_batch(self, stream: str, batch_id: int) -> bool:
        """Mark a stream's micro-batch as applied; return False if it was already applied."""
        if batch_id <= self.manifest.batches.get(stream, -1):
            return False
        self.manifest.batches[stream] = batch_id
        return True

    def truncate(self, table: Table) -> None:
        self.manifest.files[table.name] = {}
        if table.serial:
            self.manifest.highest_ids[table.name] = 0

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with `df`, keeping the ids in `df` instead of assigning new ones."""
        self.truncate(table)
        self._add(table, self._write_files(table, _cluster_for_write(table, df), {}))

    def append(
        self, table: Table, df: DataFrame, taken_ids: DataFrame | None = None
    ) -> WriteResult:
        result = self.write(table, df, taken_ids)
        if result.count:
            self.revise(table, added=result)
        return result

    def write(
        self,
        table: Table,
        df: DataFrame,
        taken_ids: DataFrame | None = None,
        **metrics: str,
    ) -> WriteResult:
        """Write data files for the table without adding them to the manifest yet.

        In a serial table, rows without an id are assigned one greater than all existing ids
        and `taken_ids`. `metrics` may also reference columns outside the table's schema.
        """
        df = _cluster_for_write(table, df)
        if table.serial:
            max_id = self.manifest.highest_ids.get(table.name)
            base_df = (
                self.read(table)
                if max_id is None
                else self.spark.sql(f"SELECT {max_id}L id")
            )
            ids_df = base_df.select("id")
            df = with_new_ids(
                df, ids_df if taken_ids is None else ids_df.union(taken_ids)
            )
        if not table.folders:
            return self._write_files(table, df, metrics)
        # The data files are written later, together with the existing rows of each partition.
        pending = materialize(
            df, _folders=f"collect_set({_partition_path_expr(table)})", **metrics
        )
        return WriteResult(table.conform(pending.rows), pending.count, pending.metrics)

    def revise(
        self,
        table: Table,
        *,
        added: WriteResult | None = None,
        touched: Collection[str] = (),
        survivors: Callable[[DataFrame], DataFrame] = lambda df: df,
        keeps_layout: bool = False,
    ) -> None:
        """Append `added` and rewrite the `touched` file URIs with the rows `survivors` returns.

        All other files are unchanged. In a partitioned table, each affected partition is
        rewritten in full, so that it has a single live version. Large rewrites are
        repartitioned by range, unless `keeps_layout` indicates that `survivors` does not shuffle.
        """
        files = self.manifest.files.get(table.name, {})
        stale_files = files.keys() & {
            _get_relative_path(table, unquote(uri)) for uri in touched
        }
        if table.folders:
            partitions = {_get_partition_path(table, file) for file in stale_files}
            partitions.update(added.metrics["_folders"] if added else ())
            stale_files = {
                file for file in files if _get_partition_path(table, file) in partitions
            }
        needs_migration = self._is_inherited(table)
        existing_df = (
            self.read(table)
            if needs_migration
            else self._read_files(table, stale_files)
        )
        if not files:
            self.truncate(table)
        self.manifest.files[table.name] = {
            f: files[f] for f in files if f not in stale_files
        }

        if table.folders:
            df = (
                survivors(existing_df).unionByName(added.rows)
                if added
                else survivors(existing_df)
            )
            self._add(
                table, self._write_files(table, _cluster_for_write(table, df), {})
            )
            return
        if stale_files or needs_migration:
            df = survivors(existing_df)
            if (needs_migration or not keeps_layout) and is_large(existing_df):
                df = _cluster_for_write(table, df)
            self._add(table, self._write_files(table, df, {}))
        if added:
            self._add(table, added)

    def _add(self, table: Table, result: WriteResult) -> None:
        self.manifest.files[table.name] |= result.files
        max_ids = self.manifest.highest_ids
        if result.count and table.name in max_ids:
            max_ids[table.name] = max(
                max_ids[table.name], result.metrics["_highest_id"]
            )

    def _write_files(
        self, table: Table, df: DataFrame, metrics: dict[str, str]
    ) -> WriteResult:
        table_dir = f"{self._root}/{table.name}"
        write_id = uuid4().hex
        max_ts_metric = (
            {"_newest": f"string(max({table.clock}))"} if table.clock else {}
        )
        max_id_metric = {"_highest_id": "max(id)"} if table.serial else {}
        df, observation = observe_metrics(df, metrics | max_ts_metric | max_id_metric)
        if table.folders:
            output_dirs = _write_partitioned(
                table, table.conform(df), table_dir, write_id
            )
        else:
            output_dirs = [f"{table_dir}/{write_id}"]
            table.conform(df).write.parquet(*output_dirs)

        metric_values = observation.get
        if not metric_values["row_count"]:
            return WriteResult(table.empty(self.spark), 0, metric_values)
        written_df = self.spark.read.schema(table.ddl).parquet(*output_dirs)
        paths = [
            _get_relative_path(table, path) for path in get_input_files(written_df)
        ]
        files = dict.fromkeys(paths, metric_values.get("_newest"))
        return WriteResult(
            written_df, metric_values["row_count"], metric_values, files=files
        )


def open_tables(spark: SparkSession, location: str) -> TableReader:
    """Return the latest snapshot if `location` is a warehouse, otherwise a `TableFolder`."""
    if FileSystem(spark, location).exists(f"{location}/{_COMMITS}"):
        return Warehouse.open(spark, location).snapshot()
    return TableFolder(spark, location)


def _get_relative_path(table: Table, path: str) -> str:
    """Return a data file's path relative to the warehouse root, as stored in the manifest."""
    return f"{table.name}/{path.rpartition(f'/{table.name}/')[2]}"


def _cluster_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Range-partition `df` by the clustering columns, or rebalance it for a partitioned table.

    Rebalancing produces few files per partition, unless the partition is large. Small inputs
    skip the range shuffle if AQE would coalesce them into few files anyway.
    """
    if table.folders:
        return df.hint("rebalance", *table.folders.values())
    coalesces = (
        df.sparkSession.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
        == "true"
    )
    if not table.clustering or (coalesces and not is_large(df)):
        return df
    return df.repartitionByRange(*table.clustering)


def _write_partitioned(
    table: Table, df: DataFrame, table_dir: str, write_id: str
) -> list[str]:
    """Write to `<name>=<value>/.../<write_id>` under `table_dir` and return those directories."""
    # Partition by copies of the columns, so that every data file keeps the full schema.
    part_cols = {name: F.col(column) for name, column in table.folders.items()}
    fs = FileSystem(df.sparkSession, table_dir)
    temp_dir = fs.make_temporary_folder(f"{table_dir}/_drafts")
    df.withColumns(part_cols).write.partitionBy(*part_cols).parquet(
        f"{temp_dir.path}/{write_id}"
    )
    output_dirs = []
    for path in fs.glob(
        "/".join([temp_dir.path, write_id, *(f"{name}=*" for name in part_cols)])
    ):
        output_dirs.append(
            f"{table_dir}/{path.rpartition(f'/{write_id}/')[2]}/{write_id}"
        )
        fs.move(path, output_dirs[-1])
    temp_dir.release()
    return output_dirs


def _partition_path_expr(table: Table) -> str:
    parts = ", ".join(
        f"'{name}=' || {column}" for name, column in table.folders.items()
    )
    return f"concat_ws('/', {parts})"


def _get_partition_path(table: Table, file: str) -> str:
    return "/".join(
        part for part in file.split("/") if part.partition("=")[0] in table.folders
    )


def _rebase_changes(base: dict, pending: dict, latest: dict) -> None:
    for name, value in pending.items():
        if value != base.get(name):
            if latest.get(name) != base.get(name):
                raise CommitConflictError(f"{name} was changed by another writer")
            latest[name] = value


def _write_state(transaction: Transaction, new_state: dict[str, str]) -> None:
    keys = ", ".join(map(sql_literal, new_state))
    values = ", ".join(
        f"({sql_literal(k)}, {sql_literal(v)})" for k, v in new_state.items()
    )
    unchanged_df = transaction.read(WORKFLOW_STATE).where(
        f"workflow_key NOT IN ({keys})"
    )
    # One partition is enough: the table has one row per workflow and does not grow with the data.
    state_df = unchanged_df.union(transaction.spark.sql(f"VALUES {values}")).coalesce(1)
    transaction.replace(WORKFLOW_STATE, state_df)
