"""Warehouse maintenance: table compaction and obsolete file detection."""

from __future__ import annotations

from wagewheel.schema import Table
from wagewheel.sources.warehouse import Warehouse


def compact_table(warehouse: Warehouse, table: Table) -> None:
    """Compact a table into evenly sized files. Run periodically, since each commit adds files.

    Files are clustered by time or key range, so that later changes rewrite few of them.
    """
    with warehouse.transaction() as transaction:
        if transaction.keeps(table):
            df = transaction.read(table)
            cluster_by = table.clustering
            compacted_df = (
                df.repartitionByRange(*cluster_by)
                if cluster_by
                else df.hint("rebalance")
            )
            transaction.replace(table, compacted_df)


def find_obsolete_files(
    warehouse: Warehouse, keep_versions: int, since_version: int = 1
) -> list[str]:
    """List data files from older versions that the last `keep_versions` versions do not reference.

    The warehouse never deletes data itself, because only its owner knows the retention that
    readers and auditors need. Deleting these files does not affect the retained versions.
    """
    if keep_versions < 1:
        raise ValueError("the latest version has to be kept")

    def get_version_files(version: int) -> set[str]:
        return {
            file
            for files in warehouse.manifest(version).files.values()
            for file in files
        }

    min_retained_version = max(0, warehouse.manifest().version - keep_versions + 1)
    candidate_files: set[str] = set()
    for version in range(since_version, min_retained_version):
        candidate_files |= get_version_files(version)
    # Removed files are never re-added, so checking the oldest retained version is sufficient.
    return sorted(
        f"{warehouse.root}/{file}"
        for file in candidate_files - get_version_files(min_retained_version)
    )
