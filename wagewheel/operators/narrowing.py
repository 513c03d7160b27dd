"""Join prefilters that avoid shuffling a large table when it is joined with a small batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewheel.functions.literals import sql_literal
from wagewheel.operators.grouping import summarise
from wagewheel.sources.files import FileSystem, get_input_files
from wagewheel.sources.scratch import Materialized, materialize
from wagewheel.tuning import BROADCAST_KEYS, SMALL_TABLE_BYTES


@dataclass(frozen=True)
class IdSet:
    """A set of ids for semi and anti joins. Filtering needs no shuffle if `is_broadcast`."""

    entries: DataFrame
    on: str | Column
    is_broadcast: bool

    def keep(self, df: DataFrame) -> DataFrame:
        return df.join(self.entries, self.on, "left_semi")

    def drop(self, df: DataFrame) -> DataFrame:
        return df.join(self.entries, self.on, "left_anti")


def build_id_set(source: Materialized, column: str) -> IdSet:
    """Build an IdSet from a bigint column, broadcasting it if the row count is within the limit.

    Larger sets are packed into bitmaps of 64 consecutive ids each. Sequential ids are dense,
    so far more of them fit. Sets that still exceed the limit fall back to a shuffle join.
    """
    ids = source.rows.select(column)
    limit = BROADCAST_KEYS.get(source.rows.sparkSession)
    if source.count <= limit:
        return IdSet(F.broadcast(ids), column, True)
    if source.count <= 64 * limit:
        block = f"shiftright({column}, 6)"
        bit = f"int({column} & 63)"
        bitmasks = ids.selectExpr(f"{block} AS _block", f"shiftleft(1L, {bit}) AS _bit")
        bitmaps = materialize(summarise(bitmasks, ["_block"], _bits="bit_or(_bit)"))
        if bitmaps.count <= limit:
            is_bit_set = F.expr(f"{block} = _block AND getbit(_bits, {bit}) = 1")
            return IdSet(F.broadcast(bitmaps.rows), is_bit_set, True)
    return IdSet(ids, column, False)


def is_large(df: DataFrame) -> bool:
    """Return whether a table's input files are large enough to justify prefiltering."""
    spark = df.sparkSession
    files = get_input_files(df)
    limit = SMALL_TABLE_BYTES.get(spark)
    return bool(files) and FileSystem(spark, files[0]).size_up_to(files, limit) == limit


def prefilter_by_keys(
    df: DataFrame, batch: Materialized, keys: Sequence[str]
) -> DataFrame:
    """Drop rows that cannot match the batch's keys at scan time. An exact join must follow.

    A range predicate on a leading bigint key is pushed down to skip row groups. Key hashes
    are also broadcast, but only if the batch's row count is within the broadcast limit.
    """
    if not is_large(df):
        return df
    if dict(df.dtypes)[keys[0]] == "bigint":
        low, high = batch.rows.selectExpr(f"min({keys[0]})", f"max({keys[0]})").first()
        df = df.where(
            f"{keys[0]} >= {sql_literal(low)} AND {keys[0]} <= {sql_literal(high)}"
        )
    if batch.count > BROADCAST_KEYS.get(df.sparkSession):
        return df
    key_hash = f"xxhash64({', '.join(keys)})"
    batch_hashes = F.broadcast(
        batch.rows.selectExpr(f"{key_hash} AS _wanted").distinct()
    )
    return df.join(batch_hashes, F.expr(f"{key_hash} = _wanted"), "left_semi")


def join_lookup(
    batch_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Inner join a batch with `transform(lookup_df)`, prefiltering a large lookup by key first."""
    if is_large(lookup_df):
        batch = materialize(batch_df)
        batch_df = batch.rows
        lookup_df = prefilter_by_keys(lookup_df, batch, keys)
    return batch_df.join(transform(lookup_df), list(keys))


def filter_by_ids(df: DataFrame, ids: Materialized, column: str) -> DataFrame:
    """Return the rows whose id is in `ids`, without a shuffle if the ids can be broadcast."""
    return build_id_set(ids, column).keep(df)
