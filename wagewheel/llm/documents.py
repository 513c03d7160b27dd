"""Shared SQL expressions and helpers for document operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewheel.llm.arrays import slice_text_batches
from wagewheel.sources.scratch import Materialized
from wagewheel.tuning import BROADCAST_KEYS

DOC_ID = "CAST(doc_id AS BIGINT)"
# Invalid UTF-8 bytes become Unicode replacement characters.
TEXT = "make_valid_utf8(coalesce(text, ''))"
TEXT_BYTES = f"CAST({TEXT} AS BINARY)"
# Distinguishes rows with a duplicate or null doc_id.
TEXT_HASH = "xxhash64(coalesce(text, ''))"
# Sort key that orders documents by ID, with nulls last.
ID_RANK = f"coalesce(doc_id, {2**63 - 1}L)"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_document_bytes(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text_hash` and `text`, with the text encoded as UTF-8 bytes."""
    return docs.selectExpr(
        f"{DOC_ID} AS doc_id", f"{TEXT_HASH} AS text_hash", f"{TEXT_BYTES} AS text"
    )


def map_texts(
    texts: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = 1024**2,
) -> DataFrame:
    """Apply `batch_fn` to small Arrow batches of a DataFrame with a `text` column.

    Spark keeps several off-heap copies of each batch, so this sets the session's Arrow batch
    size limit to 4 MB unless it is already configured.
    """
    if texts.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        texts.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    return texts.mapInArrow(
        lambda batches: map(batch_fn, slice_text_batches(batches, slice_bytes)), schema
    )


def anti_join_documents(docs: DataFrame, doc_keys: Materialized) -> DataFrame:
    """Drop rows whose (`doc_id`, `text_hash`) is in `doc_keys`, preserving all columns."""
    return _join_document_keys(docs, doc_keys, "left_anti")


def semi_join_documents(docs: DataFrame, doc_keys: Materialized) -> DataFrame:
    """Keep rows whose (`doc_id`, `text_hash`) is in `doc_keys`, preserving all columns."""
    return _join_document_keys(docs, doc_keys, "left_semi")


def row_as_struct(df: DataFrame) -> Column:
    """Wrap all columns in a struct to avoid name collisions with temporary columns."""
    return F.struct(df["*"])


def _join_document_keys(docs: DataFrame, doc_keys: Materialized, how: str) -> DataFrame:
    """Join on document keys, broadcasting them if within the limit to avoid shuffling the text."""
    keys = doc_keys.rows.selectExpr("doc_id AS listed_id", "text_hash AS listed_hash")
    condition = docs["doc_id"].eqNullSafe(keys["listed_id"]) & (
        F.expr(TEXT_HASH) == keys["listed_hash"]
    )
    if 2 * doc_keys.count <= BROADCAST_KEYS.get(docs.sparkSession):
        keys = F.broadcast(keys)
    return docs.join(keys, condition, how)
