"""Near-duplicate detection using the Hamming distance between SimHash fingerprints.

See Charikar, "Similarity estimation techniques from rounding algorithms" (2002).
"""

from __future__ import annotations

from functools import reduce
from itertools import islice, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wagewheel.llm.arrays import run_starts
from wagewheel.llm.documents import (
    ID_RANK,
    TEXT_HASH,
    select_document_bytes,
    map_texts,
    semi_join_documents,
    row_as_struct,
    anti_join_documents,
)
from wagewheel.llm.trie import label_components
from wagewheel.operators.components import connected_components
from wagewheel.operators.grouping import get_latest_per_key, summarise
from wagewheel.operators.skew import salted_join
from wagewheel.sources.scratch import Materialized, materialize, scratch_scope
from wagewheel.tuning import get_parallelism

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_SUBTRIE_KEY = ["mask", "prefix"]


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id`, `text_hash` and the SimHash `fingerprint` as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half of the shingles. A text with fewer than `shingle_words` words is
    treated as one shingle, and a text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        fingerprints = [
            _compute_simhash(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        return batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )

    schema = "doc_id long, text_hash long, fingerprint long"
    return map_texts(select_document_bytes(docs), fingerprint_batch, schema)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Compute fingerprints and add `component_id`, the lowest id in each connected component.

    Fingerprints share an edge if they differ in at most `max_distance` bits. `is_first` flags
    each component's representative: the document with the lowest id, with nulls last and ties
    broken by text hash.
    """
    with scratch_scope(docs.sparkSession):
        fingerprints = materialize(
            compute_fingerprints(docs, shingle_words), lasting=True
        )
        first_doc_expr = f"min(struct({ID_RANK} AS rank, text_hash, doc_id))"
        distinct = materialize(
            summarise(fingerprints.rows, ["fingerprint"], first=first_doc_expr)
        )
        labels = connected_components(find_hamming_edges(distinct, max_distance))
        labelled = materialize(
            distinct.rows.join(labels, F.expr("fingerprint = node"), "left").selectExpr(
                "fingerprint", "first", "coalesce(component, fingerprint) AS component"
            )
        )
        representatives = summarise(labelled.rows, ["component"], first="min(first)")
        members = labelled.derive(lambda df: df.drop("first"))
        joined = salted_join(
            members, representatives, ["component"], "inner", spread_by="fingerprint"
        )
        component_lookup = materialize(joined.drop("component"), lasting=True).rows
    return salted_join(
        fingerprints, component_lookup, ["fingerprint"], "inner", spread_by="doc_id"
    ).selectExpr(
        "doc_id",
        "text_hash",
        "fingerprint",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AND text_hash = first.text_hash AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per component, even if rows are identical. All columns are preserved."""
    row_counts = summarise(
        find_near_duplicates(docs, shingle_words, max_distance),
        ["doc_id", "text_hash", "is_first"],
        copies="count(*)",
    )
    duplicates = materialize(
        row_counts.where("NOT is_first OR copies > 1"), firsts="count_if(is_first)"
    )
    unique_docs = anti_join_documents(docs, duplicates)
    if not duplicates.metrics["firsts"]:
        return unique_docs
    tied_docs = semi_join_documents(docs, duplicates.where("is_first"))
    keyed = tied_docs.select(
        row_as_struct(tied_docs).alias("row"), F.expr(f"{TEXT_HASH} AS text_hash")
    )
    return unique_docs.union(
        get_latest_per_key(keyed, ["text_hash"], ["to_json(row)"]).select("row.*")
    )


def find_hamming_edges(
    unique_fingerprints: Materialized, max_distance: int, trie_rows: int = 50_000
) -> DataFrame:
    """Return edges (`a`, `b`) spanning the components of fingerprints within `max_distance` bits.

    Each task returns a spanning forest of the edges it finds, so a dense cluster of near
    duplicates produces one edge per member rather than one per pair.
    """
    if not 0 <= max_distance < 16 or trie_rows < 2**max_distance:
        raise ValueError(
            "max_distance must be 0 to 15, and trie_rows at least 2 to that power"
        )
    tries = _partition_into_tries(unique_fingerprints, max_distance + 1, trie_rows)
    num_tasks = max(
        ceil(tries.count / trie_rows), 4 * get_parallelism(tries.rows.sparkSession)
    )

    def build_spanning_forest(rows: pa.Table) -> pa.Table:
        masks, fingerprints = (
            rows[name].to_numpy().view(np.uint64) for name in ("mask", "fingerprint")
        )
        order = np.lexsort([fingerprints, fingerprints & masks, masks])
        masks = masks[order]
        fingerprints = fingerprints[order]
        roots = np.union1d(run_starts(masks), run_starts(fingerprints & masks))
        labels = fingerprints[label_components(fingerprints, roots, max_distance)]
        edges = np.stack([fingerprints, labels])[:, fingerprints != labels].astype(
            np.int64
        )
        return pa.table({"a": edges[0], "b": edges[1]})

    bucketed = tries.rows.selectExpr(
        "mask", "fingerprint", f"pmod(xxhash64(mask, prefix), {num_tasks}) AS task"
    )
    return bucketed.groupBy("task").applyInArrow(
        build_spanning_forest, "a long, b long"
    )


def _partition_into_tries(
    unique_fingerprints: Materialized, num_bands: int, trie_rows: int
) -> Materialized:
    """Partition fingerprints into subtries (`mask`, `prefix`) of at most `trie_rows` rows.

    With one more band than the maximum Hamming distance, every near-duplicate pair agrees on
    some band of bits. A trie prefixed by that band therefore keeps the pair in one subtrie.
    Oversized subtries are split in the same way on their remaining bits.
    """
    pending = unique_fingerprints.derive(
        lambda df: df.selectExpr("fingerprint", "0L AS mask")
    )
    masks, levels = [0], []
    while masks:
        when_clauses = " ".join(
            f"WHEN {mask}L THEN array({', '.join(f'{m}L' for m in _refine_mask(mask, num_bands))})"
            for mask in masks
        )
        exploded = pending.rows.selectExpr(
            "fingerprint", f"explode(CASE mask {when_clauses} END) AS mask"
        )
        exploded = exploded.selectExpr("*", "fingerprint & mask AS prefix")
        sizes = summarise(exploded, _SUBTRIE_KEY, size="count(*)")
        oversized = materialize(
            sizes.where(f"size > {trie_rows}"), masks="collect_set(mask)"
        )
        level, masks = (
            Materialized(exploded, pending.count * num_bands),
            oversized.metrics["masks"],
        )
        if masks:
            with_sizes = salted_join(
                level, oversized.rows, _SUBTRIE_KEY, "left", spread_by="fingerprint"
            )
            level = materialize(with_sizes, crowded="count(size)")
            pending = Materialized(
                level.rows.where("size IS NOT NULL"), level.metrics["crowded"]
            )
            level = level.derive(lambda df: df.where("size IS NULL").drop("size"))
        levels.append(level)
    rows = reduce(DataFrame.unionByName, (level.rows for level in levels))
    return Materialized(rows, sum(level.count for level in levels))


def _refine_mask(mask: int, num_bands: int) -> list[int]:
    """Split the unset bits into bands and return the signed mask extended by each band."""
    unset_bits = [
        -(2**63) if bit == 63 else 2**bit for bit in range(64) if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[band::num_bands]) for band in range(num_bands)]


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
