"""Detect benchmark contamination in training documents using winnowing.

Each window's fingerprint is its k-gram with the lowest hash. Identical windows have the same
fingerprint, so joining document and benchmark fingerprints finds every shared window using only
a fraction of the k-grams. Each match is then extended by comparing the surrounding words.

See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting".
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from wagewheel.llm.arrays import ngram_hashes, run_starts
from wagewheel.llm.documents import (
    TEXT_BYTES,
    select_document_bytes,
    map_texts,
    anti_join_documents,
)
from wagewheel.operators.grouping import summarise
from wagewheel.operators.skew import salted_join
from wagewheel.sources.scratch import Materialized, materialize, scratch_scope

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_WORD_TRANSLATION_TABLE = bytes(
    c if c > 127 or chr(c).isalnum() else ord(" ") for c in range(256)
).lower()

_FINGERPRINTS_TYPE = "array<struct<hash: long, width: int, at: int, gram: string, before: string, after: string>>"
_FINGERPRINTS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"hash": pa.int64(), "width": pa.int32(), "at": pa.int32()}
        | dict.fromkeys(["gram", "before", "after"], pa.string())
    )
)
_FILTER_BYTES_PER_HASH = 512
_MAX_FILTER_BYTES = 16 * 1024**2


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Find where each document shares `window_words` consecutive words with a benchmark item.

    `benchmark` must have `item_id` and `text` columns. Words are runs of ASCII letters, digits
    and non-ASCII characters, with A-Z lowercased. An item shorter than `window_words` is treated
    as a single window, and items with no words are ignored. `gram_words` affects only performance.

    Returns `doc_id`, `text_hash`, `n_words`, `hit_words` (sorted zero-based positions of matched
    words) and `item_ids` (distinct, sorted strings). Items with a null ID still match but are
    omitted from `item_ids`.
    """
    if not 0 < gram_words <= window_words:
        raise ValueError("gram_words must be 1 to window_words")
    winnower = _Winnower(window_words, gram_words)
    with scratch_scope(docs.sparkSession):
        item_fingerprints = materialize(
            _item_fingerprints(benchmark, winnower), widths="collect_set(width)"
        )
        doc_fingerprints = materialize(
            _document_fingerprints(docs, winnower, item_fingerprints),
            lasting=True,
            candidates="coalesce(sum(size(fingerprints)), 0)",
        )
        candidates = Materialized(
            doc_fingerprints.rows.selectExpr("row_id", "inline(fingerprints)"),
            doc_fingerprints.metrics["candidates"],
        )
        matches = materialize(
            summarise(
                _extend_matches(candidates, item_fingerprints.rows),
                ["row_id"],
                spans="collect_set(struct(first, last))",
                item_ids="sort_array(collect_set(item_id))",
            ),
            lasting=True,
        )
    positions_expr = (
        "flatten(transform(spans, span -> sequence(span.first, span.last)))"
    )
    return doc_fingerprints.rows.join(matches.rows, "row_id", "left").selectExpr(
        "doc_id",
        "text_hash",
        "n_words",
        f"coalesce(sort_array(array_distinct({positions_expr})), array()) AS hit_words",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop documents that share a word window with the benchmark, preserving all columns."""
    contaminated = find_contamination(docs, benchmark, window_words).where(
        "size(hit_words) > 0"
    )
    return anti_join_documents(
        docs, materialize(contaminated.select("doc_id", "text_hash"))
    )


@dataclass(frozen=True)
class _Winnower:
    window_words: int
    gram_words: int

    def of_item(self, text: bytes) -> list[tuple]:
        words, hashes = _words(text)
        return self.select(words, hashes, min(self.window_words, len(words)))

    def select(
        self,
        words: list[bytes],
        hashes: np.ndarray,
        width: int,
        hash_filter: np.ndarray | None = None,
    ) -> list[tuple]:
        """Select fingerprints for windows of `width` words, optionally filtered by a hash bitset.

        Each fingerprint includes the context words on both sides, nearest first, as far as a
        window containing it can extend.
        """
        if not 0 < width <= len(words):
            return []
        gram_size = min(self.gram_words, width)
        context_size = width - gram_size
        gram_hashes = (
            ngram_hashes(hashes + np.uint64(width), gram_size) >> np.uint64(1)
        ).view(np.int64)
        windows = np.lib.stride_tricks.sliding_window_view(
            gram_hashes, context_size + 1
        )
        positions = np.arange(len(windows)) + windows.argmin(axis=1)
        positions = positions[run_starts(positions)]
        if hash_filter is not None:
            byte_index, bit_index = np.divmod(
                gram_hashes[positions] % (8 * len(hash_filter)), 8
            )
            positions = positions[hash_filter[byte_index] >> bit_index & 1 == 1]
        return [
            (
                int(gram_hashes[pos]),
                width,
                pos,
                b" ".join(words[pos : pos + gram_size]),
                b" ".join(reversed(words[max(0, pos - context_size) : pos])),
                b" ".join(words[pos + gram_size : pos + width]),
            )
            for pos in positions.tolist()
        ]


def _words(text: bytes) -> tuple[list[bytes], np.ndarray]:
    words = text.translate(_WORD_TRANSLATION_TABLE).split()
    return words, np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _item_fingerprints(benchmark: DataFrame, winnower: _Winnower) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        fingerprints = pa.array(
            map(winnower.of_item, batch["text"].to_pylist()), _FINGERPRINTS_ARROW_TYPE
        )
        return batch.drop_columns("text").append_column("fingerprints", fingerprints)

    texts = benchmark.selectExpr(
        "CAST(item_id AS STRING) AS item_id", f"{TEXT_BYTES} AS text"
    )
    fingerprinted = map_texts(
        texts, fingerprint_batch, f"item_id string, fingerprints {_FINGERPRINTS_TYPE}"
    )
    return (
        fingerprinted.selectExpr("item_id", "inline(fingerprints)")
        .drop("at")
        .distinct()
    )


def _document_fingerprints(
    docs: DataFrame, winnower: _Winnower, item_fingerprints: Materialized
) -> DataFrame:
    """Fingerprint each document, keeping only fingerprints that may match a benchmark item."""
    widths = sorted(item_fingerprints.metrics["widths"])
    hash_filter = docs.sparkSession.sparkContext.broadcast(
        _build_hash_filter(item_fingerprints)
    )

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        word_counts, fingerprints = [], []
        for words, hashes in map(_words, batch["text"].to_pylist()):
            by_width = (
                winnower.select(words, hashes, width, hash_filter.value)
                for width in widths
            )
            fingerprints.append(
                [fingerprint for selected in by_width for fingerprint in selected]
            )
            word_counts.append(len(words))
        return (
            batch.drop_columns("text")
            .append_column("n_words", pa.array(word_counts, pa.int64()))
            .append_column(
                "fingerprints", pa.array(fingerprints, _FINGERPRINTS_ARROW_TYPE)
            )
        )

    schema = (
        f"doc_id long, text_hash long, n_words long, fingerprints {_FINGERPRINTS_TYPE}"
    )
    fingerprinted = map_texts(select_document_bytes(docs), fingerprint_batch, schema)
    return fingerprinted.selectExpr("*", "monotonically_increasing_id() AS row_id")


def _build_hash_filter(item_fingerprints: Materialized) -> np.ndarray:
    """Build a size-capped bitset with a bit set for every benchmark fingerprint hash.

    It filters out most document fingerprints before the join. The false positive rate grows
    with the size of the benchmark.
    """
    bitset = np.zeros(
        min(_MAX_FILTER_BYTES, _FILTER_BYTES_PER_HASH * item_fingerprints.count + 1),
        np.uint8,
    )
    positions = item_fingerprints.rows.selectExpr(
        f"hash % {8 * len(bitset)} DIV 8 AS byte", "hash % 8 AS bit"
    )
    masks = summarise(
        positions, ["byte"], bits="bit_or(shiftleft(1, CAST(bit AS INT)))"
    ).toArrow()
    bitset[masks["byte"].to_numpy()] = masks["bits"].to_numpy()
    return bitset


def _extend_matches(
    candidates: Materialized, item_fingerprints: DataFrame
) -> DataFrame:
    """Return the `first` and `last` word positions of matches that extend to a full window."""

    def count_matching_words(side: str) -> str:
        doc_words = f"split({side}, ' ')"
        item_words = f"split(item_{side}, ' ')"
        match_flags = (
            f"zip_with({doc_words}, {item_words}, (a, b) -> a <=> b AND a <> '')"
        )
        return f"CAST(array_position(array_append({match_flags}, false), false) - 1 AS INT)"

    items = item_fingerprints.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    matches = salted_join(
        candidates, items, ["hash", "width", "gram"], "inner", spread_by="row_id"
    )
    return matches.selectExpr(
        "row_id",
        "item_id",
        "width",
        f"at - {count_matching_words('before')} AS first",
        f"at + size(split(gram, ' ')) - 1 + {count_matching_words('after')} AS last",
    ).where("last - first + 1 >= width")
