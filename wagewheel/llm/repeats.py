"""Exact substring deduplication across documents, using suffix arrays.

Building a suffix array column by column takes one step per byte of its longest string, and a
single array cannot span a cluster. The texts are therefore split into short overlapping
fragments, which are partitioned so that identical windows always land in the same bucket, and
each bucket is indexed as one collection. A window's *anchor* is its minimizer, the lowest hash
among its 20-byte n-grams. A *fragment* is a run of consecutive windows with the same anchor.

    texts -> blocks --anchors--> buckets     count anchors to find repeated and hot ones
             blocks <-----------
             blocks --fragments--> buckets   find previously seen windows with a suffix array
             blocks <--matches----
             blocks -> deduplicated texts

The texts are shuffled once, into fixed-size blocks, and the shuffle output is read three
times. A block sends each distinct anchor or fragment once. To avoid skew, the windows of a hot
anchor are routed individually by their own hash, so no common phrase can overload a bucket.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from wagewheel.llm.arrays import (
    expand_counts,
    ngram_hashes,
    mix64,
    run_starts,
    sliding_reduce,
)
from wagewheel.llm.bwt import MAX_STRING_LENGTH, iter_sorted_suffixes
from wagewheel.llm.documents import ID_RANK, select_document_bytes
from wagewheel.llm.parcels import MESSAGE_SCHEMA, pack_messages, unpack_messages
from wagewheel.operators.grouping import summarise
from wagewheel.operators.skew import salted_join
from wagewheel.sources.files import FileSystem
from wagewheel.sources.scratch import (
    Materialized,
    materialize,
    scratch_scope,
    create_temp_folder,
)

_GRAM_BYTES = 20
_FRAGMENT_WINDOWS = 32
_CACHED_WINDOWS = 2**15
_ONE = np.uint64(1)

_ANCHORS, _FRAGMENTS, _MARKS = range(3)
_ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("count", "<u2")])
# `windows` is a bitmask of windows to remove at `start`, ORed with that of the fragment at `like`.
_MATCH_DTYPE = np.dtype([("start", "<u4"), ("like", "<u4"), ("windows", "<u4")])
_MAX_ANCHOR_COUNT = np.iinfo(np.uint16).max

_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    block_bytes: int = 2 * 1024**2,
    hot_fragments: int = 10_000,
) -> DataFrame:
    """Remove every `min_bytes` window that also occurs in a document with a lower id.

    Returns `doc_id`, `n_bytes`, the removed byte `spans` (maximal, end exclusive), the `kept`
    bytes, and their decoded `text`, in which a partially removed character becomes U+FFFD.

    Windows are matched against the original input and never cross document boundaries. Repeats
    within a document are kept, as are texts shorter than a window. Rows with the same id are not
    deduplicated against each other, and null ids sort last. `block_bytes` and `hot_fragments`
    control task size and do not affect the result.
    """
    if not 2 <= min_bytes <= MAX_STRING_LENGTH - _FRAGMENT_WINDOWS:
        raise ValueError(
            f"min_bytes must be 2 to {MAX_STRING_LENGTH - _FRAGMENT_WINDOWS}"
        )
    spark = docs.sparkSession
    texts = select_document_bytes(docs)
    with scratch_scope(spark):
        digests = materialize(
            texts.selectExpr(
                "doc_id",
                "text_hash",
                "unhex(sha2(text, 256)) AS digest",
                "length(text) AS size",
            ),
            total_bytes="coalesce(sum(size), 0)",
        )
        duplicates = materialize(_find_exact_duplicates(digests), lasting=True).rows

    num_blocks = max(
        ceil(digests.metrics["total_bytes"] / block_bytes), _min_block_count(docs)
    )
    blocks = (
        texts.unionByName(duplicates, allowMissingColumns=True)
        .selectExpr(
            f"CAST(pmod(xxhash64(doc_id, text_hash), {num_blocks}) AS INT) AS block",
            f"{ID_RANK} AS rank",
            "*",
        )
        .groupBy("block")
    )
    temp_dir = create_temp_folder(spark).path
    search = _RepeatSearch(
        min_bytes,
        buckets=ceil(num_blocks / 2),
        hot_fragments=min(hot_fragments, _MAX_ANCHOR_COUNT),
        folder=FileSystem(spark, temp_dir).absolute(temp_dir),
    )

    anchors = blocks.applyInArrow(
        lambda key, rows: search.count(key[0].as_py(), rows), MESSAGE_SCHEMA
    )
    shared_anchors = _apply_per_bucket(anchors, search.find_shared_anchors)
    fragments = _apply_per_block(blocks, shared_anchors, search.cut, MESSAGE_SCHEMA)
    matches = _apply_per_bucket(fragments, search.mark_repeats)
    deduplicated = _apply_per_block(blocks, matches, search.remove, _RESULT_SCHEMA)
    return deduplicated.selectExpr("*", "make_valid_utf8(CAST(kept AS STRING)) AS text")


def _apply_per_bucket(messages: DataFrame, func: Callable) -> DataFrame:
    buckets = messages.groupBy("receiver")
    return buckets.applyInArrow(
        lambda key, received: func(key[0].as_py(), received), MESSAGE_SCHEMA
    )


def _apply_per_block(
    blocks: GroupedData, messages: DataFrame, func: Callable, schema: str
) -> DataFrame:
    return blocks.cogroup(messages.groupBy("receiver")).applyInArrow(
        lambda key, rows, received: func(key[0].as_py(), rows, received), schema
    )


def _min_block_count(docs: DataFrame) -> int:
    """Return a block count (twice the bucket count) that keeps all cores busy on a small table."""
    return 4 * docs.sparkSession.sparkContext.defaultParallelism


def _find_exact_duplicates(digests: Materialized) -> DataFrame:
    """Find rows whose full text duplicates an earlier row. Only the first needs to be indexed."""
    digest_stats = summarise(
        digests.rows, ["digest"], first=f"min({ID_RANK})", copies="count(*)"
    )
    duplicate_digests = materialize(digest_stats.where("copies > 1")).rows
    duplicates = salted_join(
        digests, duplicate_digests, ["digest"], "inner", spread_by="doc_id"
    )
    return duplicates.where(f"{ID_RANK} > first").select("doc_id", "text_hash")


class _Block:
    """A block's documents sorted by id, with the texts to search concatenated into one buffer."""

    def __init__(self, rows: pa.Table, window: int) -> None:
        def get_keys(table: pa.Table) -> list[tuple]:
            return list(zip(table["rank"].to_pylist(), table["text_hash"].to_pylist()))

        duplicate_keys = set(get_keys(rows.filter(rows["text"].is_null())))
        docs = rows.filter(rows["text"].is_valid())
        self.docs = docs.sort_by([("rank", "ascending"), ("text", "ascending")])
        self.texts = self.docs["text"].to_pylist()
        self.is_copy = [key in duplicate_keys for key in get_keys(self.docs)]
        search_texts = [
            b"" if is_duplicate or len(text) < window else text
            for text, is_duplicate in zip(self.texts, self.is_copy)
        ]
        self.offsets = np.cumsum([0, *map(len, search_texts)])
        # Byte 255 never occurs in UTF-8, so adding one reserves zero as the string terminator.
        self.symbols = np.frombuffer(b"".join(search_texts), np.uint8) + np.uint8(1)
        self.window = window

    def doc_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and anchor of each run of windows sharing an anchor."""
        ngram_size = min(_GRAM_BYTES, self.window)
        anchors = np.zeros(len(self.symbols), np.uint64)
        for start in range(0, len(anchors), _CACHED_WINDOWS):
            chunk = self.symbols[start : start + _CACHED_WINDOWS + self.window - 1]
            min_hashes = sliding_reduce(
                ngram_hashes(chunk, ngram_size),
                self.window - ngram_size + 1,
                np.minimum,
            )
            anchors[start : start + len(min_hashes)] = min_hashes | _ONE
        # Zero is a sentinel for windows that would extend past the end of a document.
        ends = np.unique(self.offsets)[1:]
        anchors[ends[:, None] - np.arange(1, self.window)] = 0
        starts = run_starts(anchors)
        window_counts = np.diff(starts, append=len(anchors))
        is_valid = anchors[starts] != 0
        return (
            starts[is_valid],
            window_counts[is_valid],
            mix64(anchors[starts[is_valid]]),
        )

    def strings(self, starts: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
        """Return the symbols of the given fragments as a zero-padded matrix, one row each."""
        width = self.window + _FRAGMENT_WINDOWS
        padded = np.append(self.symbols, np.zeros(width, np.uint8))
        matrix = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
        matrix *= (
            np.arange(width, dtype=np.uint8)
            < np.uint8(window_counts + self.window - 1)[:, None]
        )
        return matrix


@dataclass(frozen=True)
class _RepeatSearch:
    """The five deduplication steps, each of which processes one block or one bucket."""

    window: int
    buckets: int
    hot_fragments: int
    folder: str

    def count(self, block_id: int, rows: pa.Table) -> pa.Table:
        _, window_counts, anchors = _Block(rows, self.window).runs()
        fragment_addresses = np.repeat(
            self._address(anchors), -(-window_counts // _FRAGMENT_WINDOWS)
        )
        addresses, counts = np.unique(fragment_addresses, return_counts=True)
        records = np.rec.fromarrays(
            [addresses, np.minimum(counts, _MAX_ANCHOR_COUNT)], _ANCHOR_DTYPE
        )
        return pack_messages(_ANCHORS, block_id, addresses >> 32, records)

    def find_shared_anchors(self, bucket_id: int, messages: pa.Table) -> pa.Table:
        block_ids, records = unpack_messages(messages, _ANCHORS, _ANCHOR_DTYPE)
        _, anchor_idx = np.unique(records["hash"], return_inverse=True)
        totals = np.bincount(anchor_idx, records["count"])[anchor_idx]
        responses = np.rec.fromarrays(
            [records["hash"], np.minimum(totals, _MAX_ANCHOR_COUNT)], _ANCHOR_DTYPE
        )
        return pack_messages(
            _ANCHORS, bucket_id, block_ids[totals > 1], responses[totals > 1]
        )

    def cut(self, block_id: int, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Send each distinct fragment with a shared anchor to its bucket.

        Duplicates within the block reuse the first occurrence's result. They are recorded as
        matches, which the block routes back to itself through an arbitrary bucket.
        """
        block = _Block(rows, self.window)
        starts, window_counts, anchors = block.runs()
        anchor_counts = _lookup_anchor_counts(self._address(anchors), messages)
        is_hot = anchor_counts >= self.hot_fragments
        stride = np.where(is_hot, 1, _FRAGMENT_WINDOWS)
        run_idx, fragment_idx = expand_counts(
            np.where(anchor_counts, -(-window_counts // stride), 0)
        )
        starts = starts[run_idx] + fragment_idx * stride[run_idx]
        window_counts = np.minimum(
            stride[run_idx], window_counts[run_idx] - fragment_idx * stride[run_idx]
        )

        strings = block.strings(starts, window_counts)
        ranks = block.docs["rank"].to_numpy()[block.doc_at(starts)]
        first_idx, string_idx = _unique_rows(strings)
        strings = strings[first_idx]
        routing_keys = anchors[run_idx[first_idx]]
        is_single = is_hot[run_idx[first_idx]]
        hot_windows = strings[is_single, : self.window].T
        routing_keys[is_single] = reduce(
            lambda hashes, column: mix64(hashes + column), hot_windows, _ONE
        )
        routing_keys = self._address(routing_keys)
        fragments = np.rec.fromarrays(
            [ranks[first_idx], starts[first_idx], routing_keys, strings], self._fragment
        )
        ref_idx = first_idx[string_idx]
        window_masks = np.where(ranks > ranks[ref_idx], (1 << window_counts) - 1, 0)
        matches = np.rec.fromarrays(
            [starts, starts[ref_idx], window_masks], _MATCH_DTYPE
        )[starts != starts[ref_idx]]
        return pa.concat_tables(
            [
                pack_messages(_FRAGMENTS, block_id, routing_keys >> 32, fragments),
                pack_messages(
                    _MARKS,
                    block_id,
                    np.full(len(matches), block_id % self.buckets),
                    matches,
                ),
            ]
        )

    def mark_repeats(self, bucket_id: int, messages: pa.Table) -> pa.Table:
        block_ids, fragments = unpack_messages(messages, _FRAGMENTS, self._fragment)
        first_idx, string_idx = _unique_rows(fragments["symbols"])
        min_ranks = fragments["rank"][first_idx]
        np.minimum.at(min_ranks, string_idx, fragments["rank"])
        window_ranks = self._earliest_owners(fragments[first_idx], min_ranks)

        window_masks = np.zeros(len(fragments), np.uint32)
        for offset, column in enumerate(window_ranks):
            window_masks |= (column[string_idx] < fragments["rank"]).astype(
                np.uint32
            ) << offset
        matches = np.rec.fromarrays(
            [fragments["start"], fragments["start"], window_masks], _MATCH_DTYPE
        )
        forwarded_block_ids, forwarded = unpack_messages(messages, _MARKS, _MATCH_DTYPE)
        receivers = np.append(block_ids[window_masks > 0], forwarded_block_ids)
        return pack_messages(
            _MARKS,
            bucket_id,
            receivers,
            np.append(matches[window_masks > 0], forwarded),
        )

    def remove(self, _block_id: int, rows: pa.Table, messages: pa.Table) -> pa.Table:
        block = _Block(rows, self.window)
        spans = [
            [(0, len(text))] if is_duplicate and len(text) >= self.window else []
            for text, is_duplicate in zip(block.texts, block.is_copy)
        ]
        starts = _matched_window_starts(
            unpack_messages(messages, _MARKS, _MATCH_DTYPE)[1]
        )
        doc_indices = block.doc_at(starts)
        first_idx = run_starts(
            doc_indices + np.cumsum(np.diff(starts, prepend=0) > self.window)
        )
        last_idx = first_idx + np.diff(first_idx, append=len(starts)) - 1
        starts = starts - block.offsets[doc_indices]
        for doc_idx, start, last in zip(
            doc_indices[first_idx],
            starts[first_idx].tolist(),
            starts[last_idx].tolist(),
        ):
            spans[doc_idx].append((start, last + self.window))
        return pa.table(
            {
                "doc_id": block.docs["doc_id"],
                "n_bytes": pa.array(map(len, block.texts), pa.int64()),
                "spans": pa.array(spans, _SPANS_ARROW_TYPE),
                "kept": pa.array(map(_remove_spans, block.texts, spans), pa.binary()),
            }
        )

    def _earliest_owners(
        self, fragments: np.ndarray, min_ranks: np.ndarray
    ) -> np.ndarray:
        """Return the lowest document rank containing each window, indexed by offset and fragment.

        Identical windows are adjacent in the suffix array, with a longest common prefix (LCP) of
        at least one window. They also share a routing key, so a fragment with a unique routing
        key has no match and need not be indexed.
        """
        is_window_start = np.zeros(fragments["symbols"].shape, bool)
        is_window_start[:, :_FRAGMENT_WINDOWS] = (
            fragments["symbols"][:, self.window - 1 : -1] != 0
        )
        window_ranks = np.where(
            is_window_start.T[:_FRAGMENT_WINDOWS], min_ranks, np.iinfo(np.int64).max
        )
        _, key_idx, key_counts = np.unique(
            fragments["route"], return_inverse=True, return_counts=True
        )
        if not len(candidates := np.flatnonzero(key_counts[key_idx] > 1)):
            return window_ranks
        is_window = is_window_start[candidates].ravel()
        chunks = iter_sorted_suffixes(fragments["symbols"][candidates], self.folder)
        suffixes = np.concatenate(
            [chunk[is_window[chunk["suffix"]]] for chunk in chunks]
        )
        string_idx, offset = np.divmod(suffixes["suffix"], is_window_start.shape[1])
        group_starts = np.flatnonzero(suffixes["lcp"] < self.window)
        group_ranks = np.minimum.reduceat(
            min_ranks[candidates[string_idx]], group_starts
        )
        window_ranks[offset, candidates[string_idx]] = np.repeat(
            group_ranks, np.diff(group_starts, append=len(suffixes))
        )
        return window_ranks

    def _address(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to a bucket id (upper 32 bits) and a key within the bucket (lower 32 bits)."""
        return (hashes % np.uint64(self.buckets << 32)).astype(np.int64)

    @property
    def _fragment(self) -> np.dtype:
        symbols = ("symbols", "u1", self.window + _FRAGMENT_WINDOWS)
        return np.dtype([("rank", "<i8"), ("start", "<u4"), ("route", "<u4"), symbols])


def _lookup_anchor_counts(addresses: np.ndarray, messages: pa.Table) -> np.ndarray:
    """Return the corpus-wide count of each anchor, or zero if it occurs only once."""
    bucket_ids, shared_anchors = unpack_messages(messages, _ANCHORS, _ANCHOR_DTYPE)
    indices = pc.index_in(
        addresses, pa.array(bucket_ids.astype(np.int64) << 32 | shared_anchors["hash"])
    )
    return np.append(shared_anchors["count"], 0)[indices.fill_null(-1).to_numpy()]


def _unique_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct row's first occurrence, and the inverse indices."""
    buffers = [None, pa.py_buffer(matrix.ravel())]
    rows = pa.Array.from_buffers(pa.binary(matrix.shape[1]), len(matrix), buffers)
    codes = rows.dictionary_encode().indices.to_numpy()
    return run_starts(np.maximum.accumulate(codes)), codes


def _matched_window_starts(matches: np.ndarray) -> np.ndarray:
    """Return the start offsets of all matched windows, in ascending order."""
    matches = matches[np.argsort(matches["start"])]
    ref_idx = np.searchsorted(matches["start"], matches["like"])
    inherited = np.where(
        matches["start"][ref_idx] == matches["like"], matches["windows"][ref_idx], 0
    )
    bits = np.unpackbits(
        (matches["windows"] | inherited).view(np.uint8), bitorder="little"
    )
    match_idx, offset = np.divmod(np.flatnonzero(bits), _FRAGMENT_WINDOWS)
    return matches["start"][match_idx] + offset


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
