"""External-memory, column-wise suffix array construction for a collection of short strings.

Columns are processed from last to first. Each step inserts one more symbol of every string that
reaches the column into the collection's Burrows-Wheeler transform and longest common prefix
(LCP) array. Short strings are therefore added late, which keeps the index small for most steps.
Each step makes one sequential read of the previous file and one sequential write of the next,
so only one chunk of the index is in memory at a time.

See Bauer, Cox and Rosone, "Lightweight algorithms for constructing and inverting the BWT of
string collections" (2013), and Cox, Garofalo, Rosone and Sciortino, "Lightweight LCP
construction for very large collections of strings" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

# One row per suffix, in sorted order: the preceding symbol, the length of its LCP with the
# previous row, and its offset in the flattened string matrix.
ROW_DTYPE = np.dtype([("symbol", "u1"), ("lcp", "u1"), ("suffix", "<u4")])
MAX_STRING_LENGTH = 254
_OPAQUE_ROW_DTYPE = np.dtype((np.void, ROW_DTYPE.itemsize))
_ALPHABET = np.arange(256, dtype=np.uint8)


def iter_sorted_suffixes(
    strings: np.ndarray, scratch_uri: str, chunk_rows: int = 2**17
) -> Iterator[np.ndarray]:
    """Yield the index rows of all suffixes in sorted order, in chunks.

    `strings` is a byte matrix with one zero-terminated, zero-padded string per row, so the
    last column is all zeros. Each call writes its temporary files to a unique directory
    under `scratch_uri` to avoid collisions between task attempts.
    """
    fs, base_dir = FileSystem.from_uri(quote(scratch_uri, safe=":/@"))
    temp_dir = f"{base_dir}/{uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        fs.open_output_stream(f"{temp_dir}/0").close()
        lengths = np.count_nonzero(strings, axis=1)
        size, column, sweep = 0, _empty_suffixes(strings, lengths, -1), _Sweep(0)
        for offset in range(lengths.max(initial=-1), -1, -1):
            empty_suffixes = _empty_suffixes(strings, lengths, offset)
            extended = _extend_suffixes(
                column, sweep, strings, np.count_nonzero(lengths >= offset)
            )
            column = _SuffixColumn(*map(np.concatenate, zip(empty_suffixes, extended)))
            new_size = size + len(column.place)
            with (
                fs.open_input_stream(f"{temp_dir}/{size}") as source,
                fs.open_output_stream(f"{temp_dir}/{new_size}") as sink,
            ):
                sweep = _merge_column(column, source, sink, new_size, chunk_rows)
            fs.delete_file(f"{temp_dir}/{size}")
            size = new_size
        with fs.open_input_stream(f"{temp_dir}/{size}") as index_file:
            while chunk := index_file.read(chunk_rows * ROW_DTYPE.itemsize):
                yield np.frombuffer(chunk, ROW_DTYPE)
    finally:
        fs.delete_dir(temp_dir)


class _SuffixColumn(NamedTuple):
    """Suffixes inserted in one step, sorted by `place`, with their LCPs to both adjacent rows."""

    place: np.ndarray
    suffix: np.ndarray
    symbol: np.ndarray
    above: np.ndarray
    below: np.ndarray


class _Sweep:
    """Accumulates the rank and LCPs needed to extend each inserted suffix by its row's symbol.

    Suffixes with the same first symbol are ordered by their remainders. The extended suffix's
    rank is therefore the number of earlier occurrences of its symbol, and its LCP with each
    neighbour is one plus the minimum LCP up to the nearest occurrence on that side.
    """

    def __init__(self, num_inserted: int) -> None:
        self.rank = np.zeros(num_inserted, np.int64)
        self.above = np.zeros(num_inserted, np.uint8)
        self.below = np.zeros(num_inserted, np.uint8)
        self.totals = np.zeros(256, np.int64)
        # Per symbol: the minimum LCP since its last occurrence, and which inserted row that was.
        self._lowest = np.full(256, -1, np.int16)
        self._waiting = np.full(256, -1)

    def take(
        self, chunk: np.ndarray, is_new: np.ndarray, positions: np.ndarray, start: int
    ) -> None:
        """Process a chunk whose inserted rows are at `positions` and numbered from `start`."""
        symbols = np.ascontiguousarray(chunk["symbol"])
        lcp = np.append(chunk["lcp"], np.uint8(MAX_STRING_LENGTH))
        order = np.argsort(symbols, kind="stable")
        bounds = np.append(
            np.searchsorted(symbols, _ALPHABET, sorter=order), len(order)
        )
        distinct_symbols = np.flatnonzero(np.diff(bounds))

        head_minima = _range_minima(
            lcp, np.zeros_like(distinct_symbols), order[bounds[distinct_symbols]] + 1
        )
        boundary_lcp = np.zeros(256, np.uint8)
        boundary_lcp[distinct_symbols] = (
            np.minimum(self._lowest[distinct_symbols], head_minima) + 1
        )
        resolved_symbols = distinct_symbols[self._waiting[distinct_symbols] >= 0]
        self.below[self._waiting[resolved_symbols]] = boundary_lcp[resolved_symbols]
        self._waiting[resolved_symbols] = -1

        symbol = symbols[positions]
        sorted_pos = np.empty(len(positions), np.int64)
        sorted_pos[np.argsort(symbol, kind="stable")] = np.flatnonzero(
            is_new.take(order)
        )
        symbol = symbol.astype(np.int64)
        rank = sorted_pos - bounds[symbol]
        is_last = sorted_pos + 1 == bounds[symbol + 1]
        prev_pos = np.where(rank == 0, positions - 1, order[sorted_pos - 1])
        next_pos = np.where(is_last, positions, order.take(sorted_pos + 1, mode="clip"))
        rows = slice(start, start + len(positions))
        self.rank[rows] = self.totals[symbol] + rank
        self.above[rows] = np.where(
            rank,
            _range_minima(lcp, prev_pos + 1, positions + 1) + 1,
            boundary_lcp[symbol],
        )
        self.below[rows] = np.where(
            is_last, 0, _range_minima(lcp, positions + 1, next_pos + 1) + 1
        )

        self._waiting[symbol[is_last]] = start + np.flatnonzero(is_last)
        self._lowest = np.minimum(self._lowest, lcp.min())
        tail_starts = order[bounds[distinct_symbols + 1] - 1] + 1
        self._lowest[distinct_symbols] = _range_minima(
            lcp, tail_starts, np.full_like(tail_starts, len(order))
        )
        self.totals += np.diff(bounds)


def _empty_suffixes(
    strings: np.ndarray, lengths: np.ndarray, offset: int
) -> _SuffixColumn:
    """Return the empty suffixes of strings ending at `offset`, after those of longer strings."""
    suffix = np.flatnonzero(lengths == offset) * strings.shape[1] + offset
    positions = np.count_nonzero(lengths > offset) + np.arange(len(suffix))
    zero_lcp = np.zeros(len(suffix), np.uint8)
    return _SuffixColumn(
        positions, suffix, strings.ravel()[suffix - 1], zero_lcp, zero_lcp
    )


def _merge_column(
    column: _SuffixColumn,
    source: pa.NativeFile,
    sink: pa.NativeFile,
    size: int,
    chunk_rows: int,
) -> _Sweep:
    """Stream the index from `source` to `sink`, merging in the column's suffixes."""
    sweep = _Sweep(len(column.place))
    for start in range(0, size, chunk_rows):
        end = min(size, start + chunk_rows)
        inserts = slice(*np.searchsorted(column.place, [start, end]))
        positions = column.place[inserts] - start
        is_new = np.zeros(end - start, bool)
        is_new[positions] = True

        chunk = np.empty(end - start, ROW_DTYPE)
        source_bytes = source.read((len(chunk) - len(positions)) * ROW_DTYPE.itemsize)
        chunk.view(_OPAQUE_ROW_DTYPE)[~is_new] = np.frombuffer(
            source_bytes, _OPAQUE_ROW_DTYPE
        )
        predecessors = slice(*np.searchsorted(column.place, [start - 1, end - 1]))
        chunk["lcp"][column.place[predecessors] + (1 - start)] = column.below[
            predecessors
        ]
        chunk["lcp"][positions] = column.above[inserts]
        chunk["symbol"][positions] = column.symbol[inserts]
        chunk["suffix"][positions] = column.suffix[inserts]

        sink.write(chunk.view(np.uint8))
        sweep.take(chunk, is_new, positions, inserts.start)
    return sweep


def _extend_suffixes(
    column: _SuffixColumn, sweep: _Sweep, strings: np.ndarray, num_empty: int
) -> _SuffixColumn:
    """Prepend each suffix's preceding symbol and place it after the `num_empty` empty suffixes."""
    order = np.argsort(column.symbol, kind="stable")
    bucket_sizes = np.append(num_empty, sweep.totals[1:])
    bucket_starts = np.cumsum(bucket_sizes) - bucket_sizes
    suffix = column.suffix[order] - 1
    return _SuffixColumn(
        bucket_starts[column.symbol[order]] + sweep.rank[order],
        suffix,
        strings.ravel()[suffix - 1],
        sweep.above[order],
        sweep.below[order],
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range, or the value at its start if the range is empty.

    `reduceat` also reduces the gaps between ranges. Passing ascending ranges in reverse order
    avoids that extra work.
    """
    bounds = np.stack([starts[::-1], ends[::-1]], axis=1).ravel()
    return np.minimum.reduceat(values, bounds)[-2::-2]
