"""Small NumPy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio, the usual multiplier of Fibonacci hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, into slices with about `size` bytes of `text` each."""
    for batch in batches:
        filled = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // size
        for start, end in pairwise([*run_starts(filled), len(batch)]):
            yield batch.slice(start, end - start)
        # A worker lives on after its task, and Arrow would keep all the memory it ever needed.
        pa.default_memory_pool().release_unused()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (i, j) with j < counts[i], as two arrays."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    mixed = values * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Fold every window of `width` values, by doubling. The two halves may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def ngram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every window of `width` values."""
    return mix64(
        sliding_reduce(
            values.astype(np.uint64), width, lambda left, right: mix64(left) + right
        )
    )
