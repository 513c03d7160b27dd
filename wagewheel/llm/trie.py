"""Hamming-distance self-join of fingerprints using dual-tree traversal of a binary trie."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_PAIR_BATCH_SIZE = 2**16


def iter_close_pairs(
    fingerprints: np.ndarray, group_starts: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs whose fingerprints differ in at most `max_distance` bits.

    Each offset in `group_starts` begins a group of distinct fingerprints in ascending order.
    A group forms an implicit trie whose nodes are index ranges, and is joined only with itself.
    Nodes are traversed in pairs, accumulating the Hamming distance between their prefixes.
    A pair that exceeds `max_distance` is pruned along with its descendants.
    """
    bit_prefix_sums = np.zeros((64, len(fingerprints) + 1), np.int32)
    for depth, counts in enumerate(bit_prefix_sums):
        np.cumsum(
            (fingerprints >> np.uint64(63 - depth) & np.uint64(1)) != 0, out=counts[1:]
        )

    def get_child_ranges(start: np.ndarray, end: np.ndarray, depth: int) -> list[tuple]:
        split = end - (bit_prefix_sums[depth, end] - bit_prefix_sums[depth, start])
        return [(start, split), (split, end)]

    group_ends = np.append(group_starts[1:], len(fingerprints))
    stack = [
        (
            0,
            np.stack(
                [
                    group_starts,
                    group_ends,
                    group_starts,
                    group_ends,
                    np.zeros_like(group_starts),
                ]
            ),
        )
    ]
    while stack:
        depth, pairs = stack.pop()
        # A leaf holds one fingerprint, so compute the full distance for leaf pairs directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left, right = pairs[0, is_leaf_pair], pairs[2, is_leaf_pair]
        distance = np.bitwise_count(fingerprints[left] ^ fingerprints[right])
        if (is_match := (left != right) & (distance <= max_distance)).any():
            yield left[is_match], right[is_match]
        if is_leaf_pair.all():
            continue

        left, left_end, right, right_end, prefix_distance = pairs[:, ~is_leaf_pair]
        child_pairs = np.hstack(
            [
                np.stack(
                    [
                        *left_child,
                        *right_child,
                        prefix_distance + (left_bit != right_bit),
                    ]
                )
                for left_bit, left_child in enumerate(
                    get_child_ranges(left, left_end, depth)
                )
                for right_bit, right_child in enumerate(
                    get_child_ranges(right, right_end, depth)
                )
            ]
        )
        is_nonempty = (child_pairs[0] < child_pairs[1]) & (
            child_pairs[2] < child_pairs[3]
        )
        child_pairs = child_pairs[
            :,
            is_nonempty
            & (child_pairs[0] <= child_pairs[2])
            & (child_pairs[4] <= max_distance),
        ]
        for start in range(0, child_pairs.shape[1], _PAIR_BATCH_SIZE):
            stack.append((depth + 1, child_pairs[:, start : start + _PAIR_BATCH_SIZE]))


def label_components(
    fingerprints: np.ndarray, group_starts: np.ndarray, max_distance: int
) -> np.ndarray:
    """Label each fingerprint with the lowest index in its connected component of close pairs."""
    parent = np.arange(len(fingerprints))
    for left, right in iter_close_pairs(fingerprints, group_starts, max_distance):
        while (needs_union := parent[left] != parent[right]).any():
            left = parent[left[needs_union]]
            right = parent[right[needs_union]]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
    return parent
