from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    assert_rows_equal,
    write_corpus,
    create_documents_df,
    edge_case_documents,
    random_text,
    read_sample_rows,
)
from tests.support import create_df
from wagewheel.llm.queries import simhash_components
from wagewheel.llm.simhash import drop_near_duplicates, find_hamming_edges
from wagewheel.llm.trie import iter_close_pairs
from wagewheel.sources.scratch import materialize


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    bits = ["01"[2 * votes.count("1") > len(hashes)] for votes in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def reference_close_pairs(fingerprints: list[int], max_distance: int) -> list[tuple]:
    bits = np.array(fingerprints, np.uint64)
    within_distance = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    return list(map(tuple, np.argwhere(np.triu(within_distance, 1)).tolist()))


def reference_components(num_nodes: int, edges: Iterable[tuple]) -> list[frozenset]:
    """Return the connected component containing each node index."""
    components = [frozenset([index]) for index in range(num_nodes)]
    for a, b in edges:
        if b not in components[a]:
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    return components


def clustered_fingerprints(count: int, seed: int) -> list[int]:
    """Generate distinct fingerprints, most within a small Hamming distance of another."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(range(64), rng.choice([1, 2, 3, 4, 5, 30]))
        fingerprints.append(
            rng.choice([0, rng.choice(fingerprints)])
            ^ sum(1 << bit for bit in flipped_bits)
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_trie_finds_each_close_pair_exactly_once(distance):
    fingerprints = clustered_fingerprints(800, distance)
    batches = iter_close_pairs(
        np.array(fingerprints, np.uint64), np.array([0]), distance
    )
    pairs = [
        pair for left, right in batches for pair in zip(left.tolist(), right.tolist())
    ]
    assert sorted(pairs) == reference_close_pairs(fingerprints, distance)


def test_splitting_oversized_tries_preserves_connected_components(spark, as_if_large):
    fingerprints = clustered_fingerprints(500, 1)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    distinct_fingerprints = materialize(
        create_df(spark, zip(signed), fingerprint="bigint")
    )
    edges = find_hamming_edges(
        distinct_fingerprints, max_distance=3, trie_rows=70
    ).collect()
    actual = reference_components(
        len(fingerprints), [(signed.index(a), signed.index(b)) for a, b in edges]
    )
    assert actual == reference_components(
        len(fingerprints), reference_close_pairs(fingerprints, 3)
    )


def test_sample_and_edge_case_documents_match_brute_force(spark, data_dir, tmp_path):
    rows = (
        read_sample_rows(data_dir, "documents", "doc_id", "text")
        + edge_case_documents()
    )
    rows += [(3000 + n, random_text(400 + 4 * n, 1)) for n in range(60)]
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_components(len(rows), reference_close_pairs(fingerprints, 3))
    min_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    assert_rows_equal(
        simhash_components(spark, write_corpus(tmp_path, rows)),
        [
            (row[0], f"{fingerprint:016x}", min_id)
            for row, fingerprint, min_id in zip(rows, fingerprints, min_ids)
        ],
    )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    text = random_text(300, 1)
    other_text = random_text(300, 2)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (7, f"{text} "),
        (None, other_text),
        (2, ""),
        (1, None),
    ]
    docs = create_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        [(5, text), (None, other_text), (1, None)],
    )


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert simhash_components(spark, write_corpus(tmp_path)).collect() == []
