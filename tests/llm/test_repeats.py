from __future__ import annotations

import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_rows_equal,
    write_corpus,
    digest,
    create_documents_df,
    edge_case_documents,
    random_text,
    read_sample_rows,
)
from wagewheel.llm.bwt import iter_sorted_suffixes
from wagewheel.llm.queries import repeated_text
from wagewheel.llm.repeats import remove_repeats


def reference_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    """Return each row's ID, size in bytes, removed spans and remaining bytes."""
    docs = [
        (i, 2**63 - 1 if i is None else i, (text or "").encode()) for i, text in rows
    ]
    first_seen_rank: dict[bytes, int] = {}
    for _, rank, text in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(text) - window + 1):
            first_seen_rank.setdefault(text[start : start + window], rank)
    results = []
    for doc_id, rank, text in docs:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if first_seen_rank[text[start : start + window]] < rank:
                removal_mask[start : start + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        remaining = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append((doc_id, len(text), spans, remaining))
    return results


@given(
    strings=st.lists(
        st.lists(st.sampled_from([1, 2, 255]), max_size=8).map(bytes), max_size=12
    ),
    chunk_rows=st.integers(1, 40),
)
@settings(deadline=None, max_examples=60, database=None)
def test_index_contains_all_suffixes_in_sorted_order(
    tmp_path_factory, strings, chunk_rows
):
    index_dir = tmp_path_factory.mktemp("index files")
    matrix = np.array([list(s.ljust(9, b"\0")) for s in strings], np.uint8).reshape(
        -1, 9
    )
    chunks = iter_sorted_suffixes(matrix, f"file:{index_dir}", chunk_rows)

    suffixes = sorted(
        (s[start:], n, start)
        for n, s in enumerate(strings)
        for start in range(len(s) + 1)
    )
    suffixes.sort(key=lambda suffix: (suffix[0], -len(strings[suffix[1]])))
    previous_suffixes = [b"", *(suffix for suffix, _, _ in suffixes)]
    assert [row for chunk in chunks for row in chunk.tolist()] == [
        (
            strings[n][start - 1] if start else 0,
            len(commonprefix([suffix, previous])),
            9 * n + start,
        )
        for (suffix, n, start), previous in zip(suffixes, previous_suffixes)
    ]
    assert not list(index_dir.iterdir())


def test_sample_and_edge_case_documents_match_brute_force(spark, data_dir, tmp_path):
    rows = (
        read_sample_rows(data_dir, "documents", "doc_id", "text")[:600]
        + edge_case_documents()
    )
    rows += [(None, rows[3][1]), (2000, random_text(60_000, 903)[1000:90_000])]
    assert_rows_equal(
        repeated_text(spark, write_corpus(tmp_path, rows)),
        [
            (doc_id, size, size - len(remaining), len(spans), digest(remaining))
            for doc_id, size, spans, remaining in reference_remove_repeats(rows, 50)
        ],
    )


@pytest.mark.parametrize(("window", "hot_fragments"), [(50, 10_000), (50, 3), (7, 40)])
def test_periodic_and_skewed_text_matches_brute_force(spark, window, hot_fragments):
    rng = random.Random(window)
    parts = [
        "a" * 61,
        "ab" * 30,
        "é" * 25,
        random_text(12, 1),
        random_text(4, 2),
        "\0",
        "x",
        "y",
        " ",
    ]
    rows = [
        (n // 2, "".join(rng.choices(parts, k=rng.randint(0, 9)))) for n in range(200)
    ]
    result = remove_repeats(
        create_documents_df(spark, rows),
        window,
        block_bytes=1000,
        hot_fragments=hot_fragments,
    )
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), r.kept)
        for r in result.collect()
    ]
    assert sorted(actual) == sorted(reference_remove_repeats(rows, window))


def test_matches_require_full_window_within_one_document(spark):
    passage = "The quick brown fox jumps over the lazy dog again."
    rows = [
        (1, passage[:25]),
        (2, passage[25:]),
        (3, f"{passage}é{passage}"),
        (4, passage[:49] + "!"),
        (5, f"<{passage}è>"),
    ]
    cleaned = remove_repeats(create_documents_df(spark, rows)).select("doc_id", "text")
    assert_rows_equal(cleaned, [*rows[:4], (5, "<\ufffd>")])


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert repeated_text(spark, write_corpus(tmp_path)).collect() == []
