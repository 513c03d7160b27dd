from __future__ import annotations

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_rows_equal,
    write_corpus,
    digest,
    create_documents_df,
    edge_case_documents,
    read_sample_rows,
    table,
    random_words,
)
from wagewheel.llm.decontamination import drop_contaminated
from wagewheel.llm.queries import benchmark_overlap

BENCHMARK_SCHEMA = {"item_id": pa.int64(), "text": pa.string()}


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if item_words := split_words(text):
            for start in range(max(1, len(item_words) - 9)):
                ngram_index[item_words[start : start + 10]].add(item_id)
    results = []
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in docs:
        doc_words = split_words(text)
        matched_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(doc_words) - size + 1):
                if (ngram := doc_words[start : start + size]) in ngram_index:
                    matched_positions.update(range(start, start + size))
                    item_ids.update(map(str, ngram_index[ngram] - {None}))
        ids_digest = digest(",".join(sorted(item_ids)))
        results.append(
            (
                doc_id,
                len(doc_words),
                len(matched_positions),
                len(item_ids),
                ids_digest,
                bool(matched_positions),
            )
        )
    return results


def check(spark, corpus_dir, docs: list[tuple], items: list[tuple]) -> None:
    overlap = benchmark_overlap(
        spark, write_corpus(corpus_dir, docs, benchmark=table(BENCHMARK_SCHEMA, items))
    )
    assert_rows_equal(overlap, reference_contamination(docs, items))


def test_sample_and_edge_case_documents_match_brute_force(spark, data_dir, tmp_path):
    docs = (
        read_sample_rows(data_dir, "documents", "doc_id", "text")
        + edge_case_documents()
    )
    items = read_sample_rows(data_dir, "benchmark", "item_id", "text")
    items += [
        (100 + n, (text or "")[-200:])
        for n, (_, text) in enumerate(edge_case_documents()[:-3])
    ]
    check(
        spark, tmp_path, docs, [*items, items[0], (200, None), (None, docs[5][1][:300])]
    )


def test_finds_all_ngram_matches_with_ties_and_short_items(
    spark, tmp_path, as_if_large
):
    rng = random.Random(0)

    def generate_text(word_count: int) -> str:
        return "".join(
            rng.choice("aAb") + rng.choice(" -_\n") for _ in range(word_count)
        )

    items = [(n, generate_text(n)) for n in range(4, 25)] + [
        (1, "É"),
        (2, "a É"),
        (3, "a " * 30),
    ]
    docs = [(n, generate_text(n % 50) + rng.choice(["", "É", "é"])) for n in range(200)]
    check(spark, tmp_path, [*docs, (999, "a " * 500)], items)


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "word")]), ([(1, "word")], [])])
def test_handles_empty_documents_or_benchmark_table(spark, tmp_path, docs, items):
    check(spark, tmp_path, docs, items)


def test_drops_documents_with_ten_word_overlap_but_not_nine(spark):
    item_words = random_words(30, 1)
    rows = [
        (1, " ".join(item_words[3:13])),
        (1, " ".join(item_words[3:12])),
        (None, ",".join(item_words)),
        (2, None),
    ]
    docs = create_documents_df(spark, rows)
    decontaminated = drop_contaminated(
        docs,
        spark.createDataFrame(table(BENCHMARK_SCHEMA, [(1, " ".join(item_words))])),
    )
    assert decontaminated.dtypes == docs.dtypes
    assert_rows_equal(decontaminated.select("doc_id", "text"), [rows[1], rows[3]])
