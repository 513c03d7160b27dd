from __future__ import annotations

import numpy as np
import pyarrow as pa

import corpus_pipeline
from tests.llm.support import (
    assert_rows_equal,
    write_corpus,
    edge_case_documents,
    random_text,
    table,
)
from tests.llm.test_packing import sequence_lengths, reference_pieces, tokenizer_file
from wagewheel.llm.tables import read_table
from wagewheel.sources.scratch import materialize

LABEL_SCHEMA = {"doc_id": pa.int64(), "quality": pa.int32()}
BENCHMARK_SCHEMA = {"item_id": pa.int64(), "text": pa.string()}


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    # The low-quality texts and the secret token are synthetic.
    clean = [
        (n, random_text(int(size), n))
        for n, size in enumerate(np.geomspace(1, 5000, 80))
    ]
    low_quality = [
        (100 + n, random_text(30 + 9 * n, 100 + n).replace(" ", "### "))
        for n in range(30)
    ]
    duplicates = [(200, clean[60][1]), (201, f"{clean[79][1]} more")]
    contaminated = (202, f"{random_text(90, 202)} {random_text(12, 999)}")
    text_with_secret = f'{random_text(300, 203)} token = "made-up-value"'
    edge_cases = edge_case_documents()
    sf_dir = write_corpus(
        tmp_path,
        [
            *clean,
            *low_quality,
            *duplicates,
            contaminated,
            (203, text_with_secret),
            *edge_cases,
        ],
        labels=table(
            LABEL_SCHEMA,
            [(n, 1) for n in range(80)] + [(n, 0) for n in range(100, 120)],
        ),
        benchmark=table(BENCHMARK_SCHEMA, [(1, random_text(40, 999))]),
    )
    packed = corpus_pipeline.run(spark, sf_dir)

    # Null, empty and whitespace-only texts count as duplicates of each other.
    expected_docs = {
        *clean,
        *edge_cases,
        (203, text_with_secret.replace("made-up-value", "[REDACTED]")),
    } - {edge_cases[1], edge_cases[2]}
    expected_pieces = reference_pieces(
        list(expected_docs), tokenizer_file("word_bpe_49k.json"), 2048
    )
    assert_rows_equal(
        packed.select("doc_id", "piece", "start", "length", "ids"), expected_pieces
    )
    assert max(sequence_lengths(packed.collect())) <= 2048


def test_stages_before_packing_preserve_documents_schema(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    docs = input_docs = read_table(spark, sf_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir)).rows
        assert docs.dtypes == input_docs.dtypes
        assert 0 < previous_docs.exceptAll(docs).count() < previous_docs.count() / 3


def test_empty_tables_return_no_rows(spark, tmp_path):
    sf_dir = write_corpus(
        tmp_path, labels=table(LABEL_SCHEMA, []), benchmark=table(BENCHMARK_SCHEMA, [])
    )
    assert corpus_pipeline.run(spark, sf_dir).collect() == []
