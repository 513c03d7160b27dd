from __future__ import annotations

from zlib import crc32

import pyarrow as pa
import pytest

from tests.llm.support import (
    write_corpus,
    create_documents_df,
    edge_case_documents,
    random_text,
    read_sample_rows,
    table,
)
from tests.support import create_df
from wagewheel.llm.queries import quality_scores
from wagewheel.llm.ranking import (
    FEATURES,
    PASS_THRESHOLD,
    fit_weights,
    score_quality,
    extract_text_features,
)
from wagewheel.llm.tables import read_table

LABEL_SCHEMA = {"doc_id": pa.int64(), "quality": pa.int32()}


def is_held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 5 == 0


def test_meets_minimum_recall_on_held_out_documents(spark, data_dir):
    sf_dir = str(data_dir / "sf0.1")
    labels = read_table(spark, sf_dir, "labels")
    rows = quality_scores(spark, sf_dir).join(labels, "doc_id").collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for quality, min_recall in ((1, 0.995), (0, 0.97)):
        correct = [
            r.predicted == quality for r in rows if r.held_out and r.quality == quality
        ]
        assert sum(correct) >= min_recall * len(correct) > 50


def test_scores_are_independent_of_ids_and_held_out_labels(
    spark, data_dir, tmp_path_factory
):
    docs = read_sample_rows(data_dir, "documents", "doc_id", "text")[:900]
    docs += [*edge_case_documents(), (5000, docs[7][1])]
    labels = [
        row
        for row in read_sample_rows(data_dir, "labels", "doc_id", "quality")
        if row[0] < 900
    ]
    labels += [(None, 1), (900, None), (901, 0), (901, 1), (77_777, 0)]
    flipped_labels = [
        (i, 1 - q if q is not None and is_held_out(i) else q) for i, q in labels
    ]

    def compute_scores(label_rows: list[tuple]) -> list[tuple]:
        sf_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"),
            docs,
            labels=table(LABEL_SCHEMA, label_rows),
        )
        return sorted(
            (r.doc_id or -1, r.score) for r in quality_scores(spark, sf_dir).collect()
        )

    baseline = compute_scores(labels)
    assert baseline == compute_scores(flipped_labels)
    assert len(baseline) == len(docs) and all(0 <= score <= 1 for _, score in baseline)
    assert (
        dict(baseline)[5000] == dict(baseline)[7]
        and dict(baseline)[900] == dict(baseline)[901]
    )


def test_rejects_requested_fraction_of_corpus(spark, data_dir):
    docs, labels = (
        read_table(spark, str(data_dir / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    scores = score_quality(docs, labels, rejected_share=0.4)
    assert (
        0.33 < scores.where(f"score < {PASS_THRESHOLD}").count() / docs.count() <= 0.4
    )


def test_learns_ranking_from_pairwise_preferences(spark):
    rows = [(n, f"{random_text(50, n)} {'7' * 10 * n}") for n in range(20)]
    prefer_fewer_digits = create_df(
        spark, [(n, n + 3) for n in range(17)], winner="int", loser="int"
    )
    weights = fit_weights(
        extract_text_features(create_documents_df(spark, rows)),
        prefer_fewer_digits,
        max_pairs=99,
    )
    assert min(zip(weights, FEATURES))[1] == "digits"


@pytest.mark.parametrize("docs", [[], [(1, "some text"), (2, None)]])
def test_all_documents_pass_without_training_pairs(spark, tmp_path, docs):
    scores = quality_scores(
        spark, write_corpus(tmp_path, docs, labels=table(LABEL_SCHEMA, [(1, 1)]))
    )
    assert [row.predicted for row in scores.collect()] == [1] * len(docs)
