"""Tests for license detection. The copyright holders are fictional."""

from __future__ import annotations

import textwrap

from tests.llm.support import (
    assert_native_plan,
    write_corpus,
    digest,
    create_documents_df,
    edge_case_documents,
    read_sample_rows,
)
from wagewheel.llm.license_catalog import (
    BSD_2_TEXT,
    BSD_3_TEXT,
    KNOWN_LICENSES,
    MIT_TEXT,
    License,
)
from wagewheel.llm.licenses import scan_licenses
from wagewheel.llm.queries import document_licenses


def collect_license_results(spark, texts: list[str], **options) -> list:
    return (
        scan_licenses(create_documents_df(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )


def test_detects_every_known_license_text(spark):
    license_texts = [
        (entry.license_id, text) for entry in KNOWN_LICENSES for text in entry.wordings
    ]
    rows = collect_license_results(spark, [text for _, text in license_texts])
    assert [(r.licenses, r.is_license_text) for r in rows] == [
        ([license_id], True) for license_id, _ in license_texts
    ]


def test_ignores_formatting_copyright_lines_and_spelling_variants(spark):
    variants = [
        MIT_TEXT,
        MIT_TEXT.upper().replace("\n", "\r\n"),
        f"Copyright (c) 2031 Made Up Ltd.\nAll rights reserved.\n© Nobody\n\n{MIT_TEXT}",
        textwrap.indent(f"Copyright 2031 Nobody\n{textwrap.fill(MIT_TEXT, 16)}", " * "),
        MIT_TEXT.replace("sublicense", "sub-licence").replace("NONINFR", "NON-\nINFR"),
        MIT_TEXT.replace('"Software"', "“Software”").replace("HOLDERS", "OWNERS"),
    ]
    rows = collect_license_results(spark, variants)
    assert len({row.digest for row in rows}) == 1
    assert [(r.licenses, r.category) for r in rows] == [(["MIT"], "permissive")] * len(
        variants
    )


def test_requires_exact_match_after_normalization(spark):
    texts = [
        BSD_2_TEXT.replace("1.", "*").replace("2.", "(b)"),
        BSD_3_TEXT,
        MIT_TEXT.replace("is hereby granted", "is not granted"),
        f"{MIT_TEXT}\nNot for use on Sundays.",
        "It was never released under the MIT License.",
    ]
    detected = [row.licenses for row in collect_license_results(spark, texts)]
    assert detected == [["BSD-2-Clause"], ["BSD-3-Clause"], [], [], []]


def test_embedded_notices_resolve_to_most_restrictive_category(spark):
    text = "Intro.\nReleased under the MIT licence\nMore.\n\nLicensed under\nCC BY-NC 4.0.\n \nEnd."
    (row,) = collect_license_results(spark, [text])
    assert row[2:] == (False, ["CC-BY-NC-4.0", "MIT"], "non_commercial")


def test_custom_catalog_replaces_default(spark):
    custom_catalog = [
        License("LicenseRef-House", "proprietary", ("For the house only.", "..."))
    ]
    rows = collect_license_results(
        spark, ["FOR THE HOUSE ONLY", MIT_TEXT, ""], known=custom_catalog
    )
    assert [row.licenses for row in rows] == [["LicenseRef-House"], [], []]


def test_detects_notices_in_sample_and_none_in_edge_cases(spark, data_dir, tmp_path):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    rows = (
        read_sample_rows(data_dir, "documents", "doc_id", "text")[:900]
        + edge_case_documents()
    )
    result = document_licenses(spark, write_corpus(tmp_path, rows))
    actual = result.collect()
    assert len(actual) == len(rows)
    assert {row.doc_id: row.licenses for row in actual} == {
        doc_id: [
            license_id
            for line, license_id in notices.items()
            if line in (text or "").split("\n")
        ]
        for doc_id, text in rows
    }
    assert {row.digest for row in actual if row.doc_id in (900, 901, 902)} == {
        digest("")
    }
    assert_native_plan(result)


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert document_licenses(spark, write_corpus(tmp_path)).collect() == []
