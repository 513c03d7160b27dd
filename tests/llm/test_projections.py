"""Column pruning tests: callers rarely select every column, and Catalyst plans projections differently."""

from __future__ import annotations

import pytest

from tests.llm.support import assert_rows_equal, create_documents_df, random_text
from wagewheel.llm.cascade import BASE_RULES, apply_rules, drop_rejected
from wagewheel.llm.credentials import redact_secrets
from wagewheel.llm.licenses import scan_licenses
from wagewheel.llm.simhash import drop_near_duplicates


@pytest.mark.parametrize(
    ("operator", "arguments", "column"),
    [
        (redact_secrets, (), "text"),
        (drop_near_duplicates, (), "text"),
        (drop_rejected, (BASE_RULES,), "text"),
        (apply_rules, (BASE_RULES,), "n_repeat_words"),
        (scan_licenses, (), "digest"),
    ],
)
def test_projection_matches_full_result(spark, operator, arguments, column):
    # The secret token is synthetic.
    duplicate_row = (1, f"{random_text(60, 1)} token=made-up-value")
    result = operator(
        create_documents_df(
            spark, [duplicate_row, duplicate_row, (2, random_text(70, 2)), (3, None)]
        ),
        *arguments,
    )
    expected = [(row.doc_id, row[column]) for row in result.collect()]
    assert_rows_equal(result.select("doc_id", column), expected)
    assert result.count() == len(expected) > 1
