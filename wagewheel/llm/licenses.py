"""Detect licences by matching digests of canonicalised text.

Canonicalisation follows the SPDX matching guidelines: case, punctuation, list markers,
whitespace, copyright lines and spelling variants are ignored. All other words must match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewheel.functions.literals import sql_literal
from wagewheel.llm.documents import DOC_ID, TEXT, TEXT_HASH
from wagewheel.llm.license_catalog import CATEGORIES, KNOWN_LICENSES, License
from wagewheel.llm.tables import create_literal_df
from wagewheel.operators.columns import with_column_evaluated_once
from wagewheel.operators.grouping import summarise

# Maps spelling variants to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "programme": "program",
    "sub license": "sublicense",
    "whilst": "while",
    "copyright owner": "copyright holder",
}

# Require a year or symbol after "copyright", since wrapped licence lines can also start with it.
_COPYRIGHT_LINE = (
    r"(?:copyright[\x20\t:]*+(?:\(c\)|©|\d{4}|[<\[{])|\(c\)\x20*+\d{4}|©)[^\n]*+"
)
_LIST_MARKER = r"(?:\d{1,2}|[a-z])[.)](?=\x20)"
_RIGHTS_LINE = r"\n[^\p{L}\n]*+all rights reserved[^\p{L}\n]*+(?![^\n])"
_LINE_NOISE = (
    rf"\n[\x20\t#*/;!<>%-]*+(?:{_COPYRIGHT_LINE}(?:{_RIGHTS_LINE})?|\(?{_LIST_MARKER})"
)


def scan_licenses(
    docs: DataFrame, known: Sequence[License] = KNOWN_LICENSES
) -> DataFrame:
    """Match each document's full text, paragraphs and lines against known licence texts.

    Returns `doc_id`, the `digest` of the canonicalised full text, `is_license_text` (whether
    that digest matches a known licence), `licenses` (sorted IDs of all matches) and `category`
    (the most restrictive one matched, or null). A licence text must match an entire document,
    paragraph or line.
    """
    catalog_rows = [
        (lic.license_id, CATEGORIES.index(lic.category), text)
        for lic in known
        for text in lic.wordings
    ]
    catalog = create_literal_df(
        docs.sparkSession, catalog_rows, "license string, rank int, text string"
    )
    digests = (
        catalog.selectExpr(
            "license",
            "rank",
            f"{_canonicalise_text(_normalise_text('text'))} AS canonical",
        )
        .where("canonical <> ''")
        .selectExpr("license", "rank", "sha2(canonical, 256) AS digest")
    )

    normalised_docs = with_column_evaluated_once(
        docs.selectExpr(
            f"{DOC_ID} AS doc_id", f"{TEXT_HASH} AS text_hash", f"{TEXT} AS text"
        ),
        "normal",
        _normalise_text("text"),
    )
    paragraphs_expr = (
        r"filter(split(normal, '\n ?\n'), paragraph -> paragraph <> normal)"
    )
    segments = normalised_docs.selectExpr(
        "doc_id",
        "text_hash",
        rf"posexplode(concat(array(normal), {paragraphs_expr}, split(normal, '\n'))) AS (place, unit)",
    ).selectExpr(
        "*",
        "place = 0 AS is_entire",
        f"sha2({_canonicalise_text('unit')}, 256) AS digest",
    )
    # Safe to broadcast: one row per digest, built from a list that already fits in driver memory.
    digest_lookup = summarise(
        digests, ["digest"], licenses="collect_set(license)", rank="max(rank)"
    )
    joined = segments.join(F.broadcast(digest_lookup), "digest", "left")
    categories_expr = f"array({', '.join(map(sql_literal, CATEGORIES))})"
    return (
        summarise(
            joined.where("is_entire OR rank IS NOT NULL"),
            ["doc_id", "text_hash"],
            digest="max(digest) FILTER (WHERE is_entire)",
            is_license_text="bool_or(is_entire AND rank IS NOT NULL)",
            licenses="sort_array(array_distinct(flatten(collect_set(licenses))))",
            category=f"get({categories_expr}, max(rank))",
            copies="count_if(is_entire)",
        )
        .withColumn("copies", F.expr("explode(sequence(1, copies))"))
        .drop("text_hash", "copies")
    )


def _normalise_text(text_expr: str) -> str:
    """Build SQL that reduces text to lowercase, single-spaced words, preserving line breaks.

    Copyright lines and list markers are removed.
    """
    cleaned_expr = rf"regexp_replace(concat('\n', lower({text_expr})), {sql_literal(_LINE_NOISE)}, '\n')"
    return rf"regexp_replace({cleaned_expr}, r'[^a-z\p{{L}}\p{{N}}\n]++', ' ')"


def _canonicalise_text(normalised_expr: str) -> str:
    """Build SQL that joins normalised text into one line and applies canonical spellings."""
    joined_expr = rf"regexp_replace({normalised_expr}, r'\x20?\n[\x20\n]*+', ' ')"
    canonical_expr = rf"trim(IF(contains({normalised_expr}, '\n'), {joined_expr}, {normalised_expr}))"
    for variant, preferred in EQUIVALENT_SPELLINGS.items():
        canonical_expr = f"replace({canonical_expr}, {sql_literal(variant)}, {sql_literal(preferred)})"
    return canonical_expr
