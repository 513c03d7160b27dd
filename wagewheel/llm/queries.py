"""Queries that run each operator on a directory of tables, replacing long outputs with hashes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewheel.functions.literals import sql_literal
from wagewheel.llm.cascade import BASE_RULES, apply_rules
from wagewheel.llm.chat import format_conversations, parse_conversations
from wagewheel.llm.credentials import BASE_DETECTORS, STANDARD_DETECTORS, scan_secrets
from wagewheel.llm.decontamination import find_contamination
from wagewheel.llm.licenses import scan_licenses
from wagewheel.llm.packing import pack_pieces
from wagewheel.llm.ranking import PASS_THRESHOLD, score_quality
from wagewheel.llm.repeats import remove_repeats
from wagewheel.llm.simhash import find_near_duplicates
from wagewheel.llm.tables import read_documents, read_table
from wagewheel.llm.text_statistics import BASE_STATISTICS
from wagewheel.llm.tokens import tokenize_into_pieces
from wagewheel.llm.urls import ALLOW, BLOCK, UrlFilterRule, filter_urls

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
URL_RULES = (
    UrlFilterRule(BLOCK, "net"),
    UrlFilterRule(ALLOW, "example.net", "/en/"),
    UrlFilterRule(BLOCK, "example.com", "/de/"),
    UrlFilterRule(ALLOW, "org", "/fr/"),
)
# Selects the 20% of documents whose labels are held out to evaluate the classifier.
IS_HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 5 = 0, false)"


def repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much of each document duplicates an earlier one, using 50-byte windows."""
    return remove_repeats(
        read_table(spark, sf_dir, "documents"), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the secrets in each document, along with their associated credential parts.

    A base detector's span covers its full match, so for an assignment it includes the name.
    """

    def kind_predicate(*kinds: str) -> str:
        return f"f.kind IN ({', '.join(map(sql_literal, kinds))})"

    def filter_spans(*kinds: str) -> str:
        return f"filter(spans, f -> {kind_predicate(*kinds)})"

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, f -> concat_ws(':', f.kind, f.start, f.end)), ',')"

    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    kind_order = ", ".join(
        sql_literal(detector.kind) for detector in STANDARD_DETECTORS
    )
    span_expr = (
        f"struct(IF({kind_predicate(*base_kinds)}, f.match_start, f.start) AS start, "
        f"array_position(array({kind_order}), f.kind) AS rank, f.end AS end, f.kind AS kind)"
    )
    findings = scan_secrets(read_documents(spark, sf_dir))
    spans = findings.selectExpr(
        "doc_id", f"sort_array(transform(findings, f -> {span_expr})) AS spans"
    )
    return spans.selectExpr(
        "doc_id",
        *(
            f"CAST(size({filter_spans(kind)}) AS BIGINT) AS n_{kind}"
            for kind in base_kinds
        ),
        f"sha2({format_spans(filter_spans(*base_kinds))}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect license texts and license declarations in each document."""
    return scan_licenses(read_documents(spark, sf_dir))


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the parsed content."""
    turn_texts = r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    return parse_conversations(format_conversations(turns)).selectExpr(
        "conv_id",
        "CAST(size(turns) AS BIGINT) AS n_turns",
        f"sha2(array_join({turn_texts}, ''), 256) AS turns_sha256",
        "CAST(length(loss_text) AS BIGINT) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "CAST(length(text) AS BIGINT) AS formatted_chars",
        "error",
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the URL rules."""
    return filter_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted quality and whether its label was held out."""
    scores = score_quality(
        read_documents(spark, sf_dir), training_labels(spark, sf_dir)
    )
    return scores.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"INT(score >= {PASS_THRESHOLD}D) AS predicted",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's contaminated words and matched benchmark items, using word 10-grams."""
    docs = read_documents(spark, sf_dir)
    benchmark = read_table(spark, sf_dir, "benchmark")
    return find_contamination(docs, benchmark, window_words=10).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(hit_words) AS BIGINT) AS n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    statistics = list(BASE_STATISTICS)
    return apply_rules(read_documents(spark, sf_dir)).selectExpr(
        "doc_id",
        *statistics,
        f"{' OR '.join(rule.condition(statistics) for rule in BASE_RULES)} AS base_failed",
        "rejected_by IS NULL AS kept",
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    components = find_near_duplicates(
        read_documents(spark, sf_dir), shingle_words=3, max_distance=3
    )
    return components.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def packing_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document piece to a training sequence and a position within it."""
    pieces = checksummed_pieces(read_documents(spark, sf_dir))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "labels").where(f"NOT {IS_HELD_OUT}")


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize into pieces and add `ids_crc32`. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))
