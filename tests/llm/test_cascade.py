"""Tests for the quality rule cascade. The low-quality texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.support import (
    assert_native_plan,
    assert_rows_equal,
    write_corpus,
    create_documents_df,
    edge_case_documents,
    random_text,
    read_sample_rows,
    random_words,
)
from wagewheel.llm.cascade import Rule, apply_rules, drop_rejected, order_rules
from wagewheel.llm.queries import rule_verdicts
from wagewheel.llm.tables import read_table


def reference_statistics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_statistics_match_brute_force(spark, data_dir, tmp_path):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A\n", "\n", " \r\n", "#|", "😀", "\xa0", "\x0b", "\x1c"]
    rows = [(5000 + n, "".join(rng.choices(fragments, k=n))) for n in range(200)]
    rows += (
        read_sample_rows(data_dir, "documents", "doc_id", "text")
        + edge_case_documents()
    )
    verdicts = rule_verdicts(spark, write_corpus(tmp_path, rows))
    assert_rows_equal(
        verdicts.drop("kept"),
        [(doc_id, *reference_statistics(text or "")) for doc_id, text in rows],
    )
    assert_native_plan(verdicts)


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    count = 300_000
    hashes = spark.range(count - 2).selectExpr(
        "hash(STRING(id), STRING(id + 1), STRING(id + 2))"
    )
    assert hashes.distinct().count() < count - 2
    docs = create_documents_df(
        spark, [(1, " ".join(map(str, [*range(count), 7, 8, 9])))]
    )
    verdicts = apply_rules(docs, [Rule("idle", "false")])
    assert_rows_equal(verdicts.select("n_words", "n_repeat_words"), [(count + 3, 6)])


def test_verdicts_match_labels_for_documents_passing_base_rules(spark, data_dir):
    sf_dir = str(data_dir / "sf0.1")
    labels = read_table(spark, sf_dir, "labels")
    rows = rule_verdicts(spark, sf_dir).join(labels, "doc_id").collect()
    assert not any(row.kept for row in rows if row.base_failed)
    for quality, min_recall in ((1, 0.998), (0, 0.97)):
        correct = [
            r.kept == quality
            for r in rows
            if r.quality == quality and not r.base_failed
        ]
        assert sum(correct) >= min_recall * len(correct) > 50


def test_each_default_rule_rejects_matching_text(spark):
    texts_by_rule = {
        None: random_text(50, 1),
        "too_short": random_text(49, 1),
        "repeated_phrases": " ".join(random_words(30, 1) * 2),
        "symbols": "# ".join(random_words(60, 1)),
        "repeated_lines": random_text(90, 1) + "\nmenu" * 5,
        "odd_word_length": " ".join(word * 10 for word in random_words(60, 1)),
        "shouting": random_text(60, 1).upper(),
        "digits": " ".join(map(str, range(100, 160))),
    }
    verdicts = apply_rules(
        create_documents_df(spark, enumerate(texts_by_rule.values()))
    )
    assert_rows_equal(
        verdicts.select("doc_id", "rejected_by"), enumerate(texts_by_rule)
    )


def test_rules_are_ordered_by_marginal_selectivity_per_cost(spark):
    slow_predicate = (
        "aggregate(sequence(1, 20000 + length(text)), 0L, (total, n) -> total + n) > 0"
    )
    rules = [
        Rule("idle", "false"),
        Rule("slow", f"{slow_predicate} AND length(text) < 60"),
        Rule("cheap", "length(text) < 40"),
    ]
    docs = create_documents_df(spark, [(n, "x" * n) for n in range(100)])
    cascade = order_rules(docs, rules, sample_rows=100)
    assert [(step.rule.name, round(step.selectivity, 2)) for step in cascade] == [
        ("cheap", 0.4),
        ("slow", 0.33),
        ("idle", 0),
    ]


def test_rejection_short_circuits_later_rules(spark):
    rules = [
        Rule("trap", "IF(text = 'trap', raise_error('reached'), false)"),
        Rule("one_word", "{n_words} < 2"),
    ]
    rows = [(n, ("one", "two words")[n % 2]) for n in range(2000)] + [
        (-1, "trap"),
        (None, None),
    ]
    docs = create_documents_df(spark, rows).coalesce(1)
    filtered = drop_rejected(docs, rules, sample_rows=40)
    assert filtered.dtypes == docs.dtypes
    assert_rows_equal(filtered.select("doc_id", "text"), rows[1:2000:2])


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert rule_verdicts(spark, write_corpus(tmp_path)).collect() == []
