"""Tests for URL filtering and host reputation. The hosts and pages are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import assert_rows_equal, write_corpus, read_sample_rows, table
from tests.support import create_df
from wagewheel.llm.link_graph import propagate_reputation
from wagewheel.llm.queries import URL_RULES, page_verdicts
from wagewheel.llm.urls import ALLOW, BLOCK, UrlFilterRule, filter_urls

PAGE_SCHEMA = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "html": pa.string(),
    "host": pa.int64(),
}


def reference_rule_match(url: str | None) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    host_rules = [rule for rule in URL_RULES if f".{host}".endswith(f".{rule.host}")]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return host, path, rule and rule.name, rule and rule.verdict


def test_longest_matching_rule_takes_precedence(spark, data_dir, tmp_path):
    urls = [
        *(None, "", "example.net/en/", "http://example.net", "http://example.net?/en/"),
        *(
            "HTTP://A.Example.NET/en/x#y",
            "http://badexample.net/en/",
            "http://example.net/EN/",
        ),
        *(
            "x://É.org/fr/\n?u=http://a.net/",
            "http://a.net:80/",
            "://net/",
            "http:///net/",
        ),
    ]
    pages = read_sample_rows(data_dir, "pages", "page_id", "url", "html")
    pages += [(-n, url, None) for n, url in enumerate(urls)] + [
        (None, "a://b.net/", "")
    ] * 2
    verdicts = page_verdicts(
        spark, write_corpus(tmp_path, pages=table(PAGE_SCHEMA, pages))
    )
    assert_rows_equal(
        verdicts.selectExpr(
            "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL)"
        ),
        [(page_id, *reference_rule_match(url)) for page_id, url, _ in pages],
    )
    assert {row.verdict for row in verdicts.collect()} == {ALLOW, BLOCK}


def test_falls_back_to_link_reputation_when_no_rule_matches(spark):
    links = {
        "good.test": ["praised.test"],
        "praised.test": ["bad.test"],
        "farm.test": ["BAD.test", "farm.test", "unseen.bad.test"],
        "feeder.test": ["farm.test"],
        "bad.test": ["victim.test"],
        "victim.test": [],
        "listed.test": [],
    }
    pages = [
        (
            n,
            f"http://{host}/",
            "".join(f"<A class=x href='https://{target}/a'>" for target in targets),
        )
        for n, (host, targets) in enumerate(links.items())
    ]
    rules = [UrlFilterRule(ALLOW, "good.test"), UrlFilterRule(BLOCK, "bad.test")]
    seeds = spark.sql("SELECT 'listed.test' AS host, 0 AS trust, 1 AS distrust")
    verdicts = filter_urls(
        spark.createDataFrame(table(PAGE_SCHEMA, pages)), rules, seeds
    )
    blocked_hosts = {row.host for row in verdicts.collect() if row.verdict == BLOCK}
    assert blocked_hosts == {"bad.test", "farm.test", "feeder.test", "listed.test"}


def test_scores_match_exact_pagerank_solution(spark):
    rng = random.Random(0)
    num_hosts = 25
    damping = 0.3
    links = [
        (rng.randrange(num_hosts), n % 2 * rng.randrange(num_hosts)) for n in range(80)
    ]
    edge_rows = [(str(source), str(target)) for source, target in links] + [
        (None, "1"),
        ("1", None),
    ]
    seeds = spark.sql(
        "VALUES ('1', 1, 0), ('2', 0.5, NULL), ('0', 0, 1) t(host, trust, distrust)"
    )
    edges = create_df(spark, edge_rows, source="string", target="string")
    scores = np.zeros((2, num_hosts))
    for row in propagate_reputation(edges, seeds, damping, tolerance=1e-3).collect():
        scores[:, int(row.host)] = row.trust, row.distrust

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[*zip(*links)] = 1
    np.fill_diagonal(adjacency, 0)
    for actual, matrix, seed in zip(
        scores, (adjacency, adjacency.T), ([0, 1, 0.5], [1, 0, 0])
    ):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transition_matrix.T,
            np.pad(seed, (0, num_hosts - 3)),
        )
        assert actual == pytest.approx(expected, abs=1e-3)


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert (
        page_verdicts(
            spark, write_corpus(tmp_path, pages=table(PAGE_SCHEMA, []))
        ).collect()
        == []
    )
