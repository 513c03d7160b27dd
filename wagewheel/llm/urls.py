"""Allow or block web pages using explicit URL rules, falling back to host reputation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from wagewheel.functions.literals import sql_literal
from wagewheel.llm.link_graph import propagate_reputation
from wagewheel.operators.grouping import summarise
from wagewheel.operators.skew import salted_join
from wagewheel.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = sql_literal("://([^/?#]*)([^?#]*)")
# Matches anchors whose href includes a host. Relative links stay on the page's own host.
_LINKED_HOST_PATTERN = sql_literal(
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class UrlFilterRule:
    """A rule that matches URLs by host (including subdomains) and path prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlFilterRule],
    seeds: DataFrame | None = None,
    *,
    threshold: float = 0.5,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Classify each page (`page_id`, `url`, `html`) as allowed or blocked.

    Returns `page_id`, `host`, `path`, the longest matching `rule` (block rules win ties), the
    `verdict`, and the host's `trust` and `distrust`. A page with no matching rule is blocked if
    its host's distrust exceeds its trust by at least `threshold`.

    A host's initial scores are the fractions of its pages that the rules allow and block, plus
    any scores in the optional `seeds` (`host`, `trust`, `distrust`). Scores then propagate over
    the link graph. A URL that is null or lacks `://` has an empty host and path, and no
    reputation. A null `html` has no links.
    """
    parsed_pages = pages.selectExpr(
        "page_id",
        f"{_ascii_lower_expr(f"regexp_extract(coalesce(url, ''), {_URL_PATTERN}, 1)")} AS host",
        f"regexp_extract(coalesce(url, ''), {_URL_PATTERN}, 2) AS path",
        f"array_distinct(regexp_extract_all(html, {_LINKED_HOST_PATTERN}, 1)) AS linked",
    )
    pages_with_rule = materialize(
        parsed_pages.selectExpr(
            "*", f"{_longest_matching_rule_expr(rules, 'path')} AS rule"
        )
    )
    pages_with_host = pages_with_rule.rows.where("host <> ''")
    links = pages_with_host.selectExpr(
        "host AS source", "explode(linked) AS target"
    ).selectExpr("source", f"{_ascii_lower_expr('target')} AS target")
    seed_scores = _derive_seeds_from_rules(pages_with_host, links, rules)
    if seeds is not None:
        seed_scores = seed_scores.unionByName(seeds.select("host", "trust", "distrust"))
    reputation = propagate_reputation(links, seed_scores, damping, tolerance)

    scored_pages = salted_join(
        pages_with_rule, reputation, ["host"], "left", spread_by="page_id"
    )
    fallback_verdict_expr = (
        f"IF(distrust - trust >= {float(threshold)}D, '{BLOCK}', '{ALLOW}')"
    )
    return scored_pages.fillna(0.0, ["trust", "distrust"]).selectExpr(
        "page_id",
        "host",
        "path",
        "rule.name AS rule",
        f"coalesce(rule.verdict, {fallback_verdict_expr}) AS verdict",
        "trust",
        "distrust",
    )


def _derive_seeds_from_rules(
    pages: DataFrame, links: DataFrame, rules: Sequence[UrlFilterRule]
) -> DataFrame:
    """Compute per-host seed scores from the rules. Hosts seen only as link targets use path `/`."""
    linked_hosts = links.selectExpr("target AS host").selectExpr(
        "host",
        "false AS is_page",
        f"{_longest_matching_rule_expr(rules, sql_literal('/'))} AS rule",
    )
    verdicts = pages.selectExpr("host", "true AS is_page", "rule").unionByName(
        linked_hosts
    )

    def verdict_ratio_expr(verdict: str) -> str:
        mean_expr = f"avg(IF(rule.verdict = '{verdict}', 1D, 0D))"
        return f"coalesce({mean_expr} FILTER (WHERE is_page), {mean_expr})"

    return summarise(
        verdicts,
        ["host"],
        trust=verdict_ratio_expr(ALLOW),
        distrust=verdict_ratio_expr(BLOCK),
    )


def _longest_matching_rule_expr(rules: Sequence[UrlFilterRule], path_expr: str) -> str:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW, rule.name)
    )
    when_clauses = " ".join(
        f"WHEN endswith(concat('.', host), {_ascii_lower_expr(sql_literal(f'.{rule.host}'))}) "
        f"AND startswith({path_expr}, {sql_literal(rule.path)}) "
        f"THEN struct({sql_literal(rule.name)} AS name, '{rule.verdict}' AS verdict)"
        for rule in sorted_rules
    )
    return (
        f"CASE {when_clauses} END"
        if rules
        else "CAST(NULL AS STRUCT<name STRING, verdict STRING>)"
    )


def _ascii_lower_expr(text_expr: str) -> str:
    return f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
