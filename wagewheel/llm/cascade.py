"""Heuristic quality filters, ordered to reject the most documents at the lowest cost."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from time import perf_counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewheel.functions.literals import sql_literal
from wagewheel.llm.documents import DOC_ID, TEXT, row_as_struct
from wagewheel.llm.text_statistics import BASE_STATISTICS, STATISTICS, bind_text_splits
from wagewheel.operators.columns import with_column_evaluated_once
from wagewheel.operators.grouping import summarise
from wagewheel.sources.scratch import materialize

_log = logging.getLogger(__name__)
_TIMING_RUNS = 2
_MIN_SECONDS = 1e-3


@dataclass(frozen=True)
class Rule:
    """A quality rule. `rejects` is a SQL predicate on `text` and `{name}` text statistics."""

    name: str
    rejects: str

    def condition(self, precomputed: Sequence[str] = ()) -> str:
        """Build the predicate, reading `precomputed` statistics from columns. Null is false."""
        statistics = STATISTICS | {name: name for name in precomputed}
        bigint_exprs = {
            name: f"CAST({bind_text_splits(sql)} AS BIGINT)"
            for name, sql in statistics.items()
        }
        return f"coalesce({self.rejects.format_map(bigint_exprs)}, false)"


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's runtime on the sample and its rejection rate among rows that pass earlier rules."""

    rule: Rule
    seconds: float
    selectivity: float


BASE_RULES = (
    Rule("too_short", "{n_words} < 50"),
    Rule("repeated_phrases", "100 * {n_repeat_words} > 50 * {n_words}"),
)
STANDARD_RULES = (
    *BASE_RULES,
    Rule("symbols", "100 * {n_symbols} > 10 * {n_words}"),
    Rule("repeated_lines", "100 * {n_dup_lines} > 50 * {n_lines}"),
    Rule("odd_word_length", "try_divide({word_chars}, {n_words}) NOT BETWEEN 2 AND 20"),
    Rule("shouting", "100 * {n_capitals} > 40 * {word_chars}"),
    Rule("digits", "100 * {n_digits} > 40 * {word_chars}"),
)


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule] = STANDARD_RULES, *, sample_rows: int = 1000
) -> DataFrame:
    """Return `doc_id`, the base statistics and `rejected_by` (the rejecting rule, if any).

    If several rules match, the first in the cascade is reported, which can vary between runs.
    Whether a document is rejected does not depend on the rule order or the sample. Null text
    is treated as empty. Every row is evaluated, including duplicates and rows with a null ID.
    """
    stat_names = list(BASE_STATISTICS)
    texts = docs.selectExpr(f"{DOC_ID} AS doc_id", f"{TEXT} AS text")
    cascade = order_rules(texts, rules, sample_rows, stat_names)
    rejection_expr = _first_rejection_expr(cascade, stat_names)
    stats_df = _with_statistics(texts, stat_names)
    return stats_df.selectExpr(
        "doc_id", *stat_names, f"{rejection_expr} AS rejected_by"
    )


def drop_rejected(
    docs: DataFrame, rules: Sequence[Rule] = STANDARD_RULES, *, sample_rows: int = 1000
) -> DataFrame:
    """Return the documents that pass every rule, preserving all columns.

    Once a rule has rejected a document, the statistics of later rules are not computed.
    """
    texts = docs.select(row_as_struct(docs).alias("row"), F.expr(f"{TEXT} AS text"))
    rejection_expr = _first_rejection_expr(order_rules(texts, rules, sample_rows))
    return texts.where(f"{rejection_expr} IS NULL").select("row.*")


def order_rules(
    texts: DataFrame,
    rules: Sequence[Rule],
    sample_rows: int,
    precomputed: Sequence[str] = (),
) -> list[RuleEstimate]:
    """Profile the rules on about `sample_rows` texts and order them by rejections per second.

    Each rule is scored only on rows that pass the earlier rules, so redundant rules are
    ordered last. The `precomputed` statistics are assumed to have no cost.
    """
    fraction = min(1.0, sample_rows / max(texts.count(), 1))
    sampled_df = texts.select("text").sample(fraction, seed=0)
    # Write the sample to a single file so that each timing measures a single task.
    sample = materialize(_with_statistics(sampled_df, precomputed).repartition(1))
    conditions = [rule.condition(precomputed) for rule in rules]
    outcomes = sample.rows.selectExpr(f"array({', '.join(conditions)}) AS rejected")
    passing = summarise(outcomes, ["rejected"], texts="count(*)").collect()
    baseline = _time_condition(sample.rows, "false")
    seconds = [
        max(_time_condition(sample.rows, c) - baseline, _MIN_SECONDS)
        for c in conditions
    ]
    sample.release()

    cascade, remaining = [], list(range(len(rules)))
    while remaining:
        rejections = {
            i: sum(row.texts for row in passing if row.rejected[i]) for i in remaining
        }
        best = max(remaining, key=lambda i: (rejections[i] / seconds[i], -seconds[i]))
        selectivity = rejections[best] / max(sum(row.texts for row in passing), 1)
        cascade.append(RuleEstimate(rules[best], seconds[best], selectivity))
        passing = [row for row in passing if not row.rejected[best]]
        remaining.remove(best)
    _log.info(
        "rules in order: %s", ", ".join(estimate.rule.name for estimate in cascade)
    )
    return cascade


def _with_statistics(texts: DataFrame, names: Sequence[str]) -> DataFrame:
    if not names:
        return texts
    fields = ", ".join(
        f"CAST({STATISTICS[name]} AS BIGINT) AS {name}" for name in names
    )
    stats_df = with_column_evaluated_once(
        texts, "counts", bind_text_splits(f"struct({fields})")
    )
    return stats_df.select(*texts.columns, "counts.*")


def _first_rejection_expr(
    cascade: Sequence[RuleEstimate], precomputed: Sequence[str] = ()
) -> str:
    """Build a short-circuiting CASE expression that returns the first matching rule's name."""
    rules = [estimate.rule for estimate in cascade]
    branches = " ".join(
        f"WHEN {r.condition(precomputed)} THEN {sql_literal(r.name)}" for r in rules
    )
    return f"CASE {branches} END" if rules else "CAST(NULL AS STRING)"


def _time_condition(sample: DataFrame, condition: str) -> float:
    """Return the fastest of several timings, since the first includes compiling the condition."""
    timings = []
    for _ in range(_TIMING_RUNS):
        start_time = perf_counter()
        sample.selectExpr("text", condition).write.format("noop").mode("append").save()
        timings.append(perf_counter() - start_time)
    return min(timings)
