"""Propagate trust and distrust scores over the host link graph using personalised PageRank.

Trust propagates along links, since good hosts rarely link to bad ones. Distrust propagates in
reverse, since a host that links to a bad host is likely to be bad too.

See Gyöngyi, Garcia-Molina and Pedersen, "Combating web spam with TrustRank" (2004), and
Krishnan and Raj, "Web spam detection with Anti-Trust Rank" (2006).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagewheel.operators.grouping import summarise
from wagewheel.operators.skew import salted_join, with_group_totals
from wagewheel.sources.scratch import materialize, scratch_scope

_NODE_KEY = ["is_trust", "host"]


def propagate_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute `trust` and `distrust` scores for every `host` reachable from the seeds.

    `links` has `source` and `target` host columns; duplicates, nulls and self-loops are ignored.
    `seeds` has `host` and its initial `trust` and `distrust`; duplicate hosts are summed.

    Each score satisfies score = seed + damping * sum(neighbour score / neighbour degree). This
    is personalised PageRank, scaled so that thresholds do not depend on the number of seeds.
    Iteration stops once no score increases by more than `tolerance`.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be from 0 to under 1, and tolerance positive")
    with scratch_scope(links.sparkSession):
        distinct_links = (
            links.where("source <> target").select("source", "target").distinct()
        )
        bidirectional_links = distinct_links.selectExpr(
            "stack(2, true, source, target, false, target, source) AS (is_trust, host, receiver)"
        )
        edges = materialize(
            with_group_totals(
                materialize(bidirectional_links), _NODE_KEY, degree="count(*)"
            )
        )
        seed_scores = seeds.selectExpr(
            "host",
            "stack(2, true, CAST(trust AS DOUBLE), false, CAST(distrust AS DOUBLE)) "
            "AS (is_trust, gain)",
        ).where("host IS NOT NULL AND gain > 0")
        contributions, scores = seed_scores.selectExpr("*", "gain AS score"), None
        while True:
            totals = summarise(
                contributions, _NODE_KEY, gain="sum(gain)", score="sum(score)"
            )
            previous_scores, scores = scores, materialize(
                totals, most_gained="coalesce(max(gain), 0D)"
            )
            if previous_scores is not None:
                previous_scores.release()
            if not edges.count or scores.metrics["most_gained"] <= tolerance:
                break
            deltas = scores.rows.where("gain > 0").drop("score")
            messages = salted_join(
                edges, deltas, _NODE_KEY, "inner", spread_by="receiver"
            ).selectExpr(
                "is_trust", "receiver AS host", f"{damping}D * gain / degree AS gain"
            )
            current_scores = scores.rows.selectExpr(*_NODE_KEY, "0D AS gain", "score")
            contributions = current_scores.unionByName(
                messages.selectExpr("*", "gain AS score")
            )
        host_scores = summarise(
            scores.rows,
            ["host"],
            trust="sum(IF(is_trust, score, 0D))",
            distrust="sum(IF(is_trust, 0D, score))",
        )
        return materialize(host_scores, lasting=True).rows
