"""Connected components of a graph, using randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagewheel.operators.grouping import summarise
from wagewheel.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one (`node`, `component`) row per node of the undirected edges (`a`, `b`).

    The component label is an arbitrary node of that component. Nodes with only self-loops
    are excluded.

    Each iteration merges every node into its neighbour with the lowest hash. Reseeding the
    hash each time shrinks even a long path by a constant factor, so the iteration count is
    logarithmic. All joins are between materialized tables, so Spark can split the skewed
    partitions of high-degree nodes.
    """
    remaining_edges = materialize(_normalize_edges(edges))
    mappings: list[DataFrame] = []
    while remaining_edges.count:
        mapping = materialize(
            _find_min_hash_neighbours(remaining_edges.rows, seed=len(mappings))
        ).rows
        mappings.append(mapping)
        contracted_edges = _relabel(
            _relabel(remaining_edges.rows, "a", mapping), "b", mapping
        )
        remaining_edges = materialize(_normalize_edges(contracted_edges))

    if not mappings:
        return remaining_edges.rows.selectExpr("a AS node", "b AS component")
    # Compose the mappings from the smallest graph to the largest, so each is joined only once.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    a, b = (
        f"named_struct('rank', xxhash64({seed}, {endpoint}), 'node', {endpoint})"
        for endpoint in "ab"
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({a}, {b}) AS lower_end"
    )
    return summarise(candidates, ["node"], component="min(lower_end).node")


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    lookup_df = labels.selectExpr(f"node AS {column}", "component AS _label")
    select_exprs = [
        f"coalesce(_label, {c}) AS {c}" if c == column else c for c in df.columns
    ]
    return df.join(lookup_df, column, "left").selectExpr(*select_exprs)
