"""Traverse chains of offset-cursor links, parallelizing within each chain."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wagewheel.operators.columns import with_column_evaluated_once
from wagewheel.operators.grouping import summarise
from wagewheel.sources.scratch import Materialized, materialize
from wagewheel.tuning import MAX_TRAVERSAL_LINKS

# The block size grows by this factor at each recursion level.
_BLOCK_GROWTH = 256
_MAX_OFFSET = 2**63 - 1

_SORTED_LINKS = "sort_array(collect_list(struct(start, next, closes, label)))"
_DOUBLINGS = "sequence(CAST(log2(size(links)) AS int), 0, -1)"


def _binary_search_expr(offset_expr: str) -> str:
    """Return SQL that binary-searches the sorted `links` for an offset's index (NULL if absent)."""
    probe_expr = "low + shiftleft(1, bit)"
    return f"""aggregate({_DOUBLINGS}, 0,
        (low, bit) -> IF(get(links, {probe_expr}).start <= {offset_expr}, {probe_expr}, low),
        low -> IF(links[low].start = {offset_expr}, low, NULL))"""


_SUCCESSORS = f"""transform(links, (link, i) -> CASE
    WHEN get(links, i + 1).start = link.next THEN i + 1
    WHEN NOT link.closes THEN {_binary_search_expr("link.next")} END)"""
# The links reachable from offset `entry`, found by pointer jumping. Each pass doubles the known
# path and the jump length, so the cost does not depend on how many links are unreachable.
_VISITED = f"""aggregate(
    {_DOUBLINGS},
    named_struct('path', array({_binary_search_expr("entry")}), 'jumps', {_SUCCESSORS}),
    (walk, bit) -> named_struct(
        'path', concat(walk.path, transform(walk.path, i -> get(walk.jumps, i))),
        'jumps', transform(walk.jumps, i -> get(walk.jumps, i))),
    walk -> transform(filter(walk.path, i -> i IS NOT NULL), i -> links[i]))"""


def follow_chains(links: Materialized) -> DataFrame:
    """Return the links visited by a cursor starting at offset 0 of each chain.

    `links` has one row per `chain` and non-negative `start`, with the target offset `next`,
    a `label`, and `closes`: whether the link terminates the chain. `next` equals `start` for
    a terminal link and is greater otherwise. The result has `chain`, `start`, `next`,
    `label` and `finished`: whether the cursor reached a terminal link.

    Short chains are traversed directly. Longer ones are partitioned into blocks by offset.
    Each block is reduced to links from its entry points to its exits, this much shorter chain
    is traversed recursively, and each visited block is then traversed from the entry point
    used. No task ever holds more than one block.
    """
    return _traverse_chains(links, MAX_TRAVERSAL_LINKS.get(links.rows.sparkSession))


def _traverse_chains(links: Materialized, block_size: int) -> DataFrame:
    if _are_chains_within_limit(links):
        chains = summarise(links.rows, ["chain"], links=_SORTED_LINKS)
        paths = with_column_evaluated_once(
            chains.selectExpr("*", "0L AS entry"), "visited", _VISITED
        )
        paths = paths.selectExpr("*", "try_element_at(visited, -1).closes AS finished")
    else:
        links_with_block = links.rows.selectExpr(
            "*", f"start DIV {block_size} AS block"
        )
        blocks = summarise(links_with_block, ["chain", "block"], links=_SORTED_LINKS)
        block_links = materialize(
            _build_block_links(links_with_block, blocks, block_size)
        )
        visited_block_links = _traverse_chains(
            block_links, min(block_size * _BLOCK_GROWTH, _MAX_OFFSET)
        )
        entry_points = summarise(
            visited_block_links.withColumnRenamed("label", "block"),
            ["chain", "block"],
            entry="min(start)",
            finished="any(finished)",
        )
        paths = with_column_evaluated_once(
            blocks.join(entry_points, ["chain", "block"]), "visited", _VISITED
        )
    return paths.selectExpr("chain", "inline(visited)", "finished").drop("closes")


def _are_chains_within_limit(links: Materialized) -> bool:
    limit = MAX_TRAVERSAL_LINKS.get(links.rows.sparkSession)
    if links.count <= limit:
        return True
    return (
        summarise(links.rows, ["chain"], size="count(*)")
        .where(f"size > {limit}")
        .isEmpty()
    )


def _build_block_links(
    links_with_block: DataFrame, blocks: DataFrame, block_size: int
) -> DataFrame:
    """Build one entry-to-exit link, labelled with its block, per possible block entry offset."""
    cross_block_entries = links_with_block.where(
        f"next DIV {block_size} > block"
    ).selectExpr("chain", "next AS entry")
    chain_starts = links_with_block.where("start = 0").selectExpr(
        "chain", "start AS entry"
    )
    entry_points = (
        cross_block_entries.union(chain_starts)
        .distinct()
        .selectExpr("*", f"entry DIV {block_size} AS block")
    )
    paths = with_column_evaluated_once(
        entry_points.join(blocks, ["chain", "block"]),
        "last_link",
        f"try_element_at({_VISITED}, -1)",
    )
    return paths.where("last_link IS NOT NULL").selectExpr(
        "chain",
        "entry AS start",
        "last_link.next",
        "last_link.closes",
        "block AS label",
    )
