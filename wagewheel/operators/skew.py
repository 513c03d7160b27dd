"""Joins and group aggregates for skewed keys.

Adaptive query execution splits a skewed join of two tables automatically. It cannot split
a window or a join with an aggregate on the same key, so this module handles those cases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewheel.operators.grouping import summarise
from wagewheel.sources.scratch import Materialized
from wagewheel.tuning import HOT_KEY_ROWS, get_parallelism

# Enough sampled rows to estimate a key's row count to within about 10%.
_SAMPLED_ROWS_AT_LIMIT = 100
_MIN_SALTS = 64


def hot_key_condition(source: Materialized, keys: Sequence[str]) -> str | None:
    """Return a SQL predicate matching rows with hot keys, or None if there are none.

    A key is hot if its row count exceeds both HOT_KEY_ROWS and half an average partition.
    That allows at most two hot keys per partition at any data size, which bounds what is
    collected here and broadcast later. Sampling only selects a strategy; it drops no rows.
    """
    spark = source.rows.sparkSession
    if source.count <= HOT_KEY_ROWS.get(spark):
        return None
    max_hot_keys = 2 * get_parallelism(spark)
    threshold = max(HOT_KEY_ROWS.get(spark), source.count / max_hot_keys)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / threshold)
    key_hash = f"xxhash64({', '.join(keys)})"
    sample = source.rows.selectExpr(f"{key_hash} AS key_hash").sample(fraction, seed=0)
    key_counts = summarise(sample, ["key_hash"], size="count(*)").where(
        f"size > {threshold * fraction}"
    )
    hot_keys = key_counts.orderBy(F.desc("size")).limit(max_hot_keys).collect()
    if not hot_keys:
        return None
    return f"({key_hash} IN ({', '.join(f'{row.key_hash}L' for row in hot_keys)}))"


def salted_join(
    facts: Materialized,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: str,
) -> DataFrame:
    """Inner or left join with a lookup that has one row per key, salting any hot keys.

    Fact rows with a hot key are salted by a hash of the `spread_by` column. Only the lookup
    rows of hot keys are replicated for each salt value.
    """
    is_hot = hot_key_condition(facts, keys)
    if is_hot is None:
        return facts.rows.join(lookup_df, list(keys), how)
    num_salts = max(_MIN_SALTS, get_parallelism(lookup_df.sparkSession))
    salt_expr = f"IF({is_hot}, pmod(hash({spread_by}), {num_salts}), 0)"
    all_salts_expr = f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0)))"
    salted_facts = facts.rows.selectExpr("*", f"{salt_expr} AS _salt")
    replicated_lookup = lookup_df.selectExpr("*", f"{all_salts_expr} AS _salt")
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def with_group_totals(
    source: Materialized, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add SQL aggregates over each row's whole group. The keys must not be null.

    Non-skewed groups use a window. Rows with hot keys are not shuffled: their totals are
    aggregated in parallel and joined back by broadcast, one row per hot key.
    """
    window_exprs = [
        f"{sql} OVER (PARTITION BY {', '.join(keys)}) AS {name}"
        for name, sql in aggregates.items()
    ]
    is_hot = hot_key_condition(source, keys)
    if is_hot is None:
        return source.rows.selectExpr("*", *window_exprs)
    non_skewed_df = source.rows.where(f"NOT {is_hot}").selectExpr("*", *window_exprs)
    skewed_df = source.rows.where(is_hot)
    return non_skewed_df.unionByName(
        skewed_df.join(
            F.broadcast(summarise(skewed_df, keys, **aggregates)), list(keys)
        )
    )
