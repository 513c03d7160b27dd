"""Tests comparing generic operators to brute-force results, with and without skew handling."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby
from random import Random

import pytest

from tests.support import create_df, get_executed_plan, collect_sorted_rows, settings
from wagewheel import tuning
from wagewheel.operators.components import connected_components
from wagewheel.operators.cursor import follow_chains
from wagewheel.operators.grouping import get_latest_per_key
from wagewheel.operators.narrowing import prefilter_by_keys
from wagewheel.operators.numbering import with_new_ids, with_row_numbers
from wagewheel.operators.ordered import with_window_columns
from wagewheel.operators.sampling import stratified_sample
from wagewheel.operators.skew import hot_key_condition, salted_join, with_group_totals
from wagewheel.operators.spreading import repartition_if_needed
from wagewheel.sources.scratch import materialize

# (key, position, value); key 0 holds half of the rows.
SKEWED_ROWS = [
    (0 if n % 2 else n % 97 + 1, n * 7919 % 1009, n % 5 - 1) for n in range(600)
]


@pytest.fixture(params=["small", "large"])
def either_path(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="module")
def skewed(spark):
    return materialize(
        create_df(spark, SKEWED_ROWS, key="int", position="int", value="int")
    )


def test_only_keys_exceeding_task_row_limit_are_hot(skewed, as_if_large):
    hot_df = skewed.rows.where(hot_key_condition(skewed, ["key"]))
    assert collect_sorted_rows(hot_df.select("key").distinct()) == [(0,)]
    assert hot_key_condition(skewed, ["position"]) is None


def test_salted_join_matches_unsalted_join(spark, skewed, either_path):
    names = {key: f"name {key}" for key in range(0, 200, 2)}
    lookup_df = create_df(spark, names.items(), key="int", name="string")
    joined_df = salted_join(skewed, lookup_df, ["key"], "left", spread_by="position")
    assert collect_sorted_rows(joined_df) == sorted(
        (*row, names.get(row[0])) for row in SKEWED_ROWS
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, as_if_large):
    lookup_df = create_df(spark, [(0,)], key="int")
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = salted_join(
            skewed, lookup_df, ["key"], "inner", spread_by="position"
        )
        rows_per_partition = Counter(
            collect_sorted_rows(joined_df.selectExpr("spark_partition_id()"))
        )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_group_totals(skewed, either_path):
    expected_totals = Counter()
    for key, _, value in SKEWED_ROWS:
        expected_totals[key] += value
    totals_df = with_group_totals(skewed, ["key"], total="sum(value)")
    assert collect_sorted_rows(totals_df) == sorted(
        (*row, expected_totals[row[0]]) for row in SKEWED_ROWS
    )


def test_window_columns_compute_running_sum_lag_and_lead(skewed, either_path):
    expected = []
    for _, group in groupby(sorted(SKEWED_ROWS), key=lambda row: row[0]):
        rows = list(group)
        positions = [None, *(position for _, position, _ in rows), None]
        for index, row in enumerate(rows):
            running_sum = sum(value for *_, value in rows[: index + 1])
            expected.append((*row, running_sum, positions[index], positions[index + 2]))
    windowed_df = with_window_columns(
        skewed,
        ["key"],
        ["position"],
        running={"so_far": "value"},
        previous={"before": "position"},
        following={"after": "position"},
    )
    assert collect_sorted_rows(windowed_df) == expected


def test_latest_per_key_deduplicates_before_shuffle(skewed):
    latest_df = get_latest_per_key(skewed.rows, ["key"], ["position"])
    assert "1, Partial" in get_executed_plan(latest_df)
    assert collect_sorted_rows(latest_df) == sorted(
        {row[0]: row for row in sorted(SKEWED_ROWS)}.values()
    )


def test_row_numbers_follow_sort_order_across_partitions(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        numbered_df = with_row_numbers(skewed, ["key", "position"], "number")
    assert collect_sorted_rows(numbered_df) == [
        (*row, number) for number, row in enumerate(sorted(SKEWED_ROWS))
    ]


@pytest.mark.parametrize("partitions", [1, 150])
def test_new_ids_are_unique_and_greater_than_existing_ids(spark, partitions):
    df = spark.range(600, numPartitions=partitions).selectExpr(
        "IF(id < 10, id, NULL) AS id"
    )
    ids = [id_ for (id_,) in collect_sorted_rows(with_new_ids(df, spark.range(501)))]
    assert ids[:10] == list(range(10))
    assert len(set(ids)) == 600
    assert ids[10] > 500


def test_follow_chains_handles_unreachable_links_gaps_and_large_offsets(
    spark, either_path
):
    rng, links, expected = Random(3), [], []
    for chain in range(40):
        sizes, offset = {}, 0
        for _ in range(rng.choice([0, 1, 5, 60, 900])):
            sizes[offset] = rng.choice([1, 1, 2, 3, 7, 50, 3000])
            offset += sizes[offset]
        sizes[offset] = 0
        for start in rng.choices(list(sizes), k=len(sizes)):
            sizes.setdefault(
                start + rng.choice([1, 2, 9, 2**40]), rng.choice([0, 1, 2, 8])
            )
        if chain % 3 == 0:
            del sizes[rng.choice(list(sizes))]
        links += [
            (chain, start, start + size, size == 0, -start)
            for start, size in sizes.items()
        ]

        path, cursor, finished = [], 0, False
        while cursor in sizes and not finished:
            path.append(cursor)
            finished = sizes[cursor] == 0
            cursor += sizes[cursor]
        expected += [
            (chain, start, start + sizes[start], -start, finished) for start in path
        ]

    column_types = {
        "chain": "int",
        "start": "bigint",
        "next": "bigint",
        "closes": "boolean",
    }
    reachable_df = follow_chains(
        materialize(create_df(spark, links, **column_types, label="bigint"))
    )
    assert collect_sorted_rows(reachable_df) == expected


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(5)
    edges = [(n, n + 1) for n in range(150)] + [(1000, n) for n in range(1001, 1100)]
    edges += [(rng.randint(2000, 2150), rng.randint(2151, 2300)) for _ in range(140)]
    expected_members = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = expected_members[a] | expected_members[b]
        expected_members.update(dict.fromkeys(merged, merged))

    node_labels = collect_sorted_rows(
        connected_components(create_df(spark, [*edges, (9999, 9999)], a="int", b="int"))
    )
    actual_members = defaultdict(set)
    for node, component in node_labels:
        actual_members[component].add(node)
    assert len(node_labels) == len(expected_members)
    assert all(
        nodes == expected_members[component]
        for component, nodes in actual_members.items()
    )


def test_stratified_sample_has_exact_size_regardless_of_row_order(spark):
    df = spark.range(20_001).selectExpr("id", "IF(id = 0, 9, id % 4 DIV 3) AS s")
    samples = [
        collect_sorted_rows(
            stratified_sample(materialize(input_df), ["s"], "id", one_in=50), "s", "id"
        )
        for input_df in (df, df.repartition(3))
    ]
    assert samples[0] == samples[1]
    assert Counter(stratum for stratum, _ in samples[0]) == {0: 300, 1: 100, 9: 1}


def test_strata_are_sampled_independently(spark):
    def collect_july_sample(row_count: int) -> list[tuple]:
        population = materialize(
            spark.range(row_count).selectExpr("id", "id < 900 AS is_july")
        )
        return collect_sorted_rows(
            stratified_sample(population, ["is_july"], "id", one_in=50).where("is_july")
        )

    assert (
        collect_july_sample(900)
        == collect_july_sample(1999)
        == collect_july_sample(2000)
        == collect_july_sample(9000)
    )


def test_prefilter_applies_only_within_broadcast_limit(spark, skewed, as_if_large):
    batch = materialize(create_df(spark, [(1,), (2,), (500,)], key="int"))
    filtered_df = prefilter_by_keys(skewed.rows, batch, ["key"])
    assert collect_sorted_rows(filtered_df) == sorted(
        row for row in SKEWED_ROWS if row[0] in (1, 2)
    )
    with settings(spark, {tuning.BROADCAST_KEYS.setting: 2}):
        assert prefilter_by_keys(skewed.rows, batch, ["key"]) is skewed.rows


def test_only_tables_with_few_large_files_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism

    def is_repartitioned(row_count: int, file_count: int) -> bool:
        text_df = spark.range(row_count, numPartitions=file_count).selectExpr(
            "id", "md5(string(id)) AS text"
        )
        materialized_df = materialize(text_df).rows
        return repartition_if_needed(materialized_df, "id") is not materialized_df

    assert is_repartitioned(100_000, file_count=1) == (parallelism > 2)
    assert not is_repartitioned(100_000, file_count=parallelism)
    assert not is_repartitioned(100, file_count=1)
