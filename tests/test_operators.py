"""Window and graph operators match brute-force results, and joins handle skewed keys."""

import random
from dataclasses import replace
from itertools import accumulate

import pytest

from tidegate.operators.components import connected_components
from tidegate.operators.joins import join_summary
from tidegate.operators.ordered import (
    Ordering,
    with_previous_row,
    with_rank,
    with_running_aggregates,
)
from tidegate.operators.trees import Forest
from tidegate.session import forced_settings

SMALL_BLOCK_ORDERING = Ordering(["key"], ["place"], "place div 7")


@pytest.fixture(scope="module")
def series():
    rng = random.Random(1)
    return {
        key: {
            position: rng.randrange(-9, 9)
            for position in sorted(rng.sample(range(-50, 90), size))
        }
        for key, size in (("hot", 120), ("cold", 9), ("single", 1), (None, 20))
    }


def create_series_df(spark, series):
    rows = [(key, *point) for key, points in series.items() for point in points.items()]
    return spark.createDataFrame(rows, "key string, place bigint, value bigint")


@pytest.mark.parametrize("levels", [1, 2])
def test_running_totals_accumulate_across_blocks(spark, series, levels, monkeypatch):
    monkeypatch.setattr("tidegate.operators.ordered.BLOCK_SIZE", 3)
    ordering = replace(SMALL_BLOCK_ORDERING, levels=levels)
    totals_df = with_running_aggregates(
        create_series_df(spark, series), ordering, before=("sum", "value")
    )
    assert {(row.key, row.place): row.before for row in totals_df.collect()} == {
        (key, position): total
        for key, points in series.items()
        for position, total in zip(points, [None, *accumulate(points.values())])
    }


def test_reversed_ordering_returns_next_row(spark, series):
    rows = with_previous_row(
        create_series_df(spark, series), SMALL_BLOCK_ORDERING.reversed(), "next"
    ).collect()
    assert {(row.key, row.place): row.next and row.next.place for row in rows} == {
        (key, position): next_position
        for key, points in series.items()
        for position, next_position in zip(points, [*list(points)[1:], None])
    }


def test_ranks_are_global_across_partitions(spark):
    with forced_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_rows = with_rank(spark.range(500), "-id", "rank_no").collect()
    assert {row.id: row.rank_no for row in ranked_rows} == {
        n: 500 - n for n in range(500)
    }


def test_connected_components_match_naive_union_find(spark):
    rng = random.Random(2)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(110)]
    edges += [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1900, 1990)),
        (5, 5),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    rows = connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    assert dict(rows) == {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def test_forest_resolves_roots_and_ancestors_at_any_depth(spark):
    rng = random.Random(3)
    parents = {0: None, 700: None, 701: 700}
    parents |= {n: max(n - rng.choice([1] * 9 + [4]), 0) for n in range(1, 700)}

    def get_path_to_root(node):
        return [] if node is None else [node, *get_path_to_root(parents[node])]

    forest = Forest(
        spark.createDataFrame(parents.items(), "node bigint, parent bigint")
    )
    assert sorted(forest.roots().collect()) == [
        (node, get_path_to_root(node)[-1], len(get_path_to_root(node)) - 1)
        for node in sorted(parents)
    ]
    lineage_df = forest.with_ancestors(
        spark.createDataFrame([(699,), (701,)], "node bigint")
    )
    assert sorted(row.node for row in lineage_df.collect()) == sorted(
        get_path_to_root(699) + get_path_to_root(701)
    )


def test_join_summary_splits_skewed_partition(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    with forced_settings(spark, skew_join_conf):
        joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
