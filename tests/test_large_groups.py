"""Tests for join, ranking and graph execution strategies on large tables and skewed groups."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from barriometer.operators.graph import connected_components, find_nearest_source
from barriometer.operators.joins import Lookup, lookup_join, outer_join_all
from barriometer.operators.ranking import top_n_per_group, with_running_totals
from barriometer.plans.access import nearest_health_centre
from barriometer.plans.assignment import assign_facilities
from barriometer.plans.clusters import housing_clusters
from barriometer.plans.districts import district_overlaps
from tests.brute_force.base import group_by
from tests.brute_force.indicators import find_connected_components
from tests.compare import assert_same_rows, get_query_plan, collect_rows


@pytest.fixture
def unmerged_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which half of the rows are identical."""
    return spark.range(0, 3000, 1, 16).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 50, 7)) AS key", "id * (id % 2) AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, set_limits, facts, how):
    lookup_df = spark.range(60).selectExpr("id % 30 AS key", "id AS other")
    set_limits(broadcast_bytes=100, rows_per_task=200)
    joined_df = lookup_join(facts, lookup_df, ["key"], how)
    assert "SortMergeJoin" in get_query_plan(joined_df)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(facts.join(lookup_df, "key", how))
    )


def test_hot_key_is_distributed_across_partitions(
    spark, set_limits, facts, unmerged_partitions
):
    set_limits(broadcast_bytes=0, rows_per_task=100)
    joined_df = lookup_join(facts, spark.range(50).toDF("key"), ["key"])
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1000
    )


def test_lookup_size_estimate_includes_strings_and_arrays(spark):
    wide_df = spark.range(10).selectExpr(
        "repeat('x', 1000) AS a",
        "array(struct(repeat('y', 500))) AS b",
        "sequence(1L, 100L) AS c",
    )
    assert 23_000 <= Lookup.of(wide_df).bytes <= 25_000


def test_outer_join_preserves_or_fills_nulls(spark):
    dfs = [
        spark.createDataFrame([(key, 1)], f"key string, {name} int")
        for key, name in ("xa", "yb", "xc")
    ]
    assert_same_rows(
        collect_rows(outer_join_all(dfs, ["key"])),
        [("x", 1, None, 1), ("y", None, 1, None)],
    )
    assert_same_rows(
        collect_rows(outer_join_all(dfs, ["key"], fill=0)),
        [("x", 1, 0, 1), ("y", 0, 1, 0)],
    )


def test_running_totals_continue_across_range_partitions(spark, unmerged_partitions):
    rows = [
        ("hot" if n % 3 else None if n % 2 else str(n % 40), n) for n in range(2000)
    ]
    input_df = spark.createDataFrame(rows, "key string, n int")
    result_df = with_running_totals(
        input_df, ["n"], ["key"], {"total": "n"}, following={"next": "n"}
    )
    expected = []
    for key, group in group_by(rows, lambda row: row[0]).items():
        numbers = [n for _, n in group]
        expected += [
            (key, *values)
            for values in zip(numbers, accumulate(numbers), [*numbers[1:], None])
        ]
    assert_same_rows(collect_rows(result_df), expected)
    assert "SinglePartition" not in get_query_plan(
        with_running_totals(input_df, ["n"], [], {"total": "n"})
    )


def test_top_n_applies_partial_limit_before_shuffle(facts):
    assert "Partial" in get_query_plan(top_n_per_group(facts, "value DESC", ["key"], 2))


def test_connected_components_by_contraction(spark, set_limits):
    rng = random.Random(2)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(500, n) for n in range(400, 600)]
        + [(7, 7), (900, 900)]
    )
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1300, 1400)) for _ in range(150)
    ]
    adjacency = group_by(
        [*edges, *(edge[::-1] for edge in edges)], lambda edge: edge[0]
    )
    components = find_connected_components(
        adjacency, lambda node: [neighbour for _, neighbour in adjacency[node]]
    )
    set_limits(rows_per_task=60)
    result_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert_same_rows(
        collect_rows(result_df),
        [
            (node, min(component))
            for component in components
            if len(component) > 1
            for node in component
        ],
    )


def test_nearest_source_search_reaches_end_of_long_chain(spark):
    edges_df = spark.createDataFrame(
        [(n, n + 1) for n in range(21)] + [(50, 51)], "a int, b int"
    )
    result_df = find_nearest_source(
        edges_df, spark.createDataFrame([(4,), (0,), (99,)], "node int")
    )
    assert_same_rows(
        collect_rows(result_df),
        [(n, *min((n, 0), (abs(n - 4), 4))) for n in range(22)] + [(99, 0, 99)],
    )
