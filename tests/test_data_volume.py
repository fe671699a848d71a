"""Tests for the shuffle volume of distance operators on tables too large to broadcast."""

import random
from unittest.mock import Mock

import pytest

from barriometer.operators.catchments import build_voronoi_cells
from barriometer.operators.proximity import (
    NearestIndex,
    aggregate_within_sparse,
    nearest,
)
from barriometer.operators.site_tree import SiteTree
from tests.brute_force.globe import distances
from tests.compare import assert_same_rows, collect_rows
from tests.test_proximity import QUERIES, TARGETS, table


def town(seed, count):
    rng = random.Random(seed)
    return [(rng.uniform(0, 0.1), rng.uniform(40, 40.1)) for _ in range(count)]


@pytest.fixture
def shuffled_rows(spark, set_limits, request):
    """Yield a function that counts the shuffle records written by the test's jobs so far."""
    set_limits(broadcast_bytes=0)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", request.node.name)

    def count_shuffle_records():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.name))
        stage_ids = filter(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
        return sum(
            sc._jsc.sc().statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
        )

    yield count_shuffle_records
    sc.setLocalProperty("spark.jobGroup.id", None)


def assert_neighbour_counts(spark, queries, targets, radius_m):
    weighted_df = table(spark, targets, "id").selectExpr("lon", "lat", "1L AS total")
    result_df = aggregate_within_sparse(
        table(spark, queries, "id"), weighted_df, radius_m, {"total": "sum"}
    )
    expected = [
        (n, int((distances(site, targets) <= radius_m).sum()) or None)
        for n, site in enumerate(queries)
    ]
    assert_same_rows(collect_rows(result_df.select("id", "total")), expected)


def test_sparse_sites_are_not_replicated_to_all_neighbouring_cells(
    spark, shuffled_rows
):
    sites = town(1, 1000)
    assert_neighbour_counts(spark, sites, sites, 150)
    assert len(sites) < shuffled_rows() < 6 * len(sites)


@pytest.mark.parametrize("radius_m", [0, 300, 3_000_000, 30_000_000])
def test_radius_search_visits_each_cell_once_at_poles_and_antimeridian(spark, radius_m):
    assert_neighbour_counts(spark, QUERIES, TARGETS, radius_m)


def test_nearest_neighbour_search_does_not_shuffle_candidates(spark, shuffled_rows):
    homes, schools = town(2, 4000), town(3, 100)
    result_df = nearest(
        table(spark, homes, "id"), table(spark, schools, "target_id"), ["id"], 3, 1200
    )
    expected = []
    for n, home in enumerate(homes):
        neighbours = [
            (school_id, distance)
            for distance, school_id in sorted(
                zip(distances(home, schools), range(100))
            )[:3]
            if distance <= 1200
        ]
        expected += [
            (n, rank, *neighbour)
            for rank, neighbour in enumerate(neighbours or [(None, None)], 1)
        ]
    assert_same_rows(collect_rows(result_df), expected)
    assert len(homes) < shuffled_rows() < 2 * len(homes)


def test_small_query_set_does_not_shuffle_entire_index(
    spark, set_limits, shuffled_rows
):
    centres = town(4, 1000)
    index = NearestIndex.of(table(spark, centres, "target_id"), within_m=100)
    set_limits(broadcast_bytes=1000)
    shuffled_before = shuffled_rows()
    result_df = index.search(table(spark, centres[:5], "id"), ["id"], few_queries=True)
    assert_same_rows(collect_rows(result_df), [(n, 1, n, 0.0) for n in range(5)])
    assert shuffled_rows() - shuffled_before < 50


def test_voronoi_clipping_builds_site_index_once(spark, monkeypatch):
    monkeypatch.setattr(SiteTree, "of", Mock(wraps=SiteTree.of))
    cells_df = spark.createDataFrame([(0, 0)], "cx bigint, cy bigint")
    voronoi_df = build_voronoi_cells(
        cells_df, table(spark, [(0.001, 0.003), (0.006, 0.004)], "site_id"), -7
    )
    assert_same_rows(collect_rows(voronoi_df.select("site_id")), [(0,), (1,)])
    assert SiteTree.of.call_count == 1
