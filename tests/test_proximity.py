"""Test cell- and box-based distance operators near the poles, across the antimeridian and in dense clusters."""

import math
import random

import numpy as np
import pytest

from barriometer.operators.clustering import density_clusters
from barriometer.operators.covering import greedy_cover
from barriometer.operators.proximity import RadiusIndex, nearest
from tests.brute_force.base import group_by
from tests.brute_force.distances import dbscan
from tests.brute_force.globe import distances
from tests.compare import assert_same_rows, collect_rows


def generate_random_points(seed, count):
    rng = random.Random(seed)

    def sample_point():
        offset = rng.gauss(0, 0.004)
        lon = rng.uniform(-180, 180)
        return rng.choice(
            [
                (lon, rng.uniform(-90, 90)),
                (lon, math.copysign(90 - abs(offset), offset)),
                (math.copysign(180 - abs(offset), offset), rng.gauss(60, 0.003)),
                (offset, rng.gauss(0, 0.004)),
                (2 + offset / 5, rng.gauss(41, 0.001)),
                (2.0, 41.0),
            ]
        )

    return [sample_point() for _ in range(count)]


QUERIES = generate_random_points(1, 400)
TARGETS = generate_random_points(2, 900)


def table(spark, sites, id_column):
    return spark.createDataFrame(
        [(n, *site) for n, site in enumerate(sites)],
        f"{id_column} bigint, lon double, lat double",
    )


@pytest.fixture(params=["by cells", "by boxes"])
def either_route(request, set_limits):
    if request.param == "by boxes":
        set_limits(sites_per_cell=8)


@pytest.mark.parametrize(
    ("k", "within_m", "sites_per_cell"), [(1, math.inf, 2048), (3, 400_000, 8)]
)
def test_nearest_matches_brute_force(spark, set_limits, k, within_m, sites_per_cell):
    set_limits(sites_per_cell=sites_per_cell)
    actual_df = nearest(
        table(spark, [*QUERIES, (None, None)], "id"),
        table(spark, TARGETS, "target_id"),
        ["id"],
        k,
        within_m,
    )
    expected = [(len(QUERIES), 1, None, None)]
    for query_id, site in enumerate(QUERIES):
        top_k = [
            (target_id, distance)
            for distance, target_id in sorted(
                zip(distances(site, TARGETS), range(900))
            )[:k]
            if distance <= within_m
        ]
        expected += [
            (query_id, rank, *match)
            for rank, match in enumerate(top_k or [(None, None)], 1)
        ]
    assert_same_rows(collect_rows(actual_df), expected)


def test_radius_index_matches_brute_force(spark, either_route):
    targets_df = table(spark, TARGETS, "least").selectExpr("*", "1L AS total")
    index = RadiusIndex.of(targets_df, 300, {"total": "sum", "least": "min"})
    queries_df = table(spark, QUERIES, "id")
    matches_by_query = [
        np.flatnonzero(distances(site, TARGETS) <= 300).tolist() for site in QUERIES
    ]
    expected = [
        (n, len(matches) or None, min(matches, default=None))
        for n, matches in enumerate(matches_by_query)
    ]
    assert_same_rows(
        collect_rows(index.aggregate(queries_df).drop("lon", "lat")), expected
    )
    assert_same_rows(
        collect_rows(index.out_of_reach(queries_df).select("id")),
        [(n,) for n, matches in enumerate(matches_by_query) if not matches],
    )


def test_density_clusters_match_dbscan(spark, either_route):
    """Include three dense lines spaced just under and over the radius, so bounding boxes alone are inconclusive."""
    line_sites = [
        (10 + step * 4e-6 + offset, step * 4e-6)
        for offset in (0, 0.001905, 0.003815)
        for step in range(120)
    ]
    sites = TARGETS + line_sites
    actual_df = density_clusters(table(spark, sites, "id"), 150, 6).select(
        "id", "role", "cluster"
    )
    assert_same_rows(
        collect_rows(actual_df),
        dbscan(group_by(range(len(sites)), sites.__getitem__), 150, 6),
    )


def test_greedy_cover_matches_brute_force_with_small_shortlist(spark):
    demand_df = (
        table(spark, TARGETS, "id")
        .groupBy("lon", "lat")
        .count()
        .withColumnRenamed("count", "weight")
    )
    coverage = [
        set(np.flatnonzero(distances(site, TARGETS) <= 500)) for site in QUERIES
    ]
    uncovered, expected = set(range(len(TARGETS))), []
    for step in range(1, 4):
        best_id = max(range(len(QUERIES)), key=lambda n: len(coverage[n] & uncovered))
        expected.append(
            (
                step,
                best_id,
                len(coverage[best_id] & uncovered),
                len(uncovered - coverage[best_id]),
            )
        )
        uncovered -= coverage[best_id]
    assert_same_rows(
        collect_rows(
            greedy_cover(demand_df, table(spark, QUERIES, "id"), 500, 3, shortlist=3)
        ),
        expected,
    )
