"""Test polygon operators on random shapes snapped to a coarse grid, where most intersections are degenerate."""

import math
import random
import re
from itertools import product

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from barriometer.functions.crs import alias_with_crs
from barriometer.operators import overlay
from barriometer.operators.containment import INSIDE, ON_BORDER, ZoneIndex, spatial_join
from barriometer.operators.dissolve import (
    dissolve,
    measure_outlines,
    merged_geometry,
    outline_edges,
)
from barriometer.operators.geometry import encode_geometry
from barriometer.operators.overlay import (
    compute_intersection_areas,
    find_intersecting_zones,
)
from barriometer.operators.shapes import Shapes
from tests.brute_force import globe, plane
from tests.builders import box, point, polygon
from tests.compare import assert_same_rows, get_query_plan, collect_rows

SCENE_SIZE = 6
NUM_SCENES = 60


def random_polygon(rng):
    (west, east), (south, north) = (
        sorted(rng.sample(range(SCENE_SIZE + 1), 2)) for _ in "xy"
    )
    if rng.random() < 0.5:
        can_fit_hole = east - west > 2 and north - south > 2
        hole = [
            (west + rng.randint(0, 1), south + 1),
            (east - 1, south + 1),
            (east - 1, north - 1),
        ]
        return [
            box(west, south, east, north)[:: rng.choice([1, -1])],
            *[hole] * can_fit_hole,
        ]
    vertices = rng.sample(list(product(range(SCENE_SIZE + 1), repeat=2)), 3)
    return (
        [vertices]
        if plane.orientation(*vertices[0], *vertices[1], *vertices[2])
        else random_polygon(rng)
    )


def to_world_coordinates(scene, x, y):
    """Offset each scene along the x-axis, scaling some up or down so they fall on different grid levels."""
    scale = {0: 256.0, 1: 1 / 256}.get(scene % 10, 1.0)
    return (x - 3) * scale + 2001 * (scene - 5), (y - 3) * scale


@pytest.fixture(scope="module")
def zones():
    """Generate two zones per scene, each made of a few random polygons."""
    rng = random.Random(11)
    return {
        (scene, zone): [
            polygon(
                *(
                    [to_world_coordinates(scene, *vertex) for vertex in ring]
                    for ring in random_polygon(rng)
                )
            )
            for _ in range(rng.randint(1, 2 + 5 * zone))
        ]
        for scene, zone in product(range(NUM_SCENES), (0, 1))
    }


@pytest.fixture(scope="module")
def exact(zones):
    return {
        key: [plane.parse_polygons(wkb)[0] for wkb in wkbs]
        for key, wkbs in zones.items()
    }


@pytest.fixture(scope="module")
def shapes(spark, zones):
    rows = [(*key, wkb) for key, wkbs in zones.items() for wkb in wkbs]
    zone_shapes = Shapes.of(
        spark.createDataFrame(rows, "scene int, zone int, geometry binary"),
        ["scene", "zone"],
    )
    assert len(zone_shapes.levels) >= 3
    return zone_shapes


def test_union_returns_valid_multipolygon_and_is_idempotent(shapes, exact):
    first_pass_df = merged_geometry(shapes).checkpoint()
    for merged_df in (
        first_pass_df,
        merged_geometry(Shapes.of(first_pass_df, shapes.keys)),
    ):
        actual = []
        for scene, zone, wkb in collect_rows(encode_geometry(merged_df)):
            shape = plane.parse_polygons(wkb)
            rings = [ring for part in shape for ring in part]
            assert all(len(set(ring)) == len(ring) - 1 for ring in rings)
            assert all(
                plane.area(plane.decompose_into_slabs([part]))
                == pytest.approx(plane.planar_area([part]))
                for part in shape
            )
            perimeter = sum(
                math.dist(segment[:2], segment[2:])
                for segment in plane.extract_segments(shape)
            )
            actual.append(
                (
                    scene,
                    zone,
                    len(shape),
                    len(rings) - len(shape),
                    plane.planar_area(shape),
                    perimeter,
                )
            )
        assert_same_rows(
            actual, [(*key, *plane.measures(shape)) for key, shape in exact.items()]
        )


def test_heavily_overlapping_polygons_are_merged_incrementally(spark):
    rng = random.Random(4)

    def add_jitter(coords):
        return [
            (x + rng.randrange(64) / 64, y + rng.randrange(64) / 64) for x, y in coords
        ]

    boxes_with_holes = [
        [
            box(*a, *b)
            for a, b in (add_jitter([(1, 1), (9, 9)]), add_jitter([(3, 3), (6, 6)]))
        ]
        for _ in range(90)
    ]
    wkbs = [polygon(*rings) for rings in boxes_with_holes] + [
        polygon([(0, 0), (30, 1), (5, 2)])
    ]
    shapes = Shapes.of(
        spark.createDataFrame(
            [(1, wkb) for wkb in wkbs * 3], "id int, geometry binary"
        ),
        ["id"],
    )
    (merged,) = (
        plane.parse_polygons(row.geometry)
        for row in encode_geometry(merged_geometry(shapes)).collect()
    )
    expected = plane.measures([plane.parse_polygons(wkb)[0] for wkb in wkbs])
    assert (
        len(merged),
        len(merged[0]) - 1,
        plane.planar_area(merged),
    ) == pytest.approx(expected[:3])


def test_outline_area_matches_brute_force(shapes, exact):
    areas_df = measure_outlines(outline_edges(shapes), shapes.keys).drop("x", "y")
    assert_same_rows(
        collect_rows(areas_df),
        [
            (*key, plane.area(plane.decompose_into_slabs(shape)))
            for key, shape in exact.items()
        ],
    )


def test_relate_distinguishes_boundary_points_from_points_on_internal_edges(
    spark, shapes, exact
):
    query_points = [
        (scene, *to_world_coordinates(scene, x / 2, y))
        for scene in range(NUM_SCENES)
        for x in range(2 * SCENE_SIZE + 1)
        for y in range(SCENE_SIZE + 1)
    ]
    points_df = spark.createDataFrame(
        [(x, y, point(x, y)) for _, x, y in query_points],
        "x double, y double, geometry binary",
    )
    relations_df = (
        ZoneIndex.of(shapes)
        .relate(points_df)
        .where("relation > 0")
        .select("scene", "zone", "x", "y", "relation")
    )
    regions = {key: plane.Region(shape) for key, shape in exact.items()}
    relation_codes = {"inside": INSIDE, "border": ON_BORDER}
    expected = [
        (scene, zone, x, y, relation_codes[location])
        for (scene, x, y), zone in product(query_points, (0, 1))
        if (location := regions[scene, zone].locate(x, y)) in relation_codes
    ]
    assert_same_rows(collect_rows(relations_df), expected)


def test_intersection_areas_match_brute_force(shapes, exact):
    area_by_scene = dict(
        compute_intersection_areas(outline_edges(shapes), shapes, "a.zone < b.zone")
        .select("a.scene", "area")
        .collect()
    )
    for scene in range(NUM_SCENES):
        zone_area = plane.area(plane.decompose_into_slabs(exact[scene, 0]))
        assert area_by_scene.get(scene, 0) == pytest.approx(
            plane.area(plane.decompose_into_slabs(exact[scene, 0], exact[scene, 1])),
            abs=1e-8 * zone_area,
        )


def test_intersecting_zones_match_brute_force(spark):
    rng = random.Random(5)
    offsets = [(rng.randint(0, 40), rng.randint(0, 40)) for _ in range(150)]
    wkbs = [
        polygon(*([(x + dx, y + dy) for x, y in ring] for ring in random_polygon(rng)))
        for dx, dy in offsets
    ]
    wkbs += [polygon(box(-900, -900, 5, 900)), polygon(box(20, 20, 20.001, 20.001))]
    shapes = Shapes.of(
        spark.createDataFrame(list(enumerate(wkbs)), "id int, geometry binary"), ["id"]
    )
    regions = [plane.Region(plane.parse_polygons(wkb)) for wkb in wkbs]
    expected = [
        (a, b)
        for b in range(len(wkbs))
        for a in range(b)
        if regions[a].touches(regions[b])
    ]
    assert_same_rows(
        collect_rows(
            find_intersecting_zones(shapes, "a.id < b.id").selectExpr(
                "a.id", "b.id AS other"
            )
        ),
        expected,
    )


def test_spatial_join_aligns_crs_and_suffixes_conflicting_columns(spark):
    zone_rows = [
        (2, "7", "Late", polygon(box(-3, 40, -2, 41))),
        (1, "7", None, polygon(box(-2, 40, -1, 41))),
    ]
    zones = dissolve(
        spark.createDataFrame(
            zone_rows, "n int, code string, name string, geometry binary"
        ),
        ["code"],
        "n",
    )
    projected_rows = [
        (name, point(*globe.project(lon, 40.5, 25830)))
        for name, lon in (("in", -1.5), ("out", 0))
    ]
    features_df = spark.createDataFrame(
        projected_rows, "name string, geometry binary"
    ).select("name", alias_with_crs("geometry", 25830))
    joined_df = spatial_join(features_df, zones, "code").select(
        "name_left", "code", "name_right"
    )
    assert_same_rows(
        collect_rows(joined_df), [("in", "7", "Late"), ("out", None, None)]
    )


def test_dissolve_and_spatial_join_accept_arbitrary_column_names(spark):
    zone_rows = [(n, "a", 1, "x", polygon(box(n, 0, n + 1, 1))) for n in range(2)]
    layer_df = spark.createDataFrame(
        zone_rows, ["Row no.", "Ward code.", "LEVEL", "Relation", "geometry"]
    )
    zones = dissolve(layer_df, ["ward code.", "level"], "Row no.")
    features_df = spark.createDataFrame(
        [("f", 2, point(1, 0.5))], ["relation", "facilities", "geometry"]
    )
    joined_df = spatial_join(features_df, zones, "ward code.").select(
        "relation_left", "facilities", "level", "Relation_right"
    )
    assert collect_rows(joined_df) == [("f", 2, 1, "x")]


def test_tally_scans_points_once_without_python_udfs(spark, shapes, smallest):
    plan = get_query_plan(
        ZoneIndex.of(shapes).tally(
            spark.read.parquet(f"{smallest.folder}/housing.parquet")
        )
    )
    assert plan.count("FileScan") == 1 and "ReadSchema: struct<geometry:binary>" in plan
    assert plan.count("Exchange hashpartitioning") == 1 and "BroadcastHashJoin" in plan
    assert not any(
        operator in plan for operator in ("Python", "NestedLoop", "Cartesian")
    )


def test_oversized_zone_does_not_inflate_candidate_pairs_or_shuffle_points(
    spark, monkeypatch
):
    boxes = [
        box(2 * x, 2 * y, 2 * x + 1, 2 * y + 1) for x, y in product(range(20), repeat=2)
    ] + [box(0, 0, 9999, 9999)]
    layer_df = spark.createDataFrame(
        list(enumerate(map(polygon, boxes))), "id int, geometry binary"
    )
    skewed_shapes = Shapes.of(layer_df, ["id"])
    observation = Observation()
    original_pair_up = overlay._pair_up

    def pair_up_with_metrics(cells, shapes, scope, condition):
        return (
            original_pair_up(cells, shapes, scope, "true")
            .observe(observation, F.count("*").alias("pairs"))
            .where(condition)
        )

    monkeypatch.setattr(overlay, "_pair_up", pair_up_with_metrics)
    intersecting_df = find_intersecting_zones(skewed_shapes, "a.id < b.id")
    assert len(skewed_shapes.levels) == 2 and "guest" not in "".join(
        re.findall("Join.*", get_query_plan(intersecting_df))
    )
    assert len(intersecting_df.collect()) == 400 and observation.get["pairs"] < 20 * 400

    points_df = spark.createDataFrame(
        [(n, point(n, 0.5)) for n in (-1.0, 0.5, 1.5)], "x double, geometry binary"
    )
    assigned_df = (
        ZoneIndex.of(skewed_shapes)
        ._assign_single_points(points_df, "left")
        .select("x", "id")
    )
    assert "hashpartitioning" not in get_query_plan(assigned_df)
    assert_same_rows(
        collect_rows(assigned_df), [(-1.0, None), (0.5, 0), (0.5, 400), (1.5, 400)]
    )
