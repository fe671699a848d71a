"""Exact distance-based clustering of sites, without enumerating all neighbouring pairs.

Space is partitioned into cubes small enough that any two sites in a cube are within the radius (Gan and Tao,
"DBSCAN revisited", 2015). Each cube is then a single graph node, regardless of how many sites it contains, and one
pair of sites within the radius is enough to link two cubes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriometer.functions import sphere
from barriometer.functions.sql import double
from barriometer.operators.graph import connected_components
from barriometer.operators.joins import Lookup, lookup_join, salted_join, union_all
from barriometer.operators.proximity import aggregate_within_sparse
from barriometer.operators.site_tree import bbox_aggregates, squared_length
from barriometer.runtime import SITES_PER_CELL, materialize, materialize_with_metrics

# Sites within the radius are at most two cubes apart on each axis, so each cube probes one or two blocks per axis.
_REACH, _BLOCK = 2, 8
# Each refinement divides a cube's side by four. At the maximum depth, box size reaches coordinate precision.
_SPLIT, _MAX_DEPTH = 4, 14
_BOX_COLUMNS = (
    "sites",
    "lon",
    "lat",
    *(f"{corner}_{axis}" for corner in ("low", "high") for axis in "xyz"),
)
_BOX_SQUARED_DISTANCE = squared_length(
    "greatest(a_low_{0} - b_high_{0}, b_low_{0} - a_high_{0}, 0D)"
)
_SITE_HAVERSINE = sphere.haversine("a_lon", "a_lat", "b_lon", "b_lat")


def single_linkage_clusters(
    points: DataFrame, radius_m: float, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``cluster``: the minimum ``id`` reachable from each point in hops of at most ``radius_m``.

    Points must have a unique ``id``, ``lon`` and ``lat``. Only points that match on the ``within`` columns are linked.
    """
    points = materialize(
        points.selectExpr("*", f"{_cube(radius_m, 0, within)} AS _cube")
    )
    cubes = Lookup.of(_boxes(points, "_cube", F.expr("min(id) AS _label")))
    components = connected_components(_cube_links(points, cubes, radius_m, within))
    clusters = cubes.table.join(components, F.expr("_label = node"), "left").selectExpr(
        "_cube", "coalesce(component, _label) AS cluster"
    )
    return lookup_join(points, clusters, ["_cube"]).drop("_cube")


def density_clusters(points: DataFrame, radius_m: float, min_points: int) -> DataFrame:
    """Run DBSCAN, adding ``role`` (core, border or noise) and ``cluster`` (the minimum ``id`` of its core points).

    A point is core if at least ``min_points`` lie within ``radius_m``, including itself. A border point is assigned
    the minimum cluster id among its neighbouring core points.
    """
    points = materialize(points)
    locations = materialize(
        points.groupBy("lon", "lat")
        .agg(F.expr("min(id) AS id"), F.expr("count(1) AS weight"))
        .selectExpr("*", f"{_cube(radius_m, 0)} AS _cube")
    )
    cube_weights = locations.groupBy("_cube").agg(F.expr("sum(weight) AS weight"))
    dense_cubes = Lookup.of(
        cube_weights.where(f"weight >= {min_points}").drop("weight")
    )
    dense, sparse = (
        lookup_join(locations, dense_cubes, ["_cube"], how).select("id", "lon", "lat")
        for how in ("left_semi", "left_anti")
    )
    neighbour_counts = materialize(
        aggregate_within_sparse(sparse, locations, radius_m, {"weight": "sum"})
    )
    core = dense.union(
        neighbour_counts.where(f"weight >= {min_points}").select("id", "lon", "lat")
    )
    core = materialize(single_linkage_clusters(core, radius_m).drop("id"))
    non_core = neighbour_counts.where(f"weight < {min_points}").select("lon", "lat")
    roles = core.selectExpr("*", "'core' AS role").unionByName(
        aggregate_within_sparse(
            non_core, core, radius_m, {"cluster": "min"}
        ).selectExpr("*", "if(cluster IS NULL, 'noise', 'border') AS role")
    )
    return salted_join(points, roles, ["lon", "lat"])


def _cube(radius_m: float, depth: int, within: Sequence[str] = ()) -> str:
    """Build SQL for a point's cube key after ``depth`` refinements. The depth-0 diagonal is just under the radius."""
    side = max(math.sqrt(sphere.metres_to_haversine(radius_m) / 3) * 0.9999, 1e-15)
    vector = sphere.half_unit_vector("lon", "lat")
    indexes = [
        f"floor({value} / {double(side)} * {_SPLIT**depth}) AS {axis}"
        for axis, value in vector.items()
    ]
    return f"struct({', '.join([*indexes, *within])})"


def _boxes(points: DataFrame, cube_col: str, *extra_aggs: Column) -> DataFrame:
    """Compute the site count, a sample site and the sites' bounding box for each cube."""
    summary_aggs = (
        F.expr(sql)
        for sql in ("count(1) AS sites", "first(lon) AS lon", "first(lat) AS lat")
    )
    return points.groupBy(cube_col).agg(
        *summary_aggs, *bbox_aggregates("lon", "lat"), *extra_aggs
    )


def _prefix_box_columns(boxes: Lookup, prefix: str, *columns: str) -> Lookup:
    """Select ``columns`` plus the box columns, prefixed for one side of a pair."""
    return boxes.select(
        *columns, *(f"{name} AS {prefix}_{name}" for name in _BOX_COLUMNS)
    )


def _cube_links(
    points: DataFrame, cubes: Lookup, radius_m: float, within: Sequence[str]
) -> DataFrame:
    """Return the labels ``a``, ``b`` of cube pairs that contain a pair of sites within the radius.

    Most cube pairs are resolved by their bounding boxes or sample sites. Of the rest, small pairs are compared
    site by site, and large pairs are subdivided and checked again.
    """
    limit = sphere.haversine_limit(radius_m)
    is_small_pair = (
        f"a_sites * b_sites <= {(SITES_PER_CELL.of(points.sparkSession) // 4) ** 2}"
    )
    pairs, links = _adjacent_cubes(cubes, within), []
    for depth in range(_MAX_DEPTH + 1):
        status_expr = f"""CASE WHEN {_SITE_HAVERSINE} <= {limit} THEN 'linked'
            WHEN {is_small_pair} OR {depth} = {_MAX_DEPTH} THEN 'compare' ELSE 'split' END AS verdict"""
        candidates, metrics = materialize_with_metrics(
            pairs.where(f"{_BOX_SQUARED_DISTANCE} <= {limit}").selectExpr(
                "a", "b", "a_cube", "b_cube", status_expr
            ),
            to_split="count_if(verdict = 'split')",
        )
        linked = candidates.where("verdict = 'linked'").select("a", "b")
        unresolved = (
            lookup_join(candidates, linked.distinct(), ["a", "b"], "left_anti")
            if depth
            else candidates
        )
        locations = Lookup.of(
            points.selectExpr(
                "lon", "lat", f"{_cube(radius_m, depth, within)} AS _cube"
            ).distinct()
        )
        links += [
            linked,
            _compare_sites(unresolved.where("verdict = 'compare'"), locations, limit),
        ]
        if not metrics["to_split"]:
            break
        subcube = _cube(radius_m, depth + 1, [f"_cube.{name}" for name in within])
        pairs = _split_cubes(
            unresolved.where("verdict = 'split'"),
            locations.table.selectExpr("*", f"{subcube} AS _part"),
        )
    return union_all(links)


def _compare_sites(pairs: DataFrame, locations: Lookup, limit: str) -> DataFrame:
    """Return the cube pairs where a site in the first cube is within the radius of a site in the second."""
    left, right = (
        locations.select(
            f"_cube AS {side}_cube", f"lon AS {side}_lon", f"lat AS {side}_lat"
        )
        for side in "ab"
    )
    with_sites = lookup_join(pairs, left, ["a_cube"])
    return lookup_join(
        with_sites, right, ["b_cube"], "left_semi", f"{_SITE_HAVERSINE} <= {limit}"
    ).select("a", "b")


def _split_cubes(pairs: DataFrame, locations: DataFrame) -> DataFrame:
    """Expand each cube pair into pairs of non-empty subcubes. The number of subcubes per cube is bounded."""
    subcubes = Lookup.of(_boxes(locations, "_part", F.expr("first(_cube) AS _cube")))
    pairs = pairs.selectExpr("a", "b", "a_cube AS a_whole", "b_cube AS b_whole")
    for side in "ab":
        pairs = lookup_join(
            pairs,
            _prefix_box_columns(
                subcubes, side, f"_cube AS {side}_whole", f"_part AS {side}_cube"
            ),
            [f"{side}_whole"],
        )
    return pairs


def _adjacent_cubes(cubes: Lookup, within: Sequence[str]) -> DataFrame:
    """Return the unique cube pairs that may contain neighbouring sites. The number of cubes per block is bounded."""

    def build_block_key(cube: str, shifts: Sequence[int]) -> str:
        indexes = [
            f"floor(({cube}.{axis} + {shift}) / {_BLOCK}) AS {axis}"
            for axis, shift in zip("xyz", shifts)
        ]
        return (
            f"struct({', '.join([*indexes, *(f'{cube}.{name}' for name in within)])})"
        )

    offsets = (-_REACH, _REACH)
    nearby_blocks = ", ".join(
        build_block_key("a_cube", (x, y, z))
        for x in offsets
        for y in offsets
        for z in offsets
    )
    left = _prefix_box_columns(cubes, "a", "_label AS a", "_cube AS a_cube").table
    right = _prefix_box_columns(
        cubes,
        "b",
        "_label AS b",
        "_cube AS b_cube",
        f"{build_block_key('_cube', (0, 0, 0))} AS _block",
    )
    probes = left.selectExpr(
        "*", f"explode(array_distinct(array({nearby_blocks}))) AS _block"
    )
    return lookup_join(probes, right, ["_block"], where="a < b")
