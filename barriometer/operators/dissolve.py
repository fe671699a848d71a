"""Dissolve (union) polygons by key.

The polygons for a key are never collected into a single task. Their edges are partitioned into tiles, each tile
independently identifies the segments on the union boundary, and a window function connects the segments of each
edge. Measures and overlays consume these edges directly. Boundary edges are only collected by key when the
caller needs the geometry itself, and they are no larger than the resulting geometry.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriometer.functions.crs import alias_with_crs
from barriometer.functions.geometry import GEOMETRY_TYPE
from barriometer.functions.sql import quoted
from barriometer.kernels.rings import link_outlines
from barriometer.kernels.segments import outline_nodes
from barriometer.operators.geometry import make_arrow_udf
from barriometer.operators.joins import Lookup, lookup_join
from barriometer.operators.shapes import (
    CELL_COLUMNS,
    EDGE_COLUMNS,
    Shapes,
    cut_into_cells,
)
from barriometer.runtime import materialize, shuffle_partitions

# A tile is 2 ** _TILE_LEVELS cells wide: small enough to bound the work, large enough to limit edge duplication.
_TILE_LEVELS = 3
# Clusters of more than _STACK co-located polygons are merged hierarchically, _FAN_IN at a time.
_STACK, _FAN_IN = 48, 8
_NODES_TYPE = "array<struct<edge:int,along:double,x:double,y:double,w:bigint>>"


def dissolve(layer: DataFrame, by: Sequence[str], order_by: str) -> DataFrame:
    """Return one row per non-null key, with its polygon union and the first non-null value of each other column."""
    # Alias the keys by position to avoid name collisions with the edge and cell columns.
    keys = {f"_key_{index}": F.col(quoted(name)) for index, name in enumerate(by)}
    geometries = merged_geometry(Shapes.of(layer.withColumns(keys), list(keys)))
    attributes = first_per_key(layer.drop("geometry"), by, order_by)
    return attributes.withColumns(keys).join(geometries, list(keys), "left").drop(*keys)


def first_per_key(
    df: DataFrame, by: Sequence[str], order_by: str, *extra_aggs: Column
) -> DataFrame:
    """Return each column's first non-null value by ``order_by``, plus ``extra_aggs``, for each non-null key."""
    keys = list(map(quoted, by))
    first_value_aggs = [
        F.expr(
            f"min_by({name}, if({name} IS NULL, NULL, {quoted(order_by)})) AS {name}"
        )
        for name in map(quoted, df.drop(*by).columns)
    ]
    return df.dropna(subset=keys).groupBy(*keys).agg(*first_value_aggs, *extra_aggs)


def outline_edges(shapes: Shapes) -> DataFrame:
    """Return the boundary edges of each dissolved zone, with the same schema as :meth:`Shapes.edges`."""
    simple_zones, merged_edges = _merge_compound_zones(shapes)
    return simple_zones.edges().unionByName(merged_edges)


def merged_geometry(shapes: Shapes) -> DataFrame:
    """Return each dissolved zone as a valid ``geometry``, with shells counterclockwise and holes clockwise."""
    simple_zones, merged_edges = _merge_compound_zones(shapes)
    closed_ring = "if(ring[0] = ring[size(ring) - 1], ring, ring || slice(ring, 1, 1))"
    oriented_ring = f"if(winding > 0, {closed_ring}, reverse({closed_ring})) AS ring"
    polygon = "struct('Polygon' AS kind, array(sort_array(collect_list(struct(ring_no, ring))).ring) AS parts)"
    simple_geometries = (
        simple_zones.rings.selectExpr(*shapes.keys, "ring_no", oriented_ring)
        .groupBy(*shapes.keys)
        .agg(alias_with_crs(polygon, shapes.epsg))
    )
    directed_edge = "if(w > 0, struct(x1, y1, x2, y2), struct(x2 AS x1, y2 AS y1, x1 AS x2, y1 AS y2))"
    compound_geometries = (
        merged_edges.repartition(
            shuffle_partitions(shapes.rings.sparkSession), *shapes.keys
        )
        .groupBy(*shapes.keys)
        .agg(F.expr(f"collect_list({directed_edge}) AS outline"))
        .select(
            *shapes.keys,
            alias_with_crs(
                make_arrow_udf(link_outlines, GEOMETRY_TYPE)("outline"), shapes.epsg
            ),
        )
    )
    return simple_geometries.unionByName(compound_geometries)


def measure_outlines(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each zone's planar ``area`` and centroid ``x``, ``y`` by summing over its boundary edges.

    Each moment is integrated along the other axis, so every term has a small edge coordinate delta as a factor.
    """
    return (
        edges.groupBy(*keys)
        .agg(
            F.expr("sum(w * (x1 + x2) * (y2 - y1)) / 2 AS area"),
            F.expr("sum(w * (x1 * x1 + x1 * x2 + x2 * x2) * (y2 - y1)) / 6 AS x"),
            F.expr("sum(w * (y1 * y1 + y1 * y2 + y2 * y2) * (x1 - x2)) / 6 AS y"),
        )
        .selectExpr(
            *keys, "area", "try_divide(x, area) AS x", "try_divide(y, area) AS y"
        )
    )


def _merge_compound_zones(shapes: Shapes) -> tuple[Shapes, DataFrame]:
    """Return the single-polygon zones, which need no union, and the boundary edges of the multi-polygon zones."""
    shell_counts = shapes.rings.where("ring_no = 0").groupBy(*shapes.keys).count()
    compound_keys = Lookup.of(
        shell_counts.where("count > 1"), most="coalesce(max(count), 0)"
    )
    simple_zones, compound_zones = (
        shapes.with_rings(lookup_join(shapes.rings, compound_keys, shapes.keys, how))
        for how in ("left_anti", "left_semi")
    )
    edges = (
        _with_stacks_merged(compound_zones)
        if compound_keys.summary["most"] > _STACK
        else compound_zones.edges()
    )
    return simple_zones, _union_edges(edges, shapes.keys)


def _with_stacks_merged(shapes: Shapes) -> DataFrame:
    """Return the polygon edges after pre-merging each stack with a tree reduction.

    A stack is a cluster of a zone's polygons of similar size and location. Merging it in one pass is quadratic.
    """
    size = "pow(2, floor(log2(polygon.perimeter / 2)))"
    stack_key = f"struct({size} AS size, floor(polygon.x / {size}) AS x, floor(polygon.y / {size}) AS y) AS stack"
    rings = shapes.rings.selectExpr("*", stack_key)
    keys = [*shapes.keys, "stack"]
    polygon_counts = rings.where("ring_no = 0").groupBy(*keys).count()
    stacks = Lookup.of(polygon_counts.where(f"count > {_STACK}"), deepest="max(count)")
    if not stacks.rows:
        return shapes.edges()
    batch_id = f"pmod(xxhash64(polygon), ceil(count / {_FAN_IN})) AS batch"
    edges = shapes.with_rings(
        lookup_join(rings, stacks, keys).selectExpr("*", batch_id), "stack", "batch"
    ).edges()
    for _ in range(math.ceil(math.log(stacks.summary["deepest"], _FAN_IN)) - 1):
        merged = materialize(_union_edges(edges, [*keys, "batch"]))
        edges = merged.withColumn("batch", F.expr(f"batch DIV {_FAN_IN}"))
    unstacked_shapes = shapes.with_rings(lookup_join(rings, stacks, keys, "left_anti"))
    return unstacked_shapes.edges().unionByName(edges.drop("stack", "batch"))


def _union_edges(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    tiles = cut_into_cells(
        edges.withColumn("level", F.expr(f"level + {_TILE_LEVELS}")), keys
    )
    # Inline the UDF call. As a separate column it would run twice, in two workers, once just to filter empty arrays.
    nodes = (
        tiles.where("NOT solid")
        .select(
            *keys,
            "level",
            "edges",
            F.inline(
                make_arrow_udf(outline_nodes, _NODES_TYPE)("edges", *CELL_COLUMNS)
            ),
        )
        .selectExpr(
            *keys,
            "level",
            *(f"edges[edge].{name} AS {name}" for name in EDGE_COLUMNS),
            "along",
            "x",
            "y",
            "w",
        )
    )
    window = f"OVER (PARTITION BY {', '.join([*keys, *EDGE_COLUMNS])} ORDER BY along)"
    segments = nodes.selectExpr(
        *keys,
        "level",
        "w",
        "x",
        "y",
        f"lead(x, 1, x2) {window} AS next_x",
        f"lead(y, 1, y2) {window} AS next_y",
    )
    # Rounding an intersection point can turn a segment of an upward edge into a horizontal, westward one.
    is_reversed = "y = next_y AND x > next_x"
    return segments.where("w != 0 AND (x != next_x OR y != next_y)").selectExpr(
        *keys,
        f"level - {_TILE_LEVELS} AS level",
        f"if({is_reversed}, next_x, x) AS x1",
        "y AS y1",
        f"if({is_reversed}, x, next_x) AS x2",
        "next_y AS y2",
        f"if({is_reversed}, -w, w) AS w",
    )
