"""Polygon overlay operations: intersection area, intersection tests, area per grid cell and point distance.

Each is an equi-join on grid cells followed by a sum or minimum. Intersection geometries are never constructed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriometer.functions.sql import double
from barriometer.operators.joins import Lookup, lookup_join
from barriometer.operators.shapes import (
    CELL_COLUMNS,
    EDGE_COLUMNS,
    Shapes,
    winding_number,
    cut_into_cells,
    side,
    explode_edges_to_cells,
)
from barriometer.runtime import materialize

# In square degrees. An intersection this small (about 0.01 m^2) is treated as a shared boundary.
SLIVER_AREA = 1e-12

_SIDE_BY_SIDE = "a.bottom < b.top AND b.bottom < a.top"


def area_per_cell(outlines: DataFrame, keys: Sequence[str], level: int) -> DataFrame:
    """Compute each zone's ``area`` in each cell ``cx``, ``cy`` of the grid with cell size ``2 ** level``."""
    strips = _edges_to_strips(
        cut_into_cells(outlines.withColumn("level", F.lit(level)), keys)
    )
    return strips.groupBy(*keys, "cx", "cy").agg(
        F.expr("sum(w * (top - bottom) * (foot + head)) / 2 AS area")
    )


def compute_intersection_areas(
    outlines: DataFrame, shapes: Shapes, pair_condition: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute the intersection ``area`` of zone pairs, identified by the key structs ``a`` and ``b``.

    ``outlines`` holds the dissolved edges of ``shapes``, and ``pair_condition`` is a predicate on ``a`` and ``b``.
    Nearby zones that do not overlap may produce a row with zero area, up to rounding error.

    A zone's interior is a signed sum of strips, so the intersection area of two zones is the signed sum of their
    strips' intersection areas. This is a continuous function of the coordinates and has no degenerate cases.
    """
    strips = materialize(_edges_to_strips(_expand_to_coarser_grids(outlines, shapes)))
    strip_pairs = _pair_up(
        strips, shapes, scope, f"({pair_condition}) AND {_SIDE_BY_SIDE}"
    )
    return (
        _intersect_strips(strip_pairs, _key_structs(shapes))
        .groupBy("a", "b")
        .agg(F.expr("sum(area) AS area"))
    )


def area_per_piece(
    outlines: DataFrame, keys: Sequence[str], pieces: DataFrame, label: str, level: int
) -> DataFrame:
    """Compute each zone's intersection ``area`` with ``pieces``, grouped by ``label``.

    A piece is an unclosed, counterclockwise ``ring`` of vertices within cell ``cx``, ``cy`` of the given grid.
    """
    edge_sql = """if(p.y < q.y,
        struct(p.x AS x1, p.y AS y1, q.x AS x2, q.y AS y2, 1L AS w),
        struct(q.x AS x1, q.y AS y1, p.x AS x2, p.y AS y2, -1L AS w))"""
    edges_sql = f"zip_with(ring, slice(ring || ring, 2, size(ring)), (p, q) -> {edge_sql}) AS edges"
    piece_strips = _edges_to_strips(
        pieces.selectExpr(label, f"{level} AS level", "cx", "cy", edges_sql)
    )
    zone_strips = _edges_to_strips(
        cut_into_cells(outlines.withColumn("level", F.lit(level)), keys)
    )
    strip_pairs = lookup_join(
        _pack_as_struct(piece_strips, CELL_COLUMNS, "a"),
        _pack_as_struct(zone_strips, CELL_COLUMNS, "b"),
        CELL_COLUMNS,
        where=_SIDE_BY_SIDE,
    )
    areas = _intersect_strips(
        strip_pairs, [f"a.{label}", *(f"b.{key}" for key in keys)]
    )
    return areas.groupBy(*keys, label).agg(F.expr("sum(area) AS area"))


def find_intersecting_zones(shapes: Shapes, pair_condition: str) -> DataFrame:
    """Return the zone pairs ``a``, ``b`` that intersect, including at a boundary, and satisfy ``pair_condition``."""
    cells = materialize(_expand_to_coarser_grids(shapes.edges(), shapes))
    cell_size = "pow(2, a.level)"

    def has_vertex_in(zone: str, other_zone: str) -> str:
        in_cell = (
            f"floor(e.x1 / {cell_size}) = a.cx AND floor(e.y1 / {cell_size}) = a.cy"
        )
        is_covered = (
            f"coalesce({winding_number(f'{other_zone}.edges', 'e.x1', 'e.y1')}, 1) > 0"
        )
        return f"exists({zone}.edges, e -> {in_cell} AND {is_covered})"

    def is_polygon_edge(edge: str) -> str:
        return f"least({edge}.x1, {edge}.x2) < (a.cx + 1) * {cell_size}"

    def straddles(edge: str, line: str) -> str:
        endpoint_signs = (
            f"signum({side(line, f'{edge}.x{n}', f'{edge}.y{n}')})" for n in (1, 2)
        )
        bbox_check = f"{edge}.y1 <= {line}.y2 AND least({edge}.x1, {edge}.x2) <= greatest({line}.x1, {line}.x2)"
        return f"{bbox_check} AND {' * '.join(endpoint_signs)} <= 0"

    edges_intersect = f"""exists(a.edges, e -> {is_polygon_edge("e")} AND exists(b.edges, f ->
        {straddles("e", "f")} AND {straddles("f", "e")} AND {is_polygon_edge("f")}))"""
    intersects = (
        f"{has_vertex_in('a', 'b')} OR {has_vertex_in('b', 'a')} OR {edges_intersect}"
    )
    return (
        _pair_up(cells, shapes, (), f"({pair_condition}) AND ({intersects})")
        .selectExpr(*_key_structs(shapes))
        .distinct()
    )


def find_zones_within_distance(
    points: DataFrame, shapes: Shapes, max_distance: float
) -> DataFrame:
    """Match each distinct ``lon``, ``lat`` to zones with an edge within ``max_distance``; ``gap`` is the distance."""
    level = math.ceil(math.log2(max_distance))
    cell_size = double(2.0**level)
    margin = double(max_distance * 1.001)
    edges = explode_edges_to_cells(
        shapes.edges().withColumn("level", F.lit(level))
    ).select(*shapes.keys, *EDGE_COLUMNS, "cx", "cy")
    query_points = points.select("lon", "lat").distinct()
    for cell_col, axis in (("cx", "lon"), ("cy", "lat")):
        cells = f"sequence(floor(({axis} - {margin}) / {cell_size}), floor(({axis} + {margin}) / {cell_size}))"
        query_points = query_points.selectExpr("*", f"explode({cells}) AS {cell_col}")
    in_buffered_bbox = f"""lat BETWEEN y1 - {margin} AND y2 + {margin}
        AND lon BETWEEN least(x1, x2) - {margin} AND greatest(x1, x2) + {margin}"""
    offsets = lookup_join(
        query_points, edges, ["cx", "cy"], where=in_buffered_bbox
    ).selectExpr(
        "*", "x2 - x1 AS dx", "y2 - y1 AS dy", "lon - x1 AS px", "lat - y1 AS py"
    )
    edge_fraction = "least(1D, greatest(0D, try_divide(px * dx + py * dy, dx * dx + dy * dy))) AS along"
    grouped = offsets.selectExpr("*", edge_fraction).groupBy("lon", "lat", *shapes.keys)
    return grouped.agg(
        F.expr("min(hypot(px - along * dx, py - along * dy)) AS gap")
    ).where(f"gap <= {double(max_distance)}")


def _expand_to_coarser_grids(edges: DataFrame, shapes: Shapes) -> DataFrame:
    """Replicate zones to coarser grids as ``guest`` rows, since each pair is compared on its coarser grid."""
    levels_sql = f"array({', '.join(map(str, shapes.levels))})"
    edges_by_level = edges.withColumnRenamed("level", "home").selectExpr(
        "*", f"explode({levels_sql}) AS level"
    )
    return cut_into_cells(
        edges_by_level.where("level >= home").selectExpr("*", "level > home AS guest"),
        [*shapes.keys, "guest"],
    )


def _pair_up(
    cells: DataFrame, shapes: Shapes, scope: Sequence[str], condition: str
) -> DataFrame:
    """Self-join by cell into pairs ``a``, ``b`` that satisfy ``condition``, unless both are replicas (``guest``).

    A coarse cell may contain replicas of most zones. Replicas are never joined to each other. They use a lookup
    join against the cell's few native rows, so they stay distributed across tasks.
    """
    join_keys = [*scope, *CELL_COLUMNS]
    native_rows = cells.where("NOT guest")
    replicas = cells.where("guest")
    join_condition = F.expr(
        " AND ".join([*(f"a.{key} = b.{key}" for key in join_keys), condition])
    )
    pairs = native_rows.alias("a").join(
        native_rows.hint("merge").alias("b"), join_condition
    )
    pairs = pairs.selectExpr("struct(a.*) AS a", "struct(b.*) AS b")
    if len(shapes.levels) > 1:
        native_lookup = Lookup.of(
            _pack_as_struct(
                native_rows.where(f"level > {min(shapes.levels)}"), join_keys, "host"
            )
        )
        for replica_alias, native_alias in ("ab", "ba"):
            aliased_lookup = native_lookup.select(*join_keys, f"host AS {native_alias}")
            pairs = pairs.union(
                lookup_join(
                    _pack_as_struct(replicas, join_keys, replica_alias),
                    aliased_lookup,
                    join_keys,
                    where=condition,
                ).select("a", "b")
            )
    return pairs


def _pack_as_struct(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return rows.selectExpr(*keys, f"struct(*) AS {name}")


def _intersect_strips(
    strip_pairs: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Compute the signed intersection ``area`` of each strip pair ``a``, ``b``, keeping ``passthrough_columns``."""
    y_min = "greatest(a.bottom, b.bottom)"
    y_max = "least(a.top, b.top)"
    widths = [
        f"{s}.foot + ({s}.head - {s}.foot) * ({y} - {s}.bottom) / ({s}.top - {s}.bottom) AS {s}_{end}"
        for s in "ab"
        for end, y in (("foot", y_min), ("head", y_max))
    ]
    dimensions = strip_pairs.selectExpr(
        *passthrough_columns, f"a.w * b.w * ({y_max} - {y_min}) AS height", *widths
    )
    bottom_diff = "(a_foot - b_foot)"
    top_diff = "(a_head - b_head)"
    mean_abs_diff = f"""if({bottom_diff} * {top_diff} >= 0,
        abs({bottom_diff} + {top_diff}),
        ({bottom_diff} * {bottom_diff} + {top_diff} * {top_diff}) / abs({bottom_diff} - {top_diff})) / 2"""
    mean_min_width = f"(a_foot + a_head + b_foot + b_head) / 4 - {mean_abs_diff} / 2"
    return dimensions.selectExpr("*", f"height * ({mean_min_width}) AS area")


def _key_structs(shapes: Shapes) -> list[str]:
    return [
        f"struct({', '.join(f'{zone}.{key}' for key in shapes.keys)}) AS {zone}"
        for zone in "ab"
    ]


def _edges_to_strips(cells: DataFrame) -> DataFrame:
    """Convert each edge to the trapezoids (strips) between it and its cell's west side, in cell-local coordinates.

    A strip has width ``foot`` at ``bottom`` and width ``head`` at ``top``. Edges are split where they cross the
    cell's west and east sides, so the width varies linearly within each strip.
    """
    passthrough_columns = [
        name for name in cells.columns if name not in ("solid", "edges")
    ]
    upward_edges = (
        cells.selectExpr(*passthrough_columns, "pow(2, level) AS side", "inline(edges)")
        .where("y2 > y1")
        .selectExpr(
            *passthrough_columns,
            "side",
            "w",
            "x1 - cx * side AS x0",
            "y1 - cy * side AS y0",
            "(x2 - x1) / (y2 - y1) AS slope",
            "greatest(y1 - cy * side, 0D) AS low",
            "least(y2 - cy * side, side) AS high",
        )
    )
    crossings = [
        f"least(high, greatest(low, y0 + try_divide({x} - x0, slope)))"
        for x in ("0D", "side")
    ]
    with_crossings = upward_edges.selectExpr(
        "*",
        f"least({', '.join(crossings)}) AS first",
        f"greatest({', '.join(crossings)}) AS second",
    )
    y_intervals = ", ".join(
        f"struct({bottom} AS bottom, {top} AS top)"
        for bottom, top in (("low", "first"), ("first", "second"), ("second", "high"))
    )
    bottom_width, top_width = (
        f"least(side, greatest(0D, x0 + ({y} - y0) * slope))" for y in ("bottom", "top")
    )
    return (
        with_crossings.selectExpr("*", f"inline(array({y_intervals}))")
        .where("top > bottom")
        .selectExpr(
            *passthrough_columns,
            "w",
            "bottom",
            "top",
            f"{bottom_width} AS foot",
            f"{top_width} AS head",
        )
        .where("foot + head > 0")
    )
