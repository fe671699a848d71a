"""SQL expressions for decoded geometries.

All geometry types share the schema ``struct<kind, parts>``, nested as part, ring, vertex ``struct<x, y>``.
A point is stored as a single-vertex ring and a line as an open ring. Ring 0 of a polygon is its shell and the
rest are holes. Functions take and return SQL strings so that they can be nested inside lambdas.
"""

from __future__ import annotations

POINT_TYPES = ("Point", "MultiPoint")
LINE_TYPES = ("LineString", "MultiLineString")
POLYGON_TYPES = ("Polygon", "MultiPolygon")

# Nesting levels missing from each geometry type's GeoJSON coordinates, relative to a MultiPolygon.
MISSING_NESTING_LEVELS = {
    "Point": 3,
    "MultiPoint": 2,
    "LineString": 2,
    "MultiLineString": 1,
    "Polygon": 1,
    "MultiPolygon": 0,
}

GEOMETRY_TYPE = (
    "struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"
)
BOUNDS = ("min_lon", "min_lat", "max_lon", "max_lat")


def point(x: str, y: str) -> str:
    """Return a Point, or null if either coordinate is null."""
    parts = f"array(array(array(struct(double({x}) AS x, double({y}) AS y))))"
    return f"if({x} IS NULL OR {y} IS NULL, NULL, struct('Point' AS kind, {parts} AS parts))"


def rings(geometry: str) -> str:
    """Flatten the rings of all parts into one array."""
    return f"flatten({geometry}.parts)"


def vertices(geometry: str) -> str:
    """Flatten the vertices of all rings into one array."""
    return f"flatten(flatten({geometry}.parts))"


def vertex_count(geometry: str) -> str:
    """Count all vertices, including closing and duplicate ones."""
    return f"bigint(array_size({vertices(geometry)}))"


def bounds(geometry: str, names: tuple[str, ...] = BOUNDS) -> list[str]:
    """Return select expressions for the bounding box, which is null for an empty geometry."""
    bound_exprs = [
        f"array_{agg}({vertices(geometry)}.{axis})"
        for agg in ("min", "max")
        for axis in "xy"
    ]
    return [f"{expr} AS {name}" for expr, name in zip(bound_exprs, names)]


def single_point_vertex(geometry: str) -> str:
    """Return the vertex of a Point or single-point MultiPoint, or null for any other geometry."""
    is_single_point = (
        f"{geometry}.kind IN {POINT_TYPES} AND array_size({geometry}.parts) = 1"
    )
    return f"if({is_single_point}, get({vertices(geometry)}, 0), NULL)"


def map_vertices(geometry: str, vertex_expr: str) -> str:
    """Replace each vertex ``v`` of a geometry with the result of ``vertex_expr``."""
    parts = f"transform({geometry}.parts, _part -> transform(_part, _ring -> transform(_ring, v -> {vertex_expr})))"
    return f"if({geometry} IS NULL, NULL, struct({geometry}.kind AS kind, {parts} AS parts))"


def signed_ring_area(ring: str) -> str:
    """Return the signed area, positive if counterclockwise. Offsetting by the first vertex preserves precision."""
    next_vertex = f"{ring}[(_i + 1) % size({ring})]"
    trapezoid = f"((_v.x - {ring}[0].x) + ({next_vertex}.x - {ring}[0].x)) * ({next_vertex}.y - _v.y)"
    return f"({_array_sum(f'transform({ring}, (_v, _i) -> {trapezoid})')} / 2)"


def ring_length(ring: str) -> str:
    """Return the planar length of a ring."""
    dx, dy = (f"({ring}[(_i + 1) % size({ring})].{axis} - _v.{axis})" for axis in "xy")
    return _array_sum(f"transform({ring}, (_v, _i) -> sqrt({dx} * {dx} + {dy} * {dy}))")


def area(geometry: str) -> str:
    """Return the planar polygon area excluding holes, regardless of winding order, or null if empty."""
    ring_areas = f"transform(_part, (_ring, _n) -> if(_n = 0, 1, -1) * abs({signed_ring_area('_ring')}))"
    total = _array_sum(f"flatten(transform({geometry}.parts, _part -> {ring_areas}))")
    return f"if({vertex_count(geometry)} > 0, {total}, NULL)"


def perimeter(geometry: str) -> str:
    """Return the total length of all polygon rings, including holes, or null if empty."""
    total = _array_sum(f"transform({rings(geometry)}, _ring -> {ring_length('_ring')})")
    return f"if({vertex_count(geometry)} > 0, {total}, NULL)"


def _array_sum(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (_sum, _term) -> _sum + _term)"
