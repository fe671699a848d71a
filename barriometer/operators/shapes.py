"""Decompose polygons into edge rows and tile them into grid cells.

All polygon operators work on these cells, so each unit of work is a few edges regardless of zone size.

An *edge* runs from its lower endpoint ``x1, y1`` to its upper endpoint ``x2, y2`` (west to east if horizontal).
Its weight ``w`` is 1 if the polygon lies on its left and -1 if on its right. The number of polygons covering a
point (its winding number) is the total weight of the edges crossed by a ray cast east from that point.

A *cell* is the grid square ``cx, cy`` with side length ``2 ** level``; powers of two keep cell indices exact.
A cell stores the edges that intersect it. All edges further east are replaced by a few synthetic vertical edges
on its eastern boundary (*walls*), which preserve the winding number inside the cell.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barriometer.functions.crs import get_crs
from barriometer.functions.sql import finite
from barriometer.kernels.rings import list_rings
from barriometer.operators.geometry import encode_geometry
from barriometer.operators.joins import Lookup, lookup_join
from barriometer.runtime import (
    materialize_with_metrics,
    shuffle_partitions,
    small_batches,
)

CELL_COLUMNS = ("level", "cx", "cy")
EDGE_COLUMNS = ("x1", "y1", "x2", "y2")

# Zones share one grid unless their ideal cell size differs from the typical one by a factor of 2 ** _LEVEL_STEP.
_LEVEL_STEP = 4
# A cell spans at least 2 ** -30 of its coordinates' magnitude, well above their floating-point error.
_FINEST_RELATIVE_LEVEL = -30
_ROUNDING_TOLERANCE = 2.0**-16
_RING_SCHEMA = """polygon struct<x:double,y:double,perimeter:double>,
    ring_no bigint, ring array<struct<x:double,y:double>>, signed_area double, length double"""


@dataclass(frozen=True)
class Shapes:
    """The polygon rings of a layer, decoded once. A zone is the union of the polygons that share its keys."""

    rings: DataFrame
    keys: tuple[str, ...]
    levels: tuple[int, ...]
    epsg: int

    @classmethod
    def of(cls, layer: DataFrame, keys: Sequence[str]) -> Shapes:
        """Decode the polygons of ``layer``, skipping rows with a null key or no polygon.

        Each zone is assigned a grid level at which it has about as many cells as edges, so very large or very
        detailed zones do not inflate the cost of the others.
        """
        with small_batches(layer.sparkSession):
            rings, scale_stats = materialize_with_metrics(
                _explode_rings(layer, keys),
                typical="avg(scale)",
                finest="min(scale)",
                coarsest="max(scale)",
            )
        base_level = round(scale_stats["typical"] or 0)
        if (
            max(
                base_level - (scale_stats["finest"] or 0),
                (scale_stats["coarsest"] or 0) - base_level,
            )
            < _LEVEL_STEP
        ):
            return cls(
                rings.selectExpr("*", f"{base_level} AS level"),
                tuple(keys),
                (base_level,),
                get_crs(layer),
            )
        zone_scale = "log2(sum(size(ring) * pow(4, scale)) / sum(size(ring))) / 2"
        level_expr = f"{base_level} + {_LEVEL_STEP} * int(({zone_scale} - {base_level}) / {_LEVEL_STEP}) AS level"
        level_overrides = Lookup.of(
            rings.groupBy(*keys).agg(F.expr(level_expr)).where(f"level != {base_level}")
        )
        levels = {
            base_level,
            *(
                level_overrides.table.agg(F.collect_set("level")).first()[0]
                if level_overrides.rows
                else []
            ),
        }
        rings = lookup_join(rings, level_overrides, keys, "left").fillna(
            {"level": base_level}
        )
        return cls(rings, tuple(keys), tuple(sorted(levels)), get_crs(layer))

    def with_rings(self, rings: DataFrame, *extra_keys: str) -> Shapes:
        """Return a copy with the given subset of rings, optionally subdividing zones by ``extra_keys``."""
        return replace(self, rings=rings, keys=(*self.keys, *extra_keys))

    def edges(self) -> DataFrame:
        """Return one row per polygon edge, with its zone's keys and ``level``."""
        next_vertices = "concat(slice(ring, 2, size(ring)), slice(ring, 1, 1)) AS b"
        segments = self.rings.selectExpr(
            *self.keys, "level", "winding", "ring AS a", next_vertices
        )
        is_upward = "(a.y < b.y OR a.y = b.y AND a.x < b.x)"
        return (
            segments.selectExpr(
                *self.keys, "level", "winding", "inline(arrays_zip(a, b))"
            )
            .where("a.x != b.x OR a.y != b.y")
            .selectExpr(
                *self.keys,
                "level",
                f"if({is_upward}, a.x, b.x) AS x1",
                "least(a.y, b.y) AS y1",
                f"if({is_upward}, b.x, a.x) AS x2",
                "greatest(a.y, b.y) AS y2",
                f"if({is_upward}, winding, -winding) AS w",
            )
        )


def side(edge: str, x: str, y: str) -> str:
    """Return SQL for the orientation test: positive if a point lies left of the edge, 0 if collinear."""
    return f"(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"


def winding_number(edges: str, x: str, y: str) -> str:
    """Return SQL for the number of polygons containing a point in a cell; null if the point lies on an edge."""
    return f"""aggregate({edges}, 0L, (_count, _e) -> CASE
        WHEN {y} < _e.y1 OR {y} > _e.y2 THEN _count
        WHEN {side("_e", x, y)} > 0 THEN if({y} < _e.y2, _count + _e.w, _count)
        WHEN NOT {on_edge("_e", x, y)} THEN _count
    END)"""


def on_edge(edge: str, x: str, y: str) -> str:
    """Return a SQL predicate that tests whether a point lies on an edge, endpoints included."""
    return f"""({side(edge, x, y)} = 0 AND {y} >= {edge}.y1 AND {y} <= {edge}.y2
        AND {x} >= least({edge}.x1, {edge}.x2) AND {x} <= greatest({edge}.x1, {edge}.x2))"""


def explode_edges_to_cells(edges: DataFrame) -> DataFrame:
    """Explode each edge into one row per cell it intersects at its ``level``, within a rounding tolerance.

    Adds the cell's ``cx``, ``cy`` and ``side``, plus ``westmost``, the edge's smallest ``cx`` in that grid row.
    """

    def interpolate_x(y: str) -> str:
        return f"x1 + ({y} - y1) / (y2 - y1) * (x2 - x1)"

    row_spans = (
        edges.selectExpr("*", "pow(2, level) AS side")
        .selectExpr("*", "explode(sequence(floor(y1 / side), floor(y2 / side))) AS cy")
        .selectExpr(
            "*",
            f"if(y1 >= cy * side, x1, {interpolate_x('cy * side')}) AS enters",
            f"if(y2 <= (cy + 1) * side, x2, {interpolate_x('(cy + 1) * side')}) AS leaves",
        )
        .selectExpr(
            "*",
            f"floor(greatest(least(enters, leaves) / side - {_ROUNDING_TOLERANCE}D, least(x1, x2) / side)) AS westmost",
            f"floor(least(greatest(enters, leaves) / side + {_ROUNDING_TOLERANCE}D, greatest(x1, x2) / side)) AS eastmost",
        )
    )
    return row_spans.selectExpr(
        "* EXCEPT (enters, leaves, eastmost)",
        "explode(sequence(westmost, eastmost)) AS cx",
    )


def cut_into_cells(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per zone and intersecting cell, with the cell's ``edges``, including its walls.

    ``solid`` flags cells fully inside the zone. Shared interior edges cancel out and duplicate edges are merged.
    The only shuffle is by zone and grid row, so a zone with very many edges is spread over many tasks.
    """
    row_keys = [*keys, "level", "cy"]
    row_window = f"OVER (PARTITION BY {', '.join(row_keys)} ORDER BY cx)"
    net_edges = (
        explode_edges_to_cells(edges)
        .selectExpr(
            *row_keys,
            "cx",
            *EDGE_COLUMNS,
            "w",
            "cx = westmost AND y1 < cy * side AS from_below",
        )
        .repartition(shuffle_partitions(edges.sparkSession), *keys, "cy")
        .groupBy(*row_keys, "cx", *EDGE_COLUMNS, "from_below")
        .agg(F.expr("sum(w) AS w"))
        .where("w != 0")
    )
    # Where an edge exits the cell to the east, add a wall for the change in winding number from edges beyond it.
    with_walls = _with_cell_bounds(net_edges).selectExpr(
        "*",
        f"if(x1 >= east AND y1 >= south, {_east_boundary_edge_sql('y1', '-w')}, NULL) AS lower_wall",
        f"if(x2 >= east AND y2 < north, {_east_boundary_edge_sql('y2', 'w')}, NULL) AS upper_wall",
    )
    boundary_cells = with_walls.groupBy(*row_keys, "cx").agg(
        F.expr(
            "concat(collect_list(struct(x1, y1, x2, y2, w)), collect_list(lower_wall), collect_list(upper_wall))"
            " AS edges"
        ),
        F.expr("sum(if(from_below, w, 0)) AS step"),
    )
    # The winding number at a boundary cell's south-east corner applies to all cells up to the next boundary cell.
    runs = boundary_cells.selectExpr(
        "*",
        f"-sum(step) {row_window} AS cover",
        f"lead(cx) {row_window} AS next_crossed",
    )
    cells = runs.selectExpr(
        *row_keys,
        "edges",
        "cover",
        "posexplode(sequence(cx, if(cover > 0, next_crossed - 1, cx))) AS (offset, cx)",
    )
    full_wall = f"array({_east_boundary_edge_sql('south', 'cover')})"
    return _with_cell_bounds(cells).selectExpr(
        *keys,
        *CELL_COLUMNS,
        "offset > 0 AS solid",
        f"CASE WHEN offset > 0 THEN {full_wall} WHEN cover = 0 THEN edges ELSE edges || {full_wall} END AS edges",
    )


def _with_cell_bounds(cells: DataFrame) -> DataFrame:
    return cells.selectExpr("*", "pow(2, level) AS side").selectExpr(
        "*", "(cx + 1) * side AS east", "cy * side AS south", "(cy + 1) * side AS north"
    )


def _east_boundary_edge_sql(min_y: str, weight: str) -> str:
    return f"struct(east AS x1, {min_y} AS y1, east AS x2, north AS y2, {weight} AS w)"


def _explode_rings(layer: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per ring. ``winding`` is 1 if the polygon lies on its left; ``scale`` is its ideal grid level."""
    encoded = encode_geometry(layer.select(*keys, "geometry").dropna())
    rings = encoded.mapInArrow(
        list_rings,
        StructType([*encoded.schema[:-1], *StructType.fromDDL(_RING_SCHEMA)]),
    )
    ideal_cell_size = f"""greatest(
        length / size(ring),
        sqrt(abs(signed_area) / size(ring)),
        greatest(abs(ring[0].x), abs(ring[0].y)) * pow(2, {_FINEST_RELATIVE_LEVEL + _LEVEL_STEP})
    )"""
    return rings.where(
        f"signed_area != 0 AND {finite('signed_area')} AND {finite('length')}"
    ).selectExpr(
        *keys,
        "polygon",
        "ring_no",
        "ring",
        "if((signed_area > 0) = (ring_no = 0), 1L, -1L) AS winding",
        f"log2({ideal_cell_size}) AS scale",
    )
