"""Point-in-polygon spatial join.

A Point is in a zone if it is strictly inside the union of the zone's polygons: boundaries and holes are outside,
while edges shared by the zone's own polygons are inside. A MultiPoint must have at least one member strictly inside
and none beyond the boundary. Coordinates are planar and no tolerance is applied.

The join is an equi-join on grid cells. Points in fully covered cells need no test, and all other points are tested
against the few edges in their cell. Polygons are not dissolved, so coordinates are never rounded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriometer.functions import point_wkb
from barriometer.functions.sql import double, quoted
from barriometer.operators.geometry import explode_points, is_wkb_encoded
from barriometer.operators.joins import Lookup, lookup_join, union_all
from barriometer.operators.shapes import (
    Shapes,
    winding_number,
    cut_into_cells,
    on_edge,
    side,
)

OUTSIDE, ON_BORDER, INSIDE = 0, 1, 2

_ON_EDGE = on_edge("e", "_px", "_py")
_HEADING = "atan2(e.y2 - e.y1, e.x2 - e.x1)"

# The edges through a point divide its neighbourhood into sectors. Sweeping counterclockwise from due east,
# the winding number changes by the weight of each edge crossed. If every sector is covered, the point is on a
# shared interior edge rather than on the boundary.
_SURROUNDED = f"""forall(
    flatten(transform(filter(_edges, e -> {_ON_EDGE}), e -> array({_HEADING}, {_HEADING} + pi()))),
    turn -> 0 < aggregate(_edges, 0L, (cover, e) -> cover + e.w * if(
        {_ON_EDGE},
        int((_px != e.x2 OR _py != e.y2) AND e.y2 > e.y1 AND {_HEADING} <= turn)
            - int((_px != e.x1 OR _py != e.y1) AND {_HEADING} + pi() <= turn),
        int(e.y1 <= _py AND _py < e.y2 AND {side("e", "_px", "_py")} > 0)
    ))
)"""

_RELATION = f"""if(_solid, {INSIDE}, coalesce(
    {INSIDE} * int({winding_number("_edges", "_px", "_py")} > 0),
    if({_SURROUNDED}, {INSIDE}, {ON_BORDER})
))"""

_CELL_COLUMNS = ("_level", "_cx", "_cy")
_PROBE_COLUMNS = ("_px", "_py", "_member", "_members", "_multipoint", *_CELL_COLUMNS)


@dataclass(frozen=True)
class ZoneIndex:
    """A grid-based spatial index of zones. Build it once and join any number of point layers to it.

    ``scope`` lists join keys that features also have, such as a town: a feature only matches zones in the same scope.
    """

    cells: Lookup
    keys: tuple[str, ...]
    scope: tuple[str, ...]
    levels: tuple[int, ...]
    epsg: int

    @classmethod
    def of(cls, shapes: Shapes, scope: Sequence[str] = ()) -> ZoneIndex:
        """Split the shapes into grid cells and materialize them as a lookup table with size statistics."""
        cells = cut_into_cells(shapes.edges(), shapes.keys).toDF(
            *shapes.keys, *_CELL_COLUMNS, "_solid", "_edges"
        )
        return cls(
            Lookup.of(cells), shapes.keys, tuple(scope), shapes.levels, shapes.epsg
        )

    def count(self, features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Count ``facilities`` grouped by zone and the ``by`` columns. Empty groups are omitted."""
        return (
            self.tally(features, by)
            .groupBy(*self.keys, *by)
            .agg(F.expr("sum(facilities) AS facilities"))
        )

    def tally(self, features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return partial counts for :meth:`count`: one for a group's single points, one per multi-member MultiPoint.

        Use this to avoid a shuffle when the rows are aggregated further, or when ``by`` identifies a feature. The
        features are scanned once, and only partial counts are shuffled if the index is broadcast.
        """
        members = self.relate(features.select(*self.scope, *by, "geometry"))
        groups = members.groupBy(*self.keys, *by, "_members", "_multipoint").agg(
            F.expr(f"count_if(relation = {INSIDE}) AS inside"),
            F.expr(f"count_if(relation != {OUTSIDE}) AS covered"),
            F.expr("count_if(_member = 0) AS copies"),
        )
        contained = groups.where(
            "inside > 0 AND (_members = 1 OR covered = copies * _members)"
        )
        return contained.selectExpr(
            *self.keys, *by, "if(_members = 1, inside, copies) AS facilities"
        )

    def assign(self, features: DataFrame, how: str = "inner") -> DataFrame:
        """Return one row per feature and containing zone, with the zone's keys added.

        With ``how="left"``, an unmatched feature keeps one row with null keys. Single points are not shuffled
        if the index is broadcast. MultiPoints are matched once per distinct geometry and joined back.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"A spatial join is 'inner' or 'left', not {how!r}.")
        is_multipoint = "coalesce(array_size(geometry.parts) > 1, false)"
        if is_wkb_encoded(features):
            is_multipoint = point_wkb.may_have_multiple_points("geometry")
        single_points = self._assign_single_points(
            features.where(f"NOT {is_multipoint}"), how
        )
        return single_points.unionByName(
            self._assign_by_geometry(features.where(is_multipoint), how)
        )

    def relate(self, features: DataFrame) -> DataFrame:
        """Pair each member point with every zone that intersects its cell, adding its ``relation`` to that zone."""
        return self._join_cells(features).selectExpr(
            "* EXCEPT (_solid, _edges)", f"{_RELATION} AS relation"
        )

    def _assign_single_points(self, points: DataFrame, how: str) -> DataFrame:
        """Join single points to zones. With multiple grid levels, anti-join each in turn to find unmatched points."""
        is_inside = f"{_RELATION} = {INSIDE}"
        if how == "inner" or len(self.levels) == 1:
            return self._join_cells(points, how, is_inside).drop(
                *_PROBE_COLUMNS, "_solid", "_edges"
            )
        unmatched = points
        for level in self.levels:
            unmatched = (
                replace(self, levels=(level,))
                ._join_cells(unmatched, "left_anti", is_inside)
                .drop(*_PROBE_COLUMNS)
            )
        return union_all([self._assign_single_points(points, "inner"), unmatched])

    def _assign_by_geometry(self, features: DataFrame, how: str) -> DataFrame:
        geometries = (
            features.select(*self.scope, "geometry")
            .distinct()
            .selectExpr("*", "geometry AS _shape")
        )
        matches = self.tally(geometries, by=["_shape"]).drop("facilities")
        keyed_features = features.selectExpr("*", "geometry AS _shape")
        return lookup_join(keyed_features, matches, [*self.scope, "_shape"], how).drop(
            "_shape"
        )

    def _join_cells(
        self, features: DataFrame, how: str = "inner", where: str = "true"
    ) -> DataFrame:
        return lookup_join(
            features,
            self.cells,
            [*self.scope, *_CELL_COLUMNS],
            how,
            where,
            add_keys=self._probes,
        )

    def _probes(self, features: DataFrame) -> DataFrame:
        """Explode features into points with a cell key per grid level, plus the geometry if it has multiple points."""
        grids = ", ".join(
            f"struct({level} AS _level, {double(2.0**level)} AS _side)"
            for level in self.levels
        )
        points = explode_points(features, self.epsg).selectExpr(
            "*", f"inline(array({grids}))"
        )
        return points.selectExpr(
            "* EXCEPT (_side)",
            "floor(_px / _side) AS _cx",
            "floor(_py / _side) AS _cy",
            "if(_members > 1, geometry, NULL) AS _multipoint",
        )


def spatial_join(
    features: DataFrame,
    zones: DataFrame,
    key: str,
    how: str = "left",
    suffixes: tuple[str, str] = ("_left", "_right"),
) -> DataFrame:
    """Join each feature to the attributes of the zones that contain it.

    ``zones`` must have one row per ``key``, as after a dissolve. Features are reprojected to the zones' CRS
    for the containment test. Column names present on both sides get the corresponding suffix.
    """
    common_cols = {name.lower() for name in features.columns} & {
        name.lower() for name in zones.columns
    } - {"geometry"}
    features, zones = (
        df.withColumnsRenamed(
            {name: name + suffix for name in df.columns if name.lower() in common_cols}
        )
        for df, suffix in zip(
            (features, zones.selectExpr("*", f"{quoted(key)} AS _zone")), suffixes
        )
    )
    assigned = ZoneIndex.of(Shapes.of(zones, ["_zone"])).assign(features, how)
    return lookup_join(assigned, zones.drop("geometry"), ["_zone"], "left").drop(
        "_zone"
    )
