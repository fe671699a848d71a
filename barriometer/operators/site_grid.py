"""Grid indexes that use an equi-join on cell ID to find candidate pairs of sites within a radius."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriometer.functions.sphere import (
    SphereGrid,
    haversine,
    haversine_limit,
    radius_in_degrees,
)
from barriometer.operators.geometry import with_columns_evaluated_once
from barriometer.operators.joins import Lookup, lookup_join, salted_join, union_all
from barriometer.operators.ranking import top_n_per_group
from barriometer.operators.site_tree import (
    SQUARED_DISTANCE_TO_TARGET,
    unit_vector_columns,
)
from barriometer.runtime import run_concurrently

# This formula gives exactly equal distances for mirror-image points.
HAVERSINE = haversine("lon", "lat", "target_lon", "target_lat")
# Cell width in radii. At this width, a search circle overlaps 2.25 cells on average.
_WIDE_CELL_FACTOR = 4
# Well above the rounding error of the dot product of two unit vectors.
_DOT_PRODUCT_TOLERANCE = "1e-14D"


@dataclass(frozen=True)
class SiteGrid:
    """Targets indexed by grid cell. An over-capacity cell holds a single ``_crowded`` marker row instead.

    Matches lie in a site's 3x3 cell neighbourhood, so one side of the join is replicated nine times: the targets
    by default, or the queries if ``few_queries`` is set.
    """

    cells: Lookup
    radius_m: float
    few_queries: bool
    any_crowded: bool

    @classmethod
    def of(
        cls,
        targets: DataFrame,
        radius_m: float,
        capacity: int,
        few_queries: bool = False,
    ) -> SiteGrid:
        """Index up to ``capacity`` targets per cell. ``targets`` is read twice, so it should be materialized."""
        cell_targets = _with_cell(
            targets, radius_m, "target_lon", "target_lat", all_nine=not few_queries
        )
        cell_targets = cell_targets.selectExpr("*", "false AS _crowded")
        over_capacity = (
            cell_targets.groupBy("_cell")
            .count()
            .where(f"count > {capacity}")
            .drop("count")
        )
        cells, crowded_cells = run_concurrently(
            targets.sparkSession,
            lambda: Lookup.of(cell_targets),
            lambda: Lookup.of(over_capacity),
        )
        if crowded_cells.rows:
            within_capacity = lookup_join(
                cells.table, crowded_cells, ["_cell"], "left_anti"
            )
            cells = Lookup.of(
                union_all(
                    [
                        within_capacity,
                        crowded_cells.table.selectExpr("_cell", "true AS _crowded"),
                    ]
                )
            )
        return cls(cells, radius_m, few_queries, crowded_cells.rows > 0)

    def join(self, queries: DataFrame, how: str, where: str = "true") -> DataFrame:
        """Join each query to the targets within the radius and to the marker rows of over-capacity cells."""

        def add_cell_keys(df: DataFrame) -> DataFrame:
            return _with_cell(
                with_columns_evaluated_once(df, **unit_vector_columns("_")),
                self.radius_m,
                "lon",
                "lat",
                all_nine=self.few_queries,
            )

        join_condition = f"({where}) AND (_crowded OR {SQUARED_DISTANCE_TO_TARGET} <= {haversine_limit(self.radius_m)})"
        return lookup_join(
            queries, self.cells, ["_cell"], how, join_condition, add_keys=add_cell_keys
        ).drop("_cell", *unit_vector_columns("_"))


@dataclass(frozen=True)
class NeighbourhoodIndex:
    """One row per cell, with an array of the targets in its 3x3 neighbourhood (null if over capacity).

    Each query joins to a single row and ranks that array, so candidates are never shuffled or sorted as rows.
    """

    cells: Lookup
    radius_m: float

    @classmethod
    def of(
        cls, targets: DataFrame, radius_m: float, capacity: int
    ) -> NeighbourhoodIndex:
        """Build the index, collecting at most ``capacity + 1`` targets per cell, which is enough to detect overflow."""
        columns = ("target_id", "target_lon", "target_lat")
        cell_targets = _with_cell(
            targets.select(*columns),
            radius_m,
            "target_lon",
            "target_lat",
            all_nine=True,
        )
        capped_targets = top_n_per_group(
            cell_targets, "target_lon, target_lat", ["_cell"], capacity + 1
        )
        vector_exprs = (
            f"{expr} AS {axis}"
            for axis, expr in unit_vector_columns(
                "", "target_lon", "target_lat"
            ).items()
        )
        target_struct = f"struct({', '.join([*columns, *vector_exprs])})"
        targets_agg = f"if(count(1) > {capacity}, NULL, collect_list({target_struct})) AS _targets"
        return cls(
            Lookup.of(capped_targets.groupBy("_cell").agg(F.expr(targets_agg))),
            radius_m,
        )

    def nearest(
        self, queries: DataFrame, k: int, few_queries: bool = False
    ) -> DataFrame:
        """Add ``_crowded`` and ``_best``, up to ``k`` nearest (``_haversine``, ``target_id``) pairs within the radius.

        With ``few_queries``, cells without queries are pruned before the shuffle.
        """

        def add_cell_keys(df: DataFrame) -> DataFrame:
            return _with_cell(df, self.radius_m, "lon", "lat", all_nine=False)

        cells = self.cells.select("*", "_targets IS NULL AS _crowded")
        if few_queries and not cells.fits_broadcast:
            query_cells = Lookup.of(add_cell_keys(queries).select("_cell").distinct())
            if query_cells.fits_broadcast:
                cells = replace(
                    cells,
                    table=lookup_join(cells.table, query_cells, ["_cell"], "left_semi"),
                )
        joined = with_columns_evaluated_once(
            lookup_join(queries, cells, ["_cell"], "left", add_keys=add_cell_keys),
            **unit_vector_columns("_"),
        )
        # Rank by dot product to avoid trigonometry; compute the haversine only for the top k and near ties.
        scored = with_columns_evaluated_once(
            joined, _dots="transform(_targets, t -> t.x * _x + t.y * _y + t.z * _z)"
        )
        with_threshold = with_columns_evaluated_once(
            scored,
            _least=f"coalesce(get(sort_array(_dots, false), {k - 1}) - {_DOT_PRODUCT_TOLERANCE}, -1D)",
        )
        haversine_expr = haversine("lon", "lat", "t.target_lon", "t.target_lat")
        candidates_expr = "filter(_targets, (t, i) -> _dots[i] >= _least)"
        distances_expr = f"transform({candidates_expr}, t -> struct({haversine_expr} AS _haversine, t.target_id AS target_id))"
        matches_expr = f"filter({distances_expr}, t -> t._haversine <= {haversine_limit(self.radius_m)})"
        return with_threshold.selectExpr(
            *queries.columns,
            f"coalesce(slice(sort_array({matches_expr}), 1, {k}), array()) AS _best",
            "coalesce(_crowded, false) AS _crowded",
        )


def radius_join_sparse(
    queries: DataFrame, targets: DataFrame, radius_m: float
) -> DataFrame:
    """Join each query to all targets within ``radius_m``, assuming a bounded number of queries near any location.

    Each query is keyed by its own cell, and each target is replicated only to the cells its search circle overlaps.
    Targets are the probe side of the join, so dense target clusters are spread across tasks.
    """
    grid = SphereGrid(_WIDE_CELL_FACTOR * radius_m)
    lon_radius, lat_radius = radius_in_degrees("target_lat", radius_m)

    def explode_to_overlapping_cells(df: DataFrame) -> DataFrame:
        grid_rows = f"sequence({grid.row(f'target_lat - {lat_radius}')}, {grid.row(f'target_lat + {lat_radius}')})"
        column_span = grid.columns_between(
            "target_lon - _east", "target_lon + _east", "_columns"
        )
        cell_id = grid.cell("target_lon - _east", "_row", "_columns", "_step")
        return (
            df.selectExpr(
                "*", f"float({lon_radius}) AS _east", f"explode({grid_rows}) AS _row"
            )
            .selectExpr("*", f"{grid.columns('_row')} AS _columns")
            .selectExpr("*", f"explode(sequence(0, {column_span})) AS _step")
            .selectExpr("* EXCEPT (_row, _columns, _step)", f"{cell_id} AS _cell")
        )

    keyed_queries = _with_cell(
        queries, _WIDE_CELL_FACTOR * radius_m, "lon", "lat", all_nine=False
    )
    in_bbox = f"abs(lat - target_lat) <= {lat_radius} AND least(abs(lon - target_lon), 360 - abs(lon - target_lon)) <= _east"
    within_radius = f"if({in_bbox}, {HAVERSINE} <= {haversine_limit(radius_m)}, false)"
    return salted_join(
        targets,
        keyed_queries,
        ["_cell"],
        where=within_radius,
        add_keys=explode_to_overlapping_cells,
    ).drop("_cell", "_east")


def _with_cell(
    sites: DataFrame, radius_m: float, lon: str, lat: str, all_nine: bool
) -> DataFrame:
    grid = SphereGrid(radius_m)
    offsets = (-1, 0, 1) if all_nine else (0,)
    with_grid_rows = sites.selectExpr(
        "*",
        f"explode(array({', '.join(f'{grid.row(lat)} + {offset}' for offset in offsets)})) AS _row",
    )
    centre_cell, row_cells = (
        ", ".join(
            grid.cell(lon, "_row", "_columns", offset) for offset in column_offsets
        )
        for column_offsets in ((0,), offsets)
    )
    return with_grid_rows.selectExpr(
        "*", f"{grid.columns('_row')} AS _columns"
    ).selectExpr(
        "* EXCEPT (_row, _columns)",
        f"explode(if(_columns = 1, array({centre_cell}), array({row_cells}))) AS _cell",
    )
