"""Distance joins between sites on the sphere: k-nearest neighbours (k-NN) and aggregation within a radius.

Both are exact and run in two phases. A grid index resolves nearly all queries. The rest, which are far from
any target or next to an over-capacity cell, fall back to a :class:`SiteTree` search.
Queries and targets have ``lon`` and ``lat`` columns, which are null for rows without a valid location.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriometer.functions import sphere
from barriometer.functions.sphere import haversine_limit
from barriometer.functions.sql import double
from barriometer.operators.geometry import extract_lat_lon
from barriometer.operators.joins import lookup_join, union_all
from barriometer.operators.ranking import top_n_per_group
from barriometer.operators.site_grid import (
    HAVERSINE,
    NeighbourhoodIndex,
    SiteGrid,
    radius_join_sparse,
)
from barriometer.operators.site_tree import SITE_KEY, SiteTree, unit_vector_columns
from barriometer.runtime import (
    SITES_PER_CELL,
    run_concurrently,
    materialize,
    materialize_with_metrics,
)

# Candidate radii for the grid phase of a k-NN search: powers of two from 16 m to about 130 km.
_CANDIDATE_RADII_M = tuple(2.0**power for power in range(4, 18))
# A k-NN search sorts its candidates and is efficient in the tree, so its cell capacity is divided by this factor.
_NEAREST_DENSITY_FACTOR = 8
_SITE_COLUMNS = ["lon", "lat"]


def with_site(features: DataFrame) -> DataFrame:
    """Replace the geometry with ``lon`` and ``lat``; both are null unless it is a single point with valid coordinates."""
    is_valid = sphere.is_valid_lon_lat("lon", "lat")
    return extract_lat_lon(features).selectExpr(
        "* EXCEPT (lon, lat)",
        f"if({is_valid}, lon, NULL) AS lon",
        f"if({is_valid}, lat, NULL) AS lat",
    )


def sites(features: DataFrame) -> DataFrame:
    """Return the rows of :func:`with_site` that have valid coordinates."""
    return extract_lat_lon(features).where(sphere.is_valid_lon_lat("lon", "lat"))


def nearest(
    queries: DataFrame,
    targets: DataFrame,
    key_columns: Sequence[str],
    k: int = 1,
    within_m: float = math.inf,
) -> DataFrame:
    """Return each query's ``k`` nearest targets as ``key_columns``, ``position``, ``target_id`` and ``distance_m``.

    Queries must be unique by ``key_columns``, and targets must have a ``target_id``. Ties go to the lowest ID.
    A query with no target within ``within_m`` yields one row with a null ``target_id``.
    """
    return NearestIndex.of(targets, k, within_m).search(queries, key_columns)


@dataclass(frozen=True)
class NearestIndex:
    """Spatial index of targets for :func:`nearest`, reusable across query DataFrames."""

    grid: NeighbourhoodIndex
    tree: SiteTree
    k: int
    within_m: float

    @classmethod
    def of(
        cls, targets: DataFrame, k: int = 1, within_m: float = math.inf
    ) -> NearestIndex:
        """Choose the cell size from the target density, then build the grid and the tree concurrently."""
        spark = targets.sparkSession
        top_k_per_site = top_n_per_group(targets, "target_id", _SITE_COLUMNS, k).drop(
            "position"
        )
        targets, metrics = materialize_with_metrics(
            _prepare_targets(top_k_per_site),
            sites="count(1)",
            **_cell_occupancy_aggregates(),
        )
        radius_m = min(within_m, _estimate_knn_radius(k, metrics))
        grid, tree = run_concurrently(
            spark,
            lambda: NeighbourhoodIndex.of(
                targets, radius_m, SITES_PER_CELL.of(spark) // _NEAREST_DENSITY_FACTOR
            ),
            lambda: SiteTree.of(targets, metrics["sites"], {}),
        )
        return cls(grid, tree, k, within_m)

    def search(
        self, queries: DataFrame, key_columns: Sequence[str], few_queries: bool = False
    ) -> DataFrame:
        """Run the :func:`nearest` search. ``few_queries`` is a performance hint that many cells have no queries."""
        k, key_columns = self.k, list(key_columns)
        too_few_matches = (
            f"size(_best) < {k} AND lon IS NOT NULL"
            if self.grid.radius_m < self.within_m
            else "false"
        )
        ranked = self.grid.nearest(
            queries.select(*key_columns, *_SITE_COLUMNS), k, few_queries
        )
        flagged = ranked.selectExpr(
            *key_columns,
            "_best",
            f"if(_crowded OR {too_few_matches}, struct(lon, lat), NULL) AS _open",
        )
        grid_results, metrics = materialize_with_metrics(flagged, open="count(_open)")
        output_exprs = [
            *key_columns,
            "position",
            "target_id",
            f"{sphere.haversine_to_metres('_haversine')} AS distance_m",
        ]
        matches = grid_results.where("_open IS NULL").selectExpr(
            *key_columns, "posexplode_outer(_best) AS (_index, _hit)"
        )
        resolved = matches.selectExpr(
            *key_columns, "coalesce(_index, 0) + 1L AS position", "_hit.*"
        ).selectExpr(*output_exprs)
        if not metrics["open"]:
            return resolved
        unresolved = grid_results.where("_open IS NOT NULL").select(
            *key_columns, "_open.*"
        )
        candidates = self.tree.nearest_candidates(
            unresolved.select(*_SITE_COLUMNS).distinct(),
            k,
            haversine_limit(self.within_m),
        )
        distances = candidates.selectExpr(
            *SITE_KEY, "target_id", f"{HAVERSINE} AS _haversine"
        )
        tree_results = lookup_join(
            unresolved,
            top_n_per_group(distances, "_haversine, target_id", SITE_KEY, k),
            _SITE_COLUMNS,
            "left",
        )
        return resolved.union(
            tree_results.fillna({"position": 1}).selectExpr(*output_exprs)
        )


@dataclass(frozen=True)
class RadiusIndex:
    """Spatial index of targets for fixed-radius searches, reusable across query DataFrames."""

    grid: SiteGrid
    tree: SiteTree | None
    measures: Mapping[str, str]

    @classmethod
    def of(
        cls,
        targets: DataFrame,
        radius_m: float,
        measures: Mapping[str, str] | None = None,
        few_queries: bool = False,
    ) -> RadiusIndex:
        """Build the index. ``measures`` maps target columns to ``"sum"``, ``"min"`` or ``"max"``.

        ``few_queries`` hints that the queries are the smaller side of the join. It only affects performance.
        """
        measures = measures or {}
        unique_sites = (
            targets.groupBy(*_SITE_COLUMNS).agg(*_build_aggregates(measures))
            if measures
            else targets.select(*_SITE_COLUMNS).distinct()
        )
        targets, metrics = materialize_with_metrics(
            _prepare_targets(unique_sites), sites="count(1)"
        )
        grid = SiteGrid.of(
            targets, radius_m, SITES_PER_CELL.of(targets.sparkSession), few_queries
        )
        return cls(
            grid,
            (
                SiteTree.of(targets, metrics["sites"], measures)
                if grid.any_crowded
                else None
            ),
            measures,
        )

    def aggregate(self, queries: DataFrame) -> DataFrame:
        """Add the measures aggregated over targets within the radius (null if none). ``queries`` must be distinct."""
        grouped = self.grid.join(queries, "left").groupBy(*queries.columns)
        if self.tree is None:
            return grouped.agg(*_build_aggregates(self.measures))
        grid_results = materialize(
            grouped.agg(
                *_build_aggregates(self.measures),
                F.expr("count_if(_crowded) > 0 AS _open"),
            )
        )
        unresolved = grid_results.where("_open").select(*queries.columns)
        tree_results = self.tree.aggregate_within(
            unresolved.select(*_SITE_COLUMNS).distinct(),
            haversine_limit(self.grid.radius_m),
        )
        return (
            grid_results.where("NOT _open")
            .drop("_open")
            .unionByName(lookup_join(unresolved, tree_results, _SITE_COLUMNS, "left"))
        )

    def out_of_reach(self, queries: DataFrame) -> DataFrame:
        """Return the queries with no target within the radius. Each search stops at its first match."""
        if self.grid.few_queries:
            raise ValueError("An index that repeats the queries cannot filter them.")
        if self.tree is None:
            return self.grid.join(queries, "left_anti")
        queries = materialize(queries)
        unresolved = self.grid.join(queries, "left_semi", where="_crowded")
        tree_matches = self.tree.nearest_candidates(
            unresolved.select(*_SITE_COLUMNS).distinct(),
            1,
            haversine_limit(self.grid.radius_m),
        )
        return self.grid.join(queries, "left_anti").unionByName(
            lookup_join(
                unresolved,
                tree_matches.select(*_SITE_COLUMNS).distinct(),
                _SITE_COLUMNS,
                "left_anti",
            )
        )


def aggregate_within(
    queries: DataFrame, targets: DataFrame, radius_m: float, measures: Mapping[str, str]
) -> DataFrame:
    """Add ``measures`` aggregated over targets within ``radius_m`` (inclusive). ``queries`` must be distinct."""
    return RadiusIndex.of(targets, radius_m, measures).aggregate(queries)


def aggregate_within_sparse(
    queries: DataFrame, targets: DataFrame, radius_m: float, measures: Mapping[str, str]
) -> DataFrame:
    """Like :func:`aggregate_within`, but assumes a bounded number of queries near any location.

    Each target then joins to a bounded number of queries, so dense target clusters need no skew handling. Both
    inputs are read twice, so they should be materialized.
    """
    valid_targets = targets.where("lon IS NOT NULL").selectExpr(
        "lon AS target_lon", "lat AS target_lat", *measures
    )
    pairs = radius_join_sparse(queries, valid_targets, radius_m)
    return (
        union_all([pairs, queries])
        .groupBy(*queries.columns)
        .agg(*_build_aggregates(measures))
    )


def _build_aggregates(measures: Mapping[str, str]) -> list[Column]:
    return [
        F.expr(f"{agg_func}({name}) AS {name}") for name, agg_func in measures.items()
    ]


def _prepare_targets(targets: DataFrame) -> DataFrame:
    vector_exprs = (
        f"{expr} AS {name}" for name, expr in unit_vector_columns("_target_").items()
    )
    return targets.where("lon IS NOT NULL").selectExpr(
        "* EXCEPT (lon, lat)", "lon AS target_lon", "lat AS target_lat", *vector_exprs
    )


def _cell_occupancy_aggregates() -> dict[str, str]:
    """Return HyperLogLog aggregates that estimate the number of occupied cells at each candidate radius."""
    cell_sizes = (
        double(math.degrees(radius_m / sphere.EARTH_RADIUS_M))
        for radius_m in _CANDIDATE_RADII_M
    )
    cell_ids = (
        f"shiftleft(floor(target_lat / {size}), 32) + floor(target_lon / {size})"
        for size in cell_sizes
    )
    return {
        f"cells_{i}": f"hll_sketch_estimate(hll_sketch_agg({cell_id}, 9))"
        for i, cell_id in enumerate(cell_ids)
    }


def _estimate_knn_radius(k: int, metrics: Mapping[str, int]) -> float:
    """Estimate a radius that contains ``k`` targets for nearly all queries, assuming uniformly distributed targets.

    Interpolates between the candidate radii to find where occupied cells hold enough targets on average.
    """
    occupancy = [
        metrics["sites"] / max(metrics[f"cells_{i}"], 1)
        for i in range(len(_CANDIDATE_RADII_M))
    ]
    return math.sqrt(
        np.interp(
            1.25 + k / 2,
            np.maximum.accumulate(occupancy),
            np.square(_CANDIDATE_RADII_M),
        )
    )
