"""Accessibility metrics: distances from subsidised homes to services, regardless of district boundaries.

Distances are great-circle metres between *sites*: geometries that consist of a single valid point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriometer.functions.sql import double
from barriometer.functions.text import fold_category
from barriometer.operators.catchments import build_voronoi_cells
from barriometer.operators.covering import greedy_cover
from barriometer.operators.dissolve import measure_outlines, outline_edges
from barriometer.operators.joins import Lookup, attach_measures, lookup_join
from barriometer.operators.overlay import area_per_cell, area_per_piece
from barriometer.operators.proximity import (
    RadiusIndex,
    aggregate_within,
    nearest,
    sites,
)
from barriometer.operators.ranking import value_ranks
from barriometer.plans.silver import Silver
from barriometer.runtime import run_concurrently, materialize

WALK_DISTANCE_M = 500
SERVICES = ("health_centres", "schools", "social_centres")
# Catchments are computed on a grid with a cell size of 2 ** -7 degrees (under a kilometre).
_CATCHMENT_LEVEL = -7


def nearest_health_centre(spark: SparkSession, silver: str) -> DataFrame:
    """Return each home's nearest health centre and the distance to it, with no distance limit."""
    tables = Silver(spark, silver)
    centres = sites(
        tables.table("health_centres").selectExpr("objectid AS target_id", "geometry")
    )
    neighbours = nearest(tables.home_sites(), centres, ["objectid"])
    return neighbours.selectExpr("objectid", "target_id AS centre_id", "distance_m")


def nearest_public_schools(
    spark: SparkSession, silver: str, k: int = 3, max_distance_m: float = 3000
) -> DataFrame:
    """Return the ``k`` nearest public schools within ``max_distance_m`` of each home."""
    tables = Silver(spark, silver)
    public_schools = tables.table("schools").where(
        fold_category("regimen") == "PUBLICO"
    )
    school_sites = sites(public_schools.selectExpr("objectid AS target_id", "geometry"))
    neighbours = nearest(
        tables.home_sites().dropna(), school_sites, ["objectid"], k, max_distance_m
    ).where("target_id IS NOT NULL")
    return neighbours.selectExpr(
        "objectid", "position", "target_id AS school_id", "distance_m"
    )


def services_within_walk(
    spark: SparkSession, silver: str, walk_distance_m: float = WALK_DISTANCE_M
) -> DataFrame:
    """Count the health centres, schools and social centres within walking distance of each home."""
    tables = Silver(spark, silver)
    services = sites(tables.facilities(layers=SERVICES)).selectExpr(
        "lon", "lat", *(f"bigint(layer = '{layer}') AS {layer}" for layer in SERVICES)
    )
    totals = aggregate_within(
        tables.home_sites(), services, walk_distance_m, dict.fromkeys(SERVICES, "sum")
    )
    counts = totals.selectExpr(
        "objectid",
        *(
            f"if(lon IS NULL, NULL, coalesce({layer}, 0)) AS {layer}"
            for layer in SERVICES
        ),
    )
    return counts.selectExpr("*", f"least({', '.join(SERVICES)}) > 0 AS has_all")


def district_accessibility(spark: SparkSession, silver: str) -> DataFrame:
    """Summarise the distance from homes to their nearest health centre by district.

    Returns the mean, exact median, maximum and share of homes within walking distance.
    """
    tables = Silver(spark, silver)
    distances, home_districts = run_concurrently(
        spark, lambda: nearest_health_centre(spark, silver), tables.home_districts
    )
    home_distances = home_districts.join(
        distances.where("distance_m IS NOT NULL"), "objectid"
    )
    homes = materialize(home_distances.select("coddistrit", "distance_m"))
    summary = homes.groupBy("coddistrit").agg(
        F.expr("count(1) AS homes"),
        F.expr("avg(distance_m) AS mean_m"),
        F.expr("max(distance_m) AS max_m"),
        F.expr(
            f"avg(int(distance_m <= {WALK_DISTANCE_M})) AS share_within_{WALK_DISTANCE_M}"
        ),
    )
    ranks = lookup_join(
        value_ranks(homes, "distance_m", ["coddistrit"]), summary, ["coddistrit"]
    )
    median_rows = ranks.where("2 * below <= homes AND homes <= 2 * (below + ties)")
    medians = median_rows.groupBy("coddistrit").agg(
        F.expr("avg(distance_m) AS median_m")
    )
    return attach_measures(
        tables.territory.districts, [summary, medians], ["coddistrit"]
    ).selectExpr(
        "coddistrit",
        "coalesce(homes, 0) AS homes",
        "mean_m",
        "median_m",
        "max_m",
        f"share_within_{WALK_DISTANCE_M}",
    )


def bed_catchment_access(
    spark: SparkSession, silver: str, reach_m: float = 3000
) -> DataFrame:
    """Compute beds per 10,000 inhabitants, sharing each centre's beds among all districts within ``reach_m``.

    Uses the two-step floating catchment area method (Luo and Wang, 2003), with each district's population
    located at its centroid.
    """
    tables = Silver(spark, silver, in_degrees=True)
    territory = tables.territory
    outlines, populations = run_concurrently(
        spark, lambda: outline_edges(territory.shapes), lambda: territory.populated
    )
    centroids = measure_outlines(outlines, territory.keys).join(
        populations.where("population > 0"), "coddistrit"
    )
    districts = materialize(
        centroids.selectExpr("coddistrit", "population", "x AS lon", "y AS lat")
    )
    centres = sites(
        tables.table("health_centres", "objectid", "camas", "geometry").where(
            "camas > 0"
        )
    )
    demand = districts.selectExpr("lon", "lat", "double(population) AS people")
    centre_demand = aggregate_within(centres, demand, reach_m, {"people": "sum"}).where(
        "people > 0"
    )
    supply = centre_demand.selectExpr(
        "lon", "lat", "1L AS suppliers", "camas / people AS beds_each"
    )
    return aggregate_within(
        districts, supply, reach_m, {"suppliers": "sum", "beds_each": "sum"}
    ).selectExpr(
        *districts.columns,
        "coalesce(suppliers, 0) AS suppliers",
        f"{double(10_000)} * coalesce(beds_each, 0) AS beds_per_10k",
    )


def health_centre_catchments(spark: SparkSession, silver: str) -> DataFrame:
    """Estimate the population of each health centre site's Voronoi catchment, across district and town boundaries.

    Assumes uniform population density within each district. Co-located centres are identified by their lowest id.
    """
    tables = Silver(spark, silver, in_degrees=True)
    territory = tables.territory
    centres_by_site = sites(
        tables.table("health_centres", "objectid", "geometry")
    ).groupBy("lon", "lat")
    centres, edges, districts = run_concurrently(
        spark,
        lambda: materialize(
            centres_by_site.agg(
                F.expr("min(objectid) AS site_id"), F.expr("count(1) AS centres")
            )
        ),
        lambda: outline_edges(territory.shapes),
        lambda: Lookup.of(
            territory.populated.where("population > 0").select(
                "coddistrit", "population"
            )
        ),
    )
    outlines = materialize(lookup_join(edges, districts, territory.keys, "left_semi"))
    grid_cells = (
        area_per_cell(outlines, territory.keys, _CATCHMENT_LEVEL)
        .select("cx", "cy")
        .distinct()
    )
    voronoi_cells = build_voronoi_cells(grid_cells, centres, _CATCHMENT_LEVEL)
    areas = materialize(
        area_per_piece(
            outlines, territory.keys, voronoi_cells, "site_id", _CATCHMENT_LEVEL
        ).where("area > 0")
    )
    district_totals = lookup_join(
        areas.groupBy("coddistrit").agg(F.expr("sum(area) AS total")),
        districts,
        territory.keys,
    )
    areas_by_site = lookup_join(areas, district_totals, territory.keys).groupBy(
        "site_id"
    )
    catchments = centres.join(
        areas_by_site.agg(F.expr("sum(area / total * population) AS people")),
        "site_id",
        "left",
    )
    return catchments.selectExpr(
        "site_id AS centre_id",
        "lon",
        "lat",
        "centres",
        "coalesce(people, 0D) AS people",
    )


def site_new_health_centres(
    spark: SparkSession,
    silver: str,
    num_centres: int = 10,
    walk_distance_m: float = WALK_DISTANCE_M,
) -> DataFrame:
    """Greedily select social centres to host new health services.

    Each round picks the candidate with the most uncovered homes within walking distance.
    """
    tables = Silver(spark, silver)
    buildings = (
        tables.home_sites()
        .dropna()
        .groupBy("lon", "lat")
        .agg(F.expr("count(1) AS weight"))
    )
    uncovered = RadiusIndex.of(
        sites(tables.table("health_centres", "geometry")), walk_distance_m
    ).out_of_reach(buildings)
    candidates = sites(
        tables.table("social_centres").selectExpr("objectid AS id", "geometry")
    )
    selected = greedy_cover(uncovered, candidates, walk_distance_m, num_centres)
    return selected.toDF("round_no", "centre_id", "homes_gained", "homes_left")
