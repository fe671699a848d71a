"""Analyses of the district adjacency graph, across town boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriometer.functions.rates import per_capita_rate_or_zero
from barriometer.operators.dissolve import measure_outlines
from barriometer.operators.fitting import standardize
from barriometer.operators.graph import (
    symmetrize_edges,
    connected_components,
    find_nearest_source,
)
from barriometer.operators.joins import Lookup, attach_measures, lookup_join
from barriometer.operators.regions import grow_regions
from barriometer.plans.silver import LAYERS, Silver
from barriometer.runtime import run_concurrently, materialize


def spatial_autocorrelation(
    spark: SparkSession, silver: str, gold: str | None = None
) -> DataFrame:
    """Compute local Moran's I for each inhabited district's rates to find well-served and underserved clusters."""
    districts, borders = _load_counts_and_borders(Silver(spark, silver, gold))
    rates = districts.where("population > 0").select(
        "coddistrit",
        *(
            per_capita_rate_or_zero(layer, "population").alias(layer)
            for layer in LAYERS
        ),
    )
    z_scores, _ = standardize(rates, LAYERS)
    spatial_lags = (
        lookup_join(
            symmetrize_edges(borders),
            z_scores.withColumnRenamed("coddistrit", "b"),
            ["b"],
        )
        .groupBy(F.col("a").alias("coddistrit"))
        .agg(
            F.expr("count(1) AS neighbours"),
            *(F.expr(f"avg({layer}) AS lag_{layer}") for layer in LAYERS),
        )
    )
    layer_structs = ", ".join(
        f"struct('{layer}' AS layer, {layer} AS z, lag_{layer} AS lag_z)"
        for layer in LAYERS
    )
    return (
        z_scores.join(spatial_lags, "coddistrit", "left")
        .selectExpr("*", f"inline(array({layer_structs}))")
        .selectExpr(
            "layer",
            "coddistrit",
            "coalesce(neighbours, 0) AS neighbours",
            "z",
            "lag_z",
            "z * lag_z AS local_moran",
            "if(local_moran IS NULL, NULL, if(z > 0, 'H', 'L') || if(lag_z > 0, 'H', 'L')) AS quadrant",
        )
    )


def service_deserts(
    spark: SparkSession, silver: str, gold: str | None = None
) -> DataFrame:
    """Group adjacent districts with no facilities in a layer into service deserts, and sum each one's population."""
    districts, borders = _load_counts_and_borders(Silver(spark, silver, gold))
    missing_layers = (
        "array_compact(array("
        + ", ".join(f"if({layer} = 0, '{layer}', NULL)" for layer in LAYERS)
        + "))"
    )
    unserved = Lookup.of(
        districts.selectExpr(
            "coddistrit", "population", f"{missing_layers} AS lacks"
        ).where("size(lacks) > 0")
    )
    for endpoint in "ab":
        borders = lookup_join(
            borders,
            unserved.select(f"coddistrit AS {endpoint}", f"lacks AS {endpoint}_lacks"),
            [endpoint],
        )
    # Treat the four layers as disjoint subgraphs so that one connected components run labels them all.
    edges = borders.selectExpr(
        "a", "b", "explode(array_intersect(a_lacks, b_lacks)) AS layer"
    )
    components = connected_components(
        edges.selectExpr("layer || '/' || a AS a", "layer || '/' || b AS b")
    )
    members = materialize(
        unserved.table.selectExpr("*", "explode(lacks) AS layer")
        .join(components, F.expr("node = layer || '/' || coddistrit"), "left")
        .selectExpr(
            "layer",
            "coddistrit",
            "population",
            "coalesce(substr(component, length(layer) + 2), coddistrit) AS desert_id",
        )
    )
    desert_totals = members.groupBy("layer", "desert_id").agg(
        F.expr("count(1) AS desert_districts"),
        F.expr("try_sum(population) AS desert_population"),
    )
    return lookup_join(
        members.drop("population"), desert_totals, ["layer", "desert_id"]
    )


def hops_to_hospital(spark: SparkSession, silver: str) -> DataFrame:
    """For each district, find the nearest district with a hospital and its shortest-path distance in hops."""
    tables = Silver(spark, silver)
    territory = tables.territory
    index, borders = run_concurrently(
        spark, lambda: territory.index, lambda: territory.borders
    )
    hospitals = tables.table("health_centres", "tipo", "geometry").where(
        "tipo = 'Hospital'"
    )
    nearest_sources = find_nearest_source(
        borders, index.count(hospitals).selectExpr("coddistrit AS node")
    )
    nearest_sources = nearest_sources.selectExpr(
        "node AS coddistrit", "hops", "source AS source_code"
    )
    return territory.districts.select("coddistrit").join(
        nearest_sources, "coddistrit", "left"
    )


def balanced_service_regions(
    spark: SparkSession, silver: str, target_population: int = 150_000
) -> DataFrame:
    """Group adjacent districts into compact regions of about ``target_population``, each with a health centre.

    A connected component that is too small or has no centre is merged into the nearest region and flagged
    ``detached``. Districts without a geometry cannot be assigned and get a null region.
    """
    tables = Silver(spark, silver, in_degrees=True)
    territory = tables.territory
    (index, districts), borders = run_concurrently(
        spark, territory.indexed_and_populated, lambda: territory.borders
    )
    measures = [
        index.count(tables.table("health_centres", "geometry")),
        measure_outlines(territory.shapes.edges(), territory.keys),
    ]
    zones = attach_measures(districts, measures, territory.keys).selectExpr(
        "coddistrit AS node",
        "greatest(population, 0) AS weight",
        "coalesce(facilities, 0) AS anchors",
        "x AS lon",
        "y AS lat",
    )
    members = materialize(
        grow_regions(materialize(zones), borders, target_population).selectExpr(
            "node AS coddistrit",
            "if(lon IS NULL, NULL, region) AS region_id",
            "detached",
            "weight AS population",
            "anchors AS health_centres",
        )
    )
    region_totals = members.groupBy("region_id").agg(
        F.expr("count(1) AS region_districts"),
        F.expr("try_sum(population) AS region_population"),
        F.expr("sum(health_centres) AS region_health_centres"),
    )
    return lookup_join(members, region_totals, ["region_id"], "left")


def _load_counts_and_borders(tables: Silver) -> list[DataFrame]:
    territory = tables.territory
    return run_concurrently(
        tables.spark, tables.facility_counts, lambda: territory.borders
    )
