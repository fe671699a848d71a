"""Approximate subsidised housing statistics with error bounds, and sampling for dot maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriometer.operators.geometry import explode_points, extract_lat_lon
from barriometer.operators.joins import Lookup, lookup_join, union_all
from barriometer.operators.ranking import top_n_per_group
from barriometer.operators.scanlines import count_on_scanlines
from barriometer.plans.access import nearest_health_centre
from barriometer.plans.silver import Silver
from barriometer.runtime import run_concurrently, repartition_small_scan

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%, so 5% is six standard errors.
_SKETCH_BITS = 14
# Bounds the relative rank error of quantiles at 1 / 2000.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50_m": 0.5, "p90_m": 0.9, "p99_m": 0.99}


def approx_district_counts(
    spark: SparkSession, silver: str, tolerance: float = 0.0002
) -> DataFrame:
    """Estimate homes per district. Only homes within ``tolerance`` degrees of a boundary can be misassigned."""
    tables = Silver(spark, silver, in_degrees=True)
    homes = extract_lat_lon(repartition_small_scan(tables.table("housing", "geometry")))
    counts = count_on_scanlines(homes, tables.territory.shapes, tolerance)
    zero_counts = tables.territory.pieces.selectExpr(
        "coddistrit", "0L AS points"
    ).dropna()
    return (
        counts.union(zero_counts)
        .groupBy("coddistrit")
        .agg(F.expr("sum(points) AS homes_estimate"))
    )


def approx_distinct_sites(spark: SparkSession, silver: str) -> DataFrame:
    """Estimate distinct building and developer counts to within 5%, per town and overall."""
    tables = Silver(spark, silver)
    homes = repartition_small_scan(
        tables.table("housing", "promotor_id", "geometry")
    ).selectExpr("*", "geometry AS place")
    town_assignments = _assign_towns(
        tables, homes, ["place", "promotor_id"]
    ).withColumnRenamed("place", "geometry")
    sites = explode_points(town_assignments, tables.territory.index.epsg).where(
        "_member = 0"
    )
    exploded = sites.selectExpr("*", "explode(array_append(towns, NULL)) AS codmuni")
    estimates = exploded.groupBy("codmuni").agg(
        F.expr("sum(copies) AS housing_rows"),
        F.expr(
            f"hll_sketch_estimate(hll_sketch_agg(xxhash64(_px, _py), {_SKETCH_BITS})) AS sites"
        ),
        F.expr(
            f"hll_sketch_estimate(hll_sketch_agg(promotor_id, {_SKETCH_BITS})) AS developers"
        ),
    )
    return _label_rollup_levels(
        estimates, zeros=["housing_rows", "sites", "developers"]
    )


def approx_distance_quantiles(spark: SparkSession, silver: str) -> DataFrame:
    """Estimate percentiles of the distance from homes to the nearest health centre, per town and overall."""
    tables = Silver(spark, silver)
    distances, town_assignments = run_concurrently(
        spark,
        lambda: nearest_health_centre(spark, silver),
        lambda: _assign_towns(
            tables, repartition_small_scan(tables.table("housing")), ["objectid"]
        ),
    )
    homes = distances.where("distance_m IS NOT NULL").join(
        town_assignments, "objectid", "left"
    )
    exploded = homes.selectExpr(
        "distance_m", "explode(array_append(coalesce(towns, array()), NULL)) AS codmuni"
    )
    percentile_expr = f"percentile_approx(distance_m, array{tuple(_QUANTILES.values())}, {_QUANTILE_ACCURACY})"
    quantiles = [
        F.expr(f"{percentile_expr}[{i}] AS {name}") for i, name in enumerate(_QUANTILES)
    ]
    return _label_rollup_levels(
        exploded.groupBy("codmuni").agg(F.expr("count(1) AS homes"), *quantiles),
        zeros=["homes"],
    )


def sample_map_points(
    spark: SparkSession, silver: str, size: int = 50, seed: int = 42
) -> DataFrame:
    """Sample up to ``size`` homes per district, each weighted by the number of homes it represents.

    Sampling uses a seeded hash of each home, so the result is independent of partitioning.
    """
    homes = Silver(spark, silver).home_districts()
    sampled = top_n_per_group(
        homes,
        f"xxhash64({seed}L, coddistrit, objectid), objectid",
        ["coddistrit"],
        size,
        "draw",
    )
    numbered = sampled.selectExpr(
        "*",
        "bigint(row_number() OVER (PARTITION BY coddistrit ORDER BY objectid)) AS slot",
    )
    weights = homes.groupBy("coddistrit").agg(
        F.expr(f"count(1) / least(count(1), {size}) AS weight")
    )
    return numbered.join(weights, "coddistrit").select(
        "coddistrit", "slot", "objectid", "weight"
    )


def _assign_towns(tables: Silver, homes: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return each group's containing ``towns`` and row count (``copies``). The keys must determine the geometry."""
    territory = tables.territory
    index, towns = run_concurrently(
        tables.spark,
        lambda: territory.index,
        lambda: Lookup.of(territory.districts.select("coddistrit", "codmuni")),
    )
    assigned = lookup_join(index.tally(homes, group_keys), towns, ["coddistrit"])
    return assigned.groupBy(*group_keys).agg(
        F.expr("collect_set(codmuni) AS towns"), F.expr("max(facilities) AS copies")
    )


def _label_rollup_levels(aggregates: DataFrame, zeros: list[str]) -> DataFrame:
    """Label each row's rollup level. The grand total row (null town) is included even when there are no homes."""
    default_total = aggregates.sparkSession.range(0, 1, 1, 1).selectExpr(
        *(f"0L AS {name}" for name in zeros)
    )
    with_total = (
        union_all([aggregates, default_total])
        .groupBy("codmuni")
        .agg(*(F.max(name).alias(name) for name in aggregates.columns[1:]))
    )
    return with_total.selectExpr("if(codmuni IS NULL, 'all', 'town') AS level", "*")
