"""Spatial clustering of facilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriometer.functions.text import fold_category_compact
from barriometer.operators.clustering import single_linkage_clusters, density_clusters
from barriometer.operators.joins import lookup_join
from barriometer.operators.proximity import with_site
from barriometer.plans.silver import Silver
from barriometer.runtime import materialize, repartition_small_scan


def housing_clusters(
    spark: SparkSession, silver: str, radius_m: float = 150, min_homes: int = 25
) -> DataFrame:
    """Cluster subsidised housing by density, ignoring district boundaries."""
    homes = (
        Silver(spark, silver).home_sites().dropna().withColumnRenamed("objectid", "id")
    )
    return density_clusters(homes, radius_m, min_homes).selectExpr(
        "id AS objectid", "role", "cluster AS cluster_id"
    )


def duplicate_social_centres(
    spark: SparkSession, silver: str, radius_m: float = 50
) -> DataFrame:
    """Assign a shared entity ID to duplicate social centre records, matched by proximity and normalised name."""
    centres = with_site(
        repartition_small_scan(
            Silver(spark, silver).table(
                "social_centres", "objectid", "equipamien", "geometry"
            )
        )
    )
    records = materialize(
        centres.select(
            F.col("objectid").alias("id"),
            "lon",
            "lat",
            fold_category_compact("equipamien").alias("name"),
        )
    )
    is_matchable = "coalesce(name != '' AND lon IS NOT NULL, false)"
    clustered = single_linkage_clusters(
        records.where(is_matchable), radius_m, within=["name"]
    )
    with_cluster_size = lookup_join(
        clustered,
        clustered.groupBy("cluster").agg(F.expr("count(1) AS records")),
        ["cluster"],
    )
    singletons = records.where(f"NOT {is_matchable}").selectExpr(
        "id", "id AS cluster", "1L AS records"
    )
    return (
        with_cluster_size.select("id", "cluster", "records")
        .union(singletons)
        .toDF("objectid", "entity_id", "records")
    )
