"""Assign facilities to districts, and report unassigned facilities and location mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriometer.functions import geometry as geo
from barriometer.functions import sphere
from barriometer.functions.crs import WGS84
from barriometer.functions.sql import double, finite
from barriometer.functions.text import contains_text
from barriometer.operators import breakdown
from barriometer.operators.containment import ON_BORDER, ZoneIndex, spatial_join
from barriometer.operators.dissolve import dissolve
from barriometer.operators.geometry import transform_coordinates, explode_points
from barriometer.operators.joins import Lookup, lookup_join, union_all
from barriometer.operators.overlay import find_zones_within_distance
from barriometer.operators.proximity import sites
from barriometer.operators.shapes import Shapes
from barriometer.plans.districts import METRIC_CRS
from barriometer.plans.silver import LAYERS, PROMOTER, REGIME, USE, Silver
from barriometer.runtime import run_concurrently, materialize, repartition_small_scan

# Layers that also publish projected coordinates in metres, and the valid range for those coordinates.
_LAYERS_WITH_XY = ("health_centres", "social_centres")
_VALID_XY_CONDITION = "x BETWEEN -1000000 AND 1500000 AND y BETWEEN 1 AND 9000000"
# In degrees. Districts whose distances differ by at most this much are treated as tied.
_TIE_TOLERANCE = 1e-12


def assign_facilities(spark: SparkSession, silver: str) -> DataFrame:
    """Left join each facility row to every district that contains it."""
    tables = Silver(spark, silver)
    features = union_all(
        [
            _get_centres_with_declared_code(tables),
            tables.facilities("objectid", layers=LAYERS[1:]),
        ]
    )
    assigned, district_names = run_concurrently(
        spark,
        lambda: tables.territory.index.assign(repartition_small_scan(features), "left"),
        lambda: Lookup.of(
            tables.territory.districts.selectExpr(
                "coddistrit", "nombre AS district_name"
            )
        ),
    )
    with_names = lookup_join(assigned, district_names, ["coddistrit"], "left")
    return with_names.select(
        "layer", "objectid", "declared_code", "coddistrit", "district_name"
    )


def health_centres_with_district(spark: SparkSession, silver: str) -> DataFrame:
    """Spatially join health centres to their districts. Conflicting district columns get the suffix ``_distrito``."""
    tables = Silver(spark, silver)
    districts = materialize(
        dissolve(tables.table("districts"), ["coddistrit"], "row_id").drop("row_id")
    )
    centres = tables.table(
        "health_centres", "objectid", "nombre", "tipo", "coddistrit", "geometry"
    )
    return spatial_join(
        centres, districts, "coddistrit", suffixes=("", "_distrito")
    ).drop("geometry")


def assign_projected_points(spark: SparkSession, silver: str) -> DataFrame:
    """Assign facilities to districts using their published projected coordinates instead of their geometry."""
    tables = Silver(spark, silver)
    reprojected = _with_xy_in_degrees(
        repartition_small_scan(
            tables.facilities("objectid", "x", "y", layers=_LAYERS_WITH_XY).drop(
                "geometry"
            )
        )
    )
    points = reprojected.selectExpr(
        "layer",
        "objectid",
        "xy_lon",
        "xy_lat",
        f"{geo.point('xy_lon', 'xy_lat')} AS geometry",
    )
    assigned = tables.territory.index.assign(points, "left")
    return assigned.selectExpr(
        "layer", "objectid", "coddistrit", "xy_lon AS lon", "xy_lat AS lat"
    )


def count_by_category(spark: SparkSession, silver: str) -> DataFrame:
    """Count schools and homes by district and normalized category, in long format, including unexpected categories."""
    tables = Silver(spark, silver)
    schools = tables.facilities("regimen", layers=["schools"])
    features = repartition_small_scan(
        union_all([schools, tables.facilities("tipopromo", "uso", layers=["housing"])])
    )
    counts = breakdown.count_by_category(
        tables.territory.index, features, [REGIME, PROMOTER, USE]
    )
    return counts.where("attribute IS NOT NULL").select(
        "attribute", "coddistrit", "category", "facilities"
    )


def district_drilldown(
    spark: SparkSession, silver: str, search: str = "masies de"
) -> DataFrame:
    """Return the health centres in districts whose name contains ``search``. Only those districts are indexed."""
    tables = Silver(spark, silver)
    districts = tables.territory.districts.where(contains_text("nombre", search))
    district_names = Lookup.of(
        districts.selectExpr("coddistrit", "nombre AS district_name")
    )
    pieces = lookup_join(
        tables.territory.pieces, district_names, ["coddistrit"], "left_semi"
    )
    centres = tables.table("health_centres", "objectid", "nombre", "tipo", "geometry")
    assigned = ZoneIndex.of(Shapes.of(pieces, ["coddistrit"])).tally(
        centres, by=["objectid", "nombre", "tipo"]
    )
    return lookup_join(assigned, district_names, ["coddistrit"]).selectExpr(
        "objectid", "coddistrit", "district_name", "nombre AS centre_name", "tipo"
    )


def audit_gold_joins(spark: SparkSession, silver: str) -> DataFrame:
    """Reconcile each layer's row counts before and after the spatial join and the name join, with grand totals."""
    tables = Silver(spark, silver)
    territory = tables.territory
    features = tables.facilities()
    keyed_features = repartition_small_scan(features).selectExpr(
        "*", "geometry AS place"
    )
    matches, districts = run_concurrently(
        spark,
        lambda: materialize(
            territory.index.tally(keyed_features, by=["layer", "place"])
        ),
        lambda: territory.populated,
    )
    district_totals = districts.selectExpr(
        "count(1) AS districts",
        f"count_if({finite('poblacion_2024')}) AS districts_with_population",
        "try_sum(population) AS total_population",
    )
    metric_dfs = [
        features.groupBy("layer").agg(F.expr("count(1) AS input_rows")),
        matches.groupBy("layer", "place").agg(
            F.expr("max(facilities) AS assigned_rows"),
            F.expr("sum(facilities) AS assignments"),
        ),
        matches.selectExpr(
            "layer", "coddistrit", "1L AS districts_with_facilities"
        ).distinct(),
        district_totals.selectExpr("*", f"explode(array{LAYERS}) AS layer"),
    ]
    metric_names = (
        "input_rows",
        "assigned_rows",
        "assignments",
        "districts",
        "districts_with_facilities",
        "districts_with_population",
        "total_population",
    )
    return (
        union_all(metric_dfs)
        .groupBy("layer")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_names))
    )


def declared_district_mismatches(spark: SparkSession, silver: str) -> DataFrame:
    """Return health centres whose declared district code matches no containing district, with the reason."""
    tables = Silver(spark, silver)
    centres = _get_centres_with_declared_code(tables)
    index, known_codes = run_concurrently(
        spark,
        lambda: tables.territory.index,
        lambda: Lookup.of(
            tables.territory.districts.selectExpr(
                "coddistrit AS declared_code", "true AS known"
            )
        ),
    )
    assigned = (
        index.tally(centres, by=["objectid", "declared_code"])
        .groupBy("objectid")
        .agg(
            F.expr("min(coddistrit) AS located_code"),
            F.expr("bool_or(coddistrit = declared_code) AS agrees"),
        )
    )
    declared = lookup_join(
        centres.drop("geometry"), known_codes, ["declared_code"], "left"
    )
    reason_sql = """CASE WHEN declared_code IS NULL THEN 'undeclared' WHEN known IS NULL THEN 'unknown_code'
        WHEN located_code IS NULL THEN 'unassigned' ELSE 'elsewhere' END AS reason"""
    mismatches = declared.join(assigned, "objectid", "left").where("agrees IS NOT TRUE")
    return mismatches.selectExpr(
        "objectid", "declared_code", "located_code", reason_sql
    )


def coordinate_mismatches(
    spark: SparkSession, silver: str, tolerance_m: float = 50
) -> DataFrame:
    """Return facilities whose projected coordinates or map marker are more than ``tolerance_m`` from their geometry."""
    features = Silver(spark, silver).facilities(
        "objectid", "x", "y", "geo_point_2d", layers=_LAYERS_WITH_XY
    )
    unpivot_sql = f"""stack(2,
        'xy', xy_lon, xy_lat, xy_lon IS NOT NULL,
        'marker', geo_point_2d.lon, geo_point_2d.lat, {sphere.is_valid_lon_lat("geo_point_2d.lon", "geo_point_2d.lat")}
    ) AS (source, other_lon, other_lat, present)"""
    distance_sql = sphere.distance_m("lon", "lat", "other_lon", "other_lat")
    coordinate_pairs = (
        _with_xy_in_degrees(sites(features))
        .selectExpr("*", unpivot_sql)
        .where("present")
    )
    return coordinate_pairs.selectExpr(
        "layer", "objectid", "source", f"{distance_sql} AS distance_m"
    ).where(f"distance_m > {double(tolerance_m)}")


def unassigned_facilities(
    spark: SparkSession, silver: str, max_distance_deg: float = 0.01
) -> DataFrame:
    """Return unassigned facilities with the reason and, for points, the nearest district within ``max_distance_deg``."""
    tables = Silver(spark, silver, in_degrees=True)
    index = tables.territory.index
    unassigned = index.assign(
        repartition_small_scan(tables.facilities("objectid")), "left"
    ).where("coddistrit IS NULL")
    first_points = explode_points(
        unassigned.drop("coddistrit").distinct(), index.epsg
    ).where("coalesce(_member, 0) = 0")
    facilities = materialize(
        first_points.selectExpr(
            "layer",
            "objectid",
            "CASE WHEN _px + _py IS NULL THEN 'no_geometry' WHEN _members > 1 THEN 'several_points' END AS reason",
            "if(reason IS NULL, _px, NULL) AS lon",
            "if(reason IS NULL, _py, NULL) AS lat",
            "geometry",
        )
    )
    points = facilities.where("reason IS NULL").select("lon", "lat", "geometry")
    border_points = index.relate(points).where(f"relation = {ON_BORDER}")
    distances = union_all(
        [
            border_points.selectExpr(
                "lon", "lat", "coddistrit", "0D AS gap", "true AS on_border"
            ).distinct(),
            find_zones_within_distance(
                points, tables.territory.shapes, max_distance_deg
            ),
        ]
    )
    nearest_districts = (
        distances.selectExpr("*", "min(gap) OVER (PARTITION BY lon, lat) AS least_gap")
        .where(f"gap <= least_gap + {double(_TIE_TOLERANCE)}")
        .groupBy("lon", "lat")
        .agg(
            F.expr("min(coddistrit) AS nearest_code"),
            F.expr("min(gap) AS gap"),
            F.expr("max(on_border) AS on_border"),
        )
    )
    return lookup_join(
        facilities, nearest_districts, ["lon", "lat"], "left"
    ).selectExpr(
        "layer",
        "objectid",
        "coalesce(reason, if(on_border, 'on_border', 'outside')) AS reason",
        "nearest_code",
        "gap",
    )


def _get_centres_with_declared_code(tables: Silver) -> DataFrame:
    """Return the health centres with their published district code renamed to ``declared_code``."""
    centres = tables.facilities("objectid", "coddistrit", layers=["health_centres"])
    return centres.withColumnRenamed("coddistrit", "declared_code")


def _with_xy_in_degrees(facilities: DataFrame) -> DataFrame:
    """Add ``xy_lon`` and ``xy_lat`` in WGS84; null where the projected coordinates are missing or out of range."""
    validated = facilities.withColumns(
        {axis: F.expr(f"if({_VALID_XY_CONDITION}, {axis}, NULL)") for axis in "xy"}
    )
    return transform_coordinates(
        validated, "x", "y", METRIC_CRS, WGS84, into=("xy_lon", "xy_lat")
    )
