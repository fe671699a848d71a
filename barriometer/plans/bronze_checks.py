"""Data quality checks to run on downloaded GeoJSON files before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriometer.functions.geometry import POLYGON_TYPES
from barriometer.functions.sql import text
from barriometer.plans.silver import Silver
from barriometer.runtime import materialize, run_folder, repartition_small_scan
from barriometer.sources import geojson
from barriometer.sources.parquet import write_table

# The district to spot-check. It consists of multiple polygons, which makes it prone to counting errors.
SPOT_CHECK_CODE = "17"


def audit_bronze_files(
    spark: SparkSession, downloads: str, district_code: str = SPOT_CHECK_CODE
) -> DataFrame:
    """Report each file's status, CRS, feature count and number of features that declare ``district_code``."""
    features = geojson.parse_properties(
        _read_features(spark, downloads, keep_files=True)
    )
    return features.groupBy("file_path", "status", "epsg").agg(
        F.expr(f"if({geojson.PARSED}, count(feature_no), NULL) AS features"),
        F.expr(
            f"if({geojson.PARSED}, count_if({_has_district_code_sql(district_code)}), NULL)"
        ).alias(f"in_district_{district_code}"),
    )


def bronze_district_features(
    spark: SparkSession, downloads: str, district_code: str = SPOT_CHECK_CODE
) -> DataFrame:
    """Return the features that :func:`audit_bronze_files` counts for ``district_code``, with their names."""
    features = geojson.parse_properties(_read_features(spark, downloads))
    return features.where(_has_district_code_sql(district_code)).selectExpr(
        "file_path", "feature_no", f"{property_text('nombre')} AS nombre"
    )


def profile_bronze_properties(spark: SparkSession, downloads: str) -> DataFrame:
    """Profile each layer's schema across towns, counting spelling variants and values by JSON type per property."""
    features = geojson.parse_properties(_read_features(spark, downloads))
    json_types = ("null", "string", "number", "boolean", "nested")
    counts_per_file = (
        features.selectExpr("layer", "file_path", "inline(properties)")
        .groupBy("layer", "file_path", "name")
        .agg(
            *(
                F.expr(f"count_if(type = '{json_type}') AS {json_type}_values")
                for json_type in json_types
            )
        )
    )
    return counts_per_file.groupBy(
        "layer", F.expr(geojson.column_name("name")).alias("property")
    ).agg(
        F.expr("count(DISTINCT name) AS spellings"),
        F.expr("count(DISTINCT file_path) AS files"),
        *(
            F.expr(f"sum({json_type}_values) AS {json_type}_values")
            for json_type in json_types
        ),
    )


def validate_bronze_geometries(
    spark: SparkSession, downloads: str, quarantine_path: str | None = None
) -> DataFrame:
    """Validate each feature's geometry and return its ``verdict``, writing failures to a quarantine table."""
    features = _read_features(spark, downloads).selectExpr("*", "geometry AS original")
    parsed = geojson.parse_geometry(features).selectExpr(
        "file_path",
        "feature_no",
        "kind",
        "verdict",
        f"inline(array(if(verdict != 'ok' OR kind IN {POLYGON_TYPES}, struct(geometry, original, properties), NULL)))",
    )
    validated = materialize(
        geojson.mark_crossings(materialize(parsed)).selectExpr(
            "* EXCEPT (geometry, original, properties)",
            "if(verdict = 'ok', NULL, to_json(original)) AS geometry_json",
            "if(verdict = 'ok', NULL, properties) AS properties_json",
        )
    )
    write_table(
        validated.where("verdict != 'ok'"),
        quarantine_path or run_folder(spark, "quarantine"),
    )
    return validated.select("file_path", "feature_no", "kind", "verdict")


def read_validated_files(tables: Silver) -> DataFrame:
    """Read and parse the downloaded GeoJSON files, adding a validation status to each."""
    return geojson.check_layer_files(
        repartition_small_scan(tables.table("geojson_files", "file_path", "file_text"))
    )


def property_text(column: str) -> str:
    """Return SQL for the text value of the parsed property whose name normalizes to ``column``."""
    return f"get(filter(properties, p -> {geojson.column_name('p.name')} = {text(column)}), 0).text"


def _read_features(
    spark: SparkSession, downloads: str, keep_files: bool = False
) -> DataFrame:
    return geojson.explode_features(
        read_validated_files(Silver(spark, downloads)), keep_files
    )


def _has_district_code_sql(district_code: str) -> str:
    return f"exists(properties, p -> p.type = 'string' AND p.text = {text(district_code)} AND lower(p.name) = 'coddistrit')"
