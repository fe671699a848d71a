"""Export jobs for web maps and downloads."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from barriometer.functions import geometry as geo
from barriometer.functions import sphere, tiles
from barriometer.functions.crs import get_crs, alias_with_crs
from barriometer.functions.rates import per_capita_rate_or_zero
from barriometer.functions.sql import double, quoted
from barriometer.operators.geometry import decode_geometry, extract_lat_lon
from barriometer.operators.joins import union_all
from barriometer.operators.vector_tiles import build_vector_tiles
from barriometer.plans.gold import HEALTH_CENTRES, zone_density
from barriometer.plans.silver import LAYERS, Silver
from barriometer.runtime import run_concurrently, run_folder, repartition_small_scan
from barriometer.sources.geo_metadata import BOX_COLUMN, BOX_FIELDS
from barriometer.sources.geojson import parse_geometry
from barriometer.sources.geojson_export import (
    write_feature_collections,
    write_map_layer,
)
from barriometer.sources.parquet import read_table, write_geoparquet, write_table
from barriometer.sources.versions import resolve_table_path

Window = tuple[float, float, float, float]


def export_map_layer(
    spark: SparkSession,
    silver: str,
    output: str | None = None,
    fields: Mapping[str, str] = HEALTH_CENTRES.tooltip,
) -> DataFrame:
    """Write the health gold table as newline-delimited GeoJSON, then read back and return the features.

    ``fields`` maps gold columns to their tooltip labels.
    """
    output = output or run_folder(spark, "map")
    tables = Silver(spark, silver)
    gold = zone_density(
        tables.territory, HEALTH_CENTRES, tables.table("health_centres", "geometry")
    )
    write_map_layer(gold, output, "coddistrit", fields)

    properties = StructType(
        [
            StructField(label, gold.schema[name].dataType)
            for name, label in fields.items()
        ]
    )
    schema = StructType.fromDDL("id string, geometry variant").add(
        "properties", properties
    )
    lines = repartition_small_scan(spark.read.text(resolve_table_path(spark, output)))
    features = parse_geometry(
        lines.select("value", F.inline(F.array(F.from_json("value", schema))))
    )
    return features.selectExpr(
        "id AS coddistrit",
        "value AS feature",
        *(
            f"properties.{quoted(label)} AS {quoted(name)}"
            for name, label in fields.items()
        ),
        f"{geo.area('geometry')} AS area",
    )


def export_feature_collections(
    spark: SparkSession, silver: str, output: str | None = None, page_size: int = 5000
) -> DataFrame:
    """Write each district's homes as FeatureCollection files paginated by ``page_size``, and summarise each file."""
    output = output or run_folder(spark, "collections")
    tables = Silver(spark, silver)
    fields = ["objectid", "tipopromo", "uso", "direccion"]
    housing = repartition_small_scan(tables.table("housing")).selectExpr(
        "*", "geometry AS place"
    )
    homes = tables.territory.index.tally(
        housing, by=[*fields, "place"]
    ).withColumnRenamed("place", "geometry")
    write_feature_collections(
        homes, output, "coddistrit", "objectid", fields, page_size, geo.POINT_TYPES
    )

    schema = "coddistrit string, page_no bigint, features array<struct<properties:struct<objectid:bigint,uso:string>>>"
    pages = spark.read.json(
        resolve_table_path(spark, output), schema, multiLine=True, mode="FAILFAST"
    )
    return pages.selectExpr("*", "features.properties AS homes").selectExpr(
        "coddistrit",
        "page_no",
        "bigint(size(homes)) AS features",
        "element_at(homes, 1).objectid AS first_objectid",
        "element_at(homes, -1).objectid AS last_objectid",
        "bigint(size(filter(homes, home -> home.uso IS NULL))) AS null_uses",
    )


def facilities_in_window(
    spark: SparkSession,
    silver: str,
    output: str | None = None,
    window: Window = (-2.69, 40.21, -2.55, 40.30),
) -> DataFrame:
    """Publish the facility layers, then query the output by the bounding box ``window`` (west, south, east, north)."""
    output = output or run_folder(spark, "published")
    tables = Silver(spark, silver)

    def publish_and_read(layer: str) -> DataFrame:
        publish_points(tables.table(layer), f"{output}/{layer}")
        return read_window(spark, f"{output}/{layer}", window).selectExpr(
            f"'{layer}' AS layer", "objectid", "lon", "lat"
        )

    return union_all(
        run_concurrently(spark, *(partial(publish_and_read, layer) for layer in LAYERS))
    )


def publish_points(layer: DataFrame, table: str) -> None:
    """Write a point layer as Z-ordered GeoParquet with a bounding box column for fast spatial queries."""
    # The row number is a tiebreaker that lets rows at a skewed location be split across partitions.
    with_coordinates = extract_lat_lon(
        layer.selectExpr(
            "struct(*) AS row", "monotonically_increasing_id() AS number", "geometry"
        )
    )
    sort_keys = [F.expr(sphere.z_order("lon", "lat")), "number"]
    ordered = with_coordinates.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    decoded = decode_geometry(
        ordered.selectExpr("row.*", "row.geometry AS _stored"), geo.POINT_TYPES
    )
    with_bbox = decoded.selectExpr(
        "*", f"struct({', '.join(geo.bounds('geometry', BOX_FIELDS))}) AS {BOX_COLUMN}"
    )
    write_geoparquet(
        with_bbox.withColumn(
            "geometry", alias_with_crs("_stored", get_crs(layer))
        ).drop("_stored"),
        table,
    )


def read_window(spark: SparkSession, table: str, window: Window) -> DataFrame:
    """Read a published layer's rows with a point in ``window``, adding the first match's ``lon`` and ``lat``.

    The bounding box predicate is pushed down to the Parquet reader, which skips row groups outside the window.
    """
    west, south, east, north = map(double, window)
    xmin, ymin, xmax, ymax = (f"{BOX_COLUMN}.{field}" for field in BOX_FIELDS)
    candidates = read_table(spark, table).where(
        f"{xmax} >= {west} AND {xmin} <= {east} AND {ymax} >= {south} AND {ymin} <= {north}"
    )
    in_window = f"v.x BETWEEN {west} AND {east} AND v.y BETWEEN {south} AND {north}"
    matching_points = f"filter({geo.vertices('geometry')}, v -> {in_window})"
    return decode_geometry(candidates, geo.POINT_TYPES).selectExpr(
        "*", f"inline(slice({matching_points}, 1, 1)) AS (lon, lat)"
    )


def map_tile_counts(spark: SparkSession, silver: str, max_zoom: int = 16) -> DataFrame:
    """Compute facility counts and mean positions per map tile at every zoom level, rolling up from ``max_zoom``."""
    points = extract_lat_lon(
        repartition_small_scan(Silver(spark, silver).facilities())
    ).where(tiles.in_mercator_bounds("lon", "lat"))
    max_zoom_tiles = points.groupBy(
        "layer",
        F.expr(f"floor({tiles.normalized_mercator_x('lon')} * {2**max_zoom}) AS x"),
        F.expr(f"floor({tiles.normalized_mercator_y('lat')} * {2**max_zoom}) AS y"),
    ).agg(
        F.expr("count(1) AS facilities"),
        F.expr("sum(lon) AS lon"),
        F.expr("sum(lat) AS lat"),
    )
    pyramid = max_zoom_tiles.selectExpr(
        "*", f"explode(sequence(0L, {max_zoom}L)) AS zoom"
    )
    parent_tile_coords = [
        F.expr(f"shiftright({axis}, int({max_zoom} - zoom)) AS tile_{axis}")
        for axis in "xy"
    ]
    return pyramid.groupBy("layer", "zoom", *parent_tile_coords).agg(
        F.expr("sum(facilities) AS facilities"),
        *(
            F.expr(f"sum({axis}) / sum(facilities) AS mean_{axis}")
            for axis in ("lon", "lat")
        ),
    )


def district_vector_tiles(
    spark: SparkSession,
    silver: str,
    output: str | None = None,
    min_zoom: int = 5,
    max_zoom: int = 14,
    gold: str | None = None,
) -> DataFrame:
    """Write the districts with their indicators as a table of vector tiles, from country to street level."""
    output = output or run_folder(spark, "tiles")
    tables = Silver(spark, silver, gold)
    territory = tables.territory
    counts, geometries = run_concurrently(
        spark, tables.facility_counts, lambda: territory.geometry
    )
    rates = [
        per_capita_rate_or_zero(layer, "population").alias(f"{layer}_per_10k")
        for layer in LAYERS
    ]
    districts = counts.select(
        "coddistrit", "nombre", "population", *LAYERS, *rates
    ).join(geometries, "coddistrit")
    write_table(
        build_vector_tiles(districts, "districts", range(min_zoom, max_zoom + 1)),
        output,
    )
    return read_table(spark, output)
