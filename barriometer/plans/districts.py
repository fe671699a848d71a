"""Jobs that dissolve, measure, overlay and simplify district geometries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriometer.functions import geometry as geo
from barriometer.functions.sql import double
from barriometer.kernels.rings import simplify
from barriometer.operators.dissolve import (
    measure_outlines,
    merged_geometry,
    outline_edges,
)
from barriometer.operators.geometry import (
    make_arrow_udf,
    decode_geometry,
    encode_geometry,
    reproject,
)
from barriometer.operators.graph import symmetrize_edges
from barriometer.operators.joins import Lookup, lookup_join
from barriometer.operators.overlay import (
    SLIVER_AREA,
    area_per_cell,
    compute_intersection_areas,
)
from barriometer.operators.shapes import Shapes
from barriometer.plans.silver import Silver
from barriometer.runtime import (
    run_concurrently,
    materialize,
    run_folder,
    repartition_small_scan,
)
from barriometer.sources.parquet import read_geoparquet, write_geoparquet

# ETRS89 / UTM zone 30N, the CRS that publishers use for coordinates in metres.
METRIC_CRS = 25830

_SHAPE_MEASURES = (
    "bigint(coalesce(array_size(geometry.parts), 0)) AS polygons",
    f"bigint(coalesce(array_size({geo.rings('geometry')}) - array_size(geometry.parts), 0)) AS holes",
    f"{geo.area('geometry')} AS area",
    f"{geo.perimeter('geometry')} AS perimeter",
)


def dissolve_districts(
    spark: SparkSession, silver: str, output: str | None = None
) -> DataFrame:
    """Dissolve each district's pieces into one geometry, write GeoParquet, and return metrics for the output."""
    output = output or run_folder(spark, "districts")
    territory = Silver(spark, silver).territory
    dissolved = territory.districts.drop("row_id").join(
        merged_geometry(territory.shapes), "coddistrit", "left"
    )
    write_geoparquet(dissolved, output)
    return read_geoparquet(spark, output).selectExpr(
        "coddistrit",
        "nombre",
        "codmuni",
        "source_rows",
        *_SHAPE_MEASURES,
        *geo.bounds("geometry"),
    )


def town_outlines(
    spark: SparkSession, silver: str, output: str | None = None
) -> DataFrame:
    """Dissolve districts into town outlines and write them as GeoParquet. Holes are gaps in district coverage."""
    output = output or run_folder(spark, "towns")
    pieces = (
        Silver(spark, silver)
        .table("districts", "codmuni", "coddistrit", "geometry")
        .dropna(subset=["coddistrit"])
    )
    towns = pieces.groupBy("codmuni").agg(
        F.expr("count(DISTINCT coddistrit) AS districts")
    )
    write_geoparquet(
        towns.join(merged_geometry(Shapes.of(pieces, ["codmuni"])), "codmuni", "left"),
        output,
    )
    return read_geoparquet(spark, output).selectExpr(
        "codmuni", "districts", *_SHAPE_MEASURES
    )


def reproject_districts(
    spark: SparkSession, silver: str, output: str | None = None, epsg: int = METRIC_CRS
) -> DataFrame:
    """Reproject district pieces to a metric CRS, write GeoParquet, and return metrics in hectares and metres."""
    output = output or run_folder(spark, "projected")
    pieces = decode_geometry(
        repartition_small_scan(Silver(spark, silver).table("districts")),
        geo.POLYGON_TYPES,
    )
    write_geoparquet(reproject(pieces, epsg), output)
    return read_geoparquet(spark, output).selectExpr(
        "row_id",
        "coddistrit",
        f"coalesce({geo.vertex_count('geometry')}, 0) AS vertices",
        f"{geo.area('geometry')} / 10000 AS area_ha",
        f"{geo.perimeter('geometry')} AS perimeter_m",
        *geo.bounds("geometry", ("min_x", "min_y", "max_x", "max_y")),
    )


def simplify_district_borders(
    spark: SparkSession, silver: str, tolerance: float = 0.0001
) -> DataFrame:
    """Simplify each district piece for web maps, displacing boundaries by at most ``tolerance`` degrees."""
    pieces = repartition_small_scan(
        Silver(spark, silver).table("districts", "row_id", "coddistrit", "geometry")
    )
    simplify_udf = make_arrow_udf(
        simplify,
        f"struct<geometry:{geo.GEOMETRY_TYPE},error:double>",
        tolerance=tolerance,
    )
    simplified = reproject(decode_geometry(pieces, geo.POLYGON_TYPES)).withColumn(
        "thinned", simplify_udf("geometry")
    )
    return encode_geometry(
        simplified.selectExpr(
            "row_id",
            "coddistrit",
            f"bigint(coalesce(array_size({geo.rings('geometry')}), 0)) AS rings",
            f"coalesce({geo.vertex_count('geometry')}, 0) AS vertices_before",
            f"coalesce({geo.vertex_count('thinned.geometry')}, 0) AS vertices_after",
            "thinned.error AS max_error",
            "thinned.geometry",
        )
    )


def district_overlaps(spark: SparkSession, silver: str) -> DataFrame:
    """Find overlapping district pairs, which double-count facilities in the overlap. Areas are in square degrees."""
    shapes = Silver(spark, silver, in_degrees=True).territory.shapes
    outlines = materialize(outline_edges(shapes))
    intersections, areas = run_concurrently(
        spark,
        lambda: compute_intersection_areas(
            outlines, shapes, "a.coddistrit < b.coddistrit"
        ),
        lambda: Lookup.of(measure_outlines(outlines, shapes.keys)),
    )
    pairs = intersections.where(f"area > {double(SLIVER_AREA)}").selectExpr(
        "a.coddistrit AS code_a", "b.coddistrit AS code_b", "area AS overlap_area"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, areas.select(f"coddistrit AS code_{side}", "area"), [f"code_{side}"]
        )
        pairs = pairs.selectExpr(
            "* EXCEPT (area)",
            f"least(try_divide(overlap_area, area), 1D) AS share_{side}",
        )
    return pairs


def district_neighbours(spark: SparkSession, silver: str) -> DataFrame:
    """Return each district's touching or overlapping neighbours, flagging those in the same town."""
    territory = Silver(spark, silver).territory
    borders, towns = run_concurrently(
        spark,
        lambda: territory.borders,
        lambda: Lookup.of(territory.districts.select("coddistrit", "codmuni")),
    )
    pairs = symmetrize_edges(borders)
    for side in "ab":
        pairs = lookup_join(
            pairs,
            towns.select(f"coddistrit AS {side}", f"codmuni AS town_{side}"),
            [side],
        )
    return pairs.selectExpr(
        "a AS coddistrit", "b AS neighbour", "town_a = town_b AS same_town"
    )


def population_grid(spark: SparkSession, silver: str, level: int = -7) -> DataFrame:
    """Allocate district populations to square grid cells of ``2 ** level`` degrees using areal weighting."""
    territory = Silver(spark, silver, in_degrees=True).territory
    outlines, districts = run_concurrently(
        spark,
        lambda: materialize(outline_edges(territory.shapes)),
        lambda: territory.populated,
    )
    densities = measure_outlines(outlines, territory.keys).join(
        districts.where("population > 0"), "coddistrit"
    )
    cell_intersections = lookup_join(
        area_per_cell(outlines, territory.keys, level).where(
            f"area > {double(SLIVER_AREA)}"
        ),
        densities.selectExpr("coddistrit", "try_divide(population, area) AS density"),
        territory.keys,
    )
    return cell_intersections.groupBy(
        F.col("cx").alias("cell_x"), F.col("cy").alias("cell_y")
    ).agg(F.expr("count(1) AS districts"), F.expr("sum(density * area) AS population"))
