"""Build a vector tile pyramid from a polygon layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriometer.functions import geometry as geo
from barriometer.functions import tiles
from barriometer.functions.sql import double, quoted
from barriometer.kernels import mvt
from barriometer.operators.geometry import (
    make_arrow_udf,
    decode_geometry,
    with_columns_evaluated_once,
    reproject,
)
from barriometer.operators.joins import lookup_join
from barriometer.runtime import materialize, shuffle_partitions

TILE_COLUMNS = ("zoom", "tile_x", "tile_y")


def build_vector_tiles(
    layer: DataFrame, layer_name: str, zooms: range, features_per_part: int = 20_000
) -> DataFrame:
    """Return one row per ``zoom``, ``tile_x``, ``tile_y`` and ``part``, with a ``features`` count and ``tile`` bytes.

    Each polygon becomes a feature with the layer's other columns as properties. Dense tiles are split across
    tasks into parts of about ``features_per_part`` features. Concatenating the bytes in ``part`` order gives the
    full tile, which always has a single layer named ``layer_name``. Polygons are clipped to the Web Mercator extent.
    """
    properties = [quoted(column) for column in layer.columns if column != "geometry"]
    num_partitions = shuffle_partitions(layer.sparkSession)
    draw_udf = make_arrow_udf(mvt.draw_polygons, "binary")
    encode_udf = make_arrow_udf(mvt.encode_parts, "binary", name=layer_name)
    features = materialize(
        _polygons_by_tile(layer, properties, zooms, num_partitions).select(
            *TILE_COLUMNS,
            F.struct(
                *properties, draw_udf("polygon", *TILE_COLUMNS).alias("drawing")
            ).alias("feature"),
        )
    ).where("feature.drawing IS NOT NULL")
    part_counts = (
        features.groupBy(*TILE_COLUMNS)
        .agg(F.expr(f"ceil(count(1) / {features_per_part}) AS parts"))
        .where("parts > 1")
    )
    salted = lookup_join(features, part_counts, TILE_COLUMNS, "left").selectExpr(
        "*", "pmod(xxhash64(feature), coalesce(parts, 1)) AS part"
    )
    offset_sql = f"sum(count) OVER (PARTITION BY {', '.join(TILE_COLUMNS)} ORDER BY part) - count AS earlier"
    offsets = (
        salted.where("parts > 1")
        .groupBy(*TILE_COLUMNS, "part")
        .count()
        .selectExpr(*TILE_COLUMNS, "part", offset_sql)
    )
    grouped = (
        salted.repartition(num_partitions, *TILE_COLUMNS, "part")
        .groupBy(*TILE_COLUMNS, "part")
        .agg(
            F.expr("count(1) AS features"),
            F.expr("sort_array(collect_list(feature)) AS contents"),
        )
    )
    with_offsets = lookup_join(grouped, offsets, [*TILE_COLUMNS, "part"], "left")
    encoded = materialize(
        with_offsets.withColumn("body", encode_udf("contents", "earlier")).drop(
            "contents"
        )
    )
    layer_sizes = (
        encoded.where("earlier IS NOT NULL")
        .groupBy(*TILE_COLUMNS)
        .agg(F.expr("sum(length(body)) AS size"))
    )
    header_sql = (
        f"if(earlier > 0, X'', {_layer_header_sql('coalesce(size, length(body))')})"
    )
    return lookup_join(encoded, layer_sizes, TILE_COLUMNS, "left").selectExpr(
        *TILE_COLUMNS, "part", "features", f"{header_sql} || body AS tile"
    )


def _layer_header_sql(size: str) -> str:
    """Return SQL for a layer's protobuf header: the field tag followed by ``size`` as a varint."""
    byte_sql = (
        f"shiftright({size}, bits) & 127 | if(shiftright({size}, bits) > 127, 128, 0)"
    )
    hex_bytes_sql = f"transform(sequence(0, length(bin({size})) - 1, 7), bits -> lpad(hex({byte_sql}), 2, '0'))"
    return f"unhex('1A' || array_join({hex_bytes_sql}, ''))"


def _polygons_by_tile(
    layer: DataFrame, properties: list[str], zooms: range, num_partitions: int
) -> DataFrame:
    """Project each polygon to normalized Web Mercator and emit one row per tile its bounding box overlaps.

    Repartitions before exploding ``tile_x`` to spread a polygon's tile rows across tasks.
    """
    clamped_lat = "least(89.9D, greatest(-89.9D, v.y))"
    projected_ring = f"transform(ring, v -> struct({tiles.normalized_mercator_x('v.x')} AS x, {tiles.normalized_mercator_y(clamped_lat)} AS y))"
    shapes = decode_geometry(reproject(layer), geo.POLYGON_TYPES)
    polygons = shapes.selectExpr(*properties, "explode(geometry.parts) AS part")

    def explode_tile_range(axis: str) -> str:
        margin = double(mvt.MARGIN / mvt.EXTENT)
        ordinates = f"polygon.parts[0][0].{axis}"
        min_tile = (
            f"greatest(floor(array_min({ordinates}) * pow(2, zoom) - {margin}), 0)"
        )
        max_tile = f"least(floor(array_max({ordinates}) * pow(2, zoom) + {margin}), bigint(pow(2, zoom)) - 1)"
        return f"explode(if({min_tile} <= {max_tile}, sequence({min_tile}, {max_tile}), NULL)) AS tile_{axis}"

    return (
        with_columns_evaluated_once(
            polygons,
            polygon=f"struct('Polygon' AS kind, array(transform(part, ring -> {projected_ring})) AS parts)",
        )
        .selectExpr(
            *properties,
            "polygon",
            f"explode(sequence({zooms[0]}L, {zooms[-1]}L, {zooms.step}L)) AS zoom",
        )
        .selectExpr("*", explode_tile_range("y"))
        .repartition(num_partitions, "zoom", "tile_y", *properties)
        .selectExpr("*", explode_tile_range("x"))
    )
