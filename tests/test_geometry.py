"""Tests for geometry decoding, encoding and reprojection."""

import math
import random
import struct
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from barriometer.functions.crs import get_crs, alias_with_crs
from barriometer.operators.geometry import (
    align_crs,
    decode_geometry,
    explode_points,
    extract_lat_lon,
    reproject,
)
from tests.brute_force import globe, plane
from tests.builders import box, multipoint, multipolygon, point, polygon
from tests.compare import get_query_plan, collect_rows

BYTE_ORDERS = st.sampled_from("<>")
POSITIONS = st.tuples(st.floats(allow_nan=False), st.floats(allow_nan=False))
POINTS = st.builds(point, st.floats(), st.floats(), BYTE_ORDERS)
POLYGONS = st.builds(
    lambda rings, order: polygon(*rings, order=order),
    st.lists(st.lists(POSITIONS, min_size=3, max_size=5), max_size=3),
    BYTE_ORDERS,
)
GEOMETRIES = st.one_of(
    POINTS,
    POLYGONS,
    st.builds(
        lambda members, order: multipoint(*members, order=order),
        st.lists(POINTS, max_size=3),
        BYTE_ORDERS,
    ),
    st.builds(
        lambda members, order: multipolygon(*members, order=order),
        st.lists(POLYGONS, max_size=3),
        BYTE_ORDERS,
    ),
)
TRUNCATED_GEOMETRIES = st.builds(
    lambda wkb, length: wkb[:length], GEOMETRIES, st.integers(0, 40)
)


def layer(spark, geometries, epsg=4326):
    return spark.createDataFrame(
        list(enumerate(geometries)), "id int, geometry binary"
    ).select("id", alias_with_crs("geometry", epsg))


def test_points_are_decoded_exactly_without_python_udfs(spark):
    rng = random.Random(3)
    coordinates = [0.0, 5e-324, -1e-310, 1.7976931348623157e308, -math.inf, math.nan]
    coordinates += struct.unpack("300d", rng.randbytes(2400))
    points = [
        point(x, rng.choice(coordinates[:20]), rng.choice("<>")) for x in coordinates
    ]
    geometries = [
        *points,
        *(multipoint(*points[n : 2 * n], order=rng.choice("<>")) for n in range(20)),
    ]
    geometries += [
        None,
        b"",
        point(1, 2)[:-1],
        multipoint(point(1, 2)) + point(3, 4),
        polygon(box(0, 0, 1, 1)),
    ]
    wkb_df = layer(spark, geometries)
    for source_df in (wkb_df, decode_geometry(wkb_df)):
        result_df = (
            explode_points(source_df, 4326)
            .dropna()
            .orderBy("id", "_member")
            .select("id", "_px", "_py")
        )
        assert collect_rows(result_df) == [
            (n, *position)
            for n, wkb in enumerate(geometries)
            for position in plane.parse_points(wkb)
        ]
    jvm_decoded_df = decode_geometry(wkb_df, ["Point", "MultiPoint"])
    assert collect_rows(jvm_decoded_df) == collect_rows(
        decode_geometry(wkb_df, ["Point", "MultiPoint", "LineString"])
    )
    assert "Python" not in get_query_plan(
        explode_points(wkb_df, 4326)
    ) + get_query_plan(jvm_decoded_df)


def test_lat_lon_is_extracted_only_for_single_point_geometries(spark):
    geometries = [
        point(1, 2),
        multipoint(point(3, 4)),
        multipoint(point(1, 2), point(1, 2)),
        polygon(box(0, 0, 1, 1)),
        None,
    ]
    wkb_df = layer(spark, geometries)
    for source_df in (wkb_df, decode_geometry(wkb_df)):
        assert collect_rows(extract_lat_lon(source_df).drop("id")) == [
            (2, 1),
            (4, 3),
            *[(None, None)] * 3,
        ]


@pytest.mark.parametrize(
    ("epsg", "lon", "lat"),
    [(25830, -3, 40), (32633, 15, 70), (32756, 153, -30), (3857, -120, -60)],
)
def test_reprojection_matches_numerical_integration(spark, epsg, lon, lat):
    positions = [
        (lon + dlon, lat + dlat) for dlon in (-9, 0, 0.5, 7) for dlat in (-8, 0, 3)
    ]
    wgs84_df = layer(spark, [point(*position) for position in positions])
    projected_df = reproject(wgs84_df, epsg)
    assert get_crs(projected_df) == epsg
    for row, position in zip(
        projected_df.selectExpr("geometry.parts[0][0][0]").collect(), positions
    ):
        assert tuple(row[0]) == pytest.approx(globe.project(*position, epsg), abs=1e-6)
    for source_df in (projected_df, align_crs(projected_df, wgs84_df)):
        for row, position in zip(extract_lat_lon(source_df).collect(), positions):
            assert (row.lon, row.lat) == pytest.approx(position, abs=1e-11)


def test_reprojection_skips_same_crs_and_rejects_unsupported_crs(spark):
    wgs84_df = layer(spark, [point(1, 2)])
    assert reproject(wgs84_df, 4326) is wgs84_df
    with pytest.raises(ValueError, match="23030"):
        reproject(wgs84_df, 23030)
