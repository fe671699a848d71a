"""Test file format I/O and table overwrite semantics."""

import json
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from barriometer.functions.crs import get_crs, alias_with_crs
from barriometer.operators.geometry import encode_geometry
from barriometer.operators.vector_tiles import build_vector_tiles
from barriometer.plans.bronze_checks import validate_bronze_geometries
from barriometer.plans.exports import publish_points, read_window
from barriometer.runtime import shuffle_partitions
from barriometer.sources.bronze import land_downloads
from barriometer.sources.files import read_files
from barriometer.sources.parquet import (
    read_geoparquet,
    read_table,
    write_geoparquet,
    write_table,
)
from barriometer.sources.versions import new_version, resolve_table_path
from tests.awkward_tables import write_tables
from tests.brute_force.open_results import decode_vector_tile
from tests.builders import box, build_feature_collection, feature, point, polygon
from tests.compare import assert_same_rows, get_query_plan, collect_rows

ROWS = [
    ("007", 'a "b"\n✓', point(0.1, 1e-7)),
    ("8", None, polygon(box(0, 0, 3, 3), box(1, 1, 2, 2))),
    ("9", "", None),
]


@pytest.fixture
def layer(spark):
    return spark.createDataFrame(
        ROWS, "code string, `the.name` string, geometry binary"
    )


def create_files_df(spark, **file_contents):
    rows = [
        (f"town/{name}.geojson", None, text) for name, text in file_contents.items()
    ]
    return spark.createDataFrame(
        rows, "file_path string, fetched_at timestamp, file_text string"
    )


def test_geoparquet_stores_crs_metadata_in_every_file(spark, layer, tmp_path):
    write_geoparquet(
        layer.withColumn("geometry", alias_with_crs("geometry", 25830)), str(tmp_path)
    )
    part_files = list(tmp_path.glob("*/*.parquet"))
    assert len(part_files) > 1
    for footer in map(pq.read_metadata, part_files):
        column_metadata = json.loads(footer.metadata[b"geo"])["columns"]["geometry"]
        assert (column_metadata["encoding"], column_metadata["crs"]["id"]) == (
            "WKB",
            {"authority": "EPSG", "code": 25830},
        )
        assert footer.row_group(0).column(0).compression == "SNAPPY"
    restored_df = read_geoparquet(spark, str(tmp_path))
    assert (
        get_crs(restored_df) == get_crs(read_table(spark, str(part_files[0]))) == 25830
    )
    assert_same_rows(collect_rows(encode_geometry(restored_df)), ROWS)


def test_reads_geoparquet_written_by_other_tools(spark, tmp_path):
    columns = {
        "nothing": pa.nulls(1),
        "kind": pa.array(["a"]).dictionary_encode(),
        "size": pa.array([7], pa.uint32()),
        "seen": pa.array([datetime(2024, 5, 1)], pa.timestamp("ms")),
        "geom": pa.array([point(1, 2)], pa.large_binary()),
    }
    geo_metadata = {"primary_column": "geom", "columns": {"geom": {"encoding": "WKB"}}}
    pq.write_table(
        pa.table(columns, metadata={"geo": json.dumps(geo_metadata)}),
        tmp_path / "other.parquet",
    )
    df = read_table(spark, f"{tmp_path}/other.parquet")
    assert get_crs(df) == 4326 and collect_rows(df) == [
        (None, "a", 7, datetime(2024, 5, 1), point(1, 2))
    ]


def test_rerun_overwrites_table_and_interrupted_write_is_not_committed(spark, tmp_path):
    def simulate_interrupted_write():
        with pytest.raises(InterruptedError), new_version(
            spark, str(tmp_path)
        ) as version_path:
            spark.range(9).write.parquet(version_path)
            raise InterruptedError

    simulate_interrupted_write()
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path))
    for row_count in (5, 2):
        write_table(spark.range(row_count), str(tmp_path))
        simulate_interrupted_write()
        assert read_table(spark, str(tmp_path)).count() == row_count
    with pytest.raises(ValueError, match="absent"):
        read_table(spark, str(tmp_path), ["id", "absent"])


def test_arbitrary_paths_round_trip_within_bronze_folder(spark):
    paths = [
        "a/b c.txt",
        "../up",
        "/root",
        "_hidden/.dot",
        "a//b",
        "x:y/[z]*%41+é",
        "k=v/w",
    ]
    paths.append(f"{'ж' * 120}/{'_.я' * 60}.geojson")
    bronze_path = land_downloads(
        spark.createDataFrame([(path, path) for path in paths])
    )
    assert_same_rows(
        collect_rows(read_files(spark, bronze_path).drop("fetched_at")),
        [(path, path.encode()) for path in paths],
    )


def test_reading_many_small_files_caps_partition_count(spark, tmp_path):
    file_names = [f"{i}.txt" for i in range(64 * shuffle_partitions(spark))]
    for name in file_names:
        (tmp_path / name).write_text(name)
    files_df = read_files(spark, str(tmp_path))
    assert files_df.rdd.getNumPartitions() == shuffle_partitions(spark)
    assert_same_rows(
        collect_rows(files_df.drop("fetched_at")),
        [(name, name.encode()) for name in file_names],
    )


def test_invalid_features_are_quarantined_unmodified(spark, tmp_path):
    invalid_feature = feature("LineString", [[1, 2]], name="stub")
    downloads = write_tables(
        tmp_path,
        {
            "geojson_files": [
                (
                    "t/a.geojson",
                    None,
                    build_feature_collection(feature("Point", [1, 2]), invalid_feature),
                )
            ]
        },
    )
    validate_bronze_geometries(spark, downloads, f"{tmp_path}/quarantine")
    (row,) = read_table(spark, f"{tmp_path}/quarantine").collect()
    assert (row.feature_no, row.verdict) == (1, "too_short")
    assert (json.loads(row.geometry_json), json.loads(row.properties_json)) == (
        invalid_feature["geometry"],
        invalid_feature["properties"],
    )


def test_bbox_filter_is_pushed_down_to_parquet(spark, layer, tmp_path):
    publish_points(layer, str(tmp_path))
    filtered_df = read_window(spark, str(tmp_path), (0, 0, 0.1, 1))
    assert collect_rows(filtered_df.select("code", "lon", "lat")) == [
        ("007", 0.1, 1e-7)
    ]
    assert "bbox.xmax" in get_query_plan(filtered_df).partition("PushedFilters")[2]


def test_dense_tile_parts_concatenate_into_valid_tile(spark):
    squares_df = spark.createDataFrame(
        [(n, polygon(box(n, 0, n + 1, 1))) for n in range(-20, 20)],
        "n bigint, geometry binary",
    )
    parts = (
        build_vector_tiles(squares_df, "zones", range(1), features_per_part=10)
        .orderBy("part")
        .collect()
    )
    tile = b"".join(part.tile for part in parts)
    assert len(parts) == 4 and tile.count(b"zones") == 1
    decoded_features = sorted(
        (min(rings[0]), name, properties["n"])
        for name, properties, rings in decode_vector_tile(tile)
    )
    assert [feature[1:] for feature in decoded_features] == [
        ("zones", n) for n in range(-20, 20)
    ]


def test_polygons_at_web_mercator_bounds_are_clipped_and_encoded(spark):
    boxes = [
        box(170, 0, 180, 10),
        box(0, 80, 10, 90),
        box(0, -90, 10, -86),
        box(190, 0, 200, 10),
    ]
    shapes_df = spark.createDataFrame(
        list(enumerate(map(polygon, boxes))), "n bigint, geometry binary"
    )
    (world_tile_row,) = build_vector_tiles(shapes_df, "zones", range(1)).collect()
    assert (
        {0, 1}
        <= {
            properties["n"]
            for _, properties, _ in decode_vector_tile(world_tile_row.tile)
        }
        <= {0, 1, 2}
    )
