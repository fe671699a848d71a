"""Tests for gold job outputs and recovery from interrupted runs."""

import json
from functools import partial
from itertools import batched, product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from barriometer.functions.crs import get_crs
from barriometer.operators import breakdown
from barriometer.plans.access import bed_catchment_access, nearest_health_centre
from barriometer.plans.assignment import unassigned_facilities
from barriometer.plans.districts import population_grid, reproject_districts
from barriometer.plans.regions import balanced_service_regions
from barriometer.plans.silver import USE
from barriometer.runtime import run_concurrently
from barriometer.sources.geo_metadata import build_footer
from barriometer.sources.parquet import read_table
from tests.brute_force.globe import unproject
from tests.builders import box, point
from tests.compare import collect_rows


def test_pivot_adds_column_for_each_unexpected_category(spark):
    categories = ["".join(letters) for letters in product("ABCDEFGHIJKL", "MNOPQRSTUV")]
    rows = [("1", None, None, 9), ("1", "uso", "VENTA", 1), ("2", None, None, 4)]
    rows += [("1", "uso", category, count) for count, category in enumerate(categories)]
    counts_df = spark.createDataFrame(
        rows, "zone string, attribute string, category string, facilities bigint"
    )
    pivoted_df = breakdown.pivot_counts(counts_df, ["zone"], [USE]).orderBy("zone")
    assert pivoted_df.columns[2:] == [
        "num_alquiler",
        "num_venta",
        *(f"num_uso_{category.lower()}" for category in categories),
    ]
    assert collect_rows(pivoted_df) == [
        ("1", 9, 0, 1, *range(120)),
        ("2", 4, *[None] * 122),
    ]


def test_jobs_using_geographic_coordinates_accept_projected_districts(
    spark, smallest, tmp_path
):
    for table_path in Path(smallest.folder).glob("*.parquet"):
        if table_path.stem != "districts":
            (tmp_path / table_path.name).symlink_to(table_path)
    reproject_districts(spark, smallest.folder, f"{tmp_path}/districts")
    # Points on a boundary can end up on either side once the boundary coordinates are rounded.
    jobs = [
        bed_catchment_access,
        lambda *args: balanced_service_regions(*args).drop(
            "health_centres", "region_health_centres"
        ),
        lambda *args: population_grid(*args).selectExpr(
            "cell_x", "cell_y", "round(population, 1)"
        ),
        lambda *args: unassigned_facilities(*args)
        .where("gap > 1e-6")
        .selectExpr("objectid", "float(gap)"),
    ]
    runs = [
        partial(job, spark, input_dir)
        for job in jobs
        for input_dir in (str(tmp_path), smallest.folder)
    ]
    for projected_df, geographic_df in batched(run_concurrently(spark, *runs), 2):
        assert sorted(collect_rows(projected_df)) == [
            pytest.approx(row) for row in sorted(collect_rows(geographic_df))
        ]
