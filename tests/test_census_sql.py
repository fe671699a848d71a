"""Tests that the census reports match their reference SQL queries."""

import duckdb
import pytest

from barriometer.plans import census, census_sql
from tests.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (census.district_population, census_sql.DISTRICT_POPULATION),
        (census.district_name_list, census_sql.DISTRICT_NAME_LIST),
        (census.unmatched_names, census_sql.UNMATCHED_NAMES),
        (census.census_consistency, census_sql.CENSUS_CONSISTENCY),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_report_matches_reference_sql(spark, data_dir, awkward, job, sql):
    for input_dir in (str(data_dir / "sf0.01"), awkward.folder):
        with duckdb.connect() as conn:
            for table in ("districts", "census_rows", "name_aliases"):
                conn.execute(
                    f"CREATE VIEW {table} AS FROM '{input_dir}/{table}.parquet'"
                )
            assert_same_rows(
                collect_rows(job(spark, input_dir)), conn.execute(sql).fetchall()
            )
