"""Profile the silver tables: previews, column coverage, geometries, category variants and co-located facilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
)

from barriometer.functions import geometry as geo
from barriometer.functions import point_wkb
from barriometer.functions.sql import quoted, text
from barriometer.operators.breakdown import expected_column, normalize_category
from barriometer.operators.geometry import decode_geometry
from barriometer.operators.joins import union_all
from barriometer.operators.proximity import sites
from barriometer.plans.silver import LAYERS, PROMOTER, REGIME, USE, Silver
from barriometer.runtime import repartition_small_scan
from barriometer.sources.parquet import read_table


def preview(
    spark: SparkSession, path: str, order_by: str, num_rows: int = 10
) -> DataFrame:
    """Return the first rows of a Parquet or GeoParquet table, with their ``position`` and its ``column_names``."""
    df = read_table(spark, path)
    # orderBy followed by limit yields a single sorted partition, so the generated ids are consecutive from 0.
    head_df = df.orderBy(order_by).limit(num_rows)
    column_names = text(",".join(df.columns))
    return head_df.selectExpr(
        "monotonically_increasing_id() + 1 AS position",
        "*",
        f"{column_names} AS column_names",
    )


def inspect_silver_table(
    spark: SparkSession, silver: str, num_rows: int = 10
) -> DataFrame:
    """Return a :func:`preview` of the health centres table, with each row's geometry type."""
    head_df = preview(
        spark, Silver(spark, silver).path("health_centres"), "objectid", num_rows
    )
    kind_expr = f"{point_wkb.kind('geometry')} AS geometry_kind"
    return head_df.selectExpr(
        "position",
        "objectid",
        "nombre",
        "tipo",
        "camas",
        "coddistrit",
        kind_expr,
        "column_names",
    )


def compute_coverage(df: DataFrame) -> DataFrame:
    """Count total and non-missing rows per column, plus exact distinct values for string and integer columns.

    Distinct values are counted on unpivoted (column, value) rows, so all columns share one shuffle.
    """
    discrete_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (StringType, IntegralType))
    ]

    def build_stats_expr(field: StructField) -> str:
        is_float = isinstance(field.dataType, (FloatType, DoubleType))
        value = f"nanvl({quoted(field.name)}, NULL)" if is_float else quoted(field.name)
        return f"""struct({text(field.name)} AS column_name, count(1) AS total_rows, count({value}) AS filled_rows,
            bigint({0 if field.name in discrete_columns else "NULL"}) AS distinct_values)"""

    counts = df.selectExpr(
        f"array({', '.join(map(build_stats_expr, df.schema))}) AS columns"
    ).selectExpr("inline(columns)")
    if not discrete_columns:
        return counts
    unpivoted = df.selectExpr(
        f"posexplode(array({', '.join(f'string({quoted(name)})' for name in discrete_columns)}))"
    )
    distinct_by_pos = (
        unpivoted.dropna()
        .distinct()
        .groupBy("pos")
        .agg(F.expr("count(1) AS distinct_values"))
    )
    distinct_by_name = distinct_by_pos.select(
        F.get(F.lit(discrete_columns), "pos").alias("column_name"), "distinct_values"
    )
    return (
        union_all([counts, distinct_by_name])
        .groupBy("column_name")
        .agg(*(F.sum(name).alias(name) for name in counts.columns[1:]))
    )


def column_coverage(spark: SparkSession, silver: str) -> DataFrame:
    """Run :func:`compute_coverage` on the district, census and facility tables."""
    tables = Silver(spark, silver)
    table_names = ("districts", "census_rows", *LAYERS)
    return union_all(
        [
            compute_coverage(tables.table(name)).selectExpr(
                f"'{name}' AS table_name", "*"
            )
            for name in table_names
        ]
    )


def decode_geometries(spark: SparkSession, silver: str) -> DataFrame:
    """Return the type, bounds, and part, ring and vertex counts of every stored geometry."""
    tables = Silver(spark, silver)
    polygons = tables.table("districts").selectExpr(
        "'districts' AS table_name", "row_id AS record_id", "geometry"
    )
    points = [
        tables.table(name).selectExpr(
            f"'{name}' AS table_name", "objectid AS record_id", "geometry"
        )
        for name in LAYERS
    ]
    decoded = decode_geometry(polygons, geo.POLYGON_TYPES).union(
        decode_geometry(repartition_small_scan(union_all(points)), geo.POINT_TYPES)
    )
    return decoded.selectExpr(
        "table_name",
        "record_id",
        "geometry.kind",
        "bigint(array_size(geometry.parts)) AS parts",
        f"if(geometry.kind IN {geo.POINT_TYPES}, 0L, array_size({geo.rings('geometry')})) AS rings",
        f"{geo.vertex_count('geometry')} AS vertices",
        *geo.bounds("geometry"),
    )


def category_spellings(spark: SparkSession, silver: str) -> DataFrame:
    """Count each raw category value, with its normalized form and whether it maps to a gold column."""
    tables = Silver(spark, silver)
    breakdowns = [REGIME, PROMOTER, USE]
    category_dfs = [
        tables.table("schools", "regimen"),
        tables.table("housing", "tipopromo", "uso"),
    ]
    raw_values = union_all(
        [df.unpivot([], df.columns, "attribute", "raw_value") for df in category_dfs]
    )
    value_counts = raw_values.groupBy("attribute", "raw_value").agg(
        F.expr("count(1) AS occurrences")
    )
    return value_counts.select(
        "attribute",
        "raw_value",
        normalize_category(breakdowns, "raw_value").alias("category"),
        "occurrences",
    ).withColumn("expected", expected_column(breakdowns).isNotNull())


def colocated_facilities(spark: SparkSession, silver: str) -> DataFrame:
    """Find coordinates with multiple facilities: shared buildings, placeholder coordinates or duplicate records."""
    facility_sites = sites(Silver(spark, silver).facilities("objectid").distinct())
    count_columns = dict(zip(LAYERS, LAYERS)) | {"housing": "homes"}
    count_exprs = [
        F.expr(f"count_if(layer = '{layer}') AS {name}")
        for layer, name in count_columns.items()
    ]
    return (
        facility_sites.groupBy("lon", "lat")
        .agg(*count_exprs, F.expr("count(1) AS facilities"))
        .where("facilities > 1")
    )
