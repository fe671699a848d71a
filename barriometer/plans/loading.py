"""Load raw downloads for multiple towns into the typed silver tables used by the analyses."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barriometer.functions import geometry as geo
from barriometer.functions.sql import text
from barriometer.operators.geometry import decode_geometry
from barriometer.operators.joins import Lookup, lookup_join, union_all
from barriometer.operators.ranking import with_row_number
from barriometer.plans import ingest
from barriometer.plans.silver import AUDIENCE, Silver
from barriometer.plans.towns import FILE_NAMES, KNOWN_ALIASES
from barriometer.runtime import run_concurrently, materialize, run_folder
from barriometer.sources.bronze import read_layer_files
from barriometer.sources.files import read_files
from barriometer.sources.parquet import write_datasets
from barriometer.sources.properties import (
    infer_schemas,
    mistyped_values,
    type_properties,
)
from barriometer.sources.versions import new_version

_POSITION_SCHEMA = "x double, y double, geo_point_2d struct<lon: double, lat: double>"
# Base schema of each feature table. Additional properties and the geometry follow these columns.
FEATURE_TABLES = {
    "districts": "row_id bigint, coddistrit string, nombre string, codmuni string",
    "health_centres": (
        "objectid bigint, nombre string, financiaci string, tipo string, camas bigint, direccion string, fecha string, "
        f"barrio string, codbarrio string, coddistbar string, coddistrit string, {_POSITION_SCHEMA}"
    ),
    "schools": "objectid bigint, nombre string, regimen string, nivel string, plazas bigint, direccion string",
    "social_centres": (
        "objectid bigint, colectivo string, equipamien string, identifica string, codvia bigint, numportal string, "
        f"telefono bigint, geo_shape string, {_POSITION_SCHEMA}"
    ),
    "housing": "objectid bigint, promotor_id bigint, tipopromo string, uso string, direccion string",
}

# Surrogate key: the file's index in the high bits, and the record's number within the file in the low 32 bits.
_RECORD_ID = "shiftleft(position, 32) + _source_no"
_LINEAGE_COLUMNS = ("_table", "_file_path", "_source_no", "_other_properties")
_SUMMARY_COLUMN_TYPES = {
    "codmuni": "string",
    "coddistrit": "string",
    "nombre": "string",
    "colectivo": "string",
    "uso": "string",
    "plazas": "bigint",
    "distrito": "string",
    "poblacion_2024": "double",
}


def load_downloaded_towns(
    spark: SparkSession, downloads: str, silver: str | None = None
) -> DataFrame:
    """Land all downloads in bronze, run :func:`load_towns`, and return a summary row per written record."""
    silver = silver or run_folder(spark, "silver")
    load_towns(
        spark,
        Silver(spark, downloads).landed("geojson_files", "census_workbooks"),
        silver,
    )
    tables = Silver(spark, silver)
    columns_by_table = {
        name: StructType.fromDDL(ddl).names for name, ddl in FEATURE_TABLES.items()
    }
    columns_by_table["census_rows"] = ["row_id", "codmuni", *ingest.CENSUS_COLUMNS]
    return union_all(
        [
            _select_summary_columns(tables.table(name), name, columns)
            for name, columns in columns_by_table.items()
        ]
    )


def load_towns(
    spark: SparkSession,
    bronze: str,
    silver: str,
    aliases: Mapping[str, str] = KNOWN_ALIASES,
    file_names: Mapping[str, str] | None = None,
) -> None:
    """Atomically overwrite ``silver`` with the district, census and four facility tables from a bronze folder.

    Each town is identified by its folder, and district codes become ``FOLDER/CODE`` to be unique across towns. Records
    get surrogate keys in file order; a property that collides with the key, town or layer column is renamed to
    ``source_NAME``. Invalid geometries, geometries of the wrong type and mistyped values are set to null. Mistyped
    values are recorded in ``mistyped_properties``, and rejected files in ``ingested_files``. A ``SILVER/name_aliases``
    table overrides ``aliases``.
    """
    names_by_role = FILE_NAMES | dict(file_names or {})
    table_by_layer = {
        names_by_role[role]: role for role in FEATURE_TABLES if role in names_by_role
    }
    table_by_layer |= {
        names_by_role[role]: "social_centres" for role in AUDIENCE.columns
    }
    is_known_layer = F.substring_index("file_path", "/", -1).isin(
        [f"{name}.geojson" for name in table_by_layer]
    )
    workbooks = read_files(spark, bronze, f"{names_by_role['census']}.xlsx").where(
        r"file_path RLIKE r'\A[^/]+/[^/]+\z'"
    )
    features, (census, workbook_status) = run_concurrently(
        spark,
        lambda: ingest.layer_features(
            read_layer_files(spark, bronze).where(is_known_layer)
        ),
        lambda: ingest.census_sheets(workbooks),
    )
    file_status = materialize(
        features.select("file_path", "status").distinct().union(workbook_status)
    )
    file_positions = Lookup.of(
        with_row_number(file_status.select("file_path"), ["file_path"])
    )

    def with_lineage(records: DataFrame, source_no_column: str) -> DataFrame:
        joined = lookup_join(
            records.where(f"{source_no_column} IS NOT NULL"),
            file_positions,
            ["file_path"],
        )
        return joined.selectExpr(
            "*", "file_path AS _file_path", f"{source_no_column} AS _source_no"
        )

    census_rows = with_lineage(census, "sheet_row").selectExpr(
        f"{_RECORD_ID} AS row_id",
        "substring_index(file_path, '/', 1) AS codmuni",
        *ingest.CENSUS_COLUMNS,
        "_file_path",
        "_source_no",
    )
    alias_arrays = [
        pa.array(names, pa.string()) for names in (aliases, aliases.values())
    ]
    alias_table = spark.createDataFrame(
        pa.table(alias_arrays, ["census_name", "district_name"])
    )
    audience_by_layer = {names_by_role[role]: role for role in AUDIENCE.columns}
    with new_version(spark, silver) as folder:
        run_concurrently(
            spark,
            lambda: _write_feature_tables(
                _features_to_records(
                    with_lineage(features, "feature_no"),
                    table_by_layer,
                    audience_by_layer,
                ),
                folder,
            ),
            lambda: census_rows.write.parquet(f"{folder}/census_rows"),
            lambda: alias_table.write.parquet(f"{folder}/name_aliases"),
            lambda: file_status.write.parquet(f"{folder}/{ingest.FILE_STATUS}"),
        )


def _features_to_records(
    features: DataFrame,
    table_by_layer: Mapping[str, str],
    audience_by_layer: Mapping[str, str],
) -> DataFrame:
    """Set each feature's ``layer`` to its target table and add the generated fields to its properties."""

    def build_layer_lookup(mapping: Mapping[str, str]) -> str:
        return f"map({', '.join(text(item) for pair in mapping.items() for item in pair)})[layer]"

    def build_property(name: str, value_type: str, value: str) -> str:
        return f"struct({name} AS name, {value_type} AS type, string({value}) AS text)"

    def build_added_property(name: str, value: str) -> str:
        return build_property(
            f"'{name}'", "'number'" if value == _RECORD_ID else "'string'", value
        )

    added_properties = f"""CASE _table
        WHEN 'districts' THEN array({build_added_property("row_id", _RECORD_ID)}, {build_added_property("codmuni", "folder")})
        WHEN 'social_centres' THEN array({build_added_property("objectid", _RECORD_ID)}, {build_added_property("colectivo", build_layer_lookup(audience_by_layer))})
        ELSE array({build_added_property("objectid", _RECORD_ID)}) END"""
    source_properties = f"""transform(properties, p -> CASE
        WHEN p.name = 'coddistrit' AND p.type IN ('string', 'number')
        THEN {build_property("p.name", "'string'", "folder || '/' || p.text")}
        WHEN array_contains(_added.name, regexp_replace(p.name, '^(source_)+', ''))
        THEN {build_property("'source_' || p.name", "p.type", "p.text")}
        ELSE p END)"""
    is_valid_geometry = f"verdict = 'ok' AND if(_table = 'districts', kind IN {geo.POLYGON_TYPES}, kind IN {geo.POINT_TYPES})"
    return (
        features.selectExpr("*", f"{build_layer_lookup(table_by_layer)} AS _table")
        .selectExpr("*", f"{added_properties} AS _added")
        .selectExpr(
            "* EXCEPT (layer, properties, geometry, _added)",
            "_table AS layer",
            f"_added || {source_properties} AS properties",
            f"if({is_valid_geometry}, geometry, NULL) AS geometry",
        )
    )


def _write_feature_tables(records: DataFrame, folder: str) -> None:
    base_schemas = {
        name: StructType.fromDDL(ddl) for name, ddl in FEATURE_TABLES.items()
    }
    typed_df, columns = type_properties(
        records,
        infer_schemas(records, ["geometry", *_LINEAGE_COLUMNS], base_schemas),
        strict=base_schemas,
    )
    run_concurrently(
        records.sparkSession,
        lambda: write_datasets(
            typed_df.select("_typed", "geometry", *_LINEAGE_COLUMNS),
            folder,
            "_table",
            columns,
        ),
        lambda: mistyped_values(typed_df).write.parquet(f"{folder}/{ingest.MISTYPED}"),
    )


def _select_summary_columns(
    df: DataFrame, table_name: str, base_columns: list[str]
) -> DataFrame:
    """Project a table's ``base_columns`` onto the summary schema shared by all tables."""
    min_bounds = ["double(NULL) AS min_lon", "double(NULL) AS min_lat"]
    if table_name in FEATURE_TABLES:
        df = decode_geometry(
            df, geo.POLYGON_TYPES if table_name == "districts" else geo.POINT_TYPES
        )
        min_bounds = geo.bounds("geometry")[:2]
    marker_expr = (
        "geo_point_2d"
        if "geo_point_2d" in base_columns
        else "CAST(NULL AS struct<lon: double, lat: double>)"
    )
    return df.selectExpr(
        f"'{table_name}' AS table_name",
        "_file_path AS file_path",
        "_source_no AS source_no",
        f"{base_columns[0]} AS record_id",
        *(
            column if column in base_columns else f"{dtype}(NULL) AS {column}"
            for column, dtype in _SUMMARY_COLUMN_TYPES.items()
        ),
        f"{marker_expr}.lon AS marker_lon",
        f"{marker_expr}.lat AS marker_lat",
        *min_bounds,
    )
