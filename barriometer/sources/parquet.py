"""Readers and writers for Parquet and GeoParquet tables."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from barriometer.functions.crs import get_crs, alias_with_crs
from barriometer.functions.sql import quoted
from barriometer.kernels import wkb
from barriometer.kernels.files import (
    DATASET_COLUMN,
    exists,
    locate,
    published,
    safe_name,
    expand_map_columns,
    write_parquet,
)
from barriometer.operators.geometry import decode_geometry
from barriometer.sources import geo_metadata
from barriometer.sources.files import for_each_partition
from barriometer.sources.versions import current_folders, new_version

_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
_PLAIN_TYPES = (
    pa.string(),
    pa.binary(),
    pa.bool_(),
    pa.int32(),
    pa.int64(),
    pa.float64(),
    pa.timestamp("us", "UTC"),
)


def read_table(
    spark: SparkSession, path: str, columns: Sequence[str] = (), dataset: str = ""
) -> DataFrame:
    """Read a Parquet or GeoParquet file, folder or versioned table. Geometry stays WKB, with its CRS attached.

    If ``columns`` is given, select only those columns and raise if any is missing. ``dataset`` selects a subfolder
    of the table version. For an append-only table, read all batches using the latest batch's schema.
    """
    folders = [
        f"{folder}/{dataset}".rstrip("/") for folder in current_folders(spark, path)
    ]
    folders = list(filter(exists, folders))
    arrow_schema = _read_first_file_schema(*locate(folders[0])) if folders else None
    if arrow_schema is None:
        raise FileNotFoundError(f"There is no Parquet file at {path}/{dataset}.")
    # Schema inference triggers a Spark job. Skip it when the footer already determines the schema unambiguously.
    reader = spark.read
    footer = arrow_schema.metadata or {}
    if _SPARK_SCHEMA_KEY in footer:
        reader = reader.schema(
            StructType.fromJson(json.loads(footer[_SPARK_SCHEMA_KEY]))
        )
    elif all(map(_is_plain_type, arrow_schema.types)):
        reader = reader.schema(from_arrow_schema(arrow_schema))
    elif len(folders) > 1:
        reader = reader.schema(spark.read.parquet(folders[0]).schema)
    df = reader.parquet(*folders)
    if b"geo" in footer:
        geometry_col, epsg = geo_metadata.parse_footer(footer[b"geo"])
        df = df.withColumnRenamed(geometry_col, "geometry").withColumn(
            "geometry", alias_with_crs("geometry", epsg)
        )
    require_columns(df, columns, path)
    return df.selectExpr(*map(quoted, columns)) if columns else df


def require_columns(df: DataFrame, columns: Sequence[str], path: str) -> None:
    """Raise ``ValueError`` if the table read from ``path`` is missing any of ``columns``."""
    existing_columns = {name.lower() for name in df.columns}
    if missing_columns := [
        name for name in columns if name.lower() not in existing_columns
    ]:
        raise ValueError(f"{path} lacks the column(s) {', '.join(missing_columns)}.")


def read_geoparquet(
    spark: SparkSession, path: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read a table with :func:`read_table` and decode its geometry."""
    return decode_geometry(read_table(spark, path, columns))


def read_datasets(
    spark: SparkSession, folders: Sequence[str], schema: str
) -> DataFrame:
    """Read all datasets under ``folders`` in a single scan. ``schema`` lists their common columns."""
    return (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*folders)
    )


def append_batch(df: DataFrame, table: str, label: str = "") -> None:
    """Atomically append rows to a plain Parquet table."""
    with new_version(df.sparkSession, table, label, append=True) as folder:
        df.write.parquet(folder)


def write_table(
    df: DataFrame, table: str, label: str = "", partition_by: Sequence[str] = ()
) -> None:
    """Overwrite a plain Parquet table."""
    with new_version(df.sparkSession, table, label) as folder:
        df.write.partitionBy(*partition_by).parquet(folder)


def write_geoparquet(
    df: DataFrame, table: str, label: str = "", compression: str = "snappy"
) -> None:
    """Overwrite a GeoParquet table, storing geometry as WKB and the CRS in every file's footer."""
    with new_version(df.sparkSession, table, label) as folder:
        write_dataset(df, folder, compression)


def write_dataset(df: DataFrame, folder: str, compression: str = "snappy") -> None:
    """Write GeoParquet files to a new folder. Tasks use Arrow because Spark cannot write custom footer metadata."""
    prepare_batch = _make_batch_preparer(_build_geo_footer(df), {})
    for_each_partition(
        df, write_parquet, folder=folder, prepare=prepare_batch, compression=compression
    )
    _ensure_file(
        folder, lambda: prepare_batch(None, to_arrow_schema(df.schema).empty_table())
    )


def write_datasets(
    df: DataFrame,
    folder: str,
    partition_col: str,
    dataset_columns: Mapping[str, dict[str, int]],
) -> None:
    """Write one dataset per ``partition_col`` value in a single job, as GeoParquet if ``df`` has a geometry column.

    The ``_typed`` struct of maps is expanded according to ``dataset_columns``, which gives each dataset's column names
    and the index of the map holding each one. Datasets listed there are written even if they have no rows.
    """
    filesystem, root = locate(folder)
    filesystem.create_dir(root)
    sorted_df = df.withColumn(
        DATASET_COLUMN, F.col(partition_col)
    ).sortWithinPartitions(DATASET_COLUMN)
    prepare_batch = _make_batch_preparer(_build_geo_footer(df), dataset_columns)
    for_each_partition(
        sorted_df,
        write_parquet,
        folder=folder,
        prepare=prepare_batch,
        compression="snappy",
    )
    empty_table = to_arrow_schema(df.schema).empty_table()
    for dataset in dataset_columns:
        _ensure_file(
            f"{folder}/{safe_name(dataset)}",
            partial(prepare_batch, dataset, empty_table),
        )


def _ensure_file(folder: str, make_empty_table: Callable[[], pa.Table]) -> None:
    """Write an empty Parquet file to preserve the schema if the dataset has no data files."""
    filesystem, root = locate(folder)
    if _read_first_file_schema(filesystem, root) is None:
        with published(filesystem, f"{root}/part-00000.parquet") as sink:
            pq.write_table(make_empty_table(), sink)


def _build_geo_footer(df: DataFrame) -> dict[str, str]:
    if "geometry" not in df.columns:
        return {}
    bbox_type = (
        df.schema[geo_metadata.BOX_COLUMN].dataType
        if geo_metadata.BOX_COLUMN in df.columns
        else None
    )
    return geo_metadata.build_footer(
        get_crs(df),
        isinstance(bbox_type, StructType)
        and tuple(bbox_type.names) == geo_metadata.BOX_FIELDS,
    )


def _make_batch_preparer(
    footer: dict[str, str], dataset_columns: Mapping[str, dict[str, int]]
):
    def prepare_batch(dataset: str | None, table: pa.Table) -> pa.Table:
        if dataset is not None:
            table = expand_map_columns(
                table, "_typed", dataset_columns.get(dataset, {})
            )
        if footer and pa.types.is_struct(table["geometry"].type):
            geometry_wkb = wkb.encode(table["geometry"].combine_chunks())
            table = table.set_column(
                table.column_names.index("geometry"), "geometry", geometry_wkb
            )
        return table.replace_schema_metadata(footer)

    return prepare_batch


def _is_plain_type(data_type: pa.DataType) -> bool:
    if pa.types.is_struct(data_type):
        return all(_is_plain_type(field.type) for field in data_type)
    return data_type in _PLAIN_TYPES


def _read_first_file_schema(filesystem: fs.FileSystem, path: str) -> pa.Schema | None:
    """Return the schema and footer metadata of the first data file, listing folders only until one is found."""
    file_info = filesystem.get_file_info(path)
    if file_info.type != fs.FileType.Directory:
        return (
            pq.read_schema(path, filesystem=filesystem) if file_info.is_file else None
        )
    children = sorted(
        child.path
        for child in filesystem.get_file_info(fs.FileSelector(path))
        if child.base_name[0] not in "._"
    )
    return next(
        (
            schema
            for child in children
            if (schema := _read_first_file_schema(filesystem, child)) is not None
        ),
        None,
    )
