"""Whole-file readers and writers, with one DataFrame row per file."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriometer.kernels.files import CONTINUATION_MARKER, locate, write_contents
from barriometer.runtime import (
    limit_listing_parallelism,
    shuffle_partitions,
    small_batches,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark resolves it, so that tasks use the same location."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files in a folder using the filesystem's content summary, without fetching their names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getContentSummary(path)
        .getFileCount()
    )


def for_each_partition(df: DataFrame, sink: Callable[..., None], **sink_kwargs) -> None:
    """Call ``sink`` on the executors, passing each partition as an iterator of small Arrow batches."""
    column_names = df.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sink((batch.rename_columns(column_names) for batch in batches), **sink_kwargs)
        return iter(())

    # Use positional column names because mapInArrow treats a dot in a name as nested field access.
    renamed_df = df.toDF(*map(str, range(len(column_names))))
    with small_batches(df.sparkSession):
        renamed_df.mapInArrow(process_partition, "done boolean").write.format(
            "noop"
        ).mode("append").save()


def write_files(
    df: DataFrame, folder: str, segments_expr: str, content_expr: str
) -> None:
    """Write each row as a file under ``folder``. ``segments_expr`` is SQL for its relative path segments."""
    folder = qualify_path(df.sparkSession, folder)
    filesystem, path = locate(folder)
    filesystem.create_dir(path)
    for_each_partition(
        df.selectExpr(segments_expr, f"binary({content_expr})"),
        write_contents,
        folder=folder,
    )


def read_files(
    spark: SparkSession,
    folder: str,
    glob: str = "*",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Recursively read a folder's files as rows of relative ``file_path``, ``fetched_at`` and ``content``.

    If ``files_per_batch`` is set, return a stream that also picks up newly arriving files.
    """
    folder = qualify_path(spark, folder)
    limit_listing_parallelism(spark)
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.read
    )
    binary_reader = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(recursiveFileLookup=True, pathGlobFilter=glob)
    )
    escaped_path = F.expr(
        f"replace(substr(path, {len(folder) + 2}), '{CONTINUATION_MARKER}')"
    )
    relative_path = F.regexp_replace(escaped_path, r"(?<![^/])%(?![^/])", "")
    decoded_path = F.try_url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    files_df = binary_reader.load(folder).select(
        F.coalesce(decoded_path, relative_path).alias("file_path"),
        F.expr("modificationTime AS fetched_at"),
        "content",
    )
    num_partitions = shuffle_partitions(spark)
    if files_per_batch or files_df.rdd.getNumPartitions() <= num_partitions:
        return files_df
    # Spark creates a task for every few files, however small, and groups the largest together. Rebalance to avoid skew.
    return files_df.coalesce(num_partitions).repartition(num_partitions, "file_path")
