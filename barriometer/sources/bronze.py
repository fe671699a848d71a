"""Bronze storage, organized as one subfolder per town with one downloaded file per layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barriometer.runtime import run_folder, repartition_small_scan
from barriometer.sources.files import read_files, write_files


def land_downloads(*download_dfs: DataFrame) -> str:
    """Write DataFrames of (``file_path``, content) rows as files in a new bronze folder and return its path.

    Spark skips zero-byte files, so a failed download is written as a single newline and rejected downstream.
    """
    bronze_path = run_folder(download_dfs[0].sparkSession, "bronze")
    for df in download_dfs:
        files_df = repartition_small_scan(df.toDF("file_path", "content"))
        write_files(
            files_df,
            bronze_path,
            "split(file_path, '/')",
            "if(length(content) > 0, binary(content), X'0A')",
        )
    return bronze_path


def read_layer_files(
    spark: SparkSession, bronze_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the GeoJSON files in a bronze folder as text. Return a stream if ``files_per_batch`` is set."""
    files_df = read_files(spark, bronze_path, "*.geojson", files_per_batch)
    return files_df.selectExpr(
        "file_path", "fetched_at", "try_validate_utf8(string(content)) AS file_text"
    )
