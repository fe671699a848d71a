"""Streaming ingestion of GeoJSON files into the silver layer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barriometer.functions.geometry import BOUNDS
from barriometer.plans.ingest import ingest_layers, ingested_files
from barriometer.plans.silver import Silver
from barriometer.runtime import run_folder
from barriometer.sources.versions import is_written, resolve_table_path
from barriometer.streaming import feeds
from barriometer.streaming.totals import RunningTotals


def catalogue(spark: SparkSession, root: str) -> RunningTotals:
    """Return the ``ROOT/catalogue`` table: running file and feature counts, bounds and latest fetch time per layer."""
    aggregations = {
        **dict.fromkeys(
            ("files_loaded", "files_rejected", "features", "with_geometry"), "sum"
        ),
        **dict(zip(BOUNDS, ("min", "min", "max", "max"))),
        "last_fetched_at": "max",
    }
    return RunningTotals(spark, f"{root}/catalogue", ["layer"], aggregations)


def load_arriving_files(
    files_df: DataFrame,
    root: str,
    trigger_interval: str | None = None,
    schemas: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Ingest a stream of files (``file_path``, ``fetched_at``, ``file_text``) with exactly-once semantics.

    Each micro-batch is appended to ``ROOT/layers``, which is read the same way as batch ingest output, and aggregated
    into the :func:`catalogue`. Use :func:`barriometer.sources.bronze.read_layer_files` to stream a bronze folder.
    """
    spark = files_df.sparkSession
    layers_path = f"{root}/layers"

    def ingest_batch(batch_df: DataFrame, label: str) -> None:
        if not is_written(spark, layers_path, label):
            ingest_layers(batch_df, layers_path, label, schemas, append=True)
        file_stats_df = ingested_files(
            spark, resolve_table_path(spark, layers_path)
        ).withColumns(
            {
                "files_loaded": F.expr("bigint(status = 'ok')"),
                "files_rejected": F.expr("bigint(status != 'ok')"),
                "last_fetched_at": F.expr("if(status = 'ok', fetched_at, NULL)"),
            }
        )
        catalogue(spark, root).add(file_stats_df, label)

    return feeds.start(files_df, f"{root}/checkpoint", ingest_batch, trigger_interval)


def stream_bronze_ingest(
    spark: SparkSession, downloads: str, root: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Replay the downloads through :func:`load_arriving_files` and return the layer catalogue."""
    root = root or run_folder(spark, "arrivals")
    files_df = feeds.replay_as_stream(
        Silver(spark, downloads).table("geojson_files"),
        "fetched_at",
        f"{root}/feed",
        deliveries,
    )
    load_arriving_files(files_df, root).awaitTermination()
    return catalogue(spark, root).read()
