"""Helpers for replaying a table as a stream and processing a stream in micro-batches."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barriometer.kernels.files import exists, locate
from barriometer.runtime import materialize, run_folder
from barriometer.sources.files import count_files, qualify_path


def replay_as_stream(
    table: DataFrame, timestamp_col: str, folder: str, deliveries: int
) -> DataFrame:
    """Replay a table as a stream of roughly ``deliveries`` micro-batches, split by ``timestamp_col``.

    Used to backfill streaming jobs. Each row is written to ``folder`` only once, so a restarted job resumes from the
    same files and then receives any rows added to the table since the previous run.
    """
    spark = table.sparkSession
    folder = qualify_path(spark, folder)
    is_new = not exists(folder)
    pending_df = (
        table
        if is_new
        else materialize(
            table.exceptAll(spark.read.schema(table.schema).parquet(folder))
        )
    )
    percentiles_sql = ", ".join(str(i / deliveries) for i in range(1, deliveries + 1))
    quantiles = pending_df.selectExpr(
        f"percentile_approx(unix_micros({timestamp_col}), array({percentiles_sql}))"
    ).first()[0]
    # Write at least one batch for a new feed, even if it is empty, so that the job creates its tables.
    upper_bounds = sorted(set(quantiles or [0] * is_new))
    batch_index_expr = " + ".join(
        [
            "0",
            *(
                f"int(unix_micros({timestamp_col}) > {bound})"
                for bound in upper_bounds[:-1]
            ),
        ]
    )
    for batch_index in range(len(upper_bounds)):
        pending_df.where(f"{batch_index_expr} = {batch_index}").write.mode(
            "append"
        ).parquet(folder)
    files_per_batch = max(
        1,
        math.ceil(
            (count_files(spark, folder) - exists(f"{folder}/_SUCCESS")) / deliveries
        ),
    )
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def start(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, str], None],
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``handle`` with each micro-batch and its label.

    ``every`` is a trigger interval such as ``"1 minute"``; without it, the query processes all available data and
    stops. After an interruption, the last batch is replayed with the same label. Each batch is staged as Parquet so
    that the stream and its state are evaluated exactly once, no matter how often ``handle`` reads it.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_path = run_folder(spark, "batch")
        batch_df.write.parquet(staging_path)
        handle(
            spark.read.schema(batch_df.schema).parquet(staging_path),
            f"batch {batch_id}",
        )
        filesystem, path = locate(staging_path)
        filesystem.delete_dir(path)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
