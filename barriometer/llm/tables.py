"""Helpers for reading documents, materializing intermediate tables, and applying filter decisions to rows."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barriometer.operators.joins import Lookup, lookup_join
from barriometer.runtime import parallelism, scratch_folder

TEXT = "coalesce(string(text), '')"
# Identifies rows even when ids are null or duplicated. Only rows with the same id and text share a key.
ROW_KEY = f"struct(bigint(doc_id) AS doc_id, xxhash64({TEXT}) AS digest)"

_MAX_BROADCAST_BYTES = 16 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ACTIVE_WRITES: dict[SparkSession, list[str]] = {}
_ACTIVE_WRITES_LOCK = threading.Lock()


class TextLookup(Lookup):
    """A lookup table with a 16 MiB broadcast limit, which leaves task memory free for document text."""

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= _MAX_BROADCAST_BYTES and super().fits_broadcast


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder on any file system that Spark supports."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text")


def estimate_num_partitions(docs: DataFrame, bytes_per_partition: int) -> int:
    """Estimate the partition count needed to keep each partition within about ``bytes_per_partition`` of text."""
    total_bytes = docs.selectExpr(
        f"coalesce(sum(octet_length({TEXT}) + 16L), 0)"
    ).first()[0]
    return max(parallelism(docs.sparkSession), -(-total_bytes // bytes_per_partition))


def columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods that do not accept SQL strings."""
    return [F.expr(expression) for expression in expressions]


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that it is computed once and survives executor loss."""
    spark = df.sparkSession
    folder = folder or scratch_folder(spark, "step")
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


def join_lookup(
    df: DataFrame, lookup: DataFrame | Lookup, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` to ``df``: a broadcast join if it is small, otherwise a shuffle join with hot keys salted."""
    return lookup_join(
        df, TextLookup.of(lookup) if isinstance(lookup, DataFrame) else lookup, on, how
    )


def drop_rows(
    docs: DataFrame, drop_keys: DataFrame, row_key: str = ROW_KEY
) -> DataFrame:
    """Drop rows whose ``row_key`` is in ``drop_keys``. Keys flagged ``keep_one`` are deduplicated instead."""
    drop_lookup = TextLookup.of(drop_keys, survivors="count_if(keep_one)")
    keyed_docs = docs.select(
        F.expr(row_key).alias("row_key"), F.struct("*").alias("row")
    )
    retained = join_lookup(
        keyed_docs, drop_lookup.select("row_key"), ["row_key"], "left_anti"
    )
    if drop_lookup.summary["survivors"]:
        duplicates = join_lookup(
            keyed_docs,
            drop_lookup.where("keep_one").select("row_key"),
            ["row_key"],
            "left_semi",
        )
        retained = retained.union(duplicates.dropDuplicates(["row_key"]))
    return retained.select("row.*")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files when it ends, instead of waiting for garbage collection.

    The session's original setting is restored when the last concurrent write finishes.
    """
    with _ACTIVE_WRITES_LOCK:
        writes = _ACTIVE_WRITES.setdefault(spark, [])
        writes.append(
            writes[0] if writes else spark.conf.get(_SHUFFLE_CLEANUP_CONF, "false")
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _ACTIVE_WRITES_LOCK:
            original = writes.pop()
            if not writes:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original)
                del _ACTIVE_WRITES[spark]
