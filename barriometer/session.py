"""SparkSession builder with recommended settings. The jobs also work with any other session."""

from __future__ import annotations

from pyspark.sql import SparkSession

from barriometer.runtime import limit_listing_parallelism

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("barriometer").config(
        map=SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    limit_listing_parallelism(spark)
    return spark
