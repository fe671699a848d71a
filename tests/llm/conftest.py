import pytest


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test."""
    overridden_keys = []

    def apply_overrides(overrides):
        for key, value in overrides.items():
            spark.conf.set(getattr(key, "key", key), value)
            overridden_keys.append(getattr(key, "key", key))

    yield apply_overrides
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_pieces(settings):
    """Force small inputs to span multiple partitions and Arrow batches."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 97})
