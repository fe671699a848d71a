"""Models that are built once per Python worker and cached across tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


class BroadcastModel:
    """Broadcasts ``source`` and lazily builds a model from it. The caller must limit the size of ``source``."""

    def __init__(
        self, spark: SparkSession, build: Callable[[Any], Any], source: Any
    ) -> None:
        self._build = build
        self._shared = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Any:
        """Return this worker's model, building it on first use. It is freed together with the broadcast."""
        cache = self._shared.value
        if "model" not in cache:
            cache["model"] = self._build(cache["source"])
        return cache["model"]
