"""Persisted running aggregates with idempotent batch updates."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barriometer.runtime import materialize_with_metrics
from barriometer.sources.versions import (
    current_version,
    new_version,
    read_text_file,
    resolve_table_path,
    write_text_atomic,
)

_PERIOD_INDEX_FILE = "_periods.json"


@dataclass(frozen=True)
class RunningTotals:
    """An aggregate table keyed on the ``by`` columns. ``totals`` maps each value column to sum, min or max.

    ``period`` is a SQL expression that derives a numeric calendar partition key from the ``by`` columns. A batch
    rewrites only the affected partitions, so its cost does not grow with the table's history. Each version stores
    an index of all partition paths.
    """

    spark: SparkSession
    table: str
    by: Sequence[str]
    totals: Mapping[str, str]
    period: str = "0"

    def add(self, df: DataFrame, label: str) -> None:
        """Merge ``df`` into the totals, unless ``label`` matches the last committed batch."""
        version = current_version(self.spark, self.table)
        if version and version.label == label:
            return
        df, metrics = materialize_with_metrics(
            df.select(*self.by, *self.totals), periods=f"collect_set({self.period})"
        )
        affected_periods = [str(period) for period in metrics["periods"]]
        period_paths = self._index()["folders"] if version else {}
        existing_df = self._read(
            df.schema,
            [
                period_paths[period]
                for period in affected_periods
                if period in period_paths
            ],
        )
        aggregates = (
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in self.totals.items()
        )
        updated_df = df.unionByName(existing_df).groupBy(*self.by).agg(*aggregates)
        with new_version(self.spark, self.table, label) as folder:
            updated_df.selectExpr("*", f"{self.period} AS period").write.partitionBy(
                "period"
            ).parquet(folder)
            period_paths |= {
                period: f"{folder.rpartition('/')[2]}/period={period}"
                for period in affected_periods
            }
            write_text_atomic(
                f"{folder}/{_PERIOD_INDEX_FILE}",
                json.dumps({"schema": df.schema.jsonValue(), "folders": period_paths}),
            )

    def read(self) -> DataFrame:
        """Return the current totals for all periods."""
        index = self._index()
        return self._read(
            StructType.fromJson(index["schema"]), list(index["folders"].values())
        )

    def _index(self) -> dict:
        return json.loads(
            read_text_file(
                f"{resolve_table_path(self.spark, self.table)}/{_PERIOD_INDEX_FILE}"
            )
        )

    def _read(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.table}/{folder}" for folder in folders)
        )
