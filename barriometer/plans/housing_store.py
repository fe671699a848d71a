"""Change data capture (CDC) store for the housing layer, with incrementally maintained district aggregates.

The snapshot is immutable. Each merge appends the latest change per home in its batch, including deletes, so no data
is rewritten and stale, late-arriving changes can always be detected. Both tables are sorted by ``objectid``, so a
refresh can skip row groups that contain none of the changed homes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barriometer.functions.rates import per_capita_rate_or_zero
from barriometer.operators.joins import Lookup, lookup_join, union_all
from barriometer.plans.silver import USE
from barriometer.plans.territory import Territory
from barriometer.runtime import run_concurrently, repartition_small_scan
from barriometer.sources.parquet import append_batch, read_table, write_table
from barriometer.sources.versions import current_version, iter_versions

# Payload columns of a change record.
STATE = ("promotor_id", "tipopromo", "uso", "direccion", "geometry")
IS_VALID = "objectid IS NOT NULL AND changed_at IS NOT NULL AND op IN ('insert', 'update', 'delete')"

_USES = {"for_rent": "ALQUILER", "for_sale": "VENTA"}
_RANGES = 32


def get_latest_changes(changes: DataFrame, *by: str) -> DataFrame:
    """Return the latest change per home and ``by`` group, by timestamp then ID. Partial aggregation handles hot keys."""
    value_columns = [name for name in changes.columns if name not in ("objectid", *by)]
    latest = F.expr(
        f"max_by(struct({', '.join(value_columns)}), struct(changed_at, change_id)) AS latest"
    )
    return (
        changes.groupBy("objectid", *by).agg(latest).select("objectid", *by, "latest.*")
    )


class HousingStore:
    """Manages the ``snapshot``, ``changes``, ``quarantine`` and (after a refresh) ``districts`` tables in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._snapshot, self._changes, self._quarantine, self._districts = (
            f"{folder}/{table}"
            for table in ("snapshot", "changes", "quarantine", "districts")
        )

    def create(self, homes: DataFrame) -> None:
        """Write the snapshot, one row per home, unless it already exists."""
        if current_version(self.spark, self._snapshot) is None:
            write_table(_repartition_by_home(homes), self._snapshot)

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of changes and quarantine invalid records. Batches may be replayed or arrive out of order."""
        latest = get_latest_changes(
            changes.where(IS_VALID).select(
                "objectid", "change_id", "changed_at", "op", *STATE
            )
        )
        run_concurrently(
            self.spark,
            lambda: append_batch(
                changes.where(f"({IS_VALID}) IS NOT TRUE"), self._quarantine
            ),
            lambda: append_batch(_repartition_by_home(latest), self._changes),
        )

    def homes(self) -> DataFrame:
        """Return the current state of each home with its ``last_change_id``, which is null if it never changed."""
        snapshot = read_table(self.spark, self._snapshot).selectExpr(
            "*", "bigint(NULL) AS last_change_id"
        )
        if current_version(self.spark, self._changes) is None:
            return snapshot
        changes = get_latest_changes(read_table(self.spark, self._changes))
        upserts = changes.where("op != 'delete'").selectExpr(
            "objectid", *STATE, "change_id AS last_change_id"
        )
        return snapshot.join(changes, "objectid", "left_anti").unionByName(upserts)

    def quarantined(self) -> DataFrame:
        """Return all quarantined change records, deduplicated."""
        return read_table(self.spark, self._quarantine).distinct()

    def districts(self) -> DataFrame:
        """Read the aggregates: ``homes`` by use and per 10,000 people, and ``gained`` and ``lost`` since the snapshot."""
        return read_table(self.spark, self._districts)

    def refresh_districts(self, territory: Territory) -> None:
        """Incrementally update the district aggregates, reassigning only homes changed since the last refresh.

        The version label acts as a checkpoint, recording the last change batch applied. After an interruption at
        any point, the next refresh therefore applies only the pending batches.
        """
        if current_version(self.spark, self._districts) is None:
            self._write_districts(self._snapshot_figures(territory), label="")
        last_applied = current_version(self.spark, self._districts).label
        latest_batch = current_version(self.spark, self._changes)
        if latest_batch is None or latest_batch.name == last_applied:
            return
        deltas = _compute_district_deltas(
            territory, self._transitions(last_applied, latest_batch.name)
        )
        count_columns = [name for name in deltas.columns if name != "coddistrit"]
        joined = self.districts().join(
            deltas.select("coddistrit", F.struct(*count_columns).alias("delta")),
            "coddistrit",
            "left",
        )
        updated = joined.withColumns(
            {
                name: F.expr(f"{name} + coalesce(delta.{name}, 0)")
                for name in count_columns
            }
        )
        self._write_districts(updated.drop("delta"), latest_batch.name)

    def _write_districts(self, aggregates: DataFrame, label: str) -> None:
        write_table(
            aggregates.withColumn(
                "rate", per_capita_rate_or_zero("homes", "population")
            ),
            self._districts,
            label,
        )

    def _snapshot_figures(self, territory: Territory) -> DataFrame:
        index, districts = territory.indexed_and_populated()
        counts = index.tally(
            repartition_small_scan(
                read_table(self.spark, self._snapshot, ["uso", "geometry"])
            ),
            by=["uso"],
        )
        aggregates = (
            counts.withColumn("uso", USE.fold("uso"))
            .groupBy("coddistrit")
            .agg(*_stock_aggregates("facilities"))
        )
        all_districts = (
            districts.select("coddistrit", "population")
            .join(aggregates, "coddistrit", "left")
            .fillna(0)
        )
        return all_districts.selectExpr(
            "*", "homes AS homes_before", "0L AS gained", "0L AS lost"
        )

    def _transitions(self, last_applied: str, latest_batch_name: str) -> DataFrame:
        """Return the ``original``, ``previous`` and ``present`` state of each home in batches after ``last_applied``."""
        batches = [
            batch
            for batch in iter_versions(self.spark, self._changes)
            if batch.name <= latest_batch_name
        ]
        reader = self.spark.read.schema(
            read_table(self.spark, batches[0].folder).schema
        )
        pending_changes = reader.parquet(
            *(batch.folder for batch in batches if batch.name > last_applied)
        )
        applied_changes = reader.parquet(
            *(batch.folder for batch in batches if batch.name <= last_applied)
        )
        changed_ids = Lookup.of(
            pending_changes.select("objectid").distinct(),
            low="min(objectid)",
            high="max(objectid)",
        )
        range_filter = _build_range_filter(changed_ids)

        def select_states(
            df: DataFrame, stages: str, is_change: bool = True
        ) -> DataFrame:
            geometry = (
                "if(op = 'delete', NULL, geometry) AS geometry"
                if is_change
                else "geometry"
            )
            matched = lookup_join(
                df.where(range_filter), changed_ids, ["objectid"], "left_semi"
            )
            order_columns = ["changed_at", "change_id"] if is_change else []
            return matched.selectExpr(
                "objectid",
                "uso",
                geometry,
                *order_columns,
                f"explode(split('{stages}', ' ')) AS stage",
            )

        # Snapshot rows get a null timestamp, so they sort before every change.
        snapshot = select_states(
            read_table(self.spark, self._snapshot),
            "original previous present",
            is_change=False,
        )
        return get_latest_changes(
            union_all(
                [
                    snapshot,
                    select_states(applied_changes, "previous present"),
                    select_states(pending_changes, "present"),
                ]
            ),
            "stage",
        )


def _repartition_by_home(rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange("objectid").sortWithinPartitions("objectid")


def _build_range_filter(home_ids: Lookup) -> str:
    """Build a predicate covering all the given IDs with a few ranges, suitable for Parquet pushdown."""
    bucket_width = (
        (home_ids.summary["high"] or 0) - (home_ids.summary["low"] or 0)
    ) // _RANGES + 1
    ranges = (
        home_ids.table.groupBy(F.expr(f"objectid DIV {bucket_width}"))
        .agg(F.min("objectid"), F.max("objectid"))
        .collect()
    )
    return " OR ".join(
        [
            "false",
            *(f"objectid >= {low} AND objectid <= {high}" for _, low, high in ranges),
        ]
    )


def _stock_aggregates(count_expr: str) -> list[Column]:
    by_use = [
        F.expr(f"sum(if(uso = '{use}', {count_expr}, 0)) AS {name}")
        for name, use in _USES.items()
    ]
    return [F.expr(f"sum({count_expr}) AS homes"), *by_use]


def _compute_district_deltas(territory: Territory, transitions: DataFrame) -> DataFrame:
    """Compute the delta of each aggregate for the districts affected by the transitions."""
    assigned = territory.index.tally(
        transitions, by=["objectid", "stage", "uso"]
    ).withColumn("uso", USE.fold("uso"))
    per_home = assigned.groupBy("coddistrit", "objectid").agg(
        F.expr("bool_or(stage = 'original') AS was_here"),
        *_stock_aggregates(
            "CASE stage WHEN 'present' THEN 1 WHEN 'previous' THEN -1 ELSE 0 END"
        ),
    )
    return per_home.groupBy("coddistrit").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in ("homes", *_USES)),
        F.expr("sum(if(was_here, 0, homes)) AS gained"),
        F.expr("sum(if(was_here, -homes, 0)) AS lost"),
    )
