"""Streaming jobs on the housing change feed.

Late and duplicate changes can arrive after any delay and must still be counted exactly once, so no job sets a
watermark. Jobs that deduplicate changes keep every ``change_id`` in state; run them with the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barriometer.functions.dates import utc_date
from barriometer.operators.containment import ZoneIndex
from barriometer.operators.proximity import RadiusIndex, sites
from barriometer.plans.access import WALK_DISTANCE_M
from barriometer.plans.changes import open_store
from barriometer.plans.housing_store import IS_VALID, HousingStore
from barriometer.plans.silver import Silver
from barriometer.plans.territory import Territory
from barriometer.runtime import run_concurrently, run_folder
from barriometer.sources.parquet import append_batch, read_table
from barriometer.sources.versions import is_written
from barriometer.streaming import feeds
from barriometer.streaming.totals import RunningTotals

_LATE_AFTER_MICROS = 24 * 3600 * 10**6


def activity(spark: SparkSession, root: str) -> RunningTotals:
    """Return the ``ROOT/activity`` table: insert, update and late arrival counts per district and UTC change date."""
    aggregations = dict.fromkeys(("inserts", "updates", "late"), "sum")
    month_expr = "year(change_day) * 100 + month(change_day)"
    return RunningTotals(
        spark,
        f"{root}/activity",
        ["coddistrit", "change_day"],
        aggregations,
        period=month_expr,
    )


def count_district_activity(
    changes_df: DataFrame,
    zone_index: ZoneIndex,
    root: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the :func:`activity` table from a stream of changes."""
    upserts_df = changes_df.where(f"{IS_VALID} AND op != 'delete'").selectExpr(
        "change_id",
        "op",
        "geometry",
        f"{utc_date('changed_at')} AS change_day",
        f"unix_micros(received_at) - unix_micros(changed_at) > {_LATE_AFTER_MICROS} AS is_late",
    )

    def update_counts(batch_df: DataFrame, label: str) -> None:
        counts_df = zone_index.tally(
            batch_df, by=["change_day", "op", "is_late"]
        ).selectExpr(
            "*",
            "if(op = 'insert', facilities, 0) AS inserts",
            "if(op = 'update', facilities, 0) AS updates",
            "if(is_late, facilities, 0) AS late",
        )
        activity(batch_df.sparkSession, root).add(counts_df, label)

    return feeds.start(
        upserts_df.dropDuplicates(["change_id"]),
        f"{root}/checkpoint",
        update_counts,
        trigger_interval,
    )


def merge_housing_changes(
    changes_df: DataFrame,
    store: HousingStore,
    territory: Territory,
    root: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into the store and refresh its district aggregates. Both steps are idempotent."""

    def merge_batch(batch_df: DataFrame, _: str) -> None:
        store.merge(batch_df)
        store.refresh_districts(territory)

    return feeds.start(changes_df, f"{root}/checkpoint", merge_batch, trigger_interval)


def raise_access_alerts(
    changes_df: DataFrame,
    centres_df: DataFrame,
    root: str,
    radius_m: float = WALK_DISTANCE_M,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append an alert to ``ROOT/alerts`` for each newly registered home with no centre within ``radius_m``."""
    radius_index = RadiusIndex.of(sites(centres_df), radius_m)
    inserts_df = changes_df.where(f"{IS_VALID} AND op = 'insert'").select(
        "change_id", "objectid", "changed_at", "geometry"
    )

    def write_alerts(batch_df: DataFrame, label: str) -> None:
        if not is_written(batch_df.sparkSession, f"{root}/alerts", label):
            alerts_df = radius_index.out_of_reach(sites(batch_df)).select(
                "change_id", "objectid", "changed_at", "lon", "lat"
            )
            append_batch(alerts_df, f"{root}/alerts", label)

    return feeds.start(
        inserts_df.dropDuplicates(["change_id"]),
        f"{root}/checkpoint",
        write_alerts,
        trigger_interval,
    )


def stream_district_activity(
    spark: SparkSession, silver: str, root: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Replay the feed through :func:`count_district_activity` and return the daily counts."""
    root, tables = root or run_folder(spark, "activity"), Silver(spark, silver)
    changes_df, zone_index = run_concurrently(
        spark,
        lambda: _replay_housing_changes(tables, root, deliveries),
        lambda: tables.territory.index,
    )
    count_district_activity(changes_df, zone_index, root).awaitTermination()
    return activity(spark, root).read()


def stream_housing_rates(
    spark: SparkSession, silver: str, root: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Replay the feed through :func:`merge_housing_changes`; return district home counts by use and rates per 10,000."""
    root, tables = root or run_folder(spark, "housing"), Silver(spark, silver)
    changes_df, store = run_concurrently(
        spark,
        lambda: _replay_housing_changes(tables, root, deliveries),
        lambda: open_store(tables, root),
    )
    merge_housing_changes(changes_df, store, tables.territory, root).awaitTermination()
    return store.districts().select(
        "coddistrit", "homes", "for_rent", "for_sale", "rate"
    )


def stream_access_alerts(
    spark: SparkSession, silver: str, root: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Replay the feed through :func:`raise_access_alerts` and return all alerts."""
    root = root or run_folder(spark, "alerts")
    tables = Silver(spark, silver)
    centres_df = tables.table("health_centres", "geometry")
    raise_access_alerts(
        _replay_housing_changes(tables, root, deliveries), centres_df, root
    ).awaitTermination()
    return read_table(spark, f"{root}/alerts")


def _replay_housing_changes(tables: Silver, root: str, deliveries: int) -> DataFrame:
    return feeds.replay_as_stream(
        tables.table("housing_changes"), "received_at", f"{root}/feed", deliveries
    )
