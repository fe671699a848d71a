"""Batch jobs on the housing change feed. Changes are ordered by event time, not arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriometer.functions.dates import utc_date
from barriometer.functions.rates import per_capita_rate_or_zero
from barriometer.operators.joins import Lookup, lookup_join, union_all
from barriometer.operators.ranking import with_running_totals
from barriometer.plans.housing_store import (
    IS_VALID,
    STATE,
    HousingStore,
    get_latest_changes,
)
from barriometer.plans.silver import Silver
from barriometer.runtime import run_concurrently, run_folder
from barriometer.sources.parquet import read_table, write_table


def merge_housing_changes(
    spark: SparkSession, silver: str, store_path: str | None = None
) -> DataFrame:
    """Store the housing snapshot at ``store_path``, merge the change feed into it, and return the current homes."""
    tables = Silver(spark, silver)
    store = HousingStore(spark, store_path or run_folder(spark, "housing"))
    store.create(tables.homes(*STATE))
    store.merge(tables.table("housing_changes"))
    return store.homes()


def incremental_gold_housing(
    spark: SparkSession, silver: str, store_path: str | None = None
) -> DataFrame:
    """Store the snapshot's home counts per district, then apply the change feed without reassigning unchanged homes."""
    tables = Silver(spark, silver)
    store = open_store(tables, store_path or run_folder(spark, "housing"))
    store.merge(tables.table("housing_changes"))
    store.refresh_districts(tables.territory)
    return store.districts().selectExpr(
        "coddistrit",
        "population",
        "homes_before",
        "gained",
        "lost",
        "homes AS homes_after",
        "rate",
    )


def open_store(tables: Silver, store_path: str) -> HousingStore:
    """Open the store at ``store_path``, or create it from the silver snapshot, and refresh its district aggregates."""
    store = HousingStore(tables.spark, store_path)
    run_concurrently(
        tables.spark,
        lambda: store.create(tables.homes(*STATE)),
        tables.territory.indexed_and_populated,
    )
    store.refresh_districts(tables.territory)
    return store


def housing_history(
    spark: SparkSession, silver: str, output_path: str | None = None
) -> DataFrame:
    """Write every version of each home with its validity period (SCD Type 2), for point-in-time analysis."""
    output_path = output_path or run_folder(spark, "history")
    tables = Silver(spark, silver)
    tracked_cols = ["tipopromo", "uso", "geometry"]
    changes = tables.table(
        "housing_changes", "objectid", "change_id", "changed_at", "op", *tracked_cols
    ).where(IS_VALID)
    changed_homes, unchanged_homes = _split_by_change(
        tables.homes(*tracked_cols), changes
    )
    versions = with_running_totals(
        union_all(
            [
                get_latest_changes(changes, "changed_at"),
                changed_homes.withColumn("op", F.lit("insert")),
            ]
        ),
        [F.asc_nulls_first("changed_at")],
        ["objectid"],
        totals={"version_no": "bigint(op != 'delete')"},
        following={"valid_to": "changed_at"},
    )
    history = union_all(
        [
            versions.where("op != 'delete'"),
            unchanged_homes.selectExpr("*", "1L AS version_no"),
        ]
    )
    write_table(
        history.selectExpr(
            "objectid",
            "version_no",
            "change_id",
            "changed_at AS valid_from",
            "valid_to",
            *tracked_cols,
        ),
        output_path,
    )
    return read_table(spark, output_path)


def monthly_housing_stock(
    spark: SparkSession, silver: str, year: int = 2024
) -> DataFrame:
    """Return each district's home count, net change and rate per 10,000 inhabitants at each UTC month end of ``year``.

    Only a home's latest change in each month affects the result, so a home has at most 14 states. Each state is
    assigned to districts once for its entire validity interval. Month 0 covers all time before the year.
    """
    tables = Silver(spark, silver)
    change_date = utc_date("changed_at")
    changes = (
        tables.table(
            "housing_changes", "objectid", "change_id", "changed_at", "op", "geometry"
        )
        .where(IS_VALID)
        .selectExpr(
            "*",
            f"greatest((year({change_date}) - {year}) * 12 + month({change_date}), 0) AS since",
        )
        .where("since <= 12")
    )
    (changed_homes, unchanged_homes), (index, districts) = run_concurrently(
        spark,
        lambda: _split_by_change(
            tables.homes().selectExpr("*", "-1 AS since"), changes
        ),
        tables.territory.indexed_and_populated,
    )
    intervals = union_all(
        [get_latest_changes(changes, "since"), changed_homes]
    ).selectExpr(
        "*", "lead(since, 1, 13) OVER (PARTITION BY objectid ORDER BY since) AS until"
    )
    states = union_all(
        [
            intervals.where("NOT op <=> 'delete'"),
            unchanged_homes.selectExpr("*", "13 AS until"),
        ]
    )
    monthly_counts_sql = ", ".join(
        f"sum(if(since <= {month} AND {month} < until, facilities, 0))"
        for month in range(13)
    )
    counts = (
        index.tally(states, by=["since", "until"])
        .groupBy("coddistrit")
        .agg(F.expr(f"array({monthly_counts_sql}) AS stock"))
    )
    district_months = districts.join(counts, "coddistrit", "left").selectExpr(
        "*", "explode(sequence(1, 12)) AS month"
    )
    return district_months.select(
        "coddistrit",
        F.expr(f"make_date({year}, month, 1) AS month_start"),
        F.expr("coalesce(stock[month], 0) AS homes"),
        F.expr("coalesce(stock[month] - stock[month - 1], 0) AS net_change"),
        per_capita_rate_or_zero("stock[month]", "population").alias("rate"),
    )


def _split_by_change(homes: DataFrame, changes: DataFrame) -> list[DataFrame]:
    """Split homes into changed and unchanged, so the much larger unchanged set can skip sorting."""
    changed_ids = Lookup.of(changes.select("objectid").distinct())
    return [
        lookup_join(homes, changed_ids, ["objectid"], how)
        for how in ("left_semi", "left_anti")
    ]
