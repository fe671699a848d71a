"""Forecasts of district population and facility needs.

A district's growth rate (``pace``) is the median of its recent annual changes, making it robust to a single census
error or one-off jump. Its trend is that rate shrunk toward the town rate, with more shrinkage for smaller districts
and fewer observations. The trend is damped each year. Years before 2023 come from the optional ``census_history`` table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriometer.functions.rates import truncate_to_long
from barriometer.functions.sql import double
from barriometer.operators.joins import lookup_join
from barriometer.plans.silver import Silver
from barriometer.runtime import run_concurrently, materialize

CENSUS_YEAR = 2024
# Districts that grow or shrink by more than this fraction a year are flagged and excluded from the town growth rate.
UNUSUAL_CHANGE = 0.1

_TREND_YEARS = 5


def forecast_facility_needs(
    spark: SparkSession,
    silver: str,
    years: int = 5,
    damping: float = 0.85,
    gold: str | None = None,
) -> DataFrame:
    """Forecast each inhabited district's population and the facilities needed to match its town's current rate.

    ``needed_low`` and ``needed_high`` shift the trend by the standard deviation of growth rates in the town. ``shortfall``
    is the number of additional facilities needed. ``is_unusual`` flags annual changes above 10%, which are not capped.
    """
    tables = Silver(spark, silver, gold)
    provision, projected = run_concurrently(
        spark,
        lambda: tables.indicators().where("population > 0"),
        lambda: _project_population(
            _build_population_series(tables), CENSUS_YEAR, years, damping
        ),
    )
    town_rates = provision.groupBy("layer", "codmuni").agg(
        F.expr("sum(facilities) / sum(double(population)) AS per_person")
    )
    with_town_rates = lookup_join(provision, town_rates, ["layer", "codmuni"])
    return with_town_rates.join(projected, "coddistrit").selectExpr(
        "layer",
        "coddistrit",
        "year",
        "projected_population",
        "facilities",
        "per_person * projected_population AS needed",
        "needed / margin AS needed_low",
        "needed * margin AS needed_high",
        "greatest(floor(needed + 0.5D) - facilities, 0) AS shortfall",
        "is_unusual",
    )


def backtest_population_forecast(
    spark: SparkSession, silver: str, years: int = 5, damping: float = 0.85
) -> DataFrame:
    """Forecast the last ``years`` from earlier censuses and compare with each district's actual population.

    ``error`` is relative to the actual value. ``standstill_error`` is the no-change baseline that a forecast must beat.
    """
    projected = _project_population(
        _build_population_series(Silver(spark, silver)),
        CENSUS_YEAR - years,
        years,
        damping,
    )
    with_actuals = projected.selectExpr(
        "*", "get(filter(series, census -> census.year = year), 0).people AS population"
    )
    return with_actuals.where("population IS NOT NULL").selectExpr(
        "coddistrit",
        "year",
        "projected_population",
        "population",
        "projected_population / population - 1 AS error",
        "base / population - 1 AS standstill_error",
    )


def _build_population_series(tables: Silver) -> DataFrame:
    """Build each district's annual population ``series``, using the first matching census record per year."""
    districts = tables.territory.populated.withColumn(
        "previous", truncate_to_long("poblacion_2023")
    )
    series = f"transform(array(previous, population), (people, at) -> struct({CENSUS_YEAR - 1}L + at AS year, people))"
    if tables.has("census_history"):
        records = tables.census("census_history", "census_year", "poblacion").where(
            f"census_year < {CENSUS_YEAR - 1}"
        )
        grouped = records.groupBy("match_name", F.col("census_year").alias("year"))
        populations_by_name = grouped.agg(
            F.min_by(truncate_to_long("poblacion"), "row_id").alias("people")
        ).groupBy("match_name")
        history = populations_by_name.agg(
            F.expr("sort_array(collect_list(struct(year, people))) AS history")
        )
        districts = lookup_join(districts, history, ["match_name"], "left")
        series = f"coalesce(history, array()) || {series}"
    return districts.selectExpr(
        "coddistrit",
        "codmuni",
        f"filter({series}, census -> census.people > 0) AS series",
    )


def _project_population(
    districts: DataFrame, base_year: int, years: int, damping: float
) -> DataFrame:
    """Return one row per forecast ``year`` for each district with a base-year population, ignoring later censuses."""
    annual_log_growth = "ln(recent[at + 1].people / census.people) / (recent[at + 1].year - census.year)"
    growth_rates = materialize(
        districts.selectExpr(
            "*",
            f"filter(series, census -> {base_year} - census.year BETWEEN 0 AND {_TREND_YEARS}) AS recent",
        )
        .where(f"array_contains(recent.year, {base_year})")
        .selectExpr(
            "* EXCEPT (recent)",
            f"sort_array(transform(slice(recent, 1, size(recent) - 1), (census, at) -> {annual_log_growth})) AS changes",
            "double(element_at(recent, -1).people) AS base",
            "(get(changes, int(size(changes) / 2)) + get(changes, int((size(changes) - 1) / 2))) / 2 AS pace",
            f"coalesce(abs(pace) > {double(math.log1p(UNUSUAL_CHANGE))}, false) AS is_unusual",
        )
    )
    inlier_filter = "FILTER (WHERE pace IS NOT NULL AND NOT is_unusual)"
    town_stats = growth_rates.groupBy("codmuni").agg(
        F.expr("avg(base) AS typical_size"),
        F.expr(
            f"coalesce(sum(base * pace) {inlier_filter} / sum(base) {inlier_filter}, 0D) AS town_pace"
        ),
        F.expr(f"coalesce(stddev_pop(pace) {inlier_filter}, 0D) AS spread"),
    )
    # Noise in the growth rate decreases with district population and with the square of the years observed.
    precision = "base * size(changes) * size(changes)"
    damped_horizons = ", ".join(
        double(sum(damping**year for year in range(1, horizon + 1)))
        for horizon in range(1, years + 1)
    )
    trends = lookup_join(growth_rates, town_stats, ["codmuni"]).selectExpr(
        "*",
        f"town_pace + coalesce(pace - town_pace, 0) * {precision} / ({precision} + typical_size) AS trend",
        f"posexplode(array({damped_horizons})) AS (step, horizon)",
    )
    return trends.selectExpr(
        "coddistrit",
        f"{base_year + 1}L + step AS year",
        "base * exp(trend * horizon) AS projected_population",
        "exp(spread * horizon) AS margin",
        "is_unusual",
        "base",
        "series",
    )
