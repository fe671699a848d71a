"""Equity metrics for facility provision relative to population. Uninhabited districts are excluded."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriometer.operators.joins import lookup_join
from barriometer.operators.ranking import (
    top_n_per_group,
    value_ranks,
    with_running_totals,
)
from barriometer.plans.silver import LAYERS, SHORT_NAMES, Silver

_TOWN_KEYS = ["layer", "codmuni"]


def provision_inequality(
    spark: SparkSession, silver: str, gold: str | None = None
) -> DataFrame:
    """Compute the Gini and Hoover indexes of provision and the unserved population share, per layer and town.

    Sorting districts by rate reduces the pairwise Gini sum to a single running total.
    """
    districts = _get_inhabited_districts(spark, silver, gold).selectExpr(
        *_TOWN_KEYS, "coddistrit", "rate", "facilities", "double(population) AS people"
    )
    cumulative = with_running_totals(
        districts, ["rate", "coddistrit"], _TOWN_KEYS, {"people_so_far": "people"}
    )
    totals = districts.groupBy(*_TOWN_KEYS).agg(
        F.expr("sum(people) AS all_people"), F.expr("sum(facilities) AS all_facilities")
    )
    shares = lookup_join(cumulative, totals, _TOWN_KEYS).selectExpr(
        "*",
        "people / all_people AS p",
        "try_divide(facilities, all_facilities) AS f",
        "(2 * people_so_far - people - all_people) / all_people AS worse_less_better",
    )
    return shares.groupBy(*_TOWN_KEYS).agg(
        F.expr("count(1) AS districts"),
        F.expr("abs(sum(f * worse_less_better)) AS gini"),
        F.expr("sum(abs(f - p)) / 2 AS hoover"),
        F.expr("sum(if(facilities = 0, people, 0)) / sum(people) AS unserved_share"),
    )


def underserved_districts(
    spark: SparkSession, silver: str, per_town: int = 3, gold: str | None = None
) -> DataFrame:
    """Return the districts furthest below their population-weighted share of facilities, per layer and town."""
    districts = _get_inhabited_districts(spark, silver, gold)
    totals = districts.groupBy(*_TOWN_KEYS).agg(
        F.expr("CAST(sum(facilities) AS decimal(18)) AS all_facilities"),
        F.expr("sum(CAST(population AS decimal(19))) AS all_people"),
    )
    shares = lookup_join(districts, totals, _TOWN_KEYS).selectExpr(
        "*",
        "all_facilities * CAST(population AS decimal(19)) DIV all_people AS fair_share",
        "fair_share - facilities AS shortfall",
    )
    most_underserved = top_n_per_group(
        shares.where("shortfall >= 1"),
        "shortfall DESC, population DESC, coddistrit",
        _TOWN_KEYS,
        per_town,
    )
    return most_underserved.select(
        *_TOWN_KEYS,
        "position",
        "coddistrit",
        "population",
        "facilities",
        "fair_share",
        "shortfall",
    )


def smoothed_rates(
    spark: SparkSession, silver: str, gold: str | None = None
) -> DataFrame:
    """Smooth small-district rates by shrinking them toward the town rate (empirical Bayes, method of moments)."""
    districts = _get_inhabited_districts(spark, silver, gold).selectExpr(
        "*", "population / 10000D AS exposure"
    )
    moments = districts.groupBy(*_TOWN_KEYS).agg(
        F.expr("sum(facilities) / sum(exposure) AS town_rate"),
        F.expr("sum(exposure * rate * rate) / sum(exposure) AS mean_square"),
        F.expr("avg(exposure) AS mean_exposure"),
    )
    variance = "greatest(mean_square - town_rate * town_rate - town_rate / mean_exposure, 0D) AS variance"
    return lookup_join(
        districts, moments.selectExpr(*_TOWN_KEYS, "town_rate", variance), _TOWN_KEYS
    ).selectExpr(
        "layer",
        "coddistrit",
        "rate",
        "town_rate",
        "if(variance = 0, 0D, variance / (variance + town_rate / exposure)) AS weight",
        "town_rate + weight * (rate - town_rate) AS smoothed_rate",
    )


def service_index(
    spark: SparkSession, silver: str, gold: str | None = None
) -> DataFrame:
    """Score each district by its mean percentile rank across the four layers, and identify its weakest layer."""
    districts = _get_inhabited_districts(spark, silver, gold)
    rank_denominator = max(districts.count() // len(LAYERS) - 1, 1)
    percentile_columns = {layer: f"{SHORT_NAMES[layer]}_pct" for layer in LAYERS}
    percentiles = (
        _with_ranks(districts)
        .groupBy("coddistrit")
        .agg(
            *(
                F.expr(
                    f"max(if(layer = '{layer}', below, NULL)) / {rank_denominator} AS {name}"
                )
                for layer, name in percentile_columns.items()
            )
        )
    )
    layer_structs = ", ".join(
        f"struct({name} AS percentile, '{layer}' AS layer)"
        for layer, name in percentile_columns.items()
    )
    score = f"({' + '.join(percentile_columns.values())}) / {len(percentile_columns)} AS score"
    return percentiles.selectExpr(
        "*", score, f"least({layer_structs}).layer AS weakest_layer"
    )


def indicator_correlations(
    spark: SparkSession, silver: str, gold: str | None = None
) -> DataFrame:
    """Compute Pearson and Spearman correlations of district rates for each pair of layers."""
    measures = {"pearson": "rate", "spearman": "below + (ties + 1) / 2"}
    pivoted = (
        _with_ranks(_get_inhabited_districts(spark, silver, gold))
        .groupBy("coddistrit")
        .agg(
            *(
                F.expr(f"max(if(layer = '{layer}', {value}, NULL)) AS {name}_{layer}")
                for name, value in measures.items()
                for layer in LAYERS
            )
        )
    )

    def build_correlation_expr(a: str, b: str) -> str:
        has_variance = f"min({a}) < max({a}) AND min({b}) < max({b})"
        coefficient = (
            f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
        )
        return f"if({has_variance}, greatest(-1D, least(1D, {coefficient})), NULL)"

    pairs = [
        f"struct('{a}' AS layer_a, '{b}' AS layer_b, count(1) AS districts, "
        + ", ".join(
            f"{build_correlation_expr(f'{name}_{a}', f'{name}_{b}')} AS {name}"
            for name in measures
        )
        + ")"
        for a, b in combinations(sorted(LAYERS), 2)
    ]
    return pivoted.selectExpr(f"array({', '.join(pairs)}) AS pairs").selectExpr(
        "inline(pairs)"
    )


def _get_inhabited_districts(
    spark: SparkSession, silver: str, gold: str | None
) -> DataFrame:
    return Silver(spark, silver, gold).indicators().where("population > 0")


def _with_ranks(districts: DataFrame) -> DataFrame:
    return lookup_join(
        districts, value_ranks(districts, "rate", ["layer"]), ["layer", "rate"]
    )
