"""Build the datasets for report charts and maps: rankings, indicator comparison, choropleth classes and totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriometer.functions.rates import per_capita_rate_or_zero, truncate_to_long
from barriometer.functions.sql import quoted
from barriometer.functions.text import fold_category
from barriometer.operators.breakdown import count_by_category, pivot_counts
from barriometer.operators.charts import (
    equal_interval_classes,
    means_by,
    rank_zones,
    rank_zones_per_capita,
)
from barriometer.operators.joins import outer_join_all, union_all
from barriometer.plans.gold import INDICATORS, refresh_gold
from barriometer.plans.silver import LAYERS, REGIME, Silver
from barriometer.runtime import run_concurrently, run_folder, repartition_small_scan
from barriometer.sources.parquet import read_datasets, read_table, write_dataset
from barriometer.sources.versions import new_version

# Maps each gold table to its comparison column name and display label.
COMPARISON_METRICS = {
    "social_centres": ("centros_10k", "Centros (10k hab)"),
    "housing": ("viviendas_10k", "Viviendas (10k hab)"),
    "schools": ("colegios_10k", "Colegios (10k hab)"),
    "health_centres": ("hospitales_10k", "Hospitales (10k hab)"),
}
_FIGURE_SCHEMA = "figure string, layer string, label string, value double, position bigint, scaled double"


def compare_indicators(
    spark: SparkSession, silver: str, gold: str | None = None
) -> DataFrame:
    """Refresh the four gold tables, then compare them with :func:`compare_gold`."""
    gold = gold or run_folder(spark, "gold")
    refresh_gold(spark, silver, gold)
    return compare_gold(spark, gold)


def compare_gold(spark: SparkSession, gold: str, use_labels: bool = False) -> DataFrame:
    """Return the mean rate per district name, with one column for each of the four stored gold tables."""
    mean_rates = [
        means_by(
            read_table(spark, f"{gold}/{layer}"),
            ["nombre"],
            {INDICATORS[layer].rate: label if use_labels else column},
        )
        for layer, (column, label) in COMPARISON_METRICS.items()
    ]
    return outer_join_all(mean_rates, ["nombre"])


def report_from_gold(
    spark: SparkSession,
    silver: str | None,
    gold: str | None = None,
    report: str | None = None,
    bar_metrics: Mapping[str, str] | None = None,
    map_metrics: Mapping[str, str] | None = None,
    per_capita_metric: str = "num_publicos",
) -> DataFrame:
    """Write the final report's datasets, and return one row per ``figure``, layer and label.

    The figures are a ranking per layer (``bars``), a ranking by the schools' ``per_capita_metric`` per 1,000
    inhabitants (``public_bars``), the rate ``comparison``, and a ``map`` per layer, written with its geometries.
    ``bar_metrics`` and ``map_metrics`` map a layer to a numeric gold column to plot instead of its rate.
    ``silver`` is read only to build the gold tables when no ``gold`` folder is given.
    """
    report = report or run_folder(spark, "report")
    if gold is None:
        gold = run_folder(spark, "gold")
        refresh_gold(spark, silver, gold)
    tables = {layer: read_table(spark, f"{gold}/{layer}") for layer in LAYERS}

    def select_metrics(
        label_column: str, overrides: Mapping[str, str] | None, *extra_columns: str
    ) -> DataFrame:
        metrics = {layer: INDICATORS[layer].rate for layer in LAYERS} | dict(
            overrides or {}
        )
        columns = {
            layer: [f"'{layer}' AS layer", f"double({quoted(name)}) AS value"]
            for layer, name in metrics.items()
        }
        return union_all(
            [
                tables[layer].selectExpr(
                    f"{label_column} AS label", *columns[layer], *extra_columns
                )
                for layer in metrics
            ]
        )

    def build_bars() -> DataFrame:
        ranked = rank_zones(
            select_metrics("nombre", bar_metrics), "label", "value", ["layer"]
        )
        return ranked.withColumnRenamed("mean_value", "value")

    def build_public_bars() -> DataFrame:
        schools = tables["schools"].selectExpr(
            "nombre", f"{quoted(per_capita_metric)} AS amount", "poblacion_2024"
        )
        ranked = rank_zones_per_capita(schools, "nombre", "amount", "poblacion_2024")
        return ranked.selectExpr(
            "'schools' AS layer", "nombre AS label", "per_1000 AS value", "position"
        )

    figure_builders = {
        "bars": build_bars,
        "public_bars": build_public_bars,
        "comparison": lambda: means_by(
            select_metrics("nombre", None), ["layer", "label"], {"value": "value"}
        ),
        "map": lambda: equal_interval_classes(
            select_metrics("coddistrit", map_metrics, "geometry"), "value", ["layer"]
        ),
    }
    with new_version(spark, report) as folder:

        def write_figure(figure: str) -> None:
            write_dataset(
                figure_builders[figure]().selectExpr(f"'{figure}' AS figure", "*"),
                f"{folder}/{figure}",
            )

        run_concurrently(
            spark, *(partial(write_figure, figure) for figure in figure_builders)
        )
    return read_datasets(spark, [folder], _FIGURE_SCHEMA)


def rank_districts(
    spark: SparkSession, silver: str, gold: str | None = None
) -> DataFrame:
    """Rank all district names within each layer by mean facilities per 10,000 inhabitants."""
    return rank_zones(
        Silver(spark, silver, gold).indicators(), "nombre", "rate", within=["layer"]
    )


def rank_public_schools_per_capita(
    spark: SparkSession, silver: str, gold: str | None = None
) -> DataFrame:
    """Rank district names by public schools per 1,000 inhabitants, using mean count over mean population."""
    if gold:
        schools = read_table(
            spark, f"{gold}/schools", ["nombre", "num_publicos", "poblacion_2024"]
        )
    else:
        tables = Silver(spark, silver)
        index, districts = tables.territory.indexed_and_populated()
        counts = count_by_category(
            index,
            repartition_small_scan(tables.table("schools", "regimen", "geometry")),
            [REGIME],
        )
        schools = districts.join(
            pivot_counts(counts, index.keys, [REGIME], keep_extra=False),
            "coddistrit",
            "left",
        )
        schools = schools.select("nombre", "num_publicos", "population")
    return rank_zones_per_capita(
        schools.toDF("nombre", "publicos", "population"),
        "nombre",
        "publicos",
        "population",
    )


def choropleth_classes(
    spark: SparkSession,
    silver: str,
    num_classes: int = 6,
    rate_layers: Sequence[str] = (),
    gold: str | None = None,
) -> DataFrame:
    """Scale each district's value to 0-1 and assign it an equal-interval class, per town and layer.

    Health centres and schools are classified by rate. Other layers are classified by count, unless listed in
    ``rate_layers``.
    """
    value_exprs = ", ".join(
        (
            f"if(layer = '{layer}', {'nullif(facilities, 0)' if indicator.expected_only else 'facilities'}, NULL)"
            if indicator.colour_by == indicator.total and layer not in rate_layers
            else f"if(layer = '{layer}', rate, NULL)"
        )
        for layer, indicator in INDICATORS.items()
    )
    map_values = (
        Silver(spark, silver, gold)
        .indicators()
        .selectExpr(
            "layer", "coddistrit", "codmuni", f"coalesce({value_exprs}) AS map_value"
        )
    )
    return equal_interval_classes(
        map_values, "map_value", ["layer", "codmuni"], num_classes
    )


def town_rollup(spark: SparkSession, silver: str, gold: str | None = None) -> DataFrame:
    """Roll up facilities and population to town and grand totals, and compute rates from those totals."""
    sum_exprs = [F.expr(f"coalesce(sum({layer}), 0) AS {layer}") for layer in LAYERS]
    totals = (
        Silver(spark, silver, gold)
        .facility_counts()
        .rollup("codmuni")
        .agg(
            F.expr("if(grouping(codmuni) = 1, 'all', 'town') AS level"),
            F.expr("count(1) AS districts"),
            F.expr("try_sum(population) AS population"),
            *sum_exprs,
        )
    )
    unpivoted = totals.unpivot(
        ["level", "codmuni", "districts", "population"],
        list(LAYERS),
        "layer",
        "facilities",
    )
    rate = per_capita_rate_or_zero("facilities", "population").alias("rate")
    return unpivoted.select(
        "layer", "level", "codmuni", "districts", "facilities", "population", rate
    )


def year_on_year_rates(
    spark: SparkSession, silver: str, gold: str | None = None
) -> DataFrame:
    """Compute the change in each district's rates due to population change between the two census years."""
    populations = (
        Silver(spark, silver, gold)
        .indicators("poblacion_2023")
        .select(
            "layer",
            "coddistrit",
            "facilities",
            truncate_to_long("poblacion_2023").alias("population_2023"),
            F.col("population").alias("population_2024"),
        )
    )
    rates = populations.withColumns(
        {
            f"rate_{year}": per_capita_rate_or_zero("facilities", f"population_{year}")
            for year in (2023, 2024)
        }
    )
    is_comparable = "population_2023 > 0 AND population_2024 > 0"
    return rates.selectExpr(
        "*",
        f"if({is_comparable}, rate_2024 - rate_2023, NULL) AS rate_change",
        f"if({is_comparable}, 100D * (population_2024 - population_2023) / population_2023, NULL) AS growth_pct",
    )


def beds_by_financing(spark: SparkSession, silver: str) -> DataFrame:
    """Aggregate health capacity per district: total beds, public beds and beds per 10,000 inhabitants."""
    tables = Silver(spark, silver)
    index, districts = tables.territory.indexed_and_populated()
    centres = tables.table("health_centres", "camas", "financiaci", "geometry").where(
        "camas > 0"
    )
    counts = index.tally(
        centres.withColumn("public", fold_category("financiaci") == "PUBLICO"),
        by=["camas", "public"],
    )
    bed_totals = counts.groupBy("coddistrit").agg(
        F.expr("sum(facilities) AS centres_with_beds"),
        F.expr("sum(facilities * camas) AS beds"),
        F.expr("sum(if(public, facilities * camas, 0)) AS public_beds"),
    )
    district_beds = (
        districts.select("coddistrit", "population")
        .join(bed_totals, "coddistrit", "left")
        .fillna(0)
    )
    return district_beds.withColumn(
        "beds_per_10k", per_capita_rate_or_zero("beds", "population")
    )
