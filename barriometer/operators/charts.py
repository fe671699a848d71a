"""Aggregations for bar charts and choropleth maps over any table of zones and metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriometer.functions.rates import per_capita_rate_or_null
from barriometer.operators.joins import lookup_join
from barriometer.operators.ranking import with_row_number


def means_by(
    zones: DataFrame, by: Sequence[str], aliases: Mapping[str, str]
) -> DataFrame:
    """Average columns per non-null key, ignoring null values. ``aliases`` maps input columns to output names."""
    means = [F.avg(column).alias(name) for column, name in aliases.items()]
    return zones.dropna(subset=list(by)).groupBy(*by).agg(*means)


def rank_zones(
    zones: DataFrame, name_col: str, metric: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return each zone name's ``mean_METRIC`` and descending rank (``position``). Ties break by name, nulls last."""
    means = means_by(zones, [*within, name_col], {metric: f"mean_{metric}"})
    return with_row_number(
        means, [F.desc_nulls_last(f"mean_{metric}"), name_col], within
    )


def rank_zones_per_capita(
    zones: DataFrame, name_col: str, count: str, population: str, per: int = 1000
) -> DataFrame:
    """Rank like :func:`rank_zones`, but by ``per_PER``: each name's mean count relative to its mean population."""
    means = means_by(
        zones, [name_col], {count: f"mean_{count}", population: f"mean_{population}"}
    )
    rates = means.withColumn(
        f"per_{per}",
        per_capita_rate_or_null(f"mean_{count}", f"mean_{population}", per),
    )
    return with_row_number(rates, [F.desc_nulls_last(f"per_{per}"), name_col])


def equal_interval_classes(
    zones: DataFrame, value: str, by: Sequence[str], n_classes: int = 6
) -> DataFrame:
    """Bin values into equal intervals per group, adding ``scaled`` (min-max, 0 to 1), ``class_no`` and its bounds.

    A value on a boundary goes to the upper class. If all values in a group are equal, they are assigned to class 1.
    """
    ranges = zones.groupBy(*by).agg(
        F.expr(f"min({value}) AS _low"), F.expr(f"max({value}) - min({value}) AS _span")
    )
    class_no = f"least(1 + floor(coalesce(try_divide({n_classes} * ({value} - _low), _span), 0)), {n_classes})"
    return lookup_join(zones, ranges, by, "left").selectExpr(
        "* EXCEPT (_low, _span)",
        f"({value} - _low) / if(_span = 0, 1, _span) AS scaled",
        f"if({value} IS NULL, NULL, {class_no}) AS class_no",
        f"_low + _span * (class_no - 1) / {n_classes} AS class_from",
        f"_low + _span * class_no / {n_classes} AS class_to",
    )
