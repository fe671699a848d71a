"""Counts per zone and category, in long and wide format."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriometer.functions.sql import quoted, text
from barriometer.operators.containment import ZoneIndex

_LABEL = "concat(attribute, '=', category)"


@dataclass(frozen=True)
class Breakdown:
    """A grouping column, its value-to-category normalizer, and the output column for each expected category."""

    attribute: str
    fold: Callable[[Column | str], Column]
    columns: Mapping[str, str]


def count_by_category(
    index: ZoneIndex, features: DataFrame, breakdowns: Sequence[Breakdown]
) -> DataFrame:
    """Count ``facilities`` per zone, ``attribute`` and ``category``. The row where both are null is the zone total.

    All breakdowns share one spatial join. Values are normalized after aggregation, so only once per
    zone and raw value. Null values count only toward the total.
    """
    if not breakdowns:
        return index.count(features).selectExpr(
            "*", "string(NULL) AS attribute", "string(NULL) AS category"
        )
    counts = index.tally(features, [breakdown.attribute for breakdown in breakdowns])
    total_struct = "struct(string(NULL) AS attribute, string(NULL) AS value)"
    value_structs = [
        f"struct('{b.attribute}' AS attribute, string({b.attribute}) AS value)"
        for b in breakdowns
    ]
    raw_counts = (
        counts.selectExpr(
            *index.keys,
            "facilities",
            f"inline(array({', '.join([total_struct, *value_structs])}))",
        )
        .where("attribute IS NULL OR value IS NOT NULL")
        .groupBy(*index.keys, "attribute", "value")
        .agg(F.expr("sum(facilities) AS facilities"))
    )
    return raw_counts.groupBy(
        *index.keys,
        "attribute",
        normalize_category(breakdowns, "value").alias("category"),
    ).agg(F.expr("sum(facilities) AS facilities"))


def normalize_category(breakdowns: Sequence[Breakdown], value_col: str) -> Column:
    """Map ``value_col`` to a category using the normalizer for the row's ``attribute``."""
    normalizers = dict.fromkeys(breakdown.fold for breakdown in breakdowns)
    attributes = {
        fn: [b.attribute for b in breakdowns if b.fold is fn] for fn in normalizers
    }
    return F.coalesce(
        *(
            F.when(F.col("attribute").isin(names), fn(value_col))
            for fn, names in attributes.items()
        )
    )


def expected_column(breakdowns: Sequence[Breakdown]) -> Column:
    """Return the count column name for the row's ``attribute`` and ``category``, or null if they are unexpected."""
    names = {
        f"{b.attribute}={category}": name
        for b in breakdowns
        for category, name in b.columns.items()
    }
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(names)), F.lit(list(names.values()))),
        F.expr(_LABEL),
    )


def pivot_counts(
    counts: DataFrame,
    keys: Sequence[str],
    breakdowns: Sequence[Breakdown],
    keep_extra: bool = True,
) -> DataFrame:
    """Pivot :func:`count_by_category` output to one row per zone, with total ``facilities`` and a column per category.

    A breakdown's columns are null in zones where no feature has a value for it; otherwise missing counts are 0. With
    ``keep_extra``, unexpected categories become columns like ``num_uso_alquilerventa``. Finding them takes an extra
    scan of ``counts``, so it should be materialized.
    """
    columns = {
        name: (b.attribute, category)
        for b in breakdowns
        for category, name in b.columns.items()
    }
    if keep_extra and breakdowns:
        unexpected = counts.where(
            F.col("attribute").isNotNull() & expected_column(breakdowns).isNull()
        )
        for attribute, category in sorted(
            unexpected.select("attribute", "category").distinct().collect()
        ):
            name = f"num_{attribute}_{category}".lower().replace(" ", "_")
            while name in columns:
                name += "_"
            columns[name] = attribute, category
    per_zone = counts.groupBy(*keys).agg(
        F.expr("sum(if(attribute IS NULL, facilities, NULL)) AS facilities"),
        F.expr("collect_set(attribute) AS _attributes"),
        F.expr(
            f"map_from_entries(collect_list(if(attribute IS NULL, NULL, struct({_LABEL}, facilities)))) AS _counts"
        ),
    )
    count_exprs = (
        f"coalesce(_counts[{text(f'{attribute}={category}')}],"
        f" if(array_contains(_attributes, {text(attribute)}), 0, NULL)) AS {quoted(name)}"
        for name, (attribute, category) in columns.items()
    )
    return per_zone.selectExpr(*keys, "facilities", *count_exprs)
