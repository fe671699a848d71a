"""Match districts to census records, whose only identifier is a manually entered name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriometer.functions.text import (
    apply_aliases,
    matches_pattern,
    normalize_name,
    strip_ordinal,
)
from barriometer.operators.joins import lookup_join

# Identifies census footnote rows by the Spanish labels for "Note:" and "Source:".
FOOTNOTE_PATTERN = "Nota:|Fuente:"

Aliases = DataFrame | Mapping[str, str]


def with_match_name(
    census: DataFrame, aliases: Aliases, name_col: str = "distrito"
) -> DataFrame:
    """Drop census footnote rows and add the ``clean_name``, ``is_aliased`` and ``match_name`` columns.

    ``aliases`` is a small dictionary, or a DataFrame mapping each unique ``census_name`` to a ``district_name``.
    """
    records = census.where(~matches_pattern(name_col, FOOTNOTE_PATTERN)).withColumn(
        "clean_name", normalize_name(strip_ordinal(name_col))
    )
    if not isinstance(aliases, DataFrame):
        is_aliased = F.col("clean_name").isin(list(aliases)).eqNullSafe(True)
        return records.withColumns(
            {
                "is_aliased": is_aliased,
                "match_name": apply_aliases("clean_name", aliases),
            }
        )
    aliased = records.join(aliases, F.col("clean_name") == F.col("census_name"), "left")
    return aliased.selectExpr(
        "* EXCEPT (census_name, district_name)",
        "district_name IS NOT NULL AS is_aliased",
        "coalesce(district_name, clean_name) AS match_name",
    )


def join_by_name(
    zones: DataFrame, records: DataFrame, order_by: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Left-join each zone to the first record with its ``match_name``, and add the number of ``matches``.

    Records are deduplicated by name before the join, so repeated names never duplicate a zone. Null names
    never match.
    """
    keys = [*scope, "match_name"]
    value_columns = ", ".join(name for name in records.columns if name not in keys)
    first_records = records.groupBy(*keys).agg(
        F.expr("count(1) AS matches"),
        F.expr(f"min_by(struct({value_columns}), {order_by}) AS line"),
    )
    joined = lookup_join(
        zones, first_records.select(*keys, "matches", "line.*"), keys, "left"
    )
    return joined.fillna({"matches": 0})
