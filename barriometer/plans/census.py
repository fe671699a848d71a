"""Join districts to the census by name, and report unmatched names and inconsistent census data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriometer.functions.sql import double, finite
from barriometer.functions.text import extract_ascii_uppercase, normalize_name
from barriometer.operators.joins import lookup_join
from barriometer.operators.ranking import with_row_number
from barriometer.operators.similarity import find_similar_texts
from barriometer.plans.silver import Silver
from barriometer.runtime import run_concurrently, materialize

# Check name -> (published column, formula to recompute it, divisor column, tolerance).
_CHECKS = {
    "density": (
        "densidad_hab_km2",
        "try_divide(poblacion_2024, superficie_ha / 100)",
        "superficie_ha",
        1.0,
    ),
    "change": (
        "variacion_interanual",
        "(try_divide(poblacion_2024, poblacion_2023) - 1) * 100",
        "poblacion_2023",
        0.1,
    ),
}


def district_population(spark: SparkSession, silver: str) -> DataFrame:
    """Return each district's population from the first census row matching its name, or 0 if none matches."""
    return Silver(spark, silver).territory.populated.select(
        "coddistrit",
        "nombre",
        "codmuni",
        "match_name",
        "matches",
        "census_row_id",
        "population",
    )


def district_name_list(spark: SparkSession, silver: str) -> DataFrame:
    """List the distinct district code and name pairs, numbered in code order, for reviewing spellings."""
    pairs = Silver(spark, silver).table("districts", "coddistrit", "nombre").distinct()
    numbered = with_row_number(
        pairs, [F.asc_nulls_last("coddistrit"), F.asc_nulls_last("nombre")]
    )
    return numbered.select(
        "position",
        "coddistrit",
        "nombre",
        normalize_name("nombre").alias("nombre_norm"),
    )


def census_name_list(spark: SparkSession, silver: str) -> DataFrame:
    """List each census row's raw, cleaned and aliased name, excluding footnotes, for reviewing the name join."""
    return Silver(spark, silver).territory.census_lines.selectExpr(
        "row_id",
        "codmuni",
        "distrito",
        "clean_name AS nombre_norm",
        "is_aliased AS aliased",
        "match_name",
        "nanvl(poblacion_2024, NULL) AS poblacion_2024",
    )


def unmatched_names(spark: SparkSession, silver: str) -> DataFrame:
    """Return the name join's unmatched rows: districts with no census row, and census rows with no district."""
    territory = Silver(spark, silver).territory
    districts = territory.districts.withColumn("match_name", normalize_name("nombre"))
    census_rows = territory.census_lines.where("distrito IS NOT NULL").selectExpr(
        "*", "string(NULL) AS coddistrit"
    )

    def find_unmatched(side: str, left: DataFrame, right: DataFrame) -> DataFrame:
        unmatched = lookup_join(
            left, right.select("match_name").distinct(), ["match_name"], "left_anti"
        )
        return unmatched.selectExpr(
            f"'{side}' AS side", "row_id", "codmuni", "coddistrit", "match_name"
        )

    unmatched_dfs = run_concurrently(
        spark,
        lambda: find_unmatched("district", districts, census_rows),
        lambda: find_unmatched("census", census_rows, districts),
    )
    return unmatched_dfs[0].union(unmatched_dfs[1])


def suggest_name_aliases(
    spark: SparkSession, silver: str, max_edits: int = 2
) -> DataFrame:
    """Suggest aliases by fuzzy matching each unmatched district to the closest unmatched census name in its town."""
    unmatched = materialize(
        unmatched_names(spark, silver).withColumn(
            "text", extract_ascii_uppercase("match_name")
        )
    )
    districts = unmatched.where("side = 'district' AND text != ''")
    census_names = (
        unmatched.where("side = 'census' AND text != ''")
        .groupBy("codmuni", F.col("text").alias("other"))
        .agg(
            F.expr("min(row_id) AS census_row_id"),
            F.expr("min_by(match_name, row_id) AS census_name"),
        )
    )
    candidates = find_similar_texts(
        districts, census_names, ["codmuni"], max_edits
    ).join(census_names, ["codmuni", "other"])
    best_matches = candidates.groupBy("codmuni", "text").agg(
        F.expr("min(struct(edits, census_row_id, census_name)) AS best")
    )
    return lookup_join(districts, best_matches, ["codmuni", "text"]).selectExpr(
        "coddistrit",
        "match_name AS district_name",
        "best.census_name",
        "best.census_row_id",
        "best.edits",
    )


def census_consistency(spark: SparkSession, silver: str) -> DataFrame:
    """Return census rows whose published density or yearly change is inconsistent with their population and area."""
    checks = [
        f"""struct('{name}' AS check_name, {published} AS published, {formula} AS computed,
            {" AND ".join(map(finite, (published, "poblacion_2024", divisor)))} AND {divisor} > 0
                AND abs({published} - {formula}) > {double(tolerance)} AS failed)"""
        for name, (published, formula, divisor, tolerance) in _CHECKS.items()
    ]
    results = (
        Silver(spark, silver)
        .table("census_rows")
        .selectExpr("*", f"inline(array({', '.join(checks)}))")
    )
    return results.where("failed").select(
        "row_id", "check_name", "distrito", "published", "computed"
    )
