"""Tests for name and category normalization, number parsing and rate calculations."""

import math
import random
import sys
import unicodedata
from itertools import product

from pyspark.sql import functions as F

from barriometer.functions import rates, sql, text
from barriometer.operators.similarity import find_similar_texts
from tests.brute_force.base import fold
from tests.brute_force.zones import edit_distance
from tests.compare import assert_same_rows, collect_rows


def apply_column_function(spark, function, values):
    return dict(
        spark.createDataFrame([(value,) for value in values], "v string")
        .select("v", function("v"))
        .collect()
    )


def test_name_normalization_strips_outer_whitespace_and_one_ordinal_but_keeps_accents(
    spark,
):
    expected = {
        "\t 12. Molí  vell \n": "MOLÍ  VELL",
        "1. 2. a": "2. A",
        "3 a": "3 A",
        "ß": "SS",
        " ": "",
        None: None,
    }
    assert (
        apply_column_function(
            spark, lambda name: text.normalize_name(text.strip_ordinal(name)), expected
        )
        == expected
    )


def test_aliases_replace_whole_values_once(spark):
    expected = {"A": "B", "B": "C", "AB": "AB", None: None}
    assert (
        apply_column_function(
            spark, lambda name: text.apply_aliases(name, {"A": "B", "B": "C"}), expected
        )
        == expected
    )
    assert apply_column_function(
        spark, lambda name: text.apply_aliases(name, {}), ["A"]
    ) == {"A": "A"}


def test_category_folding_matches_nfkd_for_all_characters(spark):
    characters = [
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs", "Co")
    ]
    values = [
        "".join(characters[start : start + 50])
        for start in range(0, len(characters), 50)
    ] + [" Nº 8", None]
    assert apply_column_function(spark, text.fold_category, values) == {
        value: fold(value, spaces=True) for value in values
    }
    assert apply_column_function(spark, text.fold_category_compact, values) == {
        value: fold(value) for value in values
    }


def test_only_decimal_numbers_are_parsed(spark):
    expected = {" 12 ": 12.0, "1.234": 1.234, "-1e3": -1000.0, "+.5": 0.5, "7.": 7.0}
    expected |= dict.fromkeys(
        ["1,5", "1d", "1f", "nan", "Infinity", "0x10", "-", ".", "", "1 2", "1%", None]
    )
    assert apply_column_function(spark, text.to_number, expected) == expected
    assert apply_column_function(
        spark, text.parse_percent, ["1.5 %", "0.015", "%"]
    ) == {"1.5 %": 1.5, "0.015": 0.015, "%": None}


def test_sql_string_literals_preserve_special_characters(spark):
    value = "it's \\n ${spark.app.name} \" ñ"
    assert spark.range(1).select(F.expr(sql.text(value))).first()[0] == value


def test_per_capita_rates_return_zero_or_null_for_zero_population(spark):
    counts_df = spark.createDataFrame(
        [(4, 7000), (1, 0), (0, 0), (None, 5)], "count bigint, people bigint"
    )
    result = collect_rows(
        counts_df.select(
            rates.per_capita_rate_or_zero("count", "people"),
            rates.per_capita_rate_or_null("count", "people"),
        )
    )
    assert result == [
        (4 / (7000 / 10000), 4 / 7000 * 1000),
        (0.0, None),
        (0.0, None),
        (0.0, None),
    ]


def test_truncate_to_long_drops_fractions_and_defaults_to_zero(spark):
    values = [2.9, -2.9, -(2.0**63), 2.0**63, math.nan, -math.inf, None]
    result_df = spark.createDataFrame(
        [(value,) for value in values], "v double"
    ).select(rates.truncate_to_long("v"))
    assert [number for number, in result_df.collect()] == [2, -2, -(2**63), 0, 0, 0, 0]


def test_similarity_join_finds_all_pairs_within_edit_distance(spark):
    rng = random.Random(1)
    words = {"".join(rng.choices("AB", k=rng.randint(1, 9))) for _ in range(80)}
    word = "ABCDEFGHIJKLMNOPQRSTUVWXYZAB"
    for _ in range(150):
        pos = rng.randrange(len(word))
        word = word[:pos] + rng.choice(["", "Q", "R"]) + word[pos + rng.randint(0, 1) :]
        words.add(word)
    words_df = spark.createDataFrame([(word,) for word in words], "text string")
    expected = [
        (a, b, distance)
        for a, b in product(words, words)
        if (distance := edit_distance(a, b)) <= 2
    ]
    assert_same_rows(
        collect_rows(find_similar_texts(words_df, words_df.toDF("other"), [], 2)),
        expected,
    )
