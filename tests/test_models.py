"""Tests for model fitting in degenerate cases and for model persistence."""

import json
import math
from pathlib import Path

import pytest
from barriometer.plans.forecast import forecast_facility_needs
from barriometer.plans.school_regime import impute_school_regime, predict_regime
from tests.awkward_tables import write_tables
from tests.compare import collect_rows


def test_forecast_follows_known_trend_and_ignores_outlier(spark, tmp_path):
    def get_population(name, year):
        outlier_factor = 10 if (name, year) == ("Slip", 2021) else 1
        return (
            1e7 * {"Boom": 1.25, "Slip": 0.98}[name] ** (year - 2024) * outlier_factor
        )

    districts = list(enumerate(("Boom", "Slip")))
    tables = {
        "districts": [(n, name, name, name, None) for n, name in districts],
        "census_rows": [
            (
                n,
                name,
                name,
                1,
                get_population(name, 2024),
                1,
                get_population(name, 2023),
                1,
            )
            for n, name in districts
        ],
    }
    history = [
        (n + 9 * year, year, name, get_population(name, year))
        for n, name in districts
        for year in range(2015, 2023)
    ]
    schema = "row_id bigint, census_year bigint, distrito string, poblacion double"
    spark.createDataFrame(history, schema).write.parquet(f"{tmp_path}/census_history")
    forecast_df = forecast_facility_needs(
        spark, write_tables(tmp_path, tables), years=2, damping=1
    )
    growth_row, outlier_row = (
        forecast_df.where("layer = 'schools' AND year = 2026")
        .orderBy("coddistrit")
        .collect()
    )
    assert (growth_row.projected_population, growth_row.is_unusual) == (
        pytest.approx(get_population("Boom", 2026), rel=0.02),
        True,
    )
    assert (outlier_row.projected_population, outlier_row.is_unusual) == (
        pytest.approx(get_population("Slip", 2026), rel=1e-4),
        False,
    )


def test_regime_model_is_saved_and_has_no_label_leakage(spark, tmp_path):
    school_types = [
        ("Escola", "Público"),
        ("Acadèmia", "Privado"),
        ("Liceu", "Concertado"),
    ]
    schools = [(n, *school_types[n % 3], "Primaria", 100, None) for n in range(90)]
    schools += [
        (
            90,
            "Escola Uno Dos Tres Cuatro Cinco Seis Siete Ocho Nueve",
            "Privado",
            "Primaria",
            100,
            None,
        )
    ]
    model_path = str(tmp_path / "model")
    predictions = {
        row[0]: row[2]
        for row in collect_rows(
            impute_school_regime(
                spark, write_tables(tmp_path, {"schools": schools}), model_path
            )
        )
    }
    assert predictions[90] == "PUBLICO"
    (report_path,) = Path(model_path).glob("*/report.json")
    assert json.loads(report_path.read_text())["accuracy"] == pytest.approx(90 / 91)
    unseen_df = spark.createDataFrame(
        [(1, "LICEU Nou", None, None, None)],
        "objectid int, nombre string, regimen string, nivel string, plazas int",
    )
    assert predict_regime(unseen_df, model_path).first().regime == "CONCERTADO"
