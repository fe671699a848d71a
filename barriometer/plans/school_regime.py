"""Predict whether a school is public, private or state-funded from its name, level and size."""

from __future__ import annotations

import json
import logging
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from barriometer.functions.text import fold_category
from barriometer.operators.joins import union_all
from barriometer.plans.silver import REGIME, Silver
from barriometer.runtime import run_concurrently, materialize_with_metrics, run_folder
from barriometer.sources.versions import (
    new_version,
    resolve_table_path,
    write_text_atomic,
)

log = logging.getLogger(__name__)

REGIMES = tuple(REGIME.columns)
_NUM_FOLDS = 3
_NUM_HASHED_FEATURES = 1 << 13


def impute_school_regime(
    spark: SparkSession, silver: str, model_path: str | None = None
) -> DataFrame:
    """Predict every school's regime, and impute missing or unrecognised values.

    Labelled schools get out-of-fold predictions, so accuracy is measured on held-out data. The metrics and a model
    trained on all labelled schools are saved under ``model_path``, so :func:`predict_regime` can score new batches.
    """
    schools, label_stats = materialize_with_metrics(
        _with_features(
            Silver(spark, silver).table(
                "schools", "objectid", "nombre", "regimen", "nivel", "plazas"
            )
        ),
        schools="count(known_regime)",
        first_id="min(if(known_regime IS NULL, NULL, objectid))",
        last_id="max(if(known_regime IS NULL, NULL, objectid))",
    )
    # Pin the lowest and highest labelled ids to different folds, so that even a tiny labelled set spans two folds.
    fold_expr = f"""CASE WHEN known_regime IS NULL THEN {_NUM_FOLDS}
        WHEN objectid = {label_stats["first_id"] or 0} THEN 0 WHEN objectid = {label_stats["last_id"] or 0} THEN 1
        ELSE pmod(xxhash64(objectid), {_NUM_FOLDS}) END"""

    def fit_excluding_fold(fold: int) -> LogisticRegressionModel | None:
        if label_stats["schools"] <= (fold == 0):
            return None
        return _fit(
            schools.where(f"{fold_expr} NOT IN ({fold}, {_NUM_FOLDS})"),
            label_stats["schools"],
        )

    models = run_concurrently(
        spark, *(partial(fit_excluding_fold, fold) for fold in range(_NUM_FOLDS + 1))
    )
    predictions = union_all(
        [
            _score(schools.where(f"{fold_expr} = {fold}"), model)
            for fold, model in enumerate(models)
        ]
    )
    with new_version(spark, model_path or run_folder(spark, "model")) as folder:
        (predictions, metrics), _ = run_concurrently(
            spark,
            lambda: materialize_with_metrics(
                predictions,
                held_out_schools="count(predicted = known_regime)",
                accuracy="avg(int(predicted = known_regime))",
                mean_confidence="avg(if(known_regime IS NULL, NULL, confidence))",
            ),
            lambda: models[-1] and models[-1].save(f"{folder}/classifier"),
        )
        write_text_atomic(f"{folder}/report.json", json.dumps(metrics, indent=2))
    log.info("Learned school regimes: %s", metrics)
    return predictions


def predict_regime(schools: DataFrame, model_path: str) -> DataFrame:
    """Score a new batch of schools with a saved model."""
    classifier = LogisticRegressionModel.load(
        f"{resolve_table_path(schools.sparkSession, model_path)}/classifier"
    )
    return _score(_with_features(schools), classifier)


def _with_features(schools: DataFrame) -> DataFrame:
    """Return each school's known regime and hashed features: name tokens, level and size bucket."""
    normalized = schools.withColumns(
        {name: fold_category(name) for name in ("regimen", "nombre", "nivel")}
    )
    size_bucket = "coalesce(string(floor(2 * log2(plazas))), '')"
    tokens_expr = f"""array_union(
        coalesce(split(nombre, ' +'), array('name:')),
        array('level:' || coalesce(nivel, ''), 'size:' || {size_bucket}))"""
    tokenized = normalized.selectExpr(
        "objectid",
        f"if(regimen IN {REGIMES}, regimen, NULL) AS known_regime",
        f"{tokens_expr} AS traits",
    )
    return _hash_features(tokenized)


def _hash_features(tokenized: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=_NUM_HASHED_FEATURES, inputCol="traits", outputCol="features"
    )
    return hashing_tf.transform(tokenized).drop("traits")


def _fit(labelled_df: DataFrame, num_labelled: int) -> LogisticRegressionModel:
    """Fit the classifier, adding one featureless example per regime as a prior so no class has zero probability."""
    prior_df = labelled_df.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"explode(array{REGIMES}) AS known_regime",
        "CAST(array() AS array<string>) AS traits",
    )
    train_df = union_all([labelled_df, _hash_features(prior_df)]).selectExpr(
        "features", f"array_position(array{REGIMES}, known_regime) - 1D AS label"
    )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=3 / num_labelled,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    return estimator.fit(train_df)


def _score(schools: DataFrame, classifier: LogisticRegressionModel | None) -> DataFrame:
    if classifier is None:
        probabilities = schools.selectExpr("*", "CAST(NULL AS array<double>) AS odds")
    else:
        probabilities = classifier.transform(schools).withColumn(
            "odds", vector_to_array("probability")
        )
    return probabilities.selectExpr(
        "objectid",
        "known_regime",
        f"element_at(array{REGIMES}, int(array_position(odds, array_max(odds)))) AS predicted",
        "array_max(odds) AS confidence",
        "coalesce(known_regime, predicted) AS regime",
    )
