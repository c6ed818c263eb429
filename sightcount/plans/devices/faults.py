"""Predict device faults with a classifier trained on technicians' inspection results."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    sqrt,
    unix_date,
    when,
    zeroifnull,
)

from sightcount.functions.faces import face_count, identified_face_count
from sightcount.functions.times import arrival_date, arrival_seconds
from sightcount.operators.decode import MALFORMED, is_readable, with_capture_date
from sightcount.sinks.files import replace_table
from sightcount.sources.captures import read_decoded
from sightcount.sources.tables import INSPECTIONS
from sightcount.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

# Maps each symptom's count column to the denominator column of its rate.
_SYMPTOMS = {"malformed": "messages", "bare_faces": "faces", "delayed": "dated"}

# Rolling window lengths in days, each ending on the inspection date.
_WINDOW_DAYS = (1, 2, 4, 14)

# Smooth each rate with this many healthy pseudo-observations, so one message has little effect.
_PRIOR_CASES = 10
_DELAYED_SECONDS = 10


def device_fault_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    score_from: date = date(2025, 1, 1),
) -> DataFrame:
    """Predict the fault probability for each inspection on or after ``score_from``.

    Trains a logistic regression on earlier labelled inspections, using the rates of malformed
    payloads, faces without ids and delayed messages up to each inspection date. The model is saved
    to ``model``, and its ROC AUC on the holdout inspections is written to ``quality``.
    """
    output_path = resolve_output_folder(spark, out_dir, "faults")
    features = _build_features()
    examples = materialize(
        _with_features(
            INSPECTIONS.read(spark, data_dir), read_decoded(spark, data_dir), features
        ),
        "inspections",
    ).withColumn("label", col("faulty").cast("double"))
    holdout = examples.filter(col("inspected_on") >= score_from)
    training = examples.filter(col("inspected_on") < score_from).dropna(subset="label")

    if training.isEmpty():
        log.warning(
            "No verdicts before %s to learn from; all scores are equal", score_from
        )
        scored = holdout.withColumn("score", lit(0.5))
    else:
        model = _fit_model(training, list(features))
        model.write().overwrite().save(f"{output_path}/model")
        scored = model.transform(holdout).withColumn(
            "score", 1 - vector_to_array("probability")[0]
        )

    scores = scored.select("inspection_id", "device_id", "faulty", "messages", "score")
    scores = replace_table(scores, f"{output_path}/scores")
    _write_model_metrics(scores, f"{output_path}/quality")
    return scores


def _build_features() -> dict[str, Column]:
    """Build rolling symptom rate features. Windows stay small, with one row per device per day."""
    device_window = Window.partitionBy("device_id").orderBy(unix_date("inspected_on"))
    features = {}
    for days in _WINDOW_DAYS:
        rolling_window = device_window.rangeBetween(1 - days, 0)
        for symptom, denominator in _SYMPTOMS.items():
            rate = F.sum(symptom).over(rolling_window) / (
                F.sum(denominator).over(rolling_window) + _PRIOR_CASES
            )
            features[f"{symptom}_{days}d"] = sqrt(rate)
    return features


def _with_features(
    inspections: DataFrame, decoded: DataFrame, features: dict[str, Column]
) -> DataFrame:
    """Add the ``features`` and that day's ``messages`` count to each inspection."""
    join_keys = ["device_id", "inspected_on"]
    count_exprs = {
        "messages": lit(1),
        "malformed": col("status") == MALFORMED,
        "faces": when(is_readable(), face_count()),
        "bare_faces": when(is_readable(), face_count() - identified_face_count()),
        "dated": col("capture_time").isNotNull(),
        "delayed": arrival_seconds() - col("capture_time") > _DELAYED_SECONDS,
    }
    messages = with_capture_date(decoded.filter(col("msg_key").isNotNull())).select(
        col("msg_key").alias("device_id"),
        arrival_date().alias("inspected_on"),
        *(expr.cast("int").alias(name) for name, expr in count_exprs.items()),
    )
    # Union in the inspection keys so inspection dates with no messages still get a row.
    daily_features = (
        messages.unionByName(inspections.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_exprs))
        .withColumns(features)
    )
    return inspections.join(daily_features, join_keys)


def _fit_model(training: DataFrame, feature_columns: list[str]) -> PipelineModel:
    assembler = VectorAssembler(inputCols=feature_columns, outputCol="features")
    return Pipeline(
        stages=[assembler, LogisticRegression(regParam=0.03, tol=1e-4)]
    ).fit(training)


def _write_model_metrics(scores: DataFrame, path: str) -> None:
    labelled = scores.select(
        "score", col("faulty").cast("double").alias("label")
    ).dropna()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = None if labelled.isEmpty() else evaluator.evaluate(labelled)
    log.info("Area under the ROC curve on the later inspections: %s", auc)
    metrics = labelled.agg(
        count("*").alias("verdicts"),
        count_if(col("label") == 1).alias("faulty"),
        lit(auc).cast("double").alias("area_under_roc"),
    )
    replace_table(metrics, path)
