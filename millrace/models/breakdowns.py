"""Breakdown prediction: short-term fault risk and remaining useful life."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression, AFTSurvivalRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log1p,
)

from millrace.functions.times import HOUR, length_in, timestamp_literal
from millrace.models.machine_hours import CONDITION_FEATURES, feature_vector
from millrace.operators.keys import deduplicate_by_key
from millrace.schemas import TableSchema

log = logging.getLogger(__name__)

RISK_HORIZON = 6 * HOUR
# The assumed mean time between failures, in hours, for a machine with no history.
PRIOR_LIFE_HOURS = 168.0
LIFE_QUANTILES = {"early_hours": 0.1, "median_hours": 0.5, "late_hours": 0.9}

RISKS = TableSchema(
    columns={"device_id": "bigint", "scored_at": "timestamp_ntz", "risk": "double"},
    key=("scored_at", "device_id"),
    time_column="scored_at",
    date_column="score_date",
)


def label_risk_examples(hourly_df: DataFrame) -> DataFrame:
    """Label `build_hourly_features` rows with whether a fault follows within the horizon."""
    fault_follows = col("next_fault") < col("scored_at") + lit(RISK_HORIZON)
    return hourly_df.select(
        "device_id",
        "scored_at",
        fault_follows.eqNullSafe(True).alias("fault_follows"),
        feature_vector().alias("features"),
    )


def train_risk_model(examples: DataFrame, cutoff: datetime, model_path: str) -> None:
    """Fit on examples whose label horizon ended by ``cutoff``, and save the model to a new path."""
    observed_df = examples.filter(
        col("scored_at") <= timestamp_literal(cutoff - RISK_HORIZON)
    )
    train_df = observed_df.select(
        col("fault_follows").cast("double").alias("label"), "features"
    )
    augmented_df = _add_pseudo_observations(
        train_df, len(CONDITION_FEATURES), {"label": [0.0, 1.0]}
    )
    LogisticRegression(regParam=1e-4, tol=1e-4).fit(augmented_df).save(model_path)


def score_risk(examples: DataFrame, model_path: str) -> DataFrame:
    """Return the saved model's predicted ``risk`` and the actual outcome for each example."""
    predictions = LogisticRegressionModel.load(model_path).transform(examples)
    risk = vector_to_array("probability")[1].alias("risk")
    return predictions.select("device_id", "scored_at", "fault_follows", risk)


def report_risk_quality(predictions: DataFrame) -> float | None:
    """Log and return the area under the ROC curve; None unless both classes are present."""
    total, positives = predictions.agg(count("*"), count_if("fault_follows")).first()
    auc = None
    if 0 < positives < total:
        labelled_df = predictions.select(
            "risk", col("fault_follows").cast("double").alias("label")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
            labelled_df
        )
    log.info(
        "held out: %d hours, %d before a fault, area under ROC %s",
        total,
        positives,
        auc,
    )
    return auc


def fit_life_model(hourly_df: DataFrame, now: datetime) -> AFTSurvivalRegressionModel:
    """Fit a Weibull survival model of the hours to the next fault, using data as of ``now``.

    Rows with no subsequent fault yet are included as observations right-censored at ``now``.
    """
    fault_observed = col("next_fault") < timestamp_literal(now)
    survival_hours = length_in(
        least("next_fault", timestamp_literal(now)) - col("scored_at"), HOUR
    )
    train_df = _with_survival_features(
        hourly_df.filter(col("scored_at") < timestamp_literal(now))
    ).select(
        # The model takes the log of the label, so enforce a minimum duration of one minute.
        greatest(survival_hours, lit(1 / 60)).alias("label"),
        fault_observed.eqNullSafe(True).cast("double").alias("censor"),
        "features",
    )
    prior = {
        "label": [PRIOR_LIFE_HOURS / 2, PRIOR_LIFE_HOURS * 2],
        "censor": [1.0, 1.0],
    }
    regression = AFTSurvivalRegression(
        quantileProbabilities=list(LIFE_QUANTILES.values()),
        quantilesCol="quantiles",
        tol=1e-5,
    )
    return regression.fit(
        _add_pseudo_observations(train_df, len(CONDITION_FEATURES) + 2, prior)
    )


def predict_remaining_life(
    hourly_df: DataFrame, model: AFTSurvivalRegressionModel
) -> DataFrame:
    """Predict median hours to the next fault and an 80% interval for each hourly feature row."""
    quantiles = vector_to_array("quantiles")
    return model.transform(_with_survival_features(hourly_df)).select(
        "device_id",
        "scored_at",
        "faults_seen",
        "last_fault",
        *(quantiles[index].alias(name) for index, name in enumerate(LIFE_QUANTILES)),
    )


def get_latest_machine_hours(hourly_df: DataFrame, now: datetime) -> DataFrame:
    """Return each machine's latest complete hour as of ``now``."""
    with_age_df = hourly_df.withColumn("age", timestamp_literal(now) - col("scored_at"))
    return deduplicate_by_key(
        with_age_df.filter(col("scored_at") <= timestamp_literal(now)),
        ["device_id"],
        ["age"],
    )


def _with_survival_features(hourly_df: DataFrame) -> DataFrame:
    fault_rate = (col("faults_seen") + 1) / (col("hours_seen") + PRIOR_LIFE_HOURS)
    hours_since_fault = length_in(col("scored_at") - col("last_fault"), HOUR)
    age = coalesce(hours_since_fault, "hours_seen")
    return hourly_df.withColumn(
        "features", feature_vector(F.log(fault_rate), log1p(age))
    )


def _add_pseudo_observations(
    train_df: DataFrame, num_features: int, outcomes: Mapping[str, Sequence]
) -> DataFrame:
    """Add pseudo-observations with all-zero features, so a model can be fitted without faults."""
    prior_df = train_df.sparkSession.createDataFrame(pa.table(outcomes))
    return train_df.unionByName(
        prior_df.withColumn("features", array_to_vector(lit([0.0] * num_features)))
    )
