"""Predefined queries that fit models to the tables of a snapshot."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.times import DAY, timestamp_literal
from millrace.models import breakdowns, clusters, diagnosis, sensor_relations, trends
from millrace.models.machine_hours import build_hourly_features
from millrace.scratch import materialize
from millrace.sources.snapshot import AS_OF, HOLDOUT_START, Data, Snapshot, Workspace


def sensor_drift_trends(
    spark: SparkSession, data: Data, *, now: datetime = AS_OF
) -> DataFrame:
    """Fit a trend line for every sensor, to find those that drift and need calibration."""
    return trends.fit_drift_trends(Snapshot(spark, data).readings, now)


def next_day_forecast(
    spark: SparkSession, data: Data, *, day: datetime = AS_OF - DAY
) -> DataFrame:
    """Forecast each sensor's hourly level for a day, alongside the actuals and a mean baseline."""
    return trends.forecast_day(Snapshot(spark, data).readings, day)


def virtual_sensor_model(
    spark: SparkSession, data: Data, *, split: datetime = HOLDOUT_START
) -> DataFrame:
    """Fit and save a linear model per machine type to estimate temperature when a probe fails.

    Returns its coefficients for vibration and pressure, and its error before and after ``split``.
    """
    snapshot = Snapshot(spark, data)
    examples = materialize(
        sensor_relations.build_regression_examples(snapshot.readings, snapshot.machines)
    )
    train_df = examples.filter(col("event_time") < timestamp_literal(split))
    fitted_models = sensor_relations.fit_temperature_models(train_df)
    models_table = Workspace(spark).table(
        "models", sensor_relations.TEMPERATURE_MODELS, fitted_models
    )
    return sensor_relations.evaluate_temperature_models(
        models_table.read(), examples, split
    )


def multivariate_anomaly_scores(
    spark: SparkSession, data: Data, *, split: datetime = HOLDOUT_START
) -> DataFrame:
    """Score how anomalous each recent combination of the three main sensors is for its machine.

    This finds timestamps where every sensor is in range but the usual correlations do not hold.
    """
    return sensor_relations.compute_anomaly_scores(
        Snapshot(spark, data).readings, split
    )


def machine_behaviour_clusters(
    spark: SparkSession, data: Data, *, seed: int = 0
) -> DataFrame:
    """Cluster machines into four groups by sensor level, so each group can share alarm limits."""
    snapshot = Snapshot(spark, data)
    levels = clusters.compute_machine_levels(snapshot.readings, snapshot.specs)
    return clusters.cluster_machines(levels, seed=seed)


def fault_risk_model(
    spark: SparkSession,
    data: Data,
    *,
    split: datetime = HOLDOUT_START,
    now: datetime = AS_OF,
) -> DataFrame:
    """Predict whether a machine will break down within six hours, to prioritize inspections.

    A logistic regression is trained on the hours before ``split`` and saved. Returns the saved
    model's risk and the actual outcome for each holdout machine hour, and logs the area under the
    ROC curve.
    """
    snapshot = Snapshot(spark, data)
    model_path = Workspace(spark).path("model")
    hourly_df = materialize(build_hourly_features(snapshot.readings, snapshot.faults))
    examples = breakdowns.label_risk_examples(hourly_df)
    breakdowns.train_risk_model(examples, split, model_path)
    is_holdout = col("scored_at").between(
        timestamp_literal(split), timestamp_literal(now - breakdowns.RISK_HORIZON)
    )
    predictions = breakdowns.score_risk(examples.filter(is_holdout), model_path)
    breakdowns.report_risk_quality(predictions)
    return predictions


def fault_kind_diagnosis(
    spark: SparkSession, data: Data, *, split: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict the kind of each new or unlabelled fault from the readings that preceded it.

    A model is trained on the labelled reports before ``split`` and saved. Returns the saved
    model's predictions for all other reports, and logs its accuracy on the labelled ones.
    """
    snapshot = Snapshot(spark, data)
    model_path = Workspace(spark).path("model")
    examples = materialize(
        diagnosis.build_fault_examples(snapshot.faults, snapshot.readings)
    )
    is_training = col("fault_kind").isNotNull() & (
        col("fault_time") < timestamp_literal(split)
    )
    diagnosis.train_fault_classifier(examples.filter(is_training), model_path)
    predictions = diagnosis.predict_fault_kind(
        examples.filter(~is_training), model_path
    )
    diagnosis.report_accuracy(predictions)
    return predictions


def remaining_life_estimate(
    spark: SparkSession, data: Data, *, now: datetime = AS_OF
) -> DataFrame:
    """Estimate each machine's hours to its next breakdown, for maintenance planning.

    A survival model is trained on sensor trends and past faults. Returns the median and an 80%
    prediction interval, measured from the machine's last reported hour.
    """
    snapshot = Snapshot(spark, data)
    hourly_df = materialize(build_hourly_features(snapshot.readings, snapshot.faults))
    model = breakdowns.fit_life_model(hourly_df, now)
    return breakdowns.predict_remaining_life(
        breakdowns.get_latest_machine_hours(hourly_df, now), model
    )
