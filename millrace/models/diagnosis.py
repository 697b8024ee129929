"""Classify faults by the sensor shifts that preceded them."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    percentile,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from millrace.functions.times import HOUR, period_start
from millrace.functions.values import clamp, finite_or_null
from millrace.operators.joins import join_lookup
from millrace.operators.series import filter_finite_readings
from millrace.schemas import MAIN_SENSORS, SERIES_KEY

log = logging.getLogger(__name__)

# Lookback windows, in whole hours before a fault. Each is compared with the earlier baseline.
LEAD_HOURS = ((1, 2), (3, 6), (7, 12))
BASELINE_HOURS = (19, 72)
# Shifts are measured in baseline standard deviations and clipped to this magnitude.
MAX_SHIFT = 8.0


def build_fault_examples(faults: DataFrame, readings: DataFrame) -> DataFrame:
    """Build ``features`` for each fault report: the main sensors' shifts from their baselines.

    Only hours that ended before the fault are used. Without readings, all shifts are zero.
    """
    hourly_means = (
        filter_finite_readings(readings.filter(col("sensor_type").isin(*MAIN_SENSORS)))
        .groupBy(*SERIES_KEY, period_start("event_time", HOUR).alias("hour"))
        .agg(avg("sensor_val").alias("level"))
    )
    lookback_df = (
        faults.select("fault_id", "device_id", "fault_time")
        .withColumn("back", explode(sequence(lit(1), lit(BASELINE_HOURS[1]))))
        .withColumn("hour", period_start("fault_time", HOUR) - lit(HOUR) * col("back"))
    )

    def compute_shift(sensor: str, window: tuple[int, int]) -> Column:
        sensor_level = when(col("sensor_type") == sensor, col("level"))
        recent, baseline = (
            when(col("back").between(*bounds), sensor_level)
            for bounds in (window, BASELINE_HOURS)
        )
        quartiles = percentile(baseline, [0.25, 0.5, 0.75])
        # The interquartile range of a normal distribution is 1.349 standard deviations.
        robust_z_score = try_divide(
            avg(recent) - quartiles[1], (quartiles[2] - quartiles[0]) / 1.349
        )
        return clamp(zeroifnull(finite_or_null(robust_z_score)), -MAX_SHIFT, MAX_SHIFT)

    shifts = [
        compute_shift(sensor, window)
        for sensor in MAIN_SENSORS
        for window in LEAD_HOURS
    ]
    by_fault = join_lookup(lookback_df, hourly_means, ["device_id", "hour"]).groupBy(
        "fault_id"
    )
    features = array_to_vector(coalesce("shifts", lit([0.0] * len(shifts))))
    return faults.join(
        by_fault.agg(array(*shifts).alias("shifts")), "fault_id", "left"
    ).select(
        "fault_id", "device_id", "fault_time", "fault_kind", features.alias("features")
    )


def train_fault_classifier(train_df: DataFrame, model_path: str) -> None:
    """Fit a multinomial model on labelled fault reports, and save it to a new path.

    If the training set is empty, an empty pipeline is saved and all predictions will be null.
    """
    stages = []
    if not train_df.isEmpty():
        label_indexer = StringIndexer(inputCol="fault_kind", outputCol="label").fit(
            train_df
        )
        regression = LogisticRegression(family="multinomial", regParam=0.01, tol=1e-4)
        label_converter = IndexToString(
            inputCol="prediction",
            outputCol="predicted_kind",
            labels=label_indexer.labels,
        )
        stages = [regression, label_converter]
        train_df = label_indexer.transform(train_df)
    Pipeline(stages=stages).fit(train_df).save(model_path)


def predict_fault_kind(examples: DataFrame, model_path: str) -> DataFrame:
    """Return the saved model's ``predicted_kind`` and its probability for each fault report."""
    model = PipelineModel.load(model_path)
    kind = lit(None).cast("string")
    confidence = lit(None).cast("double")
    if model.stages:
        kind = col("predicted_kind")
        confidence = array_max(vector_to_array("probability"))
    prediction_cols = kind.alias("predicted_kind"), confidence.alias("confidence")
    return model.transform(examples).select(
        "fault_id", "device_id", "fault_kind", *prediction_cols
    )


def report_accuracy(predictions: DataFrame) -> float | None:
    """Log and return the classification accuracy on labelled fault reports."""
    is_correct = (col("predicted_kind") == col("fault_kind")).cast("int")
    num_reports, accuracy = predictions.agg(count(is_correct), avg(is_correct)).first()
    log.info("held out: %d reports with a kind, accuracy %s", num_reports, accuracy)
    return accuracy
