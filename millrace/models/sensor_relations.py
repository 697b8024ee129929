"""Regression and anomaly models relating a machine's temperature, vibration and pressure.

Both models have closed-form solutions in terms of means, standard deviations and correlations, so
a single aggregation fits them for every machine or machine type.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    first,
    lit,
    sqrt,
    try_divide,
    when,
)

from millrace.functions.times import timestamp_literal
from millrace.functions.values import correlation, sample_sd
from millrace.operators.joins import join_lookup
from millrace.operators.series import pivot_complete_readings
from millrace.schemas import MAIN_SENSORS, PRESSURE, TEMPERATURE, VIBRATION, TableSchema

MIN_EXAMPLES = 30
# A sensor is collinear with the others if at most this fraction of its variance is unexplained.
SINGULARITY_TOLERANCE = 1e-12
# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.27

TEMPERATURE_MODELS = TableSchema(
    columns={
        "device_type": "string",
        "intercept": "double",
        "vibration_coef": "double",
        "pressure_coef": "double",
    },
    key=("device_type",),
)


def build_regression_examples(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Pivot readings at timestamps that have all three sensors and join the device type."""
    device_types = machines.select("device_id", "device_type")
    return join_lookup(pivot_complete_readings(readings), device_types, ["device_id"])


def fit_temperature_models(examples: DataFrame) -> DataFrame:
    """Fit a least-squares regression of temperature on vibration and pressure per device type."""
    r_vp = col("r_vp")
    # A constant temperature has null correlations and is fitted exactly by zero slopes.
    r_tv, r_tp = (coalesce(name, lit(0.0)) for name in ("r_tv", "r_tp"))
    determinant = 1 - r_vp**2
    scale = col(f"sd_{TEMPERATURE}") / determinant
    vibration_coef = scale * (r_tv - r_vp * r_tp) / col(f"sd_{VIBRATION}")
    pressure_coef = scale * (r_tp - r_vp * r_tv) / col(f"sd_{PRESSURE}")
    offset = vibration_coef * col(f"mean_{VIBRATION}") + pressure_coef * col(
        f"mean_{PRESSURE}"
    )
    return (
        _compute_moments(examples, "device_type")
        .filter(determinant > SINGULARITY_TOLERANCE)
        .select(
            "device_type",
            (col(f"mean_{TEMPERATURE}") - offset).alias("intercept"),
            vibration_coef.alias("vibration_coef"),
            pressure_coef.alias("pressure_coef"),
        )
    )


def evaluate_temperature_models(
    models: DataFrame, examples: DataFrame, split_time: datetime
) -> DataFrame:
    """Return each model with its train RMSE (before ``split_time``) and test RMSE (the rest)."""
    is_train = col("event_time") < timestamp_literal(split_time)
    prediction = (
        col("intercept")
        + col("vibration_coef") * col(VIBRATION)
        + col("pressure_coef") * col(PRESSURE)
    )
    squared_error = (col(TEMPERATURE) - prediction) ** 2
    coefficient_cols = ("intercept", "vibration_coef", "pressure_coef")
    return (
        join_lookup(examples, models, ["device_type"])
        .groupBy("device_type")
        .agg(
            count_if(is_train).alias("train_count"),
            count_if(~is_train).alias("test_count"),
            *(first(name).alias(name) for name in coefficient_cols),
            sqrt(avg(when(is_train, squared_error))).alias("train_rmse"),
            sqrt(avg(when(~is_train, squared_error))).alias("test_rmse"),
        )
    )


def compute_anomaly_scores(readings: DataFrame, split_time: datetime) -> DataFrame:
    """Score observations from ``split_time`` onward against each machine's earlier readings.

    The score is the squared Mahalanobis distance, summed over each sensor's standardized residual
    after regressing out the preceding sensors. As a sum of squares it cannot be negative.
    """
    is_train = col("event_time") < timestamp_literal(split_time)
    r_tv, r_tp, r_vp = map(col, ("r_tv", "r_tp", "r_vp"))
    resid_var_v = 1 - r_tv**2
    pressure_slope = try_divide(r_vp - r_tv * r_tp, resid_var_v)
    resid_var_p = 1 - r_tp**2 - pressure_slope**2 * resid_var_v
    models = _compute_moments(
        pivot_complete_readings(readings.filter(is_train)), "device_id"
    ).filter(
        (resid_var_v > SINGULARITY_TOLERANCE) & (resid_var_p > SINGULARITY_TOLERANCE)
    )

    z_temperature, z_vibration, z_pressure = (
        (col(name) - col(f"mean_{name}")) / col(f"sd_{name}") for name in MAIN_SENSORS
    )
    resid_v = z_vibration - r_tv * z_temperature
    resid_p = z_pressure - r_tp * z_temperature - pressure_slope * resid_v
    score = z_temperature**2 + resid_v**2 / resid_var_v + resid_p**2 / resid_var_p
    return (
        join_lookup(
            pivot_complete_readings(readings.filter(~is_train)), models, ["device_id"]
        )
        .select("device_id", "event_time", score.alias("anomaly_score"))
        .withColumn("is_anomaly", col("anomaly_score") > ANOMALY_THRESHOLD)
    )


def _compute_moments(observations: DataFrame, key: str) -> DataFrame:
    """Compute per-key means, standard deviations and correlations (null for a constant sensor)."""
    return (
        observations.groupBy(key)
        .agg(
            count("*").alias("examples"),
            *(avg(name).alias(f"mean_{name}") for name in MAIN_SENSORS),
            *(sample_sd(name).alias(f"sd_{name}") for name in MAIN_SENSORS),
            correlation(TEMPERATURE, VIBRATION).alias("r_tv"),
            correlation(TEMPERATURE, PRESSURE).alias("r_tp"),
            correlation(VIBRATION, PRESSURE).alias("r_vp"),
        )
        .filter(col("examples") >= MIN_EXAMPLES)
    )
