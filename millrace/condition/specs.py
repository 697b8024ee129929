"""Nominal ranges per sensor type: the nominal mean plus or minus three standard deviations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millrace.functions.values import is_finite
from millrace.operators.joins import join_lookup

RANGE_SDS = 3


def with_spec(df: DataFrame, specs: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``nominal_mean`` and ``nominal_sd``; a left join keeps rows without a valid spec."""
    is_valid = (
        is_finite("nominal_mean") & is_finite("nominal_sd") & (col("nominal_sd") > 0)
    )
    valid_specs = specs.filter(is_valid).select(
        "sensor_type", "nominal_mean", "nominal_sd"
    )
    return join_lookup(df, valid_specs, ["sensor_type"], how)


def deviation() -> Column:
    return F.abs(col("sensor_val") - col("nominal_mean"))


def z_score(value: str = "sensor_val") -> Column:
    """Standardize the ``value`` column using the nominal mean and standard deviation."""
    return (col(value) - col("nominal_mean")) / col("nominal_sd")


def upper_limit() -> Column:
    return col("nominal_mean") + RANGE_SDS * col("nominal_sd")


def lower_limit() -> Column:
    return col("nominal_mean") - RANGE_SDS * col("nominal_sd")


def is_out_of_range() -> Column:
    return deviation() > RANGE_SDS * col("nominal_sd")
