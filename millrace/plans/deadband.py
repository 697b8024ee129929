"""Deadband compression of historical readings, with a guaranteed error bound."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    min_by,
    unix_date,
    when,
    zeroifnull,
)

from millrace.condition.specs import with_spec
from millrace.functions.times import DAY, date_of, micros, period_start
from millrace.functions.values import finite_or_null
from millrace.operators.blocks import split_groups
from millrace.operators.recurrence import State, with_recurrence
from millrace.operators.shipping import register_pickle_by_value
from millrace.schemas import READING_KEY, SERIES_KEY, TableSchema
from millrace.scratch import materialize
from millrace.sources.tables import ReplaceableTable

register_pickle_by_value(__name__)

# Deadband half-width in nominal standard deviations, and a tolerance for rounding errors.
BAND_SDS = 0.5
MARGIN = 1e-6

COMPRESSED = TableSchema(
    columns={
        "device_id": "bigint",
        "sensor_type": "string",
        "event_time": "timestamp_ntz",
        "sensor_val": "double",
        "covered_rows": "bigint",
        "covered_until": "timestamp_ntz",
        "max_error": "double",
    },
    key=READING_KEY,
    time_column="event_time",
)


def compress(
    readings: DataFrame, specs: DataFrame, band_sds: float = BAND_SDS
) -> DataFrame:
    """Drop readings within the deadband of the last retained reading on the same date.

    The first reading per series and date is always retained, as are non-finite values and readings
    whose sensor type has no spec. Each output row reports how many readings it represents and
    their maximum error.
    """
    value = col("sensor_val")
    input_cols = {
        "level": coalesce(finite_or_null(value), lit(float("nan"))),
        "band": coalesce(band_sds * col("nominal_sd") + MARGIN, lit(-1.0)),
        "day": unix_date(date_of("event_time")),
        "time_of_day": micros(col("event_time") - period_start("event_time", DAY)),
    }
    df = with_spec(readings, specs, "left").select(
        *READING_KEY,
        value,
        *(column.alias(name) for name, column in input_cols.items()),
    )
    blocks = split_groups(df, SERIES_KEY, ["event_time"], like=readings)
    retained = min_by(value, "event_time")
    error = when(
        count("*") > 1, greatest(F.max(value) - retained, retained - F.min(value))
    )
    return (
        with_recurrence(blocks, list(input_cols), _find_last_retained, "kept_at")
        .groupBy(*SERIES_KEY, "day", "kept_at")
        .agg(
            F.min("event_time").alias("event_time"),
            retained.alias("sensor_val"),
            count("*").alias("covered_rows"),
            F.max("event_time").alias("covered_until"),
            zeroifnull(error).alias("max_error"),
        )
        .select(*COMPRESSED.columns)
    )


def write_compressed(
    readings: DataFrame, specs: DataFrame, table: ReplaceableTable
) -> None:
    """Compress full days of ``readings`` and overwrite only those dates in ``table``."""
    dates = [
        day for (day,) in readings.select(date_of("event_time")).distinct().collect()
    ]
    table.replace_dates(dates, materialize(compress(readings, specs)))


def _find_last_retained(rows: np.ndarray, state: State) -> tuple[np.ndarray, State]:
    """For each row, return the last retained row's time of day. The state is that entire row."""
    if state is not None:
        rows = np.vstack([state, rows])
    # Pointer jumping: retained rows form a chain from row 0; each pass doubles the known length.
    jump = np.append(_find_next_outside_band(rows), len(rows))
    retained = np.zeros(1, np.int64)
    while retained[-1] < len(rows):
        retained = np.append(retained, jump[retained])
        jump = jump[jump]
    retained = retained[retained < len(rows)]
    retained_times = np.repeat(rows[retained, 3], np.diff(retained, append=len(rows)))
    # States are compared for equality, so replace NaN with infinity; no value is in either's band.
    final_state = np.where(np.isnan(rows[retained[-1]]), np.inf, rows[retained[-1]])
    return retained_times[state is not None :], tuple(final_state.tolist())


def _find_next_outside_band(rows: np.ndarray) -> np.ndarray:
    """For each row, return the index of the next row outside its deadband or on a later date."""
    value, band, day, _ = rows.T
    maxima = [np.append(value, np.nan)]
    minima = [np.append(value, np.nan)]
    for power in range(len(rows).bit_length() - 1):
        shifted_idx = np.minimum(np.arange(len(rows) + 1) + 2**power, len(rows))
        maxima.append(np.maximum(maxima[-1], maxima[-1][shifted_idx]))
        minima.append(np.minimum(minima[-1], minima[-1][shifted_idx]))
    next_idx = np.arange(1, len(rows) + 1)
    for power in reversed(range(len(maxima))):
        in_band = (maxima[power][next_idx] - value <= band) & (
            value - minima[power][next_idx] <= band
        )
        next_idx += in_band * 2**power
    return np.minimum(next_idx, np.searchsorted(day, day, "right"))
