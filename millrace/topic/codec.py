"""Encode, decode and validate JSON messages, each containing one sensor reading.

A message is *valid* if it is exactly one standard JSON object in which

* ``device_id`` is a 64-bit integer and ``sensor_val`` a finite number, quoted or unquoted;
* ``device_type`` and ``sensor_type`` are strings, and ``location`` is a string, null or absent;
* ``time`` is a valid UTC timestamp (``YYYY-MM-DDTHH:MM:SS``) with up to six fractional digits.

Other fields are ignored, and duplicate keys resolve to the last value. A message is *valueless* if
its only validation error is a null or absent ``sensor_val``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bround, col, struct, to_json, when

from millrace.functions import fields
from millrace.functions.values import prevent_inlining
from millrace.operators.json_objects import if_json_string, with_json_object
from millrace.schemas import ARRIVAL_ORDER, READINGS

# Message fields, in serialization order.
MESSAGE_FIELDS = (
    "device_id",
    "device_type",
    "sensor_type",
    "sensor_val",
    "location",
    "time",
)
MISSING_VALUE_REASON = "sensor_val is missing"

_STRING_FIELDS = ("device_type", "sensor_type", "location")
# Read every field as a string so that both quoted and unquoted numbers are accepted.
_PAYLOAD_SCHEMA = "struct<{}>".format(
    ", ".join(f"{name}:string" for name in MESSAGE_FIELDS)
)


def decode(messages: DataFrame, *, repair: bool = False) -> DataFrame:
    """Add the six reading columns and ``reason``, the validation error (null if valid).

    Supports both batch and streaming DataFrames.

    Args:
        messages: Rows with the JSON payload in ``msg_value``.
        repair: Also accept a decimal comma, a space in place of the T separator, and a time zone.
    """
    parse_time = fields.parse_loose_time if repair else fields.parse_time
    parse_number = fields.parse_loose_number if repair else fields.parse_number
    raw_json = col("msg_value")
    payload = col("_sent")
    reading = col("_reading")
    string_columns = {
        f"_{name}": if_json_string(payload[name], name, raw_json)
        for name in _STRING_FIELDS
    }
    typed_reading = struct(
        parse_time(payload["time"]).alias("event_time"),
        fields.parse_integer(payload["device_id"]).alias("device_id"),
        col("_device_type").alias("device_type"),
        col("_sensor_type").alias("sensor_type"),
        parse_number(payload["sensor_val"]).alias("sensor_val"),
        col("_location").alias("device_location"),
    )
    has_location = payload["location"].isNotNull()
    reason = (
        when(payload.isNull(), "not exactly one standard JSON object")
        .when(reading["device_id"].isNull(), "device_id is not a 64-bit integer")
        .when(reading["device_type"].isNull(), "device_type is not a string")
        .when(reading["sensor_type"].isNull(), "sensor_type is not a string")
        .when(
            reading["event_time"].isNull(),
            "time is not a real YYYY-MM-DDTHH:MM:SS[.ffffff]",
        )
        .when(
            reading["device_location"].isNull() & has_location,
            "location is not a string",
        )
        .when(payload["sensor_val"].isNull(), MISSING_VALUE_REASON)
        .when(reading["sensor_val"].isNull(), "sensor_val is not a finite number")
    )
    return (
        with_json_object(messages, "_sent", raw_json, _PAYLOAD_SCHEMA, "time")
        .withColumns(string_columns)
        .withColumn("_reading", prevent_inlining(typed_reading))
        .select(*messages.columns, "_reading.*", reason.alias("reason"))
    )


def select_valid_readings(
    decoded: DataFrame, *, with_valueless: bool = False
) -> DataFrame:
    """Select the readings from valid messages, along with their arrival order columns."""
    is_accepted = col("reason").isNull()
    if with_valueless:
        is_accepted |= col("reason") == MISSING_VALUE_REASON
    return decoded.filter(is_accepted).select(*ARRIVAL_ORDER, *READINGS.columns)


def rejected(decoded: DataFrame, *, with_valueless: bool = True) -> DataFrame:
    """Return invalid messages in their original form, with the rejection ``reason``."""
    is_rejected = (
        col("reason").isNotNull()
        if with_valueless
        else col("reason") != MISSING_VALUE_REASON
    )
    return decoded.filter(is_rejected).drop(*READINGS.columns)


def valid_readings(messages: DataFrame) -> DataFrame:
    """Decode messages and return the valid readings."""
    return select_valid_readings(decode(messages))


def encode(readings: DataFrame) -> DataFrame:
    """Add ``msg_key`` and ``msg_value`` to readings; values are rounded to four decimals."""
    payload = struct(
        "device_id",
        "device_type",
        "sensor_type",
        bround("sensor_val", 4).alias("sensor_val"),
        col("device_location").alias("location"),
        fields.format_time(col("event_time")).alias("time"),
    )
    return readings.withColumns(
        {
            "msg_key": col("device_id").cast("string"),
            "msg_value": to_json(payload, {"ignoreNullFields": "false"}),
        }
    )
