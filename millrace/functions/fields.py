"""Parsing and formatting of message fields.

Spark's casts are more permissive than the message format (padding, dates without a time,
"Infinity"), so each parser validates the format first. Invalid input returns null.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, rpad, translate, when

from millrace.functions.times import timestamp_literal
from millrace.functions.values import finite_or_null

# Accepted formats: an integer, a JSON number, an ISO 8601 timestamp without a time zone, and a
# trailing UTC offset of at most 18 hours.
INTEGER = r"\A-?\d+\z"
NUMBER = r"\A-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?\z"
LOCAL_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
ZONE = r"(?:Z|([+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)))\z"


def parse_integer(text: Column) -> Column:
    return when(text.rlike(INTEGER), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    return when(text.rlike(NUMBER), finite_or_null(text.try_cast("double")))


def parse_time(text: Column) -> Column:
    return when(text.rlike(LOCAL_TIME), text.try_cast("timestamp_ntz"))


def parse_loose_number(text: Column) -> Column:
    """Like `parse_number`, but also accept a comma as the decimal separator."""
    return parse_number(translate(text, ",", "."))


def parse_loose_time(text: Column) -> Column:
    """Like `parse_time`, but also accept a space separator and a zone offset, converting to UTC."""
    local_time = parse_time(translate(regexp_replace(text, ZONE, ""), " ", "T"))
    offset = regexp_extract(text, ZONE, 1)
    utc = local_time - when(offset == "", "0:00").otherwise(offset).cast(
        "interval hour to minute"
    )
    return when(
        utc.between(timestamp_literal(datetime.min), timestamp_literal(datetime.max)),
        utc,
    )


def format_time(time: Column) -> Column:
    """Format a timestamp as ISO 8601 with six fractional digits, omitted if all are zero."""
    text = translate(time.cast("string"), " ", "T")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)
