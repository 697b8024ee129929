"""Replay of historical readings to the topic, to backfill a new consumer or plant."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from millrace.functions.times import DAY, in_range
from millrace.operators.series import filter_finite_readings
from millrace.sources.topics import Topic

HISTORY_DAYS = 7


def publish_history(
    readings: DataFrame, topic: Topic, end: datetime, days: int = HISTORY_DAYS
) -> None:
    """Publish finite readings from the ``days`` before ``end``; JSON has no NaN or infinity."""
    topic.publish(
        filter_finite_readings(readings).filter(
            in_range("event_time", end - days * DAY, end)
        )
    )
