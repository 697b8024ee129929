"""Quarantine invalid messages and redrive those that can be repaired."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from millrace.operators.keys import deduplicate_by_key
from millrace.schemas import ARRIVAL_ORDER, READING_KEY, READINGS, TOPIC_POSITION
from millrace.scratch import materialize
from millrace.sources.parquet import ParquetTable
from millrace.sources.tables import KeyedTable
from millrace.topic import codec


class BadMessageError(ValueError):
    """Raised in strict mode instead of quarantining an invalid message."""

    @classmethod
    def position_in(cls, error: Exception) -> tuple[int, int] | None:
        """Extract the invalid message's partition and offset from a stream error, if present."""
        match = re.search(
            rf"{cls.__name__}: partition (-?\d+), offset (-?\d+)", str(error)
        )
        return (int(match[1]), int(match[2])) if match else None


def set_aside(
    rejected: DataFrame, quarantine: KeyedTable, *, strict: bool = False
) -> None:
    """Quarantine rejected messages idempotently or, in strict mode, raise on the first one."""
    if not strict:
        quarantine.insert_new(rejected)
    elif (
        first_rejected := rejected.orderBy(*ARRIVAL_ORDER)
        .select(*TOPIC_POSITION, "reason")
        .first()
    ):
        raise BadMessageError("partition {}, offset {}: {}".format(*first_rejected))


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate by reading key, keeping the earliest arrival."""
    return deduplicate_by_key(readings, READING_KEY, ARRIVAL_ORDER)


def redrive(quarantine: ParquetTable, raw_table: KeyedTable) -> DataFrame:
    """Move quarantined messages with repairable timestamp or number formats into the raw table.

    Messages are deleted from quarantine only after their readings are stored, so a failure between
    the two steps causes no data loss.

    Returns:
        One reading per recovered message.
    """
    repaired = codec.decode(quarantine.read().drop("reason"), repair=True)
    recovered = materialize(codec.select_valid_readings(repaired))
    raw_table.insert_new(deduplicate_readings(recovered).select(*READINGS.columns))
    quarantine.delete_keys(recovered)
    return recovered
