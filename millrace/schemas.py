"""Columns, keys and partitioning of the core tables, shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

SERIES_KEY = ("device_id", "sensor_type")
TYPED_SERIES_KEY = ("device_id", "device_type", "sensor_type")
READING_KEY = ("event_time", *SERIES_KEY)
TOPIC_POSITION = ("topic_partition", "topic_offset")
ARRIVAL_ORDER = ("ingest_ts", *TOPIC_POSITION)

# Sensor types installed on nearly every machine.
TEMPERATURE = "bearing_temp"
VIBRATION = "vibration_rms"
PRESSURE = "line_pressure"
MAIN_SENSORS = (TEMPERATURE, VIBRATION, PRESSURE)


@dataclass(frozen=True)
class TableSchema:
    """Schema, key and partitioning of a stored table.

    Attributes:
        columns: Ordered mapping of column names to SQL types.
        key: Primary key columns, used for inserts and upserts.
        required: Non-nullable columns, enforced on write.
        time_column: If set, the table is partitioned by the date of this column.
        date_column: Name of the date partition column.
        subpartitions: Additional partition columns below the date, as SQL expressions whose
            values are safe as directory names.
        device_column: Integer key column that precedes the time in each file's sort order, so
            that a lookup for a few devices can skip the pages of all others.
    """

    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    time_column: str | None = None
    date_column: str = "reading_date"
    subpartitions: Mapping[str, str] = field(default_factory=dict)
    device_column: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def partitions(self) -> dict[str, str]:
        """Partition columns mapped to the SQL expressions that derive them, outermost first."""
        date_partition = (
            {self.date_column: f"CAST({self.time_column} AS DATE)"}
            if self.time_column
            else {}
        )
        return {**date_partition, **self.subpartitions}


MESSAGES = TableSchema(
    columns={
        "topic_partition": "int",
        "topic_offset": "bigint",
        "ingest_ts": "timestamp_ntz",
        "msg_key": "string",
        "msg_value": "string",
    },
    key=TOPIC_POSITION,
    required=ARRIVAL_ORDER,
    time_column="ingest_ts",
    date_column="arrival_date",
)

QUARANTINE = replace(MESSAGES, columns={**MESSAGES.columns, "reason": "string"})

READINGS = TableSchema(
    columns={
        "event_time": "timestamp_ntz",
        "device_id": "bigint",
        "device_type": "string",
        "sensor_type": "string",
        "sensor_val": "double",
        "device_location": "string",
    },
    key=READING_KEY,
    required=("event_time", *TYPED_SERIES_KEY),
    time_column="event_time",
    device_column="device_id",
)

# The lake has no NOT NULL constraints, so a corrupt copy can be loaded, inspected and repaired.
# It is queried by time range rather than by key.
LAKE = replace(READINGS, required=(), device_column=None)

AGGREGATES = TableSchema(
    columns={
        "window_start": "timestamp_ntz",
        "window_type": "string",
        "device_id": "bigint",
        "device_type": "string",
        "sensor_type": "string",
        "average_val": "double",
        "min_val": "double",
        "max_val": "double",
        "reading_count": "int",
    },
    key=("window_start", "window_type", *TYPED_SERIES_KEY),
    required=("window_start", "window_type", *TYPED_SERIES_KEY, "reading_count"),
    time_column="window_start",
    date_column="window_date",
    # The sliding and tumbling jobs write concurrently, so each gets its own partitions.
    subpartitions={
        "family": "IF(window_type IN ('sliding', 'tumbling'), window_type, 'other')"
    },
)

MACHINES = TableSchema(
    columns={
        "device_id": "bigint",
        "device_type": "string",
        "device_location": "string",
        "sensor_types": "array<string>",
    },
    key=("device_id",),
)

SPECS = TableSchema(
    columns={
        "sensor_type": "string",
        "unit_name": "string",
        "nominal_mean": "double",
        "nominal_sd": "double",
    },
    key=("sensor_type",),
)

FAULTS = TableSchema(
    columns={
        "fault_id": "bigint",
        "device_id": "bigint",
        "fault_time": "timestamp_ntz",
        "fault_kind": "string",
        "remark": "string",
    },
    key=("fault_id",),
)
