"""Access to a deployed plant's topic, checkpoints and tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from millrace import schemas
from millrace.condition.baselines import BASELINES
from millrace.config import ConfigError
from millrace.models.breakdowns import RISKS
from millrace.plans.deadband import COMPRESSED
from millrace.plans.lake import LAKE_QUARANTINE
from millrace.plans.retention import ARCHIVE_JOURNAL, HOURLY_ARCHIVE
from millrace.sources.database import Database, DatabaseTable
from millrace.sources.delta import DeltaTable
from millrace.sources.parquet import ParquetTable
from millrace.sources.snapshot import ParquetSource
from millrace.sources.tables import Table
from millrace.sources.topics import FolderTopic, KafkaTopic, Topic
from millrace.streaming import (
    dashboards,
    heat_alerts,
    limit_alerts,
    scoring,
    silence_alerts,
    trace,
)
from millrace.streaming.consumer import Consumer
from millrace.streaming.monitoring import PROGRESS

# Schemas of the output tables, keyed by the table name used in the configuration.
TABLES = {
    "raw": schemas.READINGS,
    "aggregates": schemas.AGGREGATES,
    "event_minutes": schemas.AGGREGATES,
    "wall_clock_minutes": schemas.AGGREGATES,
    "quarantine": schemas.QUARANTINE,
    "arrival_quarantine": schemas.QUARANTINE,
    "event_quarantine": schemas.QUARANTINE,
    "wall_clock_quarantine": schemas.QUARANTINE,
    "live_sql_quarantine": schemas.QUARANTINE,
    "lake": schemas.LAKE,
    "lake_quarantine": LAKE_QUARANTINE,
    "hourly_archive": HOURLY_ARCHIVE,
    "archive_journal": ARCHIVE_JOURNAL,
    "compressed_history": COMPRESSED,
    "progress": PROGRESS,
    "latest_readings": dashboards.LATEST_READINGS,
    "sessions": dashboards.SESSIONS,
    "located_readings": dashboards.LOCATED_READINGS,
    "location_minutes": dashboards.LOCATION_MINUTES,
    "limit_states": limit_alerts.LIMIT_STATES,
    "limit_alerts": limit_alerts.LIMIT_ALERTS,
    "last_heard": silence_alerts.LAST_SEEN,
    "silences": silence_alerts.SILENCES,
    "high_readings": heat_alerts.HIGH_READINGS,
    "heat_alerts": heat_alerts.HEAT_ALERTS,
    "baselines": BASELINES,
    "flagged_readings": scoring.FLAGGED_READINGS,
    "reached_watermark": trace.WATERMARK_STATE,
    "traced_readings": trace.TRACED_READINGS,
    "risks": RISKS,
}
# Reference tables maintained by external systems, each in a Parquet file or directory.
LISTS = {"machines": schemas.MACHINES, "specs": schemas.SPECS, "faults": schemas.FAULTS}

FILE_FORMATS = {"parquet": ParquetTable, "delta": DeltaTable}
DEFAULT_INTERVAL = "1 second"

StoredTable = ParquetTable | DatabaseTable | DeltaTable


@dataclass(frozen=True)
class Plant:
    """Provides access to the topic and tables configured in ``settings``."""

    spark: SparkSession
    settings: Mapping[str, Any] = field(repr=False)

    def __post_init__(self) -> None:
        # Fail fast: a misspelled section would silently fall back to the default warehouse path.
        if (
            unknown := self.settings.get("tables", {}).keys()
            - TABLES.keys()
            - LISTS.keys()
        ):
            raise ConfigError(f"there is no table named {', '.join(sorted(unknown))}")

    @property
    def topic(self) -> Topic:
        options = self._required("topic")
        return (KafkaTopic if "servers" in options else FolderTopic)(
            self.spark, **options
        )

    def consumer(self, job_name: str, *, keep_running: bool) -> Consumer:
        """Return a topic consumer that uses the checkpoint for ``job_name``."""
        interval = (
            self.settings.get("interval", DEFAULT_INTERVAL) if keep_running else None
        )
        return Consumer(
            self.topic, f"{self._required('checkpoints')}/{job_name}", interval
        )

    def table(self, name: str) -> StoredTable:
        """Return the table configured in ``[tables.<name>]``, by default a warehouse directory."""
        options = self._options(name)
        if "table" in options:
            database = Database(**self._required("database"))
            column_names = options.get("columns")
            return DatabaseTable(
                self.spark, database, options["table"], TABLES[name], column_names
            )
        file_format = options.get("format", "parquet")
        if file_format not in FILE_FORMATS:
            raise ConfigError(f"table '{name}' has the unknown format '{file_format}'")
        return FILE_FORMATS[file_format](self.spark, self._path(name), TABLES[name])

    def target(self, name: str) -> StoredTable:
        """Like `table`, but create the table if it does not exist."""
        table = self.table(name)
        table.create()
        return table

    def folder(self, name: str) -> ParquetTable:
        """Like `target`, but require a Parquet table, for jobs that access its files directly."""
        if not isinstance(self.table(name), ParquetTable):
            raise ConfigError(f"this job needs table '{name}' to be a Parquet folder")
        return self.target(name)

    def existing(self, names: Iterable[str]) -> list[StoredTable]:
        """Return the named tables that already exist."""
        return [table for table in map(self.table, names) if table.exists()]

    def listed(self, name: str) -> DataFrame:
        """Read one of the reference tables in `LISTS`."""
        return self._list(name).read()

    def snapshot(self) -> dict[str, Table | Topic]:
        """Return the full topic and the core tables, keyed by the names built-in queries use."""
        return {
            "machine_readings": replace(self.topic, start="earliest"),
            "machine_sensors": self.table("raw"),
            "sensor_aggregates": self.table("aggregates"),
            "lake_readings": self.table("lake"),
            "machines": self._list("machines"),
            "sensor_specs": self._list("specs"),
            "machine_faults": self._list("faults"),
        }

    def _list(self, name: str) -> ParquetSource:
        return ParquetSource(self.spark, self._path(name), LISTS[name])

    def _options(self, name: str) -> Mapping[str, Any]:
        return self.settings.get("tables", {}).get(name, {})

    def _path(self, name: str) -> str:
        return (
            self._options(name).get("path") or f"{self._required('warehouse')}/{name}"
        )

    def _required(self, name: str) -> Any:
        if name not in self.settings:
            raise ConfigError(f"this job needs the setting '{name}'")
        return self.settings[name]
