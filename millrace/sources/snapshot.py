"""Input tables for the built-in queries, from a snapshot directory or a plant's own sources.

A snapshot directory holds one Parquet file or directory per table. The queries never write to
their input: jobs that modify tables run on copies in a `Workspace`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millrace import schemas
from millrace.functions.times import DAY, HOUR, MINUTE
from millrace.schemas import TableSchema
from millrace.scratch import create_scratch_folder
from millrace.sources.files import StoragePath
from millrace.sources.parquet import ParquetTable
from millrace.sources.tables import Table
from millrace.sources.topics import FolderTopic, Topic

# A snapshot directory path, or a mapping from the names in `TABLES` to the topic and tables.
Data = str | Mapping[str, Table | Topic]

# Default reference times for the built-in queries.
AS_OF = datetime(2025, 6, 10)
NIGHTLY_RUN = AS_OF + 2 * HOUR
HISTORY_START = AS_OF - 7 * DAY
HOLDOUT_START = AS_OF - 2 * DAY
RECORDING_START = AS_OF - 5 * MINUTE

TABLES = {
    "machine_readings": schemas.MESSAGES,
    "machine_sensors": schemas.READINGS,
    "sensor_aggregates": schemas.AGGREGATES,
    "lake_readings": schemas.LAKE,
    "machines": schemas.MACHINES,
    "sensor_specs": schemas.SPECS,
    "machine_faults": schemas.FAULTS,
}


@dataclass(frozen=True)
class ParquetSource:
    """A read-only table backed by a Parquet file or directory."""

    spark: SparkSession
    path: str
    layout: TableSchema

    def __str__(self) -> str:
        return self.path

    def check_reachable(self) -> None:
        self.read()

    def read(self) -> DataFrame:
        df = self.spark.read.schema(self.layout.ddl).parquet(self.path)
        return df.select(*self.layout.columns)

    def extract(self) -> DataFrame:
        return self.read()


@dataclass(frozen=True)
class Snapshot:
    """Accessors for the input tables in ``data``."""

    spark: SparkSession
    data: Data

    def source(self, name: str) -> Table:
        if isinstance(self.data, Mapping):
            return self.data[name]
        return ParquetSource(self.spark, f"{self.data}/{name}.parquet", TABLES[name])

    @property
    def topic(self) -> Topic:
        source = self.source("machine_readings")
        return (
            FolderTopic(self.spark, source.path)
            if isinstance(source, ParquetSource)
            else source
        )

    @property
    def messages(self) -> DataFrame:
        """A plain scan of the topic. Prefer ``topic.read()`` when parsing messages."""
        return self.source("machine_readings").read()

    @property
    def readings(self) -> DataFrame:
        return self.source("machine_sensors").read()

    @property
    def aggregates(self) -> DataFrame:
        return self.source("sensor_aggregates").read()

    @property
    def lake(self) -> DataFrame:
        return self.source("lake_readings").read()

    @property
    def machines(self) -> DataFrame:
        return self.source("machines").read()

    @property
    def specs(self) -> DataFrame:
        return self.source("sensor_specs").read()

    @property
    def faults(self) -> DataFrame:
        return self.source("machine_faults").read()


class Workspace:
    """A new scratch directory on shared storage for one trial run's tables and checkpoints."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = create_scratch_folder(spark, "workspace")

    def path(self, name: str) -> str:
        return str(self.root / name)

    def table(
        self, name: str, layout: TableSchema, df: DataFrame | None = None
    ) -> ParquetTable:
        """Return a new table, populated with a copy of ``df`` if given."""
        table = ParquetTable(self.spark, self.path(name), layout)
        if df is not None:
            table.overwrite(df)
        return table

    def reopen(self, table: ParquetTable, run_time: datetime) -> ParquetTable:
        """Reopen ``table`` as if from a separate run at ``run_time``."""
        return ParquetTable(self.spark, str(table.root), table.layout, run_time)

    def discard(self, directory: StoragePath) -> None:
        """Delete a directory inside the workspace, which holds only data created by this run."""
        if not str(directory).startswith(f"{self.root}/") or ".." in str(
            directory
        ).split("/"):
            raise ValueError(f"{directory} is not inside this run's workspace")
        directory.delete()
