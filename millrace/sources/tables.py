"""Storage-agnostic table interfaces used by the jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from typing import Protocol

from pyspark.sql import DataFrame

from millrace.schemas import TableSchema


class Table(Protocol):
    layout: TableSchema

    def check_reachable(self) -> None:
        """Raise an error if the table cannot be read right now."""

    def read(self) -> DataFrame:
        """Return all rows."""

    def extract(self) -> DataFrame:
        """Return a snapshot of all rows that excludes later inserts, even when recomputed."""


class WritableTable(Table, Protocol):
    def exists(self) -> bool:
        """Return whether the table has been created."""

    def create(self) -> None:
        """Create the table if it does not exist."""


class KeyedTable(WritableTable, Protocol):
    """A table with a primary key. Writes expect one row per key and are idempotent.

    A write may evaluate its input more than once, so materialize expensive DataFrames first.
    """

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Return the rows with a timestamp in [start, end)."""

    def insert_new(self, df: DataFrame) -> None:
        """Insert rows whose key does not exist yet. Existing rows are never updated."""

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing any existing row with the same key."""

    def delete_before(self, cutoff: datetime) -> None:
        """Delete rows with a timestamp before ``cutoff``."""


class ReplaceableTable(WritableTable, Protocol):
    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. The existing data is preserved if the write fails."""

    def replace_dates(self, dates: Sequence[date | None], df: DataFrame) -> None:
        """Like `overwrite`, for the given dates only. None matches rows with a null timestamp."""
