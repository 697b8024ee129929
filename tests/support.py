"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from millrace.schemas import MESSAGES, TableSchema
from millrace.sources.parquet import ParquetTable
from millrace.sources.snapshot import TABLES

START = datetime(2025, 6, 9)
MAX_GROUP_ROWS = 40
ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def reading(
    event_time: datetime,
    device: int = 1,
    value: float | None = 1.0,
    sensor: str = "probe",
) -> tuple:
    return event_time, device, "Lathe", sensor, value, "Hall A"


def make_message_json(
    device: int,
    sensor: str,
    value: float | None,
    event_time: datetime,
    location: str | None = "Hall A",
) -> str:
    return json.dumps(
        {
            "device_id": device,
            "device_type": "Lathe",
            "sensor_type": sensor,
            "sensor_val": value,
            "location": location,
            "time": event_time.isoformat(),
        }
    )


def make_arrow_table(layout: TableSchema, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in layout.columns.items()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, layout: TableSchema | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame using a TableSchema or a DDL string such as "a int, b string"."""
    if isinstance(layout, str):
        layout = TableSchema(dict(column.split() for column in layout.split(",")))
    return spark.createDataFrame(make_arrow_table(layout, rows), layout.ddl)


def write_snapshot(snapshot_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write a snapshot directory and return its path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            snapshot_dir / f"{name}.parquet",
        )
    return str(snapshot_dir)


class Producer:
    """Test producer that appends Parquet message files to a directory-backed topic."""

    def __init__(self, topic_dir: Path):
        topic_dir.mkdir()
        self.path = str(topic_dir)
        self._offsets = count()

    def send(self, arrival_seconds: float, *payloads: str | None) -> None:
        """Publish ``payloads`` with an ingestion time ``arrival_seconds`` after `START`."""
        rows = [
            (0, next(self._offsets), at(arrival_seconds), None, payload)
            for payload in payloads
        ]
        pq.write_table(
            make_arrow_table(MESSAGES, rows), f"{self.path}/{rows[0][1]}.parquet"
        )


def inject_failures(
    func: Callable, *failing_calls: int, error: type[BaseException] = OSError
) -> Callable:
    """Wrap ``func`` to raise ``error`` instead of running on the given 1-based call numbers."""
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) in failing_calls:
            raise error("a failure made up for the test")
        return func(*args, **kwargs)

    return wrapper


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, case: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``case`` with the parameters of every selected test that uses the calling fixture.

    Yields futures keyed by test name. A small query leaves most cores idle, so running several
    concurrently is much faster.
    """
    items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {item.name: pool.submit(case, **item.callspec.params) for item in items}
    finally:
        pool.shutdown(cancel_futures=True)


def list_data_files(table: ParquetTable) -> set[str]:
    return set(table.root.glob("*=*/" * len(table.layout.partitions) + "*.parquet"))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def read_table_rows(snapshot_dir: Path | str, name: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(
            f"{snapshot_dir}/{name}.parquet", columns=list(TABLES[name].columns)
        )
    )


def load_finite_series(
    snapshot_dir: Path | str,
) -> dict[tuple[int, str], list[tuple[datetime, float]]]:
    """Return a sorted time series of finite values for each (device, sensor) pair."""
    series = defaultdict(list)
    for event_time, device, _, sensor, value, _ in read_table_rows(
        snapshot_dir, "machine_sensors"
    ):
        if value is not None and math.isfinite(value):
            series[device, sensor].append((event_time, value))
    return {key: sorted(points) for key, points in series.items()}


def run_sql(snapshot_dir: Path | str, sql: str) -> pa.Table:
    """Run DuckDB SQL against the tables in a snapshot directory."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{snapshot_dir}/{name}.parquet'"
            ).fetchall()
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert rows are equal as multisets, within a float tolerance. NaN equals NaN but not null."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result_df: DataFrame, snapshot_dir: Path | str, sql: str
) -> None:
    """Assert that column names, types and rows match the DuckDB result for ``sql``."""
    actual = result_df.toArrow()
    expected = run_sql(snapshot_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]
