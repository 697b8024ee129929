from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millrace.operators.blocks import GROUP_ROWS_SETTING
from millrace.operators.sizes import BROADCAST_BYTES_SETTING
from millrace.session import build_session
from millrace.sources.snapshot import Workspace
from tests.awkward import generate_edge_case_tables
from tests.support import MAX_GROUP_ROWS, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "millrace-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Prevent workers from importing from the working directory, to match a cluster.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Daylight saving and a half-hour offset expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def plant_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def workspace(spark) -> Workspace:
    return Workspace(spark)


@pytest.fixture(scope="session")
def huge_spark(spark) -> SparkSession:
    """Return a session that forces small inputs through the large-input code paths.

    Groups are split into blocks of a few rows, and lookups are never broadcast.
    """
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, str(MAX_GROUP_ROWS))
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    return session
