"""Scratch directories and intermediate tables on the cluster's shared storage.

They are stored under ``spark.checkpoint.dir``, so they survive executor loss. Each directory
has a unique random name and is deleted by the run that created it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.files import StoragePath

_scoped_folders: ContextVar[list[StoragePath] | None] = ContextVar(
    "scratch", default=None
)
_materialized: WeakSet[DataFrame] = WeakSet()


def create_scratch_folder(spark: SparkSession, label: str) -> StoragePath:
    """Create a directory, deleted when the enclosing `scratch_scope` or the application exits."""
    folder = (
        StoragePath.of(spark, _get_scratch_root(spark))
        / f"millrace-{label}-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    scope = _scoped_folders.get()
    if scope is None:
        folder.delete_on_exit()
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block, so streaming jobs do not accumulate them."""
    folders: list[StoragePath] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.delete()


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` once to a scratch table and read it back, using ``read_session`` if given.

    This truncates the lineage like a checkpoint. Downstream steps also get column pruning and
    accurate size statistics for join planning.
    """
    if df in _materialized:
        return df
    spark = read_session or df.sparkSession
    location = str(create_scratch_folder(spark, "step") / "rows")
    df.write.parquet(location)
    materialized_df = spark.read.schema(df.schema).parquet(location)
    _materialized.add(materialized_df)
    return materialized_df


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()
