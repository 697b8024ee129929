"""Spark sessions configured for the library's jobs."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These can be set only before a session starts.
STARTUP_SETTINGS = {
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation, each streaming query gets its own class loader, which recompiles all generated
    # code and resolves classes over the network. The library adds no classes to a session.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# These affect performance only, never results.
TUNING_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark's default of 10 MiB lets it broadcast millions of compressed readings.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    # Readings compress well, so the default of 1 MiB is also a lot of work for a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # With the default open cost of 4 MiB, the small files of low-volume dates dominate split
    # planning, and the few large files of high-volume dates are all packed into one task.
    "spark.sql.files.openCostInBytes": "256k",
}

_settings_lock = threading.RLock()


def build_session(
    name: str = "millrace", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults; resource sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map=STARTUP_SETTINGS | dict(settings or {})
    )
    spark = builder.getOrCreate()
    set_defaults(spark, TUNING_SETTINGS | {"spark.sql.session.timeZone": "UTC"})
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the ``settings`` that are not already set, and return their keys."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        return unset_keys


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults like `set_defaults`, and unset them on exit. Intended for short blocks."""
    with _settings_lock:
        applied_keys = set_defaults(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)
