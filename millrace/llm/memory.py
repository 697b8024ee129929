"""Limit the memory usage of an executor's Python workers."""

from __future__ import annotations

import ctypes
import platform

import pyarrow as pa

from millrace.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Bytes of text a task processes per batch, unless a single text is larger. Intermediate arrays use
# about 40 times this much memory.
BATCH_BYTES = 2 * 1024 * 1024


def arrow_batch_settings(batch_bytes: int = BATCH_BYTES) -> dict[str, str]:
    """Return the Spark config for Arrow batches of about ``batch_bytes`` instead of 64 MiB."""
    # Spark closes a batch only after it exceeds the limit, so leave headroom for the last row.
    return {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(
            batch_bytes - batch_bytes // 16
        )
    }


def release_memory() -> None:
    """Release freed memory to the operating system.

    Workers are reused across tasks and would otherwise retain peak NumPy and Arrow allocations.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
