"""DataFrame previews for job logs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20


def log_preview(df: DataFrame) -> None:
    """Log the first ``PREVIEW_ROWS`` rows, matching the default of Spark's console sink."""
    if not log.isEnabledFor(logging.INFO):
        return
    string_df = df.selectExpr(*(f"CAST({name} AS STRING)" for name in df.columns))
    lines = [df.columns, *string_df.take(PREVIEW_ROWS)]
    log.info("\n%s", "\n".join(" | ".join(map(str, line)) for line in lines))
