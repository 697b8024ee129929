"""Record progress metrics for each micro-batch of a streaming job in a table."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import from_instant
from millrace.schemas import TableSchema
from millrace.sources.tables import KeyedTable
from millrace.streaming.clock import decode_reported_watermark
from millrace.streaming.consumer import Consumer

PROGRESS = TableSchema(
    columns={
        "query_id": "string",
        "query_name": "string",
        "batch_id": "bigint",
        "started_at": "timestamp_ntz",
        "duration_ms": "bigint",
        "input_rows": "bigint",
        "backlog_rows": "bigint",
        "watermark": "timestamp_ntz",
        "late_windows_dropped": "bigint",
        "state_rows": "bigint",
    },
    key=("query_id", "batch_id"),
    time_column="started_at",
    date_column="batch_date",
)


class ProgressLog:
    """Writes the progress reports of a consumer's queries to a `PROGRESS` table.

    Spark drops late data after partial aggregation, so ``late_windows_dropped`` counts window
    aggregates, not messages. See `millrace.topic.lateness` for exact per-message metrics.
    """

    def __init__(self, consumer: Consumer, table: KeyedTable):
        self.consumer = consumer
        self.table = table
        self._last_batches: dict[str, int] = {}

    def record(self, queries: Sequence[StreamingQuery]) -> None:
        """Insert a progress row for each batch that has not been recorded yet."""
        entries = [entry for query in queries for entry in self._new_entries(query)]
        if not entries:
            return
        progress_df = self.consumer.spark.createDataFrame(pa.Table.from_pylist(entries))
        timestamp_columns = {
            "started_at": from_instant(col("started_at").cast("timestamp")),
            "watermark": decode_reported_watermark(col("watermark").cast("timestamp")),
        }
        self.table.insert_new(progress_df.withColumns(timestamp_columns))
        self._last_batches |= {
            entry["query_id"]: entry["batch_id"] for entry in entries
        }

    def _new_entries(self, query: StreamingQuery) -> list[dict]:
        last_batch_id = self._last_batches.get(query.id, -1)
        reports = [json.loads(progress.json) for progress in query.recentProgress]
        # Skip reports from idle triggers, which have no addBatch step.
        batch_reports = [
            report for report in reports if "addBatch" in report["durationMs"]
        ]
        new_reports = [
            report for report in batch_reports if report["batchId"] > last_batch_id
        ]
        if not new_reports:
            return []
        query_name = query.name.rpartition("/")[2]
        sources = [report["sources"][0] for report in new_reports]
        backlogs = self.consumer.topic.backlogs(
            self.consumer.checkpoint, query_name, sources
        )
        return [
            _parse_progress_report(report)
            | {"query_name": query_name, "backlog_rows": backlog}
            for report, backlog in zip(new_reports, backlogs)
        ]


def _parse_progress_report(report: Mapping) -> dict:
    state_operators = report["stateOperators"]
    return {
        "query_id": report["id"],
        "batch_id": report["batchId"],
        "started_at": report["timestamp"],
        "duration_ms": report["durationMs"]["triggerExecution"],
        "input_rows": report["sources"][0]["numInputRows"],
        "watermark": report.get("eventTime", {}).get(
            "watermark", "1970-01-01T00:00:00Z"
        ),
        "late_windows_dropped": sum(
            operator["numRowsDroppedByWatermark"] for operator in state_operators
        ),
        "state_rows": sum(operator["numRowsTotal"] for operator in state_operators),
    }
