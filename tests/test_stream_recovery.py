"""Tests that streaming results are independent of batch boundaries, restarts and batch retries."""

from dataclasses import dataclass

import pytest
from pyspark.errors import StreamingQueryException

from millrace.catalog import load_query_sql
from millrace.sources.snapshot import Snapshot, Workspace
from millrace.sources.topics import replay_in_batches
from millrace.streaming import limit_alerts, queries, silence_alerts, trace
from millrace.streaming.consumer import Consumer, await_queries
from tests.support import assert_matches_sql, inject_failures, run_ahead

QUERIES_WITHOUT_LATE_DROPS = [
    "stream_heat_vibration_match",
    "stream_limit_alerts",
    "stream_location_minutes",
    "stream_silence_alerts",
    "stream_watermark_trace",
    "stream_baseline_scoring",
    "stream_latest_state",
    "raw_ingest_job",
    "arrival_tumbling_upsert_job",
]


@dataclass(frozen=True)
class DuplicateBatchConsumer(Consumer):
    """Consumer that writes every batch twice to simulate a failure before the checkpoint commit."""

    def start(self, name, stream_df, *sinks, **options):
        return super().start(name, stream_df, *sinks, *sinks, **options)


def batched_trial(spark, data_dir, kind=DuplicateBatchConsumer):
    snapshot = Snapshot(spark, data_dir)
    workspace = Workspace(spark)
    topic = replay_in_batches(snapshot.messages, workspace.path("topic"), batches=3)
    return snapshot, workspace, kind(topic, workspace.path("checkpoint"))


@pytest.fixture(scope="module")
def stuttering_runs(request, spark, awkward_dir):
    def assert_query_matches_sql(name: str) -> None:
        query = getattr(queries, name)
        assert_matches_sql(
            query(spark, awkward_dir), awkward_dir, load_query_sql(query)
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(queries, "_trial", batched_trial)
        with run_ahead(request, assert_query_matches_sql) as futures:
            yield futures


@pytest.mark.parametrize("name", QUERIES_WITHOUT_LATE_DROPS)
def test_duplicate_micro_batches_match_single_batch_result(
    request, stuttering_runs, name
):
    stuttering_runs[request.node.name].result()


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, awkward_dir):
    def start_limit_alerts(consumer, state_table, alerts_table):
        specs = Snapshot(spark, awkward_dir).specs
        return limit_alerts.start_limit_alerts(
            consumer, specs, state_table, alerts_table
        )

    jobs = {
        "stream_limit_alerts": (
            start_limit_alerts,
            limit_alerts.LIMIT_STATES,
            limit_alerts.LIMIT_ALERTS,
        ),
        "stream_silence_alerts": (
            silence_alerts.start_silence_alerts,
            silence_alerts.LAST_SEEN,
            silence_alerts.SILENCES,
        ),
        "stream_watermark_trace": (
            trace.start_watermark_trace,
            trace.WATERMARK_STATE,
            trace.TRACED_READINGS,
        ),
    }

    def assert_recovery_matches_sql(name: str) -> None:
        start_job, state_layout, result_layout = jobs[name]
        _, workspace, consumer = batched_trial(spark, awkward_dir, Consumer)
        state_table = workspace.table("states", state_layout)
        result_table = workspace.table("results", result_layout)
        state_table.upsert = inject_failures(state_table.upsert, 2)
        with pytest.raises(StreamingQueryException, match="made up for the test"):
            await_queries(start_job(consumer, state_table, result_table))
        await_queries(start_job(consumer, state_table, result_table))
        sql = load_query_sql(getattr(queries, name))
        assert_matches_sql(result_table.read().drop("ingest_ts"), awkward_dir, sql)

    with run_ahead(request, assert_recovery_matches_sql) as futures:
        yield futures


@pytest.mark.parametrize(
    "name", ["stream_limit_alerts", "stream_silence_alerts", "stream_watermark_trace"]
)
def test_failure_between_result_and_state_writes_loses_no_data(
    request, interrupted_runs, name
):
    interrupted_runs[request.node.name].result()
