"""Run the streaming jobs against a snapshot's recorded topic.

Each job runs until the recording is fully consumed, writes to tables in a new workspace, and
returns its output. `millrace.commands` runs the same jobs on a live topic.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from millrace.condition.baselines import BASELINES, history_baselines
from millrace.functions.times import timestamp_literal
from millrace.operators.windows import SLIDING_MINUTES, TUMBLING_MINUTES, Windows
from millrace.schemas import AGGREGATES, QUARANTINE, READINGS
from millrace.sources.snapshot import AS_OF, RECORDING_START, Data, Snapshot, Workspace
from millrace.sources.topics import replay_in_batches
from millrace.streaming import (
    dashboards,
    heat_alerts,
    ingest,
    jobs,
    limit_alerts,
    live_sql,
    replay,
    scoring,
    silence_alerts,
    trace,
    windows,
)
from millrace.streaming.arrival_minutes import start_arrival_windows
from millrace.streaming.batch_log import BatchLog
from millrace.streaming.consumer import Consumer, await_queries
from millrace.streaming.drill import run_restart_drill, run_strict_mode_drill
from millrace.streaming.monitoring import PROGRESS, ProgressLog


def sliding_window_job(spark: SparkSession, data: Data) -> DataFrame:
    """Run the main job: store raw readings and 60-second aggregates that slide every 10 seconds.

    Bad messages go to a quarantine table. A window is written once, when a reading at least five
    seconds past its end has been seen. Returns the aggregate table.
    """
    _, workspace, consumer = _trial(spark, data)
    raw = workspace.table("raw", READINGS)
    aggregates = workspace.table("aggregates", AGGREGATES)
    quarantine = workspace.table("quarantine", QUARANTINE)
    await_queries(jobs.start_sliding_job(consumer, raw, aggregates, quarantine))
    return aggregates.read()


def raw_ingest_job(spark: SparkSession, data: Data) -> DataFrame:
    """Insert the topic's readings into a copy of the raw table, deduplicating by primary key.

    Existing rows are never updated, and only the first message to arrive for a new key is inserted.
    Returns the whole table.
    """
    snapshot, workspace, consumer = _trial(spark, data)
    raw = workspace.table("raw", READINGS, snapshot.readings)
    await_queries(
        ingest.start_raw_ingest(
            consumer, raw, workspace.table("quarantine", QUARANTINE)
        )
    )
    return raw.read()


def arrival_tumbling_upsert_job(spark: SparkSession, data: Data) -> DataFrame:
    """Upsert aggregates per arrival minute into a copy of the aggregate table.

    Arrival time does not depend on the machines' clocks, so no reading is ever late. Messages
    without a value are counted but not averaged. Returns the whole table.
    """
    snapshot, workspace, consumer = _trial(spark, data)
    aggregates = workspace.table("aggregates", AGGREGATES, snapshot.aggregates)
    await_queries(
        jobs.start_tumbling_job(
            consumer, aggregates, workspace.table("quarantine", QUARANTINE)
        )
    )
    return aggregates.read()


def event_tumbling_job(spark: SparkSession, data: Data) -> DataFrame:
    """Store one aggregate per machine, sensor and closed one-minute event-time window."""
    _, workspace, consumer = _trial(spark, data)
    aggregates = workspace.table("aggregates", AGGREGATES)
    quarantine = workspace.table("quarantine", QUARANTINE)
    await_queries(jobs.start_event_minutes_job(consumer, aggregates, quarantine))
    return aggregates.read()


def live_sql_window_job(
    spark: SparkSession, data: Data, *, statement: str = live_sql.FLEET_LEVELS_SQL
) -> DataFrame:
    """Run a windowed SQL query over the live topic, emitting each window once it closes.

    The default query computes sensor statistics per machine type in 10-second windows. Bad messages
    go to a quarantine table. Returns all emitted rows.
    """
    _, workspace, consumer = _trial(spark, data)
    output_log = BatchLog(spark, workspace.path("emitted"), "parquet")
    intake = ingest.quarantine_intake(
        workspace.table("quarantine", QUARANTINE), needs_value=False
    )
    await_queries(
        live_sql.start_live_sql(consumer, statement, output_log, intake=intake)
    )
    return output_log.read(live_sql.run_live_sql(consumer.decoded(), statement).schema)


def strict_stop_resume_job(spark: SparkSession, data: Data) -> DataFrame:
    """Run both per-minute jobs until they fail on a bad message, then resume in quarantine mode.

    This shows that no message is silently dropped. Returns each job's totals per minute and sensor
    type, the position of the message that failed it, and the number of quarantined messages.
    """

    def run_drill(job_name: str, start_job: Callable[..., StreamingQuery]) -> DataFrame:
        _, workspace, consumer = _trial(spark, data)
        tables = workspace.table("aggregates", AGGREGATES), workspace.table(
            "quarantine", QUARANTINE
        )
        return run_strict_mode_drill(start_job, consumer, *tables).select(
            lit(job_name).alias("job_name"), "*"
        )

    event_time_summary = run_drill("event", jobs.start_event_minutes_job)
    return event_time_summary.unionByName(run_drill("arrival", jobs.start_tumbling_job))


def both_window_families(spark: SparkSession, data: Data) -> DataFrame:
    """Write sliding and arrival-minute windows to the same aggregate table concurrently.

    Each query has its own checkpoint, and ``window_type`` distinguishes their rows.
    """
    _, workspace, consumer = _trial(spark, data)
    aggregates = workspace.table("aggregates", AGGREGATES)
    await_queries(
        windows.start_event_windows(consumer, SLIDING_MINUTES, aggregates),
        start_arrival_windows(consumer, aggregates),
    )
    return aggregates.read()


def wall_clock_tumbling(
    spark: SparkSession, data: Data, *, periods: Windows = TUMBLING_MINUTES
) -> DataFrame:
    """Aggregate readings per minute of processing time, writing each window once when it ends.

    Windows close even if no further message arrives. The job runs until the end of the window in
    which it read its last message.
    """
    _, workspace, consumer = _trial(spark, data)
    aggregates = workspace.table("aggregates", AGGREGATES)
    interval_consumer = replace(consumer, interval="1 second")
    query = windows.start_wall_clock_windows(
        interval_consumer, aggregates, windows=periods
    )
    windows.stop_when_drained(query, periods)
    return aggregates.read()


def ingest_restart_job(spark: SparkSession, data: Data) -> DataFrame:
    """Fail ingestion after the second of three batches, restart it, and summarize the output.

    The failure occurs between the batch write and its checkpoint commit, so that batch is written
    twice. The totals per sensor must match those of an uninterrupted run.
    """
    workspace, consumer = _create_workspace_and_consumer(spark, data, batches=3)
    raw = workspace.table("raw", READINGS)
    aggregates = workspace.table("aggregates", AGGREGATES)
    quarantine = workspace.table("quarantine", QUARANTINE)
    return run_restart_drill(
        consumer, raw, aggregates, quarantine, batches_before_stop=2
    )


def start_from_latest_offsets(
    spark: SparkSession, data: Data, *, joined_at: datetime = AS_OF
) -> DataFrame:
    """Count skipped and consumed messages per partition for a consumer joining at ``joined_at``.

    This shows how much data a job without a checkpoint loses by starting at the latest offsets.
    """
    snapshot, workspace, consumer = _trial(spark, data)
    stats_table = workspace.table("tally", ingest.CONSUMPTION_STATS)
    new_consumer = replace(consumer, topic=replace(snapshot.topic, start=joined_at))
    await_queries(ingest.start_consumption_stats(new_consumer, stats_table))
    skipped_counts = snapshot.messages.groupBy("topic_partition").agg(
        count_if(col("ingest_ts") < timestamp_literal(joined_at)).alias(
            "skipped_messages"
        )
    )
    report = skipped_counts.join(stats_table.read(), "topic_partition", "left")
    return report.fillna(0, ["consumed_messages", "valid_readings"])


def json_file_replay(
    spark: SparkSession, data: Data, *, files_per_batch: int | None = None
) -> DataFrame:
    """Record the topic as JSON Lines files and replay them into a table in micro-batches.

    By default a batch reads one file for every two cores. Returns each distinct reading with its
    occurrence count.
    """
    workspace = Workspace(spark)
    recording_dir = workspace.root / "recording"
    target_dir = workspace.path("replayed")
    batch_size = files_per_batch or max(1, spark.sparkContext.defaultParallelism // 2)
    replay.write_message_lines(
        Snapshot(spark, data).messages, str(recording_dir), min_files=2 * batch_size
    )
    await_queries(
        replay.start_replay(
            spark,
            str(recording_dir),
            target_dir,
            workspace.path("checkpoint"),
            batch_size,
        )
    )
    return replay.count_copies(replay.read_replayed_readings(spark, target_dir))


def stream_progress_log(
    spark: SparkSession, data: Data, *, batches: int = 4
) -> DataFrame:
    """Monitor the sliding window query: input rows, backlog, watermark and late rows per batch."""
    workspace, consumer = _create_workspace_and_consumer(spark, data, batches)
    aggregates = workspace.table("aggregates", AGGREGATES)
    progress_table = workspace.table("log", PROGRESS)
    query = windows.start_event_windows(consumer, SLIDING_MINUTES, aggregates)
    await_queries(query, watch=ProgressLog(consumer, progress_table).record)
    return progress_table.read().drop("query_id", "started_at", "duration_ms")


def stream_watermark_trace(spark: SparkSession, data: Data) -> DataFrame:
    """Return each live reading with the watermark at its arrival, to debug dropped late data."""
    _, workspace, consumer = _trial(spark, data)
    watermark_state = workspace.table("reached", trace.WATERMARK_STATE)
    traced_readings = workspace.table("traced", trace.TRACED_READINGS)
    await_queries(
        trace.start_watermark_trace(consumer, watermark_state, traced_readings)
    )
    return traced_readings.read().drop("ingest_ts")


def stream_latest_state(spark: SparkSession, data: Data) -> DataFrame:
    """Maintain a table of each sensor's latest reading; late data never overwrites newer data."""
    _, workspace, consumer = _trial(spark, data)
    latest_readings = workspace.table("latest", dashboards.LATEST_READINGS)
    await_queries(dashboards.start_latest_readings(consumer, latest_readings))
    return latest_readings.read()


def stream_machine_sessions(spark: SparkSession, data: Data) -> DataFrame:
    """Sessionize each machine's readings to measure uptime; a gap of over 30 s ends a session."""
    _, workspace, consumer = _trial(spark, data)
    sessions = workspace.table("sessions", dashboards.SESSIONS)
    await_queries(dashboards.start_sessions(consumer, sessions))
    return sessions.read()


def stream_location_minutes(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate deduplicated readings per minute and configured location for a floor dashboard."""
    snapshot, workspace, consumer = _trial(spark, data)
    enriched_readings = workspace.table("located", dashboards.LOCATED_READINGS)
    aggregates = workspace.table("minutes", dashboards.LOCATION_MINUTES)
    await_queries(
        dashboards.start_location_minutes(
            consumer, snapshot.machines, enriched_readings, aggregates
        )
    )
    return aggregates.read()


def stream_limit_alerts(spark: SparkSession, data: Data) -> DataFrame:
    """Raise an alert when a sensor leaves its nominal range, and clear it with hysteresis.

    An alert is raised beyond three nominal standard deviations and cleared within two, so values
    near the limit do not cause flapping. Returns every state transition.
    """
    snapshot, workspace, consumer = _trial(spark, data)
    states = workspace.table("states", limit_alerts.LIMIT_STATES)
    alerts = workspace.table("alerts", limit_alerts.LIMIT_ALERTS)
    await_queries(
        limit_alerts.start_limit_alerts(consumer, snapshot.specs, states, alerts)
    )
    return alerts.read()


def stream_silence_alerts(spark: SparkSession, data: Data) -> DataFrame:
    """Alert when a machine sends nothing for over 30 seconds, without waiting for it to resume."""
    _, workspace, consumer = _trial(spark, data)
    last_seen = workspace.table("last_heard", silence_alerts.LAST_SEEN)
    silences = workspace.table("silences", silence_alerts.SILENCES)
    await_queries(silence_alerts.start_silence_alerts(consumer, last_seen, silences))
    return silences.read()


def stream_heat_vibration_match(spark: SparkSession, data: Data) -> DataFrame:
    """Alert when a machine reports a high temperature within ten seconds after a high vibration."""
    snapshot, workspace, consumer = _trial(spark, data)
    high_readings = workspace.table("highs", heat_alerts.HIGH_READINGS)
    alerts = workspace.table("alerts", heat_alerts.HEAT_ALERTS)
    await_queries(
        heat_alerts.start_heat_alerts(consumer, snapshot.specs, high_readings, alerts)
    )
    return alerts.read()


def stream_baseline_scoring(
    spark: SparkSession, data: Data, *, history_end: datetime = RECORDING_START
) -> DataFrame:
    """Compute each sensor's baseline from historical readings, and flag outliers in the stream.

    This detects anomalies that are still within the nominal range for the sensor type.
    """
    snapshot, workspace, consumer = _trial(spark, data)
    baselines_df = history_baselines(snapshot.readings, history_end)
    baselines = workspace.table("baselines", BASELINES, baselines_df)
    outliers = workspace.table("flagged", scoring.FLAGGED_READINGS)
    await_queries(scoring.start_baseline_scoring(consumer, baselines, outliers))
    return outliers.read()


def _trial(spark: SparkSession, data: Data) -> tuple[Snapshot, Workspace, Consumer]:
    """Return the snapshot, an empty workspace, and a consumer reading the topic as one backlog."""
    snapshot = Snapshot(spark, data)
    workspace = Workspace(spark)
    return snapshot, workspace, Consumer(snapshot.topic, workspace.path("checkpoint"))


def _create_workspace_and_consumer(
    spark: SparkSession, data: Data, batches: int
) -> tuple[Workspace, Consumer]:
    """Return an empty workspace and a consumer reading the topic in ``batches`` micro-batches."""
    snapshot, workspace, consumer = _trial(spark, data)
    topic = replay_in_batches(snapshot.messages, workspace.path("topic"), batches)
    return workspace, replace(consumer, topic=topic)
