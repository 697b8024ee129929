"""CLI jobs, each wired to the topic and tables of a `Plant`.

A job's keyword arguments become its command-line options, and its docstring becomes its help text.
Streaming jobs start their queries and return them; batch jobs run to completion.
"""

from datetime import datetime, time

from pyspark.sql.streaming import StreamingQuery

from millrace.condition.baselines import history_baselines
from millrace.config import ConfigError
from millrace.functions.times import DAY
from millrace.models import breakdowns
from millrace.models.machine_hours import FEATURE_LOOKBACK, build_hourly_features
from millrace.operators.windows import SLIDING_MINUTES
from millrace.plans import (
    compaction,
    deadband,
    lake,
    nightly,
    publish,
    purge,
    retention,
    rollups,
    window_repair,
)
from millrace.plant import TABLES, Plant
from millrace.scratch import materialize
from millrace.sources.console import log_preview
from millrace.sources.parquet import ParquetTable
from millrace.streaming import dashboards, ingest, jobs, replay, windows
from millrace.streaming.arrival_minutes import get_totals_table
from millrace.streaming.batch_log import BatchLog
from millrace.streaming.consumer import Consumer, await_queries
from millrace.streaming.heat_alerts import start_heat_alerts
from millrace.streaming.limit_alerts import start_limit_alerts
from millrace.streaming.live_sql import start_live_sql
from millrace.streaming.scoring import start_baseline_scoring
from millrace.streaming.silence_alerts import start_silence_alerts
from millrace.streaming.trace import start_watermark_trace
from millrace.topic import codec, quarantine

Queries = list[StreamingQuery]

# Tables that grow with every reading or window. Alerts, quarantines and the lake never expire.
EXPIRING_TABLES = (
    "raw",
    "aggregates",
    "event_minutes",
    "wall_clock_minutes",
    "located_readings",
    "high_readings",
    "traced_readings",
)


def sliding_windows(
    plant: Plant,
    consumer: Consumer,
    *,
    strict: bool = False,
    zero_seeded: bool = False,
    skip_future: bool = False,
) -> Queries:
    """Store raw readings and 60-second window aggregates that slide every 10 seconds."""
    tables = map(plant.target, ("raw", "aggregates", "quarantine"))
    options = {"strict": strict, "zero_seeded": zero_seeded, "skip_future": skip_future}
    return [jobs.start_sliding_job(consumer, *tables, **options)]


def arrival_windows(
    plant: Plant, consumer: Consumer, *, strict: bool = False
) -> Queries:
    """Upsert aggregates per minute of arrival time."""
    aggregates = plant.target("aggregates")
    rejects = plant.target("arrival_quarantine")
    return [jobs.start_tumbling_job(consumer, aggregates, rejects, strict=strict)]


def event_minutes(plant: Plant, consumer: Consumer, *, strict: bool = False) -> Queries:
    """Store aggregates per minute of event time."""
    aggregates = plant.target("event_minutes")
    rejects = plant.target("event_quarantine")
    return [jobs.start_event_minutes_job(consumer, aggregates, rejects, strict=strict)]


def wall_clock_minutes(
    plant: Plant, consumer: Consumer, *, strict: bool = False
) -> Queries:
    """Store aggregates per minute of wall-clock time as each window closes."""
    if consumer.interval is None:
        raise ConfigError("this job waits for the clock, so it cannot run with --once")
    aggregates = plant.target("wall_clock_minutes")
    rejects = plant.target("wall_clock_quarantine")
    intake = ingest.quarantine_intake(rejects, needs_value=False, strict=strict)
    return [windows.start_wall_clock_windows(consumer, aggregates, intake=intake)]


def raw_ingest(plant: Plant, consumer: Consumer, *, strict: bool = False) -> Queries:
    """Store raw readings only."""
    raw = plant.target("raw")
    rejects = plant.target("quarantine")
    return [ingest.start_raw_ingest(consumer, raw, rejects, strict=strict)]


def live_dashboards(plant: Plant, consumer: Consumer) -> Queries:
    """Continuously update the latest readings, operating sessions and per-location aggregates."""
    machines = plant.listed("machines")
    enriched = plant.folder("located_readings")
    aggregates = plant.target("location_minutes")
    return [
        dashboards.start_latest_readings(consumer, plant.target("latest_readings")),
        dashboards.start_sessions(consumer, plant.target("sessions")),
        dashboards.start_location_minutes(consumer, machines, enriched, aggregates),
    ]


def live_alerts(plant: Plant, consumer: Consumer) -> Queries:
    """Alert on limit violations, inactivity, heat after vibration and baseline deviations."""
    specs, table = plant.listed("specs"), plant.target
    return [
        start_limit_alerts(
            consumer, specs, table("limit_states"), table("limit_alerts")
        ),
        start_silence_alerts(consumer, table("last_heard"), plant.folder("silences")),
        start_heat_alerts(
            consumer, specs, plant.folder("high_readings"), table("heat_alerts")
        ),
        start_baseline_scoring(consumer, table("baselines"), table("flagged_readings")),
    ]


def live_sql(
    plant: Plant,
    consumer: Consumer,
    *,
    statement: str,
    updates: bool = False,
    strict: bool = False,
) -> Queries:
    """Run SQL over the streaming table live_readings and log every output row."""
    rejects = plant.target("live_sql_quarantine")
    mode = "update" if updates else "append"
    intake = ingest.quarantine_intake(rejects, needs_value=False, strict=strict)
    return [
        start_live_sql(
            consumer, statement, BatchLog.of(consumer), mode=mode, intake=intake
        )
    ]


def watermark_trace(plant: Plant, consumer: Consumer) -> Queries:
    """Store and log each reading with the watermark in effect when it was processed."""
    watermark_table = plant.target("reached_watermark")
    trace_table = plant.target("traced_readings")
    return [start_watermark_trace(consumer, watermark_table, trace_table)]


def nightly_flow(plant: Plant) -> None:
    """Check the raw table and the lake, overwrite the lake, and fail unless the copy is exact."""
    log_preview(nightly.export_and_verify(plant.table("raw"), plant.table("lake")))


def export_lake(plant: Plant) -> None:
    """Overwrite the lake with the raw table, without verification."""
    raw = plant.table("raw")
    raw.check_reachable()
    nightly.export(raw.extract(), plant.table("lake"))


def export_changed_dates(plant: Plant) -> None:
    """Sync the lake with the raw table, rewriting only the date partitions that differ."""
    report = nightly.export_changed_dates(plant.table("raw"), plant.table("lake"))
    log_preview(report.filter("action != 'unchanged'"))


def topic_to_lake(
    plant: Plant, *, now: datetime, days: int = retention.RETENTION_DAYS
) -> None:
    """Ingest the topic backlog, apply retention, then export and verify the lake."""
    consumer = plant.consumer("topic-to-lake", keep_running=False)
    raw = plant.target("raw")
    rejects = plant.target("quarantine")
    log_preview(
        nightly.topic_to_lake(consumer, raw, rejects, plant.table("lake"), now, days)
    )


def merge_lake(plant: Plant) -> None:
    """Merge the raw table into the lake, keeping history that the raw table has dropped."""
    lake.merge_into_lake(plant.table("raw").extract(), plant.target("lake"))


def repair_lake(plant: Plant) -> None:
    """Rewrite the lake without duplicate, incomplete or conflicting rows."""
    table = plant.table("lake")
    lake.repair_lake(table.read(), table, plant.folder("lake_quarantine"))


def apply_retention(
    plant: Plant, *, now: datetime, days: int = retention.RETENTION_DAYS
) -> None:
    """Drop expired dates from all reading and window tables except the lake."""
    tables = plant.existing(EXPIRING_TABLES)
    if {"topic", "checkpoints"} <= plant.settings.keys():
        tables.append(
            get_totals_table(plant.consumer("arrival-windows", keep_running=False))
        )
    for table in tables:
        retention.drop_expired_dates(table, now, days)


def archive_expired(
    plant: Plant, *, now: datetime, days: int = retention.RETENTION_DAYS
) -> None:
    """Replace expired raw readings with hourly rollups."""
    archive = plant.target("hourly_archive")
    journal = plant.folder("archive_journal")
    retention.archive_and_expire(plant.table("raw"), archive, journal, now, days)


def nightly_upkeep(
    plant: Plant, *, now: datetime, days: int = retention.RETENTION_DAYS
) -> None:
    """Archive and delete expired raw readings, then export the rest and verify the lake."""
    archive = plant.target("hourly_archive")
    journal = plant.folder("archive_journal")
    report = nightly.run_nightly_maintenance(
        plant.table("raw"), archive, journal, plant.table("lake"), now, days
    )
    log_preview(report.filter("action != 'unchanged'"))


def list_purgeable(
    plant: Plant, *, now: datetime, days: int = purge.GRACE_DAYS
) -> None:
    """Print obsolete directories past their grace period, one per line, for removal."""
    for table in plant.existing(TABLES):
        if isinstance(table, ParquetTable):
            for folder in purge.list_purgeable_folders(table, now, days):
                print(folder)


def compress_history(
    plant: Plant, *, now: datetime, days: int = publish.HISTORY_DAYS
) -> None:
    """Store deadband-compressed raw readings for the most recent complete days."""
    end = datetime.combine(now.date(), time.min)
    readings = plant.table("raw").read_between(end - days * DAY, end)
    deadband.write_compressed(
        readings, plant.listed("specs"), plant.folder("compressed_history")
    )


def compact_tables(plant: Plant, *, now: datetime) -> None:
    """Compact small files in the past date partitions of all Parquet tables."""
    for table in plant.existing(TABLES):
        if isinstance(table, ParquetTable) and table.dates():
            report = compaction.compact_with_audit(table, now.date())
            log_preview(report.filter("files_after < files_before"))


def publish_history(
    plant: Plant, *, now: datetime, days: int = publish.HISTORY_DAYS
) -> None:
    """Publish the most recent days of raw readings to the topic."""
    readings = plant.table("raw").read_between(now - days * DAY, now)
    publish.publish_history(readings, plant.topic, now, days)


def backfill_windows(
    plant: Plant, *, now: datetime, days: int = publish.HISTORY_DAYS
) -> None:
    """Backfill the most recent days of sliding-window aggregates from the raw table."""
    # Leave open windows to the streaming job, which would not overwrite an existing row.
    start = now - days * DAY
    end = now - SLIDING_MINUTES.size
    readings = plant.table("raw").read_between(start, now)
    rollups.backfill_sliding(readings, plant.target("aggregates"), start, end)


def repair_late_windows(plant: Plant) -> None:
    """Correct the sliding windows that missed late-arriving readings."""
    topic_readings = codec.valid_readings(plant.topic.read())
    window_repair.repair_late_windows(
        topic_readings, plant.target("raw"), plant.target("aggregates")
    )


def redrive_quarantine(plant: Plant) -> None:
    """Move quarantined messages that can be repaired into the raw table."""
    quarantine.redrive(plant.folder("quarantine"), plant.target("raw"))


def learn_baselines(plant: Plant, *, now: datetime) -> None:
    """Upsert the per-sensor baselines that live-alerts scores new readings against."""
    plant.target("baselines").upsert(history_baselines(plant.table("raw").read(), now))


def train_risk_model(plant: Plant, *, now: datetime, model: str) -> None:
    """Train the breakdown risk model on hourly features from raw readings and fault reports."""
    features = materialize(
        build_hourly_features(plant.table("raw").read(), plant.listed("faults"))
    )
    breakdowns.train_risk_model(breakdowns.label_risk_examples(features), now, model)


def score_risk(plant: Plant, *, now: datetime, model: str) -> None:
    """Upsert each machine's risk of breaking down within six hours of its last full hour."""
    readings = plant.table("raw").read_between(now - FEATURE_LOOKBACK, now)
    features = breakdowns.get_latest_machine_hours(
        build_hourly_features(readings, plant.listed("faults")), now
    )
    plant.target("risks").upsert(
        breakdowns.score_risk(breakdowns.label_risk_examples(features), model)
    )


def replay_files(
    plant: Plant, *, recording: str, output: str, files: int = 1000
) -> None:
    """Decode a recording's JSON-lines files, skipping those already replayed."""
    checkpoint = f"{output}/_checkpoint"
    await_queries(
        replay.start_replay(plant.spark, recording, output, checkpoint, files)
    )


def take_snapshot(plant: Plant, *, output: str) -> None:
    """Copy the topic and all tables to a new directory that the built-in queries can read."""
    for name, source in plant.snapshot().items():
        source.read().write.parquet(f"{output}/{name}.parquet")


def sql(plant: Plant, *, statement: str) -> None:
    """Run SQL over the views machine_sensors and sensor_aggregates, and show the result."""
    plant.table("raw").read().createOrReplaceTempView("machine_sensors")
    plant.table("aggregates").read().createOrReplaceTempView("sensor_aggregates")
    plant.spark.sql(statement).show(truncate=False)


STREAM_JOBS = (
    sliding_windows,
    arrival_windows,
    event_minutes,
    wall_clock_minutes,
    raw_ingest,
    live_dashboards,
    live_alerts,
    live_sql,
    watermark_trace,
)
BATCH_JOBS = (
    nightly_flow,
    export_lake,
    export_changed_dates,
    topic_to_lake,
    merge_lake,
    repair_lake,
    apply_retention,
    archive_expired,
    nightly_upkeep,
    list_purgeable,
    compress_history,
    compact_tables,
    publish_history,
    backfill_windows,
    repair_late_windows,
    redrive_quarantine,
    learn_baselines,
    train_risk_model,
    score_risk,
    replay_files,
    take_snapshot,
    sql,
)
