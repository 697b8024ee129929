"""Tests for streaming jobs across micro-batches. Each `await_queries` run is also a restart."""

import logging
from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from millrace.functions.times import SECOND
from millrace.operators import sizes
from millrace.operators.windows import SLIDING_MINUTES, TUMBLING_MINUTES, Windows
from millrace.schemas import AGGREGATES, QUARANTINE, READINGS
from millrace.sources.topics import FolderTopic
from millrace.streaming import (
    dashboards,
    ingest,
    jobs,
    queries,
    replay,
    silence_alerts,
    windows,
)
from millrace.streaming.batch_log import BatchLog
from millrace.streaming.consumer import Consumer, await_queries
from millrace.streaming.drill import await_injected_failure, fail_after_batches
from millrace.streaming.live_sql import FLEET_LEVELS_SQL, start_live_sql
from millrace.streaming.monitoring import PROGRESS, ProgressLog
from tests.support import (
    Producer,
    assert_same_rows,
    at,
    make_message_json,
    reading,
    collect_rows,
    read_table_rows,
    write_snapshot,
)


@pytest.fixture
def producer(tmp_path):
    return Producer(tmp_path / "topic")


@pytest.fixture
def consumer(spark, producer, workspace):
    return Consumer(FolderTopic(spark, producer.path), workspace.path("checkpoint"))


def make_probe_message(
    second: float, value: float | None = 1.0, device: int = 1
) -> str:
    return make_message_json(device, "probe", value, at(second))


def read_window_stats(table):
    return table.read().select(
        "window_start", "average_val", "min_val", "max_val", "reading_count"
    )


def test_late_reading_is_stored_raw_without_reopening_windows(
    producer, consumer, workspace, caplog
):
    raw = workspace.table("raw", READINGS)
    aggregates = workspace.table("aggregates", AGGREGATES)
    quarantine = workspace.table("quarantine", QUARANTINE)
    first_run_windows = [(at(start), 2.0, 2.0, 2.0, 1) for start in (-50, -40, -30)]

    caplog.set_level(logging.INFO, "millrace")
    producer.send(
        35,
        make_probe_message(1, 2.0),
        make_probe_message(35, 4.0),
        "corrupted for the test",
    )
    await_queries(jobs.start_sliding_job(consumer, raw, aggregates, quarantine))
    assert_same_rows(read_window_stats(aggregates), first_run_windows)
    assert "2025-06-08 23:59:10 | sliding | 1 | Lathe | probe | 2.0" in caplog.text

    producer.send(65, make_probe_message(2, 6.0), make_probe_message(64.999, 8.0))
    await_queries(jobs.start_sliding_job(consumer, raw, aggregates, quarantine))
    second_run_windows = [(at(start), 4.0, 2.0, 6.0, 3) for start in (-20, -10)]
    assert_same_rows(
        read_window_stats(aggregates), first_run_windows + second_run_windows
    )
    assert (raw.read().count(), quarantine.read().count()) == (4, 1)


def test_skip_future_prevents_clock_skew_from_closing_windows(
    producer, consumer, workspace
):
    aggregates = workspace.table("aggregates", AGGREGATES)
    messages_by_arrival = {
        1: [make_probe_message(1, 2.0), make_probe_message(1e8)],
        65: [make_probe_message(2), make_probe_message(65)],
    }
    for arrival, messages in messages_by_arrival.items():
        producer.send(arrival, *messages)
        await_queries(
            windows.start_event_windows(
                consumer, TUMBLING_MINUTES, aggregates, skip_future=True
            )
        )
    assert_same_rows(read_window_stats(aggregates), [(at(0), 1.5, 1.0, 2.0, 2)])


def test_strict_ingestion_fails_before_writing_invalid_batch(
    producer, consumer, workspace
):
    raw = workspace.table("raw", READINGS)
    quarantine = workspace.table("quarantine", QUARANTINE)
    producer.send(0, make_probe_message(0), "corrupted for the test")
    with pytest.raises(StreamingQueryException, match="BadMessageError"):
        await_queries(ingest.start_raw_ingest(consumer, raw, quarantine, strict=True))
    assert raw.read().isEmpty()

    await_queries(ingest.start_raw_ingest(consumer, raw, quarantine))
    assert_same_rows(raw.read(), [reading(at(0))])


def test_arrival_window_accumulates_across_restarts(producer, consumer, workspace):
    aggregates = workspace.table("aggregates", AGGREGATES)
    quarantine = workspace.table("quarantine", QUARANTINE)
    producer.send(10, make_probe_message(-9999, None), "corrupted for the test")
    await_queries(jobs.start_tumbling_job(consumer, aggregates, quarantine))
    assert_same_rows(read_window_stats(aggregates), [(at(0), None, None, None, 1)])

    producer.send(59.999, make_probe_message(0, 2.0), make_probe_message(0, 4.0))
    producer.send(60, make_probe_message(0, 9.0))
    await_queries(jobs.start_tumbling_job(consumer, aggregates, quarantine))
    assert_same_rows(
        read_window_stats(aggregates),
        [(at(0), 3.0, 2.0, 4.0, 3), (at(60), 9.0, 9.0, 9.0, 1)],
    )
    assert collect_rows(quarantine.read().select("msg_value")) == [
        ("corrupted for the test",)
    ]


def test_wall_clock_window_closes_without_new_messages(producer, consumer, workspace):
    aggregates = workspace.table("aggregates", AGGREGATES)
    window_spec = Windows(2 * SECOND, 2 * SECOND)
    producer.send(0, make_probe_message(0, 2.0), make_probe_message(500, 4.0))
    started_at = datetime.now(UTC).replace(tzinfo=None)
    batch_counts = []
    query = windows.start_wall_clock_windows(
        replace(consumer, interval="200 milliseconds"),
        aggregates,
        lambda batch_df: batch_counts.append(batch_df.count()),
        windows=window_spec,
    )
    windows.stop_when_drained(query, window_spec)

    [(window_start, *stats)] = collect_rows(read_window_stats(aggregates))
    assert stats == [3.0, 2.0, 4.0, 2] and batch_counts == [1]
    assert (
        started_at
        < window_start + window_spec.size
        <= datetime.now(UTC).replace(tzinfo=None)
    )


def test_checkpoint_overrides_latest_starting_offset(producer, consumer, workspace):
    stats_table = workspace.table("tally", ingest.CONSUMPTION_STATS)
    latest_offset_consumer = replace(
        consumer, topic=replace(consumer.topic, start="latest")
    )
    producer.send(0, make_probe_message(0))
    await_queries(ingest.start_consumption_stats(latest_offset_consumer, stats_table))
    assert stats_table.read().isEmpty()

    producer.send(1, make_probe_message(1), None)
    await_queries(ingest.start_consumption_stats(latest_offset_consumer, stats_table))
    assert collect_rows(stats_table.read()) == [(0, 2, 1, 2, 1)]


def test_sql_runs_over_the_live_topic(producer, consumer):
    producer.send(
        0,
        make_probe_message(0, 2.0),
        make_probe_message(1, 4.0),
        make_probe_message(1, 7.0, device=2),
    )
    statement = "SELECT device_id, max(sensor_val) AS peak FROM live_readings GROUP BY device_id"
    output_rows = []
    await_queries(
        start_live_sql(
            consumer,
            statement,
            lambda batch_df: output_rows.extend(collect_rows(batch_df)),
            mode="update",
        )
    )
    assert_same_rows(output_rows, [(1, 4.0), (2, 7.0)])


def test_sql_window_is_emitted_once_and_evicted_from_state(producer, consumer):
    log = BatchLog.of(consumer)
    schema = "window_start timestamp_ntz, message_count bigint"
    producer.send(
        0, make_probe_message(1), make_probe_message(2, None), make_probe_message(15)
    )
    await_injected_failure(
        start_live_sql(consumer, FLEET_LEVELS_SQL, log, fail_after_batches(1))
    )
    producer.send(1, make_probe_message(24.9999))
    await_queries(start_live_sql(consumer, FLEET_LEVELS_SQL, log))
    assert collect_rows(log.read(schema)) == [(at(0), 2)]

    producer.send(2, make_probe_message(3), make_probe_message(25))
    await_queries(query := start_live_sql(consumer, FLEET_LEVELS_SQL, log))
    assert_same_rows(log.read(schema), [(at(0), 2), (at(10), 1)])
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


@pytest.mark.parametrize("job", ["sliding", "arrival"])
def test_job_parses_topic_once_and_logs_all_written_aggregates(
    producer, consumer, workspace, job
):
    tables = [
        workspace.table("aggregates", AGGREGATES),
        workspace.table("quarantine", QUARANTINE),
    ]
    device_messages = [make_probe_message(0, 1 / 3, device) for device in range(30)]
    producer.send(0, *device_messages, make_probe_message(99), "corrupted for the test")
    if job == "sliding":
        query = jobs.start_sliding_job(
            consumer, workspace.table("raw", READINGS), *tables
        )
    else:
        query = jobs.start_tumbling_job(consumer, *tables)
    await_queries(query)
    assert sum(progress.numInputRows for progress in query.recentProgress) == 32
    assert tables[0].read().count() >= 30
    assert_same_rows(BatchLog.of(consumer).read(AGGREGATES.ddl), tables[0].read())


def test_repartitioned_topic_is_parsed_once_for_both_branches(
    producer, consumer, workspace, monkeypatch, capsys
):
    monkeypatch.setattr(sizes, "WORTH_A_TASK_BYTES", 1)
    tables = workspace.table("aggregates", AGGREGATES), workspace.table(
        "quarantine", QUARANTINE
    )
    producer.send(0, make_probe_message(0))
    await_queries(jobs.start_event_minutes_job(consumer, *tables))
    # This batch does not advance the watermark, so no empty batch follows and replaces its plan.
    producer.send(1, make_probe_message(0), "corrupted for the test")
    await_queries(query := jobs.start_event_minutes_job(consumer, *tables))
    query.explain()
    assert capsys.readouterr().out.count("from_json(StructField(items") == 1


def test_message_consumed_hours_late_counts_in_its_arrival_window(
    producer, consumer, workspace
):
    tables = workspace.table("aggregates", AGGREGATES), workspace.table(
        "quarantine", QUARANTINE
    )
    for arrival, value in ((10, 2.0), (7200, 9.0), (7201, 9.0), (20, 4.0)):
        producer.send(arrival, make_probe_message(0, value))
        await_queries(jobs.start_tumbling_job(consumer, *tables))
    assert_same_rows(
        read_window_stats(tables[0]),
        [(at(0), 3.0, 2.0, 4.0, 2), (at(7200), 9.0, 9.0, 9.0, 2)],
    )


@pytest.mark.parametrize(
    "start", [jobs.start_event_minutes_job, jobs.start_tumbling_job]
)
def test_minute_job_fails_in_strict_mode_and_resumes_with_quarantine(
    producer, consumer, workspace, start
):
    tables = workspace.table("aggregates", AGGREGATES), workspace.table(
        "quarantine", QUARANTINE
    )
    producer.send(0, make_probe_message(0), "corrupted for the test")
    producer.send(70, make_probe_message(70))
    with pytest.raises(StreamingQueryException, match="partition 0, offset 1"):
        await_queries(start(consumer, *tables, strict=True))
    assert all(table.read().isEmpty() for table in tables)

    await_queries(start(consumer, *tables))
    assert (at(0), 1.0, 1.0, 1.0, 1) in collect_rows(read_window_stats(tables[0]))
    assert collect_rows(tables[1].read().select("msg_value")) == [
        ("corrupted for the test",)
    ]


def test_wall_clock_query_counts_all_valid_messages(spark, tmp_path):
    payloads = [
        make_probe_message(0, 2.0),
        make_probe_message(900, 4.0),
        make_probe_message(5, None),
        "corrupted for the test",
    ]
    messages = [
        (0, offset, at(0), None, payload) for offset, payload in enumerate(payloads)
    ]
    snapshot_dir = write_snapshot(tmp_path, machine_readings=messages)
    aggregates_df = queries.wall_clock_tumbling(
        spark, snapshot_dir, periods=Windows(2 * SECOND, 2 * SECOND)
    )
    assert collect_rows(aggregates_df.drop("window_start")) == [
        ("tumbling", 1, "Lathe", "probe", 3.0, 2.0, 4.0, 3)
    ]


def test_session_spans_batches_and_is_written_after_closing(
    producer, consumer, workspace
):
    sessions = workspace.table("sessions", dashboards.SESSIONS)
    producer.send(0, make_probe_message(0), make_probe_message(30))
    await_queries(dashboards.start_sessions(consumer, sessions))
    assert sessions.read().isEmpty()

    producer.send(95, make_probe_message(60), make_probe_message(95))
    await_queries(dashboards.start_sessions(consumer, sessions))
    assert collect_rows(sessions.read()) == [(1, at(0), at(60), 3, 1)]


@pytest.mark.parametrize(
    ("back", "left"),
    [(50, [(1, at(0), at(50))]), (20, [])],
    ids=["silent", "partition_read_late"],
)
def test_silence_alert_opens_immediately_then_is_closed_or_retracted(
    producer, consumer, workspace, back, left
):
    last_seen = workspace.table("heard", silence_alerts.LAST_SEEN)
    silences = workspace.table("silences", silence_alerts.SILENCES)

    def send_and_collect_alerts(second, *devices):
        producer.send(
            second, *(make_probe_message(second, device=device) for device in devices)
        )
        await_queries(
            silence_alerts.start_silence_alerts(consumer, last_seen, silences)
        )
        return collect_rows(silences.read())

    assert send_and_collect_alerts(0, 1, 2) == send_and_collect_alerts(30, 2) == []
    assert send_and_collect_alerts(31, 2) == [(1, at(0), None)]
    assert send_and_collect_alerts(back, 1) == left


def test_replay_processes_each_file_once(spark, tmp_path, workspace):
    output_path = workspace.path("replayed")
    for second in range(2):
        (tmp_path / f"{second}.jsonl").write_text(
            f"{make_probe_message(second)}\ncorrupted for the test\n"
        )
        await_queries(
            replay.start_replay(
                spark, str(tmp_path), output_path, workspace.path("progress"), 1
            )
        )
    assert_same_rows(
        replay.read_replayed_readings(spark, output_path),
        [reading(at(0)), reading(at(1))],
    )
    source_files_df = replay.read_quarantined_lines(spark, output_path).select(
        "source_file"
    )
    assert_same_rows(source_files_df, [("0.jsonl",), ("1.jsonl",)])


def test_write_message_lines_respects_min_files_for_small_input(spark, tmp_path):
    messages_df = (
        spark.range(9).coalesce(1).selectExpr("CAST(id AS STRING) AS msg_value")
    )
    replay.write_message_lines(messages_df, str(tmp_path / "recording"), min_files=3)
    assert len(list(tmp_path.glob("recording/part-*"))) == 3


def test_progress_log_records_watermarks_and_late_drops(producer, consumer, workspace):
    aggregates = workspace.table("aggregates", AGGREGATES)
    log = workspace.table("log", PROGRESS)
    for messages in (
        [make_probe_message(1), make_probe_message(100)],
        [make_probe_message(2)],
    ):
        producer.send(100, *messages)
        query = windows.start_event_windows(consumer, SLIDING_MINUTES, aggregates)
        await_queries(query, watch=ProgressLog(consumer, log).record)
    progress_df = log.read().select(
        "batch_id", "input_rows", "watermark", "late_windows_dropped"
    )
    assert_same_rows(
        progress_df, [(0, 2, None, 0), (1, 0, at(95), 0), (2, 1, at(95), 6)]
    )


def test_backlog_is_correct_when_earlier_batches_were_not_logged(
    producer, consumer, workspace
):
    stats_table = workspace.table("tally", ingest.CONSUMPTION_STATS)
    log = workspace.table("log", PROGRESS)
    producer.send(0, make_probe_message(0), make_probe_message(1))
    await_queries(ingest.start_consumption_stats(consumer, stats_table))
    producer.send(2, make_probe_message(2))
    query = ingest.start_consumption_stats(consumer, stats_table)
    await_queries(query)
    producer.send(
        3, make_probe_message(3), make_probe_message(4), make_probe_message(5)
    )
    ProgressLog(consumer, log).record([query])
    assert collect_rows(
        log.read().select("batch_id", "input_rows", "backlog_rows")
    ) == [(1, 1, 3)]


def test_logged_backlog_decreases_by_batch_size(spark, awkward_dir):
    progress_df = queries.stream_progress_log(spark, awkward_dir, batches=3).orderBy(
        "batch_id"
    )
    remaining_rows = len(read_table_rows(awkward_dir, "machine_readings"))
    batch_count = 0
    for input_rows, backlog_rows in collect_rows(
        progress_df.select("input_rows", "backlog_rows")
    ):
        remaining_rows = remaining_rows - input_rows
        batch_count = batch_count + bool(input_rows)
        assert backlog_rows == remaining_rows
    assert (remaining_rows, batch_count) == (0, 3)
