"""Tests for the nightly export, reconciliation and table maintenance jobs."""

import logging
import math
from contextlib import nullcontext
from datetime import date, datetime

import pytest

from millrace.plans import lake as upkeep
from millrace.plans import nightly, purge, reconcile, retention, rollups, window_repair
from millrace.plans.compaction import compact_with_audit
from millrace.schemas import AGGREGATES, LAKE, READINGS
from millrace.sources.snapshot import Workspace
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    inject_failures,
    make_df,
    reading,
    collect_rows,
)

SECONDS_PER_DAY = 86_400
SOURCE_ROWS = [
    reading(at(0)),
    reading(at(1), value=math.nan),
    reading(at(SECONDS_PER_DAY), value=None),
]
PREVIOUS_RUN_ROWS = [
    reading(at(-SECONDS_PER_DAY)),
    reading(at(0), value=9.0),
    SOURCE_ROWS[2],
    (None,) * 6,
]


@pytest.fixture
def raw(spark, workspace):
    return workspace.table("raw", READINGS, make_df(spark, READINGS, SOURCE_ROWS))


@pytest.fixture
def lake(spark, workspace):
    return workspace.table("lake", LAKE, make_df(spark, LAKE, PREVIOUS_RUN_ROWS))


def list_files_for_day(table, day: str) -> set[str]:
    return {path for path in list_data_files(table) if day in path}


def test_full_export_overwrites_lake_and_logs_preview(raw, lake, caplog):
    caplog.set_level(logging.INFO, "millrace")
    nightly.export(raw.read(), lake)
    nightly.export(raw.read(), lake)
    assert_same_rows(lake.read(), SOURCE_ROWS)
    assert lake.dates() == [date(2025, 6, 9), date(2025, 6, 10)]
    assert "2025-06-09 00:00:01 | 1 | Lathe | probe | NaN | Hall A" in caplog.text


def test_checksums_detect_mismatches(spark):
    def make_row(device=1, device_type="a", sensor="b", value=1.0, location="c"):
        return device, device_type, sensor, value, location

    matching_cases = [
        ([make_row(), make_row(2)], [make_row(2), make_row()]),
        (
            [make_row(value=math.nan), make_row(2, value=None)],
            [make_row(value=math.nan), make_row(2, value=None)],
        ),
    ]
    mismatched_cases = [
        ([make_row()], [make_row()] * 3),
        ([make_row(), make_row(2, value=2.0)], [make_row(value=2.0), make_row(2)]),
        ([make_row(value=None)], [make_row(value=math.nan)]),
        ([make_row(value=1.0)], [make_row(value=math.nextafter(1.0, 2.0))]),
        ([make_row(location=None)], [make_row(location="")]),
        (
            [make_row(device_type=None, sensor="a")],
            [make_row(device_type="a", sensor=None)],
        ),
        (
            [make_row(device_type="ab", sensor="c")],
            [make_row(device_type="a", sensor="bc")],
        ),
    ]
    cases = list(enumerate(matching_cases + mismatched_cases))
    source_df, target_df = (
        make_df(
            spark,
            LAKE,
            [
                (at(day * SECONDS_PER_DAY), *row)
                for day, sides in cases
                for row in sides[side]
            ],
        )
        for side in (0, 1)
    )
    result_df = (
        reconcile.compare_checksums(source_df, target_df)
        .orderBy("reading_date")
        .select("agree")
    )
    assert collect_rows(result_df) == [(True,)] * len(matching_cases) + [
        (False,)
    ] * len(mismatched_cases)


def test_incremental_export_skips_unchanged_partitions(raw, lake):
    unchanged_files = list_files_for_day(lake, "2025-06-10")
    nightly.export_changed_dates(raw, lake)
    assert_same_rows(lake.read(), SOURCE_ROWS)
    assert list_files_for_day(lake, "2025-06-10") == unchanged_files

    files_before_rerun = list_data_files(lake)
    assert (
        collect_rows(nightly.export_changed_dates(raw, lake).select("action"))
        == [("unchanged",)] * 2
    )
    assert list_data_files(lake) == files_before_rerun


def test_merge_preserves_history_and_rewrites_only_changed_partitions(raw, lake):
    unchanged_files = list_data_files(lake) - list_files_for_day(lake, "2025-06-09")
    expected_actions = ["updated", "inserted", "unchanged", "kept", "kept"]
    expected_rows = [*SOURCE_ROWS, PREVIOUS_RUN_ROWS[0], PREVIOUS_RUN_ROWS[3]]
    merged_df = upkeep.merge_into_lake(raw.read(), lake)
    assert_same_rows(
        merged_df,
        [(*row, action) for row, action in zip(expected_rows, expected_actions)],
    )
    assert unchanged_files < list_data_files(lake)

    files_before_rerun = list_data_files(lake)
    upkeep.merge_into_lake(raw.read(), lake)
    assert list_data_files(lake) == files_before_rerun


def test_in_place_repair_deduplicates_and_quarantines_invalid_rows(
    spark, workspace, lake
):
    lake.append(make_df(spark, LAKE, [PREVIOUS_RUN_ROWS[0], SOURCE_ROWS[0]]))
    quarantine = workspace.table("quarantine", upkeep.LAKE_QUARANTINE)
    upkeep.repair_lake(lake.read(), lake, quarantine)
    assert_same_rows(lake.read(), [PREVIOUS_RUN_ROWS[0], PREVIOUS_RUN_ROWS[2]])
    rejected_rows = [SOURCE_ROWS[0], PREVIOUS_RUN_ROWS[1], PREVIOUS_RUN_ROWS[3]]
    assert_same_rows(
        quarantine.read().drop("reason"), [(*row, 1) for row in rejected_rows]
    )


def test_retention_drops_only_expired_partitions(raw):
    retained_files = list_files_for_day(raw, "2025-06-10")
    for _ in range(2):
        retention.drop_expired_dates(raw, datetime(2025, 6, 12, 23), days=2)
        assert list_data_files(raw) == retained_files


def test_archive_retry_is_idempotent_after_failed_delete(workspace, raw):
    archive = workspace.table("archive", retention.HOURLY_ARCHIVE)
    now = at(SECONDS_PER_DAY + 3600)
    journal = workspace.table("journal", retention.ARCHIVE_JOURNAL)
    raw.delete_before = inject_failures(raw.delete_before, 1)
    with pytest.raises(OSError):
        retention.archive_and_expire(raw, archive, journal, now, days=1)
    assert_same_rows(raw.read(), SOURCE_ROWS)

    for _ in range(2):
        retention.archive_and_expire(raw, archive, journal, now, days=1)
        assert_same_rows(
            archive.read(), [(at(0), 1, "Lathe", "probe", 2, 1, 1.0, 1.0, 1.0)]
        )
        assert_same_rows(raw.read(), SOURCE_ROWS[2:])


@pytest.mark.parametrize(
    "stop",
    [
        None,
        ("archive", "upsert", 1),
        ("raw", "delete_before", 1),
        ("journal", "overwrite", 2),
    ],
    ids=["never", "before_archiving", "before_deleting", "after_deleting"],
)
def test_late_readings_merge_into_archived_hour_exactly_once(spark, workspace, stop):
    schemas = {
        "raw": READINGS,
        "archive": retention.HOURLY_ARCHIVE,
        "journal": retention.ARCHIVE_JOURNAL,
    }

    def ingest_and_archive(second, value, failure_point=None):
        tables = {
            name: workspace.table(name, schema) for name, schema in schemas.items()
        }
        tables["raw"].insert_new(
            make_df(spark, READINGS, [reading(at(second), value=value)])
        )
        if failure_point:
            name, method, call_number = failure_point
            setattr(
                tables[name],
                method,
                inject_failures(getattr(tables[name], method), call_number),
            )
        with pytest.raises(OSError) if failure_point else nullcontext():
            retention.archive_and_expire(
                *tables.values(), at(2 * SECONDS_PER_DAY), days=1
            )
        return tables

    ingest_and_archive(0, 1.0)
    ingest_and_archive(1, 2.0, stop)
    tables = ingest_and_archive(2, 6.0)
    assert_same_rows(
        tables["archive"].read(), [(at(0), 1, "Lathe", "probe", 3, 3, 3.0, 1.0, 6.0)]
    )
    assert tables["raw"].read().isEmpty() and tables["journal"].read().isEmpty()


@pytest.mark.parametrize(
    ("still_raw", "repaired"),
    [(30, (11.0, 10.0, 41.0, 31)), (5, (10.0, 10.0, 10.0, 30))],
)
def test_repair_from_truncated_topic_never_reduces_window_reading_count(
    spark, workspace, still_raw, repaired
):
    window_key = (at(0), "sliding", 1, "Lathe", "probe")
    raw_rows = [reading(at(2 * i), value=10.0) for i in range(still_raw)]
    raw = workspace.table("raw", READINGS, make_df(spark, READINGS, raw_rows))
    workspace.table(
        "windows",
        AGGREGATES,
        make_df(spark, AGGREGATES, [(*window_key, 10.0, 10.0, 10.0, 30)]),
    )
    topic_rows = [
        (at(900), 0, 0, *reading(at(900))),
        (at(901), 0, 1, *reading(at(1), value=41.0)),
    ]
    metadata_ddl = "ingest_ts timestamp_ntz, topic_partition int, topic_offset bigint"

    aggregates = workspace.table("windows", AGGREGATES)
    topic_df = make_df(spark, f"{metadata_ddl}, {READINGS.ddl}", topic_rows)
    window_repair.repair_late_windows(topic_df, raw, aggregates)
    assert_same_rows(aggregates.read_between(at(0), at(10)), [(*window_key, *repaired)])


def test_audit_repairs_only_windows_with_source_readings(spark, workspace):
    def make_minute_row(minute, value, count=1):
        return (
            at(60 * minute),
            "tumbling",
            1,
            "Lathe",
            "probe",
            value,
            value,
            value,
            count,
        )

    stored_rows = [
        make_minute_row(0, 1.0000005),
        make_minute_row(1, 1.0, 2),
        make_minute_row(2, 1.1),
        make_minute_row(4, 7.0),
    ]
    aggregates = workspace.table(
        "minutes", AGGREGATES, make_df(spark, AGGREGATES, stored_rows)
    )
    readings_df = make_df(
        spark, READINGS, [reading(at(60 * minute)) for minute in range(4)]
    )
    findings_df = window_repair.audit_and_repair(readings_df, aggregates).orderBy(
        "window_start"
    )
    assert [row.finding for row in findings_df.collect()] == [
        "count_differs",
        "values_differ",
        "missing",
        "unbacked",
    ]
    assert_same_rows(
        aggregates.read(),
        [stored_rows[0], *(make_minute_row(n, 1.0) for n in (1, 2, 3)), stored_rows[3]],
    )
    remaining_findings_df = window_repair.audit_minutes(readings_df, aggregates.read())
    assert collect_rows(remaining_findings_df.select("finding")) == [("unbacked",)]


def test_repair_retry_quarantines_each_row_once(workspace, lake):
    quarantine = workspace.table("quarantine", upkeep.LAKE_QUARANTINE)
    lake.overwrite = inject_failures(lake.overwrite, 1)
    with pytest.raises(OSError):
        upkeep.repair_lake(lake.read(), lake, quarantine)
    upkeep.repair_lake(
        lake.read(), lake, workspace.reopen(quarantine, at(SECONDS_PER_DAY))
    )
    assert (lake.read().count(), quarantine.read().count()) == (3, 1)


def test_purge_deletes_only_retired_data_past_grace_period(spark, workspace, raw):
    workspace.reopen(raw, at(10 * SECONDS_PER_DAY)).delete_before(at(SECONDS_PER_DAY))
    assert purge.list_purgeable_folders(raw, at(17 * SECONDS_PER_DAY - 1)) == []
    assert_same_rows(purge.read_retired_rows(raw).drop("retired_on"), SOURCE_ROWS[:2])
    with pytest.raises(ValueError, match="not inside this run's workspace"):
        purge.purge_with_audit(raw, Workspace(spark), at(17 * SECONDS_PER_DAY))

    purged_row = (date(2025, 6, 9), 2, date(2025, 6, 19), "purged", 0)
    live_row = (date(2025, 6, 10), 1, None, "live", 1)
    assert_same_rows(
        purge.purge_with_audit(raw, workspace, at(17 * SECONDS_PER_DAY)),
        [purged_row, live_row],
    )
    assert_same_rows(
        purge.purge_with_audit(raw, workspace, at(17 * SECONDS_PER_DAY)), [live_row]
    )


def test_backfill_replaces_only_sliding_windows_in_range(spark, workspace, raw):
    def make_window_row(second, window_type, value):
        return at(second), window_type, 1, "Lathe", "probe", value, value, value, 1

    unchanged_rows = [
        make_window_row(0, "tumbling", 7.0),
        make_window_row(-20, "sliding", 7.0),
    ]
    stored_df = make_df(
        spark, AGGREGATES, [*unchanged_rows, make_window_row(0, "sliding", 7.0)]
    )
    aggregates = workspace.table("aggregates", AGGREGATES, stored_df)
    rollups.backfill_sliding(raw.read(), aggregates, at(-10), at(10))
    backfilled_rows = [
        make_window_row(-10, "sliding", 1.0),
        make_window_row(0, "sliding", 1.0),
    ]
    assert_same_rows(aggregates.read(), unchanged_rows + backfilled_rows)


def test_compaction_skips_active_partition(spark, raw):
    raw.append(
        make_df(spark, READINGS, [reading(at(2)), reading(at(SECONDS_PER_DAY + 2))])
    )
    expected = [(date(2025, 6, 9), 2, 3, 1, 3), (date(2025, 6, 10), 2, 2, 2, 2)]
    assert_same_rows(compact_with_audit(raw, today=date(2025, 6, 10)), expected)
