"""Tests for consistent keyed writes in Parquet and database tables, and Parquet crash recovery."""

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from itertools import count
from threading import Barrier

import pytest
from millrace.schemas import AGGREGATES, LAKE, READINGS
from millrace.sources import parquet, staging
from millrace.sources.files import StoragePath
from millrace.sources.parquet import ParquetTable
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    inject_failures,
    make_df,
    reading,
)

SECONDS_PER_DAY = 86_400
STORED_ROWS = [
    reading(at(day * SECONDS_PER_DAY + second))
    for day in range(3)
    for second in (0, 7200.000001)
]


@pytest.fixture
def folder(spark, tmp_path):
    """Return a populated Parquet table whose directory name contains glob metacharacters."""
    table = ParquetTable(spark, str(tmp_path / "raw [1] *"), READINGS)
    table.overwrite(make_df(spark, READINGS, STORED_ROWS))
    return table


@pytest.fixture(params=["folder", "relation"])
def table(request):
    return request.getfixturevalue(request.param)


def reopen_table(table: ParquetTable) -> ParquetTable:
    return ParquetTable(table.spark, str(table.root), table.layout)


def test_small_insert_skips_existing_keys_in_large_table(spark, folder, monkeypatch):
    monkeypatch.setattr(parquet, "SMALL_BYTES", 0)
    folder.insert_new(
        make_df(spark, READINGS, [reading(at(0), value=9.0), reading(at(5))])
    )
    assert_same_rows(folder.read(), [*STORED_ROWS, reading(at(5))])


def test_range_read_prunes_date_partitions(folder):
    files = folder.read_between(
        at(SECONDS_PER_DAY + 60), at(2 * SECONDS_PER_DAY)
    ).inputFiles()
    assert [path.split("/")[-2] for path in files] == ["reading_date=2025-06-10"]


def test_upsert_rewrites_only_files_with_matching_keys(spark, folder):
    original_files = list_data_files(folder)
    folder.insert_new(make_df(spark, READINGS, [reading(at(5))]))
    files_before_upsert = list_data_files(folder)
    folder.upsert(make_df(spark, READINGS, [reading(at(5), value=2.0)]))
    assert list_data_files(folder) & files_before_upsert == original_files


def test_compaction_merges_small_files_and_preserves_rows(spark, folder):
    other_partition_files = {
        path for path in list_data_files(folder) if "2025-06-09" not in path
    }
    appended_rows = [reading(at(second)) for second in (1, 2)]
    for row in appended_rows:
        folder.append(make_df(spark, READINGS, [row]))
    folder.compact()
    assert len(
        list_data_files(folder)
    ) == 3 and other_partition_files < list_data_files(folder)
    assert_same_rows(folder.read(), STORED_ROWS + appended_rows)


def test_large_write_shuffles_only_when_not_clustered_by_date(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(parquet, "SMALL_BYTES", 0)
    monkeypatch.setattr(parquet, "GOOD_FILE_ROWS", 60)
    rows = [reading(at(step * 600)) for step in range(3 * 144)]

    def write_and_count_files(name, partitioned_df):
        target_table = workspace.table(name, READINGS, partitioned_df)
        assert_same_rows(target_table.read(), rows)
        return len(list_data_files(target_table))

    source_df = make_df(spark, READINGS, rows)
    assert (
        write_and_count_files(
            "as_they_are", source_df.repartitionByRange(5, "event_time")
        )
        == 3 + 4
    )
    assert write_and_count_files("one_per_date", source_df.repartition(5)) == 3


def test_rows_with_null_timestamp_can_be_written_and_replaced(spark, workspace):
    lake = workspace.table(
        "lake", LAKE, make_df(spark, LAKE, [*STORED_ROWS, (None,) * 6])
    )
    assert lake.read().count() == 7
    lake.replace_dates(
        [None, date(2025, 6, 9)],
        make_df(spark, LAKE, [STORED_ROWS[1], reading(at(SECONDS_PER_DAY))]),
    )
    assert_same_rows(lake.read(), STORED_ROWS[1:])


def test_files_from_earlier_runs_are_retired_instead_of_deleted(spark, folder):
    reopen_table(folder).drop_dates([date(2025, 6, 9)])
    assert_same_rows(folder.read(), STORED_ROWS[2:])
    retired_files = folder.root.glob(f"{staging.RETIRED_DIR}/*/out/*/*.parquet")
    assert_same_rows(
        spark.read.parquet((folder.root / retired_files[0]).as_glob()), STORED_ROWS[:2]
    )


def test_replaced_files_from_current_run_are_deleted(spark, folder):
    folder.upsert(make_df(spark, READINGS, STORED_ROWS))
    assert folder.root.glob("_*/*") == []


def test_concurrent_jobs_can_write_different_partitions(spark, workspace):
    def make_window_row(window_type, minute, reading_count):
        return (
            at(60 * minute),
            window_type,
            1,
            "Lathe",
            "probe",
            1.0,
            1.0,
            1.0,
            reading_count,
        )

    def upsert_windows(window_type):
        table = workspace.table("aggregates", AGGREGATES)
        for minute in range(6):
            rows = [
                make_window_row(window_type, minute, 2),
                make_window_row(window_type, minute + 1, 1),
            ]
            table.upsert(make_df(spark, AGGREGATES, rows))
        return [
            make_window_row(window_type, minute, 2 if minute < 6 else 1)
            for minute in range(7)
        ]

    with ThreadPoolExecutor() as pool:
        sliding_rows, tumbling_rows = pool.map(upsert_windows, ["sliding", "tumbling"])
    assert_same_rows(
        workspace.table("aggregates", AGGREGATES).read(), sliding_rows + tumbling_rows
    )


@pytest.mark.parametrize("failing_move", [1, 2, 3, 4, 5])
def test_upsert_is_atomic_on_crash_during_any_rename(
    spark, folder, monkeypatch, failing_move
):
    updated_rows = [reading(at(0), value=2.0), reading(at(SECONDS_PER_DAY), value=2.0)]
    monkeypatch.setattr(staging, "ABANDONED_SECONDS", 0)
    crashing_rename = inject_failures(
        StoragePath.rename, failing_move, error=SystemExit
    )
    monkeypatch.setattr(StoragePath, "rename", crashing_rename)
    with pytest.raises(SystemExit):
        folder.upsert(make_df(spark, READINGS, updated_rows))

    # The first rename publishes the commit marker, so the change survives any later crash.
    merged_rows = [*updated_rows, STORED_ROWS[1], *STORED_ROWS[3:]]
    assert_same_rows(
        reopen_table(folder).read(), STORED_ROWS if failing_move == 1 else merged_rows
    )


@pytest.mark.parametrize("write", ["upsert", "overwrite"])
@pytest.mark.parametrize("failing_move", [1, 2, 3, 4, 5])
def test_failed_rename_restores_original_rows_for_external_readers(
    spark, folder, monkeypatch, write, failing_move
):
    updates_df = make_df(
        spark,
        READINGS,
        [reading(at(0), value=2.0), reading(at(SECONDS_PER_DAY), value=2.0)],
    )
    monkeypatch.setattr(
        StoragePath, "rename", inject_failures(StoragePath.rename, failing_move)
    )
    with pytest.raises(OSError):
        getattr(folder, write)(updates_df)
    assert_same_rows(
        spark.read.parquet(folder.root.as_glob()).drop("reading_date"), STORED_ROWS
    )
    assert folder.root.glob("_*/*") == []


def test_overwrite_renames_date_partitions_in_parallel(spark, folder, monkeypatch):
    original_rename = StoragePath.rename
    barrier = Barrier(2)

    def rename_after_barrier(source, target):
        if source.parent.name == "in":
            barrier.wait(timeout=30)
        original_rename(source, target)

    monkeypatch.setattr(StoragePath, "rename", rename_after_barrier)
    rows = [reading(at(0), value=2.0), reading(at(SECONDS_PER_DAY), value=2.0)]
    folder.overwrite(make_df(spark, READINGS, rows))
    assert_same_rows(folder.read(), rows)


@pytest.mark.parametrize("write", ["insert_new", "upsert"])
def test_concurrent_writers_do_not_create_duplicate_keys(
    spark, folder, monkeypatch, write
):
    barrier = Barrier(2)
    acquire_lock = staging.StagedFolder._take_turn
    call_counter = count()

    def acquire_lock_after_barrier(staged_folder, change):
        if next(call_counter) < 2:
            barrier.wait(timeout=120)
        acquire_lock(staged_folder, change)

    monkeypatch.setattr(staging.StagedFolder, "_take_turn", acquire_lock_after_barrier)
    batch_df = make_df(spark, READINGS, [STORED_ROWS[0], reading(at(5))])
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(lambda _: getattr(reopen_table(folder), write)(batch_df), range(2))
        )
    assert_same_rows(folder.read(), [*STORED_ROWS, reading(at(5))])


def test_replay_scans_history_only_for_replayed_device(spark, workspace, monkeypatch):
    device_ids = range(300)
    hours = [at(3600 * hour) for hour in range(48)]
    historical_rows = [reading(time, device) for time in hours for device in device_ids]
    raw = workspace.table("raw", READINGS, make_df(spark, READINGS, historical_rows))
    original_lookup, lookup_dfs = raw._consult, []
    monkeypatch.setattr(
        raw,
        "_consult",
        lambda *args: lookup_dfs.append(original_lookup(*args)) or lookup_dfs[-1],
    )

    live_rows = [reading(at(2 * SECONDS_PER_DAY - 1), device) for device in device_ids]
    raw.insert_new(
        make_df(spark, READINGS, [*live_rows, *(reading(time, 7) for time in hours)])
    )
    assert raw.read().count() == len(historical_rows) + len(live_rows)
    assert lookup_dfs[0].count() == len(device_ids) + len(hours) - 1
    scan_node = (
        lookup_dfs[0]._jdf.queryExecution().executedPlan().collectLeaves().head()
    )
    assert "EqualTo(device_id,7)" in scan_node.metadata().apply("PushedFilters")
