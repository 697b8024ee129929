"""Tests that task counts scale with row counts and that jobs avoid unnecessary shuffles."""

import uuid
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from millrace.condition.outliers import find_stuck_runs
from millrace.functions.times import MINUTE
from millrace.operators import joins
from millrace.operators.sizes import TASK_ROWS_SETTING, tasks_sized_for
from millrace.operators.windows import SLIDING_MINUTES, aggregate_by_window
from millrace.plans import rollups
from millrace.plans.lake import (
    LAKE_QUARANTINE,
    REPAIRED_LAKE,
    merge_into_lake,
    repair_lake,
)
from millrace.schemas import LAKE, READINGS
from millrace.sources import parquet
from millrace.sources.snapshot import Workspace
from millrace.streaming import replay
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    make_df,
    get_query_plan,
    reading,
    collect_rows,
)

TASK_ROWS = 100


@pytest.fixture
def small_tasks(spark) -> SparkSession:
    """Return a session with a low rows-per-task target and a default parallelism of 1."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, str(TASK_ROWS))
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session


def get_max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def measure_max_stage_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the maximum task count across its stages."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return max(stage.numTasks for stage in stages if stage)


def make_single_file_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return Workspace(spark).table("rows", LAKE, make_df(spark, LAKE, rows)).read()


def test_sliding_window_task_count_accounts_for_row_expansion(small_tasks):
    readings_df = make_df(
        small_tasks, READINGS, [reading(at(0), device) for device in range(500)]
    )
    windows_df = aggregate_by_window(readings_df, SLIDING_MINUTES)
    assert windows_df.count() == 3000
    assert get_max_partition_rows(windows_df) <= 2 * TASK_ROWS


def test_task_sizing_preserves_user_config_and_reverts_overrides(small_tasks):
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    small_tasks.conf.set(advisory_size_key, "5m")
    original_conf = small_tasks.conf.getAll
    with pytest.raises(OSError), tasks_sized_for(small_tasks.range(1000 * TASK_ROWS)):
        assert small_tasks.conf.get("spark.sql.files.minPartitionNum") == "1000"
        assert small_tasks.conf.get(advisory_size_key) == "5m"
        raise OSError("a failure made up for the test")
    assert small_tasks.conf.getAll == original_conf


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("words", [1, 1000])
def test_sparse_join_is_exact_regardless_of_filter_saturation(
    huge_spark, monkeypatch, how, words
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    facts_df = make_df(
        huge_spark, "key bigint", [(key,) for key in [None, 4, *range(-100, 100)]]
    )
    lookup_rows = [(key, "listed") for key in [None, 4, *range(-20, 140, 4)]]
    lookup_df = make_df(huge_spark, "key int, note string", lookup_rows)
    expected = collect_rows(facts_df.join(lookup_df, "key", how))
    assert_same_rows(joins.join_sparse(facts_df, lookup_df, ["key"], how), expected)


def test_large_merge_excludes_unchanged_rows_from_joins(huge_spark, monkeypatch):
    join_input_counts = []
    original_join_lookup = joins.join_lookup

    def spy_join_lookup(facts_df, *args):
        join_input_counts.append(facts_df.count())
        return original_join_lookup(facts_df, *args)

    monkeypatch.setattr(joins, "join_lookup", spy_join_lookup)
    monkeypatch.setattr("millrace.plans.lake.join_lookup", spy_join_lookup)
    monkeypatch.setattr(parquet, "SMALL_BYTES", 0)
    monkeypatch.setattr(parquet, "TINY_BYTES", 0)
    rows_by_action = {
        "unchanged": [reading(at(second)) for second in range(1000)],
        "inserted": [
            reading(at(5), device=2),
            reading(at(999), device=2),
            reading(at(2000)),
        ],
        "updated": [reading(at(999), device=3)],
        "kept": [reading(at(7), device=4), reading(at(8), device=None), reading(None)],
    }
    existing_rows = [
        *rows_by_action["unchanged"],
        *rows_by_action["kept"],
        reading(at(999), device=3, value=9.0),
    ]
    lake = Workspace(huge_spark).table(
        "lake", LAKE, make_df(huge_spark, LAKE, existing_rows)
    )
    source_df = make_df(
        huge_spark,
        READINGS,
        rows_by_action["unchanged"]
        + rows_by_action["inserted"]
        + rows_by_action["updated"],
    )
    expected = [
        (*row, action) for action, rows in rows_by_action.items() for row in rows
    ]
    assert_same_rows(merge_into_lake(source_df, lake), expected)
    assert max(join_input_counts) < 100


def test_rollup_task_count_scales_with_pane_count(small_tasks):
    readings_df = make_df(
        small_tasks, READINGS, [reading(at(0), device) for device in range(1000)]
    )
    panes = Workspace(small_tasks).table("panes", rollups.PANES)
    rollups.store_panes(readings_df, panes)
    rollup_df = rollups.roll_up(panes.read())
    assert rollup_df.count() == 3000
    assert get_max_partition_rows(rollup_df) <= 2 * TASK_ROWS


def test_rollup_handles_non_nested_grains(spark, workspace):
    readings_df = make_df(
        spark, READINGS, [reading(at(60 * minute)) for minute in range(12)]
    )
    panes = workspace.table("panes", rollups.PANES)
    rollups.store_panes(readings_df, panes)
    rollup_df = rollups.roll_up(panes.read(), {"two": 2 * MINUTE, "three": 3 * MINUTE})
    assert_same_rows(
        rollup_df.select("grain", "reading_count"),
        6 * [("two", 2)] + 4 * [("three", 3)],
    )


def test_count_copies_task_count_scales_with_row_count(small_tasks):
    rows = [reading(at(second)) for second in range(30 * TASK_ROWS)]
    readings_df = make_single_file_df(small_tasks, [rows[0], *rows])
    result_dfs = []
    assert (
        measure_max_stage_tasks(
            small_tasks, lambda: result_dfs.append(replay.count_copies(readings_df))
        )
        >= 30
    )
    assert_same_rows(result_dfs[0], [(*rows[0], 2), *((*row, 1) for row in rows[1:])])


def test_lake_repair_scales_task_count_without_extra_output_files(small_tasks):
    rows = [reading(at(second)) for second in range(30 * TASK_ROWS)]
    source_df = make_single_file_df(small_tasks, rows)
    workspace = Workspace(small_tasks)
    lake = workspace.table("lake", REPAIRED_LAKE)
    quarantine = workspace.table("rejected", LAKE_QUARANTINE)
    assert (
        measure_max_stage_tasks(
            small_tasks, lambda: repair_lake(source_df, lake, quarantine)
        )
        >= 30
    )
    assert_same_rows(lake.read(), [(*row, 1) for row in rows])
    assert len(list_data_files(lake)) == 1


def test_find_stuck_runs_avoids_hash_aggregation(huge_spark):
    values = [*range(1, 51), *50 * [0.0, -0.0], None, *4 * [7], *5 * [8]]
    rows = [reading(at(second), value=value) for second, value in enumerate(values)]
    runs_df = find_stuck_runs(make_df(huge_spark, READINGS, rows))
    assert "HashAggregate" not in get_query_plan(runs_df)
    expected = [
        (1, "probe", at(50), at(149), 0.0, 100),
        (1, "probe", at(155), at(159), 8.0, 5),
    ]
    assert_same_rows(runs_df, expected)
    assert sorted(str(run.stuck_val) for run in runs_df.collect()) == ["0.0", "8.0"]


def test_replace_dates_skips_shuffle_when_clustered_by_date(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(parquet, "SMALL_BYTES", 0)
    monkeypatch.setattr(parquet, "GOOD_FILE_ROWS", 10)
    rows = [reading(at(second)) for second in range(100)]
    raw = workspace.table("raw", READINGS)
    lake = workspace.table("lake", LAKE)
    for batch_rows in (rows[:50], rows[50:]):
        raw.append(make_df(spark, READINGS, batch_rows))
    lake.replace_dates([at(0).date()], raw.read())
    assert_same_rows(lake.read(), rows)
    # A shuffle by date would have merged the two files into one.
    assert len(list_data_files(lake)) == 2
