"""Test query plan properties that affect scalability but are not visible in small test results."""

import re

from millrace.plans import queries as plans
from millrace.plans import rollups
from millrace.reports import queries as reports
from millrace.topic import queries as topic
from tests.support import make_df, get_query_plan


def steps(df) -> list[str]:
    """Return the physical plan's operator names, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_decoding_stays_in_jvm_and_prunes_message_key(spark, awkward_dir):
    decoded_df = topic.decode_readings(spark, awkward_dir)
    assert set(steps(decoded_df)) <= {
        "Scan",
        "ColumnarToRow",
        "Generate",
        "Project",
        "Filter",
    }
    assert "msg_key" not in get_query_plan(decoded_df)


def test_filtering_readings_does_not_reparse_json(spark, awkward_dir):
    decoded_df = topic.decode_readings(spark, awkward_dir).filter(
        "sensor_val > 0 AND device_id = 7"
    )
    assert get_query_plan(decoded_df).count("from_json(StructField(items") == 1


def test_latest_readings_avoid_global_sort(spark, awkward_dir):
    operators = steps(reports.latest_ten_readings(spark, awkward_dir))
    assert "TakeOrderedAndProject" in operators and "Exchange" not in operators


def test_sliding_windows_explode_rows_only_after_last_shuffle(spark, awkward_dir):
    operators = steps(reports.custom_window_aggregate(spark, awkward_dir))
    relevant_operators = [
        op for op in operators if op in ("HashAggregate", "Exchange", "Generate")
    ]
    assert relevant_operators[0] == "HashAggregate"
    assert relevant_operators[-4:] == [
        "Exchange",
        "Generate",
        "HashAggregate",
        "HashAggregate",
    ]


def test_all_grains_are_rolled_up_in_one_shuffle(spark, workspace):
    panes_table = workspace.table(
        "panes", rollups.PANES, make_df(spark, rollups.PANES, [])
    )
    operators = steps(rollups.roll_up(panes_table.read()))
    assert operators.count("Scan") == operators.count("Exchange") == 1


def test_sampling_applies_group_limit_before_shuffle(spark, awkward_dir):
    operators = steps(reports.sample_per_series(spark, awkward_dir))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_time_range_filters_are_pushed_down(spark, awkward_dir):
    for query in (
        reports.missing_hourly_readings,
        plans.lake_time_range_read,
        topic.topic_store_completeness,
    ):
        pushed_filters = re.findall(
            r"PushedFilters: (.*)", get_query_plan(query(spark, awkward_dir))
        )
        assert any(
            "GreaterThanOrEqual(event_time" in filters for filters in pushed_filters
        )


def test_lake_audit_uses_one_shuffle(spark, awkward_dir):
    assert steps(plans.lake_row_differences(spark, awkward_dir)).count("Exchange") == 1


def test_new_lake_rows_are_counted_without_shuffling_readings(spark, awkward_dir):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*)",
        get_query_plan(plans.topic_to_lake_job(spark, awkward_dir)),
    )
    assert len(shuffle_keys) == 3 and not any(
        "event_time" in keys for keys in shuffle_keys
    )


def test_query_preserves_session_config(spark, awkward_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    plans.lake_time_range_read(session, awkward_dir).count()
    assert session.conf.getAll == original_conf
