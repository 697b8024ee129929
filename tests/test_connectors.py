"""Tests for the options, records and SQL passed to Kafka and Delta, using mocked connectors."""

import json
import re
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from millrace.schemas import READINGS
from millrace.sources.delta import DeltaTable
from millrace.sources.topics import KafkaTopic, normalize_kafka_records
from tests.support import (
    MAX_GROUP_ROWS,
    assert_same_rows,
    at,
    make_df,
    get_query_plan,
    reading,
    collect_rows,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def kafka(spark):
    return KafkaTopic(spark, "broker.example.com:9092")


@pytest.fixture
def write_options(monkeypatch):
    """Capture all options passed to ``DataFrameWriter.options``."""
    captured = {}
    monkeypatch.setattr(
        DataFrameWriter,
        "options",
        lambda self, **options: captured.update(options) or self,
    )
    return captured


@pytest.fixture
def delta(spark, tmp_path, monkeypatch):
    """Return a DeltaTable with reads and writes patched to use Spark's default format."""
    for io_class in (DataFrameReader, DataFrameWriter):
        monkeypatch.setattr(io_class, "format", lambda self, _name: self)
    return DeltaTable(spark, str(tmp_path / "lake"), READINGS)


def test_kafka_records_are_normalized_to_message_schema(spark):
    records_df = spark.sql(
        "SELECT 2 AS partition, 7L AS offset, TIMESTAMP'2025-06-09 00:00:01Z' AS timestamp,"
        " encode('1', 'UTF-8') AS key, encode('{}', 'UTF-8') AS value"
    )
    assert collect_rows(normalize_kafka_records(records_df)) == [
        (2, 7, at(1), "1", "{}")
    ]


def test_kafka_starts_at_latest_offsets_unless_timestamp_is_set(kafka):
    assert kafka.stream_options()["startingOffsets"] == "latest"
    options = replace(kafka, start=datetime(1970, 1, 1, 0, 0, 2)).stream_options()
    assert options["startingTimestamp"] == "2000" and "startingOffsets" not in options


def test_kafka_backlog_sums_offset_lag_across_partitions(kafka):
    progress = {
        "latestOffset": {kafka.name: {"0": 50, "1": 7}},
        "endOffset": {kafka.name: {"0": 20}},
    }
    assert kafka.backlogs("checkpoint", "raw", [progress]) == [37]


def test_kafka_records_are_keyed_by_device_and_ordered_by_time(
    spark, kafka, write_options, monkeypatch
):
    published_rows = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda self: published_rows.extend(collect_rows(self._df)),
    )
    kafka.publish(
        make_df(spark, READINGS, [reading(at(second), 7) for second in (2, 0, 1)])
    )
    expected = [("7", at(second).isoformat()) for second in range(3)]
    assert [
        (key, json.loads(value)["time"]) for key, value in published_rows
    ] == expected
    assert (write_options["topic"], write_options["kafka.acks"]) == (kafka.name, "all")


def test_hot_key_is_published_in_ordered_batches(huge_spark, monkeypatch):
    batches = []
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda self: batches.append(collect_rows(self._df))
    )
    event_times = [at(second) for second in range(100)]
    readings_df = make_df(
        huge_spark,
        READINGS,
        [reading(at(0), 8), *(reading(ts, 7) for ts in event_times)],
    )
    KafkaTopic(huge_spark, "broker.example.com:9092").publish(readings_df)
    hot_key_times = [
        json.loads(value)["time"]
        for batch in batches
        for key, value in batch
        if key == "7"
    ]
    assert hot_key_times == [ts.isoformat() for ts in event_times]
    assert sum(map(len, batches)) == 101 and max(map(len, batches)) <= MAX_GROUP_ROWS


def test_delta_table_is_partitioned_and_overwritten_by_date(
    spark, delta, write_options
):
    rows = [reading(at(0)), reading(at(SECONDS_PER_DAY))]
    delta.overwrite(make_df(spark, READINGS, rows))
    assert delta.root.glob("*=*") == [
        "reading_date=2025-06-09",
        "reading_date=2025-06-10",
    ]
    assert_same_rows(delta.read_between(at(1), at(2 * SECONDS_PER_DAY)), rows[1:])
    assert re.search(
        r"PartitionFilters: .*reading_date",
        get_query_plan(delta.read_between(at(1), at(2))),
    )

    delta.replace_dates([date(2025, 6, 9), None], make_df(spark, READINGS, rows))
    expected_predicate = "reading_date = DATE'2025-06-09' OR reading_date IS NULL"
    assert write_options == {"replaceWhere": expected_predicate}


def test_delta_statements_are_valid_sql_with_partition_filters(
    spark, delta, monkeypatch
):
    parser = spark._jsparkSession.sessionState().sqlParser()
    statements = []

    def capture_and_parse(sql, **views):
        statements.append(sql)
        parser.parsePlan(sql.format(**{name: name for name in views}))

    readings_df = make_df(spark, READINGS, [reading(at(0))])
    monkeypatch.setattr(spark, "sql", capture_and_parse)
    delta.insert_new(readings_df)
    delta.upsert(readings_df)
    delta.delete_before(at(0))
    insert_sql, upsert_sql, delete_sql = statements
    assert (
        "stored.reading_date IN ('2025-06-09')" in insert_sql
        and "UPDATE" not in insert_sql
    )
    assert "UPDATE" in upsert_sql and delete_sql.endswith(
        "event_time < TIMESTAMP_NTZ'2025-06-09 00:00:00'"
    )
