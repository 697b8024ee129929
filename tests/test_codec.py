"""Decoding, quarantining, repairing and publishing messages. All are made up for the tests."""

import json
import math
from datetime import datetime
from itertools import groupby

import pytest

from millrace.operators.json_objects import explode_json_fields
from millrace.plans.queries import history_publish_job
from millrace.schemas import MESSAGES, QUARANTINE, READINGS
from millrace.sources.topics import FolderTopic
from millrace.topic import codec, queries
from millrace.topic.quarantine import BadMessageError, redrive, set_aside
from tests import awkward
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    reading,
    collect_rows,
    read_table_rows,
)


def make_messages_df(spark, payloads):
    rows = [
        (0, offset, at(0), None, payload) for offset, payload in enumerate(payloads)
    ]
    return make_df(spark, MESSAGES, rows)


def get_rejection_reasons(spark, payloads, **options):
    decoded_df = codec.decode(make_messages_df(spark, payloads), **options)
    return dict(collect_rows(decoded_df.select("msg_value", "reason")))


def test_accepts_valid_format_variations(spark):
    payloads = awkward.make_edited_messages(awkward.VALID_EDITS)
    assert get_rejection_reasons(spark, payloads) == dict.fromkeys(payloads)


def test_missing_value_has_distinct_rejection_reason(spark):
    payloads = awkward.make_edited_messages(awkward.MISSING_VALUE_EDITS)
    assert get_rejection_reasons(spark, payloads) == dict.fromkeys(
        payloads, codec.MISSING_VALUE_REASON
    )


@pytest.mark.parametrize("repair", [False, True])
def test_invalid_messages_have_rejection_reason(spark, repair):
    reasons = get_rejection_reasons(
        spark,
        awkward.make_edited_messages(awkward.INVALID_EDITS)
        + awkward.MALFORMED_PAYLOADS,
        repair=repair,
    )
    assert [
        payload
        for payload, reason in reasons.items()
        if reason in (None, codec.MISSING_VALUE_REASON)
    ] == []


@pytest.mark.parametrize(
    "forgery",
    [
        '%s,null],"x":[1',
        '%s,null],"closed":true} any junk',
        '],"items":[%s',
        '%s,{"time":"items","seal":"items"}]} any junk',
        '%s,{"x":[1',
    ],
)
def test_rejects_json_injection_into_parser_wrapper(spark, forgery):
    payload = forgery % awkward.VALID_MESSAGE
    assert get_rejection_reasons(spark, [payload]) == {
        payload: "not exactly one standard JSON object"
    }
    messages_df = make_messages_df(spark, [payload])
    assert explode_json_fields(messages_df, messages_df["msg_value"]).isEmpty()


def test_nonstandard_formats_are_accepted_only_in_repair_mode(spark):
    payloads = awkward.make_edited_messages(awkward.REPAIRABLE_EDITS)
    assert all(get_rejection_reasons(spark, payloads).values())
    assert get_rejection_reasons(spark, payloads, repair=True) == dict.fromkeys(
        payloads
    )


def test_every_message_is_decoded_or_quarantined_unchanged(spark, awkward_dir):
    decoded_offsets = {
        row[:2] for row in collect_rows(queries.decode_readings(spark, awkward_dir))
    }
    quarantined_rows = collect_rows(queries.quarantine_messages(spark, awkward_dir))
    undecoded_rows = [
        row
        for row in read_table_rows(awkward_dir, "machine_readings")
        if row[:2] not in decoded_offsets
    ]
    assert_same_rows([row[:-1] for row in quarantined_rows], undecoded_rows)
    assert all(row[-1] for row in quarantined_rows)


def test_strict_mode_raises_on_first_invalid_message(spark, workspace):
    rejected_df = codec.rejected(
        codec.decode(make_messages_df(spark, [awkward.VALID_MESSAGE, "{", "17"]))
    )
    quarantine = workspace.table("quarantine", QUARANTINE)
    with pytest.raises(BadMessageError, match="partition 0, offset 1: not exactly one"):
        set_aside(rejected_df, quarantine, strict=True)
    assert quarantine.read().isEmpty()


def test_redrive_deduplicates_readings_and_retains_unrepairable_messages(
    spark, workspace
):
    decimal_comma_payload = awkward.VALID_MESSAGE.replace("58.5", '"58,5"')
    messages_df = make_messages_df(
        spark,
        [decimal_comma_payload, decimal_comma_payload.replace("58,5", "60,0"), "{"],
    )
    quarantine = workspace.table(
        "quarantine", QUARANTINE, codec.rejected(codec.decode(messages_df))
    )
    raw = workspace.table("raw", READINGS)

    assert redrive(quarantine, raw).count() == 2
    assert redrive(quarantine, raw).count() == 0
    assert collect_rows(raw.read()) == [
        reading(awkward.TOPIC_START, 12, 58.5, "bearing_temp")
    ]
    assert collect_rows(quarantine.read().select("msg_value")) == [("{",)]


def test_published_history_round_trips(huge_spark, awkward_dir):
    expected = [
        row
        for row in read_table_rows(awkward_dir, "machine_sensors")
        if datetime(2025, 6, 3) <= row[0] < datetime(2025, 6, 10)
        if row[4] is not None and math.isfinite(row[4])
    ]
    published_rows = collect_rows(history_publish_job(huge_spark, awkward_dir))
    assert_same_rows([row[2:] for row in published_rows], expected)
    for (
        key,
        payload,
        event_time,
        device,
        device_type,
        sensor,
        value,
        location,
    ) in published_rows:
        field_values = [
            device,
            device_type,
            sensor,
            value,
            location,
            event_time.isoformat(),
        ]
        assert list(json.loads(payload).items()) == list(
            zip(codec.MESSAGE_FIELDS, field_values)
        )
        assert key == str(device)


def test_published_values_are_rounded_half_to_even(spark):
    readings_df = make_df(
        spark, READINGS, [reading(at(0), value=x) for x in (0.03125, 0.09375, 1.23456)]
    )
    payloads = collect_rows(codec.encode(readings_df).select("msg_value"))
    assert [json.loads(payload)["sensor_val"] for (payload,) in payloads] == [
        0.0312,
        0.0938,
        1.2346,
    ]


def test_device_readings_are_published_to_one_partition_in_time_order(
    huge_spark, tmp_path
):
    topic = FolderTopic(huge_spark, str(tmp_path / "topic"))
    for seconds in (range(299, -1, -1), range(300, 330)):
        topic.publish(
            make_df(huge_spark, READINGS, [reading(at(n), n % 7) for n in seconds])
        )

    columns = ["device_id", "topic_offset", "topic_partition", "event_time"]
    published_rows = sorted(
        collect_rows(codec.valid_readings(topic.read()).select(columns))
    )
    assert (
        len({(partition, offset) for _, offset, partition, _ in published_rows}) == 330
    )
    for _, messages in groupby(published_rows, key=lambda message: message[0]):
        _, _, partitions, event_times = zip(*messages)
        assert len(set(partitions)) == 1
        assert list(event_times) == sorted(event_times)
