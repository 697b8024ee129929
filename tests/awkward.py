"""A small plant whose data is as awkward as the schemas allow. All of it is made up for the tests.

It has a machine that sends a third of everything, ids at the ends of their range, names that
differ only in case or a trailing space, times before 1970 and inside a daylight saving gap, values
that are not finite, and deliberately corrupted messages.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta

from tests.support import make_message_json

HOT_DEVICE_ID = 7
DEVICES = [HOT_DEVICE_ID, 0, -3, 2**63 - 1, -(2**63), 11, 12, 13]
SENSOR_SPEC_ROWS = [
    ("bearing_temp", "degC", 58.0, 4.0),
    ("vibration_rms", "mm/s", 2.5, 0.375),
    ("line_pressure", "kPa", 620.0, 24.0),
    ("chiller_temp", None, -18.0, 1.5),
    ("bearing_temp ", None, 58.0, 0.0),
    ("Bearing_Temp", None, math.nan, 4.0),
    ("", None, 1.0, math.inf),
]
MAIN_SENSORS = ["bearing_temp", "vibration_rms", "line_pressure"]
EXTRA_SENSORS = {
    0: ["bearing_temp ", "Bearing_Temp"],
    -3: ["chiller_temp", ""],
    11: ["\U0001f321", "～"],
}
LOCATIONS = ["Hall A", "Hall A ", 'Bay "7"\\east', "第二工場", "x" * 40_000, "", None]
EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0]
EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(1970, 1, 1),
    datetime(1901, 2, 3, 4, 5, 6, 700),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 11, 23, 59, 59, 999_999),
    datetime(2025, 3, 12),
    datetime(2025, 3, 12, 2),
    datetime(2025, 6, 2, 23, 59, 30),
    datetime(2025, 6, 10, 0, 0, 20),
]
TOPIC_START = datetime(2025, 6, 9, 23, 58)

VALID_MESSAGE = make_message_json(12, "bearing_temp", 58.5, TOPIC_START)
# Each edit is a (substring, replacement) pair applied to `VALID_MESSAGE`.
VALID_EDITS = [
    ('"device_id": 12', '"device_id": "012"'),
    ('"device_id": 12', '"device_id": "x", "device_id": 12'),
    ('"device_id": 12', '"\\u0064evice_id": 12, "Device_id": 5'),
    ("58.5", '"5.85e1"'),
    ("58.5", "585E-1"),
    ('"Lathe"', '"5"'),
    ('"Lathe"', '"true"'),
    ('"Lathe"', '"null"'),
    ('"Hall A"', "null"),
    ('"Hall A"', '"{NaN,]\\n\\"\\\\"'),
    ('"location": "Hall A", ', ""),
    (
        "{",
        '\r\n\t{"deep": {"a": [1, {"time": 2}], "a": 3}, "on": false, "on": [], "": 1e999,',
    ),
    ("}", "}\n "),
]
MISSING_VALUE_EDITS = [("58.5", "null"), ('"sensor_val": 58.5, ', "")]
REPAIRABLE_EDITS = [
    ("58.5", '"58,5"'),
    ("T23", " 23"),
    ("23:58:00", "23:58:00Z"),
    ("23:58:00", "23:58:00.25+05:30"),
    ("T23:58:00", " 23:58:00-00:45"),
    ("23:58:00", "23:58:00-18:00"),
]
INVALID_EDITS = [
    *(("12", bad) for bad in ["12.0", "1e1", '"+12"', '" 12"', '"12\\n"', '"١٢"']),
    *(("12", bad) for bad in [str(2**63), "012", "true"]),
    *(
        ("58.5", bad)
        for bad in ["NaN", '"NaN"', '"Infinity"', "1e999", '"1e999"', '""']
    ),
    *(
        ("58.5", bad)
        for bad in ['".5"', '"5d"', '"1,2,3"', '"1,234.5"', "[58.5]", "true"]
    ),
    *(
        ('"Lathe"', bad)
        for bad in ["5", "true", "null", "{}", '["Lathe"]', "-1.5e3", "1e999"]
    ),
    *(('"Hall A"', bad) for bad in ["5", "{}", '"tab\there"', '"cut\n', '"\\q"']),
    *(("23:58:00", bad) for bad in ["24:00:00", "23:58:60", "23:58"]),
    *(
        ("23:58:00", "23:58:00" + bad)
        for bad in [".", ".1234567", "+18:01", "+01:60", " ", "ZZ"]
    ),
    *(("2025-06-09", bad) for bad in ["2025-02-30", "0000-01-01", "2025-6-9"]),
    *(("}", bad) for bad in ["", ",}", "} x", "}}", "}]}", "},{}", "}{}"]),
    *(("}", bad) for bad in [', "x": NaN}', ', "x": [1,]}']),
    ('"time"', '"Time"'),
    ('"device_id": 12', '"device_id": 12, "device_id": null'),
    ('"device_id"', "'device_id'"),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "17",
    '"text"',
    "{}",
    f"[{VALID_MESSAGE}]",
    json.dumps(VALID_MESSAGE),
]


def make_edited_messages(edits: list[tuple[str, str]]) -> list[str]:
    assert all(substring in VALID_MESSAGE for substring, _ in edits)
    return [
        VALID_MESSAGE.replace(substring, replacement, 1)
        for substring, replacement in edits
    ]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    readings = _generate_readings(rng)
    return {
        "machine_sensors": readings,
        "machine_readings": _generate_messages(rng),
        "lake_readings": _generate_lake_rows(rng, readings),
        "sensor_aggregates": _generate_aggregates(rng),
        "sensor_specs": SENSOR_SPEC_ROWS,
        "machine_faults": _generate_faults(rng),
        "machines": [
            (HOT_DEVICE_ID, "Test Stand", "Hall A", MAIN_SENSORS),
            (0, "Lathe", None, [*MAIN_SENSORS, "bearing_temp", None]),
            (-3, "Lathe", "unknown", None),
            (11, "Lathe", "", []),
            (12, "lathe", "Hall A", ["absent"]),
            (2**63 - 1, "Twin", "Hall A", MAIN_SENSORS),
            (99, "Silent", "Hall A", MAIN_SENSORS[:1]),
        ],
    }


def _generate_sensor_value(
    rng: random.Random, sensor: str, sigma_offset: float
) -> float:
    mean, sd = next(
        ((mean, sd) for name, _, mean, sd in SENSOR_SPEC_ROWS[:4] if name == sensor),
        (5.0, 1.0),
    )
    if rng.random() < 0.03:
        return mean + rng.choice([-3, -2, 2, 3, 9, -9]) * sd
    return round(rng.gauss(mean + sigma_offset * sd, sd), 4)


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = {}
    hours = [datetime(2025, 6, 5) + timedelta(hours=hour) for hour in range(120)]
    for device in DEVICES:
        outage_start = rng.randrange(100)
        times = [
            time
            for index, time in enumerate(hours)
            if not 0 <= index - outage_start < device % 9
        ]
        times += rng.sample(EDGE_CASE_TIMESTAMPS, 3)
        times += [TOPIC_START + timedelta(seconds=2 * n) for n in range(5)]
        if device == HOT_DEVICE_ID:
            times += [
                datetime(2025, 6, 7, 23, 50) + timedelta(seconds=3 * n)
                for n in range(400)
            ]
        sensors = MAIN_SENSORS + EXTRA_SENSORS.get(device, [])
        location = "Hall A"
        last_values = {}
        for index, time in enumerate(sorted(times)):
            location = rng.choice(LOCATIONS) if rng.random() < 0.05 else location
            location = "Hall A" if rng.random() < 0.3 else location
            alarm_offset = 6 * (time.hour == device % 3 or time.hour == 1 + device % 2)
            sigma_offset = 1.5 * (index > 60) + alarm_offset
            for sensor in rng.sample(sensors, len(sensors) - (rng.random() < 0.1)):
                is_stuck = (
                    sensor in last_values
                    and sensor == "line_pressure"
                    and 20 < index % 200 < 130
                )
                if not (is_stuck and device in (HOT_DEVICE_ID, 13)):
                    last_values[sensor] = _generate_sensor_value(
                        rng, sensor, sigma_offset
                    )
                value = (
                    rng.choice(EDGE_CASE_VALUES)
                    if rng.random() < 0.015
                    else last_values[sensor]
                )
                device_type = "Lathe " if rng.random() < 0.02 else "Lathe"
                rows[time, device, sensor] = (
                    time,
                    device,
                    device_type,
                    sensor,
                    value,
                    location,
                )
    return rng.sample(list(rows.values()), len(rows))


def _generate_messages(rng: random.Random) -> list[tuple]:
    messages = []
    for device in DEVICES:
        time = TOPIC_START
        while time < TOPIC_START + timedelta(seconds=100 if device == 13 else 240):
            for sensor in rng.sample(MAIN_SENSORS + EXTRA_SENSORS.get(device, []), 2):
                event_time = (
                    rng.choice(EDGE_CASE_TIMESTAMPS[:-1])
                    if rng.random() < 0.01
                    else time
                )
                for _ in range(1 + (rng.random() < 0.1)):
                    value = _generate_sensor_value(
                        rng, sensor, rng.choice([0, 0, 2.5, 4])
                    )
                    location = rng.choice([*LOCATIONS[:4], None])
                    payload = make_message_json(
                        device, sensor, value, event_time, location
                    )
                    delay = timedelta(seconds=rng.choice([0] * 40 + [1, 5, 20, 70]))
                    messages.append(
                        (time.replace(microsecond=0) + delay, str(device), payload)
                    )
            send_intervals = (
                [0.5, 0.7501]
                if device == HOT_DEVICE_ID
                else [2] * 20 + [10, 30, 30.000001, 45]
            )
            time += timedelta(seconds=rng.choice(send_intervals))
    edge_cases = (
        make_edited_messages(
            VALID_EDITS + MISSING_VALUE_EDITS + REPAIRABLE_EDITS + INVALID_EDITS
        )
        + MALFORMED_PAYLOADS
    )
    messages += [
        (TOPIC_START + timedelta(seconds=rng.randrange(400)), None, payload)
        for payload in edge_cases
    ]
    rng.shuffle(messages)
    return [
        (rng.randrange(3), 2**40 + 2 * index, ingest_ts, key, payload)
        for index, (ingest_ts, key, payload) in enumerate(messages)
    ]


def _generate_lake_rows(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    rows = [row for row in readings if row[0].day == 5 or rng.random() < 0.9]
    corruption_candidates = [row for row in readings if row[0].day != 5]
    for row in rng.sample(corruption_candidates, 150):
        column = rng.randrange(6)
        replacement = [
            datetime(2025, 1, 1),
            555,
            "Mill",
            "other",
            rng.choice(EDGE_CASE_VALUES),
            "",
        ][column]
        rows.append(
            (
                *row[:column],
                rng.choice([None, replacement, row[column]]),
                *row[column + 1 :],
            )
        )
    return rows + [corruption_candidates[0]] * 300 + [(None,) * 6] * 3


def _generate_aggregates(rng: random.Random) -> list[tuple]:
    window_starts = [
        TOPIC_START + timedelta(seconds=30 * n) for n in range(-6, 4)
    ] + EDGE_CASE_TIMESTAMPS[:7]
    values = [1.0] * 12 + [1.0000005, 2.0, None, math.nan, math.inf]
    counts = [5] * 6 + [0, -1]
    return [
        (
            start,
            window_type,
            device,
            "Lathe",
            sensor,
            *rng.choices(values, k=3),
            rng.choice(counts),
        )
        for start in window_starts
        for window_type in ["sliding", "tumbling", "Tumbling", ""]
        for device in DEVICES[:4]
        for sensor in MAIN_SENSORS[:2]
        if rng.random() < 0.8
    ]


def _generate_faults(rng: random.Random) -> list[tuple]:
    times = [
        datetime(2025, 6, 5) + timedelta(minutes=30 * rng.randrange(240))
        for _ in range(40)
    ]
    faults = [
        (rng.choice([*DEVICES, 99]), time) for time in times + EDGE_CASE_TIMESTAMPS
    ]
    faults += [
        (HOT_DEVICE_ID, datetime(2025, 6, 8, 0, 0, 3 * (n % 20))) for n in range(60)
    ]
    return [
        (index, device, time, None, None) for index, (device, time) in enumerate(faults)
    ]
