"""Test that skew-safe operators match pure Python results regardless of block boundaries."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lead, lit

from millrace.functions.times import EPOCH, SECOND
from millrace.operators.blocks import (
    BLOCK,
    GROUP_ROWS_SETTING,
    MAX_BOUNDARIES,
    split_groups,
)
from millrace.operators.components import connected_components
from millrace.operators.joins import join_lookup
from millrace.operators.keys import deduplicate_by_key
from millrace.operators.medians import aggregate_with_median
from millrace.operators.overlaps import group_by_shared_items
from millrace.operators.recurrence import with_recurrence
from millrace.operators.runs import collapse_runs
from millrace.operators.sizes import MAX_BROADCAST_ROWS, fits_broadcast
from millrace.operators.trailing import compute_trailing_aggregates
from millrace.operators.windows import (
    LEVELS,
    TUMBLING_MINUTES,
    ZERO_SEEDED_LEVELS,
    Windows,
    aggregate_by_window,
)
from millrace.scratch import materialize
from tests.support import (
    MAX_GROUP_ROWS,
    assert_same_rows,
    at,
    make_df,
    get_query_plan,
    collect_rows,
)

SERIES_SCHEMA = "key int, event_time timestamp_ntz, sensor_val double"
HOT_KEY = 0


def generate_skewed_series() -> dict[int, list[float]]:
    """Generate one long, one medium and several short series with frequently repeated values."""
    rng = random.Random(0)
    lengths = {HOT_KEY: 600, 1: 90, 2: 7, 3: 2, 4: 1}
    steps = [0.0] * 12 + [1.0, -1.0]
    return {
        key: list(accumulate(rng.choices(steps, k=size)))
        for key, size in lengths.items()
    }


SERIES = generate_skewed_series()
ROWS = [
    (key, at(n), value)
    for key, values in SERIES.items()
    for n, value in enumerate(values)
]


@pytest.fixture(scope="module")
def rows(huge_spark):
    return make_df(huge_spark, SERIES_SCHEMA, random.Random(0).sample(ROWS, len(ROWS)))


@pytest.fixture(scope="module")
def blocks(rows):
    return split_groups(rows, ["key"], ["event_time"])


def test_splits_only_large_groups_and_limits_block_size(blocks):
    block_sizes = Counter(collect_rows(blocks.rows.select("key", BLOCK)))
    assert block_sizes.total() == len(ROWS)
    assert max(block_sizes.values()) <= MAX_GROUP_ROWS
    assert {block for key, block in block_sizes if len(SERIES[key]) < 10} == {0}


def test_running_aggregates_carry_across_blocks(blocks):
    aggregates = {
        "total": ("sum", col("sensor_val")),
        "low": ("min", col("sensor_val")),
    }
    expected = [
        (
            key,
            at(n),
            value,
            sum(values[:n]) if n else None,
            min(values[:n], default=None),
        )
        for key, values in SERIES.items()
        for n, value in enumerate(values)
    ]
    assert_same_rows(blocks.running(aggregates, include_current=False), expected)


def test_running_aggregates_scale_to_max_boundaries(spark):
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, "1")
    max_split_blocks = split_groups(
        session.range(2 * MAX_BOUNDARIES), keys=[], order=["id"]
    )
    assert MAX_BOUNDARIES - 1 <= max_split_blocks.most_cuts <= MAX_BOUNDARIES
    numbered_df = max_split_blocks.running({"position": ("sum", lit(1))})
    assert numbered_df.filter("position = id + 1").count() == 2 * MAX_BOUNDARIES


@pytest.mark.parametrize("reach", [1, -3, -3 * MAX_GROUP_ROWS])
def test_lead_and_lag_span_multiple_blocks(blocks, reach):
    neighbour = lead("sensor_val", reach).over(blocks.window)
    expected = [
        (key, at(n), value, values[n + reach] if 0 <= n + reach < len(values) else None)
        for key, values in SERIES.items()
        for n, value in enumerate(values)
    ]
    assert_same_rows(blocks.with_neighbours({"neighbour": neighbour}, reach), expected)


@pytest.mark.parametrize("min_rows", [1, 9])
def test_runs_are_merged_across_blocks(blocks, min_rows):
    runs = [list(run) for _, run in groupby(ROWS, key=lambda row: (row[0], row[2]))]
    expected = [
        (run[0][0], run[0][2], run[0][1], run[-1][1], len(run))
        for run in runs
        if len(run) >= min_rows
    ]
    assert_same_rows(collapse_runs(blocks, "sensor_val", min_rows=min_rows), expected)


def test_non_decaying_recurrence_matches_sequential_pass(blocks):
    def compute_running_sum(values, state):
        totals = np.cumsum(values) + (state[0] if state else 0)
        return totals, (totals[-1],)

    filtered_blocks = blocks.cut_alike(
        blocks.rows.select("key", "event_time", "sensor_val").filter("key>0")
    )
    expected = [
        (key, at(n), values[n], total)
        for key, values in SERIES.items()
        for n, total in enumerate(accumulate(values))
        if key != HOT_KEY
    ]
    assert filtered_blocks.any_split
    assert_same_rows(
        with_recurrence(filtered_blocks, "sensor_val", compute_running_sum, "total"),
        expected,
    )


def test_medians_of_split_groups_are_exact(huge_spark):
    rng = random.Random(0)
    groups = {
        size: [rng.uniform(-5, 5) for _ in range(size)] for size in (1, 2, 300, 301)
    }
    groups[400] = [1.0] * 200 + [2.0] * 200
    input_rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    input_df = make_df(huge_spark, "key int, value double", [*input_rows, (0, None)])
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    medians_df = aggregate_with_median(input_df, ["key"], "value", "median")
    assert_same_rows(medians_df, [*expected, (0, None)])


@pytest.mark.parametrize("include_end", [False, True])
def test_trailing_aggregates_match_range_join(huge_spark, rows, include_end):
    lookback = timedelta(seconds=100)
    probes = [
        (key, at(second)) for key in (HOT_KEY, 2, 9) for second in range(-25, 800, 25)
    ]

    def get_window_values(key, time):
        window_rows = (
            row for row in ROWS if row[0] == key and time - lookback <= row[1] <= time
        )
        return [
            value
            for _, event_time, value in window_rows
            if include_end or event_time < time
        ]

    actual_df = compute_trailing_aggregates(
        make_df(huge_spark, "key int, event_time timestamp_ntz", probes),
        rows,
        ["key"],
        lookback,
        {"events": ("sum", lit(1)), "high": ("max", col("sensor_val"))},
        include_end=include_end,
    )
    expected = [
        (
            *probe,
            len(get_window_values(*probe)) or None,
            max(get_window_values(*probe), default=None),
        )
        for probe in probes
    ]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_regular_join(huge_spark, rows, how):
    lookup_df = make_df(
        huge_spark, "key int, name string", [(HOT_KEY, "a"), (HOT_KEY, "b"), (2, "c")]
    )
    assert_same_rows(
        join_lookup(rows, lookup_df, ["key"], how), rows.join(lookup_df, "key", how)
    )


def test_lookup_is_broadcast_only_within_threshold(spark, huge_spark):
    def is_salted(session):
        lookup_df = make_df(session, "key int, name string", [(HOT_KEY, "a")])
        return BLOCK in get_query_plan(
            join_lookup(make_df(session, SERIES_SCHEMA, ROWS), lookup_df, ["key"])
        )

    assert is_salted(huge_spark)
    assert not is_salted(spark)


def test_broadcast_row_limit_applies_regardless_of_compression(spark):
    def make_compressible_df(row_count):
        return materialize(
            spark.range(row_count).selectExpr("IF(id < 50000, xxhash64(id), 0) AS key")
        )

    assert fits_broadcast(make_compressible_df(MAX_BROADCAST_ROWS))
    assert not fits_broadcast(make_compressible_df(MAX_BROADCAST_ROWS + 1))


def test_deduplication_keeps_entire_first_row_per_key(spark):
    input_df = make_df(
        spark, SERIES_SCHEMA, [(1, at(2), 5.0), (1, at(1), None), (2, at(3), 7.0)]
    )
    deduplicated_df = deduplicate_by_key(input_df, ["key"], ["event_time"])
    assert_same_rows(deduplicated_df, [(1, at(1), None), (2, at(3), 7.0)])


def compute_expected_components(edges) -> dict[int, int]:
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 130)),
        (300, 301),
    ]
    actual_df = connected_components(
        make_df(spark, "a bigint, b bigint", [*edges, (999, 999)])
    )
    assert_same_rows(actual_df, compute_expected_components(edges).items())


def test_overlap_groups_match_pairwise_comparison(spark):
    rng = random.Random(0)
    items = {member: {0, *rng.sample(range(1, 22), 3)} for member in range(60)}
    items |= {member: {0, 50, 51} for member in range(60, 75)}
    items |= {member: items[member % 4] for member in range(75, 85)}
    edges = [(a, b) for a, b in combinations(items, 2) if len(items[a] & items[b]) >= 3]
    groups = compute_expected_components(edges)
    degrees = Counter(member for edge in edges for member in edge)
    group_sizes = Counter(groups.values())
    assert len(group_sizes) > 2

    input_rows = [(member, item) for member in items for item in items[member]] * 2
    input_df = make_df(spark, "member bigint, item int", input_rows)
    actual_df = group_by_shared_items(
        input_df, "member", ["item"], min_shared=3, tile_size=4
    )
    expected = [
        (member, group, group_sizes[group], degrees[member])
        for member, group in groups.items()
    ]
    assert_same_rows(actual_df, expected)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    seconds=st.lists(st.integers(-3000, 3000), min_size=1, max_size=30),
    slide=st.integers(1, 10),
    overlap=st.integers(0, 25),
)
def test_windows_merged_from_panes_match_direct_aggregates(
    spark, seconds, slide, overlap
):
    size = slide + overlap
    values_by_window = defaultdict(list)
    for second in seconds:
        for start in range(second - second % slide, second - size, -slide):
            values_by_window[EPOCH + start * SECOND].append(float(second))
    expected = [
        (start, 1, statistics.fmean(values), min(values), max(values), len(values))
        for start, values in values_by_window.items()
    ]
    input_df = make_df(
        spark, SERIES_SCHEMA, [(1, EPOCH + n * SECOND, float(n)) for n in seconds]
    )
    windows = Windows(size * SECOND, slide * SECOND)
    assert_same_rows(aggregate_by_window(input_df, windows, keys=["key"]), expected)


def test_zero_seeding_affects_only_min_and_max(spark):
    values = {1: (-3.0, 5.0), 2: (65.0, 70.0), 3: (-5.0, -2.0)}
    input_df = make_df(
        spark,
        SERIES_SCHEMA,
        [(key, at(0), x) for key, pair in values.items() for x in pair],
    )

    def compute_window_stats(aggregate):
        return aggregate_by_window(input_df, TUMBLING_MINUTES, aggregate, ["key"]).drop(
            "window_start"
        )

    expected_unseeded = [
        (1, 1.0, -3.0, 5.0, 2),
        (2, 67.5, 65.0, 70.0, 2),
        (3, -3.5, -5.0, -2.0, 2),
    ]
    expected_seeded = [
        (1, 1.0, -3.0, 5.0, 2),
        (2, 67.5, 0.0, 70.0, 2),
        (3, -3.5, -5.0, 0.0, 2),
    ]
    assert_same_rows(compute_window_stats(LEVELS), expected_unseeded)
    assert_same_rows(compute_window_stats(ZERO_SEEDED_LEVELS), expected_seeded)


def test_rejects_slide_larger_than_window_size():
    with pytest.raises(ValueError, match="slide"):
        Windows(size=SECOND, slide=2 * SECOND)
