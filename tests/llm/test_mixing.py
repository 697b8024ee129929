import random
from collections import Counter, defaultdict

import pytest

from millrace.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from millrace.llm.queries import source_mix
from tests.llm.samples import collect_by_id, with_conflicting_columns
from tests.support import make_df

DOCS = "doc_id bigint, text string, source string"
WEIGHTS = "source string, weight double"


def water_fill(sizes, weights, budget, max_epochs):
    targets, uncapped_sources = {}, {source for source in sizes if weights.get(source)}
    while uncapped_sources:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        capped_sources = {
            source
            for source in uncapped_sources
            if scale * weights[source] > max_epochs * sizes[source]
        }
        if not capped_sources:
            return targets | {
                source: scale * weights[source] for source in uncapped_sources
            }
        targets |= {source: max_epochs * sizes[source] for source in capped_sources}
        uncapped_sources -= capped_sources
    return targets


def assert_meets_targets(plan, weights, budget_ratio=1.0, max_epochs=3):
    rows_by_source = defaultdict(list)
    for row in plan.values():
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    targets = water_fill(sizes, weights, budget_ratio * sum(sizes.values()), max_epochs)
    for source, rows in rows_by_source.items():
        target, copies = targets.get(source, 0), [row["copies"] for row in rows]
        assert all(row["source_size"] == sizes[source] for row in rows)
        assert all(row["target"] == pytest.approx(target) for row in rows)
        sampled_size = sum(row["copies"] * row["size"] for row in rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in rows) / 2 + 1e-6
        assert max(copies) <= min(max_epochs, min(copies) + 1)


def test_corpus_mix_meets_source_targets(spark, corpus_dir, corpus_texts):
    plan = collect_by_id(source_mix(spark, corpus_dir))
    sizes = {
        doc_id: len(text.encode().split()) for doc_id, text in corpus_texts.items()
    }
    assert {doc_id: row["size"] for doc_id, row in plan.items()} == sizes
    assert all(row["taken"] == row["copies"] * row["size"] for row in plan.values())
    sources = sorted({row["source"] for row in plan.values()})
    assert_meets_targets(
        plan, {source: rank % 3 + 1 for rank, source in enumerate(sources)}
    )


@pytest.mark.parametrize("share", [1.0, 5.0])
def test_applies_epoch_caps_to_skewed_sources(spark, huge_spark, share):
    """Capping the tiny source redistributes its budget, pushing the small one over its cap too."""
    rng = random.Random(13)
    sources = ["hot"] * 300 + ["small"] * 40 + ["tiny"] * 2 + ["unwanted"] * 5
    rows = [
        (doc_id, "w " * rng.randint(5, 15), source)
        for doc_id, source in enumerate(sources)
    ]
    weights = {"hot": 2.0, "small": 2.0, "tiny": 4.0}
    weight_rows = [
        *weights.items(),
        ("unwanted", float("nan")),
        ("absent", 9.0),
        ("hot", None),
    ]

    def collect_plan(session, num_partitions, seed=0):
        docs_df = make_df(session, DOCS, rows).repartition(num_partitions)
        return collect_by_id(
            plan_mix(docs_df, make_df(session, WEIGHTS, weight_rows), share, seed=seed)
        )

    baseline_plan = collect_plan(spark, 1)
    assert_meets_targets(baseline_plan, weights, share)
    assert baseline_plan[300]["copies"] == baseline_plan[340]["copies"] == 3
    assert collect_plan(huge_spark, 5) == baseline_plan
    assert (collect_plan(spark, 1, seed=1) == baseline_plan) == (share == 5.0)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a\tb\xa0c", "é"),
        (1, "a\tb\xa0c", "é"),
        (2, None, "Z"),
        (3, "", "z"),
        (4, "w " * 200_000, "z"),
        (5, "x y", None),
        (6, "x y", ""),
        (None, "x y", "z"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, DOCS, rows))
    weights_df = assign_cyclic_weights(docs_df, [1, 2, 3])
    assert dict(weights_df.collect()) == {"": 1, "Z": 2, "z": 3, "é": 1, None: 2}
    plan_df = plan_mix(docs_df, weights_df)
    plan_by_id = collect_by_id(plan_df)
    assert [plan_by_id[doc_id]["size"] for doc_id in sorted(plan_by_id)] == [
        2,
        0,
        0,
        200_000,
        2,
        2,
    ]
    assert_meets_targets(plan_by_id, dict(weights_df.collect()))

    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    expected_copies = Counter(
        {doc_id: row["copies"] for doc_id, row in plan_by_id.items()}
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies


def test_empty_table(spark):
    docs_df = make_df(spark, DOCS, [])
    assert (
        apply_mix(
            docs_df, plan_mix(docs_df, assign_cyclic_weights(docs_df, [1]))
        ).collect()
        == []
    )
