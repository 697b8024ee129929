import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm.queries import repeated_passages
from millrace.llm.substring_dedup import remove_duplicate_substrings
from millrace.llm.suffixes import longest_previous_factors
from tests.llm.samples import (
    collect_by_id,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)


def deduplicate_brute_force(texts, min_length):
    """Return the removed byte ranges and the retained bytes for each text."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], retained_bytes
    return results


def extract_spans_and_bytes(results):
    return {
        doc_id: ([(span["start"], span["end"]) for span in row["spans"]], row["kept"])
        for doc_id, row in results.items()
    }


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=8, max_size=60), st.integers(1, 8)
)
def test_longest_previous_factors(data, depth):
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    expected = [
        max(
            (len(os.path.commonprefix([window, other])) for other in windows[:start]),
            default=0,
        )
        for start, window in enumerate(windows)
    ]
    actual = longest_previous_factors(
        np.array(data, np.uint8), np.arange(len(windows)), depth
    )
    assert actual.tolist() == expected


def test_report_matches_brute_force(spark, corpus_dir, corpus_texts):
    report = collect_by_id(repeated_passages(spark, corpus_dir))
    assert report.keys() == corpus_texts.keys()
    for doc_id, (spans, retained_bytes) in deduplicate_brute_force(
        corpus_texts, 100
    ).items():
        size = len(corpus_texts[doc_id].encode())
        digest = hashlib.sha256(retained_bytes).hexdigest()
        assert list(report[doc_id].values()) == [
            size,
            size - len(retained_bytes),
            len(spans),
            digest,
        ]


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 60_000)
    at_threshold = "".join(rng.choices("xyz", k=100))
    below_threshold = "".join(rng.choices("uvw", k=99))
    texts = {
        5: passage,
        -3: f"{generate_text(rng, 9)} {passage}",
        6: None,
        7: "",
        8: "a" * 70_000,
        9: "ab" * 51,
        10: f"{long_text} {apply_random_edits(rng, long_text, 300)}",
        11: f"1{at_threshold}2{below_threshold}3",
        12: f"4{at_threshold}5{below_threshold}6",
        13: at_threshold[:50],
        14: at_threshold[50:],
    }
    results = collect_by_id(
        remove_duplicate_substrings(make_edge_case_documents(spark, texts))
    )
    assert extract_spans_and_bytes(results) == deduplicate_brute_force(texts, 100)
    assert [results[doc_id]["text"] for doc_id in (5, 6, 8, 9, 12)] == [
        "",
        "",
        "a",
        "ab",
        f"45{below_threshold}6",
    ]


@pytest.mark.parametrize("width", [12, 100])
def test_splitting_oversized_buckets_preserves_matches(spark, width):
    rng = random.Random(width)
    lines = [
        "".join(rng.choices("abé", k=size))
        for size in (width // 2, width * 7 // 10, width)
    ]
    noise = ["".join(rng.choices("ab", k=rng.randrange(width))) for _ in range(600)]
    texts = {
        doc_id: noise.pop() + rng.choice(lines) + noise.pop() for doc_id in range(300)
    }
    results = collect_by_id(
        remove_duplicate_substrings(
            documents(spark, texts.items()), width, bucket_suffixes=20
        )
    )
    assert extract_spans_and_bytes(results) == deduplicate_brute_force(texts, width)


def test_text_is_cut_at_utf8_character_boundaries(spark):
    """The trailing characters share their first UTF-8 byte; the leading ones share their last."""
    results = collect_by_id(
        remove_duplicate_substrings(
            documents(spark, [(1, "é-common-é"), (2, "ĩ-common-è")]), 8
        )
    )
    assert results[2]["kept"] == "ĩ".encode()[:1] + "è".encode()[1:]
    assert results[2]["text"] == "ĩ"


def test_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
