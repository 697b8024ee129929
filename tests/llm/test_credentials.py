"""Every key, password and host here is made up for the tests."""

import hashlib
import random
import re

import pytest

from millrace.llm import credentials
from millrace.llm.credentials import RULES, SECRET, find_credentials
from millrace.llm.queries import leaked_credentials
from tests.llm.samples import collect_by_id, documents, make_edge_case_documents
from tests.support import get_query_plan

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0" * 2
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
STRONG_PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]
FRAGMENTS = [
    *(
        "token=",
        "Secret : '",
        "API_KEY=",
        "user=ann",
        "host: db.example",
        "https://a.example/x",
    ),
    *(
        "pg://ann:madeup@db.example",
        FAKE_ACCESS_KEY_ID,
        "AKIA12",
        "0123abcd",
        "MadeUp01" * 5,
    ),
    *(" ", " ", " ", "\n", "\n \n", "é😀", "plain words " * 3),
]


def find_strong_spans(text):
    matches = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            STRONG_PATTERNS
        )
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    return [span for *_, span in matches]


def find_credentials_brute_force(text, max_gap):
    candidates = [
        (*match.span(), rule)
        for rule in RULES
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if rule.min_length <= len(match[rule.group]) <= rule.max_length
    ]

    def are_linked(left, right):
        gap_text = text[min(left[1], right[1]) : max(left[0], right[0])]
        complementary = (left[2].role == SECRET) != (right[2].role == SECRET)
        return (
            complementary
            and len(gap_text) <= max_gap
            and not re.search(r"\n *\n", gap_text)
        )

    return {
        (part[2].kind, *part[:2])
        for part in candidates
        if part[2].strong or any(are_linked(part, other) for other in candidates)
    }


def test_report_matches_reference_regexes(spark, corpus_dir, corpus_texts):
    report = collect_by_id(leaked_credentials(spark, corpus_dir))
    assert report.keys() == corpus_texts.keys() and any(
        row["spans"] for row in report.values()
    )
    for doc_id, row in report.items():
        spans = find_strong_spans(corpus_texts[doc_id])
        counts = [
            sum(span.startswith(kind) for span in spans) for kind, *_ in STRONG_PATTERNS
        ]
        assert set(spans) <= set(row.pop("spans").split(","))
        assert list(row.values()) == [
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        ]


def test_links_match_brute_force(spark):
    rng = random.Random(9)
    texts = {doc_id: "".join(rng.choices(FRAGMENTS, k=30)) for doc_id in range(300)}
    for doc_id, row in collect_by_id(
        find_credentials(documents(spark, texts.items()), reach=25)
    ).items():
        parts, text = row["parts"], texts[doc_id]
        spans = {(part["kind"], part["start"], part["end"]) for part in parts}
        assert spans == find_credentials_brute_force(text, 25)
        strong_spans = [
            "{kind}:{start}:{end}".format(**part) for part in parts if part["strong"]
        ]
        assert strong_spans == find_strong_spans(text)


def test_handles_weak_matches_and_edge_case_rows(spark):
    expected = {
        "user=ann password=madeup host=db.example": ["user", "short_secret", "host"],
        "password=madeup": [],
        "user=ann https://a.example": [],
        "user=ann\n\npassword=madeup": [],
        "user=ann" + " " * 201 + "password=madeup": [],
        "user=ann" + " " * 200 + "password=madeup": ["user", "short_secret"],
        f"{FAKE_ACCESS_KEY_ID} {'MadeUp01' * 5}": ["access", "key"],
        "f" * 500_000 + " user=ann": ["hex", "user"],
        "user=ann password=madeup " * 3_000: ["user", "short_secret"] * 3_000,
        "": [],
        None: [],
    }
    results = collect_by_id(
        find_credentials(make_edge_case_documents(spark, dict(enumerate(expected))))
    )
    kinds = {
        doc_id: [part["kind"] for part in row["parts"]]
        for doc_id, row in results.items()
    }
    assert kinds == dict(enumerate(expected.values()))
    assert [link["kind"] for link in results[0]["parts"][1]["links"]] == [
        "user",
        "host",
    ]
    assert [link["start"] for link in results[8]["parts"][1]["links"]] == [0]


@pytest.mark.parametrize("rows", [[], [(1, "nothing here")]])
def test_plan_has_no_python_udfs_or_nested_loop_joins(spark, monkeypatch, rows):
    monkeypatch.setattr(credentials, "stored", lambda df: df)
    result_df = find_credentials(documents(spark, rows))
    assert not re.search(
        "Python|InArrow|InPandas|NestedLoop", get_query_plan(result_df)
    )
    assert result_df.count() == len(rows)
