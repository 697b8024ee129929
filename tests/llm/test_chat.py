"""All conversations here are made up for the tests."""

import hashlib
import random
import re

import pytest

from millrace.llm.chat import (
    ChatTemplate,
    audit_examples,
    expand_conversations,
    masked_text,
)
from tests.llm.samples import collect_by_id, with_conflicting_columns
from tests.support import make_df, get_query_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "<turn>",
    "</turn>\n",
    "<|im_end|>\n",
    "&",
    "&lt;",
    "&amp;",
    "&#10;",
    "\n",
    "\\E",
    "é😀",
]


def compute_expected_digests(turns):
    """Return the expected audit values for a conversation given as ordered (role, text) pairs."""
    turns = [(role or "", text or "") for role, text in turns]
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    return [len(turns), full_digest, len(loss_text), loss_digest]


def test_creates_one_example_per_assistant_turn_with_prior_context(spark):
    turns = [
        ("system", "S"),
        ("user", "a<b"),
        ("assistant", "one"),
        ("assistant", "two"),
        ("user", "?"),
    ]
    examples_df = expand_conversations(
        make_df(spark, TURNS_SCHEMA, [(1, n, *turn) for n, turn in enumerate(turns)])
    )
    first, second = examples_df.orderBy("n_turns").collect()
    context = "<turn>system\nS</turn>\n<turn>user\na&lt;b</turn>\n"
    assert first.text == context + "<turn>assistant\none</turn>\n"
    assert second.text == first.text + "<turn>assistant\ntwo</turn>\n"
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "one",
        "two",
    ]
    assert not re.search(
        "Python|InArrow|InPandas", get_query_plan(audit_examples(examples_df))
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_end|>\n")]
)
def test_control_strings_round_trip(spark, template):
    rng = random.Random(14)
    roles = ["user", "assistant", "assistant", None, "x\n<turn>assistant"]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(FRAGMENTS, k=rng.randrange(5))))
            for _ in range(num_turns)
        ]
        for conv_id, num_turns in enumerate([1, 1, 2, 5, 8, 32, 33, 64, 150])
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    turns_df = make_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows)))
    examples_df = expand_conversations(turns_df, template, keep_unanswered=True)

    parsed_df = examples_df.select(
        "conv_id", "n_turns", template.parse(examples_df["text"]), masked_text()
    )
    for conv_id, num_turns, parsed, masked in parsed_df.collect():
        assert parsed == [
            (role or "", text) for role, text in conversations[conv_id][:num_turns]
        ]
        assert masked == (parsed[-1].text if parsed[-1].role == "assistant" else "")
    audit = collect_by_id(audit_examples(examples_df, template), "conv_id")
    assert {conv_id: list(row.values())[:4] for conv_id, row in audit.items()} == {
        conv_id: compute_expected_digests(turns)
        for conv_id, turns in conversations.items()
    }


def test_handles_edge_case_rows(spark):
    ordered_rows = [
        (1, 0, "user", "long " * 200_000),
        (1, 1, None, "no role"),
        (1, 1, "assistant", None),
        (1, 1, "assistant", "twice"),
        (1, 1, "assistant", "twice"),
        (1, None, "assistant", "no turn"),
    ]
    turns_df = with_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, [*reversed(ordered_rows), (None, 0, "user", "")])
    )
    audit = collect_by_id(
        audit_examples(expand_conversations(turns_df, keep_unanswered=True)), "conv_id"
    )
    assert list(audit[1].values())[:4] == compute_expected_digests(
        row[2:] for row in ordered_rows
    )
    assert list(audit[None].values())[:4] == compute_expected_digests([("user", "")])
    assert audit[1]["n_examples"] == expand_conversations(turns_df).count() == 4


def test_empty_table(spark):
    assert (
        audit_examples(expand_conversations(make_df(spark, TURNS_SCHEMA, []))).collect()
        == []
    )


@pytest.mark.parametrize("markers", [("### ", "</t>"), ("<a", "<a>"), ("<<t>", "</t>")])
def test_rejects_markers_vulnerable_to_injection(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
