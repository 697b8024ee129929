import hashlib
import random
import re
from collections import defaultdict

import pytest

from millrace.llm.decontamination import (
    benchmark_windows,
    drop_contaminated,
    find_contamination,
)
from millrace.llm.phrase_index import PhraseIndex
from millrace.llm.queries import benchmark_contamination
from tests.llm.samples import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df

ITEMS_SCHEMA = "item_id bigint, text string"


def words_of(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def build_ngram_index(items, ngram_size):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[tuple(words[start : start + ngram_size])].add(
                "" if item_id is None else str(item_id)
            )
    return ngram_index


def find_contamination_brute_force(text, ngram_index):
    words = words_of(text)
    matched_positions = set()
    matched_item_ids = set()
    for length in {len(ngram) for ngram in ngram_index}:
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + length])):
                matched_positions.update(range(start, start + length))
                matched_item_ids |= item_ids
    return len(words), len(matched_positions), sorted(matched_item_ids)


def contains_subsequence(words, phrase):
    remaining = iter(words)
    return all(term in remaining for term in phrase)


def test_report_matches_brute_force(spark, corpus_dir, corpus_texts):
    ngram_index = build_ngram_index(
        spark.read.parquet(f"{corpus_dir}/benchmark.parquet").collect(), 10
    )
    report = collect_by_id(benchmark_contamination(spark, corpus_dir))
    assert report.keys() == corpus_texts.keys()
    assert any(row["contaminated"] for row in report.values())
    for doc_id, row in report.items():
        n_words, n_hit, item_ids = find_contamination_brute_force(
            corpus_texts[doc_id], ngram_index
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert row.pop("n_near") >= n_hit
        assert list(row.values()) == [n_words, n_hit, len(item_ids), digest, n_hit > 0]


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    item_text = generate_text(rng, 14)
    head = " ".join(item_text.split()[:7])
    tail = " ".join(item_text.split()[7:])
    items = [
        (10, item_text),
        (9, item_text),
        (9, item_text),
        (3, "Short, ÉTÉ!"),
        (4, None),
        (5, "..."),
        (None, "x y"),
    ]
    texts = {
        -1: f"{generate_text(rng, 5)} {item_text.replace(' ', ' -- ')}",
        2: None,
        3: "",
        4: head,
        5: tail,
        6: "SHORT ÉTÉ short été x_y",
        7: f"{generate_text(rng, 150_000)} {item_text} {item_text}",
    }
    docs_df = make_edge_case_documents(spark, texts)
    benchmark_df = make_df(spark, ITEMS_SCHEMA, items)
    results = collect_by_id(find_contamination(docs_df, benchmark_df))
    expected = {
        doc_id: find_contamination_brute_force(text, build_ngram_index(items, 10))
        for doc_id, text in texts.items()
    }
    actual = {
        doc_id: (row["n_words"], row["n_hit"], row["items"])
        for doc_id, row in results.items()
    }
    assert actual == expected
    assert expected[7][1:] == (28, ["10", "9"]) and expected[6][1:] == (4, ["", "3"])

    filtered_df = drop_contaminated(docs_df, benchmark_df)
    assert filtered_df.columns == docs_df.columns and collect_by_id(
        filtered_df
    ).keys() == {2, 3, 4, 5}


def test_empty_tables(spark):
    item_rows = [(1, "some words")]
    doc_rows = [(1, "some words")]
    assert (
        find_contamination(
            documents(spark, []), make_df(spark, ITEMS_SCHEMA, item_rows)
        ).count()
        == 0
    )
    assert (
        find_contamination(documents(spark, doc_rows), make_df(spark, ITEMS_SCHEMA, []))
        .first()
        .n_hit
        == 0
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_search_over_many_segments_and_blocks(spark, huge_spark, tmp_path, slop):
    """A four-word vocabulary makes every term a hot key and produces heavily overlapping phrases."""
    rng = random.Random(slop)
    session = huge_spark if slop else spark
    texts = {
        doc_id: " ".join(rng.choices("aabcd", k=rng.randrange(40)))
        for doc_id in range(40)
    }
    items = [
        (item_id, " ".join(rng.choices("abcd", k=rng.randint(1, 7))))
        for item_id in range(12)
    ]
    PhraseIndex.build(
        documents(session, texts.items()), str(tmp_path / "index"), segment_bytes=200
    )
    index = PhraseIndex.open(session, str(tmp_path / "index"))
    matches_df = index.search(
        benchmark_windows(make_df(session, ITEMS_SCHEMA, items), 4),
        slop,
        block_phrases=8,
    )

    expected = set()
    for phrase, labels in build_ngram_index(items, 4).items():
        for doc_id, words in zip(texts, map(words_of, texts.values())):
            for length in range(len(phrase), len(phrase) + slop + 1):
                for start in range(len(words) - length + 1):
                    span = words[start : start + length]
                    has_shorter_match = contains_subsequence(
                        span[1:], phrase
                    ) or contains_subsequence(span[:-1], phrase)
                    if contains_subsequence(span, phrase) and not has_shorter_match:
                        is_exact, positions = length == len(phrase), range(
                            start, start + length
                        )
                        expected |= {
                            (doc_id, label, is_exact, pos)
                            for label in labels
                            for pos in positions
                        }
    actual = {
        (row.doc_id, row.label, row.exact, pos)
        for row in matches_df.collect()
        for pos in range(row.start, row.end)
    }
    assert actual == expected
