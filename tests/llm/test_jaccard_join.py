import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.cores import find_cores
from millrace.llm.jaccard_join import (
    LSHForestSettings,
    drop_near_duplicates,
    jaccard_join,
)
from millrace.llm.minhash import Shingles
from millrace.llm.queries import near_copy_classes
from millrace.llm.texts import Texts
from tests.llm.samples import (
    collect_by_id,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)


def shingle_set(text):
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def compute_expected_links(texts):
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(set)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].add(doc_id)
    links = {}
    for doc_id, shingles in shingle_sets.items():
        candidate_ids = set().union(
            *(inverted_index[shingle] for shingle in shingles)
        ) - {doc_id}
        scores = {
            other_id: len(shingles & shingle_sets[other_id])
            / len(shingles | shingle_sets[other_id])
            for other_id in candidate_ids
        }
        links[doc_id] = {
            other_id: score for other_id, score in scores.items() if score >= 0.8
        }
    return links


def get_classes_and_link_counts(links):
    class_ids = {}
    for root_id in sorted(links):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in class_ids:
                class_ids[doc_id] = root_id
                stack.extend(links[doc_id])
    return {doc_id: (class_ids[doc_id], len(links[doc_id])) for doc_id in links}


def summary(results):
    return {
        doc_id: (row["class_id"], row["n_links"]) for doc_id, row in results.items()
    }


def test_classes_match_brute_force(spark, corpus_dir, corpus_texts):
    expected = get_classes_and_link_counts(compute_expected_links(corpus_texts))
    assert summary(collect_by_id(near_copy_classes(spark, corpus_dir))) == expected


def test_handles_edge_case_rows(spark):
    rng = random.Random(10)
    long_text = generate_text(rng, 80_000)
    texts = {
        7: "a b c d e f g h",
        -1: "a b c d e f g h i",
        8: "a b c d e f g h i j",
        9: "A, b c d e f g h!",
        10: None,
        11: "",
        12: "?!",
        13: "two words",
        14: "Two words.",
        15: "two words more",
        16: long_text,
        17: f"{generate_text(rng, 2_000)} {long_text}",
        18: f"{long_text[:100_000]} {generate_text(rng, 60_000)}",
    }
    docs_df = make_edge_case_documents(spark, texts)
    expected = get_classes_and_link_counts(compute_expected_links(texts))
    assert summary(collect_by_id(jaccard_join(docs_df))) == expected
    assert (
        expected[-1] == (-1, 3) and expected[8] == (-1, 1) and expected[17] == (16, 1)
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_by_id(
        deduplicated_df
    ).keys() == {-1, 10, 11, 12, 13, 15, 16, 18}


def test_finds_all_links_in_cluster_near_similarity_threshold(spark):
    """With so few trees, many linked pairs share no leaf and match only on shorter prefixes."""
    rng = random.Random(11)
    settings = LSHForestSettings(trees=16, recall=0.99, tile_texts=40)
    original = generate_text(rng, 140)
    texts = {
        doc_id: apply_random_edits(rng, original, rng.choice([1, 1, 2]))
        for doc_id in range(240)
    }
    links = compute_expected_links(texts)
    signatures = Shingles.of(Texts.of(pa.array(texts.values())), 5).digits(
        16 * settings.depth, 0
    )
    leaves = signatures.reshape(len(texts), 16, -1)
    assert any(
        not (leaves[a] == leaves[b]).all(axis=1).any() for a in links for b in links[a]
    )

    results = collect_by_id(
        jaccard_join(documents(spark, texts.items()), settings, list_partners=True)
    )
    assert summary(results) == get_classes_and_link_counts(links)
    for doc_id, row in results.items():
        assert {
            other["doc_id"]: other["similarity"] for other in row["partners"]
        } == links[doc_id]


def test_dense_cluster_is_verified_against_its_centre(spark, monkeypatch):
    rng = random.Random(18)
    original = generate_text(rng, 200)
    texts = {
        doc_id: apply_random_edits(rng, original, 1 if doc_id < 150 else 4)
        for doc_id in range(170)
    }
    texts |= {170: texts[3], 171: texts[160]}
    core_doc_ids = []
    monkeypatch.setattr(
        "millrace.llm.jaccard_join.find_cores",
        lambda *args: core_doc_ids.extend(collect_by_id(cores_df := find_cores(*args)))
        or cores_df,
    )
    results = collect_by_id(
        jaccard_join(documents(spark, texts.items()), LSHForestSettings(tile_texts=25))
    )
    assert summary(results) == get_classes_and_link_counts(
        compute_expected_links(texts)
    )
    assert set(range(150)) <= set(core_doc_ids) < texts.keys() - {170, 171}


def test_minhash_match_rate_approximates_jaccard_similarity():
    rng = random.Random(12)
    text = generate_text(rng, 300)
    pair = [text, apply_random_edits(rng, text, 8)]
    left_shingles, right_shingles = map(shingle_set, pair)
    signatures = Shingles.of(Texts.of(pa.array(pair)), 5).digits(10_000, seed=0)
    similarity = len(left_shingles & right_shingles) / len(
        left_shingles | right_shingles
    )
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        similarity, abs=0.02
    )


def test_depth_depends_on_threshold_and_recall():
    assert (
        LSHForestSettings(threshold=0.95).depth
        > LSHForestSettings().depth
        > LSHForestSettings(threshold=0.5).depth
    )
    with pytest.raises(ValueError, match="more trees"):
        LSHForestSettings(threshold=0.1)


def test_empty_table(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
