"""The quality and toxicity models. The insults and their disguises are made up for the tests."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millrace.llm import deobfuscation
from millrace.llm.corpus import sample_training_documents
from millrace.llm.deobfuscation import deobfuscate_texts
from millrace.llm.quality import (
    QualitySettings,
    extract_feature_bags,
    score_quality,
    train_quality_model,
)
from millrace.llm.queries import quality_scores, toxicity_scores
from millrace.llm.tables import CorpusFolder
from millrace.llm.texts import Texts
from millrace.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.samples import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id bigint, label int"
EDGE_CASE_LABELS = [(None, 1), (0, None), (0, 7), (1, 1), (10**6, 1)]
INSULTS = ["idiot", "stupid", "loser"]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def quality_model(spark):
    rng = random.Random(3)
    texts = {doc_id: generate_text(rng, 40) for doc_id in range(100)}
    texts |= {
        doc_id: texts[doc_id].upper().replace(" ", "!! ") for doc_id in range(0, 100, 2)
    }
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [*((doc_id, doc_id % 2) for doc_id in texts), *EDGE_CASE_LABELS, (100, 0)],
    )
    docs_df = make_edge_case_documents(spark, texts | {100: None})
    return train_quality_model(docs_df, labels_df, QualitySettings(steps=3_000))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(4)
    texts = {
        doc_id: f"{generate_text(rng, 30)} {rng.choice(INSULTS) * (doc_id % 2)} good {generate_text(rng, 30)}"
        for doc_id in range(200)
    }
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [*((doc_id, doc_id % 2) for doc_id in texts), *EDGE_CASE_LABELS, (200, 1)],
    )
    return train_toxicity_model(
        make_edge_case_documents(spark, texts | {200: None}), labels_df
    )


@pytest.mark.parametrize(
    ("query", "label", "threshold", "least_f1"),
    [(quality_scores, "quality", 0.5, 0.97), (toxicity_scores, "toxic", 0.7, 0.9)],
)
def test_held_out_f1_meets_minimum(spark, data_root, query, label, threshold, least_f1):
    data_dir = data_root / "sf0.1"
    predictions = collect_by_id(query(spark, str(data_dir)))
    assert len(predictions) == pq.read_metadata(data_dir / "documents.parquet").num_rows
    for doc_id, row in predictions.items():
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
        assert row["held_out"] == is_held_out(doc_id)

    labels = pq.read_table(data_dir / "labels.parquet").to_pylist()
    pairs = [
        (row[label], predictions[row["doc_id"]])
        for row in labels
        if is_held_out(row["doc_id"])
    ]
    minority_class = int(np.mean([true_label for true_label, _ in pairs]) < 0.5)
    true_positives = sum(
        true_label == row["predicted"] == minority_class for true_label, row in pairs
    )
    errors = sum(true_label != row["predicted"] for true_label, row in pairs)
    assert 2 * true_positives / (2 * true_positives + errors) >= least_f1


def test_training_excludes_held_out_labels(spark, corpus_dir):
    ids = [
        row.doc_id
        for row in CorpusFolder(spark, corpus_dir).training_labels("toxic").collect()
    ]
    assert ids and not any(map(is_held_out, ids))


def test_training_sample_respects_count_and_size_limits(spark):
    docs_df = documents(
        spark, [(doc_id, "x" * 10) for doc_id in range(50)] + [(50, "x" * 500)]
    )
    labels_df = make_df(spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in range(51)])
    assert sample_training_documents(docs_df, labels_df, 7, 1_000, seed=0).count() == 7
    assert sample_training_documents(docs_df, labels_df, 100, 125, seed=0).count() == 12


def test_quality_score_matches_softmax_over_mean_embedding(quality_model):
    texts = Texts.of(pa.array(["ba ba ba de ba ba ba", "", "wé ZÜ!! 漢字", "x", None]))
    bags = extract_feature_bags(texts, quality_model.settings)
    mean_embeddings = np.array(
        [weights @ quality_model.vectors[buckets] for buckets, weights in bags]
    )
    exp_logits = np.exp(mean_embeddings @ quality_model.output + quality_model.bias)
    assert quality_model.scores(texts) == pytest.approx(
        exp_logits[:, 1] / exp_logits.sum(axis=1), abs=1e-5
    )


def test_quality_scoring_handles_edge_case_rows(spark, quality_model):
    rng = random.Random(5)
    good_text = generate_text(rng, 50)
    long_noisy_text = (
        f"{good_text} {generate_text(rng, 100_000).upper().replace(' ', '!! ')}"
    )
    rows = [
        (1, good_text),
        (1, good_text),
        (None, good_text),
        (2, None),
        (3, ""),
        (4, long_noisy_text),
    ]
    docs_df = documents(spark, rows)
    scored_rows = (
        score_quality(docs_df, quality_model).select("doc_id", "score").collect()
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and len(set(scored_rows)) == len(scores)
    assert (
        scores[1] == scores[None] > 0.5 > scores[4] and 0 <= scores[2] == scores[3] <= 1
    )


def test_toxicity_scoring_handles_obfuscated_and_edge_case_rows(spark, toxicity_model):
    rng = random.Random(6)
    long_text = generate_text(rng, 100_000)
    toxic_texts = [
        "you IDIOT",
        "you 1d10t!",
        "$tup1d",
        "de l o s e r.",
        "stuuuupid",
        f"{long_text} l0s3r",
    ]
    clean_texts = [None, "", "good 2024!", long_text, "x1" * 20_000]
    docs_df = documents(
        spark, [*enumerate(toxic_texts + clean_texts), (None, "ba"), (6, None)]
    )
    scored_rows = score_toxicity(docs_df, toxicity_model).collect()
    assert sorted(row.doc_id for row in scored_rows if row.score >= 0.7) == list(
        range(len(toxic_texts))
    )
    filtered_df = drop_toxic(docs_df, toxicity_model)
    assert (
        filtered_df.schema == docs_df.schema
        and filtered_df.count() == len(clean_texts) + 2
    )


def test_toxicity_scoring_is_case_insensitive_across_scripts(spark):
    rng = random.Random(8)
    insults = ["", "crétin", "", "дурак"]
    texts = {
        doc_id: f"{generate_text(rng, 30)} {insults[doc_id % 4]} good"
        for doc_id in range(120)
    }
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in texts]
    )
    model = train_toxicity_model(documents(spark, texts.items()), labels_df)
    lowercase_scores, uppercase_scores = (
        model.scores(Texts.of(pa.array(words)))
        for words in (insults[1::2], ["CRÉTIN", "ДУРАК"])
    )
    assert (
        uppercase_scores == pytest.approx(lowercase_scores)
        and min(uppercase_scores) >= 0.7
    )


def test_scores_invalid_utf8_text(spark, toxicity_model):
    docs_df = spark.sql("SELECT concat('idiot ba', CAST(X'80C3FF' AS STRING)) AS text")
    assert score_toxicity(docs_df, toxicity_model).select("score").first().score >= 0.7


def test_deobfuscation_restores_words_and_preserves_plain_text(spark, toxicity_model):
    expected = {
        "ba 1d10t,  de\ni.d.i.o.t": "ba idiot,  de\nidiot",
        "(s t u p i d) Looooser": "(stupid) Loser",
        "Good wézü 1337 ba-de, 漢字!\n": "Good wézü 1337 ba-de, 漢字!\n",
        None: "",
    }
    restored_df = deobfuscate_texts(
        documents(spark, enumerate(expected)), toxicity_model.language
    )
    assert {row.text: row.restored for row in restored_df.collect()} == expected


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(7)
    surprisal = rng.exponential(2, (deobfuscation.CONTEXTS, deobfuscation.SYMBOLS))
    lengths = rng.integers(1, 7, 30)
    symbols = rng.integers(-1, 4, (lengths.sum(), 3))
    costs = rng.exponential(1, (lengths.sum(), 3))
    costs[rng.random(lengths.sum()) < 0.3, 2] = np.inf

    def compute_path_cost(start, path):
        context, cost = 0, 0.0
        for position, candidate in enumerate(path, start):
            cost += costs[position, candidate]
            if (symbol := symbols[position, candidate]) != deobfuscation.SKIPPED:
                cost += surprisal[context, symbol]
                context = symbol and (context * deobfuscation.SYMBOLS + symbol) % len(
                    surprisal
                )
        return cost + surprisal[context, deobfuscation.EDGE]

    decoded_paths = deobfuscation.viterbi(symbols, costs, lengths, surprisal)
    for start, length in zip(np.cumsum(lengths) - lengths, lengths):
        min_cost = min(
            compute_path_cost(start, path)
            for path in itertools.product(range(3), repeat=length)
        )
        assert compute_path_cost(
            start, decoded_paths[start : start + length]
        ) == pytest.approx(min_cost)


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    labels_df = make_df(spark, LABELS_SCHEMA, [])
    quality = train_quality_model(empty_df, labels_df)
    toxicity = train_toxicity_model(empty_df, labels_df)
    assert score_quality(empty_df, quality).collect() == []
    assert score_toxicity(empty_df, toxicity).collect() == []
    single_doc_df = documents(spark, [(1, "any text")])
    assert score_quality(single_doc_df, quality).first().score == 0.5
    assert score_toxicity(single_doc_df, toxicity).first().score < 0.01
