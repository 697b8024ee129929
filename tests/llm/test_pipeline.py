"""End-to-end pipeline tests on synthetic documents with known data quality issues."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from millrace.llm.token_files import read_token_files
from tests.llm.samples import (
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

TOXIC_DOC_IDS = {*range(0, 120, 4), 200}
COPIES, QUOTING = {201, 202}, {203}


def write_corpus(spark, output_dir, docs, labels, benchmark_items):
    tables = {
        "documents": with_conflicting_columns(
            make_df(spark, "doc_id bigint, text string, source string", docs)
        ),
        "labels": make_df(spark, "doc_id bigint, toxic int", labels),
        "benchmark": make_df(spark, "item_id bigint, text string", benchmark_items),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng = random.Random(17)
    benchmark_text = generate_text(rng, 20)
    texts = {
        doc_id: generate_text(rng, 100) + " idiot" * (doc_id in TOXIC_DOC_IDS)
        for doc_id in range(120)
    }
    labels = [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in texts]
    texts |= {
        200: f"{generate_text(rng, 50)} 1d10t",
        201: texts[1],
        202: apply_random_edits(rng, texts[2], 1),
    }
    texts |= {
        203: f"{generate_text(rng, 50)} {benchmark_text}",
        204: None,
        205: "",
        206: generate_text(rng, 30_000),
    }
    docs = [
        (doc_id, text, ["a", "b", None][doc_id % 3]) for doc_id, text in texts.items()
    ]
    docs += [docs[3], (None, "no id", "a")]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), docs, labels, [(0, benchmark_text)]
    )


@pytest.fixture(scope="module")
def stage_ids(spark, planted, tmp_path_factory):
    """Return doc_id counts for the input, then for the output of each stage except the last."""
    output_dir = tmp_path_factory.mktemp("stages")
    stage_dfs = [spark.read.parquet(f"{planted}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, stage_dfs[-1], planted).write.parquet(str(output_dir / name))
        stage_dfs.append(spark.read.parquet(str(output_dir / name)))
        assert stage_dfs[-1].schema == stage_dfs[0].schema
    return [
        Counter(row.doc_id for row in df.select("doc_id").collect()) for df in stage_dfs
    ]


def test_each_filter_drops_exactly_the_expected_documents(stage_ids):
    dropped_ids = [
        before.keys() - after.keys() for before, after in zip(stage_ids, stage_ids[1:4])
    ]
    assert dropped_ids == [TOXIC_DOC_IDS, COPIES | {None}, QUOTING]


def test_token_files_match_mixing_stage_output(spark, planted, stage_ids, tmp_path):
    manifest = (
        corpus_pipeline.run(spark, planted, str(tmp_path)).orderBy("start").collect()
    )
    assert [row.doc_id for row in manifest] == sorted(stage_ids[-1].elements())
    assert max(stage_ids[-1].values()) == 3
    assert all(
        row.start + row.n_tokens == next_row.start
        for row, next_row in zip(manifest, manifest[1:])
    )
    assert read_token_files(spark, str(tmp_path)).count() == len(manifest)


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
