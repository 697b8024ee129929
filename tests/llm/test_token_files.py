import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from millrace.llm import pfor, tokenizing
from millrace.llm.queries import token_stream
from millrace.llm.tables import default_tokenizer
from millrace.llm.texts import Texts
from millrace.llm.token_files import (
    TokenFormat,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.samples import documents, generate_text

FRAGMENTS = [
    *"aZé9.,!?'\"- \n\t\r\x00\x1c\x85\xa0 　漢😀",
    "'s",
    "  ",
    "<|endoftext|>",
    "the",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return tokenizing.Encoder(
        Path(default_tokenizer()).with_name(request.param).read_text()
    )


def encode_without_special_tokens(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None)
@given(st.integers(0, 700), st.integers(0, 32), st.floats(0, 0.3), st.floats(1, 100))
def test_pfor_blocks_round_trip(size, bit_width, outlier_rate, percentile):
    rng = np.random.default_rng(size)
    inliers = rng.integers(2**bit_width, size=size)
    outliers = rng.integers(2**32, size=size)
    ids = np.where(rng.random(size) < outlier_rate, outliers, inliers).astype(np.uint32)
    payload, block_offsets = pfor.pack(ids, percentile)
    assert np.array_equal(pfor.unpack(payload, block_offsets), ids)
    assert np.array_equal(pfor.unpack(payload, block_offsets[1:2]), ids[128:256])


def test_outlier_does_not_increase_block_bit_width():
    ids = np.resize(np.arange(1000, 1008, dtype=np.uint32), 128)
    ids[5] = 1000 + (300 << 3)
    payload, _ = pfor.pack(ids)
    assert payload[:8].view(pfor.HEADER_DTYPE).item() == (1000, 128, 3, 1, 2)
    assert payload[8 + 48 :].tobytes() == bytes([5]) + (300).to_bytes(2, "little")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=5)
)
def test_encoder_matches_reference_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(Texts.of(pa.array(texts, pa.string())))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        encode_without_special_tokens(encoder.tokenizer, text) for text in texts
    ]


def test_token_stream_offsets_and_checksums(spark, corpus_dir, corpus_texts, tokenizer):
    expected, start = [], 0
    for doc_id, text in sorted(corpus_texts.items()):
        ids = np.array([*encode_without_special_tokens(tokenizer, text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(token_stream(spark, corpus_dir).collect()) == expected


def test_edge_case_rows_round_trip_across_shards(spark, tmp_path, tokenizer):
    rng = random.Random(8)
    path = str(tmp_path / "tokens")
    rows = [
        (-5, None),
        (-4, ""),
        (-3, "twice"),
        (-3, "twice"),
        (-2, generate_text(rng, 60_000)),
    ]
    rows += [(doc_id, generate_text(rng, 50)) for doc_id in range(60)] + [
        (None, "no id")
    ]
    docs_df = documents(spark, rng.sample(rows, len(rows)))
    write_token_files(
        docs_df,
        path,
        default_tokenizer(),
        TokenFormat(7, page_ids=500, shard_bytes=80_000),
    )

    actual = read_token_files(spark, path).orderBy("start").collect()
    expected = [
        (doc_id, [*encode_without_special_tokens(tokenizer, text), 7])
        for doc_id, text in rows
    ]
    assert [(row.doc_id, row.ids) for row in actual] == expected
    stream = [token for _, ids in expected for token in ids]
    assert all(
        stream[row.start : row.start + row.n_tokens] == row.ids for row in actual
    )
    assert len(list(Path(path, "pages").glob("*.parquet"))) > 2

    for start, stop in [(1000, 1003), (len(stream) - 5000, len(stream) + 9), (9, 9)]:
        chunks = sorted(read_token_range(spark, path, start, stop).collect())
        assert [token for chunk in chunks for token in chunk.ids] == stream[start:stop]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, path, default_tokenizer())


def test_empty_table(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), default_tokenizer())
    assert read_token_files(spark, str(tmp_path)).collect() == []
