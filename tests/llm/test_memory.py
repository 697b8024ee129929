"""Tests for off-heap memory retained by an executor after its tasks end. All texts are synthetic."""

import random
import string
from pathlib import Path

import psutil
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from millrace.llm import corpus
from millrace.llm.memory import release_memory
from millrace.llm.tables import default_tokenizer
from millrace.llm.texts import Texts
from millrace.llm.tokenizing import Encoder
from millrace.operators.sizes import MIB


def get_direct_buffer_bytes(spark):
    jvm = spark._jvm
    bean_class = jvm.Class.forName("java.lang.management.BufferPoolMXBean")
    get_memory_used = next(
        method
        for method in bean_class.getMethods()
        if method.getName() == "getMemoryUsed"
    )
    pools = jvm.java.lang.management.ManagementFactory.getPlatformMXBeans(bean_class)
    return sum(get_memory_used.invoke(pool, None) for pool in pools)


def test_encoding_shards_does_not_leak_worker_memory():
    rng = random.Random(3)
    tokenizer_json = Path(default_tokenizer()).read_text()
    words = ("".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(20_000))
    texts = Texts.of(pa.array([" ".join(words)]))

    def measure_rss_after_encoding(num_shards):
        for _ in range(num_shards):
            Encoder(tokenizer_json).encode(texts)
        release_memory()
        return psutil.Process().memory_info().rss

    baseline_rss = measure_rss_after_encoding(2)
    assert measure_rss_after_encoding(10) - baseline_rss < 20 * MIB


def test_stage_does_not_retain_row_group_in_direct_buffers(spark, tmp_path):
    rng = random.Random(4)
    session = spark.newSession()
    path = str(tmp_path / "docs.parquet")
    rows = [
        {"doc_id": doc_id, "source": "a", "text": rng.randbytes(8192).hex()}
        for doc_id in range(4096)
    ]
    pq.write_table(pa.Table.from_pylist(rows), path, compression="none")

    baseline_bytes = get_direct_buffer_bytes(session)
    mixed_df = corpus_pipeline.mix_sources(
        session, session.read.parquet(path), str(tmp_path)
    )
    mixed_df.write.format("noop").mode("overwrite").save()
    assert get_direct_buffer_bytes(session) - baseline_bytes < 32 * MIB


def test_preserves_user_parquet_read_settings(spark):
    session = spark.newSession()
    session.conf.set("parquet.read.allocation.size", "4096")
    session.conf.set("spark.hadoop.parquet.hadoop.vectored.io.enabled", "true")
    corpus.configure_parquet_buffers(session)
    assert session.conf.get("parquet.read.allocation.size") == "4096"
    assert session.conf.get("parquet.hadoop.vectored.io.enabled", None) is None
