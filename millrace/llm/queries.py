"""Reports that run each corpus operator over a whole corpus folder.

They return digests instead of texts, so results are cheap to compare across runs or engines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from millrace.llm import toxicity
from millrace.llm.corpus import held_out
from millrace.llm.credentials import find_credentials
from millrace.llm.decontamination import find_contamination
from millrace.llm.jaccard_join import jaccard_join
from millrace.llm.mixing import assign_cyclic_weights, plan_mix
from millrace.llm.neighbours import NeighbourIndex
from millrace.llm.quality import score_quality, train_quality_model
from millrace.llm.substring_dedup import remove_duplicate_substrings
from millrace.llm.tables import CorpusFolder, default_tokenizer
from millrace.llm.token_files import read_token_files, write_token_files
from millrace.scratch import create_scratch_folder

SOURCE_WEIGHTS = (1, 2, 3)


def benchmark_contamination(
    spark: SparkSession, data_dir: str, slop: int = 2
) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item.

    ``n_near`` also includes matches with up to ``slop`` inserted words.
    """
    corpus = CorpusFolder(spark, data_dir)
    return find_contamination(
        corpus.documents, corpus.read("benchmark"), slop=slop
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("items").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes and spans removed per document by deduplicating 100-byte substrings."""
    return remove_duplicate_substrings(CorpusFolder(spark, data_dir).documents).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the training split and score every document."""
    corpus = CorpusFolder(spark, data_dir)
    model = train_quality_model(corpus.documents, corpus.training_labels("quality"))
    return _select_predictions(score_quality(corpus.documents, model), 0.5)


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return a manifest built by reading them back."""
    return stream_manifest(CorpusFolder(spark, data_dir).documents)


def stream_manifest(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``docs`` as token files, then read back each document's offset, length and checksum.

    If ``path`` is omitted, the files go to a scratch folder that lasts until the application ends.
    """
    path = path or str(create_scratch_folder(docs.sparkSession, "tokens"))
    write_token_files(docs, path, default_tokenizer())
    tokenized_docs = read_token_files(docs.sparkSession, path, as_bytes=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def leaked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's strong credential matches by kind and the spans of all its matches."""

    def format_spans(matches: Column) -> Column:
        spans = transform(
            matches, lambda match: concat_ws(":", match.kind, match.start, match.end)
        )
        return array_join(spans, ",")

    def count_matches(kind: str) -> Column:
        return _array_size(F.filter("parts", lambda match: match.kind == kind)).alias(
            f"n_{kind}"
        )

    return find_credentials(CorpusFolder(spark, data_dir).documents).select(
        "doc_id",
        *map(count_matches, ("assign", "access", "hex")),
        sha2(format_spans(F.filter("parts", lambda match: match.strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("parts")).alias("spans"),
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and links (Jaccard 0.8, five-word shingles)."""
    return jaccard_join(CorpusFolder(spark, data_dir).documents).drop("original_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled per document, with source weights cycling 1, 2, 3."""
    docs = CorpusFolder(spark, data_dir).documents
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the training split and score every document."""
    corpus = CorpusFolder(spark, data_dir)
    model = toxicity.train_toxicity_model(
        corpus.documents, corpus.training_labels("toxic")
    )
    return _select_predictions(
        toxicity.score_toxicity(corpus.documents, model), toxicity.THRESHOLD
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each one whose id is divisible by 100.

    ``recall`` is measured against brute force for the whole search, so it is the same in every row.
    """
    vectors = CorpusFolder(spark, data_dir).read("embeddings")
    queries = vectors.filter(col("vec_id") % 100 == 0)
    index = NeighbourIndex.build(vectors)
    neighbours = index.search(queries)
    recall = index.measure_recall(queries, neighbours)
    return neighbours.withColumnRenamed("distance", "score").withColumn(
        "recall", lit(recall)
    )


def _array_size(array: Column | str) -> Column:
    return size(array).cast("long")


def _select_predictions(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
