"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the corpus directory,
which contains the labels and the benchmark. To persist the token files, run

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.corpus import configure_parquet_buffers, working_tables
from millrace.llm.decontamination import drop_contaminated
from millrace.llm.jaccard_join import drop_near_duplicates
from millrace.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from millrace.llm.queries import SOURCE_WEIGHTS, stream_manifest
from millrace.llm.tables import CorpusFolder
from millrace.llm.toxicity import drop_toxic, train_toxicity_model
from millrace.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic after normalizing obfuscated words."""
    configure_parquet_buffers(spark)
    corpus = CorpusFolder(spark, sf_dir)
    return drop_toxic(
        docs, train_toxicity_model(corpus.documents, corpus.training_labels("toxic"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the first document of each group."""
    configure_parquet_buffers(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    configure_parquet_buffers(spark)
    return drop_contaminated(docs, CorpusFolder(spark, sf_dir).read("benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; repeated documents keep their id."""
    configure_parquet_buffers(spark)
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files and return a manifest of each document's location and checksum."""
    configure_parquet_buffers(spark)
    return stream_manifest(docs, output)


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus, materializing intermediate results as Parquet.

    See each stage's operator for its edge cases. In summary: null and empty texts pass the filters,
    long texts are not truncated, rows without an id are dropped, duplicate ids count once, extra
    columns are preserved until encoding, and empty input produces no tokens.

    Args:
        output: A new directory for the token files. If omitted, they last until the application ends.
    """
    *selection_stages, (_, encode) = STAGES
    docs = CorpusFolder(spark, sf_dir).documents
    for _, stage in selection_stages:
        with working_tables(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return encode(spark, docs, sf_dir, output)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder for the token files and their manifest"
    )
    args = parser.parse_args()
    manifest = run(build_session("corpus-pipeline"), args.corpus, args.output)
    manifest.write.parquet(f"{args.output}/manifest")


if __name__ == "__main__":
    main()
