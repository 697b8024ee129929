"""Readers for a corpus folder, which contains one Parquet file or directory per table."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.llm.corpus import held_out

TOKENIZER = "byte_bpe_50k.json"


@dataclass(frozen=True)
class CorpusFolder:
    spark: SparkSession
    path: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}.parquet")

    @property
    def documents(self) -> DataFrame:
        return self.read("documents")

    def training_labels(self, name: str) -> DataFrame:
        """Read column ``name`` of the ``labels`` table as ``label``, excluding held-out rows."""
        return (
            self.read("labels")
            .filter(~held_out())
            .select("doc_id", col(name).alias("label"))
        )


def default_tokenizer() -> str:
    """Return the path to the byte-level BPE vocabulary under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
