"""Synthetic test documents, including edge-case rows."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé zü".split()
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "count chosen size start spans score label copies key target document class_id shard term "
    "rule first turns n_turns rank buckets distance"
).split()


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, as maps so that Spark cannot compare or group by them."""
    return df.withColumns(
        {name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMNS}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows).repartition(3)
    )


def make_edge_case_documents(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Build documents plus rows to ignore: a duplicate, a null-text duplicate ID and a null ID."""
    doc_id, text = next(item for item in texts.items() if item[1])
    return documents(
        spark, [*texts.items(), (doc_id, text), (doc_id, None), (None, text)]
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop(id_col): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
