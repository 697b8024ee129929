"""Detect benchmark contamination in training documents using a positional index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    sequence,
    size,
    struct,
)

from millrace.llm.corpus import exclude_documents, working_tables
from millrace.llm.phrase_index import PhraseIndex, extract_terms
from millrace.scratch import create_scratch_folder

WINDOW_WORDS = 10


def benchmark_windows(
    benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return each item's sliding windows of ``window_size`` words, labelled with its id as a string.

    A shorter item yields one window, and an item without words yields none. A null id becomes the
    empty string.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    label = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(
        label.alias("label"), extract_terms(col("text")).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window_size + 1, lit(1)))
    return (
        items.filter(size("words") > 0)
        .withColumn("start", explode(starts))
        .select("label", F.slice("words", "start", window_size).alias("terms"))
    )


def find_in_index(
    index: PhraseIndex,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return the `find_contamination` report for an already indexed corpus."""
    matches = index.search(benchmark_windows(benchmark, window_size), slop)
    span = struct("start", "end", col("label").alias("item_id"), "exact")
    spans_by_doc = matches.groupBy("doc_id").agg(
        array_sort(collect_list(span)).alias("spans")
    )
    spans = coalesce("spans", array())
    exact_spans = F.filter(spans, lambda span: span["exact"])
    return (
        index.lengths()
        .join(spans_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            _count_covered_words(exact_spans).alias("n_hit"),
            _count_covered_words(spans).alias("n_near"),
            array_sort(array_distinct(exact_spans["item_id"])).alias("items"),
            spans.alias("spans"),
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Report the spans of each document that match a window of a benchmark item.

    Matching ignores ASCII case and punctuation. Null and empty texts have no words, texts are never
    truncated, and matches do not cross documents. Rows with a null id are dropped and the rest are
    deduplicated by id (see `deduplicate_by_id`); duplicate items also count once. Other columns are
    ignored. An empty benchmark produces no matches, and an empty corpus returns no rows.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns.
        benchmark: Benchmark items with ``item_id`` and ``text`` columns.
        slop: Maximum number of inserted words allowed in a proximity match.

    Returns:
        ``doc_id``, ``n_words``, ``n_hit`` (words inside exact matches), ``n_near`` (inside exact or
        proximity matches), ``items`` (ids matched exactly, sorted as strings) and ``spans``.
    """
    spark = docs.sparkSession
    with working_tables(spark) as persist_result:
        index = PhraseIndex.build(
            docs, str(create_scratch_folder(spark, "index") / "postings")
        )
        return persist_result(find_in_index(index, benchmark, window_size, slop))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    report = find_contamination(docs, benchmark, window_size, slop)
    return exclude_documents(docs, report.filter(col("n_near") > 0))


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of ``spans``, which must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        word_count = acc["words"] + max_end - greatest(acc["reach"], span["start"])
        return struct(word_count.alias("words"), max_end.alias("reach"))

    zero = lit(0).cast("long")
    return aggregate(
        spans, struct(zero.alias("words"), zero.alias("reach")), merge_span
    )["words"]
