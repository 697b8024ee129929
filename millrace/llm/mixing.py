"""Mix sources to target weights using capped water-filling.

Each source is allocated a share of the word budget proportional to its weight. To avoid excessive
upsampling of small sources, each allocation is capped at ``max_epochs`` times the source's size,
and the excess is redistributed to the others by weight until no source exceeds its cap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from millrace.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_id,
    stored,
    text_or_empty,
    working_tables,
)
from millrace.operators.blocks import split_groups
from millrace.operators.joins import join_lookup

MAX_EPOCHS = 3.0
WORD = r"[^\x20\x09-\x0D]+"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` to sources round-robin, in code point order, nulls last."""
    sources = stored(docs.select("source", _source_key().alias("key")).distinct())
    ranked = split_groups(sources, [], ["key"]).running({"rank": ("sum", lit(1))})
    weights = array(*(lit(float(weight)) for weight in cycle))
    return ranked.select(
        "source", weights[(col("rank") - 1) % len(cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mix.

    Every document appears once per full epoch of its source's target. The remainder is filled by
    sampling documents in a seeded random order (ties broken by id), so each source ends up within
    half a document of its target. The result does not depend on partitioning.

    Null is treated as a regular source. Null and empty texts have size 0. Rows with a null id are
    dropped and the rest are deduplicated (see `deduplicate_by_id`). Other columns are ignored, and
    empty input returns no rows. If the caps sum to less than the budget, the mix is smaller.

    Args:
        docs: DataFrame with ``doc_id``, ``text`` and ``source``.
        weights: DataFrame with ``source`` and ``weight``. Weights are summed per source; sources
            without a positive, finite weight are not sampled.
        budget_share: Word budget, as a multiple of the total word count of ``docs``.

    Returns:
        ``doc_id``, ``source``, ``size`` and ``source_size`` in words, the source's ``target``, and
        the document's number of ``copies``.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    with working_tables(docs.sparkSession) as keep:
        doc_sizes = stored(
            deduplicate_by_id(docs.select("doc_id", "text", "source")).select(
                "doc_id",
                "source",
                _source_key().alias("key"),
                regexp_count(text_or_empty(), lit(WORD)).cast("long").alias("size"),
                xxhash64(lit(seed), "doc_id").alias("draw"),
            )
        )
        sources = stored(_weighted_sources(doc_sizes, weights))
        targets = _allocate_budget(sources, budget_share, max_epochs)
        ordered_groups = split_groups(doc_sizes, ["key"], ["draw", "doc_id"])
        running_totals = ordered_groups.running({"drawn": ("sum", col("size"))})

        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        remaining_words = col("target") - epochs * col("source_size")
        copies = epochs + (col("drawn") - col("size") / 2 < remaining_words).cast(
            "long"
        )
        plan = join_lookup(running_totals, targets, ["key"]).withColumn(
            "copies", copies
        )
        return keep(
            plan.select("doc_id", "source", "size", "source_size", "target", "copies")
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to the plan from `plan_mix`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    doc_structs = docs.select("doc_id", struct(docs["*"]).alias("document"))
    copy_counts = broadcast_if_small(
        plan.filter(col("copies") > 0).select("doc_id", "copies")
    )
    copy_idx = explode(sequence(lit(1), "copies"))
    return (
        doc_structs.join(copy_counts, "doc_id")
        .select("document", copy_idx)
        .select("document.*")
    )


def _source_key() -> Column:
    """Return a non-null string key that sorts in source order, nulls last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))


def _weighted_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    totals = valid_weights.groupBy(_source_key().alias("key")).agg(
        F.sum(weight).alias("weight")
    )
    source_sizes = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    return source_sizes.join(totals, "key", "left").fillna({"weight": 0.0})


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target word count by capped water-filling.

    The allocation per unit of weight increases until no additional source reaches its cap. Each
    iteration is a single aggregation, so this works even with too many sources to collect.
    """
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = col("source_size") * float(max_epochs)
    words_per_weight, prev_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_capped or not uncapped_weight:
            break
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_capped = num_capped
    target = least(cap, col("weight") * words_per_weight)
    return sources.select("key", "source_size", target.alias("target"))
