"""Joins between a large, possibly skewed fact table and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from millrace.operators.blocks import BLOCK, FIRST_BLOCK, split_groups
from millrace.operators.sizes import TINY_BYTES, estimated_bytes, fits_broadcast
from millrace.scratch import materialize

# This many keys per 64-bit word gives the Bloom filter a false positive rate of about 1%.
KEYS_PER_WORD = 4
# Keeps the filter small enough to broadcast. Hitting the cap only raises the false positive rate.
MAX_FILTER_WORDS = 1_000_000


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``lookup``, handling skewed join keys by broadcasting or salting.

    The lookup is broadcast only if it is small enough. Size estimates for a computed lookup are
    often inaccurate, so unless it is tiny, it is first materialized and measured. If it is too
    large, the fact rows of each hot key are salted across several tasks, and only the lookup rows
    for those keys are replicated.

    Args:
        how: "inner", "left", "left_semi" or "left_anti".
    """
    if estimated_bytes(lookup) > TINY_BYTES:
        lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    salted = facts.withColumn("_salt", xxhash64(*facts.columns))
    # Any uniform salt gives equivalent boundaries, so sampling only needs to read the join keys.
    salted_keys = facts.select(
        *keys, xxhash64(monotonically_increasing_id()).alias("_salt")
    )
    blocks = split_groups(salted, keys, ["_salt"], like=salted_keys)
    joined = blocks.rows.join(blocks.copy_to_blocks(lookup), [*keys, BLOCK], how)
    return joined.drop("_salt", BLOCK, FIRST_BLOCK)


def join_sparse(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like `join_lookup`, using a Bloom filter to avoid shuffling rows that cannot match.

    Use this when ``lookup`` matches few fact rows and ``facts`` is cheap to scan twice.
    """
    if estimated_bytes(lookup) > TINY_BYTES:
        lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return join_lookup(facts, lookup, keys, how)
    candidates, unmatched = split_by_bloom_filter(facts, lookup, keys)
    joined = join_lookup(materialize(candidates), lookup, keys, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def split_by_bloom_filter(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts`` into possible matches and definite non-matches without shuffling it.

    Rows probe a broadcast Bloom filter in which each key of ``lookup`` sets three bits of one word.
    """
    num_words = min(lookup.count() // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    # Cast to the fact table's key types, since equal values of different types hash differently.
    key_hash = xxhash64(
        *(col(name).try_cast(facts.schema[name].dataType) for name in keys)
    )
    word_index = pmod(shiftright(key_hash, 18), num_words).alias("_word")
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit_masks = (
        call_function("shiftleft", expr("1L"), position) for position in positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = materialize(
        lookup.groupBy(word_index).agg(bit_or(key_mask).alias("_bits"))
    )
    probed = facts.select("*", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    is_hit = col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    return probed.filter(is_hit).select(facts.columns), probed.filter(~is_hit).select(
        facts.columns
    )
