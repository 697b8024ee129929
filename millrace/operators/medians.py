"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, floor, when

from millrace.operators.blocks import BLOCK, FIRST_BLOCK, Blocks, split_groups


def aggregate_with_median(
    df: DataFrame, keys: Sequence[str], value: str, name: str, *extra_aggs: Column
) -> DataFrame:
    """Group by ``keys`` and compute the median of non-null values as ``name``, plus ``extra_aggs``.

    Spark's ``median`` holds all values of a group in one task's memory, so it is used only for
    groups that fit in one block. Larger groups are handled by `_select_medians`.
    """
    blocks = split_groups(df.select(*keys, value).dropna(subset=value), keys, [value])
    if not blocks.any_split:
        return df.groupBy(*keys).agg(F.median(value).alias(name), *extra_aggs)
    precomputed = col("_selected")
    median = coalesce(
        F.max(precomputed), F.median(when(precomputed.isNull(), col(value)))
    )
    return (
        df.join(broadcast(_select_medians(blocks, value)), list(keys), "left")
        .groupBy(*keys)
        .agg(median.alias(name), *extra_aggs)
    )


def _select_medians(blocks: Blocks, value: str) -> DataFrame:
    """Find each split group's median by counting rows per block and sorting only middle blocks."""
    count, offset, lower_rank, upper_rank = map(
        col, ("count", "_before", "_lower", "_upper")
    )
    group_window = Window.partitionBy(FIRST_BLOCK)
    group_size = F.sum(count).over(group_window)
    middle_blocks = (
        blocks.split_rows.groupBy(FIRST_BLOCK, BLOCK)
        .count()
        .withColumns(
            {
                "_before": F.sum(count).over(group_window.orderBy(BLOCK)) - count,
                "_lower": floor((group_size + 1) / 2),
                "_upper": floor(group_size / 2) + 1,
            }
        )
        .filter((offset < upper_rank) & (offset + count >= lower_rank))
        .select(BLOCK, offset, lower_rank, upper_rank)
    )
    ranked = (
        blocks.split_rows.join(broadcast(middle_blocks), BLOCK)
        .groupBy(*blocks.keys, BLOCK, offset, lower_rank, upper_rank, value)
        .count()
        .withColumn("_rank", offset + F.sum(count).over(blocks.window))
    )
    low, high = (
        F.min(when(col("_rank") >= k, col(value))) for k in (lower_rank, upper_rank)
    )
    return ranked.groupBy(*blocks.keys).agg((low / 2 + high / 2).alias("_selected"))
