"""Skew-tolerant window operations on groups of any size.

A window partitioned by a key sends all rows of that key to one task, and a single test stand can
produce a third of all readings. `split_groups` range-partitions each oversized group into blocks
by its sort order. Windows then run per block, and a few summary rows per block propagate state
across block boundaries. The boundaries only affect load balancing, never the result. Groups of
ordinary size are not split and incur no propagation overhead.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
    try_element_at,
    when,
)

from millrace.functions.values import prevent_inlining

BLOCK = "_block"
FIRST_BLOCK = "_first_block"
IS_OVERLAP = "_borrowed"
_BOUNDARIES = "_cuts"

GROUP_ROWS_SETTING = "spark.millrace.maxGroupRows"
# Bounds on the default split threshold, used when the setting above is absent.
SMALL_GROUP_ROWS = 5_000
LARGE_GROUP_ROWS = 4_000_000
# Blocks are hash-partitioned, so each task needs several for the load to even out.
BLOCKS_PER_TASK = 4
# Block size grows as needed to stay within this many boundaries. This caps every per-block table
# that is collected or broadcast, regardless of input size.
MAX_BOUNDARIES = 50_000
SAMPLES_PER_BLOCK = 20

# Functions that merge a block's running aggregate with the aggregate of the preceding blocks.
_COMBINE = {
    "sum": lambda current, preceding: coalesce(current + preceding, current, preceding),
    "min": least,
    "max": greatest,
}


@dataclass(frozen=True)
class Blocks:
    """A DataFrame with a block ID assigned to each row.

    Attributes:
        rows: The input plus `BLOCK` and `FIRST_BLOCK`. Both are 0 for unsplit groups. Blocks of
            split groups have globally unique IDs that start at 1 and follow the group's sort order.
        keys: The grouping columns.
        order: The sort columns within a group.
        cuts: The block boundaries, one row per split group, or None if no group is split.
        most_cuts: The number of boundaries in the largest group.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None
    most_cuts: int

    @property
    def any_split(self) -> bool:
        return self.cuts is not None

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by group and block, ordered by the sort columns."""
        return Window.partitionBy(*self.keys, BLOCK).orderBy(*self.order)

    @property
    def split_rows(self) -> DataFrame:
        return self.rows.filter(col(FIRST_BLOCK) > 0)

    def running(
        self,
        aggregates: Mapping[str, tuple[str, Column]],
        *,
        include_current: bool = True,
    ) -> DataFrame:
        """Add running aggregates from the start of each group, given as name: (function, value).

        Supported functions are "sum", "min" and "max".
        """
        frame = self.window.rowsBetween(
            Window.unboundedPreceding, 0 if include_current else -1
        )
        agg_exprs = {
            name: call_function(fn, value) for name, (fn, value) in aggregates.items()
        }
        df = self.rows.withColumns(
            {name: expr.over(frame) for name, expr in agg_exprs.items()}
        )
        if not self.any_split:
            return df.drop(BLOCK, FIRST_BLOCK)

        block_totals = self.split_rows.groupBy(FIRST_BLOCK, BLOCK).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        preceding_window = (
            Window.partitionBy(FIRST_BLOCK)
            .orderBy(BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_exprs = [
            call_function(fn, col(name)).over(preceding_window).alias(name)
            for name, (fn, _) in aggregates.items()
        ]
        prefix_totals = block_totals.select(
            BLOCK, struct(*prefix_exprs).alias("_earlier")
        )
        combined_exprs = {
            name: _COMBINE[fn](col(name), col("_earlier")[name])
            for name, (fn, _) in aggregates.items()
        }
        return (
            df.join(broadcast(prefix_totals), BLOCK, "left")
            .withColumns(combined_exprs)
            .drop(BLOCK, FIRST_BLOCK, "_earlier")
        )

    def with_neighbours(self, columns: Mapping[str, Column], reach: int) -> DataFrame:
        """Add ``columns``, expressions over `window` that reference neighbouring rows.

        They may look up to ``reach`` rows ahead, or back if it is negative. Each block is
        temporarily extended with that many overlap rows from across its boundary.
        """
        df = self.rows.withColumn(IS_OVERLAP, lit(False))
        if self.any_split:
            df = df.unionByName(
                self._lent_rows(reach).withColumn(IS_OVERLAP, lit(True))
            )
        evaluated = df.withColumns(dict(columns))
        return evaluated.filter(~col(IS_OVERLAP)).drop(BLOCK, FIRST_BLOCK, IS_OVERLAP)

    def cut_alike(self, df: DataFrame) -> Blocks:
        """Apply these block boundaries to another DataFrame with the same key and sort columns."""
        return _assign_blocks(df, self.keys, self.order, self.cuts, self.most_cuts)

    def copy_to_blocks(self, df: DataFrame) -> DataFrame:
        """Replicate each row of a DataFrame with the same keys to every `BLOCK` of its group."""
        if not self.any_split:
            return df.withColumn(BLOCK, lit(0))
        block_ids = sequence(FIRST_BLOCK, col(FIRST_BLOCK) + F.size(_BOUNDARIES))
        group_blocks = self.cuts.select(*self.keys, explode(block_ids).alias(BLOCK))
        return df.join(broadcast(group_blocks), list(self.keys), "left").fillna(
            {BLOCK: 0}
        )

    def _lent_rows(self, reach: int) -> DataFrame:
        """Return overlap copies of rows near a boundary, one per other block that reads them."""
        ordering = [
            col(name).asc() if reach > 0 else col(name).desc() for name in self.order
        ]
        rank = row_number().over(Window.partitionBy(BLOCK).orderBy(*ordering))
        edge_rows = self.split_rows.withColumn("_depth", rank).filter(
            col("_depth") <= abs(reach)
        )
        frame = (
            Window.partitionBy(FIRST_BLOCK)
            .orderBy(*ordering)
            .rowsBetween(-abs(reach), -1)
        )
        return (
            edge_rows.withColumn("_viewers", collect_set(BLOCK).over(frame))
            .withColumn(BLOCK, explode(array_remove("_viewers", col(BLOCK))))
            .drop("_depth", "_viewers")
        )


def split_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    like: DataFrame | None = None,
) -> Blocks:
    """Assign the rows of ``df`` to blocks small enough for one task.

    Args:
        df: The input DataFrame. Rows with equal key and sort values share a block.
        keys: The non-null grouping columns. If empty, all rows form one group.
        order: The non-null sort columns, which must hold timestamps or finite numbers.
        like: A cheaper DataFrame to scan with the same distribution of key and sort values, such
            as the table ``df`` was aggregated from. It is scanned twice to choose the boundaries.
    """
    return _assign_blocks(
        df, keys, order, *_sample_boundaries(df if like is None else like, keys, order)
    )


def rows_per_task(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a group should be split across tasks."""
    half_rows_per_core = total_rows // (2 * spark.sparkContext.defaultParallelism)
    default = min(max(half_rows_per_core, SMALL_GROUP_ROWS), LARGE_GROUP_ROWS)
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(default)))


def _assign_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries: DataFrame | None,
    max_boundary_count: int,
) -> Blocks:
    if boundaries is None:
        unsplit = df.withColumns({BLOCK: lit(0), FIRST_BLOCK: lit(0)})
        return Blocks(unsplit, keys, order, boundaries, max_boundary_count)
    if keys:
        df = df.join(broadcast(boundaries), list(keys), "left").fillna({FIRST_BLOCK: 0})
    else:
        df = df.withColumns(
            {name: boundaries.select(name).scalar() for name in boundaries.columns}
        )

    # Binary search for the number of boundaries at or before each row, one projection per step.
    df = df.withColumn(BLOCK, lit(0))
    for power in reversed(range(max_boundary_count.bit_length())):
        candidate = col(BLOCK) + 2**power
        reaches_boundary = try_element_at(_BOUNDARIES, candidate) <= struct(*order)
        df = df.withColumn(
            BLOCK, when(reaches_boundary, candidate).otherwise(col(BLOCK))
        )
    # Each step references the previous one three times, so inlining grows the plan exponentially.
    df = df.drop(_BOUNDARIES).withColumn(
        BLOCK, prevent_inlining(col(FIRST_BLOCK) + col(BLOCK))
    )
    return Blocks(df, keys, order, boundaries, max_boundary_count)


def _sample_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame | None, int]:
    """Return block boundaries chosen from a random sample, and the largest group's boundary count.

    The sample has at most about `SAMPLES_PER_BLOCK` * `MAX_BOUNDARIES` rows.
    """
    total_rows = df.count()
    max_group_rows = rows_per_task(df.sparkSession, total_rows)
    if total_rows <= max_group_rows:
        return None, 0
    rows_per_block = math.ceil(
        max(max_group_rows / BLOCKS_PER_TASK, total_rows / MAX_BOUNDARIES)
    )
    stride = min(SAMPLES_PER_BLOCK, rows_per_block)
    fraction = stride / rows_per_block
    sample = df.select(*keys, *order).sample(fraction, seed=0).toArrow()
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    skewed = (
        sample.append_column("_index", pa.array(np.arange(sample.num_rows)))
        .group_by(list(keys), use_threads=False)
        .aggregate([("_index", "min"), ("_index", "count")])
        .filter(pc.field("_index_count") > max(stride, fraction * max_group_rows))
    )
    if not skewed.num_rows:
        return None, 0

    indices = [
        np.linspace(
            start, start + size, math.ceil(size / stride), endpoint=False, dtype=int
        )[1:]
        for start, size in zip(
            skewed["_index_min"].to_pylist(), skewed["_index_count"].to_pylist()
        )
    ]
    offsets = np.cumsum([0, *map(len, indices)], dtype=np.int32)
    values = (
        sample.select(order)
        .take(np.concatenate(indices))
        .to_struct_array()
        .combine_chunks()
    )
    table = pa.table(
        {
            **{name: skewed[name] for name in keys},
            FIRST_BLOCK: offsets[:-1] + np.arange(1, len(indices) + 1, dtype=np.int32),
            _BOUNDARIES: pa.ListArray.from_arrays(offsets, values),
        }
    )
    template = df.select(
        *keys, lit(0).alias(FIRST_BLOCK), array(struct(*order)).alias(_BOUNDARIES)
    )
    boundaries = df.sparkSession.createDataFrame(table, template.schema.toNullable())
    return boundaries, max(map(len, indices))
