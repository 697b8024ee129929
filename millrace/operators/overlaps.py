"""Group members by shared items without enumerating all member pairs.

A self-join on items yields a row for every pair of members per shared item, so one plant-wide
event makes it quadratic. Instead, members are packed into tiles of bounded size. Each pair of tiles
with shared items is compared by a matrix product that returns only one row per member: its link
count and its local component root. Members with identical item sets, as after such an event, are
collapsed into a single node weighted by their count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    mode,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from millrace.functions.values import floor_divide
from millrace.operators.blocks import split_groups
from millrace.operators.components import connected_components
from millrace.operators.joins import join_lookup
from millrace.operators.shipping import register_pickle_by_value
from millrace.operators.sizes import get_shuffle_partitions
from millrace.scratch import materialize

register_pickle_by_value(__name__)

TILE_SIZE = 512
# Tile comparisons multiply this many items at a time to bound the matrix size.
ITEMS_PER_PRODUCT = 4096


def group_by_shared_items(
    df: DataFrame,
    member_col: str,
    item_cols: Sequence[str],
    min_shared: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Link members that share at least ``min_shared`` items and group them by connected component.

    Args:
        df: Rows with a bigint ``member_col`` and non-null ``item_cols``. Duplicates are allowed.
        item_cols: Members with the same mode in the first of these columns are tiled together, so
            that few tiles share an item. Put a column such as a location first.

    Returns:
        For each linked member: ``member_col``, ``group_id`` (the minimum member ID in its group),
        ``group_size`` and ``direct_links``.
    """
    df = materialize(df.select(col(member_col).alias("node"), *item_cols).distinct())
    members = materialize(_compute_member_signatures(df, item_cols, min_shared))
    nodes = materialize(_assign_tiles(members, tile_size))
    tiled = join_lookup(df, nodes.drop("signature"), ["node"])
    posting_list = collect_list(struct("node", "weight")).alias("holders")
    postings = materialize(tiled.groupBy(*item_cols, "tile").agg(posting_list))
    tile_matches = materialize(_compare_tiles(postings, item_cols, min_shared))

    link_counts = tile_matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(tile_matches.select("node", "leader"))
    linked_nodes = materialize(
        nodes.join(link_counts.join(components, "node"), "node", "left")
        .withColumn("group_id", coalesce("component", "node"))
        .withColumn("direct_links", zeroifnull("links") + col("weight") - 1)
        .filter(col("direct_links") > 0)
    )
    group_sizes = linked_nodes.groupBy("group_id").agg(
        F.sum("weight").alias("group_size")
    )
    node_groups = join_lookup(linked_nodes.drop("node"), group_sizes, ["group_id"])
    return join_lookup(members, node_groups, ["signature"]).select(
        col("node").alias(member_col), "group_id", "group_size", "direct_links"
    )


def _compute_member_signatures(
    df: DataFrame, item_cols: Sequence[str], min_shared: int
) -> DataFrame:
    """Compute a 128-bit item set ``signature`` per member with at least ``min_shared`` items."""
    hashes = [bit_xor(xxhash64(lit(seed), *item_cols)) for seed in range(2)]
    return (
        df.groupBy("node")
        .agg(
            count("*").alias("items"),
            xxhash64(mode(item_cols[0])).alias("home"),
            concat_ws("/", *hashes).alias("signature"),
        )
        .filter(col("items") >= min_shared)
    )


def _assign_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Return each signature's minimum member ID, weight and tile. All but the last tile are full."""
    nodes = materialize(
        members.groupBy("signature").agg(
            F.min("node").alias("node"),
            F.min("home").alias("home"),
            count("*").alias("weight"),
        )
    )
    ranked = split_groups(nodes, keys=[], order=["home", "node"]).running(
        {"rank": ("sum", lit(1))}
    )
    tile = floor_divide(col("rank") - 1, tile_size).alias("tile")
    return ranked.select("signature", "node", "weight", tile)


def _compare_tiles(
    postings: DataFrame, item_cols: Sequence[str], min_shared: int
) -> DataFrame:
    """Replicate each posting list to the tile pairs that share its item, then compare each pair."""
    tiles_by_item = postings.groupBy(*item_cols).agg(
        collect_list("tile").alias("partners")
    )
    sort_keys = [(name, "ascending") for name in item_cols]

    def compare_tile_pair(tiles: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by(sort_keys)
        left, right = (
            table.filter(pc.equal(table["tile"], tile))["holders"] for tile in tiles
        )
        return _find_tile_edges(
            left.combine_chunks(), right.combine_chunks(), min_shared
        )

    # The rows are few but expensive to process, so fix the partition count to stop AQE coalescing.
    num_partitions = get_shuffle_partitions(postings.sparkSession)
    return (
        join_lookup(postings, tiles_by_item, item_cols)
        .repartition(num_partitions, *item_cols, "tile")
        .withColumn("partner", explode("partners"))
        .filter((col("partner") != col("tile")) | (size("holders") > 1))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .drop("partners", "partner")
        .repartition(num_partitions, "low", "high")
        .groupBy("low", "high")
        .applyInArrow(compare_tile_pair, "node bigint, links bigint, leader bigint")
    )


def _find_tile_edges(
    left: pa.ListArray, right: pa.ListArray, min_shared: int
) -> pa.Table:
    """Compare two tiles, or a tile with itself, given their posting lists aligned by item."""
    left_nodes, right_nodes = (
        np.unique(side.flatten().field("node")) for side in (left, right)
    )
    shared_counts = sum(
        _build_incidence_matrix(left.slice(start, ITEMS_PER_PRODUCT), left_nodes).T
        @ _build_incidence_matrix(right.slice(start, ITEMS_PER_PRODUCT), right_nodes)
        for start in range(0, len(left), ITEMS_PER_PRODUCT)
    )
    postings = pa.concat_arrays([left.flatten(), right.flatten()])
    nodes, first_indices = np.unique(postings.field("node"), return_index=True)
    pair_indices = np.ix_(
        nodes.searchsorted(left_nodes), nodes.searchsorted(right_nodes)
    )
    adjacency = np.zeros((len(nodes), len(nodes)), dtype=bool)
    adjacency[pair_indices] = shared_counts >= min_shared
    adjacency = adjacency | adjacency.T
    np.fill_diagonal(adjacency, False)
    degrees = adjacency @ postings.field("weight").to_numpy()[first_indices]
    result = pa.table(
        {
            "node": nodes,
            "links": degrees,
            "leader": nodes[_find_component_roots(adjacency)],
        }
    )
    return result.filter(degrees > 0)


def _build_incidence_matrix(postings: pa.ListArray, nodes: np.ndarray) -> np.ndarray:
    """Build an item-by-node matrix that is 1 where the node has the item and 0 elsewhere."""
    item_indices = np.repeat(np.arange(len(postings)), postings.value_lengths())
    matrix = np.zeros((len(postings), len(nodes)), dtype=np.float32)
    matrix[item_indices, nodes.searchsorted(postings.flatten().field("node"))] = 1
    return matrix


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum index in each node's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
