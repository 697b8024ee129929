"""Self-join documents on the Jaccard similarity of their word shingles using an LSH forest.

Based on Bawa et al., "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005). Each tree is a
trie that labels a text with a string of MinHash digits, so texts under the same node share a label
prefix. The search runs bottom-up from the leaves, across all trees at once:

1. Compare each text exactly with those that share one of its nodes but none at a deeper level.
2. Use the similarities of its links to estimate the probability that a link has been missed.
3. If that exceeds what the target recall allows, keep the text active (the ``climbing`` column) and
   shorten its prefixes by one digit.

A text with no close neighbours, or only near-identical ones, therefore stops at the leaves, while
one with thousands of borderline duplicates stays active until it is unlikely to be missing a link.

Pairs are never shuffled. Exact duplicates are indexed once, each cluster of candidates (the
``crowd`` column) is partitioned into tiles of bounded size, and a task compares two tiles and
returns one row per text. Texts in a cluster's core (see `millrace.llm.cores`) do not need to be
compared with one another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from millrace.llm.arrays import sizes_to_offsets, sums, to_list_array
from millrace.llm.cores import find_cores
from millrace.llm.corpus import (
    broadcast_if_small,
    stored,
    texts_by_id,
    exclude_documents,
    working_tables,
)
from millrace.llm.minhash import DIGIT, Shingles
from millrace.llm.texts import Texts, text_batches
from millrace.operators.components import connected_components
from millrace.operators.joins import join_lookup
from millrace.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_DEPTH = 8
SIGNATURES_SCHEMA = "doc_id long, size long, fingerprint binary, labels binary"
PARTNERS_TYPE = "array<struct<doc_id: long, similarity: double>>"
RESULTS_SCHEMA = f"doc_id long, root long, links long, hidden array<double>, partners {PARTNERS_TYPE}"


@dataclass(frozen=True)
class LSHForestSettings:
    """Configuration for the similarity join.

    Attributes:
        threshold: Minimum Jaccard similarity for two texts to be linked.
        recall: Target probability, per text, that none of its links is missed.
        tile_texts: Approximate maximum number of texts per tile.
        tile_bytes: Approximate maximum bytes of text per tile.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32
    seed: int = 0
    tile_texts: int = 500
    tile_bytes: int = 1024 * 1024

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and shingles need words"
            )
        if self.miss(self.threshold, 1) > 1 - self.recall:
            raise ValueError("this threshold and recall need more trees")

    def miss(self, similarity, depth):
        """Return the probability that two texts share no prefix of ``depth`` digits in any tree."""
        return (1 - similarity**depth) ** self.trees

    @property
    def depth(self) -> int:
        """The label length: the maximum depth at which a text can reach the target recall."""
        depths = range(1, MAX_DEPTH + 1)
        return max(
            depth
            for depth in depths
            if self.miss(self.threshold, depth) <= 1 - self.recall
        )


def jaccard_join(
    docs: DataFrame,
    forest: LSHForestSettings = LSHForestSettings(),
    list_partners: bool = False,
) -> DataFrame:
    """Link documents whose word shingle sets meet the Jaccard similarity threshold.

    The full text is tokenized into runs of letters and digits, with A-Z lowercased. A text shorter
    than a shingle forms one shingle; null, empty and wordless texts have no links. The threshold is
    inclusive. Rows with a null id are dropped and the rest are deduplicated by id (see
    `deduplicate_by_id`). Other columns are ignored, and empty input returns no rows.

    Returns:
        One row per document: ``doc_id``; ``class_id``, the minimum id in its connected component;
        ``n_links``, the number of other documents linked to it; and ``original_id``, the minimum
        id with the same shingles. With ``list_partners``, also ``partners``, which lists for each
        original the ``doc_id`` and ``similarity`` of the other originals linked to it.
    """
    with working_tables(docs.sparkSession) as persist_result:
        texts = texts_by_id(docs)
        signatures = stored(
            texts.mapInArrow(
                partial(_compute_signatures, forest=forest), SIGNATURES_SCHEMA
            )
        )
        originals = stored(_deduplicate_signatures(signatures))
        results = _search_levels(texts, originals, forest, list_partners)
        totals = results.groupBy("doc_id").agg(
            F.sum("links").alias("links"),
            sort_array(flatten(collect_list("partners"))).alias("partners"),
        )
        components = connected_components(results.select("doc_id", "root")).toDF(
            "doc_id", "class_id"
        )
        linked_originals = (
            originals.select("doc_id", "fingerprint", "copies")
            .join(totals.join(components, "doc_id"), "doc_id", "left")
            .filter((col("copies") > 1) | col("links").isNotNull())
            .withColumnRenamed("doc_id", "original_id")
        )
        fingerprints = signatures.select("doc_id", "fingerprint")
        is_original = col("doc_id") == col("original_id")
        joined = join_lookup(
            fingerprints, linked_originals, ["fingerprint"], "left"
        ).select(
            "doc_id",
            coalesce("class_id", "original_id", "doc_id").alias("class_id"),
            (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
            coalesce("original_id", "doc_id").alias("original_id"),
            coalesce(when(is_original, col("partners")), array()).alias("partners"),
        )
        return persist_result(joined if list_partners else joined.drop("partners"))


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForestSettings = LSHForestSettings()
) -> DataFrame:
    """Keep the lowest-id document in each `jaccard_join` component, preserving all columns."""
    return exclude_documents(
        docs, jaccard_join(docs, forest).filter(col("doc_id") != col("class_id"))
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], forest: LSHForestSettings
) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_batches(batches):
        shingles = Shingles.of(texts, forest.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": np.where(shingles.sizes > 0, texts.sizes, 0),
                "fingerprint": _as_binary(shingles.fingerprints()),
                "labels": _as_binary(
                    shingles.digits(forest.trees * forest.depth, forest.seed)
                ),
            }
        )


def _as_binary(rows: np.ndarray) -> pa.Array:
    data = rows.view(np.uint8)
    return Texts(data.ravel(), np.arange(len(rows) + 1) * data.shape[1]).to_arrow()


def _deduplicate_signatures(signatures: DataFrame) -> DataFrame:
    """Return the lowest-id signature and the row count per fingerprint, skipping wordless texts."""
    first = F.min(struct("doc_id", "size", "labels")).alias("first")
    groups = signatures.filter(col("size") > 0).groupBy("fingerprint")
    return groups.agg(first, count("*").alias("copies")).select(
        "first.*", "fingerprint", "copies"
    )


def _search_levels(
    texts: DataFrame,
    originals: DataFrame,
    forest: LSHForestSettings,
    list_partners: bool,
) -> DataFrame:
    """Search bottom-up until every text meets the target recall; return `RESULTS_SCHEMA` rows."""
    level_results = []
    members = originals.withColumn("climbing", lit(True))
    for depth in range(forest.depth, 0, -1):
        branching_nodes = _find_branching_nodes(members, forest, depth)
        clusters = stored(_assign_clusters(branching_nodes, forest))
        if depth == forest.depth:
            # Links in a core are inferred without computing similarities, which list_partners needs.
            large_clusters = _with_tile_counts(clusters).filter(
                (col("tiles") > 1) & lit(not list_partners)
            )
            large_clusters = stored(large_clusters.select("doc_id", "crowd"))
            cores = stored(
                find_cores(
                    texts, large_clusters, forest.threshold, forest.shingle_words
                )
            )
            level_results.append(stored(_links_in_cores(cores, originals, forest)))

        candidate_tiles = stored(
            _find_candidate_tiles(branching_nodes, _assign_tiles(clusters, cores))
        )
        tile_pairs = _replicate_to_tile_pairs(texts, members, candidate_tiles).groupBy(
            "low_tile", "high_tile"
        )
        compare = partial(
            _compare_tiles, forest=forest, depth=depth, list_partners=list_partners
        )
        level_results.append(
            stored(tile_pairs.applyInArrow(lambda rows: compare(rows), RESULTS_SCHEMA))
        )
        results = reduce(DataFrame.union, level_results)

        # Estimate missed links from those found, allowing for one more exactly at the threshold.
        expected_misses = F.sum(col("hidden")[depth - 1]) + forest.miss(
            forest.threshold, depth
        )
        recall_status = results.groupBy("doc_id").agg(
            (expected_misses > 1 - forest.recall).alias("climbing")
        )
        active_docs = stored(recall_status.filter("climbing"))
        if active_docs.isEmpty():
            break
        members = originals.join(
            broadcast_if_small(active_docs), "doc_id", "left"
        ).fillna(False)
    return results


def _assign_nodes(
    members: DataFrame, forest: LSHForestSettings, depth: int
) -> DataFrame:
    """Return each text's ``node`` at ``depth`` in every tree, along with its child ``branch``."""

    def hash_prefix(n_digits: int) -> Column:
        start = col("tree") * (forest.depth * DIGIT.itemsize) + 1
        return xxhash64("tree", substring("labels", start, n_digits * DIGIT.itemsize))

    branch = hash_prefix(depth + 1) if depth < forest.depth else col("doc_id")
    exploded = members.withColumn("tree", explode(lit(list(range(forest.trees)))))
    return exploded.select(
        "doc_id", "size", hash_prefix(depth).alias("node"), branch.alias("branch")
    )


def _find_branching_nodes(
    members: DataFrame, forest: LSHForestSettings, depth: int
) -> DataFrame:
    """Return the texts under nodes at ``depth`` that have an active text and multiple branches."""
    nodes = _assign_nodes(members, forest, depth)
    if depth < forest.depth:
        active_nodes = (
            _assign_nodes(members.filter("climbing"), forest, depth)
            .select("node")
            .distinct()
        )
        nodes = stored(join_lookup(nodes, active_nodes, ["node"], "left_semi"))
    branching_nodes = (
        nodes.groupBy("node")
        .agg(
            (F.min("branch") != F.max("branch")).alias("is_fork"),
            count("*").alias("texts"),
            F.min("doc_id").alias("leader"),
        )
        .filter("is_fork")
        .drop("is_fork")
    )
    return stored(join_lookup(nodes.drop("branch"), stored(branching_nodes), ["node"]))


def _assign_clusters(
    branching_nodes: DataFrame, forest: LSHForestSettings
) -> DataFrame:
    """Assign each text a cluster (``crowd``) and the fraction of a tile it occupies (``room``).

    The assignment does not affect which links are found. Using the minimum ``leader`` id of a
    text's largest nodes co-locates candidate pairs, so few texts are replicated to other clusters.
    """
    tile_fraction = greatest(
        F.max("size") / forest.tile_bytes, lit(1 / forest.tile_texts)
    )
    nodes_by_doc = branching_nodes.groupBy("doc_id").agg(
        collect_list(struct("texts", "leader")).alias("nodes"),
        F.max("texts").alias("most"),
        tile_fraction.alias("room"),
    )
    largest_nodes = F.filter("nodes", lambda node: 4 * node.texts >= col("most"))
    return nodes_by_doc.select(
        "doc_id", array_min(largest_nodes["leader"]).alias("crowd"), "room"
    )


def _with_tile_counts(clusters: DataFrame) -> DataFrame:
    """Add the number of ``tiles`` that each text's cluster needs."""
    tile_counts = clusters.groupBy("crowd").agg(ceil(F.sum("room")).alias("tiles"))
    large_clusters = stored(tile_counts.filter(col("tiles") > 1))
    return join_lookup(clusters, large_clusters, ["crowd"], "left").fillna({"tiles": 1})


def _links_in_cores(
    cores: DataFrame, originals: DataFrame, forest: LSHForestSettings
) -> DataFrame:
    """Return `RESULTS_SCHEMA` rows that link each member of a core to all the other members."""
    members = originals.select("doc_id", "copies").join(
        broadcast_if_small(cores), "doc_id"
    )
    totals = members.groupBy("crowd").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("all")
    )
    return join_lookup(members, totals, ["crowd"]).select(
        "doc_id",
        "root",
        (col("all") - col("copies")).alias("links"),
        lit([0.0] * forest.depth).alias("hidden"),
        array().cast(PARTNERS_TYPE).alias("partners"),
    )


def _assign_tiles(clusters: DataFrame, cores: DataFrame) -> DataFrame:
    """Assign each text a ``tile`` and a tile ``group``. Each core forms a separate group."""
    with_cores = clusters.join(
        broadcast_if_small(cores.toDF("doc_id", "core")), "doc_id", "left"
    )
    is_core = col("core").isNotNull().alias("is_core")
    regrouped = with_cores.withColumn(
        "crowd", concat_ws("/", coalesce("core", "crowd"), is_core)
    )
    tile = xxhash64("crowd", pmod(xxhash64("doc_id"), "tiles")).alias("tile")
    group = struct("crowd", "tiles", is_core).alias("group")
    return _with_tile_counts(regrouped).select("doc_id", tile, group)


def _find_candidate_tiles(
    branching_nodes: DataFrame, tile_assignments: DataFrame
) -> DataFrame:
    """List the ``tiles`` of all groups that share a node with each text, excluding its own core."""

    def get_tile_ids(group: Column) -> Column:
        indices = sequence(lit(0), group.tiles - 1)
        return transform(indices, lambda i: xxhash64(group.crowd, i))

    node_tiles = stored(
        branching_nodes.select("doc_id", "node").join(tile_assignments, "doc_id")
    )
    node_groups = node_tiles.groupBy("node").agg(collect_set("group").alias("groups"))
    candidate_groups = array_union(flatten(collect_list("groups")), array("group"))
    groups_to_compare = F.filter(
        candidate_groups, lambda group: ~group.is_core | (group != col("group"))
    )
    return (
        join_lookup(
            node_tiles, stored(node_groups.filter(size("groups") > 1)), ["node"], "left"
        )
        .groupBy("doc_id", "tile", "group")
        .agg(flatten(transform(groups_to_compare, get_tile_ids)).alias("tiles"))
        .filter(size("tiles") > 0)
        .drop("group")
    )


def _replicate_to_tile_pairs(
    texts: DataFrame, members: DataFrame, candidate_tiles: DataFrame
) -> DataFrame:
    """Replicate each text and its labels to every tile pair in which it is compared."""
    candidate_tiles = broadcast_if_small(candidate_tiles)
    labelled = members.join(candidate_tiles, "doc_id").drop("fingerprint", "size")
    return (
        labelled.join(texts.join(candidate_tiles, "doc_id", "left_semi"), "doc_id")
        .withColumn("other", explode("tiles"))
        .withColumns(
            {"low_tile": least("tile", "other"), "high_tile": greatest("tile", "other")}
        )
        .drop("tiles", "other")
    )


def _compare_tiles(
    rows: pa.Table, forest: LSHForestSettings, depth: int, list_partners: bool
) -> pa.Table:
    """Verify the candidate pairs, across two tiles or within one, first colliding at ``depth``."""
    rows = rows.sort_by("doc_id")
    left, right = _candidate_pairs_at_depth(rows, forest, depth)
    similarity = np.empty(0)
    if len(left):
        candidate_rows, inverse = np.unique([left, right], return_inverse=True)
        shingles = Shingles.of(
            Texts.of(rows["text"].take(candidate_rows)), forest.shingle_words
        )
        similarity = shingles.similarities(*inverse.reshape(2, -1))
    is_link = similarity >= forest.threshold
    src = np.append(left[is_link], right[is_link])
    dst = np.append(right[is_link], left[is_link])
    order = np.argsort(src, kind="stable")
    src, dst = src[order], dst[order]
    similarity = np.tile(similarity[is_link], 2)[order]

    doc_ids = np.asarray(rows["doc_id"])
    linked_rows, degrees = np.unique(src, return_counts=True)
    bounds = sizes_to_offsets(degrees)
    # Each link that a level finds with probability p implies (1 - p) / p expected missed links.
    miss_probs = (forest.miss(similarity, level) for level in range(1, depth + 1))
    expected_misses = np.column_stack(
        [sums(prob / (1 - prob), bounds) for prob in miss_probs]
    )
    output_slice = slice(None if list_partners else 0)
    partners = pa.record_batch(
        {"doc_id": doc_ids[dst[output_slice]], "similarity": similarity[output_slice]}
    )
    return pa.table(
        {
            "doc_id": doc_ids[linked_rows],
            "root": doc_ids[_connected_components(len(doc_ids), src, dst)[linked_rows]],
            "links": sums(np.asarray(rows["copies"])[dst], bounds),
            "hidden": to_list_array(
                expected_misses.ravel(), np.full(len(linked_rows), depth)
            ),
            "partners": to_list_array(
                partners.to_struct_array(), degrees * list_partners
            ),
        }
    )


def _candidate_pairs_at_depth(
    rows: pa.Table, forest: LSHForestSettings, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs with an active text and a longest common prefix of ``depth``."""
    tile = np.asarray(rows["tile"])
    is_active = np.asarray(rows["climbing"])
    left_rows = np.flatnonzero(tile == rows["low_tile"][0].as_py())
    right_rows = np.flatnonzero(tile == rows["high_tile"][0].as_py())
    nodes = _trie_nodes(Texts.of(rows["labels"]).data.view(DIGIT), len(tile), forest)

    def collides_at(level: int) -> np.ndarray:
        return (nodes[level - 1][left_rows, None] == nodes[level - 1][right_rows]).any(
            axis=2
        )

    is_candidate = collides_at(depth) & (
        is_active[left_rows, None] | is_active[right_rows]
    )
    if depth < forest.depth:
        is_candidate &= ~collides_at(depth + 1)
    if np.array_equal(left_rows, right_rows):
        is_candidate = np.triu(is_candidate, 1)
    left, right = np.nonzero(is_candidate)
    return left_rows[left], right_rows[right]


def _trie_nodes(
    digits: np.ndarray, n_texts: int, forest: LSHForestSettings
) -> np.ndarray:
    """Return trie node ids, indexed by depth, text and tree.

    After sorting the labels, a new node starts wherever a prefix differs from the previous one.
    """
    labels = digits.reshape(n_texts * forest.trees, forest.depth)
    paths = np.column_stack([np.tile(np.arange(forest.trees), n_texts), labels])
    order = np.lexsort(paths.T[::-1])
    differs = np.diff(paths[order], axis=0, prepend=-1) != 0
    nodes = np.empty((forest.depth, len(paths)), np.int32)
    nodes[:, order] = np.logical_or.accumulate(differs, axis=1)[:, 1:].cumsum(axis=0).T
    return nodes.reshape(forest.depth, n_texts, forest.trees)


def _connected_components(n_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum row index in each row's component. The edge list must be symmetric."""
    root = np.arange(n_rows)
    while np.any(root[src] != root[dst]):
        np.minimum.at(root, src, root[dst])
        root = root[root]
    return root
