"""Find all close pairs of 64-bit fingerprints using a vantage-point tree under Hamming distance.

Each node partitions its fingerprints into those within a radius of a vantage point and the rest. By the
triangle inequality, a query's neighbours are about as far from the vantage point as the query, so one
subtree can be pruned unless the query is near the boundary. The top of the tree is built from a sample,
and its leaves are shards. Each fingerprint is assigned to one home shard, and queries every shard that
overlaps its search radius. The tasks build the rest of the tree.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threadtide.llm.common.batches import Batches, chunk_by_weight
from threadtide.llm.common.shard_search import search_shards
from threadtide.llm.common.union_find import union_edges
from threadtide.scaling.checkpoints import Stored

LEAF_SIZE = 128
VANTAGE_TRIALS = 4
MIN_POINTS_PER_SHARD = 4096
# Fingerprints sampled per shard. This only affects how well the shards are balanced.
SAMPLE_PER_SHARD = 64
QUERIES_PER_TRAVERSAL = 2**18
COMPARISONS_PER_BLOCK = 2**20


@dataclass(frozen=True)
class Leaf:
    number: int
    members: np.ndarray


@dataclass(frozen=True)
class Node:
    vantage: np.uint64
    radius: int
    inside: "Node | Leaf"
    outside: "Node | Leaf"


def _hamming_distances(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count(points ^ other)


def build(points: np.ndarray, leaf_size: int = LEAF_SIZE) -> Node | Leaf:
    """Build a tree over distinct unsigned `points`. Leaves are numbered in order and hold indices into `points`."""
    leaf_ids, rng = count(), np.random.default_rng(0)

    def build_subtree(members: np.ndarray) -> Node | Leaf:
        if len(members) <= leaf_size:
            return Leaf(next(leaf_ids), members)
        node_points = points[members]
        # High variance in the distances leaves few points near the boundary.
        vantage = max(
            rng.choice(node_points, VANTAGE_TRIALS),
            key=lambda point: _hamming_distances(node_points, point).var(),
        )
        distances = _hamming_distances(node_points, vantage)
        radius = min(int(np.median(distances)), int(distances.max()) - 1)
        return Node(
            vantage,
            radius,
            build_subtree(members[distances <= radius]),
            build_subtree(members[distances > radius]),
        )

    return build_subtree(np.arange(len(points)))


def find_candidate_leaves(
    tree: Node | Leaf, queries: np.ndarray, reach: int
) -> Iterator[tuple[Leaf, np.ndarray]]:
    """Yield each candidate leaf with the indices of the queries that may be within `reach` bits of one of its points."""
    stack = [(tree, np.arange(len(queries)))]
    while stack:
        node, query_indices = stack.pop()
        if isinstance(node, Leaf):
            yield node, query_indices
            continue
        margins = (
            _hamming_distances(queries[query_indices], node.vantage).astype(int)
            - node.radius
        )
        children = (
            (node.inside, query_indices[margins <= reach]),
            (node.outside, query_indices[margins > -reach]),
        )
        stack += [(child, indices) for child, indices in children if len(indices)]


def find_close_pairs(
    tree: Node | Leaf, points: np.ndarray, queries: np.ndarray, reach: int
) -> Iterator[np.ndarray]:
    """Yield blocks of (query index, point index) rows for all pairs that differ in 1 to `reach` bits."""
    for leaf, query_indices in find_candidate_leaves(tree, queries, reach):
        for chunk in np.array_split(
            query_indices,
            1 + len(query_indices) * len(leaf.members) // COMPARISONS_PER_BLOCK,
        ):
            distances = _hamming_distances(
                queries[chunk, None], points[leaf.members]
            ).ravel()
            matches = np.flatnonzero(distances <= reach)
            query_offsets, point_offsets = np.divmod(
                matches[distances[matches] > 0], len(leaf.members)
            )
            yield np.column_stack([chunk[query_offsets], leaf.members[point_offsets]])


def _extract_fingerprints(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _plan_shards(fingerprints: Stored, shards: int) -> Node | Leaf:
    if shards == 1:
        return build(np.empty(0, np.uint64))
    sample_df = fingerprints.frame.sample(
        min(1.0, shards * SAMPLE_PER_SHARD / max(fingerprints.rows, 1)), seed=0
    )
    return build(np.sort(_extract_fingerprints(sample_df.toArrow())), SAMPLE_PER_SHARD)


def _find_home_shards(plan: Node | Leaf, points: np.ndarray) -> np.ndarray:
    home_shards = np.empty(len(points), np.int64)
    for leaf, members in find_candidate_leaves(plan, points, 0):
        home_shards[members] = leaf.number
    return home_shards


def _assign_shards(plan: Node | Leaf, batches: Batches) -> Batches:
    for batch in batches:
        yield batch.append_column(
            "shard", pa.array(_find_home_shards(plan, _extract_fingerprints(batch)))
        )


def _route_queries_to_shards(
    plan: Node | Leaf, reach: int, batches: Batches
) -> Batches:
    """Route each query to candidate shards from its home shard onwards; earlier shards' queries find the other pairs."""
    for block in chunk_by_weight(batches, len, QUERIES_PER_TRAVERSAL):
        rows = pa.concat_batches(block)
        points = _extract_fingerprints(rows)
        home_shards = _find_home_shards(plan, points)
        for leaf, query_indices in find_candidate_leaves(plan, points, reach):
            shard_queries = rows.take(
                query_indices[home_shards[query_indices] <= leaf.number]
            )
            yield shard_queries.append_column(
                "shard", pa.repeat(leaf.number, len(shard_queries))
            )


def _find_shard_edges(
    reach: int, entries: pa.RecordBatch, visitors: Batches
) -> Batches:
    points = np.sort(_extract_fingerprints(entries))
    tree = build(points)
    for block in chunk_by_weight(visitors, len, QUERIES_PER_TRAVERSAL):
        queries = _extract_fingerprints(pa.concat_batches(block))
        nodes, node_indices = np.unique(
            np.concatenate([queries, points]).view(np.int64), return_inverse=True
        )
        roots = np.arange(len(nodes))
        for pair_blocks in chunk_by_weight(
            find_close_pairs(tree, points, queries, reach), len, COMPARISONS_PER_BLOCK
        ):
            query_indices, point_indices = np.concatenate(pair_blocks).T
            roots = union_edges(
                roots,
                node_indices[query_indices],
                node_indices[len(queries) + point_indices],
            )
        non_root_mask = nodes != nodes[roots]
        yield pa.record_batch(
            {"a": nodes[non_root_mask], "b": nodes[roots[non_root_mask]]}
        )


def find_spanning_edges(
    fingerprints: Stored, reach: int, shards: int | None = None
) -> DataFrame:
    """Return edges (a, b) spanning the connected components formed by close pairs of distinct `fingerprints`.

    Every pair within `reach` bits is found. Each task reduces its pairs to a spanning forest, so a
    cluster of near-duplicates yields about one edge per fingerprint instead of one per pair.
    """
    shards = shards or max(
        1,
        min(fingerprints.tasks(), math.ceil(fingerprints.rows / MIN_POINTS_PER_SHARD)),
    )
    plan = _plan_shards(fingerprints, shards)
    schema = "fingerprint bigint, shard bigint"
    entries_df = fingerprints.frame.mapInArrow(partial(_assign_shards, plan), schema)
    queries_df = fingerprints.frame.mapInArrow(
        partial(_route_queries_to_shards, plan, reach), schema
    )
    return search_shards(
        entries_df,
        queries_df,
        partial(_find_shard_edges, reach),
        "a bigint, b bigint",
        shards,
    )
