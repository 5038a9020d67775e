"""Connected components using distributed union-find.

Each task runs union-find in memory on one partition of edges, giving each node one root per
partition. A node with several roots links those roots, and these links form the smaller graph for
the next pass. Edges are partitioned round-robin, so high-degree nodes do not cause skew: a node has
at most one row per partition, regardless of its degree. Roots are chosen in pseudo-random order, so
long chains shrink by a constant factor per pass, regardless of node numbering.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from threadtide.llm.common.batches import Batches
from threadtide.scaling.checkpoints import Stored, ensure_materialized, store
from threadtide.scaling.joins import lookup_join
from threadtide.scaling.limits import ROWS_PER_TASK


def union_edges(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each edge (`a`, `b`) and return the updated `roots`, which maps each node to the minimum of its set."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        parents = roots.copy()
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, parents):
            roots, parents = parents, parents[parents]
    return roots


def _compute_block_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    node_indices = endpoints.indices.to_numpy()
    node_hashes = np.empty(len(endpoints.dictionary), np.int64)
    node_hashes[node_indices] = np.concatenate([edges["draw_a"], edges["draw_b"]])
    hash_order = np.argsort(node_hashes)
    a, b = np.argsort(hash_order)[node_indices].reshape(2, -1)
    nodes = endpoints.dictionary.take(hash_order)
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(union_edges(np.arange(len(nodes)), a, b))}
    )


def _union_edge_blocks(edges_df: DataFrame, count: int) -> Stored:
    """Run union-find per partition. Return each `node` with its first root as `component` and the rest as `others`."""
    rows_per_task = ROWS_PER_TASK.of(edges_df.sparkSession)
    node_type = edges_df.schema["a"].dataType.simpleString()

    def compute_partition_roots(batches: Batches) -> Batches:
        # Process the whole partition at once so retries produce the same roots regardless of edge order.
        if partition_batches := list(batches):
            yield _compute_block_roots(pa.concat_batches(partition_batches))

    roots = sort_array(collect_set(struct(xxhash64("root"), "root")))["root"]
    other_roots = F.slice("roots", 2, size("roots"))
    return store(
        edges_df.repartition(max(1, math.ceil(count / rows_per_task)))
        .select("a", "b", xxhash64("a").alias("draw_a"), xxhash64("b").alias("draw_b"))
        .mapInArrow(compute_partition_roots, f"node {node_type}, root {node_type}")
        .groupBy("node")
        .agg(roots.alias("roots"))
        .select(
            "node", col("roots")[0].alias("component"), other_roots.alias("others")
        ),
        ties=F.sum(size("others")),
    )


def with_component(df: DataFrame, node_col: str, labels: Stored) -> DataFrame:
    """Add the `component` label for the node in `node_col`. Unlabelled nodes form their own component."""
    labelled_df = lookup_join(
        df.withColumn("node", col(node_col)), labels, "node", "left"
    )
    return labelled_df.select(
        *df.columns, coalesce("component", "node").alias("component")
    )


def connected_components(edges: DataFrame | Stored) -> Stored:
    """Return (node, component) for every endpoint of the undirected `edges` (a, b).

    Node ids must be non-null numbers or strings. Each component is labelled with one of its node ids.
    """
    edges = ensure_materialized(edges)
    passes = [_union_edge_blocks(edges.frame, edges.rows)]
    while num_root_edges := passes[-1].figures["ties"]:
        root_edges_df = passes[-1].frame.select(
            col("component").alias("a"), explode("others").alias("b")
        )
        passes.append(_union_edge_blocks(root_edges_df.distinct(), num_root_edges))

    labels = passes.pop().select("node", "component")
    for previous_pass in reversed(passes):
        members_df = previous_pass.frame.select(
            col("node").alias("member"), col("component").alias("root")
        )
        resolved_df = with_component(members_df, "root", labels)
        labels = store(resolved_df.select(col("member").alias("node"), "component"))
    return labels


def with_min_member(df: DataFrame, member_col: str) -> DataFrame:
    """Add a `first` column with the minimum of `member_col` in each row's `component`."""
    component_stats_df = df.groupBy("component").agg(
        F.min(member_col).alias("first"), F.count("*").alias("members")
    )
    multi_member_df = component_stats_df.where(col("members") > 1).drop("members")
    return lookup_join(df, multi_member_df, "component", "left").withColumn(
        "first", coalesce("first", member_col)
    )
