"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from threadtide.scaling.checkpoints import Stored, store, store_as_files
from threadtide.scaling.joins import lookup_join

PASSES_PER_FILE_WRITE = 3


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: the node with the lowest seeded hash among itself and its neighbours."""

    def sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("draw"), col(node_col).alias("node")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key("a"), sort_key("b")).alias("ticket"),
    )
    return endpoints.groupBy("node").agg(F.min("ticket")["node"].alias("component"))


def _relabel(df: DataFrame, column: str, labels: Stored) -> DataFrame:
    """Replace the nodes in `column` with their component labels, leaving unmatched nodes unchanged."""
    labelled_df = lookup_join(
        df.withColumnRenamed(column, "node"), labels, "node", "left"
    )
    return labelled_df.withColumn(column, coalesce("component", "node")).select(
        *df.columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every endpoint of the undirected `edges` (a, b).

    A component is labelled by one of its nodes. Each pass contracts nodes into their leaders, which
    shrinks any graph, including long chains, by a constant factor in expectation. All steps are partial
    aggregations and skew-safe joins, so high-degree nodes do not cause data skew.
    """
    remaining_edges = store(edges.select("a", "b"))
    contractions: list[Stored] = []
    while remaining_edges.rows or not contractions:
        leaders = store(_choose_leaders(remaining_edges.frame, seed=len(contractions)))
        contractions.append(leaders)
        contracted_edges = _relabel(
            _relabel(remaining_edges.frame, "a", leaders), "b", leaders
        )
        cross_edges = contracted_edges.where(col("a") != col("b"))
        checkpoint = (
            store if len(contractions) % PASSES_PER_FILE_WRITE else store_as_files
        )
        remaining_edges = checkpoint(
            cross_edges.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )

    labels = contractions.pop()
    for contraction in reversed(contractions):
        resolved_df = _relabel(
            contraction.frame.toDF("member", "leader"), "leader", labels
        )
        labels = contraction.bounding(resolved_df.toDF("node", "component"))
    return labels.frame
