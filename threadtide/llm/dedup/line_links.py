"""Cluster lines that share MinHash buckets by their exact similarity.

No match within a bucket is missed, but large buckets never need an all-pairs comparison.

1. Compare each line with its bucket's leader. This clusters near-duplicates in linear time.
2. Compare the *unresolved* lines, those still outside their leader's component, with every line
   in their bucket.
3. If a bucket has many unresolved lines, as with templated text, use prefix filtering on their
   rarest shingles instead (Bayardo, Ma and Srikant, 2007).

Each step builds *candidate groups* (the `circle` column), whose *probes* are compared with every
member. A group is split into tiles of bounded text size, and a tile emits at most one edge per line.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    concat,
    count_if,
    explode,
    explode_outer,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from threadtide.llm.common.batches import Batches, as_list, chunk_by_weight
from threadtide.llm.common.union_find import connected_components, with_component
from threadtide.llm.dedup.minhash import LineMatchRule, ShingleSets, distinct_shingles
from threadtide.scaling.checkpoints import Stored, store
from threadtide.scaling.joins import lookup_join
from threadtide.scaling.limits import TILE_ROWS

# For tile sizing, a line counts as one row plus one per this many characters.
CHARS_PER_TILE_ROW = 1024
LINKS_PER_BATCH = 10_000
# A bucket is compared directly if its unresolved lines fit in this many rows of tiles.
MAX_UNRESOLVED_TILES = 4
# Prevents floating-point error from shortening a prefix.
FLOAT_TOLERANCE = 1e-9
# Approximate number of shingles in a templated line, used to size tasks.
TYPICAL_SHINGLE_COUNT = 64


def _find_tile_edges(
    rows: list[tuple], rule: LineMatchRule
) -> Iterator[tuple[int, int]]:
    """Yield edges from the component of each probe in a tile to the components of its matching lines."""
    *_, is_probe, labels, lines = zip(*rows)
    if not any(is_probe) or len(set(labels)) == 1:
        return
    shingles = ShingleSets(list(lines), rule.shingle_chars)
    labels = np.array(labels)
    for probe_index in np.flatnonzero(is_probe):
        probe_label = int(labels[probe_index])
        for match_label in set(
            labels[shingles.similarities(probe_index) >= rule.threshold].tolist()
        ) - {probe_label}:
            labels[labels == match_label] = probe_label
            yield probe_label, match_label


def _in_tiles(members: DataFrame) -> DataFrame:
    """Replicate members across their group's (row, column) tiles so each probe shares a tile with every line."""
    tile_size = TILE_ROWS.of(members.sparkSession)

    def count_slices(weight: Column) -> Column:
        return ceil(F.sum(least(weight, lit(tile_size))) / tile_size)

    grid_sizes = members.groupBy("circle").agg(
        count_slices(col("weight") * col("is_probe").cast("int")).alias("rows"),
        count_slices(col("weight")).alias("columns"),
    )
    num_rows, num_columns = (greatest(name, lit(1)) for name in ("rows", "columns"))
    assigned_row, assigned_column = (
        pmod("line_key", count) for count in (num_rows, num_columns)
    )

    def make_tile(row: Column, column: Column) -> Column:
        return struct(row.alias("row"), column.alias("column"))

    column_tiles = transform(
        sequence(lit(0), num_rows - 1), lambda row: make_tile(row, assigned_column)
    )
    row_tiles = transform(
        array_remove(sequence(lit(0), num_columns - 1), assigned_column),
        lambda column: make_tile(assigned_row, column),
    )
    return (
        lookup_join(members, grid_sizes.where(col("columns") > 1), "circle", "left")
        .select(
            "*",
            inline(
                when(col("is_probe"), concat(column_tiles, row_tiles)).otherwise(
                    column_tiles
                )
            ),
        )
        .withColumn("is_probe", col("is_probe") & (col("row") == assigned_row))
    )


def _compare(members: DataFrame, lines: Stored, rule: LineMatchRule) -> Stored:
    """Compare each candidate group's probes with all its members and return edges (a, b) between components.

    `members` must have the columns `circle`, `line_key`, `weight`, `component` and `is_probe`.
    """

    def compare_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*map(as_list, batch.columns)))
        edges = (
            edge
            for _, tile_rows in groupby(rows, itemgetter(0, 1, 2))
            for edge in _find_tile_edges(list(tile_rows), rule)
        )
        for chunk in chunk_by_weight(edges, lambda edge: 1, LINKS_PER_BATCH):
            yield pa.record_batch(list(np.array(chunk).T), ["a", "b"])

    members = store(
        members.select("circle", "line_key", "weight", "component", "is_probe")
    )
    tile_keys = ["circle", "row", "column"]
    return store(
        lookup_join(
            _in_tiles(members.frame), lines.select("line_key", "line"), "line_key"
        )
        .repartition(members.tasks(), *tile_keys)
        .sortWithinPartitions(*tile_keys)
        .select(*tile_keys, "is_probe", "component", "line")
        .mapInArrow(compare_partition, "a bigint, b bigint")
    )


def _build_bucket_memberships(lines: Stored) -> DataFrame:
    """Return (bucket, line_key, weight, leader, size) for each line in each bucket.

    The most frequent line is the bucket's leader, since the others tend to be variants of it.
    """
    weighted_lines = lines.frame.withColumn(
        "weight", 1 + floor(length("line") / CHARS_PER_TILE_ROW)
    )
    leader_priority = struct("copies", size("buckets"), "line_key").alias("standing")
    members = weighted_lines.select(
        "line_key", "weight", leader_priority, explode("buckets").alias("bucket")
    )
    leaders = members.groupBy("bucket").agg(
        F.max("standing")["line_key"].alias("leader"), F.count("*").alias("size")
    )
    return store(lookup_join(members.drop("standing"), leaders, "bucket")).frame


def _find_unresolved_groups(members: DataFrame, **aggregations: Column) -> DataFrame:
    """Return the candidate groups that still span multiple components, with the given `aggregations`."""
    is_split = (F.min("component") != F.max("component")).alias("is_split")
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    return (
        members.groupBy("circle")
        .agg(is_split, *agg_exprs)
        .where("is_split")
        .drop("is_split")
    )


def _regroup_by_rare_shingles(
    members: DataFrame, lines: Stored, rule: LineMatchRule
) -> DataFrame:
    """Regroup `members` by prefix filtering, so each probe shares a group with every member it matches.

    Matching lines differ in few shingles, so their rarest shared shingle is among the rarest of each.
    At a threshold of 0.8, it is in the rarest fifth for the longer line and the rarest ninth for the shorter.
    """
    distinct_members = store(
        members.groupBy("line_key", "weight", "component").agg(
            F.max("is_probe").alias("is_stray")
        )
    )
    member_texts = distinct_members.frame.join(
        lines.frame.select("line_key", "line"), "line_key"
    )
    repartitioned = member_texts.repartition(
        distinct_members.tasks(growth=TYPICAL_SHINGLE_COUNT), "line_key"
    )
    shingle = explode_outer(distinct_shingles(col("line"), rule.shingle_chars)).alias(
        "circle"
    )
    line_shingles = store(
        repartitioned.select(*distinct_members.frame.columns, shingle).withColumn(
            "circle", xxhash64("circle")
        )
    ).frame

    line_window = Window.partitionBy("line_key")
    suffix_fraction = 1 - (
        row_number().over(line_window.orderBy("count", "circle")) - 1
    ) / F.count("*").over(line_window)
    prefix_shingles = store(
        lookup_join(line_shingles, line_shingles.groupBy("circle").count(), "circle")
        .withColumn("share", suffix_fraction + FLOAT_TOLERANCE)
        .where((col("share") >= rule.threshold) & (col("count") > 1))
        .withColumn(
            "may_be_shorter", col("share") >= 2 * rule.threshold / (1 + rule.threshold)
        )
    ).frame
    # Every relevant pair includes an unresolved line and a shorter line, so probe with whichever set is smaller.
    group_counts = _find_unresolved_groups(
        prefix_shingles, strays=count_if("is_stray"), shorter=count_if("may_be_shorter")
    )
    is_probe = when(col("strays") < col("shorter"), col("is_stray")).otherwise(
        col("may_be_shorter")
    )
    return lookup_join(
        prefix_shingles, group_counts.where(least("strays", "shorter") > 0), "circle"
    ).withColumn("is_probe", is_probe)


def _build_unresolved_candidate_groups(
    members: DataFrame, components: Stored, lines: Stored, rule: LineMatchRule
) -> DataFrame:
    # Leaders have already been compared with their buckets, so buckets of size two need no more work.
    non_leaders = members.where((col("size") > 2) & (col("line_key") != col("leader")))
    with_leader_component = with_component(
        non_leaders, "leader", components
    ).withColumnsRenamed({"component": "led", "bucket": "circle"})
    labeled_members = with_component(
        with_leader_component, "line_key", components
    ).withColumn("is_probe", col("component") != col("led"))

    is_oversized = count_if("is_probe") > MAX_UNRESOLVED_TILES * TILE_ROWS.of(
        members.sparkSession
    )
    unresolved_buckets = store(
        _find_unresolved_groups(labeled_members, is_crowded=is_oversized),
        crowded=count_if("is_crowded"),
    )
    candidate_groups = lookup_join(labeled_members, unresolved_buckets, "circle")
    if not unresolved_buckets.figures["crowded"]:
        return candidate_groups
    regrouped = _regroup_by_rare_shingles(
        candidate_groups.where("is_crowded"), lines, rule
    )
    return candidate_groups.where(~col("is_crowded")).unionByName(
        regrouped, allowMissingColumns=True
    )


def group_lines(lines: Stored, rule: LineMatchRule) -> Stored:
    """Cluster `lines` (line_key, line, buckets, copies) and return (node, component) for each matched line key."""
    members = _build_bucket_memberships(lines)
    leader_groups = members.select(
        col("leader").alias("circle"), "line_key", "weight"
    ).distinct()
    candidate_groups = leader_groups.withColumns(
        {"component": col("line_key"), "is_probe": col("line_key") == col("circle")}
    )
    leader_edges = _compare(candidate_groups, lines, rule)
    components = connected_components(leader_edges)
    remaining_edges = _compare(
        _build_unresolved_candidate_groups(members, components, lines, rule),
        lines,
        rule,
    )
    return (
        connected_components(leader_edges.frame.union(remaining_edges.frame))
        if remaining_edges.rows
        else components
    )
