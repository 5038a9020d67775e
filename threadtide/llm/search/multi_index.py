"""Approximate nearest neighbour search by Euclidean distance, using an inverted multi-index.

Each row is assigned to a cell. Entries are ordered by cell and split into equal-sized shards, so a
skewed cell spans multiple shards. A query probes its nearest cells, and their entries are reranked
by exact distance. The required search depth (number of entries scanned) depends on how clustered
the data is, so it is calibrated against brute-force search rather than fixed.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from threadtide.llm.common.batches import Batches, limit_arrow_batch_bytes
from threadtide.llm.common.shard_search import search_shards
from threadtide.llm.search.codebooks import Codebooks
from threadtide.scaling.checkpoints import Stored, store
from threadtide.scaling.ranking import top_n_per_group

log = logging.getLogger(__name__)

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
ENTRIES_PER_CELL = 8
# Caps the cell size array, which every task holds in memory, at 32 MB.
MAX_CENTROIDS = 2048
# Reranking this few entries is cheap, and protects recall for queries harder than the calibration sample.
MIN_ENTRIES_PER_NEIGHBOUR = 40


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching a multi-index.

    Attributes:
        recall: Target fraction of true nearest neighbours to retrieve.
        sample_numbers: Size of the centroid training sample, in elements (vectors * dimensions).
        trial_queries: Number of rows searched by brute force to calibrate the search depth.
        shard_numbers: Maximum number of vector elements per shard.
    """

    recall: float = 0.97
    sample_numbers: int = 2**21
    trial_queries: int = 128
    shard_numbers: int = 2**19
    seed: int = 0


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(len(batch), -1)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors_df = df.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    return vectors_df.where(
        isnotnull("vec_id") & is_finite & exists("vector", lambda x: x != 0)
    )


def _sample_vectors(
    vectors_df: DataFrame, row_count: int, sample_size: int, seed: int
) -> pa.RecordBatch:
    """Sample up to `sample_size` of the `row_count` rows deterministically, regardless of partitioning."""
    sample_key = pmod(xxhash64(lit(seed), "vec_id", "vector"), lit(row_count))
    # Prefilter to avoid each task sending `sample_size` rows. With heavily duplicated data the
    # filter may match nothing, so fall back to the full input.
    for candidates_df in (vectors_df.where(sample_key < 2 * sample_size), vectors_df):
        if (
            sample := candidates_df.orderBy(sample_key, "vec_id")
            .limit(sample_size)
            .toArrow()
            .to_batches()
        ):
            return pa.concat_batches(sample)
    raise ValueError("there are no vectors to sample")


def _rerank(entries: pa.RecordBatch, queries: Batches, k: int) -> Batches:
    """Yield each query's `k` nearest entries in one shard, restricted to the query's `cells` unless that is null."""
    vectors = _to_matrix(entries)
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()

    def find_top_k(
        query_id: int, query: np.ndarray, probed_cells: pa.Array | None
    ) -> pa.RecordBatch:
        candidates = np.flatnonzero(
            (ids != query_id) & (probed_cells is None or np.isin(cells, probed_cells))
        )
        diffs = vectors[candidates]
        diffs -= query
        scores = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        top_k = np.flatnonzero(
            scores <= (np.partition(scores, k)[k] if len(scores) > k else np.inf)
        )
        top_k = top_k[np.lexsort((ids[candidates[top_k]], scores[top_k]))[:k]]
        neighbours = {
            "vec_id": ids[candidates[top_k]],
            "cell": cells[candidates[top_k]],
            "score": scores[top_k],
        }
        return pa.record_batch(
            {"query_id": np.full(len(top_k), query_id), **neighbours}
        )

    for batch in queries:
        probed_cells = (cell_list.values for cell_list in batch["cells"])
        yield pa.concat_batches(
            list(
                map(
                    find_top_k,
                    batch["vec_id"].to_pylist(),
                    _to_matrix(batch),
                    probed_cells,
                )
            )
        )


def _group_cells_by_shard(
    cells: np.ndarray, cell_offsets: np.ndarray, rows_per_shard: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard that overlaps `cells`, together with the cells it overlaps."""
    cells = np.sort(cells)
    first_shards = cell_offsets[cells] // rows_per_shard
    last_shards = (cell_offsets[cells + 1] - 1) // rows_per_shard
    shard_ranges = set(zip(first_shards.tolist(), last_shards.tolist()))
    for shard in {
        shard for first, last in shard_ranges for shard in range(first, last + 1)
    }:
        yield shard, cells[
            np.searchsorted(last_shards, shard) : np.searchsorted(
                first_shards, shard, "right"
            )
        ]


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index. `entries` (vec_id, vector, cell) holds every indexed row."""

    entries: Stored
    codebooks: Codebooks
    cell_sizes: np.ndarray
    dimensions: int
    settings: IndexSettings

    @classmethod
    def build(
        cls, df: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "MultiIndex | None":
        """Build an index from the valid rows of `df` (vec_id, embedding), or return None if there are none."""
        limit_arrow_batch_bytes(df.sparkSession)
        valid_df = _filter_valid_vectors(df)
        most_common_size = (
            valid_df.groupBy(size("vector").alias("size"))
            .count()
            .orderBy(desc("count"), "size")
            .first()
        )
        if most_common_size is None:
            return None
        dimensions, row_count = most_common_size
        vectors_df = valid_df.where(size("vector") == dimensions)
        sample = _sample_vectors(
            vectors_df,
            row_count,
            max(1, settings.sample_numbers // dimensions),
            settings.seed,
        )
        num_centroids = min(
            math.ceil(math.sqrt(row_count / ENTRIES_PER_CELL)), MAX_CENTROIDS
        )
        codebooks = Codebooks.fit(_to_matrix(sample), num_centroids, settings.seed)

        def assign_cells(batches: Batches) -> Batches:
            for batch in batches:
                yield batch.append_column(
                    "cell", pa.array(codebooks.cells(_to_matrix(batch)))
                )

        entries = store(
            vectors_df.mapInArrow(
                assign_cells, "vec_id bigint, vector array<double>, cell bigint"
            )
        )
        cell_counts = entries.frame.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(codebooks.cell_count, np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(entries, codebooks, cell_sizes, dimensions, settings)

    def _search(self, queries_df: DataFrame, k: int, depth: int | None) -> DataFrame:
        codebooks = self.codebooks
        cell_sizes = self.cell_sizes
        cell_offsets = np.append(0, np.cumsum(self.cell_sizes))
        parallelism = queries_df.sparkSession.sparkContext.defaultParallelism
        rows_per_shard = math.ceil(
            min(
                self.settings.shard_numbers / self.dimensions,
                self.entries.rows / parallelism,
            )
        )
        num_shards = math.ceil(self.entries.rows / rows_per_shard)

        @arrow_udf("bigint")
        def assign_shard(cells: pa.Array, salts: pa.Array) -> pa.Array:
            return pa.array(
                (cell_offsets[cells] + salts.to_numpy() % cell_sizes[cells])
                // rows_per_shard
            )

        def route_queries(batches: Batches) -> Batches:
            for batch in batches:
                for row_index, query in enumerate(_to_matrix(batch)):
                    if depth is None:
                        cells_by_shard = dict.fromkeys(range(num_shards))
                    else:
                        cells_by_shard = dict(
                            _group_cells_by_shard(
                                codebooks.probe(query, cell_sizes, depth),
                                cell_offsets,
                                rows_per_shard,
                            )
                        )
                    routed_batch = batch.take(
                        [row_index] * len(cells_by_shard)
                    ).append_column("shard", pa.array(cells_by_shard.keys()))
                    yield routed_batch.append_column(
                        "cells", pa.array(cells_by_shard.values(), pa.list_(pa.int64()))
                    )

        def rerank(entries: pa.RecordBatch, shard_queries: Batches) -> Batches:
            return _rerank(entries, shard_queries, k)

        # Salt by row position so that even duplicate rows spread across shards. The entries are
        # checkpointed, so positions are stable across retries.
        salted_df = self.entries.frame.withColumn(
            "draw", xxhash64(monotonically_increasing_id())
        )
        candidates_df = search_shards(
            salted_df.select(
                *self.entries.frame.columns, assign_shard("cell", "draw").alias("shard")
            ),
            queries_df.mapInArrow(
                route_queries,
                "vec_id bigint, vector array<double>, shard bigint, cells array<bigint>",
            ),
            rerank,
            "query_id bigint, vec_id bigint, cell bigint, score double",
            min(num_shards, self.entries.tasks(growth=self.dimensions)),
        )
        return top_n_per_group(candidates_df, ["query_id"], ["score", "vec_id"], k)

    def calibrate(self, k: int) -> int:
        """Return the number of entries a top-`k` search must scan to reach the target recall on sampled queries."""
        vectors_df = self.entries.frame.select("vec_id", "vector")
        settings = self.settings
        queries = _sample_vectors(
            vectors_df, self.entries.rows, settings.trial_queries, settings.seed + 1
        )
        queries = queries.take(np.unique(queries["vec_id"], return_index=True)[1])
        ground_truth = self._search(
            vectors_df.sparkSession.createDataFrame(pa.table(queries)), k, None
        ).toArrow()
        query_ids, cells, scores = (
            ground_truth[name].to_numpy() for name in ("query_id", "cell", "score")
        )
        depths = []
        for query_id, query in zip(queries["vec_id"].to_pylist(), _to_matrix(queries)):
            # Exclude exact duplicates of the query: they are found immediately and would bias the depth downwards.
            neighbour_cells = cells[(query_ids == query_id) & (scores > 0)]
            distances = self.codebooks.cell_distances(query)
            depths += [
                self.cell_sizes[distances <= distances[cell]].sum()
                for cell in neighbour_cells
            ]
        depth = int(
            np.quantile(depths or [self.entries.rows], settings.recall, method="higher")
        )
        log.info(
            "searches see %d of %d entries for a recall of %.2f",
            depth,
            self.entries.rows,
            settings.recall,
        )
        return max(depth, MIN_ENTRIES_PER_NEIGHBOUR * k)

    def search(self, queries_df: DataFrame, k: int, depth: int | None) -> DataFrame:
        """Return each query's `k` nearest neighbours, probing enough cells to cover `depth` entries (all if None)."""
        valid_df = _filter_valid_vectors(queries_df).where(
            size("vector") == self.dimensions
        )
        deduplicated = store(
            valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
        )
        repartitioned_df = deduplicated.frame.repartition(
            deduplicated.tasks(growth=self.dimensions)
        )
        return self._search(repartitioned_df, k, depth).select(
            "query_id", col("place").alias("rank"), "vec_id", "score"
        )


def find_nearest_neighbours(
    df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours in `df` for each query, as (query_id, rank, vec_id, score).

    Both inputs need `vec_id` and `embedding`; other columns are ignored. `score` is the exact distance
    in double precision, ties are broken by the smaller id, and rows with the query's id are excluded.
    Duplicate rows count as separate candidates. Queries are deduplicated by id, keeping the
    lexicographically smallest vector.

    A row is skipped if its id or vector is null, or if the vector is all zeros, contains a null or
    non-finite value, or does not have the most common length. If no valid rows remain, the result is empty.
    """
    index = MultiIndex.build(df, settings)
    if index is None:
        return df.sparkSession.createDataFrame([], RESULT_SCHEMA)
    return index.search(queries_df, k, index.calibrate(k))
