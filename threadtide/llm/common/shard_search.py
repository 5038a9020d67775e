"""Search a sharded index where each shard fits in a single task's memory."""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from threadtide.llm.common.batches import Batches, runs

Searcher = Callable[[pa.RecordBatch, Batches], Batches]


def _split_by_turn(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        sort_keys = batch["turn"].to_numpy()
        yield from ((int(sort_keys[run.start]), batch[run]) for run in runs(sort_keys))


def search_shards(
    entries_df: DataFrame,
    queries_df: DataFrame,
    search_fn: Searcher,
    schema: str,
    num_partitions: int,
) -> DataFrame:
    """Apply `search_fn(entries, queries)` to each shard. Both DataFrames need a zero-based `shard` column.

    Only the index entries are held in memory. Queries are streamed after them, so their count is not limited.
    """

    def search_partition(batches: Batches) -> Batches:
        loaded_shard, shard_entries = None, None
        for sort_key, keyed_batches in groupby(_split_by_turn(batches), itemgetter(0)):
            shard, is_query = divmod(sort_key, 2)
            shard_batches = map(itemgetter(1), keyed_batches)
            if not is_query:
                loaded_shard = shard
                shard_entries = pa.concat_batches(list(shard_batches))
            elif shard == loaded_shard:
                yield from search_fn(shard_entries, shard_batches)

    sort_key = 2 * col("shard").cast("bigint")
    combined_df = entries_df.withColumn("turn", sort_key).unionByName(
        queries_df.withColumn("turn", sort_key + 1), allowMissingColumns=True
    )
    return (
        combined_df.repartition(num_partitions, "shard")
        .sortWithinPartitions("turn")
        .mapInArrow(search_partition, schema)
    )
