"""Thresholds at which operators switch from their small-input plan to their large-input plan.

Both plans return the same rows. Each threshold can be overridden through its session config key.
"""

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast table.
BROADCAST_BYTES = ConfigLimit("spark.threadtide.broadcastBytes", 96 * 2**20)
# Maximum rows that a single task processes for one key or one sort.
ROWS_PER_TASK = ConfigLimit("spark.threadtide.rowsPerTask", 500_000)
# Archive file bytes per task when processing terms. The resulting time series are many times larger.
TEXT_BYTES_PER_TASK = ConfigLimit("spark.threadtide.textBytesPerTask", 16 * 2**20)
# Maximum length of a word list that is inlined in an expression instead of joined.
INLINE_WORDS = ConfigLimit("spark.threadtide.inlineWords", 5_000)
# Side length of the square tiles used to partition pairwise comparisons of documents or series.
TILE_ROWS = ConfigLimit("spark.threadtide.tileRows", 256)
# A broadcast is held as rows, a hash table and blocks at once, and several broadcasts may share the heap.
HEAP_BYTES_PER_BROADCAST_BYTE = 32
# Beyond this, tracking shuffle blocks costs more than letting larger partitions spill.
MAX_PARTITIONS = 100_000


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the `BROADCAST_BYTES` threshold, reduced if the driver heap is too small to build such a broadcast."""
    max_heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return min(
        BROADCAST_BYTES.of(spark), max_heap_bytes // HEAP_BYTES_PER_BROADCAST_BYTE
    )


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return the partition count for `num_rows`, capped at `MAX_PARTITIONS` but at least the default parallelism."""
    num_partitions = min(math.ceil(num_rows / ROWS_PER_TASK.of(spark)), MAX_PARTITIONS)
    return max(num_partitions, spark.sparkContext.defaultParallelism)
