"""Recommended SparkSession configuration. The jobs also run with any other session."""

from pyspark.sql import SparkSession

from threadtide import storage
from threadtide.scaling.limits import MAX_PARTITIONS

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Partial term counts are a few times larger than the compressed input text.
INPUT_BYTES_PER_PARTITION = 64 * 2**20

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "1g",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Table size metrics arrive as listener events, which are dropped if the queue is full.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # The jobs add no JARs, and an isolated session makes a network request for every class it compiles against.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def session_builder(app_name: str = "threadtide") -> SparkSession.Builder:
    """Master, memory and `spark.checkpoint.dir` are left to the caller or to spark-submit."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def configure_shuffle_partitions(spark: SparkSession, data_dir: str) -> None:
    """Scale up the initial shuffle partition count to fit the data in `data_dir`, unless it is already set.

    Adaptive query execution coalesces small partitions, but cannot split an aggregation's large ones.
    """
    num_partitions = min(
        storage.total_bytes(spark, data_dir) // INPUT_BYTES_PER_PARTITION,
        MAX_PARTITIONS,
    )
    if not spark.conf.get(INITIAL_PARTITIONS, None) and num_partitions > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(INITIAL_PARTITIONS, num_partitions)
