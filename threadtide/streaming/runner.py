"""Helpers for running restartable streaming queries.

Checkpoints are stored alongside the job's results. A later run with the same output directory
resumes with the unprocessed files, whether the previous run finished or was interrupted.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from threadtide.sources.tables import ensure_min_partitions

POLL_SECONDS = 1


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    files_per_batch: maximum number of files per micro-batch; defaults to all available files
    every: processing-time trigger interval for a long-running query, such as "10 minutes"; by default
        the query stops after processing the files available when it started
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


def configure_stream_writer(
    writer: DataStreamWriter, output_dir: str, name: str, pace: TriggerConfig
) -> DataStreamWriter:
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    return writer.option("checkpointLocation", f"{output_dir}/progress/{name}").trigger(
        **trigger
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()


def run_foreach_batch(
    stream_df: DataFrame,
    output_dir: str,
    name: str,
    pace: TriggerConfig,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Call `handler(df, batch_id)` for each micro-batch. The last batch may be replayed after a restart."""
    writer = stream_df.writeStream.foreachBatch(
        lambda df, batch_id: handler(ensure_min_partitions(df), batch_id)
    )
    await_queries(configure_stream_writer(writer, output_dir, name, pace).start())
