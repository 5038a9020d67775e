"""Streaming jobs over the delivery feed. Late data is always accepted, so none of them uses a watermark."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from threadtide import storage
from threadtide.operators.forum import raw_posts, versions
from threadtide.plans.feed import DEFAULT_FORUM
from threadtide.sources import csv_files, drops, tables
from threadtide.sources.fields import field_names, load_schemas
from threadtide.sources.upsert_table import UpsertTable
from threadtide.streaming import runner
from threadtide.streaming.runner import AVAILABLE_NOW, TriggerConfig

LATEST_STATE_SCHEMA = """post_type string, id string, feed_id bigint, forum string, author string, text string,
    score int, retrieved_on bigint, deliveries bigint"""


def _read_feed_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    return tables.stream_table(
        spark,
        tables.table_path(data_dir, "post_feed"),
        "post_feed",
        pace.files_per_batch,
    )


def stream_daily_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    forum: str = DEFAULT_FORUM,
    schema_path: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Conform incoming posts to their schemas and append them to CSV output partitioned by creation date.

    Each record ends with its `feed_id`. Spark's file sink commits a batch's files only once the batch is
    complete, so reading the output returns every delivery exactly once. An output directory that already
    contains files from batch runs is rejected.

    Columns: feed_id, post_type, folder, cells
    """
    output_dir, schemas = storage.resolve_output_dir(spark, output_dir), load_schemas(
        spark, data_dir, schema_path
    )
    drops.check_no_mixed_writers(spark, output_dir, schemas, streaming=True)
    feed_df = tables.spread(
        _read_feed_stream(spark, data_dir, pace),
        tables.table_path(data_dir, "post_feed"),
    )
    records_df = raw_posts.daily_records(feed_df, schemas, forum)
    headers = {post_type: field_names(schema) for post_type, schema in schemas.items()}

    def start_query(post_type: str, columns: list[str]):
        csv_df = drops.to_partitioned_csv_rows(
            records_df, post_type, columns, "feed_id"
        )
        writer = (
            csv_df.writeStream.format("csv")
            .options(**csv_files.FILE_OPTIONS)
            .partitionBy(*drops.PARTITION_COLUMNS)
        )
        return runner.configure_stream_writer(
            writer, output_dir, post_type, pace
        ).start(f"{output_dir}/{post_type}")

    runner.await_queries(
        *(start_query(post_type, columns) for post_type, columns in headers.items())
    )
    output_dfs = [
        drops.read_day_partitions(spark, output_dir, post_type, columns, "feed_id")
        for post_type, columns in headers.items()
    ]
    return reduce(DataFrame.unionByName, output_dfs).select(
        col("feed_id").cast("bigint"),
        "post_type",
        drops.folder().alias("folder"),
        "cells",
    )


def latest_posts_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table that `stream_latest_posts` maintains in `output_dir`."""
    merge_latest = partial(
        versions.newest, precedence=["retrieved_on", "feed_id"], count="deliveries"
    )
    return UpsertTable(
        spark,
        f"{output_dir}/latest_posts",
        LATEST_STATE_SCHEMA,
        ["id", "post_type"],
        merge_latest,
    )


def stream_latest_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the `latest_posts` table with each post's latest state. Deliveries may arrive out of order.

    The latest state has the highest `retrieved_on`, with ties broken by the highest `feed_id`. Posts from
    all forums are included.

    Columns: post_type, id, feed_id, forum, author, text, score, retrieved_on, deliveries
    """
    output_dir = storage.resolve_output_dir(spark, output_dir)
    table = latest_posts_table(spark, output_dir)

    def upsert_posts(batch_df: DataFrame, batch_id: int) -> None:
        posts_df = versions.parse_deliveries(batch_df).drop("link_id", "created_utc")
        table.upsert(posts_df.withColumn("deliveries", lit(1)), batch_id)

    feed_df = _read_feed_stream(spark, data_dir, pace)
    runner.run_foreach_batch(feed_df, output_dir, "latest_posts", pace, upsert_posts)
    return table.read()
