"""Batch jobs over the post feed: date-partitioned CSV extracts and incremental upserts of comments."""

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, make_date

from threadtide import storage
from threadtide.functions.times import parse_date, is_in_date_range
from threadtide.operators.forum import raw_posts, versions
from threadtide.scaling.checkpoints import Stored, store
from threadtide.sources import drops, tables
from threadtide.sources.fields import Schemas, field_names, load_schemas
from threadtide.sources.runs import Run
from threadtide.sources.upsert_table import UpsertTable

DEFAULT_FORUM = "quillmere"
DEFAULT_RUN_DATE = date(2024, 1, 16)

COMMENT_STATE_SCHEMA = """id string, link_id string, author string, body string, score int, created_utc bigint,
    retrieved_on bigint, source string, versions bigint, feed_id bigint"""
# Prefer the latest retrieval, then the feed ('feed' sorts after 'archive'). The other columns are tie-breakers.
COMMENT_PRECEDENCE = (
    "retrieved_on",
    "source",
    "feed_id",
    "score",
    "body",
    "author",
    "created_utc",
    "link_id",
)


def _extract_post_records(
    spark: SparkSession,
    data_dir: str,
    schemas: Schemas,
    forum: str,
    first_day: date | None,
    last_day: date | None,
) -> Stored:
    """Parse and materialize the posts created in the date range, with row counts per post type in `figures`."""
    records_df = raw_posts.daily_records(
        tables.read_for_parsing(spark, data_dir, "post_feed"), schemas, forum
    )
    count_exprs = {
        post_type: count_if(col("post_type") == post_type) for post_type in schemas
    }
    return store(
        records_df.where(is_in_date_range(col("created"), first_day, last_day)),
        **count_exprs,
    )


def _get_field_value(name: str, columns: list[str]) -> Column:
    """Return the value of field `name` from `cells`, or null if the field is not in the schema."""
    return (
        col("cells")[columns.index(name)]
        if name in columns
        else lit(None).cast("string")
    )


def daily_extract_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date | str = DEFAULT_RUN_DATE,
    days_back: int = 1,
    forum: str = DEFAULT_FORUM,
    schema_path: str | None = None,
) -> DataFrame:
    """Export one UTC day of posts from `forum` to CSV, conformed to their schemas.

    The target date is `days_back` days before `run_date`; scheduled runs pass "today". Posts are partitioned
    by creation date, regardless of delivery time. `cells` holds the schema's field values as strings, with
    defaults for missing fields.

    A rerun overwrites only that day's partition. Reports row counts per post type.

    Columns: feed_id, post_type, folder, cells
    """
    run = Run(spark, "daily_extract", output_dir)
    schemas = load_schemas(spark, data_dir, schema_path)
    drops.check_no_mixed_writers(spark, run.output_dir, schemas, streaming=False)
    target_date = parse_date(run_date) - timedelta(days=days_back)
    records = _extract_post_records(
        spark, data_dir, schemas, forum, target_date, target_date
    )
    for post_type, schema in schemas.items():
        drops.overwrite_day_partition(
            records.frame, run.output_dir, post_type, field_names(schema), target_date
        )
    run.report(day=target_date.isoformat(), rows_written=records.figures)
    return drops.with_date_partition_columns(records.frame).select(
        "feed_id", "post_type", drops.folder().alias("folder"), "cells"
    )


def daily_extract_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date | str | None = None,
    last_day: date | str | None = None,
    forum: str = DEFAULT_FORUM,
    schema_path: str | None = None,
) -> DataFrame:
    """Backfill the daily partitions for the whole feed or a date range, and summarize each partition.

    All days are written in one pass and each partition is fully overwritten, so the job can safely be
    interrupted and rerun. The summary is computed by reading the output files back.

    Columns: post_type, day, folder, records, posts, first_created, last_created
    """
    run = Run(spark, "daily_extract_backfill", output_dir)
    schemas = load_schemas(spark, data_dir, schema_path)
    drops.check_no_mixed_writers(spark, run.output_dir, schemas, streaming=False)
    records = _extract_post_records(
        spark, data_dir, schemas, forum, parse_date(first_day), parse_date(last_day)
    )
    written_dfs = []
    for post_type, schema in schemas.items():
        columns = field_names(schema)
        drops.overwrite_day_partitions(
            records.frame, run.output_dir, post_type, columns
        )
        field_exprs = {
            name: _get_field_value(name, columns) for name in ("id", "created_utc")
        }
        written_dfs.append(
            drops.read_day_partitions(
                spark, run.output_dir, post_type, columns
            ).withColumns(field_exprs)
        )
    run.report(rows_written=records.figures)

    created_utc = col("created_utc").cast("bigint")
    partition_date = make_date(
        *(col(name).cast("int") for name in drops.PARTITION_COLUMNS)
    )
    return (
        reduce(DataFrame.unionByName, written_dfs)
        .groupBy(
            "post_type", partition_date.alias("day"), drops.folder().alias("folder")
        )
        .agg(
            count("*").alias("records"),
            count_distinct("id").alias("posts"),
            F.min(created_utc).alias("first_created"),
            F.max(created_utc).alias("last_created"),
        )
    )


def comments_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the upsert table that `merge_feed_comments` maintains in `output_dir`."""
    merge_fn = partial(versions.newest, precedence=COMMENT_PRECEDENCE, count="versions")
    return UpsertTable(
        spark, f"{output_dir}/comments", COMMENT_STATE_SCHEMA, ["id"], merge_fn
    )


def _to_comment_states(df: DataFrame, source: str) -> DataFrame:
    return df.withColumn("score", col("score").try_cast("int")).select(
        *("id", "link_id", "author", "body", "score", "created_utc", "retrieved_on"),
        lit(source).alias("source"),
        lit(1).cast("bigint").alias("versions"),
        col("feed_id").cast("bigint"),
    )


def _append_only_table(
    spark: SparkSession, path: str, schema: str, key: str
) -> UpsertTable:
    """Return an append-only table with an extra `batch` column."""
    return UpsertTable(spark, path, f"{schema}, batch int", [key], lambda df, _: df)


def _detect_new_files(
    manifest_table: UpsertTable, path: str, batch_id: int, last_applied_id: int
) -> tuple[list[str], bool]:
    """Record a manifest of the files under `path` and return (files to load, full refresh flag).

    Normally returns the files added since batch `last_applied_id` and False. If a file has since been deleted
    or changed size, or that batch recorded no files, returns all files and True.
    """
    spark = manifest_table.spark
    listing_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    files_df = listing_df.select(
        tables.relative_file_path(spark, path).alias("file"), "length"
    )
    manifest_table.upsert(files_df.withColumn("batch", lit(batch_id)), batch_id)
    manifest_rows = (
        manifest_table.unmerged()
        .where(col("batch").isin(batch_id, last_applied_id))
        .collect()
    )
    current, previous = (
        {(row.file, row.length) for row in manifest_rows if row.batch == batch}
        for batch in (batch_id, last_applied_id)
    )
    full_refresh = not previous or not previous <= current
    return [
        path + storage.uri_to_path(file)
        for file, _ in (current if full_refresh else current - previous)
    ], full_refresh


def merge_feed_comments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    forum: str = DEFAULT_FORUM,
) -> DataFrame:
    """Upsert the feed into a table that holds the latest version of each comment.

    The latest version is the most recently retrieved one. `source` indicates whether it came from the feed or
    the archive, and `versions` counts the versions seen.

    Each run loads only new feed records and new archive files, unless archive files were replaced, which
    triggers a full refresh. Deliveries go to a write-ahead log before they are applied, so duplicates are
    skipped and any left unapplied by an interrupted run are picked up by the next run.

    Columns: id, link_id, author, body, score, created_utc, retrieved_on, source, versions
    """
    output_dir = storage.resolve_output_dir(spark, output_dir)
    target_table = comments_table(spark, output_dir)
    delivery_log = _append_only_table(
        spark, f"{output_dir}/deliveries", COMMENT_STATE_SCHEMA, "feed_id"
    )
    manifest_table = _append_only_table(
        spark, f"{output_dir}/archive_files", "file string, length bigint", "file"
    )
    batch_id = delivery_log.last_batch() + 1
    last_applied_id = target_table.last_batch()

    feed_df = tables.read_for_parsing(spark, data_dir, "post_feed").where(
        col("post_type") == "comments"
    )
    deliveries_df = _to_comment_states(
        versions.parse_deliveries(feed_df, forum).withColumnRenamed("text", "body"),
        "feed",
    )
    new_deliveries_df = deliveries_df.join(
        delivery_log.unmerged().select("feed_id"), "feed_id", "left_anti"
    )
    delivery_log.upsert(new_deliveries_df.withColumn("batch", lit(batch_id)), batch_id)

    files, full_refresh = _detect_new_files(
        manifest_table,
        tables.table_path(data_dir, "forum_comments"),
        batch_id,
        last_applied_id,
    )
    archive_df = (
        spark.read.schema(tables.SCHEMAS["forum_comments"])
        .parquet(*files)
        .withColumn("feed_id", lit(None))
    )
    pending_df = (
        delivery_log.unmerged()
        .where(col("batch") > (-1 if full_refresh else last_applied_id))
        .drop("batch")
    )
    write_fn = target_table.replace if full_refresh else target_table.upsert
    write_fn(
        pending_df.unionByName(_to_comment_states(archive_df, "archive")), batch_id
    )
    return target_table.read().drop("feed_id")
