"""Read and parse CSV exports of comments and submissions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructType

from threadtide.functions.json_values import MAX_EPOCH_SECONDS
from threadtide.functions.text import parse_digits
from threadtide.functions.times import parse_utc_timestamp
from threadtide.sources import csv_files
from threadtide.sources.tables import POST_TYPES, SCHEMAS

# The fields of each export, in CSV column order.
EXPORT_FIELDS = {
    "comments": """
        link_id distinguished id author_flair_css_class parent_id retrieved_on ups created_utc
        forum author_flair_text score author controversiality stickied forum_id body gilded edited
        """.split(),
    "submissions": """
        forum_subscribers url edited num_comments over_18 link_flair_text permalink
        link_flair_css_class score is_self id selftext media media_embed domain distinguished
        created_utc forum forum_id thumbnail title author_flair_text author_flair_css_class author
        stickied secure_media_embed secure_media gilded
        """.split(),
}

# Default values exported for fields that are missing from older submissions.
OPTIONAL_FIELD_DEFAULTS = {
    "forum_subscribers": "0",
    "gilded": "0",
    "stickied": "False",
    "secure_media": "None",
    "secure_media_embed": "{}",
}


def _parse_export_epoch(post_type: str) -> Column:
    """Parse `created_utc`, exported as epoch seconds for comments and as a formatted timestamp for submissions."""
    created = col("created_utc")
    return (
        parse_digits(created)
        if post_type == "comments"
        else parse_utc_timestamp(created)
    )


def _cast_columns(df: DataFrame, epoch: Column) -> DataFrame:
    is_valid = col(csv_files.CORRUPT_RECORD_COLUMN).isNull() & (
        epoch <= MAX_EPOCH_SECONDS
    )
    score = parse_digits(col("score"), signed=True).try_cast("int")
    return df.withColumns({"created_utc": when(is_valid, epoch), "score": score}).drop(
        csv_files.CORRUPT_RECORD_COLUMN
    )


def parse_records(records: DataFrame, post_type: str) -> DataFrame:
    """Parse the `csv_text` of `post_type` records into columns, keeping `record_id` and casting timestamp and score.

    `created_utc` is null for records that should be rejected: embedded header rows, and records with
    the wrong number of fields or an invalid timestamp.
    """
    parsed = csv_files.parse_record(col("csv_text"), EXPORT_FIELDS[post_type])
    filtered = records.where(col("post_type") == post_type)
    return _cast_columns(
        filtered.select("record_id", inline(array(parsed))),
        _parse_export_epoch(post_type),
    )


def read_export(
    spark: SparkSession, path: str, post_type: str, line_end: str | None = None
) -> DataFrame:
    """Read the CSV files under `path`, parsed as in `parse_records`. `record_id` is unique but not consecutive."""
    raw_df = csv_files.read_csv(spark, path, EXPORT_FIELDS[post_type], line_end)
    return _cast_columns(
        raw_df.select(monotonically_increasing_id().alias("record_id"), "*"),
        _parse_export_epoch(post_type),
    )


def read_archive(spark: SparkSession, path: str, post_type: str) -> DataFrame:
    """Read valid records from the CSV files under `path`, with the Parquet archive's columns and `record_id`.

    Column names come from the header and both timestamp formats are accepted, so this reads exports
    as well as daily drops. Missing columns are filled with nulls.
    """
    names = csv_files.read_by_header(spark, path).columns
    if "created_utc" not in names:
        raise ValueError(f"the files under {path} have no header with created_utc")
    expected_cols = StructType.fromDDL(SCHEMAS[f"forum_{post_type}"]).names
    missing_cols = {
        name: lit(None).cast("string") for name in expected_cols if name not in names
    }
    raw_df = csv_files.read_csv(spark, path, names).withColumns(
        {**missing_cols, "record_id": monotonically_increasing_id()}
    )
    return _cast_columns(raw_df, coalesce(*map(_parse_export_epoch, POST_TYPES))).where(
        col("created_utc").isNotNull()
    )
