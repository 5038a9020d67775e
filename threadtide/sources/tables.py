"""Input table schemas and readers. Each table is a file or directory tree at `<data_dir>/<name>.parquet`."""

import re
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.types import StringType, StructType

from threadtide import storage

POST_TYPES = ("comments", "submissions")
# By default a file stream ignores files over a week older than its newest, and moving or copying can preserve mtime.
ANY_FILE_AGE = "36500d"

_POST_FIELDS = """
    forum string, forum_id string, author string, created_utc bigint, retrieved_on bigint,
    score bigint, gilded bigint, edited string, stickied boolean, distinguished string,
    author_flair_text string, author_flair_css_class string"""

SCHEMAS = {
    "forum_comments": f"""
        id string, link_id string, parent_id string, body string, {_POST_FIELDS},
        ups bigint, controversiality bigint""",
    "forum_submissions": f"""
        id string, title string, selftext string, {_POST_FIELDS},
        permalink string, url string, domain string, thumbnail string, media string,
        link_flair_text string, link_flair_css_class string, forum_subscribers string,
        num_comments bigint, is_self boolean, over_18 boolean""",
    "dump_lines": "line_id bigint, post_type string, line string",
    "post_feed": "feed_id bigint, fetched_at timestamp, post_type string, payload string",
    "csv_records": "record_id bigint, post_type string, csv_text string",
    "field_defaults": "post_type string, field_name string, ordinal int, default_json string",
    "stop_words": "word string, list_name string",
    "lemmas": "token string, lemma string",
    "watch_terms": "term string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Recursively read all Parquet files under `path`."""
    reader = spark.read.option("recursiveFileLookup", True)
    return (reader.schema(schema) if schema else reader).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def read_archive(spark: SparkSession, path: str, post_type: str) -> DataFrame:
    """Read comments or submissions. Accept 32- or 64-bit integers and cast string columns stored as other types."""
    df = read_parquet(spark, path, SCHEMAS[f"forum_{post_type}"])
    file_fields = {
        field.name: field
        for file in df.inputFiles()[:1]
        for field in _read_file_schema(spark, file)
    }
    string_cols = [
        field.name
        for field in df.schema
        if field.dataType == StringType() and field.name in file_fields
    ]
    overrides = {
        name: file_fields[name]
        for name in string_cols
        if file_fields[name].dataType != StringType()
    }
    if overrides:
        df = read_parquet(
            spark,
            path,
            StructType([overrides.get(field.name, field) for field in df.schema]),
        )
    string_casts = {name: col(name).cast("string") for name in overrides}
    return df.withColumns({"score": col("score").try_cast("int"), **string_casts})


def _read_file_schema(spark: SparkSession, file: str) -> StructType:
    return spark.read.parquet(storage.uri_to_path(file)).schema


def relative_file_path(spark: SparkSession, path: str) -> Column:
    """Return each row's source file path relative to `path`, which stays stable if the table is moved."""
    root = re.split(r"/[^/]*[*?\[{]", path)[0]
    depth = urlsplit(storage.full_uri(spark, root)).path.rstrip("/").count("/")
    return regexp_replace(
        "_metadata.file_path", rf"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}", ""
    )


def read_word_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file with one word per line into a `word` column."""
    return spark.read.text(path).toDF("word")


def stream_table(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving under `path`, using the schema of table `name`."""
    if storage.is_file(spark, path):
        # The file stream source rejects a single file path but accepts a glob that matches it.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        recursiveFileLookup=True, maxFileAge=ANY_FILE_AGE
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def spread(rows: DataFrame, source_path: str, *, splittable: bool = True) -> DataFrame:
    """Repartition `rows` if the source has too few input splits to use all cores.

    Large sources are returned unchanged to avoid shuffling their text.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return (
        rows
        if storage.has_enough_splits(spark, source_path, cores, splittable)
        else rows.repartition(cores)
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw text table with enough partitions to use all cores, since parsing costs far more than reading."""
    return spread(read_table(spark, data_dir, name), table_path(data_dir, name))


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition like `spread`, for rows read directly from non-splittable files or a micro-batch."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if rows.rdd.getNumPartitions() > cores else rows.repartition(cores)
