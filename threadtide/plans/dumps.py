"""Jobs that profile and convert the bulk dumps and CSV exports.

Dump jobs read the `dump_lines` table by default. To read files instead, pass `dump_paths`, a mapping
from post type to a JSON Lines file or directory (uncompressed or zstd-compressed).
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from threadtide.operators.forum import posts, raw_posts
from threadtide.scaling.checkpoints import store
from threadtide.sources import csv_files, exports
from threadtide.sources.dumps import read_dumps
from threadtide.sources.fields import load_schemas
from threadtide.sources.runs import Run
from threadtide.sources.tables import POST_TYPES, read_for_parsing

DumpPaths = Mapping[str, str] | None

EXPORT_SUMMARY_FIELDS = """id created_utc author title selftext score edited stickied gilded forum_subscribers
    link_flair_text""".split()
TABLE_SUMMARY_FIELDS = "id author body created_utc retrieved_on score gilded edited stickied distinguished".split()


def _filter_with_metrics(
    df: DataFrame, is_valid: Column
) -> tuple[DataFrame, Observation]:
    """Return the valid rows and an Observation that collects `read` and `rejected` counts during the write."""
    observation = Observation()
    observed_df = df.observe(
        observation, count("*").alias("read"), count_if(~is_valid).alias("rejected")
    )
    return observed_df.where(is_valid), observation


def dump_line_audit(
    spark: SparkSession, data_dir: str, *, dump_paths: DumpPaths = None
) -> DataFrame:
    """Count valid, undated and unreadable lines, and report the time range of the valid ones.

    A line is unreadable if it is not exactly one JSON object, and undated if its `created_utc` is neither a
    number nor a string of digits.

    Columns: post_type, status, line_count, first_line_id, first_created, last_created
    """
    return raw_posts.audit_lines(
        raw_posts.parse_json_lines(
            read_dumps(spark, data_dir, dump_paths), "line", keep_bad=True
        )
    )


def dump_attribute_frequency(
    spark: SparkSession, data_dir: str, *, dump_paths: DumpPaths = None
) -> DataFrame:
    """Profile the frequency and year range of each raw post field to inform schema design.

    `present` counts posts that have the top-level key, and `filled` counts those where its value is non-null.

    Columns: post_type, attribute, present, filled, first_year, last_year
    """
    return raw_posts.attribute_frequency(
        raw_posts.parse_json_lines(read_dumps(spark, data_dir, dump_paths), "line")
    )


def dump_schema_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    dump_paths: DumpPaths = None,
    schema_path: str | None = None,
) -> DataFrame:
    """Report schema drift in the raw posts, grouped by distinct combination of missing and extra fields.

    Columns: post_type, missing, extra, line_count, first_line_id
    """
    parsed_df = raw_posts.parse_json_lines(
        read_dumps(spark, data_dir, dump_paths), "line"
    )
    return raw_posts.schema_drift(parsed_df, load_schemas(spark, data_dir, schema_path))


def normalize_dump_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    dump_paths: DumpPaths = None,
    schema_path: str | None = None,
) -> DataFrame:
    """Rewrite the dumps as JSON Lines with the schema's fields, using defaults for missing or null values.

    Values keep their JSON types. `defaulted` lists the fields set to their default, and `dropped` lists the
    fields removed.

    Writes to a new run directory, partitioned by post type, and reports read and rejected line counts.

    Columns: line_id, post_type, doc, defaulted, dropped
    """
    run = Run(spark, "normalize_dump", output_dir)
    parsed_df = raw_posts.parse_json_lines(
        read_dumps(spark, data_dir, dump_paths), "line", keep_bad=True
    )
    valid_df, observation = _filter_with_metrics(parsed_df, col("fields").isNotNull())
    normalized_df = store(
        raw_posts.normalize(valid_df, load_schemas(spark, data_dir, schema_path))
    ).frame
    normalized_df.select("post_type", "doc").write.partitionBy("post_type").text(
        run.path("normalized")
    )
    run.report(lines=observation.get)
    return normalized_df


def dump_to_csv_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    input_path: str | None = None,
    fields: Sequence[str] = tuple(exports.EXPORT_FIELDS["submissions"]),
) -> DataFrame:
    """Export `fields` from the submissions dump, or from the files at `input_path`, to CSV.

    Timestamps are written in a human-readable format and nulls as "None". A line is rejected if it has no
    valid timestamp or is missing a required field. The few fields that only newer submissions have are optional.

    Writes `submissions` to a new run directory and reports read and rejected line counts. Returns the summary
    fields of each exported line.

    Columns: line_id, id, created_utc, author, title, selftext, score, edited, stickied, gilded,
    forum_subscribers, link_flair_text
    """
    run = Run(spark, "dump_to_csv", output_dir)
    dump_df = read_dumps(spark, data_dir, input_path and {"submissions": input_path})
    parsed_df = raw_posts.parse_json_lines(
        dump_df.where(col("post_type") == "submissions"), "line", keep_bad=True
    )
    cells = raw_posts.export_cells(fields, exports.OPTIONAL_FIELD_DEFAULTS)
    valid_df, observation = _filter_with_metrics(
        parsed_df.select("line_id", cells.alias("cells")), col("cells").isNotNull()
    )
    export_df = store(
        valid_df.selectExpr("line_id", *csv_files.cell_select_exprs(fields))
    ).frame
    csv_files.write_csv(export_df.drop("line_id"), run.path("submissions"))
    run.report(lines=observation.get)
    return export_df.select(
        "line_id", *(name for name in EXPORT_SUMMARY_FIELDS if name in fields)
    )


def dump_to_parquet_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    dump_paths: DumpPaths = None,
    schema_path: str | None = None,
) -> DataFrame:
    """Convert the dumps to typed Parquet tables and return the fields common to both post types.

    Each field's type is inferred from its default, which replaces missing, null or mistyped values.

    Each run writes complete tables to a new run directory that other jobs can use as their `data_dir`.
    It never appends to an earlier run's tables. Reports read and rejected line counts.

    Columns: line_id, post_type, id, author, body, created_utc, retrieved_on, score, gilded, edited,
    stickied, distinguished
    """
    run = Run(spark, "dump_to_parquet", output_dir)
    dumps_df = read_dumps(spark, data_dir, dump_paths)
    summary_dfs, metrics = [], {}
    for post_type, schema in load_schemas(spark, data_dir, schema_path).items():
        lines_df = dumps_df.where(col("post_type") == post_type).withColumn(
            "raw", col("line")
        )
        valid_df, observation = _filter_with_metrics(
            raw_posts.parse_json_lines(lines_df, "line", keep_bad=True),
            col("fields").isNotNull(),
        )
        saved_df = run.save(
            raw_posts.cast_to_schema(valid_df, schema, ["line_id"]),
            f"forum_{post_type}.parquet",
        )
        metrics[post_type] = observation.get
        aligned_df = saved_df.withColumnRenamed("selftext", "body")
        summary_cols = [
            name for name in TABLE_SUMMARY_FIELDS if name in aligned_df.columns
        ]
        summary_dfs.append(
            aligned_df.select(
                "line_id", lit(post_type).alias("post_type"), *summary_cols
            )
        )
    run.report(**metrics)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summary_dfs
    )


def load_csv_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_paths: DumpPaths = None,
    line_end: str | None = None,
) -> DataFrame:
    """Load the comment and submission CSV exports into a single typed table of posts.

    Records with the wrong number of fields or no valid timestamp are rejected, which also removes repeated
    header rows.

    Reads the `csv_records` table, or the files given per post type in `export_paths`. Writes `posts`
    to a new run directory and reports read and rejected record counts.

    Columns: record_id, post_type, id, created, author, text, score, link_id
    """
    run = Run(spark, "load_csv_exports", output_dir)
    if export_paths:
        parsed_dfs = [
            exports.read_export(spark, export_paths[post_type], post_type, line_end)
            for post_type in POST_TYPES
        ]
    else:
        raw_df = read_for_parsing(spark, data_dir, "csv_records")
        parsed_dfs = [
            exports.parse_records(raw_df, post_type) for post_type in POST_TYPES
        ]
    records_df = posts.union_posts(*parsed_dfs, keep=["record_id"])
    valid_df, observation = _filter_with_metrics(
        records_df, col("created_utc").isNotNull()
    )
    posts_df = valid_df.select("record_id", "post_type", "id", *posts.display_columns())
    saved_df = run.save(posts_df, "posts")
    run.report(records=observation.get)
    return saved_df
