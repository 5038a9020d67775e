"""Read and write daily drops: CSV files partitioned as `<root>/<post type>/year=YYYY/month=MM/day=DD`."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, expr, format_string, lit, month, year

from threadtide import storage
from threadtide.functions.times import epoch_to_utc_date
from threadtide.sources import csv_files

PARTITION_COLUMNS = ("year", "month", "day")
# Metadata log in which Spark's streaming file sink records its output files.
STREAM_METADATA_DIR = "_spark_metadata"


def check_no_mixed_writers(
    spark: SparkSession, root: str, post_types: Iterable[str], *, streaming: bool
) -> None:
    """Raise ValueError if batch and streaming jobs would share an output directory.

    Readers of a streaming sink see only the files in its metadata log. They would miss files written
    by batch runs, and fail on files that those runs had overwritten.
    """
    for post_type in post_types:
        has_stream_metadata = storage.matches_any(
            spark, f"{root}/{post_type}/{STREAM_METADATA_DIR}"
        )
        has_output = has_stream_metadata or storage.matches_any(
            spark, f"{root}/{post_type}/{PARTITION_COLUMNS[0]}=*"
        )
        if has_output and has_stream_metadata != streaming:
            owner = "a stream" if has_stream_metadata else "batch runs"
            raise ValueError(
                f"{root}/{post_type} holds the drops of {owner}; choose another output folder"
            )


def with_date_partition_columns(records: DataFrame) -> DataFrame:
    """Add zero-padded `year`, `month` and `day` columns derived from the epoch timestamp `created`."""
    created_date = epoch_to_utc_date(col("created"))
    return records.withColumns(
        {
            "year": format_string("%04d", year(created_date)),
            "month": format_string("%02d", month(created_date)),
            "day": format_string("%02d", dayofmonth(created_date)),
        }
    )


def folder() -> Column:
    return format_string("year=%s/month=%s/day=%s", *PARTITION_COLUMNS)


def as_csv_rows(
    records: DataFrame, post_type: str, names: Sequence[str], *extra: str
) -> DataFrame:
    """Filter to `post_type` and expand `cells` into the named columns, followed by the `extra` columns."""
    filtered = with_date_partition_columns(records.where(col("post_type") == post_type))
    return filtered.selectExpr(*csv_files.cell_select_exprs(names), *extra)


def to_partitioned_csv_rows(
    records: DataFrame, post_type: str, names: Sequence[str], *extra: str
) -> DataFrame:
    """Return `as_csv_rows` with `PARTITION_COLUMNS`, rebalanced so small days get one file and large days are split."""
    return as_csv_rows(records, post_type, names, *extra, *PARTITION_COLUMNS).hint(
        "rebalance", *PARTITION_COLUMNS
    )


def overwrite_day_partition(
    records: DataFrame, root: str, post_type: str, names: Sequence[str], day: date
) -> None:
    """Overwrite the partition for `day`. Writes a header-only file if there are no records."""
    df = as_csv_rows(records, post_type, names).hint("rebalance")
    csv_files.write_csv(
        df, f"{root}/{post_type}/year={day.year:04d}/{day:month=%m/day=%d}", "overwrite"
    )


def overwrite_day_partitions(
    records: DataFrame, root: str, post_type: str, names: Sequence[str]
) -> None:
    """Overwrite only the days present in `records`, using dynamic partition overwrite.

    Spark stages the files and moves each partition directory into place once all files are written.
    """
    df = to_partitioned_csv_rows(records, post_type, names)
    writer = df.write.options(
        **csv_files.FILE_OPTIONS, partitionOverwriteMode="dynamic"
    )
    writer.partitionBy(*PARTITION_COLUMNS).csv(f"{root}/{post_type}", mode="overwrite")


def read_day_partitions(
    spark: SparkSession, root: str, post_type: str, names: Sequence[str], *extra: str
) -> DataFrame:
    """Read (post_type, year, month, day, cells) and the `extra` columns, preserving values exactly as written."""
    reader = spark.read.options(**csv_files.FILE_OPTIONS, multiLine=True)
    df = reader.schema(
        csv_files.build_string_schema([*names, *extra, *PARTITION_COLUMNS])
    ).csv(f"{root}/{post_type}")
    cells_sql = ", ".join(
        f"coalesce({csv_files.quote_identifier(name)}, '')" for name in names
    )
    return df.select(
        lit(post_type).alias("post_type"),
        *PARTITION_COLUMNS,
        expr(f"array({cells_sql})").alias("cells"),
        *extra,
    )
