"""Read and write CSV with quotes escaped by doubling, literal backslashes and multiline fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import from_csv
from pyspark.sql.types import StringType, StructField, StructType

DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FILE_OPTIONS = {**DIALECT, "header": "true", "encoding": "UTF-8", "lineSep": "\n"}
# Holds the raw text of a record that has too few or too many fields.
CORRUPT_RECORD_COLUMN = "_malformed"


def build_string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def quote_identifier(name: str) -> str:
    """Backtick-quote a field name for use as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def cell_select_exprs(names: Sequence[str]) -> list[str]:
    """Build select expressions that expand the `cells` array into the named columns."""
    return [f"cells[{i}] AS {quote_identifier(name)}" for i, name in enumerate(names)]


def parse_record(record: Column, names: Sequence[str]) -> Column:
    """Parse a CSV record into a struct of its fields plus `CORRUPT_RECORD_COLUMN`. Empty fields become null."""
    schema = ", ".join(
        f"{quote_identifier(name)} string" for name in [*names, CORRUPT_RECORD_COLUMN]
    )
    return from_csv(
        record, schema, {**DIALECT, "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}
    )


def _create_csv_reader(spark: SparkSession, line_end: str | None) -> DataFrameReader:
    """Create a reader that detects line endings per file. Set `line_end` for CRLF files to preserve CRLF in fields."""
    options = {
        **FILE_OPTIONS,
        "lineSep": line_end,
        "multiLine": True,
        "recursiveFileLookup": True,
    }
    return spark.read.options(
        **{name: value for name, value in options.items() if value is not None}
    )


def read_by_header(
    spark: SparkSession, path: str, *, infer_types: bool = False
) -> DataFrame:
    """Read CSV files that share a header. Columns are strings unless `infer_types` is set, which adds a scan."""
    return _create_csv_reader(spark, None).csv(path, inferSchema=infer_types)


def read_csv(
    spark: SparkSession, path: str, names: Sequence[str], line_end: str | None = None
) -> DataFrame:
    """Read the CSV files under `path` with the same schema as `parse_record`, skipping their headers."""
    # Disable column pruning, which prevents Spark from detecting records with too many fields.
    reader = _create_csv_reader(spark, line_end).options(
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN, columnPruning=False
    )
    return reader.schema(build_string_schema([*names, CORRUPT_RECORD_COLUMN])).csv(path)


def write_csv(
    df: DataFrame, path: str, mode: str = "errorifexists", **options: object
) -> None:
    df.write.options(**FILE_OPTIONS, **options).csv(path, mode=mode)


def overwrite_report(df: DataFrame, path: str) -> None:
    """Overwrite a CSV report for spreadsheets, quoting all fields. Nulls are written empty and empty strings as "None".

    The output is a directory of evenly sized files, each with a header. A small report has a single file.
    """
    write_csv(
        df.hint("rebalance"),
        path,
        "overwrite",
        quoteAll=True,
        nullValue="",
        emptyValue="None",
    )
