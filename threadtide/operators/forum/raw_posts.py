"""Conform raw JSON posts to schemas. Malformed lines are flagged or dropped and never raise an error.

`parse_json_lines` produces rows with a `fields` column, which the other transformations take as input.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode_outer,
    get,
    lit,
    map_keys,
    size,
    sort_array,
    transform,
    when,
    year,
    zip_with,
)

from threadtide.functions import json_values as values
from threadtide.functions.arrays import nested_literal
from threadtide.functions.times import epoch_to_utc_date, format_utc_timestamp
from threadtide.sources.fields import Field, Schemas

CREATED = "created_utc"


def get_field(name: str | Column) -> Column:
    """Return the post's top-level field with exactly this name, or null if it is absent."""
    return col("fields")[name]


def _get_fields(names: Column) -> Column:
    return transform(names, lambda name: get_field(name))


def parse_json_lines(
    lines: DataFrame, column: str, *, keep_bad: bool = False
) -> DataFrame:
    """Replace `column` with `fields` (the parsed JSON object) and `created` (its epoch timestamp, if any).

    Lines that are not a single JSON object are dropped, or kept with null `fields` if `keep_bad` is set.
    """
    # Without this, a duplicate key inside a nested value would make the whole line fail to parse.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Using a generator ensures each line is parsed once, however many filters reference the result.
    explode = explode_outer if keep_bad else F.explode
    parsed_df = lines.withColumn(
        "fields", explode(values.parse_line(col(column)))
    ).drop(column)
    return parsed_df.withColumn("created", values.to_epoch(get_field(CREATED)))


def parse_dated_posts(feed: DataFrame, forum: str | None = None) -> DataFrame:
    """Parse each `payload` and keep posts with a valid timestamp, optionally filtered to one `forum`."""
    posts = parse_json_lines(feed, "payload").where(col("created").isNotNull())
    return (
        posts
        if forum is None
        else posts.where(values.strict_string(get_field("forum")) == forum)
    )


def _get_row_schema(schemas: Schemas) -> Column:
    """Look up the fields for the row's `post_type` in a literal, so the plan does not grow with the schema."""
    field_specs = {
        post_type: [
            {
                "name": field.name,
                "key": field.json_key,
                "json": field.json_default,
                "cell": field.cell_default,
            }
            for field in schema
        ]
        for post_type, schema in schemas.items()
    }
    schema_map = nested_literal(
        field_specs,
        "map<string,array<struct<name:string,key:string,json:string,cell:string>>>",
    )
    return coalesce(schema_map[col("post_type")], array())


def schema_cells(schemas: Schemas) -> Column:
    """Format the post's schema fields as CSV cells, using the default for absent or NaN fields."""

    def format_cell(field: Column, value: Column) -> Column:
        formatted = coalesce(
            values.to_csv_cell(value, for_nan=field["cell"]), field["cell"]
        )
        return when(field["name"] == CREATED, col("created").cast("string")).otherwise(
            formatted
        )

    schema = _get_row_schema(schemas)
    return zip_with(schema, _get_fields(schema["name"]), format_cell)


def daily_records(feed: DataFrame, schemas: Schemas, forum: str) -> DataFrame:
    """Return (feed_id, post_type, created, cells) for each feed record with a timestamped post in `forum`."""
    posts = parse_dated_posts(feed, forum)
    return posts.select(
        "feed_id", "post_type", "created", schema_cells(schemas).alias("cells")
    )


def normalize(parsed_df: DataFrame, schemas: Schemas) -> DataFrame:
    """Replace `fields` with `doc`, a JSON line containing exactly the schema's fields, and list the
    names of the fields that were `defaulted` or `dropped`.
    """
    schema = _get_row_schema(schemas)

    def serialize_field(field: Column, value: Column) -> Column:
        json_value = when(values.is_missing(value), field["json"]).otherwise(
            values.to_json_text(value)
        )
        return concat(field["key"], lit(":"), json_value)

    new_cols = {
        "doc": concat(
            lit("{"),
            array_join(zip_with(schema, "found", serialize_field), ","),
            lit("}"),
        ),
        "defaulted": F.filter(
            schema["name"], lambda _, i: values.is_missing(get("found", i))
        ),
        "dropped": sort_array(array_except(map_keys("fields"), schema["name"])),
    }
    return (
        parsed_df.withColumn("found", _get_fields(schema["name"]))
        .withColumns(new_cols)
        .drop("fields", "found", "created")
    )


def export_cells(field_names: Sequence[str], defaults: Mapping[str, str]) -> Column:
    """Format the given fields as CSV cells, with the creation time as a readable UTC timestamp.

    Returns null if the line is malformed, has no timestamp, or lacks a field with no entry in `defaults`.
    """
    default_map = nested_literal(dict(defaults), "map<string,string>")
    required_names = nested_literal(
        [name for name in field_names if name not in defaults], "array<string>"
    )

    def format_cell(name: Column, value: Column) -> Column:
        formatted = coalesce(
            values.to_csv_cell(value, for_nan=lit("nan")), default_map[name]
        )
        return when(name == CREATED, format_utc_timestamp(col("created"))).otherwise(
            formatted
        )

    is_complete = size(array_except(required_names, map_keys("fields"))) == 0
    names_col = nested_literal(list(field_names), "array<string>")
    return when(
        col("created").isNotNull() & is_complete,
        zip_with(names_col, _get_fields(names_col), format_cell),
    )


_CONVERSIONS: dict[str, Callable[[Column, Column], Column]] = {
    "bigint": lambda value, name: values.to_integer(value),
    "boolean": lambda value, name: values.to_boolean(value),
    "string": lambda value, name: values.to_string(value, col("raw"), name),
}


def cast_to_schema(
    parsed_df: DataFrame, schema: Sequence[Field], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Cast each field to a column of its default's type, falling back to the default if the cast fails.

    `parsed_df` must still contain the original line in the `raw` column.
    """
    typed_arrays, columns_by_name = {}, {}
    for data_type, convert in _CONVERSIONS.items():
        fields_of_type = [field for field in schema if field.data_type == data_type]
        field_specs = nested_literal(
            [
                {"name": field.name, "default": field.default}
                for field in fields_of_type
            ],
            f"array<struct<name:string,default:{data_type}>>",
        )
        typed_arrays[f"_{data_type}"] = zip_with(
            _get_fields(field_specs["name"]),
            field_specs,
            lambda value, field: coalesce(
                convert(value, field["name"]), field["default"]
            ),
        )
        columns_by_name |= {
            field.name: col(f"_{data_type}")[i]
            for i, field in enumerate(fields_of_type)
        }
    columns = [columns_by_name[field.name].alias(field.name) for field in schema]
    return parsed_df.withColumns(typed_arrays).select(*passthrough_cols, *columns)


def audit_lines(lines: DataFrame) -> DataFrame:
    """Report the line count, first line ID and time range per post type and `status` (good, undated, unreadable)."""
    status = when(col("fields").isNull(), "unreadable").when(
        col("created").isNull(), "undated"
    )
    return lines.groupBy("post_type", status.otherwise("good").alias("status")).agg(
        count("*").alias("line_count"),
        F.min("line_id").alias("first_line_id"),
        F.min("created").alias("first_created"),
        F.max("created").alias("last_created"),
    )


def attribute_frequency(parsed_df: DataFrame) -> DataFrame:
    """Count how often each JSON key is present and populated per post type, with its first and last year."""
    dated_df = parsed_df.select(
        "post_type", "fields", year(epoch_to_utc_date(col("created"))).alias("year")
    )
    return (
        dated_df.select(
            "post_type", "year", F.explode("fields").alias("attribute", "value")
        )
        .groupBy("post_type", "attribute")
        .agg(
            count("*").alias("present"),
            count_if(~values.is_missing(col("value"))).alias("filled"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def schema_drift(parsed_df: DataFrame, schemas: Schemas) -> DataFrame:
    """Count lines per post type and distinct combination of missing and extra fields."""
    expected = _get_row_schema(schemas)["name"]
    actual = map_keys("fields")

    def format_diff(left: Column, right: Column) -> Column:
        return array_join(sort_array(array_except(left, right)), ",")

    return parsed_df.groupBy(
        "post_type",
        format_diff(expected, actual).alias("missing"),
        format_diff(actual, expected).alias("extra"),
    ).agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
