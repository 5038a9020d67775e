"""Helpers for document rows with `doc_id` and `text`. Both columns are nullable, and ids need not be unique."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from threadtide.scaling.checkpoints import Stored
from threadtide.scaling.joins import lookup_join

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def string_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def sanitize_utf8(column: str) -> Column:
    """Apply `string_or_empty` and replace invalid UTF-8 with U+FFFD. Spark tolerates it, but Python UDFs would fail."""
    return make_valid_utf8(string_or_empty(column))


def document_key() -> Column:
    """Build a composite key from the document id and text hash that sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnumbered"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def left_join_as_struct(
    df: DataFrame, join_key: Column, lookup_table: DataFrame | Stored
) -> DataFrame:
    """Left join `df` to `lookup_table` on `join_key`, nesting the original columns in a `row` struct.

    Nesting prevents name collisions between the caller's columns and the operator's.
    """
    return lookup_join(
        df.select(struct("*").alias("row"), join_key.alias("key")),
        lookup_table,
        "key",
        "left",
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    return "_" * (1 + max(map(len, df.columns)))
