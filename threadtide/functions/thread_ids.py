"""Parse a comment's thread id, which is a type prefix plus the submission id, e.g. 't3_8zzwnz'."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, substr, substring_index


def strip_fixed_prefix(link_id: Column) -> Column:
    """Remove the first three characters."""
    return substr(link_id, lit(4))


def strip_optional_prefix(link_id: Column) -> Column:
    """Return the substring after the last underscore. Ids without a prefix are unchanged."""
    return substring_index(link_id, "_", -1)
