"""Deduplicate feed records to the latest version of each post."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from threadtide.functions.json_values import strict_integer, strict_string
from threadtide.operators.forum.raw_posts import parse_dated_posts, get_field


def parse_deliveries(feed: DataFrame, forum: str | None = None) -> DataFrame:
    """Return one typed row per feed record with a post ID and timestamp. Values of the wrong type become null."""
    text = get_field(when(col("post_type") == "comments", "body").otherwise("selftext"))
    versions = parse_dated_posts(feed, forum).select(
        "feed_id",
        "post_type",
        *(
            strict_string(get_field(name)).alias(name)
            for name in ("id", "link_id", "forum", "author")
        ),
        strict_string(text).alias("text"),
        strict_integer(get_field("score"), "int").alias("score"),
        col("created").alias("created_utc"),
        strict_integer(get_field("retrieved_on")).alias("retrieved_on"),
    )
    return versions.where(col("id").isNotNull())


def newest(
    states: DataFrame, keys: Sequence[str], precedence: Sequence[str], count: str
) -> DataFrame:
    """Return the latest row per key, ordered by the `precedence` columns, with `count` summed.

    Nulls rank lowest. The result has the same columns as `states`, so it can be merged with more
    rows in any order. Partial aggregation reduces hot keys before the shuffle.
    """
    value_cols = [
        name for name in states.columns if name not in (*keys, *precedence, count)
    ]
    return (
        states.groupBy(*keys)
        .agg(
            F.max(struct(*precedence, *value_cols)).alias("winner"),
            F.sum(count).alias(count),
        )
        .select(*keys, "winner.*", count)
        .select(*states.columns)
    )
