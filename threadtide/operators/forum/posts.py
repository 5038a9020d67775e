"""Combine comments and submissions into a single table of posts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    xxhash64,
)

from threadtide.functions.thread_ids import strip_optional_prefix, strip_fixed_prefix
from threadtide.functions.times import WeekAxis
from threadtide.scaling.joins import lookup_join
from threadtide.scaling.ranking import top_n_per_group

_COMMON_COLUMNS = ("id", "created_utc", "author", "score")


def submission_text() -> Column:
    """Concatenate `selftext` and `title` with a space, skipping nulls."""
    return concat_ws(" ", "selftext", "title")


def union_posts(
    comments_df: DataFrame, submissions_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per post, with its `post_type`, `thread`, full `text` and the `keep` columns."""

    def to_post_schema(
        df: DataFrame, post_type: str, thread: Column, text: Column
    ) -> DataFrame:
        return df.select(
            lit(post_type).alias("post_type"),
            *_COMMON_COLUMNS,
            thread.alias("thread"),
            text.alias("text"),
            *keep,
        )

    comment_posts_df = to_post_schema(
        comments_df, "comments", strip_fixed_prefix(col("link_id")), col("body")
    )
    return comment_posts_df.unionByName(
        to_post_schema(submissions_df, "submissions", col("id"), submission_text())
    )


def unpivot_texts(comments_df: DataFrame, submissions_df: DataFrame) -> DataFrame:
    """Return one row per non-null body, selftext and title, with `thread` and `is_title` columns."""

    def select_texts(
        df: DataFrame, text_col: str, thread_col: str, extra_col: Column
    ) -> DataFrame:
        return df.where(col(text_col).isNotNull()).select(
            *_COMMON_COLUMNS,
            extra_col,
            strip_optional_prefix(col(thread_col)).alias("thread"),
            col(text_col).alias("text"),
            lit(text_col == "title").alias("is_title"),
        )

    text_dfs = [
        select_texts(comments_df, "body", "link_id", col("id").alias("comment_id")),
        select_texts(submissions_df, "selftext", "id", col("permalink")),
        select_texts(submissions_df, "title", "id", col("permalink")),
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), text_dfs)


def display_columns() -> list[Column | str]:
    """Return the columns used to display a post: (created, author, text, score, link_id)."""
    created = timestamp_seconds("created_utc").alias("created")
    return [created, "author", "text", "score", col("thread").alias("link_id")]


def filter_to_axis(posts_df: DataFrame, axis: WeekAxis) -> DataFrame:
    """Filter posts to the time range of `axis` and add a `week` column."""
    created = col("created_utc")
    return posts_df.where(axis.covers(created)).withColumn("week", axis.week(created))


def deduplicate_titles(submissions_df: DataFrame) -> DataFrame:
    """Return the minimum non-null `title` per `id`, so refetched submissions deduplicate deterministically."""
    titled_df = submissions_df.where(col("title").isNotNull())
    return titled_df.groupBy("id").agg(F.min("title").alias("title"))


def sample(
    posts_df: DataFrame,
    position_cols: Sequence[Column | str],
    fraction: float,
    seed: int,
) -> DataFrame:
    """Keep each row with probability `fraction`.

    Sampling hashes the seed, the id and the row's position in the input files (`position_cols`), so
    unlike `DataFrame.sample` the result does not depend on the number of cores or the split size.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    if fraction == 1:
        return posts_df
    row_hash = pmod(xxhash64(lit(seed), "id", *position_cols), lit(2**32))
    return posts_df.where(row_hash < int(fraction * 2**32))


def best_of_week(posts_df: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` posts per week by score. Duplicate posts are ranked once, by their highest score.

    Only ids and scores are ranked; the text is joined back onto the top posts afterwards.
    """
    post_key_cols = ["week", "post_type", "id"]
    scored_df = posts_df.where(col("score").isNotNull())
    max_scores_df = scored_df.groupBy(*post_key_cols).agg(F.max("score").alias("score"))
    top_posts_df = top_n_per_group(
        max_scores_df, ["week"], [desc("score"), "post_type", "id"], limit
    )
    join_key = struct(*post_key_cols, "score").alias("fetch")
    return (
        lookup_join(
            scored_df.select(join_key, "text"),
            top_posts_df.select(join_key, "place"),
            "fetch",
        )
        .select("fetch.*", "place", "text")
        .groupBy("week", "place", "post_type", "id", "score")
        .agg(F.min("text").alias("text"))
    )
