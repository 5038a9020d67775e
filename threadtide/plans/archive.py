"""Profiling reports on the archive and its threads, prior to any text analysis."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, timestamp_seconds

from threadtide.functions.times import epoch_to_utc_date
from threadtide.operators.forum import profile, threads
from threadtide.plans.corpus import Corpus
from threadtide.scaling.checkpoints import store


def _union_by_post_type(
    transform: Callable[[DataFrame], DataFrame],
    comments: DataFrame,
    submissions: DataFrame,
) -> DataFrame:
    def transform_and_label(post_type: str, df: DataFrame) -> DataFrame:
        return transform(df).select(lit(post_type).alias("post_type"), "*")

    return transform_and_label("comments", comments).unionByName(
        transform_and_label("submissions", submissions)
    )


def column_fill_profile(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count rows and non-null values for every column in the two archive tables.

    Columns: post_type, column_name, row_count, non_null
    """
    corpus = Corpus(spark, data_dir, **options)
    return _union_by_post_type(
        profile.column_fill, corpus.as_found("comments"), corpus.as_found("submissions")
    )


def top_authors(
    spark: SparkSession, data_dir: str, *, limit: int = 25, **options
) -> DataFrame:
    """The most active authors of comments and of submissions.

    Columns: post_type, place, author, posts
    """
    corpus = Corpus(spark, data_dir, **options)
    return _union_by_post_type(
        lambda df: profile.top_authors(df, limit), corpus.comments, corpus.submissions
    )


def flair_frequency(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return submission counts and total score per flair, without normalizing its spelling.

    Columns: link_flair_css_class, link_flair_text, submission_rows, threads, total_score
    """
    submissions = Corpus(spark, data_dir, **options).submissions
    return submissions.groupBy("link_flair_css_class", "link_flair_text").agg(
        F.count("*").alias("submission_rows"),
        count_distinct("id").alias("threads"),
        F.sum("score").alias("total_score"),
    )


def posting_activity(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count posts per calendar day and month, including periods with no posts.

    Posts created in the same second count once, which deduplicates refetches. Comments with a null author
    and submissions with a null title are not counted.

    Columns: post_type, grain, period_start, posts
    """
    corpus = Corpus(spark, data_dir, **options)
    posts = _union_by_post_type(
        lambda df: df.toDF("created_utc", "counted"),
        corpus.comments.select("created_utc", col("author").isNotNull()),
        corpus.submissions.select("created_utc", col("title").isNotNull()),
    )
    daily_counts = store(profile.active_seconds_per_day(posts)).frame
    return profile.resample(daily_counts, "day").unionByName(
        profile.resample(daily_counts, "month")
    )


def subscriber_growth(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the forum's subscriber count by month, treating non-numeric values as 0.

    Each month reports the maximum count recorded on its submissions, or null if it has none.

    Columns: month_start, subscribers
    """
    return profile.subscribers_per_month(Corpus(spark, data_dir, **options).submissions)


def weekly_post_volume(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count posts and distinct authors per week, with the week's label date and earliest post timestamp.

    Columns: week, converted_week, first_created, comment_rows, submission_rows, authors
    """
    corpus = Corpus(spark, data_dir, **options)
    is_comment = col("post_type") == "comments"
    return corpus.posts.groupBy("week").agg(
        corpus.axis.label(col("week")).alias("converted_week"),
        timestamp_seconds(F.min("created_utc")).alias("first_created"),
        count_if(is_comment).alias("comment_rows"),
        count_if(~is_comment).alias("submission_rows"),
        count_distinct("author").alias("authors"),
    )


def daily_text_volume(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count bodies, selftexts and titles per calendar day over the whole archive, with the day's earliest timestamp.

    Columns: day, first_created, texts, titles
    """
    texts = Corpus(spark, data_dir, **options).all_texts
    return texts.groupBy(epoch_to_utc_date(col("created_utc")).alias("day")).agg(
        timestamp_seconds(F.min("created_utc")).alias("first_created"),
        F.count("*").alias("texts"),
        count_if("is_title").alias("titles"),
    )


def comments_with_titles(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Left join comments to their thread's title and permalink; `matched` is false if the submission is missing.

    A comment appears once for each distinct title and permalink that its submission was fetched with.

    Columns: id, thread, created_utc, author, body, title, permalink, matched
    """
    corpus = Corpus(spark, data_dir, **options)
    joined_df = threads.with_titles(corpus.comments, corpus.submissions)
    return joined_df.select(
        "id", "thread", "created_utc", "author", "body", "title", "permalink", "matched"
    )


def busiest_threads(
    spark: SparkSession, data_dir: str, *, limit: int = 25, **options
) -> DataFrame:
    """Return the top threads by comment count, with their titles.

    Columns: place, thread, title, comment_rows
    """
    corpus = Corpus(spark, data_dir, **options)
    return threads.busiest(corpus.comments, corpus.submissions, limit)


def orphan_threads(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find threads that have comments but no submission, and so are excluded from reports that require a title.

    Columns: thread, comment_rows, distinct_comments, first_created, last_created
    """
    corpus = Corpus(spark, data_dir, **options)
    return threads.orphans(corpus.comments, corpus.submissions)


def megathread_submissions(
    spark: SparkSession, data_dir: str, *, marker: str = "MEGATHREAD", **options
) -> DataFrame:
    """Return submissions whose title contains `marker`, with their distinct comment and commenter counts.

    Columns: id, title, created_utc, distinct_comments, commenters
    """
    corpus = Corpus(spark, data_dir, **options)
    return threads.discussion_drawn(
        corpus.comments, corpus.submissions.where(col("title").contains(marker))
    )


def thread_heads_and_tails(
    spark: SparkSession, data_dir: str, *, count: int = 5, **options
) -> DataFrame:
    """Return the ids of the first and last `count` comments in each thread.

    Comments fetched multiple times are deduplicated. The two lists overlap in short threads.

    Columns: thread, distinct_comments, first_ids, last_ids
    """
    return threads.heads_and_tails(Corpus(spark, data_dir, **options).comments, count)
