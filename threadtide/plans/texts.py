"""Preprocessing jobs that union, filter, sample and tokenize posts for review and analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    dayofyear,
    explode,
    lower,
    monotonically_increasing_id,
    sort_array,
)

from threadtide.functions.text import clean_words, is_available_text
from threadtide.functions.times import WeekAxis, epoch_to_utc_date
from threadtide.operators.forum import posts
from threadtide.operators.text import tokens
from threadtide.plans.corpus import Corpus


def unify_posts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Union comments and submissions into one table of posts, with thread id and week number.

    `link_id` is the id of the thread's submission.

    Columns: post_type, id, created, author, text, score, link_id, week
    """
    return Corpus(spark, data_dir, **options).posts.select(
        "post_type", "id", *posts.display_columns(), "week"
    )


def unify_three_way(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 2012,
    last_year: int = 2022,
    **options
) -> DataFrame:
    """Union bodies, selftexts and titles as separate rows, flagged by source and indexed by day and week.

    Null texts are dropped. Day and week indexes are zero-based from the start of `first_year`.

    Columns: created, author, text, score, link_id, comment_id, permalink, is_title, day_index, week_index,
    day_of_year
    """
    axis = WeekAxis.strictly_inside(first_year, last_year)
    created = col("created_utc")
    return posts.filter_to_axis(
        Corpus(spark, data_dir, **options).all_texts, axis
    ).select(
        *posts.display_columns(),
        "comment_id",
        "permalink",
        "is_title",
        axis.day(created).alias("day_index"),
        col("week").alias("week_index"),
        dayofyear(epoch_to_utc_date(created)).alias("day_of_year"),
    )


def readable_posts_view(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the posts whose body or selftext is still available.

    Filters out texts that are null or contain the marker "[deleted]" or "[removed]".

    Registers the temporary views `comments`, `submissions` and `readable_posts` for SQL.

    Columns: post_type, id, author, created_utc, text
    """
    corpus = Corpus(spark, data_dir, **options)
    corpus.comments.createOrReplaceTempView("comments")
    corpus.submissions.createOrReplaceTempView("submissions")
    posts_df = spark.sql("""
        SELECT 'comments' AS post_type, id, author, created_utc, body AS text FROM comments
        UNION ALL
        SELECT 'submissions', id, author, created_utc, selftext FROM submissions
        """)
    posts_df.where(is_available_text(col("text"))).createOrReplaceTempView(
        "readable_posts"
    )
    return spark.table("readable_posts")


def top_posts_per_week(
    spark: SparkSession, data_dir: str, *, limit: int = 20, **options
) -> DataFrame:
    """Return the highest-scoring posts of each week, as a summary of what was discussed.

    Posts fetched more than once are deduplicated before ranking, keeping the highest score.

    Columns: week, place, post_type, id, score, text
    """
    return posts.best_of_week(Corpus(spark, data_dir, **options).posts, limit)


def sample_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = 0.1,
    seed: int = 1,
    **options
) -> DataFrame:
    """Return a deterministic sample of comments and submissions, for cheap trial runs.

    The same `seed` and input files produce the same sample on any cluster.

    Columns: post_type, id, created_utc, author, score
    """
    corpus = Corpus(
        spark, data_dir, sample_fraction=fraction, sample_seed=seed, **options
    )
    return corpus.all_posts.select("post_type", "id", "created_utc", "author", "score")


def stop_word_union(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Merge all stop word lists and count the occurrences that each entry removes from comments.

    An entry with no matches may be misspelled or contain punctuation, which never appears in a token.

    Columns: word, lists, removed
    """
    corpus = Corpus(spark, data_dir, **options)
    words = corpus.spread(corpus.bodies).select(
        explode(clean_words(col("text"))).alias("word")
    )
    entries = corpus.stop_lists
    matched_words = corpus.stop_words.keep_rows(words, "word")
    removed_counts = matched_words.groupBy("word").agg(count("*").alias("removed"))
    lists_by_word = entries.groupBy(lower("word").alias("word")).agg(
        sort_array(collect_set("list_name")).alias("lists")
    )
    return lists_by_word.join(removed_counts, "word", "left").fillna(0, ["removed"])


def tokenize_posts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each post's tokens before and after stop word removal.

    No date filter is applied. Both arrays preserve order and duplicates, and are empty for a null text.

    Columns: post_type, id, tokens, filtered_tokens
    """
    corpus = Corpus(spark, data_dir, **options)
    tokenized = corpus.tokenize(corpus.all_posts)
    return tokenized.select(
        "post_type", "id", "tokens", col("words").alias("filtered_tokens")
    )


def alphabetic_title_tokens(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Tokenize each title, dropping any token that contains a non-alphabetic character.

    Columns: id, words
    """
    corpus = Corpus(spark, data_dir, **options)
    titles = corpus.titled_submissions().select("id", col("title").alias("text"))
    return corpus.tokenize(
        titles, tokens.STRICTLY_ALPHABETIC_WORDS, "submissions"
    ).select("id", "words")


def lemmatize_comments(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Lemmatize each comment's alphabetic words and assign each row a unique `doc_id`.

    Stop words are removed before the lemma lookup. Words missing from the dictionary are left unchanged.

    Columns: doc_id, id, words
    """
    corpus = Corpus(spark, data_dir, **options)
    return corpus.lemmatized_bodies().select(
        monotonically_increasing_id().alias("doc_id"), "id", "words"
    )
