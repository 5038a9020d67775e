"""Reports on a user-defined watchlist of terms. Entries are lowercased but not otherwise normalised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, lit, max_by, struct

from threadtide.functions.times import WeekAxis
from threadtide.operators.forum import posts, threads
from threadtide.operators.text import mentions, terms
from threadtide.operators.timeseries import correlation
from threadtide.plans.corpus import Corpus
from threadtide.scaling.checkpoints import store
from threadtide.scaling.joins import lookup_join
from threadtide.scaling.ranking import with_group_row_number
from threadtide.sources import csv_files
from threadtide.sources.runs import Run


def watchlist_thread_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_year: int = 2013,
    last_year: int = 2022,
    **options,
) -> DataFrame:
    """Count occurrences of watched terms by thread and week. Bigrams may contain stop words.

    Author and title come from an inner join to submissions: threads without a submission are dropped, and
    duplicate submissions produce duplicate rows.

    Saves `watchlist_threads` in a new run directory, then overwrites the CSV `watchlist_report`.

    Columns: agg_link_id, num_occurrences_agg, author, title, week, term
    """
    corpus = Corpus(spark, data_dir, **options)
    run = Run(spark, "watchlist_threads", output_dir)
    axis = WeekAxis.of_years(first_year, last_year)
    tokenized = corpus.tokenize(posts.filter_to_axis(corpus.all_posts, axis))
    matches = corpus.watched.keep_rows(
        terms.occurrences(tokenized, ["thread", "week"], "tokens"), "term"
    )
    term_counts = matches.groupBy("thread", "week", "term").agg(
        count("*").alias("num_occurrences_agg")
    )
    submissions = posts.filter_to_axis(corpus.submissions, axis)
    enriched = threads.with_submission(term_counts, submissions)
    report = run.save(
        enriched.select(
            col("thread").alias("agg_link_id"),
            "num_occurrences_agg",
            "author",
            "title",
            "week",
            "term",
        ),
        "watchlist_threads",
    )
    csv_files.overwrite_report(report, f"{run.output_dir}/watchlist_report")
    return report


def keyword_mentions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count the posts that contain each watched keyword as a substring and as a whole term.

    A large difference means that substring search is misleading, or that tokenization never produces the
    keyword. Posts are not filtered by date, and keywords with no matches are returned with zero counts.

    Columns: term, substring_posts, term_posts
    """
    corpus = Corpus(spark, data_dir, **options)
    substring_matches = mentions.find_substring_matches(
        corpus.spread(corpus.all_posts), corpus.watched
    )
    term_matches = terms.counts_per_text(
        corpus.tokenize(corpus.all_posts), [], only=corpus.watched
    )
    return (
        corpus.watched.table.toDF("term")
        .unionByName(
            substring_matches.withColumn("substring", lit(True)),
            allowMissingColumns=True,
        )
        .unionByName(term_matches, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            count("substring").alias("substring_posts"),
            count("occurrences").alias("term_posts"),
        )
    )


def peak_week_posts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the posts that contain each watched term in its peak week. Ties resolve to the earliest week.

    Columns: term, peak_week, peak_count, post_type, id, occurrences
    """
    corpus = Corpus(spark, data_dir, **options)
    hits = store(
        terms.counts_per_text(
            corpus.tokenized_posts, ["post_type", "id", "week"], only=corpus.watched
        )
    ).frame
    peak_weeks = (
        hits.groupBy("term", "week")
        .agg(F.sum("occurrences").alias("count"))
        .groupBy("term")
        .agg(
            max_by("week", struct("count", -col("week"))).alias("peak_week"),
            F.max("count").alias("peak_count"),
        )
    )
    peak_hits = lookup_join(hits, peak_weeks, "term").where(
        col("week") == col("peak_week")
    )
    return peak_hits.select(
        "term", "peak_week", "peak_count", "post_type", "id", "occurrences"
    )


def watched_term_threads(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 2012,
    last_year: int = 2022,
    **options,
) -> DataFrame:
    """Rank the threads for each watched term by number of matching texts, and flag title matches.

    Bodies, selftexts and titles count as separate texts.

    Columns: term, thread, texts, occurrences, in_title, place
    """
    corpus = Corpus(spark, data_dir, **options)
    texts = posts.filter_to_axis(
        corpus.all_texts, WeekAxis.strictly_inside(first_year, last_year)
    )
    thread_counts = (
        terms.counts_per_text(
            corpus.tokenize(texts), ["thread", "is_title"], only=corpus.watched
        )
        .groupBy("term", "thread")
        .agg(
            count("*").alias("texts"),
            F.sum("occurrences").alias("occurrences"),
            bool_or("is_title").alias("in_title"),
        )
    )
    return with_group_row_number(thread_counts, "term", [desc("texts"), "thread"])


def watched_term_correlation(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Correlate the time series of each frequent watched term with every other frequent term.

    Useful for finding watchlist candidates. The Pearson correlation is null if either series is constant.

    Columns: term, other_term, correlation
    """
    corpus = Corpus(spark, data_dir, **options)
    return correlation.correlate(corpus.frequent_series(), corpus.watched)
