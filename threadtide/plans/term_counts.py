"""Unigram and bigram counts, vocabulary fitting and count vectorization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, map_from_arrays, rint

from threadtide.operators.text import terms, vocabulary
from threadtide.operators.timeseries import series
from threadtide.plans.corpus import Corpus
from threadtide.scaling.checkpoints import store
from threadtide.scaling.ranking import top_n, top_n_per_group
from threadtide.sources.runs import Run, read_saved_table


def weekly_term_counts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count the occurrences of each unigram and bigram per week.

    This is the base table for all trend analysis. It includes every term regardless of frequency, but only
    the weeks in which the term occurs.

    Columns: week, term, occurrences
    """
    return Corpus(spark, data_dir, **options).weekly_counts()


def top_terms(
    spark: SparkSession, data_dir: str, *, limit: int = 100, **options
) -> DataFrame:
    """Return the most frequent unigrams and bigrams overall.

    Columns: place, term, total
    """
    totals = terms.totals(Corpus(spark, data_dir, **options).tokenized_posts)
    return top_n(totals, [desc("total"), "term"], limit)


def weekly_top_terms(
    spark: SparkSession, data_dir: str, *, limit: int = 10, **options
) -> DataFrame:
    """Return the most frequent unigrams and bigrams in each week.

    Columns: week, place, term, occurrences
    """
    counts = weekly_term_counts(spark, data_dir, **options)
    top = top_n_per_group(counts, ["week"], [desc("occurrences"), "term"], limit)
    return top.select("week", "place", "term", "occurrences")


def post_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    pairs_keep_stop_words: bool = False,
    **options,
) -> DataFrame:
    """Return each post's terms as counted by the trend jobs: unigrams followed by bigrams.

    Columns: post_type, id, week, terms
    """
    tokenized = Corpus(spark, data_dir, **options).tokenized_posts
    terms_df = terms.with_terms(
        tokenized, pairs_from="tokens" if pairs_keep_stop_words else "words"
    )
    return terms_df.select("post_type", "id", "week", "terms")


def post_top_terms(
    spark: SparkSession, data_dir: str, *, limit: int = 5, **options
) -> DataFrame:
    """Return the most frequent unigrams and bigrams in each post.

    Columns: post_type, id, place, term, occurrences
    """
    return terms.top_per_text(
        Corpus(spark, data_dir, **options).tokenized_posts, ["post_type", "id"], limit
    )


def top_variance_terms(
    spark: SparkSession, data_dir: str, *, limit: int = 20, **options
) -> DataFrame:
    """Return the terms with the highest variance in weekly counts.

    Uses the population variance over all weeks on the axis, counting weeks without the term as 0.

    Columns: place, term, total, mean, variance
    """
    corpus = Corpus(spark, data_dir, **options)
    return terms.top_terms_by_variance(corpus.weekly_counts(), corpus.axis, limit)


def _fit_and_save_vocabulary(
    corpus: Corpus, output_dir: str | None, min_weeks: int, max_terms: int
) -> DataFrame:
    vocab_df = vocabulary.fit(
        corpus.weekly_counts(min_weeks=min_weeks), min_weeks, max_terms
    )
    flagged_df = vocab_df.withColumn("frequent", col("total") >= corpus.min_total)
    return Run(corpus.spark, "vocabulary", output_dir).save(flagged_df, "vocabulary")


def vocabulary_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_weeks: int = vocabulary.MIN_WEEKS,
    max_terms: int = vocabulary.MAX_TERMS,
    **options,
) -> DataFrame:
    """Fit a vocabulary of terms that recur across weeks and save it as `vocabulary` in a new run directory.

    Ids are assigned from 0 in descending order of total count, so frequent terms have the lowest ids.

    Columns: term_id, term, total, weeks, frequent
    """
    return _fit_and_save_vocabulary(
        Corpus(spark, data_dir, **options), output_dir, min_weeks, max_terms
    )


def encode_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    vocabulary_path: str | None = None,
    as_map: bool = False,
    **options,
) -> DataFrame:
    """Encode each post as a sparse count vector over a saved vocabulary, fitting one if none is given.

    The vector is stored as the parallel arrays `term_ids` and `counts`. With `as_map`, it is a single map
    column `counts` from term id to count.

    Columns: post_type, id, week, term_ids, counts
    """
    corpus = Corpus(spark, data_dir, **options)
    if vocabulary_path:
        vocab_df = read_saved_table(spark, vocabulary_path)
    else:
        vocab_df = _fit_and_save_vocabulary(
            corpus, output_dir, vocabulary.MIN_WEEKS, vocabulary.MAX_TERMS
        )
    encoded = vocabulary.encode(
        corpus.tokenized_posts, vocab_df, ["post_type", "id", "week"]
    )
    return (
        encoded.withColumn("counts", map_from_arrays("term_ids", "counts")).drop(
            "term_ids"
        )
        if as_map
        else encoded
    )


def weekly_term_vectors(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Encode each week as a sparse count vector over the vocabulary's frequent terms.

    Every week with a post has a row, even if it contains no frequent terms.

    Columns: week, vector_size, term_ids, counts
    """
    corpus = Corpus(spark, data_dir, **options)
    counts = corpus.weekly_counts(min_total=corpus.min_total)
    frequent_counts = series.with_term_totals(counts).where(
        col("total") >= corpus.min_total
    )
    counts = store(frequent_counts.select("week", "term", "occurrences")).frame
    # Frequent terms sort first in the full vocabulary, so fitting on them alone yields the same ids.
    return vocabulary.weekly_vectors(
        counts, vocabulary.fit(counts), corpus.posts.select("week").distinct()
    )


def sampled_term_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = 0.1,
    seed: int = 1,
    **options,
) -> DataFrame:
    """Estimate term totals from a deterministic sample of the posts.

    Columns: term, sample_count, estimate
    """
    corpus = Corpus(
        spark, data_dir, sample_fraction=fraction, sample_seed=seed, **options
    )
    estimate = rint(col("total") / fraction).cast("bigint")
    return terms.totals(corpus.tokenized_posts).select(
        "term", col("total").alias("sample_count"), estimate.alias("estimate")
    )


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, *, share: float = 0.0002, **options
) -> DataFrame:
    """Find heavy hitters, the terms with at least `share` of all occurrences, without counting rare terms.

    There are no false negatives, and the estimation error is less than half of `share`.

    Columns: term, estimate, all_occurrences
    """
    return terms.heavy_hitters(
        Corpus(spark, data_dir, **options).tokenized_posts, share, error=0.3 * share
    )
