"""Keyword extraction: document frequencies and TF-IDF over texts, titles and weeks.

Documents are not filtered by date, and words must have at least two characters. For a word that appears in
`df` of N documents, `idf` is 1 + ln((N+1)/(df+1)). Weights are term frequency times IDF, L2-normalized per
document. Submissions fetched more than once are deduplicated by keeping the lexicographically smallest title.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    inline,
    lit,
    percentile_approx,
    unwrap_udt,
)

from threadtide.operators.forum import posts
from threadtide.operators.text import stages, tfidf
from threadtide.operators.text.tallies import explode_zipped
from threadtide.operators.text.tfidf import DocumentFrequencies
from threadtide.operators.text.tokens import LONG_WORDS, LONG_WORDS_OR_PLACEHOLDER
from threadtide.plans.corpus import Corpus
from threadtide.scaling.checkpoints import store
from threadtide.scaling.ranking import exact_quantiles, top_n
from threadtide.sources.runs import Run


def _tokenize_documents(corpus: Corpus) -> DataFrame:
    return corpus.tokenize(corpus.all_texts, LONG_WORDS)


def idf_table(
    spark: SparkSession, data_dir: str, *, min_df: int = 1, **options
) -> DataFrame:
    """Compute each word's document frequency and IDF, treating every body, selftext and title as a document.

    Words that appear in fewer than `min_df` documents get an IDF of 0.

    Columns: word, df, idf
    """
    return DocumentFrequencies(
        _tokenize_documents(Corpus(spark, data_dir, **options)), min_df
    ).table()


def lowest_idf_words(
    spark: SparkSession, data_dir: str, *, limit: int = 20, **options
) -> DataFrame:
    """Return the words with the highest document frequency as stop word candidates.

    Columns: place, word, df, idf
    """
    return top_n(idf_table(spark, data_dir, **options), [desc("df"), "word"], limit)


def idf_quantile_band(
    spark: SparkSession,
    data_dir: str,
    *,
    lower: float = 0.001,
    upper: float = 0.999,
    **options,
) -> DataFrame:
    """Return words whose IDF lies strictly between two exact quantiles, excluding the most and least common.

    Columns: word, df, idf, low, high
    """
    idf_df = idf_table(spark, data_dir, **options)
    low, high = (
        lit(bound).cast("double")
        for bound in exact_quantiles(idf_df, "idf", [lower, upper])
    )
    return idf_df.where((low < col("idf")) & (col("idf") < high)).withColumns(
        {"low": low, "high": high}
    )


def approx_idf_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    per_milles: Sequence[int] = (1, 25, 500, 975, 999),
    accuracy: int = 40_000,
    **options,
) -> DataFrame:
    """Approximate IDF quantiles using a mergeable sketch, with a relative rank error of at most 1/`accuracy`.

    Columns: per_mille, idf, vocabulary_size
    """
    probabilities = [per_mille / 1000 for per_mille in per_milles]
    quantiles_df = idf_table(spark, data_dir, **options).agg(
        percentile_approx("idf", probabilities, accuracy).alias("idfs"),
        count("*").alias("vocabulary_size"),
    )
    cutoffs = inline(arrays_zip(lit(list(per_milles)), "idfs")).alias(
        "per_mille", "idf"
    )
    return quantiles_df.select(cutoffs, "vocabulary_size")


def top_mean_tfidf(
    spark: SparkSession, data_dir: str, *, limit: int = 20, **options
) -> DataFrame:
    """Return the words with the highest mean TF-IDF weight across all bodies, selftexts and titles.

    Documents that do not contain the word contribute 0 to its mean.

    Columns: place, word, df, mean_tfidf
    """
    return tfidf.top_mean_weights(
        _tokenize_documents(Corpus(spark, data_dir, **options)), limit
    )


def compute_title_weights(corpus: Corpus, min_df: int = 1) -> DataFrame:
    """Return one L2-normalized TF-IDF vector per submission id as (id, words, tfs, dfs, weights)."""
    return tfidf.weigh(corpus.titles(LONG_WORDS).frame, ["id"], min_df=min_df)


def title_tfidf(
    spark: SparkSession, data_dir: str, *, min_df: int = 1, **options
) -> DataFrame:
    """Compute the L2-normalized TF-IDF weight of each word in each title.

    Words that appear in fewer than `min_df` titles, such as typos, get a weight of 0.

    Columns: id, word, tf, weight
    """
    weights_df = compute_title_weights(Corpus(spark, data_dir, **options), min_df)
    return explode_zipped(
        weights_df,
        ["id"],
        word="words",
        tf=col("tfs").cast("array<bigint>"),
        weight="weights",
    )


def comment_keywords(
    spark: SparkSession, data_dir: str, *, limit: int = 25, **options
) -> DataFrame:
    """Return the top TF-IDF keywords for each comment.

    `product` is `idf` times `tfidf`, which further boosts rare words.

    Columns: id, place, word, idf, tfidf, product
    """
    corpus = Corpus(spark, data_dir, **options)
    keywords_df = tfidf.top_words(
        corpus.tokenize(corpus.bodies, LONG_WORDS), ["id"], limit
    )
    return keywords_df.withColumnRenamed("weight", "tfidf").withColumn(
        "product", col("idf") * col("tfidf")
    )


def weekly_tfidf_keywords(
    spark: SparkSession, data_dir: str, *, limit: int = 25, **options
) -> DataFrame:
    """Return the top TF-IDF keywords for each week, treating all of a week's posts as one document.

    Columns: week, place, word, tf, weight
    """
    corpus = Corpus(spark, data_dir, **options)
    return tfidf.group_keywords(
        corpus.tokenize(corpus.posts, LONG_WORDS), "week", limit
    )


def hashed_title_features(
    spark: SparkSession, data_dir: str, *, slots: int = tfidf.HASH_SLOTS, **options
) -> DataFrame:
    """Build fixed-size TF-IDF vectors for titles using feature hashing, which needs no stored vocabulary.

    Each word is hashed into one of `slots` buckets, and IDF is ln((N+1)/(df+1)) per bucket. Titles with no
    words get the placeholder token "none".

    Columns: id, word_count, slots, counts, weights
    """
    titles = Corpus(spark, data_dir, **options).titles(LONG_WORDS_OR_PLACEHOLDER)
    return tfidf.hashed_features(titles.frame, ["id"], slots)


def title_feature_pipeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_df: int = 2,
    slots: int = tfidf.HASH_SLOTS,
    model_path: str | None = None,
    **options,
) -> DataFrame:
    """Fit and apply an MLlib pipeline that converts raw titles to TF-IDF vectors of their terms.

    Terms are hashed into `slots` buckets. A bucket's IDF is ln((N+1)/(df+1)), or 0 if its document frequency
    is below `min_df`. The fitted model is saved as `model` in a new run directory. Pass it as `model_path` to
    transform new titles without refitting.

    Columns: id, terms, slots, weights
    """
    corpus = Corpus(spark, data_dir, **options)
    titles = store(
        corpus.spread(posts.deduplicate_titles(corpus.submissions), "submissions")
    )
    if not titles.rows:
        return spark.createDataFrame(
            [],
            "id string, terms array<string>, slots array<int>, weights array<double>",
        )
    if model_path is None:
        model = stages.build_tfidf_pipeline(
            "title", corpus.stop_words, slots, min_df
        ).fit(titles.frame)
        model.save(Run(spark, "title_feature_pipeline", output_dir).path("model"))
    else:
        model = PipelineModel.load(str(model_path))
    vector = unwrap_udt("features")
    return model.transform(titles.frame).select(
        "id",
        "terms",
        vector["indices"].alias("slots"),
        vector["values"].alias("weights"),
    )
