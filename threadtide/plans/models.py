"""Topic modeling and clustering jobs for titles and comments.

Topics are fitted with latent Dirichlet allocation (LDA). Topic and cluster ids are arbitrary labels.
Every iteration scans all documents. When `starts` is above 1, training is repeated with the seeds following
`seed` and the best model is kept. Document-level jobs hash all words into `slots` feature buckets; the two
word-level jobs use a vocabulary of the 262,144 most frequent words.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count

from threadtide.operators.mining import clusters
from threadtide.operators.mining.features import (
    MAX_FEATURES,
    Features,
    vectorize_all_words,
    vectorize_top_words,
)
from threadtide.operators.mining.model_fits import FitSettings
from threadtide.operators.mining.topics import TopicModel
from threadtide.operators.text import tokens
from threadtide.operators.text.tallies import where_not_empty
from threadtide.plans.corpus import Corpus
from threadtide.scaling.checkpoints import store
from threadtide.scaling.joins import lookup_join
from threadtide.sources import csv_files
from threadtide.sources.runs import Run

SEED = 1
TOPIC_ITERATIONS = 20
CLUSTER_ITERATIONS = 100


def title_topics_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topics: int = 40,
    iterations: int = TOPIC_ITERATIONS,
    words_per_topic: int = 5,
    seed: int = SEED,
    starts: int = 1,
    year: int | None = None,
    **options,
) -> DataFrame:
    """Fit a topic model on title TF-IDF vectors and return the top words of each topic.

    Each submission row with a title is one document, restricted to its purely alphabetic words. `weights`
    holds the word probabilities within the topic.

    Also writes the result as the CSV `topics` in a new run directory.

    Columns: topic, words, weights
    """
    corpus = Corpus(spark, data_dir, **options)
    texts = corpus.titled_submissions(year).select(col("title").alias("text"))
    titles = store(
        corpus.tokenize(texts, tokens.STRICTLY_ALPHABETIC_WORDS, "submissions").drop(
            "tokens"
        )
    )
    features = vectorize_top_words(titles.frame, with_idf=True)
    top_words = store(
        TopicModel(
            features, topics, FitSettings(iterations, seed, starts)
        ).leading_words(words_per_topic)
    )

    csv_df = top_words.frame.select(
        "topic", *(concat_ws(" ", name).alias(name) for name in ("words", "weights"))
    )
    sorted_df = csv_df.coalesce(1).sortWithinPartitions("topic")
    csv_files.write_csv(
        sorted_df, Run(spark, "title_topics", output_dir).path("topics")
    )
    return top_words.frame


def comment_topics_job(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: int = 10,
    iterations: int = TOPIC_ITERATIONS,
    seed: int = SEED,
    starts: int = 1,
    optimizer: str = "online",
    **options,
) -> DataFrame:
    """Fit a topic model on lemmatized comments and return the probability of each lemma in each topic.

    `total` is the lemma's occurrence count. `optimizer` is "online" or "em".

    Columns: topic, lemma, total, weight
    """
    comments = store(
        Corpus(spark, data_dir, **options).lemmatized_bodies().select("words")
    )
    features = vectorize_top_words(comments.frame)
    model = TopicModel(
        features, topics, FitSettings(iterations, seed, starts), optimizer
    )
    return model.word_weights().withColumnRenamed("word", "lemma")


def dominant_comment_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: int = 10,
    iterations: int = TOPIC_ITERATIONS,
    keywords: int = 10,
    seed: int = SEED,
    starts: int = 1,
    slots: int = MAX_FEATURES,
    **options,
) -> DataFrame:
    """Return the topic distribution and dominant topic of each comment that has alphabetic words.

    Columns: id, shares, dominant_topic, contribution, keywords
    """
    comments = store(Corpus(spark, data_dir, **options).lemmatized_bodies())
    features = vectorize_all_words(comments.frame, slots=slots)
    return TopicModel(
        features, topics, FitSettings(iterations, seed, starts)
    ).dominant_topics(keywords)


def _fit_title_topic_model(
    corpus: Corpus, topics: int, settings: FitSettings, slots: int
) -> TopicModel:
    return TopicModel(
        vectorize_all_words(
            corpus.titles(tokens.ALL_WORDS_OR_PLACEHOLDER).frame, slots=slots
        ),
        topics,
        settings,
    )


def dominant_title_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: int = 6,
    iterations: int = TOPIC_ITERATIONS,
    keywords: int = 10,
    seed: int = SEED,
    starts: int = 1,
    slots: int = MAX_FEATURES,
    **options,
) -> DataFrame:
    """Return each title's topic distribution and the id, contribution and keywords of its dominant topic.

    Titles with no words get the placeholder "none", so every submission with a title has a row.

    Columns: id, title, shares, dominant_topic, contribution, keywords
    """
    model = _fit_title_topic_model(
        Corpus(spark, data_dir, **options),
        topics,
        FitSettings(iterations, seed, starts),
        slots,
    )
    return model.dominant_topics(keywords)


def topic_top_titles(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: int = 6,
    iterations: int = TOPIC_ITERATIONS,
    limit: int = 50,
    seed: int = SEED,
    starts: int = 1,
    slots: int = MAX_FEATURES,
    **options,
) -> DataFrame:
    """Return the title count and the most representative titles for each topic.

    Each title is assigned to its highest-probability topic and ranked by that probability.

    Columns: topic, documents, ids, titles, contributions
    """
    model = _fit_title_topic_model(
        Corpus(spark, data_dir, **options),
        topics,
        FitSettings(iterations, seed, starts),
        slots,
    )
    return model.typical_titles(store(model.mixtures().drop("shares")).frame, limit)


def _build_title_features(corpus: Corpus, year: int | None, slots: int) -> Features:
    return vectorize_all_words(
        corpus.titles(tokens.LONG_WORDS_OR_PLACEHOLDER, year).frame,
        with_idf=True,
        slots=slots,
    )


def title_clusters_job(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    iterations: int = CLUSTER_ITERATIONS,
    seed: int = SEED,
    starts: int = 1,
    slots: int = MAX_FEATURES,
    year: int | None = None,
    cluster: int | None = None,
    **options,
) -> DataFrame:
    """Assign titles to `k` clusters by cosine distance, with cluster sizes and the silhouette score.

    Runs k-means on the title TF-IDF vectors. The silhouette score ranges from -1 to 1 and applies to the
    whole clustering. Set `cluster` to filter the output to a single cluster.

    Columns: id, title, cluster, cluster_size, silhouette
    """
    features = _build_title_features(Corpus(spark, data_dir, **options), year, slots)
    members = clusters.cluster(
        features, k, FitSettings(iterations, seed, starts)
    ).scored_members()
    if cluster is not None:
        members = members.where(col("cluster") == cluster)
    sizes = members.groupBy("cluster").agg(count("*").alias("cluster_size"))
    return lookup_join(members, sizes, "cluster").select(
        "id", "title", "cluster", "cluster_size", "silhouette"
    )


def title_cluster_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    ks: Sequence[int] = (10, 15, 20, 25, 30),
    iterations: int = CLUSTER_ITERATIONS,
    seed: int = SEED,
    starts: int = 1,
    slots: int = MAX_FEATURES,
    year: int | None = None,
    **options,
) -> DataFrame:
    """Cluster titles for each k in `ks` and flag the k with the best silhouette score.

    Columns: k, id, cluster, silhouette, is_best
    """
    features = _build_title_features(Corpus(spark, data_dir, **options), year, slots)
    return clusters.sweep_k(features, ks, FitSettings(iterations, seed, starts)).drop(
        "title"
    )


def comment_cluster_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    ks: Sequence[int] = (2, 3, 4, 5, 6, 7, 8),
    iterations: int = CLUSTER_ITERATIONS,
    seed: int = SEED,
    starts: int = 1,
    slots: int = MAX_FEATURES,
    **options,
) -> DataFrame:
    """Cluster the comments that have words for each k in `ks` and flag the best k.

    Columns: k, id, cluster, silhouette, is_best
    """
    corpus = Corpus(spark, data_dir, **options)
    documents = where_not_empty(
        corpus.tokenize(corpus.bodies, tokens.LONG_WORDS).select("id", "words"), "words"
    )
    return clusters.sweep_k(
        vectorize_all_words(documents, with_idf=True, slots=slots),
        ks,
        FitSettings(iterations, seed, starts),
    )
