"""Near-duplicate title detection by TF-IDF cosine similarity, to find recurring questions and reposts.

Uses the same vectors as `keywords.title_tfidf`. Titles with no words never match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from threadtide.operators.mining.similarity import SimilarDocuments
from threadtide.plans.corpus import Corpus
from threadtide.plans.keywords import compute_title_weights

THRESHOLD = 0.6
BIG_GROUP = 10


def _build_title_similarity(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD, **options
) -> SimilarDocuments:
    return SimilarDocuments(
        compute_title_weights(Corpus(spark, data_dir, **options)), threshold
    )


def _is_big_group(big_group: int) -> Column:
    return col("group_size") >= big_group


def similar_title_pairs(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD, **options
) -> DataFrame:
    """Return all pairs of submissions whose titles have a cosine similarity above `threshold`.

    The search is exact, even for pairs that share only common words. `id_a` is the smaller id.

    Columns: id_a, id_b, similarity
    """
    return _build_title_similarity(spark, data_dir, threshold, **options).pairs()


def approx_similar_titles(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = THRESHOLD,
    certain_above: float | None = None,
    **options
) -> DataFrame:
    """Return similar title pairs, optionally trading recall below `certain_above` for fewer comparisons.

    There are no false positives, and similarities are exact. No pairs are skipped by default because the
    misses are systematic: they are all titles reposted with rarer words added.

    Columns: id_a, id_b, similarity
    """
    return _build_title_similarity(spark, data_dir, threshold, **options).pairs(
        min_reach=certain_above
    )


def similar_title_groups_job(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = THRESHOLD,
    big_group: int = BIG_GROUP,
    **options
) -> DataFrame:
    """Assign each title that has a match to its connected component in the similarity graph.

    `group_id` is the smallest id in the group. Individual pairs are never materialized, so the job stays
    cheap regardless of the number of duplicates.

    Columns: id, group_id, group_size, is_big
    """
    return (
        _build_title_similarity(spark, data_dir, threshold, **options)
        .memberships()
        .withColumn("is_big", _is_big_group(big_group))
    )


def title_group_sizes(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = THRESHOLD,
    big_group: int = BIG_GROUP,
    **options
) -> DataFrame:
    """Count groups of similar titles by group size.

    Columns: group_size, group_count, is_big
    """
    groups = _build_title_similarity(spark, data_dir, threshold, **options).groups()
    sizes = groups.groupBy("group_size").agg(count("*").alias("group_count"))
    return sizes.withColumn("is_big", _is_big_group(big_group))
