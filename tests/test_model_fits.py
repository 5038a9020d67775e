"""Check that model fits match reference implementations and that data transfer does not grow with task count."""

import math

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import Normalizer
from pyspark.sql.functions import col, lit, sequence, spark_partition_id

from threadtide.operators.mining import blocks, clusters, model_fits, online_lda
from threadtide.operators.mining.features import Features, vectorize_all_words
from threadtide.operators.mining.model_fits import FitSettings
from threadtide.operators.mining.topics import TopicModel
from threadtide.plans import models
from threadtide.plans.corpus import Corpus


def _make_random_features(spark, num_partitions: int = 4) -> Features:
    """Build features from synthetic documents whose words are random integers."""
    rng = np.random.default_rng(3)
    rows = [
        (doc_id, [str(word) for word in rng.integers(40, size=rng.integers(8, 40))])
        for doc_id in range(80)
    ]
    documents_df = spark.createDataFrame(rows, "id int, words array<string>")
    return vectorize_all_words(
        documents_df.repartition(num_partitions, col("id")), with_idf=True
    )


@np.vectorize
def _digamma(x: float) -> float:
    return (math.lgamma(x + 1e-5) - math.lgamma(x - 1e-5)) / 2e-5


def _reference_expected_counts(
    document: np.ndarray, word_counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    word_counts = word_counts.astype(float)
    factors = np.exp(_digamma(word_counts) - _digamma(word_counts.sum(axis=0)))
    counts = np.ones(len(prior))
    while True:
        joint = factors * np.exp(_digamma(counts))
        expected = document[:, None] * joint / joint.sum(axis=1, keepdims=True)
        previous_counts = counts
        counts = prior + expected.sum(axis=0)
        if np.abs(counts - previous_counts).mean() <= online_lda.TOLERANCE:
            return expected


def test_lda_iteration_counts_each_document_once(spark):
    features = _make_random_features(spark)
    initial, updated = (
        TopicModel(features, 3, FitSettings(iterations, seed=1))._model
        for iterations in (0, 1)
    )
    documents = [row.features.toArray() for row in features.vectors.collect()]
    counts = sum(
        _reference_expected_counts(document, initial.word_counts, initial.prior)
        for document in documents
    )
    rate = 2**-0.51
    assert updated.word_counts == pytest.approx(
        (1 - rate) * initial.word_counts + rate * (counts + 1 / 3), rel=0.01
    )


def test_blockwise_topic_distributions_match_per_document_inference(spark):
    features = _make_random_features(spark)
    model = TopicModel(features, 3, FitSettings(iterations=4, seed=1))
    distributions = {row.id: row.shares for row in model.mixtures().collect()}
    fitted = model._model
    for row in features.vectors.collect():
        expected = _reference_expected_counts(
            row.features.toArray(), fitted.word_counts, fitted.prior
        )
        counts = fitted.prior + expected.sum(axis=0)
        assert distributions[row.id] == pytest.approx(counts / counts.sum(), abs=0.005)


def test_large_vectors_are_repartitioned_by_stored_size(spark, monkeypatch):
    monkeypatch.setattr(model_fits, "BYTES_PER_TASK", 100_000)
    words = sequence(lit(1), lit(500)).cast("array<string>").alias("words")
    features = vectorize_all_words(spark.range(200, numPartitions=1).select(words))
    assert features.stored_bytes >= 200 * 500 * 12
    sizes = [
        size
        for _, size in model_fits.in_tasks(features)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(sizes) == 200 and max(sizes) * 500 * 12 <= 100_000


def test_kmeans_matches_mllib_and_collects_only_deltas(spark, monkeypatch):
    nonzero_counts = []
    original_add_up = blocks.add_up

    def spy_add_up(*args) -> np.ndarray:
        sums = original_add_up(*args)
        nonzero_counts.append(np.count_nonzero(sums))
        return sums

    monkeypatch.setattr(blocks, "add_up", spy_add_up)
    features = _make_random_features(spark)
    actual = clusters.cluster(features, 4, FitSettings(iterations=100, seed=1))
    assert nonzero_counts[0] > features.size and nonzero_counts[-1] == 0

    vectors_df = Normalizer(inputCol="features", outputCol="unit").transform(
        features.vectors
    )
    params = {
        "featuresCol": "unit",
        "predictionCol": "cluster",
        "distanceMeasure": "cosine",
    }
    expected_df = (
        KMeans(k=4, seed=1, maxIter=100, **params)
        .fit(vectors_df.coalesce(4))
        .transform(vectors_df)
    )
    assert sorted(actual.members.collect()) == sorted(
        expected_df.select("id", "cluster").collect()
    )
    assert actual.silhouette == pytest.approx(
        ClusteringEvaluator(**params).evaluate(expected_df)
    )


def test_large_array_aggregation_collects_only_nonzero_sums_once_across_tasks(
    spark, monkeypatch
):
    collected = []
    original_collect = RDD.collect
    size = 3 * blocks.SLICE_CELLS + 5
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: collected.extend(original_collect(rdd)) or collected
    )
    input_rdd = spark.sparkContext.parallelize(range(9), 9)
    sums = blocks.add_up(
        input_rdd, lambda _: np.arange(size) % 100 == 0, size, np.float32
    )
    assert np.array_equal(sums, 9 * (np.arange(size) % 100 == 0))
    assert sum(len(values) for _, (_, values) in collected) == np.count_nonzero(sums)


@pytest.mark.parametrize(
    "job", [models.dominant_comment_topics, models.comment_topics_job]
)
def test_topic_jobs_lemmatize_each_comment_once(spark, awkward_forum, monkeypatch, job):
    row_count = spark.sparkContext.accumulator(0)
    lemmas_df = Corpus(spark, awkward_forum).lemmatized_bodies()

    def count_rows(batches):
        for batch in batches:
            row_count.add(len(batch))
            yield batch

    monkeypatch.setattr(
        Corpus,
        "lemmatized_bodies",
        lambda _: lemmas_df.mapInArrow(count_rows, lemmas_df.schema),
    )
    assert job(spark, awkward_forum, iterations=1).collect()
    assert row_count.value == lemmas_df.count()


def _make_random_block(
    num_documents: int, topics: int
) -> tuple[blocks.Block, np.ndarray, np.ndarray]:
    """Return a block of synthetic eight-word documents, random word factors and a symmetric prior."""
    rng = np.random.default_rng(4)
    block = rng.integers(500, size=(8, num_documents)), rng.integers(
        1, 9, size=(8, num_documents)
    ).astype(np.float32)
    factors = online_lda._compute_word_factors(
        rng.gamma(5, 1, (500, topics)).astype(np.float32)
    )
    return block, factors, np.full(topics, 1 / topics)


def _spy_on_refinement_steps(monkeypatch) -> list[int]:
    """Return a list that records how many counts each refinement step processes."""
    steps, exp_digamma = [], online_lda._exp_digamma
    monkeypatch.setattr(
        online_lda,
        "_exp_digamma",
        lambda counts: steps.append(counts.size) or exp_digamma(counts),
    )
    return steps


def test_merging_blocks_reduces_refinement_steps_and_preserves_counts(monkeypatch):
    (indices, values), factors, prior = _make_random_block(4_000, topics=10)
    split_blocks = list(zip(np.hsplit(indices, 20), np.hsplit(values, 20)))
    monkeypatch.setattr(online_lda, "GROUP_NUMBERS", 200 * 8 * 10)
    steps = _spy_on_refinement_steps(monkeypatch)
    expected = np.hstack(
        [online_lda.infer_topic_counts(block, factors, prior) for block in split_blocks]
    )
    split_step_count = len(steps)
    (merged_block,) = blocks.merged(split_blocks, 2 * indices.size)
    assert online_lda.infer_topic_counts(merged_block, factors, prior) == pytest.approx(
        expected, abs=1e-3
    )
    assert len(steps) - split_step_count < split_step_count / 2


def test_pruning_inactive_topics_reduces_work_and_preserves_counts(monkeypatch):
    block, factors, prior = _make_random_block(4_000, topics=40)
    steps = _spy_on_refinement_steps(monkeypatch)
    results = []
    for prior_threshold in (online_lda.FADING_PRIOR, 0):
        monkeypatch.setattr(online_lda, "FADING_PRIOR", prior_threshold)
        steps.clear()
        counts = online_lda.infer_topic_counts(block, factors, prior)
        word_stats = np.zeros(factors.T.shape)
        log_stats = online_lda._accumulate_group_stats(
            (*block, counts), factors, prior, word_stats
        )
        results.append((sum(steps), counts, word_stats * factors.T, log_stats))
    (pruned_work, *pruned_results), (unpruned_work, *unpruned_results) = results
    assert pruned_work < unpruned_work / 2
    for actual, expected in zip(pruned_results, unpruned_results):
        np.testing.assert_allclose(actual, expected, rtol=1e-5, atol=1e-3)


@pytest.mark.parametrize("task_loads, tasks", [(1, 4), (5, 8)])
def test_lda_fit_balances_partitions_across_cores(
    spark, monkeypatch, task_loads, tasks
):
    vectors_df = spark.range(800, numPartitions=5)
    features = Features(
        vectors_df,
        800,
        task_loads * model_fits.BYTES_PER_TASK,
        vectors_df,
        vectors_df,
        1,
    )
    monkeypatch.setattr(
        online_lda.OnlineLda,
        "_fit",
        lambda _, dataset: dataset.rdd.glom().map(len).collect(),
    )
    sizes = TopicModel(features, 3, FitSettings(iterations=1, seed=1))._model
    assert sum(sizes) == 800 and sizes == pytest.approx([800 / tasks] * tasks, abs=5)


def test_inference_on_few_long_documents_uses_long_inner_axis_and_preserves_counts(
    monkeypatch,
):
    (indices, values), factors, prior = _make_random_block(96, topics=10)
    block = indices.reshape(-1, 3), values.reshape(-1, 3)
    expected = online_lda.infer_topic_counts(
        tuple(np.tile(array, 100) for array in block), factors, prior
    )[:, :6]
    axis_sizes, einsum = [], np.einsum
    monkeypatch.setattr(
        np,
        "einsum",
        lambda subscripts, *arrays: axis_sizes.append(arrays[0].shape[-1])
        or einsum(subscripts, *arrays),
    )
    actual = online_lda.infer_topic_counts(
        tuple(np.tile(array, 2) for array in block), factors, prior
    )
    assert actual == pytest.approx(expected, abs=1e-3)
    assert min(axis_sizes) >= 20


def test_topic_distributions_avoid_intermediate_vector_conversion(spark):
    model = TopicModel(
        _make_random_features(spark), 3, FitSettings(iterations=1, seed=1)
    )
    actual_df = model.mixtures()
    vectors_df = model._model.transform(model.features.vectors)
    assert "UDF(UDF(" not in actual_df._jdf.queryExecution().executedPlan().toString()
    expected = {
        row.id: row.topicDistribution.toArray().tolist() for row in vectors_df.collect()
    }
    assert {row.id: row.shares for row in actual_df.collect()} == expected


@pytest.mark.parametrize("topics", [10, 40])
def test_whole_block_word_counts_match_chunked_accumulation(topics):
    block, factors, prior = _make_random_block(15_000, topics)
    (inferred_block,) = online_lda._infer_partition(iter([block]), factors, prior)
    actual, expected = np.zeros((2, *factors.T.shape))
    log_stats = online_lda._accumulate_group_stats(
        inferred_block, factors, prior, actual
    )
    chunks = zip(*(np.hsplit(array, 100) for array in inferred_block))
    assert log_stats == pytest.approx(
        sum(
            online_lda._accumulate_group_stats(chunk, factors, prior, expected)
            for chunk in chunks
        )
    )
    np.testing.assert_allclose(
        actual * factors.T, expected * factors.T, rtol=1e-6, atol=1e-6
    )
    assert (actual * factors.T).sum(axis=0) == pytest.approx(
        np.bincount(block[0].ravel(), block[1].ravel())
    )
