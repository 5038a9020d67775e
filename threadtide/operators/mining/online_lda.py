"""Latent Dirichlet allocation using online variational Bayes (Hoffman, Blei and Bach 2010).

Each iteration is one Spark job over all documents: tasks infer their documents' topics, and the expected
word counts are aggregated in a shuffle. Priors, learning rates and tolerance match MLlib, which
infers one document at a time and is too slow for millions of short documents.
"""

import math
import statistics
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasMaxIter, HasSeed
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from threadtide.operators.mining import blocks
from threadtide.operators.mining.blocks import Block
from threadtide.operators.timeseries.series_batches import to_column
from threadtide.scaling.chunks import coalesce_batches

# The learning rate at iteration t (1-based) is (offset + t) ** -decay. A larger offset would leave a short run
# close to its random initialization.
LEARNING_OFFSET = 1.0
LEARNING_DECAY = 0.51
INIT_GAMMA_SHAPE = 100.0
# A document has converged once the mean change in its topic counts is below this, allowing for rounding error.
TOLERANCE = 1e-3
ROUNDING_TOLERANCE = 1e-5
# Lower bound on factors, so that their products neither underflow to zero nor become subnormal, which is slow.
MIN_FACTOR = 1e-15
# With a prior below this, the weight of a document's inactive topics is far below float32 precision.
FADING_PRIOR = 0.035
# Inactive topics are pruned for documents that use at most 1 / TOPIC_PRUNING_FACTOR of their group's topics.
TOPIC_PRUNING_FACTOR = 4
UNUSED_FLAG = np.uint32(2**31)
# Size limits (entries x topics) for a block, and for a group of its documents that is processed in CPU cache.
MAX_BLOCK_ELEMENTS = 2**24
GROUP_NUMBERS = 2**20
# With fewer documents than this, the overhead of a NumPy inner loop exceeds the cost of copying its data.
SHORT_AXIS_THRESHOLD = 24


def _digamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    return (
        np.log(y)
        - 1 / (2 * y)
        - 1 / (12 * y**2)
        + 1 / (120 * (y**2) ** 2)
        - sum(1 / (x + n) for n in range(6))
    )


def _trigamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    return (
        1 / y
        + 1 / (2 * y**2)
        + 1 / (6 * y**3)
        - 1 / (30 * y**5)
        + sum(1 / (x + n) ** 2 for n in range(6))
    )


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to five digits without computing a logarithm."""
    exponent, scratch = -1 / x, np.empty_like(x)
    for step in (1, 2):
        exponent -= np.divide(1, np.add(x, step, out=scratch), out=scratch)
    scratch.fill(math.log(MIN_FACTOR))
    np.maximum(exponent, scratch, out=exponent)
    y = x + 2.5
    divisor = 24 * y
    divisor += np.divide(3.5, y, out=scratch)
    y += np.divide(1, divisor, out=divisor)
    y *= np.exp(exponent, out=exponent)
    return y


def _dirichlet_expectation(counts: np.ndarray) -> np.ndarray:
    """Return the expected log proportions under each column's Dirichlet distribution."""
    return _digamma(counts) - _digamma(counts.sum(axis=0))


def _dirichlet_kl_divergence(counts: np.ndarray, prior: np.ndarray) -> float:
    """Sum the Kullback-Leibler divergences of the columns' Dirichlet distributions from `prior`."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    log_norm, prior_log_norm = (
        log_gamma(x.sum(axis=0)) - log_gamma(x).sum(axis=0) for x in (counts, prior)
    )
    return float(
        (log_norm - prior_log_norm).sum()
        + ((counts - prior[:, None]) * _dirichlet_expectation(counts)).sum()
    )


def _iter_word_slices(word_array: np.ndarray) -> Iterator[slice]:
    """Yield slices along the first (word) axis, small enough for several copies to fit in CPU cache."""
    chunk_size = max(GROUP_NUMBERS // (32 * math.prod(word_array.shape[1:])), 1)
    return (
        slice(start, start + chunk_size)
        for start in range(0, len(word_array), chunk_size)
    )


def _compute_word_factors(word_counts: np.ndarray) -> np.ndarray:
    """Compute exp(E[log p(word | topic)]) per word and topic, scaled by each word's maximum over topics."""
    normalizers = _exp_digamma(word_counts.sum(axis=0, dtype=float)).astype(np.float32)
    scaled_factors = np.empty_like(word_counts)
    for word_slice in _iter_word_slices(word_counts):
        factors = _exp_digamma(word_counts[word_slice]) / normalizers
        scaled_factors[word_slice] = np.maximum(
            factors / factors.max(axis=1, keepdims=True), MIN_FACTOR
        )
    return scaled_factors


class _Group(NamedTuple):
    """A batch of documents that are updated together. The last axis of each field indexes documents.

    `topics` holds the topic ids for each document's factors and counts. It has no rows until topics are pruned.
    """

    columns: np.ndarray
    allowed: np.ndarray
    values: np.ndarray
    topics: np.ndarray
    factors: np.ndarray
    counts: np.ndarray

    def where(self, mask: np.ndarray) -> "_Group":
        indices = np.flatnonzero(mask)
        return _Group(*(field.take(indices, axis=-1, mode="clip") for field in self))

    def narrowed(
        self, mask: np.ndarray, active: np.ndarray, num_topics: int
    ) -> "_Group":
        """Select documents by `mask` and prune each to `num_topics` topics, keeping all `active` ones."""
        indices = np.flatnonzero(mask)
        sort_keys = (
            np.arange(len(active), dtype=np.uint32)[:, None]
            | ~active.take(indices, axis=1) * UNUSED_FLAG
        )
        rows = (np.sort(sort_keys.T.copy())[:, :num_topics].T & ~UNUSED_FLAG).astype(
            np.intp, order="C"
        )
        flat_indices = rows * len(mask) + indices
        topics = self.topics.take(flat_indices) if len(self.topics) else rows
        factors = self.factors.reshape(len(self.factors), -1).take(
            flat_indices, axis=1, mode="clip"
        )
        values = self.values.take(indices, axis=1)
        counts = self.counts.take(flat_indices)
        return _Group(
            self.columns[indices],
            self.allowed[indices],
            values,
            topics,
            factors,
            counts,
        )


def _concat_groups(groups: list[_Group]) -> _Group:
    return (
        groups[0]
        if len(groups) == 1
        else _Group(*(np.concatenate(arrays, axis=-1) for arrays in zip(*groups)))
    )


def _iter_group_slices(block: Block, topics: int) -> Iterator[slice]:
    """Yield column slices that split `block` into cache-sized groups of documents."""
    width, num_docs = block[0].shape
    group_size = max(GROUP_NUMBERS // (max(width, 8) * topics), 1)
    return (
        slice(start, min(start + group_size, num_docs))
        for start in range(0, num_docs, group_size)
    )


def _init_group(block: Block, doc_slice: slice, word_factors: np.ndarray) -> _Group:
    word_ids = block[0][:, doc_slice]
    values = block[1][:, doc_slice].astype(np.float32)
    factors = np.empty(
        (len(word_ids), word_factors.shape[1], word_ids.shape[1]), np.float32
    )
    # Transpose the factors a few words at a time to keep them in CPU cache.
    for word_slice in _iter_word_slices(factors):
        factors[word_slice] = word_factors.take(word_ids[word_slice], axis=0).transpose(
            0, 2, 1
        )
    tolerances = TOLERANCE * word_factors.shape[1] + ROUNDING_TOLERANCE * values.sum(
        axis=0
    )
    topics = np.empty((0, len(tolerances)), np.intp)
    counts = np.ones(factors.shape[1:], np.float32)
    return _Group(
        np.arange(doc_slice.start, doc_slice.stop),
        tolerances,
        values,
        topics,
        factors,
        counts,
    )


def _should_prune_topics(prior: np.ndarray, num_elements: int) -> bool:
    """Return whether `prior` makes most topics inactive and `num_elements` is large enough to justify pruning."""
    return (
        4 * num_elements >= GROUP_NUMBERS
        and statistics.median(prior.tolist()) < FADING_PRIOR
    )


def _sum_over_topics(factors: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping (topic, document) weights to (word, document) weighted sums of `factors`.

    NumPy is only fast when the last axis is long, so for a few long documents the word axis is moved last.
    """
    width, _, num_docs = factors.shape
    if not 1 < num_docs < width // 2:
        return partial(np.einsum, "wtd,td->wd", factors)
    words_last = factors.transpose(1, 2, 0).copy()
    return lambda weights: np.einsum("tdw,td->dw", words_last, weights).T.copy()


def _sum_over_words(factors: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping (word, document) weights to (topic, document) weighted sums of `factors`."""
    width, num_topics, num_docs = factors.shape
    if not 1 < num_docs < SHORT_AXIS_THRESHOLD:
        return partial(np.einsum, "wtd,wd->td", factors)
    flat = factors.reshape(width, -1)
    doc_indices = np.arange(num_topics * num_docs) % num_docs
    return lambda weights: np.einsum(
        "wc,wc->c", flat, weights.take(doc_indices, axis=1, mode="clip")
    ).reshape(num_topics, -1)


def _refine_group(
    group: _Group, prior: np.ndarray, out: np.ndarray, fresh: bool = False
) -> list[_Group]:
    """Run variational updates, write converged topic counts to `out`, and return the unconverged documents.

    Stops once the work wasted on converged documents reaches the cost of one update. Also stops once
    most of the remaining documents can be pruned to fewer topics, returning an unpruned and a pruned group.
    """
    counts = group.counts
    unconverged = np.ones(len(group.columns), bool)
    wasted_updates = 0
    all_topics = np.arange(len(prior))[:, None]
    group_prior = prior.take(group.topics if len(group.topics) else all_topics)
    topic_limit = (
        len(counts) // TOPIC_PRUNING_FACTOR
        if _should_prune_topics(prior, group.factors.size)
        else 0
    )
    sum_over_topics = _sum_over_topics(group.factors)
    sum_over_words = _sum_over_words(group.factors)
    while wasted_updates < np.count_nonzero(unconverged):
        topic_weights = (
            np.full_like(counts, _exp_digamma(counts[:1, :1]))
            if fresh
            else _exp_digamma(counts)
        )
        ratios = sum_over_topics(topic_weights)
        topic_weights *= sum_over_words(np.divide(group.values, ratios, out=ratios))
        delta = counts
        counts = np.add(topic_weights, group_prior, out=topic_weights)
        fresh = False
        delta -= counts
        converged_indices = (
            unconverged & ~(np.abs(delta, out=delta).sum(axis=0) > group.allowed)
        ).nonzero()[0]
        if len(converged_indices):
            topics = (
                group.topics.take(converged_indices, axis=1)
                if len(group.topics)
                else all_topics
            )
            out.put(
                topics * out.shape[1] + group.columns[converged_indices],
                counts.take(converged_indices, axis=1),
            )
            unconverged[converged_indices] = False
        wasted_updates += len(unconverged) - np.count_nonzero(unconverged)
        if topic_limit > 1:
            active = counts > group_prior
            prunable = unconverged & (
                active.sum(axis=0, dtype=np.min_scalar_type(len(active))) <= topic_limit
            )
            if 4 * np.count_nonzero(prunable) > 3 * np.count_nonzero(unconverged):
                group = group._replace(counts=counts)
                return [
                    group.where(unconverged & ~prunable),
                    group.narrowed(prunable, active, topic_limit),
                ]
    return [group._replace(counts=counts).where(unconverged)]


def infer_topic_counts(
    block: Block, word_factors: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Infer topic counts, one column per document, updating each document until it converges.

    A few documents need a hundred times as many iterations as most. These stragglers are queued and
    batched with those of later groups, so that an update rarely runs on only a few documents.
    """
    prior = prior.astype(np.float32)
    topic_counts = np.repeat(prior[:, None], block[0].shape[1], axis=1)
    pending = defaultdict(list)

    def refine(group: _Group, fresh: bool = False) -> None:
        for remaining in _refine_group(group, prior, topic_counts, fresh):
            pending[len(remaining.counts)].append(remaining)

    def flush_pending(threshold: int) -> None:
        while ready := [
            topics
            for topics, groups in pending.items()
            if sum(g.factors.size for g in groups) > threshold
        ]:
            refine(_concat_groups(pending.pop(max(ready))))

    for doc_slice in _iter_group_slices(block, len(prior)):
        refine(_init_group(block, doc_slice, word_factors), fresh=True)
        flush_pending(GROUP_NUMBERS // 2)
    flush_pending(0)
    return topic_counts


def _infer_partition(
    partition: Iterator[Block], factors: np.ndarray, prior: np.ndarray
) -> Iterator[tuple]:
    """Yield (word ids, values, topic counts) for the partition's documents, one block at a time."""
    for block in blocks.merged(partition, MAX_BLOCK_ELEMENTS // len(prior)):
        yield *block, infer_topic_counts(block, factors, prior)


def _compute_topic_expectations(
    counts: np.ndarray, prior: np.ndarray, is_sparse: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return exp(digamma(counts)) and each topic's expected log proportion summed over documents."""
    if not is_sparse:
        return _exp_digamma(counts), _dirichlet_expectation(counts).sum(
            axis=1, dtype=float
        )
    active_indices = np.flatnonzero(counts > prior)
    active_counts = counts.take(active_indices)

    def apply_to_counts(func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        results = np.repeat(func(prior), counts.shape[1])
        results[active_indices] = func(active_counts)
        return results.reshape(counts.shape)

    return apply_to_counts(_exp_digamma), (
        apply_to_counts(_digamma) - _digamma(counts.sum(axis=0))
    ).sum(axis=1, dtype=float)


def _accumulate_group_stats(
    group: tuple, factors: np.ndarray, prior: np.ndarray, stats: np.ndarray
) -> np.ndarray:
    """Add expected word counts, divided by `factors`, to `stats` and return the summed log topic proportions.

    Accumulates one topic at a time across all documents, since only one row of `stats` fits in CPU cache.
    """
    word_ids, values, counts = group
    is_sparse = _should_prune_topics(prior, word_ids.size * len(prior))
    prior_counts = prior.astype(np.float32)[:, None]
    topic_weights = np.empty_like(counts)
    ratios = np.empty(word_ids.shape)
    log_sums = np.zeros(len(prior))
    for doc_slice in _iter_group_slices((word_ids, values), len(prior)):
        slice_weights, slice_log_sums = _compute_topic_expectations(
            np.ascontiguousarray(counts[:, doc_slice]), prior_counts, is_sparse
        )
        normalizers = np.einsum(
            "wdt,dt->wd",
            factors.take(word_ids[:, doc_slice], axis=0),
            slice_weights.T.copy(),
        )
        topic_weights[:, doc_slice], ratios[:, doc_slice] = slice_weights, values[
            :, doc_slice
        ] / normalizers.astype(float)
        log_sums += slice_log_sums

    if is_sparse:
        word_ids = word_ids.T.astype(np.intp, order="C")
        ratios = ratios.T.copy()
        for topic_stats, weights, doc_indices in zip(
            stats, topic_weights, map(np.flatnonzero, counts > prior_counts)
        ):
            increments = ratios.take(doc_indices, axis=0) * weights[doc_indices, None]
            np.add.at(
                topic_stats,
                word_ids.take(doc_indices, axis=0).ravel(),
                increments.ravel(),
            )
    else:
        flat_word_ids = word_ids.ravel().astype(np.intp)
        increments = np.empty_like(ratios)
        for topic_stats, weights in zip(stats, topic_weights):
            np.add.at(
                topic_stats,
                flat_word_ids,
                np.multiply(ratios, weights.astype(float), out=increments).ravel(),
            )
    return log_sums


def _run_e_step(
    corpus: RDD, word_counts: np.ndarray, prior: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the expected word-topic counts and each topic's mean log proportion over the corpus."""
    num_words, num_topics = word_counts.shape
    broadcast_factors = corpus.context.broadcast(_compute_word_factors(word_counts))

    def compute_partition_stats(partition: Iterator[Block]) -> np.ndarray:
        factors = broadcast_factors.value
        stats = np.zeros((num_topics, num_words))
        log_sums = np.zeros(num_topics)
        num_docs = 0
        for group in _infer_partition(partition, factors, prior):
            log_sums += _accumulate_group_stats(group, factors, prior, stats)
            num_docs += group[0].shape[1]
        for word_slice in _iter_word_slices(factors):
            chunk = stats[:, word_slice]
            chunk *= factors[word_slice].T
            # Reduce shuffle size by zeroing counts that would be rounded away when added to the word prior.
            chunk *= chunk >= np.spacing(np.float32(1 / num_topics)) / 2
        return np.concatenate([stats.ravel(), log_sums, [num_docs]], dtype=np.float32)

    sums = blocks.add_up(
        corpus, compute_partition_stats, (num_words + 1) * num_topics + 1, np.float32
    )
    broadcast_factors.destroy()
    return (
        sums[: num_words * num_topics].reshape(num_topics, num_words).T,
        sums[num_words * num_topics : -1] / sums[-1],
    )


def _update_prior(
    prior: np.ndarray, mean_log_proportions: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Take a damped Newton step towards the maximum-likelihood prior for the documents' topic proportions."""
    gradient = mean_log_proportions - _dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    updated_prior = prior - learning_rate * (gradient - correction) / hessian_diag
    return updated_prior if (updated_prior > 0).all() else prior


class OnlineLdaModel(Model):
    """A fitted LDA model with an MLlib-style API. `word_counts` has shape (words, topics)."""

    def __init__(self, spark: SparkSession, word_counts: np.ndarray, prior: np.ndarray):
        super().__init__()
        self._spark = spark
        self.word_counts = word_counts
        self.prior = prior

    def describeTopics(self, words: int) -> DataFrame:
        """Return (topic, termIndices, termWeights) with the top `words` terms of each topic."""
        weights = (self.word_counts / self.word_counts.sum(axis=0, dtype=float)).T
        top_indices = np.argsort(-weights, axis=1, kind="stable")[:, :words]
        columns = {
            "topic": np.arange(len(weights), dtype=np.int32),
            "termIndices": to_column(top_indices.astype(np.int32)),
            "termWeights": to_column(np.take_along_axis(weights, top_indices, axis=1)),
        }
        return self._spark.createDataFrame(pa.table(columns))

    def shares(self) -> Column:
        """Return an array column with the topic distribution of each `features` vector."""
        broadcast_factors = self._spark.sparkContext.broadcast(
            _compute_word_factors(self.word_counts)
        )
        prior = self.prior

        @arrow_udf("array<double>")
        def topic_shares(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for chunk in coalesce_batches(
                pa.record_batch(list(batch), names=["indices", "values"])
                for batch in batches
            ):
                counts = np.empty((len(chunk), len(prior)))
                for rows, block in blocks.cut(
                    *chunk.columns, MAX_BLOCK_ELEMENTS // len(prior)
                ):
                    counts[rows] = infer_topic_counts(
                        block, broadcast_factors.value, prior
                    ).T
                yield to_column(counts / counts.sum(axis=1, keepdims=True))

        return topic_shares(*blocks.entries("features"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("topicDistribution", array_to_vector(self.shares()))

    def logLikelihood(self, dataset: DataFrame) -> float:
        """Compute the variational lower bound on the log likelihood of `dataset`."""
        word_counts = self.word_counts.astype(float)
        prior = self.prior
        broadcast_params = self._spark.sparkContext.broadcast(
            (
                _compute_word_factors(self.word_counts),
                _dirichlet_expectation(word_counts),
            )
        )

        def compute_bounds(partition: Iterator[Block]) -> Iterator[float]:
            factors, word_log_probs = broadcast_params.value
            for word_ids, values, block_counts in _infer_partition(
                partition, factors, prior
            ):
                for doc_slice in _iter_group_slices((word_ids, values), len(prior)):
                    counts = block_counts[:, doc_slice].astype(float)
                    log_probs = np.logaddexp.reduce(
                        word_log_probs[word_ids[:, doc_slice]]
                        + _dirichlet_expectation(counts).T,
                        axis=2,
                    )
                    yield float(
                        (values[:, doc_slice] * log_probs).sum()
                    ) - _dirichlet_kl_divergence(counts, prior)

        with blocks.cached(
            dataset, "features", GROUP_NUMBERS // len(prior), np.float32
        ) as corpus:
            corpus_bound = corpus.mapPartitions(compute_bounds).sum()
        broadcast_params.destroy()
        return corpus_bound - _dirichlet_kl_divergence(
            word_counts, np.full(len(word_counts), 1 / len(prior))
        )


class OnlineLda(Estimator, HasMaxIter, HasSeed):
    """LDA estimator for sparse `features` vectors. `topics` is the topic count and `words` the vocabulary size."""

    def __init__(self, topics: int, words: int):
        if topics < 2:
            raise ValueError(f"topics must be at least 2, not {topics}")
        super().__init__()
        self.topics = topics
        self.words = words

    def _fit(self, dataset: DataFrame) -> OnlineLdaModel:
        rng = np.random.default_rng(self.getSeed() % 2**64)
        word_counts = rng.gamma(
            INIT_GAMMA_SHAPE, 1 / INIT_GAMMA_SHAPE, (self.words, self.topics)
        ).astype(np.float32)
        prior = np.full(self.topics, 1 / self.topics)
        with blocks.cached(
            dataset, "features", GROUP_NUMBERS // self.topics, np.float32
        ) as corpus:
            for iteration in range(1, self.getMaxIter() + 1):
                learning_rate = (LEARNING_OFFSET + iteration) ** -LEARNING_DECAY
                stats, mean_log_proportions = _run_e_step(corpus, word_counts, prior)
                for rows in _iter_word_slices(word_counts):
                    word_counts[rows] = (1 - learning_rate) * word_counts[
                        rows
                    ] + learning_rate * (stats[rows] + 1 / self.topics)
                prior = _update_prior(prior, mean_log_proportions, learning_rate)
        return OnlineLdaModel(dataset.sparkSession, word_counts, prior)
