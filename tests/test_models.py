"""Property checks for topic models and clustering, which have no single expected output."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean

import numpy as np
import pytest

from tests import forums
from tests.comparing import list_run_dirs, run_sql
from tests.plain_ingest import read_csv_rows
from threadtide.operators.mining import model_fits
from threadtide.operators.mining.features import (
    Features,
    vectorize_all_words,
    vectorize_top_words,
)
from threadtide.operators.mining.model_fits import FitSettings
from threadtide.plans import corpus_sql, keywords, models, texts_sql

THEMES = ("bird", "fish", "tree")
# Use several random starts, since a single one may converge to topics that mix two themes.
THREE_TOPIC_OPTIONS = {"topics": 3, "starts": 4}
# Allowed deviation in the silhouette score caused by feature hash collisions.
HASH_COLLISION_TOLERANCE = 0.003


@pytest.fixture(scope="module")
def themed_forum(tmp_path_factory) -> str:
    """Write synthetic posts, each sampled from one theme's vocabulary and with that theme as its id prefix."""
    rng = random.Random(5)
    posts = [
        (
            f"{theme}{i}",
            " ".join(theme + letter for letter in rng.choices("abcdefgh", k=6)),
        )
        for theme in THEMES
        for i in range(60)
    ]
    return forums.write(
        tmp_path_factory.mktemp("themed"),
        forum_submissions=[
            forums.make_submission(*post)
            for post in [*posts, ("old", "relic", 1_400_000_000)]
        ],
        forum_comments=[forums.make_comment(*post, 1_500_000_000) for post in posts],
    )


def _read_title_words(data_dir: str, word_filter: str = "true") -> dict[str, list[str]]:
    tokenized_cte = corpus_sql.tokenized_cte("titles", word_filter, empty="['none']")
    rows = run_sql(
        f"WITH {corpus_sql.TITLES}, {tokenized_cte} SELECT id, words FROM tokenized",
        data_dir,
    )
    return {row["id"]: row["words"] for row in rows.to_pylist()}


def _compute_normalized_weights(documents: dict[str, Counter]) -> dict[str, dict]:
    doc_freq = Counter(word for counts in documents.values() for word in counts)
    vectors = {}
    for doc_id, counts in documents.items():
        tfidf = {
            word: count * math.log((len(documents) + 1) / (doc_freq[word] + 1))
            for word, count in counts.items()
        }
        vectors[doc_id] = {
            word: weight / (math.hypot(*tfidf.values()) or 1)
            for word, weight in tfidf.items()
        }
    return vectors


def test_title_topics_recover_themes_for_one_year_and_write_csv(
    spark, themed_forum, tmp_path
):
    rows = sorted(
        models.title_topics_job(
            spark, themed_forum, tmp_path, year=2017, **THREE_TOPIC_OPTIONS
        ).collect()
    )
    assert sorted("".join({word[:4] for word in row.words}) for row in rows) == list(
        THEMES
    )
    csv_rows = read_csv_rows(
        list_run_dirs(tmp_path)[0] / "topics", ["topic", "words", "weights"]
    )
    parsed_rows = [
        (int(topic), words.split(), list(map(float, weights.split())))
        for topic, words, weights in csv_rows
    ]
    assert parsed_rows == [tuple(row) for row in rows]


def test_title_words_cooccur_more_within_topics_than_across_topics(spark, sample_forum):
    rows = models.title_topics_job(spark, sample_forum).collect()
    assert sorted(row.topic for row in rows) == list(range(40))
    for row in rows:
        assert len(set(row.words)) == 5 and sum(row.weights) <= 1
        assert row.weights == sorted(row.weights, reverse=True) and row.weights[-1] > 0

    titles_by_word = defaultdict(set)
    for title_index, words in enumerate(
        run_sql(texts_sql.ALPHABETIC_TITLE_TOKENS, sample_forum)["words"].to_pylist()
    ):
        for word in words:
            titles_by_word[word].add(title_index)
    within_pairs = {pair for row in rows for pair in combinations(sorted(row.words), 2)}
    cross_pairs = (
        set(combinations(sorted({word for row in rows for word in row.words}), 2))
        - within_pairs
    )
    within_mean, cross_mean = (
        mean(len(titles_by_word[a] & titles_by_word[b]) for a, b in pairs)
        for pairs in (within_pairs, cross_pairs)
    )
    assert within_mean > 2 * cross_mean


def test_comment_topics_are_distributions_over_all_lemmas(spark, forum):
    totals = Counter(
        word
        for words in run_sql(texts_sql.COMMENT_LEMMAS, forum)["words"].to_pylist()
        for word in words
    )
    topics = defaultdict(dict)
    for row in models.comment_topics_job(spark, forum).toArrow().to_pylist():
        assert row["total"] == totals[row["lemma"]] and row["weight"] >= 0
        topics[row["topic"]][row["lemma"]] = row["weight"]
    assert sorted(topics) == list(range(10)) and topics[0] != topics[1]
    for weights in topics.values():
        assert weights.keys() == totals.keys() and sum(
            weights.values()
        ) == pytest.approx(1)
    weight_sums = [
        sum(weights[lemma] for weights in topics.values())
        for lemma, _ in totals.most_common()
    ]
    assert sum(weight_sums[:10]) > sum(weight_sums[-10:])


@pytest.mark.parametrize("optimizer", ["online", "em"])
def test_comment_topics_recover_themes(spark, themed_forum, optimizer):
    theme_weights = defaultdict(Counter)
    for row in models.comment_topics_job(
        spark, themed_forum, optimizer=optimizer, **THREE_TOPIC_OPTIONS
    ).collect():
        theme_weights[row.topic][row.lemma[:4]] += row.weight
    top_themes = sorted(weights.most_common(1)[0] for weights in theme_weights.values())
    assert [theme for theme, weight in top_themes if weight > 0.8] == list(THEMES)


def test_comments_with_same_theme_have_same_dominant_topic(spark, themed_forum):
    rows = models.dominant_comment_topics(
        spark, themed_forum, keywords=2, **THREE_TOPIC_OPTIONS
    ).collect()
    assert (
        len(rows) == 180
        and len({(row.id[:4], row.dominant_topic) for row in rows}) == 3
    )
    assert all(row.keywords.startswith(row.id[:4]) for row in rows)


def test_every_comment_with_tokens_gets_topic_distribution(spark, awkward_forum):
    lemmatized = run_sql(texts_sql.COMMENT_LEMMAS, awkward_forum).to_pylist()
    rows = models.dominant_comment_topics(spark, awkward_forum, iterations=2).collect()
    assert sorted(row.id for row in rows) == sorted(
        comment["id"] for comment in lemmatized if comment["words"]
    )
    assert all(
        sum(row.shares) == pytest.approx(1)
        and row.dominant_topic == np.argmax(row.shares)
        for row in rows
    )


def test_titles_contain_more_keywords_from_dominant_topic_than_other_topics(
    spark, forum
):
    title_words = _read_title_words(forum)
    rows = models.dominant_title_topics(spark, forum).collect()
    assert sorted(row.id for row in rows) == sorted(title_words)
    for row in rows:
        assert (
            len(row.shares) == 6
            and min(row.shares) >= 0
            and sum(row.shares) == pytest.approx(1)
        )
        assert row.dominant_topic == np.argmax(row.shares)
        assert row.contribution == pytest.approx(max(row.shares), abs=5.1e-5)
    topic_keywords = {
        (row.dominant_topic, tuple(row.keywords.split(", "))) for row in rows
    }
    assert 2 <= len(topic_keywords) == len(dict(topic_keywords)) and {
        len(terms) for _, terms in topic_keywords
    } == {10}
    overlap_counts = defaultdict(list)
    for row in rows:
        for topic, terms in topic_keywords:
            overlap_counts[topic == row.dominant_topic].append(
                len(set(terms) & set(title_words[row.id]))
            )
    assert mean(overlap_counts[True]) > mean(overlap_counts[False])


def test_top_titles_per_topic_have_same_theme(spark, themed_forum):
    rows = models.topic_top_titles(spark, themed_forum, **THREE_TOPIC_OPTIONS).collect()
    assert sum(row.documents for row in rows) == 181
    assert sorted("".join({doc_id[:4] for doc_id in row.ids}) for row in rows) == list(
        THEMES
    )
    for row in rows:
        sort_keys = list(zip(-np.array(row.contributions), row.ids))
        assert len(set(row.ids)) == len(row.titles) == 50 and sort_keys == sorted(
            sort_keys
        )


def test_top_titles_include_empty_topics(spark, tmp_path):
    data_dir = forums.write(
        tmp_path,
        forum_submissions=[
            forums.make_submission("a", "owl"),
            forums.make_submission("b", "?"),
        ],
    )
    rows = models.topic_top_titles(spark, data_dir, iterations=2).collect()
    assert sorted(row.topic for row in rows) == list(range(6))
    assert (
        all(row.documents == len(row.ids) for row in rows)
        and sum(row.documents for row in rows) == 2
    )


def _assert_valid_clusters(rows: list, data_dir: str, k: int) -> None:
    vectors = _compute_normalized_weights(
        {
            doc_id: Counter(words)
            for doc_id, words in _read_title_words(
                data_dir, corpus_sql.LONG_WORD_FILTER
            ).items()
        }
    )
    assert sorted(row.id for row in rows) == sorted(vectors)
    word_to_index = {
        word: i
        for i, word in enumerate(
            {word for vector in vectors.values() for word in vector}
        )
    }
    points = np.zeros((len(rows), len(word_to_index)))
    for point, row in zip(points, rows):
        point[[word_to_index[word] for word in vectors[row.id]]] = list(
            vectors[row.id].values()
        )
    cluster_ids, labels = np.unique([row.cluster for row in rows], return_inverse=True)
    assert len(cluster_ids) >= 2 and set(cluster_ids) <= set(range(k))

    membership = np.eye(len(cluster_ids))[labels]
    assigned_indices = (np.arange(len(rows)), labels)
    centroids = membership.T @ points
    similarities = points @ centroids.T / np.linalg.norm(centroids, axis=1)
    assert (
        np.mean(similarities[assigned_indices] >= similarities.max(axis=1) - 1e-12)
        >= 0.95
    )

    sizes = membership.sum(axis=0)
    distance_sums = (1 - points @ points.T) @ membership
    intra_dist = distance_sums[assigned_indices] / np.maximum(sizes[labels] - 1, 1)
    inter_dist = np.where(membership > 0, np.inf, distance_sums / sizes).min(axis=1)
    silhouette = np.where(
        sizes[labels] > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    ).mean()
    assert [row.silhouette for row in rows] == pytest.approx(
        [silhouette] * len(rows), abs=HASH_COLLISION_TOLERANCE
    )


def test_title_clusters_converge_and_report_correct_silhouette(spark, forum):
    rows = models.title_clusters_job(spark, forum).collect()
    _assert_valid_clusters(rows, forum, 10)
    sizes = Counter(row.cluster for row in rows)
    assert all(row.cluster_size == sizes[row.cluster] for row in rows)


def test_title_clusters_can_be_filtered_by_cluster_id(spark, themed_forum):
    rows = models.title_clusters_job(
        spark, themed_forum, k=3, year=2017, cluster=1
    ).collect()
    assert (
        len(rows) == 60
        and len({(row.id[:4], row.cluster, row.cluster_size) for row in rows}) == 1
    )


def test_title_sweep_flags_k_with_highest_silhouette(spark, forum):
    rows_by_k = defaultdict(list)
    for row in models.title_cluster_sweep(spark, forum).collect():
        rows_by_k[row.k].append(row)
    assert sorted(rows_by_k) == [10, 15, 20, 25, 30]
    best_k = max(sorted(rows_by_k), key=lambda k: rows_by_k[k][0].silhouette)
    for k, rows in rows_by_k.items():
        _assert_valid_clusters(rows, forum, k)
        assert {row.is_best for row in rows} == {k == best_k}


def test_title_sweep_recovers_theme_count(spark, themed_forum):
    sweep_df = models.title_cluster_sweep(spark, themed_forum, ks=(2, 3, 8), year=2017)
    assert {row.k for row in sweep_df.where("is_best").collect()} == {3}


def test_comment_sweep_recovers_themes(spark, themed_forum):
    best_rows = (
        models.comment_cluster_sweep(spark, themed_forum, ks=(2, 3, 8))
        .where("is_best")
        .collect()
    )
    assert list(
        Counter((row.k, row.id[:4], row.cluster) for row in best_rows).values()
    ) == [60, 60, 60]
    assert {row.cluster for row in best_rows} == {0, 1, 2}


def test_comment_sweep_clusters_every_comment_with_tokens(spark, awkward_forum):
    with_clause = f"WITH {corpus_sql.BODIES}, {corpus_sql.tokenized_cte('bodies', corpus_sql.LONG_WORD_FILTER)}"
    nonempty_comments = run_sql(
        f"{with_clause} SELECT id FROM tokenized WHERE len(words) > 0", awkward_forum
    )
    rows = models.comment_cluster_sweep(spark, awkward_forum, ks=[4]).collect()
    assert sorted(row.id for row in rows) == sorted(nonempty_comments["id"].to_pylist())
    assert all(0 < row.silhouette <= 1 and row.is_best for row in rows)


def test_identical_titles_form_one_cluster_with_null_silhouette(spark, tmp_path):
    data_dir = forums.write(
        tmp_path,
        forum_submissions=[
            forums.make_submission(doc_id, "same words") for doc_id in "abc"
        ],
    )
    assert {
        row[2:] for row in models.title_clusters_job(spark, data_dir).collect()
    } == {(0, 3, None)}
    assert {
        tuple(row.weights)
        for row in keywords.hashed_title_features(spark, data_dir).collect()
    } == {(0.0, 0.0)}


def test_all_words_share_buckets_and_top_words_get_unique_indices(spark):
    documents_df = spark.createDataFrame(
        [("yew owl owl elm owl yew owl elm owl".split(),)], "words array<string>"
    )
    for features, expected_counts in (
        (vectorize_all_words(documents_df, slots=1), [("owl", 9)]),
        (vectorize_top_words(documents_df, words=2), [("elm", 2), ("owl", 5)]),
    ):
        vocabulary = sorted(features.vocabulary.collect())
        assert sorted((row.word, row.total) for row in vocabulary) == expected_counts
        assert features.vectors.first().features.toArray().tolist() == [
            row.total for row in vocabulary
        ]


def test_every_title_gets_topic_when_vocabulary_exceeds_feature_count(spark, tmp_path):
    submissions = [
        forums.make_submission(f"s{n}", " ".join(f"w{n}x{i}" for i in range(10)))
        for n in range(200)
    ]
    data_dir = forums.write(tmp_path, forum_submissions=submissions)
    options = {"slots": 64, "iterations": 2}
    assert models.dominant_title_topics(spark, data_dir, **options).count() == 200
    assert (
        sum(
            row.documents
            for row in models.topic_top_titles(spark, data_dir, **options).collect()
        )
        == 200
    )


class _RecordingEstimator:
    """Stub estimator whose fit() returns its params plus the input's row and partition counts."""

    seed, maxIter = "seed", "iterations"

    def fit(self, vectors_df, params):
        return {
            **params,
            "rows": vectors_df.count(),
            "tasks": vectors_df.rdd.getNumPartitions(),
        }


def test_fit_uses_given_seed_all_documents_and_size_based_partitioning(spark):
    vectors_df = spark.range(50, numPartitions=25)
    features = Features(
        vectors_df, 50, 9 * model_fits.BYTES_PER_TASK, vectors_df, vectors_df, 1
    )
    configs = [
        FitSettings(iterations=7, seed=3),
        FitSettings(iterations=7, seed=3, starts=2),
    ]
    fits = [
        model_fits.fit_best_model(
            _RecordingEstimator(), features, config, lambda fit: -fit["seed"]
        )
        for config in configs
    ]
    assert fits == [
        {"seed": seed, "iterations": 7, "rows": 50, "tasks": 9} for seed in (3, 4)
    ]


@pytest.mark.parametrize("slots", [2**18, 16])
def test_hashed_features_compute_tfidf_per_bucket(spark, awkward_forum, slots):
    title_words = _read_title_words(awkward_forum, corpus_sql.LONG_WORD_FILTER)
    rows = keywords.hashed_title_features(spark, awkward_forum, slots=slots).collect()
    assert sorted(row.id for row in rows) == sorted(title_words)
    expected = _compute_normalized_weights(
        {row.id: Counter(dict(zip(row.slots, row.counts))) for row in rows}
    )
    candidate_buckets = {}
    for row in rows:
        assert row.word_count == sum(row.counts) == len(title_words[row.id])
        assert (
            row.slots == sorted(set(row.slots))
            and 0 <= row.slots[0]
            and row.slots[-1] < slots
        )
        assert row.weights == pytest.approx(list(expected[row.id].values()))
        for word in title_words[row.id]:
            candidate_buckets[word] = candidate_buckets.get(word, set(row.slots)) & set(
                row.slots
            )
    assert all(candidate_buckets.values())


def test_saved_pipeline_applies_training_idf_to_new_titles(spark, tmp_path):
    def write_forum(name: str, *titles: str) -> str:
        submissions = [
            forums.make_submission(str(i), title) for i, title in enumerate(titles)
        ]
        return forums.write(
            tmp_path / name, forum_submissions=submissions, stop_words=[{"word": "The"}]
        )

    train_dir = write_forum("first", "The Owl, a elm!", "owl yew", "owl ash elm", "?")
    train_rows = sorted(
        keywords.title_feature_pipeline(spark, train_dir, tmp_path / "out").collect()
    )
    assert [row.terms for row in train_rows[::3]] == [
        ["owl", "elm", "owl elm"],
        ["none"],
    ]
    idfs = np.log([5 / 4, 5 / 3])
    assert sorted(train_rows[0].weights) == pytest.approx(
        [0, *idfs / np.linalg.norm(idfs)]
    )

    model_path = list_run_dirs(tmp_path / "out")[0] / "model"
    [new_row] = keywords.title_feature_pipeline(
        spark, write_forum("later", "owl the elm"), model_path=model_path
    ).collect()
    assert new_row == train_rows[0]
