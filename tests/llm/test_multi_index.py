import math

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm import corpora
from threadtide.llm import jobs
from threadtide.llm.search.codebooks import Codebooks
from threadtide.llm.search.multi_index import IndexSettings, MultiIndex


def brute_force_knn(rows, k=10):
    results = []
    for query_id, query in dict(row for row in rows if row[0] % 100 == 0).items():
        nearest = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest, 1)
        ]
    return results


def assert_min_recall(actual, rows):
    vectors = dict(rows)
    expected = brute_force_knn(rows)
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert sorted(actual) == sorted(
        actual, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    distances = [
        math.dist(vectors[row.query_id], vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(distances, rel=1e-13)
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.9 * len(expected)


def test_traverse_visits_all_cells_in_ascending_distance_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(300, 7)), 9, seed=0)
    query = rng.normal(size=7)
    centroids = np.array(
        [[*front, *back] for front in codebooks.front for back in codebooks.back]
    )
    assert (
        list(codebooks.traverse(query))
        == np.argsort(((centroids - query) ** 2).sum(axis=1)).tolist()
    )
    assert codebooks.cells(query[None]) == next(codebooks.traverse(query))


def test_recall_on_sample_corpus(spark, sample_corpus):
    assert_min_recall(
        jobs.embedding_neighbours(spark, sample_corpus).collect(),
        corpora.read(sample_corpus, "embeddings"),
    )


def test_search_scans_small_fraction_of_index_on_skewed_clustered_data(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 16))[rng.integers(60, size=6000)]
    vectors = (centroids + rng.normal(0, 0.2, (6000, 16))).astype("f4")
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = corpora.frame(spark, "embeddings", rows)

    index = MultiIndex.build(
        embeddings_df, IndexSettings(sample_numbers=16 * 1500, shard_numbers=16 * 400)
    )
    depth = index.calibrate(10)
    assert index.cell_sizes.sum() == len(rows) and depth < len(rows) / 10
    queries_df = embeddings_df.where("vec_id % 100 = 0")
    assert_min_recall(index.search(queries_df, 10, depth).collect(), rows)
    assert_same_rows(index.search(queries_df, 10, None), brute_force_knn(rows))


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark, tmp_path):
    valid_rows = [
        (-100, [1.0, 0.0]),
        (5, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        *[(0, [1.0, 0.0]), (7, [0.0, 4.0])] * 2,
    ]
    invalid_rows = [
        (100, None),
        (200, [0.0, 0.0]),
        (300, [1.0, None]),
        (1, [math.nan, 1.0]),
        (2, [1.0, -math.inf]),
    ]
    invalid_rows += [(400, []), (500, [1.0, 1.0, 1.0]), (None, [1.0, 1.0])]
    data_dir = corpora.write(tmp_path, "embeddings", valid_rows + invalid_rows)
    assert_same_rows(
        jobs.embedding_neighbours(spark, data_dir), brute_force_knn(valid_rows)
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]],
    ids=["empty", "alone", "no query"],
)
def test_returns_empty_result_without_queries_or_neighbours(spark, tmp_path, rows):
    result = jobs.embedding_neighbours(
        spark, corpora.write(tmp_path, "embeddings", rows)
    )
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert not result.collect()
