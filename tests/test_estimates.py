"""Check that sampling and sketch estimates stay within their stated error bounds."""

import math
from collections import Counter

import pytest

from tests import forums
from tests.comparing import to_sorted_rows, run_sql
from threadtide.plans import (
    archive,
    keywords,
    keywords_sql,
    similar_titles,
    similar_titles_sql,
    term_counts,
    texts,
)
from threadtide.plans.corpus_sql import ALL_POSTS, POST_COUNTS


def test_sample_contains_about_ten_percent_of_each_year(spark, forum):
    all_posts_sql = f"WITH {ALL_POSTS} SELECT post_type, id, created_utc, author, score FROM all_posts"
    population = to_sorted_rows(run_sql(all_posts_sql, forum))
    sample = to_sorted_rows(texts.sample_posts(spark, forum))
    assert Counter(sample) <= Counter(population)
    group_sizes, sample_sizes = (
        Counter((row[0], row[2] // (365 * forums.SECONDS_PER_DAY)) for row in rows)
        for rows in (population, sample)
    )
    assert all(
        abs(sample_sizes[group] - size / 10) <= 2 * math.sqrt(size)
        for group, size in group_sizes.items()
    )


def test_sample_depends_on_seed_but_not_on_partitioning(spark, awkward_forum):
    sample = to_sorted_rows(
        texts.sample_posts(spark, awkward_forum, fraction=0.5, seed=3)
    )
    assert sample != to_sorted_rows(
        texts.sample_posts(spark, awkward_forum, fraction=0.5, seed=4)
    )
    single_partition_session = spark.newSession()
    single_partition_session.conf.set("spark.sql.files.minPartitionNum", 1)
    assert sample == to_sorted_rows(
        texts.sample_posts(
            single_partition_session, awkward_forum, fraction=0.5, seed=3
        )
    )


def test_duplicate_files_are_sampled_independently_regardless_of_table_location(
    spark, tmp_path
):
    samples = []
    for data_dir in (
        forums.write(tmp_path / "here"),
        forums.write(tmp_path / "else" / "where"),
    ):
        for copy_index in range(20):
            posts = [
                forums.make_comment(f"c{i}", "owl", 1_500_000_000) for i in range(50)
            ]
            forums.write_parquet_file(
                data_dir, "forum_comments", f"{copy_index}/forum_comments", posts
            )
        samples.append(
            Counter(
                row.id
                for row in texts.sample_posts(spark, data_dir, fraction=0.5).collect()
            )
        )
    assert (
        samples[0] == samples[1]
        and len(samples[0]) == 50
        and max(samples[0].values()) < 20
    )


def test_fill_profile_row_counts_match_sample(spark, awkward_forum):
    sample_counts = Counter(
        row.post_type
        for row in texts.sample_posts(spark, awkward_forum, fraction=0.5).collect()
    )
    profile = archive.column_fill_profile(
        spark, awkward_forum, sample_fraction=0.5
    ).collect()
    assert {row.post_type: row.row_count for row in profile} == sample_counts


def test_sampled_term_totals_approximate_exact_totals(spark, forum):
    per_post_sql = f"WITH {POST_COUNTS} SELECT term, count(*) AS uses FROM terms GROUP BY term, doc"
    exact = run_sql(
        f"SELECT term, sum(uses)::BIGINT, sqrt(sum(uses * uses)) FROM ({per_post_sql}) GROUP BY term",
        forum,
    )
    sampled = {
        row.term: row for row in term_counts.sampled_term_totals(spark, forum).collect()
    }
    for term, total, l2_norm in to_sorted_rows(exact):
        _, count, estimate = sampled.pop(term, (term, 0, 0))
        assert count <= total and estimate == 10 * count
        assert total < 200 or abs(estimate - total) <= 18 * l2_norm
    assert not sampled


@pytest.mark.parametrize("share", [0.0002, 0.005])
def test_sketch_includes_all_frequent_terms_and_excludes_rare_terms(
    spark, forum, share
):
    totals = dict(
        to_sorted_rows(
            run_sql(f"WITH {POST_COUNTS} SELECT term, total FROM totals", forum)
        )
    )
    threshold = share * sum(totals.values())
    rows = term_counts.approx_frequent_terms(spark, forum, share=share).collect()
    assert {row.all_occurrences for row in rows} == {sum(totals.values())}
    assert {row.term for row in rows} >= {
        term for term, total in totals.items() if total >= threshold
    }
    assert all(
        totals[row.term] >= threshold / 2
        and abs(row.estimate - totals[row.term]) <= threshold / 2
        for row in rows
    )


def test_approx_idf_quantiles_are_within_rank_error(spark, forum):
    idfs = sorted(run_sql(keywords_sql.IDF_TABLE, forum)["idf"].to_pylist())
    rows = sorted(keywords.approx_idf_quantiles(spark, forum).collect())
    assert [(row.per_mille, row.vocabulary_size) for row in rows] == [
        (p, len(idfs)) for p in (1, 25, 500, 975, 999)
    ]
    for row in rows:
        ranks = [rank for rank, idf in enumerate(idfs, 1) if math.isclose(idf, row.idf)]
        assert (
            min(abs(rank - row.per_mille * len(idfs) / 1000) for rank in ranks)
            <= 0.0001 * len(idfs) + 1
        )


def test_approx_similar_titles_have_no_false_positives_and_high_recall(spark, forum):
    exact_pairs = {
        row[:2]: row[2]
        for row in to_sorted_rows(run_sql(similar_titles_sql.SIMILAR_PAIRS, forum))
    }
    rows = to_sorted_rows(
        similar_titles.approx_similar_titles(spark, forum, certain_above=0.7)
    )
    approx_pairs = {row[:2]: row[2] for row in rows}
    assert len(approx_pairs) == len(rows) >= 0.95 * len(exact_pairs)
    assert all(
        similarity == pytest.approx(exact_pairs[pair])
        for pair, similarity in approx_pairs.items()
    )
    assert approx_pairs.keys() >= {
        pair for pair, similarity in exact_pairs.items() if similarity > 0.7
    }


def test_approx_similar_titles_match_reposts_with_added_rare_words(spark, tmp_path):
    submissions = [
        forums.make_submission(
            f"{i}-{len(letters)}", " ".join(f"{letter}{i}" for letter in letters)
        )
        for i in range(100)
        for letters in ("abc", "abcdefg")
    ]
    assert (
        similar_titles.approx_similar_titles(
            spark, forums.write(tmp_path, forum_submissions=submissions)
        ).count()
        == 100
    )
