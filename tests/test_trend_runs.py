"""Tests for the trend jobs: results on synthetic data, output files and reuse of saved outputs."""

from datetime import date

import pytest

from tests import forums
from tests.comparing import assert_matches_sql, to_sorted_rows, list_run_dirs
from tests.plain_ingest import read_csv_rows, to_utc_datetime
from threadtide.operators.forum import posts
from threadtide.operators.text import terms, tokens
from threadtide.plans import term_counts, term_counts_sql, texts, watchlist
from threadtide.sources.exports import EXPORT_FIELDS

RUN_LOG_COLUMNS = ["table_type", "run_time"]


def test_new_years_day_is_week_zero(spark, tmp_path):
    days = [
        "2012-12-31T23:59:59",
        "2013-01-01",
        "2013-01-02",
        "2013-01-08T23:59:59",
        "2013-01-09",
    ]
    data_dir = forums.write(
        tmp_path,
        forum_comments=[
            forums.make_comment(day, "", forums.to_epoch(day)) for day in days
        ],
    )
    assert to_sorted_rows(
        texts.unify_posts(spark, data_dir).select("id", "week")
    ) == list(zip(days[1:], (0, 1, 1, 2)))


def test_encode_posts_uses_saved_vocabulary_ids(spark, awkward_forum, tmp_path):
    term_ids = {
        row.term: row.term_id
        for row in term_counts.vocabulary_fit(spark, awkward_forum, tmp_path).collect()
    }
    vocabulary_path = str(list_run_dirs(tmp_path)[0] / "vocabulary")
    assert_matches_sql(
        spark.read.parquet(vocabulary_path), term_counts_sql.VOCABULARY, awkward_forum
    )

    new_post = forums.make_comment(
        "c", "Comet unheard tide comet", forums.epoch_in_week(9)
    )
    new_data_dir = forums.write(tmp_path / "new", forum_comments=[new_post])
    encoded_df = term_counts.encode_posts(
        spark, new_data_dir, vocabulary_path=vocabulary_path
    )
    assert to_sorted_rows(encoded_df) == [
        ("comments", "c", 9, (term_ids["tide"], term_ids["comet"]), (1, 2))
    ]
    map_encoded_df = term_counts.encode_posts(
        spark, new_data_dir, vocabulary_path=vocabulary_path, as_map=True
    )
    assert map_encoded_df.first().counts == {term_ids["tide"]: 1, term_ids["comet"]: 2}


def test_vocabulary_keeps_most_frequent_terms_when_capped(spark, awkward_forum):
    capped_df = term_counts.vocabulary_fit(spark, awkward_forum, max_terms=7)
    assert_matches_sql(
        capped_df,
        f"SELECT * FROM ({term_counts_sql.VOCABULARY}) WHERE term_id < 7",
        awkward_forum,
    )


def test_watchlist_report_is_single_fully_quoted_csv_overwritten_on_rerun(
    spark, tmp_path
):
    submissions = [
        forums.make_submission("s1", 'Say "é"', author=None),
        forums.make_submission("s2", "", selftext="owl"),
    ]
    comments = [forums.make_comment("c", "Owl, owl!", 1_500_000_000)]
    watch_terms = [{"term": "OWL"}]
    data_dir = forums.write(
        tmp_path / "data",
        forum_comments=comments,
        forum_submissions=submissions,
        watch_terms=watch_terms,
    )
    for _ in range(2):
        watchlist.watchlist_thread_report(spark, data_dir, tmp_path)
    (report_path,) = (tmp_path / "watchlist_report").glob("*.csv")
    assert sorted(report_path.read_text(encoding="utf-8").splitlines()) == [
        '"agg_link_id","num_occurrences_agg","author","title","week","term"',
        '"s1","2","","Say ""é""","237","owl"',
        '"s2","1","bo","None","237","owl"',
    ]
    assert [
        spark.read.parquet(str(run_dir / "watchlist_threads")).count()
        for run_dir in list_run_dirs(tmp_path)
    ] == [2, 2]
