"""Tests on small forum datasets with hand-computed expected results."""

import math
from datetime import date

import pytest

from tests import forums
from tests.comparing import assert_same_rows, to_sorted_rows
from threadtide.operators.diagnostics import residuals
from threadtide.operators.timeseries.zscore import SignalRule
from threadtide.plans import keywords, term_series, term_statistics, texts


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on a forum in which each term has the given weekly counts."""

    def run_job(job, series: dict[str, list[int]], **options):
        comments = [
            forums.make_comment(
                f"{term}{week}-{occurrence}", term, forums.epoch_in_week(week)
            )
            for term, counts in series.items()
            for week, count in enumerate(counts, 1)
            for occurrence in range(count)
        ]
        data_dir = forums.write(
            tmp_path,
            forum_comments=comments,
            watch_terms=[{"term": "Owl"}, {"term": "unused"}],
        )
        return job(
            spark,
            data_dir,
            **{"weeks": max(map(len, series.values())), "min_total": 1, **options},
        )

    return run_job


def test_zscore_damps_peak_before_updating_baseline(run):
    # Week 3: 20 vs. a baseline of 2 +- 1, damped to (20 + 3) / 2. Week 4: 19 vs. 7.25 +- 4.25, so no signal.
    # Week 5: 3 vs. 15.25 +- 3.75, damped to 11. Week 6: 2 vs. 15 +- 4, but min_count suppresses the signal.
    series = {"owl": [1, 3, 20, 19, 3, 2]}
    rule = SignalRule(lag=2, sigmas=3, min_count=2)
    peaks = [("owl", 3, 20, 1, 2.0), ("owl", 5, 3, -1, 15.25)]
    assert_same_rows(run(term_series.zscore_peaks, series, rule=rule), peaks)
    bands = [(1, 0, 1.0, 0.0), (2, 0, 2.0, 1.0), (3, 1, 7.25, 4.25)]
    bands += [(4, 0, 15.25, 3.75), (5, -1, 15.0, 4.0), (6, 0, 6.5, 4.5)]
    assert_same_rows(
        run(term_series.zscore_bands, series, rule=rule).drop("term", "x"), bands
    )


def test_runs_above_threshold_include_series_boundaries_and_require_four_weeks(run):
    # A count of 10 in 12 of 40 weeks gives a standard deviation of 4.58, so the threshold is 8.98.
    counts = [10] * 4 + [0] * 14 + [10] * 3 + [0] * 14 + [10] * 5
    assert_same_rows(
        run(term_series.hot_runs, {"owl": counts}),
        [("owl", 1, 4, 40), ("owl", 36, 5, 50)],
    )


def test_mann_kendall_counts_pairs_and_corrects_for_ties(run):
    series = {
        "up": [1, 2, 3, 4, 5, 6],
        "down": [4, 3, 3, 1, 0, 0],
        "flat": [1, 2, 1, 1, 2, 1],
    }
    # With g(n) = n(n-1)(2n+5): g(6) = 510, g(4) = 156 and g(2) = 18.
    expected = [
        ("up", 15, 510 / 18, 14 / math.sqrt(510 / 18), 1.0, "increasing"),
        ("down", -13, 474 / 18, -12 / math.sqrt(474 / 18), -13 / 15, "decreasing"),
        ("flat", 0, 336 / 18, 0.0, 0.0, "no trend"),
    ]
    assert_same_rows(run(term_statistics.mann_kendall_trends, series), expected)


def test_seasonal_mann_kendall_compares_only_within_seasons(run):
    # The seasons [1, 2, 3, 4] and [9, 9, 10, 11] have 6 and 5 increasing pairs, and the second has one tie.
    result = run(
        term_statistics.seasonal_mann_kendall_trends,
        {"owl": [1, 9, 2, 9, 3, 10, 4, 11]},
        period=2,
    )
    assert_same_rows(
        result, [("owl", 11, 294 / 18, 10 / math.sqrt(294 / 18), "increasing")]
    )


def test_trend_band_gives_window_endpoints_half_weight(run):
    # Week 3: the mean is (0 + 2 + 2) / 2 and the mean of squares is (0 + 4 + 8) / 2.
    result = run(term_series.trend_band, {"owl": [0, 2, 4, 4, 4]}, period=2)
    moments = {3: (2.0, math.sqrt(2)), 4: (3.5, math.sqrt(0.75)), 5: (4.0, 0.0)}
    assert_same_rows(
        result,
        [
            ("owl", week, 4, mean, std, mean - 5 * std, mean + 5 * std)
            for week, (mean, std) in moments.items()
        ],
    )


def test_centred_decomposition_recovers_linear_trend_without_lag_for_rare_terms(run):
    # The counts are 2 * week, minus 1 in odd weeks and plus 1 in even weeks.
    series = {"owl": [1, 5, 5, 9, 9, 13], "elm": [40] * 6}
    options = {"period": 2, "min_total": 200}
    interior_rows = [
        ("owl", week, series["owl"][week - 1], 2.0 * week, (-1.0) ** week, 0.0)
        for week in range(2, 6)
    ]
    expected = [
        ("owl", 1, 1, None, -1.0, None),
        *interior_rows,
        ("owl", 6, 13, None, 1.0, None),
    ]
    assert_same_rows(
        run(term_series.watched_term_decomposition, series, **options), expected
    )
    assert_same_rows(
        run(
            term_series.decompose_additive, series, terms="OWL", centred=True, **options
        ),
        expected,
    )


def test_normality_test_supports_stl_residuals(run):
    series = {"owl": [week * week % 11 for week in range(40)]}
    expected = residuals.shapiro_wilk(
        run(term_series.stl_decomposition, series, period=4), "resid", 0.05
    ).toArrow()
    assert_same_rows(
        run(term_statistics.residual_normality_test, series, method="stl", period=4),
        expected,
    )
    assert to_sorted_rows(
        run(term_statistics.residual_normality_test, series, period=4)
    ) != to_sorted_rows(expected)


def test_rank_range_filter_preserves_global_cutoff(run):
    # "line" is pure trend and "zigzag" is purely seasonal. Their sum has trend variance 5 and seasonal variance 1.
    series = {
        "line": [2, 4, 6, 8, 10, 12],
        "zigzag": [1, 3] * 3,
        "both": [3, 7, 7, 11, 11, 15],
    }
    result = run(
        term_series.component_rankings,
        series,
        period=2,
        first_place=2,
        last_place=2,
        top_quantile=0.75,
    )
    expected = [
        ("season", "both", 1 / 6, 2, 7 / 12, False),
        ("trend", "both", 5 / 6, 2, 11 / 12, False),
        ("resid", "line", 0.0, 2, 0.0, False),
    ]
    assert_same_rows(result, expected)


def test_title_tfidf_counts_titles_without_tokens_and_applies_min_df(spark, tmp_path):
    titles = [
        forums.make_submission(*title)
        for title in (("a", "Owl, owl & elm"), ("b", "elm x"), ("c", "?"))
    ]
    data_dir = forums.write(tmp_path, forum_submissions=titles)
    owl_tfidf = 2 * (1 + math.log(4 / 2))
    elm_tfidf = 1 + math.log(4 / 3)
    l2_norm = math.hypot(owl_tfidf, elm_tfidf)
    expected = [
        ("a", "owl", 2, owl_tfidf / l2_norm),
        ("a", "elm", 1, elm_tfidf / l2_norm),
        ("b", "elm", 1, 1.0),
    ]
    assert_same_rows(keywords.title_tfidf(spark, data_dir), expected)
    expected_without_rare_terms = [
        ("a", "owl", 2, 0.0),
        ("a", "elm", 1, 1.0),
        ("b", "elm", 1, 1.0),
    ]
    assert_same_rows(
        keywords.title_tfidf(spark, data_dir, min_df=2), expected_without_rare_terms
    )


def test_stop_word_union_reports_counts_for_stop_words_file(run, tmp_path):
    path = tmp_path / "words.txt"
    path.write_text("OWL\nyew\n")
    result = run(texts.stop_word_union, {"owl": [2, 1]}, stop_words_path=path)
    assert_same_rows(result, [("owl", [str(path)], 3), ("yew", [str(path)], 0)])
