"""Check that large archives use bucketed term counts and are processed without a row per (term, week)."""

import sys

import numpy as np
import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from threadtide.functions.times import WeekAxis
from threadtide.operators.diagnostics import residuals
from threadtide.operators.text import terms, tokens
from threadtide.operators.text.word_lists import WordList
from threadtide.operators.timeseries import decomposition, series
from threadtide.plans import term_counts, term_counts_sql, term_statistics
from threadtide.plans.corpus import Corpus
from threadtide.scaling import limits


@pytest.fixture
def large(spark):
    """Return a session with a low bytes-per-task limit so that a small archive needs multiple tasks."""
    session = spark.newSession()
    session.conf.set(limits.TEXT_BYTES_PER_TASK.key, 8_000)
    return session


def _get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "pairs_from, min_total, min_weeks",
    [("words", 3, 1), ("tokens", 1, 2), ("words", 99, 1)],
)
def test_bucketed_counts_match_unbucketed_counts_for_frequent_terms(
    spark, pairs_from, min_total, min_weeks
):
    rows = [
        (1, ["elm", "owl", "elm", "owl"], ["elm", "the", "owl"]),
        (2, ["elm owl", "öl"], ["elm", "the"]),
        (None, ["öl", None, "öl", "rare"], ["the", "owl"]),
        (3, [], None),
    ]
    tokenized_df = spark.createDataFrame(
        rows, "week int, words array<string>, tokens array<string>"
    )
    thresholds = {"min_total": min_total, "min_weeks": min_weeks}
    bucketed_df = terms.weekly_counts(tokenized_df, pairs_from, **thresholds, tasks=5)
    assert "hashpartitioning(week" not in _get_executed_plan(bucketed_df)
    assert_same_rows(
        bucketed_df, terms.weekly_counts(tokenized_df, pairs_from, **thresholds)
    )


@pytest.mark.parametrize(
    "period, centred", [(4, False), (4, True), (5, False), (5, True)]
)
def test_decomposition_matches_numpy_without_sort_window_or_shuffle(
    spark, period, centred
):
    counts = np.random.default_rng(1).integers(50, size=16)
    series_df = spark.createDataFrame(
        [("owl", counts.tolist())], "term string, counts array<bigint>"
    )
    actual_df = decomposition.decompose(
        series_df, WeekAxis.since(2013, 16), period, centred=centred
    )
    assert not any(
        operator in _get_executed_plan(actual_df)
        for operator in ("Sort", "Window", "Exchange")
    )

    weights = [1] * period if period % 2 else [0.5, *[1] * (period - 1), 0.5]
    trend = np.append(
        np.full(len(weights) - 1, np.nan),
        np.convolve(counts, weights, "valid") / period,
    )
    trend = np.roll(trend, -(period // 2)) if centred else trend
    phase_means = np.array(
        [np.nanmean((counts - trend)[phase::period]) for phase in range(period)]
    )
    seasonal = np.resize(phase_means - phase_means.mean(), 16)
    components = np.array([row[3:] for row in sorted(actual_df.collect())], float).T
    assert components == pytest.approx(
        np.array([trend, seasonal, counts - trend - seasonal]), nan_ok=True
    )


def test_large_archive_residual_variance_matches_default_without_shuffle_by_week(
    spark, large, awkward_forum
):
    actual_df = term_statistics.residual_equal_spread_test(large, awkward_forum)
    assert "hashpartitioning(week" not in _get_executed_plan(actual_df)
    assert_same_rows(
        actual_df, term_statistics.residual_equal_spread_test(spark, awkward_forum)
    )


def test_moving_stats_avoid_window_functions_and_are_exact_for_large_counts(spark):
    base_count = 10**12
    series_df = spark.createDataFrame(
        [("owl", [base_count, base_count, base_count + 6])],
        "term string, counts array<bigint>",
    )
    actual_df = series.with_moving_stats(series_df, WeekAxis.since(2013, 3), 2)
    assert "Window" not in _get_executed_plan(actual_df)
    stats = [row[3:] for row in sorted(actual_df.collect())]
    assert stats == [
        (None, None, base_count),
        (base_count, 0, base_count),
        (base_count + 3, 3, base_count + 2),
    ]
    assert {
        row.moving_std
        for row in series.with_moving_stats(
            series_df, WeekAxis.since(2013, 3), 4
        ).collect()
    } == {None}


def test_large_archive_posts_are_encoded_in_batches(large, awkward_forum):
    actual_df = term_counts.encode_posts(large, awkward_forum)
    assert "sort_array" not in _get_executed_plan(actual_df)
    assert_matches_sql(actual_df, term_counts_sql.ENCODED_POSTS, awkward_forum)


def test_large_archive_residual_autocorrelation_matches_default_without_shuffle_by_week(
    spark, large, awkward_forum
):
    actual_df = term_statistics.residual_autocorrelation_test(large, awkward_forum)
    assert "hashpartitioning(week" not in _get_executed_plan(actual_df)
    assert_same_rows(
        actual_df, term_statistics.residual_autocorrelation_test(spark, awkward_forum)
    )


@pytest.mark.parametrize(
    "options", [{}, {"weeks": 110, "min_total": 2}, {"min_total": 10**9}]
)
def test_large_archive_series_are_built_without_a_row_per_week(
    spark, large, awkward_forum, options
):
    actual_df = Corpus(large, awkward_forum, **options).frequent_series()
    assert not any(
        operator in _get_executed_plan(actual_df)
        for operator in ("Window", "collect_list", "inline")
    )
    assert sorted(actual_df.collect()) == sorted(
        Corpus(spark, awkward_forum, **options).frequent_series().collect()
    )


def _make_unordered_residuals(spark, **residuals_by_term: list):
    rows = [
        (term, week, resid)
        for term, values in residuals_by_term.items()
        for week, resid in enumerate(values)
    ]
    return spark.createDataFrame(
        rows[::-2] + rows[-2::-2], "term string, week int, resid double"
    )


def test_fligner_killeen_handles_unordered_weeks_without_window_functions(spark):
    residuals_df = _make_unordered_residuals(
        spark,
        owl=[None, -1.0, 1.0, -5.0, 5.0],
        flat=[2.0] * 4,
        short=[3.0],
        gone=[None],
    )
    actual_df = residuals.fligner_killeen(
        residuals.assign_segments(residuals_df, 2), "resid", 2, 0.05
    )
    assert "Window" not in _get_executed_plan(actual_df)
    # Scores are constant within each segment, so all of their variance is between segments.
    expected = [("flat", 4, None), ("owl", 4, pytest.approx(4 - 1)), ("short", 1, None)]
    assert [row[:3] for row in sorted(actual_df.collect())] == expected


def test_ljung_box_handles_unordered_weeks_without_window_functions(spark):
    residuals_df = _make_unordered_residuals(
        spark,
        owl=[1.0, -1.0, None, 1.0, -1.0],
        flat=[2.0] * 4,
        short=[3.0],
        gone=[None],
    )
    actual_df = residuals.ljung_box(residuals_df, "resid", 1, 0.05)
    assert "Window" not in _get_executed_plan(actual_df)
    expected = [
        ("flat", 4, None),
        ("owl", 4, pytest.approx(4 * 6 * 0.75**2 / 3)),
        ("short", 1, None),
    ]
    assert [row[:3] for row in sorted(actual_df.collect())] == expected


@pytest.mark.parametrize("model", decomposition.MODELS)
@pytest.mark.parametrize(
    "period, centred", [(2, False), (4, True), (5, False), (5, True), (52, False)]
)
def test_batched_decomposition_matches_unbatched(spark, model, period, centred):
    counts = np.random.default_rng(2).integers(200, size=(300, 113)).tolist() + [
        [0] * 113,
        [7] * 113,
    ]
    series_df = spark.createDataFrame(
        enumerate(counts), "term string, counts array<bigint>"
    ).coalesce(1)
    args = series_df, WeekAxis.since(2013, 113), period, model
    actual = decomposition.decompose(*args, centred=centred, tasks=2).toArrow()
    expected = decomposition.decompose(*args, centred=centred).toArrow()
    sort_keys = [("term", "ascending"), ("week", "ascending")]
    assert (
        actual.sort_by(sort_keys).to_pydict() == expected.sort_by(sort_keys).to_pydict()
    )


def _assert_batched_decomposition_avoids_shuffle(job, session, data_dir):
    job_plan = _get_executed_plan(job(session, data_dir))
    series_plan = _get_executed_plan(Corpus(session, data_dir).frequent_series())
    assert job_plan.count("lambdafunction") == series_plan.count("lambdafunction")
    assert "Exchange" not in job_plan[: job_plan.rindex("Generate posexplode")]


def test_residual_variance_job_uses_batched_decomposition(large, awkward_forum):
    job = term_statistics.residual_equal_spread_test
    _assert_batched_decomposition_avoids_shuffle(job, large, awkward_forum)


def test_residual_autocorrelation_job_uses_batched_decomposition(large, awkward_forum):
    job = term_statistics.residual_autocorrelation_test
    _assert_batched_decomposition_avoids_shuffle(job, large, awkward_forum)


def test_residual_autocorrelation_job_uses_batched_tokenization_and_packed_counts(
    large, awkward_forum
):
    plan = _get_executed_plan(
        term_statistics.residual_autocorrelation_test(large, awkward_forum)
    )
    assert "regexp" not in plan
    assert "letters#" in plan and "terms#" not in plan


def _assert_batched_words_match(spark, encoded_texts: list, rule=tokens.ALL_WORDS):
    texts_df = spark.createDataFrame(
        enumerate(encoded_texts), "id int, text binary"
    ).selectExpr("id", "string(text) AS text")
    stop_words = WordList(
        spark.createDataFrame(["The", "öl", "don't", "owl ", "", None], "string")
    )
    actual_df, expected_df = (
        tokens.tokenize(texts_df, stop_words, rule, tasks=tasks) for tasks in (2, 1)
    )
    assert actual_df.columns == expected_df.columns
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_batched_tokenization_matches_sql_for_every_code_point(spark):
    characters = [
        chr(code_point).encode(errors="surrogatepass")
        for code_point in range(sys.maxunicode + 1)
    ]
    encoded_texts = [
        b"x".join(characters[start : start + 4096])
        for start in range(0, len(characters), 4096)
    ]
    _assert_batched_words_match(spark, encoded_texts)


# Synthetic data. The last two are invalid UTF-8 and would form Unicode whitespace if their punctuation were stripped.
EDGE_CASE_TEXTS = [
    None,
    *(
        text.encode()
        for text in (
            "",
            "?!",
            " \t",
            "THE Öl",
            "Don't, owl: a 2nd owl",
            "ΟΔΟΣ. İ\u3000-\xa0a\x1fb\u2028",
        )
    ),
    b"a\xc2.\xa0b",
    b"a\xe2\x80!\x83 \xe2",
]


@pytest.mark.parametrize(
    "rule",
    [
        tokens.ALL_WORDS,
        tokens.LONG_WORDS_OR_PLACEHOLDER,
        tokens.ALPHABETIC_WORDS,
        tokens.STRICTLY_ALPHABETIC_WORDS,
    ],
)
def test_batched_tokenization_applies_token_rule(spark, rule):
    _assert_batched_words_match(spark, EDGE_CASE_TEXTS, rule)


def test_batched_tokenization_removes_stop_words_when_list_is_too_large_to_inline(
    spark, large_input_plans
):
    _assert_batched_words_match(spark, EDGE_CASE_TEXTS)


@pytest.mark.parametrize("large_types, tasks", [(False, 40), (True, 2)])
def test_packed_counts_produce_expected_weekly_series(large, large_types, tasks):
    large.conf.set("spark.sql.execution.arrow.useLargeVarTypes", large_types)
    rows = [(week, "Öl, 🦆 the öl") for week in (None, 0, 1, 3, 3, 4)]
    rows += [
        (2, "owl " * 70_000),
        (1, f"{'é' * 300} " * 3),
        (9, "late " * 3),
        (2, "rare"),
        (2, None),
    ]
    texts_df = large.createDataFrame(rows, "week int, text string")
    stop_words = WordList(large.createDataFrame(["the"], "string"))
    axis = WeekAxis.since(2013, 3)
    actual_df = terms.weekly_series(
        tokens.tokenize(texts_df, stop_words, tasks=tasks),
        axis,
        min_total=3,
        tasks=tasks,
    )
    assert dict(actual_df.collect()) == {
        "öl": [2, 0, 4],
        **dict.fromkeys(["🦆", "öl 🦆", "🦆 öl"], [1, 0, 2]),
        "owl": [0, 70_000, 0],
        "owl owl": [0, 69_999, 0],
        "é" * 300: [3, 0, 0],
        "late": [0, 0, 0],
    }
