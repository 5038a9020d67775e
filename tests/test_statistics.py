"""Check the statistical reports against naive reference implementations of their textbook definitions."""

import math
from collections import defaultdict
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.comparing import run_sql
from threadtide.functions.distributions import chi_squared_survival
from threadtide.functions.times import WeekAxis
from threadtide.operators.diagnostics import power_transforms, residuals, stationarity
from threadtide.operators.timeseries import decomposition
from threadtide.plans import term_series, term_series_sql, term_statistics

NORMAL = NormalDist()


def _group_values_by_term(
    rows: list[dict], column: str, order: str = "week"
) -> dict[str, np.ndarray]:
    values_by_term = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["term"], row[order])):
        values_by_term[row["term"]].append(row[column])
    return {
        term: np.array(values, dtype=float) for term, values in values_by_term.items()
    }


def _collect_by_term(df) -> dict:
    return {row.term: row for row in df.collect()}


def _make_residuals_df(spark, samples: dict):
    rows = [
        (term, week, float(value))
        for term, values in samples.items()
        for week, value in enumerate(values)
    ]
    return spark.createDataFrame(rows, "term string, week int, resid double")


@pytest.fixture(scope="module")
def components(awkward_forum) -> list[dict]:
    return run_sql(term_series_sql.ADDITIVE_COMPONENTS, awkward_forum).to_pylist()


@pytest.fixture(scope="module")
def counts(components) -> dict[str, np.ndarray]:
    return _group_values_by_term(components, "x")


@pytest.fixture(scope="module")
def resids(components) -> dict[str, np.ndarray]:
    return {
        term: values[52:]
        for term, values in _group_values_by_term(components, "resid").items()
    }


@pytest.mark.parametrize("period", [4, 7])
@pytest.mark.parametrize("model", decomposition.MODELS)
def test_decomposition_handles_even_and_odd_periods(spark, period, model):
    x = np.random.default_rng(period).integers(1, 10**12, 30)
    kernel = (
        np.ones(period) if period % 2 else np.array([0.5, *np.ones(period - 1), 0.5])
    )
    trend = np.concatenate(
        [np.full(len(kernel) - 1, np.nan), np.convolve(x, kernel / period, "valid")]
    )
    remove = np.subtract if model == "additive" else np.divide
    phase_means = np.array(
        [np.nanmean(remove(x, trend)[phase::period]) for phase in range(period)]
    )
    seasonal = np.resize(remove(phase_means, phase_means.mean()), len(x))

    series_df = spark.createDataFrame(
        [("t", x.tolist())], "term string, counts array<bigint>"
    )
    rows = (
        decomposition.decompose(series_df, WeekAxis.since(2020, len(x)), period, model)
        .toArrow()
        .to_pylist()
    )
    for name, expected in {
        "trend": trend,
        "seasonal": seasonal,
        "resid": remove(remove(x, trend), seasonal),
    }.items():
        np.testing.assert_allclose(
            _group_values_by_term(rows, name)["t"], expected, rtol=1e-9
        )


def test_partial_autocorrelation_solves_yule_walker_equations(
    spark, awkward_forum, counts
):
    rows = (
        term_series.term_partial_autocorrelation(spark, awkward_forum)
        .toArrow()
        .to_pylist()
    )
    actual = _group_values_by_term(rows, "pacf", order="lag")
    assert actual.keys() == counts.keys() and {row["lag"] for row in rows} == set(
        range(1, 29)
    )
    assert all(row["pacf"] is None for row in rows if row["term"] == "steady")
    for term in counts.keys() - {"steady"}:
        centered = counts[term] - counts[term].mean()
        if centered.any():
            acf = np.array(
                [centered[: len(centered) - lag] @ centered[lag:] for lag in range(29)]
            ) / (centered @ centered)
            toeplitz = acf[np.abs(np.subtract.outer(range(28), range(28)))]
            expected = [
                np.linalg.solve(toeplitz[:k, :k], acf[1 : k + 1])[-1]
                for k in range(1, 29)
            ]
            np.testing.assert_allclose(actual[term], expected, atol=1e-9)


def _reference_loess(y: np.ndarray, window: int, position: int) -> float:
    distance = np.abs(np.arange(len(y)) - position)
    bandwidth = np.sort(distance)[window - 1]
    in_window = distance < bandwidth
    weights = (1 - (distance[in_window] / bandwidth) ** 3) ** 3
    return np.polyfit(
        np.flatnonzero(in_window) - position, y[in_window], 1, w=np.sqrt(weights)
    )[1]


def _reference_stl(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    trend = np.zeros(len(x))
    for _ in range(5):
        detrended = x - trend
        cycle = np.array(
            [
                _reference_loess(detrended[t % 52 :: 52], 7, t // 52)
                for t in range(-52, len(x) + 52)
            ]
        )
        low_pass = cycle
        for width in (52, 52, 3):
            low_pass = np.convolve(low_pass, np.ones(width) / width, "valid")
        seasonal = cycle[52:-52] - [
            _reference_loess(low_pass, 53, t) for t in range(len(x))
        ]
        trend = np.array(
            [_reference_loess(x - seasonal, 101, t) for t in range(len(x))]
        )
    return trend, seasonal


def test_stl_matches_pointwise_loess_reference(spark, awkward_forum, counts):
    rows = term_series.stl_decomposition(spark, awkward_forum).toArrow().to_pylist()
    trend, seasonal, resid = (
        _group_values_by_term(rows, name) for name in ("trend", "seasonal", "resid")
    )
    for term in ("tide", "comet", "steady"):
        np.testing.assert_allclose(
            [trend[term], seasonal[term]], _reference_stl(counts[term]), atol=1e-9
        )
    for term, x in counts.items():
        np.testing.assert_allclose(
            trend[term] + seasonal[term] + resid[term], x, atol=1e-9
        )


def test_stl_decomposes_log_counts(spark, awkward_forum, counts):
    rows = (
        term_series.stl_decomposition(spark, awkward_forum, logs=True)
        .where("term = 'tide'")
        .toArrow()
        .to_pylist()
    )
    actual = [
        _group_values_by_term(rows, name)["tide"] for name in ("trend", "seasonal")
    ]
    np.testing.assert_allclose(
        actual, _reference_stl(np.log1p(counts["tide"])), atol=1e-9
    )


def _fit_adf_regression(y: np.ndarray, lags: int, start: int) -> tuple[float, float]:
    """Fit the augmented Dickey-Fuller regression and return its AIC and the t-statistic of the lagged level."""
    diffs = np.diff(y)
    design = np.array(
        [[y[t], 1, *diffs[t - lags : t]] for t in range(start, len(diffs))]
    )
    design_pinv = np.linalg.pinv(design)
    coefficients = design_pinv @ diffs[start:]
    rss = np.sum((diffs[start:] - design @ coefficients) ** 2)
    num_obs, num_params = design.shape
    std_error = math.sqrt(
        rss / (num_obs - num_params) * (design_pinv[0] @ design_pinv[0])
    )
    return (
        num_obs * math.log(rss / num_obs) + 2 * num_params,
        coefficients[0] / std_error,
    )


def _assert_dickey_fuller(row, y: np.ndarray, max_lags: int) -> None:
    lags = min(
        range(max_lags + 1), key=lambda lags: _fit_adf_regression(y, lags, max_lags)[0]
    )
    assert (row.lags_used, row.observations) == (lags, len(y) - 1 - lags)
    assert row.statistic == pytest.approx(
        _fit_adf_regression(y, lags, lags)[1], rel=1e-5
    )


def test_trend_stationarity_matches_reference_adf_regressions(spark, awkward_forum):
    results = _collect_by_term(
        term_statistics.trend_stationarity_test(spark, awkward_forum)
    )
    trends = _group_values_by_term(
        term_series.stl_decomposition(spark, awkward_forum).toArrow().to_pylist(),
        "trend",
    )
    assert results.keys() == trends.keys()
    for term in ("tide", "comet", "owl"):
        _assert_dickey_fuller(results[term], trends[term], 52)
    assert set(results["steady"][1:]) == set(results["early"][1:]) == {None}


def test_dickey_fuller_detects_stationary_noise_and_has_calibrated_p_values(spark):
    rng = np.random.default_rng(1)
    samples = {f"walk{n}": rng.normal(size=200).cumsum() for n in range(1000)} | {
        "noise": rng.normal(size=200)
    }
    series_df = spark.createDataFrame(
        [(term, y.tolist()) for term, y in samples.items()],
        "term string, y array<double>",
    )
    results = _collect_by_term(stationarity.dickey_fuller(series_df, "y", 4, 0.05))
    _assert_dickey_fuller(results["walk0"], samples["walk0"], 4)
    assert results.pop("noise").is_stationary
    for alpha in (0.05, 0.5, 0.9):
        assert np.mean(
            [row.p_value < alpha for row in results.values()]
        ) == pytest.approx(alpha, abs=0.035)
    # Critical values from Fuller's table for 250 observations.
    assert results["walk0"][5:8] == pytest.approx((-3.46, -2.88, -2.57), abs=0.01)


def test_shapiro_wilk_rejects_skewed_samples_and_has_calibrated_p_values(spark):
    rng = np.random.default_rng(2)
    samples = {f"normal{n}": rng.normal(size=60) for n in range(1000)}
    samples |= {
        "skewed": rng.exponential(size=60),
        "flat": np.ones(60),
        "short": rng.normal(size=5),
        "one": [1.0],
    }
    results = _collect_by_term(
        residuals.shapiro_wilk(_make_residuals_df(spark, samples), "resid", 0.05)
    )
    assert results.pop("skewed").is_normal is False
    assert [results.pop(term).p_value for term in ("flat", "short", "one")] == [
        None
    ] * 3
    for alpha in (0.05, 0.5, 0.9):
        assert np.mean(
            [row.p_value < alpha for row in results.values()]
        ) == pytest.approx(alpha, abs=0.035)


def test_shapiro_wilk_statistic_agrees_with_published_weights(spark):
    # Shapiro and Wilk (1965), weights for 20 values.
    weights = [
        0.4734,
        0.3211,
        0.2565,
        0.2085,
        0.1686,
        0.1334,
        0.1013,
        0.0711,
        0.0422,
        0.0140,
    ]
    y = np.sort(np.random.default_rng(3).gamma(2, size=20))
    expected = (weights @ (y[::-1] - y)[:10]) ** 2 / (20 * y.var())
    result = residuals.shapiro_wilk(
        _make_residuals_df(spark, {"t": y}), "resid", 0.05
    ).first()
    assert result.statistic == pytest.approx(expected, abs=5e-4)


def test_residuals_with_spike_are_not_normal(spark, awkward_forum, resids):
    results = _collect_by_term(
        term_statistics.residual_normality_test(spark, awkward_forum)
    )
    assert results.keys() == resids.keys()
    assert (
        results["comet"].observations,
        results["comet"].is_normal,
        results["steady"].is_normal,
    ) == (522, False, None)


def test_fligner_killeen_matches_reference(spark, awkward_forum, resids):
    results = _collect_by_term(
        term_statistics.residual_equal_spread_test(spark, awkward_forum)
    )
    assert results.keys() == resids.keys()
    assert (results["steady"].observations, results["steady"].statistic) == (0, None)
    for term in ("owl", "tide", "comet"):
        groups = [
            1 / np.cbrt(part[np.abs(part) >= 1e-9])
            for part in np.split(resids[term], [104, 208, 313, 417])
        ]
        abs_deviations = [
            np.round(np.abs(group - np.median(group)), 9) for group in groups
        ]
        pooled = np.concatenate(abs_deviations)
        ranks = [
            [(pooled < d).sum() + ((pooled == d).sum() + 1) / 2 for d in group]
            for group in abs_deviations
        ]
        scores = [
            np.array(
                [NORMAL.inv_cdf(0.5 + rank / (2 * len(pooled) + 2)) for rank in group]
            )
            for group in ranks
        ]
        all_scores = np.concatenate(scores)
        statistic = sum(
            len(group) * (group.mean() - all_scores.mean()) ** 2 for group in scores
        ) / all_scores.var(ddof=1)
        assert results[term].statistic == pytest.approx(statistic, rel=1e-4)
        assert results[term].p_value == pytest.approx(
            math.exp(-statistic / 2) * (1 + statistic / 2), rel=1e-2
        )


def test_transformed_residuals_can_be_tested_for_normality(
    spark, awkward_forum, resids
):
    results = _collect_by_term(
        term_statistics.residual_normality_test(spark, awkward_forum, transformed=True)
    )
    expected = residuals.shapiro_wilk(
        _make_residuals_df(spark, {"owl": 1 / np.cbrt(resids["owl"])}), "resid", 0.05
    ).first()
    assert results["owl"].statistic == pytest.approx(expected.statistic)


def test_ljung_box_matches_reference(spark, awkward_forum, resids):
    results = _collect_by_term(
        term_statistics.residual_autocorrelation_test(spark, awkward_forum)
    )
    assert results.keys() == resids.keys()
    assert (results["steady"].statistic, results["flare"].is_uncorrelated) == (
        None,
        False,
    )
    for term in ("owl", "tide", "comet", "flare"):
        centered, n = resids[term] - resids[term].mean(), len(resids[term])
        statistic = (
            n
            * (n + 2)
            * sum(
                (centered[lag:] @ centered[:-lag] / (centered @ centered)) ** 2
                / (n - lag)
                for lag in range(1, 11)
            )
        )
        assert (results[term].observations, results[term].statistic) == (
            n,
            pytest.approx(statistic),
        )


@pytest.mark.parametrize(
    ("degrees", "five_percent_point"),
    [(1, 3.841459), (2, 5.991465), (4, 9.487729), (7, 14.06714)],
)
def test_chi_squared_survival_matches_published_critical_values(
    spark, degrees, five_percent_point
):
    p_value = (
        spark.range(1)
        .select(chi_squared_survival(lit(five_percent_point), degrees))
        .first()[0]
    )
    assert p_value == pytest.approx(0.05, abs=1e-6)


def _box_cox_log_likelihood(y: np.ndarray, power: float) -> float:
    return (power - 1) * np.log(y).sum() - len(y) / 2 * np.log(
        np.var(y.astype(np.longdouble) ** power / power)
    )


def _yeo_johnson_log_likelihood(y: np.ndarray, power: float) -> float:
    base = 1 + np.abs(y).astype(np.longdouble)
    transformed = np.where(
        y >= 0, (base**power - 1) / power, (1 - base ** (2 - power)) / (2 - power)
    )
    return (power - 1) * (np.sign(y) * np.log(base)).sum() - len(y) / 2 * np.log(
        np.var(transformed)
    )


def _assert_optimal_lambdas(row, y: np.ndarray) -> None:
    assert row.shift == pytest.approx(0.001 - y.min())
    if np.ptp(y) < 1e-9:
        assert (row.boxcox_lambda, row.yeojohnson_lambda) == (None, None)
        return
    for log_likelihood, values, power in (
        (_box_cox_log_likelihood, y + row.shift, row.boxcox_lambda),
        (_yeo_johnson_log_likelihood, y, row.yeojohnson_lambda),
    ):
        candidates = [
            *np.linspace(-3.01, 5, 40),
            *(power + step for step in (-1, -0.1, -0.01, 0.01, 0.1, 1)),
        ]
        assert (
            log_likelihood(values, power)
            >= max(log_likelihood(values, candidate) for candidate in candidates) - 1e-4
        )


def test_power_transforms_maximize_log_likelihood(spark, awkward_forum, resids):
    results = _collect_by_term(
        term_statistics.residual_power_transforms(spark, awkward_forum)
    )
    assert results.keys() == resids.keys()
    for term, y in resids.items():
        _assert_optimal_lambdas(results[term], y)


def test_power_transforms_handle_extreme_residuals(spark):
    skewed = np.random.default_rng(4).exponential(size=200)
    samples = {
        "up": skewed,
        "down": -skewed,
        "tiny": (skewed - 1) / 500,
        "huge": (skewed - 1) * 1e9,
    }
    samples["dip"] = np.append(skewed[1:], -300)
    for term, row in _collect_by_term(
        power_transforms.fit(_make_residuals_df(spark, samples))
    ).items():
        _assert_optimal_lambdas(row, samples[term])
