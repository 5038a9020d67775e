"""Maximum-likelihood Box-Cox and Yeo-Johnson transforms of each term's residuals."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array

from threadtide.operators.diagnostics.residuals import EPSILON
from threadtide.operators.timeseries.series_batches import apply_batch_transform

# Box-Cox requires positive values, so residuals are shifted to have this minimum.
MIN_SHIFTED_VALUE = 0.001
INVERSE_GOLDEN_RATIO = (5**0.5 - 1) / 2
SEARCH_STEPS = 40


def _maximise(
    log_likelihood: Callable[[np.ndarray], np.ndarray], num_terms: int
) -> np.ndarray:
    """Find each term's optimal lambda by vectorized golden-section search; both log-likelihoods are concave in lambda.

    The search runs over asinh(lambda), which gives high resolution near zero and still covers values beyond a billion.
    """

    def evaluate(position: np.ndarray) -> np.ndarray:
        return log_likelihood(np.sinh(position)[:, None])

    near_bound = np.full(num_terms, -22.0)
    far_bound = np.full(num_terms, 23.0)
    best = far_bound + INVERSE_GOLDEN_RATIO * (near_bound - far_bound)
    best_value = evaluate(best)
    for _ in range(SEARCH_STEPS):
        probe = near_bound + INVERSE_GOLDEN_RATIO * (far_bound - near_bound)
        value = evaluate(probe)
        is_better = value > best_value
        near_bound, far_bound = np.where(is_better, best, probe), np.where(
            is_better, far_bound, near_bound
        )
        best = np.where(is_better, probe, best)
        best_value = np.where(is_better, value, best_value)
    return np.sinh(best)


def _transformed_log_std(power: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Return the log standard deviation of (exp(power * logs) - 1) / power per row, rescaling to avoid overflow."""
    exponents = power * logs
    max_exponent = np.maximum(exponents.max(axis=1, keepdims=True), 0)
    scaled = (np.expm1(exponents - max_exponent) - np.expm1(-max_exponent)) / power
    return max_exponent[:, 0] + np.log(scaled.std(axis=1))


def _fit_box_cox(logs: np.ndarray) -> np.ndarray:
    # Dividing the values by their geometric mean makes the Jacobian constant.
    centred = logs - logs.mean(axis=1, keepdims=True)
    return _maximise(lambda power: -_transformed_log_std(power, centred), len(logs))


def _fit_yeo_johnson(values: np.ndarray) -> np.ndarray:
    is_negative = values < 0
    logs = np.sign(values) * np.log1p(np.abs(values))
    mean_log = logs.mean(axis=1)
    lambdas = _maximise(
        lambda power: power[:, 0] * mean_log
        - _transformed_log_std(power - 2 * is_negative, logs),
        len(logs),
    )
    # When all values have the same sign, the transform reduces to Box-Cox, whose centred form cannot underflow.
    same_sign = is_negative.all(axis=1) | ~is_negative.any(axis=1)
    lambdas[same_sign] = _fit_box_cox(logs[same_sign]) + 2 * is_negative[same_sign, 0]
    return lambdas


def _fit(residuals: np.ndarray) -> list[np.ndarray]:
    min_residual = residuals.min(axis=1)
    is_nonconstant = np.ptp(residuals, axis=1) >= EPSILON
    box_cox = _fit_box_cox(
        np.log(residuals - min_residual[:, None] + MIN_SHIFTED_VALUE)
    )
    lambdas = [
        np.where(is_nonconstant, fitted, np.nan)
        for fitted in (box_cox, _fit_yeo_johnson(residuals))
    ]
    return [MIN_SHIFTED_VALUE - min_residual, *lambdas]


def fit(decomposed_df: DataFrame) -> DataFrame:
    """Return (term, shift, boxcox_lambda, yeojohnson_lambda) per term. Lambdas are missing for constant residuals."""
    grouped_df = decomposed_df.groupBy("term").agg(
        sort_array(collect_list("resid")).alias("residuals")
    )
    result_schema = "shift double, boxcox_lambda double, yeojohnson_lambda double"
    return apply_batch_transform(grouped_df, _fit, result_schema, "residuals").drop(
        "residuals"
    )
