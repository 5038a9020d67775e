"""The augmented Dickey-Fuller test for a unit root, with a constant and lags chosen by AIC."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, when

from threadtide.functions.distributions import normal_survival, evaluate_polynomial
from threadtide.operators.timeseries.series_batches import apply_batch_transform

# MacKinnon (1994), one series with a constant: polynomials that map the statistic to the normal
# quantile of its p-value, below and above `SWITCH`, and the range in which they are valid.
SMALL_P_COEFFS = (2.1659, 1.4412, 0.038269)
LARGE_P_COEFFS = (1.7339, 0.93202, -0.12745, -0.010368)
LEAST, SWITCH, GREATEST = -18.83, -1.61, 2.74

# MacKinnon (2010), same case: critical values as polynomials in 1 / observations.
CRITICAL_VALUES = {
    "critical_1": (-3.43035, -6.5393, -16.786, -79.433),
    "critical_5": (-2.86154, -2.8903, -4.234, -40.040),
    "critical_10": (-2.56677, -1.5384, -2.809),
}

# A regressor's orthogonal component is treated as floating-point error below this fraction of the series norm.
NOISE_TOLERANCE = 1e-11


def _compute_r_factor(values: np.ndarray, lags: int, level_last: bool) -> np.ndarray:
    """Return R from the QR factorisation of [constant, level, lagged differences | difference].

    The last column holds each regressor's contribution beyond the preceding ones, so a single
    factorisation covers all nested models.
    """
    diffs = np.lib.stride_tricks.sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    level = values[lags:-1]
    lagged_diffs = diffs[:, 1:]
    regressors = (lagged_diffs, level) if level_last else (level, lagged_diffs)
    return np.linalg.qr(
        np.column_stack([np.ones(len(level)), *regressors, diffs[:, 0]]), mode="r"
    )


def _compute_adf_statistic(values: np.ndarray, max_lags: int) -> tuple[float, float]:
    """Return the ADF statistic and lag order, or NaNs for a perfectly predictable series such as a straight line."""
    tolerance = NOISE_TOLERANCE * np.linalg.norm(values)
    max_lags = min(max_lags, len(values) // 2 - 3)
    r_full = _compute_r_factor(values, max_lags, level_last=False)
    rss = np.cumsum(r_full[::-1, -1] ** 2)[::-1][2:]
    is_full_rank = np.logical_and.accumulate(
        np.abs(r_full.diagonal()[1:-1]) > tolerance
    )
    is_valid = is_full_rank & (rss > tolerance**2)
    if not is_valid.any():
        return np.nan, np.nan
    aic = (len(values) - 1 - max_lags) * np.log(rss) + 2 * np.arange(max_lags + 1)
    lags = int(np.argmin(np.where(is_valid, aic, np.inf)))

    r_best = _compute_r_factor(values, lags, level_last=True)
    degrees_of_freedom = len(values) - 2 * lags - 3
    return (
        np.sign(r_best[-2, -2])
        * r_best[-2, -1]
        * np.sqrt(degrees_of_freedom)
        / abs(r_best[-1, -1]),
        lags,
    )


def dickey_fuller(
    series_df: DataFrame, column: str, max_lags: int, alpha: float
) -> DataFrame:
    """Run the ADF test on each term's array in `column`. A p-value below `alpha` rejects a unit root."""
    stats_df = apply_batch_transform(
        series_df.select("term", column),
        lambda batch: np.array(
            [_compute_adf_statistic(values, max_lags) for values in batch]
        ).T,
        "statistic double, lags double",
        column,
    )
    statistic = col("statistic")
    observations = col("observations")
    quantile = (
        when(statistic < LEAST, float("-inf"))
        .when(statistic <= SWITCH, evaluate_polynomial(SMALL_P_COEFFS, statistic))
        .when(statistic <= GREATEST, evaluate_polynomial(LARGE_P_COEFFS, statistic))
        .when(statistic > GREATEST, float("inf"))
    )
    critical_values = {
        name: evaluate_polynomial(coeffs, 1 / observations)
        for name, coeffs in CRITICAL_VALUES.items()
    }
    return stats_df.select(
        "term",
        "statistic",
        normal_survival(-quantile).alias("p_value"),
        col("lags").cast("int").alias("lags_used"),
        (size(column) - 1 - col("lags")).cast("int").alias("observations"),
    ).withColumns({**critical_values, "is_stationary": col("p_value") < alpha})
