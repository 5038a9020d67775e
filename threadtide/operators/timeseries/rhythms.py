"""Periodicity analysis: autocorrelation, partial autocorrelation and Fourier spectrum."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from threadtide.functions.times import WeekAxis
from threadtide.operators.timeseries.series import unnest
from threadtide.operators.timeseries.series_batches import apply_batch_transform


def _autocorrelations(counts: np.ndarray, max_lag: int) -> np.ndarray:
    centred = counts - counts.mean(axis=1, keepdims=True)
    padded = np.pad(centred, ((0, 0), (0, max_lag)))
    shifted = np.lib.stride_tricks.sliding_window_view(padded, counts.shape[1], axis=1)
    products = np.einsum("tw,tlw->tl", centred, shifted)
    return products / products[:, :1]


def _partial_autocorrelations(acf: np.ndarray) -> np.ndarray:
    """Compute the PACF by Durbin-Levinson recursion, solving the Yule-Walker equations order by order."""
    pacf = np.empty_like(acf[:, 1:])
    ar_coeffs = np.empty((len(acf), 0))
    error_variance = np.ones(len(acf))
    for order in range(1, acf.shape[1]):
        predicted = (ar_coeffs * acf[:, order - 1 : 0 : -1]).sum(axis=1)
        reflection_coeff = pacf[:, order - 1] = (
            acf[:, order] - predicted
        ) / error_variance
        ar_coeffs = np.column_stack(
            [
                ar_coeffs - reflection_coeff[:, None] * ar_coeffs[:, ::-1],
                reflection_coeff,
            ]
        )
        error_variance = error_variance * (1 - reflection_coeff**2)
    return pacf


def autocorrelation(series: DataFrame, max_lag: int) -> DataFrame:
    """Return (term, lag, acf) for lags 0 to `max_lag`. `acf` is null for a constant series."""
    acf_df = apply_batch_transform(
        series,
        lambda counts: [_autocorrelations(counts, max_lag)],
        "acfs array<double>",
    )
    return unnest(acf_df, ["term"], "lag", 0, acf="acfs")


def partial_autocorrelation(series: DataFrame, max_lag: int) -> DataFrame:
    """Return (term, lag, pacf) for lags 1 to `max_lag`. `pacf` is null for a constant series."""
    pacf_df = apply_batch_transform(
        series,
        lambda counts: [_partial_autocorrelations(_autocorrelations(counts, max_lag))],
        "pacfs array<double>",
    )
    return unnest(pacf_df, ["term"], "lag", 1, pacf="pacfs")


def spectrum(series: DataFrame, axis: WeekAxis, max_frequency: int) -> DataFrame:
    """Return (term, k, period_weeks, real_part, amplitude) for `k` = 1 to `max_frequency` cycles over the axis."""

    def compute_fft(counts: np.ndarray) -> list[np.ndarray]:
        coefficients = np.fft.fft(counts).take(
            range(1, max_frequency + 1), axis=1, mode="wrap"
        )
        return [coefficients.real, np.abs(coefficients)]

    spectrum_df = apply_batch_transform(
        series, compute_fft, "reals array<double>, amplitudes array<double>"
    )
    return unnest(
        spectrum_df, ["term"], "k", 1, real_part="reals", amplitude="amplitudes"
    ).select(
        "term",
        "k",
        (axis.weeks / col("k")).alias("period_weeks"),
        "real_part",
        "amplitude",
    )
