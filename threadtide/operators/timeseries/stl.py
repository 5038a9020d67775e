"""Seasonal-trend decomposition using LOESS (STL; Cleveland et al., 1990).

Without robustness iterations, every step is linear in the data. Each smoother is therefore a fixed
matrix, and a task decomposes many series at once with a few matrix products.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from threadtide.functions.times import WeekAxis
from threadtide.operators.timeseries.series import to_weekly
from threadtide.operators.timeseries.series_batches import apply_batch_transform


def _ceil_to_odd(value: float) -> int:
    return math.ceil(value) | 1


def _build_loess_matrix(n_obs: int, window: int, margin: int = 0) -> np.ndarray:
    """Build the matrix mapping `n_obs` values to local linear fits, extrapolated `margin` points past each end."""
    targets = np.arange(-margin, n_obs + margin)[:, None]
    offsets = np.arange(n_obs) - targets
    bandwidth = (
        np.sort(np.abs(offsets), axis=1)[:, [min(window, n_obs) - 1]]
        + max(window - n_obs, 0) // 2
    )
    weights = np.clip(1 - (np.abs(offsets) / bandwidth) ** 3, 0, None) ** 3
    weights /= weights.sum(axis=1, keepdims=True)
    offset_mean = (weights * offsets).sum(axis=1, keepdims=True)
    offset_var = (weights * (offsets - offset_mean) ** 2).sum(axis=1, keepdims=True)
    slope_correction = np.divide(
        offset_mean,
        offset_var,
        out=np.zeros_like(offset_mean),
        where=offset_var > 1e-12,
    )
    return (weights * (1 - slope_correction * (offsets - offset_mean))).T


def _moving_mean(values: np.ndarray, window: int) -> np.ndarray:
    cumsums = np.pad(values, ((0, 0), (1, 0))).cumsum(axis=1)
    return (cumsums[:, window:] - cumsums[:, :-window]) / window


@dataclass(frozen=True)
class Stl:
    """STL settings. The trend and low-pass windows are derived as in the paper: 101 and 53 for the defaults."""

    period: int = 52
    seasonal_window: int = 7
    passes: int = 5

    def split(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the trend and seasonal components of each row."""
        period, n_obs = self.period, values.shape[1]
        trend_smoother = _build_loess_matrix(
            n_obs, _ceil_to_odd(1.5 * period / (1 - 1.5 / self.seasonal_window))
        )
        low_pass_smoother = _build_loess_matrix(n_obs, _ceil_to_odd(period + 1))
        subseries_smoothers = {
            n_cycles: _build_loess_matrix(n_cycles, self.seasonal_window, margin=1)
            for n_cycles in (n_obs // period, n_obs // period + 1)
        }
        trend = np.zeros_like(values)
        cycle = np.empty((len(values), n_obs + 2 * period))
        for _ in range(self.passes):
            detrended = values - trend
            for phase in range(period):
                subseries = detrended[:, phase::period]
                cycle[:, phase::period] = (
                    subseries @ subseries_smoothers[subseries.shape[1]]
                )
            low_pass = _moving_mean(
                _moving_mean(_moving_mean(cycle, period), period), 3
            )
            seasonal = cycle[:, period:-period] - low_pass @ low_pass_smoother
            trend = (values - seasonal) @ trend_smoother
        return trend, seasonal


def with_components(series: DataFrame, stl: Stl) -> DataFrame:
    """Add the array columns `trends` and `seasonals`."""
    return apply_batch_transform(
        series, stl.split, "trends array<double>, seasonals array<double>"
    )


def decompose(series: DataFrame, axis: WeekAxis, stl: Stl) -> DataFrame:
    """Decompose each series into (term, week, x, trend, seasonal, resid) rows, with no null values."""
    weekly = to_weekly(
        with_components(series, stl), axis, trend="trends", seasonal="seasonals"
    )
    return weekly.withColumn("resid", col("x") - col("trend") - col("seasonal"))
