"""Smoothed z-score peak detection, which damps peaks before including them in the baseline."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col

from threadtide.functions.times import WeekAxis
from threadtide.operators.timeseries.series import to_weekly
from threadtide.operators.timeseries.series_batches import apply_batch_transform


@dataclass(frozen=True)
class SignalRule:
    """A week is flagged if its count exceeds `min_count` and is more than `sigmas` standard deviations from
    the mean of the previous `lag` weeks. Later baselines then use a weighted average of that count
    (weight `influence`) and the previous week's damped value (weight 1 - `influence`).
    """

    lag: int = 52
    sigmas: float = 10.0
    min_count: float = 50.0
    influence: float = 0.5

    def follow(self, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Compute signals, baselines, means and standard deviations. Each week depends on the previous weeks."""
        damped = counts.copy()
        signals = np.zeros(counts.shape, np.int32)
        means = np.empty_like(counts)
        stds = np.empty_like(counts)
        baselines = np.full_like(counts, np.nan)
        for week, x in enumerate(counts.T):
            if week >= self.lag:
                baselines[:, week] = means[:, week - 1]
                residual = x - baselines[:, week]
                flagged = (np.abs(residual) > self.sigmas * stds[:, week - 1]) & (
                    x > self.min_count
                )
                signals[flagged, week] = np.sign(residual[flagged])
                damped[flagged, week] = damped[flagged, week - 1 : week + 1] @ (
                    1 - self.influence,
                    self.influence,
                )
            window = damped[:, max(0, week + 1 - self.lag) : week + 1]
            means[:, week], stds[:, week] = window.mean(axis=1), window.std(axis=1)
        return signals, baselines, means, stds


def bands(series: DataFrame, axis: WeekAxis, rule: SignalRule) -> DataFrame:
    """Return one row per term and week with its `signal` (1, -1 or 0), the `baseline` it was compared to,
    and the moving mean and standard deviation including that week (`avg_filter`, `std_filter`).
    """
    signals_df = apply_batch_transform(
        series.select("term", "counts"),
        rule.follow,
        "signals array<int>, baselines array<double>, means array<double>, deviations array<double>",
    )
    return to_weekly(
        signals_df,
        axis,
        signal="signals",
        baseline="baselines",
        avg_filter="means",
        std_filter="deviations",
    )


def detect_peaks(series: DataFrame, axis: WeekAxis, rule: SignalRule) -> DataFrame:
    """Return (term, week, x, signal, baseline) for weeks with a non-zero signal."""
    candidates = series.where(array_max("counts") > rule.min_count)
    peaks = bands(candidates, axis, rule).where(col("signal") != 0)
    return peaks.drop("avg_filter", "std_filter")
