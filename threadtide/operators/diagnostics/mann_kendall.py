"""The Mann-Kendall test for a monotonic trend, in its standard and seasonal forms."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, signum, sqrt, try_divide, when

from threadtide.operators.timeseries.series_batches import apply_batch_transform

# Two-sided 5% critical value of the standard normal distribution.
Z_CRITICAL = 1.959964


def _compute_kendall_stats(counts: np.ndarray, period: int) -> list[np.ndarray]:
    num_weeks = counts.shape[1]
    concordant = np.zeros(counts.shape, np.int64)
    ties = np.zeros(counts.shape, np.int64)
    for lag in range(period, num_weeks, period):
        concordant[:, lag:] += counts[:, :-lag] < counts[:, lag:]
        ties[:, lag:] += counts[:, :-lag] == counts[:, lag:]
    num_pairs = np.broadcast_to(np.arange(num_weeks) // period, counts.shape)
    # n(n-1)(2n+5)/18 increases by k(k+2)/3 when n goes from k to k+1, so both the variance and
    # its tie correction can be accumulated week by week.
    variance = (num_pairs * (num_pairs + 2) - ties * (ties + 2)).sum(axis=1) / 3
    return [
        (2 * concordant + ties - num_pairs).sum(axis=1),
        variance,
        num_pairs.sum(axis=1),
    ]


def mann_kendall(series_df: DataFrame, period: int = 1) -> DataFrame:
    """Return (term, s, var_s, z, tau, direction) per term, comparing weeks that are a multiple of `period` apart."""
    stats_df = apply_batch_transform(
        series_df,
        lambda counts: _compute_kendall_stats(counts, period),
        "s bigint, var_s double, pairs bigint",
    )
    s, z = col("s"), col("z")
    direction = (
        when(z > Z_CRITICAL, "increasing")
        .when(z < -Z_CRITICAL, "decreasing")
        .otherwise("no trend")
    )
    scored_df = stats_df.withColumn(
        "z", when(s == 0, 0.0).otherwise((s - signum(s)) / sqrt("var_s"))
    )
    return scored_df.select(
        "term",
        "s",
        "var_s",
        "z",
        try_divide(s, "pairs").alias("tau"),
        direction.alias("direction"),
    )
