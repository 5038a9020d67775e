"""Weekly time series of term counts, in two layouts.

series: one row per term, with `counts`, a zero-filled array covering the whole axis
weekly: one row per term and week of the axis, with the count `x`

Counts are aggregated before being collected into arrays, so each term's group has at most one row
per week, regardless of the term's frequency.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    get,
    lag,
    posexplode_outer,
    row_number,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from threadtide.functions.arrays import zero_fill_weeks
from threadtide.functions.times import WeekAxis
from threadtide.operators.timeseries.series_batches import apply_batch_transform


def term_window() -> WindowSpec:
    return Window.partitionBy("term")


def ordered_term_window() -> WindowSpec:
    return term_window().orderBy("week")


def cumulative_window() -> WindowSpec:
    return ordered_term_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def with_term_totals(counts: DataFrame) -> DataFrame:
    """Add each term's `total` occurrences and the number of `weeks` it occurs in to the weekly `counts`."""
    return counts.withColumns(
        {
            "total": F.sum("occurrences").over(term_window()),
            "weeks": count("*").over(term_window()),
        }
    )


def from_counts(
    counts: DataFrame, axis: WeekAxis, min_total: int = 1, min_weeks: int | None = None
) -> DataFrame:
    """Return (term, total, weeks, counts) for terms that occur at least `min_total` times.

    Weeks outside the axis count towards `total` and `weeks`, but are excluded from the series.

    If `min_weeks` is set, instead return all terms that occur in at least that many weeks, with
    null `counts` for those below `min_total`. This builds a vocabulary in the same pass.
    """
    is_frequent = col("total") >= min_total
    point = when(
        is_frequent & axis.holds(col("week")),
        struct("week", col("occurrences").alias("x")),
    )
    return (
        with_term_totals(counts)
        .where(is_frequent if min_weeks is None else col("weeks") >= min_weeks)
        .groupBy("term", "total", "weeks")
        .agg(sort_array(collect_list(point)).alias("points"))
        .withColumn(
            "counts",
            when(
                is_frequent,
                zero_fill_weeks(col("points"), axis.first_week, axis.last_week),
            ),
        )
        .drop("points")
    )


def unnest(
    rows: DataFrame, keep: Sequence[str], index_col: str, first: int, **array_cols: str
) -> DataFrame:
    """Explode equal-length `array_cols` into one row per position, with `index_col` starting at `first`."""
    first_array = col(next(iter(array_cols.values())))
    idx = col("_at")
    return rows.select(
        "*", posexplode_outer(first_array).alias("_at", "_value")
    ).select(
        *keep,
        (idx + first).alias(index_col),
        *(get(array_col, idx).alias(name) for name, array_col in array_cols.items()),
    )


def to_weekly(
    series: DataFrame, axis: WeekAxis, keep: Sequence[str] = (), **array_cols: str
) -> DataFrame:
    """Explode series into (term, week, x) rows, with the `keep` columns and the weekly values of `array_cols`."""
    return unnest(
        series, [*keep, "term"], "week", axis.first_week, x="counts", **array_cols
    )


def week_columns(axis: WeekAxis) -> list[str]:
    return [f"week_{week}" for week in range(axis.first_week, axis.last_week + 1)]


def to_wide(series: DataFrame, axis: WeekAxis) -> DataFrame:
    """Replace the `counts` array with one `week_N` column per week."""
    other_cols = [name for name in series.columns if name != "counts"]
    week_exprs = [
        f"counts[{idx}] AS {name}" for idx, name in enumerate(week_columns(axis))
    ]
    return series.selectExpr(*other_cols, *week_exprs)


def from_wide(wide_df: DataFrame, axis: WeekAxis) -> DataFrame:
    """Replace the `week_N` columns with a `counts` array."""
    week_cols = week_columns(axis)
    other_cols = [name for name in wide_df.columns if name not in week_cols]
    return wide_df.selectExpr(*other_cols, f"array({', '.join(week_cols)}) AS counts")


def with_share(weekly: DataFrame) -> DataFrame:
    """Add each week's `share` of its term's total count."""
    return weekly.withColumn("share", try_divide("x", F.sum("x").over(term_window())))


def _rolling_statistic(statistic: Column, window_size: int) -> Column:
    has_full_window = row_number().over(ordered_term_window()) >= window_size
    return when(
        has_full_window,
        statistic.over(ordered_term_window().rowsBetween(1 - window_size, 0)),
    )


def with_moving_stats(series: DataFrame, axis: WeekAxis, window_size: int) -> DataFrame:
    """Return (term, week, x) with the trailing mean and population standard deviation, and the expanding mean.

    Uses numpy because a SQL sliding window would re-aggregate all `window_size` rows for every week.
    """
    if window_size < 1:
        raise ValueError(f"a window must have at least one week, not {window_size}")

    def compute_stats(counts: np.ndarray) -> Sequence[np.ndarray]:
        means, stds = np.full((2, *counts.shape), np.nan)
        if window_size <= counts.shape[1]:
            for idx, windows in enumerate(
                np.lib.stride_tricks.sliding_window_view(counts, window_size, axis=1)
            ):
                means[idx, window_size - 1 :], stds[idx, window_size - 1 :] = (
                    windows.mean(axis=1),
                    windows.std(axis=1),
                )
        return means, stds, counts.cumsum(axis=1) / np.arange(1, counts.shape[1] + 1)

    stat_cols = ("moving_mean", "moving_std", "expanding_mean")
    stats_df = apply_batch_transform(
        series, compute_stats, ", ".join(f"{name} array<double>" for name in stat_cols)
    )
    return to_weekly(stats_df, axis, **{name: name for name in stat_cols})


def trend_band(weekly: DataFrame, period: int, sigmas: float) -> DataFrame:
    """Add the trailing `trend`, the rolling standard deviation `sigma`, and the band `trend` +/- `sigmas` * `sigma`.

    For an even period, the window with half-weighted endpoints is an equal mixture of the current and
    previous weeks' unweighted windows. Combining their moments avoids subtracting large squares.
    """
    rolling_df = weekly.withColumns(
        {
            "mean": _rolling_statistic(avg("x"), period),
            "variance": _rolling_statistic(var_pop("x"), period),
        }
    )
    mean, variance = col("mean"), col("variance")
    lag_offset = 1 - period % 2
    lagged_mean = lag(mean, lag_offset).over(ordered_term_window())
    lagged_variance = lag(variance, lag_offset).over(ordered_term_window())
    mixture_variance = (variance + lagged_variance) / 2 + F.pow(
        (mean - lagged_mean) / 2, 2
    )
    trend = col("trend")
    half_width = sigmas * col("sigma")
    return (
        rolling_df.withColumns(
            {"trend": (mean + lagged_mean) / 2, "sigma": sqrt(mixture_variance)}
        )
        .where(trend.isNotNull())
        .withColumns({"band_low": trend - half_width, "band_high": trend + half_width})
        .drop("mean", "variance")
    )


def find_runs_above_threshold(
    weekly: DataFrame, sigmas: float, min_weeks: int
) -> DataFrame:
    """Find runs of consecutive weeks whose count exceeds `sigmas` times the term's standard deviation."""
    above_threshold_df = weekly.withColumn(
        "bar", sigmas * stddev_pop("x").over(term_window())
    ).where("x > bar")
    # Gaps and islands: week minus row number is constant within a run, so it identifies the run.
    run_id = col("week") - row_number().over(ordered_term_window())
    return (
        above_threshold_df.withColumn("run", run_id)
        .groupBy("term", "run")
        .agg(
            F.min("week").alias("start_week"),
            count("*").cast("int").alias("run_weeks"),
            F.sum("x").alias("occurrences"),
        )
        .where(col("run_weeks") >= min_weeks)
        .drop("run")
    )
