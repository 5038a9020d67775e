"""Classical seasonal decomposition of weekly series, and burst detection on the residuals.

Trend and seasonality are computed within each series' row, which avoids sorting or shuffling its weeks.
Spark interprets higher-order array functions element by element, so inputs large enough to need multiple
`tasks` are instead decomposed in numpy, in batches of hundreds of series.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_repeat,
    avg,
    col,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
    zip_with,
)

from threadtide.functions.arrays import (
    with_optimizer_barrier,
    bind_once,
    prefix_sums,
    total,
)
from threadtide.functions.times import WeekAxis
from threadtide.operators.timeseries.series import to_weekly
from threadtide.operators.timeseries.series_batches import apply_batch_transform

PERIOD = 52
MODELS = ("additive", "multiplicative")
RATIO_COLUMNS = ("ratio_season", "ratio_trend", "ratio_resid")


@dataclass(frozen=True)
class BurstRule:
    """Burst settings: a peak's residual exceeds both `min_residual` and the residuals' mean + `sigmas` * stddev."""

    period: int = PERIOD
    model: str = "additive"
    sigmas: float = 5.0
    min_residual: float = 50.0


def _trends(counts: Column, num_weeks: int, period: int) -> Column:
    """Compute the exact moving average over each full period from differences of prefix sums.

    For an even period, the window spans one extra week and both endpoints get half weight.
    """
    sums = prefix_sums(counts, num_weeks)
    if period % 2:
        sums, divisor = concat(array(lit(0)), sums), period
    else:
        sums, divisor = (
            zip_with(sums, counts, lambda cumsum, x: 2 * cumsum - x),
            2 * period,
        )
    num_windows = num_weeks - period + period % 2

    def compute_moving_averages(cumsums: Column) -> Column:
        ends = F.slice(cumsums, period + 1, num_windows)
        starts = F.slice(cumsums, 1, num_windows)
        return zip_with(ends, starts, lambda end, start: (end - start) / divisor)

    return bind_once(sums, compute_moving_averages)


def _decompose_rows(
    series: DataFrame, axis: WeekAxis, period: int, first_idx: int, additive: bool
) -> DataFrame:
    """Add the array columns `_trends` (starting at week index `first_idx`) and `_season`."""
    remove = operator.sub if additive else try_divide
    counts = col("counts")
    trends = col("_trends")
    phase_means = col("_phases")
    last_idx = first_idx + axis.weeks - period + period % 2 - 1

    def get_phase_indices(phase: Column, start: int, end: int) -> Column:
        return sequence(
            start + pmod(phase - axis.first_week - start, lit(period)),
            lit(end),
            lit(period),
        )

    def compute_phase_mean(phase: Column) -> Column:
        indices = get_phase_indices(phase, first_idx, last_idx)
        detrended = transform(
            indices, lambda idx: remove(get(counts, idx), get(trends, idx - first_idx))
        )
        return total(detrended) / size(indices)

    # Phases have different numbers of weeks, but each gets equal weight in the average.
    def compute_weekly_shares(mean: Column, phase: Column) -> Column:
        num_weeks = size(get_phase_indices(phase, 0, axis.weeks - 1))
        return array_repeat(mean / num_weeks, num_weeks)

    level = total(flatten(transform(phase_means, compute_weekly_shares))) / period
    is_defined = lit(True) if additive else array_min(counts) > 0
    steps = {
        "counts": counts,
        "_trends": when(is_defined, _trends(counts, axis.weeks, period)),
        "_phases": transform(sequence(lit(0), lit(period - 1)), compute_phase_mean),
        "_season": bind_once(
            level,
            lambda grand_mean: transform(
                phase_means, lambda mean: remove(mean, grand_mean)
            ),
        ),
    }
    # Without the barrier, pushing down a filter on the residual would inline each step into the next one's loops.
    for name, expr in steps.items():
        series = series.withColumn(name, with_optimizer_barrier(expr))
    return series


def _decompose_batches(
    series: DataFrame, axis: WeekAxis, period: int, first_idx: int, additive: bool
) -> DataFrame:
    """Vectorized `_decompose_rows` for non-null series. Uses the same summation order so that rounding matches."""
    remove = np.subtract if additive else np.divide
    offset = (axis.first_week + first_idx) % period
    phases = np.arange(axis.first_week, axis.last_week + 1) % period
    weeks_per_phase = np.bincount(phases)

    def decompose_batch(counts: np.ndarray) -> Sequence[np.ndarray]:
        sums = counts.cumsum(axis=1)
        sums, divisor = (
            (np.pad(sums, ((0, 0), (1, 0))), period)
            if period % 2
            else (2 * sums - counts, 2 * period)
        )
        trends = (sums[:, period:] - sums[:, :-period]) / divisor
        if not additive:
            trends[counts.min(axis=1) <= 0] = np.nan
        valid = slice(first_idx, first_idx + trends.shape[1])
        detrended = np.pad(
            remove(counts[:, valid], trends),
            ((0, 0), (offset, -(offset + trends.shape[1]) % period)),
        )
        phase_means = detrended.reshape(len(counts), -1, period).sum(
            axis=1
        ) / np.bincount(phases[valid])
        level = (
            np.repeat(phase_means / weeks_per_phase, weeks_per_phase, axis=1).cumsum(
                axis=1
            )[:, -1:]
            / period
        )
        return trends, remove(phase_means, level)

    return apply_batch_transform(
        series, decompose_batch, "_trends array<double>, _season array<double>"
    )


def decompose(
    series: DataFrame,
    axis: WeekAxis,
    period: int = PERIOD,
    model: str = "additive",
    keep: Sequence[str] = (),
    *,
    centred: bool = False,
    tasks: int = 1,
) -> DataFrame:
    """Decompose each series into (term, week, x, trend, seasonal, resid) rows, retaining the `keep` columns.

    By default the trend is a trailing average, so it and the residual are null during the first period. A
    `centred` trend has no lag, and is instead null for half a period at each end.
    The multiplicative model is undefined for a series containing a zero, so its components are null.
    """
    if model not in MODELS:
        raise ValueError(f"model must be one of {MODELS}, not {model!r}")
    if period < 2 or axis.weeks < 2 * period:
        raise ValueError(f"{axis.weeks} weeks do not hold two periods of {period}")
    additive = model == "additive"
    remove = operator.sub if additive else try_divide

    # Index of the first week with a trend value.
    first_idx = period // 2 if centred else period - period % 2
    if tasks > 1:
        # Repartition by term before exploding so that downstream per-term steps avoid shuffling the weekly rows.
        cores = series.sparkSession.sparkContext.defaultParallelism
        series = _decompose_batches(
            series, axis, period, first_idx, additive
        ).repartition(max(tasks, cores), "term")
    else:
        series = _decompose_rows(series, axis, period, first_idx, additive)
    return (
        to_weekly(series, axis, [*keep, "_trends", "_season"])
        .withColumn("trend", get("_trends", col("week") - axis.first_week - first_idx))
        .withColumn("seasonal", get("_season", pmod("week", lit(period))))
        .withColumn("resid", remove(remove(col("x"), col("trend")), col("seasonal")))
        .drop("_trends", "_season")
    )


def score(
    series: DataFrame,
    axis: WeekAxis,
    rule: BurstRule,
    keep: Sequence[str] = (),
    *,
    tasks: int = 1,
) -> DataFrame:
    """Return each term's `peak_weeks`, its `total_variance`, and each component's share of that variance."""
    peak_candidate = when(col("resid") > rule.min_residual, struct("week", "resid"))
    term_stats = (
        decompose(series, axis, rule.period, rule.model, keep, tasks=tasks)
        .groupBy(*keep, "term")
        .agg(
            var_pop("seasonal").alias("ratio_season"),
            var_pop("trend").alias("ratio_trend"),
            var_pop("resid").alias("ratio_resid"),
            (avg("resid") + rule.sigmas * sqrt(var_pop("resid"))).alias("bar"),
            sort_array(collect_list(peak_candidate)).alias("tall"),
        )
    )
    total_variance = sum(col(name) for name in RATIO_COLUMNS)
    return term_stats.select(
        *keep,
        "term",
        F.filter("tall", lambda candidate: candidate["resid"] > col("bar"))[
            "week"
        ].alias("peak_weeks"),
        total_variance.alias("total_variance"),
        *(try_divide(name, total_variance).alias(name) for name in RATIO_COLUMNS),
    )


def detect_bursts(
    series: DataFrame,
    axis: WeekAxis,
    rule: BurstRule,
    keep: Sequence[str] = (),
    *,
    tasks: int = 1,
) -> DataFrame:
    """Return the scores of terms with at least one peak."""
    if rule.model == "additive":
        # A residual is the sum of three parts, each at most the series' maximum count, so series
        # that cannot exceed `min_residual` are filtered out before decomposition.
        series = series.where(3 * array_max("counts") > rule.min_residual)
    return (
        score(series, axis, rule, keep, tasks=tasks)
        .where(size("peak_weeks") > 0)
        .drop("total_variance")
    )
