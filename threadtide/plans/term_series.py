"""Reports on the weekly time series of each frequent term.

A term is frequent if it has at least `min_total` occurrences. Its series `x` holds a zero-filled count for
every week on the axis. Set the `terms` option to report on specific terms instead, regardless of frequency.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p, transform

from threadtide.operators.timeseries import decomposition, rhythms, series, stl, zscore
from threadtide.operators.timeseries.decomposition import (
    PERIOD,
    RATIO_COLUMNS,
    BurstRule,
)
from threadtide.operators.timeseries.stl import Stl
from threadtide.operators.timeseries.zscore import SignalRule
from threadtide.plans.corpus import Corpus
from threadtide.scaling.ranking import rank_with_cutoff

PEAK_RULE = SignalRule()
BAND_RULE = SignalRule(sigmas=15, min_count=15)


def _build_weekly_series(corpus: Corpus) -> DataFrame:
    return series.to_weekly(corpus.frequent_series(), corpus.axis)


def dense_term_series(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return zero-filled weekly counts, with each week's share of the term's total.

    Columns: term, week, x, share
    """
    return series.with_share(_build_weekly_series(Corpus(spark, data_dir, **options)))


def moving_term_stats(
    spark: SparkSession, data_dir: str, *, window: int = PERIOD, **options
) -> DataFrame:
    """Compute the moving mean and standard deviation over `window` weeks, plus the expanding mean.

    The moving statistics include the current week and are null until the window is full.

    Columns: term, week, x, moving_mean, moving_std, expanding_mean
    """
    corpus = Corpus(spark, data_dir, **options)
    return series.with_moving_stats(corpus.frequent_series(), corpus.axis, window)


def trend_band(
    spark: SparkSession,
    data_dir: str,
    *,
    period: int = PERIOD,
    sigmas: float = 5.0,
    **options,
) -> DataFrame:
    """Compute a band of `sigmas` moving standard deviations around each term's trailing trend.

    The first period is omitted because its trend is undefined.

    Columns: term, week, x, trend, sigma, band_low, band_high
    """
    return series.trend_band(
        _build_weekly_series(Corpus(spark, data_dir, **options)), period, sigmas
    )


def hot_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    sigmas: float = 1.96,
    min_weeks: int = 4,
    **options,
) -> DataFrame:
    """Find runs of at least `min_weeks` consecutive weeks in which a term's count exceeds a threshold.

    This detects sustained themes that single-week tests miss. The threshold is `sigmas` times the standard
    deviation of the whole series.

    Columns: term, start_week, run_weeks, occurrences
    """
    return series.find_runs_above_threshold(
        _build_weekly_series(Corpus(spark, data_dir, **options)), sigmas, min_weeks
    )


def _decompose_frequent_series(
    corpus: Corpus, period: int, model: str, centred: bool
) -> DataFrame:
    series_df = corpus.frequent_series()
    return decomposition.decompose(
        series_df,
        corpus.axis,
        period,
        model,
        centred=centred,
        tasks=corpus.series_tasks,
    )


def decompose_additive(
    spark: SparkSession,
    data_dir: str,
    *,
    period: int = PERIOD,
    centred: bool = False,
    **options,
) -> DataFrame:
    """Decompose each series into the sum of a trailing trend, yearly seasonality and a residual.

    The trend has no look-ahead, so the trend and residual are null during the first period. With `centred`,
    the trend window extends half a period in each direction instead.

    Columns: term, week, x, trend, seasonal, resid
    """
    corpus = Corpus(spark, data_dir, **options)
    return _decompose_frequent_series(corpus, period, "additive", centred)


def watched_term_decomposition(
    spark: SparkSession,
    data_dir: str,
    *,
    period: int = PERIOD,
    centred: bool = True,
    **options,
) -> DataFrame:
    """Compute the additive decomposition for each watched term that occurs at least once.

    Intended for retrospective analysis, so the trend is centered by default and does not lag the series.

    Columns: term, week, x, trend, seasonal, resid
    """
    corpus = Corpus(spark, data_dir, **options)
    series_df = corpus.series_of(corpus.named_terms or corpus.watched)
    return decomposition.decompose(series_df, corpus.axis, period, centred=centred)


def decompose_multiplicative(
    spark: SparkSession,
    data_dir: str,
    *,
    period: int = PERIOD,
    centred: bool = False,
    **options,
) -> DataFrame:
    """Decompose each series into the product of trend, seasonal and residual components.

    Suited to terms whose seasonal amplitude grows with their overall frequency. The components are null
    for series that contain a zero.

    Columns: term, week, x, trend, seasonal, resid
    """
    corpus = Corpus(spark, data_dir, **options)
    return _decompose_frequent_series(corpus, period, "multiplicative", centred)


def stl_decomposition(
    spark: SparkSession,
    data_dir: str,
    *,
    period: int = PERIOD,
    seasonal_window: int = 7,
    logs: bool = False,
    **options,
) -> DataFrame:
    """Decompose each series with STL (local regression), which lets seasonality change over the years.

    With `logs`, `x` is ln(1 + count), which suits terms whose seasonal amplitude grows with their trend.

    Columns: term, week, x, trend, seasonal, resid
    """
    corpus = Corpus(spark, data_dir, **options)
    series_df = corpus.frequent_series()
    if logs:
        series_df = series_df.withColumn("counts", transform("counts", log1p))
    return stl.decompose(series_df, corpus.axis, Stl(period, seasonal_window))


def variance_ratios(
    spark: SparkSession, data_dir: str, *, period: int = PERIOD, **options
) -> DataFrame:
    """Compute the fraction of each term's variance in the seasonal, trend and residual components.

    The ratios sum to 1, and are null for a constant series.

    Columns: term, total_variance, ratio_season, ratio_trend, ratio_resid
    """
    corpus = Corpus(spark, data_dir, **options)
    scores = decomposition.score(
        corpus.frequent_series(),
        corpus.axis,
        BurstRule(period),
        tasks=corpus.series_tasks,
    )
    return scores.drop("peak_weeks")


def component_rankings(
    spark: SparkSession,
    data_dir: str,
    *,
    top_quantile: float = 0.99,
    first_place: int = 1,
    last_place: int | None = None,
    **options,
) -> DataFrame:
    """Rank terms by seasonal, trend and residual variance ratio, flagging those above `top_quantile`.

    `first_place` and `last_place` select an inclusive range of ranks for each component.

    Columns: component, term, ratio, place, cutoff, is_top
    """
    ratios = variance_ratios(spark, data_dir, **options).unpivot(
        "term",
        [F.round(name, 9).alias(name.removeprefix("ratio_")) for name in RATIO_COLUMNS],
        "component",
        "ratio",
    )
    ranked = rank_with_cutoff(
        ratios.dropna(subset="ratio"), "component", "ratio", "term", top_quantile
    )
    rank = col("place")
    in_rank_range = (
        rank >= first_place
        if last_place is None
        else rank.between(first_place, last_place)
    )
    return ranked.where(in_rank_range).select(
        "component",
        "term",
        "ratio",
        rank,
        "cutoff",
        (col("ratio") > col("cutoff")).alias("is_top"),
    )


def zscore_peaks(
    spark: SparkSession, data_dir: str, *, rule: SignalRule = PEAK_RULE, **options
) -> DataFrame:
    """Detect the weeks in which a term's count is an outlier relative to its smoothed baseline.

    Unlike the residual rule, this uses only earlier weeks, so it can evaluate the latest week. `signal` is
    1 above the baseline and -1 below.

    Columns: term, week, x, signal, baseline
    """
    corpus = Corpus(spark, data_dir, **options)
    return zscore.detect_peaks(corpus.frequent_series(), corpus.axis, rule)


def zscore_bands(
    spark: SparkSession, data_dir: str, *, rule: SignalRule = BAND_RULE, **options
) -> DataFrame:
    """Return the signal, smoothed mean and standard deviation per term and week, including the warm-up period.

    Intended for plotting the algorithm behind `zscore_peaks`. The default rule here has a higher z-score
    threshold and a lower minimum count.

    Columns: term, week, x, signal, avg_filter, std_filter
    """
    corpus = Corpus(spark, data_dir, **options)
    return zscore.bands(corpus.frequent_series(), corpus.axis, rule).drop("baseline")


def term_autocorrelation(
    spark: SparkSession, data_dir: str, *, max_lag: int = PERIOD, **options
) -> DataFrame:
    """Compute the autocorrelation (ACF) of each series up to `max_lag` weeks, one year by default.

    Columns: term, lag, acf
    """
    return rhythms.autocorrelation(
        Corpus(spark, data_dir, **options).frequent_series(), max_lag
    )


def term_partial_autocorrelation(
    spark: SparkSession, data_dir: str, *, max_lag: int = 28, **options
) -> DataFrame:
    """Compute the partial autocorrelation (PACF) of each series, which controls for shorter lags.

    Columns: term, lag, pacf
    """
    return rhythms.partial_autocorrelation(
        Corpus(spark, data_dir, **options).frequent_series(), max_lag
    )


def term_spectrum(
    spark: SparkSession, data_dir: str, *, max_frequency: int = 364, **options
) -> DataFrame:
    """Compute the Fourier spectrum of each series to show yearly and shorter periodicities.

    Frequency `k` is the number of cycles over the whole axis. Series are neither centered nor scaled.

    Columns: term, k, period_weeks, real_part, amplitude
    """
    corpus = Corpus(spark, data_dir, **options)
    return rhythms.spectrum(corpus.frequent_series(), corpus.axis, max_frequency)
