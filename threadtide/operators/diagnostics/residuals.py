"""Test residuals for the burst detection assumptions: normality, no autocorrelation and constant variance."""

from collections.abc import Callable
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    cbrt,
    ceil,
    col,
    collect_list,
    count,
    exp,
    least,
    lit,
    log,
    posexplode,
    row_number,
    signum,
    size,
    sort_array,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from threadtide.functions.distributions import (
    chi_squared_survival,
    normal_quantile,
    normal_survival,
    evaluate_polynomial,
)
from threadtide.operators.timeseries.series import term_window
from threadtide.operators.timeseries.series_batches import compute_row_statistic

# Residuals closer than this to zero, or to each other, differ only by floating-point error.
EPSILON = 1e-9

# Royston (1992), for 12 to 5,000 values. Corrections to the two outermost Shapiro-Wilk weights
# as polynomials in 1/sqrt(n); mean and log standard deviation of ln(1 - W) as polynomials in ln(n).
OUTERMOST_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
SECOND_WEIGHT_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
NULL_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
NULL_LOG_STD_COEFFS = (-0.4803, -0.082676, 0.0030302)
MIN_SAMPLE_SIZE = 12


def with_transformed_residuals(decomposed_df: DataFrame) -> DataFrame:
    """Add a `transformed` column with the reciprocal cube root of the residual, which dampens spikes."""
    resid = col("resid")
    return decomposed_df.withColumn(
        "transformed", when(F.abs(resid) >= EPSILON, 1 / cbrt(resid))
    )


def assign_segments(decomposed_df: DataFrame, num_segments: int) -> DataFrame:
    """Drop null residuals and assign each term's weeks to consecutive segments of nearly equal length."""
    segment = (
        ceil((col("place") + 1) * num_segments / col("weeks"))
        .cast("int")
        .alias("segment")
    )
    segmented_df = (
        decomposed_df.where(col("resid").isNotNull())
        .groupBy("term")
        .agg(
            count("*").alias("weeks"),
            *(collect_list(name).alias(name) for name in ("week", "resid")),
        )
        .select(
            "term",
            "weeks",
            posexplode(sort_array(arrays_zip("week", "resid"))).alias("place", "point"),
        )
        .select("term", "point.*", segment)
    )
    return with_transformed_residuals(segmented_df).select(
        "term", "week", "resid", "transformed", "segment"
    )


def compute_segment_variance(segmented_df: DataFrame) -> DataFrame:
    """Compute the week range and the variance of raw and transformed residuals per term and segment."""
    return segmented_df.groupBy("term", "segment").agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        var_pop("resid").alias("resid_variance"),
        var_pop("transformed").alias("transformed_variance"),
    )


def shapiro_wilk(df: DataFrame, column: str, alpha: float) -> DataFrame:
    """Test `column` for normality per term. Results are null if it is constant or has too few values.

    W is the squared correlation between the sorted values and their weights. Except for the two at each
    end, the weights are scaled normal scores, so W can be computed from a few aggregates per term.
    """
    value = col(column)
    n = col("observations")
    rank = col("rank")
    score = col("score")
    depth = least(rank, n + 1 - rank)
    sums_df = (
        df.where(value.isNotNull())
        .select(
            "term",
            value,
            row_number().over(term_window().orderBy(column)).alias("rank"),
            count("*").over(term_window()).cast("int").alias("observations"),
        )
        .withColumn("score", normal_quantile((rank - 0.375) / (n + 0.25)))
        .groupBy("term", "observations")
        .agg(
            sqrt(F.sum(score * score)).alias("norm"),
            F.sum(when(depth > 2, score * score)).alias("inner_squares"),
            F.sum(when(depth > 2, score * value)).alias("inner_product"),
            *(F.max(when(depth == i, score)).alias(f"score_{i}") for i in (1, 2)),
            *(
                F.sum(when(depth == i, signum(score) * value)).alias(f"range_{i}")
                for i in (1, 2)
            ),
            var_pop(value).alias("variance"),
        )
    )
    outer_weight_expr = try_divide("score_1", "norm") + evaluate_polynomial(
        OUTERMOST_WEIGHT_COEFFS, 1 / sqrt(n)
    )
    second_weight_expr = try_divide("score_2", "norm") + evaluate_polynomial(
        SECOND_WEIGHT_COEFFS, 1 / sqrt(n)
    )
    outer_weight = col("outermost")
    second_weight = col("second")
    inner_scale = sqrt(
        try_divide(
            1 - 2 * outer_weight * outer_weight - 2 * second_weight * second_weight,
            "inner_squares",
        )
    )
    weighted_sum = (
        outer_weight * col("range_1")
        + second_weight * col("range_2")
        + inner_scale * col("inner_product")
    )
    is_testable = (n >= MIN_SAMPLE_SIZE) & (col("range_1") >= EPSILON)
    w = when(
        is_testable,
        least(
            try_divide(weighted_sum * weighted_sum, n * col("variance")), lit(1 - 1e-15)
        ),
    )
    z = (
        log(1 - col("statistic")) - evaluate_polynomial(NULL_MEAN_COEFFS, log(n))
    ) / exp(evaluate_polynomial(NULL_LOG_STD_COEFFS, log(n)))
    return (
        sums_df.withColumns(
            {"outermost": outer_weight_expr, "second": second_weight_expr}
        )
        .select("term", "observations", w.alias("statistic"))
        .withColumn("p_value", normal_survival(z))
        .withColumn("is_normal", col("p_value") >= alpha)
    )


def _compute_statistic_per_term(
    df: DataFrame, value_col: str, label_col: str, statistic_fn: Callable
) -> DataFrame:
    """Apply `statistic_fn` to each term's values and labels, returning (term, observations, statistic).

    The order of the values is not guaranteed. A term has at most one value per week, so the collected
    arrays do not grow with the number of posts.
    """
    value = col(value_col).cast("double")
    labels = collect_list(when(value.isNotNull(), col(label_col))).alias("labels")
    grouped_df = df.groupBy("term").agg(collect_list(value).alias("values"), labels)
    statistic = compute_row_statistic(statistic_fn, "values", "labels")
    return grouped_df.select(
        "term", size("values").alias("observations"), statistic.alias("statistic")
    )


def _compute_doubled_ranks(
    values: np.ndarray, segment_ids: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Rank the absolute deviations from each segment's median, doubling the ranks so tie averages are integers."""
    sorted_values = values[np.lexsort((values, segment_ids))]
    starts = np.cumsum(sizes) - sizes
    medians = (
        sorted_values[starts + (sizes - 1) // 2] + sorted_values[starts + sizes // 2]
    ) / 2
    deviations = np.rint(np.abs(values - medians[segment_ids]) / EPSILON)
    _, inverse_indices, tie_counts = np.unique(
        deviations, return_inverse=True, return_counts=True
    )
    return (2 * np.cumsum(tie_counts) - tie_counts + 1)[inverse_indices]


def fligner_killeen(
    segmented_df: DataFrame, column: str, num_segments: int, alpha: float
) -> DataFrame:
    """Test `column` for equal variance across segments, per term.

    Ranks the absolute deviations from the segment medians across the whole term, then compares the
    segments' mean normal scores. Results are null if a segment is empty or all deviations are equal.
    """
    normal_scores_cache = {}

    def compute_statistic(values: np.ndarray, labels: np.ndarray) -> float | None:
        n, (_, segment_ids, sizes) = len(values), np.unique(
            labels, return_inverse=True, return_counts=True
        )
        if not n or len(sizes) != num_segments:
            return None
        if n not in normal_scores_cache:
            normal_scores_cache[n] = np.vectorize(NormalDist().inv_cdf)(
                0.5 + np.arange(2 * n + 1) / (4 * (n + 1))
            )
        scores = normal_scores_cache[n][
            _compute_doubled_ranks(values, segment_ids, sizes)
        ]
        centred = scores - scores.mean()
        ss_between = (np.bincount(segment_ids, centred) ** 2 / sizes).sum()
        ss_total = centred @ centred
        return (n - 1) * ss_between / ss_total if ss_total > EPSILON else None

    return (
        _compute_statistic_per_term(segmented_df, column, "segment", compute_statistic)
        .withColumn("p_value", chi_squared_survival(col("statistic"), num_segments - 1))
        .withColumn("has_equal_spread", col("p_value") >= alpha)
    )


def ljung_box(df: DataFrame, column: str, lags: int, alpha: float) -> DataFrame:
    """Test `column` for autocorrelation at lags of up to `lags` weeks, per term.

    Results are null if it is constant or has at most `lags` values.
    """

    def compute_statistic(values: np.ndarray, weeks: np.ndarray) -> float | None:
        n = len(values)
        if n <= lags:
            return None
        centred = values[np.argsort(weeks, kind="stable")]
        centred -= centred.mean()
        weighted_sum = sum(
            (centred[lag:] @ centred[:-lag]) ** 2 / (n - lag)
            for lag in range(1, lags + 1)
        )
        return (
            None
            if np.abs(centred).max() < EPSILON
            else n * (n + 2) * weighted_sum / (centred @ centred) ** 2
        )

    return (
        _compute_statistic_per_term(
            df.where(col(column).isNotNull()), column, "week", compute_statistic
        )
        .withColumn("p_value", chi_squared_survival(col("statistic"), lags))
        .withColumn("is_uncorrelated", col("p_value") >= alpha)
    )
