"""Statistical tests of each frequent term's trend and residuals.

Residuals come from `term_series.decompose_additive`. Tests are evaluated at significance level `alpha`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from threadtide.operators.diagnostics import power_transforms, residuals, stationarity
from threadtide.operators.diagnostics.mann_kendall import mann_kendall
from threadtide.operators.timeseries import stl
from threadtide.operators.timeseries.decomposition import PERIOD
from threadtide.plans.corpus import Corpus
from threadtide.plans.term_series import decompose_additive, stl_decomposition

ALPHA = 0.05
SEGMENTS = 5
DECOMPOSITIONS = {
    "classical": decompose_additive,
    "stl": stl_decomposition,
    "stl_logs": partial(stl_decomposition, logs=True),
}


def mann_kendall_trends(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Test each term for a monotonic trend (Mann-Kendall).

    `s` is the number of increasing minus decreasing pairs of weeks. `direction` is "increasing",
    "decreasing" or "no trend", at the 5% significance level.

    Columns: term, s, var_s, z, tau, direction
    """
    return mann_kendall(Corpus(spark, data_dir, **options).frequent_series())


def seasonal_mann_kendall_trends(
    spark: SparkSession, data_dir: str, *, period: int = PERIOD, **options
) -> DataFrame:
    """Test each term for a monotonic trend, comparing only the same week across years (seasonal Mann-Kendall).

    Columns: term, s, var_s, z, direction
    """
    return mann_kendall(
        Corpus(spark, data_dir, **options).frequent_series(), period
    ).drop("tau")


def trend_stationarity_test(
    spark: SparkSession,
    data_dir: str,
    *,
    period: int = PERIOD,
    max_lags: int = PERIOD,
    alpha: float = ALPHA,
    **options,
) -> DataFrame:
    """Test each term's STL trend for stationarity (augmented Dickey-Fuller).

    The regression includes a constant, and the lag order is selected by AIC. All results are null for a
    perfectly linear trend.

    Columns: term, statistic, p_value, lags_used, observations, critical_1, critical_5, critical_10,
    is_stationary
    """
    components_df = stl.with_components(
        Corpus(spark, data_dir, **options).frequent_series(), stl.Stl(period)
    )
    return stationarity.dickey_fuller(components_df, "trends", max_lags, alpha)


def residual_segments(
    spark: SparkSession, data_dir: str, *, segments: int = SEGMENTS, **options
) -> DataFrame:
    """Compute the variance of each term's raw and transformed residuals in consecutive time segments.

    The transform is the reciprocal cube root. Variance that grows over time makes burst detection too
    sensitive in later years.

    Columns: term, segment, first_week, last_week, resid_variance, transformed_variance
    """
    return residuals.compute_segment_variance(
        residuals.assign_segments(
            decompose_additive(spark, data_dir, **options), segments
        )
    )


def residual_equal_spread_test(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = SEGMENTS,
    alpha: float = ALPHA,
    **options,
) -> DataFrame:
    """Test each term's transformed residuals for equal variance across segments (Fligner-Killeen).

    Columns: term, observations, statistic, p_value, has_equal_spread
    """
    segmented = residuals.assign_segments(
        decompose_additive(spark, data_dir, **options), segments
    )
    return residuals.fligner_killeen(segmented, "transformed", segments, alpha)


def residual_normality_test(
    spark: SparkSession,
    data_dir: str,
    *,
    method: str = "classical",
    transformed: bool = False,
    alpha: float = ALPHA,
    **options,
) -> DataFrame:
    """Test each term's residuals for normality (Shapiro-Wilk), which sigma-based thresholds assume.

    With `transformed`, tests their reciprocal cube roots instead. Set `method` to "stl" or "stl_logs" to
    use the residuals of `term_series.stl_decomposition` on raw or log-transformed counts, respectively.

    Columns: term, observations, statistic, p_value, is_normal
    """
    residuals_df = residuals.with_transformed_residuals(
        DECOMPOSITIONS[method](spark, data_dir, **options)
    )
    return residuals.shapiro_wilk(
        residuals_df, "transformed" if transformed else "resid", alpha
    )


def residual_autocorrelation_test(
    spark: SparkSession,
    data_dir: str,
    *,
    lags: int = 10,
    alpha: float = ALPHA,
    **options,
) -> DataFrame:
    """Test whether each term's residuals are white noise or autocorrelated (Ljung-Box).

    Columns: term, observations, statistic, p_value, is_uncorrelated
    """
    return residuals.ljung_box(
        decompose_additive(spark, data_dir, **options), "resid", lags, alpha
    )


def residual_power_transforms(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Fit the Box-Cox and Yeo-Johnson lambdas that bring each term's residuals closest to normality.

    Box-Cox is fitted to the residuals plus `shift`, which makes them positive. The lambdas are undefined
    for constant residuals.

    Columns: term, shift, boxcox_lambda, yeojohnson_lambda
    """
    return power_transforms.fit(decompose_additive(spark, data_dir, **options))
