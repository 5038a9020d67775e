"""Probability functions that Spark SQL lacks, evaluated on Arrow batches."""

import math
from collections.abc import Callable, Sequence
from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, exp, lit, sqrt


def evaluate_polynomial(coefficients: Sequence[float], x: Column) -> Column:
    """Evaluate a polynomial at `x`, with `coefficients` in ascending order of degree."""
    return sum(
        coefficient * F.pow(x, power) for power, coefficient in enumerate(coefficients)
    )


def _apply_to_distinct_values(func: Callable[[float], float], column: Column) -> Column:
    @arrow_udf("double")
    def apply(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        results = [func(value) for value in encoded.dictionary.to_pylist()]
        return pa.array(results, pa.float64()).take(encoded.indices)

    return apply(column.cast("double"))


def normal_survival(z: Column) -> Column:
    """Compute the standard normal survival function, P(Z > `z`)."""
    return _apply_to_distinct_values(math.erfc, z / math.sqrt(2)) / 2


def normal_quantile(probability: Column) -> Column:
    """Compute the standard normal inverse CDF for a `probability` in (0, 1)."""
    return _apply_to_distinct_values(NormalDist().inv_cdf, probability)


def chi_squared_survival(statistic: Column, degrees_of_freedom: int) -> Column:
    """Compute the chi-squared survival function, P(X > `statistic`), using its finite series expansion."""
    half_statistic = statistic / 2
    tail_probability = (
        2 * normal_survival(sqrt(statistic)) if degrees_of_freedom % 2 else lit(0.0)
    )
    for k in range(degrees_of_freedom % 2, degrees_of_freedom, 2):
        tail_probability += (
            F.pow(half_statistic, k / 2) * exp(-half_statistic) / math.gamma(k / 2 + 1)
        )
    return tail_probability
