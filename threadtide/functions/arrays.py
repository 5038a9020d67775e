"""Array and nested literal expressions evaluated in the JVM."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    collect_list,
    concat,
    explode,
    flatten,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal instead of one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap `value` in a generator so Spark does not inline it into downstream filters and projections."""
    return explode(array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it at every reference."""
    return get(transform(array(value), func), 0)


def collect_sorted_structs(*fields: Column | str) -> Column:
    """Aggregate a group's `fields` into an array of structs, sorted by those fields in order."""
    return sort_array(collect_list(struct(*fields)))


def total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def prefix_sums(counts: Column, length: int) -> Column:
    """Compute inclusive prefix sums over an array of `length` counts. Each pass doubles the offset."""

    def add_shifted(sums: Column, offset: Column) -> Column:
        shifted = concat(
            array_repeat(lit(0), offset), F.slice(sums, 1, length - offset)
        )
        return zip_with(sums, shifted, lambda x, y: x + y)

    offsets = array(*(lit(2**step) for step in range(length.bit_length())))
    return aggregate(
        offsets,
        transform(counts, lambda count: count + lit(0).cast("bigint")),
        add_shifted,
    )


def zero_fill_weeks(points: Column, first_week: int, last_week: int) -> Column:
    """Expand sorted (week, x) structs within `first_week`..`last_week` to a dense, zero-filled array in one pass."""
    zero = lit(0).cast("bigint")

    def get_previous_week(index: Column) -> Column:
        return coalesce(get(points, index - 1)["week"], lit(first_week - 1))

    def fill_gap_before(point: Column, index: Column) -> Column:
        gap = array_repeat(zero, point["week"] - get_previous_week(index) - 1)
        return concat(gap, array(point["x"]))

    trailing_zeros = array_repeat(zero, last_week - get_previous_week(size(points)))
    return concat(flatten(transform(points, fill_gap_before)), trailing_zeros)
