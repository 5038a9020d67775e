"""Regex matches with their offsets and surrounding context, as array columns.

Offsets are zero-based code point positions, and ends are exclusive. No step rescans the text for
each match, so one long text with many matches costs no more than many short texts.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    floor,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from threadtide.functions.arrays import bind_once

CHARS_BEFORE, CHARS_AFTER = 32, 12
UTF32_BYTES = 4
UTF32_BOM = b"\x00\x00\xfe\xff"


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan in O(log n) passes, doubling the stride on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def run_scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(initial) + 1))), initial, scan_step
        )

    return bind_once(numbers, run_scan)


def find_all(text: Column, pattern: str) -> Column:
    """Return (start, end, value, before, after) structs for the leftmost non-overlapping matches of `pattern`.

    Returns null if nothing matches. The `before` and `after` context never extends into a neighbouring match.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            return struct(
                (end - length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                right(gaps[index], lit(CHARS_BEFORE)).alias("before"),
                left(gaps[index + 1], lit(CHARS_AFTER)).alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(_prefix_scan(segment_lengths, operator.add), build_match)

    def locate_if_matched(values: Column) -> Column:
        return when(
            size(values) > 0,
            bind_once(split(text, pattern), lambda gaps: locate_matches(values, gaps)),
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), locate_if_matched)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each of `spans` (kind, start, end) in `text` with `[KIND]`. Overlapping spans are merged into the first."""

    def rebuild_text(utf32: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so positions map to byte offsets. The BOM stops a U+FEFF in the text being read as one.
            segment = substring(
                utf32, UTF32_BYTES * start + 1, UTF32_BYTES * (end - start)
            )
            return decode(concat(lit(UTF32_BOM), segment), "UTF-32")

        def redact_span(span: Column, index: Column) -> Column:
            previous_end = coalesce(get(max_ends, index - 1), lit(0))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= previous_end,
                concat(slice_text(previous_end, span["start"]), placeholder),
            )

        trailing_text = slice_text(element_at(max_ends, -1), length(text))
        return concat(
            array_join(transform(sorted_spans, redact_span), ""), trailing_text
        )

    def redact_text(sorted_spans: Column) -> Column:
        return bind_once(
            _prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: bind_once(
                encode(text, "UTF-32"),
                lambda utf32: rebuild_text(utf32, sorted_spans, max_ends),
            ),
        )

    def to_sort_key(span: Column) -> Column:
        fields = {
            "start": span["start"],
            "shortness": -span["end"],
            "end": span["end"],
            "kind": span["kind"],
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    return when(
        size(spans) > 0,
        bind_once(sort_array(transform(spans, to_sort_key)), redact_text),
    ).otherwise(text)
