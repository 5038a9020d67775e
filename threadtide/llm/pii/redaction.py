"""PII detection and redaction for documents. Each row is processed independently, with no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from threadtide.functions.arrays import with_optimizer_barrier, bind_once
from threadtide.llm.common.documents import string_or_empty, unused_column_name
from threadtide.llm.pii.candidates import (
    kind_order,
    find_pattern_matches,
    generate_candidates,
)
from threadtide.llm.pii.matches import replace_spans
from threadtide.llm.pii.model import Detector
from threadtide.llm.pii.patterns import BASE_PATTERNS


def _make_span(kind: Column, match: Column, probability: Column) -> Column:
    """Build a span struct. The field order determines how spans are sorted."""
    return struct(
        kind_order(kind).alias("order"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        probability.alias("probability"),
        kind.alias("kind"),
    )


def _find_base_spans(text: Column) -> Column:
    def make_span_if_valid(pattern_index: int, match: Column) -> Column:
        pattern = BASE_PATTERNS[pattern_index]
        return when(
            pattern.is_valid(match["value"]),
            _make_span(lit(pattern.kind), match, lit(None)),
        )

    return F.filter(
        find_pattern_matches(text, BASE_PATTERNS, make_span_if_valid),
        lambda span: span.isNotNull(),
    )


def _find_detector_spans(text: Column, detector: Detector) -> Column:
    scored = transform(
        generate_candidates(text),
        lambda match: _make_span(
            match["kind"], match, detector.probability(match["features"])
        ),
    )
    return F.filter(
        scored, lambda span: span["probability"] >= detector.threshold(span["kind"])
    )


def find_pii_spans(text: Column, detector: Detector) -> Column:
    """Return an array of PII spans (start, end, probability, kind), sorted by kind and then position.

    Includes every valid base pattern match, with a null probability as it is not scored, and every
    candidate that meets the detector's threshold. Spans are deduplicated but may overlap.
    """

    def deduplicate(spans: Column) -> Column:
        def is_first_occurrence(span: Column, index: Column) -> Column:
            return ~span.dropFields("probability").eqNullSafe(
                get(spans, index - 1).dropFields("probability")
            )

        return transform(
            F.filter(spans, is_first_occurrence), lambda span: span.dropFields("order")
        )

    return bind_once(
        sort_array(
            concat(_find_base_spans(text), _find_detector_spans(text, detector))
        ),
        deduplicate,
    )


def detect_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return (doc_id, spans) for every row of `docs`, including duplicates. See `find_pii_spans`.

    A null text has no spans, and other columns are ignored.
    """
    return docs.select(
        "doc_id",
        with_optimizer_barrier(find_pii_spans(string_or_empty("text"), detector)).alias(
            "spans"
        ),
    )


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace PII in the `text` column with placeholders such as `[EMAIL]` and `[PHONE]`.

    All rows and columns are preserved. Null texts and texts without PII are unchanged.
    """
    spans_column = unused_column_name(docs)
    with_spans_df = docs.withColumn(
        spans_column,
        with_optimizer_barrier(find_pii_spans(string_or_empty("text"), detector)),
    )
    return with_spans_df.withColumn(
        "text", replace_spans(col("text"), col(spans_column))
    ).drop(spans_column)
