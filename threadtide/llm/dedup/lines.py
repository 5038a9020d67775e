"""Remove exact and near-duplicate lines across a corpus, such as banners, footers and copied paragraphs.

Lines are keyed by a 64-bit hash, so exact duplicates are removed without shuffling their text. Text
is only shuffled for distinct lines that share a MinHash bucket with another line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from threadtide.functions.arrays import bind_once
from threadtide.llm.common.batches import limit_arrow_batch_bytes
from threadtide.llm.common.documents import (
    WORD_PATTERN,
    left_join_as_struct,
    document_key,
    sanitize_utf8,
    unused_column_name,
)
from threadtide.llm.common.union_find import with_component, with_min_member
from threadtide.llm.dedup.line_links import group_lines
from threadtide.llm.dedup.minhash import LineMatchRule, find_shared_buckets
from threadtide.scaling.checkpoints import store
from threadtide.scaling.joins import lookup_join


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return (document, number, line, line_key) for each line that contains a word."""
    lines = docs.select(
        document_key().alias("document"), sanitize_utf8("text").alias("text")
    ).select("document", posexplode(split("text", "\n")).alias("number", "line"))
    return lines.where(col("line").rlike(WORD_PATTERN)).withColumn(
        "line_key", xxhash64("line")
    )


def _find_duplicate_lines(docs: DataFrame, rule: LineMatchRule) -> DataFrame:
    """Return (key, numbers): each affected document's key and the line numbers to remove from it."""
    lines = _explode_lines(docs)
    occurrences = store(
        lines.select(struct("document", "number").alias("place"), "line_key")
    )
    line_texts = lines.select("line_key", "line")
    memberships = find_shared_buckets(line_texts, occurrences.rows, rule)
    candidates = store(
        memberships.groupBy("line_key").agg(collect_set("bucket").alias("buckets"))
    )
    candidate_texts = lookup_join(
        line_texts, candidates.frame.select("line_key"), "line_key"
    )
    candidate_counts = candidate_texts.groupBy("line_key", "line").agg(
        count("*").alias("copies")
    )
    components = group_lines(
        store(candidate_counts.join(candidates.frame, "line_key")), rule
    )
    return (
        with_min_member(
            with_component(occurrences.frame, "line_key", components), "place"
        )
        .where(col("place") != col("first"))
        .groupBy(col("place.document").alias("key"))
        .agg(collect_set("place.number").alias("numbers"))
    )


def _drop_lines_by_number(text: Column, line_numbers: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), size(lines) - 1), line_numbers),
            lambda index: lines[index],
        )

    return array_join(bind_once(split(text, "\n"), get_remaining_lines), "\n")


def dedup_lines(
    docs: DataFrame,
    rule: LineMatchRule = LineMatchRule(),
    counted_in: str = "n_lines_removed",
) -> DataFrame:
    """Return every row of `docs` with duplicate lines removed from `text` and their count in `counted_in`.

    Lines are split on line feeds and compared after trimming and lowercasing. In each connected
    component of matching lines, the first occurrence is kept, ordered by doc_id (nulls last) and
    then by position. Lines without words and null texts are preserved. A document may end up empty.

    Rows with the same ID and text are treated as one document and get the same result. Other columns
    are preserved, an existing `counted_in` column is overwritten, and empty input gives empty output.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    temp_column_name = unused_column_name(docs) + counted_in
    line_numbers = col(temp_column_name)
    return (
        left_join_as_struct(docs, document_key(), _find_duplicate_lines(docs, rule))
        .select(col("numbers").alias(temp_column_name), "row.*")
        .withColumn(
            "text",
            when(line_numbers.isNull(), col("text")).otherwise(
                _drop_lines_by_number(col("text"), line_numbers)
            ),
        )
        .withColumn(
            counted_in, coalesce(array_size(line_numbers), lit(0)).cast("bigint")
        )
        .drop(temp_column_name)
    )
