"""Vocabulary indexing, and encoding of texts and weeks as sparse count vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    struct,
    when,
)

from threadtide.operators.text import term_batches, terms
from threadtide.operators.text.tallies import with_value_counts
from threadtide.scaling.checkpoints import Stored, store
from threadtide.scaling.joins import lookup_join
from threadtide.scaling.lookups import lookup_array_values
from threadtide.scaling.ranking import with_row_number

MAX_TERMS = 2**20
MIN_WEEKS = 10
MIN_TOTAL = 200


def index_by_frequency(
    stats: DataFrame | Stored, key_col: str, index_col: str, limit: int
) -> DataFrame:
    """Keep the top `limit` rows by descending `total`, then `key_col`, and add their 0-based rank as `index_col`."""
    ranked = with_row_number(stats, [desc("total"), key_col]).where(
        col("place") <= limit
    )
    return ranked.select((col("place") - 1).cast("int").alias(index_col), "*").drop(
        "place"
    )


def fit(
    counts: DataFrame, min_weeks: int = MIN_WEEKS, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Build a (term_id, term, total, weeks) vocabulary from terms found in at least `min_weeks` weeks of `counts`."""
    stats = counts.groupBy("term").agg(
        F.sum("occurrences").alias("total"), count("*").alias("weeks")
    )
    return index_by_frequency(
        stats.where(col("weeks") >= min_weeks), "term", "term_id", max_terms
    )


def encode(
    tokenized: DataFrame, vocabulary: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Encode each text as ascending vocabulary `term_ids` and their `counts`, retaining the `keep` columns."""
    id_lookup = store(vocabulary.select("term", "term_id"))
    if id_lookup.fits_broadcast:
        term_counts = tokenized.withColumn(
            "_tally", term_batches.count_lookup_values(id_lookup.frame)
        )
        return term_counts.select(
            *keep, col("_tally.values").alias("term_ids"), "_tally.counts"
        )
    encoded = lookup_array_values(
        terms.with_terms(tokenized).select(*keep, "terms"), "terms", id_lookup, "ids"
    )
    return with_value_counts(
        encoded, array_compact("ids"), "term_ids", "counts"
    ).select(*keep, "term_ids", "counts")


def weekly_vectors(
    counts: DataFrame, vocabulary: DataFrame, weeks: DataFrame
) -> DataFrame:
    """Build a sparse vector (`vector_size`, `term_ids`, `counts`) over the vocabulary for each row of `weeks`.

    Vector length is bounded by the vocabulary size, regardless of how many posts the week has.
    """
    id_lookup = store(vocabulary.select("term", "term_id"))
    entry = when(col("term_id").isNotNull(), struct("term_id", "occurrences"))
    return (
        lookup_join(counts, id_lookup, "term")
        .unionByName(weeks, allowMissingColumns=True)
        .groupBy("week")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(
            "week",
            lit(id_lookup.rows).cast("int").alias("vector_size"),
            col("entries.term_id").alias("term_ids"),
            col("entries.occurrences").alias("counts"),
        )
    )
