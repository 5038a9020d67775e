"""Term counting. A text's terms are its unigrams and bigrams.

Bigrams are built from `words` by default, so they skip over stop words; `pairs_from="tokens"` keeps
stop words in bigrams. A bigram never spans two texts.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    expr,
    floor,
    get,
    inline,
    lit,
    posexplode_outer,
    size,
    spark_partition_id,
    when,
)

from threadtide.functions.text import ngram_at, ngrams
from threadtide.functions.times import WeekAxis
from threadtide.operators.text import recurring, term_batches
from threadtide.operators.text.tallies import (
    explode_top_k,
    explode_zipped,
    with_value_counts,
)
from threadtide.operators.text.word_lists import WordList
from threadtide.operators.timeseries import series
from threadtide.scaling.ranking import top_n

# The error of a frequent-items sketch is at most this factor times the stream length divided by the
# number of items tracked.
SKETCH_ERROR_FACTOR = 3.5
# Number of sketches merged by one task before the final merge.
SKETCH_FAN_IN = 512


def occurrences(
    tokenized: DataFrame, keep: Sequence[str], pairs_from: str = "words"
) -> DataFrame:
    """Return one row per occurrence of a `term`, with the `keep` columns."""
    position = col("position")
    unigram_and_bigram = array(
        get("words", position), ngram_at(col(pairs_from), position)
    )
    longer_array = when(size(pairs_from) > size("words"), col(pairs_from)).otherwise(
        col("words")
    )
    return (
        tokenized.select("*", posexplode_outer(longer_array).alias("position", "piece"))
        .select(*keep, explode(unigram_and_bigram).alias("term"))
        .where(col("term").isNotNull())
    )


def with_terms(tokenized: DataFrame, pairs_from: str = "words") -> DataFrame:
    """Add the array `terms`: unigrams followed by bigrams, each in text order."""
    return tokenized.withColumn("terms", concat("words", ngrams(col(pairs_from))))


def counts_per_text(
    tokenized: DataFrame, keep: Sequence[str], only: WordList
) -> DataFrame:
    """Return one row per text and `term` in `only`, with its `occurrences` in that text. Counting needs no shuffle."""
    arrays = {"term": "terms", "occurrences": col("counts").cast("array<bigint>")}
    if only.stored.fits_broadcast:
        matched = tokenized.withColumn(
            "_tally",
            term_batches.count_lookup_values(
                only.stored.frame.selectExpr("word", "word AS term")
            ),
        )
        return explode_zipped(
            matched.withColumns({"terms": "_tally.values", "counts": "_tally.counts"}),
            keep,
            **arrays,
        )
    term_counts = with_value_counts(
        only.prune(with_terms(tokenized), "terms"), col("terms"), "terms", "counts"
    )
    return only.keep_rows(explode_zipped(term_counts, keep, **arrays), "term")


def top_per_text(tokenized: DataFrame, keep: Sequence[str], limit: int) -> DataFrame:
    """Return (`keep`, place, term, occurrences) for each text's `limit` most frequent terms, without a shuffle."""
    term_counts = with_value_counts(
        with_terms(tokenized), col("terms"), "terms", "counts"
    )
    return explode_top_k(
        term_counts, keep, limit, occurrences="counts", term="terms"
    ).select(*keep, "place", "term", "occurrences")


def weekly_counts(
    tokenized: DataFrame,
    pairs_from: str = "words",
    *,
    min_total: int = 1,
    min_weeks: int = 1,
    tasks: int = 1,
) -> DataFrame:
    """Return (week, term, occurrences). Map-side aggregation keeps frequent terms from causing skew.

    Terms with fewer than `min_total` occurrences, or in fewer than `min_weeks` weeks, are dropped.
    With multiple `tasks`, they are dropped before being materialized as rows.
    """
    has_threshold = min_total > 1 or min_weeks > 1
    if has_threshold and tasks > 1:
        parallelism = tokenized.sparkSession.sparkContext.defaultParallelism
        return recurring.count(
            tokenized, pairs_from, min_total, min_weeks, max(tasks, parallelism)
        )

    term_occurrences = occurrences(tokenized, ["week"], pairs_from)
    counts = term_occurrences.groupBy("week", "term").agg(
        F.count("*").alias("occurrences")
    )
    term_window = Window.partitionBy("term")
    is_recurring = (F.sum("occurrences").over(term_window) >= min_total) & (
        F.count("*").over(term_window) >= min_weeks
    )
    return (
        counts.withColumn("recurs", is_recurring).where("recurs").drop("recurs")
        if has_threshold
        else counts
    )


def weekly_series(
    tokenized: DataFrame, axis: WeekAxis, *, min_total: int = 1, tasks: int = 1
) -> DataFrame:
    """Return (term, counts), with each term's `weekly_counts` as a zero-filled array over `axis`.

    Bucketed counting already co-locates each term's weeks, so that path avoids exploding them into rows.
    """
    if min_total > 1 and tasks > 1:
        parallelism = tokenized.sparkSession.sparkContext.defaultParallelism
        return recurring.series(tokenized, axis, min_total, max(tasks, parallelism))
    return series.from_counts(
        weekly_counts(tokenized, min_total=min_total), axis, min_total
    ).select("term", "counts")


def totals(tokenized: DataFrame) -> DataFrame:
    """Return (term, total), counted across all texts."""
    return occurrences(tokenized, []).groupBy("term").agg(F.count("*").alias("total"))


def top_terms_by_variance(counts: DataFrame, axis: WeekAxis, limit: int) -> DataFrame:
    """Return the terms with the highest population variance of weekly counts, treating missing weeks as 0.

    Sums of squares use exact decimals, so rounding cannot affect ties and large counts don't overflow.
    """
    count = col("occurrences").cast("decimal(18,0)")
    total = col("total").cast("decimal(18,0)")
    moments = (
        counts.where(axis.holds(col("week")))
        .groupBy("term")
        .agg(F.sum("occurrences").alias("total"), F.sum(count * count).alias("squares"))
        .withColumn("spread", col("squares") * axis.weeks - total * total)
    )
    return top_n(moments, [desc("spread"), "term"], limit).select(
        "place",
        "term",
        "total",
        (col("total") / axis.weeks).alias("mean"),
        (col("spread").cast("double") / axis.weeks**2).alias("variance"),
    )


def heavy_hitters(tokenized: DataFrame, min_support: float, error: float) -> DataFrame:
    """Estimate counts of terms with relative frequency at least `min_support`, to within `error` of all occurrences.

    Each task keeps one fixed-size Misra-Gries sketch, and only sketches are shuffled. Estimates
    never undercount, so no term above `min_support` is missed.
    """
    sketch_size = 2 ** math.ceil(math.log2(SKETCH_ERROR_FACTOR / error))
    merge_exprs = [
        expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
        F.sum("all_occurrences").alias("all_occurrences"),
    ]
    sketch = (
        occurrences(tokenized, [])
        .groupBy(spark_partition_id().alias("task"))
        .agg(
            expr(f"approx_top_k_accumulate(term, {sketch_size})").alias("sketch"),
            F.count("*").alias("all_occurrences"),
        )
        .groupBy(floor(col("task") / SKETCH_FAN_IN))
        .agg(*merge_exprs)
        .groupBy(lit("all"))
        .agg(*merge_exprs)
    )
    max_candidates = min(sketch_size, math.ceil(1 / max(min_support - error, error)))
    return (
        sketch.select(
            inline(expr(f"approx_top_k_estimate(sketch, {max_candidates})")),
            "all_occurrences",
        )
        .toDF("term", "estimate", "all_occurrences")
        .where(col("estimate") >= (min_support - error / 10) * col("all_occurrences"))
    )
