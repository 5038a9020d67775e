"""Document frequencies and TF-IDF weights. A document is a row with an array of `words`.

Only the frequencies are shuffled. Weights are computed per row, in the document's input partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    isnull,
    lit,
    log,
    pmod,
    rint,
    size,
    sort_array,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from threadtide.functions.arrays import total
from threadtide.operators.text.tallies import (
    explode_top_k,
    explode_zipped,
    with_value_counts,
)
from threadtide.scaling.checkpoints import store
from threadtide.scaling.joins import lookup_join
from threadtide.scaling.limits import broadcast_bytes
from threadtide.scaling.lookups import lookup_array_values
from threadtide.scaling.ranking import top_n, top_n_per_group

HASH_SLOTS = 2**18
# Conservative size estimate for a (word, frequency) row; determines how many common words are broadcast.
BYTES_PER_WORD = 64


def smoothed_idf(doc_freq: Column, documents: int, offset: float = 1.0) -> Column:
    """Compute offset + ln((N+1)/(df+1)). With offset 0, a word that appears in every document has zero weight."""
    return offset + log((documents + 1) / (doc_freq + 1))


def _with_null_sentinel(words: Column) -> Column:
    """Append a null sentinel to `words`, so the word count aggregation also counts the documents."""
    return concat(words, array(lit(None)))


class DocumentFrequencies:
    """The number of `documents` and the document frequency of each word, computed eagerly on construction.

    A word that appears in fewer than `min_df` documents has an IDF of 0, and therefore zero weight.
    """

    def __init__(self, documents: DataFrame, min_df: int = 1):
        self.min_df = min_df
        words = documents.select(
            explode(_with_null_sentinel(array_distinct("words"))).alias("word")
        )
        counts = words.groupBy("word").agg(count("*").alias("df"))
        self._counted = store(counts, documents=F.max("df"), postings=F.sum("df"))
        self.documents: int = self._counted.figures["documents"] or 0

    def idf(self, doc_freq: Column, offset: float = 1.0) -> Column:
        return when(doc_freq < self.min_df, 0.0).otherwise(
            smoothed_idf(doc_freq, self.documents, offset)
        )

    def table(self) -> DataFrame:
        """Return (word, df, idf) for each word."""
        return self._counted.frame.where(col("word").isNotNull()).withColumn(
            "idf", self.idf(col("df"))
        )

    def _with_dfs(self, documents: DataFrame) -> DataFrame:
        """Add `dfs`, the document frequency of each of the `words`.

        If the vocabulary is too large to broadcast, only the common words are broadcast. These fully
        cover most documents, so only the rare words of the remaining documents need a join.
        """
        if self._counted.fits_broadcast:
            return lookup_array_values(documents, "words", self._counted, "dfs")
        # At most `max_words` words can each account for 1 / `max_words` or more of all postings.
        max_words = broadcast_bytes(documents.sparkSession) // BYTES_PER_WORD
        common_words = self._counted.frame.where(
            col("df") * max_words >= self._counted.figures["postings"]
        )
        rare_words = array_compact(
            zip_with(
                "words", "dfs", lambda word, doc_freq: when(doc_freq.isNull(), word)
            )
        )
        with_common = store(
            lookup_array_values(documents, "words", common_words, "dfs").withColumn(
                "_rare", rare_words
            )
        ).frame

        def fill_doc_freq(word: Column, doc_freq: Column) -> Column:
            return coalesce(
                doc_freq,
                get("_rare_dfs", (array_position("_rare", word) - 1).cast("int")),
            )

        has_rare = size("_rare") > 0
        joined = lookup_array_values(
            with_common.where(has_rare), "_rare", self._counted, "_rare_dfs"
        )
        resolved = joined.withColumn(
            "dfs", zip_with("words", "dfs", fill_doc_freq)
        ).drop("_rare_dfs")
        return with_common.where(~has_rare).unionByName(resolved).drop("_rare")

    def weigh(
        self, documents: DataFrame, keep: Sequence[str], offset: float = 1.0
    ) -> DataFrame:
        """Return each document's `keep` columns, ascending distinct `words`, and their `tfs`, `dfs` and `weights`.

        Weights are TF times IDF, L2-normalized per document unless all are 0. Squares are summed
        in sorted order, so documents with the same tfs and dfs get bitwise-identical weights.
        """
        term_counts = with_value_counts(
            documents.select(*keep, "words"), col("words"), "words", "tfs"
        )
        raw_weights = col("_raw")
        norms = col("_lengths")
        l2_norm = sqrt(
            total(sort_array(transform(raw_weights, lambda weight: weight * weight)))
        )
        normalized = zip_with(
            raw_weights,
            norms,
            lambda weight, norm: coalesce(try_divide(weight, norm), lit(0.0)),
        )
        return (
            self._with_dfs(term_counts)
            .withColumn(
                "_raw",
                zip_with(
                    "tfs",
                    "dfs",
                    lambda term_freq, doc_freq: term_freq * self.idf(doc_freq, offset),
                ),
            )
            .withColumn("_lengths", array_repeat(l2_norm, size(raw_weights)))
            .select(*keep, "words", "tfs", "dfs", normalized.alias("weights"))
        )


def weigh(
    documents: DataFrame, keep: Sequence[str], offset: float = 1.0, min_df: int = 1
) -> DataFrame:
    """Apply `DocumentFrequencies.weigh` using frequencies computed from the same `documents`."""
    return DocumentFrequencies(documents, min_df).weigh(documents, keep, offset)


def top_words(documents: DataFrame, keep: Sequence[str], limit: int) -> DataFrame:
    """Return (`keep`, place, word, idf, weight) for the `limit` highest-weighted words of each document."""
    frequencies = DocumentFrequencies(documents)
    ranked = explode_top_k(
        frequencies.weigh(documents, keep),
        keep,
        limit,
        weight="weights",
        word="words",
        df="dfs",
    )
    return ranked.select(
        *keep, "place", "word", frequencies.idf(col("df")).alias("idf"), "weight"
    )


def top_mean_weights(documents: DataFrame, limit: int) -> DataFrame:
    """Return the words with the highest mean weight over all documents, including those without the word."""
    frequencies = DocumentFrequencies(documents)
    mean = try_divide(F.sum("weight"), lit(frequencies.documents))
    weights = explode_zipped(
        frequencies.weigh(documents, []), [], word="words", df="dfs", weight="weights"
    )
    means = weights.groupBy("word", "df").agg(mean.alias("mean_tfidf"))
    # Round the sort key so floating-point summation order does not break ties between equal means.
    sort_key = rint(log("mean_tfidf") * 1e12)
    return top_n(means, [sort_key.desc(), "word"], limit)


def group_keywords(texts: DataFrame, group_col: str, limit: int) -> DataFrame:
    """Return (`group_col`, place, word, tf, weight) for each group's top words, treating its texts as one document.

    A group may be huge, so it is never collected: its L2 norm and top words are aggregated separately.
    """
    words = texts.select(
        group_col, explode(_with_null_sentinel(col("words"))).alias("word")
    )
    counts = store(
        words.groupBy(group_col, "word").agg(count("*").alias("tf")),
        groups=count_if(isnull("word")),
    )
    frequencies = counts.frame.groupBy("word").agg(count("*").alias("df"))
    raw_weight = col("tf") * smoothed_idf(col("df"), counts.figures["groups"])
    weighted = lookup_join(counts.frame, frequencies, "word").withColumn(
        "raw", raw_weight
    )
    norms = weighted.groupBy(group_col).agg(
        sqrt(F.sum(F.pow("raw", 2))).alias("length")
    )
    return (
        top_n_per_group(weighted, [group_col], [desc("raw"), "word"], limit)
        .join(norms, group_col)
        .select(
            group_col,
            "place",
            "word",
            "tf",
            (col("raw") / col("length")).alias("weight"),
        )
    )


def hashed_features(
    documents: DataFrame, keep: Sequence[str], num_features: int = HASH_SLOTS
) -> DataFrame:
    """Return each document's `word_count` and ascending feature indices (`slots`), with `counts` and `weights`."""
    feature_indices = transform(
        "words", lambda word: pmod(xxhash64(word), lit(num_features)).cast("int")
    )
    hashed_documents = documents.select(
        *keep, size("words").alias("word_count"), feature_indices.alias("words")
    )
    weighted = weigh(hashed_documents, [*keep, "word_count"], offset=0.0)
    return weighted.drop("dfs").withColumnsRenamed({"words": "slots", "tfs": "counts"})
