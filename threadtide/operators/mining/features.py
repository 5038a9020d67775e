"""Convert documents to MLlib feature vectors. A document is a row with a `words` array."""

from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.feature import IDF, CountVectorizer, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    lit,
    pmod,
    struct,
    transform,
    unwrap_udt,
    xxhash64,
)

from threadtide.scaling.checkpoints import Stored, store
from threadtide.scaling.ranking import with_row_number

# Limits the size of a fitted model, which MLlib holds entirely in memory and sends to every executor.
MAX_FEATURES = 2**18


@dataclass(frozen=True)
class Features:
    """A vectorized corpus, ready for model fitting.

    vectors: documents with a nonzero vector, with `features` in place of `words`
    documents, stored_bytes: row count and approximate memory size of `vectors`
    blank: documents with an all-zero vector, without `words`
    vocabulary: (index, word, total) rows mapping each feature index to its word
    size: vector dimension
    """

    vectors: DataFrame
    documents: int
    stored_bytes: int
    blank: DataFrame
    vocabulary: DataFrame
    size: int


def _count_words(documents: DataFrame) -> DataFrame:
    words = documents.select(explode_outer("words").alias("word")).dropna()
    return words.groupBy("word").agg(count("*").alias("total"))


def _build_count_vectorizer(terms_df: DataFrame, vocab_size: int) -> Transformer:
    """Build a transformer from `keys` to a `counts` vector with one feature for each of the `vocab_size` terms."""
    if not vocab_size:
        return HashingTF(inputCol="keys", outputCol="counts", numFeatures=1)
    # If fitted on the documents, MLlib would collect the top keys from every task and break ties
    # nondeterministically. Here it only assigns indices to the preselected keys.
    sorted_df = terms_df.repartition(1).sortWithinPartitions("word")
    return CountVectorizer(
        inputCol="keys", outputCol="counts", vocabSize=vocab_size
    ).fit(sorted_df)


def _vectorize(
    documents: DataFrame, keys: Column, terms: Stored, with_idf: bool
) -> Features:
    """Vectorize each document's `keys` using the vocabulary `terms` (key, word, total). Documents are not shuffled."""
    terms_df = terms.frame.withColumn("keys", array("key"))
    vectorizer = _build_count_vectorizer(terms_df, terms.rows)
    vocabulary = vectorizer.transform(terms_df).select(
        unwrap_udt("counts")["indices"][0].alias("index"), "word", "total"
    )

    counts_df = vectorizer.transform(documents.withColumn("keys", keys)).drop(
        "words", "keys"
    )
    if with_idf and terms.rows:
        vectors = (
            IDF(inputCol="counts", outputCol="features")
            .fit(counts_df)
            .transform(counts_df)
            .drop("counts")
        )
    else:
        vectors = counts_df.withColumnRenamed("counts", "features")
    is_zero = coalesce(array_max(unwrap_udt("features")["values"]), lit(0)) == 0
    stored = store(vectors, usable=count_if(~is_zero))
    nonzero_df = stored.frame.where(~is_zero)
    zero_vector_df = stored.frame.where(is_zero).drop("features")
    return Features(
        nonzero_df,
        stored.figures["usable"],
        stored.size,
        zero_vector_df,
        vocabulary,
        terms.rows,
    )


def vectorize_all_words(
    documents: DataFrame, *, with_idf: bool = False, slots: int = MAX_FEATURES
) -> Features:
    """Build term frequency vectors over all words, weighted by ln((N+1)/(df+1)) if `with_idf` is set.

    Words are hashed into `slots` buckets, each labelled with its most frequent word. Empty buckets
    are omitted from the vectors.
    """

    def hash_bucket(word: Column) -> Column:
        return pmod(xxhash64(word), lit(slots)).cast("string")

    top_word = F.min(struct(-col("total"), "word"))["word"].alias("word")
    buckets = (
        _count_words(documents)
        .groupBy(hash_bucket(col("word")).alias("key"))
        .agg(top_word, F.sum("total").alias("total"))
    )
    return _vectorize(
        documents, transform("words", hash_bucket), store(buckets), with_idf
    )


def vectorize_top_words(
    documents: DataFrame, *, with_idf: bool = False, words: int = MAX_FEATURES
) -> Features:
    """Like `vectorize_all_words`, but keep only the `words` most frequent terms, each as its own feature.

    Intended for models whose results are reported per word rather than per document.
    """
    top_words = with_row_number(_count_words(documents), [desc("total"), "word"]).where(
        col("place") <= words
    )
    return _vectorize(
        documents,
        col("words"),
        store(top_words.withColumn("key", col("word"))),
        with_idf,
    )
