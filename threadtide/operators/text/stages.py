"""Text processing steps as MLlib transformers, for use in a `pyspark.ml.Pipeline`.

They compose with MLlib's `StopWordsRemover`, `CountVectorizer` and `IDF`, are saved and loaded
with the fitted model, and run in the JVM.
"""

from pyspark import keyword_only
from pyspark.ml import Pipeline, Transformer
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat

from threadtide.functions.text import clean_words, ngrams
from threadtide.operators.text.tokens import TokenRule
from threadtide.operators.text.word_lists import WordList
from threadtide.scaling.limits import INLINE_WORDS


class _ColumnStage(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Base class for transformers with one input column and one output column."""


class WordTokenizer(_ColumnStage):
    """Splits text into lowercase words without ASCII punctuation. Null input yields an empty array."""

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), clean_words(col(self.getInputCol()))
        )


class WordFilter(_ColumnStage):
    """Drops short or non-alphabetic words, optionally inserting a placeholder if none remain."""

    minLength = Param(
        Params._dummy(),
        "minLength",
        "fewest characters of a word",
        TypeConverters.toInt,
    )
    lettersOnly = Param(
        Params._dummy(),
        "lettersOnly",
        "keep only words made of letters",
        TypeConverters.toBoolean,
    )
    placeholder = Param(
        Params._dummy(),
        "placeholder",
        "the word of a wordless text",
        TypeConverters.toString,
    )

    @keyword_only
    def __init__(
        self,
        *,
        inputCol: str | None = None,
        outputCol: str | None = None,
        minLength: int = 1,
        lettersOnly: bool = False,
        placeholder: str | None = None,
    ):
        super().__init__()
        self._setDefault(minLength=1, lettersOnly=False, placeholder=None)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rule = TokenRule(
            min_length=self.getOrDefault(self.minLength),
            letters_only=self.getOrDefault(self.lettersOnly),
            placeholder=self.getOrDefault(self.placeholder),
        )
        return dataset.withColumn(
            self.getOutputCol(),
            rule.or_placeholder(rule.well_formed(col(self.getInputCol()))),
        )


class NGramGenerator(_ColumnStage):
    """Expands words into terms: unigrams, then bigrams, and so on up to n-grams of length `maxWords`."""

    maxWords = Param(
        Params._dummy(), "maxWords", "most words of a term", TypeConverters.toInt
    )

    @keyword_only
    def __init__(
        self,
        *,
        inputCol: str | None = None,
        outputCol: str | None = None,
        maxWords: int = 2,
    ):
        super().__init__()
        self._setDefault(maxWords=2)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        words = col(self.getInputCol())
        ngram_arrays = [
            ngrams(words, n) for n in range(2, self.getOrDefault(self.maxWords) + 1)
        ]
        return dataset.withColumn(self.getOutputCol(), concat(words, *ngram_arrays))


def build_tfidf_pipeline(
    text_col: str, stop_words: WordList, num_features: int, min_df: int
) -> Pipeline:
    """Build a pipeline that derives `terms` and L2-normalized, hashed TF-IDF `features` from `text_col`."""
    if stop_words.inlined is None:
        raise ValueError(
            f"a saved pipeline holds its stop words; raise {INLINE_WORDS.key} to allow so many"
        )
    return Pipeline(
        stages=[
            WordTokenizer(inputCol=text_col, outputCol="tokens"),
            StopWordsRemover(
                inputCol="tokens",
                outputCol="kept",
                stopWords=stop_words.inlined,
                caseSensitive=True,
            ),
            WordFilter(
                inputCol="kept", outputCol="words", minLength=2, placeholder="none"
            ),
            NGramGenerator(inputCol="words", outputCol="terms"),
            HashingTF(inputCol="terms", outputCol="counts", numFeatures=num_features),
            IDF(inputCol="counts", outputCol="weighted", minDocFreq=min_df),
            Normalizer(inputCol="weighted", outputCol="features"),
        ]
    )
