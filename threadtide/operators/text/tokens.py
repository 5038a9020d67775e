"""Tokenization and lemmatization."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    size,
    when,
    zip_with,
)

from threadtide.functions import text
from threadtide.operators.text import word_batches
from threadtide.operators.text.word_lists import WordList
from threadtide.scaling.lookups import lookup_array_values

# Fallback token for texts with no words, used when every text must appear in the output.
PLACEHOLDER = "none"


@dataclass(frozen=True)
class TokenRule:
    """Settings for splitting text and filtering tokens, excluding stop word removal."""

    split: Callable[[Column], Column] = text.clean_words
    min_length: int = 1
    letters_only: bool = False
    placeholder: str | None = None

    def well_formed(self, words: Column) -> Column:
        """Keep the words that meet `min_length` and, if `letters_only` is set, are alphabetic."""
        if self.min_length > 1:
            words = F.filter(words, lambda word: length(word) >= self.min_length)
        return F.filter(words, text.is_alphabetic) if self.letters_only else words

    def or_placeholder(self, words: Column) -> Column:
        if self.placeholder is None:
            return words
        return when(size(words) > 0, words).otherwise(array(lit(self.placeholder)))


ALL_WORDS = TokenRule()
ALL_WORDS_OR_PLACEHOLDER = TokenRule(placeholder=PLACEHOLDER)
LONG_WORDS = TokenRule(min_length=2)
LONG_WORDS_OR_PLACEHOLDER = TokenRule(min_length=2, placeholder=PLACEHOLDER)
ALPHABETIC_WORDS = TokenRule(letters_only=True)
STRICTLY_ALPHABETIC_WORDS = TokenRule(
    split=text.plain_words, min_length=2, letters_only=True
)


def tokenize(
    texts: DataFrame,
    stop_words: WordList,
    rule: TokenRule = ALL_WORDS,
    *,
    tasks: int = 1
) -> DataFrame:
    """Replace `text` with the non-null arrays `tokens` (unfiltered) and `words` (filtered by `rule` and `stop_words`).

    With multiple `tasks`, the default splitter and inlined stop words, `words` is computed in Arrow batches.
    """
    tokenized = texts.withColumn("tokens", rule.split(col("text")))
    if tasks > 1 and rule.split is text.clean_words and stop_words.inlined is not None:
        non_stop_words = word_batches.clean_words(
            col("text"), without=stop_words.inlined
        )
        filtered = tokenized.withColumn("words", rule.well_formed(non_stop_words)).drop(
            "text"
        )
    else:
        well_formed = tokenized.drop("text").withColumn(
            "words", rule.well_formed(col("tokens"))
        )
        filtered = stop_words.remove_from(well_formed, "words")
    return filtered.withColumn("words", rule.or_placeholder(col("words")))


def lemmatize(tokenized: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Replace each of the `words` with its lexicographically smallest lemma in `lemmas`, if any, in a single pass."""
    lemma_lookup = lemmas.groupBy("token").agg(F.min("lemma").alias("lemma"))
    lemmatized = zip_with("_lemmas", "words", lambda lemma, word: coalesce(lemma, word))
    return (
        lookup_array_values(tokenized, "words", lemma_lookup, "_lemmas")
        .withColumn("words", lemmatized)
        .drop("_lemmas")
    )
