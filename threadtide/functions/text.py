"""Column expressions for tokenizing text and building n-grams."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
)

ASCII_PUNCTUATION = r"\p{Punct}"
UNICODE_TOKEN_PATTERN = r"\P{IsWhite_Space}+"
ASCII_TOKEN_PATTERN = r"\S+"
LETTERS_ONLY_PATTERN = r"\A\p{L}+\z"
DIGITS_ONLY_PATTERN = r"\A[0-9]+\z"
SIGNED_DIGITS_PATTERN = r"\A-?[0-9]+\z"

# Placeholders the forum substitutes for text removed by its author or a moderator.
REMOVAL_MARKERS = ("[deleted]", "[removed]")


def lower_or_empty(text: Column) -> Column:
    """Lowercase the text, treating null as an empty string."""
    return lower(coalesce(text, lit("")))


def clean_words(text: Column) -> Column:
    """Lowercase, strip ASCII punctuation and split on Unicode whitespace. Null yields an empty array."""
    normalized = regexp_replace(lower_or_empty(text), ASCII_PUNCTUATION, "")
    return regexp_extract_all(normalized, lit(UNICODE_TOKEN_PATTERN), 0)


def plain_words(text: Column) -> Column:
    """Lowercase and split on ASCII whitespace, preserving punctuation. Null yields an empty array."""
    return regexp_extract_all(lower_or_empty(text), lit(ASCII_TOKEN_PATTERN), 0)


def ngram_at(words: Column, index: Column, n: int = 2) -> Column:
    """Return the space-separated n-gram at zero-based `index`, or null if fewer than `n` words remain."""
    parts = [get(words, index)]
    for offset in range(1, n):
        parts += [lit(" "), get(words, index + offset)]
    return concat(*parts)


def ngrams(words: Column, n: int = 2) -> Column:
    """Return all n-grams of `n` consecutive words, in order."""
    start_words = F.slice(words, 1, greatest(size(words) - (n - 1), lit(0)))
    return transform(start_words, lambda _, index: ngram_at(words, index, n))


def is_alphabetic(word: Column) -> Column:
    return word.rlike(LETTERS_ONLY_PATTERN)


def is_available_text(text: Column) -> Column:
    """Return true if the text is non-null and contains no removal marker."""
    is_available = text.isNotNull()
    for marker in REMOVAL_MARKERS:
        is_available &= ~text.contains(marker)
    return is_available


def parse_digits(text: Column, *, signed: bool = False) -> Column:
    """Parse a string of ASCII digits as a bigint. Return null for any other text."""
    return when(
        text.rlike(SIGNED_DIGITS_PATTERN if signed else DIGITS_ONLY_PATTERN),
        text.try_cast("bigint"),
    )
