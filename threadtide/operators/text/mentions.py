"""Match keywords in texts as plain substrings, ignoring word boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    lit,
    lower,
    sequence,
    substr,
    transform,
)

from threadtide.functions.arrays import with_optimizer_barrier, nested_literal
from threadtide.operators.text.word_lists import WordList


def find_substring_matches(texts: DataFrame, keywords: WordList) -> DataFrame:
    """Return one `term` row for each keyword found in each lowercased `text`.

    A short list is checked keyword by keyword. For a long list, the text's substrings of each
    keyword length are looked up in the list instead, so the cost does not grow with its size.
    """
    text = col("text")
    lowercased = texts.where(text.isNotNull()).select(
        with_optimizer_barrier(lower(text)).alias("text")
    )
    if keywords.inlined is not None:
        matches = F.filter(
            nested_literal(keywords.inlined, "array<string>"),
            lambda keyword: text.contains(keyword),
        )
        return lowercased.select(explode(matches).alias("term"))

    lengths = keywords.table.agg(collect_set(F.length("word"))).first()[0]
    length = col("length")
    starts = sequence(lit(1), F.length(text) - length + 1)
    substrings = array_distinct(
        transform(starts, lambda start: substr(text, start, length))
    )
    candidates = (
        lowercased.withColumn("length", explode(nested_literal(lengths, "array<int>")))
        .where(length <= F.length(text))
        .select(explode(substrings).alias("term"))
    )
    return keywords.keep_rows(candidates, "term")
