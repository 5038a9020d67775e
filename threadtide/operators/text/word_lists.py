"""Matching words against a list of any size, such as stop words or a watchlist of terms."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, expr, lit, lower, when, zip_with

from threadtide.scaling.checkpoints import Stored, store
from threadtide.scaling.joins import lookup_join
from threadtide.scaling.limits import INLINE_WORDS
from threadtide.scaling.lookups import lookup_array_values


class WordList:
    """The distinct lowercased entries of a single-column DataFrame.

    A short list is inlined into the query plan as a hash set, so matching needs no join. A longer one
    is used as a lookup table.
    """

    def __init__(self, entries: DataFrame):
        self._lowered = (
            entries.toDF("word").dropna().select(lower("word").alias("word"))
        )

    @property
    def table(self) -> DataFrame:
        return self._lowered.distinct()

    @cached_property
    def inlined(self) -> list[str] | None:
        """The sorted entries, or None if there are too many to inline in a query plan."""
        limit = INLINE_WORDS.of(self._lowered.sparkSession)
        head = self._lowered.take(limit + 1)
        return sorted({row.word for row in head}) if len(head) <= limit else None

    @cached_property
    def stored(self) -> Stored:
        return store(self.table.withColumn("_listed", lit(True)))

    def _is_listed(self, identifier: str) -> str:
        # Hex literals let any entry be embedded in SQL without escaping.
        literals = ", ".join(
            f"CAST(X'{word.encode().hex()}' AS STRING)" for word in self.inlined
        )
        return f"{identifier} IN ({literals})" if literals else "false"

    def keep_rows(self, rows: DataFrame, column: str) -> DataFrame:
        """Return the rows whose `column` value is in the list."""
        if self.inlined is not None:
            return rows.where(self._is_listed(column))
        with_join_key = rows.withColumn("word", col(column))
        return lookup_join(with_join_key, self.stored, "word").select(*rows.columns)

    def prune(self, rows: DataFrame, column: str) -> DataFrame:
        """Pre-filter the array `column` to listed words if that needs no join, to reduce downstream work."""
        if self.inlined is not None:
            return rows.withColumn(
                column, expr(f"filter({column}, word -> {self._is_listed('word')})")
            )
        return (
            self._filter_by_lookup(rows, column, listed=True)
            if self.stored.fits_broadcast
            else rows
        )

    def remove_from(self, rows: DataFrame, column: str) -> DataFrame:
        """Remove the listed words from the array `column`, preserving the order of the rest."""
        if self.inlined is not None:
            remaining_words = expr(
                f"filter({column}, word -> NOT {self._is_listed('word')})"
            )
            return rows.withColumn(column, remaining_words)
        return self._filter_by_lookup(rows, column, listed=False)

    def _filter_by_lookup(
        self, rows: DataFrame, column: str, listed: bool
    ) -> DataFrame:
        masked_words = zip_with(
            column, "_listed", lambda word, flag: when(flag.isNotNull() == listed, word)
        )
        flagged = lookup_array_values(rows, column, self.stored, "_listed")
        return flagged.withColumn(column, array_compact(masked_words)).drop("_listed")
