"""Vectorized term extraction and counting over dictionary-encoded batches of texts.

Spark interprets higher-order array functions element by element, so building and counting bigrams in
SQL costs several times as much as tokenization. Here each task processes thousands of texts at once.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from threadtide.operators.text.word_batches import to_bytes


def find_run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal `keys`, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(np.diff(keys, prepend=-1)), len(keys)).astype(
        np.int32
    )


def factorize(
    values: pa.Array, null_encoding: str = "encode"
) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode `values` as (integer codes, distinct values). Masked nulls get code -1."""
    encoded = values.dictionary_encode(null_encoding=null_encoding)
    return encoded.indices.fill_null(-1).to_numpy().astype(np.int64), encoded.dictionary


def occurrences(batch: pa.RecordBatch, pairs_from: str) -> tuple[pa.Array, list[tuple]]:
    """Return the distinct words, and (row indices, first word IDs, second word IDs) for unigrams and for bigrams.

    Unigrams use the sentinel `len(words)` as their second word ID.
    """
    flattened = {name: batch[name].flatten() for name in ("words", pairs_from)}
    word_ids, words = factorize(pa.concat_arrays(list(flattened.values())), "mask")
    unigram_ids = word_ids[: len(flattened["words"])]
    token_ids = word_ids[len(word_ids) - len(flattened[pairs_from]) :]
    unigram_rows, token_rows = (
        pc.list_parent_indices(batch[name]).to_numpy() for name in ("words", pairs_from)
    )
    bigram_starts = np.flatnonzero(
        (token_rows[:-1] == token_rows[1:])
        & (token_ids[:-1] >= 0)
        & (token_ids[1:] >= 0)
    )
    unigrams = (
        unigram_rows[unigram_ids >= 0],
        unigram_ids[unigram_ids >= 0],
        len(words),
    )
    return words, [
        unigrams,
        (
            token_rows[bigram_starts],
            token_ids[bigram_starts],
            token_ids[bigram_starts + 1],
        ),
    ]


def decode_terms(words: pa.Array, first: np.ndarray, second: np.ndarray) -> pa.Array:
    """Decode the word IDs returned by `occurrences` into term strings."""
    parts = words.take(first), words.take(pa.array(second, mask=second == len(words)))
    return pc.binary_join_element_wise(
        *parts, pa.scalar(" ", words.type), null_handling="skip"
    )


def decode_term_bytes(
    words: pa.Array, first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like `to_bytes(decode_terms(...))`, but lay out each term's parts contiguously to avoid joining strings."""
    empty, space = (pa.scalar(literal, words.type) for literal in ("", " "))
    parts = pa.concat_arrays(
        [words, pc.binary_join_element_wise(empty, words, space), pa.array([empty])]
    )
    data, offsets = to_bytes(
        parts.take(np.column_stack([first, second + len(words)]).ravel())
    )
    return data, offsets[::2]


def count_lookup_values(lookup: DataFrame) -> Column:
    """Look up the terms of each text's `words`; return a struct of the ascending distinct `values` and their `counts`.

    `lookup` has two columns, a unique term and its value. It is broadcast to every executor.
    """
    keys, values = (
        column.combine_chunks() for column in lookup.dropna().toArrow().columns
    )
    distinct_values = values.unique().sort()
    payload = (
        pd.Index(keys.to_numpy(zero_copy_only=False)),
        pc.index_in(values, distinct_values).to_numpy(),
        distinct_values,
    )
    broadcast_lookup = lookup.sparkSession.sparkContext.broadcast(payload)

    @arrow_udf(
        f"values array<{lookup.schema[1].dataType.simpleString()}>, counts array<int>"
    )
    def count_terms(texts: pa.Array) -> pa.Array:
        term_index, value_ids, sorted_values = broadcast_lookup.value
        words, ngram_groups = occurrences(
            pa.record_batch([texts], names=["words"]), "words"
        )
        width, flat_keys = len(sorted_values) + 1, []
        for row, first, second in ngram_groups:
            term_ids, term_keys = pd.factorize(first * (len(words) + 1) + second)
            positions = term_index.get_indexer(
                decode_terms(words, *np.divmod(term_keys, len(words) + 1)).to_numpy(
                    zero_copy_only=False
                )
            )
            is_matched = (positions >= 0)[term_ids]
            flat_keys.append(
                row[is_matched] * width + value_ids[positions[term_ids[is_matched]]]
            )
        flat_keys, counts = np.unique(np.concatenate(flat_keys), return_counts=True)
        offsets = np.searchsorted(flat_keys, np.arange(len(texts) + 1) * width).astype(
            np.int32
        )
        columns = sorted_values.take(flat_keys % width), counts.astype(np.int32)
        arrays = [pa.ListArray.from_arrays(offsets, column) for column in columns]
        return pa.StructArray.from_arrays(arrays, ["values", "counts"])

    return count_terms("words")
