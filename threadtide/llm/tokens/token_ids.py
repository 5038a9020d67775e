"""Utilities for packed token ids, stored as binary values of little-endian unsigned 32-bit integers.

Training data loaders read this format, and Spark transfers it as a single value rather than id by id.
"""

import os
from collections.abc import Callable, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, length

from threadtide.llm.common.batches import as_list

ID_TYPE = np.dtype("<u4")
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Limits each task's word cache to about 80 MB. Frequent words appear early, so they are cached before it fills.
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 32

WordEncoder = Callable[[list[str]], list[bytes]]


def read_tokenizer(spark: SparkSession, path: str | None, default_name: str) -> str:
    """Read a tokenizer's JSON from `path` on any file system, or from the local `$TOKENIZER_DIR` if `path` is None."""
    if path is not None:
        return spark.read.text(str(path), wholetext=True).first().value
    with open(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], default_name), encoding="utf-8"
    ) as file:
        return file.read()


def pack_ids(ids: Sequence[int] | np.ndarray) -> bytes:
    return np.asarray(ids, ID_TYPE).tobytes()


def count_ids(packed_ids: Column) -> Column:
    return (length(packed_ids) / ID_TYPE.itemsize).cast("bigint")


def as_array(packed_ids: Column) -> Column:
    """Unpack token ids into an `array<bigint>` column, preserving nulls."""

    @arrow_udf("array<bigint>")
    def unpack_ids(values: pa.Array) -> pa.Array:
        ids = [
            None if value is None else np.frombuffer(value, ID_TYPE).astype(np.int64)
            for value in as_list(values)
        ]
        return pa.array(ids, pa.list_(pa.int64()))

    return unpack_ids(packed_ids)


def split_packed(ids: Sequence[int] | np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """Pack `ids` and split them into consecutive chunks of the given lengths."""
    packed_ids = pack_ids(ids)
    ends = (np.cumsum(lengths) * ID_TYPE.itemsize).tolist()
    return [packed_ids[start:end] for start, end in zip([0, *ends], ends)]


class WordCache:
    """Bounded cache that avoids re-encoding repeated words in texts split into independently encodable words."""

    def __init__(self):
        self._known: dict[str, bytes] = {}

    def _look_up(self, words: list[str], encode_words: WordEncoder) -> list[bytes]:
        cached_ids = list(map(self._known.get, words))
        new_words = [word for word, ids in zip(words, cached_ids) if ids is None]
        new_ids = encode_words(new_words)
        cacheable = (
            entry
            for entry in zip(new_words, new_ids)
            if len(entry[0]) <= MAX_CACHED_WORD_LENGTH
        )
        self._known.update(islice(cacheable, MAX_CACHED_WORDS - len(self._known)))
        new_ids_iter = iter(new_ids)
        return [next(new_ids_iter) if ids is None else ids for ids in cached_ids]

    def encode(self, word_lists: pa.ListArray, encode_words: WordEncoder) -> pa.Array:
        """Return the packed token ids for each list of words."""
        words = word_lists.values.dictionary_encode()
        ids = pa.array(
            self._look_up(as_list(words.dictionary), encode_words), pa.binary()
        ).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")
