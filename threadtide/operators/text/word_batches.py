"""Vectorized tokenization over the UTF-8 bytes of a batch of texts.

Spark's regular expressions decode each text and allocate an object per match, which costs more than
counting the words afterwards. Here each task cleans and splits thousands of texts at once.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

import threadtide
from threadtide.functions.text import lower_or_empty

# Serialize this package's functions by value, so executors need NumPy and Arrow but not the package itself.
cloudpickle.register_pickle_by_value(threadtide)

# Non-ASCII Unicode White_Space code points. Arrow's definition of whitespace also includes some control characters.
UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
# Lowest byte that can start a multi-byte UTF-8 sequence.
MIN_UTF8_LEAD_BYTE = 0xC2


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `strings`, and their start offsets plus the final end offset."""
    strings = strings.cast(pa.large_string())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a large string array from UTF-8 bytes and offsets. Inverse of `to_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Strip ASCII punctuation from `texts` and replace multi-byte whitespace with ASCII spaces."""
    data, offsets = to_bytes(texts)
    punctuation_table = bytes(chr(byte) in string.punctuation for byte in range(256))
    punctuation_positions = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(punctuation_table), bool)
    )
    data = np.delete(data, punctuation_positions)

    lead_positions = np.flatnonzero(data >= MIN_UTF8_LEAD_BYTE)
    for space in (chr(code_point).encode() for code_point in UNICODE_SPACES):
        match_starts = lead_positions
        for i, byte in enumerate(space):
            match_starts = match_starts[data[match_starts + i] == byte]
        data[match_starts[:, None] + np.arange(len(space))] = ord(" ")
    return from_bytes(data, offsets - np.searchsorted(punctuation_positions, offsets))


def clean_words(text: Column, without: Sequence[str] = ()) -> Column:
    """Return the same words as `functions.text.clean_words`, excluding those in `without`."""
    excluded = ["", *without]

    @arrow_udf("array<string>")
    def split_words(texts: pa.Array) -> pa.Array:
        tokens = pc.ascii_split_whitespace(_normalize_texts(texts))
        valid_indices = pc.indices_nonzero(
            pc.invert(pc.is_in(tokens.values, pa.array(excluded, pa.large_string())))
        )
        offsets = np.searchsorted(
            valid_indices.to_numpy().view(np.int64), tokens.offsets.to_numpy()
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, tokens.values.take(valid_indices).cast(texts.type)
        )

    # Lowercase in Spark because Arrow's case mapping differs. This also ensures every text is valid UTF-8.
    return split_words(lower_or_empty(text))
