"""Byte-level BPE encoding and decoding, for tokenizers in the JSON format of the `tokenizers` library.

Both are row-wise operations and need no shuffle. Merges are applied by `merge_trees`. The library is
only used to pre-tokenize unusual words, because which characters are letters depends on its Unicode version.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from threadtide.llm.common.batches import as_list, limit_arrow_batch_bytes
from threadtide.llm.common.documents import sanitize_utf8
from threadtide.llm.tokens.merge_trees import REMOVED_SYMBOL, MergeTable, merge_words
from threadtide.llm.tokens.token_ids import ID_TYPE, WordCache, pack_ids, split_packed

# A space followed by a non-whitespace character always starts a new token, so it is safe to split there.
WORD_START = re.compile(r"(?= \S)")
# An optional space, Latin letters and optional punctuation: the same two pre-tokens in every Unicode version.
PLAIN_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,:;!?]*)")
# Bytes that the format maps to their own code point. The others are mapped in order, starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def _build_byte_alphabet() -> list[str]:
    substitute_code_points = count(0x100)
    return [
        chr(byte if byte in PRINTABLE_BYTES else next(substitute_code_points))
        for byte in range(256)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        model.get("ignore_merges"),
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
    ]
    for token in config["added_tokens"]:
        unsupported += [token["single_word"], token["lstrip"], token["rstrip"]]
    is_byte_bpe = (
        model.get("type", "BPE") == "BPE" and pre_tokenizer.get("type") == "ByteLevel"
    )
    return is_byte_bpe and pre_tokenizer.get("use_regex", True) and not any(unsupported)


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a byte-level BPE tokenizer.

    `byte_ids` maps each byte to its token id, `merges` holds (left, right, merged) rows in rank
    order, and `tokens` maps each token id to its bytes.
    """

    byte_ids: np.ndarray
    merges: np.ndarray
    tokens: pa.Array
    special_ids: dict[str, int]

    @classmethod
    def from_json(cls, tokenizer_json: str) -> "Vocabulary":
        """Parse a tokenizer definition. Truncation and padding are ignored: texts are always encoded in full."""
        config = json.loads(tokenizer_json)
        if not _is_plain_byte_level(config):
            raise ValueError(
                "only byte-level BPE without normaliser, affixes or dropout is supported"
            )
        ids = config["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        tokens = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if set(token) <= char_to_byte.keys()
                else token.encode()
            )
            for token, token_id in (ids | special_ids).items()
        }
        return cls(
            np.array([ids[char] for char in alphabet]),
            np.array(
                [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
                np.int64,
            ).reshape(-1, 3),
            pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
            ),
            special_ids,
        )


class Encoder:
    """Per-task BPE encoder that caches encoded words."""

    def __init__(self, vocabulary: Vocabulary):
        self._byte_ids = vocabulary.byte_ids
        self._merges = MergeTable(vocabulary.merges)
        self._specials = {
            token: pack_ids([token_id])
            for token, token_id in vocabulary.special_ids.items()
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._specials, key=len, reverse=True))
        )
        self._special_token = re.compile(f"({special_pattern or '(?!)'})")
        self._splitter = ByteLevel(add_prefix_space=False)
        self._cache = WordCache()

    def _words(self, text: str) -> list[str]:
        plain_text, *rest = self._special_token.split(text)
        words = WORD_START.split(plain_text)
        for special_token, plain_text in zip(rest[::2], rest[1::2]):
            words += [special_token, *WORD_START.split(plain_text)]
        return words

    def _pieces(self, word: str) -> list[bytes]:
        """Split `word` into pre-tokens, which are merged independently."""
        if match := PLAIN_WORD.fullmatch(word):
            return [match[1].encode(), match[2].encode()]
        return [
            word[start:end].encode()
            for _, (start, end) in self._splitter.pre_tokenize_str(word)
        ]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        word_pieces = list(map(self._pieces, words))
        pieces = list(chain.from_iterable(word_pieces))
        lengths = np.fromiter(map(len, pieces), np.int64)
        symbols = merge_words(
            self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)],
            lengths,
            self._merges,
        )
        word_indices = (
            np.arange(len(words))
            .repeat(np.fromiter(map(len, word_pieces), np.int64))
            .repeat(lengths)
        )
        is_token = symbols != REMOVED_SYMBOL
        packed_ids = split_packed(
            symbols[is_token], np.bincount(word_indices[is_token], minlength=len(words))
        )
        return list(map(self._specials.get, words, packed_ids))

    def encode(self, texts: pa.Array) -> pa.Array:
        words = pa.array(list(map(self._words, as_list(texts))), pa.list_(pa.string()))
        return self._cache.encode(words, self._encode_words)


def decode_batch(packed_ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    values = as_list(packed_ids.fill_null(b""))
    ids = np.frombuffer(b"".join(values), ID_TYPE)
    offsets = np.cumsum([0, *map(len, values)]) // ID_TYPE.itemsize
    tokens = vocabulary.tokens.take(
        pa.array(ids, mask=ids >= len(vocabulary.tokens))
    ).fill_null(b"")
    text_bytes = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")
    return pa.array(
        [text.decode(errors="replace") for text in as_list(text_bytes)], pa.string()
    )


def encode(
    df: DataFrame,
    vocabulary: Vocabulary,
    input_col: str = "text",
    output_col: str = "ids",
) -> DataFrame:
    """Add or replace `output_col` with the packed token ids of the full text in `input_col`.

    Null or empty text produces no ids. Special tokens in the text map to their ids, but none are
    inserted. Rows are encoded independently, so duplicate rows get identical ids.
    """

    @arrow_udf("binary")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Encoder(vocabulary).encode, batches)

    limit_arrow_batch_bytes(df.sparkSession)
    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for every expression that uses the ids.
    return df.withColumn(
        output_col, encode_texts.asNondeterministic()(sanitize_utf8(input_col))
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    input_col: str = "ids",
    output_col: str = "text",
) -> DataFrame:
    """Add or replace `output_col` with the text decoded from the packed ids in `input_col`, including special tokens.

    Null input decodes to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_ids(packed_ids: pa.Array) -> pa.Array:
        return decode_batch(packed_ids, vocabulary)

    limit_arrow_batch_bytes(df.sparkSession)
    return df.withColumn(output_col, decode_ids(input_col))
