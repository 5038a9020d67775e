"""Encode batches of texts with any tokenizer from the `tokenizers` library."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from threadtide.llm.common.batches import as_list, chunk_by_weight
from threadtide.llm.tokens.token_ids import WordCache, pack_ids, split_packed

# Probe text that detects tokenizers whose ids depend on whitespace, neighbouring words or word position.
WHITESPACE_PROBE = "  The first,\tline's end. e.g., END .\r\n\n2024 10\x0b( x )\x0cΟΔΟΣ e \u0301 中 文 "
CHARS_PER_CALL = 4096


def _words(texts: pa.Array) -> pa.ListArray:
    """Split on whitespace and before a comma or period that follows a lowercase letter.

    Leaving that punctuation attached would create three variants of each common word.
    """
    return pc.ascii_split_whitespace(
        pc.replace_substring_regex(texts, "([a-z])([.,])", r"\1 \2")
    )


class LibraryEncoder:
    """Per-task encoder that never truncates, pads or adds special tokens.

    If the tokenizer drops whitespace and splits off punctuation, a text's ids are the concatenation of
    its words' ids. In that case only distinct words are encoded, which is several times cheaper.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache()
        if self.encode(pa.array([WHITESPACE_PROBE])) != [
            self._encode_text(WHITESPACE_PROBE)
        ]:
            self._cache = None

    def _encode_text(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        packed_ids = []
        for chunk in chunk_by_weight(words, len, CHARS_PER_CALL):
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            word_indices = np.array(encoding.word_ids, np.int64)
            packed_ids += split_packed(
                encoding.ids, np.bincount(word_indices, minlength=len(chunk))
            )
        return packed_ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids for each text."""
        if self._cache is None:
            return list(map(self._encode_text, as_list(texts)))
        return as_list(self._cache.encode(_words(texts), self._encode_words))
