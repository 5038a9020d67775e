import hashlib
import json
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm import corpora
from threadtide.llm import jobs
from threadtide.llm.tokens import bpe, token_ids
from threadtide.llm.tokens.merge_trees import (
    REMOVED_SYMBOL,
    MergeTable,
    merge_single_word,
    merge_word_batch,
)

EDGE_CASE_FRAGMENTS = [*" \n\t\x1c\x85\xa0'aÉ×1.", "  ", "'s", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def definition() -> str:
    return corpora.get_tokenizer_path(jobs.BYTE_TOKENIZER).read_text()


@pytest.fixture(scope="module")
def library(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def vocabulary(definition) -> bpe.Vocabulary:
    return bpe.Vocabulary.from_json(definition)


@pytest.fixture(scope="module")
def encoder(vocabulary) -> bpe.Encoder:
    return bpe.Encoder(vocabulary)


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_bpe_merge(symbols, merges):
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]:
        rank, pos = min(candidates)
        symbols = [*symbols[:pos], merges[rank][2], *symbols[pos + 2 :]]
    return symbols


@pytest.mark.parametrize("seed", range(5))
def test_merges_leftmost_lowest_rank_pair_first(seed):
    rng = random.Random(seed)
    merges = [
        (rng.randrange(min(merged_id, 7)), rng.randrange(min(merged_id, 7)), merged_id)
        for merged_id in range(2, 20)
    ]
    rng.shuffle(merges)
    words = [rng.choices([0, 1], k=rng.randrange(32)) for _ in range(60)]
    padded = [word + [REMOVED_SYMBOL] * (32 - len(word)) for word in words]
    table = MergeTable(np.array(merges))
    batch_result = merge_word_batch(np.array(padded), table).tolist()
    assert batch_result == [merge_single_word(word, table) for word in padded]
    assert [
        [symbol for symbol in word if symbol != REMOVED_SYMBOL] for word in batch_result
    ] == [reference_bpe_merge(word, merges) for word in words]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map("".join)
)
def test_encode_matches_reference_tokenizer(library, encoder, text):
    assert encoder.encode(pa.array([text])).to_pylist() == [
        pack_token_ids(library.encode(text, add_special_tokens=False).ids)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_reference_tokenizer(library, vocabulary, ids):
    decoded = bpe.decode_batch(pa.array([pack_token_ids(ids), None]), vocabulary)
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False), ""]


def test_digests_match_reference_tokenizer(spark, corpus, library):
    def compute_digests(doc_id, text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        return (
            doc_id,
            len(ids),
            hashlib.sha256(pack_token_ids(ids)).hexdigest(),
            hashlib.sha256(decoded).hexdigest(),
        )

    assert_same_rows(
        jobs.token_digests(spark, corpus),
        [compute_digests(*doc) for doc in corpora.read(corpus, "documents")],
    )


def test_ids_unpack_to_arrays_and_other_columns_are_preserved(
    spark, vocabulary, library
):
    docs = corpora.with_conflicting_columns(
        corpora.frame(spark, "documents", [(1, "Hello world")])
    ).withColumn("ids", lit(0))
    encoded_df = bpe.encode(docs, vocabulary)
    assert (
        encoded_df.select(token_ids.as_array(col("ids"))).first()[0]
        == library.encode("Hello world").ids
    )
    corpora.assert_conflicting_columns_preserved(encoded_df)


def test_rejects_unsupported_tokenizers(spark, definition):
    path = corpora.get_tokenizer_path(jobs.WORD_TOKENIZER)
    with_normalizer = json.dumps(
        json.loads(definition) | {"normalizer": {"type": "NFC"}}
    )
    for unsupported in (
        token_ids.read_tokenizer(spark, path, jobs.BYTE_TOKENIZER),
        with_normalizer,
    ):
        with pytest.raises(ValueError):
            bpe.Vocabulary.from_json(unsupported)
