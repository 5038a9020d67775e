import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm import corpora
from threadtide.llm import jobs
from threadtide.llm.tokens import packing
from threadtide.llm.tokens.differencing import pack_windows, partition
from threadtide.llm.tokens.tokenizing import LibraryEncoder

EDGE_CASE_FRAGMENTS = [*" \n\x0b\x1f\xa0\u0301eΣİ7!.,", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER])
def encoders(request) -> tuple[LibraryEncoder, Tokenizer]:
    definition = corpora.get_tokenizer_path(request.param).read_text()
    return LibraryEncoder(definition), Tokenizer.from_str(definition)


def reference_bin_loads(sizes, count):
    partials = [[size] + [0] * (count - 1) for size in sizes]
    while len(partials) > 1:
        partials.sort(key=lambda loads: max(loads) - min(loads))
        partials.append(
            [
                a + b
                for a, b in zip(
                    sorted(partials.pop()), sorted(partials.pop(), reverse=True)
                )
            ]
        )
    return sorted(filter(None, partials[0]))


def get_piece_lengths_by_sequence(pieces):
    """Return the piece lengths for each sequence, asserting that its offsets are contiguous."""
    lengths_by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(lengths_by_sequence[piece.sequence_id])
        lengths_by_sequence[piece.sequence_id].append(piece.length)
    return list(lengths_by_sequence.values())


def test_differencing_matches_textbook_example():
    assert sorted(load for load, _ in partition([8, 7, 6, 5, 4], 2)) == [14, 16]


@pytest.mark.parametrize("count", [1, 2, 3, 7, 20, 70])
def test_sparse_partitions_match_reference(count):
    sizes = np.random.default_rng(count).integers(1, 10**9, 60).tolist()
    assert sorted(load for load, _ in partition(sizes, count)) == reference_bin_loads(
        sizes, count
    )


@given(st.lists(st.integers(1, 20), max_size=40))
def test_packs_each_item_once_within_window_capacity(sizes):
    windows = pack_windows(sizes, 20)
    assert sorted(item for window in windows for item in window) == list(
        range(len(sizes))
    )
    assert all(0 < sum(sizes[item] for item in window) <= 20 for window in windows)


def test_window_count_increases_to_avoid_overflow():
    assert len(pack_windows([11] * 10, 20)) == 10


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map("".join)
)
def test_cached_word_encoding_matches_full_text_encoding(encoders, text):
    encoder, tokenizer = encoders
    [ids] = encoder.encode(pa.array([text]))
    assert (
        np.frombuffer(ids, "<u4").tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_packs_each_token_once_within_sequence_capacity(spark, corpus):
    tokenizer = Tokenizer.from_file(
        str(corpora.get_tokenizer_path(jobs.WORD_TOKENIZER))
    )
    expected = []
    for doc_id, text in corpora.read(corpus, "documents"):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        ]

    pieces = jobs.packing_plan(spark, corpus).collect()
    assert_same_rows([piece[:5] for piece in pieces], expected)
    loads = list(map(sum, get_piece_lengths_by_sequence(pieces)))
    assert all(load <= 2048 for load in loads)
    assert len(loads) <= 1 + 1.03 * sum(loads) / 2048


@pytest.mark.parametrize(("max_padding", "most_sequences"), [(0.025, 53), (1.0, 100)])
def test_splits_documents_when_padding_would_exceed_limit(
    spark, max_padding, most_sequences
):
    definition = corpora.get_tokenizer_path(jobs.WORD_TOKENIZER).read_text()
    text = " ".join("0123456789" * 5)
    docs = corpora.frame(spark, "documents", [(doc_id, text) for doc_id in range(100)])
    pieces = sorted(
        packing.pack_documents(docs, definition, 100, 1, max_padding).collect()
    )
    assert len(get_piece_lengths_by_sequence(pieces)) <= most_sequences and (
        len(pieces) == 100
    ) == (max_padding == 1)
    ids = np.array([*Tokenizer.from_str(definition).encode(text).ids, 1], "<u4")
    assert b"".join(piece.ids for piece in pieces) == ids.tobytes() * 100
    assert all(
        piece.ids == ids[piece.start :][: piece.length].tobytes() for piece in pieces
    )


def test_packing_is_independent_of_row_order_within_task(spark):
    definition = corpora.get_tokenizer_path(jobs.WORD_TOKENIZER).read_text()
    rows = [(i % 7, corpora.generate_text(i, i % 9)) for i in range(40)]
    forward_df, reversed_df = (
        corpora.frame(spark, "documents", rows[::step]) for step in (1, -1)
    )
    assert_same_rows(
        packing.pack_documents(forward_df, definition, 32, 1),
        packing.pack_documents(reversed_df, definition, 32, 1),
    )


def test_assembles_padded_sequences_across_tasks_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(packing, "FEWEST_BYTES_PER_TASK", 100)
    monkeypatch.setattr(packing, "SEQUENCES_PER_BLOCK", 4)
    docs = corpora.frame(
        spark, "documents", [(n, corpora.generate_text(n, n)) for n in range(40)]
    ).repartition(3)
    pieces_df = packing.pack_documents(
        docs, corpora.get_tokenizer_path(jobs.WORD_TOKENIZER).read_text(), 32, end_id=1
    )
    ids_by_position = {
        (piece.sequence_id, piece.offset): piece.ids for piece in pieces_df.collect()
    }

    sequences = packing.assemble_sequences(pieces_df, 32, pad_id=7).collect()
    assert sum(len(sequence.piece_lengths) for sequence in sequences) == len(
        ids_by_position
    )
    for sequence_id, ids, lengths in sequences:
        unpadded_ids = b"".join(
            ids_by_position[sequence_id, offset]
            for offset in accumulate(lengths[:-1], initial=0)
        )
        assert ids == unpadded_ids + b"\x07\0\0\0" * (32 - sum(lengths))
