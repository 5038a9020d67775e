"""Pack tokenized documents into training sequences of nearly equal length.

Each task tokenizes its documents and packs them block by block, so neither texts nor ids are
shuffled and memory use does not grow with the corpus. Larger blocks would not reduce padding.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    octet_length,
    rpad,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadtide.llm.common.batches import (
    Batches,
    chunk_by_weight,
    limit_arrow_batch_bytes,
)
from threadtide.llm.common.documents import sanitize_utf8
from threadtide.llm.tokens.differencing import pack_windows
from threadtide.llm.tokens.token_ids import ID_TYPE, pack_ids
from threadtide.llm.tokens.tokenizing import LibraryEncoder

PIECE_SCHEMA = """
    doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, sequence_id bigint, offset bigint"""
SEQUENCES_PER_BLOCK = 512
# Approximate minimum input size per task, since each task can add up to one sequence of padding.
FEWEST_BYTES_PER_TASK = 2 * 2**20
# Each task has to warm its own word cache, so aim for this input size once all cores are in use.
TARGET_BYTES_PER_TASK = 128 * 2**20
SEQUENCE_IDS_PER_TASK = 2**32


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def _split_piece(piece: Piece, longest: int) -> Iterator[Piece]:
    for offset in range(0, piece.length, longest):
        length = min(longest, piece.length - offset)
        ids = piece.ids[
            offset * ID_TYPE.itemsize : (offset + length) * ID_TYPE.itemsize
        ]
        yield piece._replace(start=piece.start + offset, length=length, ids=ids)


def _pack_sequences(
    pieces: list[Piece], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Pack pieces into sequences, splitting them further until the padding limit is met.

    Splitting is needed because some piece lengths cannot fill a sequence in any combination.
    """
    min_sequences = sum(piece.length for piece in pieces) / capacity
    max_length = capacity
    while True:
        windows = pack_windows([piece.length for piece in pieces], capacity)
        if (len(windows) - 1) * (1 - max_padding) < min_sequences:
            return [[pieces[i] for i in indices] for indices in windows]
        max_length //= 2
        pieces = [
            part
            for piece in pieces
            for part in _split_piece(
                piece, capacity if piece.length == capacity else max_length
            )
        ]


def _assign_offsets(
    sequences: list[list[Piece]], sequence_ids: Iterator[int]
) -> Iterator[tuple]:
    for pieces, sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for piece in pieces:
            yield *piece, sequence_id, offset
            offset += piece.length


def _choose_task_count(texts_df: DataFrame) -> int:
    text_bytes = texts_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    usable_cores = min(
        texts_df.sparkSession.sparkContext.defaultParallelism,
        text_bytes // FEWEST_BYTES_PER_TASK,
    )
    return max(1, usable_cores, text_bytes // TARGET_BYTES_PER_TASK)


def pack_documents(
    docs_df: DataFrame,
    tokenizer_json: str,
    capacity: int,
    end_id: int,
    max_padding: float = 0.025,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one `PIECE_SCHEMA` row per piece.

    Each document is encoded with the tokenizer defined by `tokenizer_json`, and `end_id` is appended.
    A document is split only if it exceeds `capacity`, or if the padding fraction of its block, excluding
    one sequence, would otherwise exceed `max_padding`. Each token belongs to exactly one piece: `start` is
    the piece's position in the document and `offset` its position in the sequence. Sequence ids have gaps.

    Null or empty text produces only `end_id`. Duplicate rows and rows with a null `doc_id` are packed
    normally, extra columns are ignored, and empty input produces no pieces. Documents are sorted
    within each partition first, so task retries are deterministic.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "a sequence must hold at least one id, and padding cannot be negative"
        )
    schema = StructType.fromDDL(PIECE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    packed_end_id = pack_ids([end_id])

    def generate_pieces(batches: Batches) -> Iterator[Piece]:
        encoder = LibraryEncoder(tokenizer_json)
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                num_tokens = len(ids) // ID_TYPE.itemsize + 1
                yield from _split_piece(
                    Piece(doc_id, 0, num_tokens, num_tokens, ids + packed_end_id),
                    capacity,
                )

    def pack_partition(batches: Batches) -> Batches:
        sequence_ids = count(TaskContext.get().partitionId() * SEQUENCE_IDS_PER_TASK)
        for block in chunk_by_weight(
            generate_pieces(batches),
            lambda piece: piece.length,
            SEQUENCES_PER_BLOCK * capacity,
        ):
            rows = _assign_offsets(
                _pack_sequences(block, capacity, max_padding), sequence_ids
            )
            yield pa.record_batch(list(zip(*rows)), arrow_schema)

    limit_arrow_batch_bytes(docs_df.sparkSession)
    texts_df = docs_df.select(
        col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    return (
        texts_df.coalesce(_choose_task_count(texts_df))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, schema)
    )


def with_checksums(pieces_df: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum column so that data loaders can verify each piece."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(pieces_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return (sequence_id, ids, piece_lengths) per sequence, with the packed ids padded to `capacity` with `pad_id`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids, capacity * ID_TYPE.itemsize, lit(pack_ids([pad_id]))
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        col("pieces.length").alias("piece_lengths"),
    )
