"""MinHash LSH over character shingles of lines: banding, bucket collisions and exact Jaccard similarity."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from threadtide.llm.common.batches import Batches, as_list, chunk_by_weight
from threadtide.scaling.limits import MAX_PARTITIONS, ROWS_PER_TASK

# Lines never contain a line feed, so it is safe for padding short lines to the shingle size.
PADDING = "\n"
# Small enough for a block's hashes to stay in the CPU cache across all permutations.
CHARS_PER_BLOCK = 2**17
ENTRIES_PER_BLOCK = 2**19
ENTRY_DTYPE = np.dtype([("bucket", np.int64), ("line_key", np.int64)])


@dataclass(frozen=True)
class LineMatchRule:
    """Lines match if their shingle sets have a Jaccard similarity of at least `threshold`.

    Shorter shingles or fewer rows per band would make unrelated lines collide in a large corpus.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 20
    rows_per_band: int = 6

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines with this similarity share a bucket (by default 99.8% at the threshold)."""
        return 1 - (1 - similarity**self.rows_per_band) ** self.bands


def _normalise_line(line: str, size: int) -> str:
    return line.strip().lower().ljust(size, PADDING)


def distinct_shingles(line: Column, size: int) -> Column:
    @arrow_udf("array<string>")
    def list_shingles(lines: pa.Array) -> pa.Array:
        texts = (_normalise_line(raw_line, size) for raw_line in as_list(lines))
        return pa.array(
            [
                sorted({text[i : i + size] for i in range(len(text) - size + 1)})
                for text in texts
            ]
        )

    return list_shingles(line)


def _build_shingle_windows(
    lines: list[str], size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return code point windows over the concatenated lines, a mask of those within one line, and counts per line."""
    lines = [_normalise_line(line, size) for line in lines]
    lengths = np.fromiter(map(len, lines), np.int64)
    windows = sliding_window_view(
        np.frombuffer("".join(lines).encode("utf-32-le"), "<u4"), size
    )
    valid_mask = np.ones(len(windows), bool)
    valid_mask[np.cumsum(lengths[:-1])[:, None] - np.arange(1, size)] = False
    return windows, valid_mask, lengths - size + 1


def _random_odd_integers(seed: int, shape: int | tuple[int, ...]) -> np.ndarray:
    return np.random.PCG64(seed).random_raw(shape) | 1


def compute_lsh_buckets(lines: list[str], rule: LineMatchRule) -> np.ndarray:
    """Return each line's LSH bucket for every band of its MinHash signature."""
    windows, valid_mask, counts = _build_shingle_windows(lines, rule.shingle_chars)
    hashes = np.zeros(len(windows), np.uint32)
    for chars, factor in zip(
        windows.T, _random_odd_integers(1, rule.shingle_chars).astype(np.uint32)
    ):
        hashes += chars
        hashes *= factor
        hashes ^= hashes >> 15
    hashes, starts = hashes[valid_mask], np.cumsum(counts) - counts

    # Multiplying by an odd number permutes the 32-bit values.
    shape = (rule.bands, rule.rows_per_band)
    permuted = np.empty_like(hashes)
    factors = _random_odd_integers(2, math.prod(shape)).astype(np.uint32)
    minima = np.array(
        [
            np.minimum.reduceat(np.multiply(hashes, factor, out=permuted), starts)
            for factor in factors
        ]
    )
    return (
        (minima.reshape(*shape, -1) * _random_odd_integers(3, (*shape, 1)))
        .sum(axis=1)
        .T.astype(np.int64)
    )


def _build_bucket_entries(lines: pa.RecordBatch, rule: LineMatchRule) -> np.ndarray:
    keys, first_indices = np.unique(lines["line_key"], return_index=True)
    entries = np.empty((len(keys), rule.bands), ENTRY_DTYPE)
    entries["line_key"] = keys[:, None]
    text_chunks = chunk_by_weight(
        as_list(lines["line"].take(first_indices)), len, CHARS_PER_BLOCK
    )
    entries["bucket"] = np.concatenate(
        [compute_lsh_buckets(chunk, rule) for chunk in text_chunks]
    )
    return entries.ravel()


def _find_bucket_minima_and_collisions(
    entries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum entry per bucket, and the deduplicated entries of buckets with multiple distinct lines."""
    entries = entries.take(np.argsort(entries["bucket"]))
    starts = np.flatnonzero(
        np.r_[True, entries["bucket"][1:] != entries["bucket"][:-1]]
    )
    minima = entries.take(starts)
    minima["line_key"] = np.minimum.reduceat(entries["line_key"], starts)
    has_collision = minima["line_key"] != np.maximum.reduceat(
        entries["line_key"], starts
    )
    return minima, np.unique(
        entries[has_collision.repeat(np.diff(starts, append=len(entries)))]
    )


def _pack_entries(entries: np.ndarray, range_ids: np.ndarray) -> pa.RecordBatch:
    """Serialise each run of consecutive `entries` with the same range id into one (address, parcel) row."""
    starts = np.flatnonzero(np.r_[True, range_ids[1:] != range_ids[:-1]])
    offsets = np.append(starts, len(entries)).astype(np.int32) * ENTRY_DTYPE.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.tobytes())]
    payloads = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch({"address": range_ids[starts], "parcel": payloads})


def pack_entries_by_bucket_range(
    lines: DataFrame, num_ranges: int, rule: LineMatchRule
) -> DataFrame:
    """Pack the bucket entries of `lines` (line_key, line) into (address, parcel) rows for `num_ranges` bucket ranges.

    A binary payload (`parcel`) is much cheaper than one row per entry. Each block of lines sends only
    one entry per bucket to that bucket's range (`address`). Collisions found within the block go
    together to an arbitrary range, so even a bucket with a third of all lines causes no skew.

    An entry's range therefore depends on its block. Sorting the lines first makes blocks deterministic,
    so a retried task sends no new entries to a range that has already been processed.
    """

    def pack_partition(batches: Batches) -> Batches:
        for block in chunk_by_weight(
            (_build_bucket_entries(batch, rule) for batch in batches),
            len,
            ENTRIES_PER_BLOCK,
        ):
            minima, collisions = _find_bucket_minima_and_collisions(
                np.concatenate(block)
            )
            # Buckets are sorted and uniformly distributed, so each range is one contiguous slice.
            range_ids = ((minima["bucket"] >> 32) + 2**31) * num_ranges >> 32
            collision_range_ids = np.full(
                len(collisions), minima["line_key"].sum() % num_ranges
            )
            yield _pack_entries(
                np.append(minima, collisions), np.append(range_ids, collision_range_ids)
            )

    return lines.sortWithinPartitions("line_key").mapInArrow(
        pack_partition, "address bigint, parcel binary"
    )


def find_shared_buckets(lines: DataFrame, count: int, rule: LineMatchRule) -> DataFrame:
    """Return (bucket, line_key) rows, possibly with duplicates, for buckets shared by distinct `lines` (line_key, line).

    `count` is the number of lines. Nearly all buckets hold a single line, so finding the collisions is most
    of the work. Buckets are split into ranges that fit in memory, which each task processes sequentially.
    """
    num_ranges = max(
        1, math.ceil(count * rule.bands / ROWS_PER_TASK.of(lines.sparkSession))
    )

    def find_collisions(packed: pa.Table) -> pa.Table:
        _, collisions = _find_bucket_minima_and_collisions(
            np.frombuffer(b"".join(as_list(packed["parcel"])), ENTRY_DTYPE)
        )
        return pa.table({name: collisions[name] for name in ENTRY_DTYPE.names})

    packed_df = pack_entries_by_bucket_range(lines, num_ranges, rule).repartition(
        min(num_ranges, MAX_PARTITIONS), "address"
    )
    return packed_df.groupBy("address").applyInArrow(
        find_collisions, "bucket bigint, line_key bigint"
    )


class ShingleSets:
    """The distinct shingles of each line, dictionary-encoded rather than hashed so that intersections are exact."""

    def __init__(self, lines: list[str], size: int):
        windows, valid_mask, counts = _build_shingle_windows(lines, size)
        shingles = windows[valid_mask]
        as_bytes = pa.Array.from_buffers(
            pa.binary(shingles[0].nbytes), len(shingles), [None, pa.py_buffer(shingles)]
        )
        packed_ids = np.sort(
            np.arange(len(lines)).repeat(counts) << 32
            | as_bytes.dictionary_encode().indices.to_numpy()
        )
        packed_ids = packed_ids[np.append(True, packed_ids[1:] != packed_ids[:-1])]
        self._numbers = packed_ids & 0xFFFFFFFF
        self._sizes = np.bincount(packed_ids >> 32)
        self._starts = np.cumsum(self._sizes) - self._sizes

    def similarities(self, line: int) -> np.ndarray:
        """Return the Jaccard similarity between the line at index `line` and every line."""
        in_line = np.zeros(len(self._numbers), bool)
        in_line[self._numbers[self._starts[line] :][: self._sizes[line]]] = True
        intersection_sizes = np.add.reduceat(
            in_line.take(self._numbers), self._starts, dtype=np.int32
        )
        return intersection_sizes / (
            self._sizes + self._sizes[line] - intersection_sizes
        )
