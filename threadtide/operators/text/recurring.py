"""Exact weekly counts of frequent terms, without materializing rows for the long tail of rare ones.

Most bigrams are rare, so map-side aggregation barely reduces them, and they are expensive to shuffle
and sort as individual rows. Tasks therefore emit one row per hash bucket of terms, with the counts packed
into binary values, which Spark copies whole instead of converting element by element as it does arrays.
All partial counts of a term land in the same bucket, where it is filtered on its exact totals.
"""

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline

from threadtide.functions.times import WeekAxis
from threadtide.operators.text.term_batches import (
    factorize,
    occurrences,
    find_run_bounds,
    decode_term_bytes,
)
from threadtide.operators.text.word_batches import from_bytes
from threadtide.operators.timeseries.series_batches import to_column
from threadtide.scaling.chunks import coalesce_batches

# A task holds one bucket in memory at a time; several buckets per task balance the load.
BUCKETS_PER_TASK = 8


def _pack_values(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice of `values` between consecutive `bounds` into one binary value."""
    offsets = pa.array(bounds.astype(np.int64) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def _unpack_values(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy()), dtype)


def _pack_bucket_counts(
    batch: pa.RecordBatch, pairs_from: str, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit a row per bucket with its terms' packed `letters`, `lengths` and `counts`, in runs of `sizes` by `weeks`."""
    (words, ngram_groups), (week_ids, weeks) = occurrences(
        batch, pairs_from
    ), factorize(batch["week"])
    if not len(words):
        return
    width = len(words) + 1
    shape = (len(weeks), width, width)
    keys = np.concatenate(
        [
            np.ravel_multi_index((week_ids[row], first, second), shape)
            for row, first, second in ngram_groups
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)

    # Sum the hashes of the space-separated parts so the bucket depends only on the term's text, even if a word has a space.
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.array(
        [*(sum(map(zlib.crc32, word.split(b" "))) for word in word_bytes), 0]
    )
    _, first, second = _unravel_cells(keys, width)
    bucket_ids = ((hashes[first] + hashes[second]) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    (week_ids, first, second), bucket_ids = _unravel_cells(
        keys[order], width
    ), bucket_ids[order].astype(np.int64)

    term_bytes, term_offsets = decode_term_bytes(words, first, second)
    bucket_bounds = find_run_bounds(bucket_ids)
    week_bounds = find_run_bounds(bucket_ids * len(weeks) + week_ids)
    week_offsets = np.searchsorted(week_bounds, bucket_bounds).astype(np.int32)
    yield pa.record_batch(
        {
            "bucket": bucket_ids[bucket_bounds[:-1]].astype(np.int32),
            "letters": _pack_values(term_bytes, term_offsets[bucket_bounds]),
            "lengths": _pack_values(
                np.diff(term_offsets).astype(np.int32), bucket_bounds
            ),
            "counts": _pack_values(counts.astype(np.int32)[order], bucket_bounds),
            "weeks": pa.ListArray.from_arrays(
                week_offsets, weeks.take(week_ids[week_bounds[:-1]])
            ),
            "sizes": pa.ListArray.from_arrays(week_offsets, np.diff(week_bounds)),
        }
    )


def _unravel_cells(
    keys: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split keys into (week, first word, second word) IDs. Scalar division is much faster than `np.unravel_index`."""
    prefixes = keys // width
    week_ids = prefixes // width
    return week_ids, prefixes - week_ids * width, keys - prefixes * width


def _find_candidate_terms(
    bucket: pa.Table, min_total: int, min_weeks: int
) -> tuple[tuple, tuple, np.ndarray]:
    """Return factorized terms and weeks, and their partial counts, for terms that may meet both thresholds."""
    offsets = np.append(
        0, _unpack_values(bucket["lengths"], np.int32).cumsum(dtype=np.int64)
    )
    term_ids, terms = factorize(
        from_bytes(_unpack_values(bucket["letters"], np.uint8), offsets)
    )
    week_ids, weeks = factorize(bucket["weeks"].combine_chunks().flatten())
    week_ids = np.repeat(
        week_ids, bucket["sizes"].combine_chunks().flatten().to_numpy()
    )
    counts = _unpack_values(bucket["counts"], np.int32)

    is_candidate = (np.bincount(term_ids, counts) >= min_total) & (
        np.bincount(term_ids) >= min_weeks
    )
    indices = np.flatnonzero(is_candidate[term_ids])
    reindexed_terms = (is_candidate.cumsum() - 1)[term_ids[indices]], terms.filter(
        is_candidate
    ).cast(pa.string())
    return reindexed_terms, (week_ids[indices], weeks), counts[indices]


def _aggregate_bucket(bucket: pa.Table, min_total: int, min_weeks: int) -> pa.Table:
    (term_ids, terms), (week_ids, weeks), counts = _find_candidate_terms(
        bucket, min_total, min_weeks
    )
    keys, group_ids = np.unique(term_ids * len(weeks) + week_ids, return_inverse=True)
    counts = np.bincount(group_ids, counts).astype(np.int64)
    term_ids, week_ids = np.divmod(keys, len(weeks))
    is_recurring = np.bincount(term_ids)[term_ids] >= min_weeks
    bounds = find_run_bounds(term_ids[is_recurring])
    arrays = [
        pa.ListArray.from_arrays(bounds, column)
        for column in (weeks.take(week_ids[is_recurring]), counts[is_recurring])
    ]
    return pa.table(
        [terms.take(term_ids[is_recurring][bounds[:-1]]), *arrays],
        names=["term", "week", "occurrences"],
    )


def _aggregate_per_term(
    tokenized: DataFrame,
    pairs_from: str,
    tasks: int,
    aggregate: Callable[[pa.Table], pa.Table],
    value_schema: str,
) -> DataFrame:
    """Apply `aggregate` to each bucket, producing one row per term with the columns in `value_schema`.

    The result has `tasks` partitions, partitioned and sorted by term, so later per-term steps need no shuffle.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            yield from _pack_bucket_counts(batch, pairs_from, tasks * BUCKETS_PER_TASK)

    weeks_schema = f"weeks {_weeks_type(tokenized)}, sizes array<int>"
    return (
        tokenized.select(*sorted({"week", "words", pairs_from}))
        .mapInArrow(
            pack_batches,
            f"bucket int, letters binary, lengths binary, counts binary, {weeks_schema}",
        )
        .repartition(tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(aggregate, f"term string, {value_schema}")
        .repartition(tasks, "term")
        .sortWithinPartitions("term")
    )


def _weeks_type(tokenized: DataFrame) -> str:
    return f"array<{tokenized.schema['week'].dataType.simpleString()}>"


def count(
    tokenized: DataFrame, pairs_from: str, min_total: int, min_weeks: int, tasks: int
) -> DataFrame:
    """Return (week, term, occurrences) for terms with at least `min_total` occurrences and `min_weeks` distinct weeks."""

    def aggregate(bucket: pa.Table) -> pa.Table:
        return _aggregate_bucket(bucket, min_total, min_weeks)

    return (
        _aggregate_per_term(
            tokenized,
            pairs_from,
            tasks,
            aggregate,
            f"week {_weeks_type(tokenized)}, occurrences array<bigint>",
        )
        .select("term", inline(arrays_zip("week", "occurrences")))
        .select("week", "term", "occurrences")
    )


def series(
    tokenized: DataFrame, axis: WeekAxis, min_total: int, tasks: int
) -> DataFrame:
    """Return (term, counts), with weekly counts as an array over `axis`. Other weeks count only towards `min_total`."""
    first_week = axis.first_week
    num_weeks = axis.weeks

    def aggregate(bucket: pa.Table) -> pa.Table:
        (term_ids, terms), (week_ids, weeks), counts = _find_candidate_terms(
            bucket, min_total, 1
        )
        positions = (
            weeks.fill_null(first_week - 1).to_numpy().astype(np.int64) - first_week
        )
        # Route weeks outside the axis to a trailing overflow column.
        positions[(positions < 0) | (positions >= num_weeks)] = num_weeks
        sums = np.bincount(
            term_ids * (num_weeks + 1) + positions[week_ids],
            counts,
            len(terms) * (num_weeks + 1),
        ).reshape(-1, num_weeks + 1)
        return pa.table(
            {"term": terms, "counts": to_column(sums[:, :num_weeks].astype(np.int64))}
        )

    return _aggregate_per_term(
        tokenized, "words", tasks, aggregate, "counts array<bigint>"
    )
