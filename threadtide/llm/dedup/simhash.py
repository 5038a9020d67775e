"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count_if, format_string, isnull

from threadtide.llm.common.batches import as_list, limit_arrow_batch_bytes
from threadtide.llm.common.documents import (
    left_join_as_struct,
    document_key,
    string_or_empty,
)
from threadtide.llm.common.union_find import (
    connected_components,
    with_component,
    with_min_member,
)
from threadtide.llm.dedup.vantage_trees import find_spanning_edges
from threadtide.scaling.checkpoints import store

HASH_SEED = 42
FINGERPRINT_BITS = 64
SHINGLES_PER_BLOCK = 2**16 - 1


@dataclass(frozen=True)
class SimHashRule:
    shingle_words: int = 3
    max_bits: int = 2


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    # On bytes, `lower` and `split` only handle ASCII, which is the intended tokenisation.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BLOCK):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BLOCK].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash of `text`: the bits set in over half of its word shingles' XXH64 hashes, counting duplicates.

    Only ASCII letters are lower-cased. A text shorter than a shingle forms one shingle; a text with no words hashes to zero.
    """

    @arrow_udf("bigint")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(
                    _compute_fingerprint(doc, shingle_words) for doc in as_list(texts)
                ),
                np.int64,
            )
        )

    return fingerprint_texts(text.cast("binary"))


def _assign_duplicate_groups(docs: DataFrame, rule: SimHashRule) -> DataFrame:
    """Return (document, fingerprint, first) for each row. Fingerprints are deduplicated before comparison."""
    limit_arrow_batch_bytes(docs.sparkSession)
    fingerprint_col = fingerprint(string_or_empty("text"), rule.shingle_words).alias(
        "fingerprint"
    )
    fingerprints_df = store(
        docs.select(document_key().alias("document"), fingerprint_col)
    ).frame
    labels_df = connected_components(
        find_spanning_edges(
            store(fingerprints_df.select("fingerprint").distinct()), rule.max_bits
        )
    )
    return with_min_member(
        with_component(fingerprints_df, "fingerprint", labels_df), "document"
    )


def find_near_duplicate_groups(
    docs: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Return (doc_id, hex fingerprint, component_id) for every row of `docs`, including duplicate rows.

    Documents are connected if their fingerprints differ in at most `rule.max_bits` bits.
    `component_id` is the smallest id in the connected component, and is null only if all its ids are.
    Null texts and texts with no words have fingerprint zero, which is matched like any other.
    Other columns are ignored.
    """
    return _assign_duplicate_groups(docs, rule).select(
        "document.doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Keep exactly one row with the smallest id from each `find_near_duplicate_groups` group, preserving all columns."""
    is_first = col("document") == col("first")
    duplicate_keys = store(
        _assign_duplicate_groups(docs, rule)
        .groupBy(col("document").alias("key"), is_first.alias("is_first"))
        .count()
        .where(~col("is_first") | (col("count") > 1)),
        repeated_firsts=count_if("is_first"),
    )
    flagged_df = left_join_as_struct(docs, document_key(), duplicate_keys)
    deduplicated_df = flagged_df.where(isnull("is_first"))
    if duplicate_keys.figures["repeated_firsts"]:
        deduplicated_df = deduplicated_df.union(
            flagged_df.where("is_first").dropDuplicates(["key"])
        )
    return deduplicated_df.select("row.*")
