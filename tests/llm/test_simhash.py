import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import WORD, reference_connected_components, generate_text
from threadtide.llm import jobs
from threadtide.llm.dedup import simhash, vantage_trees
from threadtide.scaling.checkpoints import store


def reference_fingerprint(text):
    words = WORD.findall(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_close_pairs(points, max_distance):
    distances = np.bitwise_count(points[:, None] ^ points)
    return set(
        map(tuple, np.argwhere((distances > 0) & (distances <= max_distance)).tolist())
    )


def make_clustered_fingerprints():
    """Generate random fingerprints, chains derived by flipping a few bits at a time, and one dense cluster."""
    rng = np.random.default_rng(0)
    points = [0, 2**64 - 1, *rng.integers(0, 2**64, 600, np.uint64).tolist()]
    for _ in range(1200):
        flipped_bits = set(rng.integers(0, 64, rng.integers(1, 5)).tolist())
        points.append(
            points[rng.integers(len(points))] ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(
        np.array(
            [*points, *(points[5] ^ low_bits for low_bits in range(0, 1024, 3))],
            np.uint64,
        )
    )


@pytest.mark.parametrize("reach", [0, 1, 2, 5])
def test_vp_tree_close_pairs_match_brute_force(reach):
    points = make_clustered_fingerprints()
    pairs = np.concatenate(
        [
            *vantage_trees.find_close_pairs(
                vantage_trees.build(points, 8), points, points, reach
            )
        ]
    )
    assert sorted(map(tuple, pairs.tolist())) == sorted(
        reference_close_pairs(points, reach)
    )


def test_triangle_inequality_prunes_most_comparisons():
    points = np.random.default_rng(1).integers(0, 2**64, 20_000, np.uint64)
    candidates = vantage_trees.find_candidate_leaves(
        vantage_trees.build(points, 16), points, 2
    )
    assert (
        sum(len(leaf.members) * len(queries) for leaf, queries in candidates)
        < 0.05 * len(points) ** 2
    )


def test_connectivity_is_preserved_across_shard_boundaries(spark):
    points = make_clustered_fingerprints()
    signed_points = points.view(np.int64).tolist()
    edges_df = vantage_trees.find_spanning_edges(
        store(spark.createDataFrame(pa.table({"fingerprint": signed_points}))),
        2,
        shards=12,
    )
    expected = reference_connected_components(
        signed_points,
        (
            (signed_points[a], signed_points[b])
            for a, b in reference_close_pairs(points, 2)
        ),
    )
    assert reference_connected_components(signed_points, edges_df.collect()) == expected


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    docs = corpora.read(corpus, "documents")
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    distinct = sorted(set(fingerprints))
    pairs = reference_close_pairs(np.array(distinct, np.uint64), 2)
    groups = reference_connected_components(
        fingerprints, ((distinct[a], distinct[b]) for a, b in pairs)
    )

    def get_min_doc_id(fingerprint):
        return min(
            (
                other_id
                for (other_id, _), other in zip(docs, fingerprints)
                if other in groups[fingerprint] and other_id is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for (doc_id, _), fingerprint in zip(docs, fingerprints)
    ]
    assert_same_rows(jobs.near_duplicate_documents(spark, corpus), expected)


def test_bit_counters_do_not_overflow_on_long_text(spark):
    text = "one two three " * 50_000 + generate_text(1, 30_000)
    [row] = simhash.find_near_duplicate_groups(
        corpora.frame(spark, "documents", [(1, text)])
    ).collect()
    assert int(row.fingerprint, 16) == reference_fingerprint(text)


def test_deduplication_keeps_one_row_per_group(spark, large_input_plans):
    long_text = generate_text(1, 5000)
    rows = [
        (9, long_text),
        (4, long_text + " more"),
        (None, long_text),
        *[(2, "twice")] * 2,
        (2, generate_text(2, 20)),
        (7, None),
        (8, ""),
    ]
    rows += [(doc_id, "crowd of copies") for doc_id in range(100, 200)]
    deduplicated_df = simhash.drop_near_duplicates(
        corpora.with_conflicting_columns(corpora.frame(spark, "documents", rows))
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [rows[1], rows[3], rows[5], rows[6], rows[8]],
    )
    corpora.assert_conflicting_columns_preserved(deduplicated_df)
