import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, sha1

from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import WORD, reference_connected_components, generate_text
from threadtide.llm import jobs
from threadtide.llm.dedup import line_links, minhash
from threadtide.llm.dedup.line_links import group_lines
from threadtide.llm.dedup.lines import dedup_lines
from threadtide.llm.dedup.minhash import LineMatchRule, ShingleSets, compute_lsh_buckets
from threadtide.scaling.checkpoints import store

CANDIDATE_LINES_SCHEMA = (
    "line_key bigint, line string, buckets array<bigint>, copies bigint"
)


def shingles(line):
    line = line.strip().lower()
    return {line[start : start + 8] for start in range(max(1, len(line) - 7))}


def jaccard(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def reference_line_groups(lines):
    """Group near-duplicate lines, using prefix filtering to find candidate pairs.

    Under any fixed ordering, sets with Jaccard similarity >= 0.8 share an element in their first fifth.
    """
    shingle_sets = {line: shingles(line) for line in lines}
    inverted_index = defaultdict(list)
    counts = Counter(
        shingle for line_shingles in shingle_sets.values() for shingle in line_shingles
    )
    for line, line_shingles in shingle_sets.items():
        for shingle in sorted(sorted(line_shingles), key=counts.get)[
            : len(line_shingles) // 5 + 1
        ]:
            inverted_index[shingle].append(line)
    pairs = {
        pair for group in inverted_index.values() for pair in combinations(group, 2)
    }
    return reference_connected_components(
        shingle_sets,
        ((a, b) for a, b in pairs if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8),
    )


def reference_dedup(docs):
    groups = reference_line_groups(
        {
            line
            for _, text in docs
            for line in (text or "").split("\n")
            if WORD.search(line)
        }
    )
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(docs), key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        retained_lines = []
        lines = (text or "").split("\n")
        for line in lines:
            if line not in seen:
                retained_lines.append(line)
                seen |= groups.get(line, set())
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines) - len(retained_lines),
        )
    return [results[doc] for doc in docs]


def edited(line, num_edits, rng):
    chars = list(line)
    for _ in range(num_edits):
        chars[rng.randrange(len(chars))] = rng.choice("qwxyz")
    return "".join(chars)


def test_similarities_match_exact_jaccard():
    lines = [
        "abcdefghijk",
        " ABCDEFGHIJKL\r",
        "ab",
        "ab",
        "abababababab",
        "\U0001f600" * 9,
        " ",
        generate_text(1, 40),
    ]
    shingle_sets = ShingleSets(lines, 8)
    for i, line in enumerate(lines):
        assert shingle_sets.similarities(i).tolist() == [
            jaccard(shingles(line), shingles(other)) for other in lines
        ]


def test_band_collision_rate_matches_theoretical_probability():
    rng, rule = random.Random(0), LineMatchRule()
    lines = [generate_text(seed, 25) for seed in range(1500)]
    variants = [edited(line, 2, rng) for line in lines]
    similarities = np.array(
        [jaccard(shingles(a), shingles(b)) for a, b in zip(lines, variants)]
    )
    collisions = compute_lsh_buckets(lines, rule) == compute_lsh_buckets(variants, rule)
    assert collisions.mean() == pytest.approx(
        (similarities**rule.rows_per_band).mean(), abs=0.02
    )
    assert (
        collisions.any(axis=1)[similarities >= 0.8].mean() >= rule.recall(0.8) > 0.997
    )


def test_packed_entries_are_deterministic_when_task_retry_reorders_rows(spark):
    lines = [
        generate_text(seed, 2)
        for seed in range(2 * minhash.ENTRIES_PER_BLOCK // LineMatchRule.bands)
    ]
    lines += [line.upper() for line in lines[::50]]
    table = pa.table({"line_key": range(len(lines)), "line": lines})

    def run_attempt(seed):
        permuted_df = spark.createDataFrame(
            table.take(np.random.default_rng(seed).permutation(len(table)))
        ).coalesce(1)
        return minhash.pack_entries_by_bucket_range(
            permuted_df, 7, LineMatchRule()
        ).select("address", sha1("parcel"))

    assert_same_rows(run_attempt(1), run_attempt(2))


def test_shuffle_partition_count_is_capped_for_large_inputs(spark, monkeypatch):
    monkeypatch.setattr(minhash, "MAX_PARTITIONS", 3)
    texts = [generate_text(1, 9), generate_text(2, 9), generate_text(1, 9).upper()]
    lines_df = spark.createDataFrame(enumerate(texts), "line_key bigint, line string")
    shared_buckets_df = minhash.find_shared_buckets(lines_df, 10**12, LineMatchRule())
    assert shared_buckets_df.rdd.getNumPartitions() == 3
    assert_same_rows(
        shared_buckets_df.groupBy("line_key").count(),
        [(0, LineMatchRule.bands), (2, LineMatchRule.bands)],
    )


def test_dedup_matches_reference(spark, corpus):
    assert_same_rows(
        jobs.deduplicated_lines(spark, corpus),
        reference_dedup(corpora.read(corpus, "documents")),
    )


def test_large_input_plans_handle_many_near_duplicates(spark, large_input_plans):
    rng = random.Random(1)
    banner = generate_text(0, 30)
    docs = [
        (n, f"{edited(banner, n % 5, rng)}\n{generate_text(n + 1, 8)}\n\nfooter")
        for n in range(25)
    ]
    result = dedup_lines(
        corpora.frame(spark, "documents", docs), LineMatchRule(bands=8, rows_per_band=2)
    )
    assert_same_rows(result, reference_dedup(docs))


def test_groups_similar_lines_that_do_not_match_bucket_representative(
    spark, large_input_plans
):
    rng = random.Random(2)
    lines = sorted({edited(generate_text(i % 6, 30), i % 4, rng) for i in range(40)})
    rows = [(key, line, [1], 1) for key, line in enumerate(lines)] + [
        (-1, "a leader like no other", [1], 99)
    ]
    labels = group_lines(
        store(spark.createDataFrame(rows, CANDIDATE_LINES_SCHEMA)), LineMatchRule()
    ).frame.collect()
    assert reference_connected_components(
        lines, ((lines[a], lines[b]) for a, b in labels)
    ) == reference_line_groups(lines)


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    rng, comparison_counts = random.Random(3), []
    names = ["".join(rng.choices("abcdefghij", k=9)) for _ in range(1500)]
    names += [name[:-1] + "z" for name in names[:40]]
    lines = [
        f"This page was last changed by one of our editors, whose name is {name} today"
        for name in names
    ]
    rows = [(key, line, [1], 1) for key, line in enumerate(lines)]

    def in_tiles_spy(members, original_in_tiles=line_links._in_tiles):
        pair_counts_df = members.groupBy("circle").agg(
            (count_if("is_probe") * count("*")).alias("pairs")
        )
        comparison_counts.append(pair_counts_df.agg(F.sum("pairs")).first()[0])
        return original_in_tiles(members)

    monkeypatch.setattr(line_links, "_in_tiles", in_tiles_spy)
    labels = group_lines(
        store(spark.createDataFrame(rows, CANDIDATE_LINES_SCHEMA)), LineMatchRule()
    ).frame.collect()
    shingle_sets = list(map(shingles, lines))
    matches = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    assert len(matches) >= 40 and sum(comparison_counts) < 20 * len(lines)
    assert reference_connected_components(
        range(len(lines)), labels
    ) == reference_connected_components(range(len(lines)), matches)


def test_preserves_emptied_documents_and_other_columns(spark):
    rows = [
        (1, "first line\n\nsecond line"),
        (2, "SECOND LINE \n\nfirst line"),
        (3, None),
        (4, ""),
    ]
    rows.append((5, "first line\nown"))
    docs = corpora.with_conflicting_columns(corpora.frame(spark, "documents", rows))
    result = dedup_lines(docs.withColumn("n_lines_removed", lit("stale")))
    assert result.columns == [*docs.columns, "n_lines_removed"]
    expected = [(*rows[0], 0), (2, "", 2), (3, None, 0), (4, "", 0), (5, "own", 1)]
    assert_same_rows(result.select("doc_id", "text", "n_lines_removed"), expected)
    corpora.assert_conflicting_columns_preserved(result)
