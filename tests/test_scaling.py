"""Scalability tests: join skew handling, range-partitioned sorts and efficient query plans."""

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    create_map,
    floor,
    lit,
    repeat,
    spark_partition_id,
    struct,
    when,
)

from tests import forums
from tests.comparing import assert_matches_sql, assert_same_rows
from threadtide import storage
from threadtide.operators.mining.components import connected_components
from threadtide.operators.mining.signature_join import SignatureJoin
from threadtide.operators.text.word_lists import WordList
from threadtide.plans import (
    archive,
    keywords,
    keywords_sql,
    similar_titles,
    similar_titles_sql,
    term_counts,
    term_series,
    texts,
)
from threadtide.scaling import checkpoints, limits, ranking
from threadtide.scaling.checkpoints import store
from threadtide.scaling.joins import lookup_join, salted_join
from threadtide.scaling.lookups import lookup_array_values
from threadtide.session import INITIAL_PARTITIONS, configure_shuffle_partitions


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_preserves_rows(
    spark, large_input_plans, how
):
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 50 != 1, col("id") % 90)
    skewed_df = spark.range(1200, numPartitions=12).select(join_key.alias("key"))
    lookup_df = spark.range(160).select(
        (col("id") % 80).alias("key"), col("id").alias("value")
    )
    joined_df = salted_join(skewed_df, lookup_df, "key", how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        rows = joined_df.withColumn("task", spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    hot_rows_per_partition = Counter(row.task for row in rows if row.key == 0)
    assert max(hot_rows_per_partition.values()) < hot_rows_per_partition.total() / 2


def test_lookup_join_broadcasts_only_tables_below_size_threshold(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.threadtide.broadcastBytes", 10_000)
    keys_df = session.range(50)
    assert "_salt" not in plan_of(
        lookup_join(keys_df, keys_df.withColumn("text", lit("short")), "id")
    )
    assert "_salt" in plan_of(
        lookup_join(keys_df, keys_df.withColumn("text", repeat(lit("long"), 100)), "id")
    )


def test_range_partitioned_ranking_matches_global_sort(spark, large_input_plans):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaabc"), float(rng.randrange(60)), f"n{i:03}") for i in range(400)
    ]
    df = spark.createDataFrame(rows, "team string, value double, name string")
    expected = []
    for team in "abc":
        team_rows = sorted(
            (row for row in rows if row[0] == team), key=lambda row: (-row[1], row[2])
        )
        cutoff = float(np.quantile([row[1] for row in team_rows], 0.9))
        expected += [(*row, rank, cutoff) for rank, row in enumerate(team_rows, 1)]
    assert_same_rows(
        ranking.rank_with_cutoff(df, "team", "value", "name", 0.9), expected
    )

    probabilities = [0, 0.001, 0.37, 0.5, 1]
    quantiles = np.quantile([row[1] for row in rows], probabilities)
    assert ranking.exact_quantiles(df, "value", probabilities) == pytest.approx(
        quantiles
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = range(-4_000, 300)
    star = range(1000, 1200)
    self_loop = [2000]
    edges = [
        *zip(chain, chain[1:]),
        *((node, 1100) for node in star),
        (2000, 2000),
        (1, 0),
    ]
    nodes_by_component = {}
    for node, component in connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(chain),
        list(star),
        self_loop,
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.85])
def test_similarity_join_finds_all_pairs_with_small_skewed_vocabulary(
    spark, tmp_path, threshold
):
    rng = random.Random(threshold)
    words = [f"w{i}" for i in range(120)]
    weights = [1 / (rank + 1) for rank in range(120)]
    titles = [
        " ".join(rng.choices(words, weights, k=rng.choice([1, 2, 3, 5, 8, 20, 200])))
        for _ in range(250)
    ]
    data_dir = forums.write(
        tmp_path,
        forum_submissions=[
            forums.make_submission(f"s{n}", t) for n, t in enumerate(titles)
        ],
    )
    session = spark.newSession()
    session.conf.set("spark.threadtide.tileRows", 16)
    for job, sql in (
        (similar_titles.similar_title_pairs, similar_titles_sql.SIMILAR_PAIRS),
        (similar_titles.similar_title_groups_job, similar_titles_sql.TITLE_GROUPS),
    ):
        result_df = job(session, data_dir, threshold=threshold)
        assert_matches_sql(result_df, sql.replace("> 0.6", f"> {threshold}"), data_dir)


def test_near_duplicates_are_connected_with_linear_edge_count(spark):
    variant = concat(lit("variant"), floor(col("id") / 2))
    vector = create_map(
        variant, lit(0.1), lit("daily"), lit(0.7), lit("thread"), lit(0.7)
    )
    profiles_df = (
        spark.range(20_000)
        .select("id", lit(1), vector)
        .toDF("profile", "copies", "vector")
    )
    edges_df = SignatureJoin(
        store(profiles_df), longest=3, threshold=0.6
    ).connecting_edges()
    # All profiles link to one representative in the "daily thread" bucket, and each variant links its two profiles.
    # No profile probes the single-word "daily" or "thread" buckets, so no comparisons happen there.
    assert edges_df.count() == 19_999 + 10_000


def test_store_recomputes_metrics_when_observation_is_unavailable(spark, monkeypatch):
    df = spark.range(100).withColumn("text", repeat(lit("x"), col("id").cast("int")))
    observed = store(df, top=F.max("id"))
    monkeypatch.setattr(checkpoints, "_has_arrived", lambda observation: False)
    recomputed = store(df, top=F.max("id"))
    assert (recomputed.rows, recomputed.size, recomputed.figures) == (
        100,
        observed.size,
        {"top": 99},
    )


def test_word_list_above_inline_limit_filters_array_elements(spark):
    session = spark.newSession()
    session.conf.set("spark.threadtide.inlineWords", 1)
    word_list = WordList(session.createDataFrame(["owl", "elm"], "string"))
    df = session.createDataFrame(
        [(["yew", "owl", None, "owl"],)], "terms array<string>"
    )
    assert word_list.prune(df, "terms").first().terms == ["owl", "owl"]


def test_store_writes_to_shared_dir_without_caching(spark):
    shared_dir = Path(storage.get_shared_dir(spark).removeprefix("file:"))
    existing_files = set(shared_dir.rglob("part-*"))
    checkpoint = store(spark.range(100, numPartitions=3), greatest=F.max("id"))
    assert (
        len(set(shared_dir.rglob("part-*")) - existing_files) == 3
        and not checkpoint.frame.is_cached
    )
    assert (checkpoint.rows, checkpoint.figures) == (100, {"greatest": 99})


def test_shuffle_partitions_scale_for_large_inputs_unless_already_configured(
    spark, awkward_forum, monkeypatch
):
    session = spark.newSession()
    configure_shuffle_partitions(session, awkward_forum)
    assert not session.conf.get(INITIAL_PARTITIONS, None)
    for terabytes in (1, 2):
        monkeypatch.setattr(
            storage, "total_bytes", lambda *_, size=terabytes * 2**40: size
        )
        configure_shuffle_partitions(session, awkward_forum)
        assert session.conf.get(INITIAL_PARTITIONS) == "16384"


def test_checkpoint_size_includes_nested_strings(spark):
    text = repeat(lit("x"), 1000)
    nested_df = spark.range(10).select(
        array(struct(text), struct(text)), create_map(lit(1), text).alias("m")
    )
    assert 30_000 < store(nested_df).size < 35_000


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_array_lookup_preserves_order_duplicates_and_empty_arrays_with_or_without_broadcast(
    spark, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set("spark.threadtide.broadcastBytes", broadcast_bytes)
    words_df = session.createDataFrame(
        [(["b", "?", "a", "b"],), ([],), ([],), (["?"],)], "words array<string>"
    )
    lookup_df = session.createDataFrame(
        [("a", 1), ("b", 2), ("c", 3)], "word string, code int"
    )
    codes_df = lookup_array_values(words_df, "words", lookup_df, "codes").select(
        "codes"
    )
    assert_same_rows(codes_df, [([2, None, 1, 2],), ([],), ([],), ([None],)])


def test_keyword_weights_are_unchanged_when_only_frequent_words_are_broadcast(
    spark, awkward_forum, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.threadtide.broadcastBytes", 1_500)
    result_df = keywords.comment_keywords(session, awkward_forum)
    assert "Union" in plan_of(result_df)
    assert_matches_sql(result_df, keywords_sql.COMMENT_KEYWORDS, awkward_forum)


def test_weekly_counts_push_down_year_filter_prune_columns_and_tokenize_once(
    spark, sample_forum, plan_of
):
    plan = plan_of(term_counts.weekly_term_counts(spark, sample_forum))
    assert plan.count("GreaterThanOrEqual(created_utc,1356998400)") == 2
    assert "ReadSchema: struct<body:string,created_utc:bigint>" in plan
    assert (
        plan.count("regexp_extract_all") == plan.count("Exchange hashpartitioning") == 1
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (term_counts.weekly_term_counts, 1),
        (term_counts.encode_posts, 0),
        (term_counts.post_top_terms, 0),
        (keywords.comment_keywords, 0),
        (texts.lemmatize_comments, 0),
    ],
)
def test_text_from_many_files_is_tokenized_once_and_never_shuffled(
    spark, tmp_path, plan_of, job, shuffles
):
    data_dir = forums.write(tmp_path)
    for i in range(spark.sparkContext.defaultParallelism):
        forums.write_parquet_file(data_dir, "forum_comments", f"more{i}", [])
    plan = plan_of(job(spark, data_dir))
    assert plan.count("Exchange") == shuffles
    assert plan.count("regexp_extract_all") == plan.count("FileScan")


def test_decomposition_runs_in_jvm_and_shuffles_only_counts(
    spark, sample_forum, plan_of
):
    plan = plan_of(term_series.variance_ratios(spark, sample_forum))
    assert plan.count("Exchange hashpartitioning") == 2
    assert not any(
        operator in plan
        for operator in (
            "Python",
            "Arrow",
            "SinglePartition",
            "Cartesian",
            "NestedLoop",
        )
    )


def test_thread_heads_and_tails_apply_window_limit_before_shuffle(
    spark, sample_forum, plan_of
):
    assert (
        plan_of(archive.thread_heads_and_tails(spark, sample_forum)).count(
            "row_number(), 5, Partial"
        )
        == 2
    )


def test_output_dir_defaults_to_configured_checkpoint_dir(tmp_path):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: f"{tmp_path}/of-this-session"
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": str(tmp_path)}
    )
    assert storage.resolve_output_dir(session, None).startswith(
        f"{tmp_path}/threadtide-"
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_partition_count_scales_with_rows_up_to_max_partitions(spark):
    partition_counts = [
        limits.estimate_num_partitions(spark, num_rows)
        for num_rows in (0, 10**9, 10**13)
    ]
    assert partition_counts == [
        spark.sparkContext.defaultParallelism,
        2000,
        limits.MAX_PARTITIONS,
    ]
