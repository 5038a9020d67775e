import zlib
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from tests.comparing import assert_same_rows
from tests.llm import corpora
from threadtide.llm import jobs, jobs_sql, sharding


def test_shard_plan_matches_sql_reference(spark, corpus):
    plan = jobs.shard_plan(spark, corpus).toArrow()
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
        expected = conn.sql(jobs_sql.SHARD_POSITIONS_SQL).to_arrow_table()
    assert_same_rows(plan.select(expected.column_names), expected)
    assert_same_rows(
        plan.select(["doc_id", "text_crc32", "law", "grown_shard"]),
        [
            (doc_id, zlib.crc32((text or "").encode()), "bytes", None)
            for doc_id, text in corpora.read(corpus, "documents")
        ],
    )


def test_shards_are_balanced_by_bytes_despite_duplicate_rows(spark, large_input_plans):
    rows = [(7, "same")] * 300 + [(i, "x" * (i % 50)) for i in range(300)]
    sharded_df = sharding.assign_shards(
        corpora.with_conflicting_columns(corpora.frame(spark, "documents", rows)), 9
    )
    shards = defaultdict(list)
    for row in sharded_df.orderBy("shard", "slot").collect():
        shards[row.shard].append(row)

    assert [row.doc_id for shard in shards.values() for row in shard] == sorted(
        doc_id for doc_id, _ in rows
    )
    assert all(
        [row.slot for row in shard] == list(range(len(shard)))
        for shard in shards.values()
    )
    sizes = [
        sum(len(row.text) + 8 for row in shards[shard_id]) for shard_id in range(9)
    ]
    assert all(abs(size - sum(sizes) / 9) <= 57 for size in sizes)
    corpora.assert_conflicting_columns_preserved(sharded_df)


def test_sizes_near_int64_max_do_not_overflow(spark):
    df = spark.range(4).select(col("id").alias("doc_id"), lit("old").alias("shard"))
    sharded_df = sharding.assign_shards(df, 1000, lit(2**59))
    assert_same_rows(sharded_df, [(0, 125, 0), (1, 375, 0), (2, 625, 0), (3, 875, 0)])


def test_large_shard_is_written_by_multiple_tasks_in_slot_order(
    spark, tmp_path, large_input_plans
):
    docs_df = corpora.frame(
        spark, "documents", [(i, "text") for i in reversed(range(360))]
    )
    sharding.write_shards(sharding.assign_shards(docs_df, 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        ids = [
            doc_id
            for file in files
            for doc_id in pq.read_table(file)["doc_id"].to_pylist()
        ]
        assert len(files) >= 3 and ids == list(range(120 * shard, 120 * (shard + 1)))
