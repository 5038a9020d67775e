"""Streaming results are independent of how the input is split across files, runs and replays."""

import os
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests import forums
from tests import plain_ingest as plain
from tests.comparing import assert_matches_sql, assert_same_rows, to_sorted_rows
from threadtide.plans import feed, term_counts
from threadtide.sources.upsert_table import COMPACTION_INTERVAL, UpsertTable
from threadtide.streaming import comments, comments_sql, deliveries
from threadtide.streaming.runner import TriggerConfig


def _reference_latest_records(data_dir: str) -> list[tuple]:
    versions_by_key = defaultdict(list)
    for feed_id, post_type, post in plain.read_dated_feed_records(data_dir, forum=None):
        if isinstance(post.get("id"), str):
            string_fields = (
                "forum",
                "author",
                "body" if post_type == "comments" else "selftext",
            )
            int_values = plain.strict_value_or_none(
                int, post.get("score"), bits=32
            ), plain.strict_value_or_none(int, post.get("retrieved_on"))
            versions_by_key[post_type, post["id"]].append(
                (
                    feed_id,
                    *(
                        plain.strict_value_or_none(str, post.get(field))
                        for field in string_fields
                    ),
                    *int_values,
                )
            )
    return [
        (
            *key,
            *max(
                versions,
                key=lambda version: plain.nulls_first_key(version[-1], version[0]),
            ),
            len(versions),
        )
        for key, versions in versions_by_key.items()
    ]


def _run_incrementally_with_failure(
    spark, job, table: str, base_dir, monkeypatch, stop_at: str | None
):
    """Ingest the edge-case dataset as four files over two runs, with a failed run in between if `stop_at` is set.

    The later files are backdated by years to simulate files moved in from another location.
    """
    tables = forums.make_edge_case_tables()
    rows = tables.pop(table)[::-1]
    data_dir = forums.write(base_dir / "data", **tables, **{table: rows[::3]})
    output_dir = str(base_dir / "output")
    job(spark, data_dir, output_dir)
    for part in (1, 2):
        forums.write_parquet_file(data_dir, table, f"later{part}", rows[part::3])
        os.utime(
            f"{data_dir}/{table}.parquet/later{part}.parquet",
            (0, time.time() - part * 365 * forums.SECONDS_PER_DAY),
        )

    def upsert_then_fail_before_commit(
        target_table, changes_df, batch_id, upsert=UpsertTable.upsert
    ):
        upsert(target_table, changes_df, batch_id)
        if target_table.path.endswith(stop_at):
            raise InterruptedError

    if stop_at:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(UpsertTable, "upsert", upsert_then_fail_before_commit)
            job(spark, data_dir, output_dir, pace=TriggerConfig(files_per_batch=1))
    return job(spark, data_dir, output_dir, pace=TriggerConfig(files_per_batch=1))


def test_daily_ingest_partitions_accepted_records_by_day(spark, forum, tmp_path):
    expected = plain.build_daily_records(forum)
    assert_same_rows(deliveries.stream_daily_ingest(spark, forum, tmp_path), expected)
    _, post_type, partition_dir, _ = expected[0]
    written_rows = plain.read_csv_rows(
        tmp_path / post_type / partition_dir,
        [*plain.read_schemas(forum)[post_type], "feed_id"],
    )
    assert_same_rows(
        written_rows,
        [
            [*row[3], str(row[0])]
            for row in expected
            if row[1:3] == (post_type, partition_dir)
        ],
    )


def test_daily_ingest_resumes(spark, awkward_forum, tmp_path, monkeypatch):
    result_df = _run_incrementally_with_failure(
        spark, deliveries.stream_daily_ingest, "post_feed", tmp_path, monkeypatch, None
    )
    assert_same_rows(result_df, plain.build_daily_records(awkward_forum))


@pytest.mark.parametrize(
    ("owner", "intruder"),
    [
        (deliveries.stream_daily_ingest, feed.daily_extract_backfill),
        (deliveries.stream_daily_ingest, feed.daily_extract_job),
        (feed.daily_extract_backfill, deliveries.stream_daily_ingest),
    ],
)
def test_streaming_and_batch_jobs_cannot_share_output_dir(
    spark, awkward_forum, tmp_path, owner, intruder
):
    rows = to_sorted_rows(owner(spark, awkward_forum, tmp_path))
    files = set(tmp_path.rglob("*"))
    with pytest.raises(ValueError, match="another output folder"):
        intruder(spark, awkward_forum, tmp_path)
    assert set(tmp_path.rglob("*")) == files
    assert_same_rows(owner(spark, awkward_forum, tmp_path), rows)


def test_streaming_sample_matches_batch_sample(spark, tmp_path):
    posts = [
        forums.make_comment(f"c{n}", f"word{n}", forums.epoch_in_week(3))
        for n in range(100)
    ]
    data_dir = forums.write(tmp_path, forum_comments=posts)
    sampled_rows = to_sorted_rows(
        comments.stream_weekly_term_counts(spark, data_dir, sample_fraction=0.5)
    )
    assert 30 < len(sampled_rows) < 70
    assert_same_rows(
        term_counts.weekly_term_counts(spark, data_dir, sample_fraction=0.5),
        sampled_rows,
    )
    with pytest.raises(ValueError, match="Parquet"):
        comments.stream_weekly_term_counts(spark, data_dir, file_format="csv")


def test_latest_posts_keeps_latest_record_per_post(spark, forum):
    assert_same_rows(
        deliveries.stream_latest_posts(spark, forum), _reference_latest_records(forum)
    )


def test_latest_posts_resumes_after_failure(
    spark, awkward_forum, tmp_path, monkeypatch
):
    result_df = _run_incrementally_with_failure(
        spark,
        deliveries.stream_latest_posts,
        "post_feed",
        tmp_path,
        monkeypatch,
        "latest_posts",
    )
    assert_same_rows(result_df, _reference_latest_records(awkward_forum))


@pytest.mark.parametrize(
    ("job", "sql", "stop_at"),
    [
        (
            comments.stream_weekly_term_counts,
            comments_sql.WEEKLY_TERM_COUNTS,
            "weekly_counts",
        ),
        (
            comments.stream_watchlist_threads,
            comments_sql.WATCHLIST_THREADS,
            "watchlist_threads",
        ),
        (comments.stream_burst_alerts, comments_sql.BURST_ALERTS, "watched_counts"),
    ],
    ids=["counts", "watchlist", "alerts"],
)
def test_comment_streams_resume_after_failure(
    spark, awkward_forum, tmp_path, monkeypatch, job, sql, stop_at
):
    result_df = _run_incrementally_with_failure(
        spark, job, "forum_comments", tmp_path, monkeypatch, stop_at
    )
    assert_matches_sql(result_df, sql, awkward_forum)


def test_processing_time_trigger_ingests_new_files_until_stopped(spark, tmp_path):
    comment = forums.make_comment("c", "owl", forums.epoch_in_week(3))
    data_dir = forums.write(tmp_path / "data", forum_comments=[comment])
    forums.write_parquet_file(tmp_path, "forum_comments", "later", [comment, comment])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            comments.stream_weekly_term_counts,
            spark,
            data_dir,
            pace=TriggerConfig(every="1 second"),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            (tmp_path / "forum_comments.parquet").rename(
                f"{data_dir}/forum_comments.parquet/later"
            )
            while (
                query.isActive
                and sum(progress.numInputRows > 0 for progress in query.recentProgress)
                < 2
            ):
                query.processAllAvailable()
        finally:
            query.stop()
    assert to_sorted_rows(future.result()) == [(3, "owl", 3)]


def test_late_comments_retract_alert_without_affecting_other_terms(spark, tmp_path):
    spike_comments = [
        forums.make_comment(term, f"{term} " * 60, forums.epoch_in_week(100))
        for term in ("comet", "flood")
    ]
    watch_terms = [{"term": "comet"}, {"term": "flood"}]
    data_dir = forums.write(
        tmp_path / "data", forum_comments=spike_comments, watch_terms=watch_terms
    )
    output_dir = tmp_path / "output"
    alerts = to_sorted_rows(comments.stream_burst_alerts(spark, data_dir, output_dir))
    assert alerts == [("comet", 100, 60, 0.0), ("flood", 100, 60, 0.0)]

    late_comments = [
        forums.make_comment(f"c{week}", "comet " * 45, forums.epoch_in_week(week))
        for week in range(60, 100, 2)
    ]
    forums.write_parquet_file(data_dir, "forum_comments", "late", late_comments)
    assert to_sorted_rows(
        comments.stream_burst_alerts(spark, data_dir, output_dir)
    ) == [("flood", 100, 60, 0.0)]


def test_upsert_table_merges_batches_and_ignores_replays_and_partial_writes(
    spark, tmp_path
):
    def sum_by_key(df, keys):
        return df.groupBy(*keys).agg(F.sum("n").alias("n"))

    table = UpsertTable(spark, str(tmp_path), "id bigint, n bigint", ["id"], sum_by_key)
    assert table.read().count() == 0
    partial_write_dir = tmp_path / "000000002-000000002-deadbeef"
    partial_write_dir.mkdir()
    # Simulate a truncated file left by a killed writer.
    (partial_write_dir / "part-0.parquet").write_text("cut off")

    num_batches = COMPACTION_INTERVAL + 2
    for batch_id in [*range(num_batches), 3, num_batches - 1]:
        table.upsert(
            spark.range(batch_id + 1, numPartitions=1).withColumn("n", lit(1)), batch_id
        )
    assert_same_rows(
        table.read(), [(key, num_batches - key) for key in range(num_batches)]
    )
    assert (table.last_batch(), len(table.superseded())) == (
        num_batches - 1,
        COMPACTION_INTERVAL - 1,
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "spares_unchanged_rows"), [(2**20, True), (0, False)]
)
def test_upsert_table_returns_same_rows_regardless_of_broadcast_threshold(
    spark, tmp_path, capsys, broadcast_bytes, spares_unchanged_rows
):
    session = spark.newSession()
    session.conf.set("spark.threadtide.broadcastBytes", broadcast_bytes)
    table = comments.weekly_counts_table(session, str(tmp_path))
    for batch_id, rows in enumerate(
        ([(1, "owl", 2), (2, "owl", 5)], [(1, "owl", 1), (1, "elm", 1)])
    ):
        table.upsert(session.createDataFrame(rows, table.schema), batch_id)
    result_df = table.read()
    result_df.explain()
    assert ("LeftAnti" in capsys.readouterr().out) == spares_unchanged_rows
    assert_same_rows(result_df, [(1, "owl", 3), (2, "owl", 5), (1, "elm", 1)])
