import json
from collections import defaultdict
from datetime import UTC, datetime

import pytest

from tests import forums
from tests import plain_ingest as plain
from tests.comparing import assert_same_rows, read_latest_report, to_sorted_rows
from threadtide.plans import feed, texts
from threadtide.sources import csv_files, drops
from threadtide.sources.upsert_table import UpsertTable

BUSY_DAY_PARTITION = "year=2024/month=01/day=15"


def _read_daily_csv_files(root) -> dict:
    return {
        path: path.read_bytes() for path in root.glob("*/year=*/month=*/day=*/*.csv")
    }


def test_daily_extract_writes_one_date_partition_matching_returned_rows(
    spark, forum, tmp_path
):
    expected = [
        record
        for record in plain.build_daily_records(forum)
        if record[2] == BUSY_DAY_PARTITION
    ]
    assert_same_rows(feed.daily_extract_job(spark, forum, tmp_path), expected)
    for post_type, schema in plain.read_schemas(forum).items():
        expected_csv_rows = [record[3] for record in expected if record[1] == post_type]
        assert_same_rows(
            plain.read_csv_rows(
                tmp_path / post_type / BUSY_DAY_PARTITION, list(schema)
            ),
            expected_csv_rows,
        )
        assert read_latest_report(tmp_path)["rows_written"][post_type] == len(
            expected_csv_rows
        )


def test_rerun_overwrites_only_its_date_partition(spark, awkward_forum, tmp_path):
    feed.daily_extract_job(
        spark, awkward_forum, tmp_path, run_date="2024-01-16", days_back=2
    )
    previous_day_files = _read_daily_csv_files(tmp_path)
    assert feed.daily_extract_job(spark, awkward_forum, tmp_path).count() > 0
    assert (
        feed.daily_extract_job(spark, awkward_forum, tmp_path, forum="silent").count()
        == 0
    )

    assert (
        previous_day_files
        and previous_day_files.items() < _read_daily_csv_files(tmp_path).items()
    )
    for post_type, schema in forums.DEFAULTS_BY_POST_TYPE.items():
        assert (
            plain.read_csv_rows(tmp_path / post_type / BUSY_DAY_PARTITION, list(schema))
            == []
        )


def test_scheduled_run_uses_current_utc_date(spark, awkward_forum, tmp_path):
    start_date = datetime.now(UTC).date().isoformat()
    feed.daily_extract_job(
        spark, awkward_forum, tmp_path, run_date="today", days_back=0
    )
    assert (
        start_date
        <= read_latest_report(tmp_path)["day"]
        <= datetime.now(UTC).date().isoformat()
    )


def test_daily_extract_loads_schemas_from_json_files(spark, awkward_forum, tmp_path):
    for post_type in forums.DEFAULTS_BY_POST_TYPE:
        (tmp_path / f"{post_type}_schema.json").write_text(
            json.dumps({"mood.level": 3, "forum": "", "seen": False})
        )
    extracted_df = feed.daily_extract_job(
        spark, awkward_forum, schema_path=str(tmp_path)
    )
    assert set(to_sorted_rows(extracted_df.select("cells"))) == {
        (("3", "quillmere", "False"),)
    }


def _reference_feed_summary(data_dir: str) -> list[tuple]:
    schemas = plain.read_schemas(data_dir)
    posts_by_partition = defaultdict(list)
    for _, post_type, partition, cells in plain.build_daily_records(data_dir):
        posts_by_partition[post_type, partition].append(
            dict(zip(schemas[post_type], cells))
        )
    summary = []
    for (post_type, partition), posts in posts_by_partition.items():
        day = datetime.strptime(partition, "year=%Y/month=%m/day=%d").date()
        timestamps = [int(post["created_utc"]) for post in posts]
        ids = {post["id"] for post in posts}
        summary.append(
            (
                post_type,
                day,
                partition,
                len(posts),
                len(ids),
                min(timestamps),
                max(timestamps),
            )
        )
    return summary


def test_backfill_summarizes_every_day_and_is_idempotent(spark, forum, tmp_path):
    for _ in range(2):
        assert_same_rows(
            feed.daily_extract_backfill(spark, forum, tmp_path),
            _reference_feed_summary(forum),
        )


def test_daily_extracts_are_readable_by_downstream_jobs(spark, awkward_forum, tmp_path):
    feed.daily_extract_backfill(spark, awkward_forum, tmp_path)
    paths = {
        f"{post_type}_path": tmp_path / post_type
        for post_type in forums.DEFAULTS_BY_POST_TYPE
    }
    posts_df = texts.unify_posts(
        spark, "unused", file_format="csv", start_year=1970, **paths
    )
    expected = [
        (post_type, plain.to_utc_datetime(plain.created(post)))
        for _, post_type, post in plain.read_dated_feed_records(awkward_forum)
    ]
    assert_same_rows(posts_df.select("post_type", "created"), expected)

    for infer_types, expected_type in ((False, "string"), (True, "int")):
        comments_df = csv_files.read_by_header(
            spark, str(tmp_path / "comments"), infer_types=infer_types
        )
        assert dict(comments_df.dtypes)["created_utc"] == expected_type


def test_backfill_preserves_partitions_outside_date_range(
    spark, awkward_forum, tmp_path
):
    first_run_df = feed.daily_extract_backfill(
        spark, awkward_forum, tmp_path, last_day="2024-01-14"
    )
    assert max(row.day.isoformat() for row in first_run_df.collect()) == "2024-01-14"
    files_before = _read_daily_csv_files(tmp_path)
    second_run_df = feed.daily_extract_backfill(
        spark, awkward_forum, tmp_path, first_day="2024-01-15"
    )
    assert_same_rows(second_run_df, _reference_feed_summary(awkward_forum))
    assert files_before.items() < _read_daily_csv_files(tmp_path).items()


def test_backfill_write_failure_leaves_existing_files_unchanged(
    spark, awkward_forum, tmp_path, monkeypatch
):
    feed.daily_extract_backfill(spark, awkward_forum, tmp_path, last_day="2024-01-15")
    files_before = _read_daily_csv_files(tmp_path)
    original_as_csv_rows = drops.as_csv_rows
    failing_predicate = "assert_true(day < '16', 'stopped') IS NULL"
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            drops,
            "as_csv_rows",
            lambda *args: original_as_csv_rows(*args).where(failing_predicate),
        )
        feed.daily_extract_backfill(spark, awkward_forum, tmp_path)
    assert _read_daily_csv_files(tmp_path) == files_before
    assert_same_rows(
        feed.daily_extract_backfill(spark, awkward_forum, tmp_path),
        _reference_feed_summary(awkward_forum),
    )


def _reference_merged_posts(data_dir: str) -> list[tuple]:
    versions_by_id = defaultdict(list)
    for row in forums.read(data_dir, "forum_comments"):
        versions_by_id[row["id"]].append(row | {"source": "archive", "feed_id": None})
    for feed_id, post_type, post in plain.read_dated_feed_records(data_dir):
        if post_type == "comments" and isinstance(post.get("id"), str):
            string_fields = {
                name: plain.strict_value_or_none(str, post.get(name))
                for name in ("id", "link_id", "author", "body")
            }
            numeric_fields = {
                "score": plain.strict_value_or_none(int, post.get("score"), bits=32),
                "retrieved_on": plain.strict_value_or_none(
                    int, post.get("retrieved_on")
                ),
                "created_utc": plain.created(post),
            }
            versions_by_id[post["id"]].append(
                string_fields | numeric_fields | {"source": "feed", "feed_id": feed_id}
            )

    def precedence_key(version: dict) -> list:
        tiebreakers = (
            version[name]
            for name in ("feed_id", "score", "body", "author", "created_utc", "link_id")
        )
        return plain.nulls_first_key(
            version["retrieved_on"], version["source"] == "feed", *tiebreakers
        )

    columns = (
        "id",
        "link_id",
        "author",
        "body",
        "score",
        "created_utc",
        "retrieved_on",
        "source",
    )
    return [
        (*map(max(group, key=precedence_key).get, columns), len(group))
        for group in versions_by_id.values()
    ]


def test_merge_keeps_latest_version_of_each_comment(spark, forum):
    assert_same_rows(
        feed.merge_feed_comments(spark, forum), _reference_merged_posts(forum)
    )


def test_incremental_merge_handles_overlapping_batches_and_interruption(
    spark, awkward_forum, tmp_path, monkeypatch
):
    archive_rows, feed_rows = (
        forums.read(awkward_forum, name) for name in ("forum_comments", "post_feed")
    )
    late_dir, middle_dir, early_dir = (
        forums.write(
            tmp_path / str(i), forum_comments=archive_rows, post_feed=batch_rows
        )
        for i, batch_rows in enumerate(
            (feed_rows[120:], feed_rows[30:150], feed_rows[:40])
        )
    )
    output_dir = str(tmp_path / "merged")
    first_run_rows = to_sorted_rows(
        feed.merge_feed_comments(spark, late_dir, output_dir)
    )

    def fail_before_comments_upsert(table, changes, batch, upsert=UpsertTable.upsert):
        if table.path.endswith("comments"):
            raise InterruptedError
        upsert(table, changes, batch)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "upsert", fail_before_comments_upsert)
        feed.merge_feed_comments(spark, middle_dir, output_dir)
    assert_same_rows(
        feed.comments_table(spark, output_dir).read().drop("feed_id"), first_run_rows
    )

    assert_same_rows(
        feed.merge_feed_comments(spark, early_dir, output_dir),
        _reference_merged_posts(awkward_forum),
    )
    assert_same_rows(
        feed.merge_feed_comments(spark, awkward_forum, output_dir),
        _reference_merged_posts(awkward_forum),
    )


def test_merge_ingests_new_archive_files_and_recovers_from_interruption(
    spark, awkward_forum, tmp_path, monkeypatch
):
    archive_rows, feed_rows = (
        forums.read(awkward_forum, name) for name in ("forum_comments", "post_feed")
    )
    data_dir = forums.write(
        tmp_path / "my data", forum_comments=archive_rows[::3], post_feed=feed_rows
    )
    output_dir = str(tmp_path / "merged")
    feed.merge_feed_comments(spark, data_dir, output_dir)

    def fail_after_archive_files_upsert(
        table, changes, batch, upsert=UpsertTable.upsert
    ):
        upsert(table, changes, batch)
        if table.path.endswith("archive_files"):
            raise InterruptedError

    forums.write_parquet_file(
        data_dir, "forum_comments", "added 100%", archive_rows[1::3]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "upsert", fail_after_archive_files_upsert)
        feed.merge_feed_comments(spark, data_dir, output_dir)
    forums.write_parquet_file(
        data_dir, "forum_comments", "year=2024/first", archive_rows[2::3]
    )
    assert_same_rows(
        feed.merge_feed_comments(spark, data_dir, output_dir),
        _reference_merged_posts(awkward_forum),
    )

    forums.write_parquet_file(data_dir, "forum_comments", "first", archive_rows[:5])
    assert_same_rows(
        feed.merge_feed_comments(spark, data_dir, output_dir),
        feed.merge_feed_comments(spark, data_dir),
    )
