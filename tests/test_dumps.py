import csv
import io
import json
import re
from collections import defaultdict

import pytest
import zstandard

from tests import forums
from tests import plain_ingest as plain
from tests.comparing import (
    assert_same_rows,
    read_latest_report,
    to_sorted_rows,
    list_run_dirs,
)
from threadtide.plans import dumps, texts
from threadtide.sources.dumps import read_dump_files
from threadtide.sources.exports import EXPORT_FIELDS


def test_audit_accounts_for_every_line(spark, forum):
    lines = defaultdict(list)
    for row in forums.read(forum, "dump_lines"):
        post = plain.parse_json_object(row["line"])
        created = None if post is None else plain.created(post)
        status = (
            "unreadable" if post is None else "undated" if created is None else "good"
        )
        lines[row["post_type"], status].append((row["line_id"], created))
    expected = []
    for key, group in lines.items():
        timestamps = [created for _, created in group if created is not None]
        expected.append(
            (
                *key,
                len(group),
                min(group)[0],
                min(timestamps, default=None),
                max(timestamps, default=None),
            )
        )
    assert_same_rows(dumps.dump_line_audit(spark, forum), expected)


def test_attribute_frequency_counts_top_level_keys(spark, forum):
    occurrences_by_field = defaultdict(list)
    for _, post_type, post in plain.read_dump_objects(forum):
        for name, value in post.items():
            occurrences_by_field[post_type, name].append(
                (value is not None, plain.created(post))
            )
    expected = []
    for key, occurrences in occurrences_by_field.items():
        years = [
            plain.to_utc_datetime(created).year
            for _, created in occurrences
            if created is not None
        ]
        non_null_count = sum(is_not_null for is_not_null, _ in occurrences)
        expected.append(
            (
                *key,
                len(occurrences),
                non_null_count,
                min(years, default=None),
                max(years, default=None),
            )
        )
    assert_same_rows(dumps.dump_attribute_frequency(spark, forum), expected)


def test_schema_drift_groups_lines_by_missing_and_extra_fields(spark, forum):
    schemas = plain.read_schemas(forum)
    lines = defaultdict(list)
    for line_id, post_type, post in plain.read_dump_objects(forum):
        fields = schemas[post_type].keys()
        lines[
            post_type,
            ",".join(sorted(fields - post.keys())),
            ",".join(sorted(post.keys() - fields)),
        ].append(line_id)
    assert_same_rows(
        dumps.dump_schema_drift(spark, forum),
        [(*key, len(ids), min(ids)) for key, ids in lines.items()],
    )


def _to_comparable_fields(post: dict) -> list[tuple]:
    return [
        (name, isinstance(value, bool), ("nan",) if plain.is_nan(value) else value)
        for name, value in post.items()
    ]


def test_normalization_enforces_schema_and_preserves_values(spark, forum, tmp_path):
    schemas = plain.read_schemas(forum)
    objects = plain.read_dump_objects(forum)
    rows = {
        row.line_id: row
        for row in dumps.normalize_dump_job(spark, forum, tmp_path).collect()
    }
    assert len(rows) == len(objects)
    for line_id, post_type, post in objects:
        schema, row = schemas[post_type], rows[line_id]
        expected_doc = {
            name: default if post.get(name) is None else post[name]
            for name, default in schema.items()
        }
        assert _to_comparable_fields(json.loads(row.doc)) == _to_comparable_fields(
            expected_doc
        )
        assert row.defaulted == [name for name in schema if post.get(name) is None]
        assert row.dropped == sorted(post.keys() - schema.keys())

    for post_type in schemas:
        files = list_run_dirs(tmp_path)[0].glob(
            f"normalized/post_type={post_type}/*.txt"
        )
        written_lines = [
            line for path in files for line in path.read_text().split("\n") if line
        ]
        assert sorted(written_lines) == sorted(
            row.doc for row in rows.values() if row.post_type == post_type
        )
    line_count = len(forums.read(forum, "dump_lines"))
    assert read_latest_report(tmp_path)["lines"] == {
        "read": line_count,
        "rejected": line_count - len(objects),
    }


def test_reads_uncompressed_and_zstd_dump_files(spark, awkward_forum, tmp_path):
    lines = defaultdict(str)
    for row in forums.read(awkward_forum, "dump_lines"):
        lines[row["post_type"]] += row["line"] + "\n"
    paths = {
        "comments": tmp_path / "comments.zst",
        "submissions": tmp_path / "submissions.ndjson",
    }
    paths["comments"].write_bytes(zstandard.compress(lines["comments"].encode()))
    paths["submissions"].write_text(lines["submissions"])

    actual_df = dumps.normalize_dump_job(
        spark, awkward_forum, dump_paths={k: str(path) for k, path in paths.items()}
    )
    assert_same_rows(
        actual_df.drop("line_id"),
        dumps.normalize_dump_job(spark, awkward_forum).drop("line_id"),
    )


def test_reads_zstd_files_with_2gb_window_and_multiple_frames(spark, tmp_path):
    def compress_frame(text: str, window_log: int) -> bytes:
        params = zstandard.ZstdCompressionParameters(window_log=window_log)
        compressor = zstandard.ZstdCompressor(compression_params=params).compressobj()
        return compressor.compress(text.encode()) + compressor.flush()

    lines = [f'{{"n": {number}, "body": "é🦆"}}' for number in range(5000)]
    dump_dir = tmp_path / "dumps of 2024"
    dump_dir.mkdir()
    (dump_dir / "long.zst").write_bytes(
        compress_frame("\n".join(lines), 31) + compress_frame("\r\n\nlast", 31)
    )
    assert read_dump_files(spark, dump_dir, "comments").count() == len(lines) + 2

    (dump_dir / "short.zst").write_bytes(compress_frame("short\n", 20))
    (dump_dir / "plain.txt").write_text("plain\n")
    rows = read_dump_files(spark, dump_dir, "comments").collect()
    assert sorted(row.line for row in rows) == sorted(
        [*lines, "", "last", "short", "plain"]
    )
    assert len({row.line_id for row in rows}) == len(rows)


def test_csv_export_rejects_incomplete_lines_and_round_trips(spark, forum, tmp_path):
    fields = EXPORT_FIELDS["submissions"]
    defaults = {
        "forum_subscribers": 0,
        "gilded": 0,
        "stickied": False,
        "secure_media": None,
        "secure_media_embed": {},
    }
    expected = []
    for line_id, post_type, post in plain.read_dump_objects(forum):
        if (
            post_type == "submissions"
            and plain.created(post) is not None
            and (defaults | post).keys() >= set(fields)
        ):
            cells = (
                defaults
                | post
                | {
                    "created_utc": f"{plain.to_utc_datetime(plain.created(post)):%Y-%m-%d %H:%M:%S}"
                }
            )
            expected.append(
                (line_id, *(str(cells[name]) for name in dumps.EXPORT_SUMMARY_FIELDS))
            )
    assert_same_rows(dumps.dump_to_csv_job(spark, forum, tmp_path), expected)

    written_rows = plain.read_csv_rows(
        list_run_dirs(tmp_path)[0] / "submissions", fields
    )
    summary_rows = [
        [cells[fields.index(name)] for name in dumps.EXPORT_SUMMARY_FIELDS]
        for cells in written_rows
    ]
    assert_same_rows(summary_rows, [row[1:] for row in expected])
    line_count = sum(
        row["post_type"] == "submissions" for row in forums.read(forum, "dump_lines")
    )
    assert read_latest_report(tmp_path)["lines"] == {
        "read": line_count,
        "rejected": line_count - len(expected),
    }


def _coerce_to_default_type(value, default):
    if value is None or plain.is_nan(value):
        return default
    if isinstance(default, bool):
        return bool(value) if isinstance(value, int | float) else default
    if isinstance(default, int):
        return (
            default
            if plain.parse_integer(value) is None
            else plain.parse_integer(value)
        )
    return value if isinstance(value, str) else json.dumps(value)


def test_parquet_fields_are_cast_to_the_type_of_their_default(spark, forum):
    schemas, expected = plain.read_schemas(forum), []
    for line_id, post_type, post in plain.read_dump_objects(forum):
        typed = {
            name: _coerce_to_default_type(post.get(name), default)
            for name, default in schemas[post_type].items()
        }
        typed.setdefault("body", typed.get("selftext"))
        expected.append(
            (line_id, post_type, *(typed[name] for name in dumps.TABLE_SUMMARY_FIELDS))
        )
    assert_same_rows(dumps.dump_to_parquet_job(spark, forum), expected)


def test_converted_tables_are_readable_downstream_and_rerun_adds_no_duplicates(
    spark, awkward_forum, tmp_path
):
    results = [
        dumps.dump_to_parquet_job(spark, awkward_forum, tmp_path) for _ in range(2)
    ]
    recent_df = (
        results[0]
        .where(f"created_utc >= {forums.to_epoch('2013-01-01')}")
        .select("post_type", "id", "author")
    )
    assert len(list_run_dirs(tmp_path)) == 2
    for run_dir in list_run_dirs(tmp_path):
        assert_same_rows(
            texts.unify_posts(spark, str(run_dir)).select(*recent_df.columns), recent_df
        )
    rejected = len(forums.read(awkward_forum, "dump_lines")) - len(
        plain.read_dump_objects(awkward_forum)
    )
    assert (
        sum(
            read_latest_report(tmp_path)[post_type]["rejected"]
            for post_type in forums.DEFAULTS_BY_POST_TYPE
        )
        == rejected
    )


def _reference_load_record(record: dict) -> tuple | None:
    post_type = record["post_type"]
    cells = next(csv.reader(io.StringIO(record["csv_text"], newline="")), [])
    if len(cells) != len(EXPORT_FIELDS[post_type]):
        return None
    row = {name: cell or None for name, cell in zip(EXPORT_FIELDS[post_type], cells)}
    if post_type == "comments":
        created = plain.created(row)
        text = row["body"]
        link_id = row["link_id"] and row["link_id"][3:]
    else:
        text = " ".join(filter(None, (row["selftext"], row["title"])))
        link_id = row["id"]
        try:
            timestamp_match = re.fullmatch(
                r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d", row["created_utc"] or ""
            )
            created = timestamp_match and forums.to_epoch(row["created_utc"])
        except ValueError:
            return None
    if created is None:
        return None
    score = plain.strict_value_or_none(int, plain.parse_integer(row["score"]), bits=32)
    return (
        record["record_id"],
        post_type,
        row["id"],
        plain.to_utc_datetime(created),
        row["author"],
        text,
        score,
        link_id,
    )


def test_csv_records_load_as_typed_posts(spark, forum, tmp_path):
    parsed_rows = [
        _reference_load_record(record) for record in forums.read(forum, "csv_records")
    ]
    assert_same_rows(
        dumps.load_csv_exports(spark, forum, tmp_path), filter(None, parsed_rows)
    )
    assert read_latest_report(tmp_path)["records"] == {
        "read": len(parsed_rows),
        "rejected": parsed_rows.count(None),
    }


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_posts_from_csv_files_match_posts_from_csv_records(
    spark, awkward_forum, tmp_path, line_end
):
    records = forums.read(awkward_forum, "csv_records")
    paths = {}
    for post_type, fields in EXPORT_FIELDS.items():
        lines = [
            ",".join(fields),
            *(row["csv_text"] for row in records if row["post_type"] == post_type),
            "",
        ]
        (tmp_path / f"{post_type}.csv").write_bytes(line_end.join(lines).encode())
        paths[post_type] = str(tmp_path / f"{post_type}.csv")

    posts_df = dumps.load_csv_exports(
        spark, "unused", export_paths=paths, line_end=line_end
    )
    assert_same_rows(
        posts_df.drop("record_id"),
        [row[1:] for row in map(_reference_load_record, records) if row],
    )
    keys = to_sorted_rows(posts_df.select("post_type", "record_id"))
    assert len(set(keys)) == len(keys)


def _write_dump(data_dir, *lines: str) -> str:
    rows = [
        {"line_id": line_id, "post_type": "comments", "line": line}
        for line_id, line in enumerate(lines)
    ]
    return forums.write(data_dir, dump_lines=rows, field_defaults=forums.FIELD_DEFAULTS)


def test_audit_flags_unquoted_infinity_but_accepts_nan_and_quoted_infinity(
    spark, tmp_path
):
    values = (
        "+INF",
        "-INF",
        "Infinity",
        "[-Infinity]",
        "NaN",
        r'"\" INF"',
        '"Infinity"',
    )
    data_dir = _write_dump(
        tmp_path, *(f'{{"created_utc": 5, "score": {value}}}' for value in values)
    )
    assert {
        row.status: row.line_count
        for row in dumps.dump_line_audit(spark, data_dir).collect()
    } == {
        "unreadable": 4,
        "good": 3,
    }


def test_non_string_values_in_string_field_are_preserved_as_raw_json(spark, tmp_path):
    values = [
        "1000.0",
        "1e3",
        "-0.50",
        "12",
        "true",
        "{}",
        '{"z":1.10,"a":[2,"3 \\"é",null]}',
    ]
    data_dir = _write_dump(
        tmp_path, *(f'{{"body": 7, "id": "a-1", "body": {value}}}' for value in values)
    )
    assert [
        row.body for row in sorted(dumps.dump_to_parquet_job(spark, data_dir).collect())
    ] == values


def test_every_column_of_converted_tables_can_be_selected(spark, tmp_path):
    data_dir = _write_dump(
        tmp_path / "raw",
        '{"id": "a", "body": "owl", "created_utc": 5, "edited": 1700000000}',
    )
    dumps.dump_to_parquet_job(spark, data_dir, tmp_path / "out")
    texts.readable_posts_view(spark, str(list_run_dirs(tmp_path / "out")[0]))
    assert spark.sql("SELECT * FROM comments").first().edited == "true"
