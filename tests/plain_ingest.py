"""Pure-Python, row-by-row reference implementation of the ingestion rules, used to verify the Spark jobs."""

import csv
import json
import math
import re
from datetime import UTC, datetime
from pathlib import Path

from tests import forums


def parse_json_object(line: str) -> dict | None:
    try:
        value = json.loads(line)
    except json.JSONDecodeError:
        return None
    return value if isinstance(value, dict) else None


def is_nan(value) -> bool:
    return isinstance(value, float) and math.isnan(value)


def parse_integer(value, pattern: str = r"-?[0-9]+") -> int | None:
    is_number = type(value) in (int, float) and not is_nan(value)
    return (
        int(value)
        if is_number or (isinstance(value, str) and re.fullmatch(pattern, value))
        else None
    )


def created(post: dict) -> int | None:
    return parse_integer(post.get("created_utc"), r"[0-9]+")


def strict_value_or_none(expected_type: type, value, bits: int = 64):
    is_valid = type(value) is expected_type and (
        expected_type is str or -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
    )
    return value if is_valid else None


def to_utc_datetime(epoch: int) -> datetime:
    return datetime.fromtimestamp(epoch, UTC)


def read_schemas(data_dir: str) -> dict[str, dict]:
    schemas: dict[str, dict] = {}
    for row in sorted(
        forums.read(data_dir, "field_defaults"), key=lambda row: row["ordinal"]
    ):
        schemas.setdefault(row["post_type"], {})[row["field_name"]] = json.loads(
            row["default_json"]
        )
    return schemas


def read_dump_objects(data_dir: str) -> list[tuple[int, str, dict]]:
    rows = forums.read(data_dir, "dump_lines")
    lines = [
        (row["line_id"], row["post_type"], parse_json_object(row["line"]))
        for row in rows
    ]
    return [line for line in lines if line[2] is not None]


def read_dated_feed_records(
    data_dir: str, forum: str | None = "quillmere"
) -> list[tuple[int, str, dict]]:
    return [
        (row["feed_id"], row["post_type"], post)
        for row in forums.read(data_dir, "post_feed")
        if (post := parse_json_object(row["payload"]))
        and created(post) is not None
        and forum in (None, post.get("forum"))
    ]


def build_daily_records(data_dir: str) -> list[tuple[int, str, str, list[str]]]:
    """Return (feed_id, post_type, partition path, CSV values) records for all daily partitions."""
    schemas, records = read_schemas(data_dir), []
    for feed_id, post_type, post in read_dated_feed_records(data_dir):
        fields = {name: value for name, value in post.items() if not is_nan(value)} | {
            "created_utc": created(post)
        }
        csv_values = [
            str(fields.get(name, default))
            for name, default in schemas[post_type].items()
        ]
        records.append(
            (
                feed_id,
                post_type,
                f"{to_utc_datetime(created(post)):year=%Y/month=%m/day=%d}",
                csv_values,
            )
        )
    return records


def nulls_first_key(*values) -> list[tuple]:
    return [(value is not None, value) for value in values]


def read_csv_rows(directory: Path, header: list[str]) -> list[list[str]]:
    """Read the rows of all CSV files in `directory`, asserting that each file starts with `header`."""
    files, rows = sorted(directory.glob("*.csv")), []
    assert files, f"no CSV file in {directory}"
    for path in files:
        with path.open(newline="", encoding="utf-8") as file:
            actual_header, *records = csv.reader(file)
        assert actual_header == header
        rows += records
    return rows
