"""Small forum datasets for tests. All posts, names and malformed lines are synthetic."""

import csv
import io
import json
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from threadtide.sources.exports import EXPORT_FIELDS

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
_POST_COLUMNS = {
    "id": TEXT,
    "author": TEXT,
    "created_utc": LONG,
    "retrieved_on": LONG,
    "score": INT,
}
_SUBMISSION_TEXT_COLUMNS = (
    "title",
    "selftext",
    "permalink",
    "link_flair_text",
    "link_flair_css_class",
    "forum_subscribers",
)
COLUMNS = {
    "forum_comments": {
        **_POST_COLUMNS,
        "link_id": TEXT,
        "body": TEXT,
        "distinguished": TEXT,
    },
    "forum_submissions": {
        **_POST_COLUMNS,
        **dict.fromkeys(_SUBMISSION_TEXT_COLUMNS, TEXT),
    },
    "dump_lines": {"line_id": LONG, "post_type": TEXT, "line": TEXT},
    "post_feed": {
        "feed_id": LONG,
        "fetched_at": pa.timestamp("us", "UTC"),
        "post_type": TEXT,
        "payload": TEXT,
    },
    "csv_records": {"record_id": LONG, "post_type": TEXT, "csv_text": TEXT},
    "field_defaults": {
        "post_type": TEXT,
        "field_name": TEXT,
        "ordinal": INT,
        "default_json": TEXT,
    },
    "stop_words": {"word": TEXT, "list_name": TEXT},
    "lemmas": {"token": TEXT, "lemma": TEXT},
    "watch_terms": {"term": TEXT},
}
SECONDS_PER_DAY = 86_400


def to_epoch(timestamp: str) -> int:
    return int(datetime.fromisoformat(timestamp).replace(tzinfo=UTC).timestamp())


def epoch_in_week(week: int, seconds: int = 0) -> int:
    """Return the Unix timestamp `seconds` into `week`, using the main job's week numbering."""
    return to_epoch("2013-01-02") + (week - 1) * 7 * SECONDS_PER_DAY + seconds


def write_parquet_file(
    data_dir: Path | str, table: str, file_stem: str, rows: list[dict]
) -> None:
    path = Path(data_dir) / f"{table}.parquet" / f"{file_stem}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(COLUMNS[table])), path)


def write(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table as two Parquet files in nested directories. Tables not provided are written empty."""
    for table in COLUMNS:
        rows = tables.get(table, [])
        write_parquet_file(data_dir, table, "first", rows[::2])
        write_parquet_file(data_dir, table, "nested/deeper/second", rows[1::2])
    return str(data_dir)


def read(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def make_comment(
    id: str, body: str | None, created_utc: int, thread: str = "s1", **overrides
) -> dict:
    fields = {
        "id": id,
        "link_id": f"t3_{thread}",
        "body": body,
        "created_utc": created_utc,
    }
    return {
        "author": "ann",
        "score": 1,
        "retrieved_on": created_utc + SECONDS_PER_DAY,
        **fields,
        **overrides,
    }


def make_submission(
    id: str, title: str | None, created_utc: int = 1_500_000_000, **overrides
) -> dict:
    fields = {"id": id, "title": title, "created_utc": created_utc}
    return {
        "author": "bo",
        "score": 1,
        "selftext": "",
        "permalink": f"/t/{id}",
        **fields,
        **overrides,
    }


def make_feed_record(
    feed_id: int, payload: dict | str, post_type: str = "comments"
) -> dict:
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return {
        "feed_id": feed_id,
        "fetched_at": datetime(2024, 2, 1, tzinfo=UTC),
        "post_type": post_type,
        "payload": text,
    }


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!...",
    "[deleted]",
    "it was [removed] later",
    "[Deleted]",
    "the and THE",
    "Don't don’t DONT",
    "owl fern　moss reed​pond\x0bmist\x85dew ash",
    "ÉCLAIR éclair éclair Straße ПРИВЕТ 霧 🦆 🦆🦆",
    'a "quoted", back\\slash\r\nand ${env:HOME} 50% x_y',
    "echo echo echo echo",
    "a b c x1 12 none",
    "the owl the fern owls ferns",
]
_NOUNS = "owl fern moss reed pond mist dew ash elm oak yew fox hare wren lark pike newt toad moth wasp".split()


def _make_edge_case_comments(rng: random.Random) -> list[dict]:
    bodies = [(epoch_in_week(week, 60), "steady") for week in range(1, 575)]
    bodies += [
        (epoch_in_week(week, 70), "tide " * (1 + week % 52 // 13 + week // 100))
        for week in range(1, 575)
    ]
    bodies += [
        (epoch_in_week(week, 80), "comet flare and the flood")
        for week in range(3, 570, 23)
    ]
    bodies += [
        (epoch_in_week(301, 90), "Comet! " * 400),
        (epoch_in_week(120), "the flood " * 230),
        (epoch_in_week(402), "flood " * 260),
    ]
    bodies += [(epoch_in_week(week), "flare " * 70) for week in range(200, 206)]
    bodies += [(epoch_in_week(333), "once " * 300)]
    bodies += [
        (to_epoch("2013-01-01T12:00"), "early " * 210),
        (epoch_in_week(580), "late " * 210),
    ]
    boundaries = [
        "2012-01-01",
        "2013-01-01",
        "2013-01-02",
        "2013-01-09",
        "2016-12-31T23:59",
        "2023-01-01",
    ]
    bodies += [
        (to_epoch(boundary) + offset, "owl comet")
        for boundary in boundaries
        for offset in (-1, 0, 1)
    ]
    bodies += [
        (
            epoch_in_week(rng.randrange(-40, 580), rng.randrange(7 * SECONDS_PER_DAY)),
            text,
        )
        for text in EDGE_CASE_TEXTS * 3
    ]
    bodies += [
        (
            epoch_in_week(rng.randrange(-40, 580), rng.randrange(7 * SECONDS_PER_DAY)),
            " ".join(rng.choices([*_NOUNS[:8], "the"], k=7)),
        )
        for _ in range(300)
    ]
    bodies += [
        (epoch_in_week(77, second), f"busy week {second}") for second in range(30)
    ]
    rows = [
        make_comment(
            f"c{i}",
            body,
            created_utc,
            thread="s1" if i % 3 == 0 else f"s{rng.randrange(70)}",
            author=rng.choice(
                [None, "[deleted]", "Ann", *(f"user{n}" for n in range(30))]
            ),
            score=rng.choice([None, -3, 0, 1, 1, 2, 50]),
        )
        for i, (created_utc, body) in enumerate(bodies)
    ]
    edge_case_link_ids = ["s2", "t3_", "", "t3_x_s3", "t3_gone"]
    rows += [
        dict(rows[1150], id=f"odd{n}", link_id=link_id)
        for n, link_id in enumerate(edge_case_link_ids)
    ]
    rows += [
        dict(row, score=50, body=rng.choice(EDGE_CASE_TEXTS))
        for row in rng.sample(rows, 40)
    ]
    rows += [
        dict(row, created_utc=row["created_utc"] - 5)
        for row in rng.sample(rows[1200:], 10)
    ]
    return rows + rng.sample(rows[1200:], 30) + [rows[1300]] * 90


def _make_edge_case_submissions(rng: random.Random) -> list[dict]:
    titles = [
        " ".join(rng.choices(_NOUNS, k=rng.randrange(1, 7))) for _ in range(60)
    ] + EDGE_CASE_TEXTS
    titles += ["Weekly chat thread"] * 11 + [
        f"lost my keys near the gate code{n}" for n in range(9)
    ]
    titles += [f"sale {n}x {n}y {n}z" for n in range(6)] + [
        f"spare room to let soon {noun}" for noun in _NOUNS
    ]
    titles += [f"link{n} link{n + 1} link{n + 2} link{n + 3}" for n in range(25)]
    titles += [
        " ".join(f"long{n}" for n in range(*span))
        for span in ((0, 70), (5, 75), (0, 40), (60, 75))
    ]
    titles += ["Comet MEGATHREAD", "megathread", "MEGATHREADS ahoy"]
    rows = [
        make_submission(
            f"s{i}",
            title,
            epoch_in_week(rng.randrange(-40, 580), rng.randrange(7 * SECONDS_PER_DAY)),
            selftext=rng.choice(EDGE_CASE_TEXTS),
            author=rng.choice([None, "bo", "Bo"]),
            score=rng.choice([None, -1, 7, 50]),
            link_flair_text=rng.choice([None, "", "News", "news "]),
            link_flair_css_class=rng.choice([None, "", "n"]),
            forum_subscribers=rng.choice(
                [
                    None,
                    "None",
                    "9",
                    "10",
                    "0012",
                    "-5",
                    " 77",
                    "88\n",
                    "٣",
                    "3000000000",
                ]
            ),
        )
        for i, title in enumerate(titles)
        if i not in (7, 8)
    ]
    rows[1] |= {"created_utc": epoch_in_week(2), "title": "Standing MEGATHREAD"}
    refetched = [
        dict(rows[1], title="A MEGATHREAD, renamed", permalink=None),
        dict(rows[2], title=None),
    ]
    return rows + refetched + rows[:4]


_COMMON_FIELD_DEFAULTS = {
    "id": "",
    "author": "",
    "created_utc": 1262304000,
    "retrieved_on": 7,
    "score": 0,
    "gilded": 0,
    "edited": False,
    "stickied": True,
    "distinguished": "dark",
    "forum": "",
}
DEFAULTS_BY_POST_TYPE = {
    "comments": {"link_id": "", "body": "", **_COMMON_FIELD_DEFAULTS},
    "submissions": {**_COMMON_FIELD_DEFAULTS, "title": "", "selftext": ""},
}
FIELD_DEFAULTS = [
    {
        "post_type": post_type,
        "field_name": name,
        "ordinal": ordinal,
        "default_json": json.dumps(default),
    }
    for post_type, defaults in DEFAULTS_BY_POST_TYPE.items()
    for ordinal, (name, default) in enumerate(defaults.items(), 1)
]

_DATE_AND_FORUM_JSON = '"created_utc":1705300000,"forum":"quillmere"'
_EDGE_CASE_LINES = [
    "",
    "[]",
    "null",
    "12",
    '"text"',
    "upstream timed out",
    "{}",
    '{"id":"cut","created_utc":17',
    "{'id':'single'}",
    f'[{{"id":"wrapped",{_DATE_AND_FORUM_JSON}}}]',
    f'{{"id":"trailing",{_DATE_AND_FORUM_JSON}}} x',
    f'{{"id":"two",{_DATE_AND_FORUM_JSON}}}{{"id":"three"}}',
    f'{{"id":"listed",{_DATE_AND_FORUM_JSON}}},{{"id":"too"}}]',
    f'{{"id":"closed",{_DATE_AND_FORUM_JSON}}},null]',
    f'{{"id":"comma",{_DATE_AND_FORUM_JSON},}}',
    f' {{ "id" : "spaced" , {_DATE_AND_FORUM_JSON} }} ',
    f'{{"id":"first","id":"last","score":1,"score":null,{_DATE_AND_FORUM_JSON}}}',
    f'{{"id":"nested","media":{{"a":1,"a":2,"created_utc":5}},{_DATE_AND_FORUM_JSON}}}',
    f'{{"ID":"upper","\\u0061uthor":"escaped \\ud83e\\udd86",{_DATE_AND_FORUM_JSON}}}',
]
_EDGE_CASE_VALUES = {
    "created_utc": [
        None,
        float("nan"),
        "yesterday",
        "-5",
        "1705300000",
        "1705300000.0",
        1705300000.9,
        True,
        [],
        86399,
    ],
    "score": [
        None,
        float("nan"),
        "12",
        "-12",
        "+1",
        "hidden",
        "NaN",
        -2.75,
        True,
        3_000_000_000,
    ],
    "retrieved_on": [None, "1705400000", 1705400000.5],
    "edited": [None, 0, 1705300999, 0.5, "true", True, float("nan")],
    "author": [None, 17, True, " padded ", "None", float("nan")],
    "forum": ["Quillmere", "other", None],
    "id": [None, 5],
    "body": EDGE_CASE_TEXTS,
    "selftext": EDGE_CASE_TEXTS,
}


def _make_edge_case_lines(rng: random.Random) -> list[tuple[str, str]]:
    lines = []
    for post_type, fields in EXPORT_FIELDS.items():

        def make_post(**overrides) -> dict:
            created_utc = to_epoch("2024-01-14") + rng.randrange(3 * SECONDS_PER_DAY)
            core_fields = {
                "id": f"c{rng.randrange(25)}",
                "forum": "quillmere",
                "created_utc": created_utc,
                "score": 3,
            }
            metadata = {
                "retrieved_on": rng.choice([5, 1705400000]),
                "gilded": 1,
                "edited": False,
                "stickied": False,
            }
            return dict.fromkeys(fields, "x") | core_fields | metadata | overrides

        posts = [
            make_post(**{name: value})
            for name, values in _EDGE_CASE_VALUES.items()
            for value in values
        ]
        posts += [
            {key: value for key, value in make_post().items() if key != missing_field}
            for missing_field in fields
        ]
        posts += [
            make_post(created_utc=to_epoch(day) + offset)
            for day in ("2024-01-15", "2024-01-16")
            for offset in (-1, 0)
        ]
        posts += [make_post(created_utc=to_epoch("2024-03-10T02:30"))]
        texts = [
            json.dumps(post, ensure_ascii=rng.random() < 0.5) for post in posts
        ] + _EDGE_CASE_LINES
        lines += [(post_type, text) for text in texts + texts[:3]]
    return lines


def csv_text(values: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def _make_edge_case_records() -> list[tuple[str, str]]:
    timestamps = [
        "1705300000",
        "2024-03-10 02:30:00",
        "2023-02-30 00:00:00",
        "2023-02-03 24:00:00",
        "2023-2-3 01:02:03",
    ]
    edge_cases = [
        {"created_utc": timestamp}
        for timestamp in [*timestamps, "-5", " 17", "", "None"]
    ]
    edge_cases += [
        {"score": score} for score in ("-4", "None", "", "1.0", " 2", "3000000000")
    ]
    edge_cases += [
        {"body": text, "selftext": text, "title": text and text.upper(), "author": text}
        for text in EDGE_CASE_TEXTS
    ]
    edge_cases += [
        {"body": 'ends in "', "title": "ends in \\"},
        {"link_id": "t3", "id": ""},
    ]
    records = []
    for (post_type, fields), timestamp in zip(EXPORT_FIELDS.items(), timestamps):
        base_record = dict.fromkeys(fields, "t3_x") | {
            "created_utc": timestamp,
            "score": "1",
        }
        rows = [
            [(base_record | overrides)[name] for name in fields]
            for overrides in edge_cases
        ]
        rows += [fields, rows[-1][:-1], [*rows[-1], ""], [], rows[-2]]
        records += [(post_type, csv_text(row)) for row in rows]
    return records


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build forum tables with injected bursts, constant series, a hot thread, duplicates, nulls and malformed lines."""
    rng = random.Random(7)
    stop_words = [
        "the",
        "THE",
        "and",
        "",
        "don't",
        "a",
        "fern ",
        "ÉCLAIR",
        "back\\slash",
        "${env:home}",
    ]
    watch_terms = [
        "comet",
        "COMET",
        "flood",
        "the flood",
        "owl fern",
        "owl fern moss",
        "the",
        "50%",
        "x_y",
        "🦆",
        "",
        "o",
    ]
    lemmas = [
        ("owls", "owl"),
        ("owl", "bird"),
        ("ferns", "plant"),
        ("ferns", "fern"),
        ("moss", "the"),
    ]
    lemmas += [("unused", "x")]
    return {
        "forum_comments": _make_edge_case_comments(rng),
        "forum_submissions": _make_edge_case_submissions(rng),
        "dump_lines": [
            {"line_id": line_id, "post_type": post_type, "line": line}
            for line_id, (post_type, line) in enumerate(_make_edge_case_lines(rng))
        ],
        "post_feed": [
            make_feed_record(feed_id, line, post_type)
            for feed_id, (post_type, line) in enumerate(_make_edge_case_lines(rng))
        ],
        "csv_records": [
            {"record_id": record_id, "post_type": post_type, "csv_text": text}
            for record_id, (post_type, text) in enumerate(_make_edge_case_records())
        ],
        "field_defaults": rng.sample(FIELD_DEFAULTS, len(FIELD_DEFAULTS)),
        "stop_words": [
            {"word": word, "list_name": rng.choice(["general", "extended"])}
            for word in stop_words * 2
        ],
        "lemmas": [{"token": token, "lemma": lemma} for token, lemma in lemmas],
        "watch_terms": [
            {"term": term}
            for term in [*watch_terms, "steady", "tide", "flare", "never"]
        ],
    }
