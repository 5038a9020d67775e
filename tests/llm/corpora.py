"""Synthetic texts, tables and reference implementations shared across tests."""

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
# Column names the operators use internally, plus one that is not a valid identifier.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "count",
        "size",
        "order",
        "tag",
        "range",
        "first",
        "node",
        "component",
        "document",
        "line",
    ),
    *(
        "numbers",
        "fingerprint",
        "is_first",
        "measured",
        "failure_bits",
        "spans",
        "vector",
        "cell",
        "host",
        "rule",
    ),
    *("payload", "digest", "start", "_salt", "_slices", "a.b"),
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate one line of random words. Texts from different seeds have no phrases in common."""
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices("abcdefghiklmnoprstuéö", k=rng.randint(3, 8)))
            for _ in range(num_words)
        )
        + "."
    )


EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        " \t\r\x0b\x0c",
        "one",
        "Two WORDS",
        "a a a a a a",
        "x\n\nx\nx \n",
        "\x00\x1c\x85",
    ),
    "no\xa0break\u3000wide space\u200bzero \ufeffmark",
    "İSTANBUL ΟΔΟΣ Straße ÉCOLE é \U0001f600\U0001f469\u200d\U0001f4bb 中文字符",
    "it's  they'LL   we've\n\n  2024-01-05 ...!!  <|endoftext|> x<|endoftext|>y <|ENDOFTEXT|>  ",
    "#1 * $5 % & | <b>",
    "ab" * 20_000,
    "\n".join(generate_text(i % 300, 30) for i in range(700)),
]
EDGE_CASE_DOCUMENTS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, generate_text(50, 80))] * 2,
    (50, generate_text(51, 80)),
    (None, generate_text(52, 80)),
    (None, None),
    (-(2**63), generate_text(53, 60)),
    (2**63 - 1, generate_text(53, 60)),
]


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def frame(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_conflicting_columns_preserved(rows: DataFrame) -> None:
    assert {
        row[name] for row in rows.collect() for name in CONFLICTING_COLUMN_NAMES
    } == {"mine"}


def write(data_dir: Path, name: str, rows: Iterable[tuple]) -> str:
    """Write table `name` to Parquet with the conflicting columns appended, and return the data directory."""
    table = make_arrow_table(name, rows)
    for column_name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(column_name, pa.repeat("mine", len(table)))
    pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read(data_dir: str, name: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=SCHEMAS[name].names)
    return [tuple(row.values()) for row in table.to_pylist()]


def get_tokenizer_path(name: str) -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizers")
    return Path(os.environ["TOKENIZER_DIR"]) / name


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components
