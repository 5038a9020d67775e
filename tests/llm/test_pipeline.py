import os
import textwrap

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from tests.llm.corpora import generate_text

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="packing needs a tokenizer"
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    banner = generate_text(0, 12)
    body = generate_text(1, 400)
    texts = {
        1: f"{banner}\n{body}",
        2: f"{banner.upper()}\n{generate_text(2, 80)}",
        3: f"{banner}\n{body}",
        4: textwrap.fill(f"{banner} {body}", 200),
        # The email address is synthetic.
        5: f"{generate_text(5, 80)} Write to jo@example.org today.",
        6: "too short",
        7: generate_text(7, 80).replace(" ", " | "),
        8: None,
        9: body,
    }
    columns = {
        "doc_id": list(texts),
        "text": list(texts.values()),
        "lang": ["en"] * len(texts),
    }
    documents = pa.table(
        {**columns, "n_chars": [text and len(text) for text in texts.values()]}
    )
    pq.write_table(documents, tmp_path / "documents.parquet")

    packed_rows = corpus_pipeline.run(
        spark, str(tmp_path), output_dir=str(tmp_path / "out")
    ).collect()
    stage_outputs = [
        pq.read_table(tmp_path / "out" / name).sort_by("doc_id")
        for name in STAGE_NAMES[:-1]
    ]
    retained_ids = [1, 2, 3, 5]
    assert [table["doc_id"].to_pylist() for table in stage_outputs] == [
        [1, 2, 3, 4, 5, 9]
    ] * 2 + [retained_ids] * 2
    assert all(table.schema.types == documents.schema.types for table in stage_outputs)
    final_texts = [
        texts[1],
        generate_text(2, 80),
        "",
        texts[5].replace("jo@example.org", "[EMAIL]"),
    ]
    expected = {
        "doc_id": retained_ids,
        "text": final_texts,
        "lang": ["en"] * 4,
        "n_chars": list(map(len, final_texts)),
    }
    assert stage_outputs[-1].to_pydict() == expected
    assert sorted(row.doc_id for row in packed_rows) == retained_ids


@pytest.mark.parametrize(
    ("tables", "ids"),
    [("awkward_corpus", {50, None, -(2**63), 2**63 - 1}), ("empty_corpus", set())],
)
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, tables, ids):
    assert {
        row.doc_id
        for row in corpus_pipeline.run(spark, request.getfixturevalue(tables)).collect()
    } == ids


def test_all_stages_tolerate_invalid_utf8(spark):
    # Deliberately invalid UTF-8: a lone continuation byte.
    text = concat(lit(generate_text(1, 80)).cast("binary"), lit(b"\x80")).cast("string")
    docs_df = spark.range(1).select(col("id").alias("doc_id"), text.alias("text"))
    assert [
        stage(spark, docs_df, "unused").count() for _, stage in corpus_pipeline.STAGES
    ] == [1] * len(STAGE_NAMES)
