"""Preprocess raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes the full
output of the previous stage. All stages except the last preserve the document schema and update
`n_chars` where the text has changed. Each stage's output is written to Parquet and read back, so
losing an executor only requires recomputing its tasks in the current stage.
"""

import sys
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from threadtide import storage
from threadtide.llm import jobs, quality
from threadtide.llm.common.documents import unused_column_name
from threadtide.llm.dedup import lines, simhash
from threadtide.llm.pii import redaction
from threadtide.llm.pii.model import default_detector
from threadtide.llm.tokens import packing, token_ids
from threadtide.session import session_builder, configure_shuffle_partitions
from threadtide.sources import tables


def _rewrite_and_update_n_chars(
    docs: DataFrame, rewrite: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    if "n_chars" not in docs.columns:
        return rewrite(docs)
    old_hash_col = unused_column_name(docs)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = when(xxhash64("text") == col(old_hash_col), col("n_chars")).otherwise(
        length
    )
    return (
        rewrite(docs.withColumn(old_hash_col, xxhash64("text")))
        .withColumn("n_chars", n_chars)
        .drop(old_hash_col)
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with null or empty text."""
    return quality.filter_by_policy(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first line in each group of near-duplicate lines.

    No rows are dropped. Documents left empty are deduplicated to one row by the next stage.
    """
    count_col = unused_column_name(docs) + "removed"
    return _rewrite_and_update_n_chars(
        docs, partial(lines.dedup_lines, counted_in=count_col)
    ).drop(count_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ID per SimHash group. Texts that are null or have no words form one group."""
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and text without PII is unchanged."""
    return _rewrite_and_update_n_chars(
        docs, partial(redaction.redact, detector=default_detector(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack each document, returning its pieces with their token IDs and sequence positions.

    Null text is treated as empty.
    """
    tokenizer = token_ids.read_tokenizer(spark, None, jobs.WORD_TOKENIZER)
    return packing.with_checksums(
        packing.pack_documents(
            docs, tokenizer, jobs.SEQUENCE_TOKENS, jobs.DOCUMENT_END_ID
        )
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to `<stage name>/` in a new `output_dir`."""
    output_root = storage.resolve_output_dir(spark, output_dir)
    path = tables.table_path(sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.spread(tables.read_parquet(spark, path), path)
        path = f"{output_root}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
    return tables.read_parquet(spark, path)


if __name__ == "__main__":
    data_dir, output = sys.argv[1:]
    session = session_builder("corpus-pipeline").getOrCreate()
    configure_shuffle_partitions(session, data_dir)
    run(session, data_dir, output_dir=output)
