"""Jobs that run the training-data operators on the `documents`, `pages` and `embeddings` tables of a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from threadtide import storage
from threadtide.llm import quality, sharding
from threadtide.llm.common.documents import string_or_empty
from threadtide.llm.crawl import url_filter, warc
from threadtide.llm.dedup import lines, simhash
from threadtide.llm.dedup.minhash import LineMatchRule
from threadtide.llm.dedup.simhash import SimHashRule
from threadtide.llm.pii import redaction
from threadtide.llm.pii.model import default_detector, train_detector
from threadtide.llm.pii.patterns import BASE_PATTERNS
from threadtide.llm.search.multi_index import IndexSettings, find_nearest_neighbours
from threadtide.llm.tokens import bpe, packing, token_ids
from threadtide.sources import tables

URL_RULES = (
    "block net/",
    "allow example.net/en/",
    "block example.com/de/",
    "allow org/fr/",
)
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
DOCUMENT_END_ID = 1


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = tables.table_path(data_dir, name)
    return tables.spread(tables.read_parquet(spark, path), path)


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write the pages as Zstandard WARC archives, then read back and return the record metadata.

    Returns one row per page: page_id, payload_bytes, payload_digest (base-32 SHA-1), record_type
    (response or revisit) and refers_to, the page whose response holds a revisit's payload.
    """
    archive_dir = storage.resolve_output_dir(spark, output_dir)
    warc.write_archives(
        _read_table(spark, data_dir, "pages"),
        archive_dir,
        min_revisit_bytes=min_revisit_bytes,
    )
    records_df = warc.read_archives(spark, archive_dir)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _load_or_build_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None, ledger_path: str | None
) -> DataFrame:
    if ledger_path is not None:
        return spark.read.parquet(ledger_path)
    ledger = quality.build_ledger(_read_table(spark, data_dir, "documents"))
    path = storage.resolve_output_dir(spark, output_dir)
    ledger.write.parquet(path)
    return spark.read.schema(ledger.schema).parquet(path)


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: str = quality.CURRENT_POLICY.version,
    output_dir: str | None = None,
    ledger_path: str | None = None,
) -> DataFrame:
    """Return each document's quality metrics, its failed rules and whether `policy` keeps it.

    The ledger is written to `output_dir`. Pass it as `ledger_path` later to re-evaluate it without
    reading the texts. `base_failed` flags documents that every policy rejects: those with under 50
    words, or with over half of their words in repeated trigrams.
    """
    ledger = _load_or_build_ledger(spark, data_dir, output_dir, ledger_path)
    flagged_df = ledger.withColumn(
        "base_failed", quality.BASE_POLICY.rejects(col("failure_bits"))
    )
    verdicts_df = quality.apply_policy(flagged_df, quality.POLICIES[policy])
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return verdicts_df.select(*leading_cols, *verdicts_df.drop(*leading_cols).columns)


def quality_rule_ablations(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    ledger_path: str | None = None,
) -> DataFrame:
    """Count, per policy and quality rule, the documents and words whose verdict depends on that rule alone."""
    return quality.compute_rule_ablations(
        _load_or_build_ledger(spark, data_dir, output_dir, ledger_path)
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[str] = URL_RULES,
    redirects_path: str | None = None,
) -> DataFrame:
    """Allow or block each page using the rule for its URL, falling back to the rules for its aliases.

    `redirects_path` points to a Parquet table (url, target) of the redirects that the crawler followed.
    """
    redirects = (
        None if redirects_path is None else tables.read_parquet(spark, redirects_path)
    )
    return url_filter.evaluate_url_rules(
        _read_table(spark, data_dir, "pages"),
        url_filter.parse_url_rules(spark, rules),
        redirects,
    )


def shard_plan(spark: SparkSession, data_dir: str, *, shards: int = 24) -> DataFrame:
    """Assign documents, in id order, to shards of nearly equal byte size.

    `text_crc32` lets a loader verify the document at a `shard` and `slot`. The sharding strategy (`law`)
    is always `bytes`, under which adding a shard moves every boundary, so `grown_shard` is null.
    """
    entries_df = _read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.document_bytes().alias("size"),
        crc32(string_or_empty("text").cast("binary")).alias("text_crc32"),
    )
    sharded_df = sharding.assign_shards(
        entries_df, shards, col("size"), order=entries_df.columns
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        *entries_df.columns, strategy, "shard", "slot", grown_shard
    )


def token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Round-trip every document through byte-level BPE and return digests of the encoded and decoded forms.

    Returns one row per document: doc_id, n_tokens, and the SHA-256 of the packed ids and of the
    decoded text. The tokenizer defaults to `byte_bpe_50k.json` in `$TOKENIZER_DIR`.
    """
    vocabulary = bpe.Vocabulary.from_json(
        token_ids.read_tokenizer(spark, tokenizer_path, BYTE_TOKENIZER)
    )
    encoded_df = bpe.encode(
        _read_table(spark, data_dir, "documents"), vocabulary
    ).select("doc_id", "ids")
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        token_ids.count_ids(col("ids")).alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    query_every: int = 100,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Search all embeddings for the `k` nearest neighbours of each one whose id is divisible by `query_every`.

    Returns one row per neighbour: query_id, 1-based rank, vec_id, and the Euclidean distance as score.
    """
    embeddings_df = _read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df,
        embeddings_df.where(col("vec_id") % query_every == 0),
        k,
        settings,
    )


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, *, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Return each document's SimHash fingerprint, and the smallest id in its near-duplicate group as component_id."""
    return simhash.find_near_duplicate_groups(
        _read_table(spark, data_dir, "documents"), rule
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, *, rule: LineMatchRule = LineMatchRule()
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, returning each document's text and removed line count."""
    return lines.dedup_lines(
        _read_table(spark, data_dir, "documents").select("doc_id", "text"), rule
    )


def packing_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = DOCUMENT_END_ID,
) -> DataFrame:
    """Pack documents into sequences of `capacity` tokens and return the position of each document chunk.

    Returns one row per chunk: doc_id, start, length, ids_crc32 (of its packed ids), doc_tokens,
    sequence_id and offset. The tokenizer defaults to `word_bpe_49k.json` in `$TOKENIZER_DIR`.
    """
    tokenizer = token_ids.read_tokenizer(spark, tokenizer_path, WORD_TOKENIZER)
    chunks_df = packing.pack_documents(
        _read_table(spark, data_dir, "documents"), tokenizer, capacity, end_id
    )
    return packing.with_checksums(chunks_df).drop("ids")


def personal_data_report(
    spark: SparkSession, data_dir: str, *, labelled_path: str | None = None
) -> DataFrame:
    """Report the PII in each document as `spans`, a comma-separated list of kind:start:end.

    n_email, n_ip, n_card and n_phone count the spans matched by the strict base patterns, and base_sha256
    is the digest of those spans in the same format. The other spans come from a detector trained on
    synthetic examples, or on the Parquet table (text, spans) at `labelled_path`.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(spans: Column, kind: str) -> Column:
        return (
            size(F.filter(spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    detector = (
        default_detector(spark)
        if labelled_path is None
        else train_detector(tables.read_parquet(spark, labelled_path))
    )
    base_spans = F.filter("spans", lambda span: span.probability.isNull())
    return redaction.detect_pii(
        _read_table(spark, data_dir, "documents"), detector
    ).select(
        "doc_id",
        *(count_spans(base_spans, pattern.kind) for pattern in BASE_PATTERNS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
