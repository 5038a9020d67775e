"""Read and write `.warc.zst` archives. Each task streams whole files, one record at a time."""

import io
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    sha1,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadtide import storage
from threadtide.llm.common.batches import (
    BATCH_BYTES,
    Batches,
    chunk_by_weight,
    limit_arrow_batch_bytes,
)
from threadtide.llm.common.documents import string_or_empty
from threadtide.llm.crawl.warc_records import serialize_record, parse_record
from threadtide.llm.crawl.zstd_frames import ArchiveError, read_frames, write_frames
from threadtide.scaling.joins import lookup_join

SUFFIX = ".warc.zst"
RECORD_SCHEMA = """
    file string, offset bigint, record_type string, record_id string, date timestamp, url string, page_id bigint,
    payload binary, payload_bytes bigint, payload_digest string, refers_to_record string, refers_to bigint,
    error string"""
# Spark's binaryFile source loads each file fully into memory, so larger files are streamed instead.
MAX_WHOLE_FILE_BYTES = 64 * 2**20
STREAM_BUFFER_BYTES = 2**20
# Approximate size of a record's row, excluding the payload.
ROW_BYTES = 512

# The compression dictionary is trained on prefixes of this many pages. It only affects file size.
DICTIONARY_SAMPLE_PAGES = 512
DICTIONARY_PAGE_BYTES = 16 * 2**10
DICTIONARY_BYTES = 112 * 2**10
DICTIONARY_TRAINING_PARAMS = {"k": 1024, "d": 8}
MIN_DICTIONARY_PAGES = 8


def _open_archive(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    file_system, file_path = FileSystem.from_uri(path)
    return file_system.open_input_stream(
        file_path, compression=None, buffer_size=STREAM_BUFFER_BYTES
    )


def _read_file_records(
    path: str, content: bytes | None, strict: bool
) -> Iterator[dict]:
    with _open_archive(path, content) as stream:
        for offset, frame in read_frames(stream):
            try:
                if isinstance(frame, ArchiveError):
                    raise frame
                columns = parse_record(frame)
            except ArchiveError as error:
                if strict:
                    raise ArchiveError(f"{path} at byte {offset}: {error}") from error
                columns = {"error": str(error)}
            yield {"file": path, "offset": offset, **columns}


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the archives under `path` into one `RECORD_SCHEMA` row per record, or no rows if there are none.

    Each frame must contain one record with a supported version, all mandatory fields, a block of
    the declared length and matching digests. An invalid frame fails the job if `strict` is set,
    and otherwise produces a row with only `file`, `offset` and `error` populated.

    `payload_digest` is the Base32-encoded SHA-1. A revisit record has no `payload`; its length and
    digest are the values it declares for the original payload.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Batches) -> Batches:
        files = (file for batch in batches for file in batch.to_pylist())
        records = chain.from_iterable(
            _read_file_records(**file, strict=strict) for file in files
        )
        for chunk in chunk_by_weight(
            records,
            lambda record: ROW_BYTES + len(record.get("payload", b"")),
            BATCH_BYTES,
        ):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    limit_arrow_batch_bytes(spark)
    archive_files = spark.read.load(
        str(path), "binaryFile", recursiveFileLookup=True, pathGlobFilter=f"*{SUFFIX}"
    )
    uri = col("_metadata.file_path").alias("path")
    is_small = col("length") <= whole_file_bytes
    small_files = archive_files.where(is_small).select(uri, "content")
    large_files = archive_files.where(~is_small).select(uri, lit(None).cast("binary"))
    return small_files.union(large_files).mapInArrow(read_partition, schema)


def resolve_revisit_payloads(records: DataFrame) -> DataFrame:
    """Fill each revisit record's `payload` from a record with the same digest, or with null if there is none."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("payload")
    payloads = records.where(~is_revisit).select("payload_digest", "payload")
    referenced_payloads = lookup_join(
        payloads, revisits.select("payload_digest").distinct(), "payload_digest"
    ).distinct()
    return records.where(~is_revisit).unionByName(
        lookup_join(revisits, referenced_payloads, "payload_digest", "left")
    )


def _with_revisit_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `original` (page_id, url) to duplicate pages. Finding duplicates shuffles digests, not payloads."""
    hashed_pages = pages.withColumn("digest", unhex(sha1("payload")))
    originals = (
        hashed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    joined = lookup_join(hashed_pages, originals, "digest", "left")
    return joined.select(
        *pages.columns, when(is_revisit, col("original")).alias("original")
    )


def _train_dictionary(pages: DataFrame, date: str) -> bytes:
    sample = pages.withColumn(
        "payload", substring("payload", 1, DICTIONARY_PAGE_BYTES)
    ).take(DICTIONARY_SAMPLE_PAGES)
    if len(sample) < MIN_DICTIONARY_PAGES:
        return b""
    records = [
        serialize_record(page.page_id, page.url, bytes(page.payload), None, date)
        for page in sample
    ]
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, records, **DICTIONARY_TRAINING_PARAMS
    ).as_bytes()


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    date: datetime | None = None,
    min_revisit_bytes: int = 0,
    level: int = 3,
) -> int:
    """Write one record per row of `pages` (page_id, url, html) to a new `output_dir` and return the record count.

    The payload is `html` encoded as UTF-8, or empty if null. Among pages with identical payloads of
    at least `min_revisit_bytes`, those with the largest ID become response records and the rest
    become revisit records; null IDs sort lowest. Duplicate rows produce duplicate records. A missing
    URL is written as `about:blank`, and characters not allowed in a header are percent-encoded.
    Other columns are ignored.

    Each partition is written to one temporary file and renamed on completion. A retried task
    overwrites its file, so executor failures cause no missing or duplicate records.
    """
    spark = pages.sparkSession
    if storage.total_bytes(spark, str(output_dir)):
        raise FileExistsError(f"{output_dir} already holds files")
    uri = storage.full_uri(spark, str(output_dir))
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        string_or_empty("html").cast("binary").alias("payload"),
    )
    dictionary = _train_dictionary(pages, timestamp)

    def write_partition(batches: Batches) -> Batches:
        records = (
            serialize_record(**page, date=timestamp)
            for batch in batches
            for page in batch.to_pylist()
        )
        if (first_record := next(records, None)) is None:
            return
        task_context, (file_system, root) = TaskContext.get(), FileSystem.from_uri(uri)
        temp_path = f"{root}/_attempt-{task_context.taskAttemptId()}"
        file_system.create_dir(root)
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=STREAM_BUFFER_BYTES
        ) as stream:
            record_count = write_frames(
                stream, chain([first_record], records), dictionary, level
            )
        file_system.move(
            temp_path, f"{root}/part-{task_context.partitionId():05}{SUFFIX}"
        )
        yield pa.record_batch({"records": [record_count]})

    limit_arrow_batch_bytes(spark)
    partition_counts = _with_revisit_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, "records bigint"
    )
    records_written = partition_counts.agg(F.sum("records")).first()[0] or 0
    storage.write_text(spark, f"{output_dir}/_SUCCESS", "")
    return records_written
