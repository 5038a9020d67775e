"""Read bulk dumps in JSON Lines format, with one post per line."""

import io
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import islice

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from threadtide import storage
from threadtide.sources.tables import read_for_parsing, ensure_min_partitions

# Spark supports zstd windows of up to 128 MB, but archives are often compressed with windows of up to 2 GB.
SPARK_ZSTD_WINDOW = 2**27
LONG_ZSTD_WINDOW = 2**31
ZSTD_HEADER_BYTES = 18
LINES_PER_BATCH = 4096


def _has_long_window(spark: SparkSession, file: str) -> bool:
    header = storage.read_first_bytes(spark, file, ZSTD_HEADER_BYTES)
    is_zstd_frame = header.startswith(zstandard.FRAME_HEADER)
    return (
        is_zstd_frame
        and zstandard.get_frame_parameters(header).window_size > SPARK_ZSTD_WINDOW
    )


def _read_long_window_lines(spark: SparkSession, files: list[str]) -> DataFrame:
    """Read lines from zstd files that exceed Spark's window limit. As in Spark, one task streams each file."""

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
            file_system, path = FileSystem.from_uri(uri)
            with file_system.open_input_stream(path, compression=None) as compressed:
                decompressor = zstandard.ZstdDecompressor(
                    max_window_size=LONG_ZSTD_WINDOW
                )
                text = io.TextIOWrapper(
                    decompressor.stream_reader(compressed, read_across_frames=True),
                    "utf-8",
                    "replace",
                )
                while lines := [
                    line.removesuffix("\n") for line in islice(text, LINES_PER_BATCH)
                ]:
                    yield pa.record_batch({"value": lines})

    files_df = spark.createDataFrame(pa.table({"file": files})).repartitionByRange(
        len(files), "file"
    )
    return files_df.mapInArrow(decompress, "value string")


def read_dump_files(spark: SparkSession, path: str, post_type: str) -> DataFrame:
    """Read lines from the plain or compressed (`.zst`, `.gz`) files under `path`.

    `line_id` is unique and increasing within a file, but not consecutive. Compressed files are not
    splittable, so input with few partitions is repartitioned before the more expensive parsing step.
    """
    text_df = spark.read.text(str(path), recursiveFileLookup=True)
    files = text_df.inputFiles()
    long_window_files = {
        file
        for file in files
        if file.endswith(".zst") and _has_long_window(spark, file)
    }
    if long_window_files:
        other_paths = [
            storage.uri_to_path(file) for file in files if file not in long_window_files
        ]
        text_df = _read_long_window_lines(spark, sorted(long_window_files)).union(
            spark.read.text(other_paths)
        )
    lines = text_df.select(
        monotonically_increasing_id().alias("line_id"),
        lit(post_type).alias("post_type"),
        col("value").alias("line"),
    )
    return ensure_min_partitions(lines)


def read_dumps(
    spark: SparkSession, data_dir: str, dump_paths: Mapping[str, str] | None = None
) -> DataFrame:
    """Read (line_id, post_type, line) from each post type's files, or from `dump_lines` if no paths are given."""
    if not dump_paths:
        return read_for_parsing(spark, data_dir, "dump_lines")
    dumps = [
        read_dump_files(spark, path, post_type)
        for post_type, path in dump_paths.items()
    ]
    return reduce(DataFrame.unionByName, dumps)
