"""Helpers for the cluster's shared directory and file system operations that Spark's readers don't offer.

Paths use the Hadoop FileSystem API, so they may refer to any file system the session can access.
"""

import math
import tempfile
import uuid
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Force writes to create a `_SUCCESS` marker, even if the cluster configuration disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Parquet files are split at row group boundaries, and this is the typical row group size.
ROW_GROUP_BYTES = 128 * 2**20


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="threadtide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, or a unique path in the shared directory for callers that only need the DataFrame."""
    if output_dir is None:
        return f"{get_shared_dir(spark)}/threadtide-{uuid.uuid4().hex}"
    return str(output_dir).rstrip("/")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def full_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so it resolves identically in every process."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def matches_any(spark: SparkSession, pattern: str) -> bool:
    fs, glob_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(glob_path))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_completed_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the folders in `path` that contain a `_SUCCESS` marker."""
    fs, glob_path = _get_fs_and_path(spark, f"{path}/*/_SUCCESS")
    markers = fs.globStatus(glob_path) or []
    return [marker.getPath().getParent().getName() for marker in markers]


def has_enough_splits(
    spark: SparkSession, path: str, tasks: int, splittable: bool
) -> bool:
    """Return whether the files under `path` yield at least `tasks` input splits. Stop listing once they do."""
    fs, glob_path = _get_fs_and_path(spark, path)
    num_splits = 0
    for status in fs.globStatus(glob_path) or []:
        files = fs.listFiles(status.getPath(), True)
        while num_splits < tasks and files.hasNext():
            size = files.next().getLen()
            num_splits += (
                math.ceil(size / ROW_GROUP_BYTES) if splittable else int(size > 0)
            )
        if num_splits >= tasks:
            return True
    return False


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def uri_to_path(uri: str) -> str:
    """Decode a URI from `DataFrame.inputFiles` into a path that Spark's readers accept."""
    return unquote(uri)


def read_first_bytes(spark: SparkSession, uri: str, length: int) -> bytes:
    """Read the first `length` bytes of a file."""
    fs, hadoop_path = _get_fs_and_path(spark, uri_to_path(uri))
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(length))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode("utf-8"))
