"""Small-file utilities built on Hadoop's FileSystem API, so they work with any storage Spark can read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

FILE_LISTING_SCHEMA = (
    "file_path string, file_size long, file_modification_time timestamp"
)


def generate_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = get_filesystem_and_path(spark, str(path))
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def count_files(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getFileCount()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Create a text file atomically by renaming a temporary file. Return False if it already exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        return False
    _, temp_path = get_filesystem_and_path(
        spark, f"{path.rpartition('/')[0]}/{generate_unique_name('_draft')}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return fs.rename(temp_path, hadoop_path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List files recursively as `FILE_LISTING_SCHEMA` rows without opening them. Values match `_metadata`."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


def signature(spark: SparkSession, path: str) -> str:
    """Return a signature that changes when a file at or below the path is added, removed or rewritten.

    Only paths, sizes and modification times are read. Directories may be large, so Spark lists them.
    """
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile():
        return f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"
    files_df = list_files(spark, path)
    count, digest = files_df.agg(
        F.count("*"), bit_xor(xxhash64(*files_df.columns))
    ).first()
    return f"{status.getPath().toString()} {count} {digest}"
