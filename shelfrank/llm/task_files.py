"""Task-side file I/O in a shared directory, for formats that Spark has no writer for."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from shelfrank.sources import files
from shelfrank.sources.files import generate_unique_name

_URI = re.compile(
    r"(?P<scheme>[\w+.-]+):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)


def new_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified URI. Raise FileExistsError if it already exists."""
    fs, hadoop_path = files.get_filesystem_and_path(spark, str(path))
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    fs.mkdirs(hadoop_path)
    return files.qualify_path(spark, path)


def open_file(address: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(address)
    return fs.open_input_file(path)


@contextmanager
def published(address: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so that failed or duplicate task attempts are safe."""
    fs, path = _resolve_filesystem(address)
    temp_path = f"{path.rpartition('/')[0]}/{generate_unique_name('_draft')}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI, whose path is not percent-encoded, to an Arrow filesystem and path."""
    parts = _URI.fullmatch(address)
    scheme = "s3" if parts["scheme"] == "s3a" else parts["scheme"]
    fs, root = FileSystem.from_uri(f"{scheme}://{parts['authority'] or ''}/")
    return fs, root.rstrip("/") + parts["path"]
