"""Materialized stages and scratch tables, stored as Parquet in the cluster's shared directory."""

from __future__ import annotations

import hashlib
import json
import logging
import threading
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import ClassVar, TypeVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from shelfrank.session import STORE_DIR_KEY, shared_folder, temporary_settings
from shelfrank.sources import files

logger = logging.getLogger(__name__)

Built = TypeVar("Built")

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_CODEC_KEY = "spark.sql.parquet.compression.codec"
_TEXT_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def compute_fingerprint(*parts: object) -> str:
    """Return a hash that identifies a combination of versions, inputs and parameters."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:32]


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a table's shuffle files as soon as the table is written."""
    return temporary_settings(spark, {_SHUFFLE_CLEANUP_KEY: "true"})


def _create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that uses zstd for tables with strings, unless the user has set a codec.

    Tables containing vectors keep the default codec because vectors compress poorly.
    """
    types = " ".join(field.dataType.simpleString() for field in df.schema)
    is_text_table = (
        "string" in types
        and "array<float>" not in types
        and "array<double>" not in types
    )
    is_codec_unset = df.sparkSession.conf.get(_PARQUET_CODEC_KEY, None) is None
    return (
        df.write.options(**_TEXT_COMPRESSION_OPTIONS)
        if is_text_table and is_codec_unset
        else df.write
    )


class ArtifactStore:
    """Builds a table or a small model once per fingerprint and reuses it afterwards.

    Each attempt writes to its own directory and commits a manifest last, so incomplete attempts are
    never read and nothing is overwritten. `actions` records whether this store 'built' or 'reused'
    each named artifact.
    """

    _locks: ClassVar[dict[str, threading.Lock]] = {}

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(
            root
            or spark.conf.get(STORE_DIR_KEY, None)
            or f"{shared_folder(spark)}/shelfrank"
        )
        self.actions: dict[str, str] = {}

    def folder(self, name: str, key: str) -> str:
        return f"{self.root}/{name}/{key}"

    def new_folder(self, name: str) -> str:
        """Return a unique directory path for a new run."""
        return self.folder(name, files.generate_unique_name("run"))

    def has(self, name: str, key: str) -> bool:
        """Return whether a committed artifact exists for the name and key."""
        return files.exists(self.spark, f"{self.folder(name, key)}/manifest.json")

    def document(self, name: str, key: str, build: Callable[[], dict]) -> dict:
        """Return the JSON document for the name and key, building it if it does not exist."""
        path = f"{self.folder(name, key)}/manifest.json"
        with self._locks.setdefault(path, threading.Lock()):
            action = "reused" if self.has(name, key) else "built"
            if action == "built":
                files.write_text_atomically(self.spark, path, json.dumps(build()))
            if name not in self.actions:
                self.actions[name] = action
                logger.info("%s %s", action, name)
        return json.loads(files.read_text(self.spark, path))

    def saved_by(self, name: str, key: str, save: Callable[[str], None]) -> str:
        """Return the artifact directory for the name and key, calling `save` with a new path if there is none."""
        folder = self.folder(name, key)

        def write() -> dict:
            attempt = files.generate_unique_name("attempt")
            save(f"{folder}/{attempt}")
            return {"data": attempt}

        return f"{folder}/{self.document(name, key, write)['data']}"

    def table(self, name: str, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the table for the name and key, building it if it does not exist."""
        folder = self.folder(name, key)

        def write() -> dict:
            df = build()
            attempt = files.generate_unique_name("attempt")
            with enable_shuffle_cleanup(self.spark):
                _create_writer(df).parquet(f"{folder}/{attempt}")
            return {"data": attempt, "schema": df.schema.jsonValue()}

        manifest = self.document(name, key, write)
        return self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            f"{folder}/{manifest['data']}"
        )


class Scratch:
    """Temporary storage for intermediate tables that truncate lineage and survive executor loss.

    Each instance writes to its own directory, which is deleted when the `with` block exits, or
    otherwise when the application ends.

    frees_shuffles: let Spark delete a table's shuffle files as soon as the table is written, rather than
        at the next garbage collection. Intended for jobs whose shuffles are as large as their input.
    """

    def __init__(self, spark: SparkSession, frees_shuffles: bool = False):
        self.spark = spark
        self._settings = {_SHUFFLE_CLEANUP_KEY: "true"} if frees_shuffles else {}
        self._folder = (
            f"{shared_folder(spark)}/{files.generate_unique_name('shelfrank-scratch')}"
        )
        self._tables: dict[DataFrame, str] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, scratch_path = files.get_filesystem_and_path(self.spark, self._folder)
        fs.cancelDeleteOnExit(scratch_path)
        fs.delete(scratch_path, True)

    def new_path(self, name: str) -> str:
        """Return a unique, unused path in the scratch directory."""
        fs, scratch_path = files.get_filesystem_and_path(self.spark, self._folder)
        fs.mkdirs(scratch_path)
        fs.deleteOnExit(scratch_path)
        return f"{self._folder}/{files.generate_unique_name(name)}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and return a DataFrame backed by those files."""
        path = self.new_path("table")
        with temporary_settings(self.spark, self._settings):
            _create_writer(df).parquet(path)
        materialized_df = self.spark.read.schema(df.schema).parquet(path)
        self._tables[materialized_df] = path
        return materialized_df

    def keep_bucketed(self, df: DataFrame, column: str, num_buckets: int) -> DataFrame:
        """Materialize `df` bucketed by `column`, so grouping or joining on that column avoids a shuffle.

        Bucketing requires a catalog table. The catalog entry is dropped immediately, leaving the files in place.
        """
        path = self.new_path("table")
        name = files.generate_unique_name("shelfrank").replace("-", "_")
        _create_writer(df).format("parquet").option("path", path).bucketBy(
            num_buckets, column
        ).saveAsTable(name)
        # Strip the table qualifier from the columns so Spark preserves bucketing across a union of these tables.
        bucketed_df = self.spark.table(name).toDF(*df.columns)
        self.spark.sql(f"DROP TABLE {name}")
        self._tables[bucketed_df] = path
        return bucketed_df

    def release(self, df: DataFrame) -> None:
        """Delete the files backing a DataFrame returned by `keep`. It must not be read afterwards."""
        fs, table_path = files.get_filesystem_and_path(self.spark, self._tables.pop(df))
        fs.delete(table_path, True)


class SharedScratchResource:
    """A reference-counted resource that is built once in a `Scratch` and shared by concurrent threads."""

    def __init__(self):
        self._lock = threading.Lock()
        self._users = 0
        self._built = None
        self._cleanup = ExitStack()

    @contextmanager
    def use(
        self, spark: SparkSession, build: Callable[[Scratch], Built]
    ) -> Iterator[Built]:
        """Yield the resource, building it on first entry and deleting its scratch tables on last exit."""
        with self._lock:
            if not self._users:
                with ExitStack() as stack:
                    self._built = build(stack.enter_context(Scratch(spark)))
                    self._cleanup = stack.pop_all()
            self._users += 1
        try:
            yield self._built
        finally:
            with self._lock:
                self._users -= 1
                if not self._users:
                    self._cleanup.close()
