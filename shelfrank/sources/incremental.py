"""Versioned tables that support appends and upserts without a full rewrite for each batch."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from shelfrank.session import MAX_BATCH_FILES
from shelfrank.sources import files
from shelfrank.sources.dataset import SourceTable


class VersionLog:
    """A commit log of small, immutable JSON files in a directory, numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._count = len(files.list_names(spark, folder))

    def latest(self) -> dict | None:
        count = self._count
        while files.exists(self.spark, self._path(count)):
            count += 1
        self._count = count
        return (
            json.loads(files.read_text(self.spark, self._path(count - 1)))
            if count
            else None
        )

    def publish(self, document: dict, after: dict | None) -> None:
        """Commit the version following `after`. Raise FileExistsError if another writer has already done so."""
        number = 0 if after is None else after["number"] + 1
        if not files.write_text_atomically(
            self.spark, self._path(number), json.dumps({**document, "number": number})
        ):
            raise FileExistsError(f"another writer has published {self._path(number)}")

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:012d}.json"


class AppendOnlyTable:
    """A single-writer table of immutable batches with tiered compaction.

    Once a tier has `compact_after` parts, they are compacted into one part in the next tier. Read and write
    amplification therefore both grow only logarithmically with the number of batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, compact_after: int = 64
    ):
        if compact_after < 2:
            raise ValueError("compact_after must be at least 2")
        self.spark = spark
        self.path = path
        self.schema = schema
        self.compact_after = compact_after
        self._versions = VersionLog(spark, f"{path}/versions")

    def append(self, batch_id: int, build: Callable[[], DataFrame]) -> bool:
        """Append a batch, skipping it if `batch_id` is not greater than the last committed ID."""
        version = self._versions.latest()
        if is_new := version is None or batch_id > version["last_batch"]:
            tiers = self._with_part(
                version["tiers"] if version else [], _write_part(self.path, build())
            )
            self._versions.publish(
                {"last_batch": batch_id, "tiers": tiers}, after=version
            )
        return is_new

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        version = self._versions.latest()
        return _read_parts(
            self.spark,
            self.path,
            self.schema,
            chain.from_iterable(version["tiers"] if version else []),
        )

    def _with_part(self, tiers: list[list[str]], part: str) -> list[list[str]]:
        lowest_tier, *higher_tiers = tiers or [[]]
        if len(parts := [*lowest_tier, part]) < self.compact_after:
            return [parts, *higher_tiers]
        compacted_part = _write_part(
            self.path, _read_parts(self.spark, self.path, self.schema, parts)
        )
        return [[], *self._with_part(higher_tiers, compacted_part)]


class IncrementalTable:
    """A single-writer, merge-on-read table stored as a Parquet snapshot plus subsequent change sets.

    `fold` reduces rows with the same `keys` to one row with the same columns, and must be commutative
    and associative. A merge writes only its own changes, so its cost scales with the batch size rather
    than the table size. Every `compact_after` merges, the changes are compacted into a new snapshot.
    A version becomes visible only once its JSON file is committed, so an interrupted merge has no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        fold: Callable[[DataFrame], DataFrame],
        compact_after: int = 32,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.fold = fold
        self.compact_after = compact_after
        self._versions = VersionLog(spark, f"{path}/versions")

    def create(self, build: Callable[[], DataFrame]) -> None:
        """Write the initial snapshot if the table does not exist. `build` must return one row per key."""
        if self._versions.latest() is None:
            df = build()
            version = {
                **_create_empty_version(df.schema),
                "snapshot": _write_part(self.path, df),
            }
            self._versions.publish(version, after=None)

    def create_empty(self, schema: str) -> None:
        """Create an empty table if the table does not exist."""
        if self._versions.latest() is None:
            self._versions.publish(
                _create_empty_version(StructType.fromDDL(schema)), after=None
            )

    def merge(self, batch_id: int, build: Callable[[], DataFrame]) -> bool:
        """Merge a batch of changes, skipping it if `batch_id` is not greater than the last committed ID."""
        version = self._current()
        if is_new := batch_id > version["last_batch"]:
            self._merge({**version, "last_batch": batch_id}, build())
        return is_new

    def follow(
        self, feed: SourceTable, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `transform` to the feed's new rows and merge the result, limiting the number of files per batch.

        Each version tracks the Parquet files already processed so they are not read again. Rewritten files and
        changed non-Parquet feeds are reprocessed in full, so `fold` must be idempotent.
        """
        while (version := self._current()).get("signature") != feed.signature:
            batch_df, progress = self._unread(feed, version.get("consumed", []))
            self._merge(
                {**version, **progress, "last_batch": version["last_batch"] + 1},
                transform(batch_df),
            )

    def read(self) -> DataFrame:
        """Return the latest version of the table, with one row per key."""
        return self._rows(self._current())

    def _unread(self, feed: SourceTable, consumed: list[str]) -> tuple[DataFrame, dict]:
        """Return the feed's next batch of unprocessed rows and the progress metadata to commit with it."""
        if feed.parquet_path is None:
            return feed.frame, {"signature": feed.signature}
        seen_df = _read_parts(
            self.spark, self.path, files.FILE_LISTING_SCHEMA, consumed
        )
        max_files = MAX_BATCH_FILES.of(self.spark)
        unseen_df = files.list_files(self.spark, feed.parquet_path).join(
            seen_df, seen_df.columns, "left_anti"
        )
        consumed = [
            _write_part(
                self.path,
                seen_df.union(
                    unseen_df.orderBy("file_modification_time").limit(max_files)
                ),
            )
        ]
        batch_files_df = _read_parts(
            self.spark, self.path, files.FILE_LISTING_SCHEMA, consumed
        ).join(seen_df, seen_df.columns, "left_anti")
        paths = [row.file_path for row in batch_files_df.select("file_path").collect()]
        # Read after listing, so the scan includes every file that is about to be marked as consumed.
        feed_df = self.spark.read.schema(feed.frame.schema).parquet(feed.parquet_path)
        progress = {
            "consumed": consumed,
            "signature": feed.signature if len(paths) < max_files else None,
        }
        return feed_df.where(col("_metadata.file_path").isin(paths)), progress

    def _merge(self, version: dict, batch_df: DataFrame) -> None:
        new_version = {
            **version,
            "changes": [
                *version["changes"],
                _write_part(self.path, self.fold(batch_df)),
            ],
        }
        if len(new_version["changes"]) >= self.compact_after:
            new_version = {
                **new_version,
                "snapshot": _write_part(self.path, self._rows(new_version)),
                "changes": [],
            }
        self._versions.publish(new_version, after=version)

    def _rows(self, version: dict) -> DataFrame:
        schema = StructType.fromJson(version["schema"])

        def scan(*parts: str) -> DataFrame:
            return _read_parts(self.spark, self.path, schema, parts)

        if version["snapshot"] is None:
            return self.fold(scan(*version["changes"])).select(*schema.names)
        snapshot_df = scan(version["snapshot"])
        changes_df = scan(*version["changes"])
        if not version["changes"]:
            return snapshot_df
        changed_keys_df = changes_df.select(
            struct(*self.keys).alias("changed_key")
        ).distinct()
        is_changed = struct(*self.keys) == col("changed_key")
        merged_df = self.fold(
            snapshot_df.join(changed_keys_df, is_changed, "left_semi").unionByName(
                changes_df
            )
        )
        return snapshot_df.join(changed_keys_df, is_changed, "left_anti").unionByName(
            merged_df
        )

    def _current(self) -> dict:
        version = self._versions.latest()
        if version is None:
            raise FileNotFoundError(f"no table has been created at {self.path}")
        return version


def _create_empty_version(schema: StructType) -> dict:
    return {
        "last_batch": -1,
        "schema": schema.jsonValue(),
        "snapshot": None,
        "changes": [],
    }


def _write_part(path: str, df: DataFrame) -> str:
    name = files.generate_unique_name("data")
    df.write.parquet(f"{path}/{name}")
    return name


def _read_parts(
    spark: SparkSession, path: str, schema: StructType | str, parts: Iterable[str]
) -> DataFrame:
    return spark.read.schema(schema).parquet(*(f"{path}/{name}" for name in parts))
