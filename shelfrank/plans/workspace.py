"""A dataset paired with the artifact store that holds its derived outputs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans.versions import get_stage_lineage
from shelfrank.session import apply_runtime_defaults
from shelfrank.sources import files
from shelfrank.sources.dataset import Dataset
from shelfrank.sources.reports import to_markdown_table
from shelfrank.sources.store import ArtifactStore, compute_fingerprint

logger = logging.getLogger(__name__)


class Workspace:
    """Job context for reading source tables, materializing stages and writing reports.

    A stage is cached by its name, versions and parameters, and the signatures of the source tables it
    depends on. A completed stage can therefore be loaded without evaluating its upstream stages, and a changed
    source invalidates only the stages that read it.
    """

    def __init__(
        self,
        dataset: Dataset,
        store: ArtifactStore | None = None,
        copy_sources: bool = False,
    ):
        self.spark = dataset.spark
        self.dataset = dataset
        self.store = store or ArtifactStore(dataset.spark)
        self.copy_sources = copy_sources
        apply_runtime_defaults(self.spark)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Workspace:
        return cls(Dataset(spark, data_dir))

    def source(self, table: str) -> DataFrame:
        """Read a source table. CSV is parsed once and materialized; with `copy_sources`, every table is materialized."""
        source = self.dataset[table]
        if source.is_text or self.copy_sources:
            return self.stage(f"typed_{table}", [table], lambda: source.frame)
        return source.frame

    def key(self, name: str, source_tables: Sequence[str], *parameters: object) -> str:
        return compute_fingerprint(
            get_stage_lineage(name),
            [self.dataset[table].signature for table in source_tables],
            parameters,
        )

    def folder(self, name: str, source_tables: Sequence[str]) -> str:
        """Return the output directory for a stage that manages its own files."""
        return self.store.folder(name, self.key(name, source_tables))

    def document(
        self,
        name: str,
        source_tables: Sequence[str],
        build: Callable[[], dict],
        *parameters: object,
    ) -> dict:
        """Load the named JSON document, building and storing it first if it does not exist."""
        return self.store.document(
            name, self.key(name, source_tables, *parameters), build
        )

    def stage(
        self,
        name: str,
        source_tables: Sequence[str],
        build: Callable[[], DataFrame],
        *parameters: object,
    ) -> DataFrame:
        """Load the named table, building and storing it first if no completed output exists."""
        return self.store.table(name, self.key(name, source_tables, *parameters), build)

    def report(self, name: str, df: DataFrame, max_rows: int = 100) -> str:
        """Log up to `max_rows` rows as a Markdown table, write it under `reports` in the store, and return the path."""
        table = to_markdown_table(df, max_rows)
        path = f"{self.store.new_folder(f'reports/{name}')}.md"
        files.write_text_atomically(self.spark, path, table)
        logger.info("%s (%s)\n%s", name, path, table)
        return path
