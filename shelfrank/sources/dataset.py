"""Load a shop's source tables by name from a directory."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources import files
from shelfrank.sources.schemas import CSV_FILE_NAMES, SCHEMAS, STOP_WORDS

DEFAULT_ENCODING = "ISO-8859-1"
CSV_ENCODING_KEY = "spark.shelfrank.csv.encoding"
CSV_MULTI_LINE_KEY = "spark.shelfrank.csv.multiLine"


class SourceTable(NamedTuple):
    """A source DataFrame and its metadata.

    signature: a string that changes whenever the table's content changes.
    is_text: whether reading the table requires parsing text.
    parquet_path: location of the table's Parquet data, if any.
    """

    frame: DataFrame
    signature: str
    is_text: bool = False
    parquet_path: str | None = None


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    encoding: str = DEFAULT_ENCODING,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV file or directory with headers and quoted fields, failing on any malformed record.

    Disabling `multi_line` lets Spark split a file across tasks, but is only safe if no field contains a line break.
    """
    return spark.read.csv(
        path,
        schema=schema,
        encoding=encoding,
        header=True,
        escape='"',
        multiLine=multi_line,
        mode="FAILFAST",
    )


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8") -> None:
    """Write CSV files to a new directory in the format `read_csv` expects, preserving whitespace."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.csv(path, encoding=encoding, header=True, escape='"', **whitespace_options)


class Dataset:
    """Loads each table from `NAME.parquet`, which may be a file or a directory.

    If that path is missing, the three main tables fall back to `train.csv`, `product_descriptions.csv`
    and `attributes.csv`, using the encoding set in `spark.shelfrank.csv.encoding.NAME`. Stop words
    fall back to Spark's default English list.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sources: Mapping[str, SourceTable] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._sources = dict(sources or {})

    def __getitem__(self, name: str) -> SourceTable:
        if name not in self._sources:
            self._sources[name] = self._open(name)
        return self._sources[name]

    def replacing(self, name: str, source: SourceTable) -> Dataset:
        """Return a copy of this dataset with the named table replaced by `source`."""
        return Dataset(self.spark, self.folder, {**self._sources, name: source})

    def _open(self, name: str) -> SourceTable:
        spark = self.spark
        schema = SCHEMAS[name]
        path = f"{self.folder}/{name}.parquet"
        if files.exists(spark, path):
            return SourceTable(
                spark.read.schema(schema).parquet(path),
                files.signature(spark, path),
                parquet_path=path,
            )
        if name in CSV_FILE_NAMES and files.exists(
            spark, csv_path := f"{self.folder}/{CSV_FILE_NAMES[name]}.csv"
        ):
            encoding = spark.conf.get(f"{CSV_ENCODING_KEY}.{name}", DEFAULT_ENCODING)
            multi_line = (
                spark.conf.get(f"{CSV_MULTI_LINE_KEY}.{name}", "true").lower() == "true"
            )
            signature = f"{files.signature(spark, csv_path)} {encoding} {multi_line}"
            return SourceTable(
                read_csv(spark, csv_path, schema, encoding, multi_line),
                signature,
                is_text=True,
            )
        if name == STOP_WORDS:
            words = sorted(set(StopWordsRemover.loadDefaultStopWords("english")))
            return SourceTable(
                spark.createDataFrame([(word,) for word in words], schema),
                " ".join(words),
            )
        raise FileNotFoundError(f"no table {name} in {self.folder}")
