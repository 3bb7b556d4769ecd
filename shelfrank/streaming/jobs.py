"""Streaming jobs whose outputs are independent of arrival order, micro-batch boundaries and restarts.

Duplicates are detected no matter how late they arrive, so state is not bounded by a watermark. The state
holds only keys and is stored in RocksDB on a cluster.
"""

from __future__ import annotations

from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from shelfrank.functions.holdout import Split
from shelfrank.functions.overlap import count_matching_words
from shelfrank.functions.text import process_text, word_count
from shelfrank.models.examples import Examples, Model
from shelfrank.models.ridge import Moments, RidgeModel, compute_moments
from shelfrank.models.scoring import score_results
from shelfrank.operators import assemble, changes, lexical
from shelfrank.operators.partitioning import repartition_if_small
from shelfrank.sources import deliveries
from shelfrank.sources.incremental import AppendOnlyTable, IncrementalTable, VersionLog
from shelfrank.sources.schemas import JUDGEMENTS, SCHEMAS
from shelfrank.streaming.feeds import StreamJob

_MICROSECONDS_PER_HOUR = 3_600_000_000


class JudgementIngestJob(StreamJob):
    """Ingests delivered judgement files, deduplicating valid records and quarantining invalid ones."""

    _RECORD = ("id", "product_uid", "product_title", "search_term", "relevance")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.records = IncrementalTable(
            spark, f"{output_dir}/judgements", self._RECORD, self._count_copies
        )
        self.records.create_empty(
            f"{SCHEMAS[JUDGEMENTS]}, first_file_id bigint, copies bigint"
        )
        self.quarantine = IncrementalTable(
            spark,
            f"{output_dir}/rejected",
            ["file_id", "record_no"],
            DataFrame.distinct,
        )
        self.quarantine.create_empty(
            "file_id bigint, dataset string, record_no int, reason string, record string"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deliveries.parse_records(stream_df, [JUDGEMENTS])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = deliveries.get_valid_records(batch_df, JUDGEMENTS).withColumnRenamed(
            "file_id", "first_file_id"
        )
        self.quarantine.merge(
            batch_id, lambda: deliveries.get_rejected_records(batch_df)
        )
        self.records.merge(batch_id, lambda: valid_df.withColumn("copies", lit(1)))

    def result(self) -> DataFrame:
        return self.records.read()

    def _count_copies(self, records_df: DataFrame) -> DataFrame:
        first_file_id = F.min("first_file_id").alias("first_file_id")
        return records_df.groupBy(*self._RECORD).agg(
            first_file_id, F.sum("copies").alias("copies")
        )


class ResultScoringJob(StreamJob):
    """Scores each live search result once, against a fixed catalogue and model."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        processed_products: DataFrame,
        model: Model,
    ):
        super().__init__(spark, output_dir)
        self.products = processed_products
        self.model = model
        schema = "result_id long, search_id long, shown_at timestamp, product_uid long, score double"
        self.scores = AppendOnlyTable(spark, f"{output_dir}/scores", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropDuplicates(["result_id"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.scores.append(
            batch_id, lambda: score_results(batch_df, self.products, self.model)
        )

    def result(self) -> DataFrame:
        return self.scores.read()


class HourlyMatchQualityJob(StreamJob):
    """Aggregates search term coverage in the titles of live results by UTC hour."""

    _TEXTS = ("search_term", "product_title")
    _COUNTERS = (
        "result_count",
        "search_count",
        "no_match_count",
        "ratio_count",
        "ratio_sum",
    )

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.hours = IncrementalTable(
            spark, f"{output_dir}/hours", ["hour_start"], self._add_up
        )
        count_fields = ", ".join(f"{name} bigint" for name in self._COUNTERS[:-1])
        self.hours.create_empty(
            f"hour_start timestamp, {count_fields}, ratio_sum double"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Explode each row into a result event and a search event, then deduplicate within each hour.

        This makes the distinct search count additive across micro-batches, like the other counters.
        """
        event_micros = unix_micros("shown_at")
        dedup_keys = ["sighted", "is_result", "hour_start"]
        return (
            stream_df.where(col("shown_at").isNotNull())
            .withColumn(
                "hour_start",
                timestamp_micros(
                    event_micros - pmod(event_micros, _MICROSECONDS_PER_HOUR)
                ),
            )
            .withColumn("is_result", explode(lit([True, False])))
            .withColumn(
                "sighted",
                when(col("is_result"), col("result_id")).otherwise(col("search_id")),
            )
            .select(
                *dedup_keys,
                *(
                    when(col("is_result"), col(name)).alias(name)
                    for name in self._TEXTS
                ),
            )
            .dropDuplicates(dedup_keys)
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        search_term = col("search_term")
        matches = col("found")
        ratio = col("ratio")
        results_df = (
            assemble.transform_columns(
                batch_df.where("is_result"), process_text, self._TEXTS
            )
            .withColumn(
                "found", count_matching_words(search_term, col("product_title"))
            )
            .withColumn("ratio", try_divide(matches, word_count(search_term)))
            .select(
                "hour_start",
                lit(1),
                lit(0),
                (matches == 0).cast("int"),
                ratio.isNotNull().cast("int"),
                ratio,
            )
            .toDF("hour_start", *self._COUNTERS)
        )
        searches_df = batch_df.where(~col("is_result")).select(
            "hour_start", lit(1).alias("search_count")
        )
        self.hours.merge(
            batch_id,
            lambda: results_df.unionByName(searches_df, allowMissingColumns=True),
        )

    def result(self) -> DataFrame:
        mean_ratio = try_divide("ratio_sum", "ratio_count")
        return (
            self.hours.read()
            .withColumn("mean_ratio_title", mean_ratio)
            .drop("ratio_sum", "ratio_count")
        )

    def _add_up(self, counters_df: DataFrame) -> DataFrame:
        return counters_df.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in self._COUNTERS)
        )


class RidgeRefitJob(StreamJob):
    """Refits and saves a ridge model after each batch of judgements by updating the last model's moments."""

    def __init__(
        self, spark: SparkSession, output_dir: str, processed_products: DataFrame
    ):
        super().__init__(spark, output_dir)
        self.products = processed_products
        self._models = VersionLog(spark, f"{output_dir}/models")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(~Split().is_test(col("id")))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        state = self._models.latest()
        if state and state["last_batch"] >= batch_id:
            return
        examples = Examples.of(
            lexical.with_features(assemble.merge_processed(batch_df, self.products)),
            lexical.FEATURES,
        )
        moments = (
            self._moments(state) + compute_moments(examples.rows, examples.names)[0]
        )
        self._models.publish(
            {
                "last_batch": batch_id,
                "model": asdict(moments.fit()),
                "sums": moments.sums.tolist(),
            },
            state,
        )

    def model(self) -> RidgeModel:
        """Return the model fitted to all training rows processed so far."""
        return self._moments(self._models.latest()).fit()

    def result(self) -> DataFrame:
        moments = self._moments(self._models.latest())
        return (
            moments.fit()
            .table(self.spark)
            .withColumn("train_rows", lit(moments.rows).cast("long"))
        )

    @staticmethod
    def _moments(state: dict | None) -> Moments:
        return (
            Moments(lexical.FEATURES, np.array(state["sums"]))
            if state
            else Moments.empty(lexical.FEATURES)
        )


class DescriptionProcessingJob(StreamJob):
    """Applies a change feed to keep the catalogue's processed descriptions up to date."""

    def __init__(
        self, spark: SparkSession, output_dir: str, descriptions_df: DataFrame
    ):
        super().__init__(spark, output_dir)
        self.table = IncrementalTable(
            spark,
            f"{output_dir}/descriptions",
            ["product_uid"],
            changes.deciding_updates,
        )
        self.table.create(
            lambda: self.prepare(
                changes.as_baseline_changes(repartition_if_small(descriptions_df))
            )
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        processed_df = assemble.transform_columns(
            stream_df, process_text, ["product_description"]
        )
        return processed_df.withColumnRenamed("product_description", "processed_text")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_id, lambda: batch_df)

    def result(self) -> DataFrame:
        return changes.get_active_rows(self.table.read()).select(
            "product_uid", "processed_text", "update_id"
        )
