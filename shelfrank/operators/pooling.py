"""Text embedding features: mean pooling of word vectors, cosine similarity and word mover's distance."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    transform,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from shelfrank.functions.text import words
from shelfrank.functions.vectors import array_literal, dot, scale_vector, l2_normalize
from shelfrank.kernels.arrays import (
    to_contiguous_array,
    rowwise_cosine_similarity,
    to_list_array,
    to_matrix,
    l2_normalize_rows,
)
from shelfrank.kernels.lexicon import Lexicon
from shelfrank.kernels.transport import word_movers_distances
from shelfrank.operators.assemble import ROW_KEY
from shelfrank.operators.fields import deduplicate_texts, field_texts
from shelfrank.operators.partitioning import skew_aware_join, estimate_task_count
from shelfrank.operators.reduction import sum_batches
from shelfrank.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, get_parallelism
from shelfrank.sources.store import Scratch

# Maps each cosine similarity feature to the field it compares with the search term.
SIMILARITY_FIELDS = {
    "sim_term_title": "title",
    "sim_term_desc": "description",
    "sim_term_brand": "brand",
    "sim_term_combined": "combined",
}
FEATURES = tuple(SIMILARITY_FIELDS)
FIELDS = ("search_term", *SIMILARITY_FIELDS.values())

_TASKS_PER_CORE = 16

Computation = Callable[[Lexicon, pa.RecordBatch], Sequence[pa.Array | np.ndarray]]


class WordVectors:
    """A lookup table that maps each `word` to an `embedding` of dimension `size`, for use inside tasks.

    A table within `spark.shelfrank.broadcast.maxBytes` is broadcast to avoid a shuffle. Otherwise
    the input rows are sharded, and each shard receives only the embeddings of the words it uses.
    """

    def __init__(
        self,
        table: DataFrame,
        size: int,
        unit_length: bool = True,
        shard_rows: int = 10_000,
    ):
        self.table = table.select("word", "embedding")
        self.size = size
        self.unit_length = unit_length
        self.shard_rows = shard_rows

    def map(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        texts: Mapping[str, Column],
        compute: Computation,
        added_schema: str,
    ) -> DataFrame:
        """Apply `compute` to the texts and return `keep_cols` followed by the computed `added_schema` columns."""
        keep_cols, size, unit_length, broadcast_lexicon = (
            list(keep_cols),
            self.size,
            self.unit_length,
            self._broadcast,
        )
        df = df.select(*keep_cols, *(text.alias(name) for name, text in texts.items()))
        schema = StructType(
            [df.schema[name] for name in keep_cols]
            + StructType.fromDDL(added_schema).fields
        ).toNullable()

        def process_batch(lexicon: Lexicon, batch: pa.RecordBatch) -> pa.RecordBatch:
            return pa.record_batch(
                [*batch.select(keep_cols).columns, *compute(lexicon, batch)],
                schema.names,
            )

        def process_with_broadcast(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                process_batch(Lexicon(*broadcast_lexicon.value), batch)
                for batch in batches
                if batch.num_rows
            )

        def process_shard(shard: pa.Table, embeddings: pa.Table) -> pa.Table:
            lexicon = _build_lexicon(embeddings, size, unit_length)
            return pa.Table.from_batches(
                [process_batch(lexicon, batch) for batch in shard.to_batches()]
            )

        if broadcast_lexicon is not None:
            return df.mapInArrow(process_with_broadcast, schema)
        return self._sharded(df, list(texts)).applyInArrow(process_shard, schema)

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        spark = self.table.sparkSession
        table_bytes = (
            self.table.agg(F.sum(octet_length("word") + 8 * self.size)).first()[0] or 0
        )
        if table_bytes > MAX_BROADCAST_BYTES.of(spark):
            return None
        return spark.sparkContext.broadcast(
            tuple(_build_lexicon(self.table.toArrow(), self.size, self.unit_length))
        )

    def _sharded(self, df: DataFrame, text_cols: Sequence[str]) -> PandasCogroupedOps:
        """Cogroup shards of consecutive rows, which tend to share product words, with those words' embeddings."""
        spark = df.sparkSession
        shard_id = expr(
            f"monotonically_increasing_id() div {min(self.shard_rows, MAX_GROUP_ROWS.of(spark))}"
        )
        df = Scratch(spark).keep(df.withColumn("shard", shard_id))
        word = explode(words(concat_ws(" ", *text_cols)))
        words_df = df.select(col("shard").alias("wanted_by"), word.alias("word"))
        vectors_df = skew_aware_join(
            words_df.distinct(),
            self.table,
            ["word"],
            "wanted_by",
            "inner",
            keys_from=words_df,
        )
        num_tasks = max(
            estimate_task_count(df), _TASKS_PER_CORE * get_parallelism(spark)
        )
        vectors_by_shard = vectors_df.repartition(num_tasks, "wanted_by").groupBy(
            "wanted_by"
        )
        return (
            df.repartition(num_tasks, "shard")
            .groupBy("shard")
            .cogroup(vectors_by_shard)
        )


def _build_lexicon(table: pa.Table, size: int, unit_length: bool) -> Lexicon:
    table = table.sort_by("word")
    matrix = to_matrix(table["embedding"]).reshape(-1, size)
    return Lexicon(
        to_contiguous_array(table["word"]),
        l2_normalize_rows(matrix) if unit_length else matrix,
    )


def compute_mean_vectors(
    df: DataFrame, keep_cols: Sequence[str], vectors: WordVectors
) -> DataFrame:
    """Return the count (`known_words`) and mean vector (`embedding`) of the in-vocabulary words in `text`.

    Texts with no such words get a zero vector.
    """

    def compute(lexicon: Lexicon, batch: pa.RecordBatch) -> list:
        known_word_counts, means = lexicon.means(batch["text"])
        return [known_word_counts, to_list_array(means)]

    return vectors.map(
        df,
        keep_cols,
        {"text": col("text")},
        compute,
        "known_words long, embedding array<double>",
    )


def cosine_features(
    processed_df: DataFrame, vectors: WordVectors, keep_vectors: bool = False
) -> DataFrame:
    """Return each row's relevance and `FEATURES`, optionally with its five mean vectors as `<field>_vector`."""
    vector_fields = FIELDS if keep_vectors else ()

    def compute(lexicon: Lexicon, batch: pa.RecordBatch) -> list:
        means = {name: lexicon.means(batch[name])[1] for name in FIELDS}
        similarities = [
            rowwise_cosine_similarity(means["search_term"], means[name])
            for name in SIMILARITY_FIELDS.values()
        ]
        return similarities + [
            to_list_array(means[name].astype(np.float32)) for name in vector_fields
        ]

    column_defs = [f"{feature} double" for feature in FEATURES] + [
        f"{name}_vector array<float>" for name in vector_fields
    ]
    return vectors.map(
        processed_df,
        [*ROW_KEY, "relevance"],
        field_texts(FIELDS),
        compute,
        ", ".join(column_defs),
    )


def compute_movers_distance(
    processed_df: DataFrame, vectors: WordVectors, tolerance: float = 0.015
) -> DataFrame:
    """Compute the word mover's distance between the search term and the combined text, within `tolerance`.

    Words with a missing or zero vector are ignored. The distance is null if either side has no words left.
    """

    def compute(lexicon: Lexicon, batch: pa.RecordBatch) -> list:
        query_bags = lexicon.bags(batch["search_term"])
        product_bags = lexicon.bags(batch["combined"])
        return [
            pa.array(
                word_movers_distances(
                    query_bags, product_bags, lexicon.vectors, tolerance
                ),
                from_pandas=True,
            )
        ]

    nonzero_vectors = WordVectors(drop_zero_vectors(vectors.table), vectors.size)
    return nonzero_vectors.map(
        processed_df,
        ROW_KEY,
        field_texts(["search_term", "combined"]),
        compute,
        "distance double",
    )


def drop_zero_vectors(df: DataFrame) -> DataFrame:
    """Keep only rows with a nonzero embedding."""
    return df.where(exists("embedding", lambda x: x != 0))


def add_oov_vectors(vectors: WordVectors, processed_df: DataFrame) -> WordVectors:
    """Add a pseudo-random vector for each out-of-vocabulary (OOV) word in the five text fields.

    An OOV vector depends only on the word's spelling and is nearly orthogonal to all other vectors,
    so an unseen model number or rare name still matches itself and nothing else.
    """
    texts_df = deduplicate_texts(processed_df, field_texts(FIELDS))
    words_df = texts_df.select(explode(words(col("text"))).alias("word")).distinct()
    oov_vector = transform(
        sequence(lit(1), lit(vectors.size)),
        lambda axis: xxhash64("word", axis) / 2.0**63,
    )
    oov_df = words_df.join(vectors.table, "word", "left_anti").withColumn(
        "embedding", oov_vector
    )
    return WordVectors(
        vectors.table.unionByName(oov_df), vectors.size, vectors.unit_length
    )


def apply_sif_weighting(
    vectors: WordVectors,
    texts_df: DataFrame,
    word_counts_df: DataFrame,
    smoothing: float = 0.001,
) -> WordVectors:
    """Return word vectors whose means are the SIF sentence embeddings of Arora, Liang and Ma (2017).

    Downweights frequent words and removes the common component of `texts_df`, the output of `deduplicate_texts`.
    Removing it from every word vector also removes it from every mean, so the texts need no further correction.
    """
    frequency = coalesce(
        col("occurrences") / word_counts_df.agg(F.sum("occurrences")).scalar(), lit(0)
    )
    embedding = col("embedding")
    weight = smoothing / (smoothing + col("share"))
    frequencies_df = vectors.table.join(word_counts_df, "word", "left").withColumn(
        "share", frequency
    )
    weighted_df = frequencies_df.withColumn(
        "embedding", scale_vector(l2_normalize(embedding), weight)
    )

    def compute_second_moment(batch: pa.RecordBatch) -> np.ndarray:
        means = to_matrix(batch["embedding"])
        return (means.T * batch["copies"].to_numpy()) @ means

    means_df = compute_mean_vectors(
        texts_df, ["copies"], WordVectors(weighted_df, vectors.size, unit_length=False)
    )
    _, eigenvectors = np.linalg.eigh(
        sum_batches(means_df, compute_second_moment, (vectors.size, vectors.size))
    )
    common_component = array_literal(eigenvectors[:, -1].tolist(), "double")
    projection = scale_vector(common_component, dot(embedding, common_component))
    corrected_df = weighted_df.withColumn(
        "embedding", zip_with(embedding, projection, lambda x, y: x - y)
    )
    return WordVectors(corrected_df, vectors.size, unit_length=False)
