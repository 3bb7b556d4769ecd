"""Jobs that train, apply and inspect word and text embeddings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfrank.functions.text import words
from shelfrank.functions.vectors import fill_null_vector
from shelfrank.kernels.negative_sampling import Training
from shelfrank.operators import corpus, embedding, pooling
from shelfrank.operators.assemble import ROW_KEY
from shelfrank.operators.fields import field_texts, stack_fields, stack_text_keys
from shelfrank.operators.partitioning import skew_aware_join
from shelfrank.plans.stages import rows, vectors
from shelfrank.plans.workspace import Workspace
from shelfrank.session import run_concurrently
from shelfrank.sources.schemas import SAVED_VECTORS
from shelfrank.sources.store import Scratch

_TEXT_ID_COLUMNS = (*ROW_KEY, "field")


def _join_to_corpus_texts(
    workspace: Workspace, by_text_key: DataFrame, how: str
) -> DataFrame:
    texts = stack_text_keys(rows.text_key_table(workspace), corpus.FIELDS)
    return skew_aware_join(texts, by_text_key, ["text_key"], spread_by="id", how=how)


def _build_paragraph_vectors(workspace: Workspace, training: Training) -> DataFrame:
    texts = _join_to_corpus_texts(
        workspace, embedding.text_vectors(vectors.model(workspace, training)), "left"
    )
    return texts.select(
        *_TEXT_ID_COLUMNS,
        fill_null_vector(col("embedding"), training.size, "float").alias("embedding"),
    )


def _union_feature_tables(
    workspace: Workspace, trainings: Sequence[Training]
) -> DataFrame:
    def load_features(training: Training) -> DataFrame:
        return vectors.embedding_feature_table(workspace, training).select(
            lit(training.name).alias("representation"), "*"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(workspace.spark, load_features, trainings),
    )


def embedding_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the four text fields of each processed row, keyed by row and field."""
    texts = stack_fields(
        rows.processed(Workspace.open(spark, data_dir)),
        field_texts(corpus.FIELDS),
        ROW_KEY,
    )
    return texts.select(*_TEXT_ID_COLUMNS, words(col("text")).alias("words"))


def skipgram_word_vectors(
    spark: SparkSession, data_dir: str, training: Training = Training("skipgram")
) -> DataFrame:
    """Load or train skip-gram word embeddings (300 dimensions by default)."""
    return vectors.model(Workspace.open(spark, data_dir), training)


def cbow_word_vectors(
    spark: SparkSession, data_dir: str, training: Training = Training("cbow")
) -> DataFrame:
    """Load or train continuous bag-of-words (CBOW) word embeddings (300 dimensions by default)."""
    return vectors.model(Workspace.open(spark, data_dir), training)


def paragraph_vectors_dbow(
    spark: SparkSession, data_dir: str, training: Training = Training("dbow")
) -> DataFrame:
    """Return a distributed bag-of-words (PV-DBOW) paragraph vector for each corpus text."""
    return _build_paragraph_vectors(Workspace.open(spark, data_dir), training)


def paragraph_vectors_dm(
    spark: SparkSession, data_dir: str, training: Training = Training("dm")
) -> DataFrame:
    """Return a distributed memory (PV-DM) paragraph vector for each corpus text."""
    return _build_paragraph_vectors(Workspace.open(spark, data_dir), training)


def trained_vector_features(
    spark: SparkSession,
    data_dir: str,
    trainings: Sequence[Training] = vectors.WORD_MODELS,
) -> DataFrame:
    """Compute query-product cosine similarities for each word model trained on the corpus (four by default)."""
    return _union_feature_tables(Workspace.open(spark, data_dir), trainings)


def paragraph_vector_features(
    spark: SparkSession,
    data_dir: str,
    trainings: Sequence[Training] = vectors.PARAGRAPH_MODELS,
) -> DataFrame:
    """Compute query-product cosine similarities for each paragraph model (PV-DBOW and PV-DM by default)."""
    return _union_feature_tables(Workspace.open(spark, data_dir), trainings)


def word_cooccurrence_ppmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence counts and positive pointwise mutual information (PPMI) for words up to five positions apart."""
    return vectors.word_ppmi(Workspace.open(spark, data_dir)).select(
        "word", "context_word", "pair_count", "ppmi"
    )


def ppmi_word_vectors(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Build word vectors from PPMI weights, a count-based alternative to predictive training."""
    workspace = Workspace.open(spark, data_dir)

    def build() -> DataFrame:
        return corpus.ppmi_word_vectors(
            vectors.word_ppmi(workspace), vectors.vocabulary(workspace), size, scratch
        )

    with Scratch(spark) as scratch:
        return workspace.stage(
            f"ppmi_{size}_model",
            rows.JUDGEMENT_SOURCES,
            build,
            corpus.WINDOW,
            corpus.MIN_COUNT,
        )


def text_word_ppmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PPMI weight of each word in each corpus text."""
    workspace = Workspace.open(spark, data_dir)
    weights = corpus.compute_text_ppmi(
        vectors.encoded_corpus(workspace), vectors.vocabulary(workspace)
    )
    return _join_to_corpus_texts(workspace, weights, "inner").select(
        *_TEXT_ID_COLUMNS, "word", "word_count", "ppmi"
    )


def ppmi_text_vectors(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Build a vector for each corpus text from its PPMI weights, an alternative to training paragraph vectors."""
    workspace = Workspace.open(spark, data_dir)

    def build() -> DataFrame:
        encoded = vectors.encoded_corpus(workspace)
        weights = corpus.compute_text_ppmi(encoded, vectors.vocabulary(workspace))
        return corpus.ppmi_text_vectors(weights, encoded, size, scratch)

    with Scratch(spark) as scratch:
        model = workspace.stage(
            f"text_ppmi_{size}_model", rows.JUDGEMENT_SOURCES, build, corpus.MIN_COUNT
        )
    texts = _join_to_corpus_texts(workspace, model, "left")
    return texts.select(
        *_TEXT_ID_COLUMNS, fill_null_vector(col("embedding"), size).alias("embedding")
    )


def pooled_text_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-pool the L2-normalized pretrained word vectors for each of a row's five text fields."""
    workspace = Workspace.open(spark, data_dir)
    texts = stack_fields(
        rows.processed(workspace), field_texts(pooling.FIELDS), ROW_KEY
    )
    return pooling.compute_mean_vectors(
        texts, _TEXT_ID_COLUMNS, vectors.load_saved_vectors(workspace)
    )


def weighted_text_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each corpus text using smooth inverse frequency (SIF) weighting and common component removal."""
    workspace = Workspace.open(spark, data_dir)
    weighted_vectors = pooling.apply_sif_weighting(
        vectors.load_saved_vectors(workspace),
        vectors.corpus_texts(workspace),
        vectors.vocabulary(workspace, min_count=1),
    )
    texts = stack_fields(rows.processed(workspace), field_texts(corpus.FIELDS), ROW_KEY)
    return pooling.compute_mean_vectors(texts, _TEXT_ID_COLUMNS, weighted_vectors).drop(
        "known_words"
    )


def saved_vector_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute query-product cosine similarities using the pretrained word vectors."""
    return vectors.saved_vector_table(Workspace.open(spark, data_dir))


def open_vocabulary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine features from the pretrained vectors, with fallback vectors for out-of-vocabulary words."""
    workspace = Workspace.open(spark, data_dir)
    processed = rows.processed(workspace)
    saved_vectors = vectors.load_saved_vectors(workspace)
    extended_vectors = workspace.stage(
        "open_vocabulary",
        (*rows.JUDGEMENT_SOURCES, SAVED_VECTORS),
        lambda: pooling.add_oov_vectors(saved_vectors, processed).table,
    )
    return pooling.cosine_features(
        processed, pooling.WordVectors(extended_vectors, saved_vectors.size)
    )


def word_movers_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Word Mover's Distance from each query to its product text using the pretrained vectors."""
    workspace = Workspace.open(spark, data_dir)
    return pooling.compute_movers_distance(
        rows.processed(workspace), vectors.load_saved_vectors(workspace)
    )


def vector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pretrained model's vocabulary coverage per corpus field, to help decide whether to retrain it."""
    workspace = Workspace.open(spark, data_dir)
    return corpus.coverage(
        vectors.corpus_texts(workspace), vectors.load_saved_vectors(workspace).table
    )
