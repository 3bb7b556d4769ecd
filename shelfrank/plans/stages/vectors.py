"""Stages for the corpus, the embedding models trained on it, and their cosine similarity features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfrank.kernels.negative_sampling import WORD_OBJECTIVES, Training
from shelfrank.models.examples import LABEL
from shelfrank.operators import corpus, embedding, pooling
from shelfrank.operators.assemble import ROW_KEY
from shelfrank.operators.fields import deduplicate_texts, field_texts, select_text_keys
from shelfrank.operators.partitioning import repartition_if_small
from shelfrank.plans.stages import rows
from shelfrank.plans.stages.rows import JUDGEMENT_SOURCES
from shelfrank.plans.workspace import Workspace
from shelfrank.sources.schemas import SAVED_VECTOR_SIZE, SAVED_VECTORS
from shelfrank.sources.store import Scratch

WORD_MODELS = (
    Training("skipgram", 300),
    Training("cbow", 300),
    Training("skipgram", 100),
    Training("cbow", 100),
)
PARAGRAPH_MODELS = (Training("dbow", 300), Training("dm", 300))


def corpus_texts(workspace: Workspace) -> DataFrame:
    """Return the distinct texts of each corpus field with their occurrence counts."""
    return workspace.stage(
        "corpus",
        JUDGEMENT_SOURCES,
        lambda: repartition_if_small(
            deduplicate_texts(rows.processed(workspace), field_texts(corpus.FIELDS))
        ),
    )


def vocabulary(workspace: Workspace, min_count: int = corpus.MIN_COUNT) -> DataFrame:
    """Return the words that occur at least `min_count` times in the corpus."""
    counts = workspace.stage(
        "word_counts",
        JUDGEMENT_SOURCES,
        lambda: corpus.count_words(corpus_texts(workspace)),
    )
    return counts.where(col("occurrences") >= min_count)


def encoded_corpus(
    workspace: Workspace, min_count: int = corpus.MIN_COUNT
) -> DataFrame:
    """Return the distinct texts encoded as arrays of word IDs."""

    def build() -> DataFrame:
        return corpus.encode(corpus_texts(workspace), vocabulary(workspace, min_count))

    return workspace.stage("encoded_corpus", JUDGEMENT_SOURCES, build, min_count)


def word_ppmi(workspace: Workspace) -> DataFrame:
    """Return co-occurrence counts and PPMI weights for word pairs within the context window."""
    pairs = workspace.stage(
        "cooccurrences",
        JUDGEMENT_SOURCES,
        lambda: corpus.count_cooccurrences(encoded_corpus(workspace)),
        corpus.WINDOW,
    )
    totals = workspace.stage(
        "cooccurrence_totals",
        JUDGEMENT_SOURCES,
        lambda: corpus.sum_cooccurrences(pairs, vocabulary(workspace)),
        corpus.WINDOW,
    )
    return corpus.compute_pair_ppmi(pairs, totals)


def model(workspace: Workspace, training: Training) -> DataFrame:
    """Load the word or paragraph model with these parameters, training and saving it first if needed."""
    fit = (
        embedding.word_model
        if training.objective in WORD_OBJECTIVES
        else embedding.paragraph_model
    )

    def build() -> DataFrame:
        texts = encoded_corpus(workspace, training.min_count)
        vocab = vocabulary(workspace, training.min_count)
        return fit(texts, vocab, training, scratch)

    with Scratch(workspace.spark) as scratch:
        return workspace.stage(
            f"{training.name}_model", JUDGEMENT_SOURCES, build, training
        )


def embedding_feature_table(
    workspace: Workspace, training: Training, keep_vectors: bool = False
) -> DataFrame:
    """Return each row's label and cosine features from a word or paragraph model."""
    if training.objective in WORD_OBJECTIVES:
        return word_model_table(workspace, training, keep_vectors)
    return _paragraph_model_table(workspace, training)


def word_model_table(
    workspace: Workspace, training: Training, keep_vectors: bool = False
) -> DataFrame:
    """Return each row's label and cosine features from mean-pooled word vectors, optionally including those vectors."""

    def build() -> DataFrame:
        word_vectors = pooling.WordVectors(model(workspace, training), training.size)
        return pooling.cosine_features(
            rows.processed(workspace), word_vectors, keep_vectors
        )

    return workspace.stage(
        f"{training.name}_features", JUDGEMENT_SOURCES, build, training, keep_vectors
    )


def _paragraph_model_table(workspace: Workspace, training: Training) -> DataFrame:
    def build() -> DataFrame:
        trained_model = model(workspace, training)
        trained_vectors = (
            corpus_texts(workspace)
            .select("field", "text_key")
            .join(embedding.text_vectors(trained_model), "text_key")
        )
        combined_texts = deduplicate_texts(
            rows.processed(workspace), field_texts(["combined"])
        )
        text_vectors = scratch.keep(
            trained_vectors.unionByName(
                embedding.infer(combined_texts, trained_model, training)
            )
        )
        return embedding.cosine_features(
            rows.text_key_table(workspace), text_vectors, training.size
        )

    with Scratch(workspace.spark) as scratch:
        return workspace.stage(
            f"{training.name}_features", JUDGEMENT_SOURCES, build, training
        )


def compute_embedding_features(
    workspace: Workspace, training: Training, processed: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute the `embedding_feature_table` columns for `processed`. Paragraph models infer vectors for unseen texts."""
    trained_model = model(workspace, training)
    texts = field_texts(pooling.FIELDS)
    if training.objective in WORD_OBJECTIVES:
        return pooling.cosine_features(
            processed, pooling.WordVectors(trained_model, training.size)
        )
    text_vectors = scratch.keep(
        embedding.trained_or_inferred(
            deduplicate_texts(processed, texts), trained_model, training, scratch
        )
    )
    return embedding.cosine_features(
        select_text_keys(processed, texts, [*ROW_KEY, LABEL]),
        text_vectors,
        training.size,
    )


def load_saved_vectors(workspace: Workspace) -> pooling.WordVectors:
    return pooling.WordVectors(workspace.source(SAVED_VECTORS), SAVED_VECTOR_SIZE)


def saved_vector_table(workspace: Workspace) -> DataFrame:
    """Return each row's label and cosine features from the pretrained word vectors supplied with the dataset."""
    return workspace.stage(
        "saved_vector_features",
        (*JUDGEMENT_SOURCES, SAVED_VECTORS),
        lambda: pooling.cosine_features(
            rows.processed(workspace), load_saved_vectors(workspace)
        ),
    )
