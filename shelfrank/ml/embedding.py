"""An estimator and model for word and paragraph embeddings of text columns, plus a cosine similarity transformer.

Unlike Spark's Word2Vec, the model is a distributed table that need not fit on one machine, and it supports four
training objectives.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit, raise_error, when

from shelfrank.functions.vectors import dot, l2_normalize
from shelfrank.kernels.negative_sampling import WORD_OBJECTIVES, Training
from shelfrank.ml.columns import as_double_array
from shelfrank.ml.table_model import TableModel
from shelfrank.operators import corpus, embedding, pooling
from shelfrank.operators.fields import deduplicate_texts, stack_fields
from shelfrank.operators.partitioning import repartition_if_small
from shelfrank.session import apply_runtime_defaults
from shelfrank.sources.store import Scratch

# Maps each ML param to the `Training` field it sets.
_TRAINING_FIELDS = {
    "objective": "objective",
    "vectorSize": "size",
    "windowSize": "window",
    "minCount": "min_count",
    "negatives": "negatives",
    "epochs": "epochs",
    "seed": "seed",
}


class _InputOutputColsParams(HasInputCols, HasOutputCols):
    def _sources(self) -> dict[str, str]:
        """Map each output column name to its input column name."""
        input_cols = self.getInputCols()
        output_cols = self.getOutputCols()
        if not 0 < len(input_cols) == len(output_cols) == len(set(output_cols)):
            raise ValueError(
                "there must be inputCols, and a name of its own in outputCols for each"
            )
        return dict(zip(output_cols, input_cols))


class _EmbeddingParams(_InputOutputColsParams, HasSeed):
    objective = Param(
        Params._dummy(),
        "objective",
        "skipgram, cbow, dbow or dm",
        TypeConverters.toString,
    )
    vectorSize = Param(
        Params._dummy(), "vectorSize", "numbers in a vector", TypeConverters.toInt
    )
    windowSize = Param(
        Params._dummy(),
        "windowSize",
        "neighbours on each side of a word",
        TypeConverters.toInt,
    )
    minCount = Param(
        Params._dummy(),
        "minCount",
        "occurrences that a word needs",
        TypeConverters.toInt,
    )
    negatives = Param(
        Params._dummy(),
        "negatives",
        "negative samples for each prediction",
        TypeConverters.toInt,
    )
    epochs = Param(
        Params._dummy(), "epochs", "passes over the corpus", TypeConverters.toInt
    )
    asVector = Param(
        Params._dummy(),
        "asVector",
        "return ML vectors and not arrays",
        TypeConverters.toBoolean,
    )

    def __init__(self):
        super().__init__()
        defaults = Training("skipgram")
        self._setDefault(
            asVector=False,
            **{
                name: getattr(defaults, field)
                for name, field in _TRAINING_FIELDS.items()
            },
        )

    def _training(self) -> Training:
        return Training(
            **{
                field: self.getOrDefault(name)
                for name, field in _TRAINING_FIELDS.items()
            }
        )

    def _texts(self) -> dict[str, Column]:
        """Map each output column name to its input text expression, with nulls replaced by empty strings."""
        return {
            output: coalesce(col(name).cast("string"), lit(""))
            for output, name in self._sources().items()
        }

    def _corpus(self, dataset: DataFrame) -> DataFrame:
        """Stack all input columns into one corpus and apply `deduplicate_texts`."""
        apply_runtime_defaults(dataset.sparkSession)
        return repartition_if_small(
            deduplicate_texts(
                stack_fields(dataset, self._texts()), {"text": col("text")}
            )
        )


class TextEmbedding(
    Estimator, _EmbeddingParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Trains a single model on the text of all `inputCols`, so that their embeddings share a vector space.

    Text is split on whitespace without normalization. Null text is treated as empty, and every occurrence of a
    duplicate text is counted.
    """

    def __init__(self, **params: object):
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> TextEmbeddingModel:
        spark = dataset.sparkSession
        config = self._training()
        train = (
            embedding.word_model
            if config.objective in WORD_OBJECTIVES
            else embedding.paragraph_model
        )
        with Scratch(spark) as scratch:
            texts = scratch.keep(self._corpus(dataset))
            vocabulary = scratch.keep(
                corpus.count_words(texts).where(col("occurrences") >= config.min_count)
            )
            encoded = scratch.keep(corpus.encode(texts, vocabulary))
            vectors = Scratch(spark).keep(train(encoded, vocabulary, config, scratch))
        return self._copyValues(TextEmbeddingModel(vectors))


class TextEmbeddingModel(TableModel, _EmbeddingParams):
    """Embeds each text independently, using the `word_model` or `paragraph_model` output stored in `table`.

    A word model averages the unit vectors of a text's in-vocabulary words. A paragraph model returns the trained
    vector for a training text and infers one for an unseen text. Text with no in-vocabulary words gets a zero vector.
    """

    table_name = "vectors"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        texts = self._texts()
        as_vector = self.getOrDefault(self.asVector)

        def build_columns(*results: Column) -> dict[str, Column]:
            arrays = (result["embedding"].cast("array<double>") for result in results)
            return dict(
                zip(texts, map(array_to_vector, arrays) if as_vector else arrays)
            )

        with Scratch(dataset.sparkSession) as scratch:
            vectors = self._vectors(self._corpus(dataset), scratch)
            return self._with_results(
                dataset,
                list(texts.values()),
                vectors.select("text_key", "embedding"),
                build_columns,
            )

    def _vectors(self, texts: DataFrame, scratch: Scratch) -> DataFrame:
        config = self._training()
        if config.objective in WORD_OBJECTIVES:
            return pooling.compute_mean_vectors(
                texts, ["text_key"], pooling.WordVectors(self.table, config.size)
            )
        return embedding.trained_or_inferred(texts, self.table, config, scratch)


class CosineSimilarity(
    Transformer, _InputOutputColsParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Computes the cosine similarity between `queryCol` and each of `inputCols`.

    Inputs must be arrays or ML vectors of equal length. The similarity is 0 if either is null or all zeros.
    """

    queryCol = Param(
        Params._dummy(),
        "queryCol",
        "the vector to compare the others with",
        TypeConverters.toString,
    )

    def __init__(self, **params: object):
        super().__init__()
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        query = as_double_array(dataset, self.getOrDefault(self.queryCol))

        def compute_similarity(name: str) -> Column:
            other = as_double_array(dataset, name)
            length_error = raise_error(f"{name} and the query differ in length")
            similarity = coalesce(
                dot(l2_normalize(query), l2_normalize(other)), lit(0.0)
            )
            return when(array_size(query) != array_size(other), length_error).otherwise(
                similarity
            )

        return dataset.withColumns(
            {
                output: compute_similarity(name)
                for output, name in self._sources().items()
            }
        )
