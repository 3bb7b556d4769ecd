"""Test the word and paragraph embedding estimator and the cosine similarity transformer as Spark ML stages."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import Vectors
from shelfrank.ml.embedding import CosineSimilarity, TextEmbedding
from shelfrank.plans.stages import rows, vectors
from shelfrank.session import MAX_BROADCAST_BYTES
from shelfrank.sources.reports import create_small_dataframe

TEXT_COLUMN_BY_FEATURE = {
    "sim_term_title": "product_title",
    "sim_term_desc": "product_description",
    "sim_term_brand": "brand",
}
# Synthetic data, with extra columns whose names collide with internal temporary columns.
SCHEMA = "query string, text string, `row` int, lane int, `a.b` int"
PAIRS = [
    ("red saw", "a red saw blade"),
    ("blue nail", "a blue nail rare"),
    ("saw saw", "blade"),
    (None, ""),
]
ROWS = [(*pair, 1, 2, 3) for pair in [*PAIRS, PAIRS[0]]]


def test_reloaded_word_model_averages_unit_vectors_without_broadcast(
    spark, configure, tmp_path
):
    df = create_small_dataframe(spark, ROWS, SCHEMA)
    estimator = TextEmbedding(
        inputCols=["query", "text"],
        outputCols=["q", "t"],
        vectorSize=4,
        epochs=1,
        asVector=True,
    )
    Pipeline(stages=[estimator]).save(f"{tmp_path}/unfitted")
    Pipeline.load(f"{tmp_path}/unfitted").fit(df).save(f"{tmp_path}/fitted")
    model = PipelineModel.load(f"{tmp_path}/fitted")
    unit_vectors = {
        row.word: row.embedding / np.linalg.norm(row.embedding)
        for row in model.stages[0].table.collect()
    }
    assert set(unit_vectors) == {"a", "red", "saw", "blade", "blue", "nail"}

    configure(MAX_BROADCAST_BYTES.key, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    actual = model.transform(df).collect()
    assert sorted((row[:5] for row in actual), key=repr) == sorted(ROWS, key=repr)
    for text, vector in (
        pair for row in actual for pair in ((row.query, row.q), (row.text, row.t))
    ):
        word_vectors = [
            unit_vectors[word] for word in (text or "").split() if word in unit_vectors
        ]
        np.testing.assert_allclose(
            vector.toArray(), np.mean(word_vectors or [np.zeros(4)], axis=0), atol=1e-6
        )


def test_paragraph_inference_ignores_out_of_vocabulary_words(spark):
    estimator = TextEmbedding(
        inputCols=["text"],
        outputCols=["vector"],
        objective="dm",
        vectorSize=4,
        epochs=2,
    )
    model = estimator.fit(create_small_dataframe(spark, ROWS, SCHEMA))
    unseen_df = create_small_dataframe(
        spark, zip(["red blade", "red unknown blade", "unknown", None]), "text string"
    )
    embeddings = dict(model.transform(unseen_df).collect())
    assert any(embeddings["red blade"]) and embeddings[
        "red unknown blade"
    ] == pytest.approx(embeddings["red blade"])
    assert embeddings["unknown"] == embeddings[None] == [0.0] * 4


def test_cosine_accepts_arrays_and_vectors_and_returns_zero_for_null_or_zero_input(
    spark,
):
    pairs = [
        (Vectors.sparse(2, {0: 2}), [3, 4]),
        (Vectors.dense(0, 0), [1, 1]),
        (None, [1, 1]),
    ]
    pairs.append((Vectors.dense(1, 1), None))
    transformer = CosineSimilarity(
        queryCol="query", inputCols=["other"], outputCols=["cosine"]
    )
    actual = transformer.transform(
        spark.createDataFrame(pairs, ["query", "other"])
    ).collect()
    assert [row.cosine for row in actual] == pytest.approx([0.6, 0, 0, 0])


@pytest.mark.parametrize(
    "wrong", [{"outputCols": ["a", "b"]}, {"objective": "glove"}, {"vectorSize": 0}]
)
def test_rejects_invalid_params(spark, wrong):
    with pytest.raises(ValueError):
        TextEmbedding(**{"inputCols": ["text"], "outputCols": ["a"], **wrong}).fit(
            create_small_dataframe(spark, ROWS, SCHEMA)
        )
