"""Tests that joining text vectors to rows avoids repeatedly shuffling the vectors."""

from pyspark.sql.functions import col, lit, sequence, transform, xxhash64

from shelfrank.operators.fields import join_by_text_key, join_field_vectors
from tests.compare import assert_same_rows
from tests.traffic import track_shuffle_bytes


def create_vectors_df(spark, num_texts, dim):
    vector = transform(
        sequence(lit(1), lit(dim)),
        lambda i: xxhash64("id", i, lit(num_texts)) / 2.0**63,
    )
    return spark.range(num_texts).select(
        col("id").alias("text_key"), vector.alias("vector")
    )


def test_join_field_vectors_does_not_shuffle_vectors_per_row(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    keys_df = spark.range(8_000).selectExpr(
        "id", "id % 200 AS title_key", "nullif(id % 100, 7) AS brand_key"
    )
    field_vectors = {
        "title": create_vectors_df(spark, 190, 100),
        "brand": create_vectors_df(spark, 95, 100),
    }
    get_shuffle_bytes = track_shuffle_bytes(spark)
    joined_df = join_field_vectors(keys_df, field_vectors, keys_df).select(
        "id", *field_vectors
    )
    actual = joined_df.toArrow()
    assert get_shuffle_bytes() < 0.2 * 8_000 * 800

    expected_df = keys_df
    for field, vectors_df in field_vectors.items():
        expected_df = join_by_text_key(
            expected_df, field, vectors_df.withColumnRenamed("vector", field), keys_df
        )
    assert_same_rows(
        actual, expected_df.select("id", *field_vectors).toArrow(), tolerance=0
    )
