"""Tests that text tables use zstd and vector tables use snappy, unless a codec is explicitly configured."""

from shelfrank.sources.store import Scratch, ArtifactStore


def get_compression_codecs(df):
    return {path.split(".")[-2] for path in df.inputFiles()}


def test_codec_depends_on_schema_unless_configured(spark, tmp_path, configure):
    texts_df = spark.range(50).selectExpr(
        "id", "repeat('steel shelf ', int(id)) AS text"
    )
    stored_df = ArtifactStore(spark, tmp_path).table("texts", "1", lambda: texts_df)
    assert (
        get_compression_codecs(stored_df) == {"zstd"}
        and sorted(stored_df.collect()) == texts_df.collect()
    )
    with Scratch(spark) as scratch:
        assert get_compression_codecs(scratch.keep(texts_df)) == {"zstd"}
        assert get_compression_codecs(
            scratch.keep(texts_df.selectExpr("text", "array(rand()) AS vector"))
        ) == {"snappy"}
        configure("spark.sql.parquet.compression.codec", "snappy")
        assert get_compression_codecs(scratch.keep(texts_df)) == {"snappy"}
