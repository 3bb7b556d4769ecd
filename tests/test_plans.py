"""Test physical plan properties that only matter at scale and cannot be verified from query results."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id
from shelfrank.operators import assemble, lexical, pooling
from shelfrank.operators.shards import Shards, build_contribution
from shelfrank.plans import assembly, modelling
from shelfrank.plans.stages import rows, vectors
from shelfrank.plans.workspace import Workspace
from shelfrank.session import MAX_BROADCAST_BYTES, MAX_SHUFFLED_SHARDS, STORE_DIR_KEY
from shelfrank.sources.schemas import ATTRIBUTES, JUDGEMENTS, STOP_WORDS
from shelfrank.sources.store import Scratch

# Fragment of a stemming regex that appears in a query plan wherever text is processed.
TEXT_PROCESSING_MARKER = "ta|lb|zi"


@pytest.fixture
def workspace(spark, small):
    return Workspace.open(spark, small)


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_brand_filter_is_pushed_down_to_scan(workspace, plan):
    assert "EqualTo(name,MFG Brand Name)" in plan(
        assemble.select_brands(workspace.source(ATTRIBUTES))
    )


def test_lexical_features_use_one_join_and_no_python_udfs(workspace, plan, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    merged_df = assemble.merge_processed(
        workspace.source(JUDGEMENTS), rows.products(workspace)
    )
    physical_plan = plan(lexical.with_features(merged_df))
    assert physical_plan.count("Exchange") == 2
    assert physical_plan.count(TEXT_PROCESSING_MARKER) == 2
    assert "Python" not in physical_plan and "Broadcast" not in physical_plan


def test_merge_with_scratch_uses_preprocessed_distinct_titles_and_queries(
    spark, shop, plan, configure
):
    workspace = Workspace.open(spark, shop)
    sources = workspace.source(JUDGEMENTS), rows.products(workspace)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    with Scratch(spark) as scratch:
        merged_df = assemble.merge_processed(*sources, scratch=scratch)
        assert TEXT_PROCESSING_MARKER not in plan(merged_df)
        assert sorted(merged_df.collect()) == sorted(
            assemble.merge_processed(*sources).collect()
        )


def test_large_word_model_is_not_broadcast(workspace, plan, configure):
    configure(MAX_BROADCAST_BYTES.key, 1_000)
    assert "CoGroups" in plan(
        pooling.cosine_features(
            rows.processed(workspace), vectors.load_saved_vectors(workspace)
        )
    )


def test_mean_baseline_prunes_product_text_columns(spark, small, plan):
    physical_plan = plan(modelling.mean_baseline_rmse(spark, small))
    assert "description" not in physical_plan and "title" not in physical_plan


def test_preview_does_not_materialize_stages(spark, small, configure, tmp_path):
    configure(STORE_DIR_KEY, tmp_path)
    assert assembly.processed_preview(spark, small, count=3).count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["reports"]


def test_shard_step_shuffles_only_shared_vectors(spark, plan, configure):
    configure(MAX_SHUFFLED_SHARDS.key, 2)

    def get_keys(shard_rows):
        return np.array([0, 1 + shard_rows["id"][0].as_py()])

    def emit_ones(shard_rows, sums):
        return build_contribution(shard_rows, get_keys(shard_rows), np.ones((2, 1)))

    with Scratch(spark) as scratch:
        shards = Shards(
            spark.range(3).selectExpr("id", "int(id) AS shard"), 3, get_keys, scratch
        )
        sums = shards.step(emit_ones, None, 1)
        assert [row.key for row in sums.shared.collect()] == [0]
        received_df = shards.apply(
            lambda shard_rows, shard_sums: shard_sums, sums, "key long, vector binary"
        )
        assert plan(received_df).count("Exchange") == 1
        assert received_df.select(spark_partition_id()).distinct().count() == 3
        actual = sorted(
            (key, *np.frombuffer(vector_bytes))
            for key, vector_bytes in received_df.collect()
        )
        assert actual == [(0, 3)] * 3 + [(1, 1), (2, 1), (3, 1)]
