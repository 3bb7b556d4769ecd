"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in path length. The neighbours of high-degree nodes
are only aggregated or joined, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from shelfrank.operators.partitioning import skew_aware_join
from shelfrank.sources.store import Scratch


def find_connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (node, root) for every non-root node with an edge, where root is the smallest node in its component."""
    directed_df = edges_df.select(
        greatest(*edges_df.columns).alias("node"),
        least(*edges_df.columns).alias("root"),
    )
    directed_df = scratch.keep(_remove_self_loops(directed_df))
    while not _is_star_forest(directed_df):
        directed_df = scratch.keep(_small_star(scratch.keep(_large_star(directed_df))))
    return directed_df


def _remove_self_loops(edges_df: DataFrame) -> DataFrame:
    return edges_df.where(col("node") != col("root")).distinct()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = skew_aware_join(
        edges_df,
        _min_neighbours(edges_df).toDF("root", "least"),
        ["root"],
        spread_by="node",
    )
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = skew_aware_join(
        edges_df, _min_neighbours(edges_df), ["node"], spread_by="root"
    )
    return _remove_self_loops(
        joined_df.select(explode(array("node", "root")), "least").toDF("node", "root")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("has_root", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("links")
    )
    return degrees_df.where((col("has_root") == 1) & (col("links") > 1)).isEmpty()
