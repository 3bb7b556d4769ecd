"""Nearest-neighbour search by cosine similarity.

Queries and items are partitioned into tiles of bounded size. Each tile is one matrix multiplication and returns
only the top-k items per query, so the full cross product is never shuffled. Both inputs should be materialised
tables with a non-zero `embedding` and a unique `query` or `item` column.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfrank.kernels.arrays import (
    group_indices_by_key,
    rowwise_dot,
    sparse_dense_matmul,
    to_list_array,
    to_matrix,
    l2_normalize_rows,
)
from shelfrank.operators.partitioning import (
    group_by_tile,
    skew_aware_join,
    top_n_per_group,
)
from shelfrank.operators.reduction import sum_batches
from shelfrank.session import MAX_GROUP_ROWS, MAX_SHARD_ROWS, get_parallelism
from shelfrank.sources.store import Scratch

_ROWS_PER_MATMUL = 256
_CELLS_PER_MATMUL = 64
_PAIRS_PER_MATMUL = 1 << 16
_KMEANS_ITERATIONS = 6
_DECIMALS = 12


def find_exact_neighbours(
    queries: DataFrame,
    items: DataFrame,
    count: int,
    scratch: Scratch,
    decimals: int = 9,
) -> DataFrame:
    """Return each query's nearest items as (query, item, similarity, place), excluding self-matches.

    Similarities are rounded to `decimals` places for ranking, with ties broken by the lowest item. The cost is
    O(queries * items), so this suits a model's fixed vocabulary rather than a growing table.
    """
    candidates = _search_cells(
        _assign_root_cell(queries),
        _assign_root_cell(items),
        count + 1,
        scratch,
        decimals,
    )
    non_self_matches = candidates.where(col("query") != col("item"))
    return top_n_per_group(
        non_self_matches,
        ["query"],
        [F.round("similarity", decimals).desc(), "item"],
        count,
    )


class KMeansTree:
    """A hierarchical k-means index for approximate nearest-neighbour search, fitted on all items and stored as tables.

    Leaf cells hold about `cell_items` items and each cell has at most about `branches` children, so the number
    of cells and levels grows with the item count.
    """

    def __init__(
        self,
        items: DataFrame,
        scratch: Scratch,
        cell_items: int = 48,
        branches: int = 1024,
    ):
        self._scratch, self.levels = scratch, []
        num_leaves = max(1.0, items.count() / cell_items)
        depth = max(1, math.ceil(math.log(num_leaves, branches)))
        assigned = _assign_root_cell(items.select("item", "embedding"))
        for level in range(depth):
            members = assigned.withColumnRenamed("item", "query")
            child_size = cell_items * num_leaves ** (1 - (level + 1) / depth)
            centres = scratch.keep(_fit_centres(members, round(child_size), scratch))
            nearest = (
                _best(_search_cells(members, centres, 1, scratch), 1)
                .select("query", "item")
                .toDF("item", "cell")
            )
            assigned = scratch.keep(
                assigned.drop("cell")
                .join(nearest, "item")
                .withColumn(f"cell_{level}", col("cell"))
            )
            self.levels.append(
                scratch.keep(
                    centres.join(
                        assigned.select("cell").distinct().toDF("item"), "item"
                    )
                )
            )
        self._items = assigned

    def neighbours(
        self, queries: DataFrame, count: int, recall: float = 0.97, trials: int = 300
    ) -> DataFrame:
        """Return approximate nearest neighbours as (query, item, similarity, place). Similarities are exact.

        Each query probes its nearest leaf cells. The number of cells is calibrated to the target `recall` by first
        running an exact search on a sample of `trials` queries, so recall holds regardless of the tree depth or
        the distribution of the items.

        A query may need thousands of cells, so it is replicated once per multi-cell tile rather than once per cell,
        along with its `reach`: the minimum similarity to a cell's centre for that cell to be probed.
        """
        scratch = self._scratch
        queries = queries.select("query", "embedding")
        sample_queries = scratch.keep(
            queries.orderBy(xxhash64("query"), "query").limit(trials)
        )
        ground_truth = _best(
            _search_cells(
                _assign_root_cell(sample_queries),
                _assign_root_cell(self._items),
                count,
                scratch,
            ),
            count,
        )
        ground_truth = scratch.keep(
            ground_truth.join(self._items.drop("embedding"), "item").join(
                sample_queries, "query"
            )
        )
        centres = self.levels[-1]
        ranks = _rank_cells(
            ground_truth.select("embedding", col("cell").alias("item")), centres
        )
        cells_to_probe = (
            np.quantile(ranks, recall, method="higher") if len(ranks) else 0
        )
        # No cell is empty, so `count` cells contain at least `count` items.
        bounds = _compute_similarity_bounds(
            queries, centres, max(int(cells_to_probe), count), scratch
        )
        probes = scratch.keep(queries.join(bounds, "query"))
        return _best(
            _search_within_bounds(probes, self._items, centres, count, scratch), count
        )


def _compute_similarity_bounds(
    queries: DataFrame, centres: DataFrame, width: int, scratch: Scratch
) -> DataFrame:
    """Compute a lower bound on each query's similarity to its `width` nearest centres.

    Each tile computes a bound for its proportional share of `width`; the result is the minimum across tiles.
    """
    num_centres = centres.count()

    def compute_tile_bounds(probes: pa.Table, tile_centres: pa.Table) -> pa.Table:
        centre_vectors = l2_normalize_rows(to_matrix(tile_centres["item_embedding"])).T
        k = min(math.ceil(width * len(tile_centres) / num_centres), len(tile_centres))
        bounds = []
        for batch in probes.to_batches(_ROWS_PER_MATMUL):
            scores = l2_normalize_rows(to_matrix(batch["embedding"])) @ centre_vectors
            bounds.append(np.partition(scores, -k, axis=1)[:, -k] - 10.0**-_DECIMALS)
        return pa.table({"query": probes["query"], "reach": np.concatenate(bounds)})

    schema = StructType([queries.schema["query"]]).add("reach", "double").toNullable()
    tile_bounds = _apply_to_tiles(
        _assign_root_cell(queries),
        _assign_root_cell(centres),
        compute_tile_bounds,
        schema,
        scratch,
    )
    return tile_bounds.groupBy("query").agg(F.min("reach").alias("reach"))


def _search_within_bounds(
    probes: DataFrame,
    items: DataFrame,
    centres: DataFrame,
    count: int,
    scratch: Scratch,
) -> DataFrame:
    """Return each tile's top (query, item, similarity) matches from cells whose centres meet the probe's bound.

    A tile holds whole cells with their centres. Only oversized cells are split across several tiles.
    """
    spark = items.sparkSession
    rows_per_side = MAX_SHARD_ROWS.of(items.sparkSession) / 2
    num_query_blocks = max(1, math.ceil(probes.count() / rows_per_side))
    num_item_blocks = math.ceil(
        max(items.count() / rows_per_side, get_parallelism(spark) / num_query_blocks)
    )
    num_splits = least(
        ceil(F.count("*") / MAX_GROUP_ROWS.of(spark)), lit(num_item_blocks)
    ).alias("pieces")
    split_counts = scratch.keep(items.groupBy("cell").agg(num_splits))
    members = skew_aware_join(items, split_counts, ["cell"], "item", "inner")
    members = members.select(
        "cell", "embedding", pmod(F.hash("item"), "pieces").alias("piece"), "item"
    )
    centre_rows = centres.select(col("item").alias("cell"), "embedding").join(
        split_counts, "cell"
    )
    centre_rows = centre_rows.select(
        "cell", "embedding", explode(sequence(lit(0), col("pieces") - 1)).alias("piece")
    )
    cells = members.unionByName(centre_rows, allowMissingColumns=True)
    cells = cells.withColumn(
        "part", pmod(F.hash("cell") + col("piece"), lit(num_item_blocks))
    ).drop("piece")
    probes = probes.withColumn("lane", pmod(F.hash("query"), lit(num_query_blocks)))
    schema = (
        StructType([probes.schema["query"], items.schema["item"]])
        .add("similarity", "double")
        .toNullable()
    )
    return group_by_tile(probes, num_query_blocks, cells, num_item_blocks).applyInArrow(
        lambda tile: _search_near_cells(tile, count), schema
    )


def _search_near_cells(tile: pa.Table, count: int) -> pa.Table:
    is_probe, is_item = (tile[name].is_valid().to_numpy() for name in ("reach", "item"))
    vectors, tile = l2_normalize_rows(to_matrix(tile["embedding"])), tile.drop_columns(
        "embedding"
    )
    tile = tile.append_column("row", pa.array(np.arange(len(tile))))
    probes = tile.filter(is_probe)
    items = tile.filter(is_item).sort_by("item")
    centres = vectors[
        tile.filter(~is_probe & ~is_item).sort_by("cell")["row"].to_numpy()
    ]
    query_vectors = vectors[is_probe]
    item_vectors = vectors[items["row"].to_numpy()]
    bounds = probes["reach"].to_numpy()

    top_indices = np.zeros((len(probes), count), np.intp)
    top_scores = np.full((len(probes), count), -np.inf)
    cells = list(group_indices_by_key(items["cell"].to_numpy()))
    for start in range(0, len(cells), _CELLS_PER_MATMUL):
        cell_slice = slice(start, start + _CELLS_PER_MATMUL)
        for members, meets_bound in zip(
            cells[cell_slice],
            centres[cell_slice] @ query_vectors.T >= bounds,
            strict=True,
        ):
            query_indices = np.flatnonzero(meets_bound)
            for batch_indices in np.array_split(
                query_indices,
                1 + len(query_indices) * len(members) // _PAIRS_PER_MATMUL,
            ):
                scores = (query_vectors[batch_indices] @ item_vectors[members].T).round(
                    _DECIMALS
                )
                can_improve = scores.max(axis=1) >= top_scores[batch_indices, -1]
                batch_indices, scores = batch_indices[can_improve], scores[can_improve]
                candidates = np.hstack(
                    [top_indices[batch_indices], np.broadcast_to(members, scores.shape)]
                )
                scores = np.hstack([top_scores[batch_indices], scores])
                order = np.lexsort((candidates, -scores))[:, :count]
                top_indices[batch_indices], top_scores[batch_indices] = (
                    np.take_along_axis(values, order, 1)
                    for values in (candidates, scores)
                )

    similarities = np.zeros(top_indices.shape)
    for rank in range(count if len(items) else 0):
        similarities[:, rank] = np.clip(
            rowwise_dot(query_vectors, item_vectors[top_indices[:, rank]]), -1, 1
        )
    valid_slots = np.nonzero(np.isfinite(top_scores))
    pairs = {
        "query": probes["query"].take(valid_slots[0]),
        "item": items["item"].take(top_indices[valid_slots]),
    }
    return pa.table({**pairs, "similarity": similarities[valid_slots]})


def _rank_cells(query_cells: DataFrame, centres: DataFrame) -> np.ndarray:
    """For each (query embedding, centre id) pair, count the centres at least as similar to the query as that centre.

    `query_cells` is collected to the driver, so it should be small.
    """
    pairs = query_cells.join(
        centres.select("item", col("embedding").alias("centre")), "item"
    ).toArrow()
    query_vectors = l2_normalize_rows(to_matrix(pairs["embedding"]))
    thresholds = (
        rowwise_dot(query_vectors, l2_normalize_rows(to_matrix(pairs["centre"]))) - 1e-9
    )

    def count_above_threshold(batch: pa.RecordBatch) -> np.ndarray:
        chunks = np.array_split(
            l2_normalize_rows(to_matrix(batch["embedding"])),
            1 + len(batch) // _ROWS_PER_MATMUL,
        )
        return sum(
            (chunk @ query_vectors.T >= thresholds).sum(axis=0) for chunk in chunks
        )

    return (
        sum_batches(
            centres.select("embedding"), count_above_threshold, thresholds.shape
        )
        if len(thresholds)
        else thresholds
    )


def _assign_root_cell(df: DataFrame) -> DataFrame:
    return df.withColumn("cell", lit(0).cast("long"))


def _best(candidates: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(candidates, ["query"], [desc("similarity"), "item"], count)


def _fit_centres(
    members: DataFrame, items_per_child: int, scratch: Scratch
) -> DataFrame:
    """Fit each cell's child centres and return them as (cell, item, embedding).

    A cell's tiles run k-means from the same seeds, and their results are merged into a mean direction per child.
    """
    child_id = xxhash64("query", "cell")
    candidates = members.select("cell", child_id.alias("item"), "embedding")
    fallback_seeds = top_n_per_group(candidates, ["cell"], ["item"], 1).drop("place")
    seeds = scratch.keep(
        candidates.where(pmod("item", lit(items_per_child)) == 0)
        .union(fallback_seeds)
        .distinct()
    )
    partial_sums = _apply_to_tiles(
        members,
        seeds,
        _cluster_tile,
        "cell long, item long, total array<double>",
        scratch,
    )
    coordinates = (
        partial_sums.select("cell", "item", posexplode("total"))
        .groupBy("cell", "item", "pos")
        .sum("col")
    )
    centre = sort_array(collect_list(struct("pos", col("sum(col)").alias("value"))))[
        "value"
    ]
    return coordinates.groupBy("cell", "item").agg(centre.alias("embedding"))


def _cluster_tile(members: pa.Table, seeds: pa.Table) -> pa.Table:
    """Run spherical k-means from the seeds and return the sum of each cluster's member vectors."""
    points = l2_normalize_rows(to_matrix(members.sort_by("query")["embedding"]))
    centres = to_matrix(seeds["item_embedding"])
    chunks = np.array_split(points, 1 + len(points) // _ROWS_PER_MATMUL)
    row_indices = np.arange(len(points))
    for _ in range(_KMEANS_ITERATIONS):
        unit_centres = l2_normalize_rows(centres).T
        assignments = np.concatenate(
            [(chunk @ unit_centres).argmax(axis=1) for chunk in chunks]
        )
        centres = sparse_dense_matmul(
            assignments, row_indices, np.ones(len(points)), points, len(centres)
        )
    return pa.table(
        {
            "cell": seeds["item_cell"],
            "item": seeds["item"],
            "total": to_list_array(centres),
        }
    )


def _search_cells(
    probes: DataFrame,
    items: DataFrame,
    count: int,
    scratch: Scratch,
    decimals: int = 12,
) -> DataFrame:
    """Return each probe's top (query, item, similarity) matches from every tile of its cell."""
    schema = (
        StructType([probes.schema["query"], items.schema["item"]])
        .add("similarity", "double")
        .toNullable()
    )
    return _apply_to_tiles(
        probes,
        items,
        partial(_search_tile, count=count, decimals=decimals),
        schema,
        scratch,
    )


def _apply_to_tiles(
    probes: DataFrame,
    items: DataFrame,
    tile_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    scratch: Scratch,
) -> DataFrame:
    """Split each cell into query blocks (`lane`) and item blocks (`part`), and apply `tile_fn` to every pair of them."""
    rows_per_side = MAX_GROUP_ROWS.of(items.sparkSession)
    keys = ["cell", "part", "lane"]
    tagged_rows = probes.select("cell", lit(True).alias("is_probe")).union(
        items.select("cell", lit(False))
    )
    num_query_blocks, num_item_blocks = (
        ceil(count_if(condition) / rows_per_side)
        for condition in (col("is_probe"), ~col("is_probe"))
    )
    block_counts = tagged_rows.groupBy("cell").agg(
        num_query_blocks.alias("lanes"), num_item_blocks.alias("parts")
    )
    block_counts = scratch.keep(block_counts.where("lanes > 0 AND parts > 0"))

    def explode_block_ids(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    left = skew_aware_join(probes, block_counts, ["cell"], "query", "inner")
    left = left.select(
        "cell",
        explode_block_ids("parts"),
        pmod(F.hash("query"), "lanes"),
        "query",
        "embedding",
    )
    right = skew_aware_join(items, block_counts, ["cell"], "item", "inner")
    right = right.select(
        "cell",
        pmod(F.hash("item"), "parts"),
        explode_block_ids("lanes"),
        "item",
        "embedding",
    )
    left = left.toDF(*keys, "query", "embedding")
    right = right.toDF(*(f"item_{key}" for key in keys), "item", "item_embedding")

    def process_tile(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        return (
            tile_fn(query_block, item_block.sort_by("item"))
            if query_block.num_rows and item_block.num_rows
            else pa.table({})
        )

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*right.columns[:3]))
        .applyInArrow(process_tile, schema)
    )


def _search_tile(
    probes: pa.Table, items: pa.Table, count: int, decimals: int
) -> pa.Table:
    item_vectors = l2_normalize_rows(to_matrix(items["item_embedding"]))
    count = min(count, items.num_rows)
    results = []
    for batch in probes.to_batches(_ROWS_PER_MATMUL):
        query_vectors = l2_normalize_rows(to_matrix(batch["embedding"]))
        scores = (query_vectors @ item_vectors.T).round(decimals)
        kth_score = np.partition(scores, -count, axis=1)[:, -count, None]
        is_above = scores > kth_score
        is_tied = scores == kth_score
        remaining_slots = count - is_above.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero(
            is_above | (is_tied & (is_tied.cumsum(axis=1) <= remaining_slots))
        )
        similarity = np.clip(
            rowwise_dot(query_vectors[rows], item_vectors[columns]), -1, 1
        )
        pairs = {
            "query": batch["query"].take(rows),
            "item": items["item"].take(columns),
        }
        results.append(pa.table({**pairs, "similarity": similarity}))
    return pa.concat_tables(results)
