"""Exact Jaccard similarity join on word shingles, using vertical partitioning (Rong et al., 2017).

All shingles in the corpus are sorted globally, rarest first, and this ordering is split into fragments. Each
document has one segment per fragment. The overlap of two documents is computed independently per fragment,
and the partial overlaps are summed per pair. The first fragment holds the shingles that occur in only one
document, so it contributes to no overlap and is never shuffled.

Prefix filtering: two documents can only be similar if their prefixes (their first shingles in the global
order) intersect. Candidate pairs are therefore generated from the postings of prefix shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    flatten,
    greatest,
    isnotnull,
    least,
    posexplode,
    struct,
)

from shelfrank.llm.blocks import BlockStore, KeyCounts, decode_global_counts
from shelfrank.llm.kernels.buffers import (
    distinct_pairs,
    mix64,
    lengths_to_offsets,
    ranges,
    to_binary,
    to_list_array,
)
from shelfrank.llm.kernels.shingles import build_shingle_sets
from shelfrank.llm.tables import document_key, unique_column_name
from shelfrank.operators.components import find_connected_components
from shelfrank.operators.partitioning import skew_aware_join, top_n_per_group
from shelfrank.session import MAX_SHARD_ENTRIES
from shelfrank.sources.store import Scratch

_SHINGLES_PER_BYTE = 0.2
_PROBE_GROWTH_FACTOR = 64
_SMALL_GROUP_SIZE = 16
_PROFILE_SCHEMA = (
    "place long, doc_id long, key string, size long, digest binary, "
    "shared long, prefix array<long>, segments array<array<long>>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two sets of `width`-word shingles match if their Jaccard similarity is at least `percent` percent.

    `pivots` are the document frequencies at which a new fragment of the shingle order starts. They do not affect results.
    """

    width: int = 5
    percent: int = 80
    pivots: tuple[int, ...] = (3, 9, 65, 1025)

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "the width must be positive and the percentage between 1 and 100"
            )

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)


class JaccardJoin:
    """Finds the similar pairs among `documents` (doc_id, text), and the connected components they form.

    Text is split on ASCII whitespace with A-Z lower-cased, and shingles are compared by 64-bit hash. A text shorter
    than the shingle width is a single shingle. A null or blank text has no shingles and matches nothing.
    Each row is a separate document, even if its doc_id is null or duplicated; duplicate rows count as exact copies.
    Texts may be of any length, other columns are ignored, and empty input gives empty output. Exiting a `with` block
    deletes the intermediate tables, after which results that were not persisted can no longer be read.
    """

    def __init__(
        self, documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ):
        self._similarity = similarity
        self._scratch = scratch = Scratch(documents.sparkSession, frees_shuffles=True)
        blocks = BlockStore(
            documents.select(
                col("doc_id").cast("long"), "text", document_key().alias("key")
            ),
            scratch,
        )
        counts = blocks.census(partial(_count_shingles, similarity), _SHINGLES_PER_BYTE)
        self._profiles = scratch.keep(
            blocks.map_with(
                counts, partial(_build_document_profiles, similarity), _PROFILE_SCHEMA
            )
        )
        scratch.release(blocks.table)

        # Collapse documents with identical shingle sets into one node, identified by the first document's `place`.
        matchable = self._profiles.where(col("digest").isNotNull())
        first_doc = F.min(
            struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "place")
        )
        self._sets = scratch.keep(
            matchable.groupBy("digest").agg(
                first_doc.alias("first"), first_doc["place"].alias("node")
            )
        )
        self._nodes = scratch.keep(
            matchable.select(
                col("place").alias("node"),
                "doc_id",
                "size",
                "shared",
                "prefix",
                "segments",
            ).join(self._sets, "node", "semi")
        )

    def __enter__(self) -> JaccardJoin:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._scratch.__exit__(*exc_info)

    def components(self) -> DataFrame:
        """Return doc_id, n_shingles and component_id (the component's minimum non-null doc_id) for every row."""
        return self._with_leaders().select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("leader.doc_id", "doc_id").alias("component_id"),
        )

    def followers(self) -> DataFrame:
        """Return the `document_key` of every row other than its component's representative (first) row."""
        return self._with_leaders().where(col("key") != col("leader.key")).select("key")

    def links(self) -> DataFrame:
        """Return doc_id, other_id and similarity for each matching pair of distinct sets, identified as in `copies`.

        The output can be quadratic in the component size, so prefer `components` unless the pairs are needed.
        """
        postings = self._postings()
        edges = self._scratch.keep(self._linked(self._candidates(postings, postings)))
        for node_col, id_col in (("node", "id"), ("other", "other_id")):
            doc_ids = self._nodes.select("node", "doc_id").toDF(node_col, id_col)
            edges = skew_aware_join(
                edges,
                doc_ids,
                [node_col],
                "other" if node_col == "node" else "node",
                "inner",
            )
        id_cols = ("id", "other_id")
        return edges.select(
            least(*id_cols).alias("doc_id"),
            greatest(*id_cols).alias("other_id"),
            "similarity",
        )

    def copies(self) -> DataFrame:
        """Return doc_id and set_id (the minimum doc_id with the same non-empty shingle set) for every row."""
        rows = skew_aware_join(
            self._profiles.select("digest", "place", "doc_id"),
            self._sets,
            ["digest"],
            "place",
        )
        return rows.select("doc_id", coalesce("first.doc_id", "doc_id").alias("set_id"))

    def _postings(self) -> DataFrame:
        """Return one row per node and prefix shingle. `rest` counts the node's shingles from that one onwards."""
        rows = self._nodes.select(
            "node", "size", "shared", posexplode("prefix").alias("rank", "shingle")
        )
        remaining_count = col("shared") - col("rank")
        return rows.select(
            "shingle",
            "node",
            "size",
            remaining_count.alias("rest"),
            col("node").alias("label"),
        )

    def _candidates(
        self, postings: DataFrame, probes: DataFrame, has_components: bool = False
    ) -> DataFrame:
        """Return posting-probe pairs with different labels that could match if this were their first common shingle.

        A probe is first tested against a component with many postings as a whole, and is only joined to the
        individual members if it could match one of them.
        """
        probes = probes.select(
            "shingle", struct("node", "size", "rest", "label").alias("probe")
        )
        if has_components and not (large_groups := self._crowds(postings)).isEmpty():
            join_keys = ["shingle", "label"]
            small_group_postings = skew_aware_join(
                postings, large_groups, join_keys, "node", "anti"
            )
            large_group_pairs = skew_aware_join(
                postings,
                self._in_reach(postings, large_groups, probes),
                join_keys,
                "node",
                "inner",
            )
            joined = skew_aware_join(
                small_group_postings, probes, ["shingle"], "node", "inner"
            ).unionByName(large_group_pairs)
        else:
            joined = skew_aware_join(postings, probes, ["shingle"], "node", "inner")
        pairs = (
            joined.where(col("label") != col("probe.label"))
            .where(
                self._similarity.is_reached(
                    least("rest", "probe.rest"), col("size"), col("probe.size")
                )
            )
            .select(
                greatest("node", "probe.node").alias("node"),
                least("node", "probe.node").alias("other"),
            )
        )
        return self._scratch.keep(pairs.distinct())

    def _crowds(self, postings: DataFrame) -> DataFrame:
        """Return the (shingle, label) groups with many postings, each with its minimum set size as `smallest`."""
        groups = postings.groupBy("shingle", "label").agg(
            count("*").alias("rows"), F.min("size").alias("smallest")
        )
        return self._scratch.keep(
            groups.where(col("rows") > _SMALL_GROUP_SIZE).drop("rows")
        )

    def _in_reach(
        self, postings: DataFrame, large_groups: DataFrame, probes: DataFrame
    ) -> DataFrame:
        """Return shingle, label and probe, pruning probes that overlap too little with the union of a group's shingles."""

        def explode_shingles(nodes: DataFrame) -> DataFrame:
            shingle = explode(flatten("segments")).alias("own")
            return nodes.join(self._nodes, "node").select("node", "label", shingle)

        probe_groups = skew_aware_join(
            probes, large_groups, ["shingle"], "probe", "inner"
        ).where("label != probe.label")
        probe_groups = self._scratch.keep(
            probe_groups.withColumn("node", col("probe.node"))
        )
        members = skew_aware_join(
            postings, large_groups, ["shingle", "label"], "node", "semi"
        )
        group_shingles, probe_shingles = (
            explode_shingles(rows.select("node", "label").distinct())
            for rows in (members, probe_groups)
        )
        group_shingles = self._scratch.keep(group_shingles.drop("node").distinct())
        overlap_counts = (
            skew_aware_join(
                probe_shingles, group_shingles, ["label", "own"], "node", "semi"
            )
            .groupBy("node", "label")
            .count()
        )
        can_match = self._similarity.is_reached(
            col("count"), col("probe.size"), greatest("smallest", "count")
        )
        viable_probes = probe_groups.join(overlap_counts, ["node", "label"]).where(
            can_match
        )
        return self._scratch.keep(viable_probes.select("shingle", "label", "probe"))

    def _linked(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs by summing their per-fragment overlaps, and return those that meet the threshold."""
        segments = self._nodes.select(
            "node", "size", posexplode("segments").alias("fragment", "segment")
        )
        segments = segments.where(F.size("segment") > 0)
        other_segments = segments.toDF(
            "other", "other_size", "other_fragment", "other_segment"
        )
        pairs_with_segments = skew_aware_join(
            pairs, segments, ["node"], "other", "inner"
        )
        partial_overlaps = (
            skew_aware_join(
                pairs_with_segments,
                other_segments,
                ["other"],
                "node",
                "inner",
                keys_from=pairs,
            )
            .where(col("fragment") == col("other_fragment"))
            .withColumn("overlap", F.size(array_intersect("segment", "other_segment")))
        )
        overlap = col("overlap")
        size = col("size")
        other_size = col("other_size")
        return (
            partial_overlaps.groupBy("node", "other", "size", "other_size")
            .agg(F.sum("overlap").alias("overlap"))
            .where(self._similarity.is_reached(overlap, size, other_size))
            .select(
                "node",
                "other",
                (overlap / (size + other_size - overlap)).alias("similarity"),
            )
        )

    def _unsettled(self, postings: DataFrame) -> DataFrame:
        """Return the postings that could still merge two components, with their shingle's most frequent label as `major`."""
        remaining_ratio = col("rest") / col("size")
        label_stats = postings.groupBy("shingle", "label").agg(
            count("*").alias("members"),
            F.min("size").alias("smallest"),
            F.min(-remaining_ratio).alias("misfit"),
        )
        shingle_stats = label_stats.groupBy("shingle").agg(
            count("*").alias("labels"),
            F.min("smallest").alias("smallest"),
            F.max(struct("members", "misfit", "label"))["label"].alias("major"),
        )
        joined = skew_aware_join(
            postings,
            shingle_stats.where(col("labels") > 1),
            ["shingle"],
            "node",
            "inner",
        )
        viable = joined.where(
            self._similarity.is_reached(col("rest"), col("size"), col("smallest"))
        )
        return self._scratch.keep(viable.select(*postings.columns, "major"))

    def _roots(self) -> DataFrame:
        """Return node and root for all matched nodes, skipping pairs that are already connected.

        In each iteration, the top-ranked nodes outside a shingle's largest component are probed against its other
        postings and then removed from its posting list. The probe count grows with each iteration, and the loop ends
        when no shingle spans two components. A cluster of near-duplicates thus costs about one comparison per member.
        """
        scratch = self._scratch
        postings = self._postings()
        probe_count = 1
        roots = self._nodes.select("node", col("node").alias("root")).limit(0)
        probe_order = [desc(col("rest") / col("size")), "node"]
        while True:
            postings = self._unsettled(postings)
            minority_postings = postings.where(col("label") != col("major"))
            # Take one more row than is probed, to detect which shingles need another iteration.
            ranked = scratch.keep(
                top_n_per_group(
                    minority_postings, ["shingle"], probe_order, probe_count + 1
                )
            )
            probes = ranked.where(col("place") <= probe_count)
            pending = ranked.where(col("place") > probe_count)
            pairs = self._candidates(postings, probes, has_components=probe_count > 1)
            if not pairs.isEmpty():
                edges = scratch.keep(
                    self._linked(pairs).select("node", "other").union(roots)
                )
                roots = find_connected_components(_contract_edges(edges), scratch)
            if pending.isEmpty():
                return roots
            remaining = skew_aware_join(
                postings, pending.select("shingle"), ["shingle"], "node", "semi"
            )
            remaining = remaining.join(probes, ["shingle", "node"], "anti").join(
                roots, "node", "left"
            )
            label = coalesce("root", "node").alias("label")
            postings = scratch.keep(
                remaining.select("shingle", "node", "size", "rest", label)
            )
            probe_count *= _PROBE_GROWTH_FACTOR

    def _with_leaders(self) -> DataFrame:
        """Return each row's profile with `leader`: its component's first row, or null if the row cannot match."""
        labelled = self._sets.join(self._roots(), "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        labelled = self._scratch.keep(labelled)
        leaders = labelled.groupBy("root").agg(F.min("first").alias("leader"))
        leader_by_digest = skew_aware_join(
            labelled, leaders, ["root"], "node", "inner"
        ).select("digest", "leader")
        rows = self._profiles.select("digest", "place", "doc_id", "key", "size")
        can_match = isnotnull("digest")
        matchable = skew_aware_join(
            rows.where(can_match), leader_by_digest, ["digest"], "place", "inner"
        )
        return matchable.unionByName(rows.where(~can_match), allowMissingColumns=True)


def deduplicate_by_component(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum doc_id in each `JaccardJoin` component, with all its columns.

    Rows with the same doc_id and text are always deduplicated, even if the text has no words.
    """
    key_col = unique_column_name(documents, "row_key")
    with JaccardJoin(documents, similarity) as join:
        duplicate_keys = Scratch(documents.sparkSession).keep(
            join.followers().toDF(key_col)
        )
    return (
        documents.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(duplicate_keys, key_col, "anti")
        .drop(key_col)
    )


def _count_shingles(
    similarity: SimilarityConfig, block: int, rows: pa.Table
) -> KeyCounts:
    shingle_sets = build_shingle_sets(rows["text"], similarity.width)
    return KeyCounts(shingle_sets.hashes, np.bincount(shingle_sets.shingles))


def _build_document_profiles(
    similarity: SimilarityConfig, block: int, rows: pa.Table, counts: pa.Table
) -> pa.Table:
    """Compute each document's set size and, if it shares enough shingles to match at all, its prefix and segments."""
    hashes, doc_indices, shingle_indices = build_shingle_sets(
        rows["text"], similarity.width
    )
    frequencies, _ = decode_global_counts(counts, len(hashes))
    is_shared = (frequencies > 1)[shingle_indices]
    sizes = np.bincount(doc_indices, minlength=len(rows))
    shared_counts = np.bincount(doc_indices[is_shared], minlength=len(rows))
    min_overlap = -(-similarity.percent * sizes // 100)
    can_match = (sizes > 0) & (shared_counts >= min_overlap)

    digests = np.zeros((len(rows), 2), np.uint64)
    is_selected = can_match[doc_indices]
    for lane, values in enumerate((hashes, mix64(hashes))):
        np.add.at(
            digests[:, lane],
            doc_indices[is_selected],
            values[shingle_indices[is_selected]],
        )

    # Shingles are ordered globally by document frequency, then by hash.
    _, sort_order = distinct_pairs(frequencies, np.arange(len(hashes)))
    ranks = np.empty_like(sort_order)
    ranks[sort_order] = np.arange(len(hashes))
    is_selected &= is_shared
    doc_indices, selected_ranks = distinct_pairs(
        doc_indices[is_selected], ranks[shingle_indices[is_selected]]
    )
    sorted_hashes = hashes[sort_order[selected_ranks]].view(np.int64)
    prefix_sizes = np.where(can_match, shared_counts - min_overlap + 1, 0)
    prefixes = sorted_hashes[
        ranges(lengths_to_offsets(shared_counts * can_match)[:-1], prefix_sizes)
    ]

    fragment_count = len(similarity.pivots) + 1
    fragments = np.searchsorted(
        sorted(similarity.pivots), frequencies[sort_order[selected_ranks]], "right"
    )
    segment_sizes = np.bincount(
        doc_indices * fragment_count + fragments, minlength=len(rows) * fragment_count
    )
    return pa.table(
        {
            "place": block + np.arange(len(rows)),
            "doc_id": rows["doc_id"],
            "key": rows["key"],
            "size": sizes,
            "digest": to_binary(digests.ravel(), 2 * np.arange(len(rows) + 1)).take(
                pa.array(np.arange(len(rows)), mask=~can_match)
            ),
            "shared": shared_counts,
            "prefix": to_list_array(prefixes, lengths_to_offsets(prefix_sizes)),
            "segments": to_list_array(
                to_list_array(sorted_hashes, lengths_to_offsets(segment_sizes)),
                fragment_count * np.arange(len(rows) + 1),
            ),
        }
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract the local components of each bounded-size partition into stars, preserving the global components."""
    num_partitions = max(
        1, math.ceil(edges.count() / MAX_SHARD_ENTRIES.of(edges.sparkSession))
    )
    return edges.repartition(num_partitions).mapInArrow(
        _compute_local_components, "node long, root long"
    )


def _compute_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [np.column_stack(batch.columns) for batch in batches]
    if not edges:
        return
    nodes, edges = np.unique(np.concatenate(edges), return_inverse=True)
    roots = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})
