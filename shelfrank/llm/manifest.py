"""Merkle manifests for datasets: a root digest that covers all rows, plus a short inclusion proof for each row.

Each group of rows forms a tree, and the groups' subroots form a top-level tree. Internal nodes are content-addressed
records that map a digest to its children, so identical subtrees are stored once. Proofs are built top-down: each
digit of a leaf's rank selects a child, its siblings are collected, and the resulting segments are finally reversed.

Records from several levels are stored in one page, keyed by the digest of its top node. Each join therefore descends
nine levels by default instead of one, and proof requests are batched into one row while they share a path.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    octet_length,
    reverse,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfrank.functions.binding import let
from shelfrank.llm.tables import apply_session_defaults
from shelfrank.operators.partitioning import add_row_number, add_distributed_rank
from shelfrank.session import PlanThreshold
from shelfrank.sources import files
from shelfrank.sources.store import Scratch

MAX_PAGE_LEAVES = PlanThreshold("spark.shelfrank.page.maxLeaves", 512)

_RECORDS_TYPE = "array<struct<digest: string, children: array<string>>>"
# Sibling digests to the left and right of the selected child, concatenated into one string per side.
_SEGMENTS_TYPE = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))
_PROOF_PATHS_TYPE = pa.list_(
    pa.struct({"digest": pa.string(), "segments": _SEGMENTS_TYPE})
)


@dataclass(frozen=True)
class ManifestLayout:
    """Merkle tree settings: the columns hashed into each leaf, the grouping column, the sort key and the fanout."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    key: str = "doc_id"
    fanout: int = 2

    def __post_init__(self):
        if self.fanout < 2 or not self.fields:
            raise ValueError(
                "a manifest needs a fanout of at least 2 and at least one field"
            )

    def leaf(self) -> Column:
        """Return the SHA-256 of the fields, each encoded as `<byte length>:<value>`, or `-` if null."""
        values = (col(name).cast("string") for name in self.fields)
        length_prefixed = (
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        )
        return sha2(
            concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256
        )


def fold(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf digest and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda acc, siblings: sha2(
            concat(siblings["left"], acc, siblings["right"]), 256
        ),
    )


def concat_sibling_digests(proof: Column) -> Column:
    """Concatenate a proof's sibling digests into one string, bottom-up and left to right."""
    return concat_ws(
        "",
        transform(proof, lambda siblings: concat(siblings["left"], siblings["right"])),
    )


def write_manifest(
    df: DataFrame, folder: str, layout: ManifestLayout = ManifestLayout()
) -> Manifest:
    """Write the Merkle manifest of `df` to a new folder. `manifest.json`, which holds the root, is written last.

    Leaves are sorted by key and then digest within each group, and subroots by group, ascending with nulls first.
    Each chunk of `fanout` nodes, including a final partial chunk, is hashed into a parent until one node remains.
    Every row becomes a leaf, so duplicate rows and keys are preserved. Strings may have any length, and empty
    strings hash differently from nulls. Columns outside the layout are ignored. The root is None for empty input.
    """
    spark = apply_session_defaults(df).sparkSession
    tree_layout = _PagedTreeLayout(
        layout.fanout,
        max(1, _tree_height(MAX_PAGE_LEAVES.of(spark) + 1, layout.fanout) - 1),
    )
    leaves = df.select(
        _wrap_in_struct(layout.group, "group"),
        _wrap_in_struct(layout.key, "key"),
        layout.leaf().alias("digest"),
    )
    with Scratch(spark, frees_shuffles=True) as scratch:
        leaves = add_distributed_rank(
            leaves, "group", ["key", "digest"], "rank", scratch
        )
        leaves.write.parquet(f"{folder}/leaves")
        leaves = spark.read.schema(leaves.schema).parquet(f"{folder}/leaves")
        max_group_size, num_groups = leaves.agg(
            F.max("key_rows"), count_if(col("rank") == 0)
        ).first()

        subroots, lower_pages = tree_layout.grow(leaves, max_group_size or 0, scratch)
        subroots = subroots.select(
            lit(0).alias("group"), col("group").alias("key"), "digest"
        )
        subroots = add_distributed_rank(subroots, "group", ["key"], "rank", scratch)
        subroots.write.parquet(f"{folder}/subroots")
        roots, upper_pages = tree_layout.grow(subroots, num_groups, scratch)
        lower_pages.union(upper_pages).dropDuplicates(
            ["digest", "levels"]
        ).write.parquet(f"{folder}/pages")
        root = roots.select("digest").first().digest if num_groups else None

    metadata = {
        "root": root,
        "groups": num_groups,
        "largest_group": max_group_size or 0,
        "page_levels": tree_layout.levels,
    }
    files.write_text_atomically(
        spark,
        f"{folder}/manifest.json",
        json.dumps({**metadata, "layout": asdict(layout)}),
    )
    return Manifest(spark, folder)


class Manifest:
    """Reader for a manifest folder created by `write_manifest`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._facts = metadata = json.loads(
            files.read_text(spark, f"{folder}/manifest.json")
        )
        self.root: str | None = metadata["root"]
        self.layout = ManifestLayout(
            **metadata["layout"] | {"fields": tuple(metadata["layout"]["fields"])}
        )
        self._paging = _PagedTreeLayout(self.layout.fanout, metadata["page_levels"])
        self._leaves, self._subroots, self._pages = (
            apply_session_defaults(spark.read.parquet(f"{folder}/{name}"))
            for name in ("leaves", "subroots", "pages")
        )

    def nodes(self) -> DataFrame:
        """Return the digest and children of each distinct internal node."""
        return self._pages.select(inline("records")).distinct()

    def prove(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the key, leaf, subroot, root and `proof` for each leaf matching `keys`, or all leaves if None."""
        requested_leaves = self._leaves
        if keys is not None:
            requested_leaves = requested_leaves.join(
                keys.select(_wrap_in_struct(self.layout.key, "key")), "key", "semi"
            )
        return self._with_proofs(requested_leaves.drop("digest"))

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify a copy of the dataset, returning the columns of `prove` plus `folded_root` and `verified`.

        Each row is rehashed and the root is recomputed using the proof of the leaf with the same key. An unmatched
        row has no proof and an unmatched leaf has no `folded_root`; both fail verification. Rows that share a key,
        including a null key, are paired with its leaves in digest order, so modifying one may fail the others too.
        """
        row_digests = df.select(
            _wrap_in_struct(self.layout.key, "key"), self.layout.leaf().alias("claim")
        )
        numbered_leaves = add_row_number(
            self._leaves, "key", ["digest", "group", "rank"], "copy"
        ).drop("digest")
        joined = numbered_leaves.join(
            add_row_number(row_digests, "key", ["claim"], "copy"),
            ["key", "copy"],
            "full",
        )
        joined = Scratch(df.sparkSession, frees_shuffles=True).keep(joined.drop("copy"))

        unmatched_rows = joined.where(isnull("rank")).select(
            col("key.value").alias(self.layout.key)
        )
        proofs = self._with_proofs(joined.where(isnotnull("rank")), "claim")
        recomputed = proofs.withColumn(
            "folded_root", fold(col("claim"), col("proof"))
        ).drop("claim")
        is_verified = coalesce(col("folded_root") == col("root"), lit(False))
        return recomputed.unionByName(
            unmatched_rows, allowMissingColumns=True
        ).withColumn("verified", is_verified)

    def _with_proofs(self, requests: DataFrame, *passthrough_columns: str) -> DataFrame:
        root = lit(self.root).cast("string")
        empty_path = array().cast(from_arrow_type(_SEGMENTS_TYPE))
        root_node = self._subroots.where("rank = 0").select(
            "group", root.alias("digest"), empty_path.alias("path")
        )
        requested_groups = self._subroots.drop("digest").join(
            requests.select(col("group").alias("key")).distinct(), "key"
        )
        subroots = self._paging.descend(
            self._pages, root_node, requested_groups, self._facts["groups"]
        )
        subroots = subroots.select(col("key").alias("group"), "digest", "path")
        return self._paging.descend(
            self._pages, subroots, requests, self._facts["largest_group"]
        ).select(
            col("key.value").alias(self.layout.key),
            col("digest").alias("leaf"),
            col("top").alias("subroot"),
            root.alias("root"),
            reverse("path").alias("proof"),
            *passthrough_columns,
        )


@dataclass(frozen=True)
class _PagedTreeLayout:
    """Merkle trees stored as tiers of pages, each spanning up to `levels` tree levels.

    Node rows have the columns `group`, `key_rows` (the number of leaves in the group's tree) and `rank`.
    """

    fanout: int
    levels: int

    def grow(
        self, nodes: DataFrame, max_group_size: int, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        """Build one tree per group over `nodes` and return the roots and all pages (digest, levels, records)."""
        tier_pages = []
        for tier in self._tiers(max_group_size):
            sorted_digests = sort_array(collect_list(struct("rank", "digest")))[
                "digest"
            ].alias("lowest")
            pages = nodes.groupBy(
                "group", "key_rows", self._rank_above(1).alias("page")
            ).agg(sorted_digests)
            pages = pages.withColumn("levels", self._levels_in(tier)).withColumn(
                "built", self._built()
            )
            nodes = scratch.keep(
                pages.selectExpr(
                    "group", "key_rows", "page AS rank", "levels", "built.*"
                )
            )
            tier_pages.append(
                nodes.where("levels > 0").select("digest", "levels", "records")
            )
        return nodes, reduce(DataFrame.union, tier_pages)

    def descend(
        self,
        pages: DataFrame,
        roots: DataFrame,
        requests: DataFrame,
        max_group_size: int,
    ) -> DataFrame:
        """Traverse from `roots` to each requested rank, adding its root (`top`), `digest` and extended proof `path`."""
        fanout = self.fanout

        @arrow_udf(from_arrow_type(_PROOF_PATHS_TYPE))
        def trace_paths_udf(
            records: pa.Array, page_root: pa.Array, levels: pa.Array, ranks: pa.Array
        ) -> pa.Array:
            rows = zip(
                *(column.to_pylist() for column in (records, page_root, levels, ranks))
            )
            return pa.array(
                [_trace_proof_paths(*row, fanout) for row in rows], _PROOF_PATHS_TYPE
            )

        frontier = roots.withColumns(
            {"rank": lit(0).cast("long"), "top": col("digest")}
        )
        for tier in reversed(self._tiers(max_group_size)):
            ancestors = requests.select(
                "group", "key_rows", self._rank_above(tier).alias("rank")
            ).distinct()
            targets = ancestors if tier else requests
            traced_pages = (
                targets.groupBy("group", "key_rows", self._rank_above(1).alias("page"))
                .agg(collect_list(struct(*targets.columns)).alias("wanted"))
                .join(
                    frontier.selectExpr(
                        "group", "rank AS page", "top", "digest", "path"
                    ),
                    ["group", "page"],
                )
                .withColumn("levels", self._levels_in(tier))
                .join(pages.hint("merge"), ["digest", "levels"], "left")
                .withColumn(
                    "found",
                    trace_paths_udf("records", "digest", "levels", "wanted.rank"),
                )
            )
            frontier = traced_pages.select(
                "top", "path", inline_outer(arrays_zip("wanted", "found"))
            ).select(
                "wanted.*",
                "top",
                "found.digest",
                concat("path", "found.segments").alias("path"),
            )
        return frontier

    def _tiers(self, max_group_size: int) -> range:
        return range(max(1, _tree_height(max_group_size, self.fanout**self.levels)))

    def _rank_above(self, num_tiers: int) -> Column:
        return expr(f"rank div {self.fanout ** (self.levels * num_tiers)}")

    def _levels_in(self, tier: int) -> Column:
        """Return the number of levels that a tree with `key_rows` leaves has in the given tier."""
        subtree_sizes = (
            self.fanout**level
            for level in range(tier * self.levels, (tier + 1) * self.levels)
        )
        return sum(
            (col("key_rows") > size).cast("int")
            for size in subtree_sizes
            if size < 2**63
        )

    def _built(self) -> Column:
        """Hash the `lowest` digests up through `levels` levels and return the page's root digest and node records."""

        def build_record(children: Column) -> Column:
            return struct(
                sha2(concat_ws("", children), 256).alias("digest"),
                children.alias("children"),
            )

        def build_parent_level(acc: Column, _: Column) -> Column:
            starts = sequence(lit(1), F.size(acc["nodes"]), lit(self.fanout))
            chunks = transform(
                starts, lambda start: F.slice(acc["nodes"], start, self.fanout)
            )
            return let(
                transform(chunks, build_record),
                lambda parents: build_state(
                    parents["digest"], concat(acc["records"], parents)
                ),
            )

        def build_state(nodes: Column, records: Column) -> Column:
            return struct(nodes.alias("nodes"), records.alias("records"))

        def finalize(acc: Column) -> Column:
            return struct(
                acc["nodes"][0].alias("digest"), acc["records"].alias("records")
            )

        initial_state = build_state(col("lowest"), array().cast(_RECORDS_TYPE))
        return aggregate(
            array_repeat(lit(0), "levels"), initial_state, build_parent_level, finalize
        )


def _trace_proof_paths(
    records: list[dict] | None,
    page_root: str,
    levels: int,
    ranks: list[int],
    fanout: int,
) -> list[tuple]:
    """Follow each rank's low-order digits from the page root and return the digest reached and the path's siblings."""
    children_by_digest = {
        record["digest"]: record["children"] for record in records or []
    }
    subtree_sizes = [fanout**level for level in reversed(range(levels))]
    paths = []
    for rank in ranks:
        digest, segments = page_root, []
        for size in subtree_sizes:
            children = children_by_digest[digest]
            child_index = rank // size % fanout
            segments.append(
                ("".join(children[:child_index]), "".join(children[child_index + 1 :]))
            )
            digest = children[child_index]
        paths.append((digest, segments))
    return paths


def _tree_height(num_leaves: int, fanout: int) -> int:
    return next(height for height in range(65) if fanout**height >= num_leaves)


def _wrap_in_struct(column: str, alias: str) -> Column:
    """Wrap a column in a struct so that grouping, joining and sorting on it are null-safe."""
    return struct(col(column).alias("value")).alias(alias)
