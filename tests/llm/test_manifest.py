"""Tests for the Merkle manifest against reference trees built level by level in pure Python."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import isnull

from shelfrank.llm import jobs
from shelfrank.llm.manifest import (
    MAX_PAGE_LEAVES,
    ManifestLayout,
    Manifest,
    write_manifest,
)
from tests.llm.corpus import read_rows, collect_row_counts, with_conflicting_columns

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha256_hex(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each node's proof: its left and right siblings at every level."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, (parent, offset) in zip(
            proofs, (divmod(pos, fanout) for pos in positions)
        ):
            proof.append(
                (
                    "".join(sibling_groups[parent][:offset]),
                    "".join(sibling_groups[parent][offset + 1 :]),
                )
            )
        nodes, positions = [sha256_hex("".join(group)) for group in sibling_groups], [
            pos // fanout for pos in positions
        ]
    return nodes[0], proofs


def reference_proofs(rows: list[tuple], fanout: int = 2) -> list[tuple]:
    """Return each row with its expected leaf hash, subroot, root and inclusion proof."""
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row)))
    groups = [[row for row in rows if row[2] == lang] for lang in langs]
    trees = [build_merkle_tree(list(map(leaf_of, group)), fanout) for group in groups]
    root, upper_proofs = build_merkle_tree(
        [subroot for subroot, _ in trees] or [""], fanout
    )
    return [
        (row, leaf_of(row), subroot, root, (*lower, *upper))
        for group, (subroot, lower_proofs), upper in zip(groups, trees, upper_proofs)
        for row, lower in zip(group, lower_proofs)
    ]


def assert_proofs_match(proofs_df, expected: list[tuple]) -> None:
    actual = Counter(
        (*row[:4], tuple(map(tuple, row.proof))) for row in proofs_df.collect()
    )
    assert actual == Counter((row[0], *rest) for row, *rest in expected)


def test_proofs_match_reference(spark, corpus):
    assert_proofs_match(
        jobs.manifest_proofs(spark, corpus),
        reference_proofs(read_rows(corpus, "documents", *ManifestLayout().fields)),
    )


@pytest.mark.parametrize(("fanout", "page_leaves"), [(2, 8), (3, 9)])
def test_handles_multiple_tiers_groups_and_identical_subtrees(
    spark, as_if_large, configure, tmp_path, fanout, page_leaves
):
    configure(MAX_PAGE_LEAVES.key, page_leaves)
    group_sizes = {
        None: 1,
        "": 2,
        "en": 82,
        "é": 9,
        "￿": 8,
        "😀": 27,
        **dict.fromkeys("abcdef", 3),
    }
    rows = [
        (7 * n % 101, None, lang, n, "")
        for lang, size in group_sizes.items()
        for n in range(size)
    ]
    rows += [(500, "site", "copies", 1, "x")] * 40
    documents_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    write_manifest(documents_df, f"{tmp_path}/manifest", ManifestLayout(fanout=fanout))

    manifest = Manifest(spark, f"{tmp_path}/manifest")
    expected = reference_proofs(rows, fanout)
    assert_proofs_match(manifest.prove(), expected)
    assert_proofs_match(
        manifest.prove(documents_df.where("doc_id = 49")),
        [entry for entry in expected if entry[0][0] == 49],
    )
    assert all(
        sha256_hex("".join(node.children)) == node.digest
        for node in manifest.nodes().collect()
    )


def test_changed_missing_and_added_rows_fail_verification(spark):
    rows = [(n, "site", "en", 1, "x") for n in range(5)] + [
        (None, None, None, None, None)
    ] * 2
    modified_rows = [
        (0, "site", "de", 1, "x"),
        (1, "sit", "een", 1, "x"),
        *rows[3:],
        (9, "site", "en", 1, "x"),
    ]
    audit_df = jobs.manifest_audit(
        *(
            with_conflicting_columns(spark.createDataFrame(data, SCHEMA))
            for data in (rows, modified_rows)
        )
    )
    assert collect_row_counts(
        audit_df.select("doc_id", "verified", isnull("leaf"), isnull("folded_root"))
    ) == Counter(
        [
            (0, False, False, False),
            (1, False, False, False),
            (2, False, False, True),
            (9, False, True, True),
        ]
        + [(doc_id, True, False, False) for doc_id in (3, 4, None, None)]
    )


def test_single_row_root_equals_leaf_hash(spark):
    documents_df = spark.createDataFrame([(1, None, None, None, "")], SCHEMA)
    (row,) = jobs.manifest_audit(documents_df, documents_df).collect()
    assert (row.root, row.subroot, row.proof_sha256, row.verified) == (
        sha256_hex("1:1---0:"),
        row.leaf,
        sha256_hex(""),
        True,
    )
