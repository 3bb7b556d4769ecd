"""Versions of the materialized stages. Bump a stage's version whenever its output would change.

A stage's cache key includes its own version and those of all upstream stages, so bumping a version
invalidates only that stage and the stages downstream of it.
"""

from __future__ import annotations

from fnmatch import fnmatchcase
from functools import cache

# Stage name pattern -> (version, upstream stage patterns). Order matters: the first matching pattern is used.
STAGE_VERSIONS = {
    "typed_*": (1, []),
    "delivered_*": (1, []),
    "rejected_*": (1, []),
    "merged": (1, ["typed_*"]),
    "processed_*": (1, ["typed_*"]),
    "processed": (1, ["processed_*"]),
    "text_keys": (1, ["processed"]),
    "lexical": (1, ["processed"]),
    "fuzzy": (1, ["processed"]),
    "catalogue_texts": (1, ["processed_*"]),
    "open_vocabulary": (1, ["processed"]),
    "*_documents": (3, ["processed", "catalogue_texts"]),
    "*_vocabulary": (3, ["*_documents"]),
    "*_weights": (2, ["*_vocabulary"]),
    "*_space": (4, ["*_weights"]),
    "postings": (1, ["*_vocabulary"]),
    "term_cosines": (1, ["*_weights", "text_keys"]),
    "lsa": (1, ["*_space", "text_keys"]),
    "attribute_lsa": (1, ["*_space", "lexical"]),
    "corpus": (1, ["processed"]),
    "word_counts": (2, ["corpus"]),
    "encoded_corpus": (2, ["word_counts"]),
    "cooccurrence*": (1, ["encoded_corpus"]),
    "*ppmi_*_model": (3, ["cooccurrence*"]),
    "ridge_model": (1, ["lexical"]),
    "concept_*": (1, ["*_space"]),
    "*_model": (5, ["encoded_corpus"]),
    "saved_vector_features": (1, ["processed"]),
    "pair_features": (2, ["lexical", "fuzzy", "term_cosines", "saved_vector_features"]),
    "*_features": (1, ["*_model", "text_keys"]),
    "*_fit": (3, ["lsa", "attribute_lsa", "pair_features", "*_features"]),
    "winner*": (1, ["*_fit"]),
    "scores": (1, ["ridge_model"]),
    "current_descriptions": (1, ["typed_*"]),
    "current_lexical": (1, ["lexical"]),
}


def get_stage_lineage(name: str) -> list[tuple[str, int]]:
    """Return the (pattern, version) pairs a stage depends on. A custom stage matching no pattern depends on all of them."""
    stage_patterns = [
        pattern for pattern in STAGE_VERSIONS if fnmatchcase(name, pattern)
    ][:1] or STAGE_VERSIONS
    return sorted(
        (pattern, STAGE_VERSIONS[pattern][0])
        for pattern in frozenset().union(*map(_get_upstream_stages, stage_patterns))
    )


@cache
def _get_upstream_stages(pattern: str) -> frozenset[str]:
    return frozenset([pattern]).union(
        *map(_get_upstream_stages, STAGE_VERSIONS[pattern][1])
    )
