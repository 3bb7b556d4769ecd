"""Build word shingle sets for a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from shelfrank.kernels.arrays import ArrowColumn
from shelfrank.llm.kernels.buffers import (
    byte_view,
    distinct_pairs,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    span_hashes,
    find_true_runs,
    window_hashes,
)


class ShingleSets(NamedTuple):
    """Sorted distinct shingle hashes, and the (text index, index into `hashes`) pairs sorted by text."""

    hashes: np.ndarray
    texts: np.ndarray
    shingles: np.ndarray


def build_shingle_sets(texts: ArrowColumn, width: int) -> ShingleSets:
    """Return the distinct `width`-word shingles of each text.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words yields a single
    shingle, or none if it has no words.
    """
    data, offsets = byte_view(pc.ascii_lower(texts), b" ")
    starts, ends = find_true_runs(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )
    word_counts = np.diff(np.searchsorted(starts, offsets))

    # Zero-pad each text so that a short text's only shingle does not include words from the next text.
    padded_offsets = lengths_to_offsets(word_counts + width - 1)
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[ranges(padded_offsets[:-1], word_counts)] = span_hashes(
        data, starts, ends
    )
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    hashes, indices = np.unique(
        window_hashes(word_hashes, width)[ranges(padded_offsets[:-1], shingle_counts)],
        return_inverse=True,
    )
    return ShingleSets(
        hashes,
        *distinct_pairs(
            offsets_to_parent_indices(lengths_to_offsets(shingle_counts)), indices
        ),
    )
