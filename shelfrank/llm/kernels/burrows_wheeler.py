"""Build per-shard Burrows-Wheeler transforms (BWTs) of strings and merge them by interleave refinement.

The merge follows Holt and McMillan (2014). As in Egidi and Manzini (2017), it skips blocks that can no longer
change, and the pass that separates two adjacent rows gives their longest common prefix (LCP) length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfrank.llm.kernels.buffers import run_start_mask, ranges, run_offsets

MAX_SHARDS = 128
END_SYMBOL = 0
_ALPHABET_SIZE = 257
_INITIAL_PREFIX_LENGTH = 4


class ShardTransforms(NamedTuple):
    """Concatenated per-shard suffix arrays, with each row's shard, position and preceding (BWT) symbol."""

    shards: np.ndarray
    positions: np.ndarray
    preceding: np.ndarray


class MergedTransform(NamedTuple):
    """The rows of all shards in merged sort order, and each row's LCP length with the previous row."""

    rows: np.ndarray
    common_prefixes: np.ndarray


def transform_shards(symbols: np.ndarray, shards: np.ndarray) -> ShardTransforms:
    """Sort the suffixes of each shard independently, using prefix doubling.

    `symbols` holds strings encoded as byte value + 1, each terminated by `END_SYMBOL`. `shards` holds the shard
    of each symbol. Every terminator is treated as a distinct symbol, so matches never cross string boundaries.
    """
    size = len(symbols)
    keys = shards.astype(np.int64)
    in_string = np.ones(size, bool)
    for offset in range(_INITIAL_PREFIX_LENGTH):
        shifted = np.roll(symbols, -offset)
        in_string &= shifted != END_SYMBOL
        keys = keys * _ALPHABET_SIZE + shifted * in_string
    order = _stable_argsort(keys)
    is_group_start = run_start_mask(keys[order]) | ~in_string[order]

    ranks = np.empty(size, np.int64)
    unresolved = np.arange(size)
    depth = _INITIAL_PREFIX_LENGTH
    while True:
        ranks[order[unresolved]] = np.maximum.accumulate(unresolved * is_group_start)
        unresolved = unresolved[~(is_group_start & np.append(is_group_start[1:], True))]
        if not len(unresolved):
            return ShardTransforms(shards[order], order, symbols[order - 1])
        tied = order[unresolved]
        keys = ranks[tied] * size + ranks[tied + depth]
        key_order = _stable_argsort(keys)
        order[unresolved], is_group_start, depth = (
            tied[key_order],
            run_start_mask(keys[key_order]),
            2 * depth,
        )


def merge(transforms: ShardTransforms, depth: int) -> MergedTransform:
    """Merge the shards' rows by their first `depth` symbols, using only the transforms.

    A block is a run of rows that share the prefix compared so far. Each pass takes the rows of the blocks that
    just split and stably sorts them by preceding symbol. The LF mapping then sends them, already sorted, to the
    blocks of the suffixes that are one symbol longer. LCP lengths are capped at `depth`.
    """
    size = len(transforms.preceding)
    preceding = transforms.preceding
    successors = np.argsort(
        (transforms.shards * _ALPHABET_SIZE + preceding).astype(np.uint16),
        kind="stable",
    )
    predecessors = np.empty(size, np.int64)
    predecessors[successors] = row_indices = np.arange(size)
    has_predecessor = preceding != END_SYMBOL
    preceding_bytes = (preceding - 1).astype(np.uint8)

    first_symbols = preceding[successors]
    interleave = np.argsort(first_symbols, kind="stable")
    is_block_start = run_start_mask(first_symbols[interleave]) | (
        first_symbols[interleave] == END_SYMBOL
    )
    common_prefixes = np.where(is_block_start, 0, depth)
    blocks = np.empty(size, np.int32)
    blocks[interleave] = np.maximum.accumulate(row_indices * is_block_start)

    active = interleave
    for prefix_length in range(1, depth):
        active = active.compress(has_predecessor.take(active))
        if not len(active):
            break
        active = active.take(preceding_bytes.take(active).argsort(kind="stable"))
        rows = predecessors.take(active)
        target_blocks = blocks.take(rows)

        # A target block splits wherever its rows come from different source blocks.
        offsets = run_offsets(target_blocks, blocks.take(active))
        run_starts = offsets[:-1]
        run_lengths = np.diff(offsets)
        is_new_block = ~run_start_mask(old_starts := target_blocks.take(run_starts))
        block_starts = (
            old_starts + run_starts - np.maximum.accumulate(run_starts * ~is_new_block)
        )
        common_prefixes[block_starts[is_new_block]] = prefix_length
        split_runs = np.flatnonzero(is_new_block | np.append(is_new_block[1:], False))
        run_starts = run_starts[split_runs]
        block_starts = block_starts[split_runs]
        run_lengths = run_lengths[split_runs]
        split_indices = ranges(run_starts, run_lengths)
        active = rows.take(split_indices)
        interleave[
            split_indices + np.repeat(block_starts - run_starts, run_lengths)
        ] = active
        blocks[active] = np.repeat(block_starts.astype(np.int32), run_lengths)
    return MergedTransform(interleave, common_prefixes)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stable argsort that packs indices into the keys' low bits when they fit, as sort is much faster than argsort."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)
