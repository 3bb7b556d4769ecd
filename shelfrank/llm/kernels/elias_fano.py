"""Elias-Fano encoding of sorted integers with random access (Elias, 1974; Vigna, 2013).

Uses about 2 + log2(mean gap) bits per value.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_HEADER_FORMAT = "<IIB"
_BLOCK_BYTES = 64
# Positions of the set bits in each byte value, least significant first.
_SELECT_IN_BYTE = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
)


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. Low bits are packed into `lower`; value i sets bit (i + its high part) in `upper`.

    `ones_before` is a rank index that speeds up `select`: the number of set bits before each 512-bit block of `upper`.
    """

    count: int
    low_bits: int
    lower: np.ndarray
    upper: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of unsigned 64-bit integers."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the numbers must be in ascending order")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
        bits = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )
        is_set = np.zeros(
            (
                ((max_value >> low_bits) + count) // (8 * _BLOCK_BYTES) + 1,
                8 * _BLOCK_BYTES,
            ),
            bool,
        )
        is_set.flat[
            (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        ] = True
        popcounts = is_set.sum(axis=1)
        lower = np.packbits(bits[:, :low_bits], bitorder="little")
        upper = np.packbits(is_set, 1, bitorder="little")
        return cls(
            count,
            low_bits,
            lower,
            upper,
            (np.cumsum(popcounts) - popcounts).astype("<u4"),
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        count, num_blocks, low_bits = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )
        lower = np.frombuffer(stream.read((count * low_bits + 7) // 8), np.uint8)
        upper = np.frombuffer(stream.read(num_blocks * _BLOCK_BYTES), np.uint8).reshape(
            num_blocks, _BLOCK_BYTES
        )
        return cls(
            count,
            low_bits,
            lower,
            upper,
            np.frombuffer(stream.read(4 * num_blocks), "<u4", num_blocks),
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, self.count, len(self.upper), self.low_bits)
        return (
            header
            + self.lower.tobytes()
            + self.upper.tobytes()
            + self.ones_before.tobytes()
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.select(np.array([index]))[0])

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices`. Each lookup is a binary search of `ones_before` and a scan of one block."""
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"there are {self.count} numbers")
        block_indices = np.searchsorted(self.ones_before, indices, "right") - 1
        rank_in_block = indices - self.ones_before[block_indices]
        blocks = self.upper[block_indices]
        byte_ranks = np.cumulative_sum(
            np.bitwise_count(blocks), axis=1, dtype=np.int16, include_initial=True
        )
        rows = np.arange(len(indices))
        byte_indices = (byte_ranks <= rank_in_block[:, None]).sum(axis=1) - 1
        bit_indices = _SELECT_IN_BYTE[
            blocks[rows, byte_indices], rank_in_block - byte_ranks[rows, byte_indices]
        ]
        high = (
            8 * (block_indices * _BLOCK_BYTES + byte_indices) + bit_indices - indices
        ).astype(np.uint64)

        low_positions = indices[:, None] * self.low_bits + np.arange(self.low_bits)
        low = (self.lower[low_positions >> 3] >> (low_positions & 7) & 1).astype(
            np.uint64
        )
        return high << np.uint64(self.low_bits) | (
            low << np.arange(self.low_bits, dtype=np.uint64)
        ).sum(axis=1)
