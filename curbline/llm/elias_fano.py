"""Elias-Fano encoding: stores n sorted integers up to u in about 2 + log2(u / n) bits each, with random access."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

from curbline.llm.arrays import sizes_to_offsets

_BLOCK_BYTES = 32
_HEADER = struct.Struct("<III")


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. Each value is split into ``low_bits`` low bits, packed in ``lows``, and a high part.

    Value i sets bit (high part + i) in the bit vector ``highs``, which has one row per 256-bit block.
    ``ones_before`` is the rank directory: the number of set bits before each block, which
    :meth:`select` uses to locate a value's block.
    """

    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode unsigned 64-bit numbers that never decrease."""
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("Elias-Fano coding needs numbers that never decrease")
        count = len(values)
        max_value = int(values[-1]) if count else 0
        low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
        value_bits = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(count, 8),
            axis=1,
            bitorder="little",
        )

        high_bitmap = np.zeros(
            (
                ((max_value >> low_bits) + count) // (8 * _BLOCK_BYTES) + 1,
                8 * _BLOCK_BYTES,
            ),
            bool,
        )
        high_bitmap.flat[(values >> low_bits).astype(np.int64) + np.arange(count)] = (
            True
        )
        return cls(
            count,
            low_bits,
            np.packbits(value_bits[:, :low_bits], bitorder="little"),
            np.packbits(high_bitmap, axis=1, bitorder="little"),
            sizes_to_offsets(high_bitmap.sum(axis=1))[:-1].astype("<u4"),
        )

    def select(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at ``indexes``. Each lookup binary-searches the rank directory and scans one block."""
        indexes = np.asarray(indexes, np.int64)
        if np.any((indexes < 0) | (indexes >= self.count)):
            raise IndexError(f"there are {self.count} numbers")
        blocks = np.searchsorted(self.ones_before, indexes, "right") - 1
        ranks = np.unpackbits(self.highs[blocks], axis=1, bitorder="little").cumsum(
            axis=1, dtype=np.uint16
        )
        offsets_in_block = (ranks <= (indexes - self.ones_before[blocks])[:, None]).sum(
            axis=1
        )
        values = (blocks * 8 * _BLOCK_BYTES + offsets_in_block - indexes).astype(
            np.uint64
        ) << self.low_bits
        for bit in range(self.low_bits):
            bit_offsets = indexes * self.low_bits + bit
            values |= ((self.lows[bit_offsets >> 3] >> (bit_offsets & 7)) & 1).astype(
                np.uint64
            ) << bit
        return values

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, self.low_bits, len(self.highs))
        return (
            header
            + self.ones_before.tobytes()
            + self.highs.tobytes()
            + self.lows.tobytes()
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> EliasFano:
        count, low_bits, num_blocks = _HEADER.unpack_from(content)
        data = np.frombuffer(content, np.uint8, offset=_HEADER.size)
        rank_directory, highs, lows = np.split(
            data, [4 * num_blocks, (4 + _BLOCK_BYTES) * num_blocks]
        )
        return cls(
            count,
            low_bits,
            lows,
            highs.reshape(num_blocks, _BLOCK_BYTES),
            rank_directory.view("<u4"),
        )
