"""A minimal perfect hash that maps n distinct 128-bit keys to slots 0 to n - 1, using about five bits per key.

Keys are hashed into a bit array with two bits per key. Collision-free keys set their bit, and
colliding keys are rehashed at the next, smaller level. A key's slot is its rank: the number of set
bits before its own (Limasset, Rizk, Chikhi and Peterlongo, 2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from curbline.llm.arrays import sizes_to_offsets, splitmix64

_BITS_PER_KEY = 2
_MAX_LEVELS = 64


@dataclass(frozen=True)
class PerfectHash:
    """The bit arrays of all levels, concatenated as 64-bit ``words``, with per-level lengths in ``level_words``."""

    words: np.ndarray
    level_words: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash from distinct ``keys``, each a row of two unsigned 64-bit integers."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("a perfect hash needs distinct keys")
            n_bits = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _bit_positions(keys, len(levels), n_bits)
            collision_free = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(collision_free, bitorder="little").view("<u8"))
            keys = keys[~collision_free[positions]]
        return cls(
            np.concatenate([np.empty(0, "<u8"), *levels]),
            np.array([len(level) for level in levels], np.int64),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending_rows = np.arange(len(keys))
        for level, (offset, n_words) in enumerate(
            zip(sizes_to_offsets(self.level_words), self.level_words)
        ):
            positions = _bit_positions(keys[pending_rows], level, 64 * int(n_words))
            word_idx = offset + (positions >> 6)
            mask = np.uint64(1) << (positions & 63).astype(np.uint64)
            found = self.words[word_idx] & mask > 0
            slots[pending_rows[found]] = (
                self._ones_before[word_idx]
                + np.bitwise_count(self.words[word_idx] & (mask - 1))
            )[found]
            pending_rows = pending_rows[~found]
        return slots

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self.words)).astype(np.uint32)


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (splitmix64(keys[:, 0] ^ splitmix64(keys[:, 1] + level)) % n_bits).astype(
        np.int64
    )
