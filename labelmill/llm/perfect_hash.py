"""A minimal perfect hash function built on multi-level bit arrays (BBHash; Limasset et al., 2017).

At each level, the remaining keys are hashed into an array of two bits per key. A key with no
collision sets its bit; colliding keys move to the next level. A key's slot is the rank of its bit,
so ``n`` keys map to slots 0 to ``n - 1`` using about 3.3 bits per key. An unknown key maps to an
arbitrary slot or none, so callers must store the key in its slot to verify lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from labelmill.llm.arrays import random_bits
from labelmill.llm.bit_vector import BitVector, pack_bits

NO_SLOT = -1


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash whose keys are the rows of a uint64 array."""

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function from one or more distinct keys."""
        levels = []
        while len(keys):
            positions = _hash_positions(keys, len(levels), 2 * len(keys))
            levels.append(np.bincount(positions, minlength=2 * len(keys)) == 1)
            keys = keys[~levels[-1][positions]]
        return cls([len(level) for level in levels], pack_bits(np.concatenate(levels)))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys map to ``NO_SLOT`` or an arbitrary slot."""
        bits = BitVector(self.bits)
        slots = np.full(len(keys), NO_SLOT)
        pending, level_start = np.arange(len(keys)), 0
        for level, size in enumerate(self.level_sizes):
            positions = level_start + _hash_positions(keys[pending], level, size)
            is_set = bits.get(positions)
            slots[pending[is_set]] = bits.rank(positions[is_set])
            pending = pending[~is_set]
            level_start = level_start + size
        return slots


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.zeros(len(keys), np.uint64)
    for key_column in keys.T:
        hashes = random_bits(hashes ^ key_column, level + 1)
    return (hashes % size).astype(np.int64)
