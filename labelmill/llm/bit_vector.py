"""A succinct bit vector supporting rank and select queries with 12.5% space overhead."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from labelmill.llm.arrays import lengths_to_offsets

_BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, _BLOCK_BITS, 64)
_LOW_BIT_MASKS = np.array([(1 << num_bits) - 1 for num_bits in range(65)], np.uint64)


def pack_bits(bits: np.ndarray) -> bytes:
    """Pack bits into bytes in little-endian bit order."""
    return np.packbits(bits, bitorder="little").tobytes()


class BitVector:
    """Vectorized access, rank and select queries over the output of ``pack_bits``."""

    def __init__(self, packed: bytes):
        block_bytes = _BLOCK_BITS // 8
        padding = bytes(block_bytes - len(packed) % block_bytes)
        self._bytes = np.frombuffer(packed + padding, np.uint8)
        self._blocks = self._bytes.view("<u8").reshape(-1, len(_WORD_STARTS))

    @cached_property
    def _ones_before_block(self) -> np.ndarray:
        return lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )

    def bits(self, length: int) -> np.ndarray:
        """Return the first ``length`` bits as booleans."""
        return np.unpackbits(self._bytes, count=length, bitorder="little").view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (self._bytes[positions >> 3] >> (positions & 7) & 1).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[np.clip(bit_offset[:, None] - _WORD_STARTS, 0, 64)]
        rank_in_block = np.bitwise_count(self._blocks[block] & masks).sum(
            axis=1, dtype=np.int64
        )
        return self._ones_before_block[block] + rank_in_block

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th (0-based) occurrence of ``bit`` for each rank k."""
        block_ranks = self._ones_before_block
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * _BLOCK_BITS - block_ranks
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self._blocks[block] if bit else ~self._blocks[block]
        unpacked = np.unpackbits(words.view(np.uint8), axis=1, bitorder="little")
        before_target = (
            unpacked.cumsum(axis=1, dtype=np.int16)
            <= (ranks - block_ranks[block])[:, None]
        )
        return block * _BLOCK_BITS + before_target.sum(axis=1)
