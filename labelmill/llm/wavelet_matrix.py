"""Wavelet matrix: a self-indexing representation of an integer sequence.

Plane 0 holds the most significant bit of every value. The values are then stably partitioned by
that bit, zeros first, and plane 1 holds their next bit, and so on. Tracing a position down the
planes reconstructs its value. Equal values end up in a contiguous range, which gives their count
and can be traced back up to their original positions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from labelmill.llm.bit_vector import BitVector, pack_bits

# Reorder values in chunks that fit in the CPU cache.
_CHUNK_SIZE = 2**16
_OCCURRENCES_PER_BATCH = 2**14


def bit_planes(values: np.ndarray) -> Iterator[bytes]:
    """Yield the packed bit planes of unsigned integers, one per bit of the maximum value."""
    max_value = int(values.max(initial=1))
    for shift in reversed(range(max_value.bit_length())):
        # Higher bits have already been processed, so it is safe to downcast to a narrower dtype.
        values = values.astype(np.min_scalar_type(1 << shift), copy=False)
        bits = (values & (1 << shift)) != 0
        yield pack_bits(bits)
        if shift:
            reordered = np.empty_like(values)
            for chunk, indices, target in _stable_partition_moves(bits):
                reordered[target] = values[chunk].take(indices)
            values = reordered


def _stable_partition_moves(
    bits: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield (source chunk, indices in chunk, target slice) for a stable partition, zeros first."""
    write_offsets = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        for bit, mask in enumerate((~bits[chunk], bits[chunk])):
            indices = np.flatnonzero(mask)
            yield chunk, indices, slice(
                write_offsets[bit], write_offsets[bit] + len(indices)
            )
            write_offsets[bit] += len(indices)


class WaveletMatrix:
    """Random access, count and search queries over the bit planes of ``length`` values."""

    def __init__(self, planes: Sequence[bytes], length: int):
        self._planes = [BitVector(plane) for plane in planes]
        self.length = length

    @cached_property
    def _zeros(self) -> list[int]:
        end = np.array([self.length])
        return [self.length - int(plane.rank(end)[0]) for plane in self._planes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane, n_zeros in zip(self._planes, self._zeros):
            bits = plane.get(positions)
            ranks = plane.rank(positions)
            values = values << 1 | bits
            positions = np.where(bits, n_zeros + ranks, positions - ranks)
        return values

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``value`` in ``[start, stop)``."""
        low, high = self._descend(value, start, self.length if stop is None else stop)
        return high - low

    def occurrences(self, value: int) -> Iterator[np.ndarray]:
        """Yield the positions of ``value`` in ascending order, in batches of bounded size."""
        low, high = self._descend(value, 0, self.length)
        for start in range(low, high, _OCCURRENCES_PER_BATCH):
            positions = np.arange(start, min(start + _OCCURRENCES_PER_BATCH, high))
            for plane, n_zeros, bit in reversed(list(self._path(value))):
                positions = plane.select(bit, positions - n_zeros * bit)
            yield positions

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting the stable partitions from the last plane up."""
        values = self._planes[-1].bits(self.length).astype(np.uint8)
        for shift, plane in enumerate(reversed(self._planes[:-1]), 1):
            bits = plane.bits(self.length)
            values = values.astype(np.min_scalar_type(1 << shift), copy=False)
            values[self.length - np.count_nonzero(bits) :] |= 1 << shift
            restored = np.empty_like(values)
            for chunk, indices, source in _stable_partition_moves(bits):
                restored[chunk][indices] = values[source]
            values = restored
        return values

    def _path(self, value: int) -> Iterator[tuple[BitVector, int, bool]]:
        bits = (
            bool(value >> shift & 1) for shift in reversed(range(len(self._planes)))
        )
        return zip(self._planes, self._zeros, bits)

    def _descend(self, value: int, start: int, stop: int) -> list[int]:
        if value >> len(self._planes):
            return [0, 0]
        bounds = np.array([start, stop])
        for plane, n_zeros, bit in self._path(value):
            bounds = (
                n_zeros + plane.rank(bounds) if bit else bounds - plane.rank(bounds)
            )
        return bounds.tolist()
