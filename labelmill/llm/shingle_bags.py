"""Represent texts as multisets of word shingles, and compute LSH band keys and exact overlap."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from labelmill.llm.arrays import (
    random_bits,
    mix64,
    lengths_to_offsets,
    parent_indices,
    local_indices,
    run_offsets,
)
from labelmill.llm.bag_minhash import compute_signatures
from labelmill.llm.words import Words

_COLUMNS_PER_CHUNK = 8192


@dataclass(frozen=True)
class ShingleBags:
    """Sorted shingle hashes for each text, with offsets marking runs of identical hashes."""

    shingles: np.ndarray
    offsets: np.ndarray
    runs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleBags:
        """Build shingle bags by lowercasing the texts and tokenizing on whitespace."""
        shingles, offsets = Words.of(texts).lower().shingles(shingle_words)
        for bag in np.split(shingles, offsets[1:-1]):
            bag.sort()
        is_run_start = np.zeros(len(shingles) + 1, bool)
        is_run_start[run_offsets(shingles)] = is_run_start[offsets] = True
        return cls(shingles, offsets, np.flatnonzero(is_run_start))

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each bag."""
        return [
            xxhash.xxh3_128_digest(bag)
            for bag in np.split(self.shingles, self.offsets[1:-1])
        ]

    def band_keys(self, num_bands: int, band_size: int) -> np.ndarray:
        """Return one hash per LSH band of each bag's BagMinHash signature."""
        elements = self.shingles[self.runs[:-1]]
        weights = np.diff(self.runs)
        offsets = np.searchsorted(self.runs, self.offsets)
        signatures = compute_signatures(
            elements, weights, offsets, num_bands * band_size
        )
        keys = np.arange(num_bands, dtype=np.uint64)
        for components in np.split(signatures, band_size, axis=1):
            keys = mix64(mix64(keys) + components)
        return keys

    def occurrences(self) -> np.ndarray:
        """Hash each shingle with its occurrence index, reducing multiset overlap to set overlap."""
        return random_bits(self.shingles, local_indices(self.runs))


def find_class_representatives(
    sets: Sequence[np.ndarray], threshold: float
) -> np.ndarray:
    """Return the minimum index in each set's connected component.

    Two sets share an edge if their exact Jaccard similarity is at or above the threshold. All pairs
    are compared, so this is intended for a few hundred sets.
    """
    sizes = np.array([len(elements) for elements in sets])
    overlap = _intersection_sizes(np.concatenate(sets), sizes)
    is_similar = overlap / (sizes[:, None] + sizes - overlap) >= threshold
    labels = np.arange(len(sets))
    while True:
        new_labels = np.where(is_similar, labels, labels[:, None]).min(axis=1)
        new_labels = np.minimum(labels, new_labels[new_labels])
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels


def _intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying binary incidence matrices.

    Only the off-diagonal entries are valid.
    """
    codes = pa.array(elements).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    entries = np.flatnonzero(is_shared[codes])
    row = parent_indices(lengths_to_offsets(sizes))[entries]
    column = lengths_to_offsets(is_shared)[codes[entries]]
    overlap = np.zeros((len(sizes), len(sizes)))
    num_columns = np.count_nonzero(is_shared)
    for start in range(0, num_columns, _COLUMNS_PER_CHUNK):
        incidence = np.zeros(
            (len(sizes), min(_COLUMNS_PER_CHUNK, num_columns - start)), np.float32
        )
        in_chunk = (column >= start) & (column < start + _COLUMNS_PER_CHUNK)
        incidence[row[in_chunk], column[in_chunk] - start] = 1
        overlap += incidence @ incidence.T
    return overlap
