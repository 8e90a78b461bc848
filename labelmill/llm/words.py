"""Dictionary-encoded tokens for a batch of texts, so each distinct token is processed once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from labelmill.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    local_indices,
    take_lists,
)

# Matches one or more characters other than letters, combining marks and digits.
NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class Words:
    """Tokenized texts, where text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize texts on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(token_lists.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, codes[is_word], offsets)

    def lower(self) -> Words:
        """Lowercase the tokens. The resulting vocabulary may contain duplicates."""
        return Words(pc.utf8_lower(self.vocabulary), self.codes, self.offsets)

    def split_punctuation(self, *, keep: bool) -> tuple[Words, np.ndarray]:
        """Split tokens on punctuation sequences, retaining those as tokens if ``keep`` is set.

        Also returns the offsets that map each original token to its subtokens.
        """
        spaced = pc.replace_substring_regex(
            self.vocabulary, NON_WORD_PATTERN, r" \0 " if keep else " "
        )
        subtokens = Words.of(spaced)
        codes, subtoken_offsets = take_lists(
            subtokens.codes, subtokens.offsets, self.codes
        )
        return (
            Words(subtokens.vocabulary, codes, subtoken_offsets[self.offsets]),
            subtoken_offsets,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each token."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-token shingles and each text's offsets into them.

        A text shorter than ``width``, even an empty one, yields one shingle with all its tokens.
        """
        padded = np.insert(self.hashes(), np.repeat(self.offsets[1:], width), 0)
        rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        counts = np.maximum(np.diff(self.offsets) - width + 1, 1)
        offsets = lengths_to_offsets(counts)
        starts = self.offsets[:-1] + width * np.arange(len(counts))
        return (
            mix64(rolling_hashes[np.repeat(starts, counts) + local_indices(offsets)]),
            offsets,
        )
