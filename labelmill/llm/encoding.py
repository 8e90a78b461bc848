"""Encode texts with a ``tokenizers`` file, tokenizing each distinct pre-token only once.

A byte-level BPE tokenizer splits text into pre-tokens and never merges across their boundaries.
Splitting a text at guaranteed boundaries and encoding the pieces independently therefore produces
the same token ids. For other tokenizers, each text is encoded as a single piece.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from labelmill.llm.arrays import take_lists

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Maximum size of each Python worker's cache of encoded pieces.
_REMEMBERED_BYTES = 32 * 2**20
# Encoding one piece costs about as much as scanning this many cache entries.
_LOOKUPS_PER_ENCODING = 200
_ID_LIST_TYPE = pa.list_(pa.uint32())

# A Latin or Cyrillic word with an optional leading space is always a single pre-token.
_PLAIN_WORD = re.compile(r" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f\u0400-\u0481]+")
# Byte-level vocabularies map bytes with no visible character to code points starting at U+0100.
_BYTE_TO_UNICODE = dict(zip([*range(0x21), *range(0x7F, 0xA1), 0xAD], count(0x100)))


def resolve_tokenizer_path(path: str | None = None) -> str:
    """Return ``path``, falling back to the default tokenizer in ``TOKENIZER_DIR``.

    The file must be accessible from the executors.
    """
    return (
        str(path)
        if path
        else os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def _byte_mask(*ranges: tuple[int, int]) -> np.ndarray:
    return np.array(
        [any(low <= byte <= high for low, high in ranges) for byte in range(256)]
    )


_PRINTABLE = _byte_mask((0x21, 0x7E))
_ALPHANUMERIC = _byte_mask((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))
_PUNCTUATION = _PRINTABLE & ~_ALPHANUMERIC
# In UTF-8, all non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
_NON_SPACE_LEAD_BYTES = _PRINTABLE | _byte_mask((0xC3, 0xE0), (0xE4, 0xF4))
_MAY_START_PIECE = _PUNCTUATION | _byte_mask((0x0A, 0x0A), (0x20, 0x20))


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded pieces of a batch of texts.

    Text ``i`` consists of the pieces ``distinct[codes[offsets[i]:offsets[i + 1]]]``.
    ``ids`` and ``id_offsets`` hold the token ids of each distinct piece.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray


class Encoder:
    """Caching encoder with the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._added = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._adds_words = any(map(_PLAIN_WORD.fullmatch, self._added))
        self._can_cut = self._splits_like_byte_level()
        self._known = self._encode_each(pa.array([], pa.large_string()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. ``texts`` must not contain nulls."""
        pieces = self.pieces(texts)
        ids, offsets = take_lists(pieces.ids, pieces.id_offsets, pieces.codes)
        return ids, offsets[pieces.offsets].astype(np.int64)

    def pieces(self, texts: pa.Array) -> Pieces:
        """Split texts into pieces of one or a few pre-tokens and encode each distinct piece.

        A split point depends only on the preceding character and the following two.
        """
        texts = texts.cast(pa.large_string())
        _, offset_buffer, data = texts.buffers()
        byte_offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = (data or pa.py_buffer(b"")).slice(
            byte_offsets[0], byte_offsets[-1] - byte_offsets[0]
        )
        byte_offsets = byte_offsets - byte_offsets[0]

        is_split = (
            self._certain_cuts(data) if self._can_cut else np.zeros(len(data) + 1, bool)
        )
        # The split rules must not look ahead into the next text.
        is_split[np.maximum(byte_offsets - 1, 0)] = False
        is_split[byte_offsets] = True
        splits = np.flatnonzero(is_split)
        all_pieces = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), data
        )
        encoded = all_pieces.dictionary_encode()
        id_lists = self._encode_distinct(encoded.dictionary)
        ids = id_lists.values.to_numpy()
        id_offsets = id_lists.offsets.to_numpy()
        offsets = np.searchsorted(splits, byte_offsets)
        return Pieces(
            encoded.dictionary, encoded.indices.to_numpy(), offsets, ids, id_offsets
        )

    def _splits_like_byte_level(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )

    def _certain_cuts(self, data: pa.Buffer) -> np.ndarray:
        """Return a mask of the byte positions that are guaranteed pre-token boundaries.

        These fall before a word's leading space, a newline after text, or punctuation after a word.
        """
        # Added tokens are matched before pre-tokenization, so never split at their non-first bytes.
        may_start = _MAY_START_PIECE.copy()
        may_start[[byte for token in self._added for byte in token.encode()[1:]]] = (
            False
        )
        padded = np.pad(np.frombuffer(data, np.uint8), 1)
        positions = np.flatnonzero(may_start.take(padded[1:]))
        before = padded[positions]
        current = padded[positions + 1]
        after = padded[positions + 2]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[positions] = (
            (current == 0x20) & _NON_SPACE_LEAD_BYTES[after]
            | (current == 0x0A) & _PRINTABLE[before]
            | _PUNCTUATION[current] & _ALPHANUMERIC[before]
        )
        return is_split

    def _encode_distinct(self, pieces: pa.Array) -> pa.ListArray:
        if not self._can_cut or len(pieces) * _LOOKUPS_PER_ENCODING < len(self._known):
            return self._encode_each(pieces)["ids"]
        positions = pc.index_in(self._known["piece"], pieces)
        cache_hits = positions.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(pieces)), cache_hits)
        new_entries = self._encode_each(pieces.take(cache_misses))
        id_lists = pa.concat_arrays(
            [self._known["ids"].filter(positions.is_valid()), new_entries["ids"]]
        )

        self._known = pa.concat_batches([self._known, new_entries])
        while self._known.nbytes > _REMEMBERED_BYTES:
            # Frequent pieces tend to be cached early, so evict the newest entries first.
            self._known = self._known[: len(self._known) * 7 // 8]
        return id_lists.take(np.argsort(np.append(cache_hits, cache_misses)))

    def _encode_each(self, pieces: pa.Array) -> pa.RecordBatch:
        id_lists = list(map(self._encode_piece, pieces.to_numpy(zero_copy_only=False)))
        return pa.record_batch(
            {"piece": pieces, "ids": pa.array(id_lists, _ID_LIST_TYPE)}
        )

    def _encode_piece(self, piece: str) -> list[int]:
        if self._can_cut and _PLAIN_WORD.fullmatch(piece) and not self._adds_words:
            # Calling the model directly is several times faster than the full tokenizer pipeline.
            byte_level_text = (
                piece.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
            )
            return [token.id for token in self._model.tokenize(byte_level_text)]
        return self._tokenizer.encode(piece, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    """Return the process-wide encoder for ``path``, so that its cache is reused across tasks."""
    return Encoder(path)
