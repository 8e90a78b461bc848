"""Store a tokenized corpus in shards that can be scanned or searched without a separate index.

Documents are concatenated into one token stream in ascending ``doc_id`` order and sharded at
document boundaries. Each shard is one file containing the magic bytes, the section count and
section sizes (32-bit little-endian), and the sections as checksummed Zstandard frames. The sections
hold the document ids, their token counts (both 64-bit little-endian), and then the bit planes of
the shard's wavelet matrix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.llm.arrays import lengths_to_offsets, run_offsets
from labelmill.llm.documents import select_id_and_text
from labelmill.llm.encoding import load_encoder, resolve_tokenizer_path
from labelmill.llm.shard_files import (
    SharedFolder,
    read_manifest,
    read_shards,
    sort_into_ranges,
    write_shards,
)
from labelmill.llm.tasks import Batches, Columns
from labelmill.llm.wavelet_matrix import WaveletMatrix, bit_planes
from labelmill.operators.ordering import with_exclusive_prefix_sum
from labelmill.sources.scratch import materialize

_MAGIC = b"LMWAVE01"
_MANIFEST_SCHEMA = (
    "file string, range_no int, file_no int, first_doc_id bigint, last_doc_id bigint, "
    "n_documents bigint, n_tokens bigint, n_bytes bigint"
)
_TOKENS_PER_BATCH = 2**18


def write_token_shards(
    docs: DataFrame,
    path: str,
    *,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = 2**23,
    ranges: int | None = None,
) -> TokenShards:
    """Tokenize each text, append ``end_id``, and write the token ids to a new path.

    Documents are range-partitioned by id across ``ranges`` tasks; the default is based on input
    size. Each task rolls over to a new file after about ``shard_tokens`` tokens to bound memory.

    Null or empty text is stored as just ``end_id``. Long texts are never truncated or split across
    shards. Duplicate rows are preserved, as source mixing requires; ties on ``doc_id`` are sorted
    by text in ascending order. Rows with a null ``doc_id`` are dropped, other columns are ignored,
    and empty input produces an empty manifest.
    """
    texts = select_id_and_text(docs)
    sizes = texts.withColumn("size", F.octet_length("text") + 1)
    write = partial(
        _write_range, resolve_tokenizer_path(tokenizer_path), end_id, shard_tokens
    )

    def with_start_offsets(manifest: DataFrame) -> DataFrame:
        return with_exclusive_prefix_sum(
            materialize(manifest), ["range_no", "file_no"], "n_tokens", "start"
        )

    sorted_texts = sort_into_ranges(texts, sizes, "doc_id", ranges)
    write_shards(sorted_texts, path, write, _MANIFEST_SCHEMA, with_start_offsets)
    return TokenShards(docs.sparkSession, path)


class TokenShards:
    """Reader for the output of ``write_token_shards``. Positions are global and zero-based."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self.manifest = read_manifest(spark, self.path)

    def documents(self) -> DataFrame:
        """Return each document's ``start``, ``n_tokens`` and ``ids`` (32-bit little-endian)."""
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return read_shards(self.manifest, self.path, _read_documents, schema)

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the tokens at positions ``[start, stop)``, reading only overlapping shards."""

        def read_tokens(entry: dict, stream: pa.NativeFile) -> Iterator[Columns]:
            shard = _Shard.load(stream)
            local_stop = min(stop - entry["start"], entry["n_tokens"])
            for batch_start in range(
                max(start - entry["start"], 0), local_stop, _TOKENS_PER_BATCH
            ):
                positions = np.arange(
                    batch_start, min(batch_start + _TOKENS_PER_BATCH, local_stop)
                )
                yield {
                    "position": entry["start"] + positions,
                    "token_id": shard.matrix.access(positions),
                }

        overlaps = (F.col("start") < stop) & (
            F.col("start") + F.col("n_tokens") > start
        )
        schema = "position bigint, token_id bigint"
        return read_shards(
            self.manifest.filter(overlaps), self.path, read_tokens, schema
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id`` without decoding any documents."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(_: dict, stream: pa.NativeFile) -> Iterator[Columns]:
            matrix = _Shard.load(stream).matrix
            yield {
                "token_id": unique_ids,
                "in_shard": [matrix.count(token_id) for token_id in unique_ids],
            }

        shard_counts = read_shards(
            self.manifest, self.path, count_tokens, "token_id bigint, in_shard bigint"
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("in_shard").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def find_occurrences(entry: dict, stream: pa.NativeFile) -> Iterator[Columns]:
            shard = _Shard.load(stream)
            for positions in shard.matrix.occurrences(token_id):
                doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
                yield {
                    "position": entry["start"] + positions,
                    "doc_id": shard.doc_ids[doc_indices],
                    "offset": positions - shard.offsets[doc_indices],
                }

        schema = "position bigint, doc_id bigint, offset bigint"
        return read_shards(self.manifest, self.path, find_occurrences, schema)


@dataclass(frozen=True)
class _Shard:
    doc_ids: np.ndarray
    offsets: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def load(cls, stream: pa.NativeFile) -> _Shard:
        if stream.read(len(_MAGIC)) != _MAGIC:
            raise ValueError("The file is no token shard")
        sizes = np.frombuffer(
            stream.read(4 * int.from_bytes(stream.read(4), "little")), "<u4"
        )
        doc_ids, lengths, *planes = (
            zstandard.decompress(stream.read(size)) for size in sizes
        )
        offsets = lengths_to_offsets(np.frombuffer(lengths, "<i8"))
        return cls(
            np.frombuffer(doc_ids, "<i8"),
            offsets,
            WaveletMatrix(planes, int(offsets[-1])),
        )


def _serialize_shard(
    doc_ids: np.ndarray, lengths: np.ndarray, token_ids: np.ndarray
) -> bytes:
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    sections = [
        doc_ids.astype("<i8").tobytes(),
        lengths.astype("<i8").tobytes(),
        *bit_planes(token_ids),
    ]
    frames = [compressor.compress(section) for section in sections]
    sizes = np.array([len(frames), *map(len, frames)], "<u4")
    return b"".join([_MAGIC, sizes.tobytes(), *frames])


def _write_range(
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int,
    folder: SharedFolder,
    batches: Batches,
) -> Iterator[Columns]:
    runs = _encoded_runs(tokenizer_path, end_id, shard_tokens, batches)
    for file_no, ((range_no, _), shard_runs) in enumerate(groupby(runs, itemgetter(0))):
        doc_ids, lengths, token_ids = map(
            np.concatenate, zip(*(run[1:] for run in shard_runs))
        )
        file_name = f"tokens-{range_no:06d}-{file_no:05d}.wavelet"
        with folder.create(file_name) as stream:
            bytes_written = stream.write(_serialize_shard(doc_ids, lengths, token_ids))
        yield {
            "file": [file_name],
            "range_no": [range_no],
            "file_no": [file_no],
            "first_doc_id": doc_ids[:1],
            "last_doc_id": doc_ids[-1:],
            "n_documents": [len(doc_ids)],
            "n_tokens": [len(token_ids)],
            "n_bytes": [bytes_written],
        }


def _encoded_runs(
    tokenizer_path: str, end_id: int, shard_tokens: int, batches: Batches
) -> Iterator[tuple]:
    """Yield (shard key, doc ids, lengths, token ids) per run of documents starting in one shard."""
    total_tokens = 0
    for batch in batches:
        token_ids, offsets = load_encoder(tokenizer_path).encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        token_ids = token_ids.astype(np.min_scalar_type(token_ids.max()))
        offsets += np.arange(len(offsets))
        shard_indices = (total_tokens + offsets[:-1]) // shard_tokens
        total_tokens += len(token_ids)
        range_no = batch["range_no"][0].as_py()
        doc_ids = batch["doc_id"].to_numpy().copy()
        for start, stop in pairwise(run_offsets(shard_indices)):
            bounds = offsets[start : stop + 1]
            shard_key = range_no, shard_indices[start]
            yield shard_key, doc_ids[start:stop], np.diff(bounds), token_ids[
                bounds[0] : bounds[-1]
            ]


def _read_documents(entry: dict, stream: pa.NativeFile) -> Iterator[Columns]:
    shard = _Shard.load(stream)
    token_ids = shard.matrix.values()
    for start, stop in pairwise(run_offsets(shard.offsets[:-1] // _TOKENS_PER_BATCH)):
        bounds = shard.offsets[start : stop + 1]
        yield {
            "doc_id": shard.doc_ids[start:stop],
            "start": entry["start"] + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids": [
                token_ids[low:high].astype("<u4").tobytes()
                for low, high in pairwise(bounds)
            ],
        }
