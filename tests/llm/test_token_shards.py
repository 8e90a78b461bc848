"""Test token IDs and shards against the reference tokenizer. All texts are synthetic."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from labelmill.llm import encoding, queries
from labelmill.llm.token_shards import write_token_shards
from labelmill.llm.wavelet_matrix import WaveletMatrix, bit_planes
from tests.comparing import bag
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, text

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    " ",
    "　",
    "\x85",
    "\x1c",
    "\0",
]
FRAGMENTS += [
    "'",
    "'s",
    "'re",
    "a",
    "The",
    "7",
    ".",
    "!?",
    "é",
    "語",
    "\N{DODO}",
    "<|endoftext|>",
]
FRAGMENTS += ["í", "à", "×", "ő", "Да"]


def reference_token_ids(texts, path=None):
    tokenizer = Tokenizer.from_file(encoding.resolve_tokenizer_path(path))
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_tokenization(monkeypatch, name):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 20_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(6000)]
    encoder, actual = encoding.Encoder(path), []
    for start in range(0, len(texts), 2000):
        ids, offsets = encoder.encode(pa.array(texts).slice(start, 2000))
        actual += [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == reference_token_ids(texts, path)


@pytest.mark.parametrize(
    ("length", "largest"), [(1, 0), (512, 1), (700, 300), (70_000, 2**17)]
)
def test_wavelet_matrix_queries_match_plain_array(length, largest):
    values = (np.random.default_rng(length).random(length) ** 6 * (largest + 1)).astype(
        np.uint32
    )
    matrix = WaveletMatrix(list(bit_planes(values)), length)
    assert np.array_equal(matrix.values(), values)
    assert np.array_equal(matrix.access(np.arange(length)), values)
    for value in (0, 1, int(values[-1]), largest + 1, 2**40, -1):
        positions = np.flatnonzero(values.astype(np.int64) == value)
        assert [
            pos for batch in matrix.occurrences(value) for pos in batch
        ] == positions.tolist()
        assert matrix.count(value) == len(positions)
        assert matrix.count(value, length // 3) == np.count_nonzero(
            positions >= length // 3
        )


def test_shards_store_all_rows_and_support_token_queries(spark, out):
    rows = [(100 - i, text(i, 40)) for i in range(60)]
    docs_df = documents(spark, EDGE_CASE_ROWS + rows)
    shards = write_token_shards(
        docs_df, out, end_id=70_000, shard_tokens=1000, ranges=3
    )

    doc_ids, texts = zip(*sorted(EDGE_CASE_TEXTS + rows))
    expected = [[*ids, 70_000] for ids in reference_token_ids(texts)]
    start_offsets = list(accumulate(map(len, expected), initial=0))
    stream = np.concatenate(expected)
    stored_rows = sorted(shards.documents().collect(), key=lambda row: row.start)
    assert [(row.doc_id, row.start) for row in stored_rows] == list(
        zip(doc_ids, start_offsets)
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == expected
    assert shards.manifest.count() == len(list(Path(out).glob("*.wavelet"))) > 3

    range_start = len(stream) - 2500
    query_token = int(stream[-2])
    tokens_df = shards.tokens(range_start, range_start + 9999)
    assert dict(tokens_df.collect()) == dict(
        enumerate(stream[range_start:], range_start)
    )
    counts = {
        token: np.count_nonzero(stream == token)
        for token in (query_token, 70_000, 60_000)
    }
    assert dict(shards.counts(list(counts)).collect()) == counts
    assert bag(shards.occurrences(query_token)) == Counter(
        (start + offset, doc_id, offset)
        for doc_id, start, ids in zip(doc_ids, start_offsets, expected)
        for offset, token in enumerate(ids)
        if token == query_token
    )


def test_empty_table_writes_no_shards_and_existing_path_raises(spark, out):
    assert (
        write_token_shards(documents(spark, []), out, end_id=2).documents().collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, []), out, end_id=2)


def test_sample_documents_round_trip(spark, small_tables):
    table = pq.read_table(f"{small_tables}/documents.parquet").sort_by("doc_id")
    token_arrays = [
        np.array([*token_ids, 2], "<u4")
        for token_ids in reference_token_ids(table["text"].to_pylist())
    ]
    start_offsets = accumulate(map(len, token_arrays), initial=0)
    expected = zip(
        table["doc_id"].to_pylist(),
        start_offsets,
        map(len, token_arrays),
        map(zlib.crc32, token_arrays),
    )
    assert bag(queries.tokenized_documents(spark, small_tables)) == Counter(expected)
