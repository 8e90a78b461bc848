"""Test near-duplicate clustering against an all-pairs comparison. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from labelmill.llm import queries
from labelmill.llm.arrays import mix64
from labelmill.llm.bag_minhash import compute_signatures
from labelmill.llm.components import connected_components
from labelmill.llm.near_dedup import NearDedupSettings, near_duplicate_classes
from tests.comparing import bag
from tests.inputs import make_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    text,
)


def shingle_counts(words):
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def weighted_jaccard(left, right):
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap / (left.total() + right.total() - overlap)


def brute_force_clusters(texts):
    shingles_by_id = {
        doc_id: shingle_counts(content.lower().split())
        for doc_id, content in texts.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        if weighted_jaccard(shingles_by_id[left], shingles_by_id[right]) >= 0.8:
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    return Counter(
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    )


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1], [3]),
        ([1000, 7], [613, 90]),
        ([1] * 900 + [5] * 60, [2] * 300),
        ([4, 5], [4, 5]),
    ],
)
def test_minhash_signatures_estimate_weighted_jaccard_similarity(left, right):
    elements = mix64(np.array([*range(len(left)), *range(len(right))], np.uint64))
    offsets = np.array([0, len(left), len(elements)])
    left_signature, right_signature = compute_signatures(
        elements, np.array(left + right), offsets, 20_000
    )
    expected = weighted_jaccard(
        Counter(dict(enumerate(left))), Counter(dict(enumerate(right)))
    )
    assert np.mean(left_signature == right_signature) == pytest.approx(
        expected, abs=0.012
    )


def test_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(1).sample(range(100), 24)
    edges = [(max(pair), min(pair)) for pair in pairwise(nodes)] + [(201, 200)]
    components_df = connected_components(
        make_df(spark, edges, "node bigint, other bigint")
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        sorted(nodes)[1:], min(nodes)
    ) | {201: 200}


def test_splitting_large_groups_into_blocks_preserves_clusters(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng, texts = random.Random(5), []
    for _ in range(60):
        words = generate_words(1, 150)
        for pos in rng.sample(range(150), rng.randrange(1, 6)):
            words[pos] = f"edit{rng.random()}"
        texts.append(" ".join(words))
    texts += [f"{text(2, 90)} {text(100 + i // 2, 40)} end{i}" for i in range(30)]
    texts = dict(enumerate(rng.sample(texts, len(texts))))
    settings = NearDedupSettings(block_documents=3)
    clusters_df = near_duplicate_classes(documents(spark, texts.items()), settings)
    assert bag(clusters_df) == brute_force_clusters(texts)


def test_edge_case_rows_repeated_shingles_and_threshold_boundary(spark):
    texts = {
        10: LONG_TEXT.upper()[:-900],
        11: LONG_TEXT[:200_000],
        # Equal as sets of shingles, but not as multisets.
        12: "la " * 50,
        13: "la " * 100,
        # One pair exactly at the similarity threshold, and one just below it.
        14: text(3, 84),
        15: text(3, 104),
        16: text(4, 83),
        17: text(4, 104),
    }
    actual = bag(
        near_duplicate_classes(documents(spark, [*EDGE_CASE_ROWS, *texts.items()]))
    )
    assert actual == brute_force_clusters(EDGE_CASE_DOCUMENTS | texts)
    assert {row[0] for row in actual if not row[3]} == {2, 3, 6, 10, 15}


def test_empty_table(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []


def test_sample_documents_match_brute_force_clusters(spark, small_tables):
    table = pq.read_table(f"{small_tables}/documents.parquet").to_pydict()
    expected = brute_force_clusters(dict(zip(table["doc_id"], table["text"])))
    assert bag(queries.near_duplicates(spark, small_tables)) == expected
