"""Test decontamination against a brute-force sliding-window search. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from labelmill.llm.decontamination import (
    DecontaminationSettings,
    flag_contaminated,
    join_within_hamming_radius,
)
from tests.comparing import bag, physical_plan
from tests.inputs import make_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    generate_words,
    text,
    with_clashing_columns,
)
from tests.llm.test_near_dedup import shingle_counts, weighted_jaccard


def make_benchmark_df(spark, items):
    return with_clashing_columns(
        make_df(spark, list(items), "item_id bigint, text string")
    )


def brute_force_leaks(content, items):
    words = re.findall(r"\w+", content.lower())
    leaks = []
    for item_id, item in items.items():
        item_shingles, length = shingle_counts(item.split()), len(item.split())
        windows = [
            words[start : start + length]
            for start in range(max(len(words) - length, 0) + 1)
        ]
        scores = [
            weighted_jaccard(shingle_counts(window), item_shingles)
            for window in windows
        ]
        if max(scores) >= 0.8:
            leaks.append(
                (item_id, scores.index(max(scores)), len(windows[0]), max(scores))
            )
    return leaks


@pytest.mark.parametrize("radius", [3, 19])
def test_hamming_join_finds_all_pairs_within_radius(spark, radius):
    rng = random.Random(radius)
    entries = [rng.getrandbits(64) for _ in range(10)]
    bit_flips = [rng.sample(range(64), radius + rng.randrange(2)) for _ in range(200)]
    bit_flips.append([16 * (i % 4) + i // 4 for i in range(radius)])
    probes = [rng.choice(entries) ^ sum(1 << bit for bit in bits) for bits in bit_flips]

    def make_fingerprint_df(values, id_column):
        rows = [(i, 7, value - 2**63) for i, value in enumerate(values)]
        return make_df(spark, rows, f"{id_column} int, size int, fingerprint bigint")

    matches_df = join_within_hamming_radius(
        make_fingerprint_df(probes, "probe_no"),
        make_fingerprint_df(entries, "entry_no"),
        radius,
    )
    assert bag(matches_df, "probe_no", "entry_no") == Counter(
        (probe_no, entry_no)
        for probe_no, probe in enumerate(probes)
        for entry_no, entry in enumerate(entries)
        if (probe ^ entry).bit_count() <= radius
    )


@pytest.mark.parametrize("broadcast_shingles", [0, 10_000])
def test_leaks_match_brute_force_search(spark, configure, broadcast_shingles):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng, texts = random.Random(3), {}
    items = {item_id: text(item_id, 12 + 9 * item_id) for item_id in range(9)}
    items[9] = f"{text(9, 6)} " * 7
    for doc_id in range(80):
        leak = rng.choice(list(items.values())).split()
        for _ in range(rng.randrange(3)):
            leak[(pos := rng.randrange(len(leak))) : pos + 1] = rng.choice(
                [[], ["x"], ["x", "y"]]
            )
        padding = [
            generate_words(100 + doc_id + seed_offset, rng.choice([0, 1, 30]))
            for seed_offset in (0, 500)
        ]
        texts[doc_id] = (
            rng.choice([" ", ",\n"]).join([*padding[0], *leak, *padding[1]]).title()
        )
    texts[80] = f"{items[1]} and {items[2]} and {items[1]}"

    settings = DecontaminationSettings(broadcast_shingles=broadcast_shingles)
    docs_df = documents(spark, texts.items())
    result_df = flag_contaminated(
        docs_df, make_benchmark_df(spark, items.items()), settings
    )
    actual = {
        doc_id: list(map(tuple, row.leaks))
        for doc_id, row in collect_by_doc_id(result_df).items()
    }
    assert actual == {
        doc_id: brute_force_leaks(content, items) for doc_id, content in texts.items()
    }
    assert 20 < sum(map(bool, actual.values())) < 70
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", physical_plan(result_df))


def test_edge_case_rows_and_benchmark_items(spark):
    suffix = " ".join(LONG_TEXT.split()[-30:])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, suffix),
        (None, suffix),
        (5, "The same words."),
    ]
    items.append((6, "two"))
    rows_by_id = collect_by_doc_id(
        flag_contaminated(
            documents(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, items)
        )
    )
    leaked_item_ids = {
        doc_id: [leak.item_id for leak in row.leaks]
        for doc_id, row in rows_by_id.items()
    }
    assert leaked_item_ids == dict.fromkeys(EDGE_CASE_DOCUMENTS, []) | {
        4: [None],
        5: [5],
        6: [5],
    }
    assert {(row.contaminated, row.similarity) for row in rows_by_id.values()} == {
        (True, 1),
        (False, 0),
    }


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    result_df = flag_contaminated(
        documents(spark, [(1, "a")]), make_benchmark_df(spark, [])
    )
    assert result_df.collect() == [(1, False, 0.0, [])]
