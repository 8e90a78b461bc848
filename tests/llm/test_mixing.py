"""Test min-cost flow against brute force and source mixes against targets, on synthetic texts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest

from labelmill.llm import queries
from labelmill.llm.mixing import MixSettings, mix_sources, repeat_documents
from labelmill.llm.quota_flow import (
    COST_STEPS_PER_EPOCH,
    capped_targets,
    solve_min_cost_flow,
)
from tests.comparing import bag
from tests.inputs import make_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
)


def test_excess_over_cap_is_redistributed():
    targets = capped_targets(
        {"a": 5, "b": 2, None: 1}, {"a": 30, "b": 40, None: 900, "c": 9}, 100
    )
    assert targets == {"a": 30, "b": 40, None: 30, "c": 0}


@pytest.mark.parametrize("seed", range(25))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    sizes = {pattern: rng.randrange(4) for pattern in [("a", "b"), ("a",), ("b", "c")]}
    quotas = {source: rng.randrange(5) for source in rng.sample("abc", 3)}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(arc_flows):
        used = Counter()
        for arc, amount in zip(arcs, arc_flows):
            used.update(dict.fromkeys(arc, amount))
        if any(used[p] > 2 * sizes[p] for p in sizes) or any(
            used[s] > quotas[s] for s in quotas
        ):
            return -1, 0
        negated_costs = (
            -COST_STEPS_PER_EPOCH * (n + 1) // sizes[p]
            for p in sizes
            for n in range(used[p])
        )
        return sum(arc_flows), sum(negated_costs)

    flow = solve_min_cost_flow(sizes, quotas, max_epochs=2)
    best_score = max(map(score_flow, product(range(5), repeat=len(arcs))))
    assert score_flow([flow[pattern][source] for pattern, source in arcs]) == best_score


def test_multi_source_documents_are_assigned_to_meet_quotas(spark):
    patterns = [["web"], ["web"], ["web", "books"], ["books", "web", "web"]]
    rows = [(doc_id, "w " * 10, patterns[doc_id % 4]) for doc_id in range(200)]
    docs_df = make_df(spark, rows, "doc_id bigint, text string, tags array<string>")
    mix_df = mix_sources(
        docs_df, {"web": 1, "books": 1}, MixSettings(source_column="tags")
    )
    assert bag(mix_df.filter("copies > 0"), "doc_id", "source", "copies") == {
        (doc_id, "web" if doc_id % 4 < 2 else "books", 1): 1 for doc_id in range(200)
    }


def test_sample_mix_meets_targets_and_is_deterministic(spark, configure, small_tables):
    rows_by_id = collect_by_doc_id(queries.source_mix(spark, small_tables))
    targets = {row.source: row.target for row in rows_by_id.values()}
    assert sum(targets.values()) == pytest.approx(
        sum(row.size for row in rows_by_id.values())
    )
    for source, target in targets.items():
        rows = [row for row in rows_by_id.values() if row.source == source]
        assert target <= 3 * rows[0].source_size == 3 * sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1
        )
        copy_counts = {row.copies for row in rows if row.size}
        assert max(copy_counts) <= min(3, min(copy_counts) + 1)

    configure({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 5})
    assert collect_by_doc_id(queries.source_mix(spark, small_tables)) == rows_by_id


def test_edge_case_rows(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    mix_df = mix_sources(docs_df, queries.cycled_weights)
    rows_by_id = collect_by_doc_id(mix_df)
    expected_sizes = {
        doc_id: len(content.split()) for doc_id, content in EDGE_CASE_DOCUMENTS.items()
    }
    assert {doc_id: row.size for doc_id, row in rows_by_id.items()} == expected_sizes
    assert [rows_by_id[doc_id].copies for doc_id in (-7, 1, 2, 3, 4, 6)] == [
        3,
        0,
        0,
        0,
        1,
        3,
    ]
    repeated_df = repeat_documents(docs_df, mix_df)
    assert repeated_df.columns == docs_df.columns
    assert bag(repeated_df, "doc_id") == {
        (doc_id,): row.copies for doc_id, row in rows_by_id.items() if row.copies
    }


@pytest.mark.parametrize("rows", [[], [(1, "", "a")]])
def test_empty_table_or_empty_text(spark, rows):
    mix_df = mix_sources(documents(spark, rows), {"a": 1})
    assert bag(mix_df, "taken") == Counter([(0,)] * len(rows))


def test_raises_when_max_patterns_exceeded(spark):
    with pytest.raises(ValueError, match="combinations"):
        mix_sources(documents(spark, EDGE_CASE_ROWS), {}, MixSettings(max_patterns=2))
