"""Test line-window deduplication against the SQL specification. All texts are synthetic."""

from __future__ import annotations

import random

from labelmill.llm import queries
from labelmill.llm.line_dedup import remove_repeated_lines
from tests.comparing import assert_meets_specification
from tests.inputs import write_tables
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
)


def test_removes_later_duplicate_windows_and_merges_spans(spark):
    texts = [
        "a b c d e",
        "x a b c d y c d e",
        "a b z",
        "r r r r r r",
        "a b c",
        "p    q",
        "s    t",
    ]
    rows = [
        (doc_id, content.replace(" ", "\n")) for doc_id, content in enumerate(texts)
    ]
    rows_by_id = collect_by_doc_id(remove_repeated_lines(documents(spark, rows[::-1])))
    assert [
        (rows_by_id[doc_id].text.replace("\n", " "), rows_by_id[doc_id].removed_spans)
        for doc_id in range(7)
    ] == [
        ("a b c d e", []),
        ("x y", [(1, 5), (6, 9)]),
        ("a b z", []),
        ("r r r", [(3, 6)]),
        ("", [(0, 3)]),
        ("p    q", []),
        ("s    t", []),
    ]


def test_edge_case_rows(spark):
    rows_by_id = collect_by_doc_id(
        remove_repeated_lines(
            documents(spark, [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT}\nnew")])
        )
    )
    assert {
        doc_id: row.text for doc_id, row in rows_by_id.items()
    } == EDGE_CASE_DOCUMENTS | {9: "new"}
    assert (rows_by_id[9].n_lines, rows_by_id[9].removed_lines) == (12_001, 12_000)


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_low_cardinality_lines_with_shuffle_joins(spark, tmp_path, as_if_large):
    rng = random.Random(1)
    lines = ["a", "a", " a\r", "b", "ab", "c", "d", "é", "", "\t"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(14))))
        for doc_id in range(-40, 40)
    ]
    data_dir = write_tables(tmp_path, documents=[*rows, (99, None)])
    assert_meets_specification(spark, queries.deduplicated_lines, data_dir)


def test_sample_documents_meet_specification(spark, small_tables):
    assert_meets_specification(spark, queries.deduplicated_lines, small_tables)
