"""Tests for toxic passage detection and held-out accuracy. All insults and texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from labelmill.llm import queries
from labelmill.llm.labelled import sample_labelled_documents
from labelmill.llm.segments import maximal_segments
from labelmill.llm.toxicity import fit_toxicity, remove_toxic, score_toxicity
from labelmill.sources.tables import load_table
from tests.comparing import bag, physical_plan
from tests.inputs import make_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grumpkin", *(f"zorvax{suffix}" for suffix in "abcdefghijklmnopqrstuvw")]


def make_labelled_texts():
    rng, rows = random.Random(1), []
    for doc_id in range(100, 400):
        words = generate_words(doc_id, 120)
        toxic = int(doc_id % 6 == 0)
        for index in rng.sample(range(120), 4 * toxic):
            words[index] = rng.choice([INSULTS[0], rng.choice(INSULTS)])
        rows.append((doc_id, " ".join(words), toxic))
    return [row[:2] for row in rows], [row[::2] for row in rows]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labelled_texts()
    edge_case_labels = [(None, 1), (1, 0), (2, None), (3, 0), (3, 0), (999, 1)]
    docs_df = documents(spark, texts + EDGE_CASE_ROWS)
    return fit_toxicity(
        docs_df, make_df(spark, labels + edge_case_labels, LABELS_SCHEMA)
    )


def best_segments(scores, low, high):
    spans = [
        (start, stop)
        for start in range(low, high)
        for stop in range(start + 1, high + 1)
    ]
    best = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=None,
    )
    if best is None or (total := sum(scores[slice(*best)])) <= 0:
        return []
    left = best_segments(scores, low, best[0])
    right = best_segments(scores, best[1], high)
    return [*left, (*best, total), *right]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_matches_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == best_segments(
        scores, 0, len(scores)
    )


def test_detects_all_passages_in_long_text_with_unseen_word_forms(spark, model):
    passages = [
        "Grumpkin, bäla ZORVAXING grumpkin!",
        "zorvaxes,grumpkin kela\ngrumpkin",
    ]
    content = f"{LONG_TEXT[:9000]} {passages[0]} {LONG_TEXT} {passages[1]}"
    scored_df = score_toxicity(documents(spark, [(1, content)]), model)
    (row,) = scored_df.collect()
    assert [
        content[passage.start : passage.stop] for passage in row.passages
    ] == passages
    assert row.score > 0.9 and all(passage.p_value < 0.05 for passage in row.passages)
    assert "Exchange" not in physical_plan(scored_df)


def test_single_toxic_word_is_less_significant_in_longer_text(spark, model):
    rows = [(1, "you grumpkin"), (2, f"{LONG_TEXT} grumpkin")]
    results = collect_by_doc_id(score_toxicity(documents(spark, rows), model))
    assert results[1].score > queries.TOXICITY_THRESHOLD > results[2].score
    assert results[1].passages and not results[2].passages


def test_edge_case_rows_get_minimum_score(spark, model):
    results = score_toxicity(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_TEXTS
    )
    (score,) = {row.score for row in results}
    assert 0 < score < 0.05
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_removes_toxic_rows_in_single_scan_without_join(spark, model):
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, (6, "you grumpkin", "a"), (8, "grumpkin zorvaxa", None)],
    )
    filtered_df = remove_toxic(docs_df, model, queries.TOXICITY_THRESHOLD)
    assert re.findall("Exchange|Join|ArrowEvalPython", physical_plan(filtered_df)) == [
        "ArrowEvalPython"
    ]
    assert filtered_df.dtypes == docs_df.dtypes
    assert bag(filtered_df) == bag(
        documents(spark, EDGE_CASE_ROWS).filter("doc_id IS NOT NULL")
    )
    assert (
        remove_toxic(documents(spark, []), model, queries.TOXICITY_THRESHOLD).collect()
        == []
    )


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 0)]])
def test_predicts_non_toxic_without_usable_training_data(spark, labels):
    docs_df = documents(spark, [(1, None), (2, ""), (3, "words")])
    results = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    ).collect()
    assert [row.score < queries.TOXICITY_THRESHOLD for row in results] == [True] * 3


def test_training_sample_respects_size_limit(spark):
    texts, labels = make_labelled_texts()
    sample_df = sample_labelled_documents(
        documents(spark, texts), make_df(spark, labels, LABELS_SCHEMA), "toxic", 40
    )
    assert len(collect_by_doc_id(sample_df)) == 40


def test_predicts_held_out_labels_without_leakage(spark, medium_tables):
    docs_df, labels_df = (
        load_table(spark, medium_tables, name) for name in ("documents", "labels")
    )
    results = collect_by_doc_id(queries.toxicity_scores(spark, medium_tables))
    labels = labels_df.select("doc_id", "toxic").collect()
    confusion_matrix = Counter(
        (toxic, results[doc_id].predicted)
        for doc_id, toxic in labels
        if results[doc_id].held_out
    )
    assert confusion_matrix[1, 1] >= 0.7 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.05 * confusion_matrix[0, 0]

    flipped_df = make_df(
        spark,
        [(doc_id, toxic ^ results[doc_id].held_out) for doc_id, toxic in labels],
        LABELS_SCHEMA,
    )
    assert collect_by_doc_id(queries.predict_toxicity(docs_df, flipped_df)) == results
