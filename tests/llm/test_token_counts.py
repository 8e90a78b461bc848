"""Test incremental token counts against retokenizing the edited text. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from labelmill.llm.token_counts import apply_edit_log, apply_edits, build_count_trees
from tests.comparing import bag, physical_plan
from tests.inputs import make_df
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, text
from tests.llm.test_token_shards import FRAGMENTS, reference_token_ids

EDIT_LOG_SCHEMA = (
    "doc_id bigint, edit_no int, start bigint, removed bigint, inserted string"
)


def test_counts_stay_exact_across_two_edit_batches(spark):
    rng = random.Random(2)

    def generate_fuzz_text(fragment_limit):
        return "".join(
            rng.choices([*FRAGMENTS, *[" word"] * 20], k=rng.randrange(fragment_limit))
        )

    texts = {doc_id: generate_fuzz_text(300) for doc_id in range(300)}
    trees_df = build_count_trees(documents(spark, texts.items()))
    for _ in range(2):
        edit_log = []
        for edit_no in range(3000):
            doc_id = rng.choice(list(texts))
            start = rng.randint(0, len(texts[doc_id]))
            removed = rng.choice([0, 0, 1, 2, 9, 200])
            inserted = generate_fuzz_text(rng.choice([1, 2, 3, 90]))
            texts[doc_id] = (
                texts[doc_id][:start] + inserted + texts[doc_id][start + removed :]
            )
            edit_log.append((doc_id, edit_no, start, removed, inserted))
        trees_df = apply_edit_log(
            trees_df,
            make_df(spark, rng.sample(edit_log, len(edit_log)), EDIT_LOG_SCHEMA),
        )

    expected = zip(texts, texts.values(), map(len, reference_token_ids(texts.values())))
    assert bag(trees_df, "doc_id", "text", "n_tokens") == Counter(expected)


def test_small_edit_to_long_text_reencodes_incrementally_without_shuffle(spark):
    edits = F.expr(
        "array(named_struct('start', 300000, 'removed', 3, 'inserted', ' a b c d e'))"
    )
    edited_df = apply_edits(
        build_count_trees(documents(spark, [(1, LONG_TEXT)])), edits
    )
    (row,) = edited_df.collect()
    count_before, count_after = map(len, reference_token_ids([LONG_TEXT, row.text]))
    assert (row.n_tokens, row.token_change) == (count_after, count_after - count_before)
    assert row.reencoded_chars < 300
    assert "Exchange" not in physical_plan(edited_df)


def test_edge_case_rows_are_counted_without_deduplication(spark):
    doc_ids, texts = zip(*EDGE_CASE_TEXTS)
    trees_df = build_count_trees(documents(spark, EDGE_CASE_ROWS))
    assert bag(trees_df, "doc_id", "n_tokens") == Counter(
        zip(doc_ids, map(len, reference_token_ids(texts)))
    )


def test_edge_case_edits(spark):
    docs_df = documents(
        spark, [(1, None), (2, "abc"), (3, text(3, 90)), (4, "kept"), (5, "tie")]
    )
    edit_log = [
        (1, 0, 9, 9, "new"),
        (2, 0, -5, None, ">"),
        (2, None, 99, -1, "<"),
        (2, 1, None, 1, "x"),
    ]
    edit_log += [
        (3, 0, 0, 10**12, None),
        (9, 0, 0, 0, "unknown"),
        (5, 0, 1, 0, "b"),
        (5, 0, 0, 0, "a"),
    ]
    edited_df = apply_edit_log(
        build_count_trees(docs_df), make_df(spark, edit_log, EDIT_LOG_SCHEMA)
    )
    expected_texts = ["new", ">abc<", "", "kept", "abtie"]
    assert bag(edited_df, "text", "n_tokens") == Counter(
        zip(expected_texts, map(len, reference_token_ids(expected_texts)))
    )


def test_empty_table(spark):
    trees_df = build_count_trees(documents(spark, []))
    assert apply_edit_log(trees_df, make_df(spark, [], EDIT_LOG_SCHEMA)).collect() == []
