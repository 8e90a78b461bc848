"""Test each strategy for joining documents by ID. All texts are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labelmill.llm.documents import _split_by_bloom_filter, join_by_id
from tests.comparing import bag, physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.mark.parametrize("how", ["inner", "semi", "anti"])
@pytest.mark.parametrize(
    ("most", "broadcasts", "shuffles"),
    [(100, True, False), (10, True, True), (1, False, True)],
)
def test_broadcast_threshold_changes_join_strategy_but_not_result(
    spark, monkeypatch, how, most, broadcasts, shuffles
):
    monkeypatch.setattr("labelmill.llm.documents.MAX_BROADCAST_DOCUMENTS", most)
    docs_df = documents(spark, [*EDGE_CASE_ROWS, *enumerate("ab" * 200, 10)])
    docs_df = docs_df.withColumns(
        {"doc_id": F.col("doc_id").cast("int"), "word": F.lit("extra")}
    )
    lookup_df = spark.range(-7, 293, 3).selectExpr("id AS doc_id", "2 * id AS fact")

    joined_df = join_by_id(docs_df, lookup_df, how)
    plan = physical_plan(joined_df)
    assert ("BroadcastHashJoin" in plan, "SortMergeJoin" in plan) == (
        broadcasts,
        shuffles,
    )
    assert bag(joined_df) == bag(docs_df.join(lookup_df, "doc_id", how))


@pytest.mark.parametrize(("ids_per_word", "share"), [(4, 0.03), (32, 0.45)])
def test_bloom_filter_false_positive_rate_is_bounded(spark, ids_per_word, share):
    members_df, non_members_df = (
        spark.range(*bounds).toDF("doc_id") for bounds in ((0, 6400), (6400, 26_400))
    )
    false_positives_df, _ = _split_by_bloom_filter(
        non_members_df, members_df, "doc_id", 6400 // ids_per_word
    )
    assert false_positives_df.count() < share * 20_000
