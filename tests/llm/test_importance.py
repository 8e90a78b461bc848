"""Test importance weighting and resampling. All texts, clean or corrupted, are synthetic."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from labelmill.llm import queries
from labelmill.llm.importance import (
    ImportanceSettings,
    gumbel_top_k,
    resample_by_importance,
)
from labelmill.sources.tables import load_table
from tests.comparing import bag
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
)


def test_weight_equals_likelihood_ratio(spark):
    features = {1: ["a", "b", "!", "a b", "b !"], 2: ["a", "c", "a c"], 3: ["A"]}
    docs_df = documents(spark, [(1, "a b!"), (2, "a\nc"), (3, "A")])
    settings = ImportanceSettings(prior_count=1)
    rows_by_id = collect_by_doc_id(
        resample_by_importance(docs_df, docs_df.filter("doc_id = 1"), 1 / 3, settings)
    )

    raw_counts = Counter(sum(features.values(), []))
    target_counts = Counter(features[1])

    def compute_log_ratio(feature):
        raw_prob = (raw_counts[feature] + 1) / (raw_counts.total() + settings.buckets)
        smoothed_count = target_counts[feature] + settings.buckets * raw_prob
        return math.log(
            smoothed_count / (target_counts.total() + settings.buckets) / raw_prob
        )

    for doc_id, doc_features in features.items():
        assert rows_by_id[doc_id].n_features == len(doc_features)
        assert rows_by_id[doc_id].log_weight == pytest.approx(
            sum(map(compute_log_ratio, doc_features))
        )


def test_sampling_depends_on_weights_and_seed_but_not_partitioning(spark):
    weighted_df = spark.range(60_000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 2 * math.log(3)).alias("log_weight")
    )

    def sample_ids(df, seed):
        return {
            row.doc_id for row in gumbel_top_k(df, 0.05, seed).filter("kept").collect()
        }

    baseline_ids = sample_ids(weighted_df, 0)
    assert len(baseline_ids) == 3000
    assert sum(doc_id % 2 for doc_id in baseline_ids) / 3000 == pytest.approx(
        0.745, abs=0.025
    )
    assert (
        sample_ids(weighted_df.repartition(3), 0)
        == baseline_ids
        != sample_ids(weighted_df, 1)
    )


def test_drops_most_low_quality_documents_absent_from_target(spark, medium_tables):
    docs_df, labels_df = (
        load_table(spark, medium_tables, name) for name in ("documents", "labels")
    )
    target_df = docs_df.join(
        labels_df.filter("quality = 1 AND doc_id % 3 > 0"), "doc_id"
    )
    resampled_df = resample_by_importance(docs_df, target_df, 0.86).join(
        labels_df, "doc_id"
    )
    outcomes = bag(
        resampled_df.filter("quality = 0 OR doc_id % 3 = 0"), "quality", "kept"
    )
    assert outcomes[1, True] >= 9 * outcomes[1, False]
    assert outcomes[0, False] >= 2 * outcomes[0, True]


def test_edge_case_rows_with_empty_target(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    rows = resample_by_importance(docs_df, documents(spark, []), 1 / 3).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_TEXTS
    )
    assert sorted((row.rank, row.kept, row.log_weight) for row in rows) == [
        (rank, rank <= 3, 0) for rank in range(1, 10)
    ]


def test_empty_table(spark):
    target_df = documents(spark, EDGE_CASE_ROWS)
    assert resample_by_importance(documents(spark, []), target_df, 1).collect() == []


def test_sample_fraction_matches_high_quality_label_fraction(spark, small_tables):
    high_quality_fraction = (
        load_table(spark, small_tables, "labels").agg(F.avg("quality")).first()[0]
    )
    kept_counts = bag(queries.quality_sample(spark, small_tables), "kept")
    assert kept_counts[True,] == round(high_quality_fraction * kept_counts.total())
