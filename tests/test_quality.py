"""Tests comparing approximations with exact results and model scores with held-out labels."""

from __future__ import annotations

import math
import shutil
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from labelmill.operators.deliveries import LEARNING_CUTOFF, received_before
from labelmill.operators.delivery_health import compute_delivery_metrics
from labelmill.plans import cleaning, quality
from labelmill.plans.specifications import with_definitions
from labelmill.sources.tables import load_table, table_path
from tests.comparing import bag, connect
from tests.inputs import march_datetime, key, write_tables


def run_reference_query(data_dir, query):
    return connect(data_dir).sql(with_definitions(query)).fetchall()


def area_under_curve(scores, labels):
    rejected = [score for n, score in scores.items() if labels[n] is True]
    accepted = sorted(score for n, score in scores.items() if labels[n] is False)
    rank_sum = sum(
        bisect_left(accepted, score) + bisect_right(accepted, score)
        for score in rejected
    )
    return rank_sum / (2 * len(rejected) * len(accepted))


def test_approx_distinct_counts_are_within_five_percent(spark, medium_tables):
    query = "SELECT feed, received_day, list(image_id) FROM delivered_rows WHERE NOT dropped_blank"
    estimates = {
        tuple(r[:2]): r
        for r in quality.approx_distinct_keys(spark, medium_tables).collect()
    }
    keys_by_feed = {}
    for feed, day, keys in run_reference_query(
        medium_tables, f"{query} GROUP BY ALL ORDER BY 1, 2"
    ):
        keys_by_feed.setdefault(feed, set()).update(keys)
        row = estimates.pop((feed, day))
        assert row.row_count == len(keys)
        assert math.isclose(row.day_images, len(set(keys)), rel_tol=0.04, abs_tol=3)
        assert math.isclose(
            row.total_images, len(keys_by_feed[feed]), rel_tol=0.04, abs_tol=3
        )
    assert not estimates


def test_quantile_rank_error_is_within_half_a_percent(spark, medium_tables):
    query = r"""
        SELECT feed, list_sort(list(confidence::DOUBLE)) FROM delivered_rows
        WHERE NOT dropped_blank AND regexp_full_match(confidence, '[0-9]+(\.[0-9]+)?') GROUP BY feed
    """
    values = dict(run_reference_query(medium_tables, query))
    quantiles = quality.approx_confidence_quantiles(spark, medium_tables).collect()
    assert len(quantiles) == 7 * len(values)
    for feed, percentile, count, estimate in quantiles:
        assert count == len(values[feed]) and estimate in values[feed]
        assert (
            bisect_left(values[feed], estimate)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            bisect_right(values[feed], estimate)
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_frequent_values_are_complete_and_counts_are_within_tolerance(
    spark, medium_tables
):
    query = """
        SELECT name, value, count(*) FROM (UNPIVOT label_rows ON image_id, label_name, confidence)
        GROUP BY ALL
    """
    counts = {
        (name, value): count
        for name, value, count in run_reference_query(medium_tables, query)
    }
    total = load_table(spark, medium_tables, "label_rows").count()
    rows = quality.approx_frequent_values(spark, medium_tables).collect()
    estimates = {(name, value): estimate for name, value, estimate in rows}

    assert {value for value, count in counts.items() if count >= 0.004 * total} <= set(
        estimates
    )
    for value, estimate in estimates.items():
        assert counts[value] >= 0.002 * total
        assert abs(estimate - counts[value]) <= 0.001 * total


def test_sampled_drop_rates_are_accurate_and_independent_of_file_layout(
    spark, medium_tables, out
):
    exact_stats = {
        row.policy: row
        for row in cleaning.filter_statistics(spark, medium_tables).collect()
    }
    sampled_stats = bag(cleaning.sampled_drop_rate(spark, medium_tables))
    assert len(sampled_stats) == 3
    for policy, sample_size, rate in sampled_stats:
        total = exact_stats[policy].initial_count
        exact_rate = exact_stats[policy].drop_rate
        assert abs(sample_size - total / 10) <= 1.5 * math.sqrt(total)
        assert abs(rate - exact_rate) <= 5 * math.sqrt(
            exact_rate * (1 - exact_rate) / sample_size
        )

    labels_df = load_table(spark, medium_tables, "label_rows")
    labels_df.repartition(5).write.parquet(table_path(out, "label_rows"))
    assert bag(cleaning.sampled_drop_rate(spark, out)) == sampled_stats


def test_rejection_model_ranks_holdout_without_label_leakage(
    spark, medium_tables, tmp_path, out
):
    for table in ("label_rows", "label_codes"):
        shutil.copy(table_path(medium_tables, table), tmp_path)
    deliveries_df = load_table(spark, medium_tables, "deliveries")
    flipped_holdout_labels = F.col("rejected") == received_before(LEARNING_CUTOFF)
    deliveries_df.withColumn("rejected", flipped_holdout_labels).write.parquet(
        table_path(tmp_path, "deliveries")
    )
    predictions_df = quality.predict_rejected_deliveries(spark, str(tmp_path), out)
    risks = dict(predictions_df.select("delivery_id", "risk").collect())

    holdout_df = deliveries_df.filter(~received_before(LEARNING_CUTOFF))
    ground_truth = dict(holdout_df.select("delivery_id", "rejected").collect())
    assert set(risks) == set(ground_truth) and all(
        0 <= risk <= 1 for risk in risks.values()
    )
    assert area_under_curve(risks, ground_truth) >= 0.8

    labels_df, codes_df = (
        load_table(spark, medium_tables, name) for name in ("label_rows", "label_codes")
    )
    saved_model = quality.RejectionModel.load(spark, f"{out}/rejection_model")
    assert bag(
        saved_model.score(compute_delivery_metrics(labels_df, holdout_df, codes_df))
    ) == bag(predictions_df)


def test_unsupervised_anomaly_detection_agrees_with_rejection_labels(
    spark, medium_tables
):
    ground_truth = dict(
        run_reference_query(
            medium_tables, "SELECT delivery_id, rejected FROM deliveries"
        )
    )
    scored_rows = quality.detect_unusual_deliveries(spark, medium_tables).collect()
    assert (
        area_under_curve(
            {row.delivery_id: row.score for row in scored_rows}, ground_truth
        )
        >= 0.8
    )
    flagged = [ground_truth[row.delivery_id] for row in scored_rows if row.unusual]
    assert flagged.count(True) >= 3 * flagged.count(False) and flagged.count(True) > 20


def test_anomalous_delivery_is_flagged_with_its_outlier_metric(spark, tmp_path):
    def make_valid_rows(count):
        return [(key(n), f"/m/c{n % 7}", "1") for n in range(count)]

    # Each of these deliveries has exactly one injected anomaly.
    anomalies = {
        "size": make_valid_rows(4),
        "missing_keys": make_valid_rows(30) + [(None, "/m/c1", "1")] * 30,
        "malformed_keys": [
            (k[:-1] + "x" + k[-1], label, c) for k, label, c in make_valid_rows(60)
        ],
        "unfamiliar_labels": [(k, f"/m/z{k}", c) for k, _, c in make_valid_rows(60)],
        "malformed_confidences": [
            (k, label, "high") for k, label, _ in make_valid_rows(60)
        ],
        "repeated_rows": make_valid_rows(30) * 2,
        "mean_confidence": [(k, label, "0.01") for k, label, _ in make_valid_rows(60)],
    }
    batches = [*anomalies.values(), [], *(make_valid_rows(50 + n) for n in range(30))]
    rows = [
        (delivery_id, *row)
        for delivery_id, batch in enumerate(batches)
        for row in batch
    ]
    tables = write_tables(
        tmp_path,
        deliveries=[
            (delivery_id, "feed", march_datetime(3))
            for delivery_id in range(len(batches))
        ],
        label_rows=[(row_id, *row) for row_id, row in enumerate(rows)],
    )
    scored_df = quality.detect_unusual_deliveries(spark, tables)
    flagged = bag(scored_df.filter("unusual"), "delivery_id", "measure")
    assert flagged == dict.fromkeys(enumerate(anomalies), 1)
    assert bag(scored_df.filter("NOT passes_rules"), "row_count") == {(0,): 1}
