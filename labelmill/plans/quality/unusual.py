"""Unsupervised anomaly detection for deliveries that pass every validation rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.operators import delivery_health as health
from labelmill.operators.rules import DEFAULT_SUITE
from labelmill.plans.loading.gate import validate_deliveries
from labelmill.sources.scratch import materialize
from labelmill.sources.tables import load_table


def detect_unusual_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 3.5,
    common_share: float = 0.0005,
) -> DataFrame:
    """Score each delivery by its deviation from its feed's baseline.

    ``score`` is the largest deviation, in robust standard deviations, across row count, mean
    confidence and the rates of invalid keys, invalid confidences, duplicates and rare labels (below
    ``common_share`` of all rows). ``measure`` names that metric. A delivery is ``unusual`` if it
    scores above ``threshold`` but passes the default suite, so no other check would block it.
    """
    label_rows = load_table(spark, data_dir, "label_rows")
    deliveries = load_table(spark, data_dir, "deliveries").select("delivery_id", "feed")
    label_counts = label_rows.groupBy("label_name").count()
    common_labels = materialize(
        label_counts.filter(F.col("count") >= common_share * label_rows.count())
    )
    metrics = materialize(
        health.compute_delivery_metrics(label_rows, deliveries, common_labels)
    )
    validation_results = validate_deliveries(label_rows, deliveries, DEFAULT_SUITE)
    return (
        health.with_deviations(metrics, health.compute_feed_baselines(metrics))
        .withColumn("worst", health.worst_deviation())
        .join(validation_results.select("delivery_id", "passed"), "delivery_id")
        .select(
            "delivery_id",
            "feed",
            "row_count",
            F.col("passed").alias("passes_rules"),
            F.round("worst.score", 3).alias("score"),
            "worst.measure",
            (F.col("passed") & (F.col("worst.score") > threshold)).alias("unusual"),
        )
    )
