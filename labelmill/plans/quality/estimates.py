"""Approximate statistics computed from mergeable, fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelmill.columns import LABEL_COLUMNS
from labelmill.functions.literals import literal_array
from labelmill.functions.text import PLAIN_NUMBER_FORMAT, matches
from labelmill.operators.deliveries import (
    filter_keyed_rows,
    received_day,
    join_deliveries,
)
from labelmill.operators.profiling import frequent_values
from labelmill.sources.tables import load_table

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# 2**14 HyperLogLog buckets have a standard error of 0.8%.
_SKETCH_BITS = 14


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct image counts for each feed.

    Sketches are built per delivery and then merged, so keys are read once and never shuffled.
    """
    per_delivery = (
        filter_keyed_rows(load_table(spark, data_dir, "label_rows"))
        .groupBy("delivery_id")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("image_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_window = Window.partitionBy("feed").orderBy("received_day")
    return (
        per_delivery.join(load_table(spark, data_dir, "deliveries"), "delivery_id")
        .groupBy("feed", received_day())
        .agg(
            F.sum("rows").alias("row_count"), F.hll_union_agg("sketch").alias("sketch")
        )
        .withColumn("day_images", F.hll_sketch_estimate("sketch"))
        .withColumn(
            "total_images",
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)),
        )
        .drop("sketch")
    )


def approx_confidence_quantiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate confidence percentiles per feed to detect upstream scale changes.

    Values above 1 are included for that reason. The relative rank error is at most ``rank_error``.
    """
    confidences = (
        filter_keyed_rows(load_table(spark, data_dir, "label_rows"))
        .filter(matches(F.col("confidence"), PLAIN_NUMBER_FORMAT))
        .select("delivery_id", F.col("confidence").try_cast("double"))
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    estimates = F.percentile_approx("confidence", probabilities, round(1 / rank_error))
    by_percentile = F.map_from_arrays(literal_array(PERCENTILES, "int"), "estimates")
    return (
        join_deliveries(confidences, load_table(spark, data_dir, "deliveries"), "feed")
        .groupBy("feed")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", F.explode(by_percentile).alias("percentile_no", "estimate"))
        .select("feed", "percentile_no", "value_count", "estimate")
    )


def approx_frequent_values(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.004,
    tolerance: float = 0.0008,
) -> DataFrame:
    """Find the heavy hitters in each column, such as placeholder keys and hot labels."""
    label_rows = load_table(spark, data_dir, "label_rows")
    return frequent_values(label_rows, LABEL_COLUMNS, min_share, tolerance)
