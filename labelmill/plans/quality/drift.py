"""Detect drift by comparing each feed with its recent history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelmill.functions.keys import not_blank
from labelmill.functions.times import week_of
from labelmill.operators.cleaning import row_count_aggregates
from labelmill.operators.deliveries import (
    count_per_delivery,
    filter_labelled_rows,
    received_day,
    join_deliveries,
)
from labelmill.operators.joins import skew_join
from labelmill.sources.scratch import materialize
from labelmill.sources.tables import load_table


def drop_rate_alerts(
    spark: SparkSession, data_dir: str, *, baseline_days: int = 7, factor: int = 2
) -> DataFrame:
    """Flag days when a feed's drop rate exceeds ``factor`` times its trailing baseline rate."""
    per_delivery = count_per_delivery(
        load_table(spark, data_dir, "label_rows"),
        load_table(spark, data_dir, "deliveries"),
        *row_count_aggregates(not_blank(F.col("image_id"))),
    )
    total = F.col("initial_count")
    dropped = F.col("filtered_count")
    baseline_window = (
        Window.partitionBy("feed")
        .orderBy(F.unix_date("received_day"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline_total = F.sum(total).over(baseline_window)
    baseline_dropped = F.sum(dropped).over(baseline_window)
    # The rates are compared by cross-multiplying decimals, which is exact and cannot overflow.
    decimal_type = "decimal(19)"
    alert = (
        dropped.cast(decimal_type) * baseline_total
        > (baseline_dropped * factor).cast(decimal_type) * total
    )
    return (
        per_delivery.filter(total > 0)
        .groupBy("feed", received_day())
        .agg(
            F.sum(total).alias("initial_count"), F.sum(dropped).alias("filtered_count")
        )
        .withColumn("baseline_rate", baseline_dropped / baseline_total)
        .withColumn("alert", alert.eqNullSafe(True))
    )


def label_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in each feed's label distribution.

    ``drift`` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    labelled_df = filter_labelled_rows(load_table(spark, data_dir, "label_rows"))
    counts = join_deliveries(
        materialize(labelled_df.groupBy("delivery_id", "label_name").count()),
        load_table(spark, data_dir, "deliveries"),
        "feed",
        week_of(F.col("received_at")).alias("week_start"),
    )
    week_offset = F.col("weeks_ahead")
    current_count = F.col("now")
    previous_count = F.col("before")
    # Emit each count twice: for its own week, and as the previous count for the following week.
    weekly_counts = materialize(
        counts.groupBy("feed", "week_start", "label_name")
        .agg(F.sum("count").alias("count"))
        .withColumn("weeks_ahead", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("week_start", F.date_add("week_start", 7 * week_offset))
        .groupBy(F.struct("feed", "week_start").alias("week"), "label_name")
        .agg(
            F.sum(F.col("count") * (1 - week_offset)).alias("now"),
            F.sum(F.col("count") * week_offset).alias("before"),
        )
    )
    weekly_totals = (
        weekly_counts.groupBy("week")
        .agg(
            F.sum(current_count).alias("row_count"),
            F.sum(previous_count).alias("rows_before"),
        )
        .filter("row_count > 0 AND rows_before > 0")
    )
    share_diff = F.abs(
        current_count / F.col("row_count") - previous_count / F.col("rows_before")
    )
    return (
        skew_join(weekly_counts, weekly_totals, "week")
        .groupBy("week.feed", "week.week_start", "row_count")
        .agg(
            (F.sum(share_diff) / 2).alias("drift"),
            F.count_if(previous_count == 0).alias("new_labels"),
        )
    )
