"""Filter label rows, count them per delivery and join them to delivery metadata."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.functions.keys import not_blank
from labelmill.functions.times import timestamp_to_date
from labelmill.operators.joins import skew_join

# By default, jobs train on deliveries received before this date and evaluate the rest.
LEARNING_CUTOFF = date(2025, 3, 20)


def received_day() -> Column:
    """Return the date on which a delivery was received."""
    return timestamp_to_date(F.col("received_at")).alias("received_day")


def received_before(cutoff: date) -> Column:
    """Match deliveries received before ``cutoff``. Supports Parquet predicate pushdown."""
    return F.col("received_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def filter_keyed_rows(labels_df: DataFrame) -> DataFrame:
    """Return rows with a non-blank ``image_id``, matching the main job's filter."""
    return labels_df.filter(not_blank(F.col("image_id")))


def filter_labelled_rows(labels_df: DataFrame) -> DataFrame:
    """Return rows with a non-blank ``image_id`` and a non-null ``label_name``."""
    return filter_keyed_rows(labels_df).filter(F.isnotnull("label_name"))


def count_per_delivery(
    labels_df: DataFrame, deliveries_df: DataFrame, *counts: Column
) -> DataFrame:
    """Add per-delivery count aggregates to ``deliveries_df``, using 0 for empty deliveries.

    Aggregating before the join avoids skew: even the largest delivery is shuffled as one row.
    """
    counts_df = labels_df.groupBy("delivery_id").agg(*counts)
    return deliveries_df.join(counts_df, "delivery_id", "left").fillna(
        0, counts_df.columns[1:]
    )


def join_deliveries(
    df: DataFrame, deliveries_df: DataFrame, *columns: str | Column
) -> DataFrame:
    """Add the given delivery columns to each row, dropping rows with no matching delivery."""
    return skew_join(df, deliveries_df.select("delivery_id", *columns), "delivery_id")
