"""Exact data quality checks on delivered values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.functions.text import VALUE_FORMATS, matches
from labelmill.operators.deliveries import filter_labelled_rows
from labelmill.operators.joins import skew_join
from labelmill.operators.profiling import (
    most_frequent,
    profile_text_columns,
    sum_counts_where,
)
from labelmill.sources.tables import load_table


def profile_columns(
    spark: SparkSession, data_dir: str, *, table: str = "wide_labels"
) -> DataFrame:
    """Profile a table's string columns: missing values, distinct values, lengths and mode."""
    df = load_table(spark, data_dir, table)
    return profile_text_columns(
        df, [name for name, dtype in df.dtypes if dtype == "string"]
    )


def check_value_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed keys, codes and confidences per feed and report the most frequent of each.

    Valid values are pre-aggregated to one count per delivery before the shuffle.
    """
    cells = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.isnull(name).alias("is_null"),
            F.when(~matches(F.col(name), pattern), F.col(name)).alias("unexpected"),
        )
        for name, pattern in VALUE_FORMATS.items()
    ]
    group_columns = ["column_name", "is_null", "unexpected"]
    count = F.col("count")
    per_delivery = (
        load_table(spark, data_dir, "label_rows")
        .select("delivery_id", F.inline(F.array(*cells)))
        .groupBy("delivery_id", *group_columns)
        .count()
    )
    # AQE can split a delivery that is still skewed, because the next step groups by feed.
    return (
        per_delivery.join(load_table(spark, data_dir, "deliveries"), "delivery_id")
        .groupBy("feed", *group_columns)
        .agg(F.sum(count).alias("count"))
        .groupBy("feed", "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            sum_counts_where(F.col("is_null"), count).alias("null_count"),
            sum_counts_where(F.isnotnull("unexpected"), count).alias(
                "unexpected_count"
            ),
            most_frequent(F.col("unexpected"), count).alias("top_unexpected"),
        )
    )


def check_repeated_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (image, label) pairs that remain after cleaning.

    A pair is ``conflicting`` if its rows have more than one distinct confidence string.
    """
    return (
        filter_labelled_rows(load_table(spark, data_dir, "label_rows"))
        .groupBy("image_id", "label_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("delivery_id").alias("delivery_count"),
            F.min("row_id").alias("first_row_id"),
            (~F.min("confidence").eqNullSafe(F.max("confidence"))).alias("conflicting"),
        )
        .filter(F.col("row_count") > 1)
    )


def check_known_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unknown and retired label codes in the cleaned rows, with row and image counts."""
    codes = load_table(spark, data_dir, "label_codes")
    active_codes = codes.filter(F.isnull("replaced_by")).select("label_name")
    labelled_df = filter_labelled_rows(load_table(spark, data_dir, "label_rows"))
    status = F.when(F.isnull("replaced_by"), "unknown").otherwise("retired")
    return (
        skew_join(labelled_df, active_codes, "label_name", "left_anti")
        .groupBy("label_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("image_id").alias("image_count"),
            F.min("row_id").alias("first_row_id"),
        )
        .join(codes, "label_name", "left")
        .select(
            "label_name",
            status.alias("status"),
            "row_count",
            "image_count",
            "first_row_id",
        )
    )
