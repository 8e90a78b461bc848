"""Apply the three missing-key policies to ``label_rows`` and compare their impact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.columns import LABEL_COLUMNS
from labelmill.functions.keys import KEY_POLICIES, is_valid_key
from labelmill.operators.cleaning import (
    drop_missing_keys,
    mark_dropped,
    null_missing_tokens,
    select_missing_keys,
)
from labelmill.operators.deliveries import count_per_delivery
from labelmill.sources.parquet import write_parquet
from labelmill.sources.scratch import output_folder
from labelmill.sources.tables import load_table


def _load_label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "label_rows").select("row_id", *LABEL_COLUMNS)


def drop_null_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a null or empty key. Whitespace and tokens such as ``NA`` count as valid."""
    return drop_missing_keys(_load_label_values(spark, data_dir), "image_id", "null")


def select_null_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with a null or empty key, which every policy drops."""
    return select_missing_keys(_load_label_values(spark, data_dir), "image_id", "null")


def drop_blank_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a null, empty or whitespace-only key. Remaining keys are not trimmed."""
    return drop_missing_keys(_load_label_values(spark, data_dir), "image_id", "blank")


def normalize_missing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert tokens such as ``NA`` to null in every column, and drop rows left without a key."""
    return null_missing_tokens(
        drop_missing_keys(_load_label_values(spark, data_dir), "image_id", "na")
    )


def quarantine_missing_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rows that any policy would drop to ``key_quarantine``, with a flag per policy."""
    rows = load_table(spark, data_dir, "label_rows").select(
        "row_id", "delivery_id", *LABEL_COLUMNS
    )
    rejected_rows = mark_dropped(rows, "image_id").filter(
        "dropped_null OR dropped_blank OR dropped_na"
    )
    return write_parquet(
        rejected_rows, f"{output_folder(spark, output_dir)}/key_quarantine"
    )


def filter_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input, retained and dropped rows per policy in a single scan of the key column."""
    rows = load_table(spark, data_dir, "label_rows")
    return _unpivot_policy_counts(
        rows.agg(F.count("*").alias("initial_count"), *_dropped_counts_by_policy())
    )


def key_policy_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained and dropped rows per feed and policy."""
    delivery_counts = count_per_delivery(
        load_table(spark, data_dir, "label_rows"),
        load_table(spark, data_dir, "deliveries"),
        F.count("*").alias("initial_count"),
        *_dropped_counts_by_policy(),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("initial_count", *KEY_POLICIES)]
    return _unpivot_policy_counts(
        delivery_counts.groupBy("feed").agg(*sum_exprs), "feed"
    )


def sampled_drop_rate(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each policy's drop rate from a random sample.

    Rows are sampled by a hash of ``row_id``, so the sample is deterministic regardless of file
    layout and partitioning. ``DataFrame.sample`` doesn't guarantee that.
    """
    normalized_hash = F.xxhash64("row_id", F.lit(seed)) / 2.0**64 + 0.5
    return (
        load_table(spark, data_dir, "label_rows")
        .filter(normalized_hash <= fraction)
        .agg(F.count("*").alias("sample_count"), *_dropped_counts_by_policy())
        .unpivot("sample_count", list(KEY_POLICIES), "policy", "dropped")
        .select(
            "policy",
            "sample_count",
            F.try_divide("dropped", "sample_count").alias("drop_rate"),
        )
    )


def _dropped_counts_by_policy() -> list[Column]:
    key = F.col("image_id")
    return [
        F.count_if(~is_valid_key(key, policy)).alias(policy) for policy in KEY_POLICIES
    ]


def _unpivot_policy_counts(counts: DataFrame, *group_by: str) -> DataFrame:
    input_count = F.col("initial_count")
    dropped_count = F.col("filtered_count")
    return counts.unpivot(
        [*group_by, input_count], list(KEY_POLICIES), "policy", "filtered_count"
    ).select(
        *group_by,
        "policy",
        input_count,
        (input_count - dropped_count).alias("transformed_count"),
        dropped_count,
        F.try_divide(dropped_count, input_count).alias("drop_rate"),
    )
