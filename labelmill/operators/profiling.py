"""Profile a table's columns in a single scan, producing one result row per column."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructField

from labelmill.functions.keys import not_blank
from labelmill.functions.literals import literal_dataframe, named

# Number of intermediate tasks that merge per-partition sketches before the single-task final merge.
_MERGE_TASKS = 1024


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate value counts to the most frequent non-null value, breaking ties by lowest value."""
    candidate = F.struct((-count).alias("rank"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), candidate))["value"]


def sum_counts_where(condition: Column, count: Column) -> Column:
    """Sum the value counts of rows that satisfy ``condition``."""
    return F.sum(F.when(condition, count).otherwise(0))


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact null, blank and distinct counts, length range and mode per string column.

    Values are counted first, so partial aggregation reduces a skewed value before the shuffle and
    each column's distinct values are distributed across all tasks.
    """
    value_counts_df = (
        df.unpivot([], [named(name) for name in columns], "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero count per column so every column is reported even when the input is empty.
    zero_counts_df = literal_dataframe(
        df.sparkSession,
        [{"column_name": name, "count": 0} for name in columns],
        "column_name string, value string, count bigint",
    )
    value, count = F.col("value"), F.col("count")
    return (
        value_counts_df.unionByName(zero_counts_df)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            sum_counts_where(value.isNull(), count).alias("null_count"),
            sum_counts_where(~not_blank(value), count).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent(value, count).alias("top_value"),
        )
    )


def summarize_typed_columns(df: DataFrame) -> DataFrame:
    """Summarize each column's type, row and null counts, numeric min/max and boolean true count."""

    def summarize_field(field: StructField) -> Column:
        value, null = named(field.name), F.lit(None)
        numeric_value = (
            value if isinstance(field.dataType, NumericType) else null
        ).cast("double")
        true_count = (
            F.count_if(value) if isinstance(field.dataType, BooleanType) else null
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("stored_type"),
            F.count("*").alias("stored_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            true_count.cast("bigint").alias("true_count"),
        )

    summaries_df = df.agg(F.array(*map(summarize_field, df.schema)).alias("summaries"))
    return summaries_df.select(F.inline("summaries"))


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float, tolerance: float
) -> DataFrame:
    """Find non-null values that make up at least ``min_share`` of a string column, in one scan.

    The error in each count is at most ``tolerance`` times the row count. There are no false
    negatives, and no value below ``min_share - 2 * tolerance`` is returned. Only fixed-size
    sketches are shuffled.
    """
    if not 0 < tolerance < min_share / 2:
        raise ValueError("tolerance must be positive and less than half of min_share")
    # A frequent-items sketch tracking m items has an error below 3.5 / m of the row count.
    max_tracked = math.ceil(3.5 / tolerance)
    top_k = math.ceil(1 / (min_share - 2 * tolerance)) + 1
    aliases = [f"c{index}" for index in range(len(columns))]

    sketches_df = (
        df.select([named(name).alias(alias) for name, alias in zip(columns, aliases)])
        .groupBy(F.pmod(F.spark_partition_id(), _MERGE_TASKS))
        .agg(
            F.count("*").alias("rows"),
            *[
                F.expr(f"approx_top_k_accumulate({a}, {max_tracked})").alias(a)
                for a in aliases
            ],
        )
    )
    top_values = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine({alias}, {max_tracked}), {top_k})"
            ).alias("top"),
        )
        for name, alias in zip(columns, aliases)
    ]
    # Group by a constant so empty input yields no rows; a global sketch merge would fail on it.
    return (
        sketches_df.groupBy(F.lit("all"))
        .agg(F.sum("rows").alias("rows"), F.array(*top_values).alias("columns"))
        .select("rows", F.inline("columns"))
        .select("rows", "column_name", F.inline("top"))
        .filter(
            F.isnotnull("item")
            & (F.col("count") >= (min_share - tolerance) * F.col("rows"))
        )
        .select(
            "column_name",
            F.col("item").alias("value_text"),
            F.col("count").alias("estimated_count"),
        )
    )
