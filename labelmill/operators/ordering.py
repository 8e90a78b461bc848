"""Skew-resistant row numbers, prefix sums and lag/lead.

A window function sends each group to a single task, but there are only a few feeds, and one dataset
may hold a third of all runs. Range partitioning on the full sort key splits such groups up.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmill.functions.literals import literal_array
from labelmill.functions.partitions import index_in_partition, partition_id_from_row_id
from labelmill.operators.joins import skew_join
from labelmill.sources.scratch import materialize


def with_position(
    df: DataFrame, order_by: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add a consecutive, 1-based global row number in the given sort order.

    The sorted rows are materialized because range boundaries are resampled each time a plan
    executes. Only the partition sizes are collected to the driver.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = partition_id_from_row_id(F.col(name))
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    start_positions = literal_array(
        list(accumulate(ordered_sizes, initial=1)), "bigint"
    )
    local_index = index_in_partition(F.col(name))
    return sorted_df.withColumn(
        name, F.get(start_positions, partition_id) + local_index
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows. Values must be non-null integers."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    totals = dict(partitioned_df.groupBy("_range").agg(F.sum(value_col)).collect())
    ordered_totals = (totals.get(index, 0) for index in range(max(totals, default=0)))
    range_offset = F.get(
        literal_array(accumulate(ordered_totals, initial=0), "bigint"), "_range"
    )
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_prefix_sum = F.sum(value_col).over(cumulative_window) - F.col(value_col)
    return partitioned_df.withColumn(name, range_offset + local_prefix_sum).drop(
        "_range"
    )


def range_starts(
    sizes_df: DataFrame, key: str, size_col: str, max_ranges: int
) -> list[int]:
    """Return the lower bounds of up to ``max_ranges`` similarly sized ranges of an integer key.

    Unlike the sampled boundaries of ``repartitionByRange``, these are deterministic.
    """
    sums_df = with_exclusive_prefix_sum(
        sizes_df.select(key, size_col), [key, size_col], size_col, "_before"
    )
    total = sums_df.agg(F.sum(size_col)).first()[0] or 1
    bounds_df = sums_df.groupBy(
        F.floor(F.col("_before") / (total + 1) * max_ranges)
    ).agg(F.min(key))
    return sorted({lower_bound for _, lower_bound in bounds_df.collect()})


def range_index(key: Column, lower_bounds: Sequence[int]) -> Column:
    """Find the 0-based index of a key's range by binary search over ascending ``lower_bounds``."""
    bounds_array = literal_array(lower_bounds, "bigint")
    steps = [1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds_array, index + step) <= key, index + step).otherwise(
            index
        )

    return F.aggregate(literal_array(steps, "int"), F.lit(0), advance)


def with_group_row_number(
    positioned_df: DataFrame, group_col: str, name: str
) -> DataFrame:
    """Add a per-group ``row_number``. ``position`` must be ordered by ``group_col`` first."""
    group_starts_df = positioned_df.groupBy(group_col).agg(
        F.min("position").alias("_start")
    )
    return (
        skew_join(positioned_df, group_starts_df, group_col)
        .withColumn(name, F.col("position") - F.col("_start") + 1)
        .drop("_start")
    )


def with_neighbour(
    positioned_df: DataFrame,
    group_col: str,
    columns: Sequence[str],
    name: str,
    offset: int,
) -> DataFrame:
    """Add a struct of ``columns`` from the row at ``offset``, or null if it is outside the group.

    An offset of -1 is ``lag`` and 1 is ``lead``. ``position`` must be ordered by the group first.
    """
    neighbours_df = positioned_df.select(
        group_col,
        (F.col("position") - offset).alias("position"),
        F.struct(*columns).alias(name),
    )
    return positioned_df.join(neighbours_df, [group_col, "position"], "left")
