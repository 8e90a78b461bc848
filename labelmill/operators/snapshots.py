"""Compare the full snapshots written by successive runs of a dataset.

A snapshot is a multiset of rows, compared with null-safe equality. Aggregations group by row values
as well as by run, so a single large run or dataset does not cause data skew.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmill.operators.joins import skew_join
from labelmill.operators.ordering import with_neighbour
from labelmill.operators.runs import with_run_position, last_run_per_dataset
from labelmill.sources.scratch import materialize

RUNS_PER_BLOCK = 4096


def _value_columns(stored_rows: DataFrame) -> list[str]:
    return [name for name in stored_rows.columns if name != "run_id"]


def diff_with_previous(runs: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Count each run's added, removed and unchanged rows relative to the previous run.

    Each row is counted once for its own run and once for the next, which avoids joining snapshots.
    """
    ordered_runs = with_run_position(runs)
    position = F.col("position")
    curr_count = F.col("now")
    prev_count = F.col("before")
    change_counts = (
        skew_join(stored_rows, ordered_runs.select("run_id", "position"), "run_id")
        .withColumn("ahead", F.explode(F.array(F.lit(0), F.lit(1))))
        .groupBy(
            (position + F.col("ahead")).alias("position"), *_value_columns(stored_rows)
        )
        .agg(F.sum(1 - F.col("ahead")).alias("now"), F.sum("ahead").alias("before"))
        .groupBy("position")
        .agg(
            F.sum(curr_count - F.least(curr_count, prev_count)).alias("added_count"),
            F.sum(prev_count - F.least(curr_count, prev_count)).alias("removed_count"),
            F.sum(F.least(curr_count, prev_count)).alias("unchanged_count"),
        )
    )
    run_pairs = (
        with_neighbour(ordered_runs, "dataset_id", ["run_id"], "previous", offset=-1)
        .filter(F.isnotnull("previous"))
        .select("position", "run_id", F.col("previous.run_id").alias("previous_run_id"))
    )
    return run_pairs.join(change_counts, "position", "left").drop("position").fillna(0)


def row_hash(columns: list[str], seed: int) -> Column:
    """Compute a 64-bit row hash that, unlike plain ``xxhash64``, is sensitive to null positions."""
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))


def group_identical_runs(
    runs: DataFrame,
    stored_rows: DataFrame,
    hash_fn: Callable[[list[str], int], Column] = row_hash,
) -> DataFrame:
    """Find the runs whose content is identical to that of another run of the same dataset.

    Returns ``run_id``, ``first_run_id`` (the earliest run with that content, which is also
    included) and ``stored_count``. Runs are grouped by the sum of their row hashes to avoid
    pairwise comparison. The groups are then verified row by row, and a hash collision triggers a
    retry with a new seed.
    """
    for seed in count():
        hash_expr = hash_fn(_value_columns(stored_rows), seed)
        groups = materialize(_group_by_digest(runs, stored_rows, hash_expr))
        if _groups_have_identical_rows(groups, stored_rows):
            return groups.drop("members")


def _group_by_digest(
    runs: DataFrame, stored_rows: DataFrame, hash_expr: Column
) -> DataFrame:
    digests = stored_rows.groupBy("run_id").agg(
        F.count("*").alias("stored_count"),
        F.sum(hash_expr.cast("decimal(28)")).alias("digest"),
    )
    content = F.struct(
        "dataset_id", F.zeroifnull("stored_count").alias("stored_count"), "digest"
    )
    run_digests = runs.join(digests, "run_id", "left")
    fingerprints = materialize(
        run_digests.select("run_id", "started_at", content.alias("content"))
    )
    duplicate_groups = (
        fingerprints.groupBy("content")
        .agg(
            F.min(F.struct("started_at", "run_id"))["run_id"].alias("first_run_id"),
            F.count("*").alias("members"),
        )
        .filter(F.col("members") > 1)
    )
    return skew_join(fingerprints, duplicate_groups, "content").select(
        "run_id", "first_run_id", "content.stored_count", "members"
    )


def _groups_have_identical_rows(groups: DataFrame, stored_rows: DataFrame) -> bool:
    value_columns = _value_columns(stored_rows)
    return (
        skew_join(stored_rows, groups, "run_id")
        .groupBy("first_run_id", "members", "run_id", *value_columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("first_run_id", "members", "copies", *value_columns)
        .count()
        .filter(F.col("count") != F.col("members"))
        .isEmpty()
    )


def find_presence_intervals(
    runs: DataFrame, stored_rows: DataFrame, runs_per_block: int = RUNS_PER_BLOCK
) -> DataFrame:
    """Find the intervals of consecutive runs that contain each distinct row of a dataset.

    If any dataset has more than ``runs_per_block`` runs, intervals are first computed per block of
    runs and then merged. This keeps a single task from processing every occurrence of a row,
    however many runs contain it.
    """
    latest_runs = last_run_per_dataset(runs).select(
        "run_id", F.lit(True).alias("is_latest")
    )
    ordered_runs = with_run_position(runs.join(latest_runs, "run_id", "left"))
    key_columns = ["dataset_id", *_value_columns(stored_rows)]
    intervals = (
        skew_join(stored_rows, ordered_runs.drop("started_at"), "run_id")
        .distinct()
        .select(
            *key_columns,
            F.col("position").alias("first_position"),
            F.col("position").alias("last_position"),
            F.col("run_id").alias("first_run_id"),
            F.col("run_id").alias("last_run_id"),
            F.isnotnull("is_latest").alias("is_current"),
        )
    )
    long_histories = (
        ordered_runs.groupBy("dataset_id")
        .count()
        .filter(F.col("count") > runs_per_block)
    )
    if not long_histories.isEmpty():
        with_block = intervals.withColumn(
            "block", F.expr(f"first_position div {runs_per_block}")
        )
        intervals = _merge_adjacent_intervals(with_block, [*key_columns, "block"])
    run_count = (F.col("last_position") - F.col("first_position") + 1).alias(
        "run_count"
    )
    return _merge_adjacent_intervals(intervals, key_columns).select(
        *key_columns, "first_run_id", "last_run_id", run_count, "is_current"
    )


def _merge_adjacent_intervals(
    intervals: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Merge adjacent intervals by grouping on their cumulative gap size (gaps and islands)."""
    start = F.col("first_position")
    end = F.col("last_position")
    cumulative_length = F.sum(end - start + 1).over(
        Window.partitionBy(*key_columns).orderBy(start)
    )
    return (
        intervals.withColumn("missed", end - cumulative_length)
        .groupBy(*key_columns, "missed")
        .agg(
            F.min(start).alias("first_position"),
            F.max(end).alias("last_position"),
            F.min_by("first_run_id", start).alias("first_run_id"),
            F.max_by("last_run_id", end).alias("last_run_id"),
            F.bool_or("is_current").alias("is_current"),
        )
        .drop("missed")
    )
