"""Compare the snapshots of a dataset's successful runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.operators import snapshots
from labelmill.operators.runs import successful_runs
from labelmill.sources.parquet import write_parquet
from labelmill.sources.scratch import output_folder
from labelmill.sources.tables import load_table


def _load_runs_and_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    runs = successful_runs(
        load_table(spark, data_dir, "run_log"), "dataset_id", "started_at"
    )
    return runs, load_table(spark, data_dir, "stored_rows")


def diff_consecutive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each run added and removed relative to the previous snapshot.

    Duplicate rows are counted, and a changed confidence is one removal and one addition.
    """
    return snapshots.diff_with_previous(*_load_runs_and_rows(spark, data_dir))


def find_identical_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose snapshot is identical to an earlier snapshot of the same dataset."""
    groups = snapshots.group_identical_runs(*_load_runs_and_rows(spark, data_dir))
    return groups.filter(F.col("run_id") != F.col("first_run_id"))


def fold_snapshots_to_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all snapshots into ``row_history``, with one entry per row and validity interval."""
    history = snapshots.find_presence_intervals(*_load_runs_and_rows(spark, data_dir))
    return write_parquet(history, f"{output_folder(spark, output_dir)}/row_history")
